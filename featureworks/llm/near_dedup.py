"""Near-duplicate documents by an LSH forest of MinHash signatures.

A document stands for its set of distinct word shingles.  Sixteen sorted orders of the sets'
signatures put similar sets next to each other; neighbours with a long common prefix, and the
central members of larger regions, become candidates.  Candidates are then confirmed on the
full sets, and confirmed links are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.llm.arrays import (binary_column, binary_rows, distinct, mix, seeds, shingles, slices, text_bytes,
                                     word_hashes)
from featureworks.llm.components import components
from featureworks.llm.tables import staged

HASHES = 64      # MinHash values of a signature, one byte each
TREES = 16       # sorted orders; order t starts at value t * HASHES / TREES
PREFIX = 4       # values that candidates must share at the start of an order
NEIGHBOURS = 4   # next rows compared with each row of an order
CENTRES = 3      # central members compared with all others of a region
DEPTHS = [PREFIX << k for k in range(7) if PREFIX << k <= HASHES]  # prefixes that make up regions
SALTS = 32       # parts into which the rows of a region are dealt to meet its centres
SLACK = 0.25     # how far an estimate may fall below the threshold: over five standard errors


def _sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    words, first, _ = word_hashes(*text_bytes(column))
    return distinct(*shingles(words, first, size))


def _signatures(size: int):
    multipliers = seeds(HASHES, 1000)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, at = _sets(batch.column("text"), size)
            counts = np.diff(at)
            full = np.flatnonzero(counts)
            signature = np.zeros((len(counts), HASHES), np.uint8)
            node = np.zeros((len(counts), 2), np.uint64)
            if len(full):
                for k, m in enumerate(multipliers):
                    low = np.minimum.reduceat(values * m, at[full])
                    signature[full, k] = mix(low) >> np.uint64(56)
                for k in range(2):
                    node[full, k] = np.add.reduceat(mix(values + np.uint64(k + 1)), at[full])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(counts, pa.int64()),
                 binary_column(node), binary_column(signature)],
                ["doc_id", "text_key", "n_shingles", "node", "signature"])

    return sign


def _usual(signatures: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """The most frequent value at each place."""
    return np.array([np.bincount(c, weights, 256).argmax() for c in signatures.T], np.uint8)


def _central(signatures: np.ndarray, usual: np.ndarray) -> np.ndarray:
    return np.argsort(-(signatures == usual).sum(1), kind="stable")[:CENTRES]


def _region_pairs(rows: np.ndarray, floor: float) -> tuple[np.ndarray, np.ndarray]:
    """Candidate row pairs of one block of an order: close neighbours, and centres of regions."""
    n = len(rows)
    same = (rows[1:, :PREFIX + 1] == rows[:-1, :PREFIX + 1]).all(1)
    left, right = [], []
    for step in range(1, NEIGHBOURS + 1):
        i = np.flatnonzero((rows[step:, :PREFIX + 1] == rows[:-step, :PREFIX + 1]).all(1))
        left.append(i)
        right.append(i + step)
    edges = np.flatnonzero(np.diff(np.concatenate(([False], same, [False])).astype(np.int8)))
    regions = [(a, b + 1, PREFIX) for a, b in zip(edges[::2], edges[1::2]) if b - a >= NEIGHBOURS]
    while regions:
        a, b, depth = regions.pop()
        centres = a + _central(rows[a:b, 1:], _usual(rows[a:b, 1:]))
        left.append(np.repeat(centres, b - a))
        right.append(np.tile(np.arange(a, b), len(centres)))
        # A large region is searched again below, by longer prefixes.
        if b - a > 8 * NEIGHBOURS and depth * 2 <= HASHES:
            deep = (rows[a + 1:b, :2 * depth + 1] == rows[a:b - 1, :2 * depth + 1]).all(1)
            cuts = np.flatnonzero(np.diff(np.concatenate(([False], deep, [False])).astype(np.int8)))
            regions += [(a + x, a + y + 1, 2 * depth) for x, y in zip(cuts[::2], cuts[1::2]) if y - x >= NEIGHBOURS]
    i, j = np.concatenate(left), np.concatenate(right)
    i, j = np.minimum(i, j), np.maximum(i, j)
    i, j = np.unique(i * n + j) // n, np.unique(i * n + j) % n
    keep = i != j
    keep[keep] = (rows[i[keep], 1:] == rows[j[keep], 1:]).mean(1) >= floor
    return i[keep], j[keep]


def _found(role: str, a: pa.Array, b: pa.Array, alike: pa.Array | None = None,
           place: pa.Array | None = None) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([role] * len(a), pa.string()), a, b, pa.nulls(len(a), pa.float64()) if alike is None else alike,
         pa.nulls(len(a), pa.binary()) if place is None else place], ["role", "a", "b", "alike", "place"])


def _open_regions(rows: np.ndarray, nodes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Regions at either end of a block, which may go on in other blocks: their rows, and a summary of each."""
    n = len(rows)
    member = np.zeros(n, bool)
    head, tail = n, 0
    regions, summaries, sizes = [], [], []
    for depth in DEPTHS:
        head = int((rows[:head, :depth + 1] == rows[0, :depth + 1]).all(1).sum())
        tail = n - int((rows[tail:, :depth + 1] == rows[-1, :depth + 1]).all(1).sum())
        for a, b in {(0, head), (tail, n)}:
            member[a:b] = True
            usual = _usual(rows[a:b, 1:])
            centres = a + _central(rows[a:b, 1:], usual)
            regions.append(rows[a, :depth + 1].tobytes())
            summaries.append(usual.tobytes() + np.concatenate((rows[centres, 1:], nodes[centres]), 1).tobytes())
            sizes.append(float(b - a))
    node, summary = binary_column(nodes[member]), pa.array(summaries, pa.binary())
    yield _found("member", node, node, place=binary_column(rows[member]))
    yield _found("region", summary, summary, pa.array(sizes), pa.array(regions, pa.binary()))


def _candidates(floor: float):
    """Candidate pairs of sorted rows, and what lies at the borders of batches and partitions.

    Besides each "pair" with its estimate there are the first and last rows of a partition ("end"), and the rows
    ("member") and summaries ("region") of regions that may cross a border.  All but pairs have a place and a = b.
    """
    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, nodes = np.zeros((0, HASHES + 1), np.uint8), np.zeros((0, 16), np.uint8)
        first = rows, nodes
        for batch in batches:
            if not batch.num_rows:
                continue
            new = (binary_rows(batch.column("place"), np.uint8, HASHES + 1),
                   binary_rows(batch.column("node"), np.uint8, 16))
            yield from _open_regions(*new)
            if len(first[0]) < NEIGHBOURS:
                first = tuple(np.concatenate((x, y))[:NEIGHBOURS] for x, y in zip(first, new))
            # The last rows before this batch are still neighbours of its first ones.
            rows, nodes = (np.concatenate((x[-NEIGHBOURS:], y)) for x, y in zip((rows, nodes), new))
            if len(rows) < 2:
                continue
            i, j = _region_pairs(rows, floor)
            # Orders rotate the signature, which leaves the share of equal values as it is.
            alike = (rows[i, 1:] == rows[j, 1:]).mean(1)
            yield _found("pair", binary_column(nodes[i]), binary_column(nodes[j]), pa.array(alike))
        for place, node in (first, (rows[-NEIGHBOURS:], nodes[-NEIGHBOURS:])):
            yield _found("end", binary_column(node), binary_column(node), place=binary_column(place))

    return pair


def _choose_centres(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The central members of each whole region, from the summaries of its parts."""
    for batch in batches:
        chosen = []
        for parts in batch.column("parts").to_pylist():
            usual = _usual(np.frombuffer(b"".join(p["a"][:HASHES] for p in parts), np.uint8).reshape(-1, HASHES),
                           np.array([p["alike"] for p in parts]))
            members = np.frombuffer(b"".join(p["a"][HASHES:] for p in parts), np.uint8).reshape(-1, HASHES + 16)
            chosen.append(members[_central(members[:, :HASHES], usual)].tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("region"), pa.array(chosen, pa.binary())], ["region", "centres"])


def _meet_centres(floor: float):
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = binary_rows(batch.column("place"), np.uint8, HASHES + 1)
            node = binary_rows(batch.column("node"), np.uint8, 16)
            centres = binary_rows(batch.column("centres"), np.uint8, CENTRES * (HASHES + 16))
            for centre in np.split(centres, CENTRES, 1):
                alike = (place[:, 1:] == centre[:, :HASHES]).mean(1)
                keep = (alike >= floor) & (node != centre[:, HASHES:]).any(1)
                yield pa.RecordBatch.from_arrays(
                    [binary_column(node[keep]), binary_column(centre[keep, HASHES:]), pa.array(alike[keep])],
                    ["a", "b", "alike"])

    return meet


def _central_pairs(found: DataFrame, floor: float) -> DataFrame:
    """Candidate pairs of the centres of regions that cross borders with all rows of their region."""
    # Neighbours cover smaller regions, and a region in one part has met its centres there.
    regions = (found.where("role = 'region'").groupBy(F.col("place").alias("region"))
               .agg(F.sort_array(F.collect_list(F.struct("a", "alike"))).alias("parts"), F.sum("alike").alias("rows"))
               .where((F.size("parts") > 1) & (F.col("rows") > NEIGHBOURS)).select("region", "parts"))
    centres = staged(regions.mapInArrow(_choose_centres, "region binary, centres binary"), "near-dedup-centres")
    salted = centres.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    members = found.where("role = 'member'").select(
        F.col("a").alias("node"), "place", F.pmod(F.xxhash64("a"), F.lit(SALTS)).cast("int").alias("salt"),
        F.explode(F.array(*[F.substring("place", 1, depth + 1) for depth in DEPTHS])).alias("region"))
    return (members.join(salted, ["region", "salt"]).select("node", "place", "centres")
            .mapInArrow(_meet_centres(floor), "a binary, b binary, alike double")
            .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.max("alike").alias("alike")))


def _as_sets(size: int):
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, at = _sets(batch.column("text"), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array([values[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())],
                ["node", "shingles"])

    return convert


def _confirm(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for k, (x, y) in enumerate(zip(batch.column("shingles_a"), batch.column("shingles_b"))):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate((x, y))
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep[k] = 100 * common >= percent * (len(both) - common)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return compare


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by at least `percent` of their union.

    docs needs doc_id and text; other columns are ignored.  Returns one row per input row: doc_id,
    n_shingles, component_id (smallest doc_id of the group), kept (the row carries that id), and text_key
    with keeper_key (digests of the row's text and of the text that stands for the group).
    A-Z count as a-z.  A text with fewer words than a shingle is one shingle; a null, empty or
    white-space text has none and is linked with nothing.  Equal texts always share a group.
    Rows with a null doc_id are grouped too; a group of such rows alone has a null component_id.
    Shingles are compared as 64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.withColumn("text_key", F.md5("text"))
    marks = staged(docs.mapInArrow(
        _signatures(shingle_words),
        "doc_id long, text_key string, n_shingles long, node binary, signature binary"), "near-dedup-signatures")
    # Equal sets are one node, so that thousands of copies cost one row from here on.
    nodes = marks.where("n_shingles > 0").groupBy("node").agg(
        F.min("signature").alias("signature"),
        F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")).alias("sample"))
    step = HASHES // TREES
    orders = F.array(*[
        F.concat(F.unhex(F.lit(f"{t:02x}")), F.substring("signature", 1 + step * t, HASHES),
                 F.substring("signature", 1, step * t)) for t in range(TREES)])
    forest = nodes.select("node", F.explode(orders).alias("place")).repartitionByRange("place", "node")
    floor = percent / 100 - SLACK
    search = _candidates(floor), "role string, a binary, b binary, alike double, place binary"
    found = staged(
        forest.sortWithinPartitions("place", "node").mapInArrow(*search)
        .groupBy("role", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "place")
        .agg(F.max("alike").alias("alike")), "near-dedup-candidates")
    # Neighbours on either side of a partition border meet here: a few rows of each partition, by order.
    borders = (found.where("role = 'end'").select(F.col("a").alias("node"), "place")
               .repartition(F.substring("place", 1, 1)).sortWithinPartitions("place", "node"))
    across = staged(borders.mapInArrow(*search).where("role = 'pair'"), "near-dedup-borders")
    central = staged(_central_pairs(found, floor), "near-dedup-central")
    pairs = found.where("role = 'pair'").unionByName(across).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "alike").unionByName(central)

    wanted = (pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
              .join(nodes.select("node", "sample"), "node")
              .select("node", F.col("sample.doc_id").alias("doc_id"), F.col("sample.text_key").alias("text_key")))
    same_row = docs["text_key"].eqNullSafe(wanted["text_key"]) & docs["doc_id"].eqNullSafe(wanted["doc_id"])
    sets = staged(docs.join(wanted, same_row).select(wanted["node"], docs["text"])
                  .mapInArrow(_as_sets(shingle_words), "node binary, shingles binary").dropDuplicates(["node"]),
                  "near-dedup-sets")

    def confirmed(candidates: DataFrame) -> DataFrame:
        return (candidates.select("a", "b")
                .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("shingles_a")), "a")
                .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("shingles_b")), "b")
                .mapInArrow(_confirm(percent), "a binary, b binary"))

    # First each set's most similar partner; then only candidates that would still join two groups.
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "alike"))
    best = both.groupBy("a").agg(F.max(F.struct("alike", "b")).alias("best")).select(
        F.least("a", "best.b").alias("a"), F.greatest("a", "best.b").alias("b")).distinct()
    links = staged(confirmed(best), "near-dedup-links")
    groups = components(links)
    root = lambda c: groups.select(F.col("node").alias(c), F.col("root").alias(f"root_{c}"))
    rest = (pairs.join(root("a"), "a", "left").join(root("b"), "b", "left")
            .where(~F.coalesce("root_a", "a").eqNullSafe(F.coalesce("root_b", "b"))))
    groups = components(links.unionByName(staged(confirmed(rest), "near-dedup-links")))

    grouped = nodes.select("node", "sample").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    keepers = grouped.groupBy("root").agg(F.min("sample").alias("keeper"))
    labels = grouped.join(keepers, "root").select("node", "keeper")
    return (marks.withColumn("node", F.when(F.col("n_shingles") > 0, F.col("node"))).join(labels, "node", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("keeper.doc_id"))
                    .alias("component_id"), "text_key",
                    F.when(F.col("node").isNull(), F.col("text_key")).otherwise(F.col("keeper.text_key"))
                    .alias("keeper_key"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """docs without all but one row of each group of near_duplicates; columns stay as they are.

    Rows whose text has no words are in no group; of those with the same doc_id and text, one stays.
    """
    stay = (near_duplicates(docs, shingle_words, percent).where("kept AND text_key <=> keeper_key")
            .select(F.col("doc_id").alias("stay_id"), F.col("text_key").alias("stay_key")).distinct())
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col("doc_id").cast("long").alias("stay_id"), F.md5(F.col("text").cast("string")).alias("stay_key"))
    same = rows["stay_id"].eqNullSafe(stay["stay_id"]) & rows["stay_key"].eqNullSafe(stay["stay_key"])
    return rows.join(stay, same, "left_semi").dropDuplicates(["stay_id", "stay_key"]).select("row.*")
