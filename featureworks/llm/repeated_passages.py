"""Passages that recur across documents, by a sparse suffix array.

Of each text only the suffixes at minimisers are kept: words where the hash of the next ten words is the
lowest of a window.  Two texts that share a passage of the wanted length keep the same suffix in it.  The
suffixes are sorted, once by what follows and once by what goes before, neighbours are compared, and their
matches are extended to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.llm.arrays import binary_column, binary_rows, shingles, slices, text_bytes, word_hashes
from featureworks.llm.tables import staged

GRAM = 10  # words whose hash selects a suffix and leads its sort key


def _suffixes(least_words: int):
    """Two sort keys for every suffix: its first ten words, then a byte for each word after or before them.

    A key reaches as far as a passage of the wanted length can, so suffixes sort by how many words they share.
    """
    window = least_words - GRAM + 1
    reach = np.arange(least_words - GRAM)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, first, _ = word_hashes(*text_bytes(batch.column("text")))
            counts = np.diff(first)
            runs, at = shingles(words, first, GRAM, short=False)
            text = np.repeat(np.arange(len(counts)), np.diff(at))
            if len(runs) >= window:
                views = np.lib.stride_tricks.sliding_window_view(runs, window)
                whole = np.flatnonzero(text[:len(views)] == text[window - 1:])
                low = np.concatenate([views[whole[i:i + 65536]].argmin(1) for i in range(0, len(whole), 65536)]) \
                    if len(whole) else whole
                chosen = np.unique(whole + low)
            else:
                chosen = np.zeros(0, np.int64)
            text = text[chosen]
            word = first[text] + chosen - at[text]
            place = np.zeros((2, len(word), 1 + 8 + len(reach)), np.uint8)
            place[:, :, 1:9] = np.ascontiguousarray(runs[chosen].astype(">u8")).view(np.uint8).reshape(-1, 8)
            letters = (words >> np.uint64(56)).astype(np.uint8)
            for direction, near in enumerate((word[:, None] + GRAM + reach, word[:, None] - 1 - reach)):
                same = (near >= first[text][:, None]) & (near < first[text + 1][:, None])
                place[direction, :, 0] = direction
                place[direction, :, 9:] = np.where(same, letters[np.where(same, near, 0)], 0) if len(word) else 0
            key = batch.column("text_key").take(pa.array(text))
            for direction in (0, 1):
                yield pa.RecordBatch.from_arrays(
                    [binary_column(place[direction]), key, pa.array((word - first[text]).astype(np.int32))],
                    ["place", "text_key", "word"])

    return select


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of sorted suffixes with the same first words: each with the nearest ones of other texts.

    Pairs have no place.  Rows with a place are the first and last ones of the partition, whose neighbours may
    lie in another.
    """
    def pairs(i, j):
        same = (place[i, :9] == place[j, :9]).all(1)
        i, j = i[same], j[same]
        return pa.RecordBatch.from_arrays(
            [pa.nulls(len(i), pa.binary()), binary_column(key[i]), binary_column(key[j]), pa.array(word[i] - word[j])], names)

    def ends(rows):
        return pa.RecordBatch.from_arrays(
            [binary_column(place[rows]), binary_column(key[rows]), pa.nulls(len(place[rows]), pa.binary()),
             pa.array(word[rows])], names)

    names = ["place", "a", "b", "shift"]
    place = key = word = None
    for batch in batches:
        if not batch.num_rows:
            continue
        width = len(batch.column("place")[0].as_py())
        new = (binary_rows(batch.column("place"), np.uint8, width), binary_rows(batch.column("text_key"), np.uint8, 16),
               batch.column("word").to_numpy().astype(np.int64))
        opening = place is None
        old = 0 if opening else len(word)
        place, key, word = new if opening else (np.concatenate(x) for x in zip((place, key, word), new))
        # Equal texts have equal suffixes, which count once.
        other_text = np.concatenate(([True], (key[1:] != key[:-1]).any(1)))
        fresh = other_text.copy()
        fresh[1:] |= (word[1:] != word[:-1]) | (place[1:] != place[:-1]).any(1)
        place, key, word, other_text = place[fresh], key[fresh], word[fresh], other_text[fresh]
        starts, run = np.flatnonzero(other_text), np.cumsum(other_text) - 1
        rows = np.arange(len(word))
        before = starts[run] - 1
        known = (rows >= old) & (before >= 0)
        yield pairs(rows[known], before[known])
        after = np.append(starts, 0)[run + 1]
        known = (after >= old) & (after > rows + 1)
        yield pairs(after[known], rows[known])
        if opening:
            yield ends(slice(0, after[0] + 1 if after[0] else None))
        last = max(starts[-1] - 1, 0)
        place, key, word = place[last:], key[last:], word[last:]
    if place is not None:
        yield ends(slice(None))


def _extend(least_words: int):
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches, column="text_a"), column="text_b"):
            sides = [word_hashes(*text_bytes(batch.column(c)))[:2] for c in ("text_a", "text_b")]
            keys, starts, ends = [], [], []
            for row, shifts in enumerate(batch.column("shifts").to_pylist()):
                a, b = (words[first[row]:first[row + 1]] for words, first in sides)
                for shift in shifts:
                    # Word i of the first text lies over word i - shift of the second.
                    lo, hi = max(0, shift), min(len(a), len(b) + shift)
                    equal = np.concatenate(([False], a[lo:hi] == b[lo - shift:hi - shift], [False]))
                    edges = np.flatnonzero(equal[1:] != equal[:-1])
                    for x, y in zip(edges[::2] + lo, edges[1::2] + lo):
                        if y - x >= least_words:
                            keys += [(row, "a"), (row, "b")]
                            starts += [x, x - shift]
                            ends += [y, y - shift]
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch.column(c)[row].as_py() for row, c in keys], pa.binary()),
                 pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], ["text_key", "start_word", "end_word"])

    return extend


def repeated_passages(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """(doc_id, start_word, end_word) of every passage of `least_words` or more that another row has too.

    docs needs doc_id and text; other columns are ignored.  Words are counted from 0 and end_word is
    exclusive; overlapping passages of a document are one.  A-Z count as a-z.  Null, empty and shorter texts
    have no passages.  In a text that occurs in several rows, all of it is one passage.  Repeats within a single
    text do not count.
    """
    if least_words < 2 * GRAM:
        raise ValueError(f"passages need at least {2 * GRAM} words")
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text")).where(F.length("text") > 0)
    docs = docs.withColumn("text_key", F.unhex(F.md5("text")))
    suffixes = (docs.select("text_key", "text")
                .mapInArrow(_suffixes(least_words), "place binary, text_key binary, word int")
                .repartitionByRange("place", "text_key", "word").sortWithinPartitions("place", "text_key", "word"))
    search = (_neighbours, "place binary, a binary, b binary, shift long")
    found = staged(suffixes.mapInArrow(*search), "passage-neighbours")
    # Neighbours on either side of a partition border meet here: a few rows of each partition, by direction.
    borders = (found.where("place IS NOT NULL").select("place", F.col("a").alias("text_key"), F.col("shift").alias("word"))
               .repartition(F.substring("place", 1, 1)).sortWithinPartitions("place", "text_key", "word"))
    swap = F.col("a") > F.col("b")
    pairs = staged(
        found.unionByName(borders.mapInArrow(*search)).where("place IS NULL")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
                F.when(swap, -F.col("shift")).otherwise(F.col("shift")).alias("shift"))
        .groupBy("a", "b").agg(F.collect_set("shift").alias("shifts")), "passage-pairs")

    copies = staged(docs.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("rows")),
                    "passage-texts")
    wanted = pairs.select(F.col("a").alias("text_key")).union(pairs.select("b")).distinct().join(copies, "text_key")
    same_row = (docs["text_key"] == wanted["text_key"]) & docs["doc_id"].eqNullSafe(wanted["doc_id"])
    texts = staged(docs.join(wanted, same_row).select(docs["text_key"], docs["text"]).dropDuplicates(["text_key"]),
                   "passage-sources")
    side = lambda c: texts.select(F.col("text_key").alias(c), F.col("text").alias(f"text_{c}"))
    spans = (pairs.join(side("a"), "a").join(side("b"), "b")
             .mapInArrow(_extend(least_words), "text_key binary, start_word long, end_word long"))
    length = F.size(F.expr(r"regexp_extract_all(text, '[^\\x20\\x09-\\x0D]+', 0)")).cast("long")
    whole = (docs.join(copies.where("rows > 1").select("text_key"), "text_key", "left_semi")
             .select("text_key", F.lit(0).cast("long").alias("start_word"), length.alias("end_word"))
             .where(F.col("end_word") >= least_words))
    span = F.struct("start_word", "end_word")
    joined = F.expr("""aggregate(array_sort(spans), cast(array() as array<struct<start_word: bigint, end_word: bigint>>),
        (done, x) -> if(size(done) > 0 and element_at(done, -1).end_word >= x.start_word,
            concat(slice(done, 1, size(done) - 1), array(named_struct(
                'start_word', element_at(done, -1).start_word,
                'end_word', greatest(element_at(done, -1).end_word, x.end_word)))),
            concat(done, array(x))))""")
    passages = (spans.unionByName(whole).groupBy("text_key").agg(F.collect_set(span).alias("spans"))
                .select("text_key", F.explode(joined).alias("span")))
    return docs.select("doc_id", "text_key").join(passages, "text_key").select("doc_id", "span.*")
