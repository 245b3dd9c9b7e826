"""Benchmark passages inside documents, found by MinHash and confirmed by exact containment.

A short test item shares little with a long document as a whole, so items are partitioned by
size, and each size class is searched in windows of the documents that are little longer than
its items.  A window whose MinHash values meet an item's is a candidate.  Items of a few shingles, which
share too little with any window, are looked up by their shingles instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.llm.arrays import distinct, mix, seeds, shingles, slices, text_bytes, word_hashes

HASHES = 48         # MinHash values; a window sharing 0.25 of its union with an item is missed once in a million
SMALLEST = 8        # half the size of the smallest class; classes double from there
FILTER_BITS = 22    # of the table that answers most look-ups


class _Index:
    """MinHash values of one block of items, by size class, and shingles of the items too small for a class."""

    def __init__(self, ids: list, sets: list[np.ndarray], percent: int):
        self.ids, self.sets = ids, sets
        self.multipliers = seeds(HASHES, 2000)
        sizes = np.array([len(s) for s in sets])
        half = SMALLEST * 2 ** np.maximum(0, np.ceil(np.log2(sizes / (2 * SMALLEST)))).astype(int)
        self.classes = {}
        # A text that lacks all of these shingles of an item lacks too many of them.
        spare = (100 - percent) * sizes // 100
        few = sorted((shingle, i) for i in np.flatnonzero(sizes < SMALLEST) for shingle in sets[i][:spare[i] + 1])
        self.few = np.array([shingle for shingle, _ in few], np.uint64), np.array([i for _, i in few], np.int64)
        self.few_seen = np.zeros(1 << FILTER_BITS, bool)
        self.few_seen[self.few[0] >> np.uint64(64 - FILTER_BITS)] = True
        for h in np.unique(half[sizes >= SMALLEST]):
            members = np.flatnonzero((half == h) & (sizes >= SMALLEST))
            low = np.array([[(sets[i] * m).min() for m in self.multipliers] for i in members], np.uint64)
            keys = mix(low + np.arange(HASHES, dtype=np.uint64)).ravel()
            order = np.argsort(keys, kind="stable")
            seen = np.zeros(1 << FILTER_BITS, bool)
            seen[keys >> np.uint64(64 - FILTER_BITS)] = True
            self.classes[int(h)] = keys[order], np.repeat(members, HASHES)[order], seen

    def candidates(self, values: np.ndarray, at: np.ndarray) -> set[tuple[int, int]]:
        """(text, item) pairs of which a window and the item share a MinHash value, or the text a small item's shingle."""
        texts = np.flatnonzero(np.diff(at))
        found: set[tuple[int, int]] = set()
        keys, items = self.few
        places = np.flatnonzero(self.few_seen[values >> np.uint64(64 - FILTER_BITS)])
        lows, highs = (np.searchsorted(keys, values[places], side) for side in ("left", "right"))
        for text, a, b in zip(np.searchsorted(at, places, "right") - 1, lows, highs):
            found.update((int(text), int(i)) for i in items[a:b])
        if not len(texts) or not self.classes:
            return found
        counts = -(-np.diff(at)[texts] // SMALLEST)
        first = np.concatenate(([0], np.cumsum(counts)))
        inside = np.arange(first[-1]) - np.repeat(first[:-1], counts)
        blocks = np.repeat(at[texts], counts) + SMALLEST * inside
        for k, m in enumerate(self.multipliers):
            low, owner, n, size = np.minimum.reduceat(values * m, blocks), np.repeat(texts, counts), counts, SMALLEST
            while True:
                if size in self.classes:
                    # An item of this class fits into three blocks in a row.
                    keys, items, seen = self.classes[size]
                    window = low.copy()
                    for step in (1, 2):
                        if len(low) > step:
                            near = owner[step:] == owner[:-step]
                            window[:-step][near] = np.minimum(window[:-step][near], low[step:][near])
                    window = mix(window + np.uint64(k))
                    for w in np.flatnonzero(seen[window >> np.uint64(64 - FILTER_BITS)]):
                        a, b = np.searchsorted(keys, window[w], "left"), np.searchsorted(keys, window[w], "right")
                        found.update((int(owner[w]), int(i)) for i in items[a:b])
                if size >= max(self.classes):
                    break
                starts = _every_other(np.concatenate(([0], np.cumsum(n))))
                low, owner, n, size = np.minimum.reduceat(low, starts), owner[starts], -(-n // 2), 2 * size
        return found


def _every_other(at: np.ndarray) -> np.ndarray:
    """Even positions counted from each start in `at`."""
    places = np.arange(at[-1])
    return places[(places - np.repeat(at[:-1], np.diff(at))) & 1 == 0]


def _hits(batch: pa.RecordBatch, index: _Index, shingle_words: int, percent: int) -> list[tuple[int, int, float]]:
    """(row, item, share of the item's shingles) of every item that a text of the batch contains."""
    words, first, _ = word_hashes(*text_bytes(batch.column("text")))
    values, at = shingles(words, first, shingle_words)
    out, full, of = [], values, -1
    for text, item in sorted(index.candidates(values, at)):
        if text != of:
            full, of = np.unique(values[at[text]:at[text + 1]]), text
        wanted = index.sets[item]
        place = np.minimum(np.searchsorted(full, wanted), len(full) - 1)
        common = int((full[place] == wanted).sum())
        if 100 * common >= percent * len(wanted):
            out.append((text, item, common / len(wanted)))
    return out


def _find(*how):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = how[0]
        for batch in slices(batches):
            hits = _hits(batch, *how)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array([t for t, _, _ in hits], pa.int64())),
                 pa.array([index.ids[i] for _, i, _ in hits], pa.int64()),
                 pa.array([share for _, _, share in hits], pa.float64())], ["doc_id", "item_id", "containment"])

    return find


def _remove(*how):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            clean = np.ones(batch.num_rows, bool)
            clean[[t for t, _, _ in _hits(batch, *how)]] = False
            yield batch.filter(pa.array(clean))

    return remove


def _blocks(items: DataFrame, shingle_words: int, percent: int, size: int) -> Iterator[_Index]:
    """Indexes of at most `size` items each, of those that have a shingle."""
    rows = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator()
    while block := list(islice(rows, size)):
        words, first, _ = word_hashes(*text_bytes(pa.array([text for _, text in block], pa.large_string())))
        values, at = distinct(*shingles(words, first, shingle_words, short=False))
        full = np.flatnonzero(np.diff(at))
        if len(full):
            yield _Index([block[i][0] for i in full], [values[at[i]:at[i + 1]] for i in full], percent)


def contained_items(docs: DataFrame, items: DataFrame, shingle_words: int = 5, percent: int = 80,
                    block_items: int = 20_000) -> DataFrame:
    """(doc_id, item_id, containment) where a document holds `percent` or more of an item's word shingles.

    docs needs doc_id and text, items item_id and text; other columns are ignored.  A-Z count as a-z.
    Items with fewer words than a shingle, null and empty texts match nothing.  Repeated documents or
    items are each reported.  The item set is searched in blocks of at most `block_items` items, which
    is what the driver and each task hold at a time; every document is searched for every block.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, containment double"
    found = [docs.mapInArrow(_find(index, shingle_words, percent), schema)
             for index in _blocks(items, shingle_words, percent, block_items)]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)


def drop_contaminated(docs: DataFrame, items: DataFrame, shingle_words: int = 5, percent: int = 80,
                      block_items: int = 20_000) -> DataFrame:
    """docs without the rows that contained_items reports; columns stay as they are."""
    for index in _blocks(items, shingle_words, percent, block_items):
        docs = docs.mapInArrow(_remove(index, shingle_words, percent), docs.schema)
    return docs
