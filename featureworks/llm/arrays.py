"""Arrow text columns as NumPy arrays: words, word hashes and shingles of a whole batch at once.

Words are maximal runs of bytes other than ASCII white space (0x20, 0x09-0x0D), which
UTF-8 never uses inside other characters.  A word stands as a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 16  # bytes hashed at a time, so that temporary arrays stay in the CPU cache
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, start: int = 1) -> np.ndarray:
    """n fixed odd 64-bit multipliers."""
    return mix(np.arange(start, start + n, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)


SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_CASED = np.where(SPACE, np.uint64(0), seeds(256))
_FOLDED = _CASED.copy()
_FOLDED[65:91] = _FOLDED[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate(([np.uint64(1)], np.cumprod(np.full(n - 1, base, np.uint64))))


_UP = _powers(_BASE, 2 * BLOCK)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), 2 * BLOCK)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts (null: empty)."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], limit: int = 1 << 21,
           column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most `limit` bytes of text, or a single text."""
    for batch in batches:
        _, at = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(at, at[start] + limit, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def word_hashes(data: np.ndarray, at: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word, first word of each text (one more than texts), and byte where each word starts.

    fold: A-Z count as a-z.
    """
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = at[:-1][at[:-1] < len(data)]
    begins[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, at)
    table = _FOLDED if fold else _CASED
    out = np.empty(len(starts), np.uint64)
    lo = 0
    while lo < len(starts):
        hi = max(lo + 1, int(np.searchsorted(starts, starts[lo] + BLOCK)))
        end = starts[hi] if hi < len(starts) else len(data)
        part = table[data[starts[lo]:end]]
        up, down = (_UP, _DOWN) if len(part) <= len(_UP) else (
            _powers(_BASE, len(part)), _powers(pow(_BASE, -1, 1 << 64), len(part)))
        own = starts[lo:hi] - starts[lo]
        out[lo:hi] = np.add.reduceat(part * up[:len(part)], own) * down[own]
        lo = hi
    return mix(out), first, starts


def shingles(words: np.ndarray, first: np.ndarray, size: int,
             short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `size` words inside a text, in order, and where each text's runs start.

    short: a text with fewer words gives one run of all its words; a text without words gives none.
    """
    counts = np.diff(first)
    runs = np.maximum(counts - size + 1, 0)
    n = len(words) - size + 1
    if n > 0:
        value = words[:n].copy()
        for k in range(1, size):
            value = value * np.uint64(_BASE) + words[k:k + n]
        owner = np.repeat(np.arange(len(counts)), counts)
        value = mix(value[owner[:n] == owner[size - 1:]])
    else:
        value = np.zeros(0, np.uint64)
    if short and ((counts > 0) & (counts < size)).any():
        few = np.flatnonzero((counts > 0) & (counts < size))
        whole = counts[few].astype(np.uint64)
        for k in range(size - 1):
            live = counts[few] > k
            whole[live] = whole[live] * np.uint64(_BASE) + words[first[few[live]] + k]
        value = np.insert(value, np.concatenate(([0], np.cumsum(runs)))[few], mix(whole))
        runs[few] = 1
    return value, np.concatenate(([0], np.cumsum(runs)))


def distinct(values: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each text."""
    parts = [np.unique(values[a:b]) for a, b in zip(at[:-1], at[1:])]
    return (np.concatenate(parts) if parts else values[:0],
            np.concatenate(([0], np.cumsum([len(p) for p in parts], dtype=np.int64))).astype(np.int64))


def binary_column(rows: np.ndarray) -> pa.Array:
    """One binary value per row of a two-dimensional array."""
    width = rows.shape[1] * rows.itemsize
    at = np.arange(0, (len(rows) + 1) * width, width or 1, dtype=np.int32)[:len(rows) + 1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [
        None, pa.py_buffer(at.tobytes()), pa.py_buffer(np.ascontiguousarray(rows).tobytes())])


def binary_rows(column: pa.Array, kind, width: int) -> np.ndarray:
    """The reverse of binary_column: rows of `width` items each."""
    if not len(column):
        return np.zeros((0, width), kind)
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), width)
