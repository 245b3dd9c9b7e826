"""How the tokens of two tokenizers lie over each other, text by text.

The token ends of both are merged along a merge path: binary searches on its diagonals cut the merged order
into pieces of equal length, each piece finds its own overlaps, and a pair of equal ends that falls on
two pieces is stitched together.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.llm.arrays import slices
from featureworks.llm.tables import staged
from featureworks.llm.tokenizers import MARK, Memory, splits_at_spaces

PIECE = 1 << 16  # ends merged at a time
SLICE = 1 << 21  # bytes of text whose id pairs are counted together
# Neither tokenizer joins a space to what stands before it, unless that is white space too.
_CUT = re.compile(rf"(?<=[^\s{MARK}]) ")
_SPACED = re.compile(rf"[ {MARK}]|\s\Z")
# How byte-level vocabularies cut a text into words before they merge bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ROW = 200        # parts encoded in one call


def merge_path(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Where each piece of the merged order of two sorted arrays starts in a and in b, and both lengths last.

    Every piece but the last takes `piece` items.  Of equal items, that of a comes first.
    """
    diagonal = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        first = a[middle] <= b[diagonal[open_] - middle - 1]
        low[open_[first]] = middle[first] + 1
        high[open_[~first]] = middle[~first]
    return low, diagonal - low


def overlaps(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All overlapping pairs of tokens, given by index, of two rows of tokens that cover the same bytes.

    a and b are the tokens' ends, each greater than the one before.  The third array tells where both end.
    """
    at_a, at_b = merge_path(a, b, piece)
    out, last = [], None
    for i, i_end, j, j_end in zip(at_a[:-1], at_a[1:], at_b[:-1], at_b[1:]):
        own, other = a[i:i_end], b[j:j_end]
        ends = np.concatenate((own, other))
        ends.sort(kind="stable")
        ends = ends[np.append(True, ends[1:] != ends[:-1])]
        left, right = np.searchsorted(own, ends), np.searchsorted(other, ends)
        both = (np.append(own, -1)[left] == ends) & (np.append(other, -1)[right] == ends)
        if ends[0] == last:
            # Equal ends on two pieces: the earlier piece has the pair already.
            out[-1][2][-1] = True
            left, right, both = left[1:], right[1:], both[1:]
        last = ends[-1]
        out.append((left + i, right + j, both))
        if not len(both):
            out.pop()
    if not out:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    return tuple(np.concatenate(x) for x in zip(*out))


def _byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Pair:
    """Both tokenizers, with the ids of the parts of texts met lately."""

    def __init__(self, a: bytes, b: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_buffer(a), SentencePieceProcessor(model_proto=b)
        self.a.encode_special_tokens = True  # their strings inside a text are plain text
        self.a.no_truncation()
        self.a.no_padding()
        byte = _byte_characters()
        names = self.a.get_vocab()
        surface_a = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            surface_a[i] = bytes(byte[c] for c in name) if all(c in byte for c in name) else name.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        surface_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(MARK, " ").encode()
                     for i, p in enumerate(pieces)]
        self.surfaces = surface_a, surface_b
        self.sizes = [np.array([len(s) for s in surface], np.int64) for surface in self.surfaces]
        # How a token is written in a list of groups, inside and at the end of its side of a group.
        written = np.array([f"{i}{end}" for n, ends in ((len(surface_a), ",|"), (len(surface_b), ",;"))
                            for i in range(n) for end in ends], "S")
        self.written = written.view(np.uint8).reshape(len(written), -1)  # short ones end in zeros
        self.cut = splits_at_spaces(pieces)
        self.space = self.b.piece_to_id(MARK)
        self.leading = [np.array([s[:1] == b" " for s in surface]) for surface in self.surfaces]
        self.changed: set[str] = set()
        self.memory = Memory(self._encode)
        self.quick = _same_by_ranks(json.loads(a), surface_a)

    def _both(self, text: str) -> tuple[np.ndarray, np.ndarray, bool]:
        """Ids of a text by A, to which a space is added, and by B, and whether both spell it."""
        if self.quick and text.isascii():
            a = np.array(self.quick.encode_ordinary(" " + text), np.int32)
        else:
            a = np.array(self.a.encode(" " + text, add_special_tokens=False).ids, np.int32)
        # An empty part is a space at the end of a text.
        b = np.array(self.b.encode(text) if text else [self.space], np.int32)
        return a, b, self._spelt(0, a) == self._spelt(1, b) == b" " + text.encode()

    def _spelt(self, side: int, ids: np.ndarray) -> bytes:
        return b"".join(map(self.surfaces[side].__getitem__, ids.tolist()))

    def _encode(self, parts: list[str]) -> list[bytes]:
        """Ids of each part: those of A, then those of B, which follow on A's vocabulary."""
        known = {}
        plain = [p for p in parts if p and not _SPACED.search(p)] if self.cut else []
        # Many short calls are slow, so plain parts are encoded in rows and cut at the tokens that start with a space.
        plain.sort(key=str.isascii)
        for i in range(0, len(plain), ROW):
            row = plain[i:i + ROW]
            a, b, same = self._both(" ".join(row))
            cuts = [np.append(np.flatnonzero(lead[ids]), len(ids)).tolist() for lead, ids in zip(self.leading, (a, b))]
            if same and len(cuts[0]) == len(cuts[1]) == len(row) + 1:
                a, b = a.tobytes(), (b + len(self.surfaces[0])).tobytes()
                for part, i_a, j_a, i_b, j_b in zip(row, cuts[0], cuts[0][1:], cuts[1], cuts[1][1:]):
                    known[part] = a[4 * i_a:4 * j_a] + b[4 * i_b:4 * j_b]
        for part in parts:
            if part not in known:
                a, b, same = self._both(part)
                known[part] = a.tobytes() + (b + len(self.surfaces[0])).tobytes()
                if not same:
                    self.changed.add(part)
        return [known[p] for p in parts]

    def _parts(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The parts of all texts, which are encoded one by one, and how many each text has."""
        texts = pc.fill_null(texts, "")
        if not self.cut:
            return texts, np.ones(len(texts), np.int64)
        parts = pc.split_pattern(texts, " ")
        # Where a space follows another space, white space or a literal mark, it stays with that.
        kept = np.flatnonzero(pc.match_substring_regex(texts, rf"(^|[\s\pZ\x0b\x1c-\x1f\x85{MARK}]) "))
        if len(kept):
            cut = pa.array([_CUT.split(t) for t in texts.take(pa.array(kept)).to_pylist()], parts.type)
            place = np.arange(len(texts))
            place[kept] = len(texts) + np.arange(len(kept))
            parts = pa.concat_arrays([parts, cut]).take(pa.array(place))
        return parts.flatten(), pc.list_value_length(parts).to_numpy()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids by A and by B of all texts, and where each text's begin; none where either loses bytes of the text."""
        parts, counts = self._parts(texts)
        parts = pc.dictionary_encode(parts)
        place, words = parts.indices.to_numpy(), parts.dictionary.to_pylist()
        known = self.memory.learn(words)
        ids = [known[w] for w in words]
        sizes, ids = np.array([len(x) // 4 for x in ids], np.int32), np.frombuffer(b"".join(ids), np.int32)
        used = np.repeat(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) > 0, counts)
        if self.changed:
            odd = np.array([w in self.changed for w in words])[place]
            for i in np.unique(np.repeat(np.arange(len(texts)), counts)[odd]).tolist():
                if not self._both(texts[i].as_py() or "")[2]:
                    used[counts[:i].sum():counts[:i + 1].sum()] = False
        take = np.where(used, sizes[place], 0)
        ends = np.cumsum(take)
        shift = (_first(sizes)[place] - ends + take).astype(np.int32)
        ids = ids[np.arange(ends[-1] if len(ends) else 0, dtype=np.int32) + np.repeat(shift, take)]
        at = np.append(0, ends)[_first(counts)]
        of_b = ids >= len(self.surfaces[0])
        first_b = _first(of_b)[at]
        return ids[~of_b], ids[of_b] - len(self.surfaces[0]), at - first_b, first_b


def _same_by_ranks(file: dict, surfaces: list[bytes]):
    """A faster encoder with the same merges, or None where the file asks for more than merges in id order."""
    from tiktoken import Encoding

    plain = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
    model, special = file["model"], {t["id"] for t in file["added_tokens"]}
    merged = [m.replace(" ", "") if isinstance(m, str) else "".join(m) for m in model["merges"]]
    if (file["normalizer"] or file["pre_tokenizer"] != plain or model.get("ignore_merges") or model["dropout"]
            or [model["vocab"].get(m) for m in merged] != list(range(256, 256 + len(merged)))):
        return None
    return Encoding("merges", pat_str=WORDS, special_tokens={},
                    mergeable_ranks={s: i for i, s in enumerate(surfaces) if i not in special})


@lru_cache(maxsize=2)
def _pair(a: bytes, b: bytes) -> Pair:
    return Pair(a, b)


def _first(values: np.ndarray) -> np.ndarray:
    """Running total before each value, and the total last."""
    return np.concatenate(([0], np.cumsum(values)))


def _lists(values: np.ndarray, at: np.ndarray, kind) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values, kind))


def _align(model_a: bytes, model_b: bytes, schema: pa.Schema):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(model_a, model_b)
        part = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches, SLICE)):
            a, b, first_a, first_b = pair.encode(batch.column("text"))
            # Both cover the same bytes of every text, so the ends of all texts can be merged in one go.
            ends_a, ends_b = np.cumsum(pair.sizes[0][a]), np.cumsum(pair.sizes[1][b])
            left, right, both = overlaps(ends_a, ends_b)
            links = np.searchsorted(left, first_a)
            groups = _first(both)[links]

            shared_a, shared_b = left[both], right[both]      # the last tokens of each group
            last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
            last_a[shared_a] = last_b[shared_b] = 1
            written = np.empty(len(a) + len(b), np.int32)
            before_b, upto_a = np.append(0, shared_b + 1), shared_a + 1
            written[np.arange(len(a)) + before_b[np.cumsum(last_a) - last_a]] = 2 * a + last_a
            written[np.arange(len(b)) + upto_a[np.cumsum(last_b) - last_b]] = 2 * (b + len(pair.surfaces[0])) + last_b
            written = pair.written[written]
            shown = written > 0
            at = _first(shown.sum(axis=1))[first_a + first_b]
            written = written[shown].tobytes()
            digests = [hashlib.sha256(written[i:j - 1]).hexdigest() if i < j else "" for i, j in zip(at[:-1], at[1:])]

            # One sort by pair and text gives the distinct pairs, the texts of each, and how often each text has it.
            width, n_texts = len(pair.surfaces[1]), batch.num_rows
            key = (a[left] * np.int64(width) + b[right]) * n_texts + np.repeat(np.arange(n_texts), np.diff(links))
            key.sort()
            start = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
            times = np.diff(np.append(start, len(key)))
            pairs, text = np.divmod(key[start], n_texts)
            new = np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)]
            place, pairs = np.cumsum(new) - 1, pairs[new]
            texts = np.bincount(place, minlength=len(pairs))
            by_text = np.argsort(text.astype(np.uint16) if n_texts <= 1 << 16 else text, kind="stable")
            place, times = place[by_text], times[by_text]
            at = _first(np.bincount(text, minlength=n_texts))

            def rows(**columns) -> pa.RecordBatch:
                n = len(next(iter(columns.values())))
                return pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, part + number))
                     if f.name == "slice" else columns.get(f.name, pa.nulls(n, f.type)) for f in schema], schema=schema)

            yield rows(doc_id=batch.column("doc_id"), n_a=pa.array(np.diff(first_a)), n_b=pa.array(np.diff(first_b)),
                       n_groups=pa.array(np.diff(groups)), n_links=pa.array(np.diff(links)),
                       groups_sha256=pa.array(digests, pa.string()), places=_lists(place, at, pa.int32()),
                       times=_lists(times, at, pa.int32()))
            if len(pairs):
                whole = np.array([0, len(pairs)])
                yield rows(pairs=_lists((pairs // width << 32) | pairs % width, whole, pa.int64()),
                           texts=_lists(texts, whole, pa.int32()))

    return align


def _weigh(schema: pa.Schema):
    """Add up the counts of the pairs that each text of a slice holds."""
    def weigh(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        place = pairs.column("place").to_numpy()
        count = np.zeros(len(place), np.int64)
        best = np.zeros(len(place), np.int64)
        count[place], best[place] = pairs.column("count"), pairs.column("best")
        places = texts.column("places").combine_chunks()
        times = texts.column("times").combine_chunks().flatten().to_numpy()
        at = _first(places.value_lengths().to_numpy())
        held = places.flatten().to_numpy()
        totals = {"n_best": np.diff(_first(best[held] * times)[at]), "count_sum": np.diff(_first(count[held] * times)[at])}
        return pa.Table.from_arrays([pa.array(totals[f.name], f.type) if f.name in totals else texts.column(f.name)
                                     for f in schema], schema=schema)

    return weigh


def align_tokens(docs: DataFrame, byte_level_path: str, sentencepiece_path: str) -> DataFrame:
    """Alignment of the tokens of a byte-level `.json` file (A) and a SentencePiece `.model` file (B).

    docs needs doc_id and text; other columns are ignored.  A encodes a space and the text, B the text, to which it
    adds a space itself; no special tokens are added, and their strings inside a text are plain text.  Tokens of
    A and B are linked where they share a byte.  Where both end at the same byte, a group ends.

    Returns per document: doc_id, n_a and n_b (tokens), n_groups, n_links, groups_sha256 (digest of the groups,
    written as `a1,a2|b1;a3|b2,b3` in ids), n_best and count_sum.  A pair of ids counts once for every document that
    links it; repeated rows are documents of their own.  count_sum adds up these counts over all links of the
    document, and n_best counts the links whose pair no other pair with the same A id exceeds.

    A text that is null or empty, or of which either tokenizer loses bytes, has no tokens: all numbers are 0 and
    groups_sha256 is empty.
    """
    with open(byte_level_path, "rb") as a, open(sentencepiece_path, "rb") as b:
        models = a.read(), b.read()
    kind = docs.schema["doc_id"].dataType.simpleString()
    measures = "n_a long, n_b long, n_groups long, n_links long"
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    wanted = f"slice long, doc_id {kind}, {measures}, groups_sha256 string, places array<int>, times array<int>, " \
             "pairs array<long>, texts array<int>"
    result = f"doc_id {kind}, {measures}, n_best long, count_sum long, groups_sha256 string"
    # Encoding is the costly part, and slices must not change once their pairs are counted.
    rows = staged(docs.mapInArrow(_align(*models, _arrow(wanted)), wanted), "token-alignment")

    texts = rows.where("pairs IS NULL").drop("pairs")
    pairs = rows.where("pairs IS NOT NULL").select("slice", "texts", F.posexplode("pairs").alias("place", "pair"))
    counts = (pairs.groupBy("pair").agg(F.sum(F.get("texts", F.col("place"))).alias("count"))
              .withColumn("a", F.shiftright("pair", 32)))
    # One row per id of A, so never more than its vocabulary.
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    counts = counts.join(F.broadcast(highest), "a").select(
        "pair", "count", (F.col("count") == F.col("highest")).cast("long").alias("best"))
    weights = pairs.select(F.col("slice").alias("of"), "place", "pair").join(counts, "pair").drop("pair")
    return (texts.groupBy("slice").cogroup(weights.groupBy("of"))
            .applyInArrow(_weigh(_arrow(result)), result))


def _arrow(schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))
