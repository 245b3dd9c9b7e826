"""SentencePiece models run by the Tokenizers library.

The model file is parsed, and its normaliser, space mark, scores or merges and byte fallback are
rebuilt as a Tokenizers pipeline.  Every distinct part of a text that a worker meets is encoded by both
libraries; where they differ, the ids of SentencePiece stand and the difference is counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.llm.arrays import slices
from featureworks.llm.tokenizers import MARK, Memory, parts, splits_at_spaces

UNKNOWN, CONTROL, BYTE = 2, 3, 6  # piece types in the model file


def _model(data: bytes):
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(data)
    return model


def build_tokenizer(data: bytes):
    """A Tokenizers pipeline with the ids of the SentencePiece model in `data` (unigram or BPE)."""
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers

    model = _model(data)
    pieces = [(p.piece, p.score) for p in model.pieces]
    fallback = any(p.type == BYTE for p in model.pieces)
    unknown = next((i for i, p in enumerate(model.pieces) if p.type == UNKNOWN), None)
    if model.trainer_spec.model_type == model.trainer_spec.UNIGRAM:
        core = models.Unigram(pieces, unk_id=unknown, byte_fallback=fallback)
    elif model.trainer_spec.model_type == model.trainer_spec.BPE:
        plain = {p.piece: i for i, p in enumerate(model.pieces) if p.type not in (UNKNOWN, CONTROL, BYTE)}
        # A piece may arise from any two shorter pieces; pieces with higher scores are merged first.
        merges = sorted((-pieces[i][1], plain[p[:k]], plain[p[k:]]) for p, i in plain.items()
                        for k in range(1, len(p)) if p[:k] in plain and p[k:] in plain)
        core = models.BPE({p: i for i, (p, _) in enumerate(pieces)},
                          [(pieces[a][0], pieces[b][0]) for _, a, b in merges],
                          unk_token=pieces[unknown][0] if unknown is not None else None,
                          fuse_unk=True, byte_fallback=fallback)
    else:
        raise ValueError("only unigram and BPE models are supported")
    steps = []
    if model.normalizer_spec.precompiled_charsmap:
        steps.append(normalizers.Precompiled(model.normalizer_spec.precompiled_charsmap))
    if model.normalizer_spec.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.normalizer_spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(MARK))
    tokenizer = Tokenizer(core)
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()])
    return tokenizer


class Codec:
    """Encodes and decodes texts, remembering the parts that it has met."""

    def __init__(self, data: bytes):
        from sentencepiece import SentencePieceProcessor

        self.own, self.other = build_tokenizer(data), SentencePieceProcessor(model_proto=data)
        model = _model(data)
        self.cut = (splits_at_spaces([p.piece for p in model.pieces]) and model.normalizer_spec.add_dummy_prefix
                    and not model.normalizer_spec.remove_extra_whitespaces)
        self.lead = model.normalizer_spec.add_dummy_prefix
        self.surface = [
            bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else b"" if p.type == CONTROL
            else " ⁇ ".encode() if p.type == UNKNOWN else p.piece.replace(MARK, " ").encode() for p in model.pieces]
        self.marked = np.array([p.piece.startswith(MARK) for p in model.pieces])
        self.space = self.other.piece_to_id(MARK)
        self.differing: set[str] = set()
        self.memory = Memory(self._encode)

    def _encode(self, words: list[str]) -> list[bytes]:
        """Ids of each part by Tokenizers, compared with those of SentencePiece; as bytes, which take least memory."""
        plain = [w for w in words if w and " " not in w and MARK not in w] if self.cut else []
        # Many short calls are slow, so plain parts are encoded in rows and cut at their space marks.
        rows = [" ".join(plain[i:i + 200]) for i in range(0, len(plain), 200)]
        own = {}
        if rows:
            ids = np.concatenate([np.array(e.ids, np.int32) for e in self._batch(rows)])
            own = dict(zip(plain, np.split(ids, np.flatnonzero(self.marked[ids])[1:])))
        other = [w for w in words if w not in own]
        own.update(zip(other, (np.array(e.ids, np.int32) for e in self._batch(other))))
        out = []
        for word, ids in zip(words, self.other.encode(words, num_threads=1)):
            got = own[word]
            if got.tolist() != ids:
                self.differing.add(word)
                got = np.array(ids, np.int32)
            out.append(got.tobytes() if word else np.int32(self.space).tobytes())  # empty: a space at the end of a text
        return out

    def _batch(self, texts: list[str]) -> list:
        return self.own.encode_batch_fast(texts, add_special_tokens=False)

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[int]]:
        """Ids of each text, and how many of its parts the two libraries encode differently."""
        words = [(parts(t) if self.cut else [t]) if t else [] for t in texts]
        known = self.memory.learn(chain.from_iterable(words))
        ids = [np.frombuffer(b"".join(map(known.__getitem__, w)), np.int32) for w in words]
        return ids, [sum(x in self.differing for x in w) if self.differing else 0 for w in words]

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.surface.__getitem__, ids)).decode(errors="replace")
        return text[1:] if self.lead and text[:1] == " " else text


@lru_cache(maxsize=2)
def _codec(data: bytes) -> Codec:
    return Codec(data)


def _encode(data: bytes):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(data)
        for batch in slices(batches, 1 << 20):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids, differing = codec.encode(texts)
            at = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
            flat = np.concatenate(ids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(at), pa.array(flat)),
                 pa.array(np.diff(at), pa.int64()), pa.array(differing, pa.int64()),
                 pa.array([codec.decode(x.tolist()) == t.replace(MARK, " ") for x, t in zip(ids, texts)])],
                ["doc_id", "token_ids", "n_tokens", "n_differing", "round_trip"])

    return encode


def _decode(data: bytes):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(data)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.array([codec.decode(x or []) for x in batch.column("token_ids").to_pylist()], pa.string())],
                ["doc_id", "text"])

    return decode


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Token ids of every text: doc_id, token_ids, n_tokens, n_differing and round_trip.

    docs needs doc_id and text; other columns are ignored.  A null or empty text has no ids.  No begin or
    end tokens are added, and marks such as `<s>` inside a text are ordinary text.  n_differing counts parts
    of the text that the two libraries encode differently.  round_trip says whether the
    ids decode to the text again; a literal space mark (U+2581) decodes as a space.
    """
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _encode(_read(model_path)), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, token_ids array<int>, "
        "n_tokens long, n_differing long, round_trip boolean")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, text) from (doc_id, token_ids); null ids give an empty text."""
    return encoded.select("doc_id", "token_ids").mapInArrow(
        _decode(_read(model_path)), f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")
