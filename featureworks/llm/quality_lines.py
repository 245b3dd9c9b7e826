"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad.  Its features are those of the line and of both neighbours, binned; the chain
ties neighbouring labels.  A document's score is the probability that its lines are good, weighted by
length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.llm.arrays import SPACE, slices, text_bytes, word_hashes
from featureworks.llm.tables import held_out

BINS = 12
USUAL_WORDS = 8  # weight of the usual values in a line's shares
_KINDS = np.zeros((6, 256), np.int8)  # bytes counted in each line
_KINDS[0, 65:91] = 1                                       # capitals
_KINDS[1, 48:58] = 1                                       # digits
_KINDS[2, list(b"#*$%&|<>{}[]=_~^\\/@+")] = 1              # symbols
_KINDS[3, list(b".,;:!?")] = 1                             # punctuation
_KINDS[4, 0xC0:] = 1                                       # first bytes of characters beyond ASCII
_KINDS[5] = ~SPACE


def line_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, first line of each text (one more than texts), and bytes of every line.

    Every text has a line, if only an empty one.
    """
    data, at = text_bytes(column)
    breaks = np.flatnonzero(data == 10) + 1
    # A text starts with a line of its own, even where the text before it ended in a line break.
    starts = np.concatenate((at[:-1], breaks))
    owner = np.concatenate((np.arange(len(at) - 1), np.searchsorted(at, breaks - 1, "right") - 1))
    order = np.lexsort((starts, owner))
    starts, owner = starts[order], owner[order]
    ends = np.append(starts[1:], len(data))
    first = np.searchsorted(owner, np.arange(len(at)))

    hashes, _, places = word_hashes(data, at)
    sizes = np.diff(np.append(places, len(data)))
    repeats = np.zeros(len(hashes))
    for step in (1, 2, 3):
        repeats[step:] += hashes[step:] == hashes[:-step]
    sums = lambda x, cuts: np.diff(np.concatenate(([0], np.cumsum(x, dtype=np.int64)))[cuts])
    word_cuts = np.append(np.searchsorted(places, starts), len(places))
    words = np.diff(word_cuts)
    cuts = np.append(starts, len(data))
    kinds = [sums(k[data], cuts) for k in _KINDS]
    # Shares start from usual values, so that a few words alone never look extreme.
    count, size = words + USUAL_WORDS, kinds[5] + 5 * USUAL_WORDS
    features = np.stack([
        np.log1p(words), size / count, (sums(sizes <= 4, word_cuts) + USUAL_WORDS / 2) / count,
        sums(np.minimum(repeats, 1), word_cuts) / count, kinds[0] / size, kinds[1] / size, kinds[2] / count,
        kinds[3] / count, kinds[4] / size], 1).astype(np.float32)
    return features, first, ends - starts


class LineField:
    """Weights of the field; unary weights are those of the label good against bad."""

    def __init__(self, edges: np.ndarray):
        self.edges = edges  # bin borders of each feature
        n = 3 * len(edges) * (BINS + 1)
        self.weights, self.bias, self.chain = np.zeros(n), np.zeros(1), np.zeros((2, 2))

    def slots(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The active weights of each line: one bin a feature for itself and both neighbours."""
        own = np.stack([np.searchsorted(e, f, "right") for e, f in zip(self.edges, features.T)], 1)
        own += np.arange(own.shape[1]) * (BINS + 1)
        width = own.shape[1] * (BINS + 1)
        before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
        # A line at the border of a text is its own neighbour.
        before[first[:-1]], after[first[1:] - 1] = own[first[:-1]], own[first[1:] - 1]
        return np.concatenate((own, before + width, after + 2 * width), 1)

    def marginals(self, slots: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and of each pair of labels of lines in a row, summed."""
        good = self.weights[slots].sum(1) + self.bias
        unary = np.stack((np.zeros_like(good), good), 1)
        lengths = np.diff(first)
        order = np.argsort(-lengths, kind="stable")
        start, lengths = first[:-1][order], lengths[order]
        live = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), "right")  # texts with a line t
        ahead, behind = unary.copy(), np.zeros_like(unary)
        join = lambda x: np.logaddexp(x[:, 0], x[:, 1])
        for t in range(1, len(live)):
            i = start[:live[t]] + t
            ahead[i] += join((ahead[i - 1][:, :, None] + self.chain))
        for t in range(len(live) - 1, 0, -1):
            i = start[:live[t]] + t
            behind[i - 1] = join((behind[i] + unary[i])[:, :, None] + self.chain.T)
        both = ahead + behind
        total = np.logaddexp(both[:, 0], both[:, 1])
        inner = np.ones(len(good), bool)
        inner[first[:-1]] = False
        i = np.flatnonzero(inner)
        pairs = np.exp(ahead[i - 1][:, :, None] + self.chain + (unary + behind)[i][:, None, :] - total[i, None, None])
        return np.exp(both[:, 1] - total), pairs.sum(0)

    def fit(self, features: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 200,
            rate: float = 0.05, decay: float = 1e-3) -> None:
        """Maximise the likelihood of the label sequences; each line has the label of its text."""
        slots, lengths = self.slots(features, first), np.diff(first)
        want = np.repeat(labels, lengths).astype(float)
        seen = np.array([[(lengths - 1)[labels == 0].sum(), 0], [0, (lengths - 1)[labels == 1].sum()]], float)
        sizes = len(self.weights), 1, 4
        moment, spread = np.zeros(sum(sizes)), np.zeros(sum(sizes))
        for step in range(1, steps + 1):
            good, pairs = self.marginals(slots, first)
            error = want - good
            slope = np.concatenate((np.bincount(slots.ravel(), np.repeat(error, slots.shape[1]), sizes[0]),
                                    [error.sum()], (seen - pairs).ravel())) / len(labels)
            slope -= decay * np.concatenate((self.weights, self.bias, self.chain.ravel()))
            moment, spread = 0.9 * moment + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
            move = rate * moment / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
            self.weights += move[:sizes[0]]
            self.bias += move[sizes[0]]
            self.chain += move[-4:].reshape(2, 2)

    def score(self, column: pa.Array) -> np.ndarray:
        features, first, sizes = line_features(column)
        good, _ = self.marginals(self.slots(features, first), first)
        weight = sizes + 1e-6
        return np.clip(np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1]), 0, 1)


def _sample_features(most_lines: int):
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            features, first, _ = line_features(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality"), pa.array([features[a:min(b, a + most_lines)].tobytes()
                                                    for a, b in zip(first[:-1], first[1:])], pa.binary())],
                ["quality", "features"])

    return convert


def train_field(docs: DataFrame, labels: DataFrame, sample_documents: int = 6000,
                sample_lines: int = 200) -> LineField | None:
    """Fit the field on labelled documents that are not held out; None where there are none.

    The fit uses at most `sample_documents` documents, taken in the order of a hash of their id, and at
    most `sample_lines` lines of each, so that the driver holds a bounded sample.  A document whose labels
    disagree is left out.
    """
    marks = (labels.where("quality in (0, 1)").groupBy("doc_id")
             .agg(F.min("quality").alias("quality"), F.max("quality").alias("most")).where("quality = most"))
    # The sample is drawn from the narrow label table before any text is read.
    chosen = (marks.where(~held_out("doc_id", 4)).join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents).select("doc_id", "quality"))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
            .mapInArrow(_sample_features(sample_lines), "quality int, features binary").collect())
    if not rows:
        return None
    parts = [np.frombuffer(r.features, np.float32).reshape(-1, len(_KINDS) + 3) for r in rows]
    features = np.concatenate(parts)
    field = LineField(np.quantile(features, np.linspace(0, 1, BINS + 2)[1:-1], axis=0).T)
    field.fit(features, np.concatenate(([0], np.cumsum([len(p) for p in parts]))), np.array([r.quality for r in rows]))
    return field


def _score(field: LineField | None):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            value = field.score(batch.column("text")) if field else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(value)], ["doc_id", "score"])

    return score


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, **sample) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher for good texts) and predicted (score >= threshold).

    docs needs doc_id and text, labels doc_id and quality (0 or 1); other columns are ignored.  A null text
    counts as empty, which is one empty line.  Without any labelled document every score is 0.5.  Held-out
    documents never take part in the fit.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    field = train_field(docs, labels, **sample)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.mapInArrow(_score(field), f"doc_id {kind}, score double")
            .select("doc_id", held_out("doc_id", 4).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, **sample) -> DataFrame:
    """The rows of docs that score_quality predicts to be good; columns stay as they are."""
    field = train_field(docs, labels, **sample)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(field.score(batch.column("text")) >= threshold))

    return docs.mapInArrow(choose, docs.schema) if field else docs
