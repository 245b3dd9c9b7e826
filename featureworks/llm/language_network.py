"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over windows of fixed length; the highest response of each filter in a
window feeds a softmax over the languages.  The network is trained and applied with NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.llm.arrays import slices, text_bytes
from featureworks.llm.tables import held_out

WINDOW = 256           # bytes; the last window of a text is filled up with zeros
WIDTHS = (3, 4, 5)     # bytes that a filter covers
FILTERS = 8            # of each width
EMBEDDING = 4
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


class ByteNetwork:
    """The network's weights; `languages` are its classes."""

    def __init__(self, languages: list[str], seed: int = 7):
        random = np.random.default_rng(seed)
        total, reach = FILTERS * len(WIDTHS), max(WIDTHS)
        self.languages = languages
        # A narrow filter is a wide one whose last rows stay zero.
        self.mask = np.repeat([[r < w for w in WIDTHS for _ in range(FILTERS)] for r in range(reach)],
                              EMBEDDING, axis=0).astype(np.float32)
        self.weights = [
            random.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
            (random.normal(0, 0.3, (reach * EMBEDDING, total)) * self.mask).astype(np.float32),
            np.zeros(total, np.float32),
            random.normal(0, 0.1, (total, len(languages))).astype(np.float32),
            np.zeros(len(languages), np.float32)]
        self.weights[0][0] = 0

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All filter responses of windows (rows of bytes), and the highest of each filter."""
        embedding, filters, bias, _, _ = self.weights
        reach, places = max(WIDTHS), windows.shape[1] - max(WIDTHS) + 1
        vectors = embedding[windows]
        patches = np.concatenate([vectors[:, r:r + places] for r in range(reach)], axis=2)
        responses = patches.reshape(-1, reach * EMBEDDING) @ filters
        responses = responses.reshape(len(windows), places, -1)
        return responses, np.maximum(responses.max(axis=1) + bias, 0)

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        _, top = self.pooled(windows)
        logits = top @ self.weights[3] + self.weights[4]
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def _slopes(self, windows: np.ndarray, classes: np.ndarray) -> list[np.ndarray]:
        embedding, filters, _, dense, _ = self.weights
        responses, top = self.pooled(windows)
        logits = top @ dense + self.weights[4]
        share = np.exp(logits - logits.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        share[np.arange(len(classes)), classes] -= 1
        share /= len(classes)
        back = (share @ dense.T) * (top > 0)
        # Only the place with the highest response takes part.
        place = responses.argmax(axis=1)
        covered = windows[np.arange(len(windows))[:, None, None],
                          place[:, :, None] + np.arange(max(WIDTHS))]           # window, filter, row
        vectors = embedding[covered].reshape(*place.shape, -1)
        to_filters = np.einsum("nf,nfk->kf", back, vectors) * self.mask
        to_vectors = (back[:, :, None] * filters.T).reshape(-1, EMBEDDING)
        to_embedding = np.stack([np.bincount(covered.ravel(), v, 256) for v in to_vectors.T], 1).astype(np.float32)
        to_embedding[0] = 0
        return [to_embedding, to_filters, back.sum(0), top.T @ share, share.sum(0)]

    def fit(self, windows: np.ndarray, classes: np.ndarray, steps: int = 900, size: int = 96,
            rate: float = 0.01, seed: int = 11) -> None:
        """Adam on random batches.  Half of the windows are cut short, as the ends of texts are."""
        random = np.random.default_rng(seed)
        moments = [np.zeros_like(w) for w in self.weights]
        spreads = [np.zeros_like(w) for w in self.weights]
        for step in range(1, steps + 1):
            pick = random.integers(0, len(windows), size)
            part = windows[pick].copy()
            for row in part[:size // 2]:
                row[random.integers(12, WINDOW):] = 0
            pace = rate * (1 - step / (steps + 1))
            for w, g, m, s in zip(self.weights, self._slopes(part, classes[pick]), moments, spreads):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-7)

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Class and probability of every text, from all of its windows."""
        data, at = text_bytes(column)
        sizes = np.diff(at)
        counts = np.maximum(-(-sizes // WINDOW), 1)
        first = np.concatenate(([0], np.cumsum(counts)))
        grid = np.zeros(first[-1] * WINDOW, np.uint8)
        grid[np.arange(len(data)) + np.repeat(first[:-1] * WINDOW - at[:-1], sizes)] = data
        grid = grid.reshape(-1, WINDOW)
        logs = np.concatenate([self.log_probabilities(grid[i:i + 32]) for i in range(0, len(grid), 32)])
        weight = (grid != 0).sum(1) + 1e-3
        mean = np.add.reduceat(logs * weight[:, None], first[:-1]) / np.add.reduceat(weight, first[:-1])[:, None]
        share = np.exp(mean - mean.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        best = share.argmax(axis=1)
        return best, share[np.arange(len(best)), best]


def has_letter(column: pa.Array) -> np.ndarray:
    """Whether each text has a letter of any script."""
    data, at = text_bytes(column)
    seen = np.concatenate(([0], np.cumsum(_LETTER[data])))[at]
    found = np.diff(seen) > 0
    for i in np.flatnonzero(~found):
        found[i] = any(c.isalpha() for c in data[at[i]:at[i + 1]].tobytes().decode())
    return found


def train_network(docs: DataFrame, sample_documents: int = 4000, sample_bytes: int = 1024,
                  least_of_language: int = 50) -> ByteNetwork | None:
    """Fit the network on documents with a language that are not held out; None where there are none.

    The languages are those of all such documents.  Each gives about `sample_documents` divided by their number, but no
    fewer than `least_of_language`, or all that it has: those whose hash of id and text is low enough.  Of each,
    the fit uses at most `sample_bytes` characters from the middle, so the driver holds a bounded sample.
    """
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1) / F.lit(2.0 ** 63)
    docs = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0) & ~held_out("doc_id", 4))
    counts = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return None
    wanted = max(sample_documents / len(languages), least_of_language)
    shares = F.create_map(*[F.lit(x) for lang in languages for x in (lang, wanted / counts[lang])])
    middle = F.greatest(F.lit(1), (F.length("text") / 2 - sample_bytes / 2).cast("int"))
    rows = (docs.where(place < shares[F.col("lang")])
            .select("lang", F.substring("text", middle, F.lit(sample_bytes)).alias("text"), place.alias("place")).collect())
    rows.sort(key=lambda r: (r.place, r.lang, r.text))  # the same order in every run
    windows, classes = [], []
    for row in rows:
        data = np.frombuffer(row.text.encode(), np.uint8)
        for i in range(0, len(data), WINDOW):
            part = data[i:i + WINDOW]
            if i == 0 or len(part) > WINDOW // 2:
                windows.append(np.pad(part, (0, WINDOW - len(part))))
                classes.append(languages.index(row.lang))
    network = ByteNetwork(languages)
    network.fit(np.array(windows), np.array(classes))
    return network


def _predict(network: ByteNetwork | None):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            text = batch.column("text")
            known = has_letter(text) if network else np.zeros(batch.num_rows, bool)
            best, share = network.predict(text) if network else (np.zeros(batch.num_rows, int), np.zeros(batch.num_rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.array([network.languages[b] if k else "und" for b, k in zip(best, known)], pa.string()),
                 pa.array(np.where(known, share, 0.0).astype(float))], ["doc_id", "lang_pred", "score"])

    return predict


def identify_languages(docs: DataFrame, **sample) -> DataFrame:
    """doc_id, held_out, lang_pred and score (the probability of lang_pred) of every document.

    docs needs doc_id, text and lang (null: unlabelled); other columns are ignored.  The whole text counts,
    window by window.  A text that is null or has no letter is `und` with score 0, as is every text where no
    document has a language to learn from.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), "lang")
    network = train_network(docs, **sample)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text")
            .mapInArrow(_predict(network), f"doc_id {kind}, lang_pred string, score double")
            .select("doc_id", held_out("doc_id", 4).alias("held_out"), "lang_pred", "score"))
