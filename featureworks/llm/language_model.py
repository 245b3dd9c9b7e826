"""A hashed maximum-entropy language model and an add-one unigram model, trained on a whole corpus.

A token's probability is that of its class in its context times that of the token in its class.  Classes
follow from the last letters of a word.  The class softmax has features for the word before, the word
before that (skipping one) and the classes of both; within a class the model has one weight per token,
whose best value follows from the token's count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.llm.arrays import SPACE, mix, slices, text_bytes, word_hashes
from featureworks.llm.tables import held_out, staged

CLASSES = 32              # the first is that of the end of a text
WORD_ROWS = 4096          # hashed rows of the weight table for each word feature
ROWS = 2 * WORD_ROWS + CLASSES ** 2
PART = 64                 # rows of the table that are averaged together
BATCH = 8192              # tokens of one gradient update
FREQUENT = 1 << 17        # tokens as frequent as one in so many are looked up without a join
END = np.uint64(0x5DEECE66D)


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of every token, and first token of each text (one more than texts)."""
    data, at = text_bytes(column)
    words, first, _ = word_hashes(data, at)
    inside = ~SPACE[data]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    last = at[1:][np.diff(at) > 0] - 1
    stops[last] = inside[last]
    stops = np.flatnonzero(stops)
    folded = data | np.where((data >= 65) & (data < 91), 32, 0).astype(np.uint8)
    tail = folded[stops].astype(np.uint64) + np.uint64(256) * folded[np.maximum(stops - 1, 0)]
    tail[(stops == 0) | SPACE[data[np.maximum(stops - 1, 0)]]] &= np.uint64(255)
    kinds = (mix(tail) % np.uint64(CLASSES - 1)).astype(np.int32) + 1
    return np.insert(words, first[1:], END), np.insert(kinds, first[1:], 0), first + np.arange(len(first))


def _features(tokens: np.ndarray, kinds: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The three rows of the weight table that speak for each token's class."""
    before, skipped = np.zeros_like(tokens), np.zeros_like(tokens)
    kind, kind2 = np.zeros_like(kinds), np.zeros_like(kinds)
    before[1:], skipped[2:], kind[1:], kind2[2:] = tokens[:-1], tokens[:-2], kinds[:-1], kinds[:-2]
    starts = first[:-1]
    before[starts], kind[starts] = 0, 0
    for k in (0, 1):
        near = starts[starts + k < first[1:]] + k
        skipped[near], kind2[near] = 0, 0
    bits = np.uint64(64 - WORD_ROWS.bit_length() + 1)
    return np.stack([(mix(before) >> bits).astype(np.int32), (mix(skipped) >> bits).astype(np.int32) + WORD_ROWS,
                     2 * WORD_ROWS + kind * CLASSES + kind2], 1)


def _logits(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    out = weights[rows[:, 0]] + weights[rows[:, 1]]
    out += weights[rows[:, 2]]
    out -= out.max(axis=1, keepdims=True)
    return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 1 << 23):
        tokens, kinds, _ = _tokens(batch.column("text"))
        values, place, counts = np.unique(tokens, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(kinds[place]),
                                          pa.array(counts)], ["token", "kind", "n"])


def _train(weights: np.ndarray, rate: float):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = weights.copy(), np.zeros(ROWS)
        for batch in slices(batches):
            tokens, kinds, first = _tokens(batch.column("text"))
            rows = _features(tokens, kinds, first)
            for i in range(0, len(rows), BATCH):
                part, want = rows[i:i + BATCH], kinds[i:i + BATCH]
                error = np.exp(_logits(own, part))
                error /= -error.sum(axis=1, keepdims=True)
                error[np.arange(len(want)), want] += 1
                seen += np.bincount(part.ravel(), minlength=ROWS)
                pace = rate / np.sqrt(seen + 1)
                for k in range(3):
                    # Sorting brings the tokens of a row together, so that their slopes add up at once.
                    order = np.argsort(part[:, k], kind="stable")
                    sorted_rows = part[order, k]
                    cuts = np.flatnonzero(np.concatenate(([True], sorted_rows[1:] != sorted_rows[:-1])))
                    target = sorted_rows[cuts]
                    own[target] += np.add.reduceat(error[order], cuts, axis=0) * pace[target, None]
        table = np.concatenate((own * seen[:, None], seen[:, None]), 1).reshape(ROWS // PART, -1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(table))), pa.array(
            [t.tobytes() for t in table], pa.binary())], ["part", "weights"])

    return train


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the weight tables of all training tasks, part by part."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, table in zip(batch.column("part").to_pylist(), batch.column("weights")):
            sums[part] = sums.get(part, 0) + np.frombuffer(table.as_buffer(), np.float64)
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(
        [t.tobytes() for t in sums.values()], pa.binary())], ["part", "weights"])


def train_classes(docs: DataFrame, rounds: int = 1, rate: float = 0.5) -> np.ndarray:
    """Weights of the class softmax.

    In each round every task runs gradient updates over its own texts, starting from the shared weights;
    the results are then averaged, each row by how often a task met it.
    """
    weights = np.zeros((ROWS, CLASSES), np.float32)
    for _ in range(rounds):
        tables = (docs.select("text").mapInArrow(_train(weights, rate), "part long, weights binary")
                  .repartition("part").mapInArrow(_add_up, "part long, weights binary").collect())
        if tables:
            table = np.concatenate([np.frombuffer(r.weights, np.float64).reshape(PART, -1)
                                    for r in sorted(tables, key=lambda r: r.part)])
            weights = (table[:, :-1] / np.maximum(table[:, -1:], 1)).astype(np.float32)
    return weights


def _score(weights: np.ndarray, frequent: np.ndarray, logs: np.ndarray, class_logs: np.ndarray):
    """frequent: sorted tokens with their log10(count + 1); class_logs: log10 of each class's size."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in slices(batches):
            tokens, kinds, first = _tokens(batch.column("text"))
            rows = _features(tokens, kinds, first)
            model = np.empty(len(tokens))
            for i in range(0, len(rows), BATCH):
                logits = _logits(weights, rows[i:i + BATCH])
                want = kinds[i:i + BATCH]
                model[i:i + BATCH] = (logits[np.arange(len(want)), want] - np.log(np.exp(logits).sum(1))) / np.log(10)
            model -= class_logs[kinds]
            place = np.minimum(np.searchsorted(frequent, tokens), max(len(frequent) - 1, 0))
            met = frequent[place] == tokens if len(frequent) else np.zeros(len(tokens), bool)
            counted = np.zeros(len(tokens))
            counted[met] = logs[place[met]]
            rare = np.flatnonzero(~met)
            cuts = np.searchsorted(rare, first).astype(np.int32)
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + n)), batch.column("doc_id"), pa.array(np.diff(first)),
                 pa.array(np.add.reduceat(met.astype(np.int64), first[:-1])),
                 pa.array(np.add.reduceat(counted, first[:-1])), pa.array(np.add.reduceat(model, first[:-1])),
                 pa.ListArray.from_arrays(pa.array(cuts), pa.array(tokens[rare].view(np.int64)))],
                ["row", "doc_id", "n_tokens", "met", "counted", "model", "rare"])
            row += n

    return score


def score_texts(docs: DataFrame, folds: int = 7, rounds: int = 1) -> DataFrame:
    """Log10 probability of every text under both models.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score (unigram,
    add-one) and score (maximum entropy).  docs needs doc_id and text; other columns are ignored.  A-Z count
    as a-z.  Every text ends in one end token, so a null or empty text has just that.  One fold of `folds`, by
    a hash of doc_id, takes no part in training.  Tokens are told apart by 64-bit hashes.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    training = docs.where(~held_out("doc_id", folds))
    counts = staged(training.select("text").mapInArrow(_count, "token long, kind int, n long")
                    .groupBy("token").agg(F.min("kind").alias("kind"), F.sum("n").alias("n")), "token-counts")
    sizes = {r.kind: (r.n, r.v) for r in counts.groupBy("kind").agg(
        F.sum("n").alias("n"), F.count("*").alias("v")).collect()}
    total, known = (sum(x) for x in zip(*sizes.values())) if sizes else (0, 0)
    class_logs = np.log10([sum(sizes.get(k, (0, 0))) + 1 for k in range(CLASSES)])
    # At most FREQUENT tokens can make up one in FREQUENT of the corpus each.
    often = F.col("n") * FREQUENT >= total
    table = sorted((r.token % (1 << 64), r.n) for r in counts.where(often).select("token", "n").collect())
    frequent = np.array([t for t, _ in table], np.uint64)
    logs = np.log10(np.array([n for _, n in table], float) + 1)

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = staged(docs.mapInArrow(
        _score(train_classes(training, rounds), frequent, logs, class_logs),
        f"row long, doc_id {kind}, n_tokens long, met long, counted double, model double, rare array<long>"), "scores")
    rare = (scored.select("row", F.explode("rare").alias("token"))
            .join(counts.where(~often).select("token", "n"), "token")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("rest")))
    add = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return (scored.drop("rare").join(rare, "row", "left")
            .select("doc_id", held_out("doc_id", folds).alias("held_out"), "n_tokens",
                    add("met", "more").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                    (add("counted", "rest") - F.col("n_tokens") * float(np.log10(total + known + 1)))
                    .alias("base_score"),
                    (add("counted", "rest") + F.col("model")).alias("score")))
