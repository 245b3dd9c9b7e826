"""Whitening of embeddings by the exact spectrum of their integer scatter.

Entries are rounded down to 1/64, so sums of products are exact whatever the order in which tasks add them
up, and every run finds the same components.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.llm.exact_spectrum import components
from featureworks.llm.tables import staged

STEPS = 64          # integer steps per unit of an entry
_ROWS = 1 << 12     # rows multiplied at a time: products of 20-bit parts then sum exactly in doubles


def _grid(column: pa.Array, size: int) -> np.ndarray:
    """floor(64 c) of all entries, one row per vector of `size` entries."""
    flat = np.asarray(column.flatten().to_numpy(zero_copy_only=False), np.float64)
    return np.floor(flat * STEPS).astype(np.int64).reshape(-1, size)


def scatter(rows: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of columns, as Python integers."""
    parts = []
    while rows.any():
        low = ((rows + (1 << 19)) & ((1 << 20) - 1)) - (1 << 19)
        parts.append(low.astype(np.float64))
        rows = (rows - low) >> 20
    total = np.zeros((rows.shape[1],) * 2, object)
    for i, a in enumerate(parts):
        for j, b in enumerate(parts):
            total += (a.T @ b).astype(np.int64).astype(object) << 20 * (i + j)
    return total


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        column = batch.column("vector")
        sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
        for size in np.unique(sizes).tolist():
            rows = _grid(column.filter(pa.array(sizes == size)), size)
            # A column of ones adds the number of rows and the sums of the entries.
            rows = np.concatenate([rows, np.ones((len(rows), 1), np.int64)], axis=1)
            for i in range(0, len(rows), _ROWS):
                totals[size] = totals.get(size, 0) + scatter(rows[i:i + _ROWS])
    for size, total in totals.items():
        i, j = np.triu_indices(size + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(i), size), pa.int32()), pa.array(i, pa.int32()), pa.array(j, pa.int32()),
             pa.array([Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))], ["size", "i", "j", "total"])


class Whitener:
    """The fitted transform: n vectors with the given sums, and components as rows."""

    def __init__(self, n: int, sums: np.ndarray, products: np.ndarray, most: int):
        self.n, self.sums = n, sums
        spread = n * products - np.outer(sums, sums)  # n squared times the covariance
        values, self.vectors = components(spread, most)
        self.scale = np.sqrt(np.array(values)) / n if values else np.zeros(0)
        trace = sum(int(v) for v in spread.diagonal())
        self.explained = [v / trace for v in values]

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """n x - S, exact."""
        largest = max(int(np.abs(rows).max(initial=0)) * self.n, *(abs(int(s)) for s in self.sums))
        if largest < 1 << 62:
            return rows * self.n - self.sums.astype(np.int64)
        return rows.astype(object) * self.n - self.sums

    def whitened(self, centred: np.ndarray) -> np.ndarray:
        return (centred.astype(np.float64) / self.n) @ self.vectors.T / self.scale

    @staticmethod
    def deviation(centred: np.ndarray) -> pa.Array:
        """Exact sums of squares."""
        if centred.dtype != object and (int(np.abs(centred).max(initial=0)) ** 2) * centred.shape[1] < 1 << 63:
            return pa.array((centred * centred).sum(axis=1)).cast(pa.decimal128(38, 0))
        return pa.array([Decimal(v) for v in (centred.astype(object) ** 2).sum(axis=1)], pa.decimal128(38, 0))


def _products(whitener: Whitener):
    """Sums of products of the whitened entries of each task."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            w = whitener.whitened(whitener.centred(_grid(batch.column("vector"), len(whitener.sums))))
            total = total + w.T @ w
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size, dtype=np.int32), "total": total.ravel()})

    return products


def _apply(whitener: Whitener):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = whitener.centred(_grid(batch.column("vector"), len(whitener.sums)))
            w = whitener.whitened(centred)
            at = pa.array(np.arange(len(w) + 1) * w.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), whitener.deviation(centred), pa.ListArray.from_arrays(at, pa.array(w.ravel()))],
                ["vec_id", "deviation", "whitened"])

    return apply


def whiten(embeddings: DataFrame, most: int = 32) -> DataFrame:
    """Whitened embeddings: vec_id, n, deviation, whitened, explained and identity_error.

    embeddings needs vec_id and embedding (an array of numbers); other columns are ignored.  Rows whose embedding is
    null or holds null or non-finite entries are left out, and so are those of another length than most
    (of equally frequent lengths, the greater counts).  Repeated rows count as often as they occur.

    An entry c becomes the integer x = floor(64 c).  n vectors are left, with sums S.  deviation (exact) is the sum of
    (n x - S)^2.  whitened holds up to `most` entries: x - S/n projected on each component of the covariance,
    by falling eigenvalue, divided by the root of that eigenvalue.  Components without variance are left out.
    explained holds each component's share of the variance.  identity_error is the largest entry, by size, of
    the covariance of the whitened vectors minus the identity.  Sums must stay below 10^38.

    The driver only receives one matrix as wide and high as the vectors are long.  A million is often added to x to
    keep it positive; that changes none of the results.
    """
    entries = F.col("embedding").cast("array<double>")
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    vectors = embeddings.where(F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0)).select(
        "vec_id", entries.alias("vector"))
    totals = staged(vectors.select("vector").mapInArrow(_sums, "size int, i int, j int, total decimal(38,0)")
                    .groupBy("size", "i", "j").agg(F.sum("total").alias("total")), "vector-sums")
    id_type = embeddings.schema["vec_id"].dataType.simpleString()
    common = totals.where("i = size and j = size").orderBy(F.desc("total"), F.desc("size")).first()
    if common is None:
        return embeddings.sparkSession.createDataFrame(
            [], f"vec_id {id_type}, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, "
            "identity_error double")
    size, n = common["size"], int(common["total"])
    products = np.zeros((size + 1, size + 1), object)
    for row in totals.where(F.col("size") == size).collect():
        products[row.i, row.j] = products[row.j, row.i] = int(row.total)
    whitener = Whitener(n, products[size, :size], products[:size, :size], most)

    vectors = vectors.where(F.size("vector") == size)
    k = len(whitener.scale)
    sums = (vectors.select("vector").mapInArrow(_products(whitener), "place int, total double")
            .groupBy("place").agg(F.sum("total").alias("total")).collect()) if k else []
    error = max((abs(row.total / n - (row.place % (k + 1) == 0)) for row in sums), default=0.0)
    return (vectors.mapInArrow(_apply(whitener), f"vec_id {id_type}, deviation decimal(38,0), whitened array<double>")
            .select("vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.lit(whitener.explained).cast("array<double>").alias("explained"),
                    F.lit(error).cast("double").alias("identity_error")))
