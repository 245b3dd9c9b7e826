"""Window computations: first row per key, intervals, gaps, global ranks,
running totals and de-duplication.

Global order (ranks, cumulative distributions) never uses an unpartitioned
window: rows are cut into range buckets whose bounds are fixed once, each
bucket is numbered on its own, and the per-bucket counts — a table bounded by
the number of buckets — give the offsets.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

__all__ = ["event_intervals", "revisit_gaps", "global_rank",
           "running_totals", "dedupe", "range_buckets", "hash_bucket"]


def event_intervals(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: Sequence[str] = (),
                    prev_name: str = "prev_ts") -> DataFrame:
    """Previous event time within each key, ordered by time then ``tiebreak``."""
    w = Window.partitionBy(*keys).orderBy(F.col(ts), *[F.col(c) for c in tiebreak])
    return df.withColumn(prev_name, F.lag(ts).over(w))


def revisit_gaps(df: DataFrame, key: str, seconds: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Whole hours since the previous visit and until the next, per key."""
    w = Window.partitionBy(key).orderBy(F.col(seconds), *[F.col(c) for c in tiebreak])
    t = F.col(seconds)
    return (df.withColumn("hours_since_prev", F.floor((t - F.lag(t).over(w)) / 3600).cast("bigint"))
              .withColumn("hours_until_next", F.floor((F.lead(t).over(w) - t) / 3600).cast("bigint")))


def hash_bucket(cols: Sequence[Column], n_bits: int = 12) -> tuple[Column, Column]:
    """A 64-bit hash of ``cols`` and its top ``n_bits`` as a bucket that is monotone in it."""
    h = F.xxhash64(*cols)
    return h, F.shiftright(h, 64 - n_bits) + F.lit(1 << (n_bits - 1))


def range_buckets(df: DataFrame, value: str, group: Sequence[str] = (),
                  n_buckets: int = 256, accuracy: int = 10_000) -> DataFrame:
    """Bucket bounds of ``value`` per group from approximate quantiles.

    The result has one small array per group, so it is bounded by the number of
    groups times ``n_buckets``; the buckets themselves are exact ranges.
    """
    fracs = [i / n_buckets for i in range(1, n_buckets)]
    q = F.percentile_approx(F.col(value).cast("double"), fracs, accuracy)
    agg = df.groupBy(*group).agg(F.array_distinct(q).alias("_bounds")) if group \
        else df.agg(F.array_distinct(q).alias("_bounds"))
    return agg


def _with_bucket(df: DataFrame, value: str, group: Sequence[str], n_buckets: int) -> DataFrame:
    bounds = range_buckets(df, value, group, n_buckets)
    v = F.col(value).cast("double")
    bucket = F.size(F.filter(F.col("_bounds"), lambda b: b < v))
    if group:
        joined = df.join(F.broadcast(bounds), list(group), "left")
    else:
        joined = df.withColumn("_bounds", bounds.select("_bounds").scalar())
    return joined.withColumn("_bucket", bucket).drop("_bounds")


def global_rank(df: DataFrame, order: Sequence[Column], group: Sequence[str] = (),
                bucket: Column | None = None, value: str | None = None,
                n_buckets: int = 256, name: str = "rank", start: int = 1,
                broadcast_offsets: bool = True) -> DataFrame:
    """Consecutive row numbers in a total order, per group.

    ``bucket`` must be non-decreasing in ``order`` (for example the top bits of
    a hash the order starts with).  Without it, ranges of the numeric column
    ``value`` are used.  Each bucket is numbered by its own window task and the
    per-bucket counts give the offsets.
    """
    if bucket is not None:
        data = df.withColumn("_bucket", bucket)
    else:
        data = _with_bucket(df, value, group, n_buckets)
    keys = list(group) + ["_bucket"]
    counts = data.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_offset"))
    w = Window.partitionBy(*keys).orderBy(*order)
    # the offsets table has one row per (group, bucket); it is broadcast only
    # when the groups are few (a bounded number of classes or columns)
    out = data.join(F.broadcast(offsets) if broadcast_offsets else offsets, keys, "left")
    return (out.withColumn(name, (F.col("_offset") + F.row_number().over(w) - 1 + start))
            .drop("_bucket", "_offset"))


def neighbours(df: DataFrame, key: str, order: Sequence[str], bucket: Column, value: str,
               prev_name: str, next_name: str | None = None) -> DataFrame:
    """Previous (and next) ``value`` within each key in ``order``, without one task per key.

    Rows are ranked per key through (key, bucket) windows plus per-bucket
    offsets, then the neighbours are fetched by equi-joins on (key, rank - 1)
    and (key, rank + 1).  A key holding a large share of the rows is spread
    over its buckets and over the join's partitions instead of one window task.
    """
    ranked = global_rank(df, [F.col(c) for c in order], group=[key], bucket=bucket, name="_rk",
                         broadcast_offsets=False)
    look = ranked.select(key, "_rk", F.col(value).alias("_v"))
    out = ranked.join(look.select(key, (F.col("_rk") + 1).alias("_rk"), F.col("_v").alias(prev_name)),
                      [key, "_rk"], "left")
    if next_name:
        out = out.join(look.select(key, (F.col("_rk") - 1).alias("_rk"), F.col("_v").alias(next_name)),
                       [key, "_rk"], "left")
    return out.drop("_rk")


def running_totals(df: DataFrame, order: str, sums: Sequence[str], group: Sequence[str] = (),
                   n_buckets: int = 256, suffix: str = "_cum") -> DataFrame:
    """Inclusive cumulative sums of ``sums`` in ascending ``order`` within each group.

    ``order`` should be unique within a group (aggregate ties first).
    """
    data = _with_bucket(df, order, group, n_buckets)
    keys = list(group) + ["_bucket"]
    tot = data.groupBy(*keys).agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    w_off = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tot.select(*keys, *[F.coalesce(F.sum(f"_t_{c}").over(w_off), F.lit(0)).alias(f"_o_{c}")
                                  for c in sums])
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = data.join(F.broadcast(offsets), keys, "left")
    for c in sums:
        out = out.withColumn(f"{c}{suffix}", F.col(f"_o_{c}") + F.sum(c).over(w))
    return out.drop("_bucket", *[f"_o_{c}" for c in sums])


def dedupe(df: DataFrame, keys: Sequence[str], keep: str = "first",
           order: Sequence[Column] = ()) -> DataFrame:
    """One row per key (``keep='first'``) or only keys that occur once (``keep='none'``)."""
    if keep == "none":
        counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n = 1")
        return df.join(counts.select(*keys), list(keys), "left_semi")
    if not order:
        return df.dropDuplicates(list(keys))
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
