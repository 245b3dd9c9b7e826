"""Sparse wide table: synthetic-row detection, row statistics, column profiles,
target classes, leak recovery and stand-in metric jobs.

The 80 value columns (``s00..s39`` newest first, then ``c000..c039``) are
packed into one array per row once; row-wise work is built-in array
expressions, and column-wise work is one aggregate or a long-form group.
"""

from __future__ import annotations

import logging
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureworks.functions.rows import (ROW_STAT_NAMES, is_real, nonzero_log_mean, pack,
                                         row_stat_bank as bank, with_row_stats)
from featureworks.operators.leaks import (compiled_value, first_hits, leak_table,
                                          shifted_match)
from featureworks.operators.windows import global_rank
from featureworks.session import spread, use_utc, work_path
from featureworks.sources.tables import read_table

log = logging.getLogger(__name__)

S_COLUMNS = [f"s{i:02d}" for i in range(40)]
C_COLUMNS = [f"c{i:03d}" for i in range(40)]
VALUE_COLUMNS = S_COLUMNS + C_COLUMNS
MAX_LAGS = 38
LEFT_SPLITS = (0.1, 1e5, 1e6, 1e7)
RIGHT_SPLITS = (0.0, 1e5, 1e6, 1e7)


def _wide(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "wide_rows")


def with_flags(df: DataFrame) -> DataFrame:
    """Adds ``vals`` (80 values), ``seq`` (the 40-step sequence) and ``synthetic``."""
    vals = pack(VALUE_COLUMNS)
    return df.select("id", "target", vals.alias("vals"), pack(S_COLUMNS).alias("seq"),
                     (~is_real(vals)).alias("synthetic"))


def synthetic_row_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Each row flagged as labelled and as synthetic (values with more than two decimals)."""
    df = _wide(spark, folder)
    return df.select("id", F.col("target").isNotNull().alias("labelled"),
                     (~is_real(pack(VALUE_COLUMNS))).alias("synthetic"))


ROW_STAT_COLUMNS = ROW_STAT_NAMES


def row_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Per row: statistics with zeros included and over non-zero values."""
    return with_row_stats(spread(_wide(spark, folder)), "id", pack(VALUE_COLUMNS))


def row_stat_bank(spark: SparkSession, folder: str) -> DataFrame:
    """Per (row, view): 26 statistics of six views of the row's non-zero values."""
    df = spread(_wide(spark, folder))
    return bank(df, "id", pack(VALUE_COLUMNS))


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: distinct values (NULL counts as one), zero count and non-zero share.

    Long form, grouped first by (column, value) so each value is counted once
    map-side, then per column.
    """
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "column", "value")
    per_value = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    out = per_value.groupBy("column").agg(
        F.count(F.lit(1)).alias("distinct"),
        F.coalesce(F.sum(F.when(F.col("value") == 0, F.col("n"))), F.lit(0)).alias("zeros"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("_nulls"),
        F.sum("n").alias("_rows"))
    return out.select("column", "distinct", F.col("zeros").cast("bigint").alias("zeros"),
                      ((F.col("_rows") - F.col("zeros") - F.col("_nulls")) / F.col("_rows")).alias("nonzero_share"))


def column_sparsity(spark: SparkSession, folder: str) -> DataFrame:
    """Per value column: distinct values, zeros and non-zero share."""
    return column_profile(_wide(spark, folder), VALUE_COLUMNS)


def constant_columns(df: DataFrame, columns: Sequence[str], groups: dict[str, Column]) -> DataFrame:
    """Per column and group: whether every row of the group holds one value (NULL read as 0)."""
    aggs = []
    for c in columns:
        v = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        for g, cond in groups.items():
            x = F.when(cond, v)
            aggs.append(F.coalesce(F.min(x) == F.max(x), F.lit(True)).alias(f"{c}__{g}"))
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"),
                     *[F.col(f"{c}__{g}").alias(f"const_{g}") for g in groups]) for c in columns]
    return one.select(F.inline(F.array(*rows)))


def drop_constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Value columns constant among labelled or among unlabelled rows, marked for dropping."""
    df = _wide(spark, folder)
    t = constant_columns(df, VALUE_COLUMNS, {"labelled": F.col("target").isNotNull(),
                                             "unlabelled": F.col("target").isNull()})
    return t.withColumn("dropped", F.col("const_labelled") | F.col("const_unlabelled"))


def duplicate_columns(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Each column's first identical column in table order (NULL equal to NULL).

    Two order-independent fingerprints per column (XOR of row hashes) are one
    aggregate; only columns sharing both fingerprints are compared exactly, in
    a second aggregate.  The per-column results are bounded by the column count.
    """
    fps = []
    for c in columns:
        v = F.col(c).cast("double")
        fps += [F.bit_xor(F.xxhash64(F.col(key), v)).alias(f"{c}__a"),
                F.bit_xor(F.xxhash64(v, F.col(key), F.lit(7))).alias(f"{c}__b")]
    row = df.agg(*fps).first()
    groups: dict[tuple, list[str]] = {}
    for c in columns:
        groups.setdefault((row[f"{c}__a"], row[f"{c}__b"]), []).append(c)
    pairs = [(a, b) for g in groups.values() for i, a in enumerate(g) for b in g[i + 1:]]
    confirmed: set[tuple[str, str]] = set()
    if pairs:
        checks = df.agg(*[F.count_if(~F.col(a).eqNullSafe(F.col(b))).alias(f"{a}__{b}") for a, b in pairs]).first()
        confirmed = {(a, b) for a, b in pairs if checks[f"{a}__{b}"] == 0}
    first_of: dict[str, str | None] = {}
    for i, c in enumerate(columns):
        first_of[c] = next((p for p in columns[:i] if (p, c) in confirmed), None)
    spark = df.sparkSession
    return spark.createDataFrame([(c, first_of[c], first_of[c] is None) for c in columns],
                                 "column string, duplicate_of string, kept boolean")


def drop_duplicate_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Value columns identical to an earlier column; the first of each set is kept."""
    return duplicate_columns(_wide(spark, folder), "id", VALUE_COLUMNS)


def distinct_value_classes(df: DataFrame, key: str, target: str, ns: Sequence[int]) -> DataFrame:
    """Classes of equal counts of distinct target values: ``min(floor(rank/step), n-1)``."""
    distinct = df.select(F.col(target).alias("_v")).distinct()
    ranked = global_rank(distinct, [F.col("_v")], value="_v", name="_rank", start=0)
    d = distinct.agg(F.count(F.lit(1))).scalar()
    cols = []
    for n in ns:
        step = F.floor(d / n)
        cols.append(F.when(step == 0, F.col("_rank")).otherwise(
            F.least(F.floor(F.col("_rank") / step), F.lit(n - 1))).cast("int").alias(f"class_{n}"))
    classes = ranked.select("_v", *cols)
    return df.join(classes, df[target].eqNullSafe(classes["_v"]), "inner").drop("_v")


def target_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rows binned into 2..5 classes of equal counts of distinct targets."""
    df = _wide(spark, folder).where(F.col("target").isNotNull()).select("id", "target")
    return distinct_value_classes(df, "id", "target", (2, 3, 4, 5)).select(
        "id", "target", "class_2", "class_3", "class_4", "class_5")


def shifted_sequence_match(spark: SparkSession, folder: str, lag: int = 0) -> DataFrame:
    """For one lag, each real row's value recovered from the unique matching donor row."""
    real = with_flags(_wide(spark, folder)).where(~F.col("synthetic"))
    return shifted_match(real, "id", "seq", lag)


def _leak_inputs(df: DataFrame) -> DataFrame:
    """Real rows with their first non-zero match (any lag < 38) and the log-mean fallback."""
    flagged = with_flags(df)
    real = flagged.where(~F.col("synthetic"))
    hits = first_hits(real, "id", "seq", MAX_LAGS)
    return (flagged.join(hits.hint("merge"), "id", "left")
            .withColumn("fallback", nonzero_log_mean(F.col("vals"))))


def leak_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per number of lags 1..38: values found, share correct and log RMSE with fallback."""
    base = _leak_inputs(_wide(spark, folder))
    labelled = base.where(F.col("target").isNotNull())
    return leak_table(labelled, "id", "target", "fallback", list(range(1, MAX_LAGS + 1)))


def leak_recovery(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Unlabelled rows predicted from recovered values at the best depth, else the fallback."""
    base = _leak_inputs(_wide(spark, folder)).cache()
    try:
        table = leak_table(base.where(F.col("target").isNotNull()), "id", "target", "fallback",
                           list(range(1, MAX_LAGS + 1)))
        rows = table.orderBy("n_lags").collect()
        best = next(r["n_lags"] for r in rows if r["best"])
        log.info("leak table: %s; chosen depth %d", [r.asDict() for r in rows], best)
        comp = compiled_value(F.col("first_lag"), F.col("first_value"), best)
        value = F.when(F.col("synthetic"), F.lit(0.0)).when(comp != 0, comp) \
            .otherwise(F.coalesce(F.col("fallback"), F.lit(0.0)))
        preds = base.where(F.col("target").isNull()).select("id", value.alias("target"))
        out_dir = out_dir or work_path(spark, "leak_recovery")
        preds.repartition(1).write.mode("overwrite").option("header", True).csv(out_dir)
        return spark.read.schema("id string, target double").option("header", True).csv(out_dir)
    finally:
        base.unpersist()


def size_class(x: Column, closed: str = "left") -> Column:
    """Five size classes with split points 0.1/0, 1e5, 1e6, 1e7; NULL and NaN give NULL."""
    if closed == "left":
        a, b, c, d = LEFT_SPLITS
        out = (F.when(x < a, 0).when(x < b, 1).when(x < c, 2).when(x < d, 3).otherwise(4))
    else:
        a, b, c, d = RIGHT_SPLITS
        out = (F.when(x <= a, 0).when(x <= b, 1).when(x <= c, 2).when(x <= d, 3).otherwise(4))
    return F.when(x.isNull() | F.isnan(x), F.lit(None)).otherwise(out).cast("int")


def size_buckets(spark: SparkSession, folder: str, closed: str = "left") -> DataFrame:
    """Size classes of s00, s01, s02 and c000 for every row."""
    df = _wide(spark, folder)
    return df.select("id", *[size_class(F.col(c), closed).alias(f"b_{c}") for c in ("s00", "s01", "s02", "c000")])


def log_histogram(df: DataFrame, value: Column, bins: int) -> DataFrame:
    """Equal-width histogram of a column with every bin present, counts and density."""
    x = df.select(value.alias("x"))
    stats = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count("x").alias("n"))
    lo, hi, n = (stats.select(c).scalar() for c in ("lo", "hi", "n"))
    width = (hi - lo) / bins
    b = F.when(width == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("x") - lo) / width), F.lit(bins - 1))).cast("int")
    counts = x.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spine = x.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    lower = lo + F.col("bin") * width
    return spine.join(counts, "bin", "left").select(
        "bin", lower.alias("lower"), (lower + width).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.when(width > 0, F.coalesce("count", F.lit(0)) / (n * width)).alias("density"))


def target_histogram(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    """Distribution of log1p of positive targets in equal-width bins."""
    df = _wide(spark, folder).where(F.col("target") > 0)
    return log_histogram(df, F.log1p("target"), bins)


def regression_errors(df: DataFrame, label: str, pred: str, fold: str) -> DataFrame:
    """MSE, RMSE and RMSLE per fold and overall, with the mean and spread of fold RMSE."""
    def block(g):
        err = F.pow(F.col(label) - F.col(pred), 2)
        lerr = F.pow(F.log1p(F.col(label)) - F.log1p(F.abs(F.col(pred))), 2)
        return g.agg(F.count(F.lit(1)).alias("n"), F.avg(err).alias("mse"),
                     F.sqrt(F.avg(err)).alias("rmse"), F.sqrt(F.avg(lerr)).alias("rmsle"))
    per = block(df.groupBy(F.col(fold).alias("fold")))
    spread = per.agg(F.avg("rmse").alias("m"), F.stddev_pop("rmse").alias("s"))
    overall = block(df.groupBy()).select(F.lit("all").alias("fold"), "*")
    overall = overall.select("*", spread.select("m").scalar().alias("fold_rmse_mean"),
                             spread.select("s").scalar().alias("fold_rmse_std"))
    per = per.select("*", F.lit(None).cast("double").alias("fold_rmse_mean"),
                     F.lit(None).cast("double").alias("fold_rmse_std"))
    return per.unionByName(overall)


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in regression errors: target against s00, folds by the id's first character."""
    df = _wide(spark, folder).where(F.col("target").isNotNull()).select(
        F.col("target").alias("y"), F.col("s00").alias("p"), F.substring("id", 1, 1).alias("f"))
    return regression_errors(df, "y", "p", "f")


def blend(tables: Sequence[DataFrame], key: str, weights: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Inner-join prediction tables on the key and take the weighted mean."""
    out = tables[0]
    for t in tables[1:]:
        out = out.join(t, key, "inner")
    total = sum(F.col(n) * w for n, w in zip(names, weights))
    return out.select(key, *names, total.alias("blended"))


def blend_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in blend: 0.6 of s00 and 0.4 of positive s01, over ids present in both."""
    df = _wide(spark, folder)
    a = df.select("id", F.col("s00").alias("pred_a"))
    b = df.where(F.col("s01") > 0).select("id", F.col("s01").alias("pred_b"))
    out = blend([a, b], "id", [0.6, 0.4], ["pred_a", "pred_b"])
    log.info("blend rows: a=%d b=%d joined=%d", a.count(), b.count(), out.count())
    return out


# Reference SQL (DuckDB dialect, tables as views under their names).
_VALS = "[" + ", ".join(VALUE_COLUMNS) + "]"
_SEQ = "[" + ", ".join(S_COLUMNS) + "]"

SYNTHETIC_ROW_FLAGS_SQL = f"""
SELECT id, target IS NOT NULL AS labelled,
       NOT list_bool_and(list_transform({_VALS}, lambda x: round_even(x, 2) = x)) AS synthetic
FROM wide_rows
"""

COLUMN_SPARSITY_SQL = f"""
WITH l AS (UNPIVOT wide_rows ON {", ".join(VALUE_COLUMNS)} INTO NAME "column" VALUE v)
SELECT "column", count(DISTINCT v) AS "distinct", count(*) FILTER (v = 0) AS zeros,
       (count(*) - count(*) FILTER (v = 0)) / count(*) AS nonzero_share
FROM l GROUP BY "column"
"""

DROP_CONSTANT_COLUMNS_SQL = f"""
WITH l AS (UNPIVOT wide_rows ON {", ".join(VALUE_COLUMNS)} INTO NAME "column" VALUE v),
c AS (
  SELECT "column",
         coalesce(min(coalesce(v, 0)) FILTER (target IS NOT NULL) = max(coalesce(v, 0)) FILTER (target IS NOT NULL), true) AS const_labelled,
         coalesce(min(coalesce(v, 0)) FILTER (target IS NULL) = max(coalesce(v, 0)) FILTER (target IS NULL), true) AS const_unlabelled
  FROM l GROUP BY "column")
SELECT "column", const_labelled, const_unlabelled, const_labelled OR const_unlabelled AS dropped FROM c
"""

TARGET_CLASSES_SQL = """
WITH d AS (SELECT DISTINCT target FROM wide_rows WHERE target IS NOT NULL),
r AS (SELECT target, row_number() OVER (ORDER BY target) - 1 AS rk, count(*) OVER () AS n FROM d),
c AS (SELECT target,
        CAST(CASE WHEN n // 2 = 0 THEN rk ELSE least(rk // (n // 2), 1) END AS INT) AS class_2,
        CAST(CASE WHEN n // 3 = 0 THEN rk ELSE least(rk // (n // 3), 2) END AS INT) AS class_3,
        CAST(CASE WHEN n // 4 = 0 THEN rk ELSE least(rk // (n // 4), 3) END AS INT) AS class_4,
        CAST(CASE WHEN n // 5 = 0 THEN rk ELSE least(rk // (n // 5), 4) END AS INT) AS class_5
      FROM r)
SELECT w.id, w.target, c.class_2, c.class_3, c.class_4, c.class_5
FROM wide_rows w JOIN c USING (target)
"""

SHIFTED_SEQUENCE_MATCH_SQL = f"""
WITH real AS (
  SELECT id, {_SEQ} AS seq FROM wide_rows
  WHERE list_bool_and(list_transform({_VALS}, lambda x: round_even(x, 2) = x))),
donors AS (
  SELECT seq[3:40] AS k, any_value(seq[1]) AS value FROM real GROUP BY 1 HAVING count(*) = 1)
SELECT r.id, coalesce(d.value, 0.0) AS value
FROM real r LEFT JOIN donors d ON r.seq[1:38] = d.k
"""

SIZE_BUCKETS_SQL = """
SELECT id,
  CAST(CASE WHEN s00 IS NULL OR isnan(s00) THEN NULL WHEN s00 < 0.1 THEN 0 WHEN s00 < 1e5 THEN 1 WHEN s00 < 1e6 THEN 2 WHEN s00 < 1e7 THEN 3 ELSE 4 END AS INT) AS b_s00,
  CAST(CASE WHEN s01 IS NULL OR isnan(s01) THEN NULL WHEN s01 < 0.1 THEN 0 WHEN s01 < 1e5 THEN 1 WHEN s01 < 1e6 THEN 2 WHEN s01 < 1e7 THEN 3 ELSE 4 END AS INT) AS b_s01,
  CAST(CASE WHEN s02 IS NULL OR isnan(s02) THEN NULL WHEN s02 < 0.1 THEN 0 WHEN s02 < 1e5 THEN 1 WHEN s02 < 1e6 THEN 2 WHEN s02 < 1e7 THEN 3 ELSE 4 END AS INT) AS b_s02,
  CAST(CASE WHEN c000 IS NULL OR isnan(c000) THEN NULL WHEN c000 < 0.1 THEN 0 WHEN c000 < 1e5 THEN 1 WHEN c000 < 1e6 THEN 2 WHEN c000 < 1e7 THEN 3 ELSE 4 END AS INT) AS b_c000
FROM wide_rows
"""

TARGET_HISTOGRAM_SQL = """
WITH x AS (SELECT ln(1 + target) AS x FROM wide_rows WHERE target > 0),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n, (max(x) - min(x)) / 50 AS w FROM x),
b AS (SELECT CAST(CASE WHEN s.w = 0 THEN 0 ELSE least(floor((x.x - s.lo) / s.w), 49) END AS INT) AS bin
      FROM x, s),
c AS (SELECT bin, count(*) AS cnt FROM b GROUP BY bin)
SELECT g.bin, s.lo + g.bin * s.w AS lower, s.lo + g.bin * s.w + s.w AS upper,
       coalesce(c.cnt, 0) AS count,
       CASE WHEN s.w > 0 THEN coalesce(c.cnt, 0) / (s.n * s.w) END AS density
FROM (SELECT CAST(range AS INT) AS bin FROM range(50)) g CROSS JOIN s LEFT JOIN c USING (bin)
"""

REGRESSION_METRICS_SQL = """
WITH d AS (SELECT target AS y, s00 AS p, substr(id, 1, 1) AS f FROM wide_rows WHERE target IS NOT NULL),
per AS (SELECT f AS fold, count(*) AS n, avg((y - p) ^ 2) AS mse, sqrt(avg((y - p) ^ 2)) AS rmse,
               sqrt(avg((ln(1 + y) - ln(1 + abs(p))) ^ 2)) AS rmsle FROM d GROUP BY f)
SELECT fold, n, mse, rmse, rmsle, NULL::DOUBLE AS fold_rmse_mean, NULL::DOUBLE AS fold_rmse_std FROM per
UNION ALL
SELECT 'all', count(*), avg((y - p) ^ 2), sqrt(avg((y - p) ^ 2)),
       sqrt(avg((ln(1 + y) - ln(1 + abs(p))) ^ 2)),
       (SELECT avg(rmse) FROM per), (SELECT stddev_pop(rmse) FROM per)
FROM d
"""

BLEND_PREDICTIONS_SQL = """
SELECT a.id, a.s00 AS pred_a, b.s01 AS pred_b, 0.6 * a.s00 + 0.4 * b.s01 AS blended
FROM wide_rows a JOIN wide_rows b ON a.id = b.id AND b.s01 > 0
"""
