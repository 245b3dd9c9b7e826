"""Credit risk: application ratios, roll-ups of other lenders' credits and
earlier repayments, the applicant feature table, folds, profiling and
statistical checks against default."""

from __future__ import annotations

from typing import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from featureworks.operators.stats import array_moments, chi2_sf, kolmogorov_q
from featureworks.operators.windows import global_rank, running_totals
from featureworks.session import use_utc
from featureworks.sources.tables import read_table

NOT_EMPLOYED = 365243
NUMERIC_COLUMNS = ["cnt_children", "amt_income_total", "amt_credit", "amt_annuity",
                   "amt_goods_price", "days_birth", "days_employed", "ext_source_1",
                   "ext_source_2", "ext_source_3", "flag_document_3", "flag_document_6"]
DISCRETE_COLUMNS = ["name_contract_type", "code_gender", "flag_own_car", "flag_own_realty",
                    "name_income_type", "organization_type", "cnt_children",
                    "flag_document_3", "flag_document_6"]
RATIO_COLUMNS = ["days_employed", "credit_to_annuity", "credit_to_goods", "inc_per_child",
                 "inc_by_org", "employ_to_birth", "annuity_to_income", "sources_prod",
                 "ext_sources_mean", "scores_std", "credit_to_income"]
BUREAU_NUMERIC = [("days_credit", ("mean", "var")), ("days_credit_enddate", ("mean",)),
                  ("days_credit_update", ("mean",)), ("credit_day_overdue", ("mean",)),
                  ("amt_credit_max_overdue", ("mean",)), ("amt_credit_sum", ("mean", "sum")),
                  ("amt_credit_sum_debt", ("mean", "sum")), ("cnt_credit_prolong", ("sum",))]
CREDIT_STATUSES = ["Active", "Bad debt", "Closed", "Sold"]
INSTALMENT_SPEC = [("dpd", ("max", "mean", "sum", "min", "std")),
                   ("dbd", ("max", "mean", "sum", "min", "std")),
                   ("payment_perc", ("max", "mean", "var", "min", "std")),
                   ("payment_diff", ("max", "mean", "var", "min", "std")),
                   ("amt_instalment", ("max", "mean", "sum", "min", "std")),
                   ("amt_payment", ("min", "max", "mean", "sum", "std")),
                   ("days_entry_payment", ("max", "mean", "sum", "std"))]


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


def _level_name(level: str) -> str:
    return level.lower().replace(" ", "_")


# ---------------------------------------------------------------- applications

def ratio_features(apps: DataFrame) -> DataFrame:
    """Sentinel cleaning plus ratio and external-score features of applications.

    Rows with gender 'XNA' are dropped; ratios are NULL when a side is NULL or
    the divisor is 0.  The income median per organisation is a grouped exact
    median joined back; the fallback for an undefined score spread is one
    scalar over all kept rows.
    """
    kept = apps.where(~F.col("code_gender").eqNullSafe("XNA")).withColumn(
        "days_employed", F.when(F.col("days_employed") != NOT_EMPLOYED, F.col("days_employed")))
    by_org = kept.groupBy("organization_type").agg(
        F.percentile("amt_income_total", 0.5).alias("inc_by_org"))
    scores = F.filter(F.array("ext_source_1", "ext_source_2", "ext_source_3"), lambda x: x.isNotNull())
    m = array_moments(scores)
    std = F.when(m["n"] >= 2, F.sqrt(m["m2"] / (m["n"] - 1)))
    mean = F.when(m["n"] > 0, m["mean"])
    dv = lambda a, b: F.try_divide(F.col(a).cast("double") if isinstance(a, str) else a,
                                   F.col(b).cast("double") if isinstance(b, str) else b)
    out = kept.join(by_org, "organization_type", "left").select(
        "sk_id_curr", "target", F.col("days_employed").cast("int").alias("days_employed"),
        dv("amt_credit", "amt_annuity").alias("credit_to_annuity"),
        dv("amt_credit", "amt_goods_price").alias("credit_to_goods"),
        dv("amt_income_total", 1 + F.col("cnt_children")).alias("inc_per_child"),
        F.col("inc_by_org").cast("double").alias("inc_by_org"),
        dv("days_employed", "days_birth").alias("employ_to_birth"),
        dv("amt_annuity", 1 + F.col("amt_income_total")).alias("annuity_to_income"),
        (F.col("ext_source_1") * F.col("ext_source_2") * F.col("ext_source_3")).alias("sources_prod"),
        mean.alias("ext_sources_mean"),
        std.alias("_std"),
        dv("amt_credit", "amt_income_total").alias("credit_to_income"))
    fallback = out.agg(F.avg("_std")).scalar()
    return out.withColumn("scores_std", F.coalesce(F.col("_std"), fallback)).select(
        "sk_id_curr", "target", *RATIO_COLUMNS)


def application_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Applications (gender not 'XNA') with cleaned sentinels and ratio/score features."""
    return ratio_features(_t(spark, folder, "applications"))


def bureau_rollup(bureau: DataFrame) -> DataFrame:
    """Other lenders' credits per applicant: all, active and closed blocks plus status shares."""
    segments = {"buro": F.lit(True), "active": F.col("credit_active") == "Active",
                "closed": F.col("credit_active") == "Closed"}
    cols = []
    for prefix, cond in segments.items():
        present = F.count_if(cond) > 0
        for column, stats in BUREAU_NUMERIC:
            v = F.when(cond, F.col(column).cast("double"))
            for s in stats:
                if s == "mean":
                    e = F.avg(v)
                elif s == "var":
                    e = F.var_samp(v)
                else:
                    e = F.coalesce(F.sum(v), F.lit(0.0))
                cols.append(F.when(present, e).alias(f"{prefix}_{column}_{s}"))
    for level in CREDIT_STATUSES:
        hit = F.coalesce(F.col("credit_active") == level, F.lit(False)).cast("double")
        cols.append(F.avg(hit).alias(f"buro_credit_active_{_level_name(level)}_mean"))
    cols.append(F.count(F.lit(1)).alias("buro_count"))
    return bureau.groupBy("sk_id_curr").agg(*cols)


def bureau_features(spark: SparkSession, folder: str) -> DataFrame:
    """One row per applicant with bureau credits: aggregates over all, active and closed credits."""
    return bureau_rollup(_t(spark, folder, "bureau"))


def _payments(inst: DataFrame) -> DataFrame:
    late = F.col("days_entry_payment") - F.col("days_instalment")
    return inst.select(
        "sk_id_curr", "sk_id_prev", "num_instalment_version", "amt_instalment", "amt_payment",
        "days_entry_payment",
        F.try_divide("amt_payment", "amt_instalment").alias("payment_perc"),
        (F.col("amt_instalment") - F.col("amt_payment")).alias("payment_diff"),
        (F.coalesce(F.greatest(late, F.lit(0.0)), F.lit(0.0)) + 0.0).alias("dpd"),
        (F.coalesce(F.greatest(-late, F.lit(0.0)), F.lit(0.0)) + 0.0).alias("dbd"))


def instalment_rollup(inst: DataFrame) -> DataFrame:
    """Repayment behaviour per applicant: lateness, earliness, paid share and shortfall."""
    p = _payments(inst)
    cols = [F.count_distinct("num_instalment_version").alias("instal_num_instalment_version_nunique")]
    fns = {"max": F.max, "min": F.min, "mean": F.avg, "std": F.stddev_samp, "var": F.var_samp,
           "sum": lambda c: F.coalesce(F.sum(c), F.lit(0.0))}
    for column, stats in INSTALMENT_SPEC:
        for s in stats:
            cols.append(fns[s](F.col(column).cast("double")).cast("double").alias(f"instal_{column}_{s}"))
    cols.append(F.count(F.lit(1)).alias("instal_count"))
    return p.groupBy("sk_id_curr").agg(*cols)


def instalment_features(spark: SparkSession, folder: str) -> DataFrame:
    """One row per applicant with instalments: repayment statistics."""
    return instalment_rollup(_t(spark, folder, "instalments"))


def instalment_loan_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Instalments to each earlier loan, then loans to the applicant (unweighted means)."""
    p = _payments(_t(spark, folder, "instalments"))
    loans = p.groupBy("sk_id_curr", "sk_id_prev").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("amt_payment"), F.lit(0.0)).alias("paid"),
        F.avg("dpd").alias("dpd_mean"))
    return loans.groupBy("sk_id_curr").agg(
        F.count(F.lit(1)).alias("loans"), F.avg("rows").alias("rows_mean"),
        F.avg("paid").alias("paid_mean"), F.avg("dpd_mean").alias("dpd_mean_mean"),
        F.max("paid").alias("paid_max"))


def applicant_table(apps: DataFrame, bureau: DataFrame, inst: DataFrame) -> DataFrame:
    """Application ratios left-joined with the bureau and instalment roll-ups (wide form)."""
    return (ratio_features(apps)
            .join(bureau_rollup(bureau), "sk_id_curr", "left")
            .join(instalment_rollup(inst), "sk_id_curr", "left"))


def feature_names(table: DataFrame) -> list[str]:
    return [c for c in table.columns if c not in ("sk_id_curr", "target")]


def credit_features(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Applicant feature table: 85 named features in one map per applicant, written as a table."""
    from featureworks.session import work_path
    wide = applicant_table(_t(spark, folder, "applications"), _t(spark, folder, "bureau"),
                           _t(spark, folder, "instalments"))
    pairs = []
    for c in feature_names(wide):
        pairs += [F.lit(c), F.col(c).cast("double")]
    table = wide.select("sk_id_curr", "target", F.create_map(*pairs).alias("features"))
    out_dir = out_dir or work_path(spark, "credit_features")
    table.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


# ---------------------------------------------------------------- folds and encodings

def assign_folds(df: DataFrame, key: str, k: int = 5, stratify: str | None = None,
                 seed: int = 42, name: str = "fold") -> DataFrame:
    """k-fold membership, stratified by a class column: sizes per class differ by at most 1.

    Rows are ordered by a seeded hash of the key (ties by the key) and numbered
    consecutively per class with a bucketed global rank; the fold is that
    number modulo k.  The result depends only on the keys, classes and seed.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    bucket = F.shiftright(h, 52)
    group = [stratify] if stratify else []
    ranked = global_rank(df.withColumn("_h", h), [F.col("_h"), F.col(key)], group=group,
                         bucket=bucket, name="_rank", start=0)
    return ranked.withColumn(name, (F.col("_rank") % k).cast("int")).drop("_h", "_rank")


def stratified_folds(spark: SparkSession, folder: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Labelled applications in k folds, balanced within each class."""
    apps = _t(spark, folder, "applications").where(F.col("target").isNotNull())
    folds = assign_folds(apps.select("sk_id_curr", "target"), "sk_id_curr", k, "target", seed)
    return folds.select("sk_id_curr", "target", "fold")


DUMMY_VOCABULARY = {
    "name_contract_type": ["Cash loans", "Revolving loans"],
    "code_gender": ["F", "M"],
    "name_income_type": ["Commercial associate", "Pensioner", "State servant", "Working"],
}


def dummy_encode(df: DataFrame, vocab: dict[str, Sequence[str]], key: str,
                 null_level: bool = True) -> DataFrame:
    """0/1 columns ``<col>_<level>`` for a fixed vocabulary, plus ``<col>_nan``."""
    cols = [F.col(key)]
    for column, levels in vocab.items():
        for lv in levels:
            cols.append(F.coalesce(F.col(column) == F.lit(lv), F.lit(False)).cast("int")
                        .alias(f"{column}_{_level_name(lv)}"))
        if null_level:
            cols.append(F.col(column).isNull().cast("int").alias(f"{column}_nan"))
    return df.select(*cols)


def dummy_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Applications with their category columns as indicator columns."""
    return dummy_encode(_t(spark, folder, "applications"), DUMMY_VOCABULARY, "sk_id_curr")


# ---------------------------------------------------------------- statistics

@pandas_udf(DoubleType())
def _chi2_sf_udf(stat: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([chi2_sf(s, d) for s, d in zip(stat, dof)], dtype="float64")


def chi_square_table(df: DataFrame, label: str, features: Sequence[str], q: float = 0.05) -> DataFrame:
    """Pearson chi-square of each discrete feature against the label, with BH selection.

    The contingency counts are one grouped aggregate in long form; NULL is a
    level.  Only one row per feature reaches the Python tail function.
    """
    long = df.select(label, *[F.col(c).cast("string").alias(c) for c in features]).unpivot(
        [label], list(features), "feature", "value")
    cells = long.groupBy("feature", "value", label).agg(F.count(F.lit(1)).alias("o"))
    w_f = Window.partitionBy("feature")
    r = F.sum("o").over(Window.partitionBy("feature", "value"))
    c = F.sum("o").over(Window.partitionBy("feature", label))
    n = F.sum("o").over(w_f)
    cells = cells.withColumn("_term", F.col("o") * F.col("o") * n / (r * c))
    table = cells.groupBy("feature").agg(
        F.count_distinct(F.struct("value")).alias("levels"),
        (F.sum("_term") - F.sum("o")).alias("chi2"),
        F.count_distinct(label).alias("_classes"))
    table = table.withColumn("dof", ((F.col("levels") - 1) * (F.col("_classes") - 1)).cast("int"))
    table = table.withColumn("p", _chi2_sf_udf(F.col("chi2"), F.col("dof").cast("double")))
    m = len(features)
    # the table has one row per feature, so this ordering window is bounded
    w = Window.orderBy(F.col("p").asc_nulls_last(), F.col("feature"))
    table = table.withColumn("_i", F.row_number().over(w))
    passing = F.when(F.col("p") <= F.col("_i") * F.lit(q / m), F.col("p"))
    threshold = F.max(passing).over(Window.partitionBy())
    return table.select("feature", "levels", "chi2", "dof", "p",
                        F.coalesce(F.col("p") <= threshold, F.lit(False)).alias("selected"))


def chi_square_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Discrete application columns tested for independence from default (5% FDR)."""
    apps = _t(spark, folder, "applications").where(F.col("target").isNotNull())
    return chi_square_table(apps, "target", DISCRETE_COLUMNS)


def ks_table(a: DataFrame, b: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic and asymptotic p-value per column.

    Counts per (column, value) from both samples, then running totals over the
    values in range buckets — the largest gap of the two step functions.
    """
    def long(df, tag):
        return (df.select(*[F.col(c).cast("double").alias(c) for c in columns])
                .unpivot([], list(columns), "column", "value")
                .where(F.col("value").isNotNull())
                .select("column", "value", F.lit(tag).alias("s")))
    both = long(a, "a").unionByName(long(b, "b"))
    counts = both.groupBy("column", "value").agg(
        F.count_if(F.col("s") == "a").alias("ca"), F.count_if(F.col("s") == "b").alias("cb"))
    totals = counts.groupBy("column").agg(F.sum("ca").alias("n_a"), F.sum("cb").alias("n_b"))
    cum = running_totals(counts, "value", ["ca", "cb"], group=["column"])
    # one row per column, so broadcasting the totals is bounded
    gaps = cum.join(F.broadcast(totals), "column").select(
        "column", "n_a", "n_b",
        F.abs(F.try_divide(F.col("ca_cum"), F.col("n_a")) - F.try_divide(F.col("cb_cum"), F.col("n_b"))).alias("gap"))
    d = gaps.groupBy("column", "n_a", "n_b").agg(F.max("gap").alias("d"))
    en = F.sqrt(F.col("n_a") * F.col("n_b") / (F.col("n_a") + F.col("n_b")))
    present = totals.select("column")
    out = present.join(d, "column", "left")
    return out.select("column", F.coalesce("n_a", F.lit(0)).cast("bigint").alias("n_a"),
                      F.coalesce("n_b", F.lit(0)).cast("bigint").alias("n_b"), "d",
                      kolmogorov_q(en * F.col("d")).alias("p"))


def ks_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric application columns compared between labelled and unlabelled rows."""
    apps = _t(spark, folder, "applications")
    a = apps.where(F.col("target").isNotNull())
    b = apps.where(F.col("target").isNull())
    cols = spark.createDataFrame([(c,) for c in NUMERIC_COLUMNS], "column string")
    table = ks_table(a, b, NUMERIC_COLUMNS)
    return cols.join(table, "column", "left").select(
        "column", F.coalesce("n_a", F.lit(0)).cast("bigint").alias("n_a"),
        F.coalesce("n_b", F.lit(0)).cast("bigint").alias("n_b"), "d", "p")


def describe_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Row count, and per column count, mean, sample std, min and max, in long form."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__std"), F.min(v).alias(f"{c}__min"),
                 F.max(v).alias(f"{c}__max")]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.col("_rows").alias("rows"),
                     F.col(f"{c}__count").alias("count"), F.col(f"{c}__mean").alias("mean"),
                     F.col(f"{c}__std").alias("std"), F.col(f"{c}__min").alias("min"),
                     F.col(f"{c}__max").alias("max")) for c in columns]
    return one.select(F.inline(F.array(*rows)))


def describe_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the numeric application columns."""
    return describe_table(_t(spark, folder, "applications"), NUMERIC_COLUMNS)


def label_checks(df: DataFrame, label: str, features: Sequence[str],
                 min_variance: float = 1e-5, max_corr: float = 0.95) -> DataFrame:
    """Per feature: variance and correlation with the label, flagging no-variance and leaks."""
    aggs = []
    y = F.col(label).cast("double")
    for c in features:
        x = F.col(c).cast("double")
        yy = F.when(x.isNotNull(), y)
        aggs += [F.count(x).alias(f"{c}__n"), F.var_samp(x).alias(f"{c}__vx"),
                 F.var_samp(yy).alias(f"{c}__vy"), F.covar_samp(x, yy).alias(f"{c}__cov")]
    one = df.agg(*aggs)
    rows = []
    for c in features:
        vx, vy, cov = F.col(f"{c}__vx"), F.col(f"{c}__vy"), F.col(f"{c}__cov")
        corr = F.when((vx > 0) & (vy > 0), cov / F.sqrt(vx * vy))
        no_var = F.coalesce(vx < min_variance, F.lit(True))
        leak = F.coalesce(F.abs(corr) > max_corr, F.lit(False))
        rows.append(F.struct(F.lit(c).alias("feature"), F.col(f"{c}__n").alias("n"),
                             vx.alias("variance"), corr.alias("corr"), no_var.alias("no_variance"),
                             leak.alias("leak"), (no_var | leak).alias("dropped")))
    return one.select(F.inline(F.array(*rows)))


def sanity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric application features checked against default for no variance and leaks."""
    apps = _t(spark, folder, "applications").where(F.col("target").isNotNull())
    return label_checks(apps, "target", NUMERIC_COLUMNS)


def binary_curve_metrics(df: DataFrame, label: str, score: str, threshold: float = 0.5) -> DataFrame:
    """ROC and precision-recall areas over distinct thresholds, and precision/recall/F1 at one cut.

    Scores are counted per distinct value, then cumulated in descending order
    with bucketed running totals (no single-task sort of the table).
    """
    pos = F.col(label) > 0
    per = df.groupBy(F.col(score).cast("double").alias("_s")).agg(
        F.count_if(pos).alias("tp"), F.count_if(~pos).alias("fp"))
    per = per.withColumn("_neg", -F.col("_s"))
    cum = running_totals(per, "_neg", ["tp", "fp"])
    totals = per.agg(F.sum("tp").alias("P"), F.sum("fp").alias("N"))
    P, N = totals.select("P").scalar(), totals.select("N").scalar()
    tp, fp = F.col("tp_cum").cast("double"), F.col("fp_cum").cast("double")
    tp0, fp0 = tp - F.col("tp"), fp - F.col("fp")
    prec = tp / (tp + fp)
    prec0 = F.when(tp0 + fp0 > 0, tp0 / (tp0 + fp0)).otherwise(prec)
    roc = (fp - fp0) * (tp + tp0) / 2.0
    pr = (tp - tp0) * (prec + prec0) / 2.0
    cut = F.col("_s") >= threshold
    curve = cum.agg(F.sum(roc).alias("_roc"), F.sum(pr).alias("_pr"),
                    F.sum(F.when(cut, F.col("tp"))).alias("_tp"),
                    F.sum(F.when(cut, F.col("fp"))).alias("_fp"))
    tp_c = F.coalesce(F.col("_tp"), F.lit(0)).cast("double")
    fp_c = F.coalesce(F.col("_fp"), F.lit(0)).cast("double")
    precision = F.when(tp_c + fp_c > 0, tp_c / (tp_c + fp_c))
    recall = F.when(P > 0, tp_c / P)
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall))
    return curve.select(
        (P + N).cast("bigint").alias("n"),
        F.when((P > 0) & (N > 0), F.col("_roc") / (P * N)).alias("roc_auc"),
        F.when(P > 0, F.col("_pr") / P).alias("pr_auc"),
        precision.alias("precision"), recall.alias("recall"), f1.alias("f1"))


def binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """ROC/PR areas and thresholded metrics of the stand-in score 1 - ext_source_2."""
    apps = _t(spark, folder, "applications").where(
        F.col("target").isNotNull() & F.col("ext_source_2").isNotNull())
    return binary_curve_metrics(apps.select(F.col("target").alias("label"),
                                            (1 - F.col("ext_source_2")).alias("score")),
                                "label", "score")


# Reference SQL (DuckDB dialect, tables as views under their names).
APPLICATION_RATIOS_SQL = """
WITH kept AS (
  SELECT * REPLACE (CASE WHEN days_employed <> 365243 THEN days_employed END AS days_employed)
  FROM applications WHERE code_gender IS DISTINCT FROM 'XNA'),
org AS (SELECT organization_type, quantile_cont(amt_income_total, 0.5) AS inc_by_org
        FROM kept GROUP BY 1),
base AS (
  SELECT k.*, o.inc_by_org,
         list_filter([ext_source_1, ext_source_2, ext_source_3], lambda x: x IS NOT NULL) AS s
  FROM kept k LEFT JOIN org o USING (organization_type)),
f AS (
  SELECT *, CASE WHEN len(s) >= 2 THEN list_stddev_samp(s) END AS std0 FROM base)
SELECT sk_id_curr, target, days_employed,
       amt_credit / nullif(amt_annuity, 0) AS credit_to_annuity,
       amt_credit / nullif(amt_goods_price, 0) AS credit_to_goods,
       amt_income_total / nullif(1 + cnt_children, 0) AS inc_per_child,
       inc_by_org,
       days_employed / nullif(days_birth, 0) AS employ_to_birth,
       amt_annuity / nullif(1 + amt_income_total, 0) AS annuity_to_income,
       ext_source_1 * ext_source_2 * ext_source_3 AS sources_prod,
       list_avg(s) AS ext_sources_mean,
       coalesce(std0, (SELECT avg(std0) FROM f)) AS scores_std,
       amt_credit / nullif(amt_income_total, 0) AS credit_to_income
FROM f
"""

BUREAU_FEATURES_SQL = """
SELECT sk_id_curr,
  avg(days_credit) AS buro_days_credit_mean, var_samp(days_credit) AS buro_days_credit_var,
  avg(days_credit_enddate) AS buro_days_credit_enddate_mean,
  avg(days_credit_update) AS buro_days_credit_update_mean,
  avg(credit_day_overdue) AS buro_credit_day_overdue_mean,
  avg(amt_credit_max_overdue) AS buro_amt_credit_max_overdue_mean,
  avg(amt_credit_sum) AS buro_amt_credit_sum_mean, coalesce(sum(amt_credit_sum), 0) AS buro_amt_credit_sum_sum,
  avg(amt_credit_sum_debt) AS buro_amt_credit_sum_debt_mean,
  coalesce(sum(amt_credit_sum_debt), 0) AS buro_amt_credit_sum_debt_sum,
  CAST(coalesce(sum(cnt_credit_prolong), 0) AS DOUBLE) AS buro_cnt_credit_prolong_sum,
  CASE WHEN count(*) FILTER (credit_active = 'Active') > 0 THEN avg(days_credit) FILTER (credit_active = 'Active') END AS active_days_credit_mean,
  CASE WHEN count(*) FILTER (credit_active = 'Active') > 0 THEN var_samp(days_credit) FILTER (credit_active = 'Active') END AS active_days_credit_var,
  CASE WHEN count(*) FILTER (credit_active = 'Active') > 0 THEN avg(days_credit_enddate) FILTER (credit_active = 'Active') END AS active_days_credit_enddate_mean,
  CASE WHEN count(*) FILTER (credit_active = 'Active') > 0 THEN avg(days_credit_update) FILTER (credit_active = 'Active') END AS active_days_credit_update_mean,
  CASE WHEN count(*) FILTER (credit_active = 'Active') > 0 THEN avg(credit_day_overdue) FILTER (credit_active = 'Active') END AS active_credit_day_overdue_mean,
  CASE WHEN count(*) FILTER (credit_active = 'Active') > 0 THEN avg(amt_credit_max_overdue) FILTER (credit_active = 'Active') END AS active_amt_credit_max_overdue_mean,
  CASE WHEN count(*) FILTER (credit_active = 'Active') > 0 THEN avg(amt_credit_sum) FILTER (credit_active = 'Active') END AS active_amt_credit_sum_mean,
  CASE WHEN count(*) FILTER (credit_active = 'Active') > 0 THEN coalesce(sum(amt_credit_sum) FILTER (credit_active = 'Active'), 0) END AS active_amt_credit_sum_sum,
  CASE WHEN count(*) FILTER (credit_active = 'Active') > 0 THEN avg(amt_credit_sum_debt) FILTER (credit_active = 'Active') END AS active_amt_credit_sum_debt_mean,
  CASE WHEN count(*) FILTER (credit_active = 'Active') > 0 THEN coalesce(sum(amt_credit_sum_debt) FILTER (credit_active = 'Active'), 0) END AS active_amt_credit_sum_debt_sum,
  CASE WHEN count(*) FILTER (credit_active = 'Active') > 0 THEN CAST(coalesce(sum(cnt_credit_prolong) FILTER (credit_active = 'Active'), 0) AS DOUBLE) END AS active_cnt_credit_prolong_sum,
  CASE WHEN count(*) FILTER (credit_active = 'Closed') > 0 THEN avg(days_credit) FILTER (credit_active = 'Closed') END AS closed_days_credit_mean,
  CASE WHEN count(*) FILTER (credit_active = 'Closed') > 0 THEN var_samp(days_credit) FILTER (credit_active = 'Closed') END AS closed_days_credit_var,
  CASE WHEN count(*) FILTER (credit_active = 'Closed') > 0 THEN avg(days_credit_enddate) FILTER (credit_active = 'Closed') END AS closed_days_credit_enddate_mean,
  CASE WHEN count(*) FILTER (credit_active = 'Closed') > 0 THEN avg(days_credit_update) FILTER (credit_active = 'Closed') END AS closed_days_credit_update_mean,
  CASE WHEN count(*) FILTER (credit_active = 'Closed') > 0 THEN avg(credit_day_overdue) FILTER (credit_active = 'Closed') END AS closed_credit_day_overdue_mean,
  CASE WHEN count(*) FILTER (credit_active = 'Closed') > 0 THEN avg(amt_credit_max_overdue) FILTER (credit_active = 'Closed') END AS closed_amt_credit_max_overdue_mean,
  CASE WHEN count(*) FILTER (credit_active = 'Closed') > 0 THEN avg(amt_credit_sum) FILTER (credit_active = 'Closed') END AS closed_amt_credit_sum_mean,
  CASE WHEN count(*) FILTER (credit_active = 'Closed') > 0 THEN coalesce(sum(amt_credit_sum) FILTER (credit_active = 'Closed'), 0) END AS closed_amt_credit_sum_sum,
  CASE WHEN count(*) FILTER (credit_active = 'Closed') > 0 THEN avg(amt_credit_sum_debt) FILTER (credit_active = 'Closed') END AS closed_amt_credit_sum_debt_mean,
  CASE WHEN count(*) FILTER (credit_active = 'Closed') > 0 THEN coalesce(sum(amt_credit_sum_debt) FILTER (credit_active = 'Closed'), 0) END AS closed_amt_credit_sum_debt_sum,
  CASE WHEN count(*) FILTER (credit_active = 'Closed') > 0 THEN CAST(coalesce(sum(cnt_credit_prolong) FILTER (credit_active = 'Closed'), 0) AS DOUBLE) END AS closed_cnt_credit_prolong_sum,
  avg(CASE WHEN credit_active = 'Active' THEN 1.0 ELSE 0.0 END) AS buro_credit_active_active_mean,
  avg(CASE WHEN credit_active = 'Bad debt' THEN 1.0 ELSE 0.0 END) AS buro_credit_active_bad_debt_mean,
  avg(CASE WHEN credit_active = 'Closed' THEN 1.0 ELSE 0.0 END) AS buro_credit_active_closed_mean,
  avg(CASE WHEN credit_active = 'Sold' THEN 1.0 ELSE 0.0 END) AS buro_credit_active_sold_mean,
  count(*) AS buro_count
FROM bureau GROUP BY sk_id_curr
"""

INSTALMENT_FEATURES_SQL = """
WITH p AS (
  SELECT sk_id_curr, num_instalment_version, amt_instalment, amt_payment, days_entry_payment,
         amt_payment / nullif(amt_instalment, 0) AS payment_perc,
         amt_instalment - amt_payment AS payment_diff,
         coalesce(greatest(days_entry_payment - days_instalment, 0), 0) AS dpd,
         coalesce(greatest(days_instalment - days_entry_payment, 0), 0) AS dbd
  FROM instalments)
SELECT sk_id_curr, count(DISTINCT num_instalment_version) AS instal_num_instalment_version_nunique,
  max(dpd) AS instal_dpd_max, avg(dpd) AS instal_dpd_mean, coalesce(sum(dpd), 0) AS instal_dpd_sum,
  min(dpd) AS instal_dpd_min, stddev_samp(dpd) AS instal_dpd_std,
  max(dbd) AS instal_dbd_max, avg(dbd) AS instal_dbd_mean, coalesce(sum(dbd), 0) AS instal_dbd_sum,
  min(dbd) AS instal_dbd_min, stddev_samp(dbd) AS instal_dbd_std,
  max(payment_perc) AS instal_payment_perc_max, avg(payment_perc) AS instal_payment_perc_mean,
  var_samp(payment_perc) AS instal_payment_perc_var, min(payment_perc) AS instal_payment_perc_min,
  stddev_samp(payment_perc) AS instal_payment_perc_std,
  max(payment_diff) AS instal_payment_diff_max, avg(payment_diff) AS instal_payment_diff_mean,
  var_samp(payment_diff) AS instal_payment_diff_var, min(payment_diff) AS instal_payment_diff_min,
  stddev_samp(payment_diff) AS instal_payment_diff_std,
  max(amt_instalment) AS instal_amt_instalment_max, avg(amt_instalment) AS instal_amt_instalment_mean,
  coalesce(sum(amt_instalment), 0) AS instal_amt_instalment_sum, min(amt_instalment) AS instal_amt_instalment_min,
  stddev_samp(amt_instalment) AS instal_amt_instalment_std,
  min(amt_payment) AS instal_amt_payment_min, max(amt_payment) AS instal_amt_payment_max,
  avg(amt_payment) AS instal_amt_payment_mean, coalesce(sum(amt_payment), 0) AS instal_amt_payment_sum,
  stddev_samp(amt_payment) AS instal_amt_payment_std,
  max(days_entry_payment) AS instal_days_entry_payment_max, avg(days_entry_payment) AS instal_days_entry_payment_mean,
  coalesce(sum(days_entry_payment), 0) AS instal_days_entry_payment_sum,
  stddev_samp(days_entry_payment) AS instal_days_entry_payment_std,
  count(*) AS instal_count
FROM p GROUP BY sk_id_curr
"""

INSTALMENT_LOAN_ROLLUP_SQL = """
WITH l AS (
  SELECT sk_id_curr, sk_id_prev, count(*) AS rows, coalesce(sum(amt_payment), 0) AS paid,
         avg(coalesce(greatest(days_entry_payment - days_instalment, 0), 0)) AS dpd_mean
  FROM instalments GROUP BY 1, 2)
SELECT sk_id_curr, count(*) AS loans, avg(rows) AS rows_mean, avg(paid) AS paid_mean,
       avg(dpd_mean) AS dpd_mean_mean, max(paid) AS paid_max
FROM l GROUP BY 1
"""

DUMMY_COLUMNS_SQL = """
SELECT sk_id_curr,
  CAST(coalesce(name_contract_type = 'Cash loans', false) AS INT) AS name_contract_type_cash_loans,
  CAST(coalesce(name_contract_type = 'Revolving loans', false) AS INT) AS name_contract_type_revolving_loans,
  CAST(name_contract_type IS NULL AS INT) AS name_contract_type_nan,
  CAST(coalesce(code_gender = 'F', false) AS INT) AS code_gender_f,
  CAST(coalesce(code_gender = 'M', false) AS INT) AS code_gender_m,
  CAST(code_gender IS NULL AS INT) AS code_gender_nan,
  CAST(coalesce(name_income_type = 'Commercial associate', false) AS INT) AS name_income_type_commercial_associate,
  CAST(coalesce(name_income_type = 'Pensioner', false) AS INT) AS name_income_type_pensioner,
  CAST(coalesce(name_income_type = 'State servant', false) AS INT) AS name_income_type_state_servant,
  CAST(coalesce(name_income_type = 'Working', false) AS INT) AS name_income_type_working,
  CAST(name_income_type IS NULL AS INT) AS name_income_type_nan
FROM applications
"""

DESCRIBE_APPLICATIONS_SQL = """
WITH l AS (
  UNPIVOT (SELECT CAST(cnt_children AS DOUBLE) AS cnt_children, amt_income_total, amt_credit,
                  amt_annuity, amt_goods_price, CAST(days_birth AS DOUBLE) AS days_birth,
                  CAST(days_employed AS DOUBLE) AS days_employed, ext_source_1, ext_source_2,
                  ext_source_3, CAST(flag_document_3 AS DOUBLE) AS flag_document_3,
                  CAST(flag_document_6 AS DOUBLE) AS flag_document_6 FROM applications)
  ON COLUMNS(*) INTO NAME "column" VALUE v)
SELECT c."column", (SELECT count(*) FROM applications) AS rows, count(l.v) AS count,
       avg(l.v) AS mean, stddev_samp(l.v) AS std, min(l.v) AS min, max(l.v) AS max
FROM (SELECT unnest(['cnt_children', 'amt_income_total', 'amt_credit', 'amt_annuity',
                     'amt_goods_price', 'days_birth', 'days_employed', 'ext_source_1',
                     'ext_source_2', 'ext_source_3', 'flag_document_3', 'flag_document_6']) AS "column") c
LEFT JOIN l USING ("column")
GROUP BY c."column"
"""

SANITY_CHECK_SQL = """
WITH l AS (
  UNPIVOT (SELECT target, CAST(cnt_children AS DOUBLE) AS cnt_children, amt_income_total, amt_credit,
                  amt_annuity, amt_goods_price, CAST(days_birth AS DOUBLE) AS days_birth,
                  CAST(days_employed AS DOUBLE) AS days_employed, ext_source_1, ext_source_2,
                  ext_source_3, CAST(flag_document_3 AS DOUBLE) AS flag_document_3,
                  CAST(flag_document_6 AS DOUBLE) AS flag_document_6
           FROM applications WHERE target IS NOT NULL)
  ON COLUMNS(* EXCLUDE (target)) INTO NAME feature VALUE x),
s AS (
  SELECT feature, count(x) AS n, var_samp(x) AS variance,
         CASE WHEN var_samp(x) > 0 AND var_samp(target) > 0
              THEN covar_samp(x, target) / sqrt(var_samp(x) * var_samp(target)) END AS corr
  FROM l GROUP BY feature)
SELECT feature, n, variance, corr, coalesce(variance < 1e-5, true) AS no_variance,
       coalesce(abs(corr) > 0.95, false) AS leak,
       coalesce(variance < 1e-5, true) OR coalesce(abs(corr) > 0.95, false) AS dropped
FROM s
"""
