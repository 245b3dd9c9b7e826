"""Web sessions: JSON flattening, visitor roll-ups, category audits, keyword
cleaning and counting, time features, date rewriting, drift checks between
training and scoring periods, and text features.

The raw export is all text; four columns hold JSON objects.  Each object is
parsed once per row into a string map and its keys are read from it.
"""

from __future__ import annotations

import datetime as dt
import logging
import math
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureworks.functions.text import (clean_text, cross_category, flatten_json, hashed_terms,
                                         json_map, parse_compact_date)
from featureworks.operators.windows import neighbours
from featureworks.session import use_utc, work_path
from featureworks.sources.tables import read_all_text

log = logging.getLogger(__name__)

RAW_COLUMNS = ["channelGrouping", "date", "device", "fullVisitorId", "geoNetwork", "sessionId",
               "socialEngagementType", "totals", "trafficSource", "visitId", "visitNumber",
               "visitStartTime"]
JSON_KEYS = {
    "device": ["browser", "browserVersion", "browserSize", "operatingSystem",
               "operatingSystemVersion", "isMobile", "mobileDeviceBranding", "mobileDeviceModel",
               "mobileInputSelector", "mobileDeviceInfo", "mobileDeviceMarketingName",
               "flashVersion", "language", "screenColors", "screenResolution", "deviceCategory"],
    "geoNetwork": ["continent", "subContinent", "country", "region", "metro", "city", "cityId",
                   "networkDomain", "latitude", "longitude", "networkLocation"],
    "totals": ["visits", "hits", "pageviews", "bounces", "newVisits", "transactionRevenue"],
    "trafficSource": ["campaign", "source", "medium", "keyword", "adwordsClickInfo",
                      "referralPath", "isTrueDirect", "adContent", "campaignCode"],
}
NUMERIC_KEYS = {"totals": JSON_KEYS["totals"]}
BOOLEAN_KEYS = {"device": ["isMobile"], "trafficSource": ["isTrueDirect"]}
EXPECTED_KEYS = {"device": ("eq", 16), "geoNetwork": ("eq", 11), "totals": ("le", 6),
                 "trafficSource": ("le", 9)}
LEVEL_COLUMNS = ["channelGrouping", "device_browser", "device_operatingSystem",
                 "device_deviceCategory", "geoNetwork_continent", "geoNetwork_country",
                 "trafficSource_source", "trafficSource_medium"]
SCORE_FROM = 20250701
REVENUE_UNIT = 1_000_000.0


def raw_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The raw export with every column as text; a missing column is an error."""
    use_utc(spark)
    return read_all_text(spark, folder, "ga_sessions", RAW_COLUMNS)


def flatten_sessions(raw: DataFrame) -> DataFrame:
    """One typed flat row per raw row: 8 plain columns and 42 JSON keys."""
    keep = [F.col("channelGrouping"), F.col("date").try_cast("bigint").alias("date"),
            F.col("fullVisitorId"), F.col("sessionId"), F.col("socialEngagementType"),
            F.col("visitId"), F.col("visitNumber").try_cast("double").alias("visitNumber"),
            F.col("visitStartTime").try_cast("double").alias("visitStartTime")]
    return flatten_json(raw, JSON_KEYS, NUMERIC_KEYS, BOOLEAN_KEYS, keep)


def flat_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_sessions(raw_sessions(spark, folder))


def session_flatten(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Raw sessions flattened into typed columns, written as a table and read back."""
    flat = flat_sessions(spark, folder)
    out_dir = out_dir or work_path(spark, "session_flatten")
    flat.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def visitor_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per visitor: sessions, total revenue and its log, and buying sessions."""
    flat = flat_sessions(spark, folder)
    rev = F.col("totals_transactionRevenue")
    out = flat.groupBy("fullVisitorId").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.coalesce(rev, F.lit(0.0)) / REVENUE_UNIT).alias("revenue"),
        F.count_if(rev > 0).alias("buying_sessions"))
    return out.select("fullVisitorId", "sessions", "revenue", F.log1p("revenue").alias("log_revenue"),
                      "buying_sessions")


def cross_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Combined category features from pairs of session categories."""
    f = flat_sessions(spark, folder)
    c = F.col
    return f.select("sessionId",
                    cross_category(c("channelGrouping"), c("device_browser")).alias("channel_browser"),
                    cross_category(c("device_operatingSystem"), c("device_deviceCategory")).alias("os_category"),
                    cross_category(c("geoNetwork_country"), c("channelGrouping")).alias("country_channel"),
                    cross_category(c("trafficSource_source"), c("trafficSource_medium")).alias("source_medium"))


def level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every (column, value) with its row count and the column's cardinality (NULL a value)."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column", "value")
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    card = F.count(F.lit(1)).over(Window.partitionBy("column"))
    return counts.select("column", "value", "rows", card.alias("cardinality"))


def category_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Levels of the session category columns with row counts and cardinalities."""
    return level_counts(flat_sessions(spark, folder), LEVEL_COLUMNS)


def field_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How many top-level keys each JSON column holds, per column and key count."""
    raw = raw_sessions(spark, folder)
    parts = []
    for c, (op, n) in EXPECTED_KEYS.items():
        keys = F.json_object_keys(F.col(c))
        nk = F.when(json_map(c).isNotNull(), F.size(keys)).cast("int")
        parts.append(raw.select(F.lit(c).alias("column"), nk.alias("n_keys")))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    out = long.groupBy("column", "n_keys").agg(F.count(F.lit(1)).alias("rows"))
    expected = None
    for c, (op, n) in EXPECTED_KEYS.items():
        test = (F.col("n_keys") == n) if op == "eq" else (F.col("n_keys") <= n)
        cond = (F.col("column") == c) & test
        expected = cond if expected is None else expected | cond
    return out.withColumn("expected", F.coalesce(expected, F.lit(False)))


def _keywords(raw: DataFrame) -> DataFrame:
    kw = F.try_element_at(json_map("trafficSource"), F.lit("keyword"))
    return raw.select("sessionId", kw.alias("raw")).where(F.col("raw").isNotNull())


def keyword_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Case-sensitive word counts of trimmed search keywords (split on single spaces)."""
    kw = _keywords(raw_sessions(spark, folder))
    tokens = kw.select(F.explode(F.split(F.trim(F.col("raw")), " ", -1)).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def clean_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Keywords with quotes and braces removed, white space collapsed, and a lower-case form."""
    kw = _keywords(raw_sessions(spark, folder))
    clean = clean_text(F.col("raw"))
    return kw.select("sessionId", "raw", clean.alias("clean"), F.lower(clean).alias("folded"))


def _epoch(dt_: dt.datetime) -> int:
    return int(dt_.replace(tzinfo=dt.timezone.utc).timestamp())


def visitor_lookback_aggregates(spark: SparkSession, folder: str,
                                cutoff: dt.datetime = dt.datetime(2025, 7, 1)) -> DataFrame:
    """Each visitor's sessions before a cutoff in one record, with 7- and 30-day look-backs."""
    c = _epoch(cutoff)
    flat = flat_sessions(spark, folder).where(F.col("visitStartTime") < c)
    t = F.col("visitStartTime")
    in7, in30 = t >= c - 7 * 86400, t >= c - 30 * 86400
    zero = F.lit(0.0)
    return flat.groupBy("fullVisitorId").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum(F.when(in7, F.coalesce("totals_pageviews", zero))), zero).alias("pageviews_7d"),
        F.coalesce(F.sum(F.when(in30, F.coalesce("totals_hits", zero))), zero).alias("hits_30d"),
        F.coalesce(F.sum(F.when(in30, F.coalesce("totals_transactionRevenue", zero) / REVENUE_UNIT)), zero)
        .alias("revenue_30d"),
        F.timestamp_seconds(F.min(t)).alias("first_visit"),
        F.timestamp_seconds(F.max(t)).alias("last_visit"))


def time_features(df: DataFrame, seconds: Column, date_text: Column) -> list[Column]:
    start = F.timestamp_seconds(seconds.try_cast("bigint"))
    hour = F.hour(start)
    weekday = F.dayofweek(start)
    day_text = parse_compact_date(date_text)
    two_pi = 2 * math.pi
    return [start.alias("start"), F.year(start).alias("year"), F.month(start).alias("month"),
            F.dayofmonth(start).alias("day"), hour.alias("hour"), weekday.alias("weekday"),
            F.sin(two_pi * hour / 24).alias("hour_sin"), F.cos(two_pi * hour / 24).alias("hour_cos"),
            F.sin(two_pi * (weekday - 1) / 7).alias("week_sin"),
            F.cos(two_pi * (weekday - 1) / 7).alias("week_cos"),
            day_text.alias("day_text"), (day_text != F.to_date(start)).alias("date_mismatch")]


def session_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar parts and circular encodings of each session's start, and a date-text check."""
    raw = raw_sessions(spark, folder)
    secs = F.when(F.col("visitStartTime").rlike("^-?[0-9]+$"), F.col("visitStartTime"))
    return raw.select("sessionId", *time_features(raw, secs, F.col("date")))


def reformat_session_dates(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Raw records with the date rewritten to yyyy-MM-dd, also written as text, one line each.

    In the text, tabs separate the fields, ``\\N`` stands for NULL, and tabs, line breaks and backslashes inside a field are
    written as ``\\t``, ``\\n``, ``\\r`` and ``\\\\``.
    """
    raw = raw_sessions(spark, folder)
    out = raw.withColumn("date", F.date_format(parse_compact_date(F.col("date")), "yyyy-MM-dd")).select(*RAW_COLUMNS)

    def field(c: str) -> Column:
        text = F.col(c)
        for char, written in (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
            text = F.replace(text, F.lit(char), F.lit(written))
        return F.coalesce(text, F.lit("\\N"))

    out.select(F.concat_ws("\t", *map(field, RAW_COLUMNS)).alias("value")).write.mode("overwrite").text(
        out_dir or work_path(spark, "session_dates"))
    return out


def session_split_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """One record per sessionId, with the totals of sessions split at midnight added up.

    Replayed rows count once.  What cannot be added comes from a part with the first date.
    """
    parts = raw_sessions(spark, folder).distinct()
    totals = json_map(F.col("totals"))
    others = [c for c in RAW_COLUMNS if c not in ("sessionId", "date", "totals")]
    # Equal first dates are settled by the other values, so the result does not depend on the order of rows.
    opening = F.struct(F.col("date").isNull().alias("undated"), "date", *others)
    parts = parts.select("sessionId", "date", opening.alias("opening"), totals.alias("totals"))
    merged = parts.groupBy("sessionId").agg(
        F.count("*").alias("parts"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        *[F.sum(F.try_element_at("totals", F.lit(k)).try_cast("double")).alias(k) for k in JSON_KEYS["totals"]],
        F.min("opening").alias("opening"))
    return merged.select("sessionId", "parts", "first_date", "last_date", *JSON_KEYS["totals"],
                         *[F.col(f"opening.{c}") for c in others])


def visitor_revisit_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Whole hours since each visitor's previous visit and until the next one."""
    raw = raw_sessions(spark, folder)
    visits = raw.select("fullVisitorId", "sessionId",
                        F.col("visitStartTime").try_cast("bigint").alias("visitStartTime")).distinct()
    t = F.col("visitStartTime")
    day = F.floor(t / 86400)
    linked = neighbours(visits, "fullVisitorId", ["visitStartTime", "sessionId"], day, "visitStartTime",
                        "_prev", "_next")
    return linked.select("fullVisitorId", "sessionId", "visitStartTime",
                         F.floor((t - F.col("_prev")) / 3600).cast("bigint").alias("hours_since_prev"),
                         F.floor((F.col("_next") - t) / 3600).cast("bigint").alias("hours_until_next"))


def ranked_codes(df: DataFrame, column: str, time: Column) -> DataFrame:
    """Integer codes of a category in sorted, first-seen and most-frequent order.

    The per-value table is bounded by the number of distinct values, so its
    orderings are small windows.
    """
    per = df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"), F.min(time).alias("_first"))
    rank = lambda *o: (F.row_number().over(Window.orderBy(*o)) - 1).cast("int")
    return per.select(column, rank(F.col(column)).alias("idx_sorted"),
                      rank(F.col("_first").asc_nulls_last(), F.col(column)).alias("idx_first_seen"),
                      rank(F.col("rows").desc(), F.col(column)).alias("idx_frequency"), "rows")


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Session channels as integers in sorted, first-seen and most-frequent order."""
    raw = raw_sessions(spark, folder)
    return ranked_codes(raw, "channelGrouping", F.col("visitStartTime").try_cast("double"))


def fill_and_drift(train: DataFrame, score: DataFrame, columns: Sequence[str],
                   numeric: Sequence[str], bins: int = 20,
                   max_empty: float = 0.99, max_fill_diff: float = 0.2,
                   max_divergence: float = 0.1) -> DataFrame:
    """Per column: fill rates in both periods and the Jensen-Shannon divergence of values.

    Numbers are binned on fixed-width bins over their joint range; every
    distinct text is a level of its own.
    """
    def long(df, tag):
        cols = [F.col(c).cast("string").alias(c) for c in columns]
        return df.select(*cols).unpivot([], list(columns), "column", "value").withColumn("period", F.lit(tag))
    both = long(train, "train").unionByName(long(score, "score"))
    num = both.where(F.col("column").isin(*numeric)).withColumn("x", F.col("value").try_cast("double"))
    bounds = num.groupBy("column").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    # one row per column: bounded broadcast
    num = num.join(F.broadcast(bounds), "column").withColumn(
        "level", F.when(F.col("x").isNull(), F.lit(None)).otherwise(
            F.when(F.col("hi") > F.col("lo"),
                   F.least(F.floor((F.col("x") - F.col("lo")) / (F.col("hi") - F.col("lo")) * bins),
                           F.lit(bins - 1))).otherwise(F.lit(0)).cast("string")))
    txt = both.where(~F.col("column").isin(*numeric)).withColumn("level", F.col("value"))
    levels = num.select("column", "period", "level").unionByName(txt.select("column", "period", "level"))
    counts = levels.groupBy("column", "level", "period").agg(F.count(F.lit(1)).alias("n"))
    dist = counts.groupBy("column", "level").agg(
        F.sum(F.when(F.col("period") == "train", F.col("n"))).alias("a"),
        F.sum(F.when(F.col("period") == "score", F.col("n"))).alias("b"))
    tot = dist.groupBy("column").agg(F.sum("a").alias("ta"), F.sum("b").alias("tb"),
                                     F.sum(F.when(F.col("level").isNotNull(), F.col("a"))).alias("fa"),
                                     F.sum(F.when(F.col("level").isNotNull(), F.col("b"))).alias("fb"))
    d = dist.where(F.col("level").isNotNull()).join(tot, "column")
    p = F.coalesce(F.col("a"), F.lit(0)) / F.col("fa")
    q = F.coalesce(F.col("b"), F.lit(0)) / F.col("fb")
    m = (p + q) / 2
    kl = lambda x: F.when(x > 0, x * F.log2(x / m)).otherwise(F.lit(0.0))
    js = d.groupBy("column").agg(F.sum(0.5 * kl(p) + 0.5 * kl(q)).alias("js_divergence"))
    out = tot.join(js, "column", "left").select(
        "column", (F.coalesce("fa", F.lit(0)) / F.col("ta")).alias("train_fill"),
        (F.coalesce("fb", F.lit(0)) / F.col("tb")).alias("score_fill"), "js_divergence")
    out = out.withColumn("fill_diff", F.abs(F.col("train_fill") - F.col("score_fill")))
    return out.select(
        "*", (F.greatest("train_fill", "score_fill") < 1 - max_empty).alias("mostly_empty"),
        (F.col("fill_diff") > max_fill_diff).alias("fill_shift"),
        F.coalesce(F.col("js_divergence") > max_divergence, F.lit(False)).alias("distribution_shift")
    ).withColumn("dropped", F.col("mostly_empty") | F.col("fill_shift") | F.col("distribution_shift"))


def raw_feature_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Flag flattened session columns that are mostly empty or drift between periods."""
    flat = flat_sessions(spark, folder)
    columns = [c for c in flat.columns if c not in ("fullVisitorId", "sessionId", "visitId", "date")]
    numeric = [c for c, t in flat.dtypes if t == "double" and c in columns]
    train = flat.where(F.col("date") < SCORE_FROM)
    score = flat.where(F.col("date") >= SCORE_FROM)
    return fill_and_drift(train, score, columns, numeric)


def text_features(spark: SparkSession, folder: str, width: int = 1024) -> DataFrame:
    """Hashed token counts of keywords and referral paths, and the traffic source's host."""
    flat = flat_sessions(spark, folder)
    kw_tokens = F.filter(F.split(F.lower(F.coalesce("trafficSource_keyword", F.lit(""))), "[^\\p{L}\\p{N}]+"),
                         lambda t: t != "")
    path_tokens = F.filter(F.split(F.lower(F.coalesce("trafficSource_referralPath", F.lit(""))), "[^\\p{L}\\p{N}]+"),
                           lambda t: t != "")
    ki, kv = hashed_terms(kw_tokens, width)
    pi, pv = hashed_terms(path_tokens, width)
    src = F.lower(F.col("trafficSource_source"))
    host = F.when(src.rlike("^[a-z0-9-]+(\\.[a-z0-9-]+)+$"),
                  F.try_parse_url(F.concat(F.lit("http://"), src), F.lit("HOST")))
    return flat.select("sessionId", ki.alias("keyword_idx"), kv.alias("keyword_counts"),
                       pi.alias("path_idx"), pv.alias("path_counts"), host.alias("source_host"),
                       F.substring_index(host, ".", -1).alias("source_tld"),
                       F.size(F.split(host, "\\.")).alias("source_host_parts"))


# Reference SQL (DuckDB dialect, tables as views under their names).
_FLAT_CTE = """
flat AS (
  SELECT *, TRY_CAST(json_extract_string(totals, '$.transactionRevenue') AS DOUBLE) AS rev,
         TRY_CAST(json_extract_string(totals, '$.pageviews') AS DOUBLE) AS pv,
         TRY_CAST(json_extract_string(totals, '$.hits') AS DOUBLE) AS hits,
         TRY_CAST(visitStartTime AS DOUBLE) AS t
  FROM ga_sessions)"""

VISITOR_REVENUE_ROLLUP_SQL = f"""
WITH {_FLAT_CTE}
SELECT fullVisitorId, count(*) AS sessions, sum(coalesce(rev, 0) / 1000000.0) AS revenue,
       ln(1 + sum(coalesce(rev, 0) / 1000000.0)) AS log_revenue, count(*) FILTER (rev > 0) AS buying_sessions
FROM flat GROUP BY fullVisitorId
"""

FIELD_COUNT_AUDIT_SQL = """
WITH l AS (
  SELECT 'device' AS "column", CASE WHEN json_type(device) = 'OBJECT' THEN CAST(len(json_keys(device)) AS INT) END AS n_keys FROM ga_sessions
  UNION ALL SELECT 'geoNetwork', CASE WHEN json_type(geoNetwork) = 'OBJECT' THEN CAST(len(json_keys(geoNetwork)) AS INT) END FROM ga_sessions
  UNION ALL SELECT 'totals', CASE WHEN json_type(totals) = 'OBJECT' THEN CAST(len(json_keys(totals)) AS INT) END FROM ga_sessions
  UNION ALL SELECT 'trafficSource', CASE WHEN json_type(trafficSource) = 'OBJECT' THEN CAST(len(json_keys(trafficSource)) AS INT) END FROM ga_sessions)
SELECT "column", n_keys, count(*) AS rows,
       coalesce(CASE "column" WHEN 'device' THEN n_keys = 16 WHEN 'geoNetwork' THEN n_keys = 11
                     WHEN 'totals' THEN n_keys <= 6 ELSE n_keys <= 9 END, false) AS expected
FROM l GROUP BY 1, 2
"""

KEYWORD_TOKEN_COUNTS_SQL = """
WITH k AS (SELECT json_extract_string(trafficSource, '$.keyword') AS kw FROM ga_sessions)
SELECT token, count(*) AS count
FROM (SELECT unnest(string_split(trim(kw, ' '), ' ')) AS token FROM k WHERE kw IS NOT NULL)
GROUP BY token
"""

VISITOR_LOOKBACK_AGGREGATES_SQL = f"""
WITH {_FLAT_CTE}
SELECT fullVisitorId, count(*) AS sessions,
       coalesce(sum(coalesce(pv, 0)) FILTER (t >= 1751328000 - 7 * 86400), 0) AS pageviews_7d,
       coalesce(sum(coalesce(hits, 0)) FILTER (t >= 1751328000 - 30 * 86400), 0) AS hits_30d,
       coalesce(sum(coalesce(rev, 0) / 1000000.0) FILTER (t >= 1751328000 - 30 * 86400), 0) AS revenue_30d,
       make_timestamp(CAST(min(t) * 1000000 AS BIGINT)) AS first_visit,
       make_timestamp(CAST(max(t) * 1000000 AS BIGINT)) AS last_visit
FROM flat WHERE t < 1751328000 GROUP BY fullVisitorId
"""

VISITOR_REVISIT_GAPS_SQL = """
WITH v AS (SELECT DISTINCT fullVisitorId, sessionId, TRY_CAST(visitStartTime AS BIGINT) AS visitStartTime FROM ga_sessions)
SELECT fullVisitorId, sessionId, visitStartTime,
  CAST(floor((visitStartTime - lag(visitStartTime) OVER w) / 3600) AS BIGINT) AS hours_since_prev,
  CAST(floor((lead(visitStartTime) OVER w - visitStartTime) / 3600) AS BIGINT) AS hours_until_next
FROM v WINDOW w AS (PARTITION BY fullVisitorId ORDER BY visitStartTime, sessionId)
"""

LABEL_ENCODE_SQL = """
WITH p AS (SELECT channelGrouping, count(*) AS rows, min(TRY_CAST(visitStartTime AS DOUBLE)) AS f
           FROM ga_sessions GROUP BY 1)
SELECT channelGrouping,
  CAST(row_number() OVER (ORDER BY channelGrouping) - 1 AS INT) AS idx_sorted,
  CAST(row_number() OVER (ORDER BY f NULLS LAST, channelGrouping) - 1 AS INT) AS idx_first_seen,
  CAST(row_number() OVER (ORDER BY rows DESC, channelGrouping) - 1 AS INT) AS idx_frequency,
  rows
FROM p
"""

_OTHER_COLUMNS = [c for c in RAW_COLUMNS if c not in ("sessionId", "date", "totals")]
SESSION_SPLIT_SESSIONS_SQL = f"""
WITH parts AS (SELECT DISTINCT {', '.join(RAW_COLUMNS)} FROM ga_sessions),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sessionId ORDER BY date NULLS LAST,
                               {', '.join(f'{c} NULLS FIRST' for c in _OTHER_COLUMNS)}) AS place FROM parts),
sums AS (
  SELECT sessionId, count(*) AS parts, min(date) AS first_date, max(date) AS last_date,
         {', '.join(f"sum(TRY_CAST(json_extract_string(totals, '$.{k}') AS DOUBLE)) AS {k}" for k in JSON_KEYS["totals"])}
  FROM parts GROUP BY sessionId)
SELECT sums.*, {', '.join(_OTHER_COLUMNS)}
FROM sums JOIN ranked ON ranked.sessionId IS NOT DISTINCT FROM sums.sessionId AND place = 1
"""
