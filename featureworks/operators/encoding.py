"""Role inference and automatic encoding of any table into one feature vector.

Roles come from the schema plus one cardinality pass.  Fitting an encoder
collects bounded statistics only (means, modes, frequent levels per column)
and freezes them into SQL expressions; the fitted encoder is an MLlib
``SQLTransformer`` stage followed by a ``VectorAssembler``, so it is saved and
reloaded with the model and applied to any number of rows without Python.

Rules: real numbers get mean fill and a missing flag; integers mode fill and a
flag; binaries 0 fill and a flag; categories and ids their top levels plus
'other' and 'missing'; dates the
days to a reference date and their weekday on the unit circle; date lists the
days since first and last and an empty flag; text and URLs hashed tokens and
the URL host.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from typing import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DateType, NumericType, StringType,
                               TimestampType, IntegralType)

log = logging.getLogger(__name__)


@dataclass
class Roles:
    response: str | None
    roles: dict[str, str] = field(default_factory=dict)


def infer_roles(df: DataFrame, response: str | None = None, exclude: Sequence[str] = (),
                max_levels: int = 100) -> Roles:
    """Role of every predictor from its type and exact distinct count (one pass)."""
    cols = [c for c in df.columns if c != response and c not in exclude]
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    stats = df.agg(F.count(F.lit(1)).alias("_n"),
                   *[F.count_distinct(c).alias(f"{c}__d") for c in cols],
                   *[F.avg(F.length(c)).alias(f"{c}__len") for c in cols if isinstance(dtypes[c], StringType)],
                   *[F.avg(F.col(c).rlike("^https?://").cast("double")).alias(f"{c}__url")
                     for c in cols if isinstance(dtypes[c], StringType)]).first()
    n = stats["_n"] or 1
    roles = {}
    for c in cols:
        t, d = dtypes[c], stats[f"{c}__d"]
        if isinstance(t, BooleanType):
            roles[c] = "binary"
        elif isinstance(t, (TimestampType, DateType)):
            roles[c] = "date"
        elif isinstance(t, ArrayType):
            roles[c] = "date_list"
        elif isinstance(t, IntegralType):
            roles[c] = "binary" if d <= 2 else "integral"
        elif isinstance(t, NumericType):
            roles[c] = "binary" if d <= 2 else "real"
        elif isinstance(t, StringType):
            if (stats[f"{c}__url"] or 0) > 0.5:
                roles[c] = "url"
            elif d >= 0.9 * n:
                roles[c] = "id"
            elif d <= max_levels:
                roles[c] = "picklist"
            else:
                roles[c] = "text"
        else:
            roles[c] = "ignored"
    return Roles(response, roles)


def _q(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def _lit(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(float(v)) if isinstance(v, float) else str(v)


@dataclass
class FittedEncoder:
    expressions: list[tuple[str, str]]  # (slot name, SQL expression)
    shared: list[tuple[str, str]] = field(default_factory=list)  # columns that several slots read

    @property
    def slots(self) -> list[str]:
        return [n for n, _ in self.expressions]

    def sql(self, keep: Sequence[str]) -> str:
        cols = [_q(k) for k in keep] + [f"CAST({e} AS DOUBLE) AS {_q(n)}" for n, e in self.expressions]
        inner = ", ".join(["*"] + [f"{e} AS {_q(n)}" for n, e in self.shared])
        return f"SELECT {', '.join(cols)} FROM (SELECT {inner} FROM __THIS__)"

    def stages(self, keep: Sequence[str], out: str = "features") -> list:
        return [SQLTransformer(statement=self.sql(keep)),
                VectorAssembler(inputCols=self.slots, outputCol=out, handleInvalid="keep")]

    def transform(self, df: DataFrame, keep: Sequence[str], out: str = "features") -> DataFrame:
        return PipelineModel(stages=self.stages(keep, out)).transform(df)


def fit_encoder(df: DataFrame, roles: Roles, as_of: str = "2025-06-01",
                drop_slots: Sequence[str] = (), top_levels: int = 20, min_support: int = 10,
                text_width: int = 32) -> FittedEncoder:
    """Collect per-column statistics on ``df`` (training rows) and freeze the expressions.

    A category or id column gets a slot for each of its ``top_levels`` most
    frequent levels that have ``min_support`` rows or more; all others count as
    'other'.  The tokens of a text are counted in ``text_width`` hashed slots.
    """
    r = roles.roles
    numeric = [c for c, k in r.items() if k in ("real", "integral")]
    cats = [c for c, k in r.items() if k in ("picklist", "id")]
    binaries = [c for c, k in r.items() if k == "binary"]
    stats = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"{c}__mean") for c in numeric if r[c] == "real"],
                   *[F.mode(F.col(c), deterministic=True).alias(f"{c}__mode") for c in numeric if r[c] == "integral"]).first() \
        if numeric else None
    levels: dict[str, list] = {}
    if cats:
        long = df.select(*[F.col(c).cast("string").alias(c) for c in cats]).unpivot([], cats, "c", "v") \
            .where(F.col("v").isNotNull())
        counts = long.groupBy("c", "v").count().where(F.col("count") >= min_support)
        w = Window.partitionBy("c").orderBy(F.col("count").desc(), F.col("v"))
        top = counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top_levels).collect()
        for row in top:
            levels.setdefault(row["c"], []).append(row["v"])
    bin_levels: dict[str, str] = {}
    str_bins = [c for c in binaries if isinstance(df.schema[c].dataType, StringType)]
    if str_bins:
        got = df.select(*[F.max(c).alias(c) for c in str_bins]).first()
        bin_levels = {c: got[c] for c in str_bins}
    exprs: list[tuple[str, str]] = []
    shared: list[tuple[str, str]] = []
    for c, k in r.items():
        qc = _q(c)
        if k == "real":
            m = stats[f"{c}__mean"] if stats else None
            exprs += [(c, f"coalesce(CAST({qc} AS DOUBLE), {_lit(float(m or 0.0))})"),
                      (f"{c}__missing", f"CAST({qc} IS NULL AS INT)")]
        elif k == "integral":
            m = stats[f"{c}__mode"] if stats else None
            exprs += [(c, f"coalesce(CAST({qc} AS DOUBLE), {_lit(float(m or 0))})"),
                      (f"{c}__missing", f"CAST({qc} IS NULL AS INT)")]
        elif k == "binary":
            if c in bin_levels:
                one = bin_levels[c]
                val = "0.0" if one is None else f"CASE WHEN {qc} = {_lit(one)} THEN 1.0 ELSE 0.0 END"
                exprs += [(c, f"CASE WHEN {qc} IS NULL THEN 0.0 ELSE {val} END")]
            else:
                exprs += [(c, f"coalesce(CAST({qc} AS DOUBLE), 0.0)")]
            exprs.append((f"{c}__missing", f"CAST({qc} IS NULL AS INT)"))
        elif k in ("picklist", "id"):
            vocab = levels.get(c, [])
            for i, v in enumerate(vocab):
                exprs.append((f"{c}__{i}", f"CAST(CAST({qc} AS STRING) <=> {_lit(v)} AS INT)"))
            inlist = ", ".join(_lit(v) for v in vocab) or "NULL"
            exprs.append((f"{c}__other", f"CAST({qc} IS NOT NULL AND NOT coalesce(CAST({qc} AS STRING) IN ({inlist}), false) AS INT)"))
            exprs.append((f"{c}__missing", f"CAST({qc} IS NULL AS INT)"))
        elif k == "date":
            exprs += [(f"{c}__days", f"coalesce(datediff(DATE {_lit(as_of)}, CAST({qc} AS DATE)), 0)"),
                      (f"{c}__dow_sin", f"coalesce(sin(2 * pi() * (dayofweek({qc}) - 1) / 7), 0.0)"),
                      (f"{c}__dow_cos", f"coalesce(cos(2 * pi() * (dayofweek({qc}) - 1) / 7), 0.0)"),
                      (f"{c}__missing", f"CAST({qc} IS NULL AS INT)")]
        elif k == "date_list":
            exprs += [(f"{c}__since_first", f"coalesce(datediff(DATE {_lit(as_of)}, CAST(timestamp_millis(array_min({qc})) AS DATE)), 0)"),
                      (f"{c}__since_last", f"coalesce(datediff(DATE {_lit(as_of)}, CAST(timestamp_millis(array_max({qc})) AS DATE)), 0)"),
                      (f"{c}__empty", f"CAST(coalesce(size({qc}), 0) <= 0 AS INT)")]
        elif k in ("text", "url"):
            toks = f"filter(split(lower(coalesce({qc}, '')), '[^\\\\p{{L}}\\\\p{{N}}]+'), t -> t <> '')"
            # Split and hash each text once, not once per slot.
            shared.append((f"{c}__buckets", f"transform({toks}, t -> pmod(hash(t), {text_width}))"))
            for j in range(text_width):
                exprs.append((f"{c}__h{j}", f"size(filter({_q(c + '__buckets')}, b -> b = {j}))"))
            if k == "url":
                exprs.append((f"{c}__has_host", f"CAST(try_parse_url({qc}, 'HOST') IS NOT NULL AS INT)"))
    exprs = [(n, e) for n, e in exprs if n not in set(drop_slots)]
    return FittedEncoder(exprs, shared)


def slot_checks(encoded: DataFrame, label: str, slots: Sequence[str], min_variance: float = 1e-5,
                max_corr: float = 0.95) -> list[tuple[str, str]]:
    """Slots to drop: (slot, reason) for no variance or leak-level correlation with the label."""
    aggs = []
    y = F.col(label).cast("double")
    for s in slots:
        x = F.col(s).cast("double")
        aggs += [F.var_samp(x).alias(f"{s}__v"), F.var_samp(F.when(x.isNotNull(), y)).alias(f"{s}__vy"),
                 F.covar_samp(x, y).alias(f"{s}__cv")]
    row = encoded.agg(*aggs).first()
    out = []
    for s in slots:
        v, vy, cv = row[f"{s}__v"], row[f"{s}__vy"], row[f"{s}__cv"]
        c = cv / (v * vy) ** 0.5 if v and vy and cv is not None else None
        if v is None or v < min_variance:
            out.append((s, "no variance"))
        elif c is not None and abs(c) > max_corr:
            out.append((s, "leak-level correlation"))
    return out
