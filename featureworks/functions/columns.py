"""Column-level helpers: selection, renaming, casting, segment predicates,
recoding, sentinels, fills, clipping, ratios, dates, log transforms and
indicators.  Each returns one projection (no ``withColumn`` loops)."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_features(df: DataFrame, exclude: Sequence[str] = (), like: Sequence[str] = (),
                    prefixes: Sequence[str] = (), drop: Sequence[str] = ()) -> DataFrame:
    """Columns chosen by case-insensitive exclusion, substring or prefix, minus a drop list."""
    ex = {c.lower() for c in exclude} | {c.lower() for c in drop}
    keep = []
    for c in df.columns:
        lc = c.lower()
        if lc in ex:
            continue
        if (like or prefixes) and not (any(s.lower() in lc for s in like)
                                       or any(lc.startswith(p.lower()) for p in prefixes)):
            continue
        keep.append(c)
    return df.select(*keep)


def prefix_columns(df: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Prefix every column except the keys."""
    return df.withColumnsRenamed({c: f"{prefix}{c}" for c in df.columns if c not in keep})


def cast_columns(df: DataFrame, types: dict[str, str], default=None) -> DataFrame:
    """Bulk cast; unparsable values become NULL, or ``default`` when given."""
    cols = []
    for c in df.columns:
        if c in types:
            v = F.col(c).try_cast(types[c])
            cols.append((F.coalesce(v, F.lit(default).cast(types[c])) if default is not None else v).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def segment(column: str, *, equals=None, isin: Sequence | None = None, not_in: Sequence | None = None,
            lo=None, hi=None, is_null: bool | None = None, contains: str | None = None) -> Column:
    """A segment predicate.  ``not_in`` keeps NULL (a complement of a membership test)."""
    c = F.col(column)
    conds = []
    if equals is not None:
        conds.append(c == F.lit(equals))
    if isin is not None:
        conds.append(c.isin(*isin))
    if not_in is not None:
        conds.append(~F.coalesce(c.isin(*not_in), F.lit(False)))
    if lo is not None:
        conds.append(c >= F.lit(lo))
    if hi is not None:
        conds.append(c < F.lit(hi))
    if is_null is not None:
        conds.append(c.isNull() if is_null else c.isNotNull())
    if contains is not None:
        conds.append(c.contains(contains))
    out = F.lit(True)
    for x in conds:
        out = out & x
    return out


def recode(column: Column, cases: Sequence[tuple[Column, object]], default=None) -> Column:
    """Ordered ``when`` cases with a default (NULL input stays NULL unless a case says otherwise)."""
    expr = None
    for cond, value in cases:
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def nullify_sentinels(df: DataFrame, values_by_col: dict[str, Sequence]) -> DataFrame:
    """Marker values (365243, 0, '(not set)' and the like) become NULL."""
    cols = [F.when(~F.coalesce(F.col(c).isin(*values_by_col[c]), F.lit(False)), F.col(c)).alias(c)
            if c in values_by_col else F.col(c) for c in df.columns]
    return df.select(*cols)


def fill_nulls(df: DataFrame, value, columns: Sequence[str] | None = None) -> DataFrame:
    """Constant fill of NULL (and NaN for floating columns)."""
    return df.na.fill(value, list(columns) if columns else None)


def clip(column: Column, lo=None, hi=None) -> Column:
    """Cap a value; NULL stays NULL."""
    out = column
    if lo is not None:
        out = F.when(out < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out > F.lit(hi), F.lit(hi)).otherwise(out)
    return out


def ratio(a: Column, b: Column, smooth: bool = False) -> Column:
    """``a / b`` (NULL for a zero divisor) or the smoothed ``a / (1 + b)``."""
    return F.try_divide(a.cast("double"), (1 + b if smooth else b).cast("double"))


def parse_dates(column: Column, formats: Sequence[str]) -> Column:
    """The first format that parses, else NULL."""
    return F.coalesce(*[F.try_to_timestamp(column, F.lit(f)) for f in formats])


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts.cast("timestamp"))


def day_gap(day: Column, as_of) -> Column:
    """Signed whole days from ``day`` to ``as_of`` (negative before it)."""
    return F.datediff(F.to_date(day), F.lit(as_of) if not isinstance(as_of, Column) else as_of)


def age_in_months(start: Column, as_of) -> Column:
    """Fractional months as days / 30."""
    return F.datediff(F.lit(as_of), F.to_date(start)) / 30.0


def predicted_date(start, day: Column) -> Column:
    """``start + round_half_even(day - 1)`` days."""
    return F.date_add(F.lit(start) if not isinstance(start, Column) else start, F.bround(day - 1).cast("int"))


def log_transform(column: Column, kind: str = "log1p") -> Column:
    """``log1p``, inverse ``expm1``, signed ``sign(x) log1p(|x|)`` or ``round(log1p(x))`` as a class."""
    if kind == "log1p":
        return F.log1p(column)
    if kind == "expm1":
        return F.expm1(column)
    if kind == "signed":
        return F.signum(column) * F.log1p(F.abs(column))
    if kind == "class":
        return F.bround(F.log1p(column), 0).cast("int")
    raise ValueError(kind)


def present(column: Column) -> Column:
    return column.isNotNull().cast("int")


def equal(a: Column, b: Column) -> Column:
    """1 when two columns are equal (NULL equal to NULL), else 0."""
    return a.eqNullSafe(b).cast("int")


def clean_utf8(column: Column) -> Column:
    """Text with invalid UTF-8 bytes as NULL."""
    return F.try_validate_utf8(column)


def infer_numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Cast a text column to double only if every non-NULL value parses (one pass)."""
    text = [c for c, t in df.dtypes if t == "string" and c not in exclude]
    if not text:
        return df
    ok = df.agg(*[F.bool_and(F.col(c).isNull() | F.col(c).try_cast("double").isNotNull()).alias(c)
                  for c in text]).first()
    return df.select(*[F.col(c).try_cast("double").alias(c) if c in text and ok[c] else F.col(c)
                       for c in df.columns])
