"""String, JSON and date-text helpers as Column expressions.

JSON objects held in text columns are parsed once per column into
``map<string,string>`` (quoted numbers stay text and are cast afterwards), and
keys are read from the map, so a row is parsed once however many keys are
extracted.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MISSING_MARKERS = ("(not set)", "(none)", "not available in demo dataset")
# Unicode white space as Python's str.split() sees it, for collapsing runs.
WHITESPACE_RUN = "[\\s\\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+"
JSON_END = "end of text"
QUOTES_AND_BRACES = "[\"'{}]"


def json_map(c: str | Column) -> Column:
    """Parse a JSON object into a string map; invalid text or a non-object gives NULL.

    The parser ignores what follows a complete value, so the text is followed by a second value, which
    is only found where the first one ends with the text.
    """
    col = F.col(c) if isinstance(c, str) else c
    both = F.from_json(F.concat(F.lit("["), col, F.lit(f',{{"{JSON_END}":""}}]')), "array<map<string,string>>",
                       {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    whole = (F.size(both) == 2) & F.map_contains_key(F.get(both, F.lit(1)), F.lit(JSON_END))
    return F.when(whole, F.get(both, F.lit(0)))


def nullify_markers(c: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Marker strings become NULL."""
    return F.when(c.isin(*markers), F.lit(None).cast("string")).otherwise(c)


def json_bool(c: Column) -> Column:
    return F.when(c == "true", F.lit(1.0)).when(c == "false", F.lit(0.0))


def flatten_json(df: DataFrame, keys_by_col: dict[str, Sequence[str]],
                 numeric: dict[str, Sequence[str]] | None = None,
                 boolean: dict[str, Sequence[str]] | None = None,
                 keep: Sequence[Column] = ()) -> DataFrame:
    """Replace JSON text columns by ``<column>_<key>`` columns.

    A missing key is NULL; marker strings become NULL; ``numeric`` keys are
    cast to double (unparsable as NULL) and ``boolean`` keys become 1.0/0.0.
    """
    numeric = numeric or {}
    boolean = boolean or {}
    parsed = df.select(*keep, *[json_map(c).alias(f"__{c}") for c in keys_by_col])
    out = []
    for c, keys in keys_by_col.items():
        for k in keys:
            v = F.try_element_at(F.col(f"__{c}"), F.lit(k))
            if k in numeric.get(c, ()):
                v = v.try_cast("double")
            elif k in boolean.get(c, ()):
                v = json_bool(v)
            else:
                v = nullify_markers(v)
            out.append(v.alias(f"{c}_{k}"))
    passthrough = [F.col(n) for n in parsed.columns if not n.startswith("__")]
    return parsed.select(*passthrough, *out)


def cross_category(a: Column, b: Column) -> Column:
    """``a_b`` with a NULL side written as the text 'null'."""
    return F.concat(F.coalesce(a, F.lit("null")), F.lit("_"), F.coalesce(b, F.lit("null")))


def clean_text(c: Column) -> Column:
    """Strip quotes and braces, collapse Unicode white-space runs to one space, trim."""
    stripped = F.regexp_replace(c, QUOTES_AND_BRACES, "")
    return F.trim(F.regexp_replace(stripped, WHITESPACE_RUN, " "))


def parse_compact_date(c: Column) -> Column:
    """``yyyyMMdd`` text to a date; anything else (wrong length, impossible day) is NULL."""
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def hashed_terms(tokens: Column, width: int) -> tuple[Column, Column]:
    """Sparse term counts of a token array hashed into ``width`` slots.

    Uses Spark's Murmur3 ``hash`` (seed 42), the same hash as MLlib's
    ``HashingTF``; indices are ascending and values are counts.
    """
    idx = F.transform(tokens, lambda t: F.pmod(F.hash(t), F.lit(width)))
    uniq = F.array_sort(F.array_distinct(idx))
    counts = F.transform(uniq, lambda i: F.size(F.filter(idx, lambda j: j == i)).cast("double"))
    return uniq, counts
