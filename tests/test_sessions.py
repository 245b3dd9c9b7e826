import json
import os
import re

import pytest

from featureworks.plans import sessions as S
from tests.conftest import duck, rows_equal

CASES = [
    (S.visitor_revenue_rollup, S.VISITOR_REVENUE_ROLLUP_SQL),
    (S.field_count_audit, S.FIELD_COUNT_AUDIT_SQL),
    (S.keyword_token_counts, S.KEYWORD_TOKEN_COUNTS_SQL),
    (S.visitor_lookback_aggregates, S.VISITOR_LOOKBACK_AGGREGATES_SQL),
    (S.visitor_revisit_gaps, S.VISITOR_REVISIT_GAPS_SQL),
    (S.label_encode, S.LABEL_ENCODE_SQL),
    (S.session_split_sessions, S.SESSION_SPLIT_SESSIONS_SQL),
]
MARKERS = {"(not set)", "(none)", "not available in demo dataset"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, scale, job, sql):
    folder = os.path.join(root, scale)
    rows_equal(job(spark, folder), duck(folder), sql)


def _flat_row(raw):
    out = {}
    for obj, keys in S.JSON_KEYS.items():
        try:
            parsed = json.loads(raw[obj])
            parsed = parsed if isinstance(parsed, dict) else None
        except (TypeError, ValueError):
            parsed = None
        for k in keys:
            v = None if parsed is None else parsed.get(k)
            if obj == "totals":
                try:
                    v = float(v) if v is not None else None
                except ValueError:
                    v = None
            elif k in ("isMobile", "isTrueDirect"):
                v = {True: 1.0, False: 0.0}.get(v) if isinstance(v, bool) else None
            elif isinstance(v, dict):
                v = json.dumps(v, separators=(",", ":"))
            elif v is not None:
                v = None if str(v) in MARKERS else str(v)
            out[f"{obj}_{k}"] = v
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_session_flatten_matches_python_json(spark, root, scale):
    folder = os.path.join(root, scale)
    got = S.session_flatten(spark, folder).collect()
    raw = duck(folder).execute("SELECT * FROM ga_sessions").df()
    assert len(got) == len(raw)
    by_session = {}
    for r in raw.to_dict("records"):
        by_session.setdefault(r["sessionId"], []).append(_flat_row(r))
    for g in got:
        want = by_session[g["sessionId"]]
        gd = {k: g[k] for k in want[0]}
        for k in ("trafficSource_adwordsClickInfo",):
            if gd[k] is not None:
                gd[k] = json.dumps(json.loads(gd[k]), separators=(",", ":"))
        assert gd in want


def test_clean_keywords_laws(spark, root):
    rows = S.clean_keywords(spark, os.path.join(root, "odd")).collect()
    assert rows
    for r in rows:
        assert r["clean"] == r["clean"].strip() and "  " not in r["clean"]
        assert not re.search(r"[\"'{}]", r["clean"])
        assert r["folded"] == r["clean"].lower()


def test_reformatted_records_keep_every_character(spark, tmp_path):
    # Records made up for the test, with characters that delimited text uses itself.
    odd = [" padded ", "two\nlines\r", "a\tb", "back\\slash\\N", '"quoted', "", None]
    rows = [[v, d] + odd[k:] + odd[:k] + ["x"] * 3 for k, (v, d) in enumerate(
        [("Direct", "20250301"), (" Social\n", "20250230"), (None, None), ("\\N", " 20250301")])]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in S.RAW_COLUMNS)).write.parquet(f"{tmp_path}/ga_sessions.parquet")
    out = S.reformat_session_dates(spark, str(tmp_path), f"{tmp_path}/text")
    want = {("2025-03-01" if d == "20250301" else None, *[v, *rest]) for v, d, *rest in rows}
    assert {(r.date, *[r[c] for c in S.RAW_COLUMNS if c != "date"]) for r in out.collect()} == want
    plain = {"t": "\t", "n": "\n", "r": "\r", "\\": "\\"}
    read = lambda f: None if f == "\\N" else re.sub(r"\\(.)", lambda m: plain[m[1]], f)
    lines = [list(map(read, r.value.split("\t"))) for r in spark.read.text(f"{tmp_path}/text").collect()]
    assert {(d, v, *rest) for v, d, *rest in lines} == want
