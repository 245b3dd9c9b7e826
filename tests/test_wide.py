import os

import numpy as np
import pytest

from featureworks.plans import wide as W
from tests.conftest import duck, rows_equal

CASES = [
    (W.synthetic_row_flags, W.SYNTHETIC_ROW_FLAGS_SQL),
    (W.column_sparsity, W.COLUMN_SPARSITY_SQL),
    (W.drop_constant_columns, W.DROP_CONSTANT_COLUMNS_SQL),
    (W.target_classes, W.TARGET_CLASSES_SQL),
    (W.shifted_sequence_match, W.SHIFTED_SEQUENCE_MATCH_SQL),
    (W.size_buckets, W.SIZE_BUCKETS_SQL),
    (W.target_histogram, W.TARGET_HISTOGRAM_SQL),
    (W.regression_metrics, W.REGRESSION_METRICS_SQL),
    (W.blend_predictions, W.BLEND_PREDICTIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, scale, job, sql):
    folder = os.path.join(root, scale)
    rows_equal(job(spark, folder), duck(folder), sql)


def _bank_brute(x):
    def diff(a):
        return list(np.diff(a)) if len(a) > 1 else []
    nz = [v for v in x if v != 0]
    u = sorted(set(nz))
    views = {"raw": nz, "diff1": diff(nz), "diff2": diff(diff(nz)), "uniq": u,
             "uniq_diff1": diff(u), "uniq_diff2": diff(diff(u))}
    out = {}
    for name, v in views.items():
        v = np.array(v, dtype=float)
        if len(v) == 0:
            out[name] = [-99999.0] * 26
            continue
        m2 = ((v - v.mean()) ** 2).mean()
        skew = ((v - v.mean()) ** 3).mean() / m2 ** 1.5 if m2 else None
        kurt = ((v - v.mean()) ** 4).mean() / m2 ** 2 - 3 if m2 else None
        out[name] = [len(v), v.min(), v.max(), np.median(v), np.sqrt(m2), skew, kurt] + \
            [np.percentile(v, q) for q in range(5, 100, 5)]
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_row_stat_bank_matches_numpy(spark, root, scale):
    folder = os.path.join(root, scale)
    got = W.row_stat_bank(spark, folder).collect()
    rows = duck(folder).execute("SELECT * FROM wide_rows").df().set_index("id")
    names = ["len", "min", "max", "median", "std", "skew", "kurt"] + [f"p{q:02d}" for q in range(5, 100, 5)]
    checked = 0
    for r in got[:600]:
        want = _bank_brute(rows.loc[r["id"], W.VALUE_COLUMNS].astype(float).values)[r["view"]]
        for n, w in zip(names, want):
            if w is None:
                assert r[n] is None
            else:
                assert r[n] == pytest.approx(w, rel=1e-7, abs=1e-6), (r["id"], r["view"], n)
        checked += 1
    assert checked > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_leak_report_matches_brute_force(spark, root, scale):
    folder = os.path.join(root, scale)
    got = {r["n_lags"]: r for r in W.leak_report(spark, folder).collect()}
    df = duck(folder).execute("SELECT * FROM wide_rows").df()
    vals = df[W.VALUE_COLUMNS].astype(float).values
    real = np.all(np.round(vals, 2) == vals, axis=1)
    seqs = df[W.S_COLUMNS].astype(float).values
    first = {}
    for lag in range(38):
        s = lag + 2
        donors = {}
        for i in np.flatnonzero(real):
            k = tuple(seqs[i, s:])
            donors.setdefault(k, []).append(seqs[i, lag])
        for i in np.flatnonzero(real):
            if i in first:
                continue
            hit = donors.get(tuple(seqs[i, :40 - s]))
            if hit is not None and len(hit) == 1 and hit[0] != 0:
                first[i] = (lag, hit[0])
    lab = np.flatnonzero(df["target"].notna().values)
    for L in (1, 5, 38):
        found = correct = 0
        errs = []
        for i in lab:
            y = df["target"].values[i]
            comp = first[i][1] if i in first and first[i][0] < L else 0.0
            nz = vals[i][vals[i] != 0]
            fb = np.expm1(np.log1p(nz).mean()) if len(nz) else None
            p = np.log1p(comp) if comp > 0 else (np.log1p(fb) if fb is not None else 14.49)
            errs.append((np.log1p(y) - p) ** 2)
            found += comp > 0
            correct += comp > 0 and comp == y
        assert got[L]["found"] == found
        assert got[L]["score"] == pytest.approx(np.sqrt(np.mean(errs)), rel=1e-9)


def test_leaks_never_send_a_table_through_the_driver(spark, root):
    df = W._leak_inputs(W._wide(spark, os.path.join(root, "sf0.001")))
    assert df.collect()
    assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()
