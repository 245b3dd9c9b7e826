import os

import numpy as np
import pytest

from featureworks.plans import credit as C
from tests.conftest import duck, rows_equal

CASES = [
    (C.application_ratios, C.APPLICATION_RATIOS_SQL),
    (C.bureau_features, C.BUREAU_FEATURES_SQL),
    (C.instalment_features, C.INSTALMENT_FEATURES_SQL),
    (C.instalment_loan_rollup, C.INSTALMENT_LOAN_ROLLUP_SQL),
    (C.dummy_columns, C.DUMMY_COLUMNS_SQL),
    (C.describe_applications, C.DESCRIBE_APPLICATIONS_SQL),
    (C.sanity_check, C.SANITY_CHECK_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, scale, job, sql):
    folder = os.path.join(root, scale)
    rows_equal(job(spark, folder), duck(folder), sql)


def _ks_brute(a, b):
    a, b = np.sort(a), np.sort(b)
    xs = np.union1d(a, b)
    fa = np.searchsorted(a, xs, side="right") / len(a)
    fb = np.searchsorted(b, xs, side="right") / len(b)
    return float(np.max(np.abs(fa - fb)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ks_drift_matches_brute_force(spark, root, scale):
    folder = os.path.join(root, scale)
    got = {r["column"]: r for r in C.ks_drift(spark, folder).collect()}
    apps = duck(folder).execute("SELECT * FROM applications").df()
    lab = apps[apps["target"].notna()]
    unl = apps[apps["target"].isna()]
    for c in C.NUMERIC_COLUMNS:
        a = lab[c].dropna().astype(float).values
        b = unl[c].dropna().astype(float).values
        assert got[c]["n_a"] == len(a) and got[c]["n_b"] == len(b)
        if len(a) and len(b):
            assert got[c]["d"] == pytest.approx(_ks_brute(a, b), abs=1e-12)
            assert 0.0 <= got[c]["p"] <= 1.0


def _auc_brute(y, s):
    order = np.argsort(-s, kind="stable")
    y, s = y[order], s[order]
    P, N = y.sum(), len(y) - y.sum()
    tp = fp = 0
    roc = pr = 0.0
    prev_tp = prev_fp = 0
    prev_prec = None
    i = 0
    while i < len(s):
        j = i
        while j < len(s) and s[j] == s[i]:
            tp += y[j]
            fp += 1 - y[j]
            j += 1
        prec = tp / (tp + fp)
        roc += (fp - prev_fp) * (tp + prev_tp) / 2
        pp = prec if prev_prec is None else prev_prec
        pr += (tp - prev_tp) / P * (prec + pp) / 2
        prev_tp, prev_fp, prev_prec = tp, fp, prec
        i = j
    return roc / (P * N), pr


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_binary_metrics_match_brute_force(spark, root, scale):
    folder = os.path.join(root, scale)
    got = C.binary_metrics(spark, folder).first()
    apps = duck(folder).execute(
        "SELECT target, 1 - ext_source_2 AS s FROM applications "
        "WHERE target IS NOT NULL AND ext_source_2 IS NOT NULL").df()
    y, s = apps["target"].values.astype(int), apps["s"].values.astype(float)
    roc, pr = _auc_brute(y, s)
    assert got["n"] == len(y)
    assert got["roc_auc"] == pytest.approx(roc, abs=1e-9)
    assert got["pr_auc"] == pytest.approx(pr, abs=1e-9)
    pred = s >= 0.5
    tp = int((pred & (y == 1)).sum())
    assert got["precision"] == pytest.approx(tp / pred.sum())
    assert got["recall"] == pytest.approx(tp / y.sum())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_folds_are_balanced_and_stable(spark, root, scale):
    folder = os.path.join(root, scale)
    a = {r["sk_id_curr"]: r["fold"] for r in C.stratified_folds(spark, folder).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r["sk_id_curr"]: r["fold"] for r in C.stratified_folds(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
    rows = C.stratified_folds(spark, folder).groupBy("target", "fold").count().collect()
    for t in {r["target"] for r in rows}:
        sizes = [r["count"] for r in rows if r["target"] == t]
        assert max(sizes) - min(sizes) <= 1


def test_chi_square_against_hand_computed(spark):
    df = spark.createDataFrame(
        [("a", 1)] * 10 + [("a", 0)] * 20 + [("b", 1)] * 30 + [("b", 0)] * 15 + [(None, 0)] * 5,
        "f string, y int")
    r = C.chi_square_table(df, "y", ["f"]).first()
    obs = np.array([[10, 20], [30, 15], [0, 5]], dtype=float)
    exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    chi2 = ((obs - exp) ** 2 / exp).sum()
    assert r["levels"] == 3 and r["dof"] == 2
    assert r["chi2"] == pytest.approx(chi2)
    assert r["p"] == pytest.approx(np.exp(-chi2 / 2))  # closed form for 2 degrees of freedom
