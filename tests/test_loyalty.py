import os

import numpy as np
import pandas as pd
import pytest


def _segment_brute(t):
    """pandas version of one card's segment features (made-up check of the same rules)."""
    t = t.copy()
    t["purchase_amount"] = t["purchase_amount"].where(t["purchase_amount"] != np.inf)
    out = {}
    g = t.groupby("month_lag")
    for m in ("installments", "purchase_amount"):
        agg = pd.DataFrame({"sum": g[m].sum(min_count=1), "min": g[m].min(), "max": g[m].max(),
                            "std": g[m].std()}).fillna(0.0)
        for s in ("sum", "min", "max", "std"):
            out[f"{m}_{s}_stddev"] = agg[s].std()
            out[f"{m}_{s}_avg"] = agg[s].mean()
    c1 = (t["category_1"] == "Y").astype(float)
    out["category_1_avg"], out["category_1_std"] = c1.mean(), c1.std()
    out["category_2_avg"], out["category_2_std"] = t["category_2"].mean(), t["category_2"].std()
    out["city_id_count"] = t["city_id"].nunique()
    out["state_id_count"] = t["state_id"].nunique()
    out["subsector_id_count"] = t["subsector_id"].nunique()
    out["month_lag_avg"] = t["month_lag"].mean()
    d = (pd.Timestamp("2025-06-01", tz="UTC").normalize() - t["purchase_date"].dt.normalize()).dt.days
    out["diff_month_avg"] = (d / 30).mean()
    out["week_avg"] = ((t["purchase_date"].dt.dayofweek + 1) % 7 + 1).mean()
    out["count_month"] = t["purchase_date"].dt.month.nunique()
    ms = t["purchase_date"].astype("int64") // 1000
    out["purchase_date_max"], out["purchase_date_min"] = ms.max(), ms.min()
    return {k: (0.0 if pd.isna(v) else float(v)) for k, v in out.items()}


def test_bounded_partitions_keep_equal_keys_together(spark):
    from featureworks.session import bounded_partitions
    rows = spark.range(1000).selectExpr("id % 50 AS a", "id % 100 AS b")
    parts = bounded_partitions(rows, rows_each=50, keys=["a"])
    assert parts.rdd.getNumPartitions() >= 20
    counted = parts.groupBy("a", "b").count()
    # The rows are dealt out once, in as many partitions as they need.
    assert counted._jdf.queryExecution().sparkPlan().toString().count("Exchange") <= 1
    assert [r["count"] for r in counted.collect()] == [10] * 100
