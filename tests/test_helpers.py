import pytest
from pyspark.sql import functions as F

from featureworks.functions import columns as C
from featureworks.operators import sets as S
from featureworks.session import bounded_partitions


def test_select_prefix_cast(spark):
    df = spark.createDataFrame([(1, "2", "x", 3.0)], "id int, a_num string, b_txt string, target double")
    assert C.select_features(df, exclude=["TARGET"], like=["num"], prefixes=["b_"]).columns == ["a_num", "b_txt"]
    assert C.prefix_columns(df, "p_", keep=["id"]).columns == ["id", "p_a_num", "p_b_txt", "p_target"]
    r = C.cast_columns(df, {"a_num": "int", "b_txt": "int"}, default=-9999).first()
    assert r["a_num"] == 2 and r["b_txt"] == -9999


def test_segment_complement_keeps_null(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "c string")
    assert df.where(C.segment("c", not_in=["a"])).count() == 2
    assert df.where(C.segment("c", isin=["a"])).count() == 1


def test_sentinels_clip_and_logs(spark):
    df = spark.createDataFrame([(365243, 5.0), (10, None)], "d int, v double")
    out = C.nullify_sentinels(df, {"d": [365243]}).select("d", C.clip(F.col("v"), hi=3.0).alias("v")).collect()
    assert out[0]["d"] is None and out[0]["v"] == 3.0 and out[1]["v"] is None
    r = df.select(C.log_transform(F.lit(-3.0), "signed").alias("s"), C.log_transform(F.lit(2.5), "class").alias("c")).first()
    assert r["s"] == pytest.approx(-1.386294, abs=1e-6) and r["c"] == 1


def test_infer_numeric_columns(spark):
    df = spark.createDataFrame([("1", "a"), ("2.5", None)], "x string, y string")
    out = C.infer_numeric_columns(df)
    assert dict(out.dtypes) == {"x": "double", "y": "string"}


def test_concat_and_union_keys(spark):
    train = spark.createDataFrame([(1, 0.5)], "id int, y double")
    test = spark.createDataFrame([(2,)], "id int")
    both = S.concat_train_test(train, test, "y")
    assert sorted(both.collect()) == sorted([(1, 0.5, 0), (2, None, 1)])
    assert S.union_keys([train, test, train], "id").count() == 2


def test_partitions_are_bounded_by_rows(spark):
    rows = spark.range(1000).coalesce(1)
    assert bounded_partitions(rows, 100).rdd.getNumPartitions() == 10
    assert bounded_partitions(rows, 1000).rdd.getNumPartitions() == 1
