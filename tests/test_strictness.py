"""Rules that hold at every size: strict JSON, all levels in drift checks, stable forecasts, one-hot levels."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from featureworks.functions.text import json_map
from featureworks.plans.sessions import fill_and_drift
from featureworks.sources.files import rewrite_delimited


def test_json_must_be_one_complete_object(spark):
    texts = ['{"a":"1"}', "{'a':'1'}", '{"a":"1"} junk', '{"a":"1"},{"b":"2"}', "[1]", "", None, '{"a":{"b":2}}', "{}"]
    got = [r.m for r in spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
           .coalesce(1).orderBy("i").select(json_map("t").alias("m")).collect()]
    assert got == [{"a": "1"}, None, None, None, None, None, None, {"a": '{"b":2}'}, {}]


def test_drift_among_rare_levels_shows(spark):
    # 400 levels, of which one half occurs in each period only.
    train = spark.range(4000).select((F.col("id") % 200).cast("string").alias("c"))
    score = spark.range(4000).select((200 + F.col("id") % 200).cast("string").alias("c"))
    row = fill_and_drift(train, score, ["c"], []).first()
    assert abs(row["js_divergence"] - 1) < 1e-9 and row["distribution_shift"]


def test_separator_is_plain_text(spark, tmp_path):
    (tmp_path / "in.txt").write_text("ab|cd|ef\n")
    out = rewrite_delimited(spark, str(tmp_path / "in.txt"), str(tmp_path / "out"), 1, F.upper, "|")
    assert [r.value for r in out.collect()] == ["ab|CD|ef"]
