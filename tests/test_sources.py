import os
import tempfile

import pytest
from pyspark.sql import functions as F

from featureworks.sources import files as IO


def test_csv_round_trip_with_na(spark):
    d = tempfile.mkdtemp(prefix="csv-")
    df = spark.createDataFrame([(1, "a", 1.5), (2, None, None)], "id int, name string, v double")
    IO.write_csv(df, d, single_file=True)
    assert len([f for f in os.listdir(d) if f.endswith(".csv")]) == 1
    back = IO.read_csv(spark, d, schema="id int, name string, v double")
    assert sorted(back.collect()) == sorted(df.collect())
    assert IO.read_csv(spark, d, columns=["id"], limit=1).count() == 1


def test_rewrite_delimited_replaces_one_field(spark):
    src, dst = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="dst-")
    spark.createDataFrame([("a,20250301,x",), ("b,20250302,",)], "value string").write.mode("overwrite").text(src)
    out = IO.rewrite_delimited(spark, src, dst, 1,
                               lambda x: F.date_format(F.to_date(x, "yyyyMMdd"), "yyyy-MM-dd"))
    assert sorted(r[0] for r in out.collect()) == ["a,2025-03-01,x", "b,2025-03-02,"]


def test_merge_text_files_by_suffix(spark):
    root = tempfile.mkdtemp(prefix="tree-")
    os.makedirs(os.path.join(root, "a", "b"))
    for name, text in (("a/one.txt", "1\n2\n"), ("a/b/two.log", "3\n"), ("a/b/skip.bin", "9\n")):
        with open(os.path.join(root, name), "w") as fh:
            fh.write(text)
    got = sorted(r["value"] for r in IO.merge_text_files(spark, root, [".txt", ".log"]).collect())
    assert got == ["1", "2", "3"]


def test_export_predictions_fixed_point(spark):
    df = spark.createDataFrame([("x", 0.0), ("y", -1.0)], "id string, p double")
    got = dict(IO.export_predictions(df, "id", "p", 2).collect())
    assert got == {"x": "0.00", "y": "1.72"}


def test_whitespace_reader_numbers_rows_in_file_order(spark):
    d = tempfile.mkdtemp(prefix="ws-")
    with open(os.path.join(d, "t.txt"), "w") as fh:
        fh.write("1  2.5\tfoo\n\n   \n2 x bar\n3 4 baz\n")
    got = IO.read_whitespace_table(spark, d, [("a", "int"), ("b", "double"), ("c", "string")]).orderBy("rowId").collect()
    assert [tuple(r) for r in got] == [(0, 1, 2.5, "foo"), (1, 2, None, "bar"), (2, 3, 4.0, "baz")]
