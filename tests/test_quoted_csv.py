"""Quoted CSV against Python's reader, whatever the size of the file splits."""

import csv
import io

import pytest

from featureworks.functions.text import json_map
from featureworks.sources.quoted_csv import import_quoted_csv

COLUMNS = ["a", "b", "c"]
# Cells made up to be hard to split.
CELLS = ["", " padded ", "007", 'say "hi"', '"', '""', '","', "one\ntwo", "\n", "\n\n", 'a",\n"b', "back\\slash\\", "\r\n", "é ß",
         '{"k": "v, w"}', "#", "NULL", "x" * 5000, "#c\n" * 300]


@pytest.mark.parametrize("split_bytes", [64, 1000, 1 << 27])
def test_records_survive_any_split(spark, tmp_path, split_bytes):
    rows = [(CELLS[i % 19], CELLS[i * 7 % 19], CELLS[i * 5 // 3 % 19]) for i in range(150)]
    broken = [("only", "two"), ("one", "two\nlines", "three", "four"), ("single",)]
    folder = tmp_path / "csv"
    folder.mkdir()
    for part in range(3):
        text = io.StringIO(newline="")
        csv.writer(text, quoting=csv.QUOTE_ALL, lineterminator="\n").writerows(
            [COLUMNS, *rows[part::3][:20], broken[part], *rows[part::3][20:]])
        (folder / f"{part}.csv").write_bytes(text.getvalue().encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        out = str(tmp_path / "out")
        got = [tuple(r) for r in import_quoted_csv(spark, str(folder), COLUMNS, out).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(got) == sorted(rows)
    aside = [next(csv.reader(io.StringIO(r.text, newline=""))) for r in spark.read.parquet(f"{out}/broken").collect()]
    assert sorted(map(tuple, aside)) == sorted(broken)
    assert spark.read.parquet(f"{out}/report").first().asDict() == {"loaded": 150, "broken": 3}


def test_json_objects_must_end_with_their_text(spark):
    texts = ['{"a":"1"}', ' {"a": 1} ', "{}", '{"a":"1"}]', '{"a":"1"}] x', '{"a":"1"} x', '{"a":"1"},{"b":"2"}', '{"a":"1"', "", "[]", "1", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(json_map("t").alias("m")).collect()
    assert [r.m for r in rows] == [{"a": "1"}, {"a": "1"}, {}] + [None] * 9
