"""CSV files whose quoted cells hold commas, quotes and line breaks, read in parallel.

Spark's own reader needs one task per file once cells may break lines.  Here files are split as text: a line
starts a record exactly when the quotes before it in its file are even in number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureworks.session import work_path


def csv_records(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """The raw text of every record of the files under `path`: (file, number, text).

    Quotes inside a quoted cell are doubled, so they don't change the parity.  Records are numbered within their
    file; with `header`, each file's first record is left out.  Lines end in a line feed.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = Window.partitionBy("file", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.withColumn("odd", F.coalesce(F.sum(quotes).over(before), F.lit(0)) % 2)
    # Each split counts the starts for both parities; a running total over the splits of a file tells which holds.
    splits = lines.groupBy("file", "block").agg(
        F.max_by((F.col("odd") + quotes) % 2, "place").alias("turns"),
        F.count_if(F.col("odd") == 0).alias("even_starts"), F.count_if(F.col("odd") == 1).alias("odd_starts"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("inside", F.coalesce(F.sum("turns").over(earlier), F.lit(0)) % 2)
    starts = F.when(F.col("inside") == 0, F.col("even_starts")).otherwise(F.col("odd_starts"))
    splits = splits.select("file", "block", "inside", F.coalesce(F.sum(starts).over(earlier), F.lit(0)).alias("earlier"))

    upto = Window.partitionBy("file", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.join(splits, ["file", "block"])
    number = F.col("earlier") + F.count_if(F.col("odd") == F.col("inside")).over(upto)
    records = (lines.select("file", "block", "place", "value", number.alias("number"))
               .groupBy("file", "number").agg(F.array_sort(F.collect_list(F.struct("block", "place", "value"))).alias("lines"))
               .select("file", "number", F.array_join(F.col("lines.value"), "\n").alias("text")))
    return records.where("number > 1") if header else records


def read_quoted_csv(spark: SparkSession, path: str, columns: Sequence[str], header: bool = True) -> DataFrame:
    """Every record as text columns, with `broken`: its raw text where it hasn't exactly one field per column.

    Cells keep their text character by character; an empty one is empty text.  The columns of a broken record are null.
    """
    names = [f"c{i}" for i in range(len(columns))]
    fields = F.from_csv(F.col("text"), ", ".join(f"{n} string" for n in [*names, "broken"]), {
        "quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "broken",
        "maxCharsPerColumn": "-1"})
    parsed = csv_records(spark, path, header).select("text", fields.alias("fields"))
    # An empty line has no fields at all.
    bad = F.col("fields").isNull() | F.col("fields.broken").isNotNull() | (F.length("text") == 0)
    return parsed.select(*[F.when(~bad, F.coalesce(F.col("fields")[n], F.lit(""))).alias(c) for n, c in zip(names, columns)],
                         F.when(bad, F.col("text")).alias("broken"))


def import_quoted_csv(spark: SparkSession, path: str, columns: Sequence[str], out_dir: str | None = None) -> DataFrame:
    """Load an export with one header line per file and set broken records aside.

    Writes three tables under `out_dir`: `records`, `broken` (text) and `report` (loaded, broken).  Returns the records.
    """
    out_dir = out_dir or work_path(spark, "csv_import")
    read_quoted_csv(spark, path, columns).write.parquet(f"{out_dir}/parsed")  # the files are parsed once
    parsed = spark.read.parquet(f"{out_dir}/parsed")
    parsed.where("broken IS NULL").drop("broken").write.parquet(f"{out_dir}/records")
    parsed.where("broken IS NOT NULL").select(F.col("broken").alias("text")).write.parquet(f"{out_dir}/broken")
    parsed.agg(F.count_if(F.col("broken").isNull()).alias("loaded"), F.count("broken").alias("broken")).write.parquet(
        f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/records")
