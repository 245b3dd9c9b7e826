"""File sources and sinks: CSV with header, typed records, whitespace tables,
delimited text rewriting, recursive text
merging, staged Parquet, prediction export and model persistence.

Readers take explicit schemas where one is known (inference costs a pass
over the data); writers overwrite, so a re-run after a failure replaces its
own output.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_csv(spark: SparkSession, path: str, sep: str = ",", infer: bool = False,
             columns: Sequence[str] | None = None, limit: int | None = None,
             timestamp_format: str = "yyyy/MM/dd HH:mm:ss ZZ", schema: str | None = None) -> DataFrame:
    """CSV with a header and ``NA`` as NULL; typed by a schema, by inference, or all text."""
    reader = (spark.read.option("header", True).option("sep", sep).option("nullValue", "NA")
              .option("timestampFormat", timestamp_format))
    if schema:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    df = reader.csv(path)
    if columns:
        df = df.select(*columns)
    return df.limit(limit) if limit else df


def read_records(spark: SparkSession, path: str, schema: str, key: Column | None = None,
                 sep: str = ",") -> DataFrame:
    """CSV bound to a declared record schema, with an optional text key per row."""
    df = spark.read.schema(schema).option("header", True).option("sep", sep).csv(path)
    return df.withColumn("key", key.cast("string")) if key is not None else df


def read_whitespace_table(spark: SparkSession, path: str, schema: Sequence[tuple[str, str]],
                          row_id: str = "rowId") -> DataFrame:
    """Lines split on runs of white space, empty lines skipped, fields typed, rows numbered
    from 0 in file order.

    File order is (file, split start, position in split): each split is numbered
    by its own window task and the per-split counts — bounded by the number of
    splits — give the offsets, so no single task numbers the whole file.
    """
    lines = spark.read.text(path).select(
        F.col("value"), F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"))
    lines = lines.where(F.trim(F.col("value")) != "")
    fields = F.split(F.trim(F.regexp_replace("value", "\\s+", " ")), " ")
    typed = [F.element_at(fields, i + 1).try_cast(t).alias(name) for i, (name, t) in enumerate(schema)]
    data = lines.select("_file", "_block", "_pos", *typed)
    counts = data.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", "_block", F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_off"))
    w = Window.partitionBy("_file", "_block").orderBy("_pos")
    out = data.join(F.broadcast(offsets), ["_file", "_block"])
    rid = (F.col("_off") + F.row_number().over(w) - 1).cast("bigint")
    return out.select(rid.alias(row_id), *[name for name, _ in schema])


def rewrite_delimited(spark: SparkSession, src: str, dst: str, index: int, expr, sep: str = ",") -> DataFrame:
    """Read text lines, replace field ``index`` (0-based) by ``expr(field)``, write lines."""
    lines = spark.read.text(src)
    parts = F.split(F.col("value"), "\\Q" + sep.replace("\\E", "\\E\\\\E\\Q") + "\\E", -1)
    new = F.transform(parts, lambda x, i: F.when(i == index, expr(x)).otherwise(x))
    out = lines.select(F.array_join(new, sep).alias("value"))
    out.write.mode("overwrite").text(dst)
    return spark.read.text(dst)


def merge_text_files(spark: SparkSession, root: str, suffixes: Sequence[str]) -> DataFrame:
    """Lines of every file under a folder tree whose name ends with one of the suffixes."""
    glob = "*{" + ",".join(s.lstrip("*") for s in suffixes) + "}" if len(suffixes) > 1 else f"*{suffixes[0]}"
    return (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", glob)
            .text(root).select("value", F.col("_metadata.file_path").alias("file")))


def stage_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite an intermediate table and read it back (cuts the lineage)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite a CSV with header; one part file only on request."""
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)


def export_predictions(df: DataFrame, key: str, pred: str, decimals: int = 9) -> DataFrame:
    """``expm1(abs(pred))`` as a fixed-point string beside the key."""
    value = F.format_string(f"%.{decimals}f", F.expm1(F.abs(F.col(pred))))
    return df.select(key, value.alias(pred))


def persist_model(model: PipelineModel, path: str) -> PipelineModel:
    """Save a fitted pipeline, overwriting, and load it back for batch scoring."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path)
