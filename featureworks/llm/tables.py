"""Storing intermediate tables where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.session import work_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write df as Parquet under the session's shared checkpoint folder and read it again.

    What follows starts from the files, so a lost executor costs only its own tasks.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: str, folds: int, fold: int = 2):
    """Whether a document is kept out of training: crc32 of its id as text falls on one fold."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))
