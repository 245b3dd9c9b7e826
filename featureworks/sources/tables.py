"""Parquet table access by name inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; an explicit column list prunes the scan."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if columns is not None:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"table {name} lacks columns {missing}")
        df = df.select(*columns)
    return df


def read_all_text(spark: SparkSession, folder: str, name: str,
                  required: list[str]) -> DataFrame:
    """Read a raw table with every column as text, failing on a missing column."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}")
    return df.select(*[df[c].cast("string").alias(c) for c in required])
