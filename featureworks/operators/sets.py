"""Set operations: train/test concatenation and distinct keys across tables."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def concat_train_test(train: DataFrame, test: DataFrame, label: str) -> DataFrame:
    """Union on the test table's columns plus the label, with ``df_type`` 0 (train) / 1 (test);
    the test label is NULL."""
    cols = [c for c in test.columns if c != label]
    a = train.select(*cols, F.col(label), F.lit(0).alias("df_type"))
    b = test.select(*cols, F.lit(None).cast(train.schema[label].dataType).alias(label), F.lit(1).alias("df_type"))
    return a.unionByName(b)


def split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The inverse of :func:`concat_train_test`."""
    return df.where("df_type = 0").drop("df_type"), df.where("df_type = 1").drop("df_type")


def union_keys(dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Distinct keys over several tables (each projected to the key before the union)."""
    out = None
    for d in dfs:
        k = d.select(key)
        out = k if out is None else out.unionByName(k)
    return out.distinct()


def key_coverage(left: DataFrame, rights: dict[str, DataFrame], key: str) -> DataFrame:
    """Distinct keys of one table and how many of them occur in each other table."""
    keys = left.select(key).distinct()
    flags = None
    for name, r in rights.items():
        part = r.select(key).distinct().withColumn(name, F.lit(True))
        flags = part if flags is None else flags.join(part, key, "full_outer")
    joined = keys.join(flags, key, "left")
    return joined.agg(F.count(F.lit(1)).alias("keys"),
                      *[F.count_if(F.coalesce(F.col(n), F.lit(False))).alias(f"in_{n}") for n in rights])
