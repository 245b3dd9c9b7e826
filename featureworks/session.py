"""Session set-up and shared storage locations.

Jobs never pick machine-local folders on their own: intermediate tables and
models go under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
read from the session.  Only when that setting is absent (local runs, tests)
does :func:`ensure_checkpoint_dir` fill it in.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "featureworks",
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """All tables carry UTC instants; calendar parts are taken in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        # The warehouse folder is the session's other shared location.
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/featureworks-work"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, local_dir: str | None = None) -> str:
    """Fill in ``spark.checkpoint.dir`` only where it is unset (local runs, tests)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = local_dir or tempfile.mkdtemp(prefix="featureworks-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def context_checkpoints(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint()`` at the session's shared checkpoint folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one job's outputs."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def spread(df, keys=None):
    """Spread CPU-heavy work over every core of the cluster.

    Small inputs arrive as one scan partition, and adaptive execution merges
    small shuffles into one partition; for per-row array work or per-key
    Python solvers that would serialise everything into one task.  An explicit
    repartition to the default parallelism (by key when given, so a following
    ``groupBy(key)`` reuses it) keeps all cores busy; explicit partition counts
    are not merged by adaptive execution.
    """
    n = df.sparkSession.sparkContext.defaultParallelism
    if keys:
        # Large inputs need more partitions than cores, as the session's shuffles have.
        return df.repartition(max(n, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *keys)
    if df.rdd.getNumPartitions() >= n:
        return df
    return df.repartition(n)


def bounded_partitions(df, rows_each: int = 250_000, keys=()):
    """df in partitions of about `rows_each` rows, so that a task's share does not grow with the input.

    Rows with equal `keys` come together, so a following ``groupBy`` on these and more columns needs no other shuffle.
    Smaller inputs stay as they are.
    """
    parts = -(-df.count() // rows_each)
    return df if parts <= 1 else df.repartition(max(parts, df.sparkSession.sparkContext.defaultParallelism), *keys)
