"""Session helpers: building a session and locating shared scratch storage."""

from __future__ import annotations

import hashlib
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "searchlake", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    On a cluster, pass ``master=None`` to keep the launcher's master and size
    ``shuffle_partitions`` to the data (AQE coalesces small partitions).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared checkpoint folder, setting one only when none is configured.

    On a cluster ``spark.checkpoint.dir`` names a shared folder; it is read from
    the session and never overridden. ``fallback`` (used by tests) applies only
    when the setting is absent.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or fallback
    if target is None:
        raise RuntimeError("spark.checkpoint.dir is not set; pass a shared folder")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint directory.

    Jobs that must materialise tables of their own (sinks, streaming state,
    dated states) write here, so every executor sees the same storage.
    """
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/searchlake-{name}-{uuid.uuid4().hex[:12]}"


def stored_path(spark: SparkSession, root: str, name: str) -> str:
    """The folder of a stored table that belongs to the inputs under ``root``.

    It stays the same throughout a session, so later loads replace or add to what earlier ones stored.
    """
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/searchlake-tables/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}/{name}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]):
    """Run a block under other session settings and put the earlier ones back."""
    before = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


#: For writing tables: what a write has shuffled is removed when it ends, and files are packed tightly.
TABLE_WRITES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
                "spark.sql.parquet.compression.codec": "zstd"}


def materialize(df, name: str = "stage", partition_by: str | None = None):
    """Compute ``df`` once, store it as Parquet in the shared checkpoint folder, and read it back.

    Later stages that reuse the rows neither recompute the plan nor depend on
    executors that may be lost, readers prune columns (and partitions, with
    ``partition_by``), and the planner sees the stored size when it chooses
    join strategies.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(partition_by)
    with settings(spark, TABLE_WRITES):
        w.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
