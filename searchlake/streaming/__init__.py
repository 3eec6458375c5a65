"""Structured Streaming jobs over the search log.

Sinks are written from ``foreachBatch`` and are idempotent per micro-batch, so
a batch replayed after a failure or restart (the checkpoint records which
batches committed) never duplicates output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def read_log_stream(spark: SparkSession, source: str, base_path: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw search log as a stream of arriving Parquet files, with the declared schema."""
    r = spark.readStream.schema(schemas.SEARCH_LOG)
    if base_path:
        r = r.option("basePath", base_path)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source)


def table_source(root: str, name: str = "search_log") -> tuple[str, str]:
    """``(source, base_path)`` that streams the files of table ``name`` under ``root``."""
    base = root.rstrip("/")
    return f"{base}/{name}.parque[t]", base
