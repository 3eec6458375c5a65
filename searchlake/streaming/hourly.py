"""Hourly submitted searches and distinct searchers from the log read as a stream.

Each micro-batch is pre-aggregated to ``(hour, user, searches)`` and written
as that batch's partition of a partials table (replacing it if the batch is
replayed). The hourly figures are an aggregate over the partials, so late and
early rows count in their own event hour however late they arrive, and the
state kept is already reduced by the aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import event_time
from ..functions.rules import fill_guest_id
from ..session import scratch_path
from . import read_log_stream, table_source


def hourly_partials(batch: DataFrame) -> DataFrame:
    """``(window_start, user_id, searches)`` of submitted searches with a readable event time."""
    ts = event_time(F.col("datetime"))
    rows = batch.where((F.col("category") == "enter") & ts.isNotNull())
    # date_trunc would give a time of the session's zone, where some hours don't exist.
    hour = F.concat(F.substring(ts.cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")
    return rows.groupBy(hour.alias("window_start"),
                        fill_guest_id(F.col("user_id")).alias("user_id")) \
               .agg(F.count(F.lit(1)).alias("searches"))


def write_partials(batch: DataFrame, batch_id: int, path: str) -> None:
    (hourly_partials(batch).withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id").parquet(path))


def hourly_counts(partials: DataFrame) -> DataFrame:
    """Searches and distinct users per event hour from the accumulated partials."""
    return partials.groupBy("window_start").agg(
        F.sum("searches").cast("long").alias("searches"), F.count_distinct("user_id").alias("users"))


def start_hourly(spark: SparkSession, source: str, partials: str, checkpoint: str,
                 base_path: str | None = None, available_now: bool = True):
    stream = read_log_stream(spark, source, base_path)
    w = stream.writeStream.foreachBatch(lambda df, bid: write_partials(df, bid, partials)) \
                          .option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def stream_hourly_search_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counts of the log of ``root`` read as a stream (run, then restarted once)."""
    source, base = table_source(root)
    partials, ck = scratch_path(spark, "hourly_partials"), scratch_path(spark, "hourly_ck")
    for _ in range(2):
        start_hourly(spark, source, partials, ck, base).awaitTermination()
    return hourly_counts(spark.read.parquet(partials))
