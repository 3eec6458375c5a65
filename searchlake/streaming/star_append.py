"""The daily star load driven by a stream: each micro-batch is added to its landing days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.daily import Warehouse, load_days
from ..session import scratch_path
from . import read_log_stream, table_source


def apply_batch(batch: DataFrame, batch_id: int, wh: Warehouse, summaries: str) -> None:
    """Add the batch to its landing days, apply those days and record the load summary.

    A batch may hold any part of a day. Replaying one changes nothing: its rows and
    its summary are stored under its id. The list of days is bounded by the calendar.
    """
    batch = batch.persist()
    days = [r[0] for r in batch.select("log_date").where("log_date is not null").distinct().collect()]
    if days:
        load_days(wh, days, raw=batch, batch_id=batch_id).write.mode("overwrite").parquet(f"{summaries}/batch_id={batch_id}")
    batch.unpersist()


def stream_star_append(spark: SparkSession, root: str) -> DataFrame:
    """Keep a warehouse current from the log of ``root`` read as a stream; return the load summaries."""
    source, base = table_source(root)
    wh = Warehouse(spark, root, scratch_path(spark, "stream_warehouse"))
    summaries = wh.table("load_summaries")
    q = read_log_stream(spark, source, base).writeStream \
        .foreachBatch(lambda df, batch_id: apply_batch(df, batch_id, wh, summaries)) \
        .option("checkpointLocation", wh.table("_checkpoint")).trigger(availableNow=True).start()
    q.awaitTermination()
    return spark.read.parquet(summaries).drop("batch_id").orderBy("load_date", "table")
