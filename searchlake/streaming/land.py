"""Continuous landing of the raw log with exact-resend removal.

Each micro-batch is reduced to distinct whole rows and compared with the rows
already landed for the same landing days, so the landed table holds every
distinct raw row once whatever the order of arrival, and a replayed batch adds
nothing. Every landed row carries a SHA-256 fingerprint of its JSON form (null
fields and list items included), and the comparison reads only the landing day
and fingerprint columns of the touched partitions. The de-duplication state is
the table itself rather than an in-memory state store, so it does not grow with
the stream's history in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..session import scratch_path
from ..sources.tables import read_or_empty
from . import read_log_stream, table_source


FINGERPRINT = "row_sha256"


def row_fingerprint(cols: list[str]):
    """SHA-256 of the row's JSON form; equal exactly when the rows are equal (nulls alike)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def land_batch(batch: DataFrame, sink: str) -> int:
    """Append the batch's rows that the sink does not hold yet; returns rows appended."""
    spark = batch.sparkSession
    rows = batch.select(*schemas.RAW_COLUMNS).distinct() \
                .withColumn(FINGERPRINT, row_fingerprint(schemas.RAW_COLUMNS))
    days = [r[0] for r in rows.select("log_date").distinct().collect()]
    if not days:
        return 0
    landed_schema = T.StructType(schemas.SEARCH_LOG.fields + [T.StructField(FINGERPRINT, T.StringType())])
    landed = read_or_empty(spark, sink, landed_schema).where(F.col("log_date").isin(days)) \
        .select("log_date", FINGERPRINT)
    new = rows.join(landed, ["log_date", FINGERPRINT], "left_anti").persist()
    n = new.count()
    if n:
        new.write.mode("append").partitionBy("log_date").parquet(sink)
    new.unpersist()
    return n


def read_landed(spark: SparkSession, sink: str) -> DataFrame:
    """The landed log with its declared columns (the fingerprint left out)."""
    return read_or_empty(spark, sink, schemas.SEARCH_LOG)


def start_land_dedup(spark: SparkSession, source: str, sink: str, checkpoint: str,
                     base_path: str | None = None, max_files_per_trigger: int | None = None,
                     available_now: bool = True):
    """Start the landing stream; progress lives in ``checkpoint``."""
    stream = read_log_stream(spark, source, base_path, max_files_per_trigger)
    w = stream.writeStream.foreachBatch(lambda df, _bid: land_batch(df, sink)) \
                          .option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def stream_land_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Land the search log of ``root`` as a stream, restart once, and return the landed table."""
    source, base = table_source(root)
    sink, ck = scratch_path(spark, "landed_log"), scratch_path(spark, "landed_log_ck")
    for _ in range(2):
        start_land_dedup(spark, source, sink, ck, base).awaitTermination()
    return read_landed(spark, sink)
