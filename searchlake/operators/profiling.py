"""Profiles of the raw log and the catalog: what the loads drop, repeat or cannot parse."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.rules import classify_device, classify_isp, classify_network
from ..functions.text import genre_items

PROFILED_COLUMNS = ["eventid", "datetime", "user_id", "keyword", "category", "proxy_isp", "platform",
                    "networkType", "action", "userPlansMap"]
#: Rows that a task groups by their event id.
ROWS_PER_TASK = 250_000


def late_events(log: DataFrame) -> DataFrame:
    """Rows whose event day differs from their landing folder, per folder and event day."""
    event_date = F.substring("datetime", 1, 10)
    folder = F.to_date(F.try_to_timestamp(F.col("log_date"), F.lit("yyyyMMdd")))
    rows = log.select("log_date", event_date.alias("event_date")) \
              .where(F.col("event_date").isNull()
                     | (F.regexp_replace("event_date", "-", "") != F.col("log_date")))
    counted = rows.groupBy("log_date", "event_date").agg(F.count(F.lit(1)).alias("rows"))
    days_off = F.datediff(F.to_date(F.try_to_timestamp(F.col("event_date"), F.lit("yyyy-MM-dd"))), folder)
    return counted.select("log_date", "event_date", days_off.cast("int").alias("days_off"), "rows")


def duplicate_event_ids(log: DataFrame) -> DataFrame:
    """Event ids seen more than once, with how many distinct whole-row versions they carry.

    Rows are told apart by 128-bit fingerprints (nulls equal), so tasks hold and
    shuffle those instead of whole rows. One shuffle by id serves both groupings, into
    as many tasks as the log needs, so that a task's memory doesn't grow with the log.
    """
    tasks = max(1, math.ceil(log.count() / ROWS_PER_TASK))
    # A hash passes over nulls, so it also gets which values and list items are null.
    values = [*schemas.RAW_COLUMNS, *[F.isnull(c) for c in schemas.RAW_COLUMNS], F.transform("userPlansMap", F.isnull)]
    versions = log.where(F.col("eventid").isNotNull()).select(
        "eventid", F.xxhash64(F.lit(1), *values).alias("_a"), F.xxhash64(F.lit(2), *values).alias("_b"))
    per_version = versions.repartition(tasks, "eventid").groupBy("eventid", "_a", "_b").agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_version.groupBy("eventid").agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"))
    return per_id.where(F.col("rows") > 1).select(
        "eventid", F.col("rows").cast("long"), F.col("versions").cast("long"),
        (F.col("versions") > 1).alias("conflicting"))


def malformed_plan_entries(log: DataFrame) -> DataFrame:
    """Plan list items that do not parse cleanly as ``name:type``, with the first failing reason."""
    items = log.select("log_date", "eventid", "user_id", F.explode("userPlansMap").alias("item"))
    parts = F.split(F.col("item"), ":")
    reason = (F.when(~F.col("item").contains(":") | F.col("item").isNull(), "no_separator")
              .when(F.trim(F.get(parts, 0)) == "", "empty_name")
              .when(F.trim(F.get(parts, 1)) == "", "empty_type")
              .when(F.size(parts) > 2, "extra_pieces"))
    return items.withColumn("reason", reason).where(F.col("reason").isNotNull())


def raw_null_profile(log: DataFrame) -> DataFrame:
    """Per landing day and column: rows, nulls and blanks (empty after trimming; an empty list)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in PROFILED_COLUMNS:
        col = F.col(c)
        blank = F.size(col) == 0 if c == "userPlansMap" else F.trim(col) == ""
        aggs += [F.count_if(col.isNull()).alias(f"n_{c}"), F.count_if(blank).alias(f"b_{c}")]
    wide = log.groupBy("log_date").agg(*aggs)
    stack = ", ".join(f"'{c}', `n_{c}`, `b_{c}`" for c in PROFILED_COLUMNS)
    return wide.selectExpr("log_date", "rows",
                           f"stack({len(PROFILED_COLUMNS)}, {stack}) AS (column_name, nulls, blanks)") \
               .select("log_date", "column_name", F.col("rows").cast("long"),
                       F.col("nulls").cast("long"), F.col("blanks").cast("long"))


def attribute_classify(log: DataFrame) -> DataFrame:
    """Every raw (platform, ISP, network) label combination with its classes and row count."""
    counted = log.groupBy("platform", "proxy_isp", "networkType").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("platform", "proxy_isp", "networkType",
                          classify_device(F.col("platform")).alias("device_type"),
                          classify_network(F.col("networkType")).alias("network_type"),
                          classify_isp(F.col("proxy_isp")).alias("isp_group"), "rows")


def catalog_duplicate_slugs(catalog: DataFrame) -> DataFrame:
    """Slugs carried by two or more distinct title ids, with the sorted ids."""
    ids = catalog.select("slug", "_id").distinct()
    return ids.groupBy("slug").agg(F.count(F.lit(1)).alias("titles"),
                                   F.array_sort(F.collect_list("_id")).alias("ids")) \
              .where(F.col("titles") > 1)


def catalog_genre_normalize(catalog: DataFrame) -> DataFrame:
    """Each title's genre list on one separator, and its genre count."""
    items = genre_items(F.col("genres"))
    return catalog.select("_id", F.array_join(items, "; ").alias("genres_normalized"),
                          F.size(items).cast("int").alias("genre_count"))
