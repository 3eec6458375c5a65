"""Fact table of searches: one row per event with resolved dimension keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.dates import event_time
from ..functions.rules import classify_network
from ..functions.text import norm, split_levels
from .matching import NOT_MATCHED
from .rare import split_shared

CATEGORY_KEY_COLS = ["main_keyword_category", "sub1_keyword_category", "sub2_keyword_category",
                     "sub3_keyword_category"]


def fact_rows(searches: DataFrame, network: DataFrame, platform: DataFrame,
              category: DataFrame) -> DataFrame:
    """Fact rows for normalised searches, before de-duplication.

    The keyword is the matched title unless the search was not matched, then
    the user's own text. Keys resolve on ``lower(trim())`` of the raw labels, so
    a raw null matches nothing and its key is null. Category keys come from the
    first four ``;`` items of the genre list, compared case-sensitively.
    Dimensions are joined as they are; the planner broadcasts them when its
    size estimate allows.
    """
    matched = F.col("keyword_normalized") != F.lit(NOT_MATCHED)
    levels = split_levels(F.col("keyword_category"), 4)
    rows = searches.select(
        "event_id", event_time(F.col("date_log")).alias("datetime_log"), "date_key", "user_id",
        F.when(matched, F.col("keyword_normalized")).otherwise(F.col("original_keyword")).alias("keyword"),
        F.when(matched, F.col("keyword_normalized_slug")).otherwise(F.col("original_keyword_slug"))
         .alias("keyword_slug"),
        "category", "action",
        norm(F.col("proxy_isp")).alias("_isp"), classify_network(F.col("networktype")).alias("_ntype"),
        norm(F.col("platform")).alias("_platform"),
        *[lv.alias(f"_c{i}") for i, lv in enumerate(levels)])
    net = network.select(F.col("proxy_isp").alias("_isp"), F.col("network_type").alias("_ntype"),
                         "network_key")
    rows = rows.join(net, ["_isp", "_ntype"], "left")
    plat = platform.select(F.col("platform").alias("_platform"), "platform_key")
    rows = rows.join(plat, "_platform", "left")
    for i, name in enumerate(CATEGORY_KEY_COLS):
        cat = category.select(F.col("category_name").alias(f"_c{i}"), F.col("category_key").alias(name))
        rows = rows.join(cat, f"_c{i}", "left")
    return schemas.conform(rows, schemas.FACT_SEARCH)


def distinct_fact_rows(searches: DataFrame, network: DataFrame, platform: DataFrame, category: DataFrame,
                       among: DataFrame | None = None, short_ids: bool = False) -> DataFrame:
    """:func:`fact_rows` without whole-row repeats; ``searches`` is read twice, and ``among`` (default: ``searches``) before.

    Equal rows have the same id, day and user, so searches that share theirs with no other are not compared.
    ``among`` has these columns of all searches or more. With ``short_ids`` such searches get the id ``''``
    and all others ``=`` before theirs: ids fill most of a stored table, and only rows that may repeat need them.
    """
    single, shared = split_shared(searches, ["event_id", "date_key", "user_id"], among)
    single = fact_rows(single, network, platform, category)
    shared = fact_rows(shared, network, platform, category).distinct()
    if short_ids:
        single = single.withColumn("event_id", F.when(F.col("event_id").isNotNull(), ""))
        shared = shared.withColumn("event_id", F.concat(F.lit("="), "event_id"))
    return single.union(shared)


def new_fact_rows(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Whole-row de-duplication, then drop events whose id is already loaded for the same day.

    ``existing`` is the fact table (or that day's partition); the anti join
    compares ``(date_key, event_id)``, so with a day-partitioned table only the
    day's partition is read. Null ids are never found and load every time.
    """
    distinct = rows.distinct()
    seen = existing.select("date_key", "event_id").where(F.col("event_id").isNotNull())
    return distinct.join(seen, ["date_key", "event_id"], "left_anti")
