"""Reports over the marts: the queries behind the dashboards.

Rankings break ties by label or id ascending (byte order), with nulls last.
Shares divide by a total taken with a window over the already-aggregated rows,
so the total never touches the detail rows twice.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import GUEST_ID
from ..session import materialize
from .keys import number_rows


def _share(df: DataFrame, measure: str) -> DataFrame:
    total = F.sum(measure).over(Window.partitionBy())
    return df.withColumn("share", F.col(measure) / total)


def kpi_totals(base: DataFrame) -> DataFrame:
    """Submitted searches and distinct logged-in users."""
    return base.agg(F.count(F.lit(1)).alias("searches"),
                    F.count_distinct(F.when(F.col("user_id") != GUEST_ID, F.col("user_id")))
                     .alias("logged_in_users"))


def location_share(base: DataFrame) -> DataFrame:
    """Distinct users per ISP location group and the group's share of the summed users."""
    g = base.groupBy("network_location").agg(F.count_distinct("user_id").alias("users"))
    return _share(g, "users")


def network_share(base: DataFrame) -> DataFrame:
    """Searches per ISP and its share of all searches."""
    return _share(base.groupBy("network_name").agg(F.count(F.lit(1)).alias("searches")), "searches")


def volume_by_user_state(base: DataFrame) -> DataFrame:
    """Searches per day and plan state."""
    return base.groupBy("date_key", "user_state_at_search").agg(F.count(F.lit(1)).alias("searches"))


def slot_category(cat: DataFrame) -> DataFrame:
    """Searches per time slot and genre."""
    return cat.groupBy("time_slot", "category").agg(F.count(F.lit(1)).alias("searches"))


SLOTS = ["Late Night", "Early Morning", "Morning", "Afternoon", "Evening", "Night"]


def slot_category_pivot(cat: DataFrame) -> DataFrame:
    """The heat map itself: one row per genre, one column per time slot (fixed list, no extra job)."""
    return cat.groupBy("category").pivot("time_slot", SLOTS).agg(F.count(F.lit(1))).na.fill(0, SLOTS)


def category_frequency(cat: DataFrame, by_month: bool = False) -> DataFrame:
    """Searches per genre, overall or per year and month."""
    keys = ["year", "month", "category"] if by_month else ["category"]
    return cat.groupBy(*keys).agg(F.count(F.lit(1)).alias("searches"))


def top_k(counts: DataFrame, label: str, measure: str, k: int) -> DataFrame:
    """The ``k`` leading labels, ranked by ``measure`` descending then label ascending, nulls last.

    The limit is the report's purpose; Spark keeps only ``k`` rows per task.
    """
    order = [F.col(measure).desc(), F.col(label).asc_nulls_last()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), label, measure)


def top_keywords(base: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most searched keywords (null is its own keyword)."""
    counts = base.groupBy("keyword").agg(F.count(F.lit(1)).alias("searches"))
    return top_k(counts, "keyword", "searches", k)


def top_categories_by_device(cat: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` leading genres by rows, with rows split by device type."""
    pairs = cat.groupBy("category", "device_type").agg(F.count(F.lit(1)).alias("searches"))
    totals = pairs.groupBy("category").agg(F.sum("searches").alias("total"))
    ranked = top_k(totals, "category", "total", k).select(F.col("rank").alias("category_rank"), "category")
    # At most k rows: the ranking is bounded by the report size.
    return pairs.join(F.broadcast(ranked), "category") \
                .select("category_rank", "category", "device_type", "searches")


def plan_type_users(plan: DataFrame) -> DataFrame:
    """Sum of monthly users per plan name and type (a user counts once per month held)."""
    return plan.groupBy("plan_name", "plan_type").agg(F.sum("user_count").cast("long").alias("user_months"))


def state_profile(cat: DataFrame, state: str) -> DataFrame:
    """Slot-by-genre searches of one plan state."""
    return slot_category(cat.where(F.col("user_state_at_search") == state))


def ready_to_convert_users(base: DataFrame, fraction: float = 0.3) -> DataFrame:
    """The top ``ceil(fraction * n)`` plan-less users by plan-less searches.

    How many users made how many searches tells where the cut lies, so only users
    at or above it are ranked, by range-partitioned numbering.
    """
    counts = materialize(base.where(F.col("user_state_at_search") == "noplan")
                         .groupBy("user_id").agg(F.count(F.lit(1)).alias("searches")), "searches_per_user")
    above = F.sum("users").over(Window.orderBy(F.desc("searches")))  # a row per number of searches
    classes = counts.groupBy("searches").agg(F.count("*").alias("users")).withColumn("above", above)
    keep = math.ceil(fraction * counts.count() - 1e-9)
    cut = classes.where(F.col("above") >= keep).agg(F.max("searches")).first()[0] or 0
    ranked = number_rows(counts.where(F.col("searches") >= cut), [F.col("searches").desc(), F.col("user_id").asc()], key_col="rank")
    return ranked.where(F.col("rank") <= keep).select(F.col("rank").cast("int"), "user_id", "searches")


def ready_to_convert_profile(cat: DataFrame, users: DataFrame) -> DataFrame:
    """Slot-by-genre plan-less searches of the ready-to-convert users."""
    rows = cat.where(F.col("user_state_at_search") == "noplan").join(
        users.select("user_id"), "user_id", "left_semi")
    return slot_category(rows)


def daily_active_users(base: DataFrame) -> DataFrame:
    """Per day: distinct logged-in users, guest searches and all searches."""
    guest = F.col("user_id") == GUEST_ID
    return base.groupBy("date_key").agg(
        F.count_distinct(F.when(~guest, F.col("user_id"))).alias("active_users"),
        F.count(F.when(guest, F.lit(1))).alias("guest_searches"),
        F.count(F.lit(1)).alias("searches"))


def approx_daily_active_users(base: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day, a HyperLogLog++ estimate of distinct logged-in users (relative error ``rsd``).

    Each task keeps a fixed-size sketch per day, so memory does not grow with
    the number of users. A day with only guests estimates 0.
    """
    logged_in = F.when(F.col("user_id") != GUEST_ID, F.col("user_id"))
    return base.groupBy("date_key").agg(F.approx_count_distinct(logged_in, rsd).alias("active_users_estimate"))


def device_network_matrix(base: DataFrame) -> DataFrame:
    """Searches and distinct users per device type and ISP location group."""
    return base.groupBy("device_type", "network_location").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("user_id").alias("users"))


def match_rate_daily(searches: DataFrame) -> DataFrame:
    """Per day, submitted searches, how many matched a title, and the share."""
    enter = searches.where(F.col("category") == "enter")
    hit = F.col("keyword_normalized") != "not_matched"
    return enter.groupBy("date_key").agg(F.count(F.lit(1)).alias("searches"),
                                         F.count(F.when(hit, F.lit(1))).alias("matched")) \
                .withColumn("match_rate", F.col("matched") / F.col("searches"))


def title_search_trend_daily(searches: DataFrame) -> DataFrame:
    """Per day and matched title slug, submitted searches and distinct users."""
    rows = searches.where((F.col("category") == "enter") & (F.col("keyword_normalized") != "not_matched"))
    return rows.groupBy("date_key", F.col("keyword_normalized_slug").alias("title_slug")).agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("user_id").alias("users"))


def unmatched_keywords(searches: DataFrame) -> DataFrame:
    """Every keyword slug of submitted searches that found no title, with searches and users."""
    rows = searches.where((F.col("category") == "enter") & (F.col("keyword_normalized") == "not_matched"))
    return rows.groupBy(F.col("original_keyword_slug").alias("keyword_slug")).agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("user_id").alias("users"))


def top_corrected_titles(searches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent keywords of submitted searches after spelling correction."""
    enter = searches.where(F.col("category") == "enter")
    kw = F.when(F.col("keyword_normalized") != "not_matched", F.col("keyword_normalized")) \
          .otherwise(F.col("original_keyword"))
    counts = enter.groupBy(kw.alias("keyword")).agg(F.count(F.lit(1)).alias("searches"))
    return top_k(counts, "keyword", "searches", k)


def approx_top_keywords(base: DataFrame, support: float = 0.0095) -> DataFrame:
    """Heavy-hitter keywords: those with at least ``support`` of all submitted searches.

    Counts are combined map-side (partial aggregation), so only one row per
    keyword and task crosses the shuffle; the counts reported are exact, which
    is within any error allowance.
    """
    total = base.count()
    counts = base.where(F.col("keyword").isNotNull()).groupBy("keyword") \
                 .agg(F.count(F.lit(1)).alias("searches_estimate"))
    return counts.where(F.col("searches_estimate") >= F.lit(support * total))
