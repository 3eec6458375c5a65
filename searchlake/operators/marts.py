"""Marts derived from the star schema: searches, searches by genre, plan holders per month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.dates import month_label
from ..functions.rules import GUEST_ID, time_slot
from ..llm.bloom import mark_possible
from ..session import materialize
from .matching import NOT_MATCHED
from .rare import split_shared

CATEGORY_COLS = ["main_category", "sub1_category", "sub2_category", "sub3_category"]


def submitted(fact: DataFrame) -> DataFrame:
    """Fact rows of submitted searches (session state ``enter``)."""
    return fact.where(F.col("category") == "enter")


def plan_state(events: DataFrame, bridge: DataFrame, guest_id: str = GUEST_ID) -> DataFrame:
    """Add ``user_state_at_search`` (guest, plan or noplan) to events with ``user_id`` and ``date``.

    A user is on a plan when some spell started on or before the event's date
    and was last seen on or after it (or has no recent date). The spell lookup
    runs once per distinct (user, day), never per event, so rows never
    multiply. Only events that a filter of these pairs lets through are joined
    with them; guests and most events without a plan stay where they are.
    """
    users = events.where(F.col("user_id") != guest_id).select("user_id", "date").distinct()
    spells = bridge.select(F.col("user_id").alias("b_user"), "first_effective_date",
                           "recent_effective_date")
    holding = (users.join(spells, (users.user_id == spells.b_user)
                          & (spells.first_effective_date <= users.date)
                          & (spells.recent_effective_date.isNull()
                             | (spells.recent_effective_date >= users.date)))
                    .select("user_id", "date").distinct().withColumn("_on_plan", F.lit(True)))
    holding = materialize(holding, "plan_days")
    pair = F.xxhash64("user_id", "date")
    keyed = events.withColumn("_pair", F.when(F.col("user_id") != guest_id, pair))
    marked = mark_possible(keyed, "_pair", holding.select(pair.alias("_pair"))).drop("_pair")
    asked = marked.where("_possible").join(holding, ["user_id", "date"], "left").select(
        *events.columns, F.when(F.col("_on_plan"), "plan").otherwise("noplan").alias("user_state_at_search"))
    return marked.where("not _possible").select(
        *events.columns, F.when(F.col("user_id") == guest_id, "guest").otherwise("noplan").alias("user_state_at_search")).union(asked)


def mart_search_base(fact: DataFrame, dim_date: DataFrame, platform: DataFrame, network: DataFrame,
                     category: DataFrame, bridge: DataFrame) -> DataFrame:
    """Submitted searches with calendar parts, time slot, plan state, device, network and genres.

    Only searches whose ``date_key`` is in the calendar are kept. The calendar
    has one row per day of a fixed range, so it is broadcast.
    """
    cal = F.broadcast(dim_date.select("date_key", "date", "day", "month", "year", "day_of_week"))
    ev = submitted(fact).join(cal, "date_key")
    ev = plan_state(ev, bridge)
    ev = ev.join(platform.select("platform_key", "device_type"), "platform_key", "left")
    ev = ev.join(network.select("network_key", F.col("proxy_isp").alias("network_name"),
                                F.col("isp_group").alias("network_location")), "network_key", "left")
    for key_col, name in zip(["main_keyword_category", "sub1_keyword_category", "sub2_keyword_category",
                              "sub3_keyword_category"], CATEGORY_COLS):
        ev = ev.join(category.select(F.col("category_key").alias(key_col),
                                     F.col("category_name").alias(name)), key_col, "left")
    ev = ev.withColumn("time_slot", time_slot(F.col("datetime_log")))
    return schemas.conform(ev, schemas.MART_SEARCH_BASE)


def mart_search_category(base: DataFrame, short_ids: bool = False) -> DataFrame:
    """One row per matched search and distinct genre of its title, whole-row de-duplicated.

    ``short_ids`` says that ``base`` comes from facts with short ids, which tell the searches that may repeat.
    """
    matched = base.where(F.col("main_category").isNotNull() & (F.col("main_category") != NOT_MATCHED))
    genres = F.array_distinct(F.array_compact(F.array(*[F.col(c) for c in CATEGORY_COLS])))
    # A search has each genre once, so only searches with the same id, day and user can give equal rows.
    parts = (matched.where("event_id = ''"), matched.where("event_id is null or event_id != ''")) if short_ids \
        else split_shared(matched, ["event_id", "date_key", "user_id"])
    single, shared = (schemas.conform(part.withColumn("category", F.explode(genres)), schemas.MART_SEARCH_CATEGORY)
                      for part in parts)
    return single.union(shared.distinct())


def user_months(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Distinct ``(month_start, user_id)`` of submitted searches inside the calendar."""
    cal = F.broadcast(dim_date.select("date_key", "date"))
    return submitted(fact).join(cal, "date_key") \
        .select(F.trunc("date", "month").alias("month_start"), "user_id").distinct()


def mart_plan_month(fact: DataFrame, dim_date: DataFrame, bridge: DataFrame,
                    subscriptions: DataFrame) -> DataFrame:
    """Per month and plan, the distinct searchers of the month who held the plan at any time in it."""
    months = user_months(fact, dim_date)
    holdings = bridge.join(subscriptions.select("subscription_key", "plan_name", "plan_type"),
                           "subscription_key") \
        .select(F.col("user_id").alias("h_user"), "plan_name", "plan_type",
                "first_effective_date", "recent_effective_date")
    month_end = F.last_day("month_start")
    held = months.join(holdings, (months.user_id == holdings.h_user)
                       & (holdings.first_effective_date <= month_end)
                       & (holdings.recent_effective_date.isNull()
                          | (holdings.recent_effective_date >= months.month_start)))
    counts = held.groupBy("month_start", "plan_name", "plan_type") \
                 .agg(F.count_distinct("user_id").alias("user_count"))
    out = counts.orderBy("month_start", "plan_name", "plan_type") \
                .select(month_label(F.col("month_start")).alias("monthly_date_key"),
                        "plan_name", "plan_type", "user_count")
    return schemas.conform(out, schemas.MART_PLAN_MONTH)
