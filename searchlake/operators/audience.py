"""Who takes a plan, who comes back, and what they look for against what there is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import GUEST_ID
from ..functions.text import genre_items


def user_days(base: DataFrame) -> DataFrame:
    """``(user_id, day, searches)`` of logged-in users in the search mart; one busy account makes few rows."""
    day = F.to_date("date_key", "yyyyMMdd").alias("day")
    return base.where(F.col("user_id") != GUEST_ID).groupBy("user_id", day).agg(F.count("*").alias("searches"))


def plan_conversions(base: DataFrame, bridge: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Users who searched before the day of their first plan, with each plan opened on that day.

    A plan that lapses and returns is no new conversion. Plans that the subscription
    dimension lacks have a null name and type.
    """
    first_plan = bridge.where(F.col("user_id") != GUEST_ID).groupBy("user_id").agg(
        F.min("first_effective_date").alias("converted_on"))
    before = user_days(base).join(first_plan, "user_id").where("day < converted_on").groupBy("user_id", "converted_on").agg(
        F.min("day").alias("first_search_on"), F.sum("searches").alias("searches_before"))
    opened = bridge.select("user_id", F.col("first_effective_date").alias("converted_on"), "subscription_key")
    names = subscriptions.select("subscription_key", "plan_name", "plan_type")
    plans = before.join(opened, ["user_id", "converted_on"]).join(names, "subscription_key", "left")
    return plans.select("user_id", "plan_name", "plan_type", "converted_on", "first_search_on",
                        F.date_diff("converted_on", "first_search_on").alias("days_to_convert"), "searches_before").distinct()


def weekly_retention(base: DataFrame) -> DataFrame:
    """Per week of a first search: how many of its searchers search again in each later week. Weeks start on Sunday."""
    week = F.date_sub("day", F.dayofweek("day") - 1)
    weeks = user_days(base).select("user_id", week.alias("week")).distinct()
    weeks = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    after = (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_after")
    users = weeks.groupBy("cohort_week", after).agg(F.count("*").alias("users"))
    whole = F.first("users").over(Window.partitionBy("cohort_week").orderBy("weeks_after"))
    return users.withColumn("retention", F.col("users") / whole)


def supply_demand(catalog: DataFrame, match: DataFrame, searches: DataFrame) -> DataFrame:
    """Titles and submitted searches per genre, country and release year, and their shares.

    A ``demand_index`` above 1 means more searches than the number of titles would
    suggest. Titles with several values count under each, titles without one under ``''``.
    """
    def each(items: Column, name: str) -> Column:
        items = F.array_distinct(F.filter(F.transform(items, lambda i: F.trim(i)), lambda i: i != ""))
        items = F.when(F.size(items) > 0, items).otherwise(F.array(F.lit("")))
        return F.transform(items, lambda i: F.struct(F.lit(name).alias("attribute"), i.alias("value")))

    year = F.array(F.struct(F.lit("release_year").alias("attribute"), F.substring("release_date", 1, 4).alias("value")))
    typed = searches.where("category = 'enter'").groupBy(F.col("original_keyword_slug").alias("keyword_slug")).agg(
        F.count("*").alias("searches"))
    demand = match.where("matched").join(typed, "keyword_slug").groupBy(F.col("title_id").alias("_id")).agg(
        F.sum("searches").alias("searches"))
    titles = catalog.select("_id", F.concat(each(genre_items(F.col("genres")), "genre"), each(F.split("origin_country", ","), "origin_country"),
                                            year).alias("values")).join(demand, "_id", "left")
    groups = titles.select(F.inline("values"), "searches").groupBy("attribute", "value").agg(
        F.count("*").alias("titles"), F.coalesce(F.sum("searches"), F.lit(0)).alias("searches"))
    # Every title has exactly one release year, so those rows add up to all titles and all searches.
    whole = Window.partitionBy()
    one_year = F.col("attribute") == "release_year"
    all_titles, all_searches = (F.sum(F.when(one_year, F.col(c))).over(whole) for c in ("titles", "searches"))
    shares = groups.withColumns({"title_share": F.col("titles") / all_titles,
                                 "search_share": F.try_divide(F.col("searches"), all_searches)})
    return shares.select("attribute", "value", "titles", "title_share", "searches", "search_share",
                         (F.col("search_share") / F.col("title_share")).alias("demand_index"))
