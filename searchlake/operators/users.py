"""User dimension (type 1): one row per user id, upserted from each day's searches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.dates import event_time
from ..functions.rules import classify_user
from .merge import merge_upsert


def user_batch(searches: DataFrame) -> DataFrame:
    """One row per user id: type and the earliest and latest event time of ``searches``."""
    ts = event_time(F.col("date_log"))
    return searches.groupBy("user_id").agg(F.min(ts).alias("first_search_dt"),
                                           F.max(ts).alias("last_search_dt")) \
                   .select("user_id", classify_user(F.col("user_id")).alias("user_type"),
                           "first_search_dt", "last_search_dt")


_UPDATES = {
    # A known user keeps a non-null first time and takes the batch's last time.
    "first_search_dt": lambda t, s: F.coalesce(t, s),
    "last_search_dt": lambda t, s: s,
    "user_type": lambda t, s: t,
}


def upsert_users(current: DataFrame, batch: DataFrame, validate: bool = True) -> DataFrame:
    """Merge one day's :func:`user_batch` into the user dimension."""
    nxt = merge_upsert(schemas.conform(current, schemas.DIM_USER), batch, ["user_id"], _UPDATES,
                       validate=validate)
    return schemas.conform(nxt, schemas.DIM_USER)


def backfill_users(prior: DataFrame, searches: DataFrame, day_col: str = "date_key") -> DataFrame:
    """State after upserting every day of ``searches`` in date order, in one pass.

    A user's first time is the earliest known time of the first day that has
    one (days hold only their own times, so the overall minimum), and the last
    time is the latest of the last day the user appears.
    """
    ts = event_time(F.col("date_log"))
    per_day = searches.groupBy("user_id", F.col(day_col).alias("day")).agg(
        F.min(ts).alias("lo"), F.max(ts).alias("hi"))
    batch = per_day.groupBy("user_id").agg(
        F.min("lo").alias("first_search_dt"),
        F.max_by("hi", "day").alias("last_search_dt"))
    batch = batch.select("user_id", classify_user(F.col("user_id")).alias("user_type"),
                         "first_search_dt", "last_search_dt")
    return upsert_users(prior, batch, validate=False)


def widen_users(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge :func:`user_batch` so that no first time moves later and no last time earlier.

    Batches may come in any order, in parts and repeatedly: the table ends up the same.
    """
    nxt = merge_upsert(schemas.conform(current, schemas.DIM_USER), batch, ["user_id"], {
        "first_search_dt": lambda t, s: F.least(t, s), "last_search_dt": lambda t, s: F.greatest(t, s),
        "user_type": lambda t, s: t}, validate=False)
    return schemas.conform(nxt, schemas.DIM_USER)
