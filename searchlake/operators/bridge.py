"""User-plan history bridge: spells during which a user kept showing a plan.

A spell is open (``is_effective = 1``) while the pair (user, subscription) is
seen on every loaded day. Each day refreshes open spells that are seen, expires
open spells that are not (``last_effective_date = recent_effective_date``) and
opens a keyed spell for each seen pair without an open one.

With ``touch_expired`` the original behaviour is reproduced: every spell of a
seen pair, expired ones included, moves its recent date to the day.

:func:`load_bridge_day` applies one day; :func:`backfill_bridge` computes the
state after many days in one pass from runs of consecutive observed days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.text import norm
from .keys import allocate_keys, max_key
from .ledger import KeyLedger

PAIR = ["user_id", "subscription_key"]


def _pair_cond(a: DataFrame, b: DataFrame):
    return [a[c].eqNullSafe(b[c]) for c in PAIR]


def plan_pairs(plans: DataFrame, subscriptions: DataFrame, day_col: str = "date_log") -> DataFrame:
    """``(user_id, subscription_key, day)`` observations, resolving plans by normalised name and type.

    The subscription dimension is small next to the plans; the join leaves the
    broadcast decision to the planner's size estimate.
    """
    sub = subscriptions.select("subscription_key", "plan_name", "plan_type")
    obs = plans.select("user_id", norm(F.col("plan_name")).alias("plan_name"),
                       norm(F.col("plan_type")).alias("plan_type"), F.col(day_col).alias("day"))
    return obs.join(sub, ["plan_name", "plan_type"]).select(*PAIR, "day").distinct()


def load_bridge_day(current: DataFrame, seen: DataFrame, day: dt.date | str,
                    touch_expired: bool = False) -> DataFrame:
    """Apply the pairs ``seen`` on ``day`` to the bridge and return the next state."""
    d = F.to_date(F.lit(str(day)))
    seen_pairs = seen.select(*PAIR).distinct().withColumn("_seen", F.lit(True))
    cur = schemas.conform(current, schemas.BRIDGE_USER_PLAN)
    j = cur.join(seen_pairs, _pair_cond(cur, seen_pairs), "left").select(cur["*"], "_seen")
    active = F.col("is_effective") == 1
    seen_c = F.col("_seen").isNotNull()
    refresh = (active | F.lit(touch_expired)) & seen_c
    expire = active & ~seen_c
    updated = j.select(
        "user_plan_key", "user_id", "subscription_key",
        F.when(expire, F.lit(0)).otherwise(F.col("is_effective")).alias("is_effective"),
        "first_effective_date",
        F.when(refresh, d).otherwise(F.col("recent_effective_date")).alias("recent_effective_date"),
        F.when(expire, F.col("recent_effective_date")).otherwise(F.col("last_effective_date"))
         .alias("last_effective_date"))
    open_pairs = cur.where(active).select(*PAIR)
    new = seen_pairs.join(open_pairs, _pair_cond(seen_pairs, open_pairs), "left_anti").select(*PAIR)
    keyed = allocate_keys(new, max_key(cur, "user_plan_key"), PAIR, "user_plan_key",
                          schemas.BRIDGE_USER_PLAN["user_plan_key"].dataType)
    opened = keyed.select("user_plan_key", *PAIR, F.lit(1).alias("is_effective"),
                          d.alias("first_effective_date"), d.alias("recent_effective_date"),
                          F.lit(None).cast("date").alias("last_effective_date"))
    return schemas.conform(updated, schemas.BRIDGE_USER_PLAN).unionByName(
        schemas.conform(opened, schemas.BRIDGE_USER_PLAN))


def observed_runs(observations: DataFrame, keys: list[str]) -> DataFrame:
    """Maximal runs of consecutive calendar days per key: ``keys..., run_start, run_end``.

    Days minus their rank within the key are constant along a run. Each key
    holds at most one row per day, so no window partition outgrows the number
    of days.
    """
    days = observations.select(*keys, F.col("day").cast("date").alias("day")).distinct()
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("day"))
    tagged = days.withColumn("_grp", F.date_sub(F.col("day"), rank))
    return tagged.groupBy(*keys, "_grp").agg(F.min("day").alias("run_start"),
                                             F.max("day").alias("run_end")).drop("_grp")


def backfill_bridge(prior: DataFrame, observations: DataFrame, first_day: dt.date | str,
                    last_day: dt.date | str, touch_expired: bool = False,
                    ledger: KeyLedger | None = None) -> DataFrame:
    """Bridge state after loading every day from ``first_day`` to ``last_day`` in order.

    ``observations`` holds ``(user_id, subscription_key, day)``. An open prior
    spell continues through a run that starts on ``first_day``; every other run
    opens a spell keyed above the prior maximum, by (start, user, subscription).
    A run ending on ``last_day`` stays open. With a ``ledger``, a spell keeps the key
    that an earlier load of its first day gave it.
    """
    f, l = F.to_date(F.lit(str(first_day))), F.to_date(F.lit(str(last_day)))
    runs = observed_runs(observations, PAIR)
    prior = schemas.conform(prior, schemas.BRIDGE_USER_PLAN)
    open_prior = prior.where(F.col("is_effective") == 1).select(*PAIR).withColumn("_open", F.lit(True))
    runs = runs.join(open_prior, _pair_cond(runs, open_prior), "left").select(runs["*"], "_open")
    continues = F.col("_open").isNotNull() & (F.col("run_start") == f)
    extension = runs.where(continues).select(*PAIR, F.col("run_end").alias("_ext_end"))

    p = prior.join(extension, _pair_cond(prior, extension), "left").select(prior["*"], "_ext_end")
    active = F.col("is_effective") == 1
    ext = F.col("_ext_end")
    still_open = active & (ext == l)
    p = p.select(
        "user_plan_key", "user_id", "subscription_key",
        F.when(active & ~still_open.eqNullSafe(True), F.lit(0)).otherwise(F.col("is_effective"))
         .alias("is_effective"),
        "first_effective_date",
        F.when(active & ext.isNotNull(), ext).otherwise(F.col("recent_effective_date"))
         .alias("recent_effective_date"),
        F.when(active & ext.isNotNull() & (ext != l), ext)
         .when(active & ext.isNull(), F.col("recent_effective_date"))
         .otherwise(F.col("last_effective_date")).alias("last_effective_date"))

    fresh = runs.where(~continues.eqNullSafe(True)).select(*PAIR, "run_start", "run_end")
    if ledger is None:
        keyed = allocate_keys(fresh, max_key(prior, "user_plan_key"), ["run_start", *PAIR],
                              "user_plan_key", schemas.BRIDGE_USER_PLAN["user_plan_key"].dataType)
    else:
        ledger.open("bridge_user_plan", max_key(prior, "user_plan_key"))
        keyed = ledger.issue("bridge_user_plan", fresh, "run_start", [*PAIR, "run_start"], "user_plan_key")
    is_open = F.col("run_end") == l
    opened = keyed.select(
        "user_plan_key", *PAIR, F.when(is_open, 1).otherwise(0).alias("is_effective"),
        F.col("run_start").alias("first_effective_date"), F.col("run_end").alias("recent_effective_date"),
        F.when(is_open, F.lit(None).cast("date")).otherwise(F.col("run_end")).alias("last_effective_date"))
    state = schemas.conform(p, schemas.BRIDGE_USER_PLAN).unionByName(
        schemas.conform(opened, schemas.BRIDGE_USER_PLAN))
    if touch_expired:
        # Every spell of a pair exists by the pair's last observed day, and
        # that day's refresh moves each of their recent dates to it.
        last_seen = observations.groupBy(*PAIR).agg(F.max(F.col("day").cast("date")).alias("_last_seen"))
        st, ls = state.alias("st"), last_seen.alias("ls")
        cond = [F.col(f"st.{c}").eqNullSafe(F.col(f"ls.{c}")) for c in PAIR]
        state = st.join(ls, cond, "left").select(*[
            (F.coalesce(F.col("ls._last_seen"), F.col("st.recent_effective_date"))
             if c == "recent_effective_date" else F.col(f"st.{c}")).alias(c)
            for c in state.columns])
    return state


def plan_history(observations: DataFrame, last_day: dt.date | str) -> DataFrame:
    """Unkeyed spells of ``(user_id, plan_name, plan_type)`` over the loaded window.

    Equals :func:`backfill_bridge` started from an empty bridge, without keys.
    """
    l = F.to_date(F.lit(str(last_day)))
    runs = observed_runs(observations, ["user_id", "plan_name", "plan_type"])
    is_open = F.col("run_end") == l
    return runs.select(
        "user_id", "plan_name", "plan_type",
        F.col("run_start").alias("first_effective_date"), F.col("run_end").alias("recent_effective_date"),
        F.when(is_open, F.lit(None).cast("date")).otherwise(F.col("run_end")).alias("last_effective_date"),
        F.when(is_open, 1).otherwise(0).cast("int").alias("is_effective"))
