"""The warehouse copy of the star schema, kept current by change sets.

A load changes few rows: it adds members, users, spells and facts, moves the dates
of users and spells it saw, and closes the spells it missed. Each load's changes
are one partition of the copy, so publishing a load again replaces what it had
published. A reader takes the latest version of every row up to the load it asks
for; the rows stored grow with the changes, not with the number of loads times
the size of the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.dates import event_time
from ..functions.rules import classify_user
from ..operators.ledger import KeyLedger
from ..operators.quality import reconcile_rows
from ..session import scratch_path
from ..sources.tables import read_table, write_day_partitions
from .star import Star

#: Load id of the rows that were there before the first load.
PRIOR = "00000000"
#: The tables of the copy, with the key by which a newer version replaces an older one.
TABLES = {
    "dim_category": ("category_key", schemas.DIM_CATEGORY), "dim_platform": ("platform_key", schemas.DIM_PLATFORM),
    "dim_network": ("network_key", schemas.DIM_NETWORK), "dim_subscription": ("subscription_key", schemas.DIM_SUBSCRIPTION),
    "dim_user": ("user_id", schemas.DIM_USER), "bridge_user_plan": ("user_plan_key", schemas.BRIDGE_USER_PLAN),
    "fact_customer_search": (None, schemas.FACT_SEARCH),
}


def member_changes(table: DataFrame, key: str, ledger: KeyLedger, entity: str) -> DataFrame:
    """Members of a dimension by the load that added them; they never change."""
    issued = ledger.keys(entity).select(F.col("issued_key").alias("_key"), "load_id")
    return table.join(issued, F.col(key) == F.col("_key"), "left").drop("_key") \
                .withColumn("load_id", F.coalesce("load_id", F.lit(PRIOR))).withColumn("added", F.lit(True))


def user_changes(prior: DataFrame, searches: DataFrame) -> DataFrame:
    """A row per user and load that saw them, as the user dimension held it from then on."""
    ts = event_time(F.col("date_log"))
    seen = searches.groupBy("user_id", F.col("date_key").alias("load_id")).agg(F.min(ts).alias("_lo"), F.max(ts).alias("_hi"))
    so_far = Window.partitionBy("user_id").orderBy("load_id")  # at most one row per load
    old = prior.select(F.col("user_id").alias("_user"), F.col("user_type").alias("_type"), F.col("first_search_dt").alias("_first"))
    changed = seen.withColumn("_lo", F.first("_lo", ignorenulls=True).over(so_far)) \
                  .withColumn("_nth", F.row_number().over(so_far)).join(old, F.col("user_id") == F.col("_user"), "left")
    return changed.select(
        "user_id", F.coalesce("_type", classify_user(F.col("user_id"))).alias("user_type"),
        F.coalesce("_first", "_lo").alias("first_search_dt"), F.col("_hi").alias("last_search_dt"), "load_id",
        (F.col("_user").isNull() & (F.col("_nth") == 1)).alias("added")
    ).unionByName(prior.withColumns({"load_id": F.lit(PRIOR), "added": F.lit(True)}))


def spell_changes(prior: DataFrame, bridge: DataFrame, first_day: dt.date) -> DataFrame:
    """A row per plan spell and load that opened, refreshed or closed it.

    ``bridge`` is the state after all loads. An open spell was refreshed on every day
    up to its most recent one and closed on the day after.
    """
    first, key = F.lit(first_day), "user_plan_key"
    old = prior.select(F.col(key).alias("_key"), (F.col("is_effective") == 1).alias("_was_open"))
    spells = bridge.join(old, F.col(key) == F.col("_key"), "left").where(F.coalesce("_was_open", F.lit(True)))
    recent = F.col("recent_effective_date")
    days = F.when(recent >= first, F.sequence(F.greatest("first_effective_date", first), recent))
    seen = spells.withColumn("_day", F.explode(days)).withColumns({
        "is_effective": F.lit(1), "recent_effective_date": F.col("_day"), "last_effective_date": F.lit(None).cast("date"),
        "added": F.col("_key").isNull() & (F.col("_day") == F.col("first_effective_date"))})
    closed = spells.where("is_effective = 0").withColumns({
        "_day": F.greatest(F.date_add(recent, 1), first), "added": F.lit(False)})
    columns = [*bridge.columns, F.date_format("_day", "yyyyMMdd").alias("load_id"), "added"]
    return seen.select(*columns).unionByName(closed.select(*columns)).unionByName(
        prior.withColumns({"load_id": F.lit(PRIOR), "added": F.lit(True)}))


class WarehouseCopy:
    """Change sets of the seven star tables under one folder."""

    def __init__(self, spark, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def publish(self, name: str, changes: DataFrame) -> None:
        """Store the change sets of the loads in ``changes``, in place of any they had published."""
        _, schema = TABLES[name]
        write_day_partitions(changes.select(*schema.names, "added", "load_id"), f"{self.path}/{name}", "load_id")

    def changes(self, name: str) -> DataFrame:
        _, schema = TABLES[name]
        own = [T.StructField("added", T.BooleanType()), T.StructField("load_id", T.StringType())]
        return self.spark.read.schema(T.StructType([*schema.fields, *own])).parquet(f"{self.path}/{name}")

    def read(self, name: str, as_of: str | None = None) -> DataFrame:
        """The table after the load of ``as_of`` (``yyyyMMdd``; default: the last one)."""
        key, schema = TABLES[name]
        rows = self.changes(name)
        if as_of is not None:
            rows = rows.where(F.col("load_id") <= as_of)
        if key is None:
            return rows.select(*schema.names)
        return rows.groupBy(key).agg(F.max_by(F.struct(*schema.names), "load_id").alias("row")).select("row.*")


class CopyMismatch(RuntimeError):
    """A table of the copy differs from the lake table."""


def publish_star(st: Star, copy: WarehouseCopy) -> None:
    """Publish every load of ``st`` and compare each table of the copy with the lake table on all columns."""
    spark, root = st.spark, st.root
    ledger, keyed = st.loaded_ledger
    lake = keyed | {"dim_user": st.dim_user, "fact_customer_search": st.fact_rows}
    for name, table in lake.items():
        if name == "dim_user":
            changes = user_changes(read_table(spark, root, "prior_users"), st.search_rows)
        elif name == "bridge_user_plan":
            changes = spell_changes(read_table(spark, root, "prior_plan_spells"), table, st.window[0])
        elif name == "fact_customer_search":
            changes = table.withColumns({"load_id": F.col("date_key"), "added": F.lit(True)})
        else:
            changes = member_changes(table, TABLES[name][0], ledger, name)
        copy.publish(name, changes)
        differences = reconcile_rows(table, copy.read(name), table.columns)
        if not differences.isEmpty():
            raise CopyMismatch(f"{name}: {differences.limit(5).collect()}")


def published_rows(copy: WarehouseCopy, days: DataFrame) -> DataFrame:
    """Per load day of ``days (log_date)`` and table: rows the load added, and rows of the copy afterwards."""
    added = None
    for name in TABLES:
        rows = copy.changes(name).where("added").groupBy("load_id").count().withColumn("table_name", F.lit(name))
        added = rows if added is None else added.unionByName(rows)
    every = days.select(F.col("log_date").alias("load_id")).distinct() \
                .withColumn("table_name", F.explode(F.array(*map(F.lit, TABLES))))
    so_far = Window.partitionBy("table_name").orderBy("load_id")
    rows = every.join(added, ["load_id", "table_name"], "full_outer").withColumn("count", F.coalesce("count", F.lit(0)))
    return rows.withColumn("copy_rows", F.sum("count").over(so_far)).where(F.col("load_id") != PRIOR).select(
        F.col("load_id").alias("log_date"), "table_name", F.col("count").alias("added_rows"), "copy_rows")


def publish_star_daily(spark, root: str) -> DataFrame:
    """Keep the warehouse copy current after each daily load; what each load added to it."""
    from .jobs import star

    copy = WarehouseCopy(spark, scratch_path(spark, "warehouse_copy"))
    publish_star(star(spark, root), copy)
    return published_rows(copy, read_table(spark, root, "search_log").select("log_date"))


def dimension_as_of(spark, root: str, as_of: str | None = None) -> DataFrame:
    """The user dimension as it stood after the load of ``as_of`` (``yyyy-MM-dd``; default: the latest load)."""
    from .jobs import star

    copy = WarehouseCopy(spark, scratch_path(spark, "user_versions"))
    copy.publish("dim_user", user_changes(read_table(spark, root, "prior_users"), star(spark, root).search_rows))
    return copy.read("dim_user", as_of and as_of.replace("-", ""))
