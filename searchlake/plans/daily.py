"""The daily load: one landing day applied to the warehouse, table by table.

Layout under the warehouse folder::

    bronze/search_log/log_date=...        raw rows, replaced per day
    silver/searches/date_key=...          normalised searches, replaced per day
    silver/user_plans/date_log=...        plan entries, replaced per day
    state/<table>/load_date=...           one dated state per load (dimensions,
                                          users, bridge)
    ledger/                               which load issued which surrogate keys
    gold/fact/date_key=...                fact rows, replaced per day
    bronze/parts/log_date=.../batch_id=.. rows of days that arrive in parts

Parquet tables cannot be updated in place, so every stateful table is written
as a new dated state; :func:`read_state` returns the state after a given load
(time travel over dated copies) and the previous state is never overwritten
while it is being read. A day may be loaded again or late: the loads after it
are then repeated. Members of a dimension are never dropped, and the ledger gives a
member or plan spell the same key in every load, so a key names the same one for ever.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..operators import bridge as br
from ..operators import dimensions as dims
from ..operators import quality
from ..operators.facts import fact_rows, new_fact_rows
from ..operators.ledger import KeyLedger
from ..operators.matching import fit_catalog
from ..operators.users import backfill_users
from ..session import materialize, scratch_path
from ..sources.tables import read_or_empty, read_table, write_day_partitions
from .silver import normalize_searches, user_plans

STATE_TABLES = {
    "dim_category": schemas.DIM_CATEGORY,
    "dim_platform": schemas.DIM_PLATFORM,
    "dim_network": schemas.DIM_NETWORK,
    "dim_subscription": schemas.DIM_SUBSCRIPTION,
    "dim_user": schemas.DIM_USER,
    "bridge_user_plan": schemas.BRIDGE_USER_PLAN,
}
PRIOR_TABLES = {"dim_subscription": "prior_subscriptions", "dim_user": "prior_users",
                "bridge_user_plan": "prior_plan_spells"}


def _fs(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs(spark, path)
    return fs.exists(jpath)


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a table's partition folders (``column=value``), read from the file listing.

    A metadata call: no rows are read, and the list has one entry per load.
    """
    jpath, fs = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    prefix = column + "="
    names = [st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()]
    return sorted(n[len(prefix):] for n in names if n.startswith(prefix))


@dataclass
class Warehouse:
    """Paths of one warehouse and the raw inputs it loads from."""

    spark: SparkSession
    raw_root: str
    path: str
    _fitted: tuple | None = None
    last_counts: dict = field(default_factory=dict)

    def fitted_catalog(self, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The catalog's fitted matcher model, computed once per warehouse object.

        A warehouse object serves one catalog version; build a new one when
        the catalog changes.
        """
        if self._fitted is None:
            self._fitted = fit_catalog(catalog)
        return self._fitted

    def table(self, *parts: str) -> str:
        return "/".join([self.path.rstrip("/"), *parts])

    @property
    def ledger(self) -> KeyLedger:
        return KeyLedger(self.spark, self.table("ledger"))

    def state_path(self, name: str) -> str:
        return self.table("state", name)

    def read_state(self, name: str, as_of: str | None = None, before: str | None = None) -> DataFrame:
        """State of ``name`` after the load of ``as_of`` (or the last load before ``before``).

        Before any load this is the prior table given with the raw inputs,
        or an empty table.
        """
        schema = STATE_TABLES[name]
        path = self.state_path(name)
        loads = [d for d in partition_values(self.spark, path, "load_date")
                 if (as_of is None or d <= as_of) and (before is None or d < before)]
        if loads:
            rows = self.spark.read.parquet(path).where(F.col("load_date") == F.lit(loads[-1]).cast("date"))
            return schemas.conform(rows, schema)
        if name in PRIOR_TABLES:
            return schemas.conform(read_table(self.spark, self.raw_root, PRIOR_TABLES[name]), schema)
        return self.spark.createDataFrame([], schema)

    def write_state(self, name: str, df: DataFrame, load_date: str) -> DataFrame:
        """Write the state after the load of ``load_date``; its row count is observed during the write."""
        obs = Observation(f"{name}_rows")
        out = schemas.conform(df, STATE_TABLES[name]).withColumn("load_date", F.lit(load_date)) \
                     .observe(obs, F.count(F.lit(1)).alias("rows"))
        write_day_partitions(out, self.state_path(name), "load_date")
        self.last_counts[name] = int(obs.get["rows"])
        return self.read_state(name, as_of=load_date)

    def fact(self) -> DataFrame:
        return read_or_empty(self.spark, self.table("gold", "fact"), schemas.FACT_SEARCH)


class LandingMismatch(RuntimeError):
    """The landed day differs from its source rows."""


def land_days(wh: Warehouse, raw: DataFrame, etl_dates: list[str]) -> DataFrame:
    """Land the raw rows of ``etl_dates`` into bronze, replacing those day partitions, and reconcile.

    The landed partitions are compared with the source as multisets (counts
    per day and rows in both directions); a difference raises
    :class:`LandingMismatch`. Returns the landed rows of those days.
    """
    spark = wh.spark
    in_batch = F.col("log_date").isin(etl_dates)
    path = wh.table("bronze", "search_log")
    write_day_partitions(raw, path, "log_date")
    bronze = spark.read.schema(schemas.SEARCH_LOG).parquet(path).where(in_batch) \
                  .select(*schemas.RAW_COLUMNS)
    counts = quality.reconcile_counts(raw, bronze, "log_date").where(~F.col("equal"))
    if not counts.isEmpty():
        raise LandingMismatch(f"row counts differ: {counts.collect()}")
    differences = scratch_path(spark, "landing-differences")
    quality.reconcile_rows(raw, bronze, schemas.RAW_COLUMNS).write.parquet(differences)
    if not spark.read.parquet(differences).isEmpty():
        raise LandingMismatch(f"rows differ; all differences are in {differences}")
    return bronze


def consecutive_runs(days: list[str], ends: set[str] = frozenset()) -> list[list[str]]:
    """Split ``yyyyMMdd`` days into runs of consecutive calendar days; a day in ``ends`` closes its run."""
    runs: list[list[str]] = []
    for day in sorted(days):
        before = (dt.datetime.strptime(day, "%Y%m%d") - dt.timedelta(days=1)).strftime("%Y%m%d")
        if runs and runs[-1][-1] == before and before not in ends:
            runs[-1].append(day)
        else:
            runs.append([day])
    return runs


def add_part(wh: Warehouse, part: DataFrame, etl_dates: list[str], batch_id: int) -> DataFrame:
    """Store ``part`` under its batch id and return all rows of ``etl_dates`` that have arrived so far.

    A batch that is sent again replaces itself. Days that were loaded whole take no parts.
    """
    path = wh.table("bronze", "parts")
    whole = set(partition_values(wh.spark, wh.table("bronze", "search_log"), "log_date")) \
        - set(partition_values(wh.spark, path, "log_date"))
    if clash := sorted(whole & set(etl_dates)):
        raise ValueError(f"days already loaded whole: {clash}")
    write_day_partitions(part.withColumn("batch_id", F.lit(batch_id)), path, ["log_date", "batch_id"])
    return wh.spark.read.schema(schemas.SEARCH_LOG).parquet(path).where(F.col("log_date").isin(etl_dates)) \
             .select(*schemas.RAW_COLUMNS)


def load_days(wh: Warehouse, etl_dates: list[str], catalog: DataFrame | None = None,
              touch_expired: bool = False, publish=None, raw: DataFrame | None = None,
              batch_id: int | None = None) -> DataFrame:
    """Apply landing days (``yyyyMMdd``) to every table of the warehouse.

    One day is the daily load; several consecutive days (a backfill) are applied
    in one pass with the same result as loading them one by one, because every
    stateful step only depends on each member's first day, each user's extremes
    and the runs of consecutive days of each plan. The states are written dated
    by the last day. Later days that were loaded before are applied again.

    ``raw`` supplies the days' rows; by default they are read from the raw log.
    They replace what the days held, unless ``batch_id`` says that they are one
    part of them (a micro-batch). ``publish``, when given, receives the fact rows
    of each run of days after the lake table is written. Returns one row per
    table and run: the state's size, or for the fact the rows that were new.
    """
    spark = wh.spark
    catalog = catalog if catalog is not None else read_table(spark, wh.raw_root, "title_catalog")
    if raw is None:
        raw = read_table(spark, wh.raw_root, "search_log")
    raw = schemas.conform(raw, schemas.SEARCH_LOG).where(F.col("log_date").isin(etl_dates))
    if batch_id is not None:
        raw = add_part(wh, raw, etl_dates, batch_id)
    land_days(wh, raw, etl_dates)

    bronze = spark.read.schema(schemas.SEARCH_LOG).parquet(wh.table("bronze", "search_log")).select(*schemas.RAW_COLUMNS)
    later = [d for d in partition_values(spark, wh.table("bronze", "search_log"), "log_date") if d > min(etl_dates)]
    loaded = {d.replace("-", "") for d in partition_values(spark, wh.state_path("dim_user"), "load_date")}
    summary = []
    for run in consecutive_runs(list({*etl_dates, *later}), loaded):
        summary += _apply_run(wh, run, bronze.where(F.col("log_date").isin(run)), catalog, touch_expired, publish)
    schema = T.StructType([T.StructField("load_date", T.StringType()), T.StructField("table", T.StringType()),
                           T.StructField("rows", T.LongType())])
    return spark.createDataFrame(summary, schema)


def _apply_run(wh: Warehouse, etl_dates: list[str], bronze: DataFrame, catalog: DataFrame,
               touch_expired: bool, publish) -> list[tuple[str, str, int]]:
    """Apply consecutive landed days to the silver tables, the states and the fact table."""
    spark = wh.spark
    first, last = (dt.datetime.strptime(d, "%Y%m%d").date() for d in (etl_dates[0], etl_dates[-1]))
    iso = last.isoformat()

    searches = normalize_searches(bronze, catalog, fitted=wh.fitted_catalog(catalog))
    write_day_partitions(searches, wh.table("silver", "searches"), "date_key")
    searches = spark.read.schema(schemas.NORMALIZED_SEARCHES).parquet(wh.table("silver", "searches")) \
                    .where(F.col("date_key").isin(etl_dates))
    plans = user_plans(bronze)
    write_day_partitions(plans, wh.table("silver", "user_plans"), "date_log")
    plans = spark.read.schema(schemas.USER_PLANS).parquet(wh.table("silver", "user_plans")) \
                 .where(F.col("date_log").between(F.lit(first), F.lit(last)))

    summary = []
    states = {}
    for name, spec, members in [
        ("dim_category", dims.CATEGORY, dims.category_members(searches)),
        ("dim_platform", dims.PLATFORM, dims.platform_members(searches)),
        ("dim_network", dims.NETWORK, dims.network_members(searches)),
        ("dim_subscription", dims.SUBSCRIPTION, dims.subscription_members(plans)),
    ]:
        current = wh.read_state(name)  # the latest: keys issued by later loads stay as well
        nxt = dims.backfill_dimension(members, spec, current, wh.ledger)
        states[name] = wh.write_state(name, nxt, iso)
        summary.append((name, wh.last_counts[name]))

    users = backfill_users(wh.read_state("dim_user", before=first.isoformat()), searches)
    states["dim_user"] = wh.write_state("dim_user", users, iso)
    summary.append(("dim_user", wh.last_counts["dim_user"]))

    pairs = br.plan_pairs(plans, states["dim_subscription"])
    bridge = br.backfill_bridge(wh.read_state("bridge_user_plan", before=first.isoformat()), pairs,
                                first, last, touch_expired, wh.ledger)
    states["bridge_user_plan"] = wh.write_state("bridge_user_plan", bridge, iso)
    summary.append(("bridge_user_plan", wh.last_counts["bridge_user_plan"]))

    rows = materialize(fact_rows(searches, states["dim_network"], states["dim_platform"], states["dim_category"])
                       .distinct(), "fact_rows")
    added = new_fact_rows(rows, wh.fact().where(F.col("date_key").isin(etl_dates))).count()
    write_day_partitions(rows, wh.table("gold", "fact"), "date_key")  # lake first, then the warehouse copy
    loaded = wh.fact().where(F.col("date_key").isin(etl_dates))
    if publish is not None:
        publish(loaded)
    summary.append(("fact_customer_search", added))

    return [(etl_dates[-1], table, int(n)) for table, n in summary]


def load_day(wh: Warehouse, etl_date: str, **kwargs) -> DataFrame:
    """The daily load: apply one landing day (``yyyyMMdd``)."""
    return load_days(wh, [etl_date], **kwargs)


def daily_star_load(spark: SparkSession, root: str, etl_date: str | None = None,
                    warehouse: str | None = None) -> DataFrame:
    """Apply one landing day (default: the first) to a warehouse started from the prior state."""
    if etl_date is None:
        etl_date = read_table(spark, root, "search_log").agg(F.min("log_date")).first()[0]
    wh = Warehouse(spark, root, warehouse or scratch_path(spark, "warehouse"))
    return load_day(wh, etl_date)
