"""The star schema over a log window, built in one pass per table.

:class:`Star` computes, lazily and once each, the state the daily loads reach
after loading every landing day of the log in order: silver tables, the five
dimensions, the user-plan bridge and the fact table. Append-only dimensions
order new members by first day, the user upsert takes per-user extremes, and
the bridge is rebuilt from runs of consecutive observed days; each equals the
day-by-day result (see :mod:`searchlake.plans.daily`, which applies one day at
a time and is tested against this).

Silver tables (partitioned by day), dimensions, bridge, fact and marts are
stored as Parquet tables in the shared checkpoint folder, so every consumer
reuses them and lost executors never force a recomputation from the raw log.
Silver searches, facts and the search mart are each as large as the log, so they
are stored only when they are asked for. Everything else reads ``search_rows``,
``fact_rows``, ``report_facts``, ``report_rows`` and ``genre_rows``: the same rows from the
table if it is stored, or else worked out from the log and one narrow table.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.dates import date_parts, date_spine
from ..operators import bridge as br
from ..operators import dimensions as dims
from ..operators.facts import distinct_fact_rows
from ..operators.ledger import KeyLedger
from ..operators.marts import mart_plan_month, mart_search_base, mart_search_category, submitted
from ..operators.matching import keyword_slugs, match_keywords
from ..operators.users import backfill_users
from ..session import materialize, scratch_path
from ..sources.tables import read_table
from .silver import normalize_searches, search_identities, user_plans

CALENDAR_START = "2020-01-01"
CALENDAR_END = "2030-12-31"


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Calendar dimension: one row per day of ``[start, end]``."""
    return schemas.conform(date_spine(spark, start, end).select(*date_parts(F.col("date"))),
                           schemas.DIM_DATE)


def _parse_day(yyyymmdd: str) -> dt.date:
    return dt.datetime.strptime(yyyymmdd, "%Y%m%d").date()


class Star:
    """Tables of the star schema for the log under ``root``.

    ``touch_expired`` selects the bridge behaviour (see
    :mod:`searchlake.operators.bridge`). ``as_of`` (``yyyy-MM-dd``) limits the
    loads to the landing days up to that date.
    """

    def __init__(self, spark: SparkSession, root: str, touch_expired: bool = False,
                 as_of: str | None = None):
        self.spark = spark
        self.root = root
        self.touch_expired = touch_expired
        self.as_of = as_of

    # ---- inputs -------------------------------------------------------
    @cached_property
    def raw_log(self) -> DataFrame:
        log = read_table(self.spark, self.root, "search_log")
        if self.as_of:
            log = log.where(F.col("log_date") <= F.lit(self.as_of.replace("-", "")))
        return log

    @cached_property
    def catalog(self) -> DataFrame:
        return read_table(self.spark, self.root, "title_catalog")

    @cached_property
    def window(self) -> tuple[dt.date, dt.date]:
        """First and last landing day of the log."""
        lo, hi = self.raw_log.agg(F.min("log_date"), F.max("log_date")).first()
        return _parse_day(lo), _parse_day(hi)

    # ---- silver -------------------------------------------------------
    @cached_property
    def keyword_match(self) -> DataFrame:
        return materialize(match_keywords(keyword_slugs(self.raw_log), self.catalog))

    def _stored(self, name: str) -> bool:
        return name in self.__dict__

    @cached_property
    def _log_searches(self) -> DataFrame:
        return normalize_searches(self.raw_log, self.catalog, match=self.keyword_match)

    @cached_property
    def searches(self) -> DataFrame:
        """Normalised searches of every landing day, each on its own day."""
        return materialize(self._log_searches, "silver_searches", partition_by="date_key")

    @property
    def search_rows(self) -> DataFrame:
        """The rows of ``searches``, for readers that need few columns or read them once."""
        return self.searches if self._stored("searches") else self._log_searches

    @cached_property
    def plans(self) -> DataFrame:
        return materialize(user_plans(self.raw_log), "silver_user_plans", partition_by="date_log")

    # ---- dimensions ---------------------------------------------------
    @cached_property
    def ledger(self) -> KeyLedger:
        """Issues the keys of the dimensions and of plan spells; each load is a landing day."""
        return KeyLedger(self.spark, scratch_path(self.spark, "key_ledger"))

    @cached_property
    def dim_date(self) -> DataFrame:
        """The calendar, from the first to the last year of the log where these lie outside its usual range."""
        days = [d for d in self.raw_log.agg(F.min("log_date"), F.max("log_date")).first() if d]
        first, last = (days[0][:4], days[1][:4]) if days else (CALENDAR_START[:4], CALENDAR_END[:4])
        return dim_date(self.spark, min(CALENDAR_START, f"{first}-01-01"), max(CALENDAR_END, f"{last}-12-31"))

    @cached_property
    def dim_category(self) -> DataFrame:
        return materialize(dims.backfill_dimension(dims.category_members(self.search_rows), dims.CATEGORY,
                                                   ledger=self.ledger))

    @cached_property
    def dim_platform(self) -> DataFrame:
        return materialize(dims.backfill_dimension(dims.platform_members(self.search_rows), dims.PLATFORM,
                                                   ledger=self.ledger))

    @cached_property
    def dim_network(self) -> DataFrame:
        return materialize(dims.backfill_dimension(dims.network_members(self.search_rows), dims.NETWORK,
                                                   ledger=self.ledger))

    @cached_property
    def dim_subscription(self) -> DataFrame:
        prior = read_table(self.spark, self.root, "prior_subscriptions")
        return materialize(dims.backfill_dimension(dims.subscription_members(self.plans),
                                                   dims.SUBSCRIPTION, prior, self.ledger))

    @cached_property
    def dim_user(self) -> DataFrame:
        prior = read_table(self.spark, self.root, "prior_users")
        return materialize(backfill_users(prior, self.search_rows))

    # ---- bridge and fact ----------------------------------------------
    @cached_property
    def plan_observations(self) -> DataFrame:
        return br.plan_pairs(self.plans, self.dim_subscription)

    @cached_property
    def bridge(self) -> DataFrame:
        prior = read_table(self.spark, self.root, "prior_plan_spells")
        first, last = self.window
        return materialize(br.backfill_bridge(prior, self.plan_observations, first, last,
                                              touch_expired=self.touch_expired, ledger=self.ledger))

    @cached_property
    def loaded_ledger(self) -> tuple[KeyLedger, dict[str, DataFrame]]:
        """The ledger after all loads, and the tables whose keys it issued."""
        tables = {"dim_category": self.dim_category, "dim_platform": self.dim_platform, "dim_network": self.dim_network,
                  "dim_subscription": self.dim_subscription, "bridge_user_plan": self.bridge}
        return self.ledger, tables

    def _distinct_facts(self, short_ids: bool = False) -> DataFrame:
        return distinct_fact_rows(self.search_rows, self.dim_network, self.dim_platform, self.dim_category,
                                  among=search_identities(self.raw_log), short_ids=short_ids)

    @cached_property
    def _log_facts(self) -> DataFrame:
        return self._distinct_facts()

    @cached_property
    def fact(self) -> DataFrame:
        return materialize(self._log_facts)

    @property
    def fact_rows(self) -> DataFrame:
        """The rows of ``fact``, for readers that store them elsewhere."""
        return self.fact if self._stored("fact") else self._log_facts

    @cached_property
    def _narrow_facts(self) -> DataFrame:
        """Submitted searches with what marts derive their columns from; time slots need no more than the hour."""
        facts = submitted(self._distinct_facts(short_ids=True)).drop("keyword_slug", "action")
        return materialize(facts.withColumn("datetime_log", F.date_trunc("hour", "datetime_log").cast("timestamp_ntz")), "narrow_facts")

    @property
    def report_facts(self) -> DataFrame:
        """Submitted searches of the fact table, for marts and reports that show no event ids."""
        return self.fact if self._stored("fact") else self._narrow_facts

    # ---- marts --------------------------------------------------------
    def _search_mart(self, fact: DataFrame) -> DataFrame:
        return mart_search_base(fact, self.dim_date, self.dim_platform, self.dim_network, self.dim_category, self.bridge)

    @cached_property
    def mart_search_base(self) -> DataFrame:
        return materialize(self._search_mart(self.fact), "dmt_search_event_base")

    @cached_property
    def mart_search_category(self) -> DataFrame:
        return materialize(mart_search_category(self.mart_search_base), "dmt_search_event_category")

    @cached_property
    def _narrow_rows(self) -> DataFrame:
        return self._search_mart(self._narrow_facts)

    @property
    def report_rows(self) -> DataFrame:
        """The rows of the search mart, for reports that show no event ids."""
        return self.mart_search_base if self._stored("mart_search_base") else self._narrow_rows

    @property
    def genre_rows(self) -> DataFrame:
        """The rows of the genre mart, for reports that show no event ids."""
        if self._stored("mart_search_category"):
            return self.mart_search_category
        if self._stored("mart_search_base"):
            return mart_search_category(self.mart_search_base)
        return mart_search_category(self._narrow_rows, short_ids=True)

    @cached_property
    def mart_plan_month(self) -> DataFrame:
        """Stored whole; read back in month, plan name and type order."""
        stored = materialize(mart_plan_month(self.report_facts, self.dim_date, self.bridge, self.dim_subscription),
                             "dmt_search_event_plan")
        month = F.to_date(F.concat(F.lit("01/"), F.col("monthly_date_key")), "dd/MM/yyyy")
        return stored.orderBy(month, "plan_name", "plan_type")
