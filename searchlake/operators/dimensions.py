"""Append-only dimensions: genres, platforms, networks and subscriptions.

A member is a tuple of normalised attributes; once present it is never changed
or added again. New members get consecutive keys above the highest key issued,
earlier days first and, within a day, in business-key order.

Two entry points share the member rules:

* :func:`load_dimension_day` applies one day's members to the current state
  (the daily load).
* :func:`backfill_dimension` computes the state after many days in one pass:
  each member's first day decides its key order, which equals loading the
  days one by one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.rules import classify_device, classify_isp, classify_network, flag_paid, normalize_label
from ..functions.text import norm, slugify
from ..session import materialize
from .keys import allocate_keys, max_key
from .ledger import KeyLedger


@dataclass(frozen=True)
class DimensionSpec:
    name: str
    key_col: str
    business_key: tuple[str, ...]
    schema: T.StructType

    @property
    def key_type(self) -> T.DataType:
        return self.schema[self.key_col].dataType

    @property
    def attributes(self) -> list[str]:
        return [f.name for f in self.schema.fields if f.name != self.key_col]


CATEGORY = DimensionSpec("dim_category", "category_key", ("category_name",), schemas.DIM_CATEGORY)
PLATFORM = DimensionSpec("dim_platform", "platform_key", ("platform",), schemas.DIM_PLATFORM)
NETWORK = DimensionSpec("dim_network", "network_key", ("proxy_isp", "network_type"), schemas.DIM_NETWORK)
SUBSCRIPTION = DimensionSpec("dim_subscription", "subscription_key", ("plan_name", "plan_type"),
                             schemas.DIM_SUBSCRIPTION)


def _day(col: str) -> F.Column:
    return F.col(col).alias("day")


def category_members(searches: DataFrame, day_col: str = "date_key") -> DataFrame:
    """``(day, category_name, category_slug)``: each ``;`` item of ``keyword_category``, trimmed."""
    names = searches.select(_day(day_col), F.explode(F.split("keyword_category", ";")).alias("n"))
    return names.select("day", F.trim("n").alias("category_name")).distinct() \
                .withColumn("category_slug", slugify(F.col("category_name"), map_d_stroke=True))


def platform_members(searches: DataFrame, day_col: str = "date_key") -> DataFrame:
    """``(day, platform, device_type)`` with the platform normalised (null becomes ``unknown``)."""
    return searches.select(_day(day_col), normalize_label(F.col("platform")).alias("platform"),
                           classify_device(F.col("platform")).alias("device_type")).distinct()


def network_members(searches: DataFrame, day_col: str = "date_key") -> DataFrame:
    """``(day, proxy_isp, network_type, isp_group)`` from the raw ISP and connection labels."""
    return searches.select(_day(day_col), normalize_label(F.col("proxy_isp")).alias("proxy_isp"),
                           classify_network(F.col("networktype")).alias("network_type"),
                           classify_isp(F.col("proxy_isp")).alias("isp_group")).distinct()


def subscription_members(plans: DataFrame, day_col: str = "date_log") -> DataFrame:
    """``(day, plan_name, plan_type, is_paid)`` with names and types lower-cased and trimmed."""
    return plans.select(_day(day_col), norm(F.col("plan_name")).alias("plan_name"),
                        norm(F.col("plan_type")).alias("plan_type"),
                        flag_paid(F.col("plan_type")).alias("is_paid")).distinct()


def _new_members(members: DataFrame, current: DataFrame, spec: DimensionSpec) -> DataFrame:
    cond = [members[k].eqNullSafe(current[k]) for k in spec.business_key]
    return members.join(current.select(*spec.business_key), cond, "left_anti")


def load_dimension_day(current: DataFrame, members: DataFrame, spec: DimensionSpec
                       ) -> tuple[DataFrame, DataFrame]:
    """Apply one day's members: ``(next_state, new_rows)``.

    ``members`` carries the attribute columns (a ``day`` column is ignored).
    Existing members are left as they are.
    """
    day_members = members.select(*spec.attributes).distinct()
    new = _new_members(day_members, current, spec)
    keyed = allocate_keys(new, max_key(current, spec.key_col), list(spec.business_key),
                          spec.key_col, spec.key_type)
    keyed = schemas.conform(keyed, spec.schema)
    return schemas.conform(current, spec.schema).unionByName(keyed), keyed


def backfill_dimension(members: DataFrame, spec: DimensionSpec, prior: DataFrame | None = None,
                       ledger: KeyLedger | None = None) -> DataFrame:
    """State after loading every day of ``members`` in date order, starting from ``prior``.

    ``members`` has a ``day`` column; a member's key follows its first day,
    then its business key. Keys come from ``ledger``, or without one from the highest
    key of ``prior``.
    """
    spark = members.sparkSession
    if prior is None:
        prior = spark.createDataFrame([], spec.schema)
    first = materialize(members.groupBy(*spec.attributes).agg(F.min("day").alias("first_day")), "members")
    new = _new_members(first, prior, spec)
    if ledger is None:
        keyed = allocate_keys(new, max_key(prior, spec.key_col), ["first_day", *spec.business_key],
                              spec.key_col, spec.key_type)
    else:
        ledger.open(spec.name, max_key(prior, spec.key_col))
        keyed = ledger.issue(spec.name, new, "first_day", spec.business_key, spec.key_col)
    return schemas.conform(prior, spec.schema).unionByName(schemas.conform(keyed, spec.schema))
