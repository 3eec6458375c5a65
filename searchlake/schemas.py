"""Declared schemas of the raw inputs and of every table the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DateType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SEARCH_LOG = _struct(
    ("log_date", S), ("eventid", S), ("datetime", S), ("user_id", S), ("keyword", S),
    ("category", S), ("proxy_isp", S), ("platform", S), ("networkType", S), ("action", S),
    ("userPlansMap", T.ArrayType(S)),
)
RAW_COLUMNS = [f.name for f in SEARCH_LOG.fields]

CATALOG_FIELDS = ["_id", "title", "slug", "original_title", "release_date", "status", "quality",
                  "rating", "runtime", "overview", "origin_country", "genres"]
TITLE_CATALOG = _struct(*[(c, S) for c in CATALOG_FIELDS])

CATALOG_PAGES = _struct(("page_id", L), ("crawl_batch", I), ("page", I),
                        ("fetched_at", T.TimestampType()), ("body", S))

PRIOR_USERS = _struct(("user_id", S), ("user_type", S), ("first_search_dt", TS), ("last_search_dt", TS))
PRIOR_SUBSCRIPTIONS = _struct(("subscription_key", L), ("plan_name", S), ("plan_type", S), ("is_paid", I))
PRIOR_PLAN_SPELLS = _struct(
    ("user_plan_key", L), ("user_id", S), ("subscription_key", L), ("is_effective", I),
    ("first_effective_date", D), ("recent_effective_date", D), ("last_effective_date", D),
)

SESSION_LOG = _struct(("session_id", L), ("event_time", TS), ("user_id", S), ("keyword", S), ("category", S), ("platform", S))
SESSION_SEARCHES = _struct(
    ("session_id", L), ("datetime_log", TS), ("date_key", S), ("user_id", S), ("known_user_id", S), ("keyword", S),
    ("keyword_slug", S), ("keyword_category", S), ("category", S), ("platform", S), ("device_type", S),
)

USER_PLANS = _struct(("user_id", S), ("plan_name", S), ("plan_type", S),
                     ("search_datetime", TS), ("date_log", D))

NORMALIZED_SEARCHES = _struct(
    ("event_id", S), ("date_log", S), ("user_id", S), ("original_keyword", S), ("category", S),
    ("proxy_isp", S), ("platform", S), ("networktype", S), ("action", S),
    ("userplansmap", T.ArrayType(S)), ("date_key", S), ("original_keyword_slug", S),
    ("keyword_category", S), ("keyword_normalized", S), ("keyword_normalized_slug", S),
)

KEYWORD_MATCH = _struct(("keyword_slug", S), ("title_id", S), ("title", S), ("title_slug", S),
                        ("score", T.DoubleType()), ("matched", T.BooleanType()))

DIM_DATE = _struct(("date_key", S), ("date", D), ("year", I), ("quarter", I), ("month", I),
                   ("day", I), ("day_of_week", I), ("is_weekend", I))
DIM_CATEGORY = _struct(("category_key", I), ("category_name", S), ("category_slug", S))
DIM_PLATFORM = _struct(("platform_key", I), ("platform", S), ("device_type", S))
DIM_NETWORK = _struct(("network_key", I), ("proxy_isp", S), ("network_type", S), ("isp_group", S))
DIM_SUBSCRIPTION = PRIOR_SUBSCRIPTIONS
DIM_USER = PRIOR_USERS
BRIDGE_USER_PLAN = PRIOR_PLAN_SPELLS

FACT_SEARCH = _struct(
    ("event_id", S), ("datetime_log", TS), ("date_key", S), ("user_id", S), ("keyword", S),
    ("keyword_slug", S), ("category", S), ("action", S), ("network_key", I), ("platform_key", I),
    ("main_keyword_category", I), ("sub1_keyword_category", I), ("sub2_keyword_category", I),
    ("sub3_keyword_category", I),
)

SEARCH_HISTORY = _struct(
    ("event_id", S), ("datetime_log", TS), ("date_key", S), ("user_id", S), ("keyword", S), ("keyword_slug", S),
    ("keyword_category", S), ("category", S), ("action", S), ("platform", S), ("device_type", S), ("proxy_isp", S),
    ("network_type", S), ("isp_group", S),
)

KEY_RANGES = _struct(("entity_name", S), ("load_id", S), ("members", L), ("issued", L), ("first_key", L), ("last_key", L),
                     ("updated_at", TS))

MART_SEARCH_BASE = _struct(
    ("event_id", S), ("date_key", S), ("day", I), ("month", I), ("year", I), ("day_of_week", I),
    ("time_slot", S), ("user_id", S), ("user_state_at_search", S), ("device_type", S),
    ("network_name", S), ("network_location", S), ("keyword", S), ("main_category", S),
    ("sub1_category", S), ("sub2_category", S), ("sub3_category", S),
)
MART_SEARCH_CATEGORY = _struct(
    ("event_id", S), ("date_key", S), ("month", I), ("year", I), ("day", I), ("day_of_week", I),
    ("time_slot", S), ("user_id", S), ("user_state_at_search", S), ("device_type", S), ("category", S),
)
MART_PLAN_MONTH = _struct(("monthly_date_key", S), ("plan_name", S), ("plan_type", S), ("user_count", L))


def conform(df, schema: T.StructType):
    """Select, order and cast columns to ``schema``; absent columns become typed nulls.

    Casts use ``try_cast`` so a malformed value becomes null instead of failing
    the job under ANSI mode.
    """
    from pyspark.sql import functions as F

    have = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in have:
            c = F.col(f.name)
            if df.schema[f.name].dataType != f.dataType:
                c = c.try_cast(f.dataType)
            cols.append(c.alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)
