"""Named jobs: each takes a session and the folder holding the input tables.

Every job reads the whole input tables (or data Spark derives from them) and
returns a DataFrame; jobs that store a table write it under the session's
shared checkpoint folder and return what they read back. Jobs over the star
schema share one :class:`~searchlake.plans.star.Star` per folder and session,
so its materialised tables are computed once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.dates import date_key_of, event_time
from ..functions.text import norm
from ..operators import bridge as br
from ..operators import audience, profiling, quality, reports
from ..operators.marts import user_months as _user_months
from ..operators.matching import catalog_model, char_ngrams, keyword_slugs
from ..session import scratch_path, stored_path
from ..sources import catalog_pages as cp
from ..sources.tables import (land_days, path_exists, read_partitioned, read_table, replace_day, scan_day,
                              write_day_partitions)
from .star import Star
from .star import dim_date as _dim_date

_STARS: dict[tuple, Star] = {}


def clear_cache() -> None:
    """Forget the shared stars, so the next job rebuilds from the input tables."""
    _STARS.clear()


def input_state(spark: SparkSession, root: str) -> int:
    """A number that changes when a file under ``root`` is added, removed or rewritten."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    files, found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True), []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return hash(tuple(sorted(found)))


def star(spark: SparkSession, root: str, touch_expired: bool = False, as_of: str | None = None) -> Star:
    """The shared :class:`Star` of ``root`` for this session, built anew when an input file changes."""
    key = (id(spark), spark.sparkContext.applicationId, root, input_state(spark, root), touch_expired, as_of)
    if key not in _STARS:
        _STARS[key] = Star(spark, root, touch_expired=touch_expired, as_of=as_of)
    return _STARS[key]


def _store(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as a table in the shared scratch folder and read it back."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    if partition_by:
        write_day_partitions(df, path, partition_by)
        return read_partitioned(spark, path, df.schema)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# ---- landing and silver ------------------------------------------------------

BRONZE = "bronze_search_log"


def land_search_day(spark: SparkSession, root: str, etl_date: str | None = None) -> DataFrame:
    """Land one day (``yyyyMMdd``) of the raw log, or every day, into the day-partitioned bronze table; return bronze.

    A day that is landed again replaces its earlier load, even if no rows are left, and other
    days stay. Landed rows are then compared with the raw ones, and any difference is an error.
    """
    path = stored_path(spark, root, BRONZE)
    if etl_date is None:
        log = read_table(spark, root, "search_log")
        land_days(log, path, "log_date")
    else:
        log = scan_day(spark, root, etl_date)
        replace_day(log, path, "log_date", etl_date)
    bronze = read_partitioned(spark, path, log.schema)
    landed = bronze.join(F.broadcast(log.select("log_date").distinct()), "log_date", "left_semi") if etl_date is None \
        else bronze.where(F.col("log_date") == etl_date)
    if not quality.reconcile_rows(log, landed, schemas.RAW_COLUMNS).isEmpty():
        raise RuntimeError(f"landed rows differ from the raw log in {path}")
    return bronze


def landed_searches(spark: SparkSession, root: str) -> DataFrame:
    """The stored bronze table, landed first if there is none."""
    path = stored_path(spark, root, BRONZE)
    return read_partitioned(spark, path, schemas.SEARCH_LOG) if path_exists(spark, path) else land_search_day(spark, root)


def reconcile_landing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw against landed row counts per landing day."""
    log = read_table(spark, root, "search_log")
    return quality.reconcile_counts(log, landed_searches(spark, root), "log_date")


def reconcile_landing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows missing from bronze and bronze rows not in the raw log, as multisets."""
    log = read_table(spark, root, "search_log")
    return quality.reconcile_rows(log, landed_searches(spark, root), schemas.RAW_COLUMNS)


def normalize_searches_day(spark: SparkSession, root: str) -> DataFrame:
    """Silver searches of every day, stored per day (``date_key`` partitions)."""
    return star(spark, root).searches


def user_plans_day(spark: SparkSession, root: str) -> DataFrame:
    """Silver plan entries of every day, stored per day (``date_log`` partitions)."""
    return star(spark, root).plans


def keyword_title_match(spark: SparkSession, root: str) -> DataFrame:
    """Nearest catalog title of every distinct keyword slug."""
    return star(spark, root).keyword_match.select(*[f.name for f in schemas.KEYWORD_MATCH.fields])


def keyword_ngrams(spark: SparkSession, root: str) -> DataFrame:
    """Character 2- and 3-gram counts of every distinct keyword slug."""
    slugs = keyword_slugs(read_table(spark, root, "search_log")).select(F.col("keyword_slug").alias("slug"))
    return char_ngrams(slugs, "slug", "slug").select("slug", "gram", F.col("count").cast("long"))


def catalog_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Catalog gram vocabulary with document frequency, total count and idf."""
    vocab, _, _ = catalog_model(read_table(spark, root, "title_catalog"))
    return vocab.select("gram", F.col("df").cast("long"), F.col("total_count").cast("long"), "idf")


def catalog_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """Unit-length TF-IDF weights of every catalog title."""
    _, weights, _ = catalog_model(read_table(spark, root, "title_catalog"))
    return weights.select(F.col("title_id").alias("_id"), "gram", "weight")


def user_first_last(spark: SparkSession, root: str) -> DataFrame:
    """Each user's first and last search time and number of searches over the window."""
    ts = event_time(F.col("date_log"))
    return star(spark, root).search_rows.groupBy("user_id").agg(
        F.min(ts).alias("first_search_dt"), F.max(ts).alias("last_search_dt"),
        F.count(F.lit(1)).alias("searches"))


# ---- catalog -----------------------------------------------------------------

def catalog_from_pages(spark: SparkSession, root: str) -> DataFrame:
    """Flat catalog rows per crawl from the raw API pages."""
    return cp.catalog_from_pages(read_table(spark, root, "catalog_pages"))


def catalog_merge_latest(spark: SparkSession, root: str) -> DataFrame:
    """Stored catalog refreshed with both crawls; the merged catalog is stored and read back."""
    merged = cp.refresh_catalog(read_table(spark, root, "title_catalog"),
                                read_table(spark, root, "catalog_pages"))
    return _store(merged, "title_catalog_merged")


def catalog_duplicate_slugs(spark: SparkSession, root: str) -> DataFrame:
    return profiling.catalog_duplicate_slugs(read_table(spark, root, "title_catalog"))


def catalog_genre_normalize(spark: SparkSession, root: str) -> DataFrame:
    return profiling.catalog_genre_normalize(read_table(spark, root, "title_catalog"))


# ---- star schema -------------------------------------------------------------

def dim_date_build(spark: SparkSession, root: str) -> DataFrame:
    """Calendar dimension, 2020 through 2030 (``root`` is not read)."""
    return _dim_date(spark)


def dim_category_load(spark: SparkSession, root: str) -> DataFrame:
    return star(spark, root).dim_category


def dim_platform_load(spark: SparkSession, root: str) -> DataFrame:
    return star(spark, root).dim_platform


def dim_network_load(spark: SparkSession, root: str) -> DataFrame:
    return star(spark, root).dim_network


def dim_subscription_load(spark: SparkSession, root: str) -> DataFrame:
    return star(spark, root).dim_subscription


def dim_user_upsert(spark: SparkSession, root: str) -> DataFrame:
    return star(spark, root).dim_user


def bridge_user_plan_load(spark: SparkSession, root: str) -> DataFrame:
    return star(spark, root).bridge


def bridge_replay_reference_mode(spark: SparkSession, root: str) -> DataFrame:
    """The bridge when a returning plan also moves its expired spells' recent date."""
    return star(spark, root, touch_expired=True).bridge


def plan_history_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Plan spells of the window rebuilt in one pass from runs of observed days."""
    st = star(spark, root)
    obs = st.plans.select("user_id", norm(F.col("plan_name")).alias("plan_name"),
                          norm(F.col("plan_type")).alias("plan_type"), F.col("date_log").alias("day"))
    return br.plan_history(obs, st.window[1])


def fact_search_load(spark: SparkSession, root: str) -> DataFrame:
    return star(spark, root).fact


def key_registry_state(spark: SparkSession, root: str) -> DataFrame:
    """Highest key issued per entity after all loads, as the key ledger holds it."""
    return star(spark, root).loaded_ledger[0].marks().select("entity_name", "current_max")


def surrogate_key_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Which daily load issued which surrogate keys, for every day and keyed table."""
    ledger, tables = star(spark, root).loaded_ledger
    return ledger.daily(read_table(spark, root, "search_log").select("log_date"), list(tables))


def plan_spell_flow_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per window day: spells opened, spells closed and spells open at the day's end."""
    st = star(spark, root)
    first, last = st.window
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    b = st.bridge
    opened = b.groupBy(F.col("first_effective_date").alias("day")).agg(F.count(F.lit(1)).alias("opened"))
    closed = b.groupBy(F.col("last_effective_date").alias("day")).agg(F.count(F.lit(1)).alias("closed"))
    # Each open spell counts on every window day it covers; the days are
    # generated per spell rather than joined against the calendar.
    lo = F.greatest("first_effective_date", F.lit(first))
    hi = F.least("recent_effective_date", F.lit(last))
    active = b.where((F.col("is_effective") == 1) & (lo <= hi)) \
              .select(F.explode(F.sequence(lo, hi)).alias("day")) \
              .groupBy("day").agg(F.count(F.lit(1)).alias("active_end"))
    out = days.join(opened, "day", "left").join(closed, "day", "left").join(active, "day", "left")
    return out.select("day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                               for c in ["opened", "closed", "active_end"]])


def plan_churn_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Plan spells opened and closed per month and subscription plan; a spell can count in both."""
    st = star(spark, root)
    spells = st.bridge.join(st.dim_subscription.select("subscription_key", "plan_name", "plan_type"),
                            "subscription_key", "left")
    events = spells.select("plan_name", "plan_type", F.explode(F.array(
        F.struct(F.col("first_effective_date").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.col("last_effective_date").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))).alias("e"))
    return events.where("e.day is not null").groupBy(
        F.date_format("e.day", "MM/yyyy").alias("monthly_date_key"), "plan_name", "plan_type").agg(
        F.sum("e.opened").cast("long").alias("opened"), F.sum("e.closed").cast("long").alias("closed"))


def keyword_correction_pairs(spark: SparkSession, root: str) -> DataFrame:
    """What users typed and the nearest catalog title, below the matching threshold too, most searched first."""
    st = star(spark, root)
    typed = st.search_rows.where("category = 'enter'").groupBy(F.col("original_keyword_slug").alias("keyword_slug")).agg(
        F.count("*").alias("searches"), F.count_distinct("user_id").alias("users"))
    return (keyword_title_match(spark, root).where("score > 0").join(typed, "keyword_slug")
            .select("keyword_slug", "title_id", "title", "title_slug", "score", "matched", "searches", "users")
            .orderBy(F.desc("searches"), "keyword_slug"))


# ---- marts -------------------------------------------------------------------

def mart_search_base(spark: SparkSession, root: str) -> DataFrame:
    """The search mart, stored whole as a table."""
    return star(spark, root).mart_search_base


def mart_search_category(spark: SparkSession, root: str) -> DataFrame:
    """The genre mart, stored whole as a table."""
    return star(spark, root).mart_search_category


def mart_plan_month(spark: SparkSession, root: str) -> DataFrame:
    """The plan-month mart, stored whole, in month and plan order."""
    return star(spark, root).mart_plan_month


def user_months(spark: SparkSession, root: str) -> DataFrame:
    st = star(spark, root)
    return _user_months(st.report_facts, st.dim_date)


# ---- audience ----------------------------------------------------------------

def plan_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Who searched without a plan and then took a first one, after how many days and searches."""
    st = star(spark, root)
    return audience.plan_conversions(st.report_rows, st.bridge, st.dim_subscription)


def searcher_retention_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Share of each week's new searchers who search again in later weeks."""
    return audience.weekly_retention(star(spark, root).report_rows)


def catalog_supply_demand(spark: SparkSession, root: str) -> DataFrame:
    """What the catalog offers against what users search, by genre, country and release year."""
    st = star(spark, root)
    return audience.supply_demand(st.catalog, st.keyword_match, st.search_rows)


# ---- reports -----------------------------------------------------------------

def _base(spark, root):
    return star(spark, root).report_rows


def _cat(spark, root):
    return star(spark, root).genre_rows


def kpi_totals(spark, root):
    return reports.kpi_totals(_base(spark, root))


def location_share(spark, root):
    return reports.location_share(_base(spark, root))


def network_share(spark, root):
    return reports.network_share(_base(spark, root))


def volume_by_user_state(spark, root):
    return reports.volume_by_user_state(_base(spark, root))


def slot_category_heatmap(spark, root):
    return reports.slot_category(_cat(spark, root))


def slot_category_pivot(spark, root):
    """The heat map itself: one row per genre, one column of searches per time slot."""
    return reports.slot_category_pivot(_cat(spark, root))


def category_frequency(spark, root):
    return reports.category_frequency(_cat(spark, root))


def category_frequency_monthly(spark, root):
    return reports.category_frequency(_cat(spark, root), by_month=True)


def top_keywords(spark, root, k: int = 10):
    return reports.top_keywords(_base(spark, root), k)


def top_categories_by_device(spark, root, k: int = 10):
    return reports.top_categories_by_device(_cat(spark, root), k)


def plan_type_users(spark, root):
    return reports.plan_type_users(star(spark, root).mart_plan_month)


def core_user_profile(spark, root):
    return reports.state_profile(_cat(spark, root), "plan")


def guest_profile(spark, root):
    return reports.state_profile(_cat(spark, root), "guest")


def guest_categories_by_device(spark, root, k: int = 10):
    cat = _cat(spark, root).where(F.col("user_state_at_search") == "guest")
    return reports.top_categories_by_device(cat, k)


def ready_to_convert_users(spark, root, fraction: float = 0.3):
    return reports.ready_to_convert_users(_base(spark, root), fraction)


def ready_to_convert_profile(spark, root, fraction: float = 0.3):
    users = reports.ready_to_convert_users(_base(spark, root), fraction)
    return reports.ready_to_convert_profile(_cat(spark, root), users)


def daily_active_users(spark, root):
    return reports.daily_active_users(_base(spark, root))


def approx_daily_active_users(spark, root):
    return reports.approx_daily_active_users(_base(spark, root))


def approx_top_keywords(spark, root):
    return reports.approx_top_keywords(_base(spark, root))


def device_network_matrix(spark, root):
    return reports.device_network_matrix(_base(spark, root))


def match_rate_daily(spark, root):
    return reports.match_rate_daily(star(spark, root).search_rows)


def title_search_trend_daily(spark, root):
    return reports.title_search_trend_daily(star(spark, root).search_rows)


def unmatched_keywords(spark, root):
    return reports.unmatched_keywords(star(spark, root).search_rows)


def top_corrected_titles(spark, root, k: int = 10):
    return reports.top_corrected_titles(star(spark, root).search_rows, k)


# ---- quality and profiles ----------------------------------------------------

NOT_NULL_COLUMNS = {
    "mart_search_base": ["event_id", "date_key", "day", "month", "year", "day_of_week", "time_slot",
                         "user_id", "user_state_at_search", "keyword", "main_category"],
    "mart_search_category": ["date_key", "month", "year", "day", "day_of_week", "time_slot", "user_id",
                             "user_state_at_search", "category"],
    "mart_plan_month": ["monthly_date_key", "plan_name", "plan_type", "user_count"],
}


def quality_not_null_marts(spark, root):
    st = star(spark, root)
    marts = {"mart_search_base": st.report_rows, "mart_search_category": st.genre_rows,
             "mart_plan_month": st.mart_plan_month}
    return quality.check_not_null({k: (marts[k], cols) for k, cols in NOT_NULL_COLUMNS.items()})


def quality_unique_event_ids(spark, root):
    return quality.check_unique(star(spark, root).mart_search_base, "event_id")


def quality_accepted_values(spark, root):
    return quality.check_accepted_values({"mart_search_base": _base(spark, root),
                                          "mart_search_category": _cat(spark, root)},
                                         "user_state_at_search")


def quality_fact_references(spark, root):
    st = star(spark, root)
    checks = [("network_key", st.dim_network, "network_key"),
              ("platform_key", st.dim_platform, "platform_key"),
              *[(c, st.dim_category, "category_key") for c in
                ["main_keyword_category", "sub1_keyword_category", "sub2_keyword_category",
                 "sub3_keyword_category"]],
              ("date_key", st.dim_date, "date_key")]
    return quality.check_references(st.fact, checks)


def late_events_report(spark, root):
    return profiling.late_events(read_table(spark, root, "search_log"))


def duplicate_event_ids(spark, root):
    return profiling.duplicate_event_ids(read_table(spark, root, "search_log"))


def malformed_plan_entries(spark, root):
    """Quarantined plan items, written to their own table and read back."""
    return _store(profiling.malformed_plan_entries(read_table(spark, root, "search_log")),
                  "quarantine_plan_entries")


def raw_null_profile(spark, root):
    return profiling.raw_null_profile(read_table(spark, root, "search_log"))


def attribute_classify(spark, root):
    return profiling.attribute_classify(read_table(spark, root, "search_log"))


def layer_counts_daily(spark, root):
    """Rows of each landing day through raw, in-day, normalised, fact and submitted."""
    st = star(spark, root)
    log = read_table(spark, root, "search_log")
    in_day = date_key_of(F.col("datetime")) == F.col("log_date")
    raw = log.groupBy("log_date").agg(F.count(F.lit(1)).alias("raw_rows"),
                                      F.count_if(in_day).alias("in_day_rows"))
    norm_rows = st.searches.groupBy(F.col("date_key").alias("log_date")) \
                           .agg(F.count(F.lit(1)).alias("normalised_rows"))
    fact = st.fact.groupBy(F.col("date_key").alias("log_date")).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(F.col("category") == "enter").alias("submitted_rows"))
    out = raw.join(norm_rows, "log_date", "left").join(fact, "log_date", "left")
    return out.select("log_date", F.col("raw_rows").cast("long"), F.col("in_day_rows").cast("long"),
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ["normalised_rows", "fact_rows", "submitted_rows"]])


def window_days(spark: SparkSession, root: str) -> list[dt.date]:
    first, last = star(spark, root).window
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
