"""Silver layer: cleaned searches with their matched title, and unpacked plan entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.dates import date_key_of, event_time
from ..functions.rules import fill_guest_id
from ..functions.text import split_pair
from ..operators.matching import NOT_MATCHED, keyword_map, match_keywords
from ..operators.rare import join_keywords
from ..session import materialize


def in_day_searches(log: DataFrame) -> DataFrame:
    """Rows whose event day (first ten characters of ``datetime``) equals their landing folder.

    Late and early rows, and rows without an event time, are dropped; this is
    the day rule of every daily load.
    """
    return log.where(date_key_of(F.col("datetime")) == F.col("log_date"))


def search_identities(log: DataFrame) -> DataFrame:
    """``(event_id, date_key, user_id)`` of the in-day rows, as :func:`normalize_searches` gives them."""
    return in_day_searches(log).select(F.col("eventid").alias("event_id"), date_key_of(F.col("datetime")).alias("date_key"),
                                       fill_guest_id(F.col("user_id")).alias("user_id"))


def normalize_searches(log: DataFrame, catalog: DataFrame, match: DataFrame | None = None,
                       n_titles: int | None = None, fitted=None) -> DataFrame:
    """Clean searches and attach the matched title, its slug and its normalised genres.

    ``log`` may hold one day or many; each row is kept only on its own day.
    Guest ids are filled, keywords slugged (a missing keyword becomes ``none``),
    rows with an empty slug dropped, and every distinct slug matched once.
    Text work runs on distinct keywords only; the events then meet a
    keyword-to-title map, without a shuffle where their keyword is a common one. A precomputed ``match`` (from
    :func:`match_keywords`) or a fitted catalog (from ``fit_catalog``) may be
    passed in.
    """
    day_rows = in_day_searches(log)
    rows = day_rows.select(
        F.col("eventid").alias("event_id"), F.col("datetime").alias("date_log"),
        fill_guest_id(F.col("user_id")).alias("user_id"),
        F.col("keyword").alias("original_keyword"), "category", "proxy_isp", "platform",
        F.col("networkType").alias("networktype"), "action",
        F.col("userPlansMap").alias("userplansmap"),
        date_key_of(F.col("datetime")).alias("date_key"))
    kw = keyword_map(day_rows).where(F.col("keyword_slug") != "")
    if match is None:
        match = match_keywords(kw.select("keyword_slug").distinct(), catalog, n_titles=n_titles,
                               fitted=fitted)
    m = match.where(F.col("matched")).select(
        "keyword_slug", F.col("genres").alias("m_genres"), F.col("title").alias("m_title"),
        F.col("title_slug").alias("m_slug"), F.col("title_id").alias("m_id"))
    kwm = kw.join(m, "keyword_slug", "left").withColumnsRenamed(
        {"keyword_slug": "original_keyword_slug", "keyword": "_typed", "n": "_n"})
    out = join_keywords(rows, materialize(kwm, "keyword_titles"), "original_keyword")
    hit = F.col("m_id").isNotNull()
    out = out.select(
        *rows.columns, "original_keyword_slug",
        F.when(hit, F.col("m_genres")).otherwise(F.lit(NOT_MATCHED)).alias("keyword_category"),
        F.when(hit, F.col("m_title")).otherwise(F.lit(NOT_MATCHED)).alias("keyword_normalized"),
        F.when(hit, F.col("m_slug")).otherwise(F.lit(NOT_MATCHED)).alias("keyword_normalized_slug"))
    return schemas.conform(out, schemas.NORMALIZED_SEARCHES)


def user_plans(log: DataFrame) -> DataFrame:
    """One row per event and well-formed ``name:type`` plan entry, on the event's own day.

    Items without ``:`` give no row; pieces after the second are ignored;
    user ids stay the raw strings.
    """
    ts = event_time(F.col("datetime"))
    day = F.to_date(F.try_to_timestamp(F.col("log_date"), F.lit("yyyyMMdd")))
    rows = (log.select("user_id", ts.alias("search_datetime"), day.alias("day"),
                       F.explode("userPlansMap").alias("item"))
               .where(F.to_date("search_datetime") == F.col("day")))
    name, ptype = split_pair(F.col("item"))
    out = (rows.select("user_id", name.alias("plan_name"), ptype.alias("plan_type"),
                       "search_datetime", F.to_date("search_datetime").alias("date_log"))
               .where(F.col("plan_name").isNotNull() & F.col("plan_type").isNotNull()))
    return schemas.conform(out, schemas.USER_PLANS)
