"""Searches as parts of a session: paths from the first search to the quit, and who was searching.

Sessions are heavy-tailed; one device may hold a large share of all events. Events
are therefore sorted over ranges that can cut through a session, each range works
out its own part, and one row per session and range carries over what the next
range has to know.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import GUEST_ID, classify_device, fill_guest_id, normalize_label
from ..session import materialize
from .matching import NOT_MATCHED, keyword_map
from .rare import join_keywords

_RANGE = ["session_id", "_part"]


def sorted_ranges(rows: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """``rows`` stored in order, with ``_row`` (rising) and ``_part`` (the range); equal keys share a range."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    return materialize(ranged.withColumn("_row", F.monotonically_increasing_id()), "ranges") \
        .withColumn("_part", F.shiftright("_row", 33))


def search_paths(log: DataFrame) -> DataFrame:
    """``(session_id, path_no, started_at, ended_at, searches, keywords)`` from a session log.

    A path starts with a search when none is open and ends with the next quit, or with
    the session. A quit without an open path counts for nothing, like repeated rows,
    rows without a time and other categories. At one time searches come before quits,
    by keyword. Null keywords stay in their place.
    """
    events = log.distinct().where("event_time is not null and category in ('enter', 'quit')") \
                .select("session_id", "event_time", "category", "keyword")
    rows = sorted_ranges(events, ["session_id", "event_time", "category", F.col("keyword").asc_nulls_last()])
    within = Window.partitionBy(*_RANGE).orderBy("_row")
    rows = rows.withColumn("_before", F.lag("category").over(within))

    along = Window.partitionBy("session_id").orderBy("_part")
    starts = F.count_if((F.col("category") == "enter") & (F.col("_before") == "quit"))
    ranges = rows.groupBy(*_RANGE).agg(F.min_by("category", "_row").alias("_first"), F.max_by("category", "_row").alias("_last"),
                                       starts.alias("_starts"))
    ranges = ranges.withColumn("_carried", F.coalesce(F.lag("_last").over(along), F.lit("quit")))
    opens = ((F.col("_first") == "enter") & (F.col("_carried") == "quit")).cast("long")
    earlier = F.sum(F.col("_starts") + opens).over(along.rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select(*_RANGE, "_carried", F.coalesce(earlier, F.lit(0)).alias("_earlier"))

    enter = F.col("category") == "enter"
    rows = rows.join(ranges, _RANGE).withColumn("_before", F.coalesce("_before", "_carried"))
    rows = rows.withColumn("path_no", (F.col("_earlier") + F.sum(
        (enter & (F.col("_before") == "quit")).cast("int")).over(within)).cast("int"))
    typed = F.sort_array(F.collect_list(F.when(enter, F.struct("_row", "keyword"))))
    return rows.where(enter | (F.col("_before") == "enter")).groupBy("session_id", "path_no").agg(
        F.min("event_time").alias("started_at"), F.max(F.when(~enter, F.col("event_time"))).alias("ended_at"),
        F.count_if(enter).alias("searches"), F.transform(typed, lambda t: t["keyword"]).alias("keywords"))


def known_users(events: DataFrame) -> DataFrame:
    """``events`` with ``user_id`` filled for guests and ``known_user_id``: for a guest the next user of the session.

    That is the first other id at the same time or later, the lowest if there are
    several; without one the event stays a guest's.
    """
    rows = sorted_ranges(events.withColumn("user_id", fill_guest_id(F.col("user_id"))), ["session_id", "event_time"])
    user = F.when(F.col("user_id") != GUEST_ID, F.struct("event_time", "user_id"))
    later = Window.partitionBy(*_RANGE).orderBy(F.desc("event_time")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.partitionBy("session_id").orderBy(F.desc("_part")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy(*_RANGE).agg(F.min(user).alias("_user")).withColumn("_after", F.min("_user").over(after)).drop("_user")
    known = F.coalesce(F.min(user).over(later), F.col("_after"))["user_id"]
    return rows.join(ranges, _RANGE).withColumn("known_user_id", F.when(
        F.col("user_id") == GUEST_ID, F.coalesce(known, F.col("user_id"))).otherwise(F.col("user_id"))) \
        .select(*events.columns, "known_user_id")


def session_searches(log: DataFrame, match: DataFrame) -> DataFrame:
    """Events of a session log as searches of the history, each with the ``fingerprint`` of its row.

    ``match`` is a keyword match that covers the log. Repeated rows count once; rows
    without a time or with an empty keyword slug are left out.
    """
    # The fingerprint is made last, so that no table or shuffle before has to hold it.
    events = log.distinct().where("event_time is not null").withColumn("_sent_user", F.col("user_id"))
    sent = F.struct(*[F.col("_sent_user" if c == "user_id" else c).alias(c) for c in log.columns])
    fingerprint = F.sha2(F.to_json(sent, {"ignoreNullFields": "false"}).cast("binary"), 256)
    titles = match.where("matched").select("keyword_slug", "title", "title_slug", "genres", F.lit(True).alias("_hit"))
    words = keyword_map(log).where("keyword_slug != ''").join(titles, "keyword_slug", "left") \
                            .withColumnsRenamed({"keyword": "_typed", "keyword_slug": "_slug", "n": "_n"})
    hit = F.col("_hit").isNotNull()
    return join_keywords(materialize(known_users(events), "known_users"), materialize(words, "keyword_titles"), "keyword").select(
        "session_id", F.col("event_time").alias("datetime_log"), F.date_format("event_time", "yyyyMMdd").alias("date_key"),
        "user_id", "known_user_id", F.when(hit, F.col("title")).otherwise(F.col("keyword")).alias("keyword"),
        F.when(hit, F.col("title_slug")).otherwise(F.col("_slug")).alias("keyword_slug"),
        F.when(hit, F.col("genres")).otherwise(F.lit(NOT_MATCHED)).alias("keyword_category"), "category",
        normalize_label(F.col("platform")).alias("platform"), classify_device(F.col("platform")).alias("device_type"),
        F.substring(fingerprint, 1, 32).alias("fingerprint"))


def reformulations(paths: DataFrame, match: DataFrame) -> DataFrame:
    """Which title users reached after a keyword that found none: ``paths`` that led there of ``failed_paths``.

    ``match`` is a keyword match that covers the paths' keywords. Null keywords and empty
    slugs are passed over; the title meant is that of the next search that found one.
    """
    typed = paths.select("session_id", "path_no", F.posexplode("keywords").alias("_at", "keyword")).where("keyword is not null")
    words = keyword_map(typed).where("keyword_slug != ''").join(match, "keyword_slug").select(
        "keyword", "keyword_slug", F.when(F.col("matched"), F.struct("title_id", "title", "title_slug")).alias("_title"))
    next_ones = Window.partitionBy("session_id", "path_no").orderBy(F.desc("_at")).rowsBetween(Window.unboundedPreceding, -1)
    searches = typed.join(words, "keyword").withColumn("_meant", F.last("_title", ignorenulls=True).over(next_ones))
    failed = searches.where("_title is null").groupBy("keyword_slug", "session_id", "path_no").agg(
        F.collect_set("_meant").alias("_meant"))
    total = failed.groupBy("keyword_slug").agg(F.count("*").alias("failed_paths"))
    led = failed.select("keyword_slug", F.explode("_meant").alias("_meant")).groupBy("keyword_slug", "_meant").agg(
        F.count("*").alias("paths"))
    return led.join(total, "keyword_slug").select("keyword_slug", "_meant.*", "paths", "failed_paths",
                                                  (F.col("paths") / F.col("failed_paths")).alias("share"))
