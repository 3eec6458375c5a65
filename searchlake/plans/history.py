"""The search history by event day, whatever landing folder a search arrived in.

An index holds, for every landing folder and event day, how many rows there are and
the sum of their fingerprints. When folders change, the cells that differ name the
event days to rebuild, and the index names the folders that hold rows of those
days. One late row thus costs its own day, not the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.dates import event_time
from ..functions.rules import classify_device, classify_isp, classify_network, fill_guest_id, normalize_label
from ..operators.matching import NOT_MATCHED, keyword_map
from ..operators.rare import join_keywords, split_shared
from ..operators.users import user_batch, widen_users
from ..session import materialize, scratch_path
from ..sources.tables import land_days, read_or_empty, read_partitioned, read_table, write_day_partitions

_CELLS = T.StructType([T.StructField(n, t) for n, t in [
    ("date_key", T.StringType()), ("rows", T.LongType()), ("sum", T.DecimalType(38, 0)), ("log_date", T.StringType())]])


def with_event_day(log: DataFrame) -> DataFrame:
    """Rows whose event time can be read, with it as ``datetime_log`` and its day as ``date_key``."""
    timed = log.withColumn("datetime_log", event_time(F.col("datetime"))).where("datetime_log is not null")
    return timed.withColumn("date_key", F.date_format("datetime_log", "yyyyMMdd"))


def history_rows(log: DataFrame, match: DataFrame) -> DataFrame:
    """Searches with their matched title and classified labels; equal rows collapse.

    ``match`` is a keyword match that covers the log. Null keywords and empty slugs are
    left out. A missing platform or provider reads ``unknown``.
    """
    typed = keyword_map(log.where("keyword is not null")).where("keyword_slug != ''").withColumnsRenamed({"keyword": "_typed", "n": "_n"})
    titles = match.where("matched").select("keyword_slug", "title", "title_slug", "genres", F.lit(True).alias("_hit"))
    words = materialize(typed.join(titles, "keyword_slug", "left").withColumnRenamed("keyword_slug", "_slug"), "keyword_titles")
    hit = F.col("_hit").isNotNull()
    # Equal rows have the same id and day, so searches that share theirs with no other are not compared.
    single, shared = (join_keywords(part, words, "keyword").select(
        F.col("eventid").alias("event_id"), "datetime_log", "date_key", fill_guest_id(F.col("user_id")).alias("user_id"),
        F.when(hit, F.col("title")).otherwise(F.col("keyword")).alias("keyword"),
        F.when(hit, F.col("title_slug")).otherwise(F.col("_slug")).alias("keyword_slug"),
        F.when(hit, F.col("genres")).otherwise(F.lit(NOT_MATCHED)).alias("keyword_category"), "category", "action",
        normalize_label(F.col("platform")).alias("platform"), classify_device(F.col("platform")).alias("device_type"),
        normalize_label(F.col("proxy_isp")).alias("proxy_isp"), classify_network(F.col("networkType")).alias("network_type"),
        classify_isp(F.col("proxy_isp")).alias("isp_group"))
        for part in split_shared(with_event_day(log).where("keyword is not null"), ["eventid", "date_key"]))
    return single.union(shared.distinct())


class SearchHistory:
    """The rebuilt searches under one folder, a partition per event day, and their index."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def cells(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/index", _CELLS)

    def rebuild(self, log: DataFrame, match: DataFrame, folders: list[str] | None = None) -> list[str]:
        """Bring the history up to date after ``folders`` (default: all) of ``log`` changed; the days rebuilt.

        Days and folders are as many as the calendar has, so their names may pass the driver.
        """
        changed = log if folders is None else log.where(F.col("log_date").isin(folders))
        fingerprint = F.xxhash64(*log.columns, *[F.isnull(c) for c in log.columns]).cast("decimal(20,0)")
        new = materialize(with_event_day(changed).groupBy("date_key", "log_date").agg(
            F.count("*").alias("rows"), F.sum(fingerprint).cast("decimal(38,0)").alias("sum")).select(*_CELLS.names), "cells")
        old = self.cells() if folders is None else self.cells().where(F.col("log_date").isin(folders))
        days = [r[0] for r in new.exceptAll(old).unionByName(old.exceptAll(new)).select("date_key").distinct().collect()]
        kept = self.cells().where(~F.col("log_date").isin(folders)) if folders is not None else self.cells().limit(0)
        sources = kept.unionByName(new).where(F.col("date_key").isin(days)).select("log_date").distinct()
        rows = log.where(F.col("log_date").isin([r[0] for r in sources.collect()]))
        day = F.date_format(event_time(F.col("datetime")), "yyyyMMdd")
        built = history_rows(rows.where(day.isin(days)), match)
        land_days(built, f"{self.path}/searches", "date_key")  # folders hold few days each, so files stay large
        write_day_partitions(new, f"{self.path}/index", "log_date")  # last, so that a rebuild that broke off runs again
        return sorted(days)

    def read(self) -> DataFrame:
        """The history; days that lost all their rows are left out."""
        held = self.cells().select("date_key").distinct()
        return read_partitioned(self.spark, f"{self.path}/searches", schemas.SEARCH_HISTORY).join(held, "date_key", "left_semi") \
            .select(*schemas.SEARCH_HISTORY.names)


def search_history_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Every search of the log on its own event day, with unknown labels named."""
    from .jobs import star

    st = star(spark, root)
    history = SearchHistory(spark, scratch_path(spark, "search_history"))
    history.rebuild(st.raw_log, st.keyword_match)
    return history.read()


def dim_user_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The user dimension widened by every search of the log, late and early ones included."""
    log = read_table(spark, root, "search_log")
    words = keyword_map(log).where("keyword_slug != ''").select(F.col("keyword").alias("_typed"))
    searches = with_event_day(log).join(words, F.col("keyword").eqNullSafe(F.col("_typed")), "left_semi").select(
        fill_guest_id(F.col("user_id")).alias("user_id"), F.col("datetime").alias("date_log"))
    return materialize(widen_users(read_table(spark, root, "prior_users"), user_batch(searches)), "dim_user")
