"""Jobs over the session log that newer apps send."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..operators.matching import keyword_slugs, match_keywords
from ..operators.sessions import reformulations, search_paths, session_searches
from ..session import materialize, scratch_path
from ..sources.tables import read_or_empty, read_table, table_append

_STORED = T.StructType([*[f for f in schemas.SESSION_SEARCHES.fields if f.name != "date_key"],
                        T.StructField("fingerprint", T.StringType()), T.StructField("date_key", T.StringType())])


def session_match(spark: SparkSession, root: str) -> DataFrame:
    """Nearest title of every keyword of the session log."""
    return materialize(match_keywords(keyword_slugs(read_table(spark, root, "session_log")),
                                      read_table(spark, root, "title_catalog")), "session_match")


def load_session_searches(log: DataFrame, match: DataFrame, path: str) -> DataFrame:
    """Add the events of ``log`` to the searches stored under ``path`` by event day, unless they are there; all of them."""
    spark = log.sparkSession
    loaded = read_or_empty(spark, path, _STORED).select("date_key", "fingerprint")
    new = session_searches(log, match).join(loaded, ["date_key", "fingerprint"], "left_anti")
    table_append(new.select(*_STORED.names), path, "date_key")
    return read_or_empty(spark, path, _STORED).select(*schemas.SESSION_SEARCHES.names)


def session_search_paths(spark: SparkSession, root: str) -> DataFrame:
    """The searches a user makes one after another, from the first to the quit."""
    return search_paths(read_table(spark, root, "session_log"))


def session_searches_load(spark: SparkSession, root: str) -> DataFrame:
    """Searches of newer apps in the search history, guests credited to the user who logs in later."""
    return load_session_searches(read_table(spark, root, "session_log"), session_match(spark, root),
                                 scratch_path(spark, "session_searches"))


def search_reformulations(spark: SparkSession, root: str) -> DataFrame:
    """Keywords that found no title, and the title their users reached next."""
    paths = materialize(session_search_paths(spark, root), "paths")
    return reformulations(paths, session_match(spark, root))
