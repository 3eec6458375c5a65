"""What a new version of the title catalog changes about the searches that are stored already."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..llm.bloom import mark_possible
from ..operators.matching import NOT_MATCHED, match_keywords
from ..session import materialize, scratch_path
from ..sources.catalog_pages import refresh_catalog
from ..sources.tables import read_partitioned, read_table, write_day_partitions

#: Days rewritten together; until they are done, the disk holds their old and new files.
DAYS_AT_ONCE = 7
_VALUES = {"title": "keyword_normalized", "title_slug": "keyword_normalized_slug", "genres": "keyword_category"}


def changed_matches(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keyword slugs of which the title, its slug or its genres differ between two matches of the same keywords."""
    def values(match: DataFrame, version: str) -> DataFrame:
        return match.select("keyword_slug", *[
            F.when(F.col("matched"), F.col(c)).otherwise(F.lit(NOT_MATCHED)).alias(f"{version}_{c}") for c in _VALUES])

    both = values(old, "old").join(values(new, "new"), "keyword_slug")
    same = [F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in _VALUES]
    return both.where(~(same[0] & same[1] & same[2]))


def correct_searches(spark: SparkSession, path: str, changes: DataFrame) -> list[str]:
    """Put the new values of ``changes`` into the searches stored under ``path``; the days that were rewritten."""
    searches = read_partitioned(spark, path, schemas.NORMALIZED_SEARCHES)
    slugs = changes.select(F.col("keyword_slug").alias("original_keyword_slug"), *[f"new_{c}" for c in _VALUES])
    days = [r[0] for r in searches.join(slugs, "original_keyword_slug", "left_semi").select("date_key").distinct().collect()]
    new = {name: F.coalesce(f"new_{c}", name) for c, name in _VALUES.items()}
    marked = mark_possible(searches, "original_keyword_slug", slugs.select("original_keyword_slug"))
    fixed = marked.where("_possible").join(slugs, "original_keyword_slug", "left").withColumns(new)
    # Only searches of changed keywords are shuffled.
    corrected = marked.where("not _possible").select(*searches.columns).union(fixed.select(*searches.columns))
    days = sorted(days)
    for i in range(0, len(days), DAYS_AT_ONCE):
        write_day_partitions(corrected.where(F.col("date_key").isin(days[i:i + DAYS_AT_ONCE])), path, "date_key")
    return days


def catalog_refresh_rematch(spark: SparkSession, root: str) -> DataFrame:
    """Keywords that mean another title since the crawls, after correcting the stored searches that have them."""
    from .jobs import star

    st = star(spark, root)
    catalog = materialize(refresh_catalog(st.catalog, read_table(spark, root, "catalog_pages")), "catalog")
    match = match_keywords(st.keyword_match.select("keyword_slug"), catalog, earlier=st.keyword_match)
    changes = materialize(changed_matches(st.keyword_match, match), "changed_matches")
    path = scratch_path(spark, "corrected_searches")
    write_day_partitions(st.searches, path, "date_key")
    correct_searches(spark, path, changes)
    stored = st.searches.groupBy(F.col("original_keyword_slug").alias("keyword_slug")).agg(F.count("*").alias("searches"))
    return changes.join(stored, "keyword_slug", "left").select(
        "keyword_slug", *[f"{v}_{c}" for c in _VALUES for v in ("old", "new")],
        F.coalesce("searches", F.lit(0)).cast("long").alias("searches"))
