"""Steps that concern few rows of a large table, without shuffling the others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..llm.bloom import mark_possible
from ..session import scratch_path
from ..sources.tables import table_append

#: Keywords that are sent to every task; these few make up most searches.
COMMON_KEYWORDS = 65536
#: Parts in which fingerprints are counted; the disk holds one of them at a time.
PRINT_PARTS = 4


def split_shared(rows: DataFrame, columns: Sequence[str], among: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``columns`` no other row has, and all others with few more.

    Only fingerprints are shuffled, a part of them at a time. Rows that may repeat are all in the
    second part. ``among`` may name a table that has the ``columns`` of all ``rows``, or of more,
    and is cheaper to read.
    """
    spark, path = rows.sparkSession, scratch_path(rows.sparkSession, "shared_prints")
    prints = (rows if among is None else among).select(F.xxhash64(*columns).alias("_print"))
    for part in range(PRINT_PARTS):
        counts = prints.where(F.pmod("_print", F.lit(PRINT_PARTS)) == part).groupBy("_print").agg(F.count("*").alias("n"))
        table_append(counts.where("n > 1").select("_print"), path)
    marked = rows.withColumn("_print", F.xxhash64(*columns))
    marked = mark_possible(marked, "_print", spark.read.schema("_print long").parquet(path))
    return marked.where("not _possible").select(*rows.columns), marked.where("_possible").select(*rows.columns)


def join_keywords(rows: DataFrame, words: DataFrame, column: str, common: int = COMMON_KEYWORDS) -> DataFrame:
    """``rows`` with the row of ``words`` for their keyword in ``column``; rows without one are left out.

    ``words`` has one row per ``_typed`` keyword, null being one too, and in ``_n`` how often it
    was searched; it is read three times. Searches of the ``common`` keywords stay where they are, only
    the others are shuffled.
    """
    often = F.broadcast(words.orderBy(F.desc("_n"), "_typed").limit(common))
    same = F.col(column).eqNullSafe(F.col("_typed"))
    rest = rows.join(often.select("_typed"), same, "left_anti")
    return rows.join(often, same).union(rest.join(words, same)).drop("_typed", "_n")
