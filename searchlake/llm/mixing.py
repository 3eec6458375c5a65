"""Mix sources in given proportions, repeating small ones a bounded number of times.

The method is weighted fair queueing. Each source lines up its documents in a
shuffled order, and again behind them for every repeat. A document joins in
pieces of bounded length, and a piece is finished when the words its source has
handed out by then, divided by the source's target, reach its end. All pieces are
sorted by that virtual time over ranges of it, and the mix ends where the words
run out. Every source is then within a piece of its target at any point of the
mix, not only at its end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlake.session import materialize

#: A word of a text.
WORD_GAPS = r"[\x20\x09-\x0D]+"
#: Words that a document hands out at a time.
PIECE_WORDS = 128
#: Words of the mix that one task sorts; no range of virtual time holds more pieces than words.
RANGE_WORDS = 2_000_000


def count_words(text: Column) -> Column:
    """Stretches of ``text`` without ASCII white space; none in a null text."""
    inside = F.regexp_replace(F.coalesce(text, F.lit("")), WORD_GAPS, " ")
    gaps = F.length(inside) - F.length(F.replace(inside, F.lit(" "), F.lit("")))
    ends = F.startswith(inside, F.lit(" ")).cast("int") + F.endswith(inside, F.lit(" ")).cast("int")
    return F.when(F.trim(inside) == "", F.lit(0)).otherwise(gaps + 1 - ends).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, repeats: int) -> DataFrame:
    """``target`` for each row of ``sizes (source, source_size)``: its part of ``share`` times all sizes.

    Sources get ``weights`` in turn, by code point with a null source last. No
    target exceeds ``repeats`` times the source's size; what is left over goes to the
    others by weight. Sources fill up in the order of size to weight, so the level
    at which the rest is used up follows from running sums. One row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*map(F.lit, weights))[(F.row_number().over(by_name) - 1) % len(weights)]
    full = F.col("source_size") * F.lit(repeats)
    weighted = sizes.withColumn("_weight", turn).withColumn("_fills_at", full / F.col("_weight"))
    by_level = Window.orderBy("_fills_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(Window.partitionBy()) * F.lit(share) - F.coalesce(F.sum(full).over(before), F.lit(0)))
             / F.sum("_weight").over(rest))
    # Once a source stays below its limit, so do all that fill up later, at the same level.
    stays = F.when(level < F.col("_fills_at"), level)
    first = F.first(stays, ignorenulls=True).over(by_level.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    leveled = weighted.withColumn("_level", first)
    return leveled.select("source", "source_size", F.coalesce(F.col("_level") * F.col("_weight"), full).cast("double")
                          .alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[int], share: float = 1.5, repeats: int = 2) -> DataFrame:
    """The pieces of ``docs (doc_id, source, text)`` in the order of the mix, with what it takes of each.

    Returns ``(row, doc_id, source, size, source_size, target, round, start, words,
    finish, taken)``: ``row`` numbers the rows of ``docs``, ``round`` the repeats from
    0, ``start`` and ``words`` say which words the piece holds and ``taken`` how many of
    them fit into ``share`` times all words. Sort by ``finish`` to write the mix. Each row
    of ``docs`` has a piece in every round, an empty one if its text is null or has no
    words. The order depends on ``doc_id`` alone, so runs agree.
    """
    order = F.xxhash64("doc_id")
    rows = materialize(docs.select(
        "doc_id", "source", count_words(F.col("text")).alias("size"), order.alias("_order"),
        F.monotonically_increasing_id().alias("row")), "sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    budget = int(total * share)
    ranges = budget // RANGE_WORDS + 1

    # Words each source has handed out before a document: in earlier ranges of the shuffled order, then within its own.
    place = F.floor((F.col("_order") / F.lit(2.0**64) + 0.5) * ranges)
    rows = rows.withColumn("_range", F.least(place, F.lit(ranges - 1)))
    cells = rows.groupBy("source", "_range").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("_earlier", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
    targets = source_targets(cells.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, share, repeats)
    cells = cells.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))) \
                 .select(F.col("source").alias("_source"), F.col("_range").alias("_cell"), "_earlier", "source_size", "target")
    shuffled = Window.partitionBy("source", "_range").orderBy("_order", "doc_id", "row")
    before = F.sum("size").over(shuffled) - F.col("size")
    queued = (rows.withColumn("_before", before)
              .join(cells, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_cell")))
              .withColumn("_before", F.col("_before") + F.col("_earlier")))

    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(PIECE_WORDS).cast("long"))
    pieces = queued.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))) \
                   .withColumn("start", F.explode(starts)) \
                   .withColumn("words", F.least(F.col("size") - F.col("start"), F.lit(PIECE_WORDS)))
    given = F.col("round") * F.col("source_size") + F.col("_before") + F.col("start") + F.col("words")
    # Documents without words may stand anywhere, so they are spread evenly.
    finish = F.when(F.col("size") > 0, given / F.col("target")).otherwise(F.col("_order") / F.lit(2.0**64) + 0.5)
    pieces = materialize(pieces.select("row", "doc_id", "source", "size", "source_size", "target", "round", "start", "words",
                                       finish.alias("finish"), F.floor(finish * ranges).alias("_range")), "queue")

    in_time = pieces.groupBy("_range").agg(F.sum("words").alias("_words"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    in_time = in_time.select("_range", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_earlier"))
    sorted_range = Window.partitionBy("_range").orderBy("finish", "doc_id", "round", "start", "row")
    left = F.lit(budget) - F.col("_earlier") - F.sum("words").over(sorted_range) + F.col("words")
    return (pieces.join(in_time, "_range")
            .withColumn("taken", F.greatest(F.least(left, F.col("words")), F.lit(0)).cast("long")).drop("_range", "_earlier"))
