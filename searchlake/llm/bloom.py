"""A blocked Bloom filter as a small table that joins broadcast.

Each value belongs to one block of 256 bits, so looking it up reads one row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANES, LANE_BITS = 8, 32
BITS_PER_VALUE = 16
#: Most blocks of a filter, which bounds what a task holds to about 30 MB. Over 4
#: million values fill them more densely, so that more other values pass.
MAX_BLOCKS = 2**18


def _bits(value: Column) -> list[Column]:
    """The bit that a value sets in each lane of its block."""
    spread = F.xxhash64(value, F.lit("bits"))
    return [F.call_function("shiftleft", F.lit(1), F.shiftright(spread, 5 * k).bitwiseAND(F.lit(LANE_BITS - 1)).cast("int"))
            for k in range(LANES)]


def mark_possible(rows: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """``rows`` with ``_possible``: true wherever ``column`` is in the one column of ``values``, and for few others.

    Null is in nothing. ``values`` is read twice.
    """
    value = values.columns[0]
    blocks = min(MAX_BLOCKS, 1 + math.ceil(values.count() * BITS_PER_VALUE / (LANES * LANE_BITS)))
    lanes = [f"_lane_{k}" for k in range(LANES)]
    filled = values.where(F.col(value).isNotNull()).select(
        F.pmod(F.xxhash64(value), F.lit(blocks)).alias("_block"),
        *[b.alias(lane) for lane, b in zip(lanes, _bits(F.col(value)))]) \
        .groupBy("_block").agg(*[F.bit_or(lane).alias(lane) for lane in lanes])
    passes = F.col(column).isNotNull()
    for lane, bit in zip(lanes, _bits(F.col(column))):
        passes = passes & (F.col(lane).bitwiseAND(bit) == bit)
    return (rows.withColumn("_block", F.pmod(F.xxhash64(column), F.lit(blocks))).join(F.broadcast(filled), "_block", "left")
            .withColumn("_possible", F.coalesce(passes, F.lit(False))).select(*rows.columns, "_possible"))


def possible_texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``(doc_id, text)`` with the text as bytes, of all documents in ``ids`` and few others."""
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return mark_possible(texts, "doc_id", ids).where("_possible").drop("_possible")


def without(rows: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """``rows`` whose ``column`` is not in the one column of ``values``; rows with a null stay.

    Only rows that pass the filter are shuffled. ``rows`` is read twice, ``values`` three times.
    """
    marked = mark_possible(rows, column, values)
    stay = marked.where("_possible").join(values.toDF(column), column, "left_anti")
    return marked.where("not _possible").select(*rows.columns).union(stay.select(*rows.columns))
