"""Surrogate keys: consecutive numbering at scale.

``number_rows`` gives every row a consecutive integer in a total order without
moving all rows into one task: rows are range-partitioned and sorted on the
order columns, materialised so the order is fixed, and each partition's rows
are offset by the sizes of the partitions before it (one small row per
partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize

_LOW_BITS = (1 << 33) - 1


def number_rows(df: DataFrame, order_cols: Sequence[str | Column], start: int = 0,
                key_col: str = "key", partitions: int | None = None) -> DataFrame:
    """Add ``key_col`` = ``start + 1, start + 2, ...`` following ``order_cols``.

    Columns given by name sort ascending with nulls last. The order columns
    should form a unique key; the result is then independent of how the input
    is partitioned. No task holds more than one range of the rows.
    """
    spark = df.sparkSession
    cols = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_cols]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
                    .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = materialize(ranged, "numbering_ranged")
    pid = F.shiftright(F.col("_mid"), 33).alias("_pid")
    sizes = ranged.groupBy(pid).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count, so broadcast.
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    out = ranged.join(F.broadcast(offsets), F.shiftright(F.col("_mid"), 33) == F.col("_pid"))
    key = F.lit(start) + F.col("_before") + (F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))) + 1
    return out.withColumn(key_col, key.cast("long")).drop("_mid", "_pid", "_before")


def max_key(df: DataFrame, key_col: str) -> int:
    """Highest key in ``df``; 0 when it is empty."""
    v = df.agg(F.max(key_col)).first()[0]
    return int(v) if v is not None else 0


def allocate_keys(new: DataFrame, current_max: int, order_cols: Sequence[str], key_col: str,
                  key_type: T.DataType = T.IntegerType()) -> DataFrame:
    """Issue consecutive keys above ``current_max`` to ``new`` in ``order_cols`` order."""
    keyed = number_rows(new, order_cols, start=current_max, key_col=key_col)
    return keyed.withColumn(key_col, F.col(key_col).cast(key_type))
