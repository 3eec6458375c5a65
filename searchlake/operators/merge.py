"""Upserts expressed as joins, for tables stored as plain Parquet."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateSourceKeys(ValueError):
    """A merge source holds one key more than once, so the update is ambiguous."""


def assert_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`DuplicateSourceKeys` when a key occurs twice (one cheap probe job)."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1)
    if not dup.isEmpty():
        raise DuplicateSourceKeys(f"merge source repeats keys {list(keys)}: {dup.first()}")


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 updates: Mapping[str, Callable[[Column, Column], Column]],
                 validate: bool = True) -> DataFrame:
    """Next state of ``target`` after merging ``source`` on ``keys``.

    Matched rows take ``updates[c](target_col, source_col)``; unmatched source
    rows are inserted with their own values; target rows without a source row
    stay unchanged. As a SQL ``MERGE`` does, a source that repeats a key is
    rejected.
    """
    if validate:
        assert_unique(source, keys)
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in target.columns], F.lit(True).alias("t__in"))
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in source.columns], F.lit(True).alias("s__in"))
    cond = [F.col(f"t_{k}").eqNullSafe(F.col(f"s_{k}")) for k in keys]
    j = t.join(s, cond, "full_outer")
    only_s = F.col("t__in").isNull()
    only_t = F.col("s__in").isNull()
    cols = []
    for c in target.columns:
        tc, sc = F.col(f"t_{c}"), F.col(f"s_{c}") if c in source.columns else F.lit(None)
        if c in keys:
            expr = F.when(only_s, sc).otherwise(tc)
        elif c in updates:
            expr = F.when(only_s, sc).when(only_t, tc).otherwise(updates[c](tc, sc))
        else:
            expr = F.when(only_s, sc).otherwise(tc)
        cols.append(expr.cast(target.schema[c].dataType).alias(c))
    return j.select(*cols)
