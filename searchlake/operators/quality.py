"""Data-quality checks that return result tables instead of printing.

An empty result (or every ``passed``/``equal`` true) means the check holds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCEPTED_STATES = ("plan", "noplan", "guest")


def reconcile_counts(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Per ``key`` value present on either side: source and target row counts and their equality."""
    s = source.groupBy(key).agg(F.count(F.lit(1)).alias("source_rows"))
    t = target.groupBy(key).agg(F.count(F.lit(1)).alias("landed_rows"))
    j = s.join(t, key, "full_outer")
    return j.select(key, F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
                    F.coalesce("landed_rows", F.lit(0)).alias("landed_rows")) \
            .withColumn("equal", F.col("source_rows") == F.col("landed_rows"))


#: Groups in which rows are compared by their fingerprints first.
BUCKETS = 1024


def unequal_buckets(source: DataFrame, target: DataFrame, bucket: Column, fingerprint: Column) -> list[int]:
    """Buckets whose rows differ, by the number and the sum of their fingerprints; the order of rows doesn't matter."""
    def sums(rows: DataFrame, side: str) -> DataFrame:
        return rows.groupBy(bucket.alias("bucket")).agg(
            F.struct(F.count("*"), F.sum(fingerprint.cast("decimal(20,0)"))).alias(side))

    both = sums(source, "s").join(sums(target, "t"), "bucket", "full_outer")
    return [r["bucket"] for r in both.where(~F.col("s").eqNullSafe(F.col("t"))).collect()]


def reconcile_rows(source: DataFrame, target: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Multiset difference in both directions: ``side`` is ``missing`` (in source only) or ``extra``.

    Each surplus occurrence is one row; nulls compare equal. Both sides are read once
    for their fingerprints, and only rows of unequal buckets are shuffled and compared.
    """
    # A hash passes over nulls, so it also gets which values are null.
    fingerprint = F.xxhash64(*cols, *[F.isnull(c) for c in cols])
    bucket = F.pmod(fingerprint, F.lit(BUCKETS)).cast("int")
    unequal = bucket.isin(unequal_buckets(source, target, bucket, fingerprint))
    s, t = source.where(unequal).select(*cols), target.where(unequal).select(*cols)
    missing = s.exceptAll(t).select(F.lit("missing").alias("side"), *cols)
    extra = t.exceptAll(s).select(F.lit("extra").alias("side"), *cols)
    return missing.unionByName(extra)


def check_not_null(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """One row per table and checked column: nulls counted in one pass per table."""
    parts = []
    for name, (df, cols) in tables.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(counts.selectExpr(f"'{name}' AS mart", f"stack({len(cols)}, {stack}) AS (column_name, null_count)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("null_count", F.col("null_count").cast("long")) \
              .withColumn("passed", F.col("null_count") == 0)


def check_unique(df: DataFrame, key: str) -> DataFrame:
    """Non-null key values that occur more than once, with their row counts."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("occurrences")) \
             .where(F.col("occurrences") > 1)


def check_accepted_values(tables: Mapping[str, DataFrame], col: str,
                          values: Sequence[str] = ACCEPTED_STATES) -> DataFrame:
    """Per table, non-null values of ``col`` outside ``values``, with row counts."""
    parts = [df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
               .groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
               .select(F.lit(name).alias("mart"), "value", "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_references(fact: DataFrame, checks: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Per fact key column, non-null key values without a dimension row, with fact row counts.

    ``checks`` holds ``(fact_column, dimension, dimension_key)``. Fact keys are
    counted per value first, so only one row per value meets the dimension.
    """
    parts = []
    for col, dim, dim_key in checks:
        counts = fact.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_k")) \
                     .agg(F.count(F.lit(1)).alias("rows"))
        keys = dim.select(F.col(dim_key).alias("_k")).distinct()
        missing = counts.join(keys, "_k", "left_anti")
        parts.append(missing.select(F.lit(col).alias("key_column"),
                                    F.col("_k").cast("string").alias("key_value"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
