"""Parquet sources and sinks.

Inputs are read with declared schemas so a scan never infers types and column
pruning reaches the Parquet reader. Day-partitioned outputs are replaced one
partition at a time with dynamic partition overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..session import TABLE_WRITES, settings

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "search_log": schemas.SEARCH_LOG,
    "title_catalog": schemas.TITLE_CATALOG,
    "catalog_pages": schemas.CATALOG_PAGES,
    "session_log": schemas.SESSION_LOG,
    "prior_users": schemas.PRIOR_USERS,
    "prior_subscriptions": schemas.PRIOR_SUBSCRIPTIONS,
    "prior_plan_spells": schemas.PRIOR_PLAN_SPELLS,
}

#: Days of which a landing task writes files at the same time.
OPEN_DAYS = 64


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table under ``root`` with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def read_search_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_log")


def scan_day(spark: SparkSession, root: str, etl_date: str) -> DataFrame:
    """One landing day of the raw log (``log_date = etl_date``).

    The equality reaches the Parquet reader as a pushed filter; on a
    day-partitioned layout it prunes whole folders.
    """
    return read_search_log(spark, root).where(F.col("log_date") == F.lit(etl_date))


def scan_columns(spark: SparkSession, path: str, cols: list[str]) -> DataFrame:
    """Chosen columns of a Parquet dataset; only they are read."""
    return spark.read.parquet(path).select(*cols)


def write_day_partitions(df: DataFrame, path: str, partition_col: str | list[str]) -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the partitions it holds.

    Other partitions of the table are left alone, so rerunning one day
    replaces that day and nothing else.
    """
    with settings(df.sparkSession, TABLE_WRITES):
        (df.write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy(partition_col)
           .parquet(path))


def land_days(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df`` as :func:`write_day_partitions` does, but without moving or sorting its rows.

    Each task keeps a file open for every day that it meets, up to ``OPEN_DAYS``; only rows
    of further days are sorted first.
    """
    with settings(df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": OPEN_DAYS}):
        write_day_partitions(df, path, partition_col)


def replace_day(df: DataFrame, path: str, partition_col: str, day: str) -> None:
    """Replace one day of a partitioned table with ``df``, also where ``df`` has no rows."""
    df.drop(partition_col).write.mode("overwrite").parquet(f"{path}/{partition_col}={day}")


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned Parquet table back with its declared schema and column order."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def land_parquet(df: DataFrame, path: str) -> None:
    """Write rows unchanged, replacing the previous load at ``path``."""
    df.write.mode("overwrite").parquet(path)


def table_append(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Append rows to a Parquet table, creating it on the first write."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(partition_by)
    with settings(df.sparkSession, TABLE_WRITES):
        w.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table, or an empty typed frame when it has not been created yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def normalize_headers(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Lower-case and strip every column name, then apply ``renames`` (old name to new)."""
    out = df.toDF(*[c.strip().lower() for c in df.columns])
    return out.withColumnsRenamed(renames) if renames else out
