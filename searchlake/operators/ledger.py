"""The key ledger: which load issued which surrogate keys.

Keys come from a stored mark, never from the tables that use them::

    ranges/          one row per load and entity: the range of keys it reserved
    keys/<entity>/   every member that has a key, with the key and its load

A load reserves its range before it writes any key. If it fails in between and runs
again, it finds that range under its own id and for the same members. A member
that has a key gets the same one from every later load, whatever happened to the
tables since, and no key is issued twice. One load at a time may write to a ledger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..sources.tables import read_or_empty, table_append
from .keys import number_rows


def load_id(day: Column, kind: T.DataType) -> Column:
    """A load's id is its day, ``yyyyMMdd``."""
    return F.date_format(day, "yyyyMMdd") if isinstance(kind, T.DateType) else day.cast("string")


class KeyLedger:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def ranges(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/ranges", schemas.KEY_RANGES)

    def marks(self) -> DataFrame:
        """``(entity_name, current_max, updated_at)``: the highest key issued per entity."""
        return self.ranges().groupBy("entity_name").agg(F.max("last_key").alias("current_max"),
                                                        F.max("updated_at").alias("updated_at"))

    def keys(self, entity: str) -> DataFrame:
        """``(issued_key, load_id)`` of every key of ``entity`` that a load issued."""
        return read_or_empty(self.spark, f"{self.path}/keys/{entity}", T.StructType([
            T.StructField("issued_key", T.LongType()), T.StructField("load_id", T.StringType())]))

    def _reserve(self, rows: list[tuple]) -> None:
        frame = self.spark.createDataFrame([(*r, None) for r in rows], schemas.KEY_RANGES).coalesce(1)
        table_append(frame.withColumn("updated_at", F.localtimestamp()), f"{self.path}/ranges")

    def open(self, entity: str, mark: int) -> None:
        """Start ``entity`` above ``mark``, unless the ledger knows it; for keys that were issued elsewhere."""
        if self.marks().where(F.col("entity_name") == entity).isEmpty():
            self._reserve([(entity, "", 0, 0, None, mark)])

    def issue(self, entity: str, members: DataFrame, load_col: str, identity: Sequence[str],
              key_col: str) -> DataFrame:
        """``members`` with their keys: the ones they have, or else new ones from their load's range.

        ``identity`` tells members apart, nulls being equal; new keys follow it within
        a load, and loads follow each other in the order of ``load_col``.
        """
        path, columns = f"{self.path}/keys/{entity}", members.columns
        kinds = T.StructType([*[members.schema[c] for c in identity], T.StructField("load_id", T.StringType()),
                              T.StructField("issued_key", T.LongType())])
        known = read_or_empty(self.spark, path, kinds).select(*[F.col(c).alias(f"_{c}") for c in identity], "issued_key")
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in identity]
        new = members.withColumn("load_id", load_id(F.col(load_col), members.schema[load_col].dataType)) \
                     .select(*identity, "load_id").join(known, same, "left_anti")
        numbered = number_rows(new, ["load_id", *identity], key_col="_nth")
        loads = numbered.groupBy("load_id").agg(  # one row per load
            F.count("*").alias("n"), F.min("_nth").alias("first"), F.bit_xor(F.xxhash64(*identity)).alias("members"))
        shifts, reserved = [], []
        if loads := sorted(loads.collect(), key=lambda r: r["load_id"]):
            taken = {(r["load_id"], r["members"], r["issued"]): r["first_key"] for r in self.ranges().where(
                F.col("entity_name") == entity).where(F.col("load_id").isin([r["load_id"] for r in loads])).collect()}
            mark = self.marks().where(F.col("entity_name") == entity).first()
            mark = mark["current_max"] if mark else 0
            for r in loads:
                first = taken.get((r["load_id"], r["members"], r["n"]))
                if first is None:
                    first = mark + 1
                    mark += r["n"]
                    reserved.append((entity, r["load_id"], r["members"], r["n"], first, mark))
                shifts.append((r["load_id"], first - r["first"]))
            if reserved:
                self._reserve(reserved)
            shift = F.broadcast(self.spark.createDataFrame(shifts, "load_id string, _shift long"))
            keyed = numbered.join(shift, "load_id").withColumn("issued_key", F.col("_nth") + F.col("_shift"))
            table_append(keyed.select(*kinds.names), path)
        keys = read_or_empty(self.spark, path, kinds).select(*[F.col(c).alias(f"_{c}") for c in identity], "issued_key")
        return members.join(keys, same).select(*columns, F.col("issued_key").alias(key_col))

    def daily(self, days: DataFrame, entities: Sequence[str]) -> DataFrame:
        """Per load day of ``days (log_date)`` and entity: keys issued, the range they span and the mark afterwards."""
        issued = self.ranges().groupBy("entity_name", "load_id").agg(
            F.sum("issued").alias("issued"), F.min("first_key").alias("first_key"), F.max("last_key").alias("last_key"))
        every = days.select(F.col("log_date").alias("load_id")).distinct().unionByName(
            self.spark.createDataFrame([("",)], "load_id string")).withColumn(
            "entity_name", F.explode(F.array(*map(F.lit, entities))))
        so_far = Window.partitionBy("entity_name").orderBy("load_id")
        rows = every.join(issued, ["entity_name", "load_id"], "left").withColumn(
            "current_max", F.coalesce(F.max("last_key").over(so_far), F.lit(0)).cast("long"))
        some = F.col("issued") > 0
        return rows.where(F.col("load_id") != "").select(
            F.col("load_id").alias("log_date"), "entity_name", F.coalesce("issued", F.lit(0)).cast("long").alias("issued"),
            F.when(some, F.col("first_key")).alias("first_key"), F.when(some, F.col("last_key")).alias("last_key"), "current_max")
