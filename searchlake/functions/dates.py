"""Date helpers: event-time parsing, calendar rows and month bounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def event_time(text: Column) -> Column:
    """Event time text read as a timestamp without zone; null when it does not parse.

    Accepts ``yyyy-MM-dd HH:mm:ss[.fraction]`` and the ISO ``T`` separator.
    """
    return text.try_cast("timestamp_ntz")


def date_key_of(text: Column) -> Column:
    """``yyyyMMdd`` key from the first ten characters of an event time text."""
    return F.regexp_replace(F.substring(text, 1, 10), "-", "")


def date_spine(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (column ``date``)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date"))


def date_parts(d: Column) -> list[Column]:
    """Calendar columns of a date; Sunday is day 1 of the week."""
    dow = F.dayofweek(d)
    return [
        F.date_format(d, "yyyyMMdd").alias("date_key"),
        d.alias("date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        dow.alias("day_of_week"),
        F.when(dow.isin(1, 7), 1).otherwise(0).cast("int").alias("is_weekend"),
    ]


def month_label(d: Column) -> Column:
    """Month label such as ``06/2022``."""
    return F.date_format(d, "MM/yyyy")
