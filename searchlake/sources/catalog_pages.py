"""Title catalog from raw API pages, and merging newer crawls over the stored catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.text import clean_text

_SCALAR_FIELDS = ["title", "slug", "original_title", "release_date", "status", "quality", "rating", "runtime"]

# Scalar fields are read as strings: a JSON number keeps its own text (7.0 stays "7.0").
ITEM_SCHEMA = T.StructType(
    [T.StructField("_id", T.StringType())]
    + [T.StructField(f, T.StringType()) for f in _SCALAR_FIELDS]
    + [T.StructField("overview", T.StringType()),
       T.StructField("origin_country", T.ArrayType(T.StringType())),
       T.StructField("genres", T.ArrayType(T.StructType([T.StructField("name", T.StringType())])))])
PAGE_SCHEMA = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("result", T.StructType([
        T.StructField("page", T.LongType()),
        T.StructField("items", T.ArrayType(ITEM_SCHEMA))]))])


def catalog_from_pages(pages: DataFrame) -> DataFrame:
    """Flatten ``result.items`` of each page into the 12 catalog string columns.

    Per crawl the first occurrence of each ``_id`` (by page, then position)
    wins; items without an id are dropped; absent values become ``""``.
    """
    parsed = pages.select("crawl_batch", "page", F.from_json("body", PAGE_SCHEMA).alias("j"))
    items = parsed.select("crawl_batch", "page", F.posexplode("j.result.items").alias("pos", "it"))
    it = F.col("it")
    flat = items.where(it["_id"].isNotNull()).select(
        "crawl_batch", "page", "pos", it["_id"].alias("_id"),
        *[F.coalesce(it[f], F.lit("")).alias(f) for f in _SCALAR_FIELDS],
        clean_text(it["overview"]).alias("overview"),
        F.coalesce(F.array_join(F.transform(it["origin_country"], lambda c: F.coalesce(c, F.lit(""))), ", "),
                   F.lit("")).alias("origin_country"),
        F.coalesce(F.array_join(F.transform(it["genres"], lambda g: F.coalesce(g["name"], F.lit(""))), ", "),
                   F.lit("")).alias("genres"))
    fields = schemas.CATALOG_FIELDS
    first = flat.groupBy("crawl_batch", "_id").agg(
        F.min_by(F.struct(*[c for c in fields if c != "_id"]), F.struct("page", "pos")).alias("r"))
    return first.select(F.col("crawl_batch").cast("int"), "_id",
                        *[F.col(f"r.{c}").alias(c) for c in fields if c != "_id"])


def merge_latest(versions: list[DataFrame]) -> DataFrame:
    """Union catalog versions (oldest first) and keep, per ``_id``, the newest version's row whole."""
    tagged = [v.select(*schemas.CATALOG_FIELDS).withColumn("_age", F.lit(i)) for i, v in enumerate(versions)]
    allv = tagged[0]
    for t in tagged[1:]:
        allv = allv.unionByName(t)
    cols = [c for c in schemas.CATALOG_FIELDS if c != "_id"]
    newest = allv.groupBy("_id").agg(F.max_by(F.struct(*cols), "_age").alias("r"))
    return newest.select("_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def refresh_catalog(stored: DataFrame, pages: DataFrame) -> DataFrame:
    """The stored catalog with every crawl in ``pages`` merged over it, the newest crawl winning.

    The stored catalog counts as the oldest version; crawls rank by their
    batch number.
    """
    flat = catalog_from_pages(pages)
    versions = stored.select(*schemas.CATALOG_FIELDS).withColumn("_age", F.lit(0)) \
        .unionByName(flat.select(*schemas.CATALOG_FIELDS, F.col("crawl_batch").alias("_age")))
    cols = [c for c in schemas.CATALOG_FIELDS if c != "_id"]
    newest = versions.groupBy("_id").agg(F.max_by(F.struct(*cols), "_age").alias("r"))
    return newest.select("_id", *[F.col(f"r.{c}").alias(c) for c in cols])
