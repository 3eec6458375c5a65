"""Spread documents over shards so that bytes, tokens and rows are balanced together.

Documents with equal texts form a group that stays in one shard unless it is
larger than a shard. Groups are vectors of bytes, tokens and rows; the largest go
first, each to the shard where its dot product with the capacity left is highest
among those with room for its bytes. Small groups are first bundled by a hash of
their text, so the number of vectors to place doesn't grow with the input.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from searchlake.session import materialize

#: Bundles of small groups per shard. Shards differ by about one bundle's bytes.
BUNDLES = 400
DIMENSIONS = ("size", "tokens", "rows")


def place_groups(groups: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each row of ``groups`` (one column per dimension; the first must not overflow)."""
    total = groups.sum(0)
    share = groups / np.where(total, total, 1) * shards
    left = np.ones((shards, groups.shape[1]))
    out = np.zeros(len(groups), int)
    for k in np.argsort(-share.max(1), kind="stable"):
        room = left[:, 0] >= share[k, 0]
        fit = np.where(room, left @ share[k], -np.inf)
        out[k] = fit.argmax() if room.any() else left[:, 0].argmax()
        left[out[k]] -= share[k]
    return out


def shard_documents(docs: DataFrame, shards: int, bundles: int = BUNDLES) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for each row of ``docs (doc_id, text)``.

    ``size`` is the text's UTF-8 bytes plus 8, ``slot`` the place in the shard
    from 0 without gaps. Null texts count as empty and form a group with them.
    Tokens are estimated as stretches between spaces. A group beyond a shard's even
    share in some dimension is split by doc_id.
    """
    spark, text = docs.sparkSession, F.coalesce("text", F.lit(""))
    rows = materialize(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1).cast("long").alias("tokens"),
        F.xxhash64(text).alias("group")), "sizes")
    sums = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    total = rows.agg(*sums).first()
    if not total["rows"]:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    # A group's largest share of the total, in bundles; only so many groups can have one or more.
    share = F.greatest(*[F.col(d) / F.lit(total[d]) for d in DIMENSIONS]) * shards * bundles
    large = (rows.groupBy("group").agg(*sums).withColumn("share", share).where("share >= 1")
             .select("group", F.when(F.col("share") > bundles, F.ceil(F.col("share") / bundles * 4)).otherwise(1)
                     .cast("int").alias("parts"), F.ceil("share").cast("int").alias("cells")))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    cell = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("cells"))
    bundle = F.pmod(F.xxhash64("group", F.lit("bundle")), F.lit(shards * bundles))
    alone = F.col("parts").isNotNull()
    units = materialize(rows.join(F.broadcast(large), "group", "left").select(
        "doc_id", "size", "text_crc32", "tokens", F.when(alone, F.col("group")).otherwise(bundle).alias("unit"),
        F.when(alone, part).otherwise(-1).cast("int").alias("part"),
        F.when(alone, cell).otherwise(0).cast("int").alias("cell")), "units")
    cells = units.groupBy("unit", "part", "cell").agg(*sums).orderBy("unit", "part", "cell").collect()
    vectors: dict[tuple, np.ndarray] = {}
    for c in cells:
        key = (c["unit"], c["part"])
        vectors[key] = vectors.get(key, 0) + np.array([c[d] for d in DIMENSIONS], float)
    placed = dict(zip(vectors, place_groups(np.array(list(vectors.values())), shards).tolist()))
    filled, starts = [0] * shards, []
    for c in cells:
        shard = placed[c["unit"], c["part"]]
        starts.append((c["unit"], c["part"], c["cell"], shard, filled[shard]))
        filled[shard] += c["rows"]
    starts = spark.createDataFrame(starts, "unit long, part int, cell int, shard int, first long")
    within = Window.partitionBy("unit", "part", "cell").orderBy("doc_id", "text_crc32")
    return (units.withColumn("nth", F.row_number().over(within) - 1)
            .join(F.broadcast(starts), ["unit", "part", "cell"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("nth")).alias("slot")))
