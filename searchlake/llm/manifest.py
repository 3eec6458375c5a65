"""A Merkle manifest: one digest for a whole table, and a short proof for each of its rows.

Rows are leaves in order. Every three neighbours become the digest of their joined
digests, level by level, until one is left: first within each tree (a source, say),
then over the trees. Whoever holds a row and the digests beside its way up can
compute the root again, and finds any change to the row.

Aligned blocks of leaves keep each level as one string of hexadecimal digests.
Substrings of a fixed width are hashed into the next level, and the substrings on
both sides of a node are its part of a proof. The tops of the blocks are the leaves
of the next table of blocks, so no task holds more than one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlake.session import materialize

#: Neighbours that share a parent.
RUN = 3
#: Levels inside a block, and the leaves it then has.
BLOCK_LEVELS = 5
BLOCK_LEAVES = RUN ** BLOCK_LEVELS
#: Characters of a digest.
WIDTH = 64

_LOW_BITS = (1 << 33) - 1


def record_digest(*values: Column) -> Column:
    """Digest of a row: each value as ``<bytes>:<value>`` in UTF-8, a null as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]).cast("binary"), 256)


def place_in_trees(leaves: DataFrame, tree: Column, order: list[Column]) -> DataFrame:
    """Add ``_tree``, ``_at`` (place in the tree's order, from 0) and ``_total`` (its leaves).

    Rows are sorted over ranges, and each range is numbered on from the ones before
    it, so a tree may span many tasks.
    """
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col("_tree").asc_nulls_first(), *order]
    ranged = materialize(leaves.withColumn("_tree", tree).repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
                         .withColumn("_row", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("_row", 33)
    runs = ranged.groupBy("_tree", part.alias("_part")).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy("_tree")
    before = F.sum("_n").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(F.col("_tree").alias("_of"), "_part", "_first", F.coalesce(before, F.lit(0)).alias("_before"),
                       F.sum("_n").over(whole).alias("_total"))
    return (ranged.join(runs, F.col("_tree").eqNullSafe(F.col("_of")) & (part == F.col("_part")))
            .withColumn("_at", F.col("_row") - F.col("_first") + F.col("_before"))
            .drop("_row", "_of", "_part", "_first", "_before"))


def parents(level: Column) -> Column:
    """The next level of a string of digests."""
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / (RUN * WIDTH)).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda k: F.sha2(
        F.substring(level, k * (RUN * WIDTH) + 1, F.lit(RUN * WIDTH)), 256)), "").cast("binary")


def as_blocks(nodes: DataFrame) -> DataFrame:
    """``(_tree, _block, _total, members, levels)`` from nodes with ``_at`` and ``digest``."""
    others = [c for c in nodes.columns if c not in ("_tree", "_at", "_total")]
    blocks = nodes.groupBy("_tree", F.floor(F.col("_at") / BLOCK_LEAVES).alias("_block")).agg(
        F.first("_total").alias("_total"), F.sort_array(F.collect_list(F.struct("_at", *others))).alias("members"))
    leaves = F.array_join(F.transform("members", lambda m: m["digest"]), "").cast("binary")

    def grow(levels: Column, _: Column) -> Column:
        top = F.element_at(levels, -1)
        return F.when((F.length(top) > WIDTH) | (F.col("_total") > BLOCK_LEAVES),
                      F.concat(levels, F.array(parents(top)))).otherwise(levels)

    steps = F.sequence(F.lit(1), F.lit(BLOCK_LEVELS))
    return materialize(blocks.withColumn("levels", F.aggregate(steps, F.array(leaves), grow)), "blocks")


def beside(levels: Column, at: Column) -> Column:
    """Per level below the top, the digests left and right of the node over leaf ``at`` in its run."""
    widths = F.array(*[F.lit(RUN ** k) for k in range(BLOCK_LEVELS + 1)])

    def sides(level: Column, k: Column) -> Column:
        node = F.floor(at % BLOCK_LEAVES / F.get(widths, k)).cast("int")
        nth = node % RUN
        return F.struct(
            F.substring(level, (node - nth) * WIDTH + 1, nth * WIDTH).cast("string").alias("left"),
            F.substring(level, (node + 1) * WIDTH + 1, (RUN - 1 - nth) * WIDTH).cast("string").alias("right"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), sides)


def climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The tables of blocks from the leaves up, and the one node that each tree ends in."""
    tables = []
    while True:
        tables.append(as_blocks(nodes))
        nodes = tables[-1].select("_tree", F.col("_block").alias("_at"), F.ceil(F.col("_total") / BLOCK_LEAVES).alias("_total"),
                                  F.element_at("levels", -1).cast("string").alias("digest"))
        if nodes.where("_total > 1").isEmpty():
            return tables, nodes


def descend(tables: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves of ``tables`` with all columns of their tree's row in ``tops``, ``siblings`` put before those there."""
    above = tops
    for table in reversed(tables):
        above = above.withColumnsRenamed({"_tree": "_of", "_at": "_over"})
        passed = [c for c in above.columns if c not in ("_of", "_over", "_total", "siblings", "digest")]
        joined = table.join(above.drop("_total", "digest"), F.col("_tree").eqNullSafe(F.col("_of")) & (F.col("_block") == F.col("_over")))
        members = F.transform("members", lambda m: F.struct(
            m.alias("node"), F.concat(beside(F.col("levels"), m["_at"]), F.col("siblings")).alias("siblings")))
        above = joined.select("_tree", *passed, F.inline(members)).select("_tree", "node.*", "siblings", *passed)
    return above


def merkle_manifest(leaves: DataFrame, tree: Column, order: list[Column]) -> DataFrame:
    """``leaves`` with ``subroot`` (of its tree), ``root`` (over all trees) and ``siblings``.

    ``leaves`` has a column ``digest``. Trees are ordered by name, bytewise, with a null
    name first; leaves by ``order``, then by digest, so repeated rows make no difference.
    A tree of one leaf is that leaf. ``siblings`` holds ``{left, right}`` per level up to
    the root; :func:`fold` computes the root from it. No leaves give no rows. Columns of
    map type can't be carried along.
    """
    leaves = materialize(leaves, "digests")  # sorting over ranges reads its input twice
    tables, subroots = climb(place_in_trees(leaves, tree, [*order, F.col("digest").asc()]))
    named = subroots.select(F.col("_tree").alias("_name"), "digest")
    upper, root = climb(place_in_trees(named, F.lit(0), [F.col("_name").asc_nulls_first()]))
    root = root.withColumn("root", F.col("digest")).withColumn(
        "siblings", F.array().cast("array<struct<left:string,right:string>>"))
    subroots = descend(upper, root).select(F.col("_name").alias("_tree"), F.lit(0).cast("long").alias("_at"),
                                           F.col("digest").alias("subroot"), "root", "siblings")
    return descend(tables, subroots).drop("_tree", "_at")


def fold(digest: Column, siblings: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings."""
    return F.aggregate(siblings, digest, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]).cast("binary"), 256))


def proof_digest(siblings: Column) -> Column:
    """One digest for a whole proof."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), "").cast("binary"), 256)
