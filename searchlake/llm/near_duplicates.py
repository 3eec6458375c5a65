"""Groups of near-duplicate documents by MinHash with tensored banding.

Two small collections of min-hash bands are computed per document, and every
pair of a band of the first with a band of the second is a table key: 2 x 7
bands of 2 hashes give 49 keys of 4 hashes from 28 min-hashes instead of 196.
Documents that share a key are compared on their full shingle sets.

A key's documents are compared with one of them, the centre, so a group of any
size costs one comparison per member. Members that differ too much from the
centre may still be alike among themselves or to other members. They are looked
up by prefixes: two sets that are similar enough must share one of their few
rarest shingles, at places that leave room for the overlap they need.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlake.llm.bloom import possible_texts
from searchlake.llm.components import connected_components
from searchlake.llm.words import min_hashes, mix, returns_memory, shingle_hashes, word_hashes
from searchlake.session import materialize

#: Bands in each of the two collections, and min-hashes in a band. At a similarity
#: of 0.85 two documents share no key with a chance of 1 in 4,000.
BANDS, ROWS = 7, 2
#: Counters that estimate how rare a shingle is.
COUNTERS = 2**18
#: Set sizes within this ratio are looked up together.
SIZE_STEP = 1.03


def table_keys(shingles: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """The ``bands`` squared keys of a non-empty shingle set."""
    hashes = min_hashes(shingles, 2 * bands * rows).reshape(2 * bands, rows)
    band = mix(np.arange(1, 2 * bands + 1, dtype=np.uint64))
    for k in range(rows):
        band = mix(band * np.uint64(31) + hashes[:, k])
    return mix(band[:bands, None] * np.uint64(3) + band[None, bands:]).ravel()


def shingle_sketches(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, set_hi, set_lo, keys)``: size, 128-bit fingerprint and table keys of each set."""

    @returns_memory
    def sketch(batches):
        for batch in batches:
            sizes, marks, keys = [], [], []
            for text in batch.column(1):
                shingles = np.unique(shingle_hashes(word_hashes(text.as_py())))
                sizes.append(len(shingles))
                marks.append((int(shingles.sum(dtype=np.uint64)), int(mix(shingles).sum(dtype=np.uint64))))
                keys.append(table_keys(shingles).view(np.int64) if len(shingles) else np.empty(0, np.int64))
            marks = np.array(marks, np.uint64).reshape(-1, 2).view(np.int64)
            offsets = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            flat = np.concatenate(keys) if keys else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(marks[:, 0]), pa.array(marks[:, 1]),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
                names=["doc_id", "n_shingles", "set_hi", "set_lo", "keys"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        sketch, "doc_id long, n_shingles long, set_hi long, set_lo long, keys array<long>")


def _centre_pairs(keys: DataFrame) -> DataFrame:
    """Pairs ``(doc_id, centre)`` from ``keys (key, doc_id)``.

    A key's centre is the member that meets the most others over all keys. Keys
    with one member give no pair.
    """
    sizes = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = materialize(keys.join(sizes, "key"), "shared-keys")
    reach = shared.groupBy("doc_id").agg(F.sum("size").alias("reach"))
    centres = shared.join(reach, "doc_id").groupBy("key").agg(
        F.max_by("doc_id", F.struct("reach", -F.col("doc_id"))).alias("centre"))
    return shared.join(centres, "key").where("doc_id <> centre").select("doc_id", "centre").distinct()


def _compare(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """``(doc_id, centre, linked)``: whether the full shingle sets of a pair are alike."""

    @returns_memory
    def compare(batches):
        @lru_cache(8)
        def shingles(text):
            return np.unique(shingle_hashes(word_hashes(text)))

        for batch in batches:
            linked = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = shingles(a.as_py()), shingles(b.as_py())
                both = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(linked, pa.bool_())],
                                             names=["doc_id", "centre", "linked"])

    texts = possible_texts(docs, pairs.select("doc_id").union(pairs.select("centre")).distinct())
    both = (pairs.join(texts, "doc_id").join(texts.toDF("centre", "centre_text"), "centre")
            .select("doc_id", "centre", "text", "centre_text"))
    return both.mapInArrow(compare, "doc_id long, centre long, linked boolean")


def _rarity(docs: DataFrame) -> np.ndarray:
    """How many shingles of ``docs`` fall on each of ``COUNTERS`` counters."""

    @returns_memory
    def count(batches):
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(counts, shingle_hashes(word_hashes(text.as_py())) % np.uint64(COUNTERS), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["counter", "n"])

    rows = docs.select(F.col("text").cast("binary")).mapInArrow(count, "counter long, n long") \
        .groupBy("counter").agg(F.sum("n")).collect()
    out = np.zeros(COUNTERS, np.int64)
    for counter, n in rows:
        out[counter] = n
    return out


def _size_class(size: int) -> int:
    return int(np.log(size) / np.log(SIZE_STEP) + 1e-9)


def prefix_keys(shingles: np.ndarray, rarity: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which a non-empty set is found by larger sets, and those under which it looks for smaller ones.

    With a shingles in one set and b in the other, similarity s needs an overlap of
    s / (1 + s) * (a + b). In one order of all shingles, such sets meet before either has fewer left than that.
    """
    n, part = len(shingles), similarity / (1 + similarity)
    order = shingles[np.lexsort((shingles, rarity[shingles % np.uint64(COUNTERS)]))]
    found = order[:n - int(np.ceil(2 * part * n - 1e-9)) + 1]
    found = mix(found + np.uint64(_size_class(n)))
    seeks, smallest = [], int(np.ceil(similarity * n - 1e-9))
    for k in range(_size_class(smallest), _size_class(n) + 1):
        least = max(smallest, int(np.ceil(SIZE_STEP ** k - 1e-6)))
        reach = n - int(np.ceil(part * (n + least) - 1e-9)) + 1
        seeks.append(mix(order[:max(0, reach)] + np.uint64(k)))
    return found, np.concatenate(seeks)


def _prefix_pairs(apart: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(doc_id, centre)`` that may be alike, from ``apart (doc_id, component, failed)``.

    Each pair has a ``failed`` document and one of another component.
    """
    texts = materialize(apart.join(possible_texts(docs, apart.select("doc_id")), "doc_id"), "apart")
    rarity = docs.sparkSession.sparkContext.broadcast(_rarity(texts.select("text")))

    @returns_memory
    def keys(batches):
        for batch in batches:
            out, counts = [], []
            for text in batch.column(3):
                both = prefix_keys(np.unique(shingle_hashes(word_hashes(text.as_py()))), rarity.value, percent / 100)
                out += both
                counts += map(len, both)
            row = np.repeat(np.arange(len(counts)) // 2, counts)
            seeks = np.repeat(np.arange(len(counts)) % 2 == 1, counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(out).view(np.int64)), pa.array(seeks),
                 *[batch.column(k).take(pa.array(row)) for k in range(3)]],
                names=["key", "seeks", "doc_id", "component", "failed"])

    rows = materialize(texts.select("doc_id", "component", "failed", "text").mapInArrow(
        keys, "key long, seeks boolean, doc_id long, component long, failed boolean").distinct(), "prefixes")
    larger = rows.where("seeks").drop("seeks")
    smaller = rows.where("not seeks").drop("seeks").toDF("key", "centre", "other_component", "other_failed")
    other = F.col("component") != F.col("other_component")
    return (larger.where("failed").join(smaller, "key").where(other).select("doc_id", "centre")
            .union(larger.where("not failed").join(smaller.where("other_failed"), "key").where(other)
                   .select("doc_id", "centre")).distinct())


def near_duplicate_links(sets: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between different shingle sets; ``sets (doc_id, keys)`` has one row per set."""
    pairs = materialize(_centre_pairs(sets.select(F.explode("keys").alias("key"), "doc_id")), "pairs")
    found = materialize(_compare(pairs, docs, percent), "compared")
    links = found.where("linked").select(F.col("doc_id").alias("a"), F.col("centre").alias("b"))
    component = materialize(connected_components(links), "components")
    placed = (found.join(component.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .join(component.toDF("centre", "centre_component"), "centre", "left")
              .withColumn("component", F.coalesce("component", "doc_id"))
              .withColumn("failed", ~F.col("linked") & (F.col("component") != F.coalesce("centre_component", "centre"))))
    open_centres = placed.where("failed").select("centre").distinct()
    apart = materialize(placed.join(open_centres, "centre", "left_semi").groupBy("doc_id")
                        .agg(F.max("component").alias("component"), F.max("failed").alias("failed")), "apart")
    rest = _compare(materialize(_prefix_pairs(apart, docs, percent), "pairs"), docs, percent).where("linked")
    return links.union(materialize(rest, "compared").select("doc_id", "centre"))


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs (doc_id, text)``.

    Documents are linked when their sets of distinct five-word shingles share at
    least ``percent`` of their union; ``component_id`` is the smallest doc_id that
    links reach, and ``kept`` marks that document. A text of fewer words is one
    shingle. Null and wordless texts have no shingles and stay alone.
    """
    sketches = materialize(shingle_sketches(docs), "sketches")
    same = ["n_shingles", "set_hi", "set_lo"]
    filled = sketches.where("n_shingles > 0")
    firsts = filled.groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    member_of = materialize(filled.select("doc_id", *same).join(firsts, same).select("doc_id", "first_id"), "copies")
    sets = sketches.select("doc_id", "keys").join(
        member_of.where("doc_id = first_id").select("doc_id").distinct(), "doc_id", "left_semi")
    links = near_duplicate_links(sets, docs, percent)
    groups = connected_components(links).toDF("first_id", "component")
    component = (member_of.join(groups, "first_id", "left")
                 .groupBy("doc_id").agg(F.min(F.coalesce("component", "first_id")).alias("component")))
    return (sketches.join(component, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
