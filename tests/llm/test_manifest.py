import hashlib

import pytest
from pyspark.sql import functions as F

from searchlake.llm.manifest import BLOCK_LEAVES, fold, merkle_manifest, proof_digest, record_digest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0]


@pytest.fixture()
def leaves(spark):
    def make(rows):
        docs = spark.createDataFrame(rows, "doc_id long, source string, text string, root string")
        return docs.select("doc_id", "source", record_digest(F.col("doc_id"), F.col("text")).alias("digest")).repartition(4)
    return make


def written(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def test_manifest(leaves):
    sizes = {None: 2, "": 1, "a": 3, "b": 4, "hot": BLOCK_LEAVES * 3 + 1, "é": BLOCK_LEAVES, "日": 28}
    rows = [(k, s, None if k % 5 == 0 else "é\n" * (k % 7), "r") for s, n in sizes.items() for k in range(n)]
    rows += [(None, "b", "no id", "r"), (2, "b", "same id", "r"), (3, "hot", "é\n" * 3, "r")]
    expected = {s: [digest(written(i), written(t)) for i, s_, t, _ in sorted(
        rows, key=lambda r: (r[0] is not None, r[0] or 0, digest(written(r[0]), written(r[2])))) if s_ == s] for s in sizes}
    subroots = [root_of(expected[s]) for s in sizes]  # the sources above are in bytewise order
    found = merkle_manifest(leaves(rows), F.col("source"), [F.col("doc_id").asc_nulls_first()])
    got = found.withColumn("folded", fold(F.col("digest"), F.col("siblings"))) \
               .withColumn("changed", fold(F.sha2(F.lit("x").cast("binary"), 256), F.col("siblings"))).collect()
    assert sorted((str(r.source), r.digest) for r in got) == sorted((str(s), d) for s in sizes for d in expected[s])
    for r in got:
        assert r.subroot == subroots[list(sizes).index(r.source)]
        assert r.root == r.folded == root_of(subroots) != r.changed


def test_one_row_and_none(leaves):
    order = [F.col("doc_id").asc_nulls_first()]
    row, = merkle_manifest(leaves([(1, None, None, "r")]), F.col("source"), order).withColumn(
        "proof", proof_digest(F.col("siblings"))).collect()
    assert (row.digest, row.subroot, row.root) == (digest("1:1-"),) * 3 and row.siblings == [] and row.proof == digest("")
    assert merkle_manifest(leaves([]), F.col("source"), order).count() == 0
