from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from searchlake.llm import mixing
from searchlake.llm.mixing import PIECE_WORDS, count_words, mix_sources

ROW = "doc_id long, source string, text string, target string, finish long"


def filled(sizes, weights, share, repeats):
    """Targets by giving out the excess again and again until no source is above its limit."""
    target, open_ = dict.fromkeys(sizes, 0.0), set(sizes)
    rest = share * sum(sizes.values())
    while rest > 1e-9 and open_:
        whole, spare = sum(weights[s] for s in open_), rest
        for s in sorted(open_, key=str):
            given = min(spare * weights[s] / whole, repeats * sizes[s] - target[s])
            target[s] += given
            rest -= given
        open_ = {s for s in open_ if target[s] < repeats * sizes[s] - 1e-9}
    return target


@pytest.mark.parametrize("range_words", [500, 2_000_000])
def test_mix(spark, monkeypatch, range_words):
    monkeypatch.setattr(mixing, "RANGE_WORDS", range_words)
    names = [None, "", "b", "a", "é", "hot", "hot", "hot", "wordless"]
    rows = [(k, names[k % 9], None if k % 9 == 8 else " w" * (k % 50), "t", 1) for k in range(1800)]
    rows += [(9999, "long", "x\t" * 5000, "t", 1), (7, "hot", "w w w", "t", 1), (7, "hot", "w w w", "t", 1), (None, "b", "w", "t", 1)]
    docs = spark.createDataFrame(rows, ROW)
    mix = mix_sources(docs.repartition(5), (3, 1, 2))
    got = mix.groupBy("row", "doc_id", "source", "size", "source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r["size"]
    order = sorted((s for s in sizes if s is not None), key=str.encode) + [None]
    weights = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    expected = filled(sizes, weights, 1.5, 2)
    assert {r.source: r.source_size for r in got} == sizes
    for r in got:
        assert r.target == pytest.approx(expected[r.source])
    assert sum(taken.values()) == int(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - expected[s]) <= PIECE_WORDS for s in sizes)
    again = mix_sources(docs.repartition(2), (3, 1, 2)).groupBy("row", "doc_id", "size").agg(F.sum("taken").alias("taken"))
    assert sorted((r.doc_id or 0, r["size"], r.taken) for r in again.collect()) == \
        sorted((r.doc_id or 0, r["size"], r.taken) for r in got)


def test_sources_share_every_part_of_the_mix(spark):
    docs = spark.createDataFrame([(k, "ab"[k % 2], "w " * 10, "t", 1) for k in range(2000)], ROW)
    first = mix_sources(docs, (1, 3), share=1.0).where("taken > 0").orderBy("finish").limit(400)
    words = dict(first.groupBy("source").sum("words").collect())
    assert words["b"] == pytest.approx(3 * words["a"], abs=40)


def test_empty_inputs(spark):
    docs = spark.createDataFrame([], ROW)
    assert mix_sources(docs, (3, 1, 2)).count() == 0
    empty = mix_sources(spark.createDataFrame([(1, None, None, "t", 1), (2, "s", " \n", "t", 1)], ROW), (1,)).collect()
    assert {(r.doc_id, r.taken, r.target) for r in empty} == {(1, 0, 0.0), (2, 0, 0.0)}


def test_words(spark):
    texts = {"": 0, " ": 0, "a": 1, " a": 1, "a ": 1, "a\n\t b": 2, "\x0ba\x0c": 1, "a\xa0b c": 1, "a\x1cb": 1}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", count_words(F.col("t")).alias("n")).collect()
    assert {r.t: r.n for r in rows} == texts
