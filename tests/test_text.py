import re
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from searchlake.functions.text import clean_text, normalize_genres, slugify, split_levels, split_pair


def python_slug(s: str) -> str:
    folded = "".join(c for c in unicodedata.normalize("NFKD", s) if ord(c) < 128).lower()
    return re.sub("^-+|-+$", "", re.sub("[^a-z0-9]+", "-", folded))


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first().r


def test_slug_examples(spark):
    cases = {"Đảo Hải Tặc": "ao-hai-tac", "ﬁlm ２": "film-2", "a—b": "ab", "  Doraemon  ": "doraemon",
             "???": "", "오징어": "", "x⑴y": "x-1-y"}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.slug for r in df.select("s", slugify(F.col("s")).alias("slug")).collect()}
    assert got == cases


def test_genre_slug_maps_d_stroke(spark):
    assert one(spark, slugify(F.col("s"), map_d_stroke=True), "Hành Động") == "hanh-dong"
    assert one(spark, slugify(F.col("s"), map_d_stroke=True), "not_matched") == "not-matched"


def test_missing_keyword_slugs_as_none(spark):
    assert one(spark, slugify(F.col("s"), null_as="None"), None) == "none"


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=40))
def test_slug_agrees_with_unicodedata(spark, texts):
    texts = [t.replace("\x00", "") for t in texts]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for r in df.select("s", slugify(F.col("s")).alias("slug")).collect():
        assert r.slug == python_slug(r.s), r.s


def test_every_multi_character_fold(spark):
    from searchlake.functions.text import _fold_tables

    _, _, multi, _ = _fold_tables()
    df = spark.createDataFrame([(f"a{k}b",) for k in multi], "s string")
    for r in df.select("s", slugify(F.col("s")).alias("slug")).collect():
        assert r.slug == python_slug(r.s)


def test_normalize_genres(spark):
    assert one(spark, normalize_genres(F.col("s")), "Drama, Crime/ ;War") == "Drama; Crime; War"
    assert one(spark, normalize_genres(F.col("s")), "A | A,, ") == "A; A"
    assert one(spark, normalize_genres(F.col("s")), "") == ""


def test_split_pair(spark):
    df = spark.createDataFrame([(" VIP : direct ",), ("a:b:c",), ("a:",), ("broken",)], "s string")
    got = [tuple(r) for r in df.select(*split_pair(F.col("s"))).collect()]
    assert got == [("VIP", "direct"), ("a", "b"), ("a", ""), ("broken", None)]


def test_split_levels(spark):
    df = spark.createDataFrame([("A",), ("A; B; C; D; E",)], "s string")
    got = [tuple(r) for r in df.select(*split_levels(F.col("s"), 4)).collect()]
    assert got == [("A", None, None, None), ("A", "B", "C", "D")]


def test_clean_text(spark):
    assert one(spark, clean_text(F.col("s")), None) == ""
    assert one(spark, clean_text(F.col("s")), " line one\nline two \n") == "line one line two"
