import collections
import math
import random

import pytest
from searchlake.operators import matching
from searchlake.operators.matching import char_ngrams, cosine_top1, keyword_slugs, match_keywords
from searchlake.session import materialize


def catalog_df(spark, slugs):
    rows = [(f"id{i:03d}", s.replace("-", " ").title(), s, "Drama, War") for i, s in enumerate(slugs)]
    return spark.createDataFrame(rows, "_id string, title string, slug string, genres string")


def brute_force(catalog_slugs, queries):
    """Plain-Python TF-IDF cosine search over every title, for comparison."""
    def grams(s):
        c = collections.Counter()
        for n in (2, 3):
            for i in range(len(s) - n + 1):
                c[s[i:i + n]] += 1
        return c

    n = len(catalog_slugs)
    docs = [grams(s) for s in catalog_slugs]
    df, tot = collections.Counter(), collections.Counter()
    for d in docs:
        for g, c in d.items():
            df[g] += 1
            tot[g] += c
    kept = sorted((g for g in df if 2 <= df[g] <= 0.95 * n), key=lambda g: (-tot[g], g.encode()))[:30000]
    idf = {g: math.log((1 + n) / (1 + df[g])) + 1 for g in kept}

    def vec(c):
        v = {g: k * idf[g] for g, k in c.items() if g in idf}
        norm = math.sqrt(sum(x * x for x in v.values()))
        return {g: x / norm for g, x in v.items()} if norm else {}

    tv = [vec(d) for d in docs]
    out = {}
    for q in queries:
        qv = vec(grams(q))
        best = None
        for i, s in enumerate(catalog_slugs):
            score = round(sum(w * tv[i].get(g, 0.0) for g, w in qv.items()), 6)
            if score > 0:
                key = (-score, s.encode(), f"id{i:03d}".encode())
                if best is None or key < best:
                    best = key
        out[q] = (None, 0.0) if best is None else (best[1].decode(), -best[0])
    return out


EXAMPLE = ["doraemon", "doraemon-movie", "dragon-ball", "dragon-tales", "one-piece", "one-punch-man"]


def test_worked_example(spark):
    queries = ["doramon", "doremon", "dragon-bal", "movie", "salmon-run", "none", "zzqx", "x"]
    slugs = spark.createDataFrame([(q,) for q in queries], "keyword_slug string")
    got = {r.keyword_slug: r for r in match_keywords(slugs, catalog_df(spark, EXAMPLE)).collect()}
    assert (got["doramon"].title_slug, got["doramon"].score) == ("doraemon", 0.752397)
    assert (got["doremon"].title_slug, got["doremon"].score) == ("doraemon", 0.779396)
    assert (got["dragon-bal"].title_slug, got["dragon-bal"].score) == ("dragon-ball", 1.0)
    assert got["movie"].title_slug == "doraemon-movie" and got["movie"].matched
    assert got["salmon-run"].title_slug == "doraemon-movie" and not got["salmon-run"].matched
    assert got["none"].title_slug == "one-piece" and got["none"].matched
    for q in ("zzqx", "x"):
        assert got[q].title_id is None and got[q].score == 0.0 and not got[q].matched
    assert got["movie"].genres == "Drama; War"


@pytest.mark.parametrize("seed", [1, 2])
def test_agrees_with_brute_force(spark, seed):
    rnd = random.Random(seed)
    alphabet = "abcdeno-"
    cat = sorted({"".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 12))).strip("-") or "a"
                  for _ in range(60)})
    # Repeated slugs and an empty one are part of real catalogs.
    cat = cat + cat[:3] + [""]
    queries = sorted({"".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 15))) for _ in range(120)})
    slugs = spark.createDataFrame([(q,) for q in queries], "keyword_slug string")
    got = {r.keyword_slug: (r.title_slug, r.score) for r in match_keywords(slugs, catalog_df(spark, cat)).collect()}
    expected = brute_force(cat, queries)
    assert got == expected


def test_ngram_counts(spark):
    df = spark.createDataFrame([("aaa",), ("a",), ("ab-c",)], "slug string")
    got = {(r.slug, r.gram): r["count"] for r in char_ngrams(df, "slug", "slug").collect()}
    assert got[("aaa", "aa")] == 2 and got[("aaa", "aaa")] == 1
    assert not any(s == "a" for s, _ in got)
    assert set(g for s, g in got if s == "ab-c") == {"ab", "b-", "-c", "ab-", "b-c"}


def test_titles_are_searched_in_blocks(spark):
    # Every keyword shares a gram with every title; the best title is the one of the same number.
    titles = spark.range(40).selectExpr("concat('id', id) title_id", "concat('t', lpad(id, 2, '0')) title_slug")
    weights = titles.selectExpr("title_id", "concat('g', title_id) gram", "0.8D weight").union(
        titles.selectExpr("title_id", "'all' gram", "0.6D weight"))
    queries = weights.selectExpr("replace(title_id, 'id', 'q') query", "gram", "weight").union(
        spark.createDataFrame([("common", "all", 1.0)], "query string, gram string, weight double"))
    got = {r["query"]: (r.title_id, r.score) for r in cosine_top1(queries, weights, titles, block_rows=7).collect()}
    assert got == {f"q{i}": (f"id{i}", 1.0) for i in range(40)} | {"common": ("id0", 0.6)}


def test_keywords_are_grouped_before_they_are_slugged(spark):
    log = spark.createDataFrame([("Đảo",), ("Đảo",), (None,), ("!",)], "keyword string")
    slugs = keyword_slugs(log)
    assert sorted(r.keyword_slug for r in slugs.collect()) == ["ao", "none"]
    plan = slugs._jdf.queryExecution().optimizedPlan().toString()
    assert "translate" in plan and "translate" not in plan.split("Aggregate")[-1]


def test_weights_of_keywords_are_stored_as_vectors_only(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(matching, "materialize", lambda df, *args: stored.append(set(df.columns)) or materialize(df, *args))
    slugs = spark.createDataFrame([("doramon",)], "keyword_slug string")
    assert match_keywords(slugs, catalog_df(spark, EXAMPLE)).first().title_slug == "doraemon"
    assert {"query", "grams", "weights", "floor"} in stored and not any({"query", "gram"} <= columns for columns in stored)
