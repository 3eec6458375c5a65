"""Keyword-to-title matching by character n-gram TF-IDF and cosine similarity.

The vocabulary is fitted on the title catalog only: grams that occur in at
least ``min_df`` titles and at most ``max_df`` of them, then the
``max_features`` grams with the highest total count. Weights are
``count * idf`` with ``idf = ln((1 + N) / (1 + df)) + 1``, normalised to unit
length after unknown grams are dropped.

Nearest-title search is exact: every keyword meets every title. Common grams make most
pairs share something, so pairs are never rows of a table. Keywords and titles are dealt
into blocks, each pair of blocks meets in one task, and only the best title of a block
leaves it. Titles with the same slug have the same weights and are searched once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import normalize_genres, slugify
from ..session import materialize, scratch_path
from ..sources.tables import table_append

MIN_DF = 2
MAX_DF = 0.95
MAX_FEATURES = 30000
GRAM_SIZES = (2, 3)
THRESHOLD = 0.5
SCORE_DIGITS = 6
NOT_MATCHED = "not_matched"
#: Keywords and titles of a block; a task holds one block of each.
BLOCK_ROWS = 16384
#: Pairs of blocks that are dealt out together; the disk holds the copies of these only.
ROUND_PAIRS = 24


def gram_array(slug: Column, sizes: tuple[int, ...] = GRAM_SIZES) -> Column:
    """All overlapping substrings of the given lengths, in order; no padding."""
    arrays = []
    for n in sizes:
        length = F.length(slug)
        arrays.append(F.when(length >= n, F.transform(
            F.sequence(F.lit(1), length - n + 1), lambda i: F.substring(slug, i, n)))
            .otherwise(F.array().cast("array<string>")))
    return F.concat(*arrays) if len(arrays) > 1 else arrays[0]


def char_ngrams(df: DataFrame, doc_col: str, slug_col: str,
                sizes: tuple[int, ...] = GRAM_SIZES) -> DataFrame:
    """``(doc, gram, count)``: how often each gram occurs in each document's slug.

    Documents should be distinct in ``doc_col``; the frame is clustered by the
    document so the per-document aggregates that follow need no further shuffle.
    """
    return (df.repartition(doc_col)
              .select(doc_col, F.explode(gram_array(F.col(slug_col), sizes)).alias("gram"))
              .groupBy(doc_col, "gram").agg(F.count(F.lit(1)).alias("count")))


def fit_vocabulary(doc_grams: DataFrame, n_docs: int, min_df: int = MIN_DF, max_df: float = MAX_DF,
                   max_features: int = MAX_FEATURES) -> DataFrame:
    """``(gram, df, total_count, idf)`` for the kept grams; at most ``max_features`` rows."""
    stats = doc_grams.groupBy("gram").agg(F.count(F.lit(1)).alias("df"),
                                          F.sum("count").alias("total_count"))
    kept = stats.where((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df * n_docs)))
    top = kept.orderBy(F.col("total_count").desc(), F.col("gram").asc()).limit(max_features)
    return top.select("gram", "df", "total_count",
                      (F.log((1.0 + n_docs) / (1.0 + F.col("df"))) + 1.0).alias("idf"))


def tfidf_weights(doc_grams: DataFrame, vocabulary: DataFrame, doc_col: str) -> DataFrame:
    """``(doc, gram, weight)``: unit-length TF-IDF vectors over the vocabulary grams.

    The vocabulary is bounded by ``max_features`` rows, so it is broadcast.
    """
    raw = (doc_grams.join(F.broadcast(vocabulary.select("gram", "idf")), "gram")
                    .select(doc_col, "gram", (F.col("count") * F.col("idf")).alias("raw")))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(doc_col)))
    return raw.select(doc_col, "gram", (F.col("raw") / norm).alias("weight"))


def _vectors(table: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Grams and weights of all rows in one run each, and where each row's run starts."""
    grams, weights = (table[c].combine_chunks() for c in ("grams", "weights"))
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(grams).to_numpy(zero_copy_only=False))]).astype(np.int64)
    return grams.flatten(), weights.flatten().to_numpy(zero_copy_only=False), starts


def best_of_block(queries: pa.Table, titles: pa.Table) -> pa.Table:
    """The best title of ``titles`` for each of ``queries``; ones without a shared gram are absent."""
    titles = titles.take(pc.sort_indices(titles["title_slug"].cast(pa.binary())))
    grams, weights, starts = _vectors(titles)
    grams = grams.dictionary_encode()
    ids = grams.indices.to_numpy(zero_copy_only=False)
    by_gram = np.argsort(ids, kind="stable")
    rows, weights = np.repeat(np.arange(len(titles)), np.diff(starts))[by_gram], weights[by_gram]
    ends = np.cumsum(np.bincount(ids, minlength=len(grams.dictionary)))
    holders = [*zip(np.split(rows, ends[:-1]), np.split(weights, ends[:-1]))]

    asked, factors, starts = _vectors(queries)
    asked = pc.fill_null(pc.index_in(asked, value_set=grams.dictionary), -1).to_numpy(zero_copy_only=False)
    floors = queries["floor"].to_numpy()
    found, best, dots = [], [], []
    for i, (lo, hi) in enumerate(zip(starts[:-1], starts[1:])):
        known = factors[lo:hi][asked[lo:hi] >= 0]
        if np.sqrt(known @ known) < floors[i] - 10.0 ** -SCORE_DIGITS:  # titles have unit length, so none scores more
            continue
        scores = np.zeros(len(titles))
        for gram, factor in zip(asked[lo:hi].tolist(), factors[lo:hi].tolist()):
            if gram >= 0:
                which, weight = holders[gram]
                scores[which] += factor * weight
        top = scores.max(initial=0.0)
        if top > 0:
            near = np.flatnonzero(scores >= top - 10.0 ** -SCORE_DIGITS)
            rounded = np.round(scores[near], SCORE_DIGITS)
            first = near[np.argmax(rounded)]  # titles are in slug order, so ties go to the lowest slug
            found.append(i)
            best.append(first)
            dots.append(scores[first])
    best = titles.select(["title_id", "title_slug"]).take(pa.array(best, pa.int64()))
    return pa.table({"query": queries["query"].take(pa.array(found, pa.int64())), "title_id": best["title_id"],
                     "title_slug": best["title_slug"], "dot": pa.array(dots, pa.float64())})


def cosine_top1(query_weights: DataFrame, title_weights: DataFrame, titles: DataFrame,
                guesses: DataFrame | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Best title per query: ``(query, title_id, title_slug, score)``.

    ``query_weights``: ``(query, gram, weight)``; ``title_weights``:
    ``(title_id, gram, weight)``; ``titles``: ``(title_id, title_slug)``.
    Scores are rounded to six places and ties go to the lowest slug, then id.
    Queries without any shared gram are absent. ``guesses (query, title_id)`` may name
    likely winners; blocks of titles that cannot reach their scores are passed over.
    """
    def vectors(weights: DataFrame, doc_col: str) -> DataFrame:
        v = weights.groupBy(doc_col).agg(F.array_sort(F.collect_list(F.struct("gram", "weight"))).alias("v"))
        return v.select(doc_col, F.col("v.gram").alias("grams"), F.col("v.weight").alias("weights"))

    one_per_slug = titles.groupBy("title_slug").agg(F.min("title_id").alias("title_id"))
    # Weights of a query are grouped where they were made; its vector is the first thing stored.
    queries = materialize(vectors(query_weights, "query").withColumn("floor", F.lit(0.0)), "query_vectors")
    if guesses is not None:
        asked = queries.select("query", F.inline(F.arrays_zip("grams", "weights")).alias("gram", "weight"))
        guessed = guesses.join(title_weights.withColumnRenamed("weight", "wt"), "title_id").join(asked, ["query", "gram"])
        floors = guessed.groupBy("query").agg(F.sum(F.col("weight") * F.col("wt")).alias("dot"))
        queries = materialize(queries.join(floors, "query", "left").withColumn("floor", F.coalesce("dot", "floor")).drop("dot"),
                              "query_vectors")
    known = materialize(vectors(title_weights, "title_id").join(one_per_slug, "title_id"), "title_vectors")
    n_q, n_t = (max(1, math.ceil(df.count() / block_rows)) for df in (queries, known))

    def block(col: str, n: int) -> Column:
        return F.pmod(F.xxhash64(col), F.lit(n)).cast("int")

    def dealt(rows: DataFrame, other: str, blocks: range) -> DataFrame:
        """``rows`` once for every one of the other side's ``blocks``."""
        rows = rows.withColumn(other, F.explode(F.sequence(F.lit(blocks[0]), F.lit(blocks[-1]))))
        # The tasks are few bytes and much work, so their number is given.
        return rows.repartition(len(asked) * n_t, "q_block", "t_block").groupBy("q_block", "t_block")

    queries, known = queries.withColumn("q_block", block("query", n_q)), known.withColumn("t_block", block("title_id", n_t))
    path, step = scratch_path(queries.sparkSession, "nearest_titles"), math.ceil(ROUND_PAIRS / n_t)
    for first in range(0, n_q, step):
        asked = range(first, min(first + step, n_q))
        pairs = dealt(queries.where(F.col("q_block").between(asked[0], asked[-1])), "t_block", range(n_t)).cogroup(
            dealt(known, "q_block", asked))
        scored = pairs.applyInArrow(best_of_block, "query string, title_id string, title_slug string, dot double") \
                      .withColumn("score", F.round("dot", SCORE_DIGITS))
        best = scored.groupBy("query").agg(
            F.min(F.struct((-F.col("score")).alias("neg"), "title_slug", "title_id")).alias("b"))
        best = best.select("query", F.col("b.title_id").alias("title_id"),
                           F.col("b.title_slug").alias("title_slug"), (-F.col("b.neg")).alias("score"))
        table_append(best, path)
    return queries.sparkSession.read.schema(best.schema).parquet(path)


def catalog_model(catalog: DataFrame, n_titles: int | None = None, min_df: int = MIN_DF,
                  max_df: float = MAX_DF, max_features: int = MAX_FEATURES
                  ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fit the catalog side: ``(vocabulary, title_weights, title_grams)``.

    Each catalog row is one document keyed by ``_id`` (repeated slugs count
    separately), using its stored ``slug``.
    """
    docs = catalog.select(F.col("_id").alias("title_id"), F.coalesce("slug", F.lit("")).alias("slug"))
    n = n_titles if n_titles is not None else docs.count()
    grams = char_ngrams(docs, "title_id", "slug")
    vocab = fit_vocabulary(grams, n, min_df, max_df, max_features)
    weights = tfidf_weights(grams, vocab, "title_id")
    return vocab, weights, grams


def keyword_map(log: DataFrame, keyword_col: str = "keyword") -> DataFrame:
    """``(keyword, keyword_slug, n)`` for every distinct raw keyword (a missing one slugs as ``none``) of ``n`` rows.

    Keywords repeat heavily, so they are de-duplicated (map-side first) before
    any text work; each distinct text is slugged once.
    """
    kws = log.groupBy(F.col(keyword_col).alias("keyword")).agg(F.count("*").alias("n"))
    # Taking the keyword by its count keeps filters on the slug from being run on every row of the log.
    once = F.when(F.col("n") > 0, F.col("keyword"))
    return kws.select("keyword", slugify(once, null_as="None").alias("keyword_slug"), "n")


def keyword_slugs(log: DataFrame, keyword_col: str = "keyword") -> DataFrame:
    """Distinct non-empty keyword slugs."""
    return keyword_map(log, keyword_col).where(F.col("keyword_slug") != "") \
        .select("keyword_slug").distinct()


def fit_catalog(catalog: DataFrame, n_titles: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Fitted catalog side, stored once: ``(vocabulary, title_weights)``.

    Both feed several joins; storing them keeps each from being recomputed per
    branch and lets a daily load reuse the fit while the catalog is unchanged.
    """
    vocab, tweights, _ = catalog_model(catalog, n_titles)
    return materialize(vocab, "vocabulary"), materialize(tweights, "title_weights")


def match_keywords(slugs: DataFrame, catalog: DataFrame, threshold: float = THRESHOLD,
                   n_titles: int | None = None,
                   fitted: tuple[DataFrame, DataFrame] | None = None,
                   earlier: DataFrame | None = None) -> DataFrame:
    """Nearest catalog title for every keyword slug.

    Returns ``keyword_slug, title_id, title, title_slug, score, matched,
    genres`` with one row per input slug; a slug sharing no gram with any title
    has null title columns and score 0. ``genres`` is the matched title's
    normalised genre list (null when there is no title). ``fitted`` is a
    :func:`fit_catalog` result for this catalog, if already computed. ``earlier`` is a
    result for another version of the catalog: most winners stay, so the search starts
    from them.
    """
    vocab, tweights = fitted if fitted is not None else fit_catalog(catalog, n_titles)
    qdocs = slugs.select(F.col("keyword_slug").alias("query"), F.col("keyword_slug").alias("slug"))
    qweights = tfidf_weights(char_ngrams(qdocs, "query", "slug"), vocab, "query")
    titles = catalog.select(F.col("_id").alias("title_id"), F.col("slug").alias("title_slug"),
                            F.col("title"), normalize_genres(F.col("genres")).alias("genres"))
    guesses = None
    if earlier is not None:
        guesses = earlier.select(F.col("keyword_slug").alias("query"), "title_id").join(titles.select("title_id"), "title_id")
    best = cosine_top1(qweights, tweights, titles.select("title_id", "title_slug"), guesses=guesses)
    best = best.where(F.col("score") > 0).join(titles.drop("title_slug"), "title_id")
    out = slugs.join(best.withColumnRenamed("query", "keyword_slug"), "keyword_slug", "left")
    return out.select(
        "keyword_slug", "title_id", "title", "title_slug",
        F.coalesce("score", F.lit(0.0)).alias("score"),
        (F.coalesce("score", F.lit(0.0)) >= threshold).alias("matched"),
        "genres")
