"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns the documents that go on,
with the columns they came with; the last returns token sequences. ``run`` stores
every stage's result as Parquet in the shared checkpoint folder, so that losing
executors costs no earlier stage. Ids may repeat or be null: stages that join on
them number the documents first.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlake.llm.bloom import without
from searchlake.llm.decontamination import WORD as BENCHMARK_WORD
from searchlake.llm.decontamination import find_benchmark_passages
from searchlake.llm.language import UNDETERMINED, fit_languages, label_languages
from searchlake.llm.near_duplicates import near_duplicate_groups
from searchlake.llm.packing import pack_documents
from searchlake.llm.repeated_passages import repeated_passages
from searchlake.llm.words import remove_spans
from searchlake.operators.keys import number_rows
from searchlake.session import materialize


#: Documents that an executor hands to its Python workers at a time; texts are long, and some very long.
BATCH_ROWS = 1000


def in_small_batches(stage: Callable) -> Callable:
    """``stage`` with the session's Arrow batches held to ``BATCH_ROWS``, also for plans that run after it returns."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
        return stage(spark, docs, folder)

    return run


def tells_rows_apart(stage: Callable) -> Callable:
    """``stage`` for documents of which some have no id or the same: it gets them stored and numbered in the ids' order.

    Documents without an id come last. They get their own ids back afterwards.
    """
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
        if rows == ids:
            return stage(spark, docs, folder)
        placed = docs.withColumnRenamed("doc_id", "_given_id").withColumn("_place", F.monotonically_increasing_id())
        numbered = number_rows(placed, ["_given_id", "_place"], key_col="doc_id").drop("_place")
        return stage(spark, numbered, folder).withColumn("doc_id", F.col("_given_id")).select(*docs.columns)

    return run


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter; the model learns from the documents' own language labels."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    labelled = label_languages(docs.select("text", others), fit_languages(docs), keep=("text", "others"))
    return labelled.where(F.col("lang_pred") != UNDETERMINED).select("text", "others.*").select(*docs.columns)


@tells_rows_apart
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group that agrees in 80% of its shingles."""
    dropped = near_duplicate_groups(docs, percent=80).where("not kept").select("doc_id")
    return without(docs, "doc_id", materialize(dropped, "dropped"))


@tells_rows_apart
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has."""
    found = repeated_passages(docs).groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    return remove_spans(docs, found)


@tells_rows_apart
def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut words that ten-word windows of the benchmark cover."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = find_benchmark_passages(docs, benchmark).where(F.size("hits") > 0)
    return remove_spans(docs, found.select("doc_id", F.col("hits").alias("spans")), BENCHMARK_WORD)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, placed in sequences of 1024 tokens."""
    return pack_documents(docs)


STAGES = [(name, in_small_batches(stage)) for name, stage in [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", cut_benchmark_passages),
    ("packing", pack_sequences),
]]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
