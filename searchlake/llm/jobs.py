"""The corpus operators applied to whole tables of a folder.

Each job takes a session and a folder with the corpus tables as
``<name>.parquet`` and returns one row per document (page, piece) with figures
that are easy to compare between runs; the operators themselves return texts,
spans and token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlake.llm.alignment import align_tokens, weigh_links
from searchlake.llm.decontamination import find_benchmark_passages
from searchlake.llm.language import fit_languages, label_languages
from searchlake.llm.manifest import fold, merkle_manifest, proof_digest, record_digest
from searchlake.llm.mixing import mix_sources
from searchlake.llm.near_duplicates import near_duplicate_groups
from searchlake.llm.packing import SEQUENCE_TOKENS, pack_pieces, token_pieces, tokenizer_path
from searchlake.llm.quality_rules import decision_list, learn_rules, text_measures, with_features
from searchlake.llm.repeated_passages import repeated_passages
from searchlake.llm.sharding import shard_documents
from searchlake.llm.token_counts import count_tokens
from searchlake.session import materialize


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose five-word shingles agree in 85% or more; the smallest id of a group is kept."""
    return near_duplicate_groups(_table(spark, folder, "documents"), percent=85)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words and items of the benchmark found in each document."""
    found = find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s.stop - s.start)
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", names).cast("binary"), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of 1024 tokens, with a checksum of its ids."""
    pieces = token_pieces(_table(spark, folder, "documents"), tokenizer_path(), end_id=2, length=SEQUENCE_TOKENS)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(materialize(digests, "pieces"), SEQUENCE_TOKENS)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document under a unigram vocabulary."""
    return count_tokens(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; the model learns from four fifths of them, chosen by id."""
    docs = _table(spark, folder, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    model = fit_languages(docs.where("not held_out"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return label_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def passages_seen_before(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too, with their places in both."""
    return repeated_passages(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """24 shards of nearly equal bytes, balanced in tokens and rows too; equal texts stay together."""
    return shard_documents(_table(spark, folder, "documents"), shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and the verdict of quality rules learned from the labelled documents."""
    measures = materialize(text_measures(_table(spark, folder, "documents")), "measures")
    rules = learn_rules(measures, _table(spark, folder, "labels"))
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return with_features(measures).withColumn("rule", decision_list(rules)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("rule").isNull()).alias("kept"), "rule")


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, and how common their links are."""
    aligned = align_tokens(_table(spark, folder, "documents"), tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))
    groups = F.substring("alignment", F.lit(1), F.length("alignment") - 1).cast("binary")  # without the last semicolon
    digest = F.when(F.col("alignment") == "", F.lit("")).otherwise(F.sha2(groups, 256))
    return weigh_links(materialize(aligned.withColumn("groups_sha256", digest).drop("alignment"), "aligned"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of half as many words again takes of each document, sources weighing 3, 1 and 2 in turn."""
    pieces = mix_sources(_table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, repeats=2)
    return pieces.groupBy("row").agg(
        *[F.first(c).alias(c) for c in ("doc_id", "size", "source_size", "target")], F.sum("taken").alias("taken")).drop("row")


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A proof for every document against the table's root, tried on documents that lost their line breaks."""
    def digest(text):
        return record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    docs = _table(spark, folder, "documents")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    changed = F.when(tampered & F.contains("text", F.lit("\n")), digest(F.replace("text", F.lit("\n"), F.lit(""))))
    leaves = docs.select("doc_id", "source", digest(F.col("text")).alias("digest"), changed.alias("changed"))
    proved = merkle_manifest(leaves, F.col("source"), [F.col("doc_id").asc_nulls_first()])
    folded = fold(F.coalesce("changed", "digest"), F.col("siblings"))
    return proved.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root",
                         proof_digest(F.col("siblings")).alias("proof_sha256"), folded.alias("folded_root")) \
                 .withColumn("verified", F.col("folded_root") == F.col("root"))
