"""Queries that run each corpus operator on its full input table with default settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, get, lit, sha2

from malthouse.llm.corpus import read_corpus
from malthouse.llm.decontamination import flag_contaminated, find_leaks
from malthouse.llm.jaccard_join import cluster_near_duplicates
from malthouse.llm.lattice import Vocabulary
from malthouse.llm.licenses import scan_licenses
from malthouse.llm.line_dedup import drop_repeated_lines
from malthouse.llm.lm_scoring import score_documents
from malthouse.llm.mixing import (
    allocate_samples,
    assign_round_robin_schedules,
    with_positions,
)
from malthouse.llm.quality import fit_quality_model, score_quality
from malthouse.llm.sharding import assign_shards

VOCABULARY_FILE = "piece_bpe_32k.model"


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's total and dropped line counts, with a hash of the remaining text."""
    cleaned = drop_repeated_lines(read_corpus(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in the documents."""
    return scan_licenses(read_corpus(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and curriculum positions, ordered by first position."""
    documents = read_corpus(spark, data_dir, "documents")
    schedules = assign_round_robin_schedules(documents)
    allocations = with_positions(
        allocate_samples(documents, schedules), schedules
    ).withColumn("taken", col("size") * col("copies"))
    mix_plan = allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )
    return mix_plan.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it matches."""
    return cluster_near_duplicates(read_corpus(spark, data_dir, "documents"))


def lm_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document's likelihood under a subword model fitted on an 80% training split.

    The vocabulary is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    vocabulary = Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    return score_documents(
        read_corpus(spark, data_dir, "documents"), vocabulary, held_out
    )


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by bytes. Assignments may not be stable if a shard is added."""
    return assign_shards(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents with benchmark contamination and report the matching items."""
    documents = read_corpus(spark, data_dir, "documents")
    return flag_contaminated(
        documents, find_leaks(documents, read_corpus(spark, data_dir, "benchmark"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the heuristic rules and a model fitted on the labels."""
    documents = read_corpus(spark, data_dir, "documents")
    scored = score_quality(
        documents, fit_quality_model(documents, read_corpus(spark, data_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "score")
