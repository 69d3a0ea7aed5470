"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a Spark session, the previous stage's output and the data directory. Its result is materialized
as Parquet and read back by the next stage, so losing an executor only recomputes part of one stage.

Every stage accepts nulls in any column, empty and very long texts, duplicate rows and empty input, and handles
them as documented by its operator. Columns outside the ``documents`` schema are dropped.
"""

from pyspark.sql import DataFrame, SparkSession

from malthouse.functions.expressions import file_row_order
from malthouse.llm.corpus import DOCUMENT_COLUMNS, read_corpus
from malthouse.llm.decontamination import drop_contaminated, find_leaks
from malthouse.llm.jaccard_join import drop_near_duplicates
from malthouse.llm.mixing import (
    allocate_samples,
    assign_round_robin_schedules,
    build_training_order,
)
from malthouse.llm.quality import drop_low_quality, fit_quality_model
from malthouse.llm.sharding import assign_shards, join_shard_assignments
from malthouse.storage.scratch import scratch_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or a model trained on ``labels``, including null and empty texts."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return drop_low_quality(
        docs, fit_quality_model(docs, read_corpus(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per group. Rows with no words or a null id are kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from ``benchmark``. Null and empty texts are kept."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return drop_contaminated(
        docs, find_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat each document as often as the curriculum samples it, in training order. Drop texts with no words."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    schedules = assign_round_robin_schedules(docs)
    return build_training_order(allocate_samples(docs, schedules), schedules).select(
        *DOCUMENT_COLUMNS
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``. Slots follow file row order, so shards preserve the curriculum."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return join_shard_assignments(docs, assign_shards(docs, order=[file_row_order()]))


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs
