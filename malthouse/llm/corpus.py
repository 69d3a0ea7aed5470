"""Corpus table schemas and text utilities shared by all operators."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, md5, regexp_count, unhex

from malthouse.operators.joins import broadcast_if_small
from malthouse.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Labels for a subset of documents: quality is 1 for high-quality text and 0 for low-quality text.
    "labels": "doc_id bigint, quality int, toxic int",
    # Evaluation items, which must be excluded from training data.
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Words are delimited by ASCII whitespace only, matching ``bytes.split``.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def or_empty(col_name: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return coalesce(col(col_name), lit(""))


def encode_utf8(col_name: str) -> Column:
    """Encode a string column as UTF-8. Nulls become empty byte strings."""
    return or_empty(col_name).cast("binary")


def word_count(text: Column) -> Column:
    """Count the words in a string column."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def digest(value: Column) -> Column:
    """Return the 16-byte MD5 digest. An 8-byte hash would collide across the trillions of lines in a large corpus."""
    return unhex(md5(value))


def exclude_documents(
    documents: DataFrame, excluded_keys: DataFrame, key: Column
) -> DataFrame:
    """Drop documents whose ``key`` is in ``excluded_keys.key``, shuffling them only if the key set is large."""
    keys = broadcast_if_small(excluded_keys.distinct())
    return documents.join(keys, key == keys["key"], "left_anti")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a batch into consecutive slices that exceed ``limit`` by at most one item, to bound task memory."""
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])
