"""Match rows with duplicate keys without generating all pairs. Rows are identified by ``id``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from malthouse.operators.frames import top_n_per_key
from malthouse.operators.joins import lookup_join


def get_lowest_two_ids(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key with its lowest ``id`` and the next lowest as ``second_id`` (null for a unique key)."""
    grouped = top_n_per_key(df, keys, ["id"], 2).groupBy(*keys)
    return grouped.agg(
        F.min("id").alias("id"),
        F.max(when(col("rank_no") == 2, col("id"))).alias("second_id"),
    )


def with_duplicate_id(
    df: DataFrame, lowest_ids_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return only the rows with duplicate keys, adding the lowest other id for the same key as ``twin_id``."""
    duplicate_keys_df = lowest_ids_df.filter(col("second_id").isNotNull()).select(
        *keys, col("id").alias("first_id"), "second_id"
    )
    duplicate_id = when(col("id") == col("first_id"), col("second_id")).otherwise(
        col("first_id")
    )
    return (
        lookup_join(df, duplicate_keys_df, keys, "inner", spread="id")
        .withColumn("twin_id", duplicate_id)
        .drop("first_id", "second_id")
    )
