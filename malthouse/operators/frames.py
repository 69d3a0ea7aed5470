"""General-purpose DataFrame helpers."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, from_json, inline, lit, row_number
from pyspark.sql.types import StructType


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from downstream plans."""
    row_type = f"struct<{schema}>" if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def literal_frame(spark: SparkSession, rows: Sequence[dict], schema: str) -> DataFrame:
    """Create a DataFrame from a few control rows. Unlike ``createDataFrame``, reading it starts no Python workers."""
    row_array = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(0, 1, numPartitions=1).select(inline(row_array))


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's input files from Spark's file listing, or 0 if there are none."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    nodes = map(leaves.apply, range(leaves.size()))
    sources = [
        node.relation() for node in nodes if node.nodeName() == "LogicalRelation"
    ]
    return sum(
        source.sizeInBytes()
        for source in sources
        if source.getClass().getSimpleName() == "HadoopFsRelation"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered in ``rank_no``. Null is treated like any other key value.

    Spark also applies the row-number limit before the shuffle (``WindowGroupLimit``), so each task
    shuffles at most ``n`` rows per key, regardless of skew.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1).drop("rank_no")
