"""Ordered computations over groups of any size.

A plain window sorts each group in one task. These operators range-partition the rows into partitions of
roughly equal size, regardless of group boundaries, and exchange only subtotals between partitions.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    from_json,
    get,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from malthouse.operators.joins import null_safe_join
from malthouse.storage.scratch import checkpoint

# Rows per block when a group is split across tasks to compute a trailing window.
BLOCK_ROWS = 1 << 16


def running_total(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], amount: Column
) -> DataFrame:
    """Add the cumulative sum (``running_total``) and overall sum (``group_total``) of ``amount`` per group.

    ``order`` must be unique within a group, and ``amount`` must not be null.
    """
    # Range boundaries are sampled, so checkpoint to ensure both reads see the same partitions.
    partitioned_df = checkpoint(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_keys = ["_slice", *keys]

    # Only a partition's first and last groups can span partitions, so this has at most two rows per partition.
    offset_window = Window.partitionBy(*keys).orderBy("_slice")
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(F.sum(amount).alias("subtotal"))
        .select(
            *partition_keys,
            F.sum("subtotal")
            .over(offset_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_before"),
            F.sum("subtotal").over(Window.partitionBy(*keys)).alias("_overall"),
            count("*").over(Window.partitionBy(*keys)).alias("slices"),
        )
        .filter(col("slices") > 1)
        .drop("slices")
    )

    local_window = Window.partitionBy(*partition_keys).orderBy(*order)
    local_running_total = F.sum(amount).over(
        local_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_group_total = F.sum(amount).over(
        local_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    local_totals_df = partitioned_df.withColumns(
        {"running_total": local_running_total, "group_total": local_group_total}
    )
    return (
        null_safe_join(local_totals_df, broadcast(offsets_df), partition_keys, "left")
        .withColumn("running_total", col("running_total") + coalesce("_before", lit(0)))
        .withColumn("group_total", coalesce("_overall", "group_total"))
        .drop("_slice", "_before", "_overall")
    )


def range_partition_id(
    rows: DataFrame, keys: Sequence[str], num_partitions: int
) -> Column:
    """Return an expression that maps ``keys`` to a zero-based range partition id.

    The boundaries split ``rows`` into ``num_partitions`` ranges of roughly equal size. Unlike with
    ``repartitionByRange``, they can be computed on a narrow table and then applied to a wide one.
    """
    key = struct(*keys)
    partitions = (
        rows.select(key.alias("key"))
        .repartitionByRange(num_partitions, "key")
        .groupBy(spark_partition_id().alias("at"))
    )
    boundaries = [
        min_key.asDict()
        for _, min_key in sorted(partitions.agg(F.min("key")).collect())[1:]
    ]
    boundary_array = from_json(
        lit(json.dumps(boundaries)), ArrayType(rows.select(*keys).schema)
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        return when(
            get(boundary_array, index + step - 1) <= key, index + step
        ).otherwise(index)

    return aggregate(
        lit([1 << bit for bit in reversed(range(num_partitions.bit_length()))]),
        lit(0),
        binary_search_step,
    )


def number_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Number the rows of each group from 1, without gaps."""
    return (
        running_total(rows, keys, order, lit(1))
        .withColumnRenamed("running_total", name)
        .drop("group_total")
    )


def with_trailing_values(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value_col: str,
    window_size: int,
    name: str,
) -> DataFrame:
    """Add an array of the ``value_col`` values from up to ``window_size`` preceding rows in the same group.

    Groups are split into blocks, and the last rows of each block are replicated into the next as overlap.
    """
    source_block = expr(f"_position div {BLOCK_ROWS}")
    last_overlap_block = expr(f"(_position + {window_size}) div {BLOCK_ROWS}")
    trailing_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_position")
        .rowsBetween(-window_size, -1)
    )
    return (
        number_rows(rows, keys, order, "_position")
        .withColumn("_block", explode(sequence(source_block, last_overlap_block)))
        .withColumn(name, collect_list(value_col).over(trailing_window))
        .filter(col("_block") == source_block)
        .drop("_position", "_block")
    )


def compute_distribution(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct non-null values with their ``frequency``, as input for ``exact_percentile``."""
    frequencies_df = (
        rows.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("frequency"))
    )
    return running_total(frequencies_df, keys, [value_col], col("frequency"))


def exact_percentile(value_col: str, percent: int) -> Column:
    """Aggregate the output of ``compute_distribution`` to its nearest-rank percentile.

    This is the lowest value with at least ``percent`` percent of the values at or below it.
    """
    return F.min(
        when(col("running_total") * 100 >= col("group_total") * percent, col(value_col))
    )
