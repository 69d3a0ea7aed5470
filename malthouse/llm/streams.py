"""Aggregate sorted groups of rows in Python without loading a whole group into memory."""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_SIZE = 256


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Iterator[dict]], dict],
    schema: str,
) -> DataFrame:
    """Return one ``schema`` row per group: its keys plus ``agg_func`` applied to its rows, sorted by ``order_by``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _BATCH_SIZE)
            for batch in batches
            for offset in range(0, len(batch), _BATCH_SIZE)
        )
        groups = groupby(
            (row for chunk in chunks for row in chunk.to_pylist()),
            lambda row: {k: row[k] for k in keys},
        )
        for results in batched(
            (key | agg_func(group) for key, group in groups), _BATCH_SIZE
        ):
            yield pa.RecordBatch.from_pylist(list(results), arrow_schema)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(aggregate_partition, schema)
    )
