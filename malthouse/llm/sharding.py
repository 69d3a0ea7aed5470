"""Assign documents to shards balanced by bytes, tokens and row count, using vector bin packing.

Identical texts form a group. Its load vector holds those three measures, each as a fraction of the target shard
capacity. Groups are assigned largest first, each to the shard that maximizes the dot product of the load and the
remaining capacity.

Groups are processed in size tiers, from the few large groups to the many small ones. Each tier is hashed into
buckets that are packed in parallel, each into an equal share of the remaining capacity. The next tier corrects
any leftover imbalance.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    crc32,
    floor,
    greatest,
    lit,
    log,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from malthouse.llm.corpus import digest, or_empty, word_count
from malthouse.operators.frames import empty_frame, first_per_key, union_all
from malthouse.operators.joins import salted_join
from malthouse.operators.ordered import number_rows
from malthouse.storage.scratch import scratch_table

# Maximum load ratio between groups in the same tier.
TIER_RATIO = 64
# Groups per shard packed by one task: enough for each bucket to balance independently.
LANE_GROUPS_PER_SHARD = 512
# Load dimensions and their weights when they conflict. Bytes weigh the most because they dominate read time.
EMPHASIS = {"size": 64.0, "tokens": 8.0, "rows": 1.0}

_PLACED = "item binary, size bigint, tokens bigint, rows bigint, shard int"


def assign_shards(
    documents: DataFrame, shards: int = 16, order: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and ``slot``. Slots within a shard are contiguous and follow ``order``.

    The result also includes ``doc_id``, ``size`` (UTF-8 bytes plus one for a separator), ``tokens`` (word count),
    ``text_crc32`` and ``row_key``, the join key for ``join_shard_assignments``. Identical texts share a shard
    unless the group exceeds the shard capacity, in which case it is split.

    Null text is treated as empty, and a single text is never split, even if it exceeds the shard capacity. Every
    row gets a slot, including duplicates and rows with a null id; ties in ``order`` are broken by content hash.
    Other columns are only used to distinguish rows. Empty input returns an empty result.
    """
    text = or_empty("text")
    rows = scratch_table(
        documents.select(
            "doc_id",
            (octet_length(text).cast("long") + 1).alias("size"),
            word_count(text).alias("tokens"),
            crc32(text.cast("binary")).alias("text_crc32"),
            _row_hash(documents).alias("row_key"),
            digest(text).alias("item"),
            struct(*order).alias("rank"),
            lit(1).alias("rows"),
        )
    )
    load_aggs = [F.sum(name).alias(name) for name in EMPHASIS]
    capacity = np.array(
        [(total or 1) / shards for total in rows.agg(*load_aggs).first()]
    )

    rows = _split_oversized(rows, rows.groupBy("item").agg(*load_aggs), capacity)
    item_shards = _assign_items_to_shards(
        scratch_table(rows.groupBy("item").agg(*load_aggs)), shards, capacity
    ).select("item", "shard")
    assigned = scratch_table(
        salted_join(rows, item_shards, ["item"], "inner", spread="row_key").drop(
            "item", "rows"
        )
    )
    numbered = number_rows(assigned, ["shard"], ["rank", "row_key"], "slot")
    return numbered.withColumn("slot", col("slot") - 1).drop("rank")


def join_shard_assignments(documents: DataFrame, assignments: DataFrame) -> DataFrame:
    """Join ``shard`` and ``slot`` onto the documents, replacing any existing columns with those names."""
    row = struct(documents["*"]).dropFields("shard", "slot")
    keyed = documents.select(_row_hash(documents).alias("row_key"), row.alias("row"))
    return (
        first_per_key(keyed, ["row_key"], ["row_key"])
        .join(assignments, "row_key")
        .select("row.*", "shard", "slot")
    )


def write_shards(documents: DataFrame, assignments: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by ``shard`` to a new directory. Reading files in name order yields slot order."""
    join_shard_assignments(documents, assignments).orderBy(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(output_dir)


def pack_bins(loads: np.ndarray, free_capacity: np.ndarray) -> np.ndarray:
    """Return the bin index for each row of ``loads``, updating ``free_capacity`` (one row per bin) in place."""
    weighted_loads = loads * list(EMPHASIS.values())
    bins = np.empty(len(loads), np.int32)
    for item in np.argsort(-weighted_loads.sum(axis=1), kind="stable"):
        bins[item] = best_bin = (free_capacity @ weighted_loads[item]).argmax()
        free_capacity[best_bin] -= loads[item]
    return bins


def _row_hash(documents: DataFrame) -> Column:
    """Hash the entire row. The text is hashed first to avoid JSON-escaping it."""
    return digest(
        to_json(struct(documents["*"]).withField("text", digest(col("text"))))
    )


def _fill_ratio(capacity: np.ndarray) -> Column:
    """Return the maximum ratio of load to shard capacity across all dimensions."""
    return greatest(
        *(col(name) / limit for name, limit in zip(EMPHASIS, capacity.tolist()))
    )


def _split_oversized(
    rows: DataFrame, group_loads: DataFrame, capacity: np.ndarray
) -> DataFrame:
    """Split groups that exceed the shard capacity into smaller items. At most three such groups exist per shard."""
    fill_ratio = _fill_ratio(capacity)
    oversized = group_loads.filter(fill_ratio > 1).select(
        "item", ceil(fill_ratio * TIER_RATIO).alias("pieces")
    )
    salt = pmod(xxhash64("row_key", "rank"), "pieces").cast("string").cast("binary")
    joined = rows.join(broadcast(scratch_table(oversized)), "item", "left")
    return joined.withColumn("item", coalesce(concat("item", salt), "item")).drop(
        "pieces"
    )


def _assign_items_to_shards(
    items: DataFrame, shards: int, capacity: np.ndarray
) -> DataFrame:
    """Assign a ``shard`` to each ``item``. Only per-shard totals are collected to the driver between tiers."""
    tier = floor(log(float(TIER_RATIO), 1 / _fill_ratio(capacity)))
    free_capacity = np.ones((shards, len(EMPHASIS)))
    assignments = [empty_frame(items.sparkSession, _PLACED)]
    for tier_id, item_count in sorted(items.groupBy(tier).count().collect()):
        num_buckets = math.ceil(item_count / (LANE_GROUPS_PER_SHARD * shards))
        assignments.append(
            scratch_table(
                _pack_by_bucket(
                    items.filter(tier == tier_id),
                    num_buckets,
                    free_capacity / num_buckets,
                    capacity,
                )
            )
        )
        for shard, *load in assignments[-1].groupBy("shard").sum(*EMPHASIS).collect():
            free_capacity[shard] -= load / capacity
    return union_all(assignments)


def _pack_by_bucket(
    items: DataFrame,
    num_buckets: int,
    bucket_capacity: np.ndarray,
    capacity: np.ndarray,
) -> DataFrame:
    def pack_bucket(key: tuple, bucket: pa.Table) -> pa.Table:
        bucket = bucket.drop_columns("lane").sort_by("item")
        loads = (
            np.column_stack([bucket[name].to_numpy() for name in EMPHASIS]) / capacity
        )
        # A bucket can only be balanced to within its smallest item. Jitter the capacity by up to that amount
        # so that the buckets do not all skew toward the same shards.
        jitter = np.random.default_rng(key[0].as_py()).random(
            (len(bucket_capacity), 1)
        ) * loads.min(axis=0)
        return bucket.append_column(
            "shard",
            [pack_bins(loads, bucket_capacity + jitter * (1 - 1 / num_buckets))],
        )

    bucketed = items.withColumn("lane", pmod(xxhash64("item"), lit(num_buckets)))
    return bucketed.groupBy("lane").applyInArrow(pack_bucket, _PLACED)
