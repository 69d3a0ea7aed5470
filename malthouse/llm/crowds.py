"""Two exact similarity bounds that resolve most candidate pairs in a hot MinHash bucket in linear time.

A bucket becomes hot for one of two reasons. If its texts are near-duplicates, most are close to one centroid and
therefore to each other. If they only share a long passage, each has too many unique shingles to match any other.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    col,
    collect_list,
    explode_outer,
    greatest,
    lit,
    max_by,
    pmod,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from malthouse.llm.corpus import slice_by_size
from malthouse.llm.minhash import SimilaritySettings
from malthouse.operators.joins import salted_join, hint_shuffle_join

# Number of nodes sampled per group. The centroid is the set of shingles found in more than half this many.
VOTERS = 15
# A leader is common in a bucket if its node count there is at least this fraction of the most frequent leader's.
COMMON_LEADER = 0.25
# Target number of shingles that a task processes at once.
LANE_SHINGLES = 1 << 19

_SEVERAL = -1


def compute_shared_shingle_ratios(
    hot_nodes: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return each ``node`` with ``share``, the fraction of its ``n_shingles`` that also occur in another input node.

    This is an upper bound on the node's similarity to any other input node. Shingles are deduplicated per batch of
    texts and shuffled as arrays, one per hash partition (``lane``) and batch.
    """
    n_partitions = math.ceil(
        (hot_nodes.agg(F.sum("n_shingles")).first()[0] or 1) / LANE_SHINGLES
    )

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(batch["n_shingles"].to_numpy(), LANE_SHINGLES):
                shingle_sets = [
                    similarity.shingles(text).view(np.int64)
                    for text in batch["text"][chunk].to_pylist()
                ]
                nodes = np.repeat(
                    batch["node"][chunk].to_numpy(),
                    batch["n_shingles"][chunk].to_numpy(),
                )
                shingles, owners = _find_unique_shingle_owners(
                    np.concatenate(shingle_sets), nodes
                )
                order = np.argsort(shingles % n_partitions)
                partition_ids, starts = np.unique(
                    shingles[order] % n_partitions, return_index=True
                )
                offsets = np.append(starts, len(order))
                list_arrays = [
                    pa.ListArray.from_arrays(offsets, values[order])
                    for values in (shingles, owners)
                ]
                yield pa.record_batch(
                    [partition_ids, *list_arrays], ["lane", "shingles", "holders"]
                )

    def count_unique_shingles(table: pa.Table) -> pa.Table:
        _, owners = _find_unique_shingle_owners(
            *(
                pc.list_flatten(table[name]).to_numpy()
                for name in ("shingles", "holders")
            )
        )
        return pa.table(np.unique_counts(owners[owners != _SEVERAL]), ["node", "own"])

    schema = "lane bigint, shingles array<bigint>, holders array<bigint>"
    partitioned = hot_nodes.select("node", "n_shingles", "text").mapInArrow(
        partition_shingles, schema
    )
    unique_counts = partitioned.groupBy("lane").applyInArrow(
        count_unique_shingles, "node bigint, own bigint"
    )
    joined = hot_nodes.join(
        hint_shuffle_join(unique_counts.groupBy("node").agg(F.sum("own").alias("own"))),
        "node",
        "left",
    )
    shared_ratio = (col("n_shingles") - zeroifnull("own")) / col("n_shingles")
    return joined.select("node", "n_shingles", shared_ratio.alias("share"))


def filter_linkable_entries(
    entries: DataFrame, shared_ratios: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Keep the ``entries`` whose node could reach the similarity threshold with another node in the bucket.

    The upper bound assumes the other node has all of this node's shared shingles, plus only as many more as it
    needs to reach the bucket's minimum shingle count (``shortest``).
    """
    min_size_ratio = greatest("share", col("shortest") / col("n_shingles"))
    upper_bound = col("share") / (1 - col("share") + min_size_ratio)
    return (
        entries.join(hint_shuffle_join(shared_ratios), "node")
        .filter(upper_bound >= similarity.threshold - 1e-9)
        .select(entries.columns)
    )


def assign_hot_bucket_leaders(entries: DataFrame, leaders: DataFrame) -> DataFrame:
    """Assign each ``node`` in ``entries`` the ``crowd_leader`` of its largest bucket.

    Near-duplicates do not all share a bucket with the same minimum node, so they would form several cores that must
    be compared. To avoid this, each bucket picks the smallest of its common ``leaders``, which is usually the same
    across buckets.
    """
    leader_counts = (
        entries.join(hint_shuffle_join(leaders), "node")
        .groupBy("bucket", "leader")
        .count()
    )
    bucket_leaders = (
        leader_counts.withColumn(
            "most", F.max("count").over(Window.partitionBy("bucket"))
        )
        .filter(col("count") >= COMMON_LEADER * col("most"))
        .groupBy("bucket")
        .agg(F.min("leader").alias("crowd_leader"))
    )
    largest_buckets = entries.groupBy("node").agg(
        max_by("bucket", struct("nodes", "bucket")).alias("bucket")
    )
    return salted_join(
        largest_buckets, bucket_leaders, ["bucket"], "inner", spread="node"
    ).drop("bucket")


def flag_core_nodes(hot_nodes: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Flag a ``node`` as ``in_core`` if it is less than half the maximum distance from the centroid for its ``leader``.

    Jaccard distance satisfies the triangle inequality, so every pair of nodes in a core meets the threshold.
    """

    @arrow_udf("array<bigint>")
    def shingles_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [similarity.shingles(text.as_py()).view(np.int64) for text in texts],
            pa.list_(pa.int64()),
        )

    sample = hot_nodes.groupBy("leader", pmod(xxhash64("node"), lit(VOTERS))).agg(
        F.min("node").alias("node")
    )
    centroids = (
        hot_nodes.join(hint_shuffle_join(sample), "node", "left_semi")
        .select("leader", explode_outer(shingles_udf("text")).alias("shingle"))
        .groupBy("leader", "shingle")
        .count()
        .filter(col("count") * 2 > VOTERS)
        .groupBy("leader")
        .agg(collect_list("shingle").alias("centre"))
    )
    joined = salted_join(
        hot_nodes, centroids, ["leader"], "inner", spread="node"
    ).withColumn("own", shingles_udf("text"))
    intersection_size = size(array_intersect("own", "centre"))
    distance = 1 - intersection_size / (
        size("own") + size("centre") - intersection_size
    )
    return joined.select(
        "node", (distance < (1 - similarity.threshold) / 2 - 1e-9).alias("in_core")
    )


def _find_unique_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distinct, first_indices, counts = np.unique(
        shingles, return_index=True, return_counts=True
    )
    return distinct, np.where(counts == 1, owners[first_indices], _SEVERAL)
