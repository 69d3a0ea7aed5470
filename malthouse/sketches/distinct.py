"""Approximate distinct counts of places, within and across runs.

Ids are hashed before they are added to a sketch, because sketches ignore empty strings.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from malthouse.functions.text import clean, or_unknown
from malthouse.operators.runs import build_run_calendar
from malthouse.storage.run_folders import RunFolders
from malthouse.storage.scratch import checkpoint

# Log2 of the sketch sizes, giving standard errors of 0.8% (HyperLogLog) and 0.4% (theta).
HLL_BITS = 14
THETA_BITS = 16


class PlaceSketches:
    """Persisted HyperLogLog sketches of ids per run and country, computed once per run at ingestion."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._folders = RunFolders(spark, root)

    def add(self, records: DataFrame) -> None:
        """Compute and write sketches for the runs in the given bronze records."""
        records_with_id = records.filter(col("id").isNotNull())
        sketches = records_with_id.groupBy(
            "run_id", or_unknown(clean("country")).alias("country")
        ).agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("id"), HLL_BITS).alias("sketch"),
        )
        self._folders.write(sketches)

    def estimates(self) -> DataFrame:
        """Estimate distinct places per run and country, both within the run and cumulatively."""
        sketches = self._folders.read(
            "run_id string, country string, row_count bigint, sketch binary"
        )
        cumulative_sketch = hll_union_agg("sketch").over(
            Window.partitionBy("country").orderBy("run_id")
        )
        return sketches.select(
            "run_id",
            "country",
            "row_count",
            hll_sketch_estimate("sketch").alias("places_in_run"),
            hll_sketch_estimate(cumulative_sketch).alias("places_so_far"),
        )


def estimate_run_overlaps(records: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity and union size of the ids in each pair of runs, from one theta sketch per run."""
    runs = records.filter(col("id").isNotNull()).groupBy("run_id")
    sketches = checkpoint(
        runs.agg(theta_sketch_agg(xxhash64("id"), THETA_BITS).alias("sketch"))
    )
    numbered = sketches.join(build_run_calendar(sketches), "run_id").select(
        "run_no", "run_id", "sketch"
    )

    earlier = numbered.toDF("run_no", "earlier_run_id", "earlier")
    later = numbered.filter(col("run_no") > 1).toDF("run_no", "later_run_id", "later")
    pairs = later.withColumn(
        "run_no", explode(sequence(lit(1), col("run_no") - 1))
    ).join(earlier, "run_no")
    union_size = theta_sketch_estimate(theta_union("earlier", "later", THETA_BITS))
    intersection_size = theta_sketch_estimate(theta_intersection("earlier", "later"))
    similarity = least(intersection_size / union_size, lit(1.0)).alias("similarity")
    return pairs.select(
        "earlier_run_id", "later_run_id", similarity, union_size.alias("union_places")
    )
