"""Approximate queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from malthouse.sketches.distinct import PlaceSketches, estimate_run_overlaps
from malthouse.sketches.spread import find_frequent_locations, estimate_lag_quantiles
from malthouse.sources.tables import read_table
from malthouse.storage.scratch import scratch_folder


def approx_distinct_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative number of distinct places per country from persisted per-run sketches.

    One row per run and country. The estimates have a standard error of about 1%.
    """
    sketches = PlaceSketches(spark, scratch_folder(spark, "place-sketches"))
    sketches.add(read_table(spark, data_dir, "bronze_records"))
    return sketches.estimates()


def approx_run_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap between runs to detect truncated or replaced listings.

    One row per pair of runs, with the union size and Jaccard similarity of their ids.
    """
    return estimate_run_overlaps(read_table(spark, data_dir, "bronze_records"))


def approx_heavy_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter locations in bronze that will skew writes.

    Returns every location with at least 1% of all records, and none with less than 0.5%.
    """
    return find_frequent_locations(read_table(spark, data_dir, "bronze_records"))


def approx_log_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate log event arrival lag, to help choose the watermark delay for live monitoring.

    One row per event type and percentile (50, 90 and 99).
    """
    return estimate_lag_quantiles(read_table(spark, data_dir, "log_events"))
