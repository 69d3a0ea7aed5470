"""Audit queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from malthouse.audits.arrivals import (
    summarize_late_records,
    count_duplicates_by_origin,
    find_duplicate_ids,
)
from malthouse.audits.locations import (
    compare_partition_layouts,
    map_spellings_to_slugs,
    count_state_sources,
    find_records_missing_location,
)
from malthouse.audits.profile import profile_fields, detect_schema_drift
from malthouse.functions.json_text import parse_object
from malthouse.layers.silver import to_silver
from malthouse.sources.paging import Listing
from malthouse.sources.tables import read_table


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields and JSON types observed in each run with the expected schema.

    Returns one row per run, field name and type, flagging whether the field is in the schema, whether the type
    matches, and whether this is the first run to contain it.
    """
    return detect_schema_drift(read_table(spark, data_dir, "bronze_lines"))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text field in every run to detect missing values and format changes.

    Returns one row per run and field, computed over all raw bronze records. All counts are exact.
    """
    return profile_fields(read_table(spark, data_dir, "bronze_records"))


def duplicate_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids duplicated within a run and report whether gold depends on which duplicate is kept.

    Returns one row per run and duplicated id, with counts of its records, distinct variants and distinct gold groups.
    """
    return find_duplicate_ids(read_table(spark, data_dir, "bronze_records"))


def repeat_origin_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each fetch's duplicate ids to a single page, pagination drift or overlapping feeds.

    Returns one row per fully fetched run. The distinct ids and the three duplicate counts sum to the record count.
    """
    records = Listing.index(read_table(spark, data_dir, "api_responses")).records()
    return count_duplicates_by_origin(
        records.withColumn("id", parse_object(col("record"), "id string")["id"])
    )


def late_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's records that landed after a later run began, requiring its layers to be rebuilt.

    Returns one row per run. ``late_only_ids`` counts the ids that a build at the cutoff would have missed entirely.
    """
    return summarize_late_records(read_table(spark, data_dir, "bronze_records"))


def records_without_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver records with no city, state or country.

    Each row includes the name, postal code and coordinates, which could help backfill the location.
    """
    return find_records_missing_location(read_table(spark, data_dir, "bronze_records"))


def state_fallback_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each run's states are derived from the state and province fields.

    Returns one row per run and outcome. ``fallback_blocked`` counts provinces masked by a blank but non-null state.
    """
    return count_state_sources(read_table(spark, data_dir, "bronze_records"))


def location_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every raw location spelling to its partition value under both slug rules.

    Returns one row per field and spelling, with its record count and the number of spellings sharing its partition.
    """
    return map_spellings_to_slugs(read_table(spark, data_dir, "bronze_records"))


def partition_layout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare partition counts and skew for silver partitioned by country, state or city.

    Returns three rows per run, with the maximum and median partition size and the number of single-row partitions.
    """
    return compare_partition_layouts(
        to_silver(read_table(spark, data_dir, "bronze_records"))
    )
