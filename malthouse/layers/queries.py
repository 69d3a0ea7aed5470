"""Queries that run individual layers and quality gates over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from malthouse.layers.bronze import BronzeStore, parse_lines
from malthouse.layers.gates import GOLD_GATE, PAYLOAD_GATE, SILVER_GATE
from malthouse.layers.gold import GoldStore, to_gold
from malthouse.layers.quarantine import QuarantineStore
from malthouse.layers.silver import (
    PARTITION_COLUMNS,
    SilverStore,
    find_largest_state,
    to_silver,
)
from malthouse.schema import GOLD_GROUP_COLUMNS, LISTING_FIELDS
from malthouse.sources.paging import Listing
from malthouse.sources.tables import read_table
from malthouse.storage.scratch import cached, checkpoint, scratch_folder


def payload_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each fully fetched run for ingestion: it must be non-empty and every record must have an id.

    One row per run. An absent or whitespace-only id counts as missing; a JSON null is left to the silver gate.
    """
    payloads = Listing.index(read_table(spark, data_dir, "api_responses")).payloads()
    results = PAYLOAD_GATE.judge(payloads.filter(col("unanswered").isNull()))
    message = col("error_message").alias("message")
    return results.select(
        "run_id", "record_count", "missing_id_count", "passed", message
    )


def bronze_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw lines to bronze and read them back with the listing schema, including malformed lines.

    One row per record. Unknown fields are ignored, numbers in string fields keep their original formatting, and a
    malformed line yields a row of nulls.
    """
    store = BronzeStore(spark, scratch_folder(spark, "bronze"))
    store.write_lines(read_table(spark, data_dir, "bronze_lines"))
    return parse_lines(store.read_lines()).select(
        "ingestion_date", "run_id", *LISTING_FIELDS
    )


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid raw lines to bronze, quarantine those that would fail a run, and return the quarantined lines.

    The rejection reason is ``malformed`` or ``missing_id``. Blank lines are dropped.
    """
    root = scratch_folder(spark, "screened")
    quarantine = QuarantineStore(spark, f"{root}/quarantine")
    quarantine.screen(
        read_table(spark, data_dir, "bronze_lines"),
        BronzeStore(spark, f"{root}/bronze"),
    )
    return quarantine.read()


def _write_silver_store(silver: DataFrame) -> SilverStore:
    store = SilverStore(
        silver.sparkSession, scratch_folder(silver.sparkSession, "silver")
    )
    store.write(silver)
    return store


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate every run, write it partitioned by location, and return the stored layer.

    The first ingested record for each id is kept. Type and location are trimmed and lowercased, and a null state
    falls back to ``state_province``. No quality gate is applied.
    """
    return _write_silver_store(
        to_silver(read_table(spark, data_dir, "bronze_records"))
    ).read()


def silver_location_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver and read back the state with the most rows across all runs, scanning only its partitions.

    One row per run and id. Ties between states are broken by name.
    """
    store = _write_silver_store(
        to_silver(read_table(spark, data_dir, "bronze_records"))
    )
    state_df = store.read_location(*find_largest_state(store.read()))
    return state_df.select(
        "run_id", "id", "name", "city", "brewery_type", *PARTITION_COLUMNS
    )


def _materialize_gold_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint the silver columns that gold groups by, so building and validating gold deduplicate only once."""
    return checkpoint(
        to_silver(read_table(spark, data_dir, "bronze_records")).select(
            "run_id", *GOLD_GROUP_COLUMNS
        )
    )


def latest_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold archive partitioned by run, then list the partitions and read only the latest.

    The highest run id is selected regardless of status. The result is empty if there are no runs.
    """
    store = GoldStore(spark, scratch_folder(spark, "gold"))
    store.write(read_table(spark, data_dir, "gold_archive"))
    return store.read_latest()
