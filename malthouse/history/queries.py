"""Place history queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from malthouse.history import changes
from malthouse.history.current import CurrentGoldTable, CurrentPlacesTable
from malthouse.layers.gold import to_gold
from malthouse.sources.deliveries import split_by_arrival
from malthouse.sources.tables import read_table
from malthouse.storage.scratch import scratch_folder


def run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places added, removed or changed in silver between consecutive runs.

    One row per run and place that differs from the previous run, with the names of the changed fields.
    """
    return changes.diff_consecutive_runs(read_table(spark, data_dir, "bronze_records"))


def place_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of every place, for querying silver as of any run.

    A version spans consecutive runs that list a place with the same name, type, location and closed flag.
    """
    history = changes.versions(read_table(spark, data_dir, "bronze_records"))
    path = scratch_folder(spark, "versions")
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bronze records into the current places table in batches, and return the table.

    One row per id, from the latest run that lists it, so late records from older runs never overwrite newer data.
    """
    places = CurrentPlacesTable(spark, scratch_folder(spark, "places"))
    for batch in split_by_arrival(
        read_table(spark, data_dir, "bronze_records"), "ingest_seq"
    ):
        places.merge(batch)
    return places.read()


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh a gold table with each run's deltas, and return those deltas.

    One row per run and group that places entered or left, with the group's stored count after that run.
    """
    return CurrentGoldTable(spark, scratch_folder(spark, "counts")).refresh(
        read_table(spark, data_dir, "bronze_records")
    )


def openings_and_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count newly listed, newly closed and reopened places per run and country.

    A place's closed flag is compared with its last non-null value from any earlier run.
    """
    return changes.compute_turnover(read_table(spark, data_dir, "bronze_records"))


def type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count brewery type transitions between consecutive observations of each place.

    One row per pair of types, including unchanged types, with its share of all transitions from the source type.
    """
    return changes.count_type_transitions(read_table(spark, data_dir, "bronze_records"))


def listing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find places that were missing from some runs and then reappeared, a sign of pagination drift during a fetch.

    One row per gap, with the runs before and after it and the number of runs missed.
    """
    return changes.find_listing_gaps(read_table(spark, data_dir, "bronze_records"))


def last_known_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find forward-fill values in each place's earlier runs for the blank fields that trigger silver warnings.

    One row per run, place and blank field, with the last known value and its source run; null if there is none.
    """
    return changes.find_forward_fill_values(
        read_table(spark, data_dir, "bronze_records")
    )


def repaired_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold counts per run after forward-filling missing types and locations from each place's earlier runs.

    A location is filled only from an earlier one that matches its known fields, so none is invented. Totals match gold.
    """
    return to_gold(
        changes.forward_fill_silver(read_table(spark, data_dir, "bronze_records"))
    )
