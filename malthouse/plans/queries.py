"""End-to-end jobs over the tables in a data directory. Each creates a new lake in the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from malthouse.functions.json_text import field_names, object_shape, parse_object
from malthouse.operators.frames import literal_frame
from malthouse.operators.runs import collect_run_ids
from malthouse.plans.drill import simulate_late_records, simulate_restart
from malthouse.plans.lake import Lake
from malthouse.plans.load import catch_up, land_runs, load_runs, replay_lines
from malthouse.plans.retention import apply_retention, summarize_storage_tiers
from malthouse.plans.scheduled import run_backlog
from malthouse.sources.paging import RecordedSource
from malthouse.sources.tables import read_table
from malthouse.storage import files
from malthouse.storage.scratch import scratch_folder


def _create_lake(spark: SparkSession) -> Lake:
    return Lake(spark, scratch_folder(spark, "lake"))


def _create_loaded_lake(spark: SparkSession, data_dir: str) -> Lake:
    responses = read_table(spark, data_dir, "api_responses")
    lake = _create_lake(spark)
    load_runs(RecordedSource(responses), lake, collect_run_ids(responses))
    return lake


def medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every recorded run from API responses through to gold, and return the published gold rows.

    A run with an incomplete fetch or a failed quality gate publishes nothing and does not block the others. One row
    per published run, location and type.
    """
    return _create_loaded_lake(spark, data_dir).published_gold()


def medallion_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every recorded run and return its report, with either record counts or the failed stage.

    One row per run. ``failed_stage`` is ``fetch`` for a page that could not be fetched, ``payload`` for an empty
    listing or a missing id, and ``silver`` for a null id. Only successful runs have counts.
    """
    reports = _create_loaded_lake(spark, data_dir).reports()
    return reports.select(
        "run_id",
        "status",
        "failed_stage",
        "raw_record_count",
        col("quality.silver.row_count").alias("silver_row_count"),
        "quality.silver.duplicate_ids_removed",
        "quality.gold.aggregated_brewery_count",
        "duration_seconds",
        col("error.message").alias("error_message"),
    )


def scheduled_run_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every recorded run with retries, and return its success marker or failure log.

    One row per run, after at most two attempts. A marker lists the run's output paths; a log contains its error.
    """
    responses = read_table(spark, data_dir, "api_responses")
    lake = _create_lake(spark)
    runs = run_backlog(RecordedSource(responses), lake, collect_run_ids(responses))
    rows = [
        vars(run) | {"content": files.read_text(spark, f"{lake.root}/{run.file_name}")}
        for run in runs
    ]
    return literal_frame(
        spark,
        rows,
        "run_id string, succeeded boolean, tries int, file_name string, content string",
    )


def medallion_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the layer build mid-run, restart it, and return what was visible to readers.

    The interruption occurs between the silver and gold commits of the latest run that passes validation. One row per
    run, with whether it was published at the interruption and after the restart, and its published row counts.
    """
    return simulate_restart(
        read_table(spark, data_dir, "bronze_records"), _create_lake(spark)
    )


def bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every recorded run that passes the payload gate, and return the bronze records.

    Each record is returned as its raw line, with its id and field count. Duplicates are preserved.
    """
    responses = read_table(spark, data_dir, "api_responses")
    lake = _create_lake(spark)
    land_runs(RecordedSource(responses), lake, collect_run_ids(responses))
    return lake.bronze.read_lines().select(
        "ingestion_date",
        "run_id",
        parse_object(col("line"), "id string")["id"].alias("id"),
        array_size(field_names(object_shape(col("line")))).alias("field_count"),
        col("line").alias("record"),
    )


def bronze_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and gold from the raw lines of historical runs, and return the published gold rows.

    A malformed line parses to a record with a null id, so its whole run fails the silver gate and is not published.
    """
    lake = _create_lake(spark)
    replay_lines(read_table(spark, data_dir, "bronze_lines"), lake)
    return lake.published_gold()


def screened_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw lines, rebuild historical runs from the rest, and return the published gold rows.

    This recovers the runs that ``bronze_replay`` rejects because of a few invalid lines.
    """
    lake = _create_lake(spark)
    lake.quarantine.screen(read_table(spark, data_dir, "bronze_lines"), lake.bronze)
    replay_lines(lake.bronze.read_lines(), lake)
    return lake.published_gold()


def late_run_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every run without its late records, then ingest them and rebuild only the affected published runs.

    A record is late if it arrived once a later run had started ingesting. One row per run, location and type, with
    the published count before and after the rebuild (0 if absent).
    """
    return simulate_late_records(
        read_table(spark, data_dir, "bronze_records"), _create_lake(spark)
    )


def load_monitoring_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every recorded run with one retry, and return the lake's event log for all attempts.

    One row per event, with its attempt number and the status and id of that attempt's report.
    """
    responses = read_table(spark, data_dir, "api_responses")
    lake = _create_lake(spark)
    run_backlog(RecordedSource(responses), lake, collect_run_ids(responses))
    return lake.feed.timeline().select(
        "run_id", "try_no", "event_no", "event", "record_count", "status", "report_id"
    )


def lake_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every run, archive all but the three latest published runs, and return a storage summary.

    One row per run, with tier ``live``, ``archived`` or ``failed``. Archived runs keep bronze and gold but not silver.
    """
    lake = _create_lake(spark)
    lake.records.append(read_table(spark, data_dir, "bronze_records"))
    catch_up(lake.records.read(), lake)
    apply_retention(lake)
    return summarize_storage_tiers(lake)
