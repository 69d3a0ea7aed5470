"""Input table schemas and readers. Each table is a ``<table>.parquet`` file or folder in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from malthouse.schema import STAGE_TIMINGS, TEXT_FIELDS

RESPONSE_SCHEMA = (
    "feed_id bigint, run_id string, page int, attempt int, requested_at timestamp, elapsed_ms int, "
    "http_status int, body string"
)
GOLD_SCHEMA = "run_id string, country string, state string, city string, brewery_type string, brewery_count bigint"
REPORT_SCHEMA = f"""
    run_id string, status string, started_at timestamp, finished_at timestamp, duration_seconds double,
    stage_timings_seconds struct<{", ".join(f"{stage}: double" for stage in STAGE_TIMINGS)}>,
    artifacts struct<bronze_path: string, silver_path: string, gold_path: string>,
    raw_record_count bigint,
    quality struct<
        silver: struct<
            row_count: bigint, null_id_count: bigint, null_name_count: bigint, null_country_count: bigint,
            null_brewery_type_count: bigint, records_without_location_count: bigint, duplicate_ids_removed: bigint>,
        gold: struct<
            row_count: bigint, aggregated_brewery_count: bigint, brewery_type_count: bigint, location_count: bigint>,
        warnings: array<string>>,
    error struct<type: string, message: string>
"""

TABLE_SCHEMAS = {
    # Recorded listing API responses, one row per request.
    "api_responses": RESPONSE_SCHEMA,
    # Raw lines from bronze files, ordered by line_seq.
    "bronze_lines": "line_seq bigint, run_id string, line string",
    # Ingested records, parsed but not cleaned, ordered by ingest_seq.
    "bronze_records": (
        "ingest_seq bigint, run_id string, landed_at timestamp, "
        f"{', '.join(f'{name} string' for name in TEXT_FIELDS)}, is_closed boolean"
    ),
    # Gold counts from previous runs.
    "gold_archive": GOLD_SCHEMA,
    # Dashboard page views. This table and the next two have at-least-once delivery, so may contain duplicates.
    "dashboard_requests": "request_id bigint, requested_at timestamp, country string",
    # The report for each run attempt, collected from all sites that run the pipeline.
    "run_reports": f"report_id bigint, site_id bigint, {REPORT_SCHEMA}",
    # Structured log events for the same run attempts.
    "log_events": (
        "event_id bigint, site_id bigint, run_id string, event string, logged_at timestamp, "
        "received_at timestamp, details string"
    ),
}
_JSON_TABLES = ("api_responses", "bronze_lines")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
    # Repartition single-file inputs: JSON compresses so well that one row group can take minutes to parse.
    if name in _JSON_TABLES and len(df.inputFiles()) == 1:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df
