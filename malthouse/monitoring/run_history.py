"""Track each run's current status, as determined by its latest report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    max_by,
)

from malthouse.functions.clock import hours_between, ingestion_date, run_id_at
from malthouse.operators.frames import first_per_key
from malthouse.operators.joins import lookup_join
from malthouse.schema import SUCCESS
from malthouse.sources.tables import TABLE_SCHEMAS
from malthouse.storage.keyed_table import KeyedTable
from malthouse.storage.scratch import checkpoint

# Composite key, because run ids are not unique across sites.
RUN_KEY = ("site_id", "run_id")
# Sort key that orders reports chronologically.
REPORT_ORDER = ("finished_at", "report_id")


def deduplicate_reports(reports: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``report_id`` and ``columns``, dropping duplicate deliveries of the same report."""
    return reports.select("report_id", *columns).distinct()


def newest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each run."""
    return first_per_key(reports, RUN_KEY, [desc(name) for name in REPORT_ORDER])


class RunHistory:
    """A persisted table of each run's full latest report and its report count (``reports``).

    A ledger of report ids keeps the count correct when a report is redelivered. Merges are idempotent, and
    batches may be merged in any order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        ledger_schema = "report_id bigint, site_id bigint, run_id string"
        self._ledger = KeyedTable(
            spark, f"{path}/ledger", ledger_schema, lambda entries: entries.distinct()
        )
        self._newest = KeyedTable(
            spark, f"{path}/newest", TABLE_SCHEMAS["run_reports"], newest_reports
        )

    def merge(self, reports: DataFrame) -> None:
        """Upsert a batch of reports."""
        self._ledger.merge(reports)
        self._newest.merge(reports)

    def read(self) -> DataFrame:
        """Return each stored run with its report count and all fields of its latest report."""
        report_counts = (
            self._ledger.read().groupBy(*RUN_KEY).agg(count("*").alias("reports"))
        )
        return self._newest.read().join(report_counts, list(RUN_KEY))

    def summary(self) -> DataFrame:
        """Return a flattened summary of the stored runs."""
        return self.read().select(
            *RUN_KEY,
            "reports",
            "report_id",
            "status",
            "finished_at",
            "duration_seconds",
            "raw_record_count",
            col("quality.silver.row_count").alias("silver_rows"),
            col("quality.gold.row_count").alias("gold_rows"),
            coalesce(array_size("quality.warnings"), lit(0)).alias("warnings_count"),
            col("error.type").alias("error_type"),
        )


def get_latest_successful_runs(reports: DataFrame) -> DataFrame:
    """Return each site's latest successful run, the number of newer runs, and its age in hours.

    Age is measured at the latest ``finished_at`` across all reports, so the result depends only on the data.
    """
    runs = checkpoint(newest_reports(reports).select(*RUN_KEY, "status", "finished_at"))
    last_success = runs.filter(col("status") == SUCCESS).groupBy("site_id")
    last_success = last_success.agg(
        F.max("run_id").alias("good_run_id"),
        max_by("finished_at", "run_id").alias("good_at"),
    )
    is_newer = coalesce(col("run_id") > col("good_run_id"), lit(True))
    sites = (
        lookup_join(runs, last_success, ["site_id"], spread="run_id")
        .groupBy("site_id", "good_run_id", "good_at")
        .agg(
            F.max("run_id").alias("latest_run_id"),
            count_if(is_newer).alias("behind_runs"),
        )
    )
    age_hours = hours_between("good_at", runs.agg(F.max("finished_at")).scalar())
    return sites.select(
        "site_id",
        "latest_run_id",
        "good_run_id",
        "behind_runs",
        age_hours.alias("age_hours"),
    )


def classify_run_id_origins(reports: DataFrame) -> DataFrame:
    """Derive a run id from each report's start time and flag reports recorded under a different id or date."""
    attempts = deduplicate_reports(
        reports, *RUN_KEY, run_id_at("started_at").alias("fresh_run_id")
    )
    return attempts.withColumns(
        {
            "ingestion_date": ingestion_date("run_id"),
            "reused_id": col("run_id") != col("fresh_run_id"),
            "other_day": ingestion_date("run_id") != ingestion_date("fresh_run_id"),
        }
    )
