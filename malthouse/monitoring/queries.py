"""Monitoring queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from malthouse.monitoring import failures, logs, trends
from malthouse.monitoring.run_history import (
    RunHistory,
    get_latest_successful_runs,
    classify_run_id_origins,
)
from malthouse.monitoring.service import summarize_feed_health
from malthouse.sources.deliveries import split_by_arrival
from malthouse.sources.tables import read_table
from malthouse.storage.scratch import scratch_folder


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert reports in batches into a table of each run's latest report, and return its summary.

    Returns one row per site and run. A failed rerun supersedes a success, and duplicate reports count once.
    """
    history = RunHistory(spark, scratch_folder(spark, "run-history"))
    for batch in split_by_arrival(
        read_table(spark, data_dir, "run_reports"), "finished_at", parts=2
    ):
        history.merge(batch)
    return history.summary()


def latest_successful_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's latest successful run, which consumers should read, and its staleness.

    Returns one row per site. A run is successful only if its latest report is a success.
    """
    return get_latest_successful_runs(read_table(spark, data_dir, "run_reports"))


def run_id_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify attempts as new runs or as reruns recorded under an earlier id or date.

    Returns one row per report, with the run id derived from its start time.
    """
    return classify_run_id_origins(read_table(spark, data_dir, "run_reports"))


def stage_timing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each site's typical, tail and maximum stage durations.

    Returns one row per site and stage, over attempts that completed the stage. Percentiles are not interpolated.
    """
    return trends.summarize_stage_timings(read_table(spark, data_dir, "run_reports"))


def warning_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate data quality warnings across all sites by day.

    Returns one row per UTC day and warning type. Only the latest report of each run is counted.
    """
    return trends.aggregate_daily_warnings(read_table(spark, data_dir, "run_reports"))


def volume_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that passed every quality check but fetched far fewer records than usual.

    Returns one row per successful attempt below 80% of the median of its site's previous seven successes.
    """
    return trends.detect_volume_drops(read_table(spark, data_dir, "run_reports"))


def overdue_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time since each site's last run and whether the site is overdue.

    Returns one row per site. A site is overdue after more than twice its typical run interval, which is
    undefined for a site with only one run.
    """
    return trends.flag_overdue_sites(read_table(spark, data_dir, "run_reports"))


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed attempts by completed stage count and error, and count those resolved by a retry.

    Messages are grouped by their first line, with every number masked as ``#``.
    """
    return failures.summarize_failure_causes(read_table(spark, data_dir, "run_reports"))


def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each site's consecutive failed attempts into incidents, with the time to recovery.

    Returns one row per incident. The recovery time is null until a successful attempt ends the incident.
    """
    return failures.detect_incidents(read_table(spark, data_dir, "run_reports"))


def attempts_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct every run's attempts from log events, including killed attempts that wrote no report.

    Returns one row per start event. An attempt whose last event is not terminal is ``UNFINISHED``.
    """
    return logs.build_attempts_from_events(read_table(spark, data_dir, "log_events"))


def report_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reports with log events to detect missing reports, missing events and killed attempts.

    Returns one row per mismatched run, with report counts by status and start and terminal event counts.
    """
    return logs.find_report_log_mismatches(
        read_table(spark, data_dir, "run_reports"),
        read_table(spark, data_dir, "log_events"),
    )


def api_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the listing API's retries, timeouts, throttling, errors and latency per run and feed.

    All requests are counted, including those past a feed's last page. Latency covers only requests with a response.
    """
    return summarize_feed_health(read_table(spark, data_dir, "api_responses"))
