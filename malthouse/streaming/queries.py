"""Queries that backfill a streaming job from a data directory and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from malthouse.sources.tables import table_path
from malthouse.storage.scratch import scratch_folder
from malthouse.streaming.alerts import FailureWindows, StalledRuns
from malthouse.streaming.job import StreamJob
from malthouse.streaming.layers import GoldStream, SilverStream, QualityMonitor


def _run_stream_job(
    spark: SparkSession, data_dir: str, job_class: type[StreamJob]
) -> DataFrame:
    job = job_class(spark, scratch_folder(spark, "stream"))
    job.backfill(table_path(data_dir, job.TABLE))
    return job.read()


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally clean and deduplicate bronze records into silver.

    Returns one row per run and id, matching the batch build regardless of arrival order.
    """
    return _run_stream_job(spark, data_dir, SilverStream)


def stream_current_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain counts per location and type, moving updated places between groups.

    Each id is counted once, using its record from the latest run that contains it.
    """
    return _run_stream_job(spark, data_dir, GoldStream)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor incoming raw lines for early detection of runs that will fail the quality gate.

    Returns one row per run, with running totals of lines, records and errors.
    """
    return _run_stream_job(spark, data_dir, QualityMonitor)


def stream_failure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the failure rate across all sites in sliding time windows.

    Returns one row per six-hour window, with a one-hour slide. Late events update the windows they belong to.
    """
    return _run_stream_job(spark, data_dir, FailureWindows)


def stream_stalled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert for every run attempt that does not end within ten minutes of starting.

    Returns one row per active alert. An alert is retracted if an end event logged within the timeout arrives late.
    """
    return _run_stream_job(spark, data_dir, StalledRuns)
