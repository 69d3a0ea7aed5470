"""Trends in stage timings, warnings and record volumes across pipeline runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    try_divide,
    when,
)

from malthouse.functions.clock import hours_between, utc_date
from malthouse.functions.expressions import is_finite
from malthouse.monitoring.run_history import (
    REPORT_ORDER,
    RUN_KEY,
    deduplicate_reports,
    newest_reports,
)
from malthouse.operators.ordered import (
    compute_distribution,
    exact_percentile,
    with_trailing_values,
)
from malthouse.schema import STAGE_TIMINGS, SUCCESS

# The volume baseline is the median of this many preceding successful attempts. Odd, so there is one middle value.
BASELINE_WINDOW_RUNS = 7


def summarize_stage_timings(reports: DataFrame) -> DataFrame:
    """Return the count, mean, exact median, 95th percentile and maximum of the timings per site and stage."""
    attempts = deduplicate_reports(reports, "site_id", "stage_timings_seconds.*")
    timings = attempts.unpivot("site_id", STAGE_TIMINGS, "stage", "seconds").filter(
        is_finite("seconds")
    )
    return (
        compute_distribution(timings, ["site_id", "stage"], "seconds")
        .groupBy("site_id", "stage")
        .agg(
            F.sum("frequency").alias("timings"),
            (F.sum(col("seconds") * col("frequency")) / F.sum("frequency")).alias(
                "mean_seconds"
            ),
            exact_percentile("seconds", 50).alias("p50_seconds"),
            exact_percentile("seconds", 95).alias("p95_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def aggregate_daily_warnings(reports: DataFrame) -> DataFrame:
    """Aggregate the warnings in each run's latest report by day and text. A leading number is the record count."""
    count_pattern = "^([0-9]{1,15}) "
    warnings = newest_reports(reports).select(
        "site_id", "started_at", explode("quality.warnings").alias("warning")
    )
    record_count = coalesce(
        regexp_extract("warning", count_pattern, 1).try_cast("long"), lit(0)
    )
    warning_text = regexp_replace("warning", count_pattern, "")
    return (
        warnings.filter(col("warning").isNotNull())
        .groupBy(
            utc_date("started_at").alias("run_day"), warning_text.alias("warning_text")
        )
        .agg(
            count("*").alias("warnings"),
            count_distinct("site_id").alias("sites"),
            F.sum(record_count).alias("record_count"),
        )
    )


def detect_volume_drops(reports: DataFrame, threshold_percent: int = 80) -> DataFrame:
    """Return successful attempts that fetched under ``threshold_percent`` of the site's baseline (``usual_count``)."""
    successes = reports.filter(
        (col("status") == SUCCESS) & col("raw_record_count").isNotNull()
    )
    deduped = deduplicate_reports(
        successes, *RUN_KEY, "finished_at", "raw_record_count"
    )
    history = with_trailing_values(
        deduped,
        ["site_id"],
        REPORT_ORDER,
        "raw_record_count",
        BASELINE_WINDOW_RUNS,
        "before",
    )
    baseline = when(
        size("before") == BASELINE_WINDOW_RUNS,
        sort_array("before")[BASELINE_WINDOW_RUNS // 2],
    )
    with_baseline = history.select(
        "report_id", *RUN_KEY, "raw_record_count", baseline.alias("usual_count")
    )
    actual, expected = (
        col(name).cast("decimal(20)") for name in ("raw_record_count", "usual_count")
    )
    return with_baseline.filter(actual * 100 < expected * threshold_percent)


def flag_overdue_sites(reports: DataFrame, missed_runs: int = 2) -> DataFrame:
    """Return the hours since each site's last run started, flagged if they exceed ``missed_runs`` run intervals.

    A site that stops running reports no failure, so it can only be detected by inactivity. The run interval is the
    mean time between its runs. The latest start of any attempt is used as the current time, for reproducibility.
    """
    runs = reports.groupBy(*RUN_KEY).agg(F.min("started_at").alias("started_at"))
    active_hours = hours_between(F.min("started_at"), F.max("started_at"))
    sites = runs.groupBy("site_id").agg(
        count("*").alias("runs"),
        F.max("started_at").alias("last_started_at"),
        try_divide(active_hours, count("*") - 1).alias("usual_gap_hours"),
    )
    as_of = reports.agg(F.max("started_at")).scalar()
    is_overdue = coalesce(
        col("silent_hours") > missed_runs * col("usual_gap_hours"), lit(False)
    )
    return sites.withColumn(
        "silent_hours", hours_between("last_started_at", as_of)
    ).withColumn("overdue", is_overdue)
