"""Failure causes and per-site recovery times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    regexp_replace,
    struct,
    substring_index,
    when,
)

from malthouse.functions.clock import seconds_between
from malthouse.monitoring.run_history import REPORT_ORDER, RUN_KEY, deduplicate_reports
from malthouse.operators.joins import lookup_join
from malthouse.operators.ordered import running_total
from malthouse.schema import FAILED, STAGE_TIMINGS, SUCCESS


def summarize_failure_causes(reports: DataFrame) -> DataFrame:
    """Group failed attempts by completed stage count, error type and message with numbers masked.

    A failure counts as ``cured`` if the same run succeeded later.
    """
    timings = array(*(col("stage_timings_seconds")[stage] for stage in STAGE_TIMINGS))
    first_line = substring_index(coalesce("error.message", lit("")), "\n", 1)
    failures = deduplicate_reports(
        reports.filter(col("status") == FAILED),
        *RUN_KEY,
        "finished_at",
        array_size(array_compact(timings)).alias("stages_done"),
        coalesce("error.type", lit("")).alias("error_type"),
        regexp_replace(first_line, "[0-9]+", "#").alias("message_pattern"),
    )
    runs_with_failures = (
        reports.groupBy(*RUN_KEY)
        .agg(
            F.max(when(col("status") == SUCCESS, col("finished_at"))).alias(
                "succeeded_at"
            ),
            bool_or(col("status") == FAILED).alias("has_failed"),
        )
        .filter("has_failed")
    )
    return (
        lookup_join(failures, runs_with_failures, RUN_KEY, spread="report_id")
        .groupBy("stages_done", "error_type", "message_pattern")
        .agg(
            count("*").alias("failures"),
            count_distinct("site_id").alias("sites"),
            count_if(col("succeeded_at") > col("finished_at")).alias("cured"),
            F.max("finished_at").alias("last_failed_at"),
        )
    )


def detect_incidents(reports: DataFrame) -> DataFrame:
    """Group each site's consecutive failed attempts into incidents, with the recovery time if a success followed."""
    is_failed = col("status") == FAILED
    attempts = deduplicate_reports(
        reports.filter(col("status").isin(SUCCESS, FAILED)),
        *RUN_KEY,
        "status",
        "finished_at",
    )
    # Gaps and islands: consecutive failures and the success that ends them share the same count of prior successes.
    success_flag = (~is_failed).cast("int")
    with_success_count = running_total(
        attempts, ["site_id"], REPORT_ORDER, success_flag
    )
    streaks = with_success_count.groupBy(
        "site_id", col("running_total") - success_flag
    ).agg(
        F.min(struct(*REPORT_ORDER)).alias("first"),
        count_if(is_failed).alias("failures"),
        count_distinct(when(is_failed, col("run_id"))).alias("runs"),
        F.max(when(~is_failed, col("finished_at"))).alias("recovered_at"),
    )
    return streaks.filter(col("failures") > 0).select(
        "site_id",
        col("first.report_id").alias("first_report_id"),
        col("first.finished_at").alias("opened_at"),
        "failures",
        "runs",
        "recovered_at",
        seconds_between("first.finished_at", "recovered_at").alias("recovery_seconds"),
    )
