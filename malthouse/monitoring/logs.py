"""Reconstruct attempts from log events, including attempts killed before they could write a report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    from_json,
    max_by,
    min_by,
    struct,
    when,
)

from malthouse.functions.json_text import is_object
from malthouse.monitoring.run_history import RUN_KEY, deduplicate_reports
from malthouse.operators.ordered import number_rows, running_total
from malthouse.schema import FAILED, SUCCESS, Event

# Events that mark the start or end of an attempt.
LIFECYCLE_EVENTS = (Event.STARTED, Event.FINISHED, Event.FAILED)
_EVENT_ORDER = ("logged_at", "event_id")


def _assign_attempt_numbers(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate events and add ``try_no`` and the fetch ``record_count``, dropping any before a run's first start."""
    event = col("event")
    details = from_json("details", "record_count bigint")
    record_count = when(
        (event == Event.FETCHED) & is_object(col("details")), details["record_count"]
    )
    deduplicated = events.select(
        *RUN_KEY,
        *_EVENT_ORDER,
        "event",
        record_count.alias("record_count"),
        *extra_columns
    ).distinct()
    numbered = running_total(
        deduplicated, RUN_KEY, _EVENT_ORDER, (event == Event.STARTED).cast("int")
    )
    attempt_events = numbered.withColumn(
        "try_no", col("running_total").cast("int")
    ).filter(col("try_no") > 0)
    return attempt_events.drop("running_total", "group_total")


def number_events(events: DataFrame) -> DataFrame:
    """Number events with a one-based ``try_no`` within the run and ``event_no`` within the attempt."""
    numbered = number_rows(
        _assign_attempt_numbers(events, "details"),
        [*RUN_KEY, "try_no"],
        _EVENT_ORDER,
        "event_no",
    )
    return numbered.withColumn("event_no", col("event_no").cast("int"))


def build_attempts_from_events(events: DataFrame) -> DataFrame:
    """Aggregate events into one row per attempt. An attempt spans from one start event of a run to the next."""
    is_fetch = col("event") == Event.FETCHED
    sort_key = struct(*_EVENT_ORDER)
    attempts = (
        _assign_attempt_numbers(events)
        .groupBy(*RUN_KEY, "try_no")
        .agg(
            F.min("logged_at").alias("started_at"),
            count("*").alias("event_count"),
            max_by("event", sort_key).alias("last_event"),
            min_by("record_count", when(is_fetch, sort_key)).alias("record_count"),
        )
    )
    last_event = col("last_event")
    outcome = (
        when(last_event == Event.FINISHED, SUCCESS)
        .when(last_event == Event.FAILED, FAILED)
        .otherwise("UNFINISHED")
    )
    return attempts.select(
        *RUN_KEY,
        "try_no",
        "started_at",
        "event_count",
        "last_event",
        outcome.alias("outcome"),
        "record_count"
    )


def find_report_log_mismatches(reports: DataFrame, events: DataFrame) -> DataFrame:
    """Return runs whose terminal event counts do not match their report counts or start event count."""
    status, event = col("status"), col("event")
    distinct_reports = deduplicate_reports(reports, *RUN_KEY, "status")
    lifecycle_events = (
        events.filter(event.isin(*LIFECYCLE_EVENTS))
        .select("event_id", *RUN_KEY, "event")
        .distinct()
    )
    counts_by_run = (
        distinct_reports.unionByName(lifecycle_events, allowMissingColumns=True)
        .groupBy(*RUN_KEY)
        .agg(
            count_if(status == SUCCESS).alias("success_reports"),
            count_if(status == FAILED).alias("failed_reports"),
            count_if(event == Event.STARTED).alias("started_events"),
            count_if(event == Event.FINISHED).alias("finished_events"),
            count_if(event == Event.FAILED).alias("failed_events"),
        )
    )
    return counts_by_run.filter(
        (col("success_reports") != col("finished_events"))
        | (col("failed_reports") != col("failed_events"))
        | (col("started_events") != col("finished_events") + col("failed_events"))
    )
