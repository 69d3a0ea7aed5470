"""Run id and UTC date helpers, all independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    regexp_replace,
    substring,
    timestamp_add,
    unix_micros,
)

# A run id is the UTC start time of the run's first attempt, e.g. 20260321T123045Z. Its prefix is the date.
RUN_ID_FORMAT = "%Y%m%dT%H%M%SZ"
DATE_LENGTH = 8

MICROS_PER_SECOND = 1_000_000


def new_run_id(start_time: datetime | None = None) -> str:
    """Return the id of a run starting at ``start_time``, which defaults to now."""
    return (start_time or datetime.now(UTC)).astimezone(UTC).strftime(RUN_ID_FORMAT)


def _to_utc_timestamp_ntz(instant: Column | str) -> Column:
    return timestamp_add(
        "MICROSECOND", unix_micros(instant), expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_timestamp_ntz(instant).cast("date")


def run_id_at(instant: Column | str) -> Column:
    """Format a timestamp as a run id.

    Avoids ``date_format``, which converts through the session time zone and shifts times that fall in a DST gap.
    """
    return regexp_replace(
        _to_utc_timestamp_ntz(instant).cast("string"),
        r"(\d+)-(\d+)-(\d+) (\d+):(\d+):(\d+).*",
        "$1$2$3T$4$5$6Z",
    )


def ingestion_date(run_id: Column | str) -> Column:
    """Extract the date part of a run id."""
    return substring(run_id, 1, DATE_LENGTH)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the time from ``start`` to ``end`` in fractional hours."""
    return seconds_between(start, end) / 3600
