"""Streaming alerts based on log events from all sites."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lit,
    pmod,
    try_divide,
    unix_micros,
    window,
)

from malthouse.functions.clock import MICROS_PER_SECOND
from malthouse.monitoring.logs import LIFECYCLE_EVENTS
from malthouse.monitoring.run_history import RUN_KEY
from malthouse.operators.frames import first_per_key
from malthouse.operators.joins import lookup_join
from malthouse.schema import Event
from malthouse.storage.keyed_table import KeyedTable
from malthouse.streaming.job import StreamJob

_SLOT_KEY = (*RUN_KEY, "slot")
_ALERT_COLUMNS = ("event_id", *RUN_KEY, "started_at")


class FailureWindows(StreamJob):
    """Counts started, finished and failed run attempts in six-hour windows that slide every hour.

    By default, late events always update their windows, which requires keeping every start and end event id in
    state. ``max_lateness``, such as ``"3 days"``, sets a watermark that evicts older ids and drops older events.
    """

    TABLE = "log_events"
    SCHEMA = "window_start timestamp, started bigint, finished bigint, failed bigint, failure_rate double"

    def __init__(
        self, spark: SparkSession, root: str, max_lateness: str | None = None
    ) -> None:
        super().__init__(spark, root)
        self._max_lateness = max_lateness
        self._windows = KeyedTable(
            spark, f"{root}/windows", self.SCHEMA, _get_latest_windows
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        event = col("event")
        events = stream.filter(event.isin(*LIFECYCLE_EVENTS)).select(
            "event_id", "event", "logged_at"
        )
        if self._max_lateness:
            events = events.withWatermark("logged_at", self._max_lateness)
        windows = (
            events.dropDuplicates(["event_id", "logged_at"])
            .groupBy(window("logged_at", "6 hours", "1 hour"))
            .agg(
                count_if(event == Event.STARTED).alias("started"),
                count_if(event == Event.FINISHED).alias("finished"),
                count_if(event == Event.FAILED).alias("failed"),
            )
        )
        rate = try_divide("failed", col("finished") + col("failed")).alias(
            "failure_rate"
        )
        return windows.select(
            col("window.start").alias("window_start"),
            "started",
            "finished",
            "failed",
            rate,
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self._windows.merge(batch)

    def read(self) -> DataFrame:
        return self._windows.read()


def _get_latest_windows(windows: DataFrame) -> DataFrame:
    # Counts only increase, so the row with the highest total is the latest for its window.
    event_count = col("started") + col("finished") + col("failed")
    return first_per_key(windows, ["window_start"], [event_count.desc()])


class StalledRuns(StreamJob):
    """Alerts on start events that have no end event for the same run within ``timeout_minutes``.

    A stream-stream join would require a watermark and therefore drop late events. Instead, end events are
    bucketed into time slots as long as the timeout. A start only needs the last end in its own slot and the
    first end in the next slot, so starts and ends are never joined pairwise, and each micro-batch reads
    and evaluates only the slots that its events affect.
    """

    TABLE = "log_events"

    def __init__(
        self, spark: SparkSession, root: str, timeout_minutes: int = 10
    ) -> None:
        super().__init__(spark, root)
        self._patience = timeout_minutes * 60 * MICROS_PER_SECOND
        slot_schema = "site_id bigint, run_id string, slot bigint"
        ends_schema = f"{slot_schema}, last_within bigint, first_after bigint"
        alerts_schema = (
            f"event_id bigint, {slot_schema}, started_at timestamp, ended boolean"
        )
        self._ends = KeyedTable(
            spark, f"{root}/ends", ends_schema, _aggregate_end_bounds, sliced_by="slot"
        )
        self._alerts = KeyedTable(
            spark,
            f"{root}/alerts",
            alerts_schema,
            _merge_alert_retractions,
            sliced_by="slot",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        event_micros = unix_micros("logged_at")
        slot = event_micros - pmod(event_micros, lit(self._patience))
        events = stream.filter(col("event").isin(*LIFECYCLE_EVENTS))
        return events.select(
            "event_id", *RUN_KEY, "event", "logged_at", slot.alias("slot")
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        is_start = col("event") == Event.STARTED
        new_ends = self._by_slot(batch.filter(~is_start))
        self._ends.merge(new_ends)

        new_starts = batch.filter(is_start).withColumns(
            {"started_at": col("logged_at"), "is_new": lit(True)}
        )
        open_alerts = self._standing(new_ends.select(*_SLOT_KEY)).withColumn(
            "is_new", lit(False)
        )
        starts = open_alerts.unionByName(new_starts, allowMissingColumns=True).select(
            *_ALERT_COLUMNS, "slot", "is_new"
        )
        ends = self._ends.read(starts.select(*_SLOT_KEY))
        evaluated = lookup_join(starts, ends, _SLOT_KEY, spread="event_id").withColumn(
            "ended", self._has_ended()
        )
        # Raise alerts for new starts with no matching end, and retract open alerts that now have one.
        self._alerts.merge(evaluated.filter(col("is_new") != col("ended")))

    def read(self, now: datetime | None = None) -> DataFrame:
        """Return the open alerts. If ``now`` is given, exclude starts that have not yet timed out."""
        alerts = self._standing().select(*_ALERT_COLUMNS)
        if now is None:
            return alerts
        return alerts.filter(
            unix_micros("started_at") + self._patience < unix_micros(lit(now))
        )

    def _standing(self, slots: DataFrame | None = None) -> DataFrame:
        return self._alerts.read(slots).filter(~col("ended"))

    def _by_slot(self, ends: DataFrame) -> DataFrame:
        end_micros = unix_micros("logged_at")
        current_slot = ends.select(*_SLOT_KEY, end_micros.alias("last_within"))
        previous_slot = ends.select(
            *RUN_KEY,
            (col("slot") - self._patience).alias("slot"),
            end_micros.alias("first_after"),
        )
        return current_slot.unionByName(previous_slot, allowMissingColumns=True)

    def _has_ended(self) -> Column:
        start_micros = unix_micros("started_at")
        ended_in_time = (col("last_within") >= start_micros) | (
            col("first_after") <= start_micros + self._patience
        )
        return coalesce(ended_in_time, lit(False))


def _aggregate_end_bounds(ends: DataFrame) -> DataFrame:
    slots = ends.groupBy(*_SLOT_KEY)
    return slots.agg(
        F.max("last_within").alias("last_within"),
        F.min("first_after").alias("first_after"),
    )


def _merge_alert_retractions(alerts: DataFrame) -> DataFrame:
    return first_per_key(alerts, ["event_id"], [desc("ended")])
