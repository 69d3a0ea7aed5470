"""Run tracking for a load: active runs, log events and run reports."""

import json
import logging
import time
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import Any

from malthouse.monitoring.feed import generate_id
from malthouse.monitoring.logs import LIFECYCLE_EVENTS
from malthouse.plans.lake import Lake, RunPaths
from malthouse.schema import FAILED, RUNNING, STAGE_TIMINGS, SUCCESS, Event

# Receives every event of a load as a dict of ``timestamp``, ``event``, ``run_id`` and the event's details.
Listener = Callable[[dict[str, Any]], None]

# The completion event of each timed stage, mapped to its timing key in the run report.
_STAGE_EVENTS = (
    Event.FETCHED,
    Event.BRONZE_WRITTEN,
    Event.CHECKED,
    Event.SILVER_WRITTEN,
    Event.GOLD_WRITTEN,
)
_EVENT_TO_TIMING = dict(zip(_STAGE_EVENTS, STAGE_TIMINGS))


def log_as_json(event: dict[str, Any]) -> None:
    """Log an event as one line of JSON to the ``malthouse`` logger. This is the default listener."""
    logging.getLogger("malthouse").info("%s", json.dumps(event))


@dataclass(frozen=True)
class RunOutcome:
    """The result of loading a run. ``error`` is None on success."""

    paths: RunPaths
    error: Exception | None = None


class Journal:
    """Tracks runs through a load. Runs that are loaded together share their start time and stage timings.

    Used as a context manager, it marks all active runs as failed if an ``Exception`` is raised. Each attempt's
    start is flushed to the lake's monitoring tables immediately, so that killed attempts still appear there.
    Everything else is flushed when the attempt ends.
    """

    def __init__(
        self, lake: Lake, run_ids: Collection[str], listener: Listener
    ) -> None:
        self.outcomes: dict[str, RunOutcome] = {}
        self.paths: dict[str, RunPaths] = {}
        self._lake = lake
        self._listener = listener
        self._reports: dict[str, dict[str, Any]] = dict.fromkeys(sorted(run_ids))
        self._on_success: dict[str, dict[str, Any]] = {}
        self._last_logged = datetime.now(UTC)
        self._clock = time.monotonic()
        self._seconds: Counter[str] = Counter()
        self._stage: str | None = None

    def __enter__(self) -> "Journal":
        started_at = self._last_logged.isoformat()
        for run_id in self.active:
            build_number = self._lake.report(run_id).get("build", 0) + 1
            paths = self.paths[run_id] = self._lake.paths(run_id, build_number)
            self._reports[run_id] = {
                "report_id": generate_id(),
                "run_id": run_id,
                "build": build_number,
                "status": RUNNING,
                "started_at": started_at,
                "stage_timings_seconds": {},
                "artifacts": {
                    "bronze_path": paths.bronze,
                    "silver_path": paths.silver,
                    "gold_path": paths.gold,
                },
            }
            self._lake.write_report(self._reports[run_id])
            self._emit(Event.STARTED, run_id)
        return self

    def __exit__(
        self, kind: type | None, error: BaseException | None, traceback: object
    ) -> None:
        if isinstance(error, Exception):
            for run_id in self.active:
                self.fail(run_id, self._stage, error)
        self._lake.feed.flush()

    @property
    def active(self) -> list[str]:
        """The ids of the runs that have neither failed nor been published."""
        return [run_id for run_id in self._reports if run_id not in self.outcomes]

    @contextmanager
    def stage(self, name: str, event: str) -> Iterator[None]:
        """Attribute failures in this block to stage ``name``, and add its duration to the timing for ``event``."""
        self._stage, start_time = name, time.monotonic()
        yield
        self._seconds[event] += time.monotonic() - start_time

    def keep_timing(self, event: str, run_id: str) -> float:
        """Record the accumulated duration for ``event`` in the run's report, and return it in seconds."""
        seconds = self._reports[run_id]["stage_timings_seconds"][
            _EVENT_TO_TIMING[event]
        ] = round(self._seconds[event], 3)
        return seconds

    def stage_done(self, event: str, run_id: str, **details: Any) -> None:
        """Record a stage's duration for a run and emit its completion event."""
        self._emit(
            event, run_id, duration_seconds=self.keep_timing(event, run_id), **details
        )

    def keep_for_success(self, run_id: str, **fields: Any) -> None:
        """Store fields to add to the run's report if the run is published."""
        self._on_success[run_id] = fields

    def publish(self, run_id: str) -> None:
        """Mark a run as successful, making it visible to readers."""
        fields = self._on_success[run_id]
        details = self._close(run_id, None, status=SUCCESS, **fields)
        self._emit(
            Event.FINISHED,
            run_id,
            status=SUCCESS,
            warnings_count=len(fields["quality"]["warnings"]),
            **details
        )

    def fail(self, run_id: str, stage: str | None, error: Exception) -> None:
        """Mark a run as failed and exclude it from the rest of the load."""
        error_type = type(error).__name__
        message = str(error)
        error_info = {"type": error_type, "message": message}
        details = self._close(
            run_id, error, status=FAILED, failed_stage=stage, error=error_info
        )
        self._emit(
            Event.FAILED,
            run_id,
            error_type=error_type,
            error_message=message,
            **details
        )

    def _close(
        self, run_id: str, cause: Exception | None, **fields: Any
    ) -> dict[str, Any]:
        seconds = round(time.monotonic() - self._clock, 3)
        paths = self.paths[run_id]
        report = self._reports[run_id] | {
            "finished_at": datetime.now(UTC).isoformat(),
            "duration_seconds": seconds,
        }
        self._lake.write_report(report | fields)
        self._lake.feed.add_report(report | fields)
        self.outcomes[run_id] = RunOutcome(paths, cause)
        return {"duration_seconds": seconds, "monitoring_path": paths.monitoring}

    def _emit(self, event: str, run_id: str, **details: Any) -> None:
        # Timestamps order the events, so keep them strictly increasing even if the clock is coarse or is set back.
        self._last_logged = max(
            datetime.now(UTC), self._last_logged + timedelta(microseconds=1)
        )
        details["report_id"] = self._reports[run_id]["report_id"]
        self._lake.feed.add_event(self._last_logged, event, run_id, details)
        if event in LIFECYCLE_EVENTS:
            self._lake.feed.flush()
        self._listener(
            {
                "timestamp": self._last_logged.isoformat(),
                "event": event,
                "run_id": run_id,
            }
            | details
        )
