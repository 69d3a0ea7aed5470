"""Scheduler entry point: run the load, retry on failure, and write a success marker or failure log."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from malthouse.functions.clock import new_run_id
from malthouse.plans.journal import Listener, RunOutcome, log_as_json
from malthouse.plans.lake import MARKER_FILE, DEFAULT_RUN_NAME, Lake
from malthouse.plans.load import Outcomes, load_runs
from malthouse.sources.paging import PageSource
from malthouse.storage import files

MAX_ATTEMPTS = 2

# Lake-relative path of a run's failure log.
FAILURE_FILE = "monitoring/_failures/{}.log"


@dataclass(frozen=True)
class ScheduledRun:
    """Result of a scheduled run. ``file_name`` is the lake-relative path of its success marker or failure log."""

    run_id: str
    succeeded: bool
    tries: int
    file_name: str


def run_scheduled(
    source: PageSource,
    lake: Lake,
    run_id: str | None = None,
    listener: Listener = log_as_json,
) -> ScheduledRun:
    """Load a single run, even if it already has a success marker. That marker is invalidated when the load starts."""
    run_names = {run_id: run_id} if run_id else {new_run_id(): DEFAULT_RUN_NAME}
    return _run_with_retries(source, lake, run_names, listener)[0]


def run_backlog(
    source: PageSource,
    lake: Lake,
    run_ids: Collection[str],
    listener: Listener = log_as_json,
) -> list[ScheduledRun]:
    """Load a batch of runs, retrying only those that fail."""
    return _run_with_retries(
        source, lake, {run_id: run_id for run_id in run_ids}, listener
    )


def _run_with_retries(
    source: PageSource, lake: Lake, run_names: Mapping[str, str], listener: Listener
) -> list[ScheduledRun]:
    results: dict[str, ScheduledRun] = {}
    pending, attempts = list(run_names), 0
    while pending and attempts < MAX_ATTEMPTS:
        attempts += 1
        for run_id, outcome in _try_load(source, lake, pending, listener).items():
            file_name = _write_outcome_file(lake, run_names[run_id], outcome)
            results[run_id] = ScheduledRun(
                run_id, outcome.error is None, attempts, file_name
            )
        pending = [run_id for run_id in pending if not results[run_id].succeeded]
    return [results[run_id] for run_id in run_names]


def _try_load(
    source: PageSource, lake: Lake, run_ids: list[str], listener: Listener
) -> Outcomes:
    try:
        return load_runs(source, lake, run_ids, listener)
    except Exception as error:
        # Any error, such as a full disk or a lost cluster, counts as a failed attempt for every run in the batch.
        return {run_id: RunOutcome(lake.paths(run_id), error) for run_id in run_ids}


def _write_outcome_file(lake: Lake, run_name: str, outcome: RunOutcome) -> str:
    if outcome.error is None:
        file_name = MARKER_FILE.format(run_name)
        content = outcome.paths.lines()
    else:
        file_name = FAILURE_FILE.format(run_name)
        content = str(outcome.error)
    files.replace_text_atomic(lake.spark, f"{lake.root}/{file_name}", content)
    return file_name
