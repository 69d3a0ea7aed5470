"""The load pipeline: fetch the listing, land it in bronze, then build, validate and publish silver and gold.

Multiple runs are batched into the same Spark jobs. Each quality gate returns one result row per run and only
passing runs continue, so a failed run never blocks the others.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import struct

from malthouse.errors import FetchError, QualityError
from malthouse.functions.clock import new_run_id
from malthouse.layers.bronze import count_line_records, parse_lines
from malthouse.layers.gates import GOLD_GATE, PAYLOAD_GATE, SILVER_GATE
from malthouse.layers.gold import GoldStore, to_gold
from malthouse.layers.metrics import (
    GOLD_METRICS,
    SILVER_METRICS,
    count_sources,
    measure_gold,
    measure_silver,
    tally_silver,
)
from malthouse.layers.silver import SilverStore, to_silver
from malthouse.operators.frames import literal_frame
from malthouse.operators.runs import filter_runs
from malthouse.plans.journal import Journal, Listener, RunOutcome, log_as_json
from malthouse.plans.lake import Lake, RunPaths
from malthouse.schema import Event
from malthouse.session import default_settings
from malthouse.sources.paging import Listing, PageSource
from malthouse.storage.scratch import checkpoint

Outcomes = dict[str, RunOutcome]


def run_load(
    source: PageSource,
    lake: Lake,
    run_id: str | None = None,
    listener: Listener = log_as_json,
) -> RunPaths:
    """Load a single run, whose id defaults to the current timestamp. Failures are reported, then raised."""
    run_id = run_id or new_run_id()
    outcome = load_runs(source, lake, [run_id], listener)[run_id]
    if outcome.error:
        raise outcome.error
    return outcome.paths


def load_runs(
    source: PageSource,
    lake: Lake,
    run_ids: Collection[str],
    listener: Listener = log_as_json,
) -> Outcomes:
    """Load a batch of runs and return the outcome of each."""
    with Journal(lake, run_ids, listener) as journal:
        with journal.stage("fetch", Event.FETCHED):
            listing = Listing.index(source.responses(journal.active), source.options)
            record_counts, errors = _validate_payloads(listing, journal.active)
        for run_id, error in errors.items():
            if fetched := isinstance(error, QualityError):
                journal.keep_timing(Event.FETCHED, run_id)
            journal.fail(run_id, "payload" if fetched else "fetch", error)
        for run_id, record_count in record_counts.items():
            journal.stage_done(Event.FETCHED, run_id, record_count=record_count)

        if journal.active:
            with journal.stage("bronze", Event.BRONZE_WRITTEN):
                lake.bronze.land(listing.bodies(record_counts), record_counts)
            for run_id in journal.active:
                journal.stage_done(
                    Event.BRONZE_WRITTEN,
                    run_id,
                    bronze_path=journal.paths[run_id].bronze,
                )

            _build_and_publish(
                lake.bronze.read_landed(journal.active), record_counts, lake, journal
            )
    return journal.outcomes


def land_runs(
    source: PageSource, lake: Lake, run_ids: Collection[str]
) -> dict[str, Exception]:
    """Fetch runs and write them to bronze only. Return the error for each run that was not written."""
    listing = Listing.index(source.responses(run_ids), source.options)
    record_counts, errors = _validate_payloads(listing, run_ids)
    if record_counts:
        lake.bronze.land(listing.bodies(record_counts), record_counts)
    return errors


def build_layers(
    records: DataFrame,
    lake: Lake,
    run_ids: Collection[str],
    listener: Listener = log_as_json,
) -> Outcomes:
    """Build silver and gold for the given runs from bronze records, superseding their previous builds."""
    counts = _count_records_by_run(filter_runs(records, run_ids))
    return _build(
        records, {run_id: counts.get(run_id, 0) for run_id in run_ids}, lake, listener
    )


def catch_up(
    records: DataFrame, lake: Lake, listener: Listener = log_as_json
) -> Outcomes:
    """Build unpublished runs (e.g. after an interruption) and rebuild published runs with late-arriving records."""
    published_counts = {
        run_id: run.raw_record_count for run_id, run in lake.published().items()
    }
    pending = {
        run_id: n
        for run_id, n in _count_records_by_run(records).items()
        if published_counts.get(run_id) != n
    }
    return _build(records, pending, lake, listener)


def rebuild_runs_with_late_records(
    records: DataFrame, lake: Lake, listener: Listener = log_as_json
) -> Outcomes:
    """Rebuild only the published runs with late-arriving records. Failed runs are not retried."""
    return catch_up(filter_runs(records, lake.published()), lake, listener)


def replay_lines(
    lines: DataFrame, lake: Lake, listener: Listener = log_as_json
) -> Outcomes:
    """Rebuild silver and gold from raw bronze lines, without fetching again."""
    records = parse_lines(lines).withColumn("ingest_seq", struct("line_seq", "item_no"))
    return _build(records, dict(count_line_records(lines).collect()), lake, listener)


def _validate_payloads(
    listing: Listing, run_ids: Collection[str]
) -> tuple[dict[str, int], dict[str, Exception]]:
    """Return record counts for the runs with valid payloads, and errors for the rest."""
    results = PAYLOAD_GATE.verdicts(listing.payloads())
    record_counts, errors = {}, {}
    for run_id in run_ids:
        result = results.get(run_id)
        if result is None:
            errors[run_id] = FetchError("The source has no responses for this run.")
        elif gap := result.unanswered:
            max_tries = listing.options.max_tries
            errors[run_id] = FetchError(
                f"Page {gap.page} of feed {gap.feed_id} gave no answer in {max_tries} tries."
            )
        elif not result.passed:
            errors[run_id] = QualityError(result.error_message)
        else:
            record_counts[run_id] = result.record_count
    return record_counts, errors


def _count_records_by_run(records: DataFrame) -> dict[str, int]:
    """Count records per run. For a ``RecordStore``, Parquet aggregate pushdown avoids scanning any rows."""
    with default_settings(
        records.sparkSession, {"spark.sql.parquet.aggregatePushdown": "true"}
    ):
        return dict(count_sources(records).collect())


def _build(
    records: DataFrame, record_counts: Mapping[str, int], lake: Lake, listener: Listener
) -> Outcomes:
    with Journal(lake, record_counts, listener) as journal:
        if journal.active:
            _build_and_publish(
                filter_runs(records, journal.active), record_counts, lake, journal
            )
    return journal.outcomes


def _build_and_publish(
    records: DataFrame, record_counts: Mapping[str, int], lake: Lake, journal: Journal
) -> None:
    """Build silver and gold for the active runs using write-audit-publish.

    Each layer is written once to a staging directory and validated there. Only runs that pass both quality gates
    are moved into the lake. Silver has many files, so a single scan feeds both its gate and the gold aggregation.
    """
    with lake.own_folders.staging() as staging:
        silver = SilverStore(lake.spark, f"{staging}/silver")
        gold = GoldStore(lake.spark, f"{staging}/gold")
        with journal.stage("silver", Event.SILVER_WRITTEN):
            silver.write(to_silver(records))
        with journal.stage("silver", Event.CHECKED):
            silver_counts = checkpoint(tally_silver(silver.read()))
            metrics = measure_silver(
                silver_counts,
                _build_run_counts_frame(lake, "source_record_count", record_counts),
                tallied=True,
            )
            silver_results = _apply_quality_gate(
                journal, "silver", SILVER_GATE.verdicts(metrics)
            )
        if not silver_results:
            return

        with journal.stage("gold", Event.GOLD_WRITTEN):
            gold.write(to_gold(silver_counts, tallied=True), journal.active)
        with journal.stage("gold", Event.CHECKED):
            row_counts = {
                run_id: result.row_count for run_id, result in silver_results.items()
            }
            metrics = _build_run_counts_frame(lake, "silver_rows", row_counts).join(
                measure_gold(gold.read()), "run_id", "left"
            )
            gold_results = _apply_quality_gate(
                journal, "gold", GOLD_GATE.verdicts(metrics.fillna(0))
            )

        for run_id in journal.active:
            _record_quality_metrics(
                journal, run_id, silver_results[run_id], gold_results[run_id]
            )
            _publish(
                journal,
                lake,
                run_id,
                silver.folders.path(run_id),
                gold.folders.path(run_id),
            )


def _build_run_counts_frame(
    lake: Lake, name: str, counts: Mapping[str, int]
) -> DataFrame:
    rows = [{"run_id": run_id, name: count} for run_id, count in counts.items()]
    return literal_frame(lake.spark, rows, f"run_id string, {name} bigint")


def _apply_quality_gate(
    journal: Journal, layer: str, results: Mapping[str, Row]
) -> dict[str, Row]:
    """Mark the runs rejected by a quality gate as failed and return the results of the passing runs."""
    for run_id in journal.active:
        if not results[run_id].passed:
            journal.fail(run_id, layer, QualityError(results[run_id].error_message))
    return {run_id: results[run_id] for run_id in journal.active}


def _record_quality_metrics(
    journal: Journal, run_id: str, silver: Row, gold: Row
) -> None:
    quality = {
        "silver": {name: silver[name] for name in SILVER_METRICS},
        "gold": {name: gold[name] for name in GOLD_METRICS},
        "warnings": silver.warnings + gold.warnings,
    }
    journal.keep_for_success(
        run_id, raw_record_count=silver.source_record_count, quality=quality
    )
    journal.stage_done(
        Event.CHECKED,
        run_id,
        duplicate_ids_removed=silver.duplicate_ids_removed,
        records_without_location_count=silver.records_without_location_count,
        aggregated_brewery_count=gold.aggregated_brewery_count,
    )


def _publish(
    journal: Journal, lake: Lake, run_id: str, staged_silver: str, staged_gold: str
) -> None:
    paths = journal.paths[run_id]
    with journal.stage("silver", Event.SILVER_WRITTEN):
        lake.own_folders.keep(staged_silver, paths.silver)
    journal.stage_done(Event.SILVER_WRITTEN, run_id, silver_path=paths.silver)

    with journal.stage("gold", Event.GOLD_WRITTEN):
        lake.own_folders.keep(staged_gold, paths.gold)
    journal.stage_done(Event.GOLD_WRITTEN, run_id, gold_path=paths.gold)
    journal.publish(run_id)
