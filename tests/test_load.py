"""End-to-end load tests: outputs, reports, logs and reader isolation when a run fails or is interrupted."""

import json
from dataclasses import dataclass
from pathlib import Path

import pytest

from malthouse.errors import FetchError, QualityError
from malthouse.layers.bronze import RecordStore
from malthouse.layers.gold import to_gold
from malthouse.layers.sql import PAYLOAD_CTES
from malthouse.monitoring.queries import attempts_from_logs, run_history
from malthouse.plans import load
from malthouse.plans.drill import JobKilled, kill_after_silver, simulate_late_records
from malthouse.plans.lake import Lake
from malthouse.plans.load import (
    build_layers,
    catch_up,
    rebuild_runs_with_late_records,
    run_load,
)
from malthouse.plans.queries import (
    load_monitoring_feed,
    medallion_run_report,
    scheduled_run_markers,
)
from malthouse.plans.scheduled import run_scheduled
from malthouse.schema import STAGE_TIMINGS, Event
from malthouse.sources.paging import FetchOptions
from malthouse.sources.tables import read_table, table_path
from tests.support import (
    RUN_1,
    RUN_2,
    RUN_3,
    counted_work,
    data_files,
    recorded,
    records,
    collect_sorted_rows,
    run_sql,
)

FOX = {
    "id": "fox",
    "name": "Fox",
    "brewery_type": "Micro",
    "country": "Ys",
    "state": "Öst",
    "city": "Rio",
    "x": [1],
}
OWL = {"id": "owl", "name": None}


def read_run_report(lake, run_id: str) -> dict:
    return json.loads(Path(lake.paths(run_id).monitoring).read_text())


def test_load_writes_all_layers_report_and_log_events(lake):
    events = []
    duplicate = FOX | {"city": "Elsewhere"}
    paths = run_load(
        recorded(RUN_1, [FOX, OWL], [duplicate], []), lake, RUN_1, events.append
    )

    assert paths.bronze == f"{lake.root}/bronze/ingestion_date=20260301/run_id={RUN_1}"
    assert paths.monitoring == f"{lake.root}/monitoring/run_id={RUN_1}.json"
    bronze_text = "".join(path.read_text("ascii") for path in data_files(paths.bronze))
    assert [json.loads(line) for line in bronze_text.splitlines()] == [
        FOX,
        OWL,
        duplicate,
    ]
    assert data_files(f"{paths.silver}/country_partition=ys/state_partition=öst")
    assert collect_sorted_rows(lake.latest_gold()) == [
        (RUN_1, None, None, None, None, 1),
        (RUN_1, "ys", "öst", "rio", "micro", 1),
    ]

    report = read_run_report(lake, RUN_1)
    assert (report["status"], report["raw_record_count"]) == ("SUCCESS", 3)
    assert sorted(report["stage_timings_seconds"]) == sorted(STAGE_TIMINGS)
    assert (
        report["started_at"] <= report["finished_at"]
        and report["artifacts"]["gold_path"] == paths.gold
    )
    assert report["quality"]["silver"]["duplicate_ids_removed"] == 1
    assert report["quality"]["gold"]["aggregated_brewery_count"] == 2
    assert len(report["quality"]["warnings"]) == events[-1]["warnings_count"] == 4
    assert [event["event"] for event in events] == [
        Event.STARTED,
        Event.FETCHED,
        Event.BRONZE_WRITTEN,
        Event.CHECKED,
        Event.SILVER_WRITTEN,
        Event.GOLD_WRITTEN,
        Event.FINISHED,
    ]


@pytest.mark.parametrize(
    ("pages", "error", "stage"),
    [
        ([], FetchError, "fetch"),
        ([[FOX]], FetchError, "fetch"),
        ([[], [FOX]], QualityError, "payload"),
        ([[FOX, {"id": "\t"}], []], QualityError, "payload"),
        ([[FOX, {"id": None}], []], QualityError, "silver"),
    ],
)
def test_failed_load_reports_and_raises_without_publishing(lake, pages, error, stage):
    events, paths = [], lake.paths(RUN_1)
    with pytest.raises(error) as exc_info:
        run_load(recorded(RUN_1, *pages), lake, RUN_1, events.append)

    report = read_run_report(lake, RUN_1)
    assert (report["status"], report["failed_stage"], events[-1]["event"]) == (
        "FAILED",
        stage,
        Event.FAILED,
    )
    assert report["error"] == {"type": error.__name__, "message": str(exc_info.value)}
    layers_written = [
        Path(layer_dir).exists()
        for layer_dir in (paths.bronze, paths.silver, paths.gold)
    ]
    assert layers_written == [stage == "silver", False, False]


def test_interrupted_run_is_not_visible_to_readers(lake):
    build_layers(records(FOX, FOX | {"run_id": RUN_2}), lake, [RUN_1, RUN_2])
    corrected_df = records(FOX, OWL | {"run_id": RUN_2})
    with pytest.raises(JobKilled):
        build_layers(corrected_df, lake, [RUN_2], kill_after_silver)
    assert lake.latest_gold().first().run_id == RUN_1

    assert list(catch_up(corrected_df, lake)) == [RUN_2]
    assert collect_sorted_rows(lake.published_silver().select("run_id", "id")) == [
        (RUN_1, "fox"),
        (RUN_2, "owl"),
    ]


def test_catch_up_builds_only_new_runs_and_runs_with_late_records(lake):
    on_time = [FOX, FOX | {"run_id": RUN_2}]
    catch_up(records(*on_time), lake)
    updated_df = records(*on_time, OWL, FOX | {"run_id": RUN_3})

    assert sorted(catch_up(updated_df, lake)) == [RUN_1, RUN_3]
    assert catch_up(updated_df, lake) == {}
    assert collect_sorted_rows(lake.published_gold().groupBy("run_id").sum()) == [
        (RUN_1, 2),
        (RUN_2, 1),
        (RUN_3, 1),
    ]


def test_late_record_rebuild_skips_failed_and_unchanged_runs(lake):
    on_time = [FOX, FOX | {"run_id": RUN_2}, {"id": None, "run_id": RUN_3}]
    catch_up(records(*on_time), lake)
    original_outputs = [
        read_run_report(lake, RUN_2),
        read_run_report(lake, RUN_3),
        data_files(lake.paths(RUN_2).silver),
    ]
    updated_df = records(*on_time, OWL, OWL | {"run_id": RUN_3})

    assert list(rebuild_runs_with_late_records(updated_df, lake)) == [RUN_1]
    assert rebuild_runs_with_late_records(updated_df, lake) == {}
    assert [
        read_run_report(lake, RUN_2),
        read_run_report(lake, RUN_3),
        data_files(lake.paths(RUN_2).silver),
    ] == original_outputs


def test_late_record_catch_up_reads_bronze_and_silver_once_per_build(
    spark, lake, tmp_path
):
    on_time = [
        FOX | {"id": str(i), "run_id": run_id}
        for run_id in (RUN_1, RUN_2)
        for i in range(500)
    ]
    records(*on_time, FOX).write.parquet(table_path(str(tmp_path), "bronze_records"))
    with counted_work(spark) as metrics:
        counts = simulate_late_records(
            read_table(spark, str(tmp_path), "bronze_records"), lake
        ).collect()
    assert sorted((row.run_id, *row[-3:]) for row in counts) == [
        (RUN_1, 500, 501, True),
        (RUN_2, 500, 500, False),
    ]

    # The input is scanned once for the cutoffs and once to land both batches. Gold and the reports add a few rows.
    min_rows_read = 2 * 1001 + 2 * (1000 + 501)
    assert min_rows_read <= metrics["rows_read"] < min_rows_read + 100


def test_catch_up_avoids_redundant_gold_scan_for_unchanged_run(spark, lake):
    breweries = [
        FOX | {"id": str(i), "city": str(i), "run_id": RUN_2} for i in range(500)
    ]
    with counted_work(spark) as metrics:
        counts = simulate_late_records(
            records(FOX, *breweries, FOX, OWL), lake
        ).collect()
    expected = [(RUN_1, 0, 1, True), (RUN_1, 1, 1, True), *[(RUN_2, 1, 1, False)] * 500]
    assert sorted((row.run_id, *row[-3:]) for row in counts) == expected

    # The unchanged run needs four scans: bronze, silver and gold for their quality gates, and gold for the result.
    assert 4 * 500 <= metrics["rows_read"] < 4 * 500 + 100


def test_append_with_divert_matches_separate_filtered_appends(spark, tmp_path):
    # The edge-case run IDs are synthetic.
    edge_cases = [FOX | {"run_id": run_id} for run_id in (None, "", "07", "a/b: 100%*")]
    records_df = records(
        FOX,
        FOX,
        OWL,
        {"id": None},
        *edge_cases,
        *(row | {"id": "owl"} for row in edge_cases),
    )
    should_divert = records_df.id == "owl"
    primary, diverted, expected_primary, expected_diverted = (
        RecordStore(spark, str(tmp_path / name)) for name in "abcd"
    )
    for batch_df in (records_df.limit(0), records_df, records_df):
        primary.append(batch_df, divert=(should_divert, diverted))
        expected_primary.append(
            batch_df.filter(~should_divert | should_divert.isNull())
        )
        expected_diverted.append(batch_df.filter(should_divert))
        assert (
            collect_sorted_rows(primary.read()),
            collect_sorted_rows(diverted.read()),
        ) == (
            collect_sorted_rows(expected_primary.read()),
            collect_sorted_rows(expected_diverted.read()),
        )
    assert (primary.read().count(), diverted.read().count()) == (14, 10)
    assert not list(Path(primary.folders.root, "_staging").iterdir())


def test_runs_with_only_late_records_or_late_null_id_fail(lake):
    late_records = [FOX, {"id": None, "run_id": RUN_2}]
    counts_df = simulate_late_records(
        records(FOX | {"run_id": RUN_2}, *[OWL | {"run_id": RUN_3}] * 2, *late_records),
        lake,
    )
    assert collect_sorted_rows(counts_df) == [
        (RUN_2, "ys", "öst", "rio", "micro", 1, 0, True),
        (RUN_3, *[None] * 4, 1, 1, False),
    ]
    assert "is empty" in read_run_report(lake, RUN_1)["error"]["message"]
    assert "blank ids" in read_run_report(lake, RUN_2)["error"]["message"]


def test_gold_with_missing_group_is_not_published(lake, monkeypatch):
    monkeypatch.setattr(
        load,
        "to_gold",
        lambda silver_df, **options: to_gold(silver_df, **options).dropna(),
    )
    assert "does not match" in str(catch_up(records(FOX, OWL), lake)[RUN_1].error)
    assert not lake.published()


def test_existing_reader_keeps_consistent_snapshot_across_rerun(lake):
    run_load(recorded(RUN_1, [FOX], []), lake, RUN_1)
    silver_df = lake.published_silver()
    gold_df = lake.published_gold()
    run_load(recorded(RUN_1, [OWL], []), lake, RUN_1)

    assert (
        collect_sorted_rows(silver_df.select("id")),
        collect_sorted_rows(gold_df.select("city")),
    ) == ([("fox",)], [("rio",)])
    assert collect_sorted_rows(lake.published_silver().select("id")) == [("owl",)]
    assert collect_sorted_rows(lake.published_gold()) == [
        (RUN_1, None, None, None, None, 1)
    ]


def test_load_caches_no_rdds_and_cleans_up_staging(spark, lake):
    def get_cached_rdd_ids() -> set[int]:
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    cached_before = get_cached_rdd_ids()
    cached_during = set()
    catch_up(
        records(FOX, {"id": None, "run_id": RUN_2}),
        lake,
        lambda event: cached_during.update(get_cached_rdd_ids()),
    )
    assert cached_during <= cached_before and not list(
        Path(lake.root, "_staging").iterdir()
    )


def test_success_marker_is_consistent_with_report_after_each_rerun(lake):
    marker = Path(
        lake.root, run_scheduled(recorded(RUN_1, [FOX], []), lake, RUN_1).file_name
    )
    assert marker.exists()
    with pytest.raises(QualityError):
        run_load(recorded(RUN_1, []), lake, RUN_1)
    assert not marker.exists() and not lake.published()

    run_scheduled(recorded(RUN_1, [OWL], []), lake, RUN_1)
    assert (
        f"gold={read_run_report(lake, RUN_1)['artifacts']['gold_path']}"
        in marker.read_text().splitlines()
    )


@dataclass
class FlakySource:
    """Fails a number of times and then serves one place. The outage is made up for the test."""

    outages: int
    options: FetchOptions = FetchOptions()

    def responses(self, run_ids):
        self.outages -= 1
        if self.outages >= 0:
            raise ConnectionError("the line is down")
        return recorded(run_ids[0], [FOX], []).recording


def test_scheduled_run_retries_and_ignores_existing_success_marker(lake):
    first = run_scheduled(FlakySource(outages=1), lake)
    assert (first.succeeded, first.tries, first.file_name) == (
        True,
        2,
        "gold/_markers/latest.done",
    )
    assert lake.latest_gold().first().run_id == first.run_id

    second = run_scheduled(FlakySource(outages=2), lake)
    assert (second.succeeded, second.tries, second.file_name) == (
        False,
        2,
        "monitoring/_failures/latest.log",
    )
    assert Path(lake.root, second.file_name).read_text() == "the line is down"
    assert read_run_report(lake, second.run_id)["error"]["type"] == "ConnectionError"


def test_monitoring_queries_return_all_attempts_from_lake_tables(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), site_id=7)
    run_scheduled(FlakySource(outages=1), lake, RUN_1)
    with pytest.raises(JobKilled):
        run_load(FlakySource(outages=0), lake, RUN_1, kill_after_silver)

    for name in ("run_reports", "log_events"):
        assert (
            spark.read.parquet(table_path(lake.tables, name)).dtypes
            == read_table(spark, lake.tables, name).dtypes
        )
    attempts_df = attempts_from_logs(spark, lake.tables).select(
        "site_id", "try_no", "outcome", "record_count"
    )
    assert collect_sorted_rows(attempts_df) == [
        (7, 1, "FAILED", None),
        (7, 2, "SUCCESS", 1),
        (7, 3, "UNFINISHED", 1),
    ]
    (run,) = run_history(spark, lake.tables).collect()
    assert (run.site_id, run.run_id, run.status, run.reports) == (
        7,
        RUN_1,
        "SUCCESS",
        2,
    )


@pytest.fixture(scope="module")
def fates(awkward_data) -> dict[str, tuple]:
    """Return the expected failure stage (None on success), record count and distinct ID count per recorded run."""
    sql = f"""
        WITH {PAYLOAD_CTES}, ids AS (SELECT run_id, record ->> 'id' AS id FROM landed)
        SELECT run_id,
               CASE WHEN record_count IS NULL THEN 'fetch'
                    WHEN record_count = 0 OR missing_id_count > 0 THEN 'payload'
                    WHEN count(id) < record_count THEN 'silver' END,
               record_count, count(DISTINCT id)
        FROM (SELECT DISTINCT run_id FROM api_responses) LEFT JOIN payloads USING (run_id) LEFT JOIN ids USING (run_id)
        GROUP BY run_id, record_count, missing_id_count"""
    return {
        run_id: tuple(outcome)
        for run_id, *outcome in collect_sorted_rows(run_sql(sql, awkward_data))
    }


def test_run_reports_match_expected_outcomes(spark, awkward_data, fates):
    reports = medallion_run_report(spark, awkward_data).collect()
    assert sorted(report.run_id for report in reports) == sorted(fates)
    assert {report.failed_stage for report in reports} == {
        None,
        "fetch",
        "payload",
        "silver",
    }
    for report in reports:
        failed_stage, record_count, id_count = fates[report.run_id]
        if failed_stage:
            assert report[1:7] == ("FAILED", failed_stage, None, None, None, None)
        else:
            assert report[1:7] == (
                "SUCCESS",
                None,
                record_count,
                id_count,
                record_count - id_count,
                id_count,
            )
        assert report.duration_seconds >= 0 and (report.error_message is None) == (
            failed_stage is None
        )


def test_each_scheduled_run_writes_success_marker_or_failure_log(
    spark, awkward_data, fates
):
    runs = scheduled_run_markers(spark, awkward_data).collect()
    assert sorted(run.run_id for run in runs) == sorted(fates)
    for run in runs:
        if fates[run.run_id][0]:
            assert (
                run[1:4] == (False, 2, f"monitoring/_failures/{run.run_id}.log")
                and run.content
            )
        else:
            assert run[1:4] == (True, 1, f"gold/_markers/{run.run_id}.done")
            marker = dict(line.split("=", 1) for line in run.content.splitlines())
            assert list(marker) == ["run_id", "bronze", "silver", "gold", "monitoring"]
            assert marker.pop("run_id") == run.run_id and all(
                Path(path).exists() for path in marker.values()
            )


def test_monitoring_feed_logs_stages_reached_by_each_attempt(
    spark, awkward_data, fates
):
    bronze_events = [Event.STARTED, Event.FETCHED, Event.BRONZE_WRITTEN]
    success_events = [
        *bronze_events,
        Event.CHECKED,
        Event.SILVER_WRITTEN,
        Event.GOLD_WRITTEN,
        Event.FINISHED,
    ]
    events_by_failed_stage = {
        None: success_events,
        "silver": [*bronze_events, Event.FAILED],
    }
    expected = [
        (
            run_id,
            attempt,
            seq,
            event,
            record_count if event == Event.FETCHED else None,
            "FAILED" if failed_stage else "SUCCESS",
        )
        for run_id, (failed_stage, record_count, _) in fates.items()
        for attempt in ([1, 2] if failed_stage else [1])
        for seq, event in enumerate(
            events_by_failed_stage.get(failed_stage, [Event.STARTED, Event.FAILED]), 1
        )
    ]
    rows = collect_sorted_rows(load_monitoring_feed(spark, awkward_data))
    assert [row[:-1] for row in rows] == expected
    reports = {(*row[:2], row[-1]) for row in rows}
    assert (
        len(reports)
        == len({row[:2] for row in rows})
        == len({row[-1] for row in rows} - {None})
    )
