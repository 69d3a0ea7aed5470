"""Tests that incremental tables and streams give the same results regardless of batching, batch order or restarts."""

import os
from itertools import pairwise
from urllib.parse import urlsplit

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, timestamp_seconds, when

from malthouse.history import sql as history_sql
from malthouse.history.changes import (
    VERSIONED_FIELDS,
    get_versions_as_of,
    forward_fill_silver,
    versions,
)
from malthouse.history.current import CurrentGoldTable, CurrentPlacesTable
from malthouse.layers.gold import to_gold
from malthouse.layers.silver import get_place_snapshots
from malthouse.monitoring import sql as monitoring_sql
from malthouse.monitoring.run_history import RunHistory
from malthouse.operators.runs import filter_runs
from malthouse.schema import LOCATION_COLUMNS, Event
from malthouse.sources.deliveries import split_by_arrival
from malthouse.sources.tables import read_table
from malthouse.storage import keyed_table
from malthouse.storage.scratch import checkpoint
from malthouse.streaming import sql as streaming_sql
from malthouse.streaming.alerts import FailureWindows, StalledRuns
from malthouse.streaming.layers import GoldStream, SilverStream, QualityMonitor
from tests.awkward import RUN_IDS
from tests.support import (
    RUN_1,
    RUN_2,
    RUN_3,
    assert_same_rows,
    at,
    data_files,
    frame,
    records,
    collect_sorted_rows,
    run_sql,
)


def test_places_upsert_is_idempotent_and_order_independent(
    spark, tmp_path, awkward_data, as_if_large
):
    places = CurrentPlacesTable(spark, str(tmp_path))
    first_df, second_df, third_df = split_by_arrival(
        read_table(spark, awkward_data, "bronze_records"), "landed_at"
    )
    for batch_df in (third_df, first_df, second_df, first_df):
        places.merge(batch_df)
    assert_same_rows(places.read(), run_sql(history_sql.SILVER_UPSERT, awkward_data))


def test_run_with_only_null_ids_delists_all_places(spark, tmp_path):
    places = CurrentPlacesTable(spark, str(tmp_path))
    places.merge(records({"id": "a"}, {"id": None, "run_id": RUN_2}))
    assert collect_sorted_rows(places.read().select("id", "listed")) == [("a", False)]


def test_run_history_merge_is_idempotent_and_order_independent(
    spark, tmp_path, awkward_data, as_if_large
):
    history = RunHistory(spark, str(tmp_path))
    reports_df = read_table(spark, awkward_data, "run_reports")
    for batch_df in (
        *reversed(split_by_arrival(reports_df, "finished_at", parts=2)),
        reports_df,
    ):
        history.merge(batch_df)
    assert_same_rows(
        history.summary(), run_sql(monitoring_sql.RUN_HISTORY, awkward_data)
    )
    assert history.read().schema["quality"] == reports_df.schema["quality"]


def test_gold_refresh_matches_full_recompute_after_each_run(
    spark, tmp_path, awkward_data
):
    gold = CurrentGoldTable(spark, str(tmp_path))
    bronze_df = read_table(spark, awkward_data, "bronze_records")
    for run_id in RUN_IDS[:4]:
        gold.refresh(bronze_df.filter(col("run_id") <= run_id))
        assert_same_rows(
            gold.read(),
            to_gold(get_place_snapshots(filter_runs(bronze_df, [run_id]))).drop(
                "run_id"
            ),
        )

    assert gold.refresh(filter_runs(bronze_df, RUN_IDS[:4])).isEmpty()
    gold.refresh(filter_runs(bronze_df, RUN_IDS[4:]))
    assert_same_rows(
        gold.read(),
        to_gold(get_place_snapshots(filter_runs(bronze_df, RUN_IDS[4:]))).drop(
            "run_id"
        ),
    )


def test_gold_refresh_matches_full_recompute_with_late_records(
    spark, tmp_path, sample_data
):
    gold = CurrentGoldTable(spark, str(tmp_path))
    bronze_df = read_table(spark, sample_data, "bronze_records")
    run_starts = collect_sorted_rows(
        bronze_df.groupBy("run_id").agg(F.min("ingest_seq"))
    )[-4:]
    for (run_id, _), (_, end_seq) in pairwise([*run_starts, (None, 2**62)]):
        landed_df = bronze_df.filter(col("ingest_seq") < end_seq)
        changes_df = gold.refresh(landed_df)
        expected_df = to_gold(get_place_snapshots(filter_runs(landed_df, [run_id])))
        assert_same_rows(gold.read(), expected_df.drop("run_id"))
        upserts_df = (
            filter_runs(changes_df, [run_id])
            .filter("brewery_count != 0")
            .select(expected_df.columns)
        )
        assert set(collect_sorted_rows(upserts_df)) <= set(
            collect_sorted_rows(expected_df)
        )


def test_forward_fill_does_not_mix_fields_from_different_locations():
    # Each case lists a place's location in three runs, then the expected forward-filled location for the third run.
    cases = {
        "moved abroad": [
            ("ys", "east", "rio"),
            ("ys", "east", "rio"),
            ("avalon", None, ""),
            ("avalon", None, ""),
        ],
        "came back": [
            ("ys", "east", "rio"),
            ("avalon", "west", "tor"),
            (None, "east", None),
            ("ys", "east", "rio"),
        ],
        "fading": [
            ("ys", "east", "rio"),
            ("ys", "east", None),
            (None, None, None),
            ("ys", "east", "rio"),
        ],
        "halves": [
            ("ys", None, None),
            (None, "west", None),
            (None, None, "rio"),
            (None, None, "rio"),
        ],
        None: [
            ("ys", "east", "rio"),
            ("ys", "east", "rio"),
            ("ys", None, None),
            ("ys", None, None),
        ],
    }
    rows = [
        {"id": key, "run_id": run_id} | dict(zip(LOCATION_COLUMNS, location))
        for key, locations in cases.items()
        for run_id, location in zip((RUN_1, RUN_2, RUN_3), locations)
    ]
    actual = collect_sorted_rows(
        filter_runs(forward_fill_silver(records(*rows)), [RUN_3]).select(
            "id", *LOCATION_COLUMNS
        )
    )
    assert {key: tuple(location) for key, *location in actual} == {
        key: locations[3] for key, locations in cases.items()
    }


def test_as_of_query_reconstructs_silver_snapshot_for_each_run(spark, awkward_data):
    bronze_df = read_table(spark, awkward_data, "bronze_records")
    columns = ["id", *VERSIONED_FIELDS]
    history_df = checkpoint(versions(bronze_df))
    for run_id in RUN_IDS:
        assert_same_rows(
            get_versions_as_of(history_df, run_id).select(columns),
            get_place_snapshots(filter_runs(bronze_df, [run_id])).select(columns),
        )


@pytest.mark.parametrize(
    ("kind", "statement"),
    [
        pytest.param(SilverStream, streaming_sql.STREAM_BRONZE_TO_SILVER, id="silver"),
        pytest.param(GoldStream, streaming_sql.STREAM_CURRENT_GOLD, id="gold"),
        pytest.param(
            QualityMonitor, streaming_sql.STREAM_QUALITY_MONITOR, id="quality"
        ),
        pytest.param(
            FailureWindows, streaming_sql.STREAM_FAILURE_WINDOWS, id="failures"
        ),
        pytest.param(StalledRuns, streaming_sql.STREAM_STALLED_RUNS, id="stalls"),
    ],
)
def test_stream_recovers_without_duplicates_from_crash_after_write(
    spark, tmp_path, awkward_data, kind, statement
):
    class CrashingStream(kind):
        def absorb(self, batch_df, batch_id):
            super().absorb(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("a crash that is made up for the test")

    input_dir = str(tmp_path / "inbox")
    state_dir = str(tmp_path / "job")
    read_table(spark, awkward_data, kind.TABLE).repartition(3).write.parquet(input_dir)
    with pytest.raises(StreamingQueryException, match="made up for the test"):
        CrashingStream(spark, state_dir).watch(
            input_dir, files_per_batch=1
        ).awaitTermination()

    job = kind(spark, state_dir)
    job.watch(input_dir, files_per_batch=1).awaitTermination()
    assert_same_rows(job.read(), run_sql(statement, awkward_data))


def test_backfill_reads_all_files_in_place_regardless_of_age(
    spark, tmp_path, awkward_data
):
    table_dir = str(tmp_path / "table")
    job = SilverStream(spark, str(tmp_path / "job"))
    read_table(spark, awkward_data, job.TABLE).repartition(5).write.parquet(table_dir)
    os.utime(data_files(table_dir)[-1], (1, 1))
    job.backfill(table_dir)

    assert_same_rows(
        job.read(), run_sql(streaming_sql.STREAM_BRONZE_TO_SILVER, awkward_data)
    )
    batch_logs = sorted((tmp_path / "job/progress/sources/0").glob("[0-9]*"))
    assert len(batch_logs) == 3 and all(
        table_dir in batch_log.read_text() for batch_log in batch_logs
    )


def test_gold_stream_recovers_from_crash_between_table_writes(
    spark, tmp_path, monkeypatch
):
    job = GoldStream(spark, str(tmp_path))
    update_df = records({"id": "a", "city": "y", "run_id": RUN_2})
    job.absorb(records({"id": "a", "city": "x"}), 0)
    with monkeypatch.context() as patch:
        patch.setattr(job.places, "merge", lambda batch_df: None)
        job.absorb(update_df, 1)
    job.absorb(update_df, 1)
    job.absorb(records({"id": "a", "city": "stale", "ingest_seq": -1}), 2)
    assert collect_sorted_rows(job.read()) == [(None, None, "y", None, 1)]


def many_places(spark, count: int):
    key = md5(col("id").cast("string"))
    places_df = spark.range(count).select(
        col("id").alias("ingest_seq"), key.alias("id"), lit(RUN_1).alias("run_id")
    )
    return records().unionByName(places_df, allowMissingColumns=True)


def many_events(spark, count: int):
    event = when(col("id") % 2 == 0, Event.STARTED).otherwise(Event.FINISHED)
    columns = {
        "site_id": col("id"),
        "run_id": md5(col("id").cast("string")),
        "event": event,
    }
    columns |= {"event_id": col("id"), "logged_at": timestamp_seconds(col("id") * 9)}
    return spark.range(count).withColumns(columns)


@pytest.mark.parametrize(
    ("kind", "many"), [(GoldStream, many_places), (StalledRuns, many_events)]
)
def test_small_batch_bytes_read_do_not_scale_with_table_size(
    spark, tmp_path, monkeypatch, kind, many
):
    file_sizes = []
    original_load = keyed_table.KeyedTable._load

    def load_and_record_sizes(table, folders):
        df = original_load(table, folders)
        file_sizes.extend(
            os.path.getsize(urlsplit(uri).path) for uri in df.inputFiles()
        )
        return df

    def measure_bytes_read(row_count: int) -> int:
        job = kind(spark, str(tmp_path / str(row_count)))
        job.absorb(job.prepare(many(spark, row_count)), 0)
        file_sizes.clear()
        job.absorb(job.prepare(many(spark, 3)), 1)
        return sum(file_sizes)

    monkeypatch.setattr(keyed_table.KeyedTable, "_load", load_and_record_sizes)
    for limit in ("SMALL_FOLDER_BYTES", "SLICE_BYTES"):
        monkeypatch.setattr(keyed_table, limit, 60_000)
    assert 0 < measure_bytes_read(200_000) < 2 * measure_bytes_read(20_000)


def ingest_events(job, input_dir, *events: tuple[int, str, float]) -> None:
    rows = [
        (event_id, 1, RUN_1, name, at(seconds), at(seconds))
        for event_id, name, seconds in events
    ]
    frame(rows, "log_events").write.mode("append").parquet(str(input_dir))
    job.watch(str(input_dir)).awaitTermination()


def test_stall_alert_fires_after_timeout_and_is_cleared_by_late_end_event(
    spark, tmp_path
):
    job = StalledRuns(spark, str(tmp_path / "job"))
    ingest_events(
        job, tmp_path / "inbox", (1, Event.STARTED, 100), (2, Event.STARTED, 99.999999)
    )
    assert [job.read(now).count() for now in (at(699), at(700), at(701))] == [0, 1, 2]

    ingest_events(job, tmp_path / "inbox", (3, Event.FAILED, 700))
    assert collect_sorted_rows(job.read().select("event_id")) == [(2,)]


def test_failure_windows_drop_events_beyond_max_lateness(spark, tmp_path):
    job = FailureWindows(spark, str(tmp_path / "job"), max_lateness="1 day")
    day_seconds = 86_400
    ingest_events(
        job,
        tmp_path / "inbox",
        (1, Event.STARTED, 0),
        (2, Event.STARTED, 5 * day_seconds),
    )
    ingest_events(
        job,
        tmp_path / "inbox",
        (3, Event.FAILED, 0),
        (4, Event.FINISHED, 4.5 * day_seconds),
    )
    assert collect_sorted_rows(
        job.read().groupBy().sum("started", "finished", "failed")
    ) == [(12, 6, 0)]
