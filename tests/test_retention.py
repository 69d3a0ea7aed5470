"""Test retention and archiving of old runs."""

from pathlib import Path

import pytest

from malthouse.dashboard.queries import state_growth
from malthouse.errors import QualityError
from malthouse.plans.lake import Lake
from malthouse.plans.load import catch_up, rebuild_runs_with_late_records
from malthouse.plans.retention import apply_retention, summarize_storage_tiers
from tests.support import RUN_1, RUN_2, RUN_3, data_files, records, collect_sorted_rows

PLACES = [
    {"run_id": run_id, "id": key, "city": key}
    for run_id in (RUN_1, RUN_2, RUN_3)
    for key in "aab"
]
TIERS = [
    (RUN_1, "archived", 3, 0, 2, 2),
    (RUN_2, "archived", 3, 0, 2, 2),
    (RUN_3, "live", 3, 2, 2, 2),
]


@pytest.fixture
def gold(lake) -> list[tuple]:
    lake.records.append(records(*PLACES))
    catch_up(lake.records.read(), lake)
    return collect_sorted_rows(lake.published_gold())


def test_retention_moves_old_gold_to_queryable_archive_and_is_idempotent(
    spark, lake, gold
):
    assert apply_retention(lake, 1) == []
    assert (
        collect_sorted_rows(summarize_storage_tiers(lake)),
        collect_sorted_rows(lake.published_gold()),
    ) == (TIERS, gold)
    assert [row.run_id for row in state_growth(spark, lake.tables).collect()] == [RUN_2]

    files_before = data_files(lake.root)
    assert apply_retention(lake, 1) == [] and catch_up(lake.records.read(), lake) == {}
    assert data_files(lake.root) == files_before


def test_directories_from_previous_job_are_reported_but_not_deleted(spark, lake, gold):
    unused_dirs = apply_retention(Lake(spark, lake.root), 2)
    assert unused_dirs == [lake.paths(RUN_1).silver, lake.paths(RUN_1).gold] and all(
        map(data_files, unused_dirs)
    )
    assert collect_sorted_rows(lake.published_gold()) == gold


def test_partial_failure_creates_no_duplicates_and_recovers_on_retry(
    lake, gold, monkeypatch
):
    def fail_on_second_run(report):
        if report["run_id"] == RUN_2:
            raise OSError("made up for the test")
        Lake.write_report(lake, report)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(lake, "write_report", fail_on_second_run)
        apply_retention(lake, 1)
    assert collect_sorted_rows(lake.published_gold()) == gold

    apply_retention(lake, 1)
    assert collect_sorted_rows(summarize_storage_tiers(lake)) == TIERS


def test_source_data_is_retained_when_archive_verification_fails(
    lake, gold, monkeypatch
):
    original_write = lake.archive.write
    monkeypatch.setattr(
        lake.archive,
        "write",
        lambda df, run_ids: original_write(df.filter("city = 'a'"), run_ids),
    )
    with pytest.raises(QualityError, match="differs"):
        apply_retention(lake, 1)
    assert (
        collect_sorted_rows(lake.published_gold()) == gold
        and Path(lake.paths(RUN_1).silver).exists()
    )


def test_archived_run_with_late_records_is_rebuilt_and_rearchived(lake, gold):
    apply_retention(lake, 1)
    lake.records.append(records({"id": "late", "city": "z"}))
    rebuild_runs_with_late_records(lake.records.read(), lake)
    apply_retention(lake, 1)
    assert collect_sorted_rows(summarize_storage_tiers(lake)) == [
        (RUN_1, "archived", 4, 0, 3, 3),
        *TIERS[1:],
    ]
