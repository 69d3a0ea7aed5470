"""The profile of text fields: its figures, and how much a task holds. All records are made up for the tests."""

from random import Random

from malthouse.audits import profile
from malthouse.audits.queries import field_profile
from malthouse.schema import TEXT_FIELDS
from malthouse.session import default_settings
from tests.support import (
    RUN_1,
    RUN_2,
    counted_work,
    get_physical_plan,
    records,
    collect_sorted_rows,
    write_tables,
)


def test_profile_counts_nulls_blanks_and_duplicates_and_breaks_ties_by_code_point():
    names = [
        "\U0001f37a",
        "\uff21",
        "\U0001f37a",
        "\uff21",
        "",
        "  ",
        "\t",
        None,
        None,
        None,
    ]
    records_df = records(
        *({"id": "a", "name": name} for name in names),
        {"run_id": RUN_2},
        {"run_id": None, "id": "b"},
    )
    stats = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(profile.profile_fields(records_df))
    }
    assert stats.keys() == {
        (run_id, name) for run_id in (RUN_1, RUN_2, None) for name in TEXT_FIELDS
    }
    assert stats[RUN_1, "name"] == (10, 3, 2, 5, 2, "\uff21", 2)
    assert stats[RUN_1, "id"] == (10, 0, 0, 1, 1, "a", 10)
    assert stats[RUN_2, "id"] == (1, 1, 0, 0, None, None, 0)
    assert stats[None, "id"] == (1, 0, 0, 1, 1, "b", 1)
    assert collect_sorted_rows(profile.profile_fields(records())) == []


def test_profile_uses_hash_aggregation_without_sorting(monkeypatch):
    monkeypatch.setattr(profile, "checkpoint", lambda df: df, raising=False)
    plan = get_physical_plan(profile.profile_fields(records({"id": "a"})))
    assert "HashAggregate" in plan and "Sort" not in plan


def test_task_count_scales_with_input_size(spark, tmp_path_factory, monkeypatch):
    def count_tasks(record_count: int) -> int:
        rows = [
            {"run_id": RUN_1, "id": Random(seq).randbytes(50).hex()}
            for seq in range(record_count)
        ]
        data_dir = write_tables(tmp_path_factory.mktemp("records"), bronze_records=rows)
        with counted_work(spark) as metrics:
            assert len(field_profile(spark, data_dir).collect()) == len(TEXT_FIELDS)
        return metrics["tasks"]

    monkeypatch.setattr(profile, "TASK_BYTES", 100_000, raising=False)
    original_conf = spark.conf.getAll
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1kb"}
    ):
        assert count_tasks(20_000) > count_tasks(2000) + 30
    assert spark.conf.getAll == original_conf
