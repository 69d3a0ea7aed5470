"""Tests for bronze, silver and gold storage and the data quality gates between the layers."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from malthouse.errors import QualityError
from malthouse.layers.gates import GOLD_GATE, PAYLOAD_GATE, SILVER_GATE
from malthouse.layers.gold import GoldStore
from malthouse.layers.silver import SilverStore, to_silver
from malthouse.layers.sql import PAYLOAD_CTES
from malthouse.plans.queries import bronze_landing
from malthouse.schema import GOLD_GROUP_COLUMNS
from malthouse.session import default_settings
from malthouse.sources.tables import read_table
from tests.support import (
    RUN_1,
    RUN_2,
    data_files,
    frame,
    nulls_first,
    records,
    collect_sorted_rows,
    run_sql,
)

VALID_SILVER_METRICS = {
    "source_record_count": 10,
    "row_count": 9,
    "null_id_count": 0,
    "null_name_count": 0,
    "null_country_count": 0,
    "null_brewery_type_count": 0,
    "records_without_location_count": 0,
}
VALID_GOLD_METRICS = {
    "silver_rows": 9,
    "row_count": 4,
    "aggregated_brewery_count": 9,
    "location_count": 3,
}


def make_metrics_df(metrics: dict):
    return frame(
        [(RUN_1, *metrics.values())],
        ", ".join(["run_id string", *(f"{name} bigint" for name in metrics)]),
    )


@pytest.mark.parametrize(
    ("gate", "values", "message"),
    [
        (PAYLOAD_GATE, {"record_count": 0, "missing_id_count": 0}, "zero records"),
        (
            PAYLOAD_GATE,
            {"record_count": 5000, "missing_id_count": 1200},
            "returned 1200 records without id",
        ),
        (
            SILVER_GATE,
            VALID_SILVER_METRICS | {"row_count": 0, "null_id_count": 1},
            "empty after transformation",
        ),
        (
            SILVER_GATE,
            VALID_SILVER_METRICS | {"null_id_count": 1, "row_count": 11},
            "null or blank ids",
        ),
        (SILVER_GATE, VALID_SILVER_METRICS | {"row_count": 11}, "more rows than"),
        (
            GOLD_GATE,
            VALID_GOLD_METRICS | {"row_count": 0, "aggregated_brewery_count": 0},
            "empty after aggregation",
        ),
        (
            GOLD_GATE,
            VALID_GOLD_METRICS | {"aggregated_brewery_count": 8},
            "does not match",
        ),
    ],
)
def test_quality_gate_raises_on_first_failed_check(gate, values, message):
    with pytest.raises(QualityError, match=message):
        gate.enforce(make_metrics_df(values))


def test_quality_warnings_are_ordered_and_non_blocking():
    metrics_df = make_metrics_df(
        VALID_SILVER_METRICS
        | {"null_name_count": 2, "records_without_location_count": 1}
    )
    SILVER_GATE.enforce(metrics_df)
    assert SILVER_GATE.verdicts(metrics_df)[RUN_1].warnings == [
        "1 records are missing city, state and country.",
        "2 records are missing brewery name.",
    ]


def test_silver_keeps_first_duplicate_and_uses_state_province_only_for_null_state():
    silver_df = to_silver(
        records(
            {"id": "a", "state_province": " North  End "},
            {"id": "a", "state": "later"},
            {"id": "A", "state": " ", "state_province": "unused"},
        )
    )
    assert collect_sorted_rows(silver_df.select("id", "state", "state_partition")) == [
        ("A", "", "unknown"),
        ("a", "north  end", "north_end"),
    ]


def test_landed_records_match_fetched_records(spark, awkward_data, either_size):
    def normalize_record(run_id: str, text: str) -> tuple[str, str]:
        return run_id, json.dumps(json.loads(text))

    landed = bronze_landing(spark, awkward_data).collect()
    fetched = collect_sorted_rows(
        run_sql(
            f"WITH {PAYLOAD_CTES} SELECT run_id, record::VARCHAR FROM landed",
            awkward_data,
        )
    )
    assert sorted(normalize_record(row.run_id, row.record) for row in landed) == sorted(
        normalize_record(*row) for row in fetched
    )
    assert any(row.id is None for row in landed)
    for row in landed:
        record = json.loads(row.record)
        assert row.record.isascii()
        assert (row.ingestion_date, row.field_count) == (row.run_id[:8], len(record))
        assert row.id == (None if record["id"] is None else str(record["id"]))


def test_non_blank_lines_are_routed_to_bronze_or_quarantine(lake):
    # The invalid lines are synthetic.
    lines = [
        '{"id": 2}',
        " ",
        '{"id": "a"',
        '[{"id": "a"}, {"id": "\\t"}]',
        ' [{"id": "é"}] ',
        '{"id": 1}',
    ]
    lake.quarantine.screen(
        frame([(seq, RUN_1, line) for seq, line in enumerate(lines)], "bronze_lines"),
        lake.bronze,
    )
    assert collect_sorted_rows(lake.quarantine.read()) == [
        (2, RUN_1, "malformed", lines[2]),
        (3, RUN_1, "missing_id", lines[3]),
    ]
    assert [
        row.line for row in lake.bronze.read_lines().orderBy("line_seq").collect()
    ] == [lines[0], *lines[4:]]


def test_bronze_preserves_line_order_across_files_and_splits(spark, lake, no_shortcuts):
    lines = [(seq, RUN_1, json.dumps({"id": seq})) for seq in range(400)]
    lake.bronze.write_lines(frame(reversed(lines), "bronze_lines"))
    assert len(data_files(lake.paths(RUN_1).bronze)) > 1
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert [
            row.line for row in lake.bronze.read_lines().orderBy("line_seq").collect()
        ] == [row[2] for row in lines]


def test_silver_writes_one_file_per_partition_and_prunes_by_normalized_state(
    spark, tmp_path
):
    store = SilverStore(spark, str(tmp_path / "silver"))
    states = ["North End", " north  end", "07", "a/b", "long " * 70, "nul\0"]
    silver_df = to_silver(
        records(
            *(
                {"id": str(i), "country": "Ys", "state": state}
                for i, state in enumerate(states)
            )
        )
    )
    store.write(silver_df)

    assert collect_sorted_rows(store.read()) == collect_sorted_rows(silver_df)
    assert len(data_files(store.folders.path(RUN_1))) == 5
    for state, expected_ids in {
        "NORTH END": ["0", "1"],
        "long_" * 69 + "long": ["4"],
        "7": [],
        "*": [],
    }.items():
        location_df = store.read_location("ys", state)
        assert sorted(row.id for row in location_df.collect()) == expected_ids
        assert len(location_df.inputFiles()) == min(len(expected_ids), 1)


def test_partition_values_within_length_limit_round_trip_with_plain_parquet_reader(
    spark, tmp_path
):
    within_limit = ["a" * 100, "a" * 239, "я" * 119, "/" * 79]
    too_long = ["a" * 240, "я" * 120, "/" * 80]
    silver_df = to_silver(
        records(
            *(
                {"id": state, "country": "Ys", "state": state}
                for state in within_limit + too_long
            )
        )
    )
    SilverStore(spark, str(tmp_path / "silver")).write(silver_df)
    matched_df = spark.read.parquet(str(tmp_path / "silver")).filter(
        "state_partition = state"
    )
    assert sorted(row.state for row in matched_df.collect()) == sorted(within_limit)


def test_gold_is_globally_sorted_across_files(
    spark, tmp_path, awkward_data, no_shortcuts
):
    store = GoldStore(spark, str(tmp_path / "gold"))
    gold_df = read_table(spark, awkward_data, "gold_archive").filter(
        col("run_id") == RUN_2
    )
    store.write(gold_df)
    files = data_files(store.folders.path(RUN_2))
    rows = [
        tuple(row.values())
        for path in files
        for row in pq.ParquetFile(path).read(GOLD_GROUP_COLUMNS).to_pylist()
    ]
    assert len(files) > 1 and len(rows) == gold_df.count()
    assert rows == sorted(rows, key=nulls_first)

    store.write(gold_df, max_files=1)
    assert len(data_files(store.folders.path(RUN_2))) == 1
