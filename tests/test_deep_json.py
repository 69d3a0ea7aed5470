"""Values stay as they were written, however deeply a neighbour is nested. The records are made up for the tests."""

import pytest

from malthouse.audits.queries import bronze_schema_drift
from malthouse.layers.queries import bronze_read
from malthouse.plans.queries import bronze_landing, medallion_run
from malthouse.sources.queries import paged_fetch
from tests.support import RUN_1, at, collect_sorted_rows, write_tables

NESTED = ["[" * depth + "1.10" + " ]" * depth for depth in (1, 13, 200, 1500)]
RECORDS = [
    '{"id":1.50,"city":"a","latitude":0.12345678901234567890123}',
    '{"id":1.5,"city":"a"}',
    *(
        f'{{"x":{nested},"id":"z{i}","city":"a","name":12.50}}'
        for i, nested in enumerate(NESTED)
    ),
]
IDS = ["1.50", "1.5", "z0", "z1", "z2", "z3"]


@pytest.fixture(scope="module")
def deep_data(spark, tmp_path_factory):
    pages = [f"[{','.join(RECORDS)}]", "[]"]
    lines = [
        f'{{"city":{nested},"name":12.50,"id":"{i}"}}'
        for i, nested in enumerate(NESTED)
    ]
    return write_tables(
        tmp_path_factory.mktemp("deep"),
        api_responses=[
            (1, RUN_1, page, 1, at(page), 5, 200, body)
            for page, body in enumerate(pages, 1)
        ],
        bronze_lines=[(seq, RUN_1, line) for seq, line in enumerate(lines)],
    )


def test_bronze_landing_preserves_raw_records(spark, deep_data):
    landed_df = bronze_landing(spark, deep_data).select("id", "record", "field_count")
    assert collect_sorted_rows(landed_df) == sorted(
        zip(IDS, RECORDS, [3, 2, 4, 4, 4, 4])
    )


def test_paged_fetch_preserves_raw_id_text(spark, deep_data):
    assert collect_sorted_rows(
        paged_fetch(spark, deep_data).select("record_no", "id")
    ) == list(enumerate(IDS, 1))


def test_gold_counts_distinct_ids_by_raw_text(spark, deep_data):
    assert collect_sorted_rows(medallion_run(spark, deep_data)) == [
        (RUN_1, None, None, "a", None, len(IDS))
    ]


def test_bronze_read_preserves_raw_values(spark, deep_data):
    bronze_df = bronze_read(spark, deep_data).select("id", "city", "name")
    assert collect_sorted_rows(bronze_df) == [
        (str(i), nested, "12.50") for i, nested in enumerate(NESTED)
    ]


def test_schema_drift_detects_field_types_after_nested_value(spark, deep_data):
    types_df = bronze_schema_drift(spark, deep_data).select(
        "field_name", "json_type", "record_count"
    )
    assert collect_sorted_rows(types_df) == [
        ("city", "array", 4),
        ("id", "string", 4),
        ("name", "number", 4),
    ]
