"""Per-stage and end-to-end corpus pipeline tests. The low-quality documents and benchmark item are synthetic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from malthouse.llm.corpus import DOCUMENT_COLUMNS, SCHEMAS
from malthouse.llm.mixing import (
    allocate_samples,
    assign_round_robin_schedules,
    build_training_order,
)
from tests.llm.support import documents, prose, with_colliding_columns
from tests.support import arrow_table, collect_sorted_rows

BENCHMARK_ITEM = prose("item", 40)
CLEAN_DOCS = [
    (doc_id, prose(doc_id, 80 + doc_id % 40), "abc"[doc_id % 3])
    for doc_id in range(240)
]
LOW_QUALITY_DOCS = [
    (1000 + i, prose(-i).replace(" ", "### "), "a") for i in range(1, 31)
]
INJECTED_DOCS = [
    (2000, CLEAN_DOCS[5][1], "b"),
    (2001, f"{CLEAN_DOCS[6][1]} and so on", "c"),
    (2002, f"{prose('leak')} {BENCHMARK_ITEM.upper()}", "c"),
    (2003, "too short", "a"),
]


@pytest.fixture(scope="module")
def corpus_data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id < 1000))
        for doc_id, _, _ in (CLEAN_DOCS + LOW_QUALITY_DOCS)[::2]
    ]
    pq.write_table(
        documents(CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS).toArrow(),
        data_dir / "documents.parquet",
    )
    pq.write_table(arrow_table(labels, SCHEMAS["labels"]), data_dir / "labels.parquet")
    pq.write_table(
        arrow_table([(1, BENCHMARK_ITEM)], SCHEMAS["benchmark"]),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_shards_contain_only_clean_documents_with_allocated_copies_in_training_order(
    spark, corpus_data
):
    clean_df = documents(CLEAN_DOCS)
    schedules = assign_round_robin_schedules(clean_df)
    expected = [
        (row.doc_id, row.text)
        for row in build_training_order(
            allocate_samples(clean_df, schedules), schedules
        ).collect()
    ]

    result = collect_sorted_rows(
        corpus_pipeline.run(spark, corpus_data).select(
            "shard", "slot", "doc_id", "text"
        )
    )
    assert Counter(row[2:] for row in result) == Counter(expected)
    for shard in range(16):
        shard_rows, expected_iter = [row for row in result if row[0] == shard], iter(
            expected
        )
        assert shard_rows and [row[1] for row in shard_rows] == list(
            range(len(shard_rows))
        )
        assert all(row[2:] in expected_iter for row in shard_rows)


EDGE_CASE_IDS_KEPT_BY_STAGE = {
    "quality_rules": [None, 3, 3, 5],
    "jaccard_join": [None, -2, -1, 3, 3, 5],
    "decontamination": [None, -2, -1, 3, 3, 5],
    "mixing": [None] * 3 + [3] * 6 + [5],
    "sharding": [None, -2, -1, 3, 3, 5],
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus_data, name, stage
):
    rows = [
        (-2, None),
        (-1, ""),
        *[(3, prose(3))] * 2,
        (None, prose(4)),
        (5, prose(5, 100_000), "long"),
    ]
    result_df = stage(spark, with_colliding_columns(documents(rows)), corpus_data)
    assert result_df.columns == [
        *DOCUMENT_COLUMNS,
        *["shard", "slot"] * (name == "sharding"),
    ]
    assert [
        doc_id for doc_id, in collect_sorted_rows(result_df.select("doc_id"))
    ] == EDGE_CASE_IDS_KEPT_BY_STAGE[name]
    assert stage(spark, documents([]), corpus_data).isEmpty()
