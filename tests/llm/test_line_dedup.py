"""Tests for line deduplication against a reference implementation, and for its line hash index."""

from collections import defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest

from malthouse.llm.line_dedup import drop_repeated_lines
from malthouse.llm.line_index import RUN_SCHEMA, LineIndex
from tests.llm.support import documents, prose, with_colliding_columns
from tests.support import (
    data_files,
    frame,
    nulls_first,
    get_physical_plan,
    collect_sorted_rows,
)

FOOTER = "Subscribe to our newsletter"


def reference_line_dedup(rows: list[tuple], min_documents: int = 3) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    docs_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs_by_line[normalize(line)].add((doc_id is not None, doc_id))

    def should_keep(doc_id: int | None, line: str) -> bool:
        matching_docs = docs_by_line[normalize(line)]
        return (
            len(normalize(line)) < 20
            or len(matching_docs) < min_documents
            or max(matching_docs)[1] == doc_id
        )

    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sorted(result, key=nulls_first)


@pytest.mark.parametrize(("batches", "min_documents"), [(1, 2), (5, 3), (2, 4)])
def test_result_is_independent_of_batch_count(batches, min_documents):
    rng = Random(1)
    lines = [prose(i, i % 9) for i in range(150)]
    rows = [
        (2**62 - 7 * n, "\n".join([FOOTER] * (n % 2) + rng.choices(lines, k=5)))
        for n in range(90)
    ]
    deduped_df = drop_repeated_lines(
        documents(rows), min_documents=min_documents, batches=batches
    )
    assert collect_sorted_rows(deduped_df) == reference_line_dedup(rows, min_documents)


def test_edge_case_rows():
    rows = [
        *((doc_id, f"{'é' * 19}\n{'🍺' * 20}\n") for doc_id in (1, 2, 3)),
        *(
            (doc_id, text)
            for doc_id, text in enumerate(
                ["É" * 20, "é" * 20, "é" * 20, f"\xa0{FOOTER}"], 4
            )
        ),
        (-8, f"\t {FOOTER.upper()}\x0b\r\nown"),
        (9, None),
        (10, ""),
        (11, "\n".join([FOOTER, "short"] * 40_000)),
        *[(12, "A line that only one id ever holds")] * 3,
        (12, f"other\n{FOOTER}"),
        (None, FOOTER),
        (None, f"first\n{FOOTER}"),
        (99, f"{FOOTER}\n{FOOTER}"),
    ]
    assert collect_sorted_rows(
        drop_repeated_lines(with_colliding_columns(documents(rows)))
    ) == reference_line_dedup(rows)


def test_empty_input():
    assert drop_repeated_lines(documents([])).isEmpty()


def batch(*hash_values: int):
    return frame(
        [(bytes([value]), doc_id) for value in hash_values for doc_id in (1, 2)],
        RUN_SCHEMA,
    )


def test_index_compacts_full_levels_without_losing_hashes(spark, tmp_path):
    index_dir = str(tmp_path / "it's an index")
    for batch_id in range(5):
        index = LineIndex(spark, index_dir, fanout=2)
        added_df = index.add(batch_id, batch(*range(20 * batch_id + 20)))
        assert collect_sorted_rows(added_df) == [
            (bytes([value]), 2) for value in range(20 * batch_id, 20 * batch_id + 20)
        ]
    assert [[len(runs) for runs in index.levels(n)] for n in range(5)] == [
        [1],
        [0, 1],
        [1, 1],
        [0, 0, 1],
        [1, 0, 1],
    ]

    hashes_by_file = [
        pq.read_table(path)["line_hash"].to_pylist()
        for path in data_files(f"{index_dir}/{index.levels(4)[2][0]}")
    ]
    assert sum(map(len, hashes_by_file)) == 80 and all(
        hashes == sorted(hashes) for hashes in hashes_by_file
    )
    assert collect_sorted_rows(index.add(4, batch(200))) == collect_sorted_rows(
        added_df
    )
    assert not spark.catalog.listTables()


def test_batch_join_does_not_shuffle_or_sort_existing_runs(
    spark, tmp_path, monkeypatch
):
    index = LineIndex(spark, str(tmp_path), fanout=4)
    plans = []
    index.add(0, batch(*range(30)))
    index.add(1, batch(*range(60)))
    original_write = index._write
    monkeypatch.setattr(
        index,
        "_write",
        lambda df, buckets: plans.append(get_physical_plan(df))
        or original_write(df, buckets),
    )
    index.add(2, batch(70))
    assert plans[0].count("SortMergeJoin") == plans[0].count("Bucketed: true") == 2
    assert (
        plans[0].count("Sort [") == 1
        and "Exchange" not in plans[0].partition("LocalTableScan")[2]
    )
