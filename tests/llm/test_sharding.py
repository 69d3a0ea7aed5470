"""Tests for bin packing documents into shards."""

from collections import defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from malthouse.llm import sharding
from malthouse.llm.sharding import (
    assign_shards,
    pack_bins,
    join_shard_assignments,
    write_shards,
)
from tests.llm.support import documents, prose, with_colliding_columns
from tests.support import data_files, collect_sorted_rows


def make_skewed_texts() -> list[str]:
    """Return texts skewed by byte size, token count or row count, including some duplicates."""
    rng = Random(6)
    text_factories = [
        lambda n: "x" * (8 * n),
        lambda n: "y " * (4 * n),
        lambda n: prose(n, n),
        lambda n: "",
    ]
    texts = [
        f"{i} {rng.choice(text_factories)(int(rng.lognormvariate(3, 1)))}"
        for i in range(3000)
    ]
    return texts + rng.choices(texts[:40], k=400)


def group_by_shard(assignments_df) -> dict[int, list]:
    shards = defaultdict(list)
    for row in assignments_df.orderBy("slot").collect():
        shards[row.shard].append(row)
    assert all(
        [row.slot for row in rows] == list(range(len(rows))) for rows in shards.values()
    )
    return shards


def spread(shards: dict[int, list]) -> np.ndarray:
    loads = np.array(
        [
            np.sum([(row.size, row.tokens, 1) for row in rows], axis=0)
            for rows in shards.values()
        ]
    )
    return loads.max(axis=0) / loads.min(axis=0)


def test_pack_bins_picks_bin_whose_remaining_capacity_best_matches_load():
    remaining_capacity = np.array([[0.9, 0.1, 0.1], [0.1, 0.9, 0.1], [0.1, 0.1, 0.9]])
    assert pack_bins(
        np.array([[0, 0, 0.5], [0.5, 0, 0], [0, 0.5, 0]]), remaining_capacity
    ).tolist() == [2, 0, 1]
    assert np.diag(remaining_capacity) == pytest.approx([0.4] * 3)


@pytest.mark.parametrize("lane_groups", [64, 512])
def test_balances_bytes_tokens_and_rows_and_colocates_duplicates(
    monkeypatch, lane_groups
):
    monkeypatch.setattr(sharding, "LANE_GROUPS_PER_SHARD", lane_groups)
    texts = make_skewed_texts()
    assignments_df = assign_shards(documents(enumerate(texts)), shards=8)
    shards = group_by_shard(assignments_df)
    assert (
        sorted(shards) == list(range(8)) and (spread(shards) < [1.02, 1.05, 1.05]).all()
    )
    assert sorted(row.doc_id for rows in shards.values() for row in rows) == list(
        range(len(texts))
    )
    assert sum(
        len({texts[row.doc_id] for row in rows}) for rows in shards.values()
    ) == len(set(texts))
    assert collect_sorted_rows(
        assign_shards(documents(enumerate(texts)).repartition(7), shards=8)
    ) == collect_sorted_rows(assignments_df)


@pytest.mark.parametrize("copy", ["", prose("copy", 80)], ids=["empty", "long"])
def test_splits_duplicate_group_that_exceeds_shard_capacity(copy):
    shards = group_by_shard(
        assign_shards(
            documents(enumerate(make_skewed_texts() + [copy] * 1700)), shards=8
        )
    )
    assert (spread(shards) < 1.06).all()


def test_groups_larger_than_a_packing_partition_are_balanced_by_smaller_groups(
    monkeypatch,
):
    monkeypatch.setattr(sharding, "LANE_GROUPS_PER_SHARD", 16)
    # Equal-length texts rule out a bytes vs. rows trade-off, so only the packing partitions (lanes) can cause skew.
    texts = [f"text {i:05}" for i in [*range(30_000), *list(range(27)) * 110]]
    assert (
        spread(group_by_shard(assign_shards(documents(enumerate(texts)), shards=8)))
        < 1.01
    ).all()


def test_written_shards_contain_texts_in_requested_order(tmp_path):
    texts = make_skewed_texts()[:300]
    corpus_df = documents(enumerate(texts))
    write_shards(
        corpus_df,
        assign_shards(corpus_df, 3, order=[-col("doc_id")]),
        str(tmp_path / "out"),
    )
    rows_by_shard = [
        [
            row
            for path in data_files(tmp_path / f"out/shard={shard}")
            for row in pq.read_table(path).to_pylist()
        ]
        for shard in range(3)
    ]
    for rows in rows_by_shard:
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        assert rows == sorted(rows, key=lambda row: -row["doc_id"])
    assert sorted(
        (row["doc_id"], row["text"]) for rows in rows_by_shard for row in rows
    ) == list(enumerate(texts))


def test_edge_case_rows():
    large_text = "é " * 500_000
    rows = [
        (None, "a"),
        (1, None),
        (2, ""),
        (3, large_text),
        (4, "b"),
        (4, "b"),
        (4, "b", "x"),
    ]
    input_df = with_colliding_columns(documents(rows))
    assignments_df = assign_shards(input_df)
    group_by_shard(assignments_df)
    assert collect_sorted_rows(
        assignments_df.select("doc_id", "size", "tokens", "text_crc32")
    ) == [
        (None, 2, 1, crc32(b"a")),
        (1, 1, 0, 0),
        (2, 1, 0, 0),
        (3, 1_500_001, 500_000, crc32(large_text.encode())),
        *[(4, 2, 1, crc32(b"b"))] * 3,
    ]
    assert collect_sorted_rows(
        join_shard_assignments(input_df, assignments_df).drop("shard", "slot")
    ) == collect_sorted_rows(input_df.drop("shard", "slot"))
    assert assign_shards(documents([])).isEmpty()
