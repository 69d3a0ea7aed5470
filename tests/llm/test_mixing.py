"""Tests for source mixing: sampling targets, upsampling and training order."""

from collections import defaultdict

import numpy as np
import pytest

from malthouse.llm import mixing
from malthouse.llm.mixing import (
    allocate_samples,
    allocate_capped_shares,
    assign_round_robin_schedules,
    build_training_order,
)
from tests.llm.support import documents, prose, with_colliding_columns
from tests.support import collect_sorted_rows

SCHEDULES = {"fading": (4, 0), "bump": (0, 0, 6, 1), "scarce": (3, 3), None: (1, 1)}


def corpus():
    sources = (
        ["fading"] * 400
        + ["bump"] * 150
        + ["scarce"] * 10
        + [None] * 100
        + ["unlisted"] * 20
    )
    return documents(
        (doc_id, prose(doc_id, 1 + doc_id % 13), source)
        for doc_id, source in enumerate(sources)
    )


def test_excess_is_redistributed_until_no_cap_is_exceeded():
    weights = {"a": 3, "b": 2, "c": 1, None: 1, "idle": 0}
    caps = {"a": 10, "b": 30, "c": 99, None: 99, "idle": 99}
    assert allocate_capped_shares(100, weights, caps) == {
        "a": 10,
        "b": 30,
        "c": 30,
        None: 30,
    }
    assert allocate_capped_shares(1000, weights, caps) == {
        "a": 10,
        "b": 30,
        "c": 99,
        None: 99,
    }


def test_each_source_is_within_half_a_document_of_its_target():
    rows_by_source = defaultdict(list)
    for row in allocate_samples(corpus(), SCHEDULES).collect():
        rows_by_source[row.source].append(row)

    targets = {source: rows[0].target for source, rows in rows_by_source.items()}
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    assert sum(targets.values()) == pytest.approx(
        sum(sizes.values()) - sizes["unlisted"]
    )
    assert (targets["scarce"], targets["unlisted"]) == (3 * sizes["scarce"], 0)
    assert [
        targets["fading"] / targets[None],
        targets["bump"] / targets[None],
    ] == pytest.approx([2, 6.5 / 3])
    for source, rows in rows_by_source.items():
        copies = [row.copies for row in rows]
        assert abs(sum(row.size * row.copies for row in rows) - targets[source]) <= 6.5
        assert max(copies) <= min(3, min(copies) + 1) and {
            row.source_size for row in rows
        } == {sizes[source]}


def test_cumulative_source_size_tracks_schedule_integral():
    ordered_rows = build_training_order(
        allocate_samples(corpus(), SCHEDULES), SCHEDULES
    ).collect()
    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )

    grid = np.linspace(0, 1, 300_001)
    cumulative_sizes = defaultdict(int)
    integrals = {
        source: np.cumsum(np.interp(grid, np.linspace(0, 1, len(schedule)), schedule))
        for source, schedule in SCHEDULES.items()
    }
    for row in ordered_rows:
        expected_fraction = (
            np.interp(row.position, grid, integrals[row.source])
            / integrals[row.source][-1]
        )
        assert cumulative_sizes[row.source] + row.size / 2 == pytest.approx(
            expected_fraction * row.target, abs=0.05
        )
        cumulative_sizes[row.source] += row.size


def test_allocation_depends_on_seed_but_not_partitioning(monkeypatch):
    baseline = collect_sorted_rows(allocate_samples(corpus(), SCHEDULES))
    monkeypatch.setattr(mixing, "shuffle_partitions", lambda spark: 300)
    assert (
        collect_sorted_rows(allocate_samples(corpus().repartition(7), SCHEDULES))
        == baseline
        != collect_sorted_rows(allocate_samples(corpus(), SCHEDULES, seed=1))
    )


def test_schedules_are_assigned_round_robin_in_code_point_order_with_nulls_last(
    monkeypatch,
):
    input_df = documents((1, "", source) for source in [None, "é", "a", "Z", "", "a"])
    assert list(assign_round_robin_schedules(input_df).items()) == list(
        zip(["", "Z", "a", "é", None], mixing.RAMPS * 2)
    )
    monkeypatch.setattr(mixing, "MAX_SOURCES", 4)
    with pytest.raises(ValueError, match="up to 4 sources"):
        assign_round_robin_schedules(input_df)


def test_edge_case_rows():
    rows = [
        (1, None, "void"),
        (2, " \t", "void"),
        (3, "a\xa0b " * 200_000, None),
        *[(None, "x y", "twins")] * 2,
    ]
    input_df = with_colliding_columns(documents([*rows, (4, "", "twins")]))
    schedules = assign_round_robin_schedules(input_df)
    allocated_df = allocate_samples(input_df, schedules)
    assert collect_sorted_rows(
        allocated_df.select("doc_id", "size", "source_size", "target", "copies")
    ) == [
        *[(None, 2, 4, 12, 3)] * 2,
        (1, 0, 0, 0, 0),
        (2, 0, 0, 0, 0),
        (3, 200_000, 200_000, 199_992, 1),
        (4, 0, 4, 12, 0),
    ]
    positions = collect_sorted_rows(
        build_training_order(allocated_df, schedules).select("position", "key")
    )
    assert len(set(positions)) == 7 and all(
        0 < position < 1 and key == "in the way" for position, key in positions
    )
    assert build_training_order(allocate_samples(documents([]), {}), {}).isEmpty()
