"""Test sketch estimates against exact results on inputs that exceed sketch capacity."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, when

from malthouse.operators.frames import union_all
from malthouse.operators.runs import filter_runs
from malthouse.sketches import queries
from malthouse.sketches.distinct import PlaceSketches, estimate_run_overlaps
from malthouse.sketches.spread import find_frequent_locations
from tests.support import (
    RUN_1,
    RUN_2,
    RUN_3,
    normalize_text,
    collect_sorted_rows,
    read_table_rows,
)

ID_RANGES = {
    RUN_1: range(0, 200_000),
    RUN_2: range(50_000, 300_000),
    RUN_3: range(299_000, 301_000),
}


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


@pytest.fixture
def many_ids(spark):
    run_dfs = (
        spark.range(ids.start, ids.stop).withColumn("run_id", lit(run_id))
        for run_id, ids in ID_RANGES.items()
    )
    return union_all(run_dfs).withColumns(
        {"id": col("id").cast("string"), "country": lit("Ys")}
    )


def test_stored_sketches_merge_across_runs_and_are_overwritten_per_run(
    spark, tmp_path, many_ids
):
    sketches = PlaceSketches(spark, str(tmp_path))
    sketches.add(filter_runs(many_ids, [RUN_1, RUN_2]))
    sketches.add(filter_runs(many_ids, [RUN_2, RUN_3]))
    expected = [
        (run_id, "ys", len(ids), approx_count(len(ids)), approx_count(ids.stop))
        for run_id, ids in ID_RANGES.items()
    ]
    assert collect_sorted_rows(sketches.estimates()) == expected


def test_approx_distinct_places_handles_edge_case_ids_and_countries(
    spark, awkward_data
):
    ids = defaultdict(list)
    for row in read_table_rows(awkward_data, "bronze_records"):
        if row["id"] is not None:
            ids[row["run_id"], normalize_text(row["country"]) or "unknown"].append(
                row["id"]
            )

    expected, cumulative_ids = [], defaultdict(set)
    for (run_id, country), place_ids in sorted(ids.items()):
        cumulative_ids[country].update(place_ids)
        expected.append(
            (
                run_id,
                country,
                len(place_ids),
                approx_count(len(set(place_ids))),
                approx_count(len(cumulative_ids[country])),
            )
        )
    assert (
        collect_sorted_rows(queries.approx_distinct_places(spark, awkward_data))
        == expected
    )


def exact_overlaps(ids: dict[str, set]) -> list[tuple]:
    sizes = [
        (a, b, len(ids[a] & ids[b]), len(ids[a] | ids[b]))
        for a, b in combinations(sorted(ids), 2)
    ]
    return [
        (a, b, pytest.approx(intersection / union, abs=0.03), approx_count(union))
        for a, b, intersection, union in sizes
    ]


def test_overlap_estimates_for_large_runs_are_within_tolerance(many_ids):
    assert collect_sorted_rows(estimate_run_overlaps(many_ids)) == exact_overlaps(
        {run_id: set(ids) for run_id, ids in ID_RANGES.items()}
    )


def test_overlap_estimates_exclude_runs_without_ids(spark, awkward_data):
    ids = defaultdict(set)
    for row in read_table_rows(awkward_data, "bronze_records"):
        if row["id"] is not None:
            ids[row["run_id"]].add(row["id"])
    assert len(ids) == 4
    assert collect_sorted_rows(
        queries.approx_run_overlap(spark, awkward_data)
    ) == exact_overlaps(ids)


def test_finds_frequent_locations_in_long_tailed_data(spark):
    bucket = col("id") % 1000
    city = when(bucket < 333, " RIO").when(bucket < 343, None).when(bucket < 353, "")
    city = city.when(bucket < 357, "rare").otherwise(col("id").cast("string"))
    null_string = lit(None).cast("string")
    other_columns = {
        "country": null_string,
        "state": null_string,
        "state_province": lit("X"),
        "brewery_type": null_string,
    }
    actual = find_frequent_locations(
        spark.range(100_000).withColumns({"city": city, **other_columns})
    )

    expected_counts = {None: 1000, "": 1000, "rio": 33_300}
    assert collect_sorted_rows(actual) == [
        (None, "x", name, pytest.approx(count, abs=500), 100_000)
        for name, count in expected_counts.items()
    ]


def test_lag_quantile_rank_error_is_within_half_a_percentage_point(spark, any_data):
    lags = defaultdict(dict)
    for row in read_table_rows(any_data, "log_events"):
        lags[row["event"]][row["event_id"]] = (
            row["received_at"] - row["logged_at"]
        ) // timedelta(microseconds=1)

    rows = collect_sorted_rows(queries.approx_log_lag_quantiles(spark, any_data))
    assert [row[:3] for row in rows] == [
        (name, pct, len(lags[name])) for name in sorted(lags) for pct in (50, 90, 99)
    ]
    for name, pct, count, lag in rows:
        sorted_lags = sorted(lags[name].values())
        assert 100 * bisect_left(sorted_lags, lag) / count <= pct + 0.5
        assert 100 * bisect_right(sorted_lags, lag) / count >= pct - 0.5
