"""Test the generic operators against brute-force results on skewed data."""

from collections import Counter, defaultdict
from itertools import accumulate, groupby, pairwise, product
from math import asin, cos, radians, sin, sqrt
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
)

from malthouse.operators import near_texts
from malthouse.operators.components import connected_components
from malthouse.operators.edit_patterns import find_shared_patterns
from malthouse.operators.joins import lookup_join, salted_join
from malthouse.operators.near_texts import find_fuzzy_pairs
from malthouse.operators.nearest import find_nearest_neighbours
from malthouse.operators.ordered import running_total, with_trailing_values
from tests.support import (
    counted_work,
    edit_distance,
    frame,
    get_physical_plan,
    collect_sorted_rows,
)

ROWS = [
    (Random(step).choice(["hot", "hot", "hot", "a", "b", None]), step, step % 7 - 2)
    for step in range(200)
]
SCHEMA = "key string, step int, amount int"
TEXTS_SCHEMA = "town string, text string, rank int"


def groups() -> list[list[tuple]]:
    sorted_rows = sorted(ROWS, key=lambda row: (str(row[0]), row[1]))
    return [list(rows) for _, rows in groupby(sorted_rows, key=lambda row: row[0])]


def test_running_totals_accumulate_across_partitions(either_size):
    expected = {
        (*row, cumulative_sum, sum(other[2] for other in rows))
        for rows in groups()
        for row, cumulative_sum in zip(rows, accumulate(row[2] for row in rows))
    }
    totals = running_total(frame(ROWS, SCHEMA), ["key"], ["step"], col("amount"))
    assert Counter(collect_sorted_rows(totals)) == Counter(expected)


def test_trailing_values_span_block_boundaries(as_if_large):
    expected = {
        row[1]: [previous[2] for previous in rows[:position][-7:]]
        for rows in groups()
        for position, row in enumerate(rows)
    }
    trailing = with_trailing_values(
        frame(ROWS, SCHEMA), ["key"], ["step"], "amount", 7, "before"
    )
    assert collect_sorted_rows(trailing.select("step", "before")) == sorted(
        expected.items()
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_is_null_safe(either_size, how):
    labels = {"hot": "H", None: "N", "unused": "U"}
    joined = lookup_join(
        frame(ROWS, SCHEMA),
        frame(labels.items(), "key string, label string"),
        ["key"],
        how,
        spread="step",
    )
    expected = [
        (*row, labels.get(row[0])) for row in ROWS if how == "left" or row[0] in labels
    ]
    assert Counter(collect_sorted_rows(joined)) == Counter(expected)
    assert ("BroadcastHashJoin" in get_physical_plan(joined)) == (
        either_size == "small"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_does_not_broadcast_exploded_rows(spark, how):
    exploded_df = spark.range(10).withColumn("key", explode(sequence(lit(1), lit(100))))
    lookup_df = exploded_df.groupBy("key").count()
    joined = salted_join(exploded_df, lookup_df, ["key"], how, spread="id")
    assert sorted((row.id, row.key) for row in joined.collect()) == list(
        product(range(10), range(1, 101))
    )
    assert "BroadcastExchange" not in get_physical_plan(joined)


def test_salted_join_distributes_hot_key_across_partitions(spark, no_shortcuts):
    skewed_df = spark.range(4000).withColumn("key", (col("id") < 0).cast("int"))
    joined = salted_join(
        skewed_df,
        frame([(0, "x")], "key int, label string"),
        ["key"],
        "left",
        spread="id",
    )
    partition_sizes = Counter(
        row.task for row in joined.withColumn("task", spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 4000 and max(partition_sizes.values()) < 1300


def test_connected_components_handles_long_chains_and_stars(either_size):
    rng = Random(5)
    nodes = rng.sample(range(1000), 150)
    chain = nodes[:70]
    star = nodes[70:140]
    ring = nodes[140:]
    edges = [
        *pairwise(chain),
        *((leaf, max(star)) for leaf in star),
        *pairwise(ring * 2),
        (2000, 2000),
    ]
    expected = sorted(
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    )
    assert (
        collect_sorted_rows(
            connected_components(frame(edges, "a int, b int"), "a", "b")
        )
        == expected
    )


def make_similar_text_rows() -> list[tuple]:
    """Generate (town, text, rank) rows, using small alphabets to produce many kinds of near-duplicates."""
    rng = Random(6)
    short_texts = [
        "".join(letters)
        for length in range(4)
        for letters in product("ab\U0001f37a", repeat=length)
    ]
    stems = ["".join(rng.choices("abé", k=rng.randrange(2, 9))) for _ in range(120)]
    texts = {
        *short_texts,
        *stems[:60],
        *(f"the {stem} brewing co" for stem in stems),
        "x" * 300,
        "x" * 150 + "y" + "x" * 148,
    }
    rows = [
        *((None, text) for text in sorted(texts)),
        ("elsewhere", "ab"),
        ("elsewhere", "abcd"),
    ]
    return [(*row, rank) for row, rank in zip(rows, rng.sample(range(1000), len(rows)))]


def brute_force_similar_pairs(rows: list[tuple]) -> set[tuple[int, int, int]]:
    """Return (left rank, edit distance, right rank) for all pairs in the same town at edit distance 1 or 2."""
    pairs = ((left, right) for left in rows for right in rows if left[0] == right[0])
    return {
        (left[2], distance, right[2])
        for left, right in pairs
        if 0 < (distance := edit_distance(left[1], right[1])) <= 2
    }


@pytest.mark.parametrize("crowd", [0, 6, 1000])
def test_fuzzy_pairs_are_valid_and_include_best_match_for_any_bucket_threshold(
    monkeypatch, crowd
):
    def get_best_matches(pairs: set[tuple]) -> list[tuple]:
        return [
            min(candidates)
            for _, candidates in groupby(sorted(pairs), key=lambda pair: pair[0])
        ]

    monkeypatch.setattr(near_texts, "CROWD", crowd)
    rows = make_similar_text_rows()
    pairs = find_fuzzy_pairs(
        frame(rows, TEXTS_SCHEMA), ["town"], "text", prefer=["rank"]
    )
    actual = set(
        collect_sorted_rows(
            pairs.select("one.rank", "edits", col("other.rank").alias("other_rank"))
        )
    )
    expected = brute_force_similar_pairs(rows)
    assert actual <= expected and get_best_matches(actual) == get_best_matches(expected)
    assert crowd < 1000 or actual == expected


@pytest.mark.parametrize("in_capital", [0, 300])
def test_texts_in_small_blocks_are_not_shuffled_per_segment(
    spark, no_shortcuts, in_capital
):
    rng = Random(10)
    towns = [*map(str, range(200))] * 10 + ["capital"] * in_capital
    rows = [
        (town, "".join(rng.choices("abcdefgh", k=12)), rank)
        for rank, town in enumerate(towns)
    ]
    rows += [(town, text[1:], -1 - rank) for town, text, rank in rows[::23]]
    with counted_work(spark) as metrics:
        pairs = find_fuzzy_pairs(
            frame(rows, TEXTS_SCHEMA), ["town"], "text", prefer=["rank"]
        ).collect()
    assert {
        (pair.one.rank, pair.edits, pair.other.rank) for pair in pairs
    } == brute_force_similar_pairs(rows)
    assert len(rows) <= metrics["rows_shuffled"] < 3 * len(rows) + 27 * in_capital


def make_numbered_df(rows: list[tuple]):
    return frame(rows, TEXTS_SCHEMA).withColumnRenamed("rank", "row_no")


def make_repetitive_text_rows() -> list[tuple]:
    """Generate towns of varying size to cover each edit type from both the more and the less frequent side."""
    rng = Random(8)
    texts = [
        "".join(letters)
        for length in range(7)
        for letters in product("ab", repeat=length)
    ]
    rows = [
        (str(town), text)
        for town in range(150)
        for text in rng.sample(texts, rng.choice([3, 6, 12, 25]))
    ]
    return [(*row, rank) for rank, row in enumerate(rows)]


@pytest.mark.parametrize(
    "rows",
    [make_similar_text_rows(), make_repetitive_text_rows()],
    ids=["similar", "repetitive"],
)
def test_min_wildcard_count_of_shared_patterns_equals_edit_distance(as_if_large, rows):
    rows_by_pattern = defaultdict(lambda: (set(), set()))
    for row in find_shared_patterns(make_numbered_df(rows), ["town"], "text").collect():
        rows_by_pattern[row.pattern][row.seeks].add(row.row_no)

    wildcard_counts = defaultdict(set)
    for pattern, (indexed, probes) in rows_by_pattern.items():
        for pair in product(probes, indexed):
            wildcard_counts[pair].add(pattern.holes)
    assert {
        (left, min(counts), right)
        for (left, right), counts in wildcard_counts.items()
        if left != right
    } == brute_force_similar_pairs(rows)


def test_every_shared_pattern_has_a_probe_row_and_a_different_indexed_row():
    rows_by_pattern = defaultdict(lambda: (set(), set()))
    for row in find_shared_patterns(
        make_numbered_df(make_repetitive_text_rows()), ["town"], "text"
    ).collect():
        rows_by_pattern[row.pattern][row.seeks].add(row.row_no)
    assert rows_by_pattern and all(
        indexed and probes and len(indexed | probes) > 1
        for indexed, probes in rows_by_pattern.values()
    )


def test_variant_shared_by_all_texts_is_distributed_across_partitions(no_shortcuts):
    rows = [(None, f"{chr(0x4E00 + rank)} brewery", rank) for rank in range(2000)]
    patterns = find_shared_patterns(make_numbered_df(rows), ["town"], "text")
    per_partition = patterns.withColumn("task", spark_partition_id()).groupBy(
        "pattern.variant", "task"
    )
    assert (
        0
        < max(row[-1] for row in per_partition.agg(count_distinct("row_no")).collect())
        < 700
    )


def test_pattern_count_for_near_duplicates_does_not_grow_with_text_length():
    def make_typo_rows(length: int) -> tuple[list[tuple], list[int]]:
        rng = Random(9)
        base = "".join(rng.choices("abcdefgh ", k=length))
        positions = rng.choices(range(length), k=400)
        return [
            (None, f"{base[:pos]}{chr(0x4E00 + n)}{base[pos + 1 :]}", n)
            for n, pos in enumerate(positions)
        ], positions

    for length in (40, 2000):
        assert (
            find_shared_patterns(
                make_numbered_df(make_typo_rows(length)[0]), ["town"], "text"
            ).count()
            < 400 * 150
        )

    rows, positions = make_typo_rows(2000)
    best_matches = [
        min(
            (1 + (other_pos != pos), other_rank)
            for other_rank, other_pos in enumerate(positions)
            if other_rank != rank
        )
        for rank, pos in enumerate(positions)
    ]
    pairs = find_fuzzy_pairs(
        frame(rows, TEXTS_SCHEMA), ["town"], "text", prefer=["rank"]
    )
    actual = (
        pairs.groupBy("one.rank").agg(F.min(struct("edits", "other.rank"))).collect()
    )
    assert sorted(actual) == list(enumerate(best_matches))


def test_mutually_similar_texts_do_not_produce_all_pairs():
    letters = [chr(0x4E00 + i) for i in range(50)]
    rows = [
        (None, f"{first}{second} brewery", 0)
        for first, second in product(letters, repeat=2)
    ]
    pairs = find_fuzzy_pairs(
        frame(rows, TEXTS_SCHEMA), ["town"], "text", prefer=["text"]
    )
    match_stats = collect_sorted_rows(
        pairs.groupBy("one").agg(F.count("*"), F.min("edits")).drop("one")
    )
    assert len(match_stats) == len(rows) and all(
        count < 50 and distance == 1 for count, distance in match_stats
    )


def haversine_km(origin: tuple, destination: tuple) -> float:
    hav_lat, hav_lon = (
        sin(radians(end - start) / 2) ** 2 for start, end in zip(origin, destination)
    )
    return (
        2
        * 6371
        * asin(
            min(
                1,
                sqrt(
                    hav_lat
                    + cos(radians(origin[0])) * cos(radians(destination[0])) * hav_lon
                ),
            )
        )
    )


def test_nearest_neighbours_in_dense_clusters_near_pole_and_across_antimeridian(
    either_size,
):
    rng = Random(7)
    areas = [
        (48, 11, 0.00001),
        (48, 11, 0.01),
        (48, 11, 0.9),
        (-17, 180, 0.2),
        (89.9, 0, 0.09),
        (0, 0, 0.1),
    ]
    random_coords = [
        (
            lat + rng.uniform(-width, width),
            lon + rng.uniform(-width, width) / cos(radians(lat)),
        )
        for lat, lon, width in areas * 50
    ]
    coords = [
        *((lat, (lon + 180) % 360 - 180) for lat, lon in random_coords),
        *[(48.001, 11.0)] * 100,
        (-60.0, 5.0),
    ]
    points = {f"p{i}": point for i, point in enumerate(coords)}

    points_df = frame(
        [(key, *point) for key, point in points.items()],
        "id string, lat double, lon double",
    )
    rows = find_nearest_neighbours(points_df, within_km=10).collect()
    assert sorted(row.id for row in rows) == sorted(points)
    for row in rows:
        km, nearest_id = min(
            (haversine_km(points[row.id], point), key)
            for key, point in points.items()
            if key != row.id
        )
        assert row[1:] == (
            (nearest_id, pytest.approx(km, abs=1e-9)) if km <= 10 else (None, None)
        )
