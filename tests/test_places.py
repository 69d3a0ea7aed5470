"""Matching names, merging spellings and drawing territories. All places are made up for the tests."""

from collections import defaultdict
from math import dist
from statistics import fmean

import pytest

from malthouse.layers.silver import get_current_places
from malthouse.layers.sql import GOLD_BUILD
from malthouse.operators import near_texts
from malthouse.places import queries
from malthouse.places.coordinates import cluster_territories
from malthouse.places.duplicates import count_businesses, find_closest_names
from malthouse.places.spellings import merge_spellings
from malthouse.places.sql import COORDINATE_AUDIT
from malthouse.sources.tables import read_table
from tests.support import (
    normalize_text,
    edit_distance,
    reference_place_rows,
    records,
    collect_sorted_rows,
    run_sql,
)


def test_name_matches_equal_brute_force_results(spark, any_data):
    names_by_location = defaultdict(dict)
    for place in reference_place_rows(any_data):
        if (name := normalize_text(place["name"])) and place["city"]:
            names_by_location[place["country"], place["state"], place["city"]][
                place["id"]
            ] = name

    expected = []
    for names in names_by_location.values():
        for place_id, name in names.items():
            candidates = [
                (edit_distance(name, other_name), other_id)
                for other_id, other_name in names.items()
                if other_id != place_id
            ]
            distance, match_id = min(candidates, default=(3, None))
            expected += [(place_id, match_id, distance)] * (distance <= 2)
    assert {distance for _, _, distance in expected} >= {0, 1}
    assert collect_sorted_rows(queries.similar_name_matches(spark, any_data)) == sorted(
        expected
    )


def test_name_matching_uses_null_safe_location_keys_and_skips_invalid_records(
    either_size,
):
    rows = [
        ("a", None, "ys", "rio", "Fox"),
        ("a", None, "ys", "rio", "Foxy"),
        ("b", None, "ys", "rio", "Foxes"),
        ("c", "ys", None, "rio", "Foxy"),
        ("d", None, None, "rio", "x"),
        ("e", None, None, "rio", " X "),
        ("f", None, None, "rio", "\U0001f37a"),
        ("g", None, None, "rio", None),
        ("h", None, None, "rio", " "),
        ("i", None, None, None, "x"),
        (None, "ys", None, "rio", "Fox"),
    ]
    places = get_current_places(
        records(
            *(
                dict(zip(("id", "country", "state", "city", "name"), row))
                for row in rows
            )
        )
    )
    assert collect_sorted_rows(find_closest_names(places)) == [
        ("a", "b", 2),
        ("b", "a", 2),
        ("d", "e", 0),
        ("e", "d", 0),
        ("f", "d", 1),
    ]


def test_business_is_counted_in_every_group_with_a_listing():
    cities = {"a": "rio", "b": "rio", "c": "tor"}
    places = records(
        *(
            {"id": key, "city": city, "website_url": "fox.example"}
            for key, city in cities.items()
        )
    )
    counts = count_businesses(places).select(
        "city", "listings", "businesses", "based_here"
    )
    assert collect_sorted_rows(counts) == [("rio", 2, 1, 1), ("tor", 1, 1, 0)]


def assert_converged(rows: list[tuple], points: dict[str, tuple[float, float]]) -> None:
    assert [row[0] for row in rows] == sorted(points)
    points_by_territory = defaultdict(list)
    for place_id, *territory in rows:
        points_by_territory[tuple(territory)].append(points[place_id])

    centroids = {territory[1:] for territory in points_by_territory}
    assert len(centroids) == min(12, len(set(points.values())))
    assert sorted(territory[0] for territory in points_by_territory) == list(
        range(1, len(centroids) + 1)
    )
    for (_, *centroid), members in points_by_territory.items():
        assert dist(centroid, [fmean(axis) for axis in zip(*members)]) <= 0.05
        assert all(
            dist(point, centroid) <= dist(point, other) + 1e-6
            for point in members
            for other in centroids
        )


def test_territory_clusters_converge_and_are_independent_of_partitioning(
    spark, any_data
):
    audit = collect_sorted_rows(run_sql(COORDINATE_AUDIT, any_data))
    rows = collect_sorted_rows(queries.territory_clusters(spark, any_data))
    assert_converged(
        rows,
        {
            place_id: (lat, lon)
            for place_id, status, lat, lon in audit
            if status == "ok"
        },
    )
    assert (
        collect_sorted_rows(
            cluster_territories(
                get_current_places(
                    read_table(spark, any_data, "bronze_records")
                ).repartition(7)
            )
        )
        == rows
    )


@pytest.mark.parametrize("spots", [1, 5, 40])
def test_closely_spaced_points_form_as_many_clusters_as_possible(spots):
    points = {f"p{i}": (float(f"50.{i % spots:05}"), 8.0) for i in range(60)}
    places = records(
        *(
            {"id": key, "latitude": str(lat), "longitude": str(lon)}
            for key, (lat, lon) in points.items()
        )
    )
    assert_converged(collect_sorted_rows(cluster_territories(places)), points)


def test_merges_typos_and_abbreviations_but_not_distant_locations_with_similar_names():
    canonical = ("united isles", "north marsh", "saint brenna")
    distant = ("united isles", "north marsh", "saint brenda")
    # Spelling -> (place count, latitude, expected canonical location).
    spellings = {
        canonical: (60, "10.1", canonical),
        ("u.i.", "north marsh", "saint brenna"): (2, "10.1", canonical),
        ("untied  isles\t", "nm", "st. brenna"): (1, "10.2", canonical),
        ("united isles", "north marsh province", "saint brénna"): (
            3,
            "10.1",
            canonical,
        ),
        ("united isles", "n. marsh", "saint brena"): (2, "10.6", canonical),
        ("united isles", "north marsh", "saint bernna"): (1, None, canonical),
        distant: (5, "14.1", distant),
        ("united isles", "district 12", "ely"): (
            30,
            "20.1",
            ("united isles", "district 12", "ely"),
        ),
        ("united isles", "district 12", "elm"): (
            1,
            "20.1",
            ("united isles", "district 12", "elm"),
        ),
        ("united isles", "district 13", "ely"): (
            1,
            "20.1",
            ("united isles", "district 13", "ely"),
        ),
        (None, "unknown", "\xa0"): (4, "10.1", (None, None, None)),
    }
    places = [
        {"id": f"{i} in {location}", "latitude": latitude, "longitude": "179.9"}
        | dict(zip(("country", "state", "city"), location))
        for location, (count, latitude, _) in spellings.items()
        for i in range(count)
    ]
    merged = {
        row[:3]: (row[3:6], row[6])
        for row in collect_sorted_rows(merge_spellings(records(*places, *places)))
    }
    assert merged == {
        location: (expected, count)
        for location, (count, _, expected) in spellings.items()
    }


@pytest.mark.parametrize(
    ("bystanders", "crowd"), [(20, 256), (300, 256), (20, 0), (300, 10**6)]
)
def test_typo_merges_into_nearby_city_regardless_of_other_candidates(
    monkeypatch, bystanders, crowd
):
    monkeypatch.setattr(near_texts, "CROWD", crowd)
    # City -> (place count, latitude). The most frequent candidates are too far away, too short or contain digits.
    cities = {
        "saint brenxa": (2, 10),
        "saint brenna": (60, 10),
        "saint brenda": (100, 20),
        "saint brenta": (90, 30),
    }
    cities |= {
        "saint bren1a": (80, 10),
        "saint bren2a": (70, 10),
        "kingsxyrd": (1, 10),
        "kingsford": (30, 10),
    }
    cities |= {"kinsxyrz": (50, 10), "zingxyrd": (40, 10)}
    cities |= {f"saint br{chr(0x4E00 + i) * 4}": (1, 10) for i in range(bystanders)}
    places = [
        {
            "id": f"{i} in {city}",
            "state": "east",
            "city": city,
            "latitude": str(lat),
            "longitude": "5",
        }
        for city, (count, lat) in cities.items()
        for i in range(count)
    ]
    changed = (
        merge_spellings(records(*places))
        .filter("city != merged_city")
        .select("city", "merged_city")
    )
    assert collect_sorted_rows(changed) == [
        ("kingsxyrd", "kingsford"),
        ("saint brenxa", "saint brenna"),
    ]


def test_merging_spellings_preserves_brewery_totals(spark, awkward_data):
    def summarize_counts(gold) -> tuple[int, dict]:
        rows = collect_sorted_rows(gold)
        totals = defaultdict(int)
        for row in rows:
            totals[row[0]] += row[-1]
        return len(rows), totals

    group_count, totals = summarize_counts(
        queries.gold_with_merged_spellings(spark, awkward_data)
    )
    unmerged_group_count, unmerged_totals = summarize_counts(
        run_sql(GOLD_BUILD, awkward_data)
    )
    assert totals == unmerged_totals and group_count < unmerged_group_count
