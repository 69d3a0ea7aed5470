"""Tests for text normalization, run IDs and geospatial functions."""

from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal, localcontext
from math import floor, pi

import pytest
from pyspark.sql.functions import lit

from malthouse.functions.clock import ingestion_date, new_run_id, run_id_at, utc_date
from malthouse.functions.geo import EARTH_RADIUS_KM, distance_km, grid_cell
from malthouse.functions.text import clean, is_blank, is_void, slug, strict_slug
from tests.support import evaluate_expression, at


def test_clean_lowercases_and_trims_only_spaces():
    cases = {None: None, "   ": "", " São  PAULO ": "são  paulo", "\tA\xa0": "\ta\xa0"}
    assert evaluate_expression(clean, cases) == cases


def test_is_blank_matches_spaces_and_is_void_matches_unicode_whitespace():
    texts = [None, "", "  ", "\t", "\xa0\u3000", "\u200b", " a "]
    assert list(evaluate_expression(is_blank, texts).values()) == [
        True,
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert list(evaluate_expression(is_void, texts).values()) == [
        True,
        True,
        True,
        True,
        True,
        False,
        False,
    ]


def test_slug_collapses_consecutive_whitespace_to_one_underscore():
    cases = {
        None: "unknown",
        " ": "unknown",
        "  Sao Paulo ": "sao_paulo",
        "a \t\vb": "a_b",
        "\t": "_",
        "\xa0": "\xa0",
    }
    assert evaluate_expression(lambda text: slug(clean(text)), cases) == cases


def test_strict_slug_replaces_each_inner_space_with_underscore():
    cases = {
        None: "unknown",
        "\t\xa0": "unknown",
        "  Sao Paulo ": "sao_paulo",
        "a  b\tc": "a__b\tc",
    }
    assert evaluate_expression(strict_slug, cases) == cases


def test_run_id_is_formatted_utc_timestamp():
    timestamp = datetime(2026, 3, 21, 9, 30, 45, tzinfo=timezone(timedelta(hours=-3)))
    assert new_run_id(timestamp) == "20260321T123045Z"
    assert new_run_id(datetime.now(UTC)) <= new_run_id()
    assert evaluate_expression(ingestion_date, ["20260321T123045Z"]) == {
        "20260321T123045Z": "20260321"
    }


def test_run_ids_and_dates_ignore_session_time_zone():
    timestamps = [at(seconds) for seconds in (-0.5, 0, 9000.999999, 25_200, 86_399)]
    assert evaluate_expression(run_id_at, timestamps, "timestamp") == {
        ts: new_run_id(ts) for ts in timestamps
    }
    assert list(
        evaluate_expression(utc_date, timestamps[:2], "timestamp").values()
    ) == [date(2026, 3, 7), date(2026, 3, 8)]


@pytest.mark.parametrize("digits", [0, 1])
def test_grid_cells_are_exact(digits):
    coordinates = [
        "0",
        "-0.0",
        "-0.01",
        "2.3",
        "-2.3",
        "-2.30000000000000000000000000000001",
        "179.99999999999999999",
        "-07",
    ]
    with localcontext(prec=50):
        expected = {
            coordinate: floor(Decimal(coordinate) * 10**digits)
            for coordinate in coordinates
        }
    assert (
        evaluate_expression(
            lambda coordinate: grid_cell(coordinate, digits), coordinates
        )
        == expected
    )


def test_distance_handles_antimeridian_crossing():
    km_per_degree = EARTH_RADIUS_KM * pi / 180
    expected = {179.5: 0, -179.5: km_per_degree, -0.5: 180 * km_per_degree}
    actual = evaluate_expression(
        lambda lon: distance_km(lit(0), lit(179.5), lit(0), lon), expected, "double"
    )
    assert actual == pytest.approx(expected)
