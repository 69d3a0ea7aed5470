"""Test the models against simple baselines on the holdout set and against NumPy."""

from collections import Counter, defaultdict
from math import isfinite
from random import Random
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from malthouse.layers.silver import get_current_places
from malthouse.models import queries
from malthouse.models.anomalies import compute_anomaly_scores
from malthouse.models.listing import (
    HOLDOUT_SUFFIXES,
    estimate_closure_probabilities,
    impute_types,
    is_held_out,
)
from malthouse.models.regression import fit_linear_regression
from malthouse.sources.tables import read_table
from tests.support import (
    RUN_1,
    assert_same_rows,
    normalize_text,
    frame,
    reference_place_rows,
    records,
    collect_sorted_rows,
    read_table_rows,
)


def split(data_dir: str, label: str) -> tuple[list[dict], list[dict], list[str]]:
    """Return the training set, the labelled holdout set and the ids of all places that need a prediction."""
    places = reference_place_rows(data_dir)
    labelled = [place for place in places if place[label] not in (None, "")]
    training = [
        place for place in labelled if not place["id"].endswith(HOLDOUT_SUFFIXES)
    ]
    holdout = [place for place in labelled if place["id"].endswith(HOLDOUT_SUFFIXES)]
    return (
        training,
        holdout,
        sorted({place["id"] for place in places} - {place["id"] for place in training}),
    )


def group_labels_by_feature(training: list[dict], feature_fn, label: str) -> dict:
    """Group training labels by feature value, falling back to all labels for unseen values."""
    groups = defaultdict(list)
    for place in training:
        groups[feature_fn(place)].append(place[label])
    return defaultdict(lambda: [place[label] for place in training], groups)


def test_type_accuracy_is_comparable_to_last_word_baseline(spark, sample_data):
    def get_last_word(place: dict) -> str:
        return (normalize_text(place["name"]) or "").split(" ")[-1]

    training, holdout, ids_to_predict = split(sample_data, "brewery_type")
    rows = collect_sorted_rows(queries.type_imputation_model(spark, sample_data))
    assert [row[0] for row in rows] == ids_to_predict and len(holdout) >= 150

    labels_by_feature = group_labels_by_feature(training, get_last_word, "brewery_type")
    predicted = {row[0]: row[2] for row in rows}
    baseline_predictions = [
        Counter(sorted(labels_by_feature[get_last_word(place)])).most_common(1)[0][0]
        for place in holdout
    ]
    baseline_accuracy = fmean(
        prediction == place["brewery_type"]
        for prediction, place in zip(baseline_predictions, holdout)
    )
    assert (
        fmean(predicted[place["id"]] == place["brewery_type"] for place in holdout)
        >= baseline_accuracy - 0.05
    )


def test_closure_brier_score_is_comparable_to_type_and_website_baseline(
    spark, sample_data
):
    def get_features(place: dict) -> tuple:
        return place["brewery_type"], place["website_url"] is None

    training, holdout, ids_to_predict = split(sample_data, "is_closed")
    rows = collect_sorted_rows(queries.closed_flag_model(spark, sample_data))
    assert [row[0] for row in rows] == ids_to_predict and len(holdout) >= 150

    labels_by_feature = group_labels_by_feature(training, get_features, "is_closed")
    probabilities = {row[0]: row[2] for row in rows}
    baseline_brier_score = fmean(
        (fmean(labels_by_feature[get_features(place)]) - place["is_closed"]) ** 2
        for place in holdout
    )
    assert (
        fmean(
            (probabilities[place["id"]] - place["is_closed"]) ** 2 for place in holdout
        )
        <= baseline_brier_score + 0.005
    )


def test_holdout_types_do_not_leak_into_predictions(spark, awkward_data, as_if_large):
    places = get_current_places(read_table(spark, awkward_data, "bronze_records"))
    relabelled = places.withColumn(
        "brewery_type", when(is_held_out(), "forged").otherwise(col("brewery_type"))
    )
    predictions = collect_sorted_rows(impute_types(places).drop("known_type"))
    assert (
        collect_sorted_rows(impute_types(relabelled).drop("known_type")) == predictions
    )

    training, _, ids_to_predict = split(awkward_data, "brewery_type")
    assert [place_id for place_id, _ in predictions] == ids_to_predict
    assert {brewery_type for _, brewery_type in predictions} <= {
        place["brewery_type"] for place in training
    }


def test_holdout_closed_flags_do_not_leak_into_predictions(
    spark, awkward_data, as_if_large
):
    places = get_current_places(read_table(spark, awkward_data, "bronze_records"))
    relabelled = places.withColumn("is_closed", col("is_closed") | is_held_out())
    probabilities = estimate_closure_probabilities(places).drop("is_closed")
    assert_same_rows(
        estimate_closure_probabilities(relabelled).drop("is_closed"), probabilities
    )

    _, _, ids_to_predict = split(awkward_data, "is_closed")
    assert [
        place_id
        for place_id, probability in collect_sorted_rows(probabilities)
        if 0 <= probability <= 1
    ] == ids_to_predict


def test_imputation_uses_fallback_features_only_for_unseen_last_words():
    training = [("Fox {} Brewery", "micro")] * 30 + [
        ("{} Taproom", "taproom"),
        ("Cidery {}", "cidery"),
    ] * 12
    unlabelled_names = {
        "a": "Fox Taproom",
        "b": "Owl Tpproom",
        "c": "Old Cidery Ltd",
        "d": None,
    }
    places = records(
        *(
            {"id": f"{i}x", "name": name.format(i), "brewery_type": label}
            for i, (name, label) in enumerate(training)
        ),
        *(
            {"id": place_id, "name": name}
            for place_id, name in unlabelled_names.items()
        ),
    )
    assert [row[2] for row in collect_sorted_rows(impute_types(places))] == [
        "taproom",
        "taproom",
        "cidery",
        "micro",
    ]


def test_predictions_are_null_without_training_data():
    places = records(
        {"id": "p0", "name": "Fox", "brewery_type": "micro", "is_closed": True},
        {"id": "p9"},
    )
    assert collect_sorted_rows(impute_types(places)) == [
        ("p0", "micro", None),
        ("p9", None, None),
    ]
    assert collect_sorted_rows(estimate_closure_probabilities(places)) == [
        ("p0", True, None),
        ("p9", None, None),
    ]


def test_predicted_durations_match_numpy_least_squares(spark, any_data):
    samples = {}
    for report in read_table_rows(any_data, "run_reports"):
        row_counts = report["raw_record_count"], (
            (report["quality"] or {}).get("gold") or {}
        ).get("row_count")
        if (
            report["status"] == "SUCCESS"
            and isfinite(report["duration_seconds"])
            and None not in row_counts
        ):
            samples[report["report_id"]] = (1, *row_counts, report["duration_seconds"])

    matrix = np.array([samples[report_id] for report_id in sorted(samples)])
    fitted = matrix[:, :3] @ np.linalg.lstsq(matrix[:, :3], matrix[:, 3])[0]
    rows = collect_sorted_rows(queries.run_duration_model(spark, any_data))
    assert [row[0] for row in rows] == sorted(samples)
    assert [row[3] for row in rows] == pytest.approx(fitted.tolist(), rel=1e-9)


@pytest.mark.parametrize(
    ("rows", "fitted"),
    [
        pytest.param([(4, 9, 7.0)], [7], id="one row"),
        pytest.param([(4, 9, 1.0), (4, 9, 3.0)], [2, 2], id="constant features"),
        pytest.param(
            [(0, 5, 0.0), (1, 8, 3.0), (2, 11, 0.0), (3, 14, 3.0)],
            [0.6, 1.2, 1.8, 2.4],
            id="dependent",
        ),
    ],
)
def test_regression_handles_rank_deficient_features(rows, fitted):
    points = frame(rows, "a bigint, b bigint, y double")
    assert [
        row[0]
        for row in points.select(
            fit_linear_regression(points, ["a", "b"], "y")
        ).collect()
    ] == pytest.approx(fitted)


def test_anomaly_scores_use_per_site_baselines(either_size):
    rng = Random(8)

    def make_report(
        report_id: int, site_id: int, record_count: int, slowdown: float = 1
    ) -> dict:
        timings = {
            "api_fetch_seconds": slowdown * rng.uniform(9, 11),
            "gold_write_seconds": float("nan"),
        }
        metrics = {
            "raw_record_count": int(record_count * rng.uniform(0.98, 1.02)),
            "stage_timings_seconds": timings,
        }
        return {
            "report_id": report_id,
            "site_id": site_id,
            "run_id": RUN_1,
            "status": "SUCCESS",
        } | metrics

    normal = [make_report(i, i % 2, (1000, 50_000)[i % 2]) for i in range(100)]
    unusual = [
        make_report(100, 1, 1000),
        make_report(101, 0, 1000, slowdown=8),
        make_report(102, 7, 5),
    ]
    failed = make_report(103, 0, 1) | {"status": "FAILED"}
    scores = compute_anomaly_scores(
        frame([*normal, *unusual, *unusual, failed], "run_reports")
    ).collect()

    assert sorted(
        row.report_id for row in scores if isfinite(row.anomaly_score)
    ) == list(range(103))
    flagged = sorted(
        (row.report_id, row.top_metric, row.direction)
        for row in scores
        if row.is_anomaly
    )
    assert flagged == [
        (100, "raw_record_count", "low"),
        (101, "api_fetch_seconds", "high"),
    ]
