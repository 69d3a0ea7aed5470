"""Least-squares regressions solved from aggregate statistics."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    covar_pop,
    lit,
    try_divide,
    when,
)

from malthouse.functions.expressions import is_finite, sum_where
from malthouse.layers.gold import labelled, sum_brewery_counts
from malthouse.monitoring.run_history import deduplicate_reports
from malthouse.operators.runs import with_calendar
from malthouse.schema import SUCCESS
from malthouse.storage.scratch import checkpoint

# Features are treated as collinear when their correlation matrix is this close to singular.
COLLINEARITY_TOLERANCE = 1e-13


def fit_linear_regression(df: DataFrame, features: list[str], target: str) -> Column:
    """Fit a linear regression of ``target`` on ``features`` with an intercept, and return the prediction column.

    Means and covariances are computed in a single pass. Constant features are dropped and collinear features
    share their weight; neither affects the fitted values.
    """
    columns = [*features, target]
    moments = df.agg(
        array(*map(avg, columns)).alias("means"),
        array(
            *(
                array(*(covar_pop(feature, column) for column in columns))
                for feature in features
            )
        ).alias("covariances"),
        array(*(F.min(name) < F.max(name) for name in features)).alias("varies"),
    ).first()

    prediction = lit(moments.means[-1]).cast("double")
    if active_idx := [index for index, varies in enumerate(moments.varies) if varies]:
        covariances = np.array(moments.covariances)
        stddevs = np.sqrt(covariances[active_idx, active_idx])
        correlations = covariances[np.ix_(active_idx, active_idx)] / np.outer(
            stddevs, stddevs
        )
        weights = (
            np.linalg.lstsq(
                correlations,
                covariances[active_idx, -1] / stddevs,
                COLLINEARITY_TOLERANCE,
            )[0]
            / stddevs
        )
        for index, weight in zip(active_idx, weights.tolist()):
            prediction += weight * (col(features[index]) - moments.means[index])
    return prediction


def predict_durations(reports: DataFrame) -> DataFrame:
    """Predict each successful attempt's duration from its raw record count and gold row count."""
    features = ["raw_record_count", "gold_rows"]
    successes = reports.filter(
        (col("status") == SUCCESS) & is_finite("duration_seconds")
    )
    with_features = successes.withColumn(
        "gold_rows", col("quality.gold.row_count")
    ).dropna(subset=features)
    attempts = checkpoint(
        deduplicate_reports(with_features, "site_id", "duration_seconds", *features)
    )
    return attempts.withColumn(
        "expected_seconds",
        fit_linear_regression(attempts, features, "duration_seconds"),
    ).drop(*features)


def forecast_states(gold: DataFrame) -> DataFrame:
    """Fit a linear trend to each state's counts across all runs (0 where missing) and forecast one run ahead."""
    state_counts = with_calendar(
        sum_brewery_counts(labelled(gold), "run_id", "country", "state"),
        gold,
        spread="state",
    )
    count = col("brewery_count").cast("decimal(19)")
    sums = state_counts.groupBy("country", "state").agg(
        F.max("run_count").cast("long").alias("runs"),
        sum_where("brewery_count", col("next_run_id").isNull()).alias("last_count"),
        F.sum(count).alias("plain"),
        F.sum(count * col("run_no")).alias("weighted"),
    )

    # Evaluate the line fitted on runs 1 to n at n + 1. Missing runs contribute nothing to either sum. The
    # numerator uses exact decimal arithmetic because its two terms nearly cancel.
    run_count, sum_y = col("runs"), col("plain")
    numerator = (6 * col("weighted") - (2 * run_count + 4) * sum_y).cast("double")
    forecast = coalesce(
        try_divide(numerator, run_count * (run_count - 1)), sum_y.cast("double")
    )
    return sums.select(
        "country",
        "state",
        "last_count",
        (sum_y.cast("double") / run_count).alias("mean_count"),
        when(forecast >= 1e-6, forecast).otherwise(0.0).alias("forecast_count"),
    )
