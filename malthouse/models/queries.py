"""Queries that fit and apply the models on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from malthouse.layers.silver import get_current_places
from malthouse.models.anomalies import compute_anomaly_scores
from malthouse.models.listing import estimate_closure_probabilities, impute_types
from malthouse.models.regression import predict_durations, forecast_states
from malthouse.sources.tables import read_table


def type_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict brewery types from names, for places with a missing type and for the holdout set.

    Held-out places keep their ``known_type``, so accuracy can be measured from the result.
    """
    return impute_types(
        get_current_places(read_table(spark, data_dir, "bronze_records"))
    )


def closed_flag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the closure probability for places with a null ``is_closed`` and for the holdout set.

    Held-out places keep their flag, so accuracy can be measured from the result.
    """
    return estimate_closure_probabilities(
        get_current_places(read_table(spark, data_dir, "bronze_records"))
    )


def run_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each successful attempt's actual duration and the duration predicted from its data volume.

    The prediction is a least-squares fit across all sites on the fetched record count and gold row count.
    """
    return predict_durations(read_table(spark, data_dir, "run_reports"))


def state_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each state's brewery count for the next run from the trend across all archived runs.

    Returns one row per state. The trend is linear, and forecasts are never negative.
    """
    return forecast_states(read_table(spark, data_dir, "gold_archive"))


def run_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each successful attempt's volume, timing and quality metrics against its site's baseline.

    Returns one row per report, with its absolute robust z-score and the metric that deviates most.
    """
    return compute_anomaly_scores(read_table(spark, data_dir, "run_reports"))
