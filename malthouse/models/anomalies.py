"""Anomaly detection for successful runs against per-site baselines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    lit,
    log1p,
    map_from_entries,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from malthouse.functions.expressions import is_finite
from malthouse.monitoring.run_history import RUN_KEY, deduplicate_reports
from malthouse.operators.joins import lookup_join
from malthouse.schema import STAGE_TIMINGS, SUCCESS
from malthouse.storage.scratch import checkpoint

# Silver quality metrics monitored as a fraction of the fetched record count.
MONITORED_RATE_COLUMNS = (
    "duplicate_ids_removed",
    "null_name_count",
    "null_country_count",
    "null_brewery_type_count",
    "records_without_location_count",
)
# Interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349
# Weight of the prior (the median spread across all sites), as an equivalent number of a site's own runs.
FLEET_PRIOR_RUNS = 10
# Lower bound on the spread, so that a change in an otherwise constant metric does not get an infinite score.
MIN_SPREAD = 0.005


def _build_metric_columns() -> dict[str, Column]:
    """Build the monitored metrics, using log for amounts and square root for rates so noise is roughly symmetric."""
    record_count = col("raw_record_count")
    amounts = {
        "raw_record_count": record_count,
        "gold_row_count": col("quality.gold.row_count"),
        "duration_seconds": col("duration_seconds"),
        **{stage: col("stage_timings_seconds")[stage] for stage in STAGE_TIMINGS},
    }
    rates = {
        name: sqrt(try_divide(col("quality.silver")[name], record_count))
        for name in MONITORED_RATE_COLUMNS
    }
    transformed = {name: log1p(amount) for name, amount in amounts.items()} | rates
    return {name: when(is_finite(value), value) for name, value in transformed.items()}


def _compute_site_quartiles(attempts: DataFrame, metrics: list[str]) -> DataFrame:
    """Compute the count (``runs``), median (``centre``) and IQR-based spread (``own``) per site and metric."""

    def summarize_metric(metric: str) -> Column:
        quartiles = percentile_approx(metric, [0.25, 0.5, 0.75])
        spread = (quartiles[2] - quartiles[0]) / IQR_PER_STDDEV
        return struct(
            count(metric).alias("runs"),
            quartiles[1].alias("centre"),
            spread.alias("own"),
        )

    site_stats = attempts.groupBy("site_id").agg(
        *(summarize_metric(metric).alias(metric) for metric in metrics)
    )
    return site_stats.unpivot("site_id", metrics, "metric", "summary").select(
        "site_id", "metric", "summary.*"
    )


def _compute_site_baselines(attempts: DataFrame, metrics: list[str]) -> DataFrame:
    """Compute each site's baselines as ``norms``, a map from metric to its ``centre`` and ``spread``."""
    site_stats = checkpoint(_compute_site_quartiles(attempts, metrics))
    run_count = col("runs")
    site_spread = col("own")
    priors = site_stats.groupBy("metric").agg(
        percentile_approx(when(run_count > 2, site_spread), 0.5).alias("typical")
    )
    smoothed_spread = (
        run_count * site_spread + FLEET_PRIOR_RUNS * coalesce("typical", site_spread)
    ) / (run_count + FLEET_PRIOR_RUNS)
    baseline = struct(
        "centre", greatest(smoothed_spread, lit(MIN_SPREAD)).alias("spread")
    )
    # The broadcast table and each site's collected list stay small: one entry per metric.
    by_site = site_stats.join(broadcast(priors), "metric").groupBy("site_id")
    return by_site.agg(
        map_from_entries(collect_list(struct("metric", baseline))).alias("norms")
    )


def _robust_z_score(metric: Column, value: Column) -> Column:
    baseline = try_element_at("norms", metric)
    z_score = (value - baseline.centre) / baseline.spread
    direction = when(z_score > 0, "high").otherwise("low")
    deviation = struct(
        F.abs(z_score).alias("score"),
        metric.alias("top_metric"),
        direction.alias("direction"),
    )
    return when(z_score != 0, deviation)


def compute_anomaly_scores(reports: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Score each successful attempt by the metric that deviates most from its site's baseline.

    The score is an absolute robust z-score, so outliers do not inflate the spread they are measured against.
    ``direction`` indicates whether ``top_metric`` was ``high`` or ``low``.
    """
    metrics = _build_metric_columns()
    metric_names = list(metrics)
    successes = reports.filter(col("status") == SUCCESS)
    attempts = checkpoint(
        deduplicate_reports(
            successes, *RUN_KEY, *(value.alias(name) for name, value in metrics.items())
        )
    )

    with_baselines = lookup_join(
        attempts,
        _compute_site_baselines(attempts, metric_names),
        ["site_id"],
        spread="report_id",
    )
    scored = with_baselines.withColumn(
        "worst",
        array_max(zip_with(lit(metric_names), array(*metric_names), _robust_z_score)),
    )
    score = coalesce("worst.score", lit(0.0))
    return scored.select(
        "report_id",
        *RUN_KEY,
        score.alias("anomaly_score"),
        (score > threshold).alias("is_anomaly"),
        "worst.top_metric",
        "worst.direction",
    )
