"""Approximate distribution statistics: frequent items and quantiles."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    from_json,
    inline,
    lit,
    percentile_approx,
    struct,
    to_json,
    unix_micros,
)

from malthouse.layers.silver import clean_records
from malthouse.schema import LOCATION_COLUMNS

# Number of sketch counters. Keeps each location's count error below 0.05% of all rows.
TRACKED_LOCATIONS = 10_000
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def find_frequent_locations(records: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Return locations estimated to hold at least ``min_share`` of all records, using a frequent-items sketch.

    The default lies midway between 0.5% and 1%, so every location above 1% is found and none below 0.5%.
    """
    locations = clean_records(records).select(
        to_json(struct(*LOCATION_COLUMNS)).alias("location")
    )
    top_k = expr(f"approx_top_k(location, {ceil(2 / min_share)}, {TRACKED_LOCATIONS})")
    summary = locations.agg(count("*").alias("total_rows"), top_k.alias("heaviest"))
    return (
        summary.select("total_rows", inline("heaviest"))
        .filter(col("count") >= min_share * col("total_rows"))
        .withColumn(
            "location", from_json("item", "country string, state string, city string")
        )
        .select("location.*", col("count").alias("approx_rows"), "total_rows")
    )


def estimate_lag_quantiles(
    events: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of the lag from ``logged_at`` to ``received_at`` per event type, in microseconds."""
    lag = (unix_micros("received_at") - unix_micros("logged_at")).alias("lag")
    quantiles = percentile_approx(
        "lag", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    events_by_type = events.select("event_id", "event", lag).distinct().groupBy("event")
    summary = events_by_type.agg(
        count("*").alias("event_count"), quantiles.alias("lag_micros")
    )
    percentile_rows = inline(
        arrays_zip(lit(list(percentiles)).alias("pct"), "lag_micros")
    )
    return summary.select("event", "event_count", percentile_rows).select(
        "event", "pct", "event_count", "lag_micros"
    )
