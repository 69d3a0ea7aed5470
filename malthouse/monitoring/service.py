"""Health metrics for the listing API."""

from http import HTTPStatus

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from malthouse.functions.json_text import object_count
from malthouse.operators.ordered import compute_distribution, exact_percentile
from malthouse.sources.paging import FEED_KEY, MIN_ERROR_STATUS


def summarize_feed_health(responses: DataFrame) -> DataFrame:
    """Compute request counts, failure counts by type and p95 latency per run and feed."""
    status = col("http_status")
    is_throttled = status == HTTPStatus.TOO_MANY_REQUESTS.value
    counts = responses.groupBy(*FEED_KEY).agg(
        count("*").alias("requests"),
        count_if(col("attempt") > 1).alias("retries"),
        count_if(status.isNull()).alias("timeouts"),
        count_if(is_throttled).alias("throttled"),
        count_if((status >= MIN_ERROR_STATUS) & ~is_throttled).alias("http_errors"),
        count_if(
            (status < MIN_ERROR_STATUS) & object_count(col("body")).isNull()
        ).alias("bad_bodies"),
    )
    latencies = compute_distribution(
        responses.filter(status.isNotNull()), FEED_KEY, "elapsed_ms"
    )
    p95_latency = latencies.groupBy(*FEED_KEY).agg(
        exact_percentile("elapsed_ms", 95).alias("p95_ms")
    )
    return counts.join(p95_latency, list(FEED_KEY), "left")
