"""Pagination queries over the recorded API responses in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from malthouse.functions.json_text import parse_object
from malthouse.sources.paging import Listing
from malthouse.sources.tables import read_table


def paged_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of every fully fetched run, numbered in listing order.

    Each feed ends at its first empty page. Any failed or missing page before that excludes the whole run, because
    a partial listing would look like brewery closures. Records are not deduplicated.
    """
    records = Listing.index(
        read_table(spark, data_dir, "api_responses")
    ).numbered_records()
    parsed = records.withColumn(
        "record", parse_object(col("record"), "id string, name string")
    )
    return parsed.select(
        "run_id", "record_no", "feed_id", "page", "item_no", "record.*"
    )


def page_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome, attempt count and total backoff of each requested page under the retry policy.

    A page gets up to three attempts, 2 and then 4 seconds apart. It is ``reached`` if all earlier pages had records.
    """
    return Listing.index(read_table(spark, data_dir, "api_responses")).retry_outcomes()
