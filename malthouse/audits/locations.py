"""Audits of how locations are derived and which partitions they produce."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from malthouse.functions.text import clean, is_blank, slug, strict_slug
from malthouse.layers.silver import first_copies, is_missing_location, state_or_province
from malthouse.operators.joins import lookup_join
from malthouse.schema import LOCATION_COLUMNS
from malthouse.storage.scratch import checkpoint


def find_records_missing_location(records: DataFrame) -> DataFrame:
    """Return the records that trigger the missing-location warning, with fields that could help backfill them."""
    missing_location = first_copies(records).filter(is_missing_location())
    return missing_location.select(
        "run_id", "id", "name", "postal_code", "latitude", "longitude"
    )


def count_state_sources(records: DataFrame) -> DataFrame:
    """Count each run's records by whether the state is provided, falls back to the province, conflicts or is lost."""
    outcome = (
        when(is_blank("state") & is_blank("state_province"), "neither")
        .when(col("state").isNull(), "fallback")
        .when(is_blank("state"), "fallback_blocked")
        .when(is_blank("state_province"), "state_only")
        .when(clean("state") == clean("state_province"), "agree")
        .otherwise("conflict")
    )
    return (
        first_copies(records)
        .groupBy("run_id", outcome.alias("outcome"))
        .agg(count("*").alias("record_count"))
    )


def map_spellings_to_slugs(records: DataFrame) -> DataFrame:
    """Map each raw country, state or city spelling to both slugs and the number of spellings sharing its partition."""
    raw_values = records.withColumn("state", state_or_province()).unpivot(
        [], LOCATION_COLUMNS, "field_name", "raw_value"
    )
    value_counts = raw_values.groupBy("field_name", "raw_value").agg(
        count("*").alias("row_count")
    )
    slug_columns = {
        "slug": slug(clean("raw_value")),
        "strict_slug": strict_slug("raw_value"),
    }
    spellings = checkpoint(value_counts.withColumns(slug_columns))
    spelling_counts = spellings.groupBy("field_name", "slug").agg(
        count("*").alias("spellings")
    )
    return lookup_join(
        spellings, spelling_counts, ["field_name", "slug"], spread="raw_value"
    )


def compare_partition_layouts(silver: DataFrame) -> DataFrame:
    """Return each run's partition count and sizes if silver were partitioned by country, state or city."""
    partition_columns = [f"{level}_partition" for level in LOCATION_COLUMNS]
    city_counts = silver.groupBy("run_id", *partition_columns).count()
    layouts = [
        struct(
            lit(level).alias("layout"),
            array(*partition_columns[:depth]).alias("folder"),
        )
        for depth, level in enumerate(LOCATION_COLUMNS, 1)
    ]
    partitions = city_counts.select("run_id", "count", inline(array(*layouts)))
    partition_sizes = partitions.groupBy("run_id", "layout", "folder").agg(
        F.sum("count").alias("rows")
    )
    return partition_sizes.groupBy("run_id", "layout").agg(
        count("*").alias("folders"),
        F.max("rows").alias("largest_rows"),
        # The exact percentile keeps one counter per distinct size, and n rows yield at most sqrt(2n) distinct sizes.
        expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY rows)")
        .cast("long")
        .alias("median_rows"),
        count_if(col("rows") == 1).alias("single_row_folders"),
    )
