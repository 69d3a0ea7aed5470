"""Audits of duplicate and late-arriving records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit

from malthouse.layers.silver import clean_records
from malthouse.operators.joins import lookup_join
from malthouse.operators.runs import run_order_window
from malthouse.schema import GOLD_GROUP_COLUMNS, LISTING_FIELDS


def find_duplicate_ids(records: DataFrame) -> DataFrame:
    """Return the ids duplicated within a run. If ``gold_groups`` > 1, gold depends on which duplicate is kept."""
    variants = records.groupBy("run_id", *LISTING_FIELDS).agg(
        count("*").alias("copies"), F.min("ingest_seq").alias("kept_seq")
    )
    groups = clean_records(variants).groupBy("run_id", "id", *GOLD_GROUP_COLUMNS)
    common_aggs = [F.sum("copies").alias("copies"), F.min("kept_seq").alias("kept_seq")]
    return (
        groups.agg(*common_aggs, count("*").alias("variants"))
        .groupBy("run_id", "id")
        .agg(
            *common_aggs,
            F.sum("variants").alias("variants"),
            count("*").alias("gold_groups")
        )
        .filter(col("copies") > 1)
    )


def count_duplicates_by_origin(records: DataFrame) -> DataFrame:
    """Count each run's fetched records that duplicate an ``id`` within a page, across pages or across feeds.

    Duplicates across pages mean that the listing shifted during pagination, which also causes missed records.
    """
    total_records = F.sum("records").alias("records")
    per_page = records.groupBy("run_id", "id", "feed_id", "page").agg(
        count("*").alias("records")
    )
    per_id = per_page.groupBy("run_id", "id").agg(
        total_records,
        count("*").alias("pages"),
        count_distinct("feed_id").alias("feeds"),
    )
    return per_id.groupBy("run_id").agg(
        total_records,
        count("*").alias("distinct_ids"),
        F.sum(col("records") - col("pages")).alias("repeats_within_page"),
        F.sum(col("pages") - col("feeds")).alias("repeats_across_pages"),
        F.sum(col("feeds") - 1).alias("repeats_across_feeds"),
    )


def get_run_cutoffs(records: DataFrame) -> DataFrame:
    """Return each run's ``cutoff``: the earliest ``landed_at`` of any later run, or null if there is none."""
    later_runs_window = run_order_window(newest_first=True).rowsBetween(
        Window.unboundedPreceding, -1
    )
    run_starts = records.groupBy("run_id").agg(F.min("landed_at").alias("start"))
    return run_starts.select(
        "run_id", F.min("start").over(later_runs_window).alias("cutoff")
    )


def with_cutoffs(records: DataFrame, cutoffs: DataFrame | None = None) -> DataFrame:
    """Add each run's ``cutoff``. Pass a materialized ``get_run_cutoffs`` result to avoid an extra scan."""
    return lookup_join(
        records,
        get_run_cutoffs(records) if cutoffs is None else cutoffs,
        ["run_id"],
        spread="ingest_seq",
    )


def is_late() -> Column:
    """Return whether a record landed at or after its ``cutoff``."""
    return coalesce(col("landed_at") >= col("cutoff"), lit(False))


def summarize_late_records(records: DataFrame) -> DataFrame:
    """Return the ``cutoff`` and late-arrival counts for each run."""
    records_with_cutoffs = with_cutoffs(records)
    per_id = records_with_cutoffs.groupBy("run_id", "cutoff", "id").agg(
        count("*").alias("rows"),
        count_if(is_late()).alias("late"),
        F.max("landed_at").alias("landed_at"),
    )
    return per_id.groupBy("run_id", "cutoff").agg(
        F.sum("rows").alias("row_count"),
        F.sum("late").alias("late_rows"),
        count_if(col("id").isNotNull() & (col("late") == col("rows"))).alias(
            "late_only_ids"
        ),
        F.max("landed_at").alias("last_landed_at"),
    )
