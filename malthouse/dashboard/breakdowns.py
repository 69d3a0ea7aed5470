"""Drill-down reports on the gold layer. All reports label missing names as ``unknown``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    desc,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from malthouse.layers.gold import labelled, sum_brewery_counts
from malthouse.operators.frames import top_n_per_key
from malthouse.operators.joins import lookup_join
from malthouse.operators.runs import with_calendar
from malthouse.schema import LOCATION_COLUMNS

STATE_KEYS = ("country", "state")


def _compute_subtotals(gold: DataFrame, levels: tuple[str, ...]) -> DataFrame:
    """Roll up each run's counts over ``levels``, including a grand total. Add a ``path``; rolled-up levels are null."""
    leaf_counts = sum_brewery_counts(labelled(gold), "run_id", *levels)
    grouping_sets = [["run_id", *levels[:depth]] for depth in range(len(levels) + 1)]
    subtotals = leaf_counts.groupingSets(grouping_sets, "run_id", *levels).agg(
        F.sum("brewery_count").alias("brewery_count")
    )
    return subtotals.withColumn("path", array_compact(array(*levels)))


def build_location_rollup(gold: DataFrame) -> DataFrame:
    """Return each run's total and its country, state and city subtotals, each with its share of the parent level."""
    parents = (
        _compute_subtotals(gold, STATE_KEYS)
        .select("run_id", "path", "brewery_count")
        .toDF("run_id", "parent", "above")
    )
    depth = array_size("path")
    nodes = _compute_subtotals(gold, LOCATION_COLUMNS).withColumn(
        "parent", when(depth > 0, F.slice("path", 1, depth - 1))
    )
    return lookup_join(nodes, parents, ["run_id", "parent"], spread="path").select(
        "run_id",
        depth.alias("depth"),
        *LOCATION_COLUMNS,
        "brewery_count",
        try_divide("brewery_count", "above").alias("share_of_parent"),
    )


def get_top_cities(gold: DataFrame, limit: int = 3) -> DataFrame:
    """Return one run's top ``limit`` cities per state by brewery count, with their share of the state total."""
    city_counts = sum_brewery_counts(labelled(gold), *LOCATION_COLUMNS)
    state_counts = sum_brewery_counts(city_counts, *STATE_KEYS).withColumnRenamed(
        "brewery_count", "in_state"
    )
    top_cities = top_n_per_key(
        city_counts, STATE_KEYS, [desc("brewery_count"), "city"], limit
    )
    share = try_divide("brewery_count", "in_state").alias("share_of_state")
    return top_cities.join(state_counts, list(STATE_KEYS)).select(
        *STATE_KEYS, "rank_no", "city", "brewery_count", share
    )


def compute_type_mix(gold: DataFrame) -> DataFrame:
    """Compute each brewery type's state share, overall share and their ratio (lift), per run and state."""
    state_type_counts = sum_brewery_counts(
        labelled(gold), "run_id", *STATE_KEYS, "brewery_type"
    )

    # In both windows, each partition has only one row per brewery type.
    def share_within(*keys: str) -> Column:
        return try_divide(
            "brewery_count", F.sum("brewery_count").over(Window.partitionBy(*keys))
        )

    type_counts = sum_brewery_counts(labelled(gold), "run_id", "brewery_type")
    overall_shares = type_counts.select(
        "run_id", "brewery_type", share_within("run_id").alias("overall_share")
    )
    state_shares = state_type_counts.withColumn(
        "state_share", share_within("run_id", *STATE_KEYS)
    )
    joined = lookup_join(
        state_shares, overall_shares, ["run_id", "brewery_type"], spread="state"
    )
    return joined.withColumn("lift", try_divide("state_share", "overall_share"))


def compute_state_growth(gold: DataFrame) -> DataFrame:
    """Compare each state's brewery count with the previous run. A state missing from either run counts as 0 there."""
    state_counts = with_calendar(
        sum_brewery_counts(labelled(gold), "run_id", *STATE_KEYS), gold, spread="state"
    )

    def build_entry(
        run_id: Column, current_count: Column, previous_count: Column
    ) -> Column:
        return struct(
            run_id.alias("run_id"),
            current_count.alias("now"),
            previous_count.alias("before"),
        )

    count = col("brewery_count")
    zero = lit(0).cast("long")
    comparable_run_id = when(col("previous_run_id").isNotNull(), col("run_id"))
    entries = array(
        build_entry(comparable_run_id, count, zero),
        build_entry(col("next_run_id"), zero, count),
    )
    return (
        state_counts.select(*STATE_KEYS, inline(entries))
        .filter(col("run_id").isNotNull())
        .groupBy("run_id", *STATE_KEYS)
        .agg(
            F.sum("now").alias("brewery_count"), F.sum("before").alias("previous_count")
        )
        .withColumn("difference", col("brewery_count") - col("previous_count"))
        .withColumn("growth", try_divide("difference", "previous_count"))
    )
