"""Reconstruct what the dashboard displayed in the past."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    struct,
    when,
)

from malthouse.dashboard.panels import (
    ALL_COUNTRIES,
    KPI_COLUMNS,
    compute_kpis,
    expand_by_selection,
)
from malthouse.functions.clock import ingestion_date, run_id_at
from malthouse.functions.text import is_blank
from malthouse.operators.joins import lookup_join
from malthouse.operators.runs import run_order_window
from malthouse.schema import GOLD_GROUP_COLUMNS


def with_active_run(
    events: DataFrame, timestamp_column: str, gold: DataFrame, spread_column: str
) -> DataFrame:
    """Add the ``run_id`` of the latest run started at or before each event's timestamp, or null if there is none.

    This as-of join uses a lookup table with one row per calendar day, holding that day's runs and
    the last run before that day. This avoids sorting the events.
    """
    keyed_events = events.withColumn("_stamp", run_id_at(timestamp_column)).withColumn(
        "_day", ingestion_date("_stamp")
    )
    runs = gold.select("run_id").distinct().withColumn("_day", ingestion_date("run_id"))
    days = (
        keyed_events.select("_day")
        .distinct()
        .unionByName(runs, allowMissingColumns=True)
    )
    previous_days_window = Window.orderBy("_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    candidates = (
        days.groupBy("_day")
        .agg(collect_list("run_id").alias("runs"))
        .select(
            "_day",
            array_append(
                "runs", F.max(array_max("runs")).over(previous_days_window)
            ).alias("_runs"),
        )
    )
    started_runs = F.filter("_runs", lambda run_id: run_id <= col("_stamp"))
    joined = lookup_join(keyed_events, candidates, ["_day"], spread=spread_column)
    return joined.withColumn("run_id", array_max(started_runs)).drop(
        "_stamp", "_day", "_runs"
    )


def replay_requests(requests: DataFrame, gold: DataFrame) -> DataFrame:
    """Return the run and KPIs for each page view. KPIs are zero for an unmatched country and null without a run."""
    selection = coalesce("country", lit(ALL_COUNTRIES)).alias("selection")
    views = with_active_run(requests, "requested_at", gold, "request_id").select(
        "request_id", "run_id", selection
    )
    # A request can contain any string, not just one of the country filter's options.
    kpis = compute_kpis(
        expand_by_selection(gold, offered_only=False), ["run_id", "selection"]
    )
    views_with_kpis = lookup_join(
        views.distinct(), kpis, ["run_id", "selection"], spread="request_id"
    )
    default_value = when(col("run_id").isNotNull(), 0)
    filled_kpis = [coalesce(name, default_value).alias(name) for name in KPI_COLUMNS]
    return views_with_kpis.select("request_id", "selection", "run_id", *filled_kpis)


def find_empty_selections(views: DataFrame) -> DataFrame:
    """Return the selections for which a replayed view had a run but no matching rows, with view counts."""
    is_empty = col("total_locations") == 0
    selections = views.groupBy("selection").agg(
        count("*").alias("views"),
        count_if(is_empty).alias("empty_views"),
        F.max(when(is_empty, col("run_id"))).alias("last_empty_run_id"),
    )
    return selections.filter(col("empty_views") > 0)


def get_displayed_runs(silver: DataFrame) -> DataFrame:
    """Return the run and KPIs displayed after each load. Runs containing a blank record id are never displayed."""
    groups = silver.groupBy("run_id", *GOLD_GROUP_COLUMNS).agg(
        count("*").alias("brewery_count"), bool_or(is_blank("id")).alias("refused")
    )
    runs = compute_kpis(groups, ["run_id"], bool_or("refused").alias("refused"))
    published = when(
        ~col("refused"), struct(col("run_id").alias("shown_run_id"), *KPI_COLUMNS)
    )
    return runs.withColumn("shown", F.max(published).over(run_order_window())).select(
        "run_id", "shown.*"
    )
