"""Recovery drills: simulate production failures in a lake, recover, and report what was visible to readers."""

from contextlib import suppress
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from malthouse.audits.arrivals import is_late, get_run_cutoffs, with_cutoffs
from malthouse.functions.expressions import sum_where
from malthouse.layers.bronze import RecordStore
from malthouse.layers.gates import SILVER_GATE
from malthouse.layers.metrics import count_sources, measure_silver
from malthouse.layers.silver import to_silver
from malthouse.operators.runs import filter_runs, collect_run_ids
from malthouse.plans.lake import Lake
from malthouse.plans.load import build_layers, rebuild_runs_with_late_records
from malthouse.schema import GOLD_GROUP_COLUMNS, Event
from malthouse.storage.scratch import checkpoint


class JobKilled(BaseException):
    """Simulates a killed job. It does not subclass ``Exception``, so no handler reports a failure."""


def kill_after_silver(event: dict[str, Any]) -> None:
    """Abort a load between its silver and gold writes when used as its event listener."""
    if event["event"] == Event.SILVER_WRITTEN:
        raise JobKilled


def simulate_restart(records_df: DataFrame, lake: Lake) -> DataFrame:
    """Build all runs, killing and restarting the latest one that passes the quality gate before its gold write.

    Returns one row per run with whether it was published at the interruption and after the restart, plus
    its published silver and gold counts.
    """
    verdicts = SILVER_GATE.verdicts(
        measure_silver(to_silver(records_df), count_sources(records_df))
    )
    interrupted_run_ids = sorted(
        run_id for run_id, verdict in verdicts.items() if verdict.passed
    )[-1:]
    build_layers(records_df, lake, verdicts.keys() - interrupted_run_ids)
    with suppress(JobKilled):
        build_layers(records_df, lake, interrupted_run_ids, kill_after_silver)
    published_at_stop = list(lake.published())

    build_layers(records_df, lake, interrupted_run_ids)
    final_builds = lake.live_builds()

    silver_counts = (
        lake.silver(final_builds)
        .read()
        .groupBy("run_id")
        .agg(count("*").alias("silver_rows"))
    )
    gold_counts = lake.gold(final_builds).read().groupBy("run_id")
    gold_counts = gold_counts.agg(
        count("*").alias("gold_rows"), F.sum("brewery_count").alias("gold_total")
    )
    published_flags = {
        "published_at_stop": col("run_id").isin(published_at_stop),
        "published": col("run_id").isin(list(final_builds)),
    }
    runs_df = records_df.select("run_id").distinct().withColumns(published_flags)
    return runs_df.join(silver_counts, "run_id", "left").join(
        gold_counts, "run_id", "left"
    )


def simulate_late_records(records_df: DataFrame, lake: Lake) -> DataFrame:
    """Build all runs without their late-arriving records, then append those and rebuild the affected published runs.

    Returns each gold group's published count before and after, and whether its run was ``rebuilt``.
    """
    cutoffs_df = checkpoint(get_run_cutoffs(records_df))
    records_with_cutoffs_df = with_cutoffs(records_df, cutoffs_df)
    with lake.own_folders.staging() as staging_dir:
        late_store = RecordStore(lake.spark, staging_dir)
        lake.records.append(records_with_cutoffs_df, divert=(is_late(), late_store))
        build_layers(lake.records.read(), lake, collect_run_ids(cutoffs_df))
        before_df = lake.published_gold().withColumn("is_after", lit(False))
        lake.records.append(late_store.read())

    rebuilt_run_ids = list(rebuild_runs_with_late_records(lake.records.read(), lake))
    after_df = lake.published_gold().withColumn("is_after", lit(True))

    # The files of a run that was not rebuilt are unchanged, so a single scan provides both of its counts.
    is_rebuilt = col("run_id").isin(rebuilt_run_ids)
    grouped = (
        filter_runs(before_df, rebuilt_run_ids)
        .union(after_df)
        .groupBy("run_id", *GOLD_GROUP_COLUMNS)
    )
    return grouped.agg(
        sum_where("brewery_count", ~col("is_after") | ~is_rebuilt).alias(
            "count_before"
        ),
        sum_where("brewery_count", col("is_after")).alias("count_after"),
    ).withColumn("rebuilt", is_rebuilt)
