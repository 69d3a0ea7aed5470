"""Retention policy: old runs keep their bronze data and report, and their gold moves to a single archive table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from malthouse.errors import QualityError
from malthouse.operators.frames import union_all
from malthouse.plans.lake import Lake
from malthouse.schema import SUCCESS
from malthouse.storage import files

LIVE_RUNS = 3


def apply_retention(lake: Lake, live_runs: int = LIVE_RUNS) -> list[str]:
    """Archive all but the latest ``live_runs`` published runs, and delete unused build directories.

    A run's gold is copied and reconciled with the source before its report marks it as archived. An
    interruption therefore never loses or duplicates data, and calling this again completes the work.

    Only directories created through this ``lake`` instance are deleted. The library never deletes the output of
    an earlier job; it returns those directories for cleanup with the storage system's own tools.
    """
    if live_runs < 1:
        raise ValueError("At least one run must stay live.")
    expired_builds = dict(list(lake.live_builds().items())[:-live_runs])
    if expired_builds:
        _archive(lake, expired_builds)
    return [
        folder
        for folder in _find_unused_folders(lake)
        if not lake.own_folders.remove(folder)
    ]


def summarize_storage_tiers(lake: Lake) -> DataFrame:
    """Return each reported run's ``tier`` and its bronze, silver and gold row counts, read from storage."""
    reports = lake.reports()
    builds = dict(reports.select("run_id", "build").collect())
    gold = lake.gold(builds).read().union(lake.archive.read(builds))
    layers = {
        "bronze_rows": lake.records.read(),
        "silver_rows": lake.silver(builds).read(),
        "gold_rows": gold,
    }

    counts = [
        df.groupBy("run_id").count().withColumn("figure", lit(name))
        for name, df in layers.items()
    ]
    totals = gold.groupBy("run_id").agg(
        F.sum("brewery_count").alias("count"), lit("gold_total").alias("figure")
    )
    metrics = (
        union_all([*counts, totals])
        .groupBy("run_id")
        .pivot("figure", [*layers, "gold_total"])
        .sum("count")
    )
    tier = (
        when(col("status") != SUCCESS, "failed")
        .when(col("archived"), "archived")
        .otherwise("live")
    )
    return (
        reports.select("run_id", tier.alias("tier"))
        .join(metrics, "run_id", "left")
        .fillna(0)
    )


def _archive(lake: Lake, builds: Mapping[str, int]) -> None:
    gold = lake.gold(builds).read()
    lake.archive.write(gold, builds)

    signed_rows = gold.withColumn("side", lit(1)).union(
        lake.archive.read(builds).withColumn("side", lit(-1))
    )
    mismatch = (
        signed_rows.groupBy(*gold.columns)
        .agg(F.sum("side").alias("surplus"))
        .filter("surplus != 0")
        .first()
    )
    if mismatch:
        raise QualityError(
            f"The archived gold of run {mismatch.run_id} differs from its own."
        )
    for run_id in builds:
        lake.write_report(lake.report(run_id) | {"archived": True})


def _find_unused_folders(lake: Lake) -> list[str]:
    """Return the directories that hold builds of archived runs or superseded builds of live runs."""
    builds = [
        lake.paths(run_id, build)
        for run_id, run in lake.published().items()
        for build in range(1, run.build + bool(run.archived))
    ]
    return [
        folder
        for paths in builds
        for folder in (paths.silver, paths.gold)
        if files.exists(lake.spark, folder)
    ]
