"""Operators for ordering and filtering the runs in a table.

There is one run per scheduled load, regardless of data volume. Tables with one row per run are
therefore the only ones that this library sorts in a single task.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lag, lead, row_number

from malthouse.operators.joins import lookup_join


def run_order_window(newest_first: bool = False) -> WindowSpec:
    """Return an unpartitioned window ordered by ``run_id``, for tables with one row per run."""
    return Window.orderBy(desc("run_id") if newest_first else "run_id")


def collect_run_ids(df: DataFrame) -> list[str]:
    """Collect the distinct run ids, oldest first."""
    return sorted(row.run_id for row in df.select("run_id").distinct().collect())


def filter_runs(df: DataFrame, run_ids: Collection[str]) -> DataFrame:
    """Return the rows that belong to the given runs."""
    return df.filter(col("run_id").isin(sorted(run_ids)))


def filter_latest_run(df: DataFrame) -> DataFrame:
    """Return the rows with the highest run id. The filter is pushed down to the scan."""
    return df.filter(col("run_id") == df.agg(F.max("run_id")).scalar())


def build_run_calendar(df: DataFrame) -> DataFrame:
    """Return one row per run, with ``run_no`` (1 to ``run_count``), ``previous_run_id`` and ``next_run_id``."""
    run_window = run_order_window()
    all_runs_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.select("run_id")
        .distinct()
        .select(
            "run_id",
            row_number().over(run_window).alias("run_no"),
            count("*").over(all_runs_window).alias("run_count"),
            lag("run_id").over(run_window).alias("previous_run_id"),
            lead("run_id").over(run_window).alias("next_run_id"),
        )
    )


def with_calendar(df: DataFrame, source_df: DataFrame, spread: str) -> DataFrame:
    """Join ``df`` to the run calendar of ``source_df``, which may include runs that have no rows in ``df``."""
    return lookup_join(df, build_run_calendar(source_df), ["run_id"], spread=spread)
