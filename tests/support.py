"""Helpers for building small test inputs and comparing results."""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from malthouse.history.sql import PLACE_CTES
from malthouse.operators import joins, near_texts, ordered
from malthouse.session import default_settings
from malthouse.sources.paging import RecordedSource
from malthouse.sources.tables import TABLE_SCHEMAS
from malthouse.storage import keyed_table

RUN_1 = "20260301T030000Z"
RUN_2 = "20260308T023000Z"
RUN_3 = "20260315T030000Z"
EPOCH = datetime(2026, 3, 8, tzinfo=UTC)
# Disable auto-broadcast joins and AQE partition coalescing so Spark plans small inputs like large ones.
NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    """Force small inputs through the large-data code paths: salted joins, many slices and small blocks."""
    with default_settings(
        spark, NO_BROADCAST_OR_COALESCE_CONF
    ), pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(joins, "LANES", 3)
        monkeypatch.setattr(ordered, "BLOCK_ROWS", 5)
        monkeypatch.setattr(near_texts, "CROWD", 6)
        monkeypatch.setattr(keyed_table, "SMALL_FOLDER_BYTES", 0)
        monkeypatch.setattr(keyed_table, "SLICE_BYTES", 4000)
        yield


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after EPOCH, whose date has a DST transition in the test time zone."""
    return EPOCH + timedelta(seconds=seconds)


def arrow_table(rows: Iterable, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def frame(rows: Iterable, schema: str) -> DataFrame:
    """Build a DataFrame. `schema` is either a DDL string or the name of an input table."""
    return SparkSession.active().createDataFrame(
        arrow_table(rows, TABLE_SCHEMAS.get(schema, schema))
    )


def records(*rows: dict) -> DataFrame:
    """Build bronze records ingested in the given order, with `run_id` defaulting to RUN_1."""
    defaults = [
        {"ingest_seq": seq, "run_id": RUN_1, "landed_at": at(seq)}
        for seq in range(len(rows))
    ]
    return frame(
        [default | row for default, row in zip(defaults, rows)], "bronze_records"
    )


def recorded(run_id: str, *pages: list[dict]) -> RecordedSource:
    """Build a single-feed recorded source where every page request succeeds on the first attempt."""
    rows = [
        (1, run_id, page, 1, at(page), 5, 200, json.dumps(payload))
        for page, payload in enumerate(pages, 1)
    ]
    return RecordedSource(frame(rows, "api_responses"))


def evaluate_expression(
    expression: Callable[[Column], Column], values: Iterable, data_type: str = "string"
) -> dict:
    """Evaluate a column expression on each value and return a mapping from input to result."""
    inputs = list(values)
    results_df = frame(enumerate(inputs), f"at int, value {data_type}").select(
        "at", expression(col("value"))
    )
    return {inputs[index]: result for index, result in results_df.collect()}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def data_files(folder: str) -> list[Path]:
    """Recursively list the Spark part files under `folder`, sorted by path."""
    return sorted(Path(folder).rglob("part-*"))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read the rows of an input table without using Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def reference_place_rows(data_dir: str) -> list[dict]:
    """Return each id's record from the latest run with cleaned type and location, computed without Spark."""
    return run_sql(f"WITH {PLACE_CTES} SELECT * FROM places", data_dir).to_pylist()


def normalize_text(text: str | None) -> str | None:
    """Trim leading and trailing spaces and convert to lowercase."""
    return text and text.strip(" ").lower()


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance, short-circuiting to 3 if the lengths differ by more than 2."""
    if abs(len(left) - len(right)) > 2:
        return 3
    costs = list(range(len(right) + 1))
    for left_char in left:
        prev_costs, costs = costs, [costs[0] + 1]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


def nulls_first(row: tuple) -> list[tuple]:
    """Return a row sort key that orders nulls first."""
    return [(value is not None, value) for value in row]


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorted by value with nulls first for a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=nulls_first)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order. Only floats are compared with a tolerance."""
    assert actual.schema.names == expected.schema.names
    assert collect_sorted_rows(actual) == [
        tuple(map(_approx_if_float, row)) for row in collect_sorted_rows(expected)
    ]


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def counted_work(spark: SparkSession) -> Iterator[Counter[str]]:
    """Yield a counter of Spark stage metrics for jobs triggered in the block. It is populated on exit."""
    sc = spark.sparkContext
    job_tag = uuid4().hex
    metrics = Counter()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)

    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # In a long-running session, Spark evicts skipped stages from the status store immediately.
        if sc.statusTracker().getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                rows_read=stage.inputRecords(),
                rows_shuffled=stage.shuffleWriteRecords(),
            )
            metrics.update(tasks=stage.numCompleteTasks())
