"""Persist the pipeline's run reports and log events to the tables read by the monitoring queries."""

import json
from datetime import datetime
from secrets import randbits
from typing import Any
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from malthouse.monitoring.logs import number_events
from malthouse.operators.frames import empty_frame
from malthouse.sources.tables import TABLE_SCHEMAS, read_table, table_path
from malthouse.storage import files


def generate_id() -> int:
    """Generate a report or event id. Ids are random so that tables from many sites can be unioned directly."""
    return randbits(63)


class MonitoringFeed:
    """Append-only writer for the ``run_reports`` and ``log_events`` tables in a data directory.

    Each attempt adds only a few rows. They are written without a Spark job because they matter most when jobs fail.
    """

    def __init__(self, spark: SparkSession, data_dir: str, site_id: int) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._site_id = site_id
        self._pending: dict[str, list[dict[str, Any]]] = {
            "run_reports": [],
            "log_events": [],
        }

    def add_report(self, report: dict[str, Any]) -> None:
        """Buffer an attempt's final report."""
        timestamps = {
            name: datetime.fromisoformat(report[name])
            for name in ("started_at", "finished_at")
        }
        self._pending["run_reports"].append(
            report | timestamps | {"site_id": self._site_id}
        )

    def add_event(
        self, logged_at: datetime, event: str, run_id: str, details: dict[str, Any]
    ) -> None:
        """Buffer a log event."""
        identifiers = {
            "event_id": generate_id(),
            "site_id": self._site_id,
            "run_id": run_id,
            "event": event,
        }
        timestamps = {"logged_at": logged_at, "received_at": logged_at}
        self._pending["log_events"].append(
            identifiers | timestamps | {"details": json.dumps(details)}
        )

    def flush(self) -> None:
        """Write the buffered rows as one new Parquet file per table."""
        for table_name, rows in self._pending.items():
            if rows:
                schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
                buffer = pa.BufferOutputStream()
                pq.write_table(pa.Table.from_pylist(rows, schema), buffer)
                path = f"{table_path(self._data_dir, table_name)}/part-{uuid4().hex}.parquet"
                files.write_bytes_atomic(
                    self._spark, path, buffer.getvalue().to_pybytes()
                )
                rows.clear()

    def timeline(self) -> DataFrame:
        """Return stored events, numbered per attempt, with the ``status`` and ``report_id`` of any linked report."""
        event_report_id = from_json("details", "report_id bigint")["report_id"]
        reports = self._read("run_reports").select("status", "report_id")
        return number_events(self._read("log_events")).join(
            reports, event_report_id == col("report_id"), "left"
        )

    def _read(self, table_name: str) -> DataFrame:
        if files.exists(self._spark, table_path(self._data_dir, table_name)):
            return read_table(self._spark, self._data_dir, table_name)
        return empty_frame(self._spark, TABLE_SCHEMAS[table_name])
