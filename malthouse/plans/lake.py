"""A data lake: the three medallion layers and the run reports under one root directory.

Each run attempt writes silver and gold to its own immutable partition, ``run_id=<id>/build=N``.
The run report records the status and build number. It is replaced atomically: with ``RUNNING`` before any data
is written, and with ``SUCCESS`` once both layers are committed. Readers that resolve builds through the reports
never see a partially written run, and can keep reading an open build while the run is reloaded.
"""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from malthouse.layers.bronze import BronzeStore, RecordStore
from malthouse.layers.gold import GoldStore
from malthouse.layers.quarantine import QuarantineStore
from malthouse.layers.silver import SilverStore
from malthouse.monitoring.feed import MonitoringFeed
from malthouse.operators.frames import empty_frame
from malthouse.schema import SUCCESS
from malthouse.sources.tables import REPORT_SCHEMA, table_path
from malthouse.storage import files
from malthouse.storage.run_folders import partition_folder

# Lake-relative path of a scheduled run's success marker, and its name when the scheduler passes no run id.
MARKER_FILE = "gold/_markers/{}.done"
DEFAULT_RUN_NAME = "latest"

_REPORT_FILE_GLOB = "run_id=*.json"


@dataclass(frozen=True)
class RunPaths:
    """Output paths of a run."""

    run_id: str
    bronze: str
    silver: str
    gold: str
    monitoring: str

    def lines(self) -> str:
        """Format the fields as ``name=value`` lines."""
        return "\n".join(f"{name}={value}" for name, value in asdict(self).items())


class Lake:
    """Access to a lake's stores, with read methods restricted to published runs.

    ``tables`` is a data directory for the queries. It holds the reports and events of all attempts under ``site_id``.
    """

    def __init__(self, spark: SparkSession, root: str, site_id: int = 1) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = f"{self.root}/tables"
        self.bronze = BronzeStore(spark, f"{self.root}/bronze")
        self.records = RecordStore(spark, table_path(self.tables, "bronze_records"))
        self.quarantine = QuarantineStore(spark, f"{self.root}/quarantine")
        self.archive = GoldStore(spark, table_path(self.tables, "gold_archive"))
        self.feed = MonitoringFeed(spark, self.tables, site_id)
        self.own_folders = files.JobFolders(spark, f"{self.root}/_staging")
        self._monitoring = f"{self.root}/monitoring"

    def silver(self, builds: Mapping[str, int]) -> SilverStore:
        """Return the silver store for the given mapping of run id to build number."""
        return SilverStore(self.spark, f"{self.root}/silver", builds)

    def gold(self, builds: Mapping[str, int]) -> GoldStore:
        """Return the gold store for the given mapping of run id to build number."""
        return GoldStore(self.spark, f"{self.root}/gold", builds)

    def paths(self, run_id: str, build: int | None = None) -> RunPaths:
        """Return a build's output paths, which may not exist yet. Defaults to the build in the run report."""
        builds = {run_id: build or self.report(run_id).get("build", 1)}
        layer_paths = [
            store.folders.path(run_id)
            for store in (self.bronze, self.silver(builds), self.gold(builds))
        ]
        return RunPaths(run_id, *layer_paths, self._report_file(run_id))

    def report(self, run_id: str) -> dict[str, Any]:
        """Return a run's current report, or an empty dict if the run has never been attempted."""
        path = self._report_file(run_id)
        return (
            json.loads(files.read_text(self.spark, path))
            if files.exists(self.spark, path)
            else {}
        )

    def write_report(self, report: dict[str, Any]) -> None:
        """Atomically overwrite a run's report. Any status but ``SUCCESS`` invalidates its success markers first."""
        if report["status"] != SUCCESS:
            self._withdraw_markers(report["run_id"], report["build"])
        report_json = json.dumps(report, indent=2, sort_keys=True)
        files.replace_text_atomic(
            self.spark, self._report_file(report["run_id"]), report_json
        )

    def reports(self) -> DataFrame:
        """Read the current report of every run, including its ``build`` number and ``archived`` flag."""
        schema = f"{REPORT_SCHEMA}, failed_stage string, build int, archived boolean"
        if not files.glob_paths(self.spark, self._monitoring, _REPORT_FILE_GLOB):
            return empty_frame(self.spark, schema)
        reader = self.spark.read.options(
            multiLine=True, pathGlobFilter=_REPORT_FILE_GLOB
        )
        return reader.json(files.escape_glob(self._monitoring), schema)

    def published(self) -> dict[str, Row]:
        """Return the published runs, oldest first, each with ``build``, ``raw_record_count`` and ``archived``."""
        reports = self.reports().filter(col("status") == SUCCESS)
        rows = reports.select(
            "run_id", "build", "raw_record_count", "archived"
        ).collect()
        return {row.run_id: row for row in sorted(rows)}

    def live_builds(self) -> dict[str, int]:
        """Return the build number of each published, unarchived run, oldest first."""
        return {
            run_id: run.build
            for run_id, run in self.published().items()
            if not run.archived
        }

    def latest_build(self) -> dict[str, int]:
        """Return ``{run_id: build}`` for the latest live run, if any, without triggering a Spark job."""
        for path in sorted(
            files.glob_paths(self.spark, self._monitoring, _REPORT_FILE_GLOB),
            key=_parse_run_id,
            reverse=True,
        ):
            report = json.loads(files.read_text(self.spark, path))
            if report["status"] == SUCCESS and not report.get("archived"):
                return {report["run_id"]: report["build"]}
        return {}

    def published_silver(self) -> DataFrame:
        """Read the silver rows of all published, unarchived runs."""
        return self.silver(self.live_builds()).read()

    def published_gold(self) -> DataFrame:
        """Read the gold rows of all published runs, each from either its build directory or the archive."""
        published = self.published()
        live_builds = {
            run_id: run.build for run_id, run in published.items() if not run.archived
        }
        return (
            self.gold(live_builds)
            .read()
            .union(self.archive.read(published.keys() - live_builds.keys()))
        )

    def latest_gold(self) -> DataFrame:
        """Read the gold rows of the latest published run."""
        return self.gold(self.latest_build()).read()

    def _report_file(self, run_id: str) -> str:
        return f"{self._monitoring}/{partition_folder('run_id', run_id)}.json"

    def _withdraw_markers(self, run_id: str, build: int) -> None:
        """Invalidate a run's success markers by moving them to paths that no scheduler polls."""
        for name in (run_id, DEFAULT_RUN_NAME):
            path = f"{self.root}/{MARKER_FILE.format(name)}"
            if files.exists(self.spark, path) and files.read_text(
                self.spark, path
            ).startswith(f"run_id={run_id}\n"):
                files.move(
                    self.spark,
                    path,
                    f"{path}.withdrawn/{partition_folder('run_id', run_id)}.{build}",
                )


def _parse_run_id(report_file: str) -> str:
    return unquote(report_file.rpartition("/run_id=")[2].removesuffix(".json"))
