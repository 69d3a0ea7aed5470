"""A persistent, incremental index that maps each line hash to the document it was first seen in.

The index consists of runs, as in an LSM tree. Each run is a Parquet table bucketed and sorted by hash, so a batch
can be merge-joined against it without shuffling the run. New runs start at level 0, and a full level is
compacted into one run at the next level. After n batches, both the rewrites per hash and the runs joined per
batch are O(log n).
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from malthouse.llm.corpus import shuffle_partitions
from malthouse.operators.frames import union_all
from malthouse.session import default_settings
from malthouse.storage import files

RUN_SCHEMA = "line_hash binary, doc_id bigint"
# Force bucketed scans and use the stored sort order to avoid re-sorting runs.
_BUCKETED_SCAN_SETTINGS = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


class LineIndex:
    """An index stored in ``folder`` that compacts a level at ``fanout`` runs. Concurrent writers are not supported.

    The bucket count is set to the shuffle partition count of the session that adds the first batch.
    """

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 3):
        if fanout < 2:
            raise ValueError("A level must hold at least two runs.")
        self.spark = spark
        self.folder = folder
        self.fanout = fanout

    def add(self, batch_no: int, occurrences: DataFrame) -> DataFrame:
        """Add a batch of ``line_hash`` and ``doc_id`` rows, and return the hashes not seen in earlier batches.

        Each hash is returned with its largest ``doc_id``. Batches are numbered from 0. A batch is committed by one
        small file, so an interrupted job leaves the index unchanged and retrying a batch number returns the same rows.
        """
        if not files.exists(self.spark, self._commit_path(batch_no)):
            state = (
                self._state(batch_no - 1)
                if batch_no
                else {"buckets": shuffle_partitions(self.spark), "levels": []}
            )
            with default_settings(self.spark, _BUCKETED_SCAN_SETTINGS):
                state = self._grow(state["levels"], state["buckets"], occurrences)
            files.commit_text(
                self.spark, self._commit_path(batch_no), json.dumps(state)
            )
        added_run = self._state(batch_no)["added"]
        return self.spark.read.schema(RUN_SCHEMA).parquet(
            files.escape_glob(f"{self.folder}/{added_run}")
        )

    def levels(self, batch_no: int) -> list[list[str]]:
        """Return the run names at each level after the given batch."""
        return self._state(batch_no)["levels"]

    def _grow(
        self, levels: list[list[str]], n_buckets: int, occurrences: DataFrame
    ) -> dict:
        new_entries = (
            occurrences.groupBy("line_hash")
            .agg(F.max("doc_id").alias("doc_id"))
            .repartition(n_buckets, "line_hash")
        )
        for runs in levels:
            for run in runs:
                new_entries = new_entries.join(
                    self._read(run, n_buckets).hint("merge"), "line_hash", "left_anti"
                )
        added_run = pending_run = self._write(new_entries, n_buckets)

        levels = [*levels, []]
        for runs in levels:
            runs.append(pending_run)
            if len(runs) < self.fanout:
                break
            merged = union_all(self._read(run, n_buckets) for run in runs)
            pending_run = self._write(
                merged.repartition(n_buckets, "line_hash"), n_buckets
            )
            runs.clear()
        return {
            "buckets": n_buckets,
            "levels": levels if levels[-1] else levels[:-1],
            "added": added_run,
        }

    def _write(self, entries: DataFrame, n_buckets: int) -> str:
        run = f"run-{uuid4().hex}"
        with self._table(run, n_buckets) as table:
            entries.write.insertInto(table)
        return run

    def _read(self, run: str, n_buckets: int) -> DataFrame:
        with self._table(run, n_buckets) as table:
            return self.spark.table(table)

    @contextmanager
    def _table(self, run: str, n_buckets: int) -> Iterator[str]:
        """Temporarily register a run as an external table. Its files remain after the table is dropped.

        This is needed because Spark only reads bucketing metadata from the catalog.
        """
        table = f"line_run_{uuid4().hex}"
        location = f"{self.folder}/{run}".replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE EXTERNAL TABLE {table} ({RUN_SCHEMA}) USING parquet "
            f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {n_buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")

    def _commit_path(self, batch_no: int) -> str:
        return f"{self.folder}/batch-{batch_no:08}.json"

    def _state(self, batch_no: int) -> dict:
        return json.loads(files.read_text(self.spark, self._commit_path(batch_no)))
