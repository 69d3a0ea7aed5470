"""Incrementally maintained current-state tables for places and gold counts."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from malthouse.history.changes import diff_snapshots
from malthouse.layers.gold import sum_brewery_counts
from malthouse.layers.silver import clean_records, get_place_snapshots
from malthouse.operators.frames import literal_frame
from malthouse.operators.joins import null_safe_join
from malthouse.operators.runs import collect_run_ids
from malthouse.schema import GOLD_GROUP_COLUMNS
from malthouse.storage.keyed_table import BatchLabel, KeyedTable
from malthouse.storage.run_folders import RunFolders
from malthouse.storage.scratch import scratch_folder

PLACE_FIELDS = (
    "name",
    "brewery_type",
    "city",
    "state",
    "country",
    "website_url",
    "is_closed",
)
_PLACE_SCHEMA = (
    "id string, name string, brewery_type string, city string, state string, country string, "
    "website_url string, is_closed boolean, last_run_id string, ingest_seq bigint, first_run_id string"
)
_GROUP_SCHEMA = "country string, state string, city string, brewery_type string"
_COUNT_SCHEMA = f"{_GROUP_SCHEMA}, brewery_count bigint"
_SNAPSHOT_SCHEMA = f"id string, {_GROUP_SCHEMA}, run_id string"


class CurrentPlacesTable:
    """One row per id, taken from its first record in the latest run that contains it.

    Each row tracks its source run and ingest sequence, so merges are idempotent and order-independent. Records
    with a null id collapse into one hidden row, so a run containing only such records is still tracked.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(
            spark, path, _PLACE_SCHEMA, _get_latest_per_id, sliced_by="id"
        )

    def merge(self, records: DataFrame) -> None:
        """Upsert a batch of bronze records, updating existing ids only when the batch has a newer row."""
        self.table.merge(_to_place_rows(records))

    def moves(self, records: DataFrame) -> DataFrame:
        """Preview the gold group of each place in ``records``, ``before`` and ``after`` a merge, without writing."""
        incoming = _to_place_rows(records.filter(col("id").isNotNull()))
        existing = self.table.read(incoming.select("id")).withColumn(
            "is_stored", lit(True)
        )
        group_key = struct(*GOLD_GROUP_COLUMNS)
        return (
            existing.unionByName(incoming, allowMissingColumns=True)
            .groupBy("id")
            .agg(
                F.max(when(col("is_stored"), group_key)).alias("before"),
                max_by(group_key, _recency_key()).alias("after"),
            )
        )

    def read(self) -> DataFrame:
        """Return all known places, flagging those in the latest run as ``listed``."""
        stored = self.table.read()
        is_listed = col("last_run_id") == stored.agg(F.max("last_run_id")).scalar()
        places = stored.filter(col("id").isNotNull())
        return places.select(
            "id",
            *PLACE_FIELDS,
            "first_run_id",
            "last_run_id",
            is_listed.alias("listed"),
        )


def _to_place_rows(records: DataFrame) -> DataFrame:
    run_id_columns = [
        col("run_id").alias(name) for name in ("last_run_id", "first_run_id")
    ]
    return clean_records(records).select(
        "id", *PLACE_FIELDS, "ingest_seq", *run_id_columns
    )


def _recency_key() -> Column:
    return struct("last_run_id", bitwise_not("ingest_seq").alias("earliness"))


def _get_latest_per_id(places: DataFrame) -> DataFrame:
    latest_record = max_by(
        struct(*PLACE_FIELDS, "last_run_id", "ingest_seq"), _recency_key()
    ).alias("winner")
    merged = places.groupBy("id").agg(
        latest_record, F.min("first_run_id").alias("first_run_id")
    )
    return merged.select("id", "winner.*", "first_run_id")


def count_entries_and_exits(transitions: DataFrame, *keys: str) -> DataFrame:
    """Count the places that ``entered`` and ``departed`` each gold group, given their groups before and after."""
    changed = transitions.filter(~col("before").eqNullSafe(col("after")))
    is_entry = col("side") == "after"
    return (
        changed.unpivot(keys, ["before", "after"], "side", "group")
        .filter(col("group").isNotNull())
        .select(*keys, "side", "group.*")
        .groupBy(*keys, *GOLD_GROUP_COLUMNS)
        .agg(count_if(is_entry).alias("entered"), count_if(~is_entry).alias("departed"))
    )


def _get_nonzero_groups(counts: DataFrame) -> DataFrame:
    return sum_brewery_counts(counts, *GOLD_GROUP_COLUMNS).filter(
        col("brewery_count") != 0
    )


class CurrentGoldTable:
    """Current brewery counts per location and type, updated only by applying deltas."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, _COUNT_SCHEMA, _get_nonzero_groups)

    def read(self) -> DataFrame:
        """Return the counts for all non-empty groups."""
        return self.table.read()

    def apply(
        self, deltas: DataFrame, batch: BatchLabel, note: str | None = None
    ) -> None:
        """Apply a batch's ``count_entries_and_exits`` deltas unless already applied, and drop empty groups."""
        self.table.merge(
            deltas.withColumn("brewery_count", col("entered") - col("departed")),
            batch,
            note,
        )

    def refresh(self, records: DataFrame) -> DataFrame:
        """Apply the runs in ``records`` newer than the last applied run, oldest first. Older runs are not read.

        Each run's places and groups are saved as a snapshot that its commit references. The next run is
        diffed against that snapshot, so late-arriving records for an applied run cannot corrupt the counts.
        Returns the deltas of the new runs, with each group's count after the run.
        """
        spark = records.sparkSession
        last_run_id = self.table.last_batch()
        if last_run_id is not None and self.table.last_note() is None:
            raise ValueError(
                "This table was not built by refreshing, so there are no places to compare a run with."
            )
        new_records = (
            records
            if last_run_id is None
            else records.filter(col("run_id") > last_run_id)
        )
        pending_run_ids = collect_run_ids(new_records)
        snapshot_dir = f"places-{uuid4().hex}"
        self._snapshots(snapshot_dir).write(
            get_place_snapshots(new_records).select(
                "run_id", "id", *GOLD_GROUP_COLUMNS
            ),
            pending_run_ids,
        )

        places, run_ids = (
            self._snapshots(snapshot_dir).read(_SNAPSHOT_SCHEMA),
            pending_run_ids,
        )
        if last_run_id is not None:
            places = places.union(
                self._snapshots(self.table.last_note()).read(
                    _SNAPSHOT_SCHEMA, [last_run_id]
                )
            )
            run_ids = [last_run_id, *pending_run_ids]
        runs = literal_frame(
            spark, [{"run_id": run_id} for run_id in run_ids], "run_id string"
        )
        deltas = count_entries_and_exits(
            diff_snapshots(places, runs, GOLD_GROUP_COLUMNS), "run_id"
        )
        deltas_by_run = RunFolders(spark, scratch_folder(spark, "traffic"))
        deltas_by_run.write(deltas, pending_run_ids)

        changes = null_safe_join(
            deltas_by_run.read(deltas.schema).select(*deltas.columns),
            self.read(),
            GOLD_GROUP_COLUMNS,
            "left",
        )
        for run_id in pending_run_ids:
            self.apply(
                deltas_by_run.read(deltas.schema, [run_id]), run_id, snapshot_dir
            )
        cumulative_delta = F.sum(col("entered") - col("departed")).over(
            Window.partitionBy(*GOLD_GROUP_COLUMNS).orderBy("run_id")
        )
        return changes.withColumn(
            "brewery_count", coalesce("brewery_count", lit(0)) + cumulative_delta
        )

    def _snapshots(self, snapshot_dir: str) -> RunFolders:
        return RunFolders(self.table.spark, f"{self.table.path}/{snapshot_dir}")
