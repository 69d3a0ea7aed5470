"""A merge-on-read Parquet table with one row per key and batch upserts."""

import json
import math
from bisect import bisect_left
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, concat, explode, lit, pmod, xxhash64

from malthouse.operators.frames import empty_frame
from malthouse.operators.joins import broadcast_if_small, null_safe_join
from malthouse.storage import files

# Folders up to this size are too small to keep separate and are compacted by the next merge.
SMALL_FOLDER_BYTES = 8 << 20
# Target size of a slice (hash bucket) in tables used for key lookups. A lookup reads one slice per key and folder.
SLICE_BYTES = 8 << 20

BatchLabel = int | str


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    batch: BatchLabel | None = None
    note: str | None = None
    # Size in bytes of each active folder, oldest first, and the slice count of each sliced folder.
    folders: dict[str, int] = field(default_factory=dict)
    slices: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class KeyedTable:
    """A persistent table with atomic merges. Concurrent writers are not supported.

    ``combine`` reduces rows of ``schema`` to at most one per key. Like a sum or a minimum, it must give the
    same result on partially aggregated input.

    A merge writes a new data folder, then a commit file listing the active folders. Keys are spread across
    all files, so in-place updates would rewrite a large table for every small batch. Instead, a folder is only
    compacted once the newer ones add up to its size, and the few active folders are merged on read.
    Replaced folders are not deleted, so previously read DataFrames remain valid.

    With ``sliced_by``, folders are hash-partitioned on that column into slices of a fixed target size. Key lookups
    then scan only the matching slices, so their cost does not grow with the table.
    """

    spark: SparkSession
    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]
    sliced_by: str | None = None

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the table as of the latest commit, optionally filtered to rows matching ``keys``."""
        commit = self._newest_commit()
        if keys is None or not commit.folders:
            df = self._load(commit.folders)
        else:
            lookup_keys = broadcast_if_small(keys.distinct())
            df = null_safe_join(
                self._load(self._holding(lookup_keys, commit)),
                lookup_keys,
                keys.columns,
                "semi",
            )
        return self._combined(df) if len(commit.folders) > 1 else df

    def last_batch(self) -> BatchLabel | None:
        """Return the most recently committed batch label."""
        return self._newest_commit().batch

    def last_note(self) -> str | None:
        """Return the note committed with the latest labelled batch."""
        return self._newest_commit().note

    def merge(
        self,
        changes: DataFrame,
        batch: BatchLabel | None = None,
        note: str | None = None,
    ) -> None:
        """Upsert ``changes``, which must have the table's columns, using ``combine``.

        For idempotent writes, pass a ``batch`` label that increases with every merge.
        Batches that have already been merged are skipped.
        """
        commit = self._newest_commit()
        if batch is None:
            self._rewrite(commit, _select_folders_to_compact(commit.folders), changes)
        elif commit.batch is None or batch > commit.batch:
            self._rewrite(
                replace(commit, batch=batch, note=note),
                _select_folders_to_compact(commit.folders),
                changes,
            )

    def compact(self) -> None:
        """Compact the table into a single folder so that it can be read without a shuffle."""
        commit = self._newest_commit()
        if len(commit.folders) > 1:
            self._rewrite(
                commit, list(commit.folders), empty_frame(self.spark, self.schema)
            )

    def _rewrite(
        self, commit: _Commit, to_compact: list[str], changes: DataFrame
    ) -> None:
        existing = self._load(to_compact)
        number = commit.number + 1
        slices = self._slices_for(sum(commit.folders[name] for name in to_compact))
        folder, size = self._write(
            self._combined(existing.union(changes.select(existing.columns))),
            number,
            slices,
        )
        # A batch's size is only known after writing it, so repartition the folder if its slices are far too large.
        if self._slices_for(size) > 4 * slices:
            slices = self._slices_for(size)
            folder, size = self._write(self._load([folder]), number, slices)

        folders = {
            name: nbytes
            for name, nbytes in commit.folders.items()
            if name not in to_compact
        } | {folder: size}
        slice_counts = commit.slices | {folder: slices}
        active_slice_counts = {
            name: slice_counts[name]
            for name in folders
            if slice_counts.get(name, 1) > 1
        }
        new_commit = replace(
            commit, number=number, folders=folders, slices=active_slice_counts
        )
        files.commit_text(
            self.spark, self._commit_file(number), json.dumps(asdict(new_commit))
        )

    def _slices_for(self, size: int) -> int:
        return math.ceil(size / SLICE_BYTES) if self.sliced_by and size else 1

    def _write(self, rows: DataFrame, number: int, slices: int) -> tuple[str, int]:
        folder = f"data-{number}-{uuid4().hex}"
        if slices > 1:
            partitioned = rows.withColumn("slice", self._slice(slices)).hint(
                "rebalance", "slice"
            )
            partitioned.write.parquet(f"{self.path}/{folder}", partitionBy="slice")
        else:
            rows.write.parquet(f"{self.path}/{folder}")
        return folder, files.get_folder_size(self.spark, f"{self.path}/{folder}")

    def _slice(self, slices: int) -> Column:
        return pmod(xxhash64(self.sliced_by), lit(slices))

    def _holding(self, keys: DataFrame, commit: _Commit) -> list[str]:
        """Return the folders and slices that may contain ``keys``. At most one path per slice is collected."""
        unsliced_folders = [
            name for name in commit.folders if name not in commit.slices
        ]
        if not commit.slices:
            return unsliced_folders
        slice_paths = [
            concat(lit(f"{name}/slice="), self._slice(count))
            for name, count in commit.slices.items()
        ]
        candidates = keys.select(explode(array(*slice_paths))).distinct().collect()
        return unsliced_folders + [
            name
            for (name,) in candidates
            if files.exists(self.spark, f"{self.path}/{name}")
        ]

    def _combined(self, rows: DataFrame) -> DataFrame:
        return self.combine(rows).select(rows.columns)

    def _load(self, folders: Iterable[str]) -> DataFrame:
        paths = [files.escape_glob(f"{self.path}/{name}") for name in folders]
        if not paths:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _commit_file(self, number: int) -> str:
        return f"{self.path}/_commits/{number:012d}.json"

    def _newest_commit(self) -> _Commit:
        """Find the latest commit by exponential search, relying on commits being numbered consecutively from 1."""

        def has_no_successor(number: int) -> bool:
            return not files.exists(self.spark, self._commit_file(number + 1))

        upper_bound = 1
        while not has_no_successor(upper_bound):
            upper_bound *= 2
        number = bisect_left(range(upper_bound), True, key=has_no_successor)
        return (
            _Commit(
                **json.loads(files.read_text(self.spark, self._commit_file(number)))
            )
            if number
            else _Commit()
        )


def _select_folders_to_compact(folders: dict[str, int]) -> list[str]:
    """Return the oldest folder due for compaction and all newer folders.

    A folder is due when its size is at most the total of all newer folders plus ``SMALL_FOLDER_BYTES``.
    Folder sizes therefore decrease geometrically, so both the folder count and the write amplification
    grow only logarithmically with table size.
    """
    names = list(folders)
    sizes = list(folders.values())
    for index, size in enumerate(sizes):
        if size <= SMALL_FOLDER_BYTES + sum(sizes[index + 1 :]):
            return names[index:]
    return []
