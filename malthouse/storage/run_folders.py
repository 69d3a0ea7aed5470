"""Datasets partitioned by run, where rewriting a run overwrites only that run's partition."""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, octet_length, regexp_count
from pyspark.sql.types import StructType

from malthouse.functions.clock import DATE_LENGTH
from malthouse.operators.frames import empty_frame
from malthouse.operators.runs import filter_runs
from malthouse.storage import files

# Characters that Spark percent-encodes in partition folder names.
_RESERVED_CHARS = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def partition_folder(column: str, value: str) -> str:
    """Return the folder name that Spark uses for a partition value."""
    return f"{column}=" + _RESERVED_CHARS.sub(
        lambda match: f"%{ord(match[0]):02X}", value
    )


def partition_folder_bytes(column: str, value: Column) -> Column:
    """Return the length of the ``partition_folder`` name in UTF-8 bytes."""
    return (
        len(column)
        + 1
        + octet_length(value)
        + 2 * regexp_count(value, lit(_RESERVED_CHARS.pattern))
    )


@dataclass(frozen=True)
class RunFolders:
    """A single-format dataset under ``root/[ingestion_date=.../]run_id=.../``, subpartitioned by ``inner`` columns.

    With ``builds``, it is a read-only view of only those runs, each pinned to its ``build=...`` subfolder.
    """

    spark: SparkSession
    root: str
    file_format: str = "parquet"
    dated: bool = False
    inner: tuple[str, ...] = ()
    builds: Mapping[str, int] | None = None

    def path(self, run_id: str) -> str:
        """Return the path of a run's folder."""
        date_segment = (
            [partition_folder("ingestion_date", run_id[:DATE_LENGTH])]
            if self.dated
            else []
        )
        build_segment = [] if self.builds is None else [f"build={self.builds[run_id]}"]
        return "/".join(
            [
                self.root,
                *date_segment,
                partition_folder("run_id", run_id),
                *build_segment,
            ]
        )

    def run_ids(self) -> list[str]:
        """List the runs that have a folder, oldest first. Other files and folders are ignored."""
        if self.builds is not None:
            return sorted(
                run_id
                for run_id in self.builds
                if files.exists(self.spark, self.path(run_id))
            )
        pattern = "/".join(f"{column}=*" for column in self._run_columns)
        folders = files.glob_paths(self.spark, self.root, pattern, only_folders=True)
        return sorted(unquote(folder.rpartition("/run_id=")[2]) for folder in folders)

    def write(self, df: DataFrame, run_ids: Collection[str] | None = None) -> None:
        """Write the given runs from ``df`` (all by default), preserving its partitioning and row order.

        All runs are written in one job. If the dataset already exists, they are staged and then moved into place,
        so a failed job leaves existing data intact. Nothing is deleted: overwritten runs are archived under
        ``_replaced``, which Spark readers ignore.
        """
        if self.builds is not None:
            raise ValueError("A build never changes.")
        if run_ids is not None:
            if not run_ids:
                return
            df = filter_runs(df, run_ids)
        if not files.exists(self.spark, self.root):
            df.write.save(
                self.root,
                self.file_format,
                partitionBy=(*self._run_columns, *self.inner),
            )
            return
        with files.JobFolders(
            self.spark, f"{self.root}/_staging"
        ).staging() as staging_path:
            staged = replace(self, root=staging_path)
            staged.write(df)
            archive = replace(self, root=f"{self.root}/_replaced/{uuid4().hex}")
            for run_id in sorted({*staged.run_ids(), *(run_ids or ())}):
                self._hand_over(run_id, archive)
                staged._hand_over(run_id, self)

    def read(
        self,
        schema: StructType | str,
        run_ids: Collection[str] | None = None,
        subfolder_glob: str = "",
        file_format: str | None = None,
        **options: str,
    ) -> DataFrame:
        """Read the given runs (all by default), optionally only their subfolders matching ``subfolder_glob``.

        Files in other folders are never listed. The schema includes the partition columns, so that partition
        values such as ``07`` stay strings.
        """
        folders = [
            self.path(run_id)
            for run_id in self.run_ids()
            if run_ids is None or run_id in run_ids
        ]
        if subfolder_glob:
            folders = [
                folder
                for run in folders
                for folder in files.glob_paths(self.spark, run, subfolder_glob)
            ]
        if not folders:
            return empty_frame(self.spark, schema)
        patterns = [files.escape_glob(folder) for folder in folders]
        return self.spark.read.load(
            patterns,
            file_format or self.file_format,
            schema,
            basePath=self.root,
            **options,
        )

    @property
    def _run_columns(self) -> tuple[str, ...]:
        return ("ingestion_date", "run_id") if self.dated else ("run_id",)

    def _hand_over(self, run_id: str, target: "RunFolders") -> None:
        if files.exists(self.spark, self.path(run_id)):
            files.move(self.spark, self.path(run_id), target.path(run_id))
