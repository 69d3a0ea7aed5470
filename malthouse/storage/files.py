"""Utilities for small control files and directory listings on any file system that Spark supports.

PySpark has no API for these operations, so they use the Hadoop FileSystem API through the JVM. No other
module calls that API directly.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_paths(
    spark: SparkSession, folder: str, pattern: str, only_folders: bool = False
) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern, or an empty list if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    statuses = fs.globStatus(hadoop_path) or []
    return sorted(
        status.getPath().toString()
        for status in statuses
        if not only_folders or status.isDirectory()
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def replace_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create or overwrite a small UTF-8 file."""
    fs, hadoop_path = _locate_unchecked(spark, path)
    temp_path = _write_temp_file(spark, path, text.encode())
    if not fs.rename(temp_path, hadoop_path):
        # On HDFS and object stores, renaming over an existing file requires the FileContext API.
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            temp_path, hadoop_path, options
        )


def commit_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a UTF-8 file, failing if it already exists."""
    write_bytes_atomic(spark, path, text.encode())


def write_bytes_atomic(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a file, failing if it already exists."""
    move(spark, _write_temp_file(spark, path, content).toString(), path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise FileExistsError(f"{target} was created by another writer")


class JobFolders:
    """Tracks the folders a job creates, so that it can only delete its own."""

    def __init__(self, spark: SparkSession, staging_root: str) -> None:
        self._spark = spark
        self._staging_root = staging_root
        self._made: set[str] = set()

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a unique staging folder path and delete the folder recursively on exit."""
        folder = f"{self._staging_root}/{uuid4().hex}"
        self._made.add(folder)
        try:
            yield folder
        finally:
            self.remove(folder)

    def keep(self, staged_path: str, target: str) -> None:
        """Move a folder from staging to ``target``, which must not already exist."""
        if not any(staged_path.startswith(f"{folder}/") for folder in self._made):
            raise ValueError(f"{staged_path} was not staged by this job.")
        move(self._spark, staged_path, target)
        self._made.add(target)

    def remove(self, folder: str) -> bool:
        """Delete a folder if this job created it. Return whether it was deleted."""
        if folder not in self._made:
            return False
        fs, hadoop_path = _resolve_hadoop_path(self._spark, folder)
        fs.delete(hadoop_path, True)
        self._made.remove(folder)
        return True


def _locate_unchecked(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Resolve a path, bypassing Hadoop's local checksum files, which cannot be renamed atomically with the data."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs
    ), hadoop_path


def _write_temp_file(spark: SparkSession, beside: str, content: bytes) -> JavaObject:
    fs, temp_path = _locate_unchecked(
        spark, f"{beside.rpartition('/')[0]}/.draft-{uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    return temp_path
