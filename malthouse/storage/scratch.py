"""Intermediate results, kept in the shared folder ``spark.checkpoint.dir`` so that they outlive executors."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from malthouse.storage import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory and use it for Spark checkpoints too. Only local mode has a default."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
            )
        root = tempfile.mkdtemp(prefix="malthouse-")
    if checkpoint_dir is None or urlsplit(root).path not in checkpoint_dir:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path under the scratch directory."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a reliable checkpoint and truncate the lineage."""
    _get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the scratch directory and read it back.

    Prefer this to ``checkpoint`` in loops: checkpoints inherit size estimates, which multiply with every iteration.
    """
    path = scratch_folder(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stored_bytes(df: DataFrame) -> int:
    """Return the on-disk size in bytes of a ``checkpoint`` or ``scratch_table`` result without scanning it."""
    plan = df._jdf.queryExecution().analyzed()
    if plan.nodeName() == "LogicalRDD":
        return files.get_folder_size(
            df.sparkSession, plan.rdd().getCheckpointFile().get()
        )
    folders = {unquote(path.rpartition("/")[0]) for path in df.inputFiles()}
    return sum(files.get_folder_size(df.sparkSession, folder) for folder in folders)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
