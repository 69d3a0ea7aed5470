"""Gold layer: brewery counts per location and type, stored as sorted Parquet partitioned by run."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from malthouse.functions.text import or_unknown
from malthouse.schema import GOLD_GROUP_COLUMNS
from malthouse.sources.tables import GOLD_SCHEMA
from malthouse.storage.run_folders import RunFolders


def to_gold(silver: DataFrame, *, tallied: bool = False) -> DataFrame:
    """Count silver rows per run, location and type. Null, empty and ``unknown`` are distinct groups.

    If ``tallied`` is set, ``silver`` is the pre-aggregated output of ``tally_silver`` and needs no further shuffle.
    """
    if tallied:
        return silver.select(
            "run_id", *GOLD_GROUP_COLUMNS, col("row_count").alias("brewery_count")
        )
    return silver.groupBy("run_id", *GOLD_GROUP_COLUMNS).agg(
        count("*").alias("brewery_count")
    )


def labelled(gold: DataFrame) -> DataFrame:
    """Replace missing group values with ``unknown``, as in reports. Rows are not re-aggregated."""
    return gold.withColumns({name: or_unknown(name) for name in GOLD_GROUP_COLUMNS})


def sum_brewery_counts(gold: DataFrame, *keys: str) -> DataFrame:
    """Sum ``brewery_count`` grouped by ``keys``."""
    return gold.groupBy(*keys).agg(F.sum("brewery_count").alias("brewery_count"))


class GoldStore:
    """Reads and writes the gold layer under a root directory, optionally as a view of specific ``builds``."""

    def __init__(
        self, spark: SparkSession, root: str, builds: Mapping[str, int] | None = None
    ) -> None:
        self.folders = RunFolders(spark, root, builds=builds)

    def write(
        self,
        gold: DataFrame,
        run_ids: Collection[str] | None = None,
        max_files: int | None = None,
    ) -> None:
        """Write complete runs, sorted across files by location and type, nulls first.

        ``max_files`` caps the files per run for readers that prefer fewer files; it also caps write parallelism.
        """
        sort_columns = ["run_id", *GOLD_GROUP_COLUMNS]
        partitioned_df = (
            gold.repartitionByRange(max_files, *sort_columns)
            if max_files
            else gold.repartitionByRange(*sort_columns)
        )
        self.folders.write(partitioned_df.sortWithinPartitions(*sort_columns), run_ids)

    def read(self, run_ids: Collection[str] | None = None) -> DataFrame:
        """Read the given runs, or all runs by default."""
        return self.folders.read(GOLD_SCHEMA, run_ids).select(
            "run_id", *GOLD_GROUP_COLUMNS, "brewery_count"
        )

    def read_latest(self) -> DataFrame:
        """Read the run with the highest id, regardless of status. The result is empty if there are no runs."""
        return self.read(self.folders.run_ids()[-1:])
