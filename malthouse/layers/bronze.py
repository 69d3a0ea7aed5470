"""Bronze layer: raw records stored as JSON Lines, partitioned by ingestion date and run.

The files contain only the records. Ingestion order, which is the tiebreaker when deduplicating by id,
is derived from the order of the files and of the lines within them.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, posexplode, when
from pyspark.sql.types import StringType, StructField, StructType

from malthouse.functions.clock import ingestion_date
from malthouse.functions.expressions import file_row_order
from malthouse.functions.json_text import (
    UNLIMITED_JSON_OPTIONS,
    ascii_line,
    line_objects,
    object_count,
    parse_object,
)
from malthouse.functions.text import is_blank
from malthouse.schema import LISTING_SCHEMA
from malthouse.session import default_settings
from malthouse.sources.paging import explode_page_records
from malthouse.sources.tables import TABLE_SCHEMAS
from malthouse.storage import files
from malthouse.storage.run_folders import RunFolders

_PARTITION_FIELDS = [
    StructField("ingestion_date", StringType()),
    StructField("run_id", StringType()),
]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into records with the listing fields and their position in the line, ``item_no``.

    A JSON object yields one record, and an array of objects yields one per element. Blank lines are skipped.
    Any other line yields one all-null record, which then fails the silver gate.
    """
    objects = coalesce(line_objects(col("line")), array(lit("{}")))
    return (
        lines.filter(~is_blank("line"))
        .select("*", posexplode(objects).alias("item_no", "_object"))
        .withColumn("_record", parse_object(col("_object"), LISTING_SCHEMA))
        .select("*", "_record.*")
        .drop("line", "_object", "_record")
    )


def count_line_records(lines: DataFrame) -> DataFrame:
    """Count the records ``parse_lines`` would yield per run as ``source_record_count``. Only arrays need parsing."""
    line = col("line")
    array_length = when(~line.startswith("{"), object_count(line))
    record_count = when(is_blank(line), 0).otherwise(coalesce(array_length, lit(1)))
    return lines.groupBy("run_id").agg(F.sum(record_count).alias("source_record_count"))


class BronzeStore:
    """Reads and writes the bronze layer under a root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.folders = RunFolders(spark, root, "text", dated=True)

    def land(self, pages: DataFrame, run_ids: Collection[str]) -> None:
        """Write the records from ``Listing.bodies``, with one ASCII line per record and one file per partition."""
        lines = explode_page_records(pages).withColumn(
            "line", ascii_line(col("record"))
        )
        self._write(lines, ["feed_id", "page", "item_no"], run_ids)

    def write_lines(
        self, lines: DataFrame, run_ids: Collection[str] | None = None
    ) -> None:
        """Write each row's ``line`` unchanged, ordered by ``line_seq``."""
        self._write(
            lines.repartitionByRange("run_id", "line_seq"), ["line_seq"], run_ids
        )

    def read_lines(self, run_ids: Collection[str] | None = None) -> DataFrame:
        """Read each raw ``line``, adding a ``line_seq`` that orders the lines within a run."""
        schema = StructType([StructField("line", StringType()), *_PARTITION_FIELDS])
        return self.folders.read(schema, run_ids, lineSep="\n").withColumn(
            "line_seq", file_row_order()
        )

    def read_landed(self, run_ids: Collection[str] | None = None) -> DataFrame:
        """Read the records written by ``land``, adding an ``ingest_seq`` that orders them within a run.

        These lines are known to be valid, so Spark's JSON reader can parse them in a single pass.
        """
        schema = StructType([*LISTING_SCHEMA, *_PARTITION_FIELDS])
        records = self.folders.read(
            schema, run_ids, file_format="json", **UNLIMITED_JSON_OPTIONS
        )
        return records.withColumn("ingest_seq", file_row_order())

    def _write(
        self,
        lines: DataFrame,
        sort_columns: Sequence[str],
        run_ids: Collection[str] | None,
    ) -> None:
        dated_lines = lines.withColumn("ingestion_date", ingestion_date("run_id"))
        sorted_lines = dated_lines.sortWithinPartitions(
            "ingestion_date", "run_id", *sort_columns
        )
        self.folders.write(
            sorted_lines.select("ingestion_date", "run_id", "line"), run_ids
        )


class RecordStore:
    """Bronze store for pre-parsed, possibly late-arriving ``bronze_records``, as Parquet partitioned by run."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.folders = RunFolders(spark, root)

    def append(
        self, records: DataFrame, divert: tuple[Column, "RecordStore"] | None = None
    ) -> None:
        """Append records to their run partitions as new files.

        ``divert`` pairs a condition with another store on the same file system. Records that match the condition are
        routed to that store instead, in the same pass.
        """
        schema = StructType.fromDDL(TABLE_SCHEMAS["bronze_records"])
        if divert is None:
            output_df = records.to(schema).hint("rebalance", "run_id")
            output_df.write.parquet(
                self.folders.root, mode="append", partitionBy="run_id"
            )
            return

        condition, divert_store = divert
        output_df = records.withColumn("diverted", condition.eqNullSafe(True)).to(
            schema.add("diverted", "boolean")
        )
        with files.JobFolders(
            self.folders.spark, f"{self.folders.root}/_staging"
        ).staging() as staging_dir:
            output_df.hint("rebalance", "run_id").write.parquet(
                staging_dir, partitionBy=("diverted", "run_id")
            )
            self._take_files(f"{staging_dir}/diverted=false")
            divert_store._take_files(f"{staging_dir}/diverted=true")

    def read(self) -> DataFrame:
        """Read all records with Spark's V2 reader, which can compute counts from Parquet footers."""
        with default_settings(
            self.folders.spark, {"spark.sql.sources.useV1SourceList": ""}
        ):
            return self.folders.read(TABLE_SCHEMAS["bronze_records"])

    def _take_files(self, staging_dir: str) -> None:
        for path in files.glob_paths(
            self.folders.spark, staging_dir, "run_id=*/part-*"
        ):
            run_dir, file_name = path.split("/")[-2:]
            files.move(
                self.folders.spark, path, f"{self.folders.root}/{run_dir}/{file_name}"
            )
