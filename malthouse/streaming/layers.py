"""Streaming jobs that maintain silver, gold and bronze quality metrics. Late data is never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_if, desc, size
from pyspark.sql.types import StructType

from malthouse.functions.text import is_blank
from malthouse.history.current import (
    PLACE_FIELDS,
    CurrentGoldTable,
    CurrentPlacesTable,
    count_entries_and_exits,
)
from malthouse.layers.quarantine import extract_line_ids
from malthouse.layers.silver import clean_records, first_copies, with_slugs
from malthouse.operators.frames import first_per_key
from malthouse.storage.keyed_table import KeyedTable
from malthouse.streaming.job import StreamJob


class SilverStream(StreamJob):
    """Clean and deduplicate bronze records into silver.

    The earliest-ingested duplicate is kept, replacing the stored row if it arrives out of order.
    """

    TABLE = "bronze_records"
    SCHEMA = (
        "run_id string, id string, ingest_seq bigint, name string, brewery_type string, city string, "
        "state string, country string, is_closed boolean, country_partition string, state_partition string"
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._silver = KeyedTable(spark, f"{root}/silver", self.SCHEMA, first_copies)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_slugs(clean_records(stream)).to(StructType.fromDDL(self.SCHEMA))

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self._silver.merge(batch)

    def read(self) -> DataFrame:
        return self._silver.read()


class GoldStream(StreamJob):
    """Maintain current counts per location and type from bronze records.

    An updated place is subtracted from its previous group.
    """

    TABLE = "bronze_records"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.places = CurrentPlacesTable(spark, f"{root}/places")
        self._counts = CurrentGoldTable(spark, f"{root}/counts")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "run_id", "ingest_seq", "id", "state_province", *PLACE_FIELDS
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        # Update the counts first: deltas are computed against the pre-batch places and applied only once per
        # batch, so replaying the batch recovers from a failure between the two merges.
        self._counts.apply(count_entries_and_exits(self.places.moves(batch)), batch_id)
        self.places.merge(batch)

    def read(self) -> DataFrame:
        return self._counts.read()


class QualityMonitor(StreamJob):
    """Aggregate raw lines into running totals per run and flag runs that will fail the silver quality gate."""

    TABLE = "bronze_lines"
    SCHEMA = (
        "run_id string, line_count bigint, blank_lines bigint, malformed_lines bigint, record_count bigint, "
        "missing_id_count bigint, will_fail boolean"
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._totals = KeyedTable(
            spark, f"{root}/totals", self.SCHEMA, _get_latest_totals
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        lines = stream.select(
            "run_id",
            is_blank("line").alias("blank"),
            extract_line_ids(col("line")).alias("ids"),
        )
        ids = coalesce("ids", array())
        totals = lines.groupBy("run_id").agg(
            count("*").alias("line_count"),
            count_if("blank").alias("blank_lines"),
            count_if(col("ids").isNull() & ~col("blank")).alias("malformed_lines"),
            F.sum(size(ids)).alias("record_count"),
            F.sum(size(F.filter(ids, is_blank))).alias("missing_id_count"),
        )
        error_count = col("malformed_lines") + col("missing_id_count")
        return totals.withColumn(
            "will_fail", (col("record_count") == 0) | (error_count > 0)
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self._totals.merge(batch)

    def read(self) -> DataFrame:
        return self._totals.read()


def _get_latest_totals(totals: DataFrame) -> DataFrame:
    return first_per_key(totals, ["run_id"], [desc("line_count")])
