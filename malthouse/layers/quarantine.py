"""Quarantine bronze lines that would fail a run, so the remaining lines can be loaded."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exists, when

from malthouse.functions.expressions import evaluate_once
from malthouse.functions.json_text import parse_line
from malthouse.functions.text import is_blank, is_void
from malthouse.layers.bronze import BronzeStore
from malthouse.operators.joins import broadcast_if_small
from malthouse.operators.runs import collect_run_ids
from malthouse.storage.run_folders import RunFolders

QUARANTINE_SCHEMA = "line_seq bigint, run_id string, reason string, line string"


def extract_line_ids(line: Column) -> Column:
    """Return an array of the line's record ids, with null for each missing id, or null if the line is malformed."""
    return parse_line(line, "id")["id"]


def fault(line: Column) -> Column:
    """Return the line's rejection reason, ``malformed`` or ``missing_id``, or null if it is valid."""

    def get_rejection_reason(ids: Column) -> Column:
        return when(ids.isNull(), "malformed").when(exists(ids, is_void), "missing_id")

    return evaluate_once(extract_line_ids(line), get_rejection_reason)


class QuarantineStore:
    """Stores invalid lines and their rejection reasons as Parquet partitioned by run."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.folders = RunFolders(spark, root)

    def screen(self, lines: DataFrame, bronze_store: BronzeStore) -> None:
        """Drop blank lines, quarantine invalid ones and write the rest unchanged to ``bronze_store``.

        ``lines`` must have the columns of the ``bronze_lines`` table, with a numeric ``line_seq``.
        """
        run_ids = collect_run_ids(lines)
        non_blank_lines = lines.filter(~is_blank("line")).select(
            "line_seq", "run_id", "line"
        )
        invalid_lines = non_blank_lines.withColumn("reason", fault(col("line"))).filter(
            col("reason").isNotNull()
        )
        self.folders.write(invalid_lines.hint("rebalance", "run_id"), run_ids)

        # An anti join against the quarantined lines is cheaper than re-parsing or caching all lines.
        quarantined_keys = broadcast_if_small(
            self.read(run_ids).select("run_id", "line_seq")
        )
        bronze_store.write_lines(
            non_blank_lines.join(quarantined_keys, ["run_id", "line_seq"], "anti"),
            run_ids,
        )

    def read(self, run_ids: Collection[str] | None = None) -> DataFrame:
        """Read the quarantined lines for the given runs, or all runs by default."""
        return self.folders.read(QUARANTINE_SCHEMA, run_ids).select(
            "line_seq", "run_id", "reason", "line"
        )
