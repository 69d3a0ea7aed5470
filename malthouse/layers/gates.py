"""Data quality gates: rules evaluated against a metrics table with one row per run.

An error fails the run; a warning is only reported. Rules are evaluated in declaration order.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    format_string,
    get,
    lit,
    posexplode,
    when,
)

from malthouse.errors import QualityError

ERROR, WARNING = "error", "warning"


class QualityRule(NamedTuple):
    """A rule violated when SQL predicate ``fires_if`` holds. ``quoting`` names the metric for the message's ``%s``."""

    severity: str
    fires_if: str
    message: str
    quoting: str | None = None

    def finding(self) -> Column:
        """Return the message if the rule is violated, otherwise null."""
        message = (
            format_string(self.message, self.quoting)
            if self.quoting
            else lit(self.message)
        )
        return when(expr(self.fires_if), message)


def _require_zero_count(severity: str, count_column: str, message: str) -> QualityRule:
    return QualityRule(severity, f"{count_column} > 0", message, quoting=count_column)


@dataclass(frozen=True)
class QualityGate:
    """The data quality rules for one pipeline stage."""

    rules: tuple[QualityRule, ...]

    def judge(self, metrics: DataFrame) -> DataFrame:
        """Evaluate the rules, adding each run's first ``error_message``, ``passed`` flag and ``warnings``."""
        error = self._first_error()
        return metrics.withColumns(
            {
                "error_message": error,
                "passed": error.isNull(),
                "warnings": self._findings(WARNING),
            }
        )

    def verdicts(self, metrics: DataFrame) -> dict[str, Row]:
        """Collect the metrics and validation results by run id, so a job can decide which runs proceed."""
        return {result.run_id: result for result in self.judge(metrics).collect()}

    def rule_table(self, metrics: DataFrame) -> DataFrame:
        """Return one row per run and rule, whether or not the rule was violated."""
        rule_messages = posexplode(
            array(*(rule.finding() for rule in self.rules))
        ).alias("position", "message")
        results = metrics.select(
            "run_id", self._first_error().isNull().alias("run_passed"), rule_messages
        )
        return results.select(
            "run_id",
            (col("position") + 1).alias("rule_no"),
            lit([rule.severity for rule in self.rules])[col("position")].alias(
                "severity"
            ),
            col("message").isNotNull().alias("violated"),
            "message",
            "run_passed",
        )

    def enforce(self, metrics: DataFrame) -> None:
        """Raise ``QualityError`` with the first error of the oldest failing run, if any."""
        first_failure = (
            self.judge(metrics)
            .filter(~col("passed"))
            .orderBy("run_id")
            .select("error_message")
            .first()
        )
        if first_failure:
            raise QualityError(first_failure.error_message)

    def _findings(self, severity: str) -> Column:
        rule_messages = [
            rule.finding() for rule in self.rules if rule.severity == severity
        ]
        return array_compact(array(*rule_messages).cast("array<string>"))

    def _first_error(self) -> Column:
        return get(self._findings(ERROR), 0)


# Rules for the three gates. Reports and alerts identify each rule by its message.
PAYLOAD_GATE = QualityGate(
    (
        QualityRule(ERROR, "record_count = 0", "API returned zero records."),
        _require_zero_count(
            ERROR, "missing_id_count", "API returned %s records without id."
        ),
    )
)
SILVER_GATE = QualityGate(
    (
        QualityRule(
            ERROR,
            "row_count = 0 OR source_record_count = 0",
            "Silver layer is empty after transformation.",
        ),
        QualityRule(
            ERROR, "null_id_count > 0", "Silver layer contains null or blank ids."
        ),
        QualityRule(
            ERROR,
            "row_count > source_record_count",
            "Silver layer has more rows than the ingested raw payload.",
        ),
        _require_zero_count(
            WARNING,
            "records_without_location_count",
            "%s records are missing city, state and country.",
        ),
        _require_zero_count(
            WARNING, "null_country_count", "%s records are missing country."
        ),
        _require_zero_count(
            WARNING, "null_name_count", "%s records are missing brewery name."
        ),
        _require_zero_count(
            WARNING, "null_brewery_type_count", "%s records are missing brewery type."
        ),
    )
)
GOLD_GATE = QualityGate(
    (
        QualityRule(ERROR, "row_count = 0", "Gold layer is empty after aggregation."),
        QualityRule(
            ERROR,
            "aggregated_brewery_count != silver_rows",
            "Gold aggregated brewery count does not match the silver row count.",
        ),
        QualityRule(
            WARNING,
            "location_count = 0",
            "Gold layer does not contain any distinct location.",
        ),
    )
)
