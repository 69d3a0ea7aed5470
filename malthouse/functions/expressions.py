"""Helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    input_file_block_start,
    input_file_name,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    struct,
    substring_index,
    transform,
    when,
)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once even if ``func`` references it repeatedly."""
    return transform(array(value), func)[0]


def is_finite(number: Column | str) -> Column:
    """Check whether a double is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")


def sum_where(value_column: str, condition: Column) -> Column:
    """Sum ``value_column`` over the rows matching ``condition``, returning 0 if none match."""
    return coalesce(F.sum(when(condition, col(value_column))), lit(0))


def most_frequent(value_column: str, count_column: str) -> Column:
    """Aggregate value counts to the most frequent non-null value, breaking ties by lowest value."""
    return min_by(
        value_column,
        when(col(value_column).isNotNull(), struct(-col(count_column), value_column)),
    )


def file_row_order() -> Column:
    """Return a sort key that orders scanned rows by file name, then by position within the file."""
    # Shorten part file names to their two numbers, since every row carries this key through shuffles.
    # Sort by length first because the numbers can exceed their zero-padded width.
    file_key = regexp_replace(
        substring_index(input_file_name(), "/", -1),
        r"^part-(\d+)-.{37}c(\d+)\..*",
        "$1$2",
    )
    return struct(
        octet_length(file_key),
        file_key,
        input_file_block_start(),
        monotonically_increasing_id(),
    )
