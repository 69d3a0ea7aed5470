"""Split a stored table into batches, in arrival order, to feed an incremental job."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx


def split_by_arrival(
    df: DataFrame, arrival_col: str, parts: int = 3
) -> list[DataFrame]:
    """Split a DataFrame into ``parts`` batches of similar size by a non-null numeric or timestamp column."""
    position = col(arrival_col).cast("long")
    fractions = [part / parts for part in range(1, parts)]
    boundaries = df.agg(percentile_approx(position, fractions, 100)).first()[0] or [
        0
    ] * len(fractions)
    at_or_after = [
        lit(True),
        *(position >= boundary for boundary in boundaries),
        lit(False),
    ]
    return [
        df.filter(gte_lower & ~gte_upper)
        for gte_lower, gte_upper in pairwise(at_or_after)
    ]
