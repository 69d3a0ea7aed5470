"""Skew-tolerant joins between a large DataFrame and a lookup table with one row per join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from malthouse.storage.scratch import checkpoint, stored_bytes

# Broadcast threshold. Tables are measured as JSON text, which overestimates their size in memory.
BROADCAST_BYTES = 48 << 20
# Number of salt buckets per join key when the lookup table is too large to broadcast.
LANES = 1024


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns using null-safe equality, keeping the key columns of ``left``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame fits in ``BROADCAST_BYTES``. Skip the scan if its files are larger."""
    if stored_bytes(df) > BROADCAST_BYTES:
        return False
    json_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).collect()[0][0]
    return (json_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and add a broadcast hint if it is small enough. Use for joins without key skew."""
    checkpointed = checkpoint(df)
    return broadcast(checkpointed) if fits_broadcast(checkpointed) else checkpointed


def hint_shuffle_join(side: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast. Use when both sides grow with the input.

    Spark estimates sizes from compressed files and counts an exploded row once, so a side estimated at a few
    megabytes can need gigabytes of memory.
    """
    return side.hint("merge")


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, spread: str
) -> DataFrame:
    """Join on ``keys`` plus a salt hashed from ``spread``, a column that varies within each key.

    A lookup row is replicated only for the salts its key has, so rare keys cost one copy. Nothing is broadcast.
    """
    salted = rows.withColumn("_lane", pmod(xxhash64(spread), lit(LANES)))
    replicated = null_safe_join(
        salted.select(*keys, "_lane").distinct(), hint_shuffle_join(lookup), keys
    )
    return null_safe_join(
        salted, hint_shuffle_join(replicated), [*keys, "_lane"], how
    ).drop("_lane")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread: str,
) -> DataFrame:
    """Join ``rows`` to a lookup table with unique keys, using a broadcast join if it fits and a salted join otherwise.

    Adaptive query execution (AQE) does not help here. It cannot split a hot key when the other side of the join
    is an aggregate on that key, and it only detects that a table is small after shuffling the rows.
    """
    lookup = checkpoint(lookup)
    if fits_broadcast(lookup):
        return null_safe_join(rows, broadcast(lookup), keys, how)
    return salted_join(rows, lookup, keys, how, spread)
