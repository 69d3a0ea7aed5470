"""Mix sources using weights that change over the course of training.

A source's schedule lists its weights at evenly spaced points from the start of training (0) to the end (1), with
linear interpolation between them. The schedule's integral determines how many words the source contributes, and
its cumulative integral (the demand curve) how many are required by each point. Each source's documents are
shuffled once and repeated in that order every epoch. A copy's position is the point at which cumulative demand
reaches its middle word.
"""

from collections.abc import Mapping, Sequence
from itertools import cycle

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    posexplode,
    shiftright,
    sqrt,
    to_json,
    transform,
    when,
    xxhash64,
)

from malthouse.llm.corpus import or_empty, shuffle_partitions, word_count
from malthouse.operators.frames import literal_frame
from malthouse.operators.joins import null_safe_join
from malthouse.storage.scratch import scratch_table

Source = str | None
Schedules = Mapping[Source, Sequence[float]]

# Schedules are configuration held on the driver and broadcast, so their number is capped.
MAX_SOURCES = 100_000
# Mean weights of 1, 2 and 3: the lowest-weighted sources ramp down while the highest-weighted ramp up.
RAMPS = ((1.5, 0.5), (2.0, 2.0), (2.5, 3.5))

_ALLOTTED = ("size", "source_size", "target", "offset", "copies")
_WORKING = ("_queue", "_draw", "_lane", "_lane_offset", "_rates", "_due")


def assign_round_robin_schedules(
    documents: DataFrame, schedules: Sequence[Sequence[float]] = RAMPS
) -> Schedules:
    """Assign ``schedules`` round-robin to the sources, sorted by code point with nulls last."""
    sources = (
        documents.select("source")
        .distinct()
        .orderBy(col("source").asc_nulls_last())
        .take(MAX_SOURCES + 1)
    )
    return _validate_schedules(
        {row.source: schedule for row, schedule in zip(sources, cycle(schedules))}
    )


def allocate_samples(
    documents: DataFrame,
    schedules: Schedules,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each row, for a mix of ``budget`` times the scheduled sources' word count.

    Adds the row's word count (``size``), its source's total and allocated word counts (``source_size`` and
    ``target``), the number of words before it in the source's shuffled order (``offset``) and its number of
    ``copies``. Targets are capped at ``max_epochs`` times the source size. Texts are never truncated, so a source
    can miss its target by at most half a document.

    Null is treated as a regular source, and a source without a schedule has a target of 0. Null, empty and blank
    texts get no copies. Every row counts as a document, including duplicates and rows with a null id. The shuffled
    order depends only on ids, texts and ``seed``. Other columns are preserved unless an added column has the same
    name, and empty input gives an empty result.
    """
    # Bucket by hash range to spread a large source across all tasks without changing its order.
    bucket_bits = (4 * shuffle_partitions(documents.sparkSession)).bit_length()
    rows = (
        documents.drop(*_ALLOTTED, *_WORKING)
        .withColumn("size", word_count(or_empty("text")))
        .withColumn("_queue", to_json(array("source")))
        .withColumn("_draw", xxhash64(lit(seed), "doc_id", "text"))
        .withColumn("_lane", shiftright("_draw", 64 - bucket_bits))
    )
    bucket_offsets = _compute_bucket_offsets(
        rows, _validate_schedules(schedules), budget, max_epochs
    )

    bucket_window = Window.partitionBy("_queue", "_lane").orderBy(
        "_draw", "doc_id", "size"
    )
    running_total = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    epochs = greatest(
        ceil((col("target") - _midpoint_offset()) / col("source_size")), lit(0)
    )
    return (
        rows.join(bucket_offsets, ["_queue", "_lane"], "left")
        .withColumn("offset", col("_lane_offset") + running_total - col("size"))
        .withColumn("copies", when(col("size") > 0, epochs).otherwise(0).cast("int"))
        .drop(*_WORKING)
    )


def with_positions(allocations: DataFrame, schedules: Schedules) -> DataFrame:
    """Add ``positions``, each copy's training position from 0 to 1, to the output of ``allocate_samples``."""
    curves = literal_frame(
        allocations.sparkSession,
        [
            {"source": source, **_demand_curve(schedule)}
            for source, schedule in _validate_schedules(schedules).items()
            if any(schedule)
        ],
        "source string, _rates array<double>, _due array<double>",
    )

    def compute_position(_: Column, epoch: Column) -> Column:
        return _invert_demand_curve(
            (epoch * col("source_size") + _midpoint_offset()) / col("target")
        )

    return (
        null_safe_join(allocations, broadcast(curves), ["source"], "left")
        .withColumn(
            "positions",
            transform(array_repeat(lit(0), col("copies")), compute_position),
        )
        .drop(*_WORKING)
    )


def build_training_order(allocations: DataFrame, schedules: Schedules) -> DataFrame:
    """Explode the output of ``allocate_samples`` to one row per copy with a 0-based ``epoch``, sorted by ``position``."""
    positioned = with_positions(allocations, schedules).drop("epoch", "position")
    copies = positioned.select(
        "*", posexplode("positions").alias("epoch", "position")
    ).drop("positions")
    return copies.orderBy("position", "source", "offset")


def allocate_capped_shares(
    total: float, weights: Mapping[Source, float], caps: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate ``total`` by weight, redistributing any excess over a source's cap to the others by weight."""
    active_sources = sorted(
        (source for source in caps if weights[source] > 0),
        key=lambda s: (caps[s] / weights[s], repr(s)),
    )
    remaining_weights = np.cumsum(
        [weights[source] for source in reversed(active_sources)]
    )[::-1]
    shares = {}
    for source, remaining_weight in zip(active_sources, remaining_weights):
        shares[source] = float(
            min(caps[source], total * weights[source] / remaining_weight)
        )
        total -= shares[source]
    return shares


def _validate_schedules(schedules: Schedules) -> Schedules:
    if len(schedules) > MAX_SOURCES:
        raise ValueError(
            f"A mix can have up to {MAX_SOURCES} sources. Group them more coarsely."
        )
    if any(len(schedule) < 2 or min(schedule) < 0 for schedule in schedules.values()):
        raise ValueError(
            "A schedule needs weights for at least the start and the end, and none may be negative."
        )
    return schedules


def _compute_bucket_offsets(
    rows: DataFrame, schedules: Schedules, budget: float, max_epochs: int
) -> DataFrame:
    """Return the starting word offset of each (source, bucket), along with the source's size and target."""
    spark = rows.sparkSession
    subtotals = scratch_table(
        rows.groupBy("source", "_queue", "_lane").agg(F.sum("size").alias("words"))
    )

    scheduled_sources = broadcast(
        literal_frame(
            spark, [{"source": source} for source in schedules], "source string"
        )
    )
    sizes = dict(
        null_safe_join(subtotals, scheduled_sources, ["source"], "left_semi")
        .groupBy("source")
        .sum("words")
        .collect()
    )
    weights = {source: _cumulative_integral(schedules[source])[-1] for source in sizes}
    caps = {source: max_epochs * size for source, size in sizes.items()}
    shares = allocate_capped_shares(budget * sum(sizes.values()), weights, caps)
    target_rows = [
        {"source": source, "target": share} for source, share in shares.items()
    ]
    targets = broadcast(
        literal_frame(spark, target_rows, "source string, target double")
    )

    source_window = Window.partitionBy("_queue")
    return null_safe_join(subtotals, targets, ["source"], "left").select(
        "_queue",
        "_lane",
        (F.sum("words").over(source_window.orderBy("_lane")) - col("words")).alias(
            "_lane_offset"
        ),
        F.sum("words").over(source_window).alias("source_size"),
        coalesce("target", lit(0.0)).alias("target"),
    )


def _midpoint_offset() -> Column:
    return col("offset") + col("size") / 2


def _cumulative_integral(schedule: Sequence[float]) -> np.ndarray:
    weights = np.asarray(schedule, float)
    return np.append(0, np.cumsum(weights[:-1] + weights[1:])) / (
        2 * (len(weights) - 1)
    )


def _demand_curve(schedule: Sequence[float]) -> dict[str, list[float]]:
    """Return the per-segment demand rate and cumulative demand at each schedule point, as fractions of the target."""
    cumulative = _cumulative_integral(schedule)
    rates = np.asarray(schedule) / (len(schedule) - 1)
    return {
        "_rates": (rates / cumulative[-1]).tolist(),
        "_due": (cumulative / cumulative[-1]).tolist(),
    }


def _invert_demand_curve(fraction: Column) -> Column:
    """Find the position where cumulative demand reaches ``fraction`` by solving its segment's quadratic."""
    n_segments = F.size("_due") - 1
    segment = (
        least(
            F.size(F.filter("_due", lambda cumulative: cumulative < fraction)),
            n_segments,
        )
        - 1
    )
    remainder = fraction - get("_due", segment)
    rate = get("_rates", segment)
    next_rate = get("_rates", segment + 1)
    rate_at_position = sqrt(
        greatest(rate * rate + 2 * (next_rate - rate) * remainder, lit(0.0))
    )
    return (segment + 2 * remainder / (rate + rate_at_position)) / n_segments
