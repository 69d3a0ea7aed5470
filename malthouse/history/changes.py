"""Change detection for places across runs.

Bronze records are deduplicated before windowing by id, so each window partition holds at most
one row per run, regardless of how many duplicates were ingested.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    transform,
    when,
)

from malthouse.functions.text import is_blank, or_unknown
from malthouse.layers.silver import (
    SILVER_FIELDS,
    get_place_snapshots,
    to_silver,
    with_slugs,
)
from malthouse.operators.runs import with_calendar
from malthouse.schema import LOCATION_COLUMNS

VERSIONED_FIELDS = ("name", "brewery_type", "city", "state", "country", "is_closed")
FILLED_FIELDS = ("name", "brewery_type", "city", "state", "country")


def _history_window() -> WindowSpec:
    return Window.partitionBy("id").orderBy("run_id")


def _previous_non_null(value: Column | str) -> Column:
    return last(value, ignorenulls=True).over(
        _history_window().rowsBetween(Window.unboundedPreceding, -1)
    )


def build_change_log(records: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Return one row for each run in which an id is added, removed or changed in any of ``fields``.

    ``before`` and ``after`` are structs of those fields as of ``previous_run_id`` and ``run_id``. Each
    is null if the id is absent from that run.
    """
    return diff_snapshots(get_place_snapshots(records), records, fields)


def diff_snapshots(
    places: DataFrame, runs: DataFrame, fields: tuple[str, ...]
) -> DataFrame:
    """Diff rows already unique per run and id across the run ids in ``runs``. See ``build_change_log`` for the output."""
    snapshots = places.select("run_id", "id", struct(*fields).alias("now"))
    in_previous_run = lag("run_id").over(_history_window()) == col("previous_run_id")
    transitions = with_calendar(snapshots, runs, spread="id").withColumns(
        {
            "earlier": when(in_previous_run, lag("now").over(_history_window())),
            "vanishes": ~lead("run_id")
            .over(_history_window())
            .eqNullSafe(col("next_run_id")),
        }
    )

    def build_change(
        run_id: str, previous_run_id: str, before: Column, after: Column
    ) -> Column:
        run_columns = col(run_id).alias("run_id"), col(previous_run_id).alias(
            "previous_run_id"
        )
        return struct(*run_columns, before.alias("before"), after.alias("after"))

    previous, current = col("earlier"), col("now")
    upsert_event = when(
        ~previous.eqNullSafe(current),
        build_change("run_id", "previous_run_id", previous, current),
    )
    delete_event = when(
        col("vanishes"), build_change("next_run_id", "run_id", current, lit(None))
    )
    return transitions.select(
        "id", inline(array_compact(array(upsert_event, delete_event)))
    )


def diff_consecutive_runs(records: DataFrame) -> DataFrame:
    """Return the places added, removed or changed in each run after the first, with the names of changed fields."""
    before, after = col("before"), col("after")
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    changed_fields = [
        when(~before[name].eqNullSafe(after[name]), name) for name in SILVER_FIELDS
    ]
    changes = build_change_log(records, SILVER_FIELDS).filter(
        col("previous_run_id").isNotNull()
    )
    return changes.select(
        "run_id",
        "id",
        "previous_run_id",
        change_type.alias("change_type"),
        when(change_type == "changed", concat_ws(",", *changed_fields)).alias(
            "changed_fields"
        ),
    )


def versions(records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each place. ``valid_to`` is exclusive, and null for a current version."""
    changes = build_change_log(records, VERSIONED_FIELDS).withColumn(
        "valid_to", lead("run_id").over(_history_window())
    )
    return changes.filter(col("after").isNotNull()).select(
        "id",
        row_number().over(_history_window()).alias("version_no"),
        col("run_id").alias("valid_from"),
        "valid_to",
        "after.*",
    )


def get_versions_as_of(place_versions: DataFrame, run_id: str) -> DataFrame:
    """Return the versions that were valid as of ``run_id``."""
    return place_versions.filter(
        (col("valid_from") <= run_id) & coalesce(col("valid_to") > run_id, lit(True))
    )


def compute_turnover(records: DataFrame) -> DataFrame:
    """Count total, newly listed, newly closed and reopened places per run and country."""
    places = get_place_snapshots(records).withColumns(
        {
            "is_new": row_number().over(_history_window()) == 1,
            "was_closed": _previous_non_null("is_closed"),
        }
    )
    return places.groupBy("run_id", "country").agg(
        count("*").alias("places"),
        count_if("is_new").alias("newly_listed"),
        count_if(col("is_closed") & ~col("was_closed")).alias("newly_closed"),
        count_if(~col("is_closed") & col("was_closed")).alias("reopened"),
    )


def count_type_transitions(records: DataFrame) -> DataFrame:
    """Count brewery type transitions between successive snapshots of each place, including unchanged types."""
    brewery_type = or_unknown("brewery_type")
    transitions = get_place_snapshots(records).select(
        "id",
        brewery_type.alias("from_type"),
        lead(brewery_type).over(_history_window()).alias("to_type"),
    )
    return (
        transitions.filter(col("to_type").isNotNull())
        .groupBy("from_type", "to_type")
        .agg(count("*").alias("transitions"), count_distinct("id").alias("places"))
        .withColumn(
            "share",
            col("transitions")
            / F.sum("transitions").over(Window.partitionBy("from_type")),
        )
    )


def find_listing_gaps(records: DataFrame) -> DataFrame:
    """Find the gaps where an id is missing for one or more consecutive runs and then reappears."""
    appearances = (
        records.filter(col("id").isNotNull()).select("id", "run_id").distinct()
    )
    intervals = with_calendar(appearances, records, spread="id").select(
        "id",
        col("run_id").alias("last_seen_run_id"),
        lead("run_id").over(_history_window()).alias("back_run_id"),
        (lead("run_no").over(_history_window()) - col("run_no") - 1).alias(
            "missed_runs"
        ),
    )
    return intervals.filter(col("missed_runs") > 0)


def find_forward_fill_values(records: DataFrame) -> DataFrame:
    """For each blank name, type or location field, return the place's previous non-blank value and its source run."""

    def get_last_known(name: str) -> Column:
        value = struct(
            col(name).alias("filled_value"), col("run_id").alias("source_run_id")
        )
        return _previous_non_null(when(~is_blank(name), value))

    def build_fill_entry(name: str) -> Column:
        return when(
            is_blank(name),
            struct(lit(name).alias("field_name"), col(f"known_{name}").alias("known")),
        )

    places = get_place_snapshots(records).withColumns(
        {f"known_{name}": get_last_known(name) for name in FILLED_FIELDS}
    )
    fill_entries = places.select(
        "run_id",
        "id",
        inline(array_compact(array(*map(build_fill_entry, FILLED_FIELDS)))),
    )
    return fill_entries.select("run_id", "id", "field_name", "known.*")


def forward_fill_silver(records: DataFrame) -> DataFrame:
    """Return silver rows with blanks forward-filled from the same place's earlier runs. Null-id rows are unchanged.

    A blank name or type takes its previous non-blank value. A location is only replaced as a whole, by an earlier one
    that matches all of its non-blank fields and has more fields populated. The most complete candidate is used,
    with ties going to the most recent.
    """

    def forward_fill(name: str) -> Column:
        non_blank_value = when(~is_blank(name), col(name))
        return coalesce(non_blank_value, _previous_non_null(non_blank_value), col(name))

    def count_populated(location: Column) -> Column:
        return sum((~is_blank(location[name])).cast("int") for name in LOCATION_COLUMNS)

    def score_candidate(candidate: Column, position: Column) -> Column:
        match_count = sum(
            when(~is_blank(name) & (candidate[name] == col(name)), 1).otherwise(0)
            for name in LOCATION_COLUMNS
        )
        is_strict_superset = (match_count == count_populated(current_location)) & (
            count_populated(candidate) > match_count
        )
        return when(
            is_strict_superset,
            struct(count_populated(candidate), position, candidate.alias("location")),
        )

    # Collect only location changes to keep the list short regardless of the number of runs.
    current_location = struct(*LOCATION_COLUMNS)
    silver = to_silver(records).withColumn(
        "moved_to",
        when(
            ~current_location.eqNullSafe(lag(current_location).over(_history_window())),
            current_location,
        ),
    )
    places = silver.withColumn(
        "so_far", collect_list("moved_to").over(_history_window())
    )
    places = places.withColumn(
        "best",
        coalesce(
            array_max(transform("so_far", score_candidate))["location"],
            current_location,
        ),
    )
    filled_columns = {
        name: col("best")[name] if name in LOCATION_COLUMNS else forward_fill(name)
        for name in FILLED_FIELDS
    }
    output_columns = {
        name: when(col("id").isNull(), col(name)).otherwise(value)
        for name, value in filled_columns.items()
    }
    return with_slugs(places.withColumns(output_columns)).drop(
        "moved_to", "so_far", "best"
    )
