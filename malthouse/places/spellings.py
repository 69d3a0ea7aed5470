"""Canonicalize country, state and city spellings so that a location is not split across gold groups.

Countries are merged first, then the states within each merged country, then the cities within each
merged state. At each level, spellings that differ only in spacing, punctuation, accents or standard
abbreviations normalize to the same name. A name is then merged into a much more frequent one if it is
a typo or initialism of it, unless their places are geographically separate. This proximity check
avoids merging distinct locations with similar names.
"""

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    floor,
    length,
    lit,
    max_by,
    nullif,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    transform,
    translate,
    trim,
    try_element_at,
    when,
)

from malthouse.functions.expressions import most_frequent
from malthouse.layers.gold import sum_brewery_counts
from malthouse.layers.silver import clean_records
from malthouse.operators.frames import first_per_key
from malthouse.operators.joins import null_safe_join, lookup_join
from malthouse.operators.near_texts import find_fuzzy_pairs
from malthouse.places.coordinates import audit_coordinates
from malthouse.schema import GOLD_GROUP_COLUMNS, LOCATION_COLUMNS
from malthouse.storage.scratch import checkpoint

# Common abbreviations in place names, generic administrative suffixes, and placeholders for missing names.
ABBREVIATIONS = {
    "ft": "fort",
    "mt": "mount",
    "pt": "port",
    "st": "saint",
    "n": "north",
    "e": "east",
    "s": "south",
    "w": "west",
}
AREA_WORDS = ("province", "state", "region")
PLACEHOLDERS = ("", "unknown", "n/a", "none", "null", "-", "?")

# Minimum frequency ratio of a merge target to its variant. Doubled when no coordinates can confirm the match.
DOMINANCE_RATIOS = {"country": 10, "state": 5, "city": 2}
# Characters a name must have for each edit allowed in typo matching.
CHARACTERS_PER_EDIT = 4
# Resolution of the grid used for the proximity check.
CELLS_PER_DEGREE = 2

_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xE0, 0x180))
    if len(unicodedata.normalize("NFD", letter)) > 1
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def merge_spellings(records_df: DataFrame) -> DataFrame:
    """Map every location that can appear in gold to a ``merged_country``, ``merged_state`` and ``merged_city``.

    ``places`` is the number of ids listed at the location. Missing names and placeholders map to null.
    """
    cell_counts_df = _count_places_by_cell(records_df)
    parent_cols: list[str] = []
    normalized_name = _normalize_name(col("spelling"))
    for level in LOCATION_COLUMNS:
        normalized_df = checkpoint(
            cell_counts_df.withColumn("spelling", _clean_name(col(level))).withColumn(
                "name", normalized_name
            )
        )
        canonical_df = _find_canonical_spellings(
            normalized_df.filter(col("name").isNotNull()),
            parent_cols,
            DOMINANCE_RATIOS[level],
        )
        merged_df = lookup_join(
            normalized_df, canonical_df, [*parent_cols, "name"], spread="city"
        )
        cell_counts_df = merged_df.withColumnRenamed(
            "standard", f"merged_{level}"
        ).drop("spelling", "name")
        parent_cols.append(f"merged_{level}")
    return cell_counts_df.groupBy(*LOCATION_COLUMNS, *parent_cols).agg(
        F.sum("places").alias("places")
    )


def apply_merged_spellings(gold_df: DataFrame, spellings_df: DataFrame) -> DataFrame:
    """Re-aggregate gold by the canonical names that ``merge_spellings`` produced for the same records."""
    joined_df = lookup_join(
        gold_df, spellings_df, LOCATION_COLUMNS, spread="brewery_type"
    )
    return sum_brewery_counts(
        joined_df.withColumns(
            {level: col(f"merged_{level}") for level in LOCATION_COLUMNS}
        ),
        "run_id",
        *GOLD_GROUP_COLUMNS,
    )


def _count_places_by_cell(records_df: DataFrame) -> DataFrame:
    """Count ``places`` per location and grid ``cell``, deduplicating each location's ids across runs."""
    places_df = audit_coordinates(
        first_per_key(
            clean_records(records_df), ["id", *LOCATION_COLUMNS], [desc("ingest_seq")]
        )
    )
    grid_row, grid_col = (
        floor(col(name) * CELLS_PER_DEGREE) for name in ("lat", "lon")
    )
    cell = when(grid_row.isNotNull(), _grid_cell(grid_row, grid_col))
    return places_df.groupBy(*LOCATION_COLUMNS, cell.alias("cell")).agg(
        count("*").alias("places")
    )


def _grid_cell(grid_row: Column, grid_col: Column) -> Column:
    return struct(
        grid_row.alias("row"),
        pmod(grid_col, lit(360 * CELLS_PER_DEGREE)).alias("column"),
    )


def _clean_name(value: Column) -> Column:
    """Trim a name and collapse its whitespace, returning null for a placeholder."""
    trimmed = trim(regexp_replace(value, r"\p{IsWhite_Space}+", " "))
    return when(~trimmed.isin(*PLACEHOLDERS), trimmed)


def _normalize_name(spelling: Column) -> Column:
    """Strip punctuation, accents and administrative suffixes from a name, and expand abbreviations."""
    stripped = regexp_replace(
        translate(spelling, _ACCENTED, _UNACCENTED),
        rf" (?:{'|'.join(AREA_WORDS)})\z|['’]",
        "",
    )
    undotted = regexp_replace(stripped, r"(?<=^\p{L}|\.\p{L})\.(?=\p{L}(?:\.|\z))", "")
    abbreviation_map = create_map(
        *(lit(word) for pair in ABBREVIATIONS.items() for word in pair)
    )
    words = regexp_extract_all(undotted, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    expanded = array_join(
        transform(
            words, lambda word: coalesce(try_element_at(abbreviation_map, word), word)
        ),
        " ",
    )
    return coalesce(nullif(replace(expanded, lit("ß"), lit("ss")), lit("")), spelling)


def _find_canonical_spellings(
    cell_counts_df: DataFrame, parent_cols: Sequence[str], dominance_ratio: int
) -> DataFrame:
    """Return the canonical spelling (``standard``) of each name within its parent location."""
    keys = [*parent_cols, "name"]
    count_and_cell = when(col("cell").isNotNull(), struct("places", "cell"))
    total_places = F.sum("places").alias("places")
    spellings_df = cell_counts_df.groupBy(*keys, "spelling").agg(
        total_places, F.max(count_and_cell).alias("home")
    )
    names_df = checkpoint(
        spellings_df.groupBy(*keys).agg(
            most_frequent("spelling", "places").alias("spelling"),
            total_places,
            F.max("home")["cell"].alias("home"),
        )
    )

    nearby_cells_df = checkpoint(
        _find_nearby_cells(names_df, cell_counts_df, parent_cols)
    )
    candidates_df = _find_typos(names_df, nearby_cells_df, parent_cols).unionByName(
        _find_initialisms(names_df, nearby_cells_df, parent_cols)
    )
    min_target_places = when(col("one.home").isNull(), 2 * dominance_ratio).otherwise(
        dominance_ratio
    ) * col("one.places")
    matches_df = checkpoint(
        candidates_df.filter(col("other.places") >= min_target_places)
    )
    # Prevent chained merges: a name that is merged into another cannot also be a merge target.
    valid_matches_df = null_safe_join(
        matches_df.select("other.*", "one"),
        matches_df.select("one.*").select(*keys),
        keys,
        "anti",
    )
    targets_df = valid_matches_df.select(
        *parent_cols, "one.name", col("spelling").alias("absorber"), "places"
    )
    best_targets_df = first_per_key(
        targets_df, keys, [desc("places"), "absorber"]
    ).drop("places")
    return null_safe_join(names_df, best_targets_df, keys, "left").select(
        *keys, coalesce("absorber", "spelling").alias("standard")
    )


def _find_nearby_cells(
    names_df: DataFrame, cell_counts_df: DataFrame, parent_cols: Sequence[str]
) -> DataFrame:
    """Pair each name with every ``cell`` that it has places in or adjacent to.

    Only cells that are the ``home`` (densest cell) of some name are kept. A null cell counts as near every name.
    """
    cell, keys = col("cell"), [*parent_cols, "name"]
    neighbourhood = array(
        *(
            _grid_cell(cell.row + d_row, cell.column + d_col)
            for d_row in (-1, 0, 1)
            for d_col in (-1, 0, 1)
        )
    )
    exploded_df = cell_counts_df.filter(cell.isNotNull()).select(
        *keys, explode(neighbourhood).alias("cell")
    )
    cells_df = exploded_df.unionByName(
        names_df.select(*keys), allowMissingColumns=True
    ).distinct()
    home_cells_df = names_df.select(*parent_cols, col("home").alias("cell")).distinct()
    return lookup_join(
        cells_df, home_cells_df, [*parent_cols, "cell"], "semi", spread="name"
    )


def _find_typos(
    names_df: DataFrame, nearby_cells_df: DataFrame, parent_cols: Sequence[str]
) -> DataFrame:
    """Pair each name (``one``) with its most frequent nearby fuzzy match (``other``). Digits must match exactly.

    All conditions are applied within the search, so a more frequent name that fails one cannot mask a valid match.
    """
    name_cells_df = null_safe_join(
        nearby_cells_df, names_df, [*parent_cols, "name"]
    ).withColumn("digits", regexp_replace("name", "[^0-9]", ""))
    max_edits = floor((length("name") - 1) / CHARACTERS_PER_EDIT)
    pairs_df = find_fuzzy_pairs(
        checkpoint(name_cells_df),
        [*parent_cols, "cell", "digits"],
        "name",
        [desc("places"), "name"],
        max_edits,
    )
    home_cell_pairs_df = pairs_df.filter(col("one.cell").eqNullSafe(col("one.home")))
    candidates_df = home_cell_pairs_df.select(
        *(
            col(side).dropFields("cell", "digits").alias(side)
            for side in ("one", "other")
        )
    )
    return first_per_key(candidates_df, ["one"], [desc("other.places"), "other.name"])


def _find_initialisms(
    names_df: DataFrame, nearby_cells_df: DataFrame, parent_cols: Sequence[str]
) -> DataFrame:
    """Pair each initialism (``one``) with the nearby full name it stands for (``other``).

    The full name must have more places than all other names with the same initials combined.
    """
    name_struct = struct(*names_df.columns)
    initials = regexp_replace("name", "([^ ])[^ ]* ?", "$1").alias("name")
    expansions_df = (
        names_df.filter(col("name").contains(" "))
        .select(*parent_cols, initials, "places", name_struct.alias("other"))
        .groupBy(*parent_cols, "name")
        .agg(
            max_by("other", "places").alias("other"), F.sum("places").alias("contested")
        )
        .filter(2 * col("other.places") > col("contested"))
    )
    pairs_df = null_safe_join(names_df, expansions_df, [*parent_cols, "name"]).select(
        name_struct.alias("one"), "other"
    )
    candidates_df = pairs_df.select("*", "other.*", col("one.home").alias("cell"))
    return null_safe_join(
        candidates_df, nearby_cells_df, [*parent_cols, "name", "cell"], "semi"
    ).select("one", "other")
