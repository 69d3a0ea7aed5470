"""Place queries over the tables in a data directory. A place is the record for an id in the latest run."""

from pyspark.sql import DataFrame, SparkSession

from malthouse.layers.gold import to_gold
from malthouse.layers.silver import get_current_places, to_silver
from malthouse.operators.nearest import find_nearest_neighbours
from malthouse.places import coordinates, duplicates
from malthouse.places.spellings import merge_spellings, apply_merged_spellings
from malthouse.sources.tables import read_table


def _read_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_places(read_table(spark, data_dir, "bronze_records"))


def coordinate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's numeric coordinates, or the reason they are invalid.

    One row per place. Latitude and longitude are swapped if they are only valid in reverse order.
    """
    return coordinates.audit_coordinates(_read_places(spark, data_dir)).select(
        "id", "verdict", "lat", "lon"
    )


def nearest_brewery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest other brewery within 10 km of each place with valid coordinates.

    The search is exact, uses great-circle distance, and crosses city and country borders. The match columns
    are null for a place with no neighbour in range.
    """
    return find_nearest_neighbours(
        coordinates.filter_valid_coordinates(_read_places(spark, data_dir)),
        within_km=10.0,
    )


def brewery_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas of high brewery density, regardless of city names.

    One row per 0.1-degree grid cell with three or more places, along with its district.
    """
    return coordinates.find_districts(_read_places(spark, data_dir))


def territory_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster places with valid coordinates into twelve compact territories, each with its centre.

    One row per place, assigned to its nearest centre. The clustering is deterministic.
    """
    return coordinates.cluster_territories(_read_places(spark, data_dir))


def location_from_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose values for a place's missing country or state based on nearby places.

    One row per place with valid coordinates and missing field, with the most frequent value in its 1-degree
    grid cell and the supporting counts.
    """
    return coordinates.impute_locations(_read_places(spark, data_dir))


def similar_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each place's most likely duplicate by fuzzy matching names within the same city.

    One row per place whose name is within an edit distance of 2 of another place's name.
    """
    return duplicates.find_closest_names(_read_places(spark, data_dir))


def duplicate_place_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the ids that refer to the same business, based on shared phone numbers and URLs.

    One row per place, with the lowest id and the size of its cluster.
    """
    return duplicates.cluster_by_contact(_read_places(spark, data_dir))


def gold_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current listings and distinct businesses per location and brewery type.

    A business counts in every group where it has a listing, but is ``based_here`` only in the group of its lowest id.
    """
    return duplicates.count_businesses(_read_places(spark, data_dir))


def location_spelling_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every location in the bronze records to its canonical country, state and city spellings.

    One row per cleaned location, with its merged names and place count. Join to gold on country, state and city.
    """
    return merge_spellings(read_table(spark, data_dir, "bronze_records"))


def gold_with_merged_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold counts for every run, with misspelt and abbreviated locations merged into their canonical names.

    Merging reduces the number of groups but leaves each run's total unchanged.
    """
    records_df = read_table(spark, data_dir, "bronze_records")
    return apply_merged_spellings(
        to_gold(to_silver(records_df)), merge_spellings(records_df)
    )
