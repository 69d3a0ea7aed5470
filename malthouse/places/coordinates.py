"""Coordinate validation, spatial clustering and location imputation for places."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, struct, when

from malthouse.functions.expressions import most_frequent
from malthouse.functions.geo import grid_cell, is_decimal, is_zero, is_valid_coordinate
from malthouse.functions.text import is_blank
from malthouse.layers.silver import clean_records
from malthouse.operators.components import connected_components
from malthouse.operators.joins import lookup_join
from malthouse.operators.kmeans import fit_centres, with_nearest_centre
from malthouse.storage.scratch import checkpoint

# Offsets to four of a cell's eight neighbours. Edges are undirected, so the rest are found from the other side.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def verdict() -> Column:
    """Classify coordinates as ``ok``, ``missing``, ``not_numeric``, ``zero``, ``swapped`` or ``out_of_range``."""
    latitude = col("latitude")
    longitude = col("longitude")
    return (
        when(is_blank(latitude) | is_blank(longitude), "missing")
        .when(~(is_decimal(latitude) & is_decimal(longitude)), "not_numeric")
        .when(is_zero(latitude) & is_zero(longitude), "zero")
        .when(is_valid_coordinate(latitude, longitude), "ok")
        .when(is_valid_coordinate(longitude, latitude), "swapped")
        .otherwise("out_of_range")
    )


def audit_coordinates(places_df: DataFrame) -> DataFrame:
    """Add ``verdict`` and numeric ``lat`` and ``lon``, correcting swapped coordinates and nulling invalid ones."""

    def parse_coordinate(source_col: str, swapped_col: str) -> Column:
        raw_value = when(col("verdict") == "ok", col(source_col)).when(
            col("verdict") == "swapped", col(swapped_col)
        )
        return raw_value.cast("double")

    classified_df = places_df.withColumn("verdict", verdict())
    return classified_df.withColumns(
        {
            "lat": parse_coordinate("latitude", "longitude"),
            "lon": parse_coordinate("longitude", "latitude"),
        }
    )


def filter_valid_coordinates(places_df: DataFrame) -> DataFrame:
    """Return the places whose coordinates are valid without correction, adding numeric ``lat`` and ``lon``."""
    coordinate_exprs = {
        "lat": col("latitude").try_cast("double"),
        "lon": col("longitude").try_cast("double"),
    }
    return places_df.filter(verdict() == "ok").withColumns(coordinate_exprs)


def find_districts(places_df: DataFrame, min_places: int = 3) -> DataFrame:
    """Group adjacent 0.1-degree grid cells that each have at least ``min_places`` places into districts.

    A district is identified by its lowest cell. Districts do not wrap across the antimeridian.
    """
    cell = struct(
        grid_cell(col("latitude"), 1).alias("lat"),
        grid_cell(col("longitude"), 1).alias("lon"),
    )
    cell_counts_df = (
        filter_valid_coordinates(places_df)
        .groupBy(cell.alias("node"))
        .agg(count("*").alias("places"))
    )
    # The global grid has 6.5 million cells, which bounds the size of every downstream step.
    dense_cells_df = checkpoint(cell_counts_df.filter(col("places") >= min_places))

    node = col("node")
    neighbours = [
        struct((node.lat + d_lat).alias("lat"), (node.lon + d_lon).alias("lon"))
        for d_lat, d_lon in _NEIGHBOUR_OFFSETS
    ]
    edges_df = dense_cells_df.select(
        node.alias("start"), explode(array(*neighbours)).alias("node")
    ).join(dense_cells_df, "node", "semi")
    components_df = connected_components(edges_df, "start", "node")

    cells_df = dense_cells_df.join(components_df, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    district_sizes_df = cells_df.groupBy("root").agg(
        F.sum("places").alias("district_places")
    )
    return lookup_join(cells_df, district_sizes_df, ["root"], spread="node").select(
        node.lat.alias("lat_cell"),
        node.lon.alias("lon_cell"),
        "places",
        col("root.lat").alias("district_lat_cell"),
        col("root.lon").alias("district_lon_cell"),
        "district_places",
    )


def cluster_territories(
    places_df: DataFrame, num_clusters: int = 12, tolerance_degrees: float = 0.02
) -> DataFrame:
    """Cluster places with valid coordinates into territories using k-means, treating coordinates as planar."""
    points_df = checkpoint(
        filter_valid_coordinates(places_df).select("id", "lat", "lon")
    )
    assigned_df = with_nearest_centre(
        points_df, fit_centres(points_df, num_clusters, tolerance_degrees)
    )
    return assigned_df.select(
        "id", col("number").alias("territory"), "centre_lat", "centre_lon"
    )


def impute_locations(places_df: DataFrame) -> DataFrame:
    """Propose a value for each missing country or state, using the mode of the place's 1-degree grid cell.

    Only places with valid coordinates are considered.
    """
    cell_cols = ("lat_cell", "lon_cell")
    cell_exprs = dict(
        zip(cell_cols, (grid_cell(col(name), 0) for name in ("latitude", "longitude")))
    )
    located_df = checkpoint(
        clean_records(filter_valid_coordinates(places_df))
        .withColumns(cell_exprs)
        .select("id", *cell_cols, "country", "state")
    )
    values_df = located_df.unpivot(
        ["id", *cell_cols], ["country", "state"], "field_name", "value"
    )

    value_counts_df = (
        values_df.filter(~is_blank("value"))
        .groupBy(*cell_cols, "field_name", "value")
        .count()
    )
    modes_df = value_counts_df.groupBy(*cell_cols, "field_name").agg(
        most_frequent("value", "count").alias("proposed_value"),
        F.max("count").alias("votes"),
        F.sum("count").alias("voters"),
    )
    proposals_df = lookup_join(
        values_df.filter(is_blank("value")),
        modes_df,
        [*cell_cols, "field_name"],
        spread="id",
    )
    return proposals_df.select(
        "id", "field_name", "proposed_value", "votes", "voters"
    ).fillna(0)
