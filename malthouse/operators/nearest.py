"""Exact geospatial nearest-neighbour search whose cost does not depend on point density.

A single grid would compare all pairs of points in a dense city. Instead, each point first gets a search
radius (``reach``), an upper bound taken from its neighbours along a Z-order curve. It then searches a
grid whose cell width is close to that radius. Points in dense areas have a small radius, so few of the
points in any cell search at that cell's resolution.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    conv,
    explode,
    floor,
    inline,
    lag,
    least,
    lit,
    log,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from malthouse.functions.geo import EARTH_RADIUS_KM, distance_km, to_cartesian_km
from malthouse.operators.joins import lookup_join
from malthouse.operators.twins import get_lowest_two_ids, with_duplicate_id
from malthouse.storage.scratch import checkpoint

AXES = ("x", "y", "z")
# Cell width shrinks by this factor at each grid level.
GRID_REFINEMENT_FACTOR = 4
# Added to every search radius, so that floating-point error cannot exclude a neighbour on the boundary.
MARGIN_KM = 1e-9
# Bits per axis that fit in one long for three axes. The Z-order index uses two longs.
_Z_ORDER_BITS = 21


def find_nearest_neighbours(points: DataFrame, within_km: float) -> DataFrame:
    """Return the ``nearest_id`` and its ``distance_km`` for each point (``id``, ``lat``, ``lon``).

    Both are null if no neighbour lies within ``within_km``. Ties are broken by the lowest id.
    """
    lat, lon = col("lat"), col("lon")
    normalized_lon = when(F.abs(lat) == 90, 0.0).when(lon == -180, 180.0).otherwise(lon)
    points = checkpoint(points.select("id", "lat", normalized_lon.alias("lon")))

    # Deduplicate locations for the search, keeping the lowest id. Points that share a location need no search.
    locations = checkpoint(
        _with_search_radius(get_lowest_two_ids(points, ["lat", "lon"]), within_km)
    )
    colocated = with_duplicate_id(points, locations, ["lat", "lon"])
    colocated = colocated.select(
        "id", col("twin_id").alias("nearest_id"), lit(0.0).alias("distance_km")
    )
    return colocated.unionByName(
        _search_neighbours(
            locations.filter(col("second_id").isNull()), locations, within_km
        )
    )


def _z_order_index() -> Column:
    """Return a point's index on a 3D Z-order (Morton) curve, at a resolution of a few micrometres."""
    scale = 4**_Z_ORDER_BITS / (2 * EARTH_RADIUS_KM + 2)
    quantized = [floor((col(axis) + EARTH_RADIUS_KM + 1) * scale) for axis in AXES]

    def interleave_bits(shift: int) -> Column:
        # Parsing binary digits as octal inserts two zero bits between them, leaving room for the other axes.
        bits = [
            conv(F.bin(shiftright(coord, shift) % 2**_Z_ORDER_BITS), 8, 10).cast("long")
            for coord in quantized
        ]
        return bits[0] * 4 + bits[1] * 2 + bits[2]

    return struct(interleave_bits(_Z_ORDER_BITS), interleave_bits(0))


def _with_search_radius(locations: DataFrame, within_km: float) -> DataFrame:
    """Add Cartesian coordinates, the search radius (``reach``) and the finest ``grid`` whose cells span twice that."""
    indexed = locations.withColumns(to_cartesian_km(col("lat"), col("lon"))).withColumn(
        "curve", _z_order_index()
    )
    partitioned = indexed.repartitionByRange("curve").withColumn(
        "stretch", spark_partition_id()
    )
    window = Window.partitionBy("stretch").orderBy("curve")
    adjacent_distances = [
        distance_km(
            col("lat"),
            col("lon"),
            lag("lat", offset).over(window),
            lag("lon", offset).over(window),
        )
        for offset in (-1, 1)
    ]
    with_radius = partitioned.withColumn(
        "reach", least(*adjacent_distances, lit(within_km)) + MARGIN_KM
    )
    grid_level = floor(
        log(float(GRID_REFINEMENT_FACTOR), (within_km + MARGIN_KM) / col("reach"))
    )
    return with_radius.withColumn("grid", grid_level).drop("curve", "stretch")


def _search_neighbours(
    query_points: DataFrame, locations: DataFrame, within_km: float
) -> DataFrame:
    cell_width = 2 * within_km / F.pow(lit(GRID_REFINEMENT_FACTOR), "grid")
    cell_key = xxhash64("grid", *AXES).alias("cell")

    grid_levels = query_points.agg(collect_set("grid")).scalar()
    indexed = locations.withColumn("grids", grid_levels).withColumn(
        "grid", explode("grids")
    )
    indexed = indexed.withColumns(
        {axis: floor(col(axis) / cell_width) for axis in AXES}
    )
    indexed = indexed.select(
        cell_key, *(col(name).alias(f"other_{name}") for name in ("id", "lat", "lon"))
    )

    for axis in AXES:
        min_cell, max_cell = (
            floor((col(axis) + sign * col("reach")) / cell_width) for sign in (-1, 1)
        )
        query_points = query_points.withColumn(
            axis, explode(sequence(min_cell, max_cell))
        )

    # Few query points probe any one cell, but a coarse cell can hold a whole city, so the locations are the skewed
    # side of the join. Only those in probed cells are kept. Every query point matches itself, so none is dropped.
    probes = query_points.groupBy(cell_key).agg(
        collect_list(struct("id", "lat", "lon", "reach")).alias("seekers")
    )
    candidates = (
        lookup_join(indexed, probes, ["cell"], "inner", spread="other_id")
        .select("other_id", "other_lat", "other_lon", inline("seekers"))
        .withColumn(
            "distance_km",
            distance_km(col("lat"), col("lon"), col("other_lat"), col("other_lon")),
        )
        .filter(col("distance_km") <= col("reach"))
    )
    is_eligible = (col("other_id") != col("id")) & (col("distance_km") <= within_km)
    nearest = F.min(
        when(is_eligible, struct("distance_km", col("other_id").alias("nearest_id")))
    )
    return candidates.groupBy("id").agg(nearest.alias("best")).select("id", "best.*")
