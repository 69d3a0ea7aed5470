"""Coordinate helpers. Range checks and grid cells use decimal strings to avoid floating-point rounding errors."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    concat,
    cos,
    radians,
    regexp_extract,
    rpad,
    sin,
    sqrt,
    substring_index,
    when,
)

EARTH_RADIUS_KM = 6371.0


def is_decimal(text: Column) -> Column:
    """Check whether a string is a plain decimal: an optional minus sign, digits and an optional fractional part."""
    return text.rlike(r"^-?[0-9]++(?:\.[0-9]++)?\z")


def is_zero(decimal: Column) -> Column:
    """Check whether a decimal string equals zero."""
    return ~decimal.rlike("[1-9]")


def _is_within_limit(decimal: Column, limit: int) -> Column:
    integer_part = F.abs(substring_index(decimal, ".", 1).try_cast("double"))
    return (integer_part < limit) | (
        (integer_part == limit) & ~decimal.rlike(r"\.0*+[1-9]")
    )


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check whether latitude is in [-90, 90] and longitude is in [-180, 180], both given as decimal strings."""
    return _is_within_limit(latitude, 90) & _is_within_limit(longitude, 180)


def grid_cell(decimal: Column, digits: int) -> Column:
    """Return the grid cell index of a decimal string: ``floor(decimal * 10 ** digits)``."""
    fraction = rpad(regexp_extract(decimal, r"\.([0-9]+)", 1), digits, "0")
    truncated = concat(substring_index(decimal, ".", 1), fraction).try_cast("int")
    has_negative_remainder = decimal.rlike(rf"^-[0-9]+\.[0-9]{{{digits}}}0*+[1-9]")
    return truncated - has_negative_remainder.cast("int")


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the great-circle distance between two points given in degrees (haversine formula)."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    half_chord = sqrt(lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term)
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def to_cartesian_km(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z``, which need no special cases at the poles or antimeridian."""
    axis_distance = EARTH_RADIUS_KM * cos(radians(lat))
    return {
        "x": axis_distance * cos(radians(lon)),
        "y": axis_distance * sin(radians(lon)),
        "z": EARTH_RADIUS_KM * sin(radians(lat)),
    }
