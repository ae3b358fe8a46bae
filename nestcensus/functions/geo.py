"""Great-circle distances and the coordinate-uncertainty rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sphere radius used for all distances, in metres (WGS84 equatorial radius).
EARTH_RADIUS_M = 6378137.0


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in metres between two points given in degrees.

    ``a`` is capped at 1 against rounding noise; any null input gives null.
    """
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_M) * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def edge_distance_columns(lat0: Column, lon0: Column, min_lat: Column, max_lat: Column,
                          min_lon: Column, max_lon: Column) -> dict[str, Column]:
    """Distances from a centre to the west, east, north and south edges of a box."""
    return {
        "west": haversine_m(lat0, min_lon, lat0, lon0),
        "east": haversine_m(lat0, max_lon, lat0, lon0),
        "north": haversine_m(max_lat, lon0, lat0, lon0),
        "south": haversine_m(min_lat, lon0, lat0, lon0),
    }


def uncertainty_m(west: Column, east: Column, north: Column, south: Column) -> Column:
    """Farthest edge rounded up to a multiple of 100 m.

    Null when any distance is null (``greatest`` alone would skip nulls) and when the
    result is 0, which means the position is unknown rather than exact.
    """
    any_null = west.isNull() | east.isNull() | north.isNull() | south.isNull()
    rounded = (F.ceil(F.greatest(west, east, north, south) / 100) * 100).cast("bigint")
    return F.when(~any_null, F.nullif(rounded, F.lit(0).cast("bigint")))


def round_coordinate(x: Column, digits: int = 5) -> Column:
    """Round degrees to ``digits`` decimals, half away from zero, on the scaled value.

    ``x * 10^digits`` is rounded to a whole number and scaled back, so a centre
    stored as 41.186015 (binary 41.1860149999...) publishes as 41.18601, as
    most numeric tools print it; rounding the shortest decimal text instead would
    give 41.18602.
    """
    scale = float(10 ** digits)
    return F.round(x * F.lit(scale), 0) / F.lit(scale)
