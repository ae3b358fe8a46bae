"""Positions on the sphere: the smallest circle around a site, and boxes nearer to another site.

Points are handled as unit vectors, so sites at a pole or across the date line need no special
case. The straight distance between two of them grows with the distance along the surface.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestcensus.functions import haversine_m
from nestcensus.functions.geo import EARTH_RADIUS_M
from nestcensus.operators.spatial import POSITION_KEYS, SITE_POINTS_SQL, occupied_locations, site_centres
from nestcensus.operators.sqltext import sql_haversine
from nestcensus.session import stored

XYZ = ["x", "y", "z"]
# Straight distance between unit vectors that counts as none: about a micrometre.
SAME_PLACE = 2e-13
CIRCLE_DDL = "PopID string, cx double, cy double, cz double, reach double"

# Edges of the search cells in metres: the least, then doubled until one cell spans the globe.
LEAST_CELL_M = 1000.0
CELL_SIZES = 15


def unit_vector(lat: Column, lon: Column) -> dict[str, Column]:
    phi, lam = F.radians(lat), F.radians(lon)
    return {"x": F.cos(phi) * F.cos(lam), "y": F.cos(phi) * F.sin(lam), "z": F.sin(phi)}


def located_boxes(brood: DataFrame, box_location: DataFrame) -> DataFrame:
    """Distinct positions of occupied boxes with both coordinates."""
    return (occupied_locations(brood, box_location).where("Latitude IS NOT NULL AND Longitude IS NOT NULL")
            .select(*POSITION_KEYS).distinct())


def _circle_through(points: np.ndarray) -> tuple[np.ndarray, float]:
    """Centre and reach of the smallest circle with two or three given points on its edge."""
    if len(points) == 2:
        axis = points[0] + points[1]
    else:
        axis = np.cross(points[1] - points[0], points[2] - points[0])
        axis = axis if axis @ points[0] >= 0 else -axis
    length = np.linalg.norm(axis)
    centre = axis / length if length > 0 else points[0]
    return centre, float(np.linalg.norm(points - centre, axis=1).max())


def smallest_circle(points: np.ndarray) -> tuple[np.ndarray, float]:
    """Centre and reach (straight distance) of the smallest circle around a few unit vectors.

    Points are added one by one. One that lies outside the circle so far is on the edge of the
    new circle, which is then found among the earlier points in the same way.
    """
    def around(inner: np.ndarray, edge: list[np.ndarray]) -> tuple[np.ndarray, float]:
        centre, reach = (edge[0], 0.0) if len(edge) == 1 else _circle_through(np.array(edge))
        if len(edge) < 3:
            for i, point in enumerate(inner):
                if np.linalg.norm(point - centre) > reach + SAME_PLACE:
                    centre, reach = around(inner[:i], [*edge, point])
        return centre, reach

    centre, reach = points[0], 0.0
    for i, point in enumerate(points):
        if np.linalg.norm(point - centre) > reach + SAME_PLACE:
            centre, reach = around(points[:i], [point])
    return centre, reach


def _circle_of_site(points: pd.DataFrame) -> pd.DataFrame:
    centre, reach = smallest_circle(points[XYZ].to_numpy())
    return pd.DataFrame([[points["PopID"].iloc[0], *centre, reach]], columns=["PopID", "cx", "cy", "cz", "reach"])


def site_circles(positions: DataFrame) -> DataFrame:
    """The smallest circle that holds all positions of each PopID.

    A circle is fixed by the few positions on its edge. The search starts with each site's
    outermost positions along the axes, and adds the positions farthest outside the circle found,
    one per direction, until none is outside: then no smaller circle exists. Only those few positions
    per site are ever gathered; all others are compared with their site's circle where they are.
    The result is arbitrary for positions that no half of the globe holds.
    """
    points = stored(positions.select("PopID", "Latitude", "Longitude").distinct().withColumns(
        unit_vector(F.col("Latitude"), F.col("Longitude"))), "site_positions")
    place = F.struct(*XYZ)
    outermost = F.array(*[pick(place, F.col(c)) for c in XYZ for pick in (F.max_by, F.min_by)])
    edge = stored(points.groupBy("PopID").agg(outermost.alias("_p")).select("PopID", F.inline("_p")).distinct(), "outermost")
    while True:
        circles = stored(edge.groupBy("PopID").applyInPandas(_circle_of_site, CIRCLE_DDL), "circles")
        off = [F.col(c) - F.col(f"c{c}") for c in XYZ]
        distance = F.sqrt(sum((d * d for d in off[1:]), off[0] * off[0]))
        outside = (points.join(circles, "PopID").withColumn("_distance", distance).where(F.col("_distance") > F.col("reach") + 2 * SAME_PLACE)
                   .groupBy("PopID", *[(d > 0).alias(f"_{c}") for c, d in zip(XYZ, off)]).agg(F.max_by(place, "_distance").alias("_p")))
        found = stored(outside.select("PopID", "_p.*"), "outside")
        if found.isEmpty():
            break
        edge = stored(edge.unionByName(found).distinct(), "edge")
    return points.groupBy("PopID").agg(F.count(F.lit(1)).alias("positions")).join(circles, "PopID").select(
        "PopID", "positions", F.degrees(F.atan2("cz", F.hypot("cx", "cy"))).alias("centre_latitude"),
        F.degrees(F.atan2("cy", "cx")).alias("centre_longitude"),
        (2 * EARTH_RADIUS_M * F.asin(F.least(F.col("reach") / 2, F.lit(1.0)))).alias("radius_m"))


def _cell(size_m: Column) -> list[Column]:
    """The cube of the given edge length that holds a unit vector."""
    return [F.floor(F.col(c) * EARTH_RADIUS_M / size_m) for c in XYZ]


def boxes_nearer_other_site(brood: DataFrame, box_location: DataFrame, pop_codes: DataFrame) -> DataFrame:
    """Occupied positions strictly nearer to another site's centre than to their own site's.

    A nearer centre must lie within the distance to the own centre. Each position looks for it
    in the cell of the least size that isn't below this distance, where every centre of that cell and
    its neighbours is listed. So a box at its own site meets only centres close by, and one that is far off
    meets more. Sites without a centre give no row; of equally near centres the least PopID counts.
    """
    centres = site_centres(pop_codes).where("lat0 IS NOT NULL AND lon0 IS NOT NULL")
    own = located_boxes(brood, box_location).join(centres, "PopID").withColumn(
        "own_m", haversine_m(F.col("Latitude"), F.col("Longitude"), F.col("lat0"), F.col("lon0"))).drop("lat0", "lon0")
    needed = F.ceil(F.log2(F.greatest(F.col("own_m") * 1.000001 / LEAST_CELL_M, F.lit(1.0))))
    size = lambda level: F.lit(LEAST_CELL_M) * F.pow(F.lit(2.0), level)
    level = F.least(needed, F.lit(CELL_SIZES - 1)).cast("int")
    searching = own.withColumns(unit_vector(F.col("Latitude"), F.col("Longitude"))).withColumn("level", level)
    searching = searching.withColumns({f"_{c}": k for c, k in zip(XYZ, _cell(size(F.col("level"))))}).drop(*XYZ)

    listed = centres.select(F.col("PopID").alias("nearest_site"), "lat0", "lon0").withColumns(unit_vector(F.col("lat0"), F.col("lon0")))
    listed = listed.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(CELL_SIZES - 1))))
    listed = listed.withColumns({f"_{c}": k for c, k in zip(XYZ, _cell(size(F.col("level"))))}).drop(*XYZ)
    for c in XYZ:
        listed = listed.withColumn(f"_{c}", F.explode(F.sequence(F.col(f"_{c}") - 1, F.col(f"_{c}") + 1)))

    distance = haversine_m(F.col("Latitude"), F.col("Longitude"), F.col("lat0"), F.col("lon0"))
    nearer = (searching.join(listed, ["level", *[f"_{c}" for c in XYZ]]).where(F.col("nearest_site") != F.col("PopID"))
              .withColumn("nearest_m", distance).where("nearest_m < own_m"))
    return nearer.groupBy(*POSITION_KEYS).agg(
        F.min(F.struct("nearest_m", "nearest_site")).alias("_nearest"), F.min("own_m").alias("own_m")).select(
        *POSITION_KEYS, "_nearest.nearest_site", "_nearest.nearest_m", "own_m")


# Reference SQL (DuckDB): every position against every centre.
BOXES_NEARER_OTHER_SITE_SQL = f"""
WITH pts AS ({SITE_POINTS_SQL}),
d AS (SELECT t.PopID, t.LocationID, t.Latitude, t.Longitude, p.PopID AS site,
             {sql_haversine('t.Latitude', 't.Longitude', 'p.Latitude', 'p.Longitude')} AS m
      FROM pts t, pop_codes p WHERE p.Latitude IS NOT NULL AND p.Longitude IS NOT NULL),
o AS (SELECT * FROM d WHERE site = PopID)
SELECT d.PopID, d.LocationID, d.Latitude, d.Longitude, d.site AS nearest_site, d.m AS nearest_m, o.m AS own_m
FROM d JOIN o USING (PopID, LocationID, Latitude, Longitude) WHERE d.site <> d.PopID AND d.m < o.m
QUALIFY row_number() OVER (PARTITION BY d.PopID, d.LocationID, d.Latitude, d.Longitude ORDER BY d.m, d.site) = 1
"""
