"""Where the sites are: occupied boxes, site boxes, edge distances and uncertainty.

A site's coordinate uncertainty is the distance from its registered centre to the
farthest edge of the box around its occupied nest boxes, rounded up to 100 m.
Occupancy is tested on the box code alone, against current broods of every site and
clutch type. Site and box tables are joined without hints: the per-site tables have
one row per site and Spark's size-checked broadcast (static or adaptive) picks them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestcensus.functions import haversine_m, uncertainty_m
from nestcensus.functions.geo import edge_distance_columns, round_coordinate
from nestcensus.operators.broods import current_broods
from nestcensus.operators.sqltext import CURRENT_BROODS_CTE, sql_haversine, sql_uncertainty
from nestcensus.session import stored

BOX_COLUMNS = ["minLat", "maxLat", "minLon", "maxLon"]
POSITION_KEYS = ["PopID", "LocationID", "Latitude", "Longitude"]
GEODETIC_DATUM = "EPSG:4326"


def used_box_codes(brood: DataFrame) -> DataFrame:
    """Distinct LocationID values of current broods (nulls never match a box)."""
    return box_codes_of(current_broods(brood, ["LocationID"]))


def box_codes_of(current: DataFrame) -> DataFrame:
    """Distinct non-null LocationID values of rows that are already current broods."""
    return current.select("LocationID").where(F.col("LocationID").isNotNull()).distinct()


def occupied_locations(brood: DataFrame, box_location: DataFrame) -> DataFrame:
    """Every box_location row whose code is used by a current brood, repeats kept."""
    return box_location.join(used_box_codes(brood), "LocationID", "left_semi").select(*box_location.columns)


def computed_extent(occupied: DataFrame) -> DataFrame:
    """Per site: least and greatest latitude and longitude, each skipping its own nulls."""
    return occupied.groupBy("PopID").agg(
        F.min("Latitude").alias("minLat"), F.max("Latitude").alias("maxLat"),
        F.min("Longitude").alias("minLon"), F.max("Longitude").alias("maxLon"),
    )


def apply_overrides(extent: DataFrame, overrides: DataFrame | None) -> DataFrame:
    """Replace the whole box of each overridden site; overrides never add sites."""
    if overrides is None:
        return extent
    o = overrides.select("PopID", *[F.col(c).alias(f"_o_{c}") for c in BOX_COLUMNS], F.lit(True).alias("_o"))
    joined = extent.join(o, "PopID", "left")
    return joined.select("PopID", *[F.when(F.col("_o"), F.col(f"_o_{c}")).otherwise(F.col(c)).alias(c)
                                    for c in BOX_COLUMNS])


def site_extent(brood: DataFrame, box_location: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """Bounding box of each site's occupied boxes, with hand-corrected boxes applied."""
    return apply_overrides(computed_extent(occupied_locations(brood, box_location)), overrides)


def site_centres(pop_codes: DataFrame) -> DataFrame:
    """Unrounded registered centre of each site."""
    return pop_codes.select("PopID", F.col("Latitude").alias("lat0"), F.col("Longitude").alias("lon0"))


def with_edge_distances(extent: DataFrame, pop_codes: DataFrame) -> DataFrame:
    """Add the centre and the four edge distances to a per-site box table."""
    joined = extent.join(site_centres(pop_codes), "PopID", "left")
    return joined.withColumns(edge_distance_columns(
        F.col("lat0"), F.col("lon0"), F.col("minLat"), F.col("maxLat"), F.col("minLon"), F.col("maxLon")))


def edge_distances(brood: DataFrame, box_location: DataFrame, pop_codes: DataFrame,
                   overrides: DataFrame | None = None) -> DataFrame:
    """Metres from each site's centre to the west, east, north and south box edges."""
    d = with_edge_distances(site_extent(brood, box_location, overrides), pop_codes)
    return d.select("PopID", "west", "east", "north", "south")


def uncertainty_column() -> Column:
    return uncertainty_m(F.col("west"), F.col("east"), F.col("north"), F.col("south"))


def uncertainty_of_extent(extent: DataFrame, pop_codes: DataFrame) -> DataFrame:
    """``PopID, coordinateUncertaintyInMeters`` from a per-site box table."""
    d = with_edge_distances(extent, pop_codes)
    return d.select("PopID", uncertainty_column().alias("coordinateUncertaintyInMeters"))


def spatial_extent(brood: DataFrame, box_location: DataFrame, pop_codes: DataFrame,
                   overrides: DataFrame | None = None) -> DataFrame:
    """Coordinate uncertainty per site with occupied boxes."""
    return uncertainty_of_extent(site_extent(brood, box_location, overrides), pop_codes)


def spatial_extent_of_codes(codes: DataFrame, box_location: DataFrame, pop_codes: DataFrame,
                            overrides: DataFrame | None = None) -> DataFrame:
    """``spatial_extent`` from the distinct box codes current broods use."""
    occupied = box_location.join(codes, "LocationID", "left_semi")
    return uncertainty_of_extent(apply_overrides(computed_extent(occupied), overrides), pop_codes)


LOCATION_INFORMATION_COLUMNS = ["PopID", "verbatimLocality", "country", "countryCode", "Latitude", "Longitude",
                                "decimalLatitude", "decimalLongitude", "geodeticDatum", "continent",
                                "coordinateUncertaintyInMeters"]


def location_information(brood: DataFrame, box_location: DataFrame, pop_codes: DataFrame,
                         overrides: DataFrame | None = None, continent: str = "Europe") -> DataFrame:
    """One row per site with any current brood (null PopID included once).

    The sites and the boxes in use come from one stored list of (site, box) pairs.
    """
    used = stored(current_broods(brood, ["PopID", "LocationID"]).select("PopID", "LocationID").distinct(), "used_boxes")
    uncertainty = spatial_extent_of_codes(box_codes_of(used), box_location, pop_codes, overrides)
    return attach_site_geography(used.select("PopID").distinct(), pop_codes, uncertainty, continent).select(
        *LOCATION_INFORMATION_COLUMNS)


def attach_site_geography(df: DataFrame, pop_codes: DataFrame, uncertainty: DataFrame,
                          continent: str = "Europe") -> DataFrame:
    """Left-join names, centre (as stored and rounded to 5 decimals), datum, continent
    and uncertainty to any table keyed by PopID; unregistered sites get nulls."""
    sites = pop_codes.select(
        "PopID", F.col("PopName").alias("verbatimLocality"), F.col("Country").alias("country"),
        F.col("CountryCode").alias("countryCode"), "Latitude", "Longitude",
        round_coordinate(F.col("Latitude")).alias("decimalLatitude"),
        round_coordinate(F.col("Longitude")).alias("decimalLongitude"))
    return (df.join(sites, "PopID", "left")
            .join(uncertainty, "PopID", "left")
            .withColumns({"geodeticDatum": F.lit(GEODETIC_DATUM), "continent": F.lit(continent)}))


def site_points(brood: DataFrame, box_location: DataFrame, pop_id: str | None = None) -> DataFrame:
    """Distinct occupied positions with coordinates, each with its site's view bounds.

    Bounds come from a per-site aggregate joined back, so a large site is not funnelled
    through one window task; overrides do not apply.
    """
    occ = occupied_locations(brood, box_location).where(F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull())
    if pop_id is not None:
        occ = occ.where(F.col("PopID") == pop_id)
    points = occ.select(*POSITION_KEYS).dropDuplicates()
    return points.join(computed_extent(points), "PopID").select(*POSITION_KEYS, *BOX_COLUMNS)


def location_audit(brood: DataFrame, box_location: DataFrame, pop_codes: DataFrame,
                   overrides: DataFrame | None = None) -> DataFrame:
    """Per distinct occupied position: distance to the centre and three never-null flags."""
    occ = occupied_locations(brood, box_location)
    points = occ.select(*POSITION_KEYS).dropDuplicates()
    extent = apply_overrides(computed_extent(occ), overrides)
    unc = uncertainty_of_extent(extent, pop_codes)
    lat, lon = F.col("Latitude"), F.col("Longitude")
    joined = points.join(site_centres(pop_codes), "PopID", "left").join(extent, "PopID", "left").join(unc, "PopID", "left")
    distance = haversine_m(F.col("lat0"), F.col("lon0"), lat, lon)
    outside = (lat < F.col("minLat")) | (lat > F.col("maxLat")) | (lon < F.col("minLon")) | (lon > F.col("maxLon"))
    return joined.select(
        *POSITION_KEYS,
        distance.alias("distanceMeters"),
        (lat.isNull() | lon.isNull()).alias("missing_coordinates"),
        F.coalesce(outside, F.lit(False)).alias("outside_extent"),
        F.coalesce(distance > F.col("coordinateUncertaintyInMeters"), F.lit(False)).alias("beyond_uncertainty"),
    )


def extent_override_effect(brood: DataFrame, box_location: DataFrame, pop_codes: DataFrame,
                           overrides: DataFrame) -> DataFrame:
    """Per override: the computed box, and the uncertainty without and with the override."""
    computed = computed_extent(occupied_locations(brood, box_location))
    o = overrides.select("PopID", *BOX_COLUMNS)
    without = uncertainty_of_extent(computed.join(o.select("PopID"), "PopID", "left_semi"), pop_codes)
    with_ = uncertainty_of_extent(o.join(computed.select("PopID"), "PopID", "left_semi"), pop_codes)
    c = computed.select("PopID", *[F.col(x).alias(f"computed_{x}") for x in BOX_COLUMNS], F.lit(True).alias("has_boxes"))
    return (o.select("PopID").join(c, "PopID", "left")
            .join(without.withColumnRenamed("coordinateUncertaintyInMeters", "uncertainty_without"), "PopID", "left")
            .join(with_.withColumnRenamed("coordinateUncertaintyInMeters", "uncertainty_with"), "PopID", "left")
            .select("PopID", F.coalesce("has_boxes", F.lit(False)).alias("has_boxes"),
                    *[f"computed_{x}" for x in BOX_COLUMNS], "uncertainty_without", "uncertainty_with"))


def box_record_conflicts(box_location: DataFrame) -> DataFrame:
    """Box codes recorded with more than one (site, position), and how far apart.

    Rows are first reduced to distinct (code, site, position) with their repeat count,
    so a code's arrays hold its few distinct records, never its raw repeats; the
    largest pairwise distance is then taken over that short array.
    """
    variants = box_location.groupBy("LocationID", "PopID", "Latitude", "Longitude").agg(F.count(F.lit(1)).alias("_rows"))
    per_code = variants.groupBy("LocationID").agg(
        F.sum("_rows").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("_variants"),
        F.collect_set(F.struct("Latitude", "Longitude")).alias("_positions"),
        F.sort_array(F.collect_set("PopID")).alias("sites"),
    ).where(F.col("_variants") > 1)
    located = F.filter("_positions", lambda p: p["Latitude"].isNotNull() & p["Longitude"].isNotNull())
    farthest = F.array_max(F.transform(located, lambda p: F.array_max(F.transform(
        located, lambda q: haversine_m(p["Latitude"], p["Longitude"], q["Latitude"], q["Longitude"])))))
    return per_code.select(
        "LocationID", "records", F.size("_positions").cast("bigint").alias("positions"), "sites",
        F.when(F.size(located) >= 2, farthest).alias("max_shift_m"))


# Reference SQL (DuckDB).
_OCC_CTE = (f"{CURRENT_BROODS_CTE}, "
            "occ AS (SELECT * FROM box_location WHERE LocationID IN (SELECT LocationID FROM cur WHERE LocationID IS NOT NULL))")
_EXT_CTE = (f"{_OCC_CTE}, "
            "ce AS (SELECT PopID, min(Latitude) AS minLat, max(Latitude) AS maxLat, min(Longitude) AS minLon, "
            "max(Longitude) AS maxLon FROM occ GROUP BY PopID), "
            "ext AS (SELECT ce.PopID, CASE WHEN o.PopID IS NOT NULL THEN o.minLat ELSE ce.minLat END AS minLat, "
            "CASE WHEN o.PopID IS NOT NULL THEN o.maxLat ELSE ce.maxLat END AS maxLat, "
            "CASE WHEN o.PopID IS NOT NULL THEN o.minLon ELSE ce.minLon END AS minLon, "
            "CASE WHEN o.PopID IS NOT NULL THEN o.maxLon ELSE ce.maxLon END AS maxLon "
            "FROM ce LEFT JOIN extent_overrides o ON ce.PopID = o.PopID)")
_DIST_CTE = (f"{_EXT_CTE}, "
             "dist AS (SELECT e.PopID, "
             f"{sql_haversine('p.Latitude', 'e.minLon', 'p.Latitude', 'p.Longitude')} AS west, "
             f"{sql_haversine('p.Latitude', 'e.maxLon', 'p.Latitude', 'p.Longitude')} AS east, "
             f"{sql_haversine('e.maxLat', 'p.Longitude', 'p.Latitude', 'p.Longitude')} AS north, "
             f"{sql_haversine('e.minLat', 'p.Longitude', 'p.Latitude', 'p.Longitude')} AS south "
             "FROM ext e LEFT JOIN pop_codes p ON e.PopID = p.PopID), "
             f"unc AS (SELECT PopID, {sql_uncertainty('west', 'east', 'north', 'south')} AS coordinateUncertaintyInMeters FROM dist)")

OCCUPIED_LOCATIONS_SQL = f"WITH {_OCC_CTE} SELECT * FROM occ"
SITE_EXTENT_SQL = f"WITH {_EXT_CTE} SELECT * FROM ext"
EDGE_DISTANCES_SQL = f"WITH {_DIST_CTE} SELECT PopID, west, east, north, south FROM dist"
SPATIAL_EXTENT_SQL = f"WITH {_DIST_CTE} SELECT * FROM unc"
LOCATION_INFORMATION_SQL = (
    f"WITH {_DIST_CTE}, sites AS (SELECT DISTINCT PopID FROM cur) "
    "SELECT s.PopID, p.PopName AS verbatimLocality, p.Country AS country, p.CountryCode AS countryCode, "
    "p.Latitude, p.Longitude, round(p.Latitude, 5) AS decimalLatitude, round(p.Longitude, 5) AS decimalLongitude, "
    "'EPSG:4326' AS geodeticDatum, 'Europe' AS continent, u.coordinateUncertaintyInMeters "
    "FROM sites s LEFT JOIN pop_codes p ON s.PopID = p.PopID LEFT JOIN unc u ON s.PopID = u.PopID"
)
SITE_POINTS_SQL = (
    f"WITH {_OCC_CTE}, pts AS (SELECT DISTINCT PopID, LocationID, Latitude, Longitude FROM occ "
    "WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL) "
    "SELECT PopID, LocationID, Latitude, Longitude, min(Latitude) OVER w AS minLat, max(Latitude) OVER w AS maxLat, "
    "min(Longitude) OVER w AS minLon, max(Longitude) OVER w AS maxLon FROM pts WINDOW w AS (PARTITION BY PopID)"
)
LOCATION_AUDIT_SQL = (
    f"WITH {_DIST_CTE}, pts AS (SELECT DISTINCT PopID, LocationID, Latitude, Longitude FROM occ), "
    "j AS (SELECT t.*, "
    f"{sql_haversine('p.Latitude', 'p.Longitude', 't.Latitude', 't.Longitude')} AS distanceMeters, "
    "e.minLat, e.maxLat, e.minLon, e.maxLon, u.coordinateUncertaintyInMeters AS unc FROM pts t "
    "LEFT JOIN pop_codes p ON t.PopID = p.PopID LEFT JOIN ext e ON t.PopID = e.PopID LEFT JOIN unc u ON t.PopID = u.PopID) "
    "SELECT PopID, LocationID, Latitude, Longitude, distanceMeters, "
    "(Latitude IS NULL OR Longitude IS NULL) AS missing_coordinates, "
    "coalesce(Latitude < minLat OR Latitude > maxLat OR Longitude < minLon OR Longitude > maxLon, false) AS outside_extent, "
    "coalesce(distanceMeters > unc, false) AS beyond_uncertainty FROM j"
)
EXTENT_OVERRIDE_EFFECT_SQL = (
    f"WITH {_OCC_CTE}, "
    "ce AS (SELECT PopID, min(Latitude) AS minLat, max(Latitude) AS maxLat, min(Longitude) AS minLon, "
    "max(Longitude) AS maxLon FROM occ GROUP BY PopID), "
    "b AS (SELECT o.PopID, ce.PopID IS NOT NULL AS has_boxes, ce.minLat AS cminLat, ce.maxLat AS cmaxLat, "
    "ce.minLon AS cminLon, ce.maxLon AS cmaxLon, o.minLat, o.maxLat, o.minLon, o.maxLon, p.Latitude AS lat0, "
    "p.Longitude AS lon0 FROM extent_overrides o LEFT JOIN ce ON o.PopID = ce.PopID LEFT JOIN pop_codes p ON o.PopID = p.PopID), "
    "d AS (SELECT *, "
    f"{sql_haversine('lat0', 'cminLon', 'lat0', 'lon0')} AS cw, {sql_haversine('lat0', 'cmaxLon', 'lat0', 'lon0')} AS cea, "
    f"{sql_haversine('cmaxLat', 'lon0', 'lat0', 'lon0')} AS cn, {sql_haversine('cminLat', 'lon0', 'lat0', 'lon0')} AS cs, "
    f"{sql_haversine('lat0', 'minLon', 'lat0', 'lon0')} AS ow, {sql_haversine('lat0', 'maxLon', 'lat0', 'lon0')} AS oe, "
    f"{sql_haversine('maxLat', 'lon0', 'lat0', 'lon0')} AS onn, {sql_haversine('minLat', 'lon0', 'lat0', 'lon0')} AS os "
    "FROM b) "
    "SELECT PopID, has_boxes, cminLat AS computed_minLat, cmaxLat AS computed_maxLat, cminLon AS computed_minLon, "
    f"cmaxLon AS computed_maxLon, CASE WHEN has_boxes THEN {sql_uncertainty('cw', 'cea', 'cn', 'cs')} END AS uncertainty_without, "
    f"CASE WHEN has_boxes THEN {sql_uncertainty('ow', 'oe', 'onn', 'os')} END AS uncertainty_with FROM d"
)
BOX_RECORD_CONFLICTS_SQL = (
    "WITH v AS (SELECT LocationID, PopID, Latitude, Longitude, count(*) AS c FROM box_location GROUP BY ALL), "
    "codes AS (SELECT LocationID, sum(c) AS records, count(*) AS variants, list_sort(list_distinct(list(PopID))) AS sites "
    "FROM v GROUP BY LocationID HAVING count(*) > 1), "
    "pos AS (SELECT DISTINCT LocationID, Latitude, Longitude FROM v WHERE LocationID IN (SELECT LocationID FROM codes)), "
    "npos AS (SELECT LocationID, count(*) AS positions FROM pos GROUP BY LocationID), "
    "lp AS (SELECT * FROM pos WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL), "
    "shift AS (SELECT a.LocationID, "
    f"max({sql_haversine('a.Latitude', 'a.Longitude', 'b.Latitude', 'b.Longitude')}) AS m, count(DISTINCT (a.Latitude, a.Longitude)) AS k "
    "FROM lp a JOIN lp b ON a.LocationID = b.LocationID GROUP BY a.LocationID) "
    "SELECT c.LocationID, CAST(c.records AS BIGINT) AS records, n.positions, c.sites, "
    "CASE WHEN s.k >= 2 THEN s.m END AS max_shift_m "
    "FROM codes c JOIN npos n ON c.LocationID = n.LocationID LEFT JOIN shift s ON c.LocationID = s.LocationID"
)
