"""Breeding pairs per grid cell, season and species."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestcensus.operators.broods import first_clutches
from nestcensus.operators.spatial import site_centres
from nestcensus.operators.sqltext import CURRENT_BROODS_CTE, FIRST_CLUTCHES_CTE

BOX = ["PopID", "LocationID"]
CELLS_PER_DEGREE = 4
# Stands for "since ever": earlier than any season.
BEFORE_ALL = -(2 ** 31)


def box_periods(box_location: DataFrame) -> DataFrame:
    """Each box's position by season: ``_from`` inclusive, ``_until`` exclusive or null.

    Periods of a box follow each other without gaps, and the earliest also covers the seasons
    before it. Of positions with the same start, the least latitude, then longitude, counts.
    """
    located = box_location.where("Latitude IS NOT NULL AND Longitude IS NOT NULL")
    starts = located.groupBy(*BOX, F.coalesce("StartSeason", F.lit(BEFORE_ALL)).alias("_start")).agg(
        F.min(F.struct("Latitude", "Longitude")).alias("_box"))
    in_order = Window.partitionBy(*BOX).orderBy("_start")
    return starts.select(*BOX, "_box", F.when(F.row_number().over(in_order) == 1, BEFORE_ALL).otherwise(F.col("_start")).alias("_from"),
                         F.lead("_start").over(in_order).alias("_until"))


def _cell_edge(degrees: Column, per_degree: int) -> Column:
    return F.floor(degrees * per_degree) / F.lit(float(per_degree))


def occurrence_cube(brood: DataFrame, box_location: DataFrame, pop_codes: DataFrame,
                    cells_per_degree: int = CELLS_PER_DEGREE) -> DataFrame:
    """``pairs`` per cell, season and species, and how many were placed at their nest box.

    A clutch is placed where its box hung in its season, else at its site's centre, else
    nowhere (null cell). Clutches are counted per box first, so a large site is spread over
    its boxes and each box looks its position up once per season.
    """
    clutches = first_clutches(brood, [*BOX, "BreedingSeason", "Species"]).groupBy(*BOX, "BreedingSeason", "Species").agg(
        F.count(F.lit(1)).alias("_n"))
    season = F.coalesce("BreedingSeason", F.lit(BEFORE_ALL))
    periods = box_periods(box_location).withColumnsRenamed({c: f"_{c}" for c in BOX})
    at_box = ((F.col("PopID") == F.col("_PopID")) & (F.col("LocationID") == F.col("_LocationID"))
              & (season >= F.col("_from")) & (F.col("_until").isNull() | (season < F.col("_until"))))
    centres = site_centres(pop_codes).where("lat0 IS NOT NULL AND lon0 IS NOT NULL")
    placed = clutches.join(periods, at_box, "left").join(centres, "PopID", "left")
    return placed.groupBy(
        _cell_edge(F.coalesce("_box.Latitude", "lat0"), cells_per_degree).alias("cell_south"),
        _cell_edge(F.coalesce("_box.Longitude", "lon0"), cells_per_degree).alias("cell_west"), "BreedingSeason", "Species").agg(
        F.sum("_n").alias("pairs"), F.sum(F.when(F.col("_box").isNotNull(), F.col("_n")).otherwise(0)).alias("placed_by_box"))


# Reference SQL (DuckDB): each clutch ranks all records of its box.
OCCURRENCE_CUBE_SQL = f"""
WITH {CURRENT_BROODS_CTE}, {FIRST_CLUTCHES_CTE},
r AS (SELECT f.BroodID, f.PopID, f.BreedingSeason, f.Species, b.LocationID IS NOT NULL AS boxed, b.Latitude AS la, b.Longitude AS lo,
             coalesce(b.StartSeason, -1000000) AS st
      FROM fc f LEFT JOIN (SELECT DISTINCT * FROM box_location WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL) b
      ON f.PopID = b.PopID AND f.LocationID = b.LocationID),
p AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY BroodID ORDER BY coalesce(st <= BreedingSeason, false) DESC,
      CASE WHEN st <= BreedingSeason THEN -st ELSE st END, la, lo) = 1),
q AS (SELECT p.*, CASE WHEN boxed THEN la WHEN s.Longitude IS NOT NULL THEN s.Latitude END AS y,
             CASE WHEN boxed THEN lo WHEN s.Latitude IS NOT NULL THEN s.Longitude END AS x
      FROM p LEFT JOIN pop_codes s ON p.PopID = s.PopID)
SELECT floor(y / 0.25) * 0.25 AS cell_south, floor(x / 0.25) * 0.25 AS cell_west, BreedingSeason, Species,
       count(*) AS pairs, count(*) FILTER (boxed) AS placed_by_box FROM q GROUP BY ALL
"""
