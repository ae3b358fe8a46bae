"""Clutches recorded in one nest box at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestcensus.functions import strict_date
from nestcensus.operators.broods import FIRST, current_broods
from nestcensus.operators.sqltext import CURRENT_BROODS_CTE, sql_strict_date

BOX_SEASON = ["PopID", "LocationID", "BreedingSeason"]


def overlapping_clutches(brood: DataFrame) -> DataFrame:
    """One row per group of clutches of a box and season whose laying windows are linked by shared days.

    A laying window runs from the earliest to the latest day the record gives; clutches
    without a start or an end, or ending before they start, are left out. In order of their
    starts, a clutch begins a new group if it starts after all earlier ones have ended.
    """
    observed = strict_date("LayDate_observed")
    current = current_broods(brood, ["BroodID", *BOX_SEASON, "Species", "ClutchType_calculated",
                                     "LayDate_observed", "LayDate_min", "LayDate_max"]).dropna(subset=BOX_SEASON)
    windows = current.select(
        "BroodID", *BOX_SEASON, "Species", "ClutchType_calculated", F.least(strict_date("LayDate_min"), observed).alias("_start"),
        F.greatest(strict_date("LayDate_max"), observed).alias("_end")).where("_start <= _end")
    in_order = Window.partitionBy(*BOX_SEASON).orderBy("_start", "BroodID")
    ended = F.max("_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    grouped = windows.withColumn("_new", (F.col("_start") > ended).cast("int")).withColumn(
        "_group", F.sum(F.coalesce("_new", F.lit(0))).over(in_order))
    return grouped.groupBy(*BOX_SEASON, "_group").agg(
        F.min("_start").alias("first_day"), F.max("_end").alias("last_day"), F.count(F.lit(1)).alias("clutches"),
        F.count_if(F.col("ClutchType_calculated") == FIRST).alias("first_clutches"),
        F.sort_array(F.collect_list("BroodID")).alias("brood_ids"),
        F.sort_array(F.collect_set("Species")).alias("species")).where("clutches > 1").drop("_group")


_OBSERVED = sql_strict_date("LayDate_observed")
# Reference SQL (DuckDB): links followed from clutch to clutch.
OVERLAPPING_CLUTCHES_SQL = f"""
WITH RECURSIVE {CURRENT_BROODS_CTE},
w AS (SELECT BroodID, PopID, LocationID, BreedingSeason, Species, ClutchType_calculated AS kind,
             least({sql_strict_date('LayDate_min')}, {_OBSERVED}) AS a, greatest({sql_strict_date('LayDate_max')}, {_OBSERVED}) AS b
      FROM cur WHERE PopID IS NOT NULL AND LocationID IS NOT NULL AND BreedingSeason IS NOT NULL),
k AS (SELECT * FROM w WHERE a <= b),
e AS (SELECT x.BroodID AS s, y.BroodID AS t FROM k x JOIN k y USING (PopID, LocationID, BreedingSeason) WHERE x.a <= y.b AND y.a <= x.b),
r AS (SELECT s, t FROM e UNION SELECT r.s, e.t FROM r JOIN e ON r.t = e.s),
g AS (SELECT s AS BroodID, min(t) AS root FROM r GROUP BY s)
SELECT PopID, LocationID, BreedingSeason, min(a) AS first_day, max(b) AS last_day, count(*) AS clutches,
       count(*) FILTER (kind = 'first') AS first_clutches, list_sort(list(BroodID)) AS brood_ids,
       coalesce(list_sort(list(DISTINCT Species) FILTER (Species IS NOT NULL)), []) AS species
FROM k JOIN g USING (BroodID) GROUP BY PopID, LocationID, BreedingSeason, root HAVING count(*) > 1
"""
