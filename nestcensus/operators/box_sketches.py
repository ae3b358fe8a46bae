"""Nest boxes used in two seasons, estimated from small summaries per site and season."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestcensus.operators.broods import current_broods
from nestcensus.operators.sqltext import CURRENT_BROODS_CTE

# Two to this power are the hashes a summary keeps at most (8 bytes each). Sets below that size are exact,
# larger ones have a standard error of 0.8%.
SUMMARY_BITS = 14


def box_summaries(brood: DataFrame, bits: int = SUMMARY_BITS) -> DataFrame:
    """``PopID, BreedingSeason, boxes``: a mergeable summary of the boxes used by current broods of any clutch type.

    Summaries are built before rows are shuffled, so no site's list of boxes is gathered. The
    site is part of a box's identity, as boxes of different sites may share a code.
    """
    keys = ["PopID", "BreedingSeason", "LocationID"]
    box = F.concat(F.length("PopID").cast("string"), F.lit(":"), "PopID", "LocationID")
    return (current_broods(brood, keys).dropna(subset=keys).groupBy("PopID", "BreedingSeason")
            .agg(F.theta_sketch_agg(box, bits).alias("boxes")))


def shared_boxes(summaries: DataFrame, sites: Sequence[str] | None = None, bits: int = SUMMARY_BITS) -> DataFrame:
    """For every two seasons: estimated boxes used in each, and in both.

    ``summaries`` are those of ``box_summaries``, as stored; ``sites`` limits the answer to
    some PopIDs. Each season is paired with the later ones of the list of all seasons.
    """
    chosen = summaries if sites is None else summaries.where(F.col("PopID").isin(list(sites)))
    seasons = chosen.groupBy("BreedingSeason").agg(F.theta_union_agg("boxes", bits).alias("boxes"))
    listed = chosen.select(F.array_sort(F.collect_set("BreedingSeason"))).scalar()
    first = seasons.select(F.col("BreedingSeason").alias("season_a"), F.col("boxes").alias("_a"), listed.alias("_all")).select(
        "season_a", "_a", F.explode(F.filter("_all", lambda s: s > F.col("season_a"))).alias("season_b"))
    second = seasons.select(F.col("BreedingSeason").alias("season_b"), F.col("boxes").alias("_b"))
    return first.join(second, "season_b").select(
        "season_a", "season_b", F.theta_sketch_estimate("_a").alias("boxes_a"), F.theta_sketch_estimate("_b").alias("boxes_b"),
        F.theta_sketch_estimate(F.theta_intersection("_a", "_b")).alias("shared"))


# Exact counts (DuckDB), which the estimates may miss by 5% of the boxes of either season.
SHARED_BOXES_SQL = f"""
WITH {CURRENT_BROODS_CTE},
u AS (SELECT DISTINCT PopID, LocationID, BreedingSeason AS s FROM cur
      WHERE PopID IS NOT NULL AND LocationID IS NOT NULL AND BreedingSeason IS NOT NULL),
n AS (SELECT s, count(*) AS boxes FROM u GROUP BY s),
b AS (SELECT x.s AS a, y.s AS b, count(*) AS shared FROM u x JOIN u y USING (PopID, LocationID) WHERE x.s < y.s GROUP BY ALL)
SELECT p.s AS season_a, q.s AS season_b, p.boxes AS boxes_a, q.boxes AS boxes_b, coalesce(b.shared, 0) AS shared
FROM n p JOIN n q ON p.s < q.s LEFT JOIN b ON b.a = p.s AND b.b = q.s
"""
