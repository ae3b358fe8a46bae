"""Site extent after trimming far-off box positions, a data-driven alternative to overrides.

Each round, per site still changing: the median position of the kept positions, each
position's distance to it, and the median of those distances; positions farther than
``factor * max(median distance, floor_m)`` are dropped. Rounds repeat until no site
drops anything. Every round is a pair of grouped aggregates over the sites still
changing; its result is checkpointed so the plan does not grow with the rounds.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestcensus.functions import haversine_m
from nestcensus.operators.spatial import POSITION_KEYS, computed_extent, site_points, uncertainty_of_extent
from nestcensus.session import checkpoint_root

TRIM_FACTOR = 5.0
TRIM_FLOOR_M = 50.0


def trim_round(kept: DataFrame, factor: float = TRIM_FACTOR, floor_m: float = TRIM_FLOOR_M) -> DataFrame:
    """One round over ``kept`` positions: adds ``_drop`` (true for positions to remove).

    Medians are exact (mean of the two middle values for an even count); the values
    aggregated per site are its distinct box positions, bounded by the boxes it has.
    """
    centre = kept.groupBy("PopID").agg(F.median("Latitude").alias("_mlat"), F.median("Longitude").alias("_mlon"))
    d = kept.join(centre, "PopID").withColumn(
        "_d", haversine_m(F.col("_mlat"), F.col("_mlon"), F.col("Latitude"), F.col("Longitude")))
    spread = d.groupBy("PopID").agg(F.median("_d").alias("_md"))
    limit = F.lit(factor) * F.greatest(F.col("_md"), F.lit(floor_m))
    return d.join(spread, "PopID").withColumn("_drop", F.col("_d") > limit).select(*POSITION_KEYS, "_drop")


def trim_positions(points: DataFrame, factor: float = TRIM_FACTOR,
                   floor_m: float = TRIM_FLOOR_M) -> tuple[DataFrame, DataFrame]:
    """``(kept positions, per-site drop rounds)`` after trimming to a fixed point.

    Every round but the last removes a position, so the loop ends.
    """
    spark = points.sparkSession
    checkpoint_root(spark)
    kept = points.select(*POSITION_KEYS).checkpoint()
    active = kept.select("PopID").distinct()
    rounds = spark.createDataFrame([], "PopID string, _rounds int")
    for _ in count():
        work = kept.join(active, "PopID", "left_semi")
        flagged = trim_round(work, factor, floor_m).checkpoint()
        dropping = flagged.where("_drop").select("PopID").distinct().checkpoint()
        if dropping.isEmpty():
            break
        rounds = rounds.unionByName(dropping.withColumn("_rounds", F.lit(1)))
        kept_other = kept.join(active, "PopID", "left_anti")
        kept = kept_other.unionByName(flagged.where(~F.col("_drop")).select(*POSITION_KEYS)).checkpoint()
        active = dropping
    drop_rounds = rounds.groupBy("PopID").agg(F.sum("_rounds").cast("int").alias("_drop_rounds"))
    return kept, drop_rounds


def trimmed_site_extent(brood: DataFrame, box_location: DataFrame, pop_codes: DataFrame,
                        factor: float = TRIM_FACTOR, floor_m: float = TRIM_FLOOR_M) -> DataFrame:
    """Per site: kept and dropped positions, rounds run, the trimmed box and its uncertainty."""
    points = site_points(brood, box_location).select(*POSITION_KEYS)
    kept, drop_rounds = trim_positions(points, factor, floor_m)
    totals = points.groupBy("PopID").agg(F.count(F.lit(1)).alias("_total"))
    kept_n = kept.groupBy("PopID").agg(F.count(F.lit(1)).alias("kept"))
    box = computed_extent(kept)
    unc = uncertainty_of_extent(box, pop_codes)
    return (totals.join(kept_n, "PopID", "left").join(drop_rounds, "PopID", "left").join(box, "PopID", "left")
            .join(unc, "PopID", "left")
            .select("PopID", F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"),
                    (F.col("_total") - F.coalesce("kept", F.lit(0))).cast("bigint").alias("dropped"),
                    (F.coalesce("_drop_rounds", F.lit(0)) + 1).cast("int").alias("iterations"),
                    "minLat", "maxLat", "minLon", "maxLon", "coordinateUncertaintyInMeters"))
