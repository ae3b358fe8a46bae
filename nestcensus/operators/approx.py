"""Bounded-memory summaries for very large feeds: sketches and per-site samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestcensus.functions import day_of_year, strict_date
from nestcensus.operators.broods import first_clutches
from nestcensus.operators.events import GROUP_KEYS
from nestcensus.operators.spatial import BOX_COLUMNS, POSITION_KEYS, computed_extent, site_points

# Two to this power are the buckets of a group's distinct-count sketch.
SKETCH_BITS = 13
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000
SAMPLE_SIZE = 200
SAMPLE_SALT_BUCKETS = 64


def approx_sample_size(brood: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct boxes (null counting once) with a first clutch, per group.

    A HyperLogLog sketch per group, exact while it holds few boxes, merges map-side, so no group's box list is
    ever gathered in one place.
    """
    fc = first_clutches(brood, ["PopID", "BreedingSeason", "Species", "LocationID"])
    return fc.groupBy(*GROUP_KEYS).agg(
        (F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("LocationID", bits)), F.lit(0)) + F.max(F.col("LocationID").isNull().cast("int")))
        .cast("bigint").alias("approx_sample_size"))


def approx_lay_day_quantiles(brood: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """10th, 50th and 90th percentile observed lay day per group, from a quantile sketch."""
    fc = first_clutches(brood, ["PopID", "BreedingSeason", "Species", "LayDate_observed"])
    days = fc.select(*GROUP_KEYS, day_of_year(strict_date("LayDate_observed")).alias("doy")).where(
        F.col("doy").isNotNull())
    q = days.groupBy(*GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("n_dates"),
        F.percentile_approx("doy", [0.1, 0.5, 0.9], accuracy).alias("_q"))
    return q.select(*GROUP_KEYS, "n_dates", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("p10", "p50", "p90"))])


def sample_per_site(points: DataFrame, k: int = SAMPLE_SIZE, seed: int = 7,
                    salt_buckets: int = SAMPLE_SALT_BUCKETS) -> DataFrame:
    """``min(N, k)`` rows per PopID chosen uniformly without replacement, reproducibly.

    Each row gets a pseudo-random key from a seeded hash; the sample is the k
    smallest keys of its site. The k smallest are first taken within
    (site, salt bucket) and then among those candidates, so a site holding a third
    of all rows is split over ``salt_buckets`` tasks and no task sees more than
    ``k * salt_buckets`` rows of one site.
    """
    keyed = points.withColumn("_key", F.xxhash64(F.lit(seed), *[F.col(c) for c in POSITION_KEYS]))
    keyed = keyed.withColumn("_salt", F.pmod(F.xxhash64(F.lit(seed + 1), *[F.col(c) for c in POSITION_KEYS]),
                                             F.lit(salt_buckets)))
    order = [F.col("_key")] + [F.asc_nulls_last(c) for c in POSITION_KEYS]
    local = keyed.withColumn("_r", F.row_number().over(Window.partitionBy("PopID", "_salt").orderBy(*order))).where(
        F.col("_r") <= k)
    top = local.withColumn("_r", F.row_number().over(Window.partitionBy("PopID").orderBy(*order))).where(F.col("_r") <= k)
    return top.drop("_key", "_salt", "_r")


def sampled_site_points(brood: DataFrame, box_location: DataFrame, k: int = SAMPLE_SIZE, seed: int = 7) -> DataFrame:
    """At most ``k`` occupied positions per site, with bounds over all the site's positions."""
    points = site_points(brood, box_location)
    sample = sample_per_site(points.select(*POSITION_KEYS), k, seed)
    bounds = computed_extent(points.select(*POSITION_KEYS))
    return sample.join(bounds, "PopID").select(*POSITION_KEYS, *BOX_COLUMNS)
