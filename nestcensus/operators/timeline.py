"""The breeding-pair counts through time, as each delivery and correction changed them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestcensus.operators.broods import FIRST, distinct_rows
from nestcensus.operators.events import GROUP_KEYS
from nestcensus.session import stored


def pair_changes(brood: DataFrame) -> DataFrame:
    """``known_from, change``: by how much a group's count changed at an instant, never 0.

    A version of a clutch record holds from its delivery until the next version of the same
    clutch arrives. A version that is a first clutch adds one pair when it arrives and takes
    it away when it is replaced; a correction that leaves the group as it is cancels out.
    """
    versions = distinct_rows(brood, ["BroodID", "SubmittedAt", "ClutchType_calculated", *GROUP_KEYS])
    replaced = F.lead("SubmittedAt").over(Window.partitionBy("BroodID").orderBy("SubmittedAt"))
    steps = F.array(F.struct(F.col("SubmittedAt").alias("known_from"), F.lit(1).alias("change")),
                    F.struct(F.col("_replaced").alias("known_from"), F.lit(-1).alias("change")))
    return (versions.withColumn("_replaced", replaced).where(F.col("ClutchType_calculated") == FIRST)
            .select(*GROUP_KEYS, F.inline(steps)).where(F.col("known_from").isNotNull())
            .groupBy(*GROUP_KEYS, "known_from").agg(F.sum("change").alias("change")).where("change != 0"))


def pairs_as_known_at(brood: DataFrame) -> DataFrame:
    """One row per group and period in which its count of breeding pairs stayed the same, above 0.

    The rows with ``known_from <= t`` and ``known_until`` null or after ``t`` are the breeding
    pairs that the feed gave at the instant ``t``. Sums run within a group's days and over its
    daily totals, so a group with very many deliveries is spread over its days.
    """
    changes = stored(pair_changes(brood), "pair_changes").withColumn("_day", F.to_date("known_from"))
    in_order = Window.partitionBy(*GROUP_KEYS).orderBy("_day")
    days = changes.groupBy(*GROUP_KEYS, "_day").agg(F.sum("change").alias("_total"), F.min("known_from").alias("_first")).select(
        *[F.col(c).alias(f"_{c}") for c in GROUP_KEYS], F.col("_day").alias("_of_day"),
        (F.sum("_total").over(in_order) - F.col("_total")).alias("_before"), F.lead("_first").over(in_order).alias("_next_day"))
    same_day = (F.col("_day") == F.col("_of_day"))
    for key in GROUP_KEYS:
        same_day &= F.col(key).eqNullSafe(F.col(f"_{key}"))
    within_day = Window.partitionBy(*GROUP_KEYS, "_day").orderBy("known_from")
    return changes.join(days, same_day).select(
        *GROUP_KEYS, "known_from",
        F.coalesce(F.lead("known_from").over(within_day), "_next_day").alias("known_until"),
        (F.col("_before") + F.sum("change").over(within_day)).alias("n")).where("n > 0")


# Reference SQL (DuckDB): every instant at which a group may change, with the versions that hold then.
PAIRS_AS_KNOWN_AT_SQL = """
WITH v AS (SELECT BroodID, PopID, BreedingSeason, Species, ClutchType_calculated AS kind, SubmittedAt AS a,
                  lead(SubmittedAt) OVER (PARTITION BY BroodID ORDER BY SubmittedAt) AS b
           FROM (SELECT DISTINCT ON (BroodID, SubmittedAt) * FROM brood)),
f AS (SELECT * FROM v WHERE kind = 'first'),
t AS (SELECT PopID, BreedingSeason, Species, a AS moment FROM f
      UNION SELECT PopID, BreedingSeason, Species, b FROM f WHERE b IS NOT NULL),
c AS (SELECT t.PopID, t.BreedingSeason, t.Species, t.moment, count(f.BroodID) AS n
      FROM t LEFT JOIN f ON t.PopID IS NOT DISTINCT FROM f.PopID AND t.BreedingSeason IS NOT DISTINCT FROM f.BreedingSeason
                        AND t.Species IS NOT DISTINCT FROM f.Species AND f.a <= t.moment AND (f.b IS NULL OR f.b > t.moment)
      GROUP BY ALL),
d AS (SELECT * FROM c QUALIFY n IS DISTINCT FROM lag(n) OVER (PARTITION BY PopID, BreedingSeason, Species ORDER BY moment))
SELECT PopID, BreedingSeason, Species, moment AS known_from, until AS known_until, n
FROM (SELECT *, lead(moment) OVER (PARTITION BY PopID, BreedingSeason, Species ORDER BY moment) AS until FROM d) WHERE n > 0
"""
