"""Breeding success and cross-checks of the pair counts, per site, season and species."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestcensus.functions import event_id
from nestcensus.operators.archive import occurrences_of_groups
from nestcensus.operators.broods import first_clutches
from nestcensus.operators.events import GROUP_KEYS, breeding_pairs
from nestcensus.operators.taxonomy import taxon_candidates

#: Result columns (count, mean) of each measured brood column.
MEASURES = {
    "ClutchSize_observed": ("clutch_size_count", "mean_clutch_size"),
    "BroodSize_observed": ("brood_size_count", "mean_brood_size"),
    "NumberFledged_observed": ("fledged_count", "mean_fledged"),
}


def fledging_summary(brood: DataFrame) -> DataFrame:
    """Mean clutch size, brood size and fledglings of first clutches, each over the records that have it."""
    measured = [x for c, (count, mean) in MEASURES.items() for x in (F.count(c).alias(count), F.avg(c).alias(mean))]
    return first_clutches(brood, [*GROUP_KEYS, *MEASURES]).groupBy(*GROUP_KEYS).agg(F.count(F.lit(1)).alias("n"), *measured)


def pairs_by_female_ring(brood: DataFrame) -> DataFrame:
    """First clutches beside the distinct ringed females that laid them.

    Clutches are first counted per female, which spreads a large group over many keys.
    """
    per_female = first_clutches(brood, [*GROUP_KEYS, "FemaleID"]).groupBy(*GROUP_KEYS, "FemaleID").agg(F.count(F.lit(1)).alias("_n"))
    return per_female.groupBy(*GROUP_KEYS).agg(
        F.sum("_n").alias("n"), F.count("FemaleID").alias("females"),
        F.coalesce(F.sum(F.when(F.col("FemaleID").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("without_ring"))


def archive_row_counts_by_site(brood: DataFrame, species_codes: DataFrame, backbone: DataFrame) -> DataFrame:
    """Events, occurrences and pairs of the archive per site and decade."""
    groups = breeding_pairs(brood).withColumn("eventID", event_id(*map(F.col, GROUP_KEYS)))
    rows = occurrences_of_groups(groups, taxon_candidates(species_codes, backbone))
    first = F.col("i") == 1
    return rows.groupBy("PopID", (F.floor(F.col("BreedingSeason") / 10) * 10).cast("int").alias("decade")).agg(
        F.count_if(first).alias("events"), F.count(F.lit(1)).alias("occurrences"),
        F.sum(F.when(first, F.col("n")).otherwise(0)).alias("pairs"))


# Reference SQL (DuckDB).
_FIRST = ("WITH cur AS (SELECT * FROM brood QUALIFY row_number() OVER (PARTITION BY BroodID ORDER BY SubmittedAt DESC) = 1), "
          "fc AS (SELECT * FROM cur WHERE ClutchType_calculated = 'first') ")
FLEDGING_SUMMARY_SQL = (
    _FIRST + "SELECT PopID, BreedingSeason, Species, count(*) AS n, "
    "count(ClutchSize_observed) AS clutch_size_count, avg(ClutchSize_observed) AS mean_clutch_size, "
    "count(BroodSize_observed) AS brood_size_count, avg(BroodSize_observed) AS mean_brood_size, "
    "count(NumberFledged_observed) AS fledged_count, avg(NumberFledged_observed) AS mean_fledged FROM fc GROUP BY ALL"
)
PAIRS_BY_FEMALE_RING_SQL = (
    _FIRST + "SELECT PopID, BreedingSeason, Species, count(*) AS n, count(DISTINCT FemaleID) AS females, "
    "count(*) FILTER (WHERE FemaleID IS NULL) AS without_ring FROM fc GROUP BY ALL"
)
ARCHIVE_ROW_COUNTS_BY_SITE_SQL = (
    _FIRST + ", bp AS (SELECT PopID, BreedingSeason, Species, count(*) AS n FROM fc GROUP BY ALL), "
    "m AS (SELECT s.Species, count(*) AS taxa FROM species_codes s JOIN backbone b ON b.canonicalname = s.BinomialName "
    "WHERE b.status = 'ACCEPTED' AND b.matchtype = 'EXACT' GROUP BY ALL) "
    "SELECT PopID, CAST(floor(BreedingSeason / 10) * 10 AS INTEGER) AS decade, count(*) AS events, "
    "CAST(sum(coalesce(taxa, 1)) AS BIGINT) AS occurrences, CAST(sum(n) AS BIGINT) AS pairs "
    "FROM bp LEFT JOIN m USING (Species) GROUP BY ALL"
)
