"""Which taxa were observed and what the name-match candidates say about them.

Species codes map to binomial names through ``species_codes``; names map to taxa
through the name-match candidates in ``backbone``. Only accepted exact matches are
used. Both lookups have one row per code or candidate, so everything here after the
first-clutch scan runs on tables the size of the lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestcensus.functions import specific_epithet, squash_name
from nestcensus.operators.broods import first_clutches
from nestcensus.operators.events import breeding_pairs
from nestcensus.operators.sqltext import CURRENT_BROODS_CTE, FIRST_CLUTCHES_CTE

TAXON_COLUMNS = ["SpeciesID", "canonicalname", "scientificName", "kingdom", "phylum", "class", "order", "family",
                 "genus", "specieskey", "genericName", "specificEpithet", "taxonRank", "taxonomicStatus",
                 "vernacularName"]
TAXON_RANK = "species"


def observed_codes(brood: DataFrame) -> DataFrame:
    """Distinct species codes of current first clutches (null once)."""
    return first_clutches(brood, ["Species"]).select(F.col("Species").alias("SpeciesID")).distinct()


def observed_taxa(brood: DataFrame, species_codes: DataFrame) -> DataFrame:
    """Observed codes with their binomial and common names, null when unknown."""
    names = species_codes.select(F.col("Species").alias("SpeciesID"), "BinomialName", "CommonName")
    return observed_codes(brood).join(names, "SpeciesID", "left")


def accepted_exact(backbone: DataFrame) -> DataFrame:
    """Candidates usable for publication: status ACCEPTED and match type EXACT."""
    return backbone.where((F.col("status") == "ACCEPTED") & (F.col("matchtype") == "EXACT"))


def taxon_candidates(species_codes: DataFrame, backbone: DataFrame) -> DataFrame:
    """Every species code with its accepted exact candidates and derived terms.

    ``i`` numbers a code's candidates from 1 by specieskey, then scientificname
    (nulls last); the occurrence of candidate ``i`` is ``<eventID>_<i>``. Numbering
    here, on the lookup, keeps the window off the large event side.
    """
    names = species_codes.select(F.col("Species").alias("SpeciesID"), "BinomialName",
                                 F.col("CommonName").alias("vernacularName"))
    cands = accepted_exact(backbone)
    joined = cands.join(names, cands["canonicalname"] == names["BinomialName"])
    w = Window.partitionBy("SpeciesID").orderBy(F.asc_nulls_last("specieskey"), F.asc_nulls_last("scientificname"))
    return joined.select(
        "SpeciesID", "canonicalname", F.col("scientificname").alias("scientificName"), "kingdom", "phylum",
        "class", "order", "family", "genus", "specieskey", F.col("genus").alias("genericName"),
        specific_epithet(F.col("canonicalname")).alias("specificEpithet"), F.lit(TAXON_RANK).alias("taxonRank"),
        F.lower("status").alias("taxonomicStatus"), "vernacularName", "species",
        F.row_number().over(w).alias("i"))


def taxon_information(brood: DataFrame, species_codes: DataFrame, backbone: DataFrame) -> DataFrame:
    """Accepted exact matches of the observed codes, the taxon side table."""
    cands = taxon_candidates(species_codes, backbone)
    return cands.join(observed_codes(brood), "SpeciesID", "left_semi").select(*TAXON_COLUMNS)


def unmatched_taxa_report(brood: DataFrame, species_codes: DataFrame, backbone: DataFrame) -> DataFrame:
    """Observed codes with no taxonomy: why, how many candidates, pairs and events."""
    names = species_codes.select(F.col("Species").alias("SpeciesID"), "BinomialName", F.lit(True).alias("_known"))
    any_status = backbone.groupBy(F.col("canonicalname").alias("BinomialName")).agg(F.count(F.lit(1)).alias("candidates"))
    accepted = (accepted_exact(backbone).select(F.col("canonicalname").alias("BinomialName")).distinct()
                .withColumn("_accepted", F.lit(True)))
    pairs = breeding_pairs(brood).groupBy(F.col("Species").alias("SpeciesID")).agg(
        F.sum("n").cast("bigint").alias("pairs"), F.count(F.lit(1)).alias("events"))
    report = (pairs.join(names, "SpeciesID", "left")
              .join(any_status, "BinomialName", "left")
              .join(accepted, "BinomialName", "left"))
    reason = (F.when(F.col("SpeciesID").isNull(), "null_code")
              .when(F.col("_known").isNull(), "unknown_code")
              .when(F.col("_accepted").isNull(), "no_accepted_exact_match"))
    return report.select("SpeciesID", "BinomialName", reason.alias("reason"),
                         F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
                         "pairs", "events").where(F.col("reason").isNotNull())


def taxon_fanout_report(brood: DataFrame, species_codes: DataFrame, backbone: DataFrame) -> DataFrame:
    """Codes with several accepted exact candidates, whose counts the occurrences repeat."""
    fan = taxon_information(brood, species_codes, backbone).groupBy("SpeciesID").agg(
        F.count(F.lit(1)).alias("matches"), F.sort_array(F.collect_list("scientificName")).alias("scientific_names")
    ).where(F.col("matches") > 1)
    pairs = breeding_pairs(brood).groupBy(F.col("Species").alias("SpeciesID")).agg(F.sum("n").cast("bigint").alias("pairs"))
    return fan.join(pairs, "SpeciesID", "left").select(
        "SpeciesID", "matches", "scientific_names", "pairs", (F.col("pairs") * (F.col("matches") - 1)).alias("repeated_pairs"))


def name_match_review(brood: DataFrame, species_codes: DataFrame, backbone: DataFrame) -> DataFrame:
    """Each observed name with every candidate agreeing up to case and spacing."""
    names = observed_taxa(brood, species_codes).where(F.col("BinomialName").isNotNull()).select(
        "SpeciesID", "BinomialName", squash_name(F.col("BinomialName")).alias("_key"))
    cands = backbone.select("canonicalname", "scientificname", "status", "matchtype", "usagekey",
                            squash_name(F.col("canonicalname")).alias("_key"))
    joined = names.join(cands, "_key", "left")
    exact = F.coalesce(F.col("canonicalname") == F.col("BinomialName"), F.lit(False))
    used = exact & F.coalesce((F.col("status") == "ACCEPTED") & (F.col("matchtype") == "EXACT"), F.lit(False))
    return joined.select("SpeciesID", "BinomialName", "canonicalname", "scientificname", "status", "matchtype",
                         "usagekey", exact.alias("exact_name"), used.alias("used"))


# Reference SQL (DuckDB).
_OBS_CTE = (f"{CURRENT_BROODS_CTE}, {FIRST_CLUTCHES_CTE}, "
            "obs AS (SELECT DISTINCT Species AS SpeciesID FROM fc), "
            "taxa AS (SELECT o.SpeciesID, s.BinomialName, s.CommonName FROM obs o "
            "LEFT JOIN species_codes s ON o.SpeciesID = s.Species)")
_TAXON_CTE = (f"{_OBS_CTE}, "
              "ti AS (SELECT t.SpeciesID, b.canonicalname, b.scientificname AS scientificName, b.kingdom, b.phylum, "
              "b.\"class\", b.\"order\", b.family, b.genus, b.specieskey, b.genus AS genericName, "
              "nullif(regexp_extract(b.canonicalname, '^[^\\p{L}\\p{N}]*[\\p{L}\\p{N}]+[^\\p{L}\\p{N}]+([\\p{L}\\p{N}]+)', 1), '') "
              "AS specificEpithet, 'species' AS taxonRank, lower(b.status) AS taxonomicStatus, "
              "t.CommonName AS vernacularName FROM taxa t JOIN backbone b ON b.canonicalname = t.BinomialName "
              "WHERE b.status = 'ACCEPTED' AND b.matchtype = 'EXACT')")
_PAIRS_CTE = "bp AS (SELECT PopID, BreedingSeason, Species, count(*) AS n FROM fc GROUP BY ALL)"

OBSERVED_TAXA_SQL = f"WITH {_OBS_CTE} SELECT * FROM taxa"
TAXON_INFORMATION_SQL = f"WITH {_TAXON_CTE} SELECT * FROM ti"
UNMATCHED_TAXA_REPORT_SQL = (
    f"WITH {_TAXON_CTE}, {_PAIRS_CTE}, "
    "r AS (SELECT t.SpeciesID, t.BinomialName, CASE WHEN t.SpeciesID IS NULL THEN 'null_code' "
    "WHEN NOT EXISTS (SELECT 1 FROM species_codes s WHERE s.Species = t.SpeciesID) THEN 'unknown_code' "
    "WHEN NOT EXISTS (SELECT 1 FROM backbone b WHERE b.canonicalname = t.BinomialName AND b.status = 'ACCEPTED' "
    "AND b.matchtype = 'EXACT') THEN 'no_accepted_exact_match' END AS reason, "
    "(SELECT count(*) FROM backbone b WHERE b.canonicalname = t.BinomialName) AS candidates FROM taxa t "
    "WHERE t.SpeciesID IS NULL OR t.SpeciesID NOT IN (SELECT SpeciesID FROM ti)) "
    "SELECT r.SpeciesID, r.BinomialName, r.reason, CAST(r.candidates AS BIGINT) AS candidates, "
    "CAST((SELECT sum(n) FROM bp WHERE bp.Species IS NOT DISTINCT FROM r.SpeciesID) AS BIGINT) AS pairs, "
    "(SELECT count(*) FROM bp WHERE bp.Species IS NOT DISTINCT FROM r.SpeciesID) AS events FROM r"
)
TAXON_FANOUT_REPORT_SQL = (
    f"WITH {_TAXON_CTE}, {_PAIRS_CTE}, "
    "f AS (SELECT SpeciesID, count(*) AS matches, list_sort(list(scientificName)) AS scientific_names FROM ti "
    "GROUP BY SpeciesID HAVING count(*) > 1), p AS (SELECT Species, sum(n) AS pairs FROM bp GROUP BY Species) "
    "SELECT f.SpeciesID, f.matches, f.scientific_names, CAST(p.pairs AS BIGINT) AS pairs, "
    "CAST(p.pairs * (f.matches - 1) AS BIGINT) AS repeated_pairs FROM f LEFT JOIN p ON f.SpeciesID = p.Species"
)
NAME_MATCH_REVIEW_SQL = (
    f"WITH {_OBS_CTE}, "
    "n AS (SELECT SpeciesID, BinomialName, regexp_replace(lower(trim(BinomialName)), '\\s+', ' ', 'g') AS k "
    "FROM taxa WHERE BinomialName IS NOT NULL), "
    "c AS (SELECT *, regexp_replace(lower(trim(canonicalname)), '\\s+', ' ', 'g') AS k FROM backbone) "
    "SELECT n.SpeciesID, n.BinomialName, c.canonicalname, c.scientificname, c.status, c.matchtype, c.usagekey, "
    "coalesce(c.canonicalname = n.BinomialName, false) AS exact_name, "
    "coalesce(c.canonicalname = n.BinomialName AND c.status = 'ACCEPTED' AND c.matchtype = 'EXACT', false) AS used "
    "FROM n LEFT JOIN c ON n.k = c.k"
)
