"""Coverage of the dataset for its metadata: where, when and which taxa."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestcensus.functions import plain_decimal_text

GBIF_PROVIDER = "https://www.gbif.org/"
TAXON_RANK_NAME = "Species"
BOUND_COLUMNS = ["westBoundingCoordinate", "eastBoundingCoordinate", "northBoundingCoordinate",
                 "southBoundingCoordinate"]


def geographic_coverage(location_info: DataFrame) -> DataFrame:
    """Bounds over the rounded site centres of the archive's sites; exactly one row."""
    return location_info.agg(
        F.min("decimalLongitude").alias("westBoundingCoordinate"),
        F.max("decimalLongitude").alias("eastBoundingCoordinate"),
        F.max("decimalLatitude").alias("northBoundingCoordinate"),
        F.min("decimalLatitude").alias("southBoundingCoordinate"))


def temporal_coverage(event_info: DataFrame) -> DataFrame:
    """First and last lay date over all events; exactly one row."""
    return event_info.agg(F.min("minLD").alias("beginDate"), F.max("maxLD").alias("endDate"))


def taxonomic_coverage(taxa: DataFrame, *keys: str) -> DataFrame:
    """One classification record per matched taxon (a table with the backbone ``species``), after the given ``keys``."""
    return taxa.select(*keys, F.lit(TAXON_RANK_NAME).alias("taxonRankName"), F.col("species").alias("taxonRankValue"),
                       F.col("vernacularName").alias("commonName"), F.col("specieskey").alias("taxonId"),
                       F.lit(GBIF_PROVIDER).alias("provider"), "scientificName")


def with_bound_texts(bounds: DataFrame) -> DataFrame:
    """Add the four bounds as plain decimal text (at most 5 decimals, no exponent)."""
    names = {"westBoundingCoordinate": "west_text", "eastBoundingCoordinate": "east_text",
             "northBoundingCoordinate": "north_text", "southBoundingCoordinate": "south_text"}
    return bounds.withColumns({t: plain_decimal_text(F.col(c)) for c, t in names.items()})


def xml_text(c: Column) -> Column:
    """Escape text for an XML element or attribute."""
    out = F.regexp_replace(c.cast("string"), "&", "&amp;")
    for raw, esc in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")):
        out = F.regexp_replace(out, raw, esc)
    return out


def xml_element(name: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit(f"<{name}>"), xml_text(value), F.lit(f"</{name}>"))).otherwise(F.lit(""))


def classification_xml() -> Column:
    """The element of a row of ``taxonomic_coverage``, named ``xml``."""
    key = F.concat(F.lit('<taxonId provider="'), xml_text(F.col("provider")), F.lit('">'), F.col("taxonId").cast("string"), F.lit("</taxonId>"))
    return F.concat(
        F.lit("<taxonomicClassification>"), xml_element("taxonRankName", F.col("taxonRankName")),
        xml_element("taxonRankValue", F.col("taxonRankValue")), xml_element("commonName", F.col("commonName")),
        F.coalesce(key, F.lit("")), F.lit("</taxonomicClassification>")).alias("xml")


def coverage_xml(bounds_texts: DataFrame, temporal: DataFrame, taxa: DataFrame, sites: DataFrame) -> DataFrame:
    """The ``<coverage>`` element as text, with geographic, temporal and taxonomic parts.

    Taxa and the registered sites are listed by name; both lists are lookup-sized
    aggregates, one element per matched taxon or site. Each input is a one-row (or lookup-sized) table, so the joins below
    are on a constant key between single rows.
    """
    # The document needs a rank value for every taxon; a match without a species-level
    # name is listed under its matched canonical name.
    named = taxa.withColumn("species", F.coalesce(F.col("species"), F.col("canonicalname")))
    tx = taxonomic_coverage(named).select(F.struct(
        F.coalesce("taxonRankValue", F.lit("")).alias("k"), F.coalesce(F.col("taxonId"), F.lit(0)).alias("k2"),
        classification_xml().alias("x")).alias("t")).agg(
        F.concat_ws("", F.transform(F.sort_array(F.collect_list("t")), lambda s: s["x"])).alias("_taxa"),
        F.count(F.lit(1)).alias("taxon_count"))
    places = sites.agg(F.concat_ws(", ", F.sort_array(F.collect_set("verbatimLocality"))).alias("_sites"))
    one = F.lit(1)
    geo = F.concat(
        F.lit("<geographicCoverage>"), xml_element("geographicDescription", F.concat(F.lit("Study sites: "), F.col("_sites"))),
        F.lit("<boundingCoordinates>"),
        xml_element("westBoundingCoordinate", F.col("west_text")), xml_element("eastBoundingCoordinate", F.col("east_text")),
        xml_element("northBoundingCoordinate", F.col("north_text")), xml_element("southBoundingCoordinate", F.col("south_text")),
        F.lit("</boundingCoordinates></geographicCoverage>"))
    tmp = F.concat(
        F.lit("<temporalCoverage><rangeOfDates><beginDate>"), xml_element("calendarDate", F.col("beginDate").cast("string")),
        F.lit("</beginDate><endDate>"), xml_element("calendarDate", F.col("endDate").cast("string")),
        F.lit("</endDate></rangeOfDates></temporalCoverage>"))
    joined = (bounds_texts.withColumn("_k", one).join(temporal.withColumn("_k", one), "_k")
              .join(tx.withColumn("_k", one), "_k").join(places.withColumn("_k", one), "_k"))
    general = xml_element("generalTaxonomicCoverage", F.concat(F.lit("Breeding birds; number of taxa: "), F.col("taxon_count").cast("string")))
    return joined.select(
        F.concat(F.lit("<coverage>"), geo, tmp, F.lit("<taxonomicCoverage>"), general, F.col("_taxa"),
                 F.lit("</taxonomicCoverage></coverage>")).alias("coverage_xml"),
        "taxon_count", *BOUND_COLUMNS, "beginDate", "endDate")


def _coverage_sql():
    from nestcensus.operators.events import EVENT_GROUPS_CTES
    from nestcensus.operators.spatial import LOCATION_INFORMATION_SQL
    from nestcensus.operators.sqltext import CURRENT_BROODS_CTE, FIRST_CLUTCHES_CTE
    geo = (f"SELECT min(decimalLongitude) AS westBoundingCoordinate, max(decimalLongitude) AS eastBoundingCoordinate, "
           f"max(decimalLatitude) AS northBoundingCoordinate, min(decimalLatitude) AS southBoundingCoordinate "
           f"FROM ({LOCATION_INFORMATION_SQL})")
    tmp = f"WITH {EVENT_GROUPS_CTES} SELECT min(minLD) AS beginDate, max(maxLD) AS endDate FROM g"
    tax = (f"WITH {CURRENT_BROODS_CTE}, {FIRST_CLUTCHES_CTE}, obs AS (SELECT DISTINCT Species FROM fc) "
           "SELECT 'Species' AS taxonRankName, b.species AS taxonRankValue, s.CommonName AS commonName, "
           "b.specieskey AS taxonId, 'https://www.gbif.org/' AS provider, b.scientificname AS scientificName "
           "FROM obs o JOIN species_codes s ON o.Species = s.Species JOIN backbone b ON b.canonicalname = s.BinomialName "
           "WHERE b.status = 'ACCEPTED' AND b.matchtype = 'EXACT'")
    return geo, tmp, tax


GEOGRAPHIC_COVERAGE_SQL, TEMPORAL_COVERAGE_SQL, TAXONOMIC_COVERAGE_SQL = _coverage_sql()


def _metadata_sql() -> str:
    from nestcensus.operators.archive import EVENT_CORE_SQL, OCCURRENCE_EXTENSION_SQL
    from nestcensus.operators.events import BREEDING_PAIRS_SQL
    from nestcensus.operators.spatial import LOCATION_INFORMATION_SQL

    def text(c: str) -> str:
        return (f"CASE WHEN {c} IS NOT NULL THEN regexp_replace(regexp_replace(regexp_replace(CAST(CAST({c} AS DECIMAL(18,5)) "
                f"AS VARCHAR), '(\\.[0-9]*?)0+$', '\\1'), '\\.$', ''), '^-0$', '0') END")
    return (
        f"WITH geo AS ({GEOGRAPHIC_COVERAGE_SQL}), tmp AS ({TEMPORAL_COVERAGE_SQL}), "
        f"sites AS (SELECT count(PopID) AS site_count FROM ({LOCATION_INFORMATION_SQL})), "
        f"taxa AS (SELECT count(*) AS taxon_count FROM ({TAXONOMIC_COVERAGE_SQL})), "
        f"ev AS (SELECT count(*) AS event_count FROM ({EVENT_CORE_SQL})), "
        f"oc AS (SELECT count(*) AS occurrence_count FROM ({OCCURRENCE_EXTENSION_SQL})), "
        f"bp AS (SELECT CAST(sum(n) AS BIGINT) AS total_pairs FROM ({BREEDING_PAIRS_SQL})) "
        "SELECT westBoundingCoordinate, eastBoundingCoordinate, northBoundingCoordinate, southBoundingCoordinate, "
        f"{text('westBoundingCoordinate')} AS west_text, {text('eastBoundingCoordinate')} AS east_text, "
        f"{text('northBoundingCoordinate')} AS north_text, {text('southBoundingCoordinate')} AS south_text, "
        "beginDate, endDate, site_count, taxon_count, event_count, occurrence_count, total_pairs "
        "FROM geo, tmp, sites, taxa, ev, oc, bp"
    )


DATASET_COVERAGE_METADATA_SQL = _metadata_sql()
