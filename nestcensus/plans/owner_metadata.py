"""One metadata document per data custodian: sites and species in words, bounds, dates and taxa."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from nestcensus.functions import plain_decimal_text
from nestcensus.functions.geo import round_coordinate
from nestcensus.operators.broods import current_broods
from nestcensus.operators.coverage import BOUND_COLUMNS, classification_xml, taxonomic_coverage, xml_element
from nestcensus.operators.events import ARCHIVE_BROOD_COLUMNS, EVENT_GROUPS_CTES, box_facts
from nestcensus.operators.taxonomy import taxon_candidates
from nestcensus.plans.metadata import MetadataValidationError, validate_coverage_document
from nestcensus.session import stored
from nestcensus.sources.tables import Tables

OWNER_COLUMNS = ["owner", "site_count", "geographicDescription", *BOUND_COLUMNS, "beginDate", "endDate", "species_count",
                 "generalTaxonomicCoverage"]
NO_OWNER = "__unassigned__"


def in_words(items: Column) -> Column:
    """A list as 'A', 'A and B' or 'A, B and C'."""
    first = F.array_join(F.slice(items, 1, F.greatest(F.size(items) - 1, F.lit(1))), ", ")
    return F.when(F.size(items) > 1, F.concat(first, F.lit(" and "), F.element_at(items, -1))).otherwise(first)


def describe_owners(t: Tables) -> DataFrame:
    """One row per custodian of a registered site with current broods, with the classifications of its taxa (``taxa``).

    Lists hold one entry per registered site or species code, so they are as small as those lookups.
    """
    facts = stored(box_facts(current_broods(t.brood, ARCHIVE_BROOD_COLUMNS)).groupBy("PopID", "Species").agg(
        F.sum("n").alias("n"), F.min("minLD").alias("minLD"), F.max("maxLD").alias("maxLD")), "site_species")
    sites = stored(t.pop_codes.select(
        F.col("Owner").alias("owner"), "PopID", "PopName", "Country", round_coordinate(F.col("Latitude")).alias("lat"),
        round_coordinate(F.col("Longitude")).alias("lon")).join(facts, "PopID", "left_semi"), "owner_sites")
    places = sites.groupBy("owner").agg(
        F.count("*").alias("site_count"), F.sort_array(F.collect_set("Country")).alias("_countries"),
        F.sort_array(F.collect_list("PopName")).alias("_names"), F.min("lon").alias(BOUND_COLUMNS[0]), F.max("lon").alias(BOUND_COLUMNS[1]),
        F.max("lat").alias(BOUND_COLUMNS[2]), F.min("lat").alias(BOUND_COLUMNS[3]))
    counted = facts.where("n > 0").join(sites.select("PopID", "owner"), "PopID")
    dates = counted.groupBy("owner").agg(F.min("minLD").alias("beginDate"), F.max("maxLD").alias("endDate"))
    named = taxon_candidates(t.species_codes, t.backbone).withColumn("species", F.coalesce("species", "canonicalname"))
    records = taxonomic_coverage(named, "SpeciesID").select("SpeciesID", F.struct("taxonRankValue", "taxonId", classification_xml()).alias("_taxon"))
    taxa = counted.select("owner", F.col("Species").alias("SpeciesID")).distinct().join(records, "SpeciesID").groupBy("owner").agg(
        F.count_distinct("SpeciesID").alias("species_count"), F.sort_array(F.collect_set("_taxon"))["xml"].alias("taxa"))
    out = places
    for part in (dates, taxa):
        part = part.withColumnRenamed("owner", "_owner")
        out = out.join(part, out["owner"].eqNullSafe(part["_owner"]), "left").drop("_owner")
    out = out.withColumn("species_count", F.coalesce("species_count", F.lit(0).cast("long")))
    sites_text = F.when(F.col("site_count") == 1, F.lit("1 study site")).otherwise(F.concat(F.col("site_count").cast("string"), F.lit(" study sites")))
    return out.withColumns({
        "geographicDescription": F.concat(sites_text, F.lit(" across "), in_words(F.col("_countries")), F.lit(", namely "),
                                          in_words(F.col("_names")), F.lit(".")),
        "generalTaxonomicCoverage": F.concat(F.lit("Data is collected for "), F.col("species_count").cast("string"),
                                             F.lit(" hole-nesting bird species."))}).select(*OWNER_COLUMNS, "taxa")


def document_column() -> Column:
    """The coverage document of a row of ``describe_owners``; dates, and bounds of which any isn't known, are left out."""
    whole = lambda tag, *parts: F.concat(F.lit(f"<{tag}>"), *parts, F.lit(f"</{tag}>"))
    bounds = whole("boundingCoordinates", *(xml_element(c, plain_decimal_text(F.col(c))) for c in BOUND_COLUMNS))
    dates = whole("temporalCoverage", whole("rangeOfDates", *(
        whole(c, xml_element("calendarDate", F.col(c).cast("string"))) for c in ("beginDate", "endDate"))))
    return whole("coverage",
                 whole("geographicCoverage", xml_element("geographicDescription", F.col("geographicDescription")),
                       F.when(F.col(BOUND_COLUMNS[0]).isNotNull() & F.col(BOUND_COLUMNS[2]).isNotNull(), bounds).otherwise("")),
                 F.when(F.coalesce("beginDate", "endDate").isNotNull(), dates).otherwise(""),
                 whole("taxonomicCoverage", xml_element("generalTaxonomicCoverage", F.col("generalTaxonomicCoverage")),
                       F.coalesce(F.array_join("taxa", ""), F.lit(""))))


@F.udf(StringType())
def validation_error(document):
    """Why a document isn't valid, or null; called once per custodian."""
    try:
        validate_coverage_document(document, partial=True)
    except MetadataValidationError as error:
        return str(error)


def write_owner_documents(described: DataFrame, directory: str) -> None:
    """Validate the document of every custodian, then write each as a file of its own folder ``owner_folder=<owner>``."""
    documents = stored(described.select(F.coalesce("owner", F.lit(NO_OWNER)).alias("owner_folder"), document_column().alias("value")), "owner_documents")
    wrong = documents.withColumn("error", validation_error("value")).where(F.col("error").isNotNull()).select("owner_folder", "error").first()
    if wrong:
        raise MetadataValidationError(f"{wrong['owner_folder']}: {wrong['error']}")
    documents.repartition("owner_folder").write.partitionBy("owner_folder").text(directory)


def metadata_by_owner(t: Tables, directory: str) -> DataFrame:
    """Describe every custodian's dataset and write its document below ``directory``."""
    described = stored(describe_owners(t), "owner_descriptions")
    write_owner_documents(described, directory)
    return described.select(*OWNER_COLUMNS)


def _metadata_sql() -> str:
    words = lambda x: (f"CASE WHEN len({x}) > 1 THEN array_to_string({x}[:-2], ', ') || ' and ' || {x}[-1] ELSE coalesce({x}[1], '') END")
    rounded = lambda x: f"round({x} * 100000) / 100000"
    return (
        f"WITH {EVENT_GROUPS_CTES}, s AS (SELECT * FROM pop_codes WHERE PopID IN (SELECT PopID FROM cur)), "
        "p AS (SELECT Owner, count(*) AS site_count, list_sort(list(DISTINCT Country) FILTER (Country IS NOT NULL)) AS c, "
        f"list_sort(list(PopName) FILTER (PopName IS NOT NULL)) AS m, min({rounded('Longitude')}) AS w, max({rounded('Longitude')}) AS e, "
        f"max({rounded('Latitude')}) AS n, min({rounded('Latitude')}) AS s FROM s GROUP BY Owner), "
        "t AS (SELECT DISTINCT k.Species FROM species_codes k JOIN backbone b ON b.canonicalname = k.BinomialName "
        "WHERE b.status = 'ACCEPTED' AND b.matchtype = 'EXACT'), "
        "o AS (SELECT Owner, min(minLD) AS b, max(maxLD) AS e, count(DISTINCT CASE WHEN g.Species IN (SELECT Species FROM t) THEN g.Species END) AS k "
        "FROM g JOIN s USING (PopID) GROUP BY Owner) "
        "SELECT p.Owner AS owner, site_count, site_count || CASE WHEN site_count = 1 THEN ' study site' ELSE ' study sites' END || ' across ' || "
        f"{words('c')} || ', namely ' || {words('m')} || '.' AS geographicDescription, w AS westBoundingCoordinate, p.e AS eastBoundingCoordinate, "
        "n AS northBoundingCoordinate, s AS southBoundingCoordinate, o.b AS beginDate, o.e AS endDate, coalesce(k, 0) AS species_count, "
        "'Data is collected for ' || coalesce(k, 0) || ' hole-nesting bird species.' AS generalTaxonomicCoverage "
        "FROM p LEFT JOIN o ON p.Owner IS NOT DISTINCT FROM o.Owner")


METADATA_BY_OWNER_SQL = _metadata_sql()
