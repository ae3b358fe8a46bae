"""The metadata job: coverage of a published archive, read from its side tables."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestcensus.operators.coverage import BOUND_COLUMNS, coverage_xml, geographic_coverage, with_bound_texts
from nestcensus.operators.events import event_groups
from nestcensus.sources.archive_io import read_event, read_occurrence, read_side_tables, write_text_document
from nestcensus.sources.tables import Tables

COVERAGE_COLUMNS = [*BOUND_COLUMNS, "west_text", "east_text", "north_text", "south_text", "beginDate", "endDate",
                    "site_count", "taxon_count", "event_count", "occurrence_count", "total_pairs"]

_DECIMAL = re.compile(r"^-?\d+(\.\d{1,5})?$")
_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


class MetadataValidationError(ValueError):
    """The coverage document does not follow its schema."""


def taxa_with_rank_value(taxon_information: DataFrame, backbone: DataFrame) -> DataFrame:
    """The taxon side table with each match's backbone ``species`` (its rank value)."""
    b = backbone.select("canonicalname", F.col("scientificname").alias("scientificName"), "specieskey", "species",
                        "status", "matchtype").where((F.col("status") == "ACCEPTED") & (F.col("matchtype") == "EXACT"))
    keys = ["canonicalname", "scientificName", "specieskey"]
    return taxon_information.join(b.drop("status", "matchtype").dropDuplicates(keys), keys, "left")


def validate_coverage_document(xml_text: str, partial: bool = False) -> None:
    """Check the coverage element against its schema: order, presence and value types.

    A ``partial`` document may lack the dates or all bounds, where none are known.
    """
    try:
        root = ET.fromstring(xml_text)
    except ET.ParseError as err:
        raise MetadataValidationError(f"not well-formed: {err}") from err
    parts = ["geographicCoverage", "temporalCoverage", "taxonomicCoverage"]
    undated = partial and root.find("temporalCoverage") is None
    if root.tag != "coverage" or [c.tag for c in root] != [p for p in parts if not (undated and p == "temporalCoverage")]:
        raise MetadataValidationError("coverage must hold geographic, temporal and taxonomic parts in that order")
    for first in ("geographicCoverage/geographicDescription", "taxonomicCoverage/generalTaxonomicCoverage"):
        part = root.find(first.split("/")[0])
        if not len(part) or part[0].tag != first.split("/")[1] or not (part[0].text or "").strip():
            raise MetadataValidationError(f"{first} missing, empty or not first")
    box = root.find("geographicCoverage/boundingCoordinates")
    unplaced, values = partial and box is None, {}
    for tag, lo, hi in () if unplaced else (("westBoundingCoordinate", -180, 180), ("eastBoundingCoordinate", -180, 180),
                        ("northBoundingCoordinate", -90, 90), ("southBoundingCoordinate", -90, 90)):
        el = box.find(tag) if box is not None else None
        if el is None or not _DECIMAL.match(el.text or ""):
            raise MetadataValidationError(f"{tag} missing or not a plain decimal")
        values[tag] = float(el.text)
        if not lo <= values[tag] <= hi:
            raise MetadataValidationError(f"{tag} out of range")
    if not unplaced and values["southBoundingCoordinate"] > values["northBoundingCoordinate"]:
        raise MetadataValidationError("south bound lies north of the north bound")
    dates = [el.text for el in root.iter("calendarDate")]
    if not undated and (len(dates) != 2 or not all(d and _DATE.match(d) for d in dates) or dates[0] > dates[1]):
        raise MetadataValidationError("temporal coverage needs a begin and end date, in order")
    for tc in root.iter("taxonomicClassification"):
        if [c.tag for c in tc][:2] != ["taxonRankName", "taxonRankValue"]:
            raise MetadataValidationError("taxonomic classification needs rank name and value first")
        tid = tc.find("taxonId")
        if tid is not None and not (tid.text or "").isdigit():
            raise MetadataValidationError("taxonId must be a whole number")


def dataset_coverage_metadata(spark: SparkSession, t: Tables, archive_directory: str, prefix: str,
                              output_directory: str) -> DataFrame:
    """One coverage record of a published archive; writes and validates its document.

    Site and taxon facts come from the side tables, counts from the written CSV
    folders, the date range and pair total from one aggregate of the brood feed.
    """
    taxa, sites = read_side_tables(spark, f"{archive_directory.rstrip('/')}/side_tables")
    bounds = with_bound_texts(geographic_coverage(sites))
    groups = event_groups(t.brood).agg(F.min("minLD").alias("beginDate"), F.max("maxLD").alias("endDate"),
                                      F.sum("n").cast("bigint").alias("total_pairs"))
    site_count = sites.agg(F.count("PopID").alias("site_count"))
    events = read_event(spark, f"{archive_directory.rstrip('/')}/{prefix}_event").agg(F.count(F.lit(1)).alias("event_count"))
    occ = read_occurrence(spark, f"{archive_directory.rstrip('/')}/{prefix}_occurrence").agg(
        F.count(F.lit(1)).alias("occurrence_count"))
    rank_taxa = taxa_with_rank_value(taxa, t.backbone)
    doc = coverage_xml(bounds, groups.select("beginDate", "endDate"), rank_taxa, sites)
    one = F.lit(1)
    record = (bounds.withColumn("_k", one)
              .join(groups.withColumn("_k", one), "_k").join(site_count.withColumn("_k", one), "_k")
              .join(events.withColumn("_k", one), "_k").join(occ.withColumn("_k", one), "_k")
              .join(doc.select("coverage_xml", "taxon_count").withColumn("_k", one), "_k"))
    row = record.first()
    validate_coverage_document(row["coverage_xml"])
    write_text_document(spark, row["coverage_xml"], f"{output_directory.rstrip('/')}/coverage.xml")
    return spark.createDataFrame([tuple(row[c] for c in COVERAGE_COLUMNS)], record.select(*COVERAGE_COLUMNS).schema)
