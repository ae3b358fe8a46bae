"""Input and output schemas, column orders and archive terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BROOD_DDL = (
    "BroodID string, PopID string, BreedingSeason int, Species string, Plot string, LocationID string, "
    "FemaleID string, MaleID string, ClutchType_observed string, ClutchType_calculated string, "
    "LayDate_observed string, LayDate_min string, LayDate_max string, ClutchSize_observed int, "
    "BroodSize_observed int, NumberFledged_observed int, ExperimentID string, SubmittedAt timestamp_ntz"
)
BOX_LOCATION_DDL = (
    "LocationID string, LocationType string, PopID string, Latitude double, Longitude double, "
    "StartSeason int, EndSeason int, HabitatType string"
)
POP_CODES_DDL = (
    "PopID string, PopName string, Country string, CountryCode string, Latitude double, Longitude double, "
    "Owner string"
)
SPECIES_CODES_DDL = "Species string, BinomialName string, CommonName string, EuringCode string"
BACKBONE_DDL = (
    "canonicalname string, scientificname string, status string, matchtype string, kingdom string, "
    "phylum string, class string, `order` string, family string, genus string, species string, "
    "specieskey bigint, usagekey bigint, rank string, confidence int"
)
EXTENT_OVERRIDES_DDL = "PopID string, minLat double, maxLat double, minLon double, maxLon double"

INPUT_DDL = {
    "brood": BROOD_DDL,
    "box_location": BOX_LOCATION_DDL,
    "pop_codes": POP_CODES_DDL,
    "species_codes": SPECIES_CODES_DDL,
    "backbone": BACKBONE_DDL,
    "extent_overrides": EXTENT_OVERRIDES_DDL,
}

# Columns each job needs from an input; a missing one is an error, extra ones are ignored.
REQUIRED_COLUMNS = {
    "brood": ["BroodID", "PopID", "BreedingSeason", "Species", "LocationID", "ClutchType_calculated",
              "LayDate_observed", "LayDate_min", "LayDate_max", "SubmittedAt"],
    "box_location": ["LocationID", "PopID", "Latitude", "Longitude"],
    "pop_codes": ["PopID", "PopName", "Country", "CountryCode", "Latitude", "Longitude"],
    "species_codes": ["Species", "BinomialName", "CommonName"],
    "backbone": ["canonicalname", "scientificname", "status", "matchtype", "kingdom", "phylum", "class",
                 "order", "family", "genus", "species", "specieskey"],
    "extent_overrides": ["PopID", "minLat", "maxLat", "minLon", "maxLon"],
}

# The 20 Event terms in published order; the descriptor addresses them by index.
EVENT_COLUMNS = [
    "eventID", "samplingProtocol", "sampleSizeValue", "sampleSizeUnit", "eventDate", "startDayOfYear",
    "endDayOfYear", "year", "continent", "country", "countryCode", "decimalLatitude", "decimalLongitude",
    "geodeticDatum", "coordinateUncertaintyInMeters", "verbatimLocality", "type", "language",
    "institutionID", "institutionCode",
]

# The 18 Occurrence terms in published order; index 0 is the link to the event.
OCCURRENCE_COLUMNS = [
    "eventID", "occurrenceID", "organismQuantity", "organismQuantityType", "occurrenceStatus",
    "basisOfRecord", "scientificName", "kingdom", "phylum", "class", "order", "family", "genus",
    "genericName", "specificEpithet", "taxonRank", "vernacularName", "taxonomicStatus",
]

EVENT_DDL = (
    "eventID string, samplingProtocol string, sampleSizeValue bigint, sampleSizeUnit string, eventDate string, "
    "startDayOfYear int, endDayOfYear int, year int, continent string, country string, countryCode string, "
    "decimalLatitude double, decimalLongitude double, geodeticDatum string, "
    "coordinateUncertaintyInMeters bigint, verbatimLocality string, type string, language string, "
    "institutionID string, institutionCode string"
)
OCCURRENCE_DDL = (
    "eventID string, occurrenceID string, organismQuantity bigint, organismQuantityType string, "
    "occurrenceStatus string, basisOfRecord string, scientificName string, kingdom string, phylum string, "
    "class string, `order` string, family string, genus string, genericName string, specificEpithet string, "
    "taxonRank string, vernacularName string, taxonomicStatus string"
)

# Term namespaces: Dublin Core for 'type' and 'language', Darwin Core for the rest.
DC_TERMS = "http://purl.org/dc/elements/1.1/"
DWC_TERMS = "http://rs.tdwg.org/dwc/terms/"
DC_TERM_NAMES = ("type", "language")
EVENT_ROW_TYPE = DWC_TERMS + "Event"
OCCURRENCE_ROW_TYPE = DWC_TERMS + "Occurrence"


def term_iri(column: str) -> str:
    """The term IRI a published column is bound to."""
    return (DC_TERMS if column in DC_TERM_NAMES else DWC_TERMS) + column


def ddl_schema(ddl: str) -> StructType:
    """A StructType from a DDL string."""
    return StructType.fromDDL(ddl)


def require_columns(df: DataFrame, table: str, required: list[str] | None = None) -> DataFrame:
    """Fail early, naming the table, when a required column is absent."""
    needed = required if required is not None else REQUIRED_COLUMNS[table]
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise ValueError(f"{table}: missing required column(s) {missing}")
    return df
