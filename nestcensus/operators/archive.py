"""The two published tables: the Event core and the Occurrence extension.

An event is one (site, season, species) group of current first clutches; its
occurrence rows carry the breeding-pair count once per accepted exact taxon match.
When a code has two accepted matches the count is repeated under ``_1`` and ``_2``,
so summing organismQuantity over the occurrence table then overstates the total;
``taxon_fanout_report`` lists such codes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestcensus.functions import event_id
from nestcensus.operators.broods import current_broods, first_clutches
from nestcensus.operators.events import (ARCHIVE_BROOD_COLUMNS, GROUP_KEYS, box_facts, breeding_pairs, event_groups_of_boxes,
                                         event_information_from_groups)
from nestcensus.operators.spatial import attach_site_geography, box_codes_of, spatial_extent_of_codes
from nestcensus.operators.sqltext import CURRENT_BROODS_CTE, FIRST_CLUTCHES_CTE
from nestcensus.operators.taxonomy import taxon_candidates
from nestcensus.params import DEFAULT_PARAMETERS, ArchiveParameters, sql_literal
from nestcensus.schemas import EVENT_COLUMNS, OCCURRENCE_COLUMNS
from nestcensus.session import checkpoint_root, stored

BASIS_OF_RECORD = "HumanObservation"
OCCURRENCE_STATUS = "present"


@dataclass(frozen=True)
class Archive:
    """The published tables, the two side tables the metadata job reads, and the ``event_groups`` behind them."""

    event: DataFrame
    occurrence: DataFrame
    taxon_information: DataFrame
    location_information: DataFrame
    groups: DataFrame


def event_core_from_groups(groups: DataFrame, pop_codes: DataFrame, uncertainty: DataFrame,
                           params: ArchiveParameters = DEFAULT_PARAMETERS, ordered: bool = False) -> DataFrame:
    """The 20-column Event table from an ``event_groups`` result and site uncertainty."""
    info = event_information_from_groups(groups, params.protocol, params.institution, params.institution_id)
    event = attach_site_geography(info, pop_codes, uncertainty, params.continent)
    if ordered:
        event = event.orderBy(*[F.asc_nulls_last(c) for c in ("PopID", "Species", "year")])
    return event.select(*EVENT_COLUMNS)


def event_core(brood: DataFrame, box_location: DataFrame, pop_codes: DataFrame, overrides: DataFrame | None = None,
               params: ArchiveParameters = DEFAULT_PARAMETERS, ordered: bool = False) -> DataFrame:
    """One Event row per site, season and species with first clutches.

    The events and the boxes in use come from one stored table of box facts.
    """
    facts = stored(box_facts(current_broods(brood, ARCHIVE_BROOD_COLUMNS)), "box_facts")
    unc = spatial_extent_of_codes(box_codes_of(facts), box_location, pop_codes, overrides)
    return event_core_from_groups(event_groups_of_boxes(facts), pop_codes, unc, params, ordered)


def occurrences_of_groups(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each (group, candidate) pair with its number ``i``; a group without one gets ``i`` = 1.

    ``candidates`` has one row per species code and accepted match, a lookup-sized
    table, so the join stays a broadcast of the lookup against the group table.
    """
    cands = candidates.withColumnRenamed("SpeciesID", "_sid")
    joined = pairs.join(cands, pairs["Species"] == cands["_sid"], "left").drop("_sid")
    i = F.coalesce(F.col("i"), F.lit(1))
    return joined.withColumns({"i": i, "occurrenceID": F.concat(F.col("eventID"), F.lit("_"), i.cast("string"))})


def occurrence_extension_from_groups(groups: DataFrame, candidates: DataFrame,
                                     params: ArchiveParameters = DEFAULT_PARAMETERS,
                                     ordered: bool = False) -> DataFrame:
    """The 18-column Occurrence table from per-group pair counts ``n``."""
    pairs = groups.select(*GROUP_KEYS, "n").withColumn(
        "eventID", event_id(F.col("PopID"), F.col("BreedingSeason"), F.col("Species")))
    occ = occurrences_of_groups(pairs, candidates).withColumns({
        "organismQuantity": F.col("n").cast("bigint"),
        "organismQuantityType": F.lit(params.quantity_type),
        "occurrenceStatus": F.lit(OCCURRENCE_STATUS),
        "basisOfRecord": F.lit(BASIS_OF_RECORD),
    })
    if ordered:
        occ = occ.orderBy(*[F.asc_nulls_last(c) for c in ("PopID", "BreedingSeason", "Species", "i")])
    return occ.select(*OCCURRENCE_COLUMNS)


def occurrence_extension(brood: DataFrame, species_codes: DataFrame, backbone: DataFrame,
                         params: ArchiveParameters = DEFAULT_PARAMETERS, ordered: bool = False) -> DataFrame:
    """Breeding-pair counts per event, one row per accepted exact taxon match."""
    return occurrence_extension_from_groups(breeding_pairs(brood), taxon_candidates(species_codes, backbone),
                                            params, ordered)


def brood_event_lineage(brood: DataFrame, species_codes: DataFrame, backbone: DataFrame) -> DataFrame:
    """Each current first clutch with the event and occurrence(s) that count it."""
    fc = first_clutches(brood, ["BroodID", "SubmittedAt", *GROUP_KEYS]).withColumn(
        "eventID", event_id(F.col("PopID"), F.col("BreedingSeason"), F.col("Species")))
    cands = taxon_candidates(species_codes, backbone).select("SpeciesID", "i")
    return occurrences_of_groups(fc, cands).select("BroodID", "SubmittedAt", "eventID", "occurrenceID")


def number_rows(df: DataFrame, order: list, position: str = "position") -> DataFrame:
    """Number rows 1..N in a total order without funnelling them through one task.

    The rows are range-partitioned and sorted, tagged with their partition and offset,
    and checkpointed so the layout is fixed; per-partition counts (one small row per
    partition) then give each partition's starting position.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    tagged = tagged.withColumn("_part", F.shiftrightunsigned("_mid", 33))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect()
    start, offsets = 0, []
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets.append((int(row["_part"]), start))
        start += int(row["_n"])
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part long, _offset long")
    local = F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    return (tagged.join(F.broadcast(offset_df), "_part")
            .withColumn(position, (F.col("_offset") + local + 1).cast("bigint"))
            .drop("_mid", "_part", "_offset"))


def ordered_archive_export(groups: DataFrame, event: DataFrame, candidates: DataFrame,
                           params: ArchiveParameters = DEFAULT_PARAMETERS) -> DataFrame:
    """Row positions of the published files: events by site, species, season;
    occurrences by site, season, species and match number; binary text order, nulls last."""
    keyed_events = groups.select(*GROUP_KEYS).withColumn(
        "id", event_id(F.col("PopID"), F.col("BreedingSeason"), F.col("Species")))
    ev = number_rows(keyed_events, [F.asc_nulls_last(c) for c in ("PopID", "Species", "BreedingSeason")])
    pairs = groups.select(*GROUP_KEYS).withColumn(
        "eventID", event_id(F.col("PopID"), F.col("BreedingSeason"), F.col("Species")))
    occ = occurrences_of_groups(pairs, candidates.select("SpeciesID", "i"))
    oc = number_rows(occ.select(*GROUP_KEYS, "i", F.col("occurrenceID").alias("id")),
                     [F.asc_nulls_last(c) for c in ("PopID", "BreedingSeason", "Species", "i")])
    return (ev.select(F.lit("event").alias("file"), "position", "id")
            .unionByName(oc.select(F.lit("occurrence").alias("file"), "position", "id")))


# Reference SQL (DuckDB).
def _event_core_sql(with_owner: bool = False) -> str:
    from nestcensus.operators.events import EVENT_GROUPS_CTES
    from nestcensus.operators.spatial import _DIST_CTE
    p = DEFAULT_PARAMETERS
    ctes = EVENT_GROUPS_CTES + ", " + _DIST_CTE.replace(CURRENT_BROODS_CTE + ", ", "", 1)
    return (
        f"WITH {ctes}, "
        "ev AS (SELECT g.*, coalesce(g.PopID, 'NA') || '-' || coalesce(CAST(g.BreedingSeason AS VARCHAR), 'NA') || '-' "
        "|| coalesce(g.Species, 'NA') AS eventID FROM g) "
        f"SELECT ev.eventID, {sql_literal(p.protocol)} AS samplingProtocol, CAST(ev.sampleSizeValue AS BIGINT) AS sampleSizeValue, "
        "'nest boxes' AS sampleSizeUnit, strftime(ev.minLD, '%Y-%m-%d') || '/' || strftime(ev.maxLD, '%Y-%m-%d') AS eventDate, "
        "CAST(dayofyear(ev.minLD) AS INT) AS startDayOfYear, CAST(dayofyear(ev.maxLD) AS INT) AS endDayOfYear, "
        f"ev.BreedingSeason AS \"year\", {sql_literal(p.continent)} AS continent, pc.Country AS country, "
        "pc.CountryCode AS countryCode, round(pc.Latitude, 5) AS decimalLatitude, round(pc.Longitude, 5) AS decimalLongitude, "
        "'EPSG:4326' AS geodeticDatum, u.coordinateUncertaintyInMeters, pc.PopName AS verbatimLocality, 'Event' AS \"type\", "
        f"'en' AS language, {sql_literal(p.institution_id)} AS institutionID, {sql_literal(p.institution)} AS institutionCode"
        + (", pc.Owner AS owner " if with_owner else " ")
        + "FROM ev LEFT JOIN pop_codes pc ON ev.PopID = pc.PopID LEFT JOIN unc u ON ev.PopID = u.PopID"
    )


EVENT_CORE_SQL = _event_core_sql()
ARCHIVES_BY_OWNER_SQL = (
    "SELECT owner, eventID, sampleSizeValue, eventDate, \"year\", countryCode, coordinateUncertaintyInMeters "
    f"FROM ({_event_core_sql(with_owner=True)})"
)

_CANDIDATES_CTE = (
    "cand AS (SELECT s.Species AS SpeciesID, s.CommonName, b.*, row_number() OVER (PARTITION BY s.Species "
    "ORDER BY b.specieskey ASC NULLS LAST, b.scientificname ASC NULLS LAST) AS i FROM species_codes s "
    "JOIN backbone b ON b.canonicalname = s.BinomialName WHERE b.status = 'ACCEPTED' AND b.matchtype = 'EXACT')"
)
_PAIRS_EVENTS_CTE = (
    "bp AS (SELECT PopID, BreedingSeason, Species, count(*) AS n, coalesce(PopID, 'NA') || '-' || "
    "coalesce(CAST(BreedingSeason AS VARCHAR), 'NA') || '-' || coalesce(Species, 'NA') AS eventID FROM fc GROUP BY ALL)"
)
OCCURRENCE_EXTENSION_SQL = (
    f"WITH {CURRENT_BROODS_CTE}, {FIRST_CLUTCHES_CTE}, {_CANDIDATES_CTE}, {_PAIRS_EVENTS_CTE} "
    "SELECT bp.eventID, bp.eventID || '_' || CAST(coalesce(c.i, 1) AS VARCHAR) AS occurrenceID, bp.n AS organismQuantity, "
    f"{sql_literal(DEFAULT_PARAMETERS.quantity_type)} AS organismQuantityType, 'present' AS occurrenceStatus, "
    "'HumanObservation' AS basisOfRecord, c.scientificname AS scientificName, c.kingdom, c.phylum, c.\"class\", "
    "c.\"order\", c.family, c.genus, c.genus AS genericName, "
    "nullif(regexp_extract(c.canonicalname, '^[^\\p{L}\\p{N}]*[\\p{L}\\p{N}]+[^\\p{L}\\p{N}]+([\\p{L}\\p{N}]+)', 1), '') "
    "AS specificEpithet, CASE WHEN c.SpeciesID IS NOT NULL THEN 'species' END AS taxonRank, "
    "c.CommonName AS vernacularName, lower(c.status) AS taxonomicStatus "
    "FROM bp LEFT JOIN cand c ON bp.Species = c.SpeciesID"
)
BROOD_EVENT_LINEAGE_SQL = (
    f"WITH {CURRENT_BROODS_CTE}, {FIRST_CLUTCHES_CTE}, {_CANDIDATES_CTE} "
    "SELECT fc.BroodID, fc.SubmittedAt, coalesce(fc.PopID, 'NA') || '-' || coalesce(CAST(fc.BreedingSeason AS VARCHAR), 'NA') "
    "|| '-' || coalesce(fc.Species, 'NA') AS eventID, coalesce(fc.PopID, 'NA') || '-' || "
    "coalesce(CAST(fc.BreedingSeason AS VARCHAR), 'NA') || '-' || coalesce(fc.Species, 'NA') || '_' || "
    "CAST(coalesce(c.i, 1) AS VARCHAR) AS occurrenceID FROM fc LEFT JOIN cand c ON fc.Species = c.SpeciesID"
)
ORDERED_ARCHIVE_EXPORT_SQL = (
    f"WITH {CURRENT_BROODS_CTE}, {FIRST_CLUTCHES_CTE}, {_CANDIDATES_CTE}, {_PAIRS_EVENTS_CTE} "
    "SELECT 'event' AS file, row_number() OVER (ORDER BY PopID ASC NULLS LAST, Species ASC NULLS LAST, "
    "BreedingSeason ASC NULLS LAST) AS position, eventID AS id FROM bp "
    "UNION ALL SELECT 'occurrence' AS file, row_number() OVER (ORDER BY bp.PopID ASC NULLS LAST, "
    "bp.BreedingSeason ASC NULLS LAST, bp.Species ASC NULLS LAST, coalesce(c.i, 1)) AS position, "
    "bp.eventID || '_' || CAST(coalesce(c.i, 1) AS VARCHAR) AS id FROM bp LEFT JOIN cand c ON bp.Species = c.SpeciesID"
)

ARCHIVE_CHECKS_SQL = (
    f"WITH E AS ({EVENT_CORE_SQL}), O AS ({OCCURRENCE_EXTENSION_SQL}) "
    "SELECT 'null_event_id' AS rule, count(*) FILTER (WHERE eventID IS NULL) AS violations FROM E "
    "UNION ALL SELECT 'duplicate_event_id', count(*) - count(DISTINCT eventID) FROM E "
    "UNION ALL SELECT 'duplicate_occurrence_id', count(*) - count(DISTINCT occurrenceID) FROM O "
    "UNION ALL SELECT 'orphan_occurrence', count(*) FROM O WHERE eventID IS NULL OR eventID NOT IN "
    "(SELECT eventID FROM E WHERE eventID IS NOT NULL) "
    "UNION ALL SELECT 'event_without_occurrence', count(*) FROM E WHERE eventID IS NULL OR eventID NOT IN "
    "(SELECT eventID FROM O WHERE eventID IS NOT NULL) "
    "UNION ALL SELECT 'missing_event_date', count(*) FILTER (WHERE eventDate IS NULL) FROM E "
    "UNION ALL SELECT 'missing_coordinates', count(*) FILTER (WHERE decimalLatitude IS NULL OR decimalLongitude IS NULL) FROM E "
    "UNION ALL SELECT 'coordinates_out_of_range', count(*) FILTER (WHERE decimalLatitude < -90 OR decimalLatitude > 90 "
    "OR decimalLongitude < -180 OR decimalLongitude > 180) FROM E "
    "UNION ALL SELECT 'missing_taxonomy', count(*) FILTER (WHERE scientificName IS NULL) FROM O"
)


def _descriptor_sql() -> str:
    from nestcensus.schemas import EVENT_ROW_TYPE, OCCURRENCE_ROW_TYPE, term_iri
    rows = [f"('event', '{EVENT_ROW_TYPE}', 'id', 0, NULL)"]
    rows += [f"('event', '{EVENT_ROW_TYPE}', 'field', {i}, '{term_iri(c)}')" for i, c in enumerate(EVENT_COLUMNS)]
    rows += [f"('occurrence', '{OCCURRENCE_ROW_TYPE}', 'coreid', 0, NULL)"]
    rows += [f"('occurrence', '{OCCURRENCE_ROW_TYPE}', 'field', {i}, '{term_iri(c)}')"
             for i, c in enumerate(OCCURRENCE_COLUMNS) if i > 0]
    return ("SELECT file, row_type, role, CAST(idx AS INT) AS \"index\", CAST(term AS VARCHAR) AS term FROM (VALUES "
            + ", ".join(rows) + ") t(file, row_type, role, idx, term)")


ARCHIVE_DESCRIPTOR_SQL = _descriptor_sql()
