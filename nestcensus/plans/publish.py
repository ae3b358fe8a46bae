"""The archive job: raw broods, boxes and lookups in; the published archive out."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestcensus.operators.archive import (Archive, event_core_from_groups, occurrence_extension_from_groups)
from nestcensus.operators.broods import current_broods
from nestcensus.operators.events import (ARCHIVE_BROOD_COLUMNS, box_facts, event_groups_of_boxes,
                                         event_information_from_groups)
from nestcensus.operators.population import population_index, yearly_totals
from nestcensus.operators.quality import BLOCKING_RULES, archive_checks, brood_rule_flags
from nestcensus.operators.spatial import (LOCATION_INFORMATION_COLUMNS, attach_site_geography, box_codes_of,
                                         spatial_extent_of_codes)
from nestcensus.operators.standardise import repair_counts, standardise_broods
from nestcensus.operators.taxonomy import TAXON_COLUMNS, taxon_candidates
from nestcensus.params import DEFAULT_PARAMETERS, ArchiveParameters
from nestcensus.schemas import EVENT_COLUMNS, require_columns
from nestcensus.session import stored
from nestcensus.sources.archive_io import (DESCRIPTOR_NAME, WrittenArchive, descriptor_xml, read_occurrence, write_archive,
                                           write_side_tables, write_text_document)
from nestcensus.sources.csv import CSV_WRITE_OPTIONS, csv_ready, spark_files
from nestcensus.sources.tables import Tables

OWNER_FOLDER = "owner_folder"
UNASSIGNED = "__unassigned__"


class ArchiveCheckError(RuntimeError):
    """The archive breaks a structural rule and must not be published."""


def validate_inputs(t: Tables) -> None:
    """Fail early, by header name, on a missing input column."""
    for name in ("brood", "box_location", "pop_codes", "species_codes", "backbone", "extent_overrides"):
        require_columns(getattr(t, name), name)


def map_to_archive(t: Tables, params: ArchiveParameters = DEFAULT_PARAMETERS, ordered: bool = False) -> Archive:
    """The whole mapping over one read of the brood feed.

    The feed is deduplicated and reduced to one stored row per site, season, species
    and box. Events, occurrences, the observed taxa, the sites and the box occupancy all
    come from that table, also when they are written by separate jobs.
    """
    validate_inputs(t)
    facts = stored(box_facts(current_broods(t.brood, ARCHIVE_BROOD_COLUMNS)), "box_facts")
    g = event_groups_of_boxes(facts)
    unc = spatial_extent_of_codes(box_codes_of(facts), t.box_location, t.pop_codes, t.extent_overrides)
    cands = taxon_candidates(t.species_codes, t.backbone)
    event = event_core_from_groups(g, t.pop_codes, unc, params, ordered)
    occurrence = occurrence_extension_from_groups(g, cands, params, ordered)
    observed = g.select(F.col("Species").alias("SpeciesID")).distinct()
    taxa = cands.join(observed, "SpeciesID", "left_semi").select(*TAXON_COLUMNS)
    sites = facts.select("PopID").distinct()
    location = attach_site_geography(sites, t.pop_codes, unc, params.continent).select(*LOCATION_INFORMATION_COLUMNS)
    return Archive(event, occurrence, taxa, location, g)


@dataclass(frozen=True)
class Publication:
    """What the job wrote, and the check results it published under."""

    written: WrittenArchive
    side_tables: dict[str, str]
    checks: dict[str, int]


def publish(t: Tables, directory: str, prefix: str, params: ArchiveParameters = DEFAULT_PARAMETERS,
            blocking_rules: tuple[str, ...] = BLOCKING_RULES, ordered: bool = False) -> Publication:
    """Build, check and write the archive under ``directory``, with its rows in published order if ``ordered``."""
    archive = map_to_archive(t, params, ordered)
    checks = {r["rule"]: int(r["violations"]) for r in archive_checks(archive.event, archive.occurrence).collect()}
    broken = {r: n for r, n in checks.items() if r in blocking_rules and n > 0}
    if broken:
        raise ArchiveCheckError(f"archive not published, rules broken: {broken}")
    written = write_archive(archive.event, archive.occurrence, directory, prefix)
    side = write_side_tables(archive.taxon_information, archive.location_information, f"{directory.rstrip('/')}/side_tables")
    return Publication(written, side, checks)


def quarantine_deliveries(t: Tables, directory: str) -> tuple[DataFrame, DataFrame]:
    """Split the delivered rows: those that break a rule, with their ``rules``, and the others unchanged.

    Both are written below ``directory`` (``quarantined``, ``accepted``) and returned as read back.
    """
    spark, base = t.brood.sparkSession, directory.rstrip("/")
    flagged = stored(brood_rule_flags(t.brood, t.species_codes, t.box_location), "flagged_broods")
    flagged.where(F.size("_rules") > 0).withColumnRenamed("_rules", "rules").write.parquet(f"{base}/quarantined")
    flagged.where(F.size("_rules") == 0).select(*t.brood.columns).write.parquet(f"{base}/accepted")
    return spark.read.parquet(f"{base}/quarantined"), spark.read.parquet(f"{base}/accepted")


def standardise_deliveries(t: Tables, directory: str) -> tuple[DataFrame, DataFrame]:
    """The repaired brood table and the number of repairs per column, written below ``directory`` and read back.

    The table (``broods``) keeps all columns, so it can take the place of the delivered one.
    """
    spark, base = t.brood.sparkSession, directory.rstrip("/")
    standardise_broods(t.brood, t.box_location, t.pop_codes, t.species_codes).write.parquet(f"{base}/broods")
    repaired = spark.read.parquet(f"{base}/broods")
    repair_counts(repaired).write.parquet(f"{base}/repairs")
    return repaired, spark.read.parquet(f"{base}/repairs")


def write_population_index(brood: DataFrame, directory: str) -> tuple[DataFrame, DataFrame]:
    """The population index (``index``) and the yearly totals per species (``totals``), written below ``directory`` and read back."""
    spark, base = brood.sparkSession, directory.rstrip("/")
    population_index(brood).write.parquet(f"{base}/index")
    index = spark.read.parquet(f"{base}/index")
    yearly_totals(index).write.parquet(f"{base}/totals")
    return index, spark.read.parquet(f"{base}/totals")


def publish_breeding_archive(t: Tables, directory: str, prefix: str = "breeding",
                             params: ArchiveParameters = DEFAULT_PARAMETERS) -> DataFrame:
    """Run the whole job and return the occurrence table as read back from its files."""
    pub = publish(t, directory, prefix, params)
    return read_occurrence(t.brood.sparkSession, pub.written.occurrence_dir)


def archives_by_owner(t: Tables, directory: str, prefix: str = "breeding",
                      params: ArchiveParameters = DEFAULT_PARAMETERS) -> DataFrame:
    """One archive per data custodian: events and their occurrences by the site's Owner.

    Every owner has one folder with the parts of the event and occurrence files and a
    descriptor that lists them relative to the folder. Each table is written once,
    partitioned by owner; events of unregistered sites go to the folder of
    ``__unassigned__``. Returns the events with their owner.
    """
    spark, base = t.brood.sparkSession, directory.rstrip("/")
    archive = map_to_archive(t, params)
    info = event_information_from_groups(archive.groups, params.protocol, params.institution, params.institution_id)
    uncertainty = archive.location_information.select("PopID", "coordinateUncertaintyInMeters")
    owners = t.pop_codes.select("PopID", F.col("Owner").alias("owner"))
    ev = stored(attach_site_geography(info, t.pop_codes, uncertainty, params.continent).join(owners, "PopID", "left")
                .select("owner", *EVENT_COLUMNS), "events_by_owner")
    ev_out = ev.withColumn(OWNER_FOLDER, F.coalesce(F.col("owner"), F.lit(UNASSIGNED)))
    occ_out = archive.occurrence.join(ev_out.select("eventID", OWNER_FOLDER), "eventID")
    for df, name in ((ev_out.drop("owner"), "event"), (occ_out, "occurrence")):
        (csv_ready(df).withColumn("file", F.lit(f"{prefix}_{name}")).write.mode("append").options(**CSV_WRITE_OPTIONS)
         .partitionBy(OWNER_FOLDER, "file").csv(base))
    # The parts by owner folder and file; names are decoded once from the listing.
    parts: dict[str, dict[str, list[str]]] = {}
    for path in sorted(map(unquote, spark_files(spark, base))):
        owner, file, part = path.split(f"/{OWNER_FOLDER}=")[1].split("/")
        parts.setdefault(owner, {}).setdefault(file.removeprefix("file="), []).append(f"{file}/{part}")
    for owner, files in parts.items():
        write_text_document(spark, descriptor_xml(archive.event.columns, archive.occurrence.columns, files[f"{prefix}_event"],
                                                  files[f"{prefix}_occurrence"]), f"{base}/{OWNER_FOLDER}={owner}/{DESCRIPTOR_NAME}")
    return ev.select("owner", "eventID", "sampleSizeValue", "eventDate", "year", "countryCode",
                     "coordinateUncertaintyInMeters")
