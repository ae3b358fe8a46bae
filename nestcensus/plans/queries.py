"""One entry function per query: ``(spark, folder) -> DataFrame``.

``folder`` holds the input tables as ``<name>.parquet``. Jobs that write files put
them in a fresh folder under the session's checkpoint root. Archive parameters are
the defaults of ``nestcensus.params``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestcensus.operators import (analytics, approx, archive, box_sketches, breeding, broods, coverage, cube, events, graph,
                                  overlaps, population, site_geometry, spatial, standardise, taxonomy, timeline, trimming)
from nestcensus.params import DEFAULT_PARAMETERS as P
from nestcensus.operators.archive import Archive
from nestcensus.plans import metadata, owner_metadata, publish
from nestcensus.schemas import OCCURRENCE_COLUMNS
from nestcensus.session import stored, work_folder
from nestcensus.sources import archive_io
from nestcensus.sources.tables import read_table, read_tables


def _brood(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "brood")


def _archive(spark: SparkSession, folder: str) -> Archive:
    return publish.map_to_archive(read_tables(spark, folder), P)


def current_broods(spark: SparkSession, folder: str) -> DataFrame:
    return broods.current_broods(_brood(spark, folder))


def first_clutches(spark: SparkSession, folder: str) -> DataFrame:
    return broods.first_clutches(_brood(spark, folder))


def breeding_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return events.breeding_pairs(_brood(spark, folder))


def sample_size(spark: SparkSession, folder: str) -> DataFrame:
    return events.sample_size(_brood(spark, folder))


def lay_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return events.lay_date_range(_brood(spark, folder))


def event_information(spark: SparkSession, folder: str) -> DataFrame:
    return events.event_information(_brood(spark, folder), P.protocol, P.institution, P.institution_id)


def observed_taxa(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return taxonomy.observed_taxa(t.brood, t.species_codes)


def taxon_information(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return taxonomy.taxon_information(t.brood, t.species_codes, t.backbone)


def occupied_locations(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return spatial.occupied_locations(t.brood, t.box_location)


def site_extent(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return spatial.site_extent(t.brood, t.box_location, t.extent_overrides)


def edge_distances(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return spatial.edge_distances(t.brood, t.box_location, t.pop_codes, t.extent_overrides)


def spatial_extent(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return spatial.spatial_extent(t.brood, t.box_location, t.pop_codes, t.extent_overrides)


def location_information(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return spatial.location_information(t.brood, t.box_location, t.pop_codes, t.extent_overrides, P.continent)


def event_core(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return archive.event_core(t.brood, t.box_location, t.pop_codes, t.extent_overrides, P)


def occurrence_extension(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return archive.occurrence_extension(t.brood, t.species_codes, t.backbone, P)


def publish_breeding_archive(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return publish.publish_breeding_archive(t, work_folder(spark, "publish_breeding_archive"), "breeding", P)


def archive_descriptor(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    pub = publish.publish(t, work_folder(spark, "archive_descriptor"), "breeding", P)
    return archive_io.descriptor_rows(spark, pub.written.descriptor)


def write_archive_csv(spark: SparkSession, folder: str) -> DataFrame:
    a = _archive(spark, folder)
    event, occurrence = stored(a.event, "event"), stored(a.occurrence, "occurrence")
    written = archive_io.write_archive(event, occurrence, work_folder(spark, "write_archive_csv"), "breeding")
    archive_io.check_round_trip(event, archive_io.read_event(spark, written.event_dir))
    found = archive_io.read_occurrence(spark, written.occurrence_dir).select(*OCCURRENCE_COLUMNS)
    archive_io.check_round_trip(occurrence, found)
    return found


def geographic_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.geographic_coverage(location_information(spark, folder))


def temporal_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.temporal_coverage(event_information(spark, folder))


def _taxa_with_species(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    cands = taxonomy.taxon_candidates(t.species_codes, t.backbone)
    return cands.join(taxonomy.observed_codes(t.brood), "SpeciesID", "left_semi")


def taxonomic_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.taxonomic_coverage(_taxa_with_species(spark, folder))


def dataset_coverage_metadata(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    out = work_folder(spark, "dataset_coverage_metadata")
    publish.publish(t, f"{out}/archive", "breeding", P)
    return metadata.dataset_coverage_metadata(spark, t, f"{out}/archive", "breeding", f"{out}/metadata")


def coverage_xml_fragment(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    facts = stored(events.box_facts(broods.current_broods(t.brood, events.ARCHIVE_BROOD_COLUMNS)), "box_facts")
    unc = spatial.spatial_extent_of_codes(spatial.box_codes_of(facts), t.box_location, t.pop_codes, t.extent_overrides)
    sites = stored(spatial.attach_site_geography(facts.select("PopID").distinct(), t.pop_codes, unc, P.continent), "sites")
    taxa = taxonomy.taxon_candidates(t.species_codes, t.backbone).join(
        facts.where("n > 0").select(F.col("Species").alias("SpeciesID")).distinct(), "SpeciesID", "left_semi")
    return coverage.coverage_xml(coverage.with_bound_texts(coverage.geographic_coverage(sites)),
                                 coverage.temporal_coverage(facts), taxa, sites)


def site_points(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return spatial.site_points(t.brood, t.box_location)


def location_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return spatial.location_audit(t.brood, t.box_location, t.pop_codes, t.extent_overrides)


def ordered_archive_export(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    facts = stored(events.box_facts(broods.current_broods(t.brood, events.ARCHIVE_BROOD_COLUMNS)), "box_facts")
    groups = stored(events.event_groups_of_boxes(facts), "event_groups")
    ev = archive.event_core_from_groups(groups, t.pop_codes, spatial.spatial_extent_of_codes(
        spatial.box_codes_of(facts), t.box_location, t.pop_codes, t.extent_overrides), P)
    return archive.ordered_archive_export(groups, ev, taxonomy.taxon_candidates(t.species_codes, t.backbone), P)


def side_tables_handoff(spark: SparkSession, folder: str) -> DataFrame:
    a = _archive(spark, folder)
    target = work_folder(spark, "side_tables_handoff")
    archive_io.write_side_tables(a.taxon_information, a.location_information, target)
    return archive_io.read_side_tables(spark, target)[1]


def site_season_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.site_season_summary(_brood(spark, folder))


def box_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return analytics.box_occupancy(t.brood, t.box_location)


def pairs_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.pairs_year_over_year(events.breeding_pairs(_brood(spark, folder)))


def phenology_trend(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.phenology_trend(analytics.phenology_events(_brood(spark, folder)))


def pairs_by_country_rollup(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return analytics.pairs_by_country_rollup(events.breeding_pairs(t.brood), t.pop_codes)


def top_sites_per_species(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_sites_per_species(events.breeding_pairs(_brood(spark, folder)))


def species_season_range(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.species_season_range(events.breeding_pairs(_brood(spark, folder)))


def site_coverage_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return analytics.site_coverage_summary(events.breeding_pairs(t.brood), t.pop_codes)


def pairs_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.pairs_forecast(stored(population.counted_cells(_brood(spark, folder)), "counted_cells"))


def population_index(spark: SparkSession, folder: str) -> DataFrame:
    out = work_folder(spark, "population_index")
    return publish.write_population_index(_brood(spark, folder), out)[0]


def metadata_by_owner(spark: SparkSession, folder: str) -> DataFrame:
    return owner_metadata.metadata_by_owner(read_tables(spark, folder), work_folder(spark, "metadata_by_owner"))


def archives_by_owner(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return publish.archives_by_owner(t, work_folder(spark, "archives_by_owner"), "breeding", P)


def brood_event_lineage(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return archive.brood_event_lineage(t.brood, t.species_codes, t.backbone)


def unmatched_taxa_report(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return taxonomy.unmatched_taxa_report(t.brood, t.species_codes, t.backbone)


def taxon_fanout_report(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return taxonomy.taxon_fanout_report(t.brood, t.species_codes, t.backbone)


def name_match_review(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return taxonomy.name_match_review(t.brood, t.species_codes, t.backbone)


def brood_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    held, _ = publish.quarantine_deliveries(t, work_folder(spark, "brood_quarantine"))
    return held.select("BroodID", "SubmittedAt", F.explode("rules").alias("rule"))


def standardise_broods(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    repaired, _ = publish.standardise_deliveries(t, work_folder(spark, "standardise_broods"))
    return repaired.select(*standardise.STANDARD_COLUMNS)


def box_record_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.box_record_conflicts(read_table(spark, folder, "box_location"))


def extent_override_effect(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return spatial.extent_override_effect(t.brood, t.box_location, t.pop_codes, t.extent_overrides)


def approx_sample_size(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_sample_size(_brood(spark, folder))


def approx_lay_day_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_lay_day_quantiles(_brood(spark, folder))


def sampled_site_points(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return approx.sampled_site_points(t.brood, t.box_location)


def trimmed_site_extent(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return trimming.trimmed_site_extent(t.brood, t.box_location, t.pop_codes)


def site_linkage_components(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return graph.site_linkage_components(t.brood, t.box_location)


def fledging_summary(spark: SparkSession, folder: str) -> DataFrame:
    return breeding.fledging_summary(_brood(spark, folder))


def pairs_by_female_ring(spark: SparkSession, folder: str) -> DataFrame:
    return breeding.pairs_by_female_ring(_brood(spark, folder))


def archive_row_counts_by_site(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return breeding.archive_row_counts_by_site(t.brood, t.species_codes, t.backbone)


def pairs_as_known_at(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.pairs_as_known_at(_brood(spark, folder))


def overlapping_clutches(spark: SparkSession, folder: str) -> DataFrame:
    return overlaps.overlapping_clutches(_brood(spark, folder))


def occurrence_cube(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return cube.occurrence_cube(t.brood, t.box_location, t.pop_codes)


def smallest_site_circle(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return site_geometry.site_circles(site_geometry.located_boxes(t.brood, t.box_location))


def boxes_nearer_other_site(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return site_geometry.boxes_nearer_other_site(t.brood, t.box_location, t.pop_codes)


def shared_box_sketches(spark: SparkSession, folder: str) -> DataFrame:
    return box_sketches.shared_boxes(stored(box_sketches.box_summaries(_brood(spark, folder)), "box_summaries"))
