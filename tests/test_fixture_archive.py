"""The archive tables on a hand-made dataset with every edge case spelled out."""

import pytest

from fixture_tables import fixture_tables
from nestcensus.operators import analytics, archive, events, spatial
from nestcensus.plans.publish import map_to_archive


@pytest.fixture(scope="module")
def tables(spark):
    return fixture_tables(spark)


def test_event_table(tables):
    ev = archive.event_core(tables.brood, tables.box_location, tables.pop_codes, tables.extent_overrides)
    got = {r["eventID"]: (r["sampleSizeValue"], r["eventDate"], r["startDayOfYear"], r["endDayOfYear"],
                          r["decimalLatitude"], r["decimalLongitude"], r["coordinateUncertaintyInMeters"])
           for r in ev.collect()}
    assert got == {
        "AAA-2020-CYACAE": (1, None, None, None, 52.0, 5.0, 1400),
        "AAA-2020-PARMAJ": (2, "2020-04-08/2020-05-01", 99, 122, 52.0, 5.0, 1400),
        "AAA-2021-NA": (1, "2021-04-15/2021-04-15", 105, 105, 52.0, 5.0, 1400),
        "OVR-1955-PARMAJ": (1, "1955-04-18/1955-04-18", 108, 108, 50.25, 6.5, 1200),
        "ORP-2020-SYNSYN": (1, "2020-04-30/2020-04-30", 121, 121, None, None, None),
        "PNT-2023-DUPDUP": (1, "2023-05-17/2023-05-17", 137, 137, 53.12346, 5.76543, None),
    }
    assert len(ev.columns) == 20


def test_occurrence_table(tables):
    occ = archive.occurrence_extension(tables.brood, tables.species_codes, tables.backbone)
    got = {r["occurrenceID"]: (r["organismQuantity"], r["scientificName"], r["specificEpithet"], r["vernacularName"])
           for r in occ.collect()}
    assert got == {
        "AAA-2020-CYACAE_1": (1, "Cyanistes caeruleus A", "caeruleus", "Blue tit"),
        "AAA-2020-PARMAJ_1": (3, "Parus major A", "major", "Great tit"),
        "AAA-2021-NA_1": (1, None, None, None),
        "OVR-1955-PARMAJ_1": (1, "Parus major A", "major", "Great tit"),
        "ORP-2020-SYNSYN_1": (1, None, None, None),
        "PNT-2023-DUPDUP_1": (1, "Duplus novae-terrae A", "novae", "Twice-listed bird"),
        "PNT-2023-DUPDUP_2": (1, "Duplus novae-terrae B", "novae", "Twice-listed bird"),
    }
    assert len(occ.columns) == 18


def test_edge_distances(tables):
    d = {r["PopID"]: r for r in spatial.edge_distances(tables.brood, tables.box_location, tables.pop_codes,
                                                       tables.extent_overrides).collect()}
    assert set(d) == {"AAA", "OVR", "PNT", "ORP"}
    aaa = d["AAA"]
    assert (round(aaa["west"], 3), round(aaa["east"], 3), round(aaa["north"], 3), round(aaa["south"], 3)) == (
        685.351, 1370.702, 1113.195, 1113.195)
    ovr = d["OVR"]
    assert (round(ovr["west"], 3), round(ovr["east"], 3), round(ovr["north"], 3), round(ovr["south"], 3)) == (
        711.82, 1067.73, 1113.195, 556.597)


def test_location_audit_flags(tables):
    audit = {r["LocationID"]: r for r in spatial.location_audit(
        tables.brood, tables.box_location, tables.pop_codes, tables.extent_overrides).collect()}
    assert "a9" not in audit
    assert audit["a2"]["beyond_uncertainty"] and not audit["a1"]["beyond_uncertainty"]
    assert audit["a3"]["missing_coordinates"] and not audit["a3"]["outside_extent"]
    assert audit["l1"]["outside_extent"]


def test_archive_side_tables(tables):
    a = map_to_archive(tables)
    sites = {r["PopID"]: r["coordinateUncertaintyInMeters"] for r in a.location_information.collect()}
    assert sites == {"AAA": 1400, "OVR": 1200, "PNT": None, "ORP": None}
    assert a.taxon_information.count() == 4


def test_seasons_of_boxes_and_sites(tables):
    occupancy = {(r["PopID"], r["BreedingSeason"]): (r["occupied"], r["available"], r["occupancy"])
                 for r in analytics.box_occupancy(tables.brood, tables.box_location).collect()}
    assert occupancy == {("AAA", 2020): (3, 4, 0.75), ("AAA", 2021): (1, 4, 0.25), ("OVR", 1955): (0, 0, None),
                         ("PNT", 2023): (1, 1, 1.0), ("ORP", 2020): (1, 1, 1.0)}
    summary = {(r["PopID"], r["BreedingSeason"]): (r["broods"], r["first_clutches"], r["species"], r["boxes_used"])
               for r in analytics.site_season_summary(tables.brood).collect()}
    assert summary == {("AAA", 2020): (5, 4, 2, 3), ("AAA", 2021): (2, 1, 0, 1), ("OVR", 1955): (1, 1, 1, 1),
                       ("PNT", 2023): (1, 1, 1, 1), ("ORP", 2020): (1, 1, 1, 1)}


def test_country_totals(tables):
    rollup = analytics.pairs_by_country_rollup(events.breeding_pairs(tables.brood), tables.pop_codes).where("level < 2")
    assert {(r["level"], r["country"]): (r["pairs"], r["events"]) for r in rollup.collect()} == {
        (0, None): (8, 6), (1, "Netherlands"): (7, 5), (1, None): (1, 1)}


def test_override_effect(tables):
    effect = {r["PopID"]: r for r in spatial.extent_override_effect(
        tables.brood, tables.box_location, tables.pop_codes, tables.extent_overrides).collect()}
    assert effect["OVR"]["has_boxes"] and effect["OVR"]["computed_maxLat"] == 0 and effect["OVR"]["uncertainty_with"] == 1200
    # The only box lies at (0, 0), 50.25 degrees of latitude south of the centre.
    assert effect["OVR"]["uncertainty_without"] == 5593900
    assert not effect["GON"]["has_boxes"] and effect["GON"]["uncertainty_with"] is None


def test_conflicting_box_records(spark):
    rows = [("b1", "AAA", 0.0, 0.0), ("b1", "AAA", 0.0, 0.0), ("b1", "BBB", 0.0, 1.0), ("b1", None, None, 1.0),
            ("b2", "AAA", 5.0, 5.0), ("b2", "AAA", 5.0, 5.0), ("b3", "AAA", 5.0, 5.0), ("b3", "CCC", 5.0, 5.0)]
    found = {r["LocationID"]: r for r in spatial.box_record_conflicts(
        spark.createDataFrame(rows, "LocationID string, PopID string, Latitude double, Longitude double")).collect()}
    assert found.keys() == {"b1", "b3"}
    assert (found["b1"]["records"], found["b1"]["positions"], found["b1"]["sites"]) == (4, 3, ["AAA", "BBB"])
    assert round(found["b1"]["max_shift_m"], 2) == 111319.49 and found["b3"]["max_shift_m"] is None
