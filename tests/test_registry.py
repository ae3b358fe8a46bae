"""Published occurrence IDs survive new taxonomy, on a made-up species with changing candidates."""

import pytest

from nestcensus.operators.events import breeding_pairs
from nestcensus.operators.archive import occurrence_extension
from nestcensus.plans.registry import OccurrenceRegistry
from nestcensus.schemas import BACKBONE_DDL, ddl_schema
from nestcensus.sources.tables import read_tables


@pytest.fixture
def publish(spark, scratch):
    registry = OccurrenceRegistry(spark, f"{scratch}/registry")
    codes = spark.createDataFrame([("PARMAJ", "Parus major", None)], "Species string, BinomialName string, CommonName string")

    def run(publication, groups, keys):
        names = ddl_schema(BACKBONE_DDL).names
        rows = [{"canonicalname": "Parus major", "scientificname": f"name {k}", "status": "ACCEPTED", "matchtype": "EXACT", "specieskey": k, "usagekey": k} for k in keys]
        backbone = spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], BACKBONE_DDL)
        pairs = spark.createDataFrame([(*g, publication) for g in groups], "PopID string, BreedingSeason int, Species string, n long")
        found = registry.publish(publication, pairs, codes, backbone).collect()
        return {(r["PopID"], r["usagekey"]): (r["occurrenceID"].rsplit("_", 1)[1], r["published_before"]) for r in found}

    return run


def test_ids_stay_with_their_occurrence(publish):
    a, b = ("AAA", 2000, "PARMAJ"), (None, 2000, "PARMAJ")
    assert publish(1, [a], []) == {("AAA", None): ("1", False)}
    # The first candidate takes over the number; new ones are counted on from there.
    second = {("AAA", 5): ("1", True), ("AAA", 7): ("2", False), (None, 5): ("1", False), (None, 7): ("2", False)}
    assert publish(2, [a, b], [7, 5]) == second
    assert publish(2, [a, b], [7, 5]) == second
    # A smaller key comes and one is withdrawn; its number is not given again.
    assert publish(3, [a, b], [3, 5]) == {("AAA", 3): ("3", False), ("AAA", 5): ("1", True), (None, 3): ("3", False), (None, 5): ("1", True)}
    assert publish(4, [a], [3, 4, 7]) == {("AAA", 3): ("3", True), ("AAA", 4): ("4", False), ("AAA", 7): ("2", True)}
    assert publish(5, [a], []) == {("AAA", None): ("5", False)}


def test_first_publication_numbers_like_the_archive(spark, small, scratch):
    t = read_tables(spark, small)
    found = OccurrenceRegistry(spark, scratch).publish(1, breeding_pairs(t.brood), t.species_codes, t.backbone)
    columns = ["occurrenceID", "scientificName", "organismQuantity"]
    expected = occurrence_extension(t.brood, t.species_codes, t.backbone)
    assert sorted(map(tuple, found.select(*columns).collect())) == sorted(map(tuple, expected.select(*columns).collect()))
