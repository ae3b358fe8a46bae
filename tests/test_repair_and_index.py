"""Repaired broods, the population index and the custodians' documents."""

import xml.etree.ElementTree as ET
from datetime import datetime
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from nestcensus.operators.broods import current_broods, first_clutches
from nestcensus.operators.events import breeding_pairs
from nestcensus.operators.population import population_index, yearly_totals
from nestcensus.operators.standardise import REPAIRABLE, repair_broods, repair_counts
from nestcensus.plans.metadata import MetadataValidationError
from nestcensus.plans.owner_metadata import describe_owners, metadata_by_owner, write_owner_documents
from nestcensus.plans.publish import standardise_deliveries
from nestcensus.sources.tables import read_tables


def test_repairing_twice_changes_nothing_and_loses_no_first_clutch(spark, odd, scratch):
    t = read_tables(spark, odd)
    repaired, repairs = standardise_deliveries(t, scratch)
    again = repair_broods(repaired.drop("repaired_columns"), t.box_location, t.pop_codes, t.species_codes)
    assert again.where(F.size("repaired_columns") > 0).count() == 0
    assert again.drop("repaired_columns").exceptAll(repaired.drop("repaired_columns")).count() == 0
    before, after = first_clutches(t.brood), first_clutches(repaired)
    assert before.join(after, "BroodID", "left_anti").count() == 0 and after.count() > before.count()
    counts = {r["column"]: r["repairs"] for r in repairs.collect()}
    assert set(counts) == set(REPAIRABLE) and counts["PopID"] > 0 and counts["LayDate_observed"] > 0


def test_only_unambiguous_codes_are_repaired(spark, small):
    t = read_tables(spark, small)
    sites = spark.createDataFrame([("Abc",), ("ABC",), ("XYZ",), ("XYZ",)], "PopID string")
    codes = ["abc", "ABC", " xyz\t", "x yz", None, ""]
    dates = ["2020-2-3", "30/02/2020", " 2020-02-29 ", "NA", "03/02/2020", "2020-02-30"]
    given = spark.createDataFrame([(str(i), code, "none", "none", "first", None, date, None) for i, (code, date) in enumerate(zip(codes, dates))],
                                  "BroodID string, PopID string, Species string, LocationID string, ClutchType_calculated string, "
                                  "LayDate_observed string, LayDate_min string, LayDate_max string")
    found = repair_broods(given, t.box_location, sites, t.species_codes).toPandas().sort_values("BroodID")
    assert found["PopID"].tolist() == ["abc", "ABC", "XYZ", "x yz", None, ""]
    assert [str(d) if d else None for d in found["LayDate_min"]] == ["2020-02-03", None, "2020-02-29", None, "2020-02-03", None]
    assert ["LayDate_min" in c for c in found["repaired_columns"]] == [True, False, True, False, True, False]
    assert {r["column"]: r["repairs"] for r in repair_counts(spark.createDataFrame([(["PopID"],), ([],)], "repaired_columns array<string>")).collect()}["PopID"] == 1


def check_index(brood):
    index = population_index(brood)
    found = index.toPandas()
    assert not found.duplicated(["Species", "PopID", "BreedingSeason"]).any() and (found["expected"] >= 0).all()
    pairs = breeding_pairs(brood).dropna().toPandas()
    counted = current_broods(brood).select("PopID", "BreedingSeason").dropna().distinct().toPandas()
    cells = pairs[["Species", "PopID"]].drop_duplicates().merge(counted, on="PopID")
    grid = pairs[["Species", "PopID"]].drop_duplicates().merge(cells[["Species", "BreedingSeason"]].drop_duplicates(), on="Species")
    cells = cells.merge(pairs, how="left", on=["Species", "PopID", "BreedingSeason"]).fillna({"n": 0})
    expected = grid.merge(cells, how="left", on=["Species", "PopID", "BreedingSeason"])
    both = expected.merge(found, on=["Species", "PopID", "BreedingSeason"], how="outer", suffixes=("", "_found"), indicator=True)
    assert (both["_merge"] == "both").all()
    assert both["n"].fillna(-1).tolist() == both["n_found"].fillna(-1).tolist()
    known = both[both["n"].notna()]
    for margin in ("PopID", "BreedingSeason"):
        sums = known.groupby(["Species", margin])[["n", "expected"]].sum()
        assert ((sums["expected"] - sums["n"]).abs() <= 0.01 * sums["n"]).all()
    return index


def test_expected_pairs_add_up_per_site_and_season(spark, small, odd):
    check_index(read_tables(spark, small).brood)
    totals = yearly_totals(check_index(read_tables(spark, odd).brood)).toPandas().sort_values("BreedingSeason")
    first = totals[totals["counted_pairs"] > 0].groupby("Species").first()
    assert first["relative_to_first"].round(9).eq(1).all() and totals["pairs"].notna().all()


def test_exact_site_and_season_effects_are_found(spark):
    """Made-up counts that are products of a site and a season number; one site misses two seasons."""
    sites, seasons = {"AAA": 1, "BBB": 2, "CCC": 5}, {2001: 3, 2002: 1, 2003: 4, 2004: 2}
    rows = [(f"{p}-{y}-{i}", p, y, "PARMAJ", "NB1", "first", datetime(2020, 1, 1)) for p, a in sites.items() for y, b in seasons.items()
            if (p, y) not in (("BBB", 2003), ("BBB", 2004)) for i in range(a * b)]
    brood = spark.createDataFrame(rows, "BroodID string, PopID string, BreedingSeason int, Species string, LocationID string, "
                                        "ClutchType_calculated string, SubmittedAt timestamp")
    found = {(r["PopID"], r["BreedingSeason"]): (r["n"], r["expected"]) for r in population_index(brood).collect()}
    assert len(found) == 12 and found["BBB", 2003][0] is None
    for (site, season), (_, expected) in found.items():
        assert expected == pytest.approx(sites[site] * seasons[season], rel=0.01)
    assert population_index(brood.where("false")).count() == 0


def test_every_custodian_gets_a_valid_document(spark, small, scratch):
    t = read_tables(spark, small)
    rows = {r["owner"]: r for r in metadata_by_owner(t, f"{scratch}/documents").collect()}
    texts = spark.read.text(f"{scratch}/documents", wholetext=True, recursiveFileLookup=True).select("value", "_metadata.file_path").collect()
    documents = {unquote(unquote(path)).split("owner_folder=")[1].split("/part-")[0]: ET.fromstring(text) for text, path in texts}
    assert len(documents) == len(texts) == len(rows)
    for owner, row in rows.items():
        document = documents[owner or "__unassigned__"]
        assert document.findtext(".//geographicDescription") == row["geographicDescription"]
        assert document.findtext(".//generalTaxonomicCoverage") == row["generalTaxonomicCoverage"]
        assert len(document.findall(".//taxonomicClassification")) >= row["species_count"]
        assert all(c.findtext("taxonRankName") == "Species" and c.findtext("taxonRankValue") for c in document.iter("taxonomicClassification"))
        assert [d.text for d in document.iter("calendarDate")] == [str(row[c]) for c in ("beginDate", "endDate") if row[c]]


def test_an_invalid_document_stops_the_job(spark, small, scratch):
    wrong = describe_owners(read_tables(spark, small)).withColumn("northBoundingCoordinate", F.lit(95.0))
    with pytest.raises(MetadataValidationError, match="out of range"):
        write_owner_documents(wrong, f"{scratch}/documents")
