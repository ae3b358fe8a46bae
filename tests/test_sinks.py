"""Round trips through the CSV, descriptor and side-table sinks."""

import datetime as dt

import pytest

import oracle
from pyspark.sql import functions as F

from fixture_tables import fixture_tables
from nestcensus.plans.publish import map_to_archive, publish
from nestcensus.schemas import BROOD_DDL
from nestcensus.sources import archive_io
from nestcensus.sources.csv import CSV_WRITE_OPTIONS, read_brood_csv, read_csv_folder, write_csv_folder

# Published term bindings of the Event core, index 0 to 19.
EVENT_TERMS = [
    "http://rs.tdwg.org/dwc/terms/eventID", "http://rs.tdwg.org/dwc/terms/samplingProtocol",
    "http://rs.tdwg.org/dwc/terms/sampleSizeValue", "http://rs.tdwg.org/dwc/terms/sampleSizeUnit",
    "http://rs.tdwg.org/dwc/terms/eventDate", "http://rs.tdwg.org/dwc/terms/startDayOfYear",
    "http://rs.tdwg.org/dwc/terms/endDayOfYear", "http://rs.tdwg.org/dwc/terms/year",
    "http://rs.tdwg.org/dwc/terms/continent", "http://rs.tdwg.org/dwc/terms/country",
    "http://rs.tdwg.org/dwc/terms/countryCode", "http://rs.tdwg.org/dwc/terms/decimalLatitude",
    "http://rs.tdwg.org/dwc/terms/decimalLongitude", "http://rs.tdwg.org/dwc/terms/geodeticDatum",
    "http://rs.tdwg.org/dwc/terms/coordinateUncertaintyInMeters", "http://rs.tdwg.org/dwc/terms/verbatimLocality",
    "http://purl.org/dc/elements/1.1/type", "http://purl.org/dc/elements/1.1/language",
    "http://rs.tdwg.org/dwc/terms/institutionID", "http://rs.tdwg.org/dwc/terms/institutionCode",
]
# Published term bindings of the Occurrence extension, index 1 to 17.
OCCURRENCE_TERMS = [
    "http://rs.tdwg.org/dwc/terms/occurrenceID", "http://rs.tdwg.org/dwc/terms/organismQuantity",
    "http://rs.tdwg.org/dwc/terms/organismQuantityType", "http://rs.tdwg.org/dwc/terms/occurrenceStatus",
    "http://rs.tdwg.org/dwc/terms/basisOfRecord", "http://rs.tdwg.org/dwc/terms/scientificName",
    "http://rs.tdwg.org/dwc/terms/kingdom", "http://rs.tdwg.org/dwc/terms/phylum", "http://rs.tdwg.org/dwc/terms/class",
    "http://rs.tdwg.org/dwc/terms/order", "http://rs.tdwg.org/dwc/terms/family", "http://rs.tdwg.org/dwc/terms/genus",
    "http://rs.tdwg.org/dwc/terms/genericName", "http://rs.tdwg.org/dwc/terms/specificEpithet",
    "http://rs.tdwg.org/dwc/terms/taxonRank", "http://rs.tdwg.org/dwc/terms/vernacularName",
    "http://rs.tdwg.org/dwc/terms/taxonomicStatus",
]


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # invented values with commas, quotes, edge spaces and non-ASCII letters
    rows = [("a,b", 'say "hi"', " lead and trail ", None, "Øster Ærø", 0.0001),
            ("x", "line", "plain", "v", "Świerbrook", 52.123456789)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f double")
    write_csv_folder(df, f"{scratch}/t")
    back = read_csv_folder(spark, f"{scratch}/t", "a string, b string, c string, d string, e string, f double")
    assert oracle.normalized_rows(back.collect()) == oracle.normalized_rows(df.collect())
    text = "".join(r[0] for r in spark.read.text(f"{scratch}/t").collect())
    assert "E-4" not in text and "0.0001" in text


def test_archive_files_and_descriptor(spark, scratch):
    t = fixture_tables(spark)
    pub = publish(t, scratch, "test")
    rows = archive_io.descriptor_rows(spark, pub.written.descriptor).collect()
    ev = sorted((r["index"], r["term"]) for r in rows if r["file"] == "event" and r["role"] == "field")
    oc = sorted((r["index"], r["term"]) for r in rows if r["file"] == "occurrence" and r["role"] == "field")
    assert ev == list(enumerate(EVENT_TERMS))
    assert oc == list(enumerate(OCCURRENCE_TERMS, start=1))
    keys = {(r["file"], r["role"], r["index"]) for r in rows if r["term"] is None}
    assert keys == {("event", "id", 0), ("occurrence", "coreid", 0)}
    files = archive_io.descriptor_files(spark, pub.written.descriptor).collect()
    listed = {(r["file"], r["location"].rsplit("/", 1)[1]) for r in files}
    written = {("event", f.rsplit("/", 1)[1]) for f in pub.written.event_files} | {
        ("occurrence", f.rsplit("/", 1)[1]) for f in pub.written.occurrence_files}
    assert listed == written
    a = map_to_archive(t)
    back_ev = archive_io.read_event(spark, pub.written.event_dir)
    assert oracle.normalized_rows(back_ev.collect()) == oracle.normalized_rows(a.event.collect())
    protocol = back_ev.select("samplingProtocol").distinct().collect()
    assert [r[0] for r in protocol] == ['Weekly checks, "standard" method']


def test_an_empty_text_is_written_as_an_empty_field(spark, scratch):
    a = map_to_archive(fixture_tables(spark))
    occurrence = a.occurrence.withColumn("vernacularName", F.lit(""))
    written = archive_io.write_archive(a.event, occurrence, scratch, "breeding")
    found = archive_io.read_occurrence(spark, written.occurrence_dir)
    archive_io.check_round_trip(occurrence, found)
    assert found.where("vernacularName IS NOT NULL").count() == 0


def test_side_tables_replace_on_rewrite(spark, scratch):
    t = fixture_tables(spark)
    a = map_to_archive(t)
    archive_io.write_side_tables(a.taxon_information, a.location_information, scratch)
    archive_io.write_side_tables(a.taxon_information.limit(1), a.location_information, scratch)
    taxa, sites = archive_io.read_side_tables(spark, scratch)
    assert taxa.count() == 1
    assert oracle.normalized_rows(sites.collect()) == oracle.normalized_rows(a.location_information.collect())
    assert [(f.name, f.dataType) for f in sites.schema] == [(f.name, f.dataType) for f in a.location_information.schema]


def test_brood_csv_by_header_and_missing_column(spark, scratch):
    # invented delivery rows, with one malformed and one impossible lay date
    rows = [("B-1", "AAA", 2020, "SP", None, "L1", None, None, None, "first", "2020-04-01", "1/4/2020", "2020-02-30",
             5, 4, 3, None, dt.datetime(2020, 6, 1, 1, 2, 3, 456789))]
    df = spark.createDataFrame(rows, BROOD_DDL)
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    text.select(*reversed(text.columns)).write.options(**CSV_WRITE_OPTIONS).option("nullValue", "NA").csv(f"{scratch}/a")
    text.write.options(**CSV_WRITE_OPTIONS).option("nullValue", "NA").csv(f"{scratch}/b")
    got = read_brood_csv(spark, [f"{scratch}/a", f"{scratch}/b"]).collect()
    assert len(got) == 2
    for r in got:
        assert r["LayDate_observed"] == dt.date(2020, 4, 1) and r["LayDate_min"] is None and r["LayDate_max"] is None
        assert r["SubmittedAt"] == dt.datetime(2020, 6, 1, 1, 2, 3, 456789) and r["BreedingSeason"] == 2020
    text.drop("Plot").write.options(**CSV_WRITE_OPTIONS).csv(f"{scratch}/c")
    with pytest.raises(ValueError, match="Plot"):
        read_brood_csv(spark, [f"{scratch}/c"])


def test_metadata_validation_stops_on_bad_document():
    from nestcensus.plans.metadata import MetadataValidationError, validate_coverage_document
    good = ("<coverage><geographicCoverage><geographicDescription>Study sites: Aldry</geographicDescription><boundingCoordinates>"
            "<westBoundingCoordinate>1.5</westBoundingCoordinate><eastBoundingCoordinate>2.25</eastBoundingCoordinate>"
            "<northBoundingCoordinate>41.125</northBoundingCoordinate><southBoundingCoordinate>40.5</southBoundingCoordinate>"
            "</boundingCoordinates></geographicCoverage><temporalCoverage><rangeOfDates><beginDate><calendarDate>2001-04-02"
            "</calendarDate></beginDate><endDate><calendarDate>2011-06-03</calendarDate></endDate></rangeOfDates></temporalCoverage>"
            "<taxonomicCoverage><generalTaxonomicCoverage>One taxon</generalTaxonomicCoverage><taxonomicClassification>"
            "<taxonRankName>Species</taxonRankName><taxonRankValue>Avis ficta</taxonRankValue><taxonId provider=\"x\">12</taxonId>"
            "</taxonomicClassification></taxonomicCoverage></coverage>")
    validate_coverage_document(good)
    with pytest.raises(MetadataValidationError):
        validate_coverage_document(good.replace("1.5<", "1.0E-4<"))
    with pytest.raises(MetadataValidationError):
        validate_coverage_document(good.replace("2001-04-02", "2030-01-01"))
    with pytest.raises(MetadataValidationError):
        validate_coverage_document(good.replace("<coverage>", "<coverage><x/>"))
    with pytest.raises(MetadataValidationError):
        validate_coverage_document(good.replace("Study sites: Aldry", " "))
