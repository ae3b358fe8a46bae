"""Archives in different layouts, made up for the tests, are read by their descriptors alone."""

import pytest
from pyspark.errors import AnalysisException

from nestcensus.operators.archive import Archive
from nestcensus.plans.publish import map_to_archive
from nestcensus.sources.archive_io import write_archive, write_text_document
from nestcensus.sources.harvest import HARVEST_COLUMNS, DescriptorError, find_archives, harvest_archives
from nestcensus.sources.tables import read_tables

TERMS = "http://rs.tdwg.org/dwc/terms/"
DESCRIPTOR = f"""<archive xmlns="http://rs.tdwg.org/dwc/text/">
  <core fieldsTerminatedBy="\\t" fieldsEnclosedBy="" ignoreHeaderLines="0" rowType="{TERMS}Event">
    <files><location>tables/[1] events.txt</location></files><id index="2"/>
    <field index="0" term="{TERMS}verbatimLocality"/><field index="1" term="{TERMS}year"/>
    <field default="NL" term="{TERMS}countryCode"/>
  </core>
  <extension fieldsTerminatedBy=";" fieldsEnclosedBy="'" ignoreHeaderLines="1" rowType="{TERMS}Occurrence">
    <files><location>one.csv</location><location>two.csv</location></files><coreid index="1"/>
    <field index="0" term="{TERMS}occurrenceID"/><field index="2" term="{TERMS}vernacularName"/>
  </extension>
</archive>"""


@pytest.fixture
def archives(spark, small, scratch):
    made: Archive = map_to_archive(read_tables(spark, small))
    write_archive(made.event, made.occurrence, f"{scratch}/published/a", "breeding")
    write_text_document(spark, DESCRIPTOR, f"{scratch}/published/b/meta.xml")
    # The second event has the id of an event of the first archive.
    shared = made.event.where("verbatimLocality IS NOT NULL").first()["eventID"]
    write_text_document(spark, f' "Old" wood \t1999\tx\nHeath\t\t{shared}\n', f"{scratch}/published/b/tables/[1] events.txt")
    write_text_document(spark, "year;year;year\no1;x;'It''s; a tit'\no2;gone;''\n", f"{scratch}/published/b/one.csv")
    write_text_document(spark, f"year;year;year\no3;{shared}; é \n", f"{scratch}/published/b/two.csv")
    return made, f"{scratch}/published", shared


def test_archives_of_different_layouts_become_one_table(spark, archives, scratch):
    made, folder, shared = archives
    found = harvest_archives(spark, folder, f"{scratch}/combined")
    assert found.columns == HARVEST_COLUMNS
    event = {"verbatimLocality", "year", "countryCode"}
    rows = {r["occurrenceID"]: {k: v for k, v in r.asDict().items() if v is not None and k != "occurrenceID"} for r in found.collect()}
    assert rows.pop("o1") == {"eventID": "x", "vernacularName": "It's; a tit", "verbatimLocality": ' "Old" wood ', "year": 1999, "countryCode": "NL"}
    assert rows.pop("o2") == {"eventID": "gone"}
    assert rows.pop("o3") == {"eventID": shared, "vernacularName": " é ", "verbatimLocality": "Heath", "countryCode": "NL"}
    assert event & set(made.occurrence.columns) == set()
    expected = made.occurrence.join(made.event, "eventID", "left").select(*HARVEST_COLUMNS)
    assert rows == {r["occurrenceID"]: {k: v for k, v in r.asDict().items() if v is not None and k != "occurrenceID"} for r in expected.collect()}


def test_equal_layouts_share_a_scan_and_a_missing_file_fails(spark, archives, scratch):
    _, folder, _ = archives
    write_text_document(spark, DESCRIPTOR, f"{folder}/c/meta.xml")
    assert len(find_archives(spark, folder)) == 4
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        harvest_archives(spark, folder, f"{scratch}/combined")


def test_unsupported_descriptor_fails(spark, scratch):
    write_text_document(spark, DESCRIPTOR.replace('ignoreHeaderLines="1"', 'ignoreHeaderLines="2"'), f"{scratch}/d/meta.xml")
    with pytest.raises(DescriptorError):
        find_archives(spark, scratch)
