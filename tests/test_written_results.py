"""What the jobs leave on storage, restarts with other batches, and loops without a round limit."""

import re
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from nestcensus.operators.graph import connected_components
from nestcensus.plans.history import EventTable, incremental_archive_refresh
from nestcensus.plans.publish import archives_by_owner, quarantine_deliveries
from nestcensus.sources.archive_io import RoundTripError, check_round_trip, read_versioned, write_versioned
from nestcensus.sources.csv import read_species_codes_csv
from nestcensus.sources.tables import read_tables


def test_every_owner_folder_is_complete(spark, small, scratch):
    t = read_tables(spark, small)
    events = archives_by_owner(t, scratch)
    folders = {}
    for path in map(unquote, spark.read.option("recursiveFileLookup", "true").format("binaryFile").load(scratch).select("path").toPandas()["path"]):
        owner, rest = path.split("/owner_folder=")[1].split("/", 1)
        folders.setdefault(owner, set()).add(rest)
    assert len(folders) == events.select(F.coalesce("owner", F.lit("none"))).distinct().count()
    texts = spark.read.text(scratch, pathGlobFilter="meta.xml", recursiveFileLookup=True, wholetext=True).withColumn("path", F.input_file_name())
    for row in texts.collect():
        listed = set(re.findall(r"<location>(.*?)</location>", row["value"]))
        owner = unquote(row["path"]).split("/owner_folder=")[1].split("/")[0]
        assert listed == {f for f in folders[owner] if f.endswith(".csv")}
        assert {f.split("/")[0] for f in listed} == {"file=breeding_event", "file=breeding_occurrence"}


def test_an_empty_table_replaces_a_stored_one(spark, scratch):
    full = spark.range(5)
    write_versioned(full.where("false"), scratch)
    assert read_versioned(spark, scratch).count() == 0
    write_versioned(full, scratch)
    assert read_versioned(spark, scratch).count() == 5
    write_versioned(full.where("false"), scratch)
    stored = read_versioned(spark, scratch)
    assert stored.count() == 0 and stored.columns == ["id"]


def test_csv_paths_may_hold_spaces_and_letters_of_any_alphabet(spark, scratch):
    folder = f"{scratch}/Kohl meise é"
    spark.createDataFrame([("PARMAJ", "Parus major", "Great tit")], "Species string, BinomialName string, CommonName string").write.csv(
        folder, header=True)
    assert [r["Species"] for r in read_species_codes_csv(spark, folder).collect()] == ["PARMAJ"]


def test_refresh_resumes_with_batches_cut_differently(spark, small, scratch):
    t = read_tables(spark, small)
    cuts = t.brood.select(F.percentile(F.unix_micros(F.col("SubmittedAt").cast("timestamp")), F.array(*map(F.lit, (0.7, 0.8, 0.9))))).first()[0]
    at = F.unix_micros(F.col("SubmittedAt").cast("timestamp"))
    between = lambda a, b: t.brood.where((at > a) & (at <= b))
    table = lambda name: EventTable(spark, f"{scratch}/{name}", t.box_location, t.pop_codes, t.extent_overrides)
    initial = between(-(1 << 60), cuts[0])
    incremental_archive_refresh(table("resumed"), initial, [(1, between(cuts[0], cuts[1]))])
    resumed = incremental_archive_refresh(table("resumed"), initial, [(1, between(cuts[0], 1 << 60))])
    whole = table("whole")
    whole.publish_initial(t.brood)
    expected = whole.table()
    assert resumed.exceptAll(expected).count() == 0 and expected.exceptAll(resumed).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(400).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = connected_components(chain.unionByName(spark.createDataFrame([(900, 901), (901, 900), (5, 5)], "src long, dst long")))
    assert {r["node"]: r["component"] for r in found.collect()} == {**{i: 0 for i in range(401)}, 900: 900, 901: 900}


def test_every_delivered_row_is_held_or_accepted(spark, small, scratch):
    t = read_tables(spark, small)
    held, accepted = quarantine_deliveries(t, scratch)
    assert held.count() and held.where("size(rules) = 0").count() == 0 and accepted.columns == t.brood.columns
    both, delivered = held.select(*t.brood.columns).unionByName(accepted), t.brood.distinct()
    assert both.exceptAll(delivered).count() == 0 and delivered.exceptAll(both).count() == 0


def test_round_trip_check_finds_one_changed_value(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None)], "id int, name string")
    check_round_trip(rows, rows.orderBy(F.desc("id")))
    with pytest.raises(RoundTripError):
        check_round_trip(rows, rows.withColumn("name", F.coalesce("name", F.lit("b"))))
