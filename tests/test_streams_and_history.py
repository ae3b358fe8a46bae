"""Streaming jobs and batch merges give the same tables as the batch operators,
whatever the batch boundaries, repeats or restarts."""

import pytest
from pyspark.sql import functions as F

import oracle
from nestcensus.operators import archive, broods, events
from nestcensus.plans.history import BatchLog, BroodStore, EventTable, archive_diff, incremental_archive_refresh
from nestcensus.sources.tables import read_tables


@pytest.fixture(scope="module")
def tables(spark, small):
    return read_tables(spark, small)


def _deliver(brood, source, files=4):
    brood.repartitionByRange(files, "SubmittedAt").write.parquet(source)


def _same(a, b):
    assert oracle.normalized_rows([tuple(r) for r in a.collect()]) == oracle.normalized_rows(
        [tuple(r) for r in b.collect()])


def test_commits_are_read_without_python(spark, scratch):
    log = BatchLog(spark, scratch)
    assert log.last_committed() is None and log.append(3, spark.range(2)) and not log.append(3, spark.range(2))
    assert log.last_committed() == 3 and log.read().count() == 2
    for commits in (BatchLog(spark, f"{scratch}/none").commits(), log._marker(1, "a")):
        assert "ExistingRDD" not in commits._jdf.queryExecution().executedPlan().toString()


def test_brood_store_ignores_order_and_repeats(spark, tables, scratch):
    b = tables.brood.withColumn("_k", F.pmod(F.xxhash64("BroodID", "SubmittedAt"), F.lit(3)))
    parts = [b.where(F.col("_k") == i).drop("_k") for i in range(3)]
    store = BroodStore(spark, scratch)
    store.initialise(parts[2])
    assert store.merge(1, parts[1])
    assert store.merge(2, parts[0])
    assert not store.merge(1, parts[0])
    _same(store.table(), broods.current_broods(tables.brood))


def test_incremental_refresh_equals_rebuild(spark, tables, scratch):
    cut = [F.lit(x).cast("timestamp_ntz") for x in ("2010-01-01", "2020-01-01")]
    initial = tables.brood.where(F.col("SubmittedAt") < cut[0])
    batches = [(1, tables.brood.where((F.col("SubmittedAt") >= cut[0]) & (F.col("SubmittedAt") < cut[1]))),
               (2, tables.brood.where(F.col("SubmittedAt") >= cut[1]))]
    t = EventTable(spark, scratch, tables.box_location, tables.pop_codes, tables.extent_overrides)
    got = incremental_archive_refresh(t, initial, batches)
    _same(got, archive.event_core(tables.brood, tables.box_location, tables.pop_codes, tables.extent_overrides))
    again = incremental_archive_refresh(t, initial, batches)
    _same(again, got)


def test_event_table_stores_only_what_events_need(spark, tables, scratch):
    t = EventTable(spark, scratch, tables.box_location, tables.pop_codes, tables.extent_overrides)
    t.publish_initial(tables.brood)
    assert set(t.broods.table().columns) == set(events.ARCHIVE_BROOD_COLUMNS)
    assert "Window" not in t.broods.table(only={0})._jdf.queryExecution().executedPlan().toString()


def test_archive_diff_kinds(spark):
    prev = spark.createDataFrame([("e1", 1, "a"), ("e2", 2, None), ("e3", 3, "c")], "eventID string, n int, d string")
    cur = spark.createDataFrame([("e1", 1, "a"), ("e2", 2, "b"), ("e4", 4, "d")], "eventID string, n int, d string")
    got = {r["eventID"]: (r["change"], r["changed_columns"]) for r in archive_diff(prev, cur).collect()}
    assert got == {"e2": ("changed", ["d"]), "e3": ("removed", []), "e4": ("added", [])}
