"""Invariants that hold on any input."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nestcensus.operators import archive, broods, events
from nestcensus.plans import queries as q
from nestcensus.schemas import BROOD_DDL
from nestcensus.sources.tables import read_tables


def test_pairs_sum_to_first_clutches(spark, medium):
    t = read_tables(spark, medium)
    total = events.breeding_pairs(t.brood).agg(F.sum("n")).first()[0]
    assert total == broods.first_clutches(t.brood).count()


def test_sample_size_between_one_and_n(spark, medium):
    g = events.event_groups(read_tables(spark, medium).brood)
    bad = g.where((F.col("sampleSizeValue") < 1) | (F.col("sampleSizeValue") > F.col("n"))).count()
    assert bad == 0


def test_uncertainty_is_positive_multiple_of_100(spark, medium):
    unc = q.spatial_extent(spark, medium)
    assert unc.where(F.col("coordinateUncertaintyInMeters").isNotNull()
                     & ((F.col("coordinateUncertaintyInMeters") % 100 != 0)
                        | (F.col("coordinateUncertaintyInMeters") <= 0))).count() == 0


def test_result_does_not_depend_on_partitioning(spark, small):
    t = read_tables(spark, small)
    a = sorted(archive.event_core(t.brood, t.box_location, t.pop_codes, t.extent_overrides).collect())
    shuffled = t.brood.repartition(7, F.rand(3))
    b = sorted(archive.event_core(shuffled, t.box_location, t.pop_codes, t.extent_overrides).collect())
    assert a == b


_versions = st.lists(st.tuples(st.sampled_from(["B1", "B2", "B3"]), st.integers(0, 5),
                               st.sampled_from(["first", "second", "First", None]),
                               st.sampled_from(["AAA", "BBB", None])), min_size=1, max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(_versions)
def test_current_broods_picks_latest_version(spark, rows):
    t0 = dt.datetime(2020, 1, 1)
    data = [(b, pop, 2020, "SP", None, "L", None, None, None, ctype, None, None, None, None, None, None, None,
             t0 + dt.timedelta(hours=h)) for b, h, ctype, pop in rows]
    # keep the promise that rows equal in BroodID and SubmittedAt are copies
    seen = {}
    for r in data:
        seen.setdefault((r[0], r[-1]), r)
    data = list(seen.values()) + [r for r in data if seen[(r[0], r[-1])] == r][:3]
    df = spark.createDataFrame(data, BROOD_DDL)
    expect = {}
    for r in data:
        if r[0] not in expect or r[-1] > expect[r[0]][-1]:
            expect[r[0]] = r
    got = {r["BroodID"]: tuple(r) for r in broods.current_broods(df).collect()}
    assert got == {k: tuple(v) for k, v in expect.items()}
    n = sum(1 for v in expect.values() if v[9] == "first")
    assert (events.breeding_pairs(df).agg(F.sum("n")).first()[0] or 0) == n
