"""Sketches, samples, trimming, linkage and learned estimates against exact or
brute-force answers."""

import math
from collections import defaultdict

import pandas as pd

from nestcensus.operators import approx, events, graph, spatial, trimming
from nestcensus.sources.tables import read_tables


def test_approx_sample_size_close_to_exact(spark, medium):
    t = read_tables(spark, medium)
    a = approx.approx_sample_size(t.brood)
    e = events.sample_size(t.brood)
    j = a.join(e, [a[k].eqNullSafe(e[k]) for k in events.GROUP_KEYS]).select("approx_sample_size", "sampleSizeValue")
    rows = j.collect()
    assert len(rows) == e.count()
    for r in rows:
        if r["sampleSizeValue"] <= 100:
            assert abs(r["approx_sample_size"] - r["sampleSizeValue"]) <= 1
        assert abs(r["approx_sample_size"] - r["sampleSizeValue"]) <= 0.1 * r["sampleSizeValue"]


def test_quantiles_are_members_within_rank_tolerance(spark, small):
    t = read_tables(spark, small)
    q = approx.approx_lay_day_quantiles(t.brood).collect()
    from nestcensus.functions import day_of_year, strict_date
    from nestcensus.operators.broods import first_clutches
    days = (first_clutches(t.brood).select(*events.GROUP_KEYS, day_of_year(strict_date("LayDate_observed")).alias("d"))
            .where("d is not null").collect())
    groups = defaultdict(list)
    for r in days:
        groups[(r[0], r[1], r[2])].append(r["d"])
    assert len(q) == len(groups)
    for r in q:
        vals = sorted(groups[(r["PopID"], r["BreedingSeason"], r["Species"])])
        n = len(vals)
        assert r["n_dates"] == n and r["p10"] <= r["p50"] <= r["p90"]
        for qq, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - qq * n) for k in ranks) <= 0.01 * n + 1


def test_sample_per_site_is_exact_size_and_reproducible(spark):
    rows = [("BIG", f"L{i}", float(i), 0.0) for i in range(1000)] + [("SMALL", f"S{i}", 1.0, float(i)) for i in range(5)]
    pts = spark.createDataFrame(rows, "PopID string, LocationID string, Latitude double, Longitude double")
    a = approx.sample_per_site(pts, k=50, seed=3, salt_buckets=8)
    b = approx.sample_per_site(pts, k=50, seed=3, salt_buckets=8)
    counts = {r[0]: r[1] for r in a.groupBy("PopID").count().collect()}
    assert counts == {"BIG": 50, "SMALL": 5}
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.select("LocationID").distinct().count() == 55


def _haversine(lat1, lon1, lat2, lon2):
    a = (math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2))
         * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    a = min(a, 1.0)
    return 2 * 6378137.0 * math.atan2(math.sqrt(a), math.sqrt(1 - a))


def _brute_trim(df: pd.DataFrame, factor=5.0, floor=50.0):
    """The trimming rule run site by site in pandas."""
    out = {}
    for pop, g in df.groupby("PopID"):
        kept = g.copy()
        rounds = 0
        while True:
            rounds += 1
            mlat, mlon = kept["Latitude"].median(), kept["Longitude"].median()
            d = kept.apply(lambda r: _haversine(mlat, mlon, r["Latitude"], r["Longitude"]), axis=1)
            drop = d > factor * max(d.median(), floor)
            if not drop.any():
                break
            kept = kept[~drop]
        out[pop] = (len(kept), len(g) - len(kept), rounds)
    return out


def test_trimming_matches_brute_force(spark, medium):
    t = read_tables(spark, medium)
    res = {r["PopID"]: (r["kept"], r["dropped"], r["iterations"])
           for r in trimming.trimmed_site_extent(t.brood, t.box_location, t.pop_codes).collect()}
    pts = spatial.site_points(t.brood, t.box_location).select(*spatial.POSITION_KEYS).toPandas()
    assert res == _brute_trim(pts)


def test_linkage_matches_union_find(spark, medium):
    t = read_tables(spark, medium)
    got = {r["PopID"]: (r["component"], r["size"]) for r in graph.site_linkage_components(t.brood, t.box_location).collect()}
    edges = graph.site_links(t.brood, t.box_location).collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e in edges:
        ra, rb = find(e["src"]), find(e["dst"])
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = defaultdict(list)
    for n in list(parent):
        comps[find(n)].append(n)
    expect = {n: (min(m), len(m)) for m in comps.values() if len(m) >= 2 for n in m}
    assert got == expect
