"""Past pair counts, site circles, nearer centres, box summaries and name search against plain recounts."""

from itertools import combinations, product

import numpy as np
import oracle
import pytest
from pyspark.sql import functions as F

from nestcensus.functions.geo import EARTH_RADIUS_M
from nestcensus.operators.box_sketches import SHARED_BOXES_SQL, box_summaries, shared_boxes
from nestcensus.operators.events import breeding_pairs
from nestcensus.operators.name_search import names_within_edits
from nestcensus.operators.site_geometry import located_boxes, site_circles
from nestcensus.operators.timeline import pairs_as_known_at
from nestcensus.session import stored
from nestcensus.sources.tables import read_table, read_tables


def test_counts_on_past_dates_equal_recounts(spark, odd):
    brood = read_table(spark, odd, "brood")
    history = stored(pairs_as_known_at(brood), "history")
    moments = [r[0] for r in brood.select("SubmittedAt").distinct().orderBy("SubmittedAt").collect()]
    for moment in (moments[len(moments) // 3], moments[-1]):
        known = history.where((F.col("known_from") <= F.lit(moment)) & (F.col("known_until").isNull() | (F.col("known_until") > F.lit(moment))))
        counted = breeding_pairs(brood.where(F.col("SubmittedAt") <= F.lit(moment)))
        assert sorted(map(str, known.select(*counted.columns).collect())) == sorted(map(str, counted.collect()))


def vectors(degrees):
    lat, lon = np.radians(np.array(degrees, dtype=float)).T
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)


def smallest_radius(degrees):
    """The least radius in metres among the circles through every two and three of the points that hold all."""
    points = vectors(degrees)
    centres = [a + b for a, b in combinations(points, 2)]
    centres += [sign * np.cross(b - a, c - a) for a, b, c in combinations(points, 3) for sign in (1, -1)]
    reach = min(np.linalg.norm(points - c / np.linalg.norm(c), axis=1).max() for c in centres)
    return 2 * EARTH_RADIUS_M * np.arcsin(reach / 2)


def test_site_circles_are_the_smallest(spark):
    rng = np.random.default_rng(3)
    sites = {f"wood {i}": rng.normal((52, 5), 0.01, (14, 2)) for i in range(6)}
    sites |= {"stray": np.vstack([sites["wood 0"], [[0.0, 0.0], [5.0, 52.0]]]), "date line": rng.normal((0, 180), 0.5, (9, 2)),
              "pole": np.stack([rng.uniform(88, 90, 9), rng.uniform(-180, 180, 9)], axis=1), "row": [(50, 4 + i / 100) for i in range(9)],
              "pair": [(50.0, 4.0), (50.0, 4.1)], "one": [(51.5, 4.25)]}
    rows = [(site, float(lat), float(lon)) for site, points in sites.items() for lat, lon in points]
    found = site_circles(spark.createDataFrame(rows + rows[:20], "PopID string, Latitude double, Longitude double")).toPandas().set_index("PopID")
    assert set(found.index) == set(sites)
    for site, points in sites.items():
        row = found.loc[site]
        distance = np.linalg.norm(vectors(points) - vectors([(row.centre_latitude, row.centre_longitude)]), axis=1)
        farthest = 2 * EARTH_RADIUS_M * np.arcsin(distance.max() / 2)
        assert row.positions == len(points) and farthest <= row.radius_m + 1e-3
        assert row.radius_m == pytest.approx(0 if site == "one" else smallest_radius(points), abs=1e-3)


def test_all_occupied_positions_lie_in_their_circle(spark, odd):
    t = read_tables(spark, odd)
    boxes = located_boxes(t.brood, t.box_location)
    circles = site_circles(boxes).toPandas().set_index("PopID")
    given = boxes.toPandas()
    assert set(circles.index) == set(given["PopID"])
    for site, rows in given.groupby("PopID"):
        c = circles.loc[site]
        distance = np.linalg.norm(vectors(rows[["Latitude", "Longitude"]]) - vectors([(c.centre_latitude, c.centre_longitude)]), axis=1)
        assert 2 * EARTH_RADIUS_M * np.arcsin(distance.max() / 2) <= c.radius_m + 1e-3


def test_shared_boxes_are_close_to_the_exact_count(spark, medium):
    summaries = stored(box_summaries(read_table(spark, medium, "brood")), "summaries")
    exact = oracle.duckdb_connection(medium).sql(SHARED_BOXES_SQL).df().set_index(["season_a", "season_b"])
    found = shared_boxes(summaries).toPandas().set_index(["season_a", "season_b"])
    assert len(found) == len(exact) and set(found.index) == set(exact.index)
    exact, either = exact.loc[found.index], (exact["boxes_a"] + exact["boxes_b"] - exact["shared"]).loc[found.index]
    for column, allowed in (("boxes_a", exact["boxes_a"]), ("boxes_b", exact["boxes_b"]), ("shared", either)):
        assert ((found[column] - exact[column]).abs() <= 0.05 * allowed).all()
    site = summaries.groupBy("PopID").count().orderBy(F.desc("count")).first()["PopID"]
    seasons = summaries.where(F.col("PopID") == site).count()
    assert shared_boxes(summaries, [site]).count() == seasons * (seasons - 1) // 2


def test_summaries_beyond_their_exact_size(spark):
    # Two made-up seasons of 60,000 and 50,000 boxes, 20,000 of them in both.
    brood = spark.range(110000).select(
        F.col("id").cast("string").alias("BroodID"), F.lit("AAA").alias("PopID"), F.when(F.col("id") < 60000, 2001).otherwise(2002).alias("BreedingSeason"),
        F.when(F.col("id") < 60000, F.col("id")).otherwise(F.col("id") - 20000).cast("string").alias("LocationID"),
        F.lit("2003-01-01").cast("timestamp_ntz").alias("SubmittedAt"))
    row = shared_boxes(box_summaries(brood)).first()
    assert row["boxes_a"] == pytest.approx(60000, rel=0.05) and row["boxes_b"] == pytest.approx(50000, rel=0.05)
    assert row["shared"] == pytest.approx(20000, abs=0.05 * 90000)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_every_known_name_within_two_edits_is_found(spark):
    # Made-up names over few letters, so that many are close; with empty, short and accented ones.
    rng = np.random.default_rng(5)
    texts = ["", "a", "ab", "é", "Émile bé", "PARUS  major", " parus\tmajor ", "paras majr", "parus major"]
    texts += ["".join(rng.choice(list("abé "), rng.integers(1, 9))) for _ in range(150)]
    names, known = texts[::2] + ["parus mjor", None], texts[1::2] + ["Parus major", None]
    found = names_within_edits(spark.createDataFrame([(n,) for n in names], "name string"),
                               spark.createDataFrame([(n,) for n in known], "canonicalname string")).collect()
    plain = lambda t: " ".join(t.lower().split())
    expected = {(a, b, d) for a, b in product(set(names) - {None}, set(known) - {None}) if (d := edit_distance(plain(a), plain(b))) <= 2}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
