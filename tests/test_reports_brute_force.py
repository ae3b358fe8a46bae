"""Forecast, outlier scores and the coverage XML against direct recomputation."""

import math
import xml.etree.ElementTree as ET

import numpy as np

from nestcensus.operators import broods, events
from nestcensus.plans import queries as q
from nestcensus.sources.tables import read_tables


def test_pairs_forecast_matches_pandas(spark, small):
    t = read_tables(spark, small)
    counted = broods.current_broods(t.brood).select("PopID", "BreedingSeason").dropna().distinct().toPandas()
    pairs = events.breeding_pairs(t.brood).toPandas().dropna(subset=["PopID", "Species", "BreedingSeason"])
    series = pairs[["PopID", "Species"]].drop_duplicates().merge(counted, on="PopID")
    pairs = series.merge(pairs, how="left", on=["PopID", "Species", "BreedingSeason"]).fillna({"n": 0})
    newest = int(pairs["BreedingSeason"].max())
    got = {(r["PopID"], r["Species"]): r for r in q.pairs_forecast(spark, small).collect()}
    assert len(got) == pairs.groupby(["PopID", "Species"]).ngroups
    for (pop, sp), g in pairs.groupby(["PopID", "Species"]):
        x, y = g["BreedingSeason"].astype(float).to_numpy(), g["n"].astype(float).to_numpy()
        last = int(x.max())
        w = 0.8 ** (last - x)
        xm, ym = np.average(x, weights=w), np.average(y, weights=w)
        slope = np.average((x - xm) * (y - ym), weights=w) / np.average((x - xm) ** 2, weights=w) if len(x) > 1 else 0.0
        expect = max(0.0, ym + slope * (newest + 1 - xm) * 0.5)
        r = got[(pop, sp)]
        assert r["last_season"] == last and r["forecast_season"] == newest + 1
        assert abs(r["forecast_n"] - round(expect, 2)) <= 0.011


def _approx_median(values):
    s = sorted(values)
    return s[max(0, math.ceil(0.5 * len(s)) - 1)]


def test_coverage_xml_round_trips_the_coverage_tables(spark, small):
    row = q.coverage_xml_fragment(spark, small).first()
    root = ET.fromstring(row["coverage_xml"])
    geo = q.geographic_coverage(spark, small).first()
    box = root.find("geographicCoverage/boundingCoordinates")
    for tag in ("westBoundingCoordinate", "eastBoundingCoordinate", "northBoundingCoordinate",
                "southBoundingCoordinate"):
        assert float(box.find(tag).text) == geo[tag]
    tmp = q.temporal_coverage(spark, small).first()
    dates = [e.text for e in root.iter("calendarDate")]
    assert dates == [str(tmp["beginDate"]), str(tmp["endDate"])]
    taxa = sorted((r["taxonRankValue"], r["taxonId"]) for r in q.taxonomic_coverage(spark, small).collect())
    in_xml = sorted((c.find("taxonRankValue").text, int(c.find("taxonId").text))
                    for c in root.iter("taxonomicClassification"))
    assert in_xml == taxa and row["taxon_count"] == len(taxa)
