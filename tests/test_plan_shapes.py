"""Plans stay on the JVM, push filters and columns into the scan, and never put all
rows into one partition."""

import pytest
from nestcensus.plans import queries as q
from nestcensus.sources.tables import read_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["event_core", "occurrence_extension", "spatial_extent", "location_audit",
                                  "site_season_summary", "box_occupancy", "brood_quarantine",
                                  "approx_sample_size", "sampled_site_points", "top_sites_per_species"])
def test_no_python_and_no_single_partition(spark, small, name):
    plan = _plan(getattr(q, name)(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_scan_reads_only_needed_columns(spark, small):
    df = q.breeding_pairs(spark, small)
    text = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "brood" in line]
    assert scan and "ExperimentID" not in scan[0] and "FemaleID" not in scan[0]


def test_site_filter_reaches_the_box_scan(spark, small):
    from nestcensus.operators import spatial
    from nestcensus.sources.tables import read_tables

    t = read_tables(spark, small)
    text = _plan(spatial.site_points(t.brood, t.box_location, pop_id="GEI"))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "box_location" in line]
    assert scans and all("EqualTo(PopID,GEI)" in line for line in scans)


def test_the_published_tables_never_read_the_feed_again(spark, small):
    from nestcensus.plans.publish import map_to_archive
    from nestcensus.sources.tables import read_tables

    archive = map_to_archive(read_tables(spark, small))
    for df in (archive.event, archive.occurrence, archive.taxon_information, archive.location_information, q.event_core(spark, small)):
        assert not any(path.endswith("/brood.parquet") for path in df.inputFiles())
