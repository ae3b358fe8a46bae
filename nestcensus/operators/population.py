"""Population index: breeding pairs expected where a site was not counted.

For each species, expected pairs are a site factor times a season factor. The factors are
balanced in turn until the expected pairs of all counted site-seasons add up to the counted
ones per site and per season. Sites enter as distributed sums; only the season factors, one
number per species and year, pass through the driver between sweeps. Where a factor tends to
zero, plain sweeps would take hundreds; the factors are therefore extrapolated from the last few.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestcensus.operators.broods import FIRST, current_broods
from nestcensus.session import stored

#: The largest relative difference left between expected and counted season totals.
TOLERANCE = 0.002


def counted_cells(brood: DataFrame) -> DataFrame:
    """``Species, PopID, BreedingSeason, n``: every season in which one of the species' sites was counted, zeros included.

    A site is counted in a season if any current brood is recorded there.
    """
    site_season = ["PopID", "BreedingSeason"]
    groups = stored(current_broods(brood, [*site_season, "Species", "ClutchType_calculated"]).dropna(subset=site_season).groupBy(
        *site_season, "Species").agg(F.count_if(F.col("ClutchType_calculated") == FIRST).alias("n")), "site_season_species")
    pairs = groups.where((F.col("n") > 0) & F.col("Species").isNotNull())
    cells = groups.select(*site_season).distinct().join(pairs.select("Species", "PopID").distinct(), "PopID")
    return cells.join(pairs, ["Species", *site_season], "left").select(
        "Species", *site_season, F.coalesce("n", F.lit(0).cast("long")).alias("n"))


class SeasonFactors:
    """The logarithms of one species' season factors on their way to the wanted season totals."""

    #: Sweeps to extrapolate from, and how far a logarithm may move in one.
    MEMORY, REACH = 4, 4.0

    def __init__(self, wanted: dict[int, int]):
        self.seasons = [season for season, n in sorted(wanted.items()) if n > 0]
        self.wanted = np.array([wanted[season] for season in self.seasons], float)
        self.logs, self.tried, self.error = np.zeros(len(self.seasons)), [], np.inf

    def factors(self) -> dict[int, float]:
        return dict(zip(self.seasons, np.exp(self.logs).tolist()))

    def improve(self, sums: dict[int, float], tolerance: float) -> bool:
        """Take the sums of the site factors per season; returns whether the totals already agree."""
        miss = np.log(self.wanted) - np.log([sums[season] for season in self.seasons]) - self.logs
        error = np.abs(np.expm1(-miss)).max()
        if error <= tolerance:
            return True
        if error > 2 * self.error:
            self.tried = []
        self.tried, self.error = [*self.tried, (self.logs, miss)][-self.MEMORY:], error
        step = miss
        if len(self.tried) > 1:
            logs, misses = (np.diff(np.array(x), axis=0).T for x in zip(*self.tried))
            step = miss - (logs + misses) @ np.linalg.lstsq(misses, miss, rcond=1e-10)[0]
        self.logs = self.logs + step * min(1.0, self.REACH / np.abs(step).max())
        return False


def balance(cells: DataFrame, tolerance: float = TOLERANCE) -> tuple[DataFrame, DataFrame]:
    """The factors per species and site, and per species and season (``site_factor``, ``season_factor``)."""
    spark = cells.sparkSession
    sites = stored(cells.groupBy("Species", "PopID").agg(
        F.sum("n").alias("total"), F.collect_list("BreedingSeason").alias("seasons")), "site_totals")
    wanted: dict[str, dict[int, int]] = {}
    for species, season, n in cells.groupBy("Species", "BreedingSeason").agg(F.sum("n")).collect():
        wanted.setdefault(species, {})[season] = n
    models = {species: SeasonFactors(totals) for species, totals in wanted.items()}
    while True:
        factors = spark.createDataFrame([(s, m.factors()) for s, m in models.items()], "Species string, factors map<int,double>")
        reach = F.aggregate("seasons", F.lit(0.0), lambda total, season: total + F.coalesce(F.col("factors")[season], F.lit(0.0)))
        weighed = sites.join(factors, "Species").select("Species", "PopID", "seasons", (F.col("total") / reach).alias("site_factor"))
        sums: dict[str, dict[int, float]] = {species: {} for species in models}
        for species, season, total in weighed.select("Species", "site_factor", F.explode("seasons").alias("season")).groupBy(
                "Species", "season").agg(F.sum("site_factor")).collect():
            sums[species][season] = total
        if all([model.improve(sums[species], tolerance) for species, model in models.items()]):
            rows = [(species, season, model.factors().get(season, 0.0)) for species, model in models.items() for season in wanted[species]]
            return (stored(weighed.drop("seasons"), "site_factors"),
                    spark.createDataFrame(rows, "Species string, BreedingSeason int, season_factor double"))


def population_index(brood: DataFrame) -> DataFrame:
    """``Species, PopID, BreedingSeason, n, expected`` for every site of a species and season in which any of them was counted.

    ``n`` is 0 where the site was counted without pairs and null where it was not counted.
    """
    cells = stored(counted_cells(brood), "counted_cells")
    site_factors, season_factors = balance(cells)
    return site_factors.join(season_factors, "Species").join(cells, ["Species", "PopID", "BreedingSeason"], "left").select(
        "Species", "PopID", "BreedingSeason", "n", (F.col("site_factor") * F.col("season_factor")).alias("expected"))


def yearly_totals(index: DataFrame) -> DataFrame:
    """Pairs per species and season, expected ones where a site was not counted, also relative to the first season with pairs."""
    totals = index.groupBy("Species", "BreedingSeason").agg(
        F.sum(F.coalesce("n", "expected")).alias("pairs"), F.sum("n").alias("counted_pairs"))
    # One row per season; a species has as many as there are years.
    series = Window.partitionBy("Species").orderBy("BreedingSeason").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.first(F.when(F.col("counted_pairs") > 0, F.col("pairs")), ignorenulls=True).over(series)
    return totals.withColumn("relative_to_first", F.col("pairs") / first)
