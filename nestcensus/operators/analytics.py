"""Reports over the annual series: seasons, sites, species and trends.

These work on the brood feed reduced to current versions, or on the breeding-pair
table (one row per site, season and species), which is small next to the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestcensus.operators.broods import FIRST, current_broods
from nestcensus.operators.events import GROUP_KEYS, event_information
from nestcensus.operators.sqltext import CURRENT_BROODS_CTE, FIRST_CLUTCHES_CTE
from nestcensus.params import DEFAULT_PARAMETERS

TOP_SITES = 5
MIN_TREND_SEASONS = 5


def site_season_summary(brood: DataFrame) -> DataFrame:
    """Per site and season: broods, first clutches, species with first clutches, boxes used.

    Broods are counted per box first, so the second step has one row per box and a short
    list of species, and no row is copied for the distinct counts.
    """
    cur = current_broods(brood, ["PopID", "BreedingSeason", "Species", "LocationID", "ClutchType_calculated"])
    is_first = F.col("ClutchType_calculated") == FIRST
    per_box = cur.groupBy("PopID", "BreedingSeason", "LocationID").agg(
        F.count(F.lit(1)).alias("broods"), F.count_if(is_first).alias("first_clutches"),
        F.array_sort(F.collect_set(F.when(is_first, F.col("Species")))).alias("_species"))
    return per_box.groupBy("PopID", "BreedingSeason").agg(
        F.sum("broods").alias("broods"), F.sum("first_clutches").alias("first_clutches"),
        F.size(F.array_distinct(F.flatten(F.collect_set("_species")))).cast("bigint").alias("species"),
        F.count("LocationID").alias("boxes_used"))


def box_occupancy(brood: DataFrame, box_location: DataFrame) -> DataFrame:
    """Share of a site's available boxes that held a current brood, per site and season.

    A box record is available in every season from StartSeason to EndSeason, or from
    StartSeason on if it is open. Only the seasons between its site's first and last
    broods matter, so a record expands to no more than those. Rows of (site, season, box)
    keep every shuffle keyed on all three, and a large site is spread over many tasks.
    """
    cur = current_broods(brood, ["PopID", "BreedingSeason", "LocationID"]).where(
        F.col("PopID").isNotNull() & F.col("BreedingSeason").isNotNull())
    groups = cur.select("PopID", "BreedingSeason").distinct()
    span = groups.groupBy("PopID").agg(F.min("BreedingSeason").alias("_first"), F.max("BreedingSeason").alias("_last"))
    boxes = box_location.where(F.col("StartSeason").isNotNull()).join(span, "PopID").select(
        "PopID", "LocationID", F.greatest("StartSeason", "_first").alias("_start"), F.least("EndSeason", "_last").alias("_end"))
    available = (boxes.where(F.col("_start") <= F.col("_end"))
                 .select("PopID", "LocationID", F.explode(F.sequence("_start", "_end")).alias("BreedingSeason"))
                 .distinct())
    avail_n = available.join(groups, ["PopID", "BreedingSeason"], "left_semi").groupBy("PopID", "BreedingSeason").agg(
        F.count(F.lit(1)).alias("available"))
    used = cur.select("PopID", "BreedingSeason", "LocationID").where(F.col("LocationID").isNotNull()).distinct()
    occ_n = used.join(available, ["PopID", "BreedingSeason", "LocationID"], "left_semi").groupBy(
        "PopID", "BreedingSeason").agg(F.count(F.lit(1)).alias("occupied"))
    res = groups.join(avail_n, ["PopID", "BreedingSeason"], "left").join(occ_n, ["PopID", "BreedingSeason"], "left")
    available_col = F.coalesce("available", F.lit(0)).cast("bigint")
    occupied_col = F.coalesce("occupied", F.lit(0)).cast("bigint")
    return res.select("PopID", "BreedingSeason", available_col.alias("available"), occupied_col.alias("occupied"),
                      F.when(available_col > 0, occupied_col / available_col).alias("occupancy"))


def pairs_year_over_year(pairs: DataFrame) -> DataFrame:
    """Change against the previous recorded season of the same site and species."""
    w = Window.partitionBy("PopID", "Species").orderBy("BreedingSeason")
    p = pairs.where(F.col("BreedingSeason").isNotNull())
    prev_season = F.lag("BreedingSeason").over(w)
    prev_n = F.lag("n").over(w)
    return p.select(*GROUP_KEYS, "n", prev_season.alias("prev_season"), prev_n.alias("prev_n")).select(
        *GROUP_KEYS, "n", "prev_season", "prev_n", (F.col("n") - F.col("prev_n")).alias("change"),
        (F.col("BreedingSeason") - F.col("prev_season") - 1).cast("int").alias("gap_seasons"))


def phenology_trend(events: DataFrame) -> DataFrame:
    """Least-squares trend of the season's first lay day per site and species."""
    e = events.where(F.col("year").isNotNull() & F.col("startDayOfYear").isNotNull()
                     & F.col("PopID").isNotNull() & F.col("Species").isNotNull())
    y, x = F.col("startDayOfYear").cast("double"), F.col("year").cast("double")
    return e.groupBy("PopID", "Species").agg(
        F.count(F.lit(1)).alias("seasons"), F.min("year").alias("first_season"), F.max("year").alias("last_season"),
        F.avg(y).alias("mean_start_day"), F.regr_slope(y, x).alias("slope_days_per_year"),
        F.regr_intercept(y, x).alias("intercept"),
    ).where(F.col("seasons") >= MIN_TREND_SEASONS)


def pairs_by_country_rollup(pairs: DataFrame, pop_codes: DataFrame) -> DataFrame:
    """Pairs by country, season and species with subtotals and a grand total."""
    countries = pop_codes.select("PopID", F.col("Country").alias("country"))
    p = pairs.join(countries, "PopID", "left")
    g = p.rollup("country", "BreedingSeason", "Species").agg(
        F.sum("n").cast("bigint").alias("pairs"), F.count(F.lit(1)).alias("events"), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    return g.select(level.cast("int").alias("level"), "country", "BreedingSeason", "Species", "pairs", "events")


def top_sites_per_species(pairs: DataFrame, k: int = TOP_SITES) -> DataFrame:
    """For each species, the ``k`` sites with most pairs over all seasons."""
    totals = pairs.where(F.col("Species").isNotNull() & F.col("PopID").isNotNull()).groupBy("Species", "PopID").agg(
        F.sum("n").cast("bigint").alias("total_pairs"), F.count(F.lit(1)).alias("seasons"))
    w = Window.partitionBy("Species").orderBy(F.desc("total_pairs"), F.asc("PopID"))
    return (totals.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("Species", "rank", "PopID", "total_pairs", "seasons"))


def species_season_range(pairs: DataFrame) -> DataFrame:
    """Per species code: first and last season, seasons, sites and total pairs."""
    return pairs.groupBy("Species").agg(
        F.min("BreedingSeason").alias("first_season"), F.max("BreedingSeason").alias("last_season"),
        F.count_distinct("BreedingSeason").alias("seasons"), F.count_distinct("PopID").alias("sites"),
        F.sum("n").cast("bigint").alias("pairs"))


def site_coverage_summary(pairs: DataFrame, pop_codes: DataFrame) -> DataFrame:
    """Per site in the archive: name, country, seasons, events, species and pairs."""
    agg = pairs.groupBy("PopID").agg(
        F.min("BreedingSeason").alias("first_season"), F.max("BreedingSeason").alias("last_season"),
        F.count(F.lit(1)).alias("events"), F.count_distinct("Species").alias("species"),
        F.sum("n").cast("bigint").alias("total_pairs"))
    names = pop_codes.select("PopID", F.col("PopName").alias("verbatimLocality"), F.col("CountryCode").alias("countryCode"))
    return agg.join(names, "PopID", "left").select("PopID", "verbatimLocality", "countryCode", "first_season",
                                                   "last_season", "events", "species", "total_pairs")


def pairs_forecast(counts: DataFrame, fading: float = 0.8, damping: float = 0.5) -> DataFrame:
    """The pairs per site and species in the season after the newest one, from a damped linear trend over the whole series.

    ``counts`` has a row per species and counted site-season, also those without pairs (see
    ``population.counted_cells``). Series that end early are forecast for the same season.

    The trend is fitted by weighted least squares; each season counts ``fading`` times as
    much as the one after it. It is damped towards the weighted mean, and the forecast is
    never below 0. ``residual_spread`` is the weighted root mean square residual.
    """
    p = counts.dropna(subset=["PopID", "Species", "BreedingSeason"])
    newest = p.agg(F.max("BreedingSeason")).first()[0]
    x, y = (F.col("BreedingSeason") - 2000).cast("double"), F.col("n").cast("double")
    w = F.pow(F.lit(1 / fading), x)
    sums = p.groupBy("PopID", "Species").agg(
        F.max("BreedingSeason").alias("last_season"), F.max_by("n", "BreedingSeason").alias("last_n"),
        F.count(F.lit(1)).alias("seasons_used"), F.sum(w).alias("_w"), F.sum(w * x).alias("_x"), F.sum(w * y).alias("_y"),
        F.sum(w * x * x).alias("_xx"), F.sum(w * x * y).alias("_xy"), F.sum(w * y * y).alias("_yy"))
    fit = sums.withColumns({"_xm": F.col("_x") / F.col("_w"), "_ym": F.col("_y") / F.col("_w")}).withColumns({
        "_vx": F.col("_xx") / F.col("_w") - F.col("_xm") * F.col("_xm"),
        "_cxy": F.col("_xy") / F.col("_w") - F.col("_xm") * F.col("_ym"),
        "_vy": F.col("_yy") / F.col("_w") - F.col("_ym") * F.col("_ym")})
    slope = F.when(F.col("seasons_used") > 1, F.try_divide("_cxy", "_vx")).otherwise(0.0)
    following = F.lit(newest) + 1
    forecast = F.col("_ym") + F.col("_slope") * (following - 2000 - F.col("_xm")) * damping
    return fit.withColumn("_slope", slope).select(
        "PopID", "Species", "last_season", "last_n", "seasons_used", following.cast("int").alias("forecast_season"),
        F.round(F.greatest(F.lit(0.0), forecast), 2).alias("forecast_n"), F.round("_slope", 4).alias("trend_per_season"),
        F.round(F.sqrt(F.greatest(F.lit(0.0), F.col("_vy") - F.col("_slope") * F.col("_cxy"))), 2).alias("residual_spread"))


# Reference SQL (DuckDB).
_BP_CTE = (f"{CURRENT_BROODS_CTE}, {FIRST_CLUTCHES_CTE}, "
           "bp AS (SELECT PopID, BreedingSeason, Species, count(*) AS n FROM fc GROUP BY ALL)")
SITE_SEASON_SUMMARY_SQL = (
    f"WITH {CURRENT_BROODS_CTE} SELECT PopID, BreedingSeason, count(*) AS broods, "
    "count(*) FILTER (WHERE ClutchType_calculated = 'first') AS first_clutches, "
    "count(DISTINCT CASE WHEN ClutchType_calculated = 'first' THEN Species END) AS species, "
    "count(DISTINCT LocationID) AS boxes_used FROM cur GROUP BY ALL"
)
BOX_OCCUPANCY_SQL = (
    f"WITH {CURRENT_BROODS_CTE}, g AS (SELECT DISTINCT PopID, BreedingSeason FROM cur "
    "WHERE PopID IS NOT NULL AND BreedingSeason IS NOT NULL), "
    "av AS (SELECT DISTINCT g.PopID, g.BreedingSeason, b.LocationID FROM g JOIN box_location b ON b.PopID = g.PopID "
    "AND b.StartSeason <= g.BreedingSeason AND (b.EndSeason IS NULL OR b.EndSeason >= g.BreedingSeason)), "
    "us AS (SELECT DISTINCT PopID, BreedingSeason, LocationID FROM cur WHERE LocationID IS NOT NULL), "
    "a AS (SELECT PopID, BreedingSeason, count(*) AS available FROM av GROUP BY ALL), "
    "o AS (SELECT av.PopID, av.BreedingSeason, count(*) AS occupied FROM av JOIN us ON av.PopID = us.PopID "
    "AND av.BreedingSeason = us.BreedingSeason AND av.LocationID = us.LocationID GROUP BY ALL) "
    "SELECT g.PopID, g.BreedingSeason, CAST(coalesce(a.available, 0) AS BIGINT) AS available, "
    "CAST(coalesce(o.occupied, 0) AS BIGINT) AS occupied, "
    "CASE WHEN coalesce(a.available, 0) > 0 THEN coalesce(o.occupied, 0) / a.available END AS occupancy "
    "FROM g LEFT JOIN a USING (PopID, BreedingSeason) LEFT JOIN o USING (PopID, BreedingSeason)"
)
PAIRS_YEAR_OVER_YEAR_SQL = (
    f"WITH {_BP_CTE}, p AS (SELECT *, lag(BreedingSeason) OVER w AS prev_season, lag(n) OVER w AS prev_n FROM bp "
    "WHERE BreedingSeason IS NOT NULL WINDOW w AS (PARTITION BY PopID, Species ORDER BY BreedingSeason)) "
    "SELECT PopID, BreedingSeason, Species, n, prev_season, prev_n, n - prev_n AS change, "
    "CAST(BreedingSeason - prev_season - 1 AS INT) AS gap_seasons FROM p"
)
TOP_SITES_PER_SPECIES_SQL = (
    f"WITH {_BP_CTE}, t AS (SELECT Species, PopID, sum(n) AS total_pairs, count(*) AS seasons FROM bp "
    "WHERE Species IS NOT NULL AND PopID IS NOT NULL GROUP BY ALL), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY Species ORDER BY total_pairs DESC, PopID ASC) AS rk FROM t) "
    "SELECT Species, CAST(rk AS INT) AS rank, PopID, CAST(total_pairs AS BIGINT) AS total_pairs, seasons FROM r WHERE rk <= 5"
)
SPECIES_SEASON_RANGE_SQL = (
    f"WITH {_BP_CTE} SELECT Species, min(BreedingSeason) AS first_season, max(BreedingSeason) AS last_season, "
    "count(DISTINCT BreedingSeason) AS seasons, count(DISTINCT PopID) AS sites, CAST(sum(n) AS BIGINT) AS pairs "
    "FROM bp GROUP BY Species"
)
PAIRS_BY_COUNTRY_ROLLUP_SQL = (
    f"WITH {_BP_CTE}, p AS (SELECT bp.*, pc.Country AS country FROM bp LEFT JOIN pop_codes pc ON bp.PopID = pc.PopID) "
    "SELECT CAST(CASE grouping(country, BreedingSeason, Species) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END AS INT) "
    "AS level, country, BreedingSeason, Species, CAST(sum(n) AS BIGINT) AS pairs, count(*) AS events FROM p "
    "GROUP BY ROLLUP (country, BreedingSeason, Species)"
)
SITE_COVERAGE_SUMMARY_SQL = (
    f"WITH {_BP_CTE}, a AS (SELECT PopID, min(BreedingSeason) AS first_season, max(BreedingSeason) AS last_season, "
    "count(*) AS events, count(DISTINCT Species) AS species, CAST(sum(n) AS BIGINT) AS total_pairs FROM bp GROUP BY PopID) "
    "SELECT a.PopID, p.PopName AS verbatimLocality, p.CountryCode AS countryCode, first_season, last_season, events, "
    "species, total_pairs FROM a LEFT JOIN pop_codes p ON a.PopID = p.PopID"
)


def _phenology_sql() -> str:
    from nestcensus.operators.events import EVENT_GROUPS_CTES
    return (
        f"WITH {EVENT_GROUPS_CTES}, e AS (SELECT PopID, Species, BreedingSeason AS yr, "
        "CAST(dayofyear(minLD) AS DOUBLE) AS sd FROM g WHERE BreedingSeason IS NOT NULL AND minLD IS NOT NULL "
        "AND PopID IS NOT NULL AND Species IS NOT NULL) "
        "SELECT PopID, Species, count(*) AS seasons, min(yr) AS first_season, max(yr) AS last_season, "
        "avg(sd) AS mean_start_day, regr_slope(sd, yr) AS slope_days_per_year, regr_intercept(sd, yr) AS intercept "
        "FROM e GROUP BY PopID, Species HAVING count(*) >= 5"
    )


PHENOLOGY_TREND_SQL = _phenology_sql()


def phenology_events(brood: DataFrame) -> DataFrame:
    """The event facts a trend needs, with default archive parameters."""
    p = DEFAULT_PARAMETERS
    return event_information(brood, p.protocol, p.institution, p.institution_id)


