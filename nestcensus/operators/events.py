"""Annual breeding pairs and the per-event facts: sample size and lay-date range.

All of them group current first clutches by site, season and species (codes compared
exactly, null a group of its own). They share one two-level aggregate: first per
(group, box), which spreads a hot site over many shuffle keys, then per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestcensus.functions import day_of_year, event_id, strict_date
from nestcensus.operators.broods import FIRST, first_clutches
from nestcensus.operators.sqltext import CURRENT_BROODS_CTE, FIRST_CLUTCHES_CTE, sql_strict_date
from nestcensus.params import DEFAULT_PARAMETERS, sql_literal

GROUP_KEYS = ["PopID", "BreedingSeason", "Species"]
ARCHIVE_BROOD_COLUMNS = ["BroodID", "SubmittedAt", "PopID", "BreedingSeason", "Species", "LocationID",
                         "ClutchType_calculated", "LayDate_observed", "LayDate_min", "LayDate_max"]

# Constant event terms.
LANGUAGE = "en"
SAMPLE_SIZE_UNIT = "nest boxes"
EVENT_TYPE = "Event"


def breeding_pairs(brood: DataFrame) -> DataFrame:
    """``n`` = number of current first clutches per (PopID, BreedingSeason, Species)."""
    fc = first_clutches(brood, ["PopID", "BreedingSeason", "Species"])
    return fc.groupBy(*GROUP_KEYS).agg(F.count(F.lit(1)).alias("n"))


def event_groups(brood: DataFrame) -> DataFrame:
    """Per group: ``n``, ``sampleSizeValue``, ``minLD`` and ``maxLD`` in one pass.

    sampleSizeValue counts distinct LocationID values with null as one value, which a
    plain group on the box column does by itself. minLD is the earliest strictly
    parsed LayDate_min or LayDate_observed, maxLD the latest LayDate_max or
    LayDate_observed.
    """
    return event_groups_of_boxes(box_facts(first_clutches(brood, ARCHIVE_BROOD_COLUMNS)))


def box_facts(current: DataFrame) -> DataFrame:
    """One row per site, season, species and box of rows that are current broods.

    ``n``, ``minLD`` and ``maxLD`` cover the first clutches only. The events, the sites,
    the box codes in use and the observed species all follow from this table, so a job
    that needs several of them reads the feed once.
    """
    first = F.col("ClutchType_calculated") == FIRST
    obs = strict_date("LayDate_observed")
    return current.groupBy(*GROUP_KEYS, "LocationID").agg(
        F.count_if(first).alias("n"),
        F.min(F.when(first, F.least(strict_date("LayDate_min"), obs))).alias("minLD"),
        F.max(F.when(first, F.greatest(strict_date("LayDate_max"), obs))).alias("maxLD"),
    )


def event_groups_of_boxes(facts: DataFrame) -> DataFrame:
    """``event_groups`` from a ``box_facts`` table."""
    return facts.where("n > 0").groupBy(*GROUP_KEYS).agg(
        F.sum("n").cast("bigint").alias("n"),
        F.count(F.lit(1)).alias("sampleSizeValue"),
        F.min("minLD").alias("minLD"),
        F.max("maxLD").alias("maxLD"),
    )


def sample_size(brood: DataFrame) -> DataFrame:
    """Distinct nest boxes (null counting once) holding a first clutch, per group."""
    fc = first_clutches(brood, ["PopID", "BreedingSeason", "Species", "LocationID"])
    per_box = fc.groupBy(*GROUP_KEYS, "LocationID").agg(F.count(F.lit(1)).alias("_n"))
    return per_box.groupBy(*GROUP_KEYS).agg(F.count(F.lit(1)).alias("sampleSizeValue"))


def with_event_dates(groups: DataFrame) -> DataFrame:
    """Add the ISO interval ``eventDate`` and both days of year to ``minLD``/``maxLD``."""
    return groups.withColumns({
        "eventDate": F.concat(F.date_format("minLD", "yyyy-MM-dd"), F.lit("/"), F.date_format("maxLD", "yyyy-MM-dd")),
        "startDayOfYear": day_of_year("minLD"),
        "endDayOfYear": day_of_year("maxLD"),
    })


def lay_date_range(brood: DataFrame) -> DataFrame:
    """Earliest and latest lay date per group, the interval text and days of year."""
    fc = first_clutches(brood, ARCHIVE_BROOD_COLUMNS)
    obs = strict_date("LayDate_observed")
    groups = fc.groupBy(*GROUP_KEYS).agg(
        F.min(F.least(strict_date("LayDate_min"), obs)).alias("minLD"),
        F.max(F.greatest(strict_date("LayDate_max"), obs)).alias("maxLD"),
    )
    return with_event_dates(groups).select(*GROUP_KEYS, "minLD", "maxLD", "eventDate", "startDayOfYear", "endDayOfYear")


def event_information_from_groups(groups: DataFrame, protocol: str, institution: str, institution_id: str) -> DataFrame:
    """The event facts from an ``event_groups`` result; ``n`` is kept for the occurrences."""
    return (with_event_dates(groups)
            .withColumnRenamed("BreedingSeason", "year")
            .withColumns({
                "eventID": event_id(F.col("PopID"), F.col("year"), F.col("Species")),
                "language": F.lit(LANGUAGE),
                "sampleSizeUnit": F.lit(SAMPLE_SIZE_UNIT),
                "type": F.lit(EVENT_TYPE),
                "samplingProtocol": F.lit(protocol),
                "institutionCode": F.lit(institution),
                "institutionID": F.lit(institution_id),
            }))


EVENT_INFORMATION_COLUMNS = ["PopID", "year", "Species", "minLD", "maxLD", "eventDate", "startDayOfYear",
                             "endDayOfYear", "sampleSizeValue", "eventID", "language", "sampleSizeUnit", "type",
                             "samplingProtocol", "institutionCode", "institutionID"]


def event_information(brood: DataFrame, protocol: str, institution: str, institution_id: str) -> DataFrame:
    """One row per event: dates, sample size, eventID and the constant event terms."""
    info = event_information_from_groups(event_groups(brood), protocol, institution, institution_id)
    return info.select(*EVENT_INFORMATION_COLUMNS)


# Reference SQL (DuckDB) for the queries above, over the brood table.
_DATES_CTE = (
    "d AS (SELECT PopID, BreedingSeason, Species, LocationID, "
    f"{sql_strict_date('LayDate_min')} AS dmin, {sql_strict_date('LayDate_observed')} AS dobs, "
    f"{sql_strict_date('LayDate_max')} AS dmax FROM fc)"
)
_GROUPS_CTE = (
    "g AS (SELECT PopID, BreedingSeason, Species, count(*) AS n, "
    "count(DISTINCT LocationID) + max(CASE WHEN LocationID IS NULL THEN 1 ELSE 0 END) AS sampleSizeValue, "
    "min(least(dmin, dobs)) AS minLD, max(greatest(dmax, dobs)) AS maxLD FROM d GROUP BY ALL)"
)
EVENT_GROUPS_CTES = f"{CURRENT_BROODS_CTE}, {FIRST_CLUTCHES_CTE}, {_DATES_CTE}, {_GROUPS_CTE}"

BREEDING_PAIRS_SQL = (
    f"WITH {CURRENT_BROODS_CTE}, {FIRST_CLUTCHES_CTE} "
    "SELECT PopID, BreedingSeason, Species, count(*) AS n FROM fc GROUP BY ALL"
)
SAMPLE_SIZE_SQL = (
    f"WITH {EVENT_GROUPS_CTES} "
    "SELECT PopID, BreedingSeason, Species, CAST(sampleSizeValue AS BIGINT) AS sampleSizeValue FROM g"
)
LAY_DATE_RANGE_SQL = (
    f"WITH {EVENT_GROUPS_CTES} "
    "SELECT PopID, BreedingSeason, Species, minLD, maxLD, "
    "strftime(minLD, '%Y-%m-%d') || '/' || strftime(maxLD, '%Y-%m-%d') AS eventDate, "
    "CAST(dayofyear(minLD) AS INT) AS startDayOfYear, CAST(dayofyear(maxLD) AS INT) AS endDayOfYear FROM g"
)
EVENT_INFORMATION_SQL_TEMPLATE = (
    "WITH {ctes} "
    "SELECT PopID, BreedingSeason AS \"year\", Species, minLD, maxLD, "
    "strftime(minLD, '%Y-%m-%d') || '/' || strftime(maxLD, '%Y-%m-%d') AS eventDate, "
    "CAST(dayofyear(minLD) AS INT) AS startDayOfYear, CAST(dayofyear(maxLD) AS INT) AS endDayOfYear, "
    "CAST(sampleSizeValue AS BIGINT) AS sampleSizeValue, "
    "coalesce(PopID, 'NA') || '-' || coalesce(CAST(BreedingSeason AS VARCHAR), 'NA') || '-' || coalesce(Species, 'NA') AS eventID, "
    "'en' AS language, 'nest boxes' AS sampleSizeUnit, 'Event' AS \"type\", "
    "{protocol} AS samplingProtocol, {institution} AS institutionCode, {institution_id} AS institutionID FROM g"
)
EVENT_INFORMATION_SQL = EVENT_INFORMATION_SQL_TEMPLATE.format(
    ctes=EVENT_GROUPS_CTES,
    protocol=sql_literal(DEFAULT_PARAMETERS.protocol),
    institution=sql_literal(DEFAULT_PARAMETERS.institution),
    institution_id=sql_literal(DEFAULT_PARAMETERS.institution_id),
)
