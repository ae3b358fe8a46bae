"""The brood feed as its current state: the newest version of every clutch record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestcensus.operators.sqltext import CURRENT_BROODS_CTE, FIRST_CLUTCHES_CTE

FIRST = "first"
CLUTCH_TYPES = ("first", "second", "replacement")

FIRST_CLUTCH_COLUMNS = ["BroodID", "PopID", "BreedingSeason", "Species", "LocationID", "ClutchType_calculated",
                        "LayDate_observed", "LayDate_min", "LayDate_max", "SubmittedAt"]


def current_broods(brood: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per BroodID: the version with the greatest SubmittedAt.

    ``columns`` narrows what travels through the shuffle (BroodID and SubmittedAt are
    always kept), so a job that needs five columns does not move free-text notes.
    The plan is one exchange on BroodID and a sort within each partition; Spark's
    group limit keeps only the newest row per key on each side of the exchange.
    Rows equal in BroodID and SubmittedAt are copies, so the pick among them does not
    matter. A clutch has few versions, so no key is hot.
    """
    wanted = list(columns) if columns is not None else list(brood.columns)
    order = [c for c in brood.columns if c in wanted or c in ("BroodID", "SubmittedAt")]
    newest = Window.partitionBy("BroodID").orderBy(F.desc("SubmittedAt"))
    return (brood.select(*order).withColumn("_version", F.row_number().over(newest))
            .where(F.col("_version") == 1).drop("_version"))


def first_clutches(brood: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current broods whose calculated clutch type is exactly 'first'.

    The filter runs after the version choice: a correction may turn a first clutch
    into a second one. 'First', 'first ' and null are not first clutches.
    """
    cols = list(columns) if columns is not None else FIRST_CLUTCH_COLUMNS
    if "ClutchType_calculated" not in cols:
        cols = cols + ["ClutchType_calculated"]
    cur = current_broods(brood, cols)
    return cur.where(F.col("ClutchType_calculated") == FIRST).select(*[c for c in cur.columns if c in cols])


def distinct_rows(brood: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Brood rows with exact repeats once.

    Rows equal in BroodID and SubmittedAt are copies, so deduplicating on that key is
    the same as on all columns, with a far narrower shuffle key.
    """
    df = brood.select(*columns) if columns is not None else brood
    return df.dropDuplicates(["BroodID", "SubmittedAt"])


CURRENT_BROODS_SQL = f"WITH {CURRENT_BROODS_CTE} SELECT * FROM cur"

FIRST_CLUTCHES_SQL = (
    f"WITH {CURRENT_BROODS_CTE}, {FIRST_CLUTCHES_CTE} "
    "SELECT BroodID, PopID, BreedingSeason, Species, LocationID, ClutchType_calculated, "
    "LayDate_observed, LayDate_min, LayDate_max, SubmittedAt FROM fc"
)
