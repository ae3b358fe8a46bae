"""Repair of codes, clutch types and lay dates whose intended value is unambiguous.

Clutches whose codes differ from the registered ones only by case or outer white space
would drop out of every exact comparison, and with them breeding pairs. A value is replaced
only if exactly one valid value is meant; everything else stays as delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestcensus.operators.broods import CLUTCH_TYPES, current_broods
from nestcensus.operators.sqltext import CURRENT_BROODS_CTE

CODE_COLUMNS = ("ClutchType_calculated", "LocationID", "PopID", "Species")
DATE_COLUMNS = ("LayDate_max", "LayDate_min", "LayDate_observed")
REPAIRABLE = tuple(sorted(CODE_COLUMNS + DATE_COLUMNS))
STANDARD_COLUMNS = ["BroodID", "PopID", "BreedingSeason", "Species", "LocationID", "ClutchType_calculated",
                    "LayDate_observed", "LayDate_min", "LayDate_max", "repaired_columns"]

OUTER_SPACE = r"^\s+|\s+$"


def comparable(code: Column) -> Column:
    """A code without outer white space and in lower case."""
    return F.lower(F.regexp_replace(code, OUTER_SPACE, ""))


def valid_codes(codes: DataFrame, column: str) -> DataFrame:
    """Each comparable form with the valid values behind it (usually one)."""
    value = F.col(column)
    return codes.where(value.isNotNull()).groupBy(comparable(value).alias("_form")).agg(F.collect_set(value).alias("_valid"))


def with_repaired_code(broods: DataFrame, column: str, codes: DataFrame) -> DataFrame:
    """Replace values of ``column`` that aren't valid but stand for exactly one valid value.

    Missing values get a key of their own per clutch, so they spread over all tasks.
    """
    form = F.coalesce(comparable(F.col(column)), F.concat(F.lit("\x00"), "BroodID"))
    value, valid = F.col(column), F.col("_valid")
    meant = F.when((F.size(valid) == 1) & ~F.array_contains(valid, value), valid[0])
    return broods.withColumn("_form", form).join(valid_codes(codes, column), "_form", "left").withColumn(
        column, F.coalesce(F.when(value.isNotNull(), meant), value)).drop("_form", "_valid")


def lenient_date(text: Column) -> Column:
    """A date from ``yyyy-MM-dd`` (month and day may have one digit) or ``dd/MM/yyyy`` naming a real day, else null."""
    plain = F.regexp_replace(text, OUTER_SPACE, "")
    return F.when(plain.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), F.try_to_date(plain, "yyyy-M-d")).when(
        plain.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(plain, "dd/MM/yyyy"))


def repair_broods(broods: DataFrame, box_location: DataFrame, pop_codes: DataFrame, species_codes: DataFrame) -> DataFrame:
    """All columns of ``broods`` with repaired codes and typed lay dates, and ``repaired_columns``.

    Repairing the result again changes nothing.
    """
    types = broods.sparkSession.createDataFrame([(t,) for t in CLUTCH_TYPES], "ClutchType_calculated string")
    valid = {"ClutchType_calculated": types, "LocationID": box_location, "PopID": pop_codes, "Species": species_codes}
    out = broods.withColumns({f"_{c}": F.col(c).cast("string") for c in REPAIRABLE})
    for column in CODE_COLUMNS:
        out = with_repaired_code(out, column, valid[column])
    out = out.withColumns({c: lenient_date(F.col(f"_{c}")) for c in DATE_COLUMNS})
    changed = [F.when(F.col(c).cast("string") != F.col(f"_{c}"), F.lit(c)) for c in REPAIRABLE]
    return out.withColumn("repaired_columns", F.array_compact(F.array(*changed))).select(*broods.columns, "repaired_columns")


def standardise_broods(brood: DataFrame, box_location: DataFrame, pop_codes: DataFrame, species_codes: DataFrame) -> DataFrame:
    """The newest version of every clutch record, repaired."""
    return repair_broods(current_broods(brood), box_location, pop_codes, species_codes)


def repair_counts(repaired: DataFrame) -> DataFrame:
    """``column, repairs``: how many values were repaired in each column, zeros included."""
    return repaired.agg(*(F.count_if(F.array_contains("repaired_columns", c)).alias(c) for c in REPAIRABLE)).unpivot(
        [], list(REPAIRABLE), "column", "repairs")


def _standardise_sql() -> str:
    plain = lambda x: f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    types = "(SELECT unnest(['first', 'second', 'replacement']) AS ClutchType_calculated)"
    valid = {"ClutchType_calculated": types, "LocationID": "box_location", "PopID": "pop_codes", "Species": "species_codes"}
    forms = ", ".join(f"f_{c} AS (SELECT lower({plain(c)}) AS form, list(DISTINCT {c}) AS valid FROM {t} "
                      f"WHERE {c} IS NOT NULL GROUP BY 1)" for c, t in valid.items())
    joins = " ".join(f"LEFT JOIN f_{c} ON f_{c}.form = lower({plain(f'cur.{c}')})" for c in valid)
    codes = ", ".join(f"CASE WHEN len(f_{c}.valid) = 1 THEN f_{c}.valid[1] ELSE cur.{c} END AS {c}" for c in valid)
    date = lambda x: (f"CASE WHEN regexp_full_match({plain(x)}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
                      f"THEN CAST(try_strptime({plain(x)}, '%Y-%m-%d') AS DATE) "
                      f"WHEN regexp_full_match({plain(x)}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
                      f"THEN CAST(try_strptime({plain(x)}, '%d/%m/%Y') AS DATE) END")
    dates = ", ".join(f"{date(c)} AS {c}" for c in DATE_COLUMNS)
    changed = ", ".join(f"CASE WHEN CAST(r.{c} AS VARCHAR) <> cur.{c} THEN '{c}' END" for c in REPAIRABLE)
    return (f"WITH {CURRENT_BROODS_CTE}, {forms}, r AS (SELECT BroodID, BreedingSeason, {codes}, {dates} FROM cur {joins}) "
            f"SELECT r.*, list_filter([{changed}], lambda x: x IS NOT NULL) AS repaired_columns FROM r JOIN cur USING (BroodID)")


STANDARDISE_BROODS_SQL = _standardise_sql()
