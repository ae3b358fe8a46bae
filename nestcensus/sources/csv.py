"""Delivered CSV files: bind columns by header name, type them, and write CSV back.

Files of one delivery may order their columns differently. Each file's header is
read first; files sharing a header are read together, columns selected by name and
cast, and the groups are combined by name. Cells are read as text so the token 'NA'
becomes null and a malformed date never aborts the scan.

Brood and box files are split among tasks. A delivery with line breaks inside quoted
fields must say so (``line_breaks=True``), and then each file is read by one task; without
it such a file fails instead of giving broken rows.
"""

from __future__ import annotations

import csv as _csv
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from nestcensus.functions import plain_decimal_text, strict_date
from nestcensus.schemas import BACKBONE_DDL, BOX_LOCATION_DDL, ddl_schema

NULL_TOKEN = "NA"
CSV_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8",
                    "mode": "FAILFAST"}
CSV_WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "sep": ",",
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

BROOD_TYPES = {
    "BroodID": "string", "PopID": "string", "BreedingSeason": "int", "Species": "string", "Plot": "string",
    "LocationID": "string", "FemaleID": "string", "MaleID": "string", "ClutchType_observed": "string",
    "ClutchType_calculated": "string", "LayDate_observed": "date", "LayDate_min": "date", "LayDate_max": "date",
    "ClutchSize_observed": "int", "BroodSize_observed": "int", "NumberFledged_observed": "int",
    "ExperimentID": "string", "SubmittedAt": "timestamp_ntz",
}


def headers_of(spark: SparkSession, paths: Sequence[str]) -> dict[str, tuple[str, ...]]:
    """Header columns of every CSV file under ``paths``; empty files are left out.

    Spark reads one line of a file for this, not its data. Several files are looked at together.
    """
    files = [unquote(f) for f in spark.read.text(list(paths)).inputFiles()]

    def header(file: str) -> tuple[str, ...]:
        line = spark.read.text(file).first()
        return tuple(next(_csv.reader([line["value"].lstrip("\ufeff")]))) if line else ()

    with ThreadPoolExecutor(16) as pool:
        return {file: names for file, names in zip(files, pool.map(header, files)) if names}


def read_by_header(spark: SparkSession, paths: Sequence[str], required: Sequence[str],
                   null_value: str = NULL_TOKEN, line_breaks: bool = True) -> DataFrame:
    """All files as text columns bound by header name; a missing required column fails.

    Files sharing a header are read by one scan with that header's column order; the
    groups (one per distinct layout, usually few) are combined by name.
    """
    if isinstance(paths, str):
        paths = [paths]
    groups: dict[tuple[str, ...], list[str]] = {}
    for f, header in sorted(headers_of(spark, paths).items()):
        groups.setdefault(header, []).append(f)
    parts = []
    for header, group in groups.items():
        missing = [c for c in required if c not in header]
        if missing:
            raise ValueError(f"{group[0]}: missing required column(s) {missing}")
        schema = StructType.fromDDL(", ".join(f"`{c}` string" for c in header))
        parts.append(spark.read.options(**CSV_READ_OPTIONS).option("nullValue", null_value).option("multiLine", line_breaks)
                     .option("enforceSchema", "false").schema(schema).csv(group))
    if not parts:
        raise ValueError("no CSV files found")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def _cast(name: str, kind: str) -> Column:
    c = F.col(name)
    if kind == "date":
        return strict_date(c).alias(name)
    if kind == "string":
        return c.alias(name)
    return c.cast(kind).alias(name)


def read_brood_csv(spark: SparkSession, paths: Sequence[str], line_breaks: bool = False) -> DataFrame:
    """Typed brood rows from delivered CSV files; all 18 brood columns must be present."""
    raw = read_by_header(spark, paths, list(BROOD_TYPES), line_breaks=line_breaks)
    return raw.select(*[_cast(c, BROOD_TYPES[c]) for c in BROOD_TYPES])


def _read_typed(spark: SparkSession, paths: Sequence[str], ddl: str, required: Sequence[str]) -> DataFrame:
    schema = ddl_schema(ddl)
    raw = read_by_header(spark, paths, required)
    present = [f for f in schema.fields if f.name in raw.columns or f.name in required]
    return raw.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in present])


def read_location_csv(spark: SparkSession, paths: Sequence[str], line_breaks: bool = False) -> DataFrame:
    """Typed nest-box records; LocationID, PopID, Latitude and Longitude are required."""
    schema = ddl_schema(BOX_LOCATION_DDL)
    raw = read_by_header(spark, paths, ["LocationID", "PopID", "Latitude", "Longitude"], line_breaks=line_breaks)
    return raw.select(*[(F.col(f.name) if f.name in raw.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                        for f in schema.fields])


def read_pop_codes_csv(spark: SparkSession, path: str) -> DataFrame:
    """The site lookup from a CSV file at any storage path."""
    return _read_typed(spark, [path], "PopID string, PopName string, Country string, CountryCode string, "
                       "Latitude double, Longitude double",
                       ["PopID", "PopName", "Country", "CountryCode", "Latitude", "Longitude"])


def read_species_codes_csv(spark: SparkSession, path: str) -> DataFrame:
    """The species lookup from a CSV file at any storage path."""
    return _read_typed(spark, [path], "Species string, BinomialName string, CommonName string",
                       ["Species", "BinomialName", "CommonName"])


def read_backbone_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Name-match candidates from per-name files whose column sets differ.

    The files are combined by column name; a column a file lacks is null for its rows.
    """
    schema = ddl_schema(BACKBONE_DDL)
    raw = read_by_header(spark, paths, ["canonicalname", "scientificname", "status"])
    return raw.select(*[(F.col(f"`{f.name}`") if f.name in raw.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                        for f in schema.fields])


def csv_ready(df: DataFrame) -> DataFrame:
    """Floating-point columns as plain decimal text, so no value is written as 1.0E-4."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (DoubleType, FloatType)):
            cols.append(plain_decimal_text(F.col(f"`{f.name}`"), 15).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def write_csv_folder(df: DataFrame, path: str, null_value: str = "") -> list[str]:
    """Write a folder of CSV parts with a header, minimal quoting and doubled inner quotes.

    Leading and trailing spaces are kept and nulls are written as ``null_value``.
    Returns the written part files. The target must not exist yet.
    """
    csv_ready(df).write.options(**CSV_WRITE_OPTIONS).option("nullValue", null_value).csv(path)
    return sorted(spark_files(df.sparkSession, path))


def spark_files(spark: SparkSession, path: str) -> list[str]:
    """Data files under a written CSV folder (a file listing; no data is read)."""
    return spark.read.options(**CSV_READ_OPTIONS).schema("_any string").csv(path).inputFiles()


def read_csv_folder(spark: SparkSession, path: str, ddl: str, null_value: str = "") -> DataFrame:
    """Read a folder written by ``write_csv_folder`` back with its types.

    The columns are known, so each part's header is only checked against them
    (``enforceSchema`` off) rather than probed first.
    """
    schema = ddl_schema(ddl)
    text = StructType.fromDDL(", ".join(f"`{f.name}` string" for f in schema.fields))
    raw = (spark.read.options(**CSV_READ_OPTIONS).option("nullValue", null_value).option("enforceSchema", "false")
           .schema(text).csv(path))
    return raw.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
