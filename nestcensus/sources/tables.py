"""The input tables of one dataset, read from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from nestcensus.schemas import require_columns

TABLE_NAMES = ("brood", "box_location", "pop_codes", "species_codes", "backbone", "extent_overrides")


@dataclass(frozen=True)
class Tables:
    """The six inputs of the archive job."""

    brood: DataFrame
    box_location: DataFrame
    pop_codes: DataFrame
    species_codes: DataFrame
    backbone: DataFrame
    extent_overrides: DataFrame


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table, ``<folder>/<name>.parquet``, checked for its required columns."""
    return require_columns(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"), name)


def read_tables(spark: SparkSession, folder: str) -> Tables:
    """All six inputs from one folder; scans stay lazy, so pruning and pushdown apply."""
    return Tables(**{name: read_table(spark, folder, name) for name in TABLE_NAMES})
