"""Occurrence IDs that stay valid from one publication to the next.

Numbering an event's occurrences anew would move published IDs to other taxa whenever the
taxonomy gains a candidate. The registry keeps every number ever given within an event, also
those of withdrawn occurrences, and only occurrences without one are numbered, onwards from
the highest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestcensus.functions import event_id
from nestcensus.operators.events import GROUP_KEYS
from nestcensus.operators.taxonomy import accepted_exact
from nestcensus.plans.history import BatchLog
from nestcensus.session import stored

REGISTRY_DDL = "PopID string, BreedingSeason int, Species string, usagekey bigint, number int, batch_id int"


def _same(a: DataFrame, b: DataFrame, keys: list[str]) -> Column:
    """Whether two rows agree in all ``keys``, null equal to null."""
    return reduce(lambda x, y: x & y, (a[k].eqNullSafe(b[k]) for k in keys))


class OccurrenceRegistry:
    """All occurrence numbers given so far, stored under one folder.

    An occurrence is an event's group with one accepted exact candidate of its species
    (``usagekey``), or with none.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.log = spark, BatchLog(spark, folder)

    def given(self, before: int) -> DataFrame:
        """Each number of every group with the occurrence that holds it, as of the publications before ``before``."""
        rows = self.log.read(up_to=before - 1)
        rows = self.spark.createDataFrame([], REGISTRY_DDL) if rows is None else rows
        return rows.groupBy(*GROUP_KEYS, "number").agg(F.max_by(F.struct("usagekey"), "batch_id")["usagekey"].alias("usagekey"))

    def publish(self, publication: int, pairs: DataFrame, species_codes: DataFrame, backbone: DataFrame) -> DataFrame:
        """The occurrences of ``pairs`` with their IDs; numbers given now are added to the registry.

        Publications are numbered from 1. Publishing one again gives the same IDs and adds nothing.
        """
        names = species_codes.select(F.col("Species").alias("_code"), "BinomialName")
        candidates = accepted_exact(backbone).join(names, F.col("canonicalname") == F.col("BinomialName")).select(
            "_code", "usagekey", "specieskey", F.col("scientificname").alias("scientificName"))
        rows = pairs.join(candidates, F.col("Species") == F.col("_code"), "left").drop("_code")
        given = stored(self.given(publication), "given_numbers")
        # A group published without a candidate passes its number on to the first one.
        groups = given.groupBy(*GROUP_KEYS).agg(F.max("number").alias("highest"), F.max(F.when(F.col("usagekey").isNull(), F.col("number"))).alias("free"))
        known = rows.join(given, _same(rows, given, [*GROUP_KEYS, "usagekey"]), "left").select(*(rows[c] for c in rows.columns), given["number"])
        known = known.join(groups, _same(known, groups, GROUP_KEYS), "left").select(*(known[c] for c in known.columns), "highest", "free")
        order = Window.partitionBy(*GROUP_KEYS).orderBy(*(F.asc_nulls_last(c) for c in ("specieskey", "scientificName", "usagekey")))
        free = F.when(F.col("usagekey").isNotNull(), F.col("free"))
        place = F.count_if(F.col("number").isNull()).over(order)
        passed = F.when((F.col("_place") == 1) & F.col("number").isNull(), F.col("_free"))
        fresh = F.coalesce("highest", F.lit(0)) + F.col("_place") - F.when(F.col("_free").isNotNull(), 1).otherwise(0)
        numbered = stored(known.withColumns({"_place": place, "_free": free}).withColumns({
            "published_before": F.col("number").isNotNull() | passed.isNotNull(), "_new": F.col("number").isNull(),
            "number": F.coalesce("number", passed, fresh).cast("int")}), "numbered_occurrences")
        self.log.append(publication, numbered.where("_new").select(*GROUP_KEYS, "usagekey", "number"))
        event = event_id(F.col("PopID"), F.col("BreedingSeason"), F.col("Species"))
        return numbered.select(
            *GROUP_KEYS, "usagekey", F.concat_ws("_", event, F.col("number").cast("string")).alias("occurrenceID"), "scientificName",
            F.col("n").alias("organismQuantity"), "published_before")
