"""Known names that a misspelt one may stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2


def comparable(name: Column) -> Column:
    """Lower case, no outer white space, single spaces inside."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def _pieces(text: Column, n_pieces: int) -> Column:
    """``text`` cut into consecutive pieces of nearly equal length: length, number, start (from 1) and text of each."""
    length = F.length(text)
    start = lambda i: F.floor(length * i / n_pieces).cast("int")
    return F.transform(F.sequence(F.lit(0), F.lit(n_pieces - 1)), lambda i: F.struct(
        length.alias("length"), i.alias("piece"), F.substring(text, start(i) + 1, start(i + 1) - start(i)).alias("part")))


def _places(text: Column, n_pieces: int, edits: int) -> Column:
    """Where the pieces of a name at most ``edits`` longer or shorter may stand in ``text``."""
    lengths = F.sequence(F.greatest(F.length(text) - edits, F.lit(0)), F.length(text) + edits)
    start = lambda length, i: F.floor(length * i / n_pieces).cast("int")
    return F.flatten(F.flatten(F.transform(lengths, lambda length: F.transform(
        F.sequence(F.lit(0), F.lit(n_pieces - 1)), lambda i: F.transform(
            F.sequence(F.greatest(start(length, i) - edits, F.lit(0)), start(length, i) + edits), lambda at: F.struct(
                length.alias("length"), i.alias("piece"),
                F.substring(text, at + 1, start(length, i + 1) - start(length, i)).alias("part")))))))


def names_within_edits(names: DataFrame, known: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """``name, canonicalname, edits``: each name with every known name at most ``edits`` edits away.

    An edit adds, removes or replaces one character of the comparable forms. ``edits`` changes
    can't touch all of ``edits + 1`` pieces of a known name, so one of them stands unchanged in the
    other name, shifted by at most ``edits``. Pairs that share such a piece are found by an
    equality join and confirmed by their distance; no pair is missed and names without a common
    piece never meet. Null names have no partner.
    """
    n = edits + 1
    given = names.select("name").dropna().distinct().withColumn("_given", comparable(F.col("name")))
    listed = known.select("canonicalname").dropna().distinct().withColumn("_listed", comparable(F.col("canonicalname")))
    index = listed.select("_listed").distinct().select("_listed", F.inline(_pieces(F.col("_listed"), n)))
    probes = given.select("_given").distinct().select("_given", F.inline(F.array_distinct(_places(F.col("_given"), n, edits))))
    near = (probes.join(index, ["length", "piece", "part"]).select("_given", "_listed")
            .withColumn("edits", F.levenshtein("_given", "_listed", edits)).where("edits >= 0").distinct())
    return given.join(near, "_given").join(listed, "_listed").select("name", "canonicalname", "edits")
