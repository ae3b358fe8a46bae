"""Benchmark decontamination with a positional inverted index.

The index holds a posting (term, document, position) for every document word that also
occurs in the benchmark; other words cannot be part of a match. Benchmark texts are cut
into windows of ten words. If k of a window's words may be missing, the places of its k + 1
rarest terms give the places where it could start, so no single changed word hides a match.
Places without enough of the window's words around them are dropped before anything is
shuffled; at the others, the offset-adjusted postings of all terms are intersected. All terms
in place is an exact match; most of them within ``slack`` words of their place is a proximity
match, such as a passage with a word changed, dropped or inserted. Only DataFrame functions
are used.

Defined cases: null or empty text has no words and matches nothing. An item with fewer
than ten words is one window. Equal items each count. Repeated rows of a document get the same
result each. Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestcensus.llm.common import small_side, stored, table

#: Words are runs of ASCII digits and letters (lower-cased) and of all non-ASCII characters.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WINDOW = 10
#: How far words may be from their place in a proximity match, and the share of a window's words it needs.
SLACK, LEAST_SHARE = 1, 0.9

#: Posted once after each document's last word; its position is the document's length.
END_TERM = -1


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BREAKS), "")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item_id, window, offset, term, width``: every word of every window of every item."""
    words = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))
    cut = words.select("item_id", "words", F.explode(starts).alias("_start")).select(
        "item_id", F.slice("words", F.col("_start") + 1, window).alias("words"))
    # Equal windows of several items are looked up once.
    unique = cut.groupBy("words").agg(F.collect_set("item_id").alias("items")).select(
        F.xxhash64("words").alias("window"), "items", F.size("words").alias("width"), "words")
    return unique.select("window", "items", "width", F.posexplode("words").alias("offset", "word"))


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings ``term, doc_id, position`` of the documents' words found in ``terms`` (word, term)."""
    ended = F.concat(words_of(F.col("text")), F.array(F.lit("")))
    placed = docs.select("doc_id", F.posexplode(ended).alias("position", "word"))
    return placed.join(small_side(terms), "word").select("term", "doc_id", "position")


def candidate_places(docs: DataFrame, windows: DataFrame, postings: DataFrame, slack: int = SLACK,
                     least_share: float = LEAST_SHARE) -> DataFrame:
    """Places where a window may occur: ``window, width, doc_id, start``, each once.

    They follow from the window's rarest terms, one more than may be missing, and have
    enough of its words around them.
    """
    frequency = postings.where(F.col("term") != END_TERM).groupBy("term").agg(F.count("*").alias("n"))
    counted = windows.join(small_side(stored(frequency, "term_frequency")), "term", "left")
    may_miss = F.col("width") - F.ceil(F.col("width") * least_share)
    same = Window.partitionBy("window")
    rarest = counted.select(
        "window", "width", "offset", "word", F.collect_set("word").over(same).alias("held"),
        F.row_number().over(same.orderBy(F.coalesce("n", F.lit(0)), "offset")).alias("rank")).where(F.col("rank") <= may_miss + 1)
    probes = stored(rarest.withColumn("needed", F.size("held") - may_miss).drop("rank"), "rarest_terms")
    reach = (probes.agg(F.max("width")).first()[0] or 1) - 1 + 2 * slack
    placed = docs.select("doc_id", words_of(F.col("text")).alias("words")).select(
        "doc_id", "words", F.posexplode("words").alias("position", "word"))
    around = placed.join(small_side(stored(probes.select("word").distinct(), "probed_words"), 2_000_000), "word").select(
        "doc_id", "position", "word", F.slice("words", F.greatest(F.col("position") - reach, F.lit(0)) + 1, 2 * reach + 1).alias("around"))
    return around.join(small_side(probes), "word").where(F.size(F.array_intersect("held", "around")) >= F.col("needed")).select(
        "window", "width", "doc_id", (F.col("position") - F.col("offset")).alias("start")).distinct()


def words_in_place(places: DataFrame, windows: DataFrame, postings: DataFrame, slack: int = 0) -> DataFrame:
    """``window, width, doc_id, start, found``: how many of the window's words stand within ``slack`` words of their place."""
    wanted = places.join(small_side(windows.select("window", "offset", "term")), "window").withColumn(
        "position", F.explode(F.sequence(F.col("start") + F.col("offset") - slack, F.col("start") + F.col("offset") + slack)))
    return wanted.join(postings, ["doc_id", "position", "term"]).groupBy("window", "width", "doc_id", "start").agg(
        F.count_distinct("offset").alias("found"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slack: int = SLACK,
                  least_share: float = LEAST_SHARE) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` words inside matches, the matched ``items`` and ``near_items``.

    ``n_hit`` and ``items`` come from exact matches. Items that match only nearly are listed in
    ``near_items``; they are searched only where the document holds no exact match of theirs.
    """
    cut = stored(benchmark_windows(benchmark, window), "benchmark_windows")
    words = cut.select("word").distinct().select("word", F.xxhash64("word").alias("term"))
    end = docs.sparkSession.createDataFrame([("", END_TERM)], "word string, term long")
    postings = stored(positional_index(docs, stored(words.unionByName(end), "benchmark_terms")), "postings")
    windows = cut.withColumn("term", F.xxhash64("word"))
    owners = small_side(windows.where(F.col("offset") == 0).select("window", F.explode("items").alias("item_id")))
    places = stored(candidate_places(docs, windows, postings, slack, least_share), "candidate_places")
    listed = small_side(stored(places.select("doc_id").distinct(), "candidate_documents"))
    nearby = postings.join(listed, "doc_id", "left_semi")
    exact = stored(words_in_place(places, windows, nearby).where(F.col("found") == F.col("width")), "exact_matches")
    hit = exact.select("doc_id", F.explode(F.sequence("start", F.col("start") + F.col("width") - 1)).alias("p")) \
        .distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    matched = stored(exact.join(owners, "window").select("doc_id", "item_id").distinct(), "matched_items")
    others = places.join(owners, "window").join(matched, ["doc_id", "item_id"], "left_anti").select(
        "window", "width", "doc_id", F.explode(F.sequence(F.col("start") - slack, F.col("start") + slack)).alias("start")).distinct()
    near = words_in_place(others, windows, nearby, slack).where(F.col("found") >= F.ceil(F.col("width") * least_share))
    near = near.join(owners, "window").select("doc_id", "item_id").distinct().join(matched, ["doc_id", "item_id"], "left_anti")
    lengths = postings.where(F.col("term") == END_TERM).select("doc_id", F.col("position").cast("long").alias("n_words"))
    found = hit.join(matched.groupBy("doc_id").agg(F.collect_set("item_id").alias("items")), "doc_id", "full").join(
        near.groupBy("doc_id").agg(F.collect_set("item_id").alias("near_items")), "doc_id", "full")
    none = F.array().cast("array<bigint>")
    return lengths.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"))


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Hold every document against every benchmark item; a digest of the matched items per document."""
    found = decontaminate(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    ids = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        F.sort_array("near_items").alias("near_items"))
