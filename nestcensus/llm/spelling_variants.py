"""Groups of spelling variants: rare words one letter away from a much more frequent one.

Letters are hashed to a few symbols. Words one edit apart then have reduced forms at most one
edit apart, so the full one-edit neighbourhood of every reduced form, joined with the reduced
vocabulary, reaches all pairs; the original words confirm them. Reduced forms are compared by
a polynomial hash, from which a neighbour's hash follows in one step: a word of any length
costs a few numbers per letter. Links are symmetric, so each is kept from one end only.

Defined cases: null or empty text has no words. Repeated rows count again. Ties for the most
frequent neighbour go to the word first in code-point order. Extra columns are ignored. An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestcensus.llm.common import stored, text_buffer

#: What lies between words: all but basic Latin letters and the characters from U+00C0 to U+00FF. Listing it
#: is ten times faster than excluding the letters.
BREAKS = r"[\x00-\x40\x5B-\x60\x7B-\x{BF}\x{100}-\x{10FFFF}]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SYMBOLS = 5
LEAST_LENGTH, LEAST_COUNT, RATIO = 7, 2, 10
#: Words whose neighbourhoods are generated at a time hold about so many letters.
LETTERS = 1 << 18
#: The base of the hash, its inverse modulo 2**64, and the spread of the symbols' values.
BASE, SPREAD = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
INVERSE = pow(BASE, -1, 1 << 64)


def word_counts(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n``: the words of all texts that are long and frequent enough; only A-Z are lower-cased."""
    words = docs.select(F.explode(F.split(F.translate("text", UPPER, LOWER), BREAKS)).alias("word"))
    return words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The symbol values of all words in a row, and the ends of the words."""
    data, ends = text_buffer(words)
    first = (data & 0xC0) != 0x80
    at = np.concatenate([[0], np.cumsum(first)])[ends]
    # Letters beyond ASCII differ in their second byte.
    last = np.flatnonzero(np.append(first[1:], True)) if len(data) else np.zeros(0, np.int64)
    code = data[last][at[0]:at[-1]].astype(np.uint64) % np.uint64(SYMBOLS) + np.uint64(1)
    return code * np.uint64(SPREAD), at - at[0]


def _hashes(values: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per letter: its word, its power of the base and the hash of the letters before it; per word: its hash."""
    lengths = np.diff(ends)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max(initial=0)) + 1, BASE, np.uint64))
    power = powers[np.arange(len(values)) - ends[owner]]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * power)])
    return owner, power, sums[:-1] - sums[ends[owner]], sums[ends[1:]] - sums[ends[:-1]], powers[lengths]


def _reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        whole = _hashes(*_letters(batch.column("word")))[3]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(whole.view(np.int64))], ["word", "n", "reduced"])


def neighbourhood(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``word number, hash`` of each word's reduced form and of all forms one edit from it, each once."""
    values, ends = _letters(words)
    owner, power, before, whole, after_last = _hashes(values, ends)
    number, base, inverse = np.arange(len(whole)), np.uint64(BASE), np.uint64(INVERSE)
    rest = whole[owner] - before
    owners, keys = [number, owner], [whole, before + (rest - values * power) * inverse]
    for symbol in range(1, SYMBOLS + 1):
        value = np.uint64(symbol * SPREAD % (1 << 64))
        owners += [owner, owner, number]
        keys += [whole[owner] + (value - values) * power, before + value * power + rest * base, whole + value * after_last]
    owners, keys = np.concatenate(owners), np.concatenate(keys).view(np.int64)
    order = np.lexsort((keys, owners))
    owners, keys = owners[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (owners[1:] != owners[:-1]) | (keys[1:] != keys[:-1])
    return owners[new], keys[new]


def _surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = text_buffer(batch.column("word"))[1]
        cuts = np.unique(np.searchsorted(ends, np.arange(ends[0], ends[-1] + LETTERS, LETTERS)).clip(0, len(batch)))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            owners, keys = neighbourhood(batch.column("word").slice(a, b - a))
            reduced = batch.column("reduced").to_numpy()[a:b][owners]
            keep = keys >= reduced
            yield pa.RecordBatch.from_arrays([pa.array(reduced[keep]), pa.array(keys[keep])], ["reduced", "other"])


def one_edit_links(vocabulary: DataFrame) -> DataFrame:
    """``word, near, near_n``: every ordered pair of words that differ by one inserted, deleted or replaced letter."""
    words = stored(vocabulary.select("word", "n").mapInArrow(_reduce, "word string, n long, reduced long"), "reduced_words")
    forms = stored(words.groupBy("reduced").agg(F.min("word").alias("word")), "reduced_forms")
    reached = forms.mapInArrow(_surround, "reduced long, other long").join(forms.select(F.col("reduced").alias("other")), "other")
    one = words.select("reduced", F.col("word").alias("a"), F.col("n").alias("a_n"))
    two = words.select(F.col("reduced").alias("other"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    close = reached.join(one, "reduced").join(two, "other").where(
        ((F.col("reduced") != F.col("other")) | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
    ends = F.array(*(F.struct(F.col(x).alias("word"), F.col(y).alias("near"), F.col(f"{y}_n").alias("near_n")) for x, y in ("ab", "ba")))
    return close.select(F.inline(ends))


def _follow(forms: DataFrame) -> DataFrame:
    """``word, root``: the end of each chain of forms. Chains are short, as every step multiplies the count."""
    roots, open_ends = stored(forms.select("word", F.col("form").alias("root")), "roots"), True
    while open_ends:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = stored(roots.join(onward, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "roots")
        open_ends = moved.where("moved").limit(1).count() > 0
        roots = moved.select("word", "root")
    return roots


def spelling_variants(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, ratio: int = RATIO) -> DataFrame:
    """Per word: ``word, form, root, n, n_near, form_n``.

    A word's form is its most frequent neighbour, if that is at least ``ratio`` times as
    frequent; its root is where following the forms ends. ``n_near`` counts all neighbours.
    """
    words = stored(word_counts(docs, least_length, least_count), "word_counts")
    best = one_edit_links(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best"))
    judged = words.join(best, "word", "left").withColumn("_is_form", -F.col("best.n") >= ratio * F.col("n"))
    judged = stored(judged.select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                                  F.when(F.col("_is_form"), F.col("best.word")).alias("form"),
                                  F.when(F.col("_is_form"), -F.col("best.n")).alias("form_n")), "spelling_forms")
    roots = _follow(judged.where(F.col("form").isNotNull()))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
