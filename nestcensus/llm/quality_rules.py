"""Quality rules: base counts per document and distribution divergence from its language.

A document's character classes and most common words form two histograms. Each is
compared with the histogram of all documents of the same language by Jensen-Shannon
distance (0: equal, 1: disjoint). Markup, tables, shouting and word lists stand far from
running prose. Only DataFrame functions are used.

Defined cases: null or white-space-only text has no words and fails the word minimum. A
null language is a language of its own. The word histogram is compared only for languages
with a word list and for texts with at least ``min_common_words`` words; texts under the
minimum are judged by the other rules. Repeated rows are judged one by one, and extra
columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestcensus.llm.common import WHITE, let, small_side, stored, table

#: The most frequent function words of each language, lower case.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "for", "it", "as", "was", "with"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist", "im", "für"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "que", "qui", "pour"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "por"],
}


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; distances are Jensen-Shannon distances in base 2."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_character_distance: float = 0.28
    max_word_distance: float = 0.27
    min_common_words: int = 100


def _repeated_words(words: Column) -> Column:
    """Words inside a three-word window that occurs at least twice in the array."""
    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(ordered, lambda s: F.filter(s, lambda x, k: (
            F.coalesce(x["h"] == F.get(s, k + 1)["h"], F.lit(False))
            | F.coalesce(x["h"] == F.get(s, k - 1)["h"], F.lit(False)))))
        places = F.sort_array(F.transform(again, lambda x: x["i"]))
        steps = let(places, lambda p: F.transform(
            p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3)))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long"))
               .otherwise(covered(h)))


def document_counts(docs: DataFrame) -> DataFrame:
    """Per document: the base counts, ``chars`` (six character classes) and ``common`` (common words).

    The classes are lower-case letters, upper-case letters, digits, the symbols
    ``#*$%&|<>``, other visible characters, and white space.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select("doc_id", "lang", text.alias("text"), F.array_remove(F.split(text, WHITE), "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    listed = sorted({form for words in COMMON_WORDS.values() for w in words for form in (w, w.capitalize(), w.upper())})
    own_list = F.create_map(*[x for lang, words in COMMON_WORDS.items()
                              for x in (F.lit(lang), F.array(*map(F.lit, words)))])
    counted = split.select(
        "doc_id", "lang",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length("text").cast("long").alias("_length"),
        F.regexp_replace("text", r"[\p{Ll}\x20\x09-\x0D]+", "").alias("_rest"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
        F.transform(F.filter("words", lambda w: w.isin(listed)), F.lower).alias("_hits"))
    size = lambda pattern: F.length(F.regexp_replace("_rest", pattern, "")).cast("long")
    named = counted.withColumns({"n_symbols": size(r"[^#*$%&|<>]+"), "_upper": size(r"\P{Lu}+"),
                                 "_digit": size("[^0-9]+"), "_seen": F.length("_rest").cast("long"),
                                 "_list": F.try_element_at(own_list, F.col("lang"))})
    chars = F.array(F.col("word_chars") - F.col("_seen"), "_upper", "_digit", "n_symbols",
                    F.col("_seen") - F.col("_upper") - F.col("_digit") - F.col("n_symbols"),
                    F.col("_length") - F.col("word_chars"))
    per_word = F.transform("_list", lambda w: F.size(F.filter("_hits", lambda h: h == w)).cast("long"))
    common = let(per_word, lambda c: F.concat(c, F.array(
        F.col("n_words") - F.aggregate(c, F.lit(0).cast("long"), lambda a, x: a + x))))
    return named.select("doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        chars.alias("chars"), common.alias("common"))


def language_references(counts: DataFrame) -> DataFrame:
    """Summed histograms of every language: ``_lang, chars_ref, common_ref`` as shares."""
    widest = max(map(len, COMMON_WORDS.values())) + 1
    sums = [F.sum(F.get(F.col(c), F.lit(i))).alias(f"{c}{i}") for c, n in (("chars", 6), ("common", widest))
            for i in range(n)]
    total = counts.groupBy(F.coalesce("lang", F.lit("")).alias("_lang")).agg(*sums)

    def shares(name: str, n: int) -> Column:
        values = F.array(*[F.coalesce(F.col(f"{name}{i}"), F.lit(0)) for i in range(n)])
        return _shares(values).alias(f"{name}_ref")

    return total.select("_lang", shares("chars", 6), shares("common", widest))


def _shares(values: Column) -> Column:
    total = lambda v: F.greatest(F.aggregate(v, F.lit(0).cast("long"), lambda a, x: a + x), F.lit(1))
    return let(values, lambda v: let(total(v), lambda t: F.transform(v, lambda x: x / t)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Distance of two arrays of shares; a missing share counts as zero."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: let(F.struct(F.coalesce(a, F.lit(0.0)).alias("a"),
                                                      F.coalesce(b, F.lit(0.0)).alias("b")),
                                             lambda s: part(s["a"], s["b"]) + part(s["b"], s["a"])))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda total, x: total + x), F.lit(0.0)) / 2)


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """One row per document with its counts, both distances, ``base_failed`` and ``kept``."""
    counts = stored(document_counts(docs), "quality_counts")
    references = small_side(stored(language_references(counts), "quality_references"))
    distances = counts.join(references, F.coalesce("lang", F.lit("")) == F.col("_lang"), "left").withColumns({
        "character_distance": jensen_shannon(_shares(F.col("chars")), F.col("chars_ref")),
        "word_distance": F.when(F.col("n_words") >= rules.min_common_words,
                                jensen_shannon(_shares(F.col("common")), F.col("common_ref")))})
    failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeated_percent * F.col("n_words"))
    far = ((F.coalesce("character_distance", F.lit(0.0)) > rules.max_character_distance)
           | (F.coalesce("word_distance", F.lit(0.0)) > rules.max_word_distance))
    return distances.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                            failed.alias("base_failed"), (~failed & ~far).alias("kept"),
                            "character_distance", "word_distance")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every row of ``documents``."""
    return judge_quality(table(spark, folder, "documents"))
