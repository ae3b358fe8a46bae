"""Filter interaction audit: what each of five filters removes, alone and after the others.

The words of all documents form a sparse document-term matrix. Each task encodes the words of
about 16 MB of text with a dictionary of its own, which makes a shard of rows (columns and
counts); the different words of all shards get global numbers, and every shard's columns are
renumbered by them. Row sums are the documents' numbers of words, and nonzero entries their
numbers of different words. With the other flags, documents are then counted by which filters
they fail: at most 32 rows per part of the corpus and label, from which all orders follow.

Defined cases: null text is empty, null lang is the part ''. A document without doc_id is never
a later copy. Repeated rows count each, and are no copies of each other. A document has a label
if any of its label rows has it. Extra columns are ignored. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestcensus.llm.common import slices_by_bytes, stored, table, text_buffer

#: A: too few words. B: too few different words. C: too many capitals. D: has symbols. E: an earlier document has the same text.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DIFFERENT, MOST_CAPITALS = 200, 50, 3
SYMBOLS = b"#$%&*|"
SHARD_BYTES = 1 << 24
FACTS = "doc_id long, part string, digest string, code_points long, capitals long, has_symbol boolean"


def _count_bytes(texts: pa.Array, wanted: bytes) -> np.ndarray:
    """How many of the ``wanted`` bytes each text holds."""
    data, ends = text_buffer(texts)
    listed = np.zeros(256, bool)
    listed[list(wanted)] = True
    return np.diff(np.searchsorted(np.flatnonzero(listed[data]), ends))


def _rows(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary cell per document with its part of ``values``."""
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [
        None, pa.py_buffer(ends.astype(np.int64) * values.itemsize), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def _shard(texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Compressed sparse rows of some texts: the ``columns`` and ``counts`` of each, and the words the columns stand for."""
    # Only ASCII white space separates words.
    words = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    coded = words.flatten().dictionary_encode()
    column = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy(zero_copy_only=False))
    width = max(len(coded.dictionary), 1)
    empty = pc.index(coded.dictionary, pa.scalar("", pa.large_string())).as_py()
    cell, count = np.unique((row * width + column)[column != empty], return_counts=True)
    ends = np.searchsorted(cell, np.arange(len(texts) + 1) * width)
    return _rows((cell % width).astype(np.int32), ends), _rows(count.astype(np.int32), ends), coded.dictionary


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shards with their own dictionaries; the first row of each holds the words."""
    shard = TaskContext.get().partitionId() << 40
    capitals = bytes(range(ord("A"), ord("Z") + 1))
    for batch in batches:
        for part in slices_by_bytes(batch, "text", SHARD_BYTES):
            texts = part.column("text")
            columns, counts, words = _shard(texts)
            listed = pa.ListArray.from_arrays(pa.array([0] + [len(words)] * len(part), pa.int32()), words.cast(pa.string()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(part), shard)), part.column("doc_id"), part.column("part"), part.column("digest"),
                 pc.utf8_length(texts).cast(pa.int64()), pa.array(_count_bytes(texts, capitals)),
                 pa.array(_count_bytes(texts, SYMBOLS) > 0), columns, counts, listed],
                ["shard", "doc_id", "part", "digest", "code_points", "capitals", "has_symbol", "columns", "counts", "words"])
            shard += 1


def _totals(rows: pa.Table, codes: pa.Table) -> pa.Table:
    """One shard with global columns, summed: each document's number of words and of different words."""
    numbers = np.zeros(codes.num_rows, np.int64)
    numbers[codes.column("column").to_numpy()] = codes.column("number").to_numpy()
    words, different = [], []
    for columns, counts in zip(rows.column("columns").to_pylist(), rows.column("counts").to_pylist()):
        words.append(int(np.frombuffer(counts, np.int32).sum(dtype=np.int64)))
        different.append(len(np.unique(numbers[np.frombuffer(columns, np.int32)])))
    return rows.drop(["shard", "columns", "counts"]).append_column("words", pa.array(words, pa.int64())).append_column(
        "different", pa.array(different, pa.int64()))


def word_totals(docs: DataFrame) -> DataFrame:
    """Per document: ``words`` and ``different``, the row sum and the nonzero entries of its matrix row, beside its other facts.

    ``docs`` holds ``doc_id, part, digest, text``.
    """
    local = stored(docs.mapInArrow(_encode, f"shard long, {FACTS}, columns binary, counts binary, words array<string>"), "term_shards")
    used = local.select("shard", F.posexplode("words").alias("column", "word"))
    numbered = stored(used.select("word").distinct().withColumn("number", F.monotonically_increasing_id()), "term_numbers")
    codes = used.join(numbered, "word").select(F.col("shard").alias("_shard"), "column", "number")
    return local.drop("words").groupBy("shard").cogroup(codes.groupBy("_shard")).applyInArrow(
        _totals, f"{FACTS}, words long, different long")


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id, part, failed``: the letters of the filters that each document fails, in order."""
    text = F.coalesce("text", F.lit(""))
    rows = stored(word_totals(docs.select(
        F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"), F.sha2(text, 256).alias("digest"),
        text.alias("text"))), "document_facts")
    copied = rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    fails = {"A": F.col("words") < LEAST_WORDS, "B": 100 * F.col("different") < LEAST_DIFFERENT * F.col("words"),
             "C": 100 * F.col("capitals") > MOST_CAPITALS * F.col("code_points"), "D": F.col("has_symbol"),
             "E": F.col("first") < F.col("doc_id")}
    return rows.join(copied, "digest", "left").select(
        "doc_id", "part", F.concat(*(F.when(fails[x], x).otherwise("") for x in FILTERS)).alias("failed"))


def filter_audit(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part, order of the filters and step: documents kept, removed and failing elsewhere, and each filter's Shapley sum.

    ``failed`` comes from ``failed_filters``; ``labels`` has ``doc_id, quality, toxic``.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    cases = failed.join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    orders = F.array(*(F.lit("".join(p)) for p in permutations(FILTERS)))
    steps = stored(cases, "failed_filters").withColumn("filter_order", F.explode(orders)).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    fails = F.col("failed").contains(F.substring("filter_order", F.col("step"), F.lit(1)))
    # Whether a filter of an earlier step removed the documents.
    gone = F.expr("translate(failed, left(filter_order, step - 1), '') != failed")
    total = lambda condition, n="n": F.sum(F.when(condition, F.col(n)).otherwise(0))
    counted = steps.withColumns({"_fails": fails, "_gone": gone}).groupBy("part", "filter_order", "step").agg(
        total(~F.col("_fails") & ~F.col("_gone")).alias("kept"), total(F.col("_fails") & ~F.col("_gone")).alias("removed"),
        total(F.col("_fails") & F.col("_gone")).alias("redundant"),
        total(F.col("_fails") & (F.length("failed") == 1)).alias("unique_fails"),
        total(F.col("_fails") & ~F.col("_gone"), "good").alias("good_lost"),
        total(F.col("_fails") & ~F.col("_gone"), "toxic").alias("toxic_lost"))
    # A window holds the 600 rows of one part at most.
    same_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return counted.withColumn("shapley", F.sum("removed").over(same_filter))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents, in parts by language."""
    return filter_audit(failed_filters(table(spark, folder, "documents")), table(spark, folder, "labels"))
