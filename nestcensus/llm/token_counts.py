"""Token totals kept current by signed changes.

A ledger holds signed entries per document: a new text adds its count, a deletion takes it
back, and a revision does both. Totals by source, language and tokenizer version are sums of
each batch's entries, so a batch updates them without reading earlier texts. Batches
are committed under a number; repeating one changes nothing, and a batch that failed
between its two writes is completed when it is repeated.

Defined cases: null text has no tokens but counts as a document. Null sources and languages
form their own totals. Of several changes to one document in a batch, the last by the column named
as ``order`` counts; among equal ones, or without such a column, a deletion wins, then the text
with most tokens. Deleting an unknown document changes nothing, nor does an empty batch.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestcensus.llm.common import small_side
from nestcensus.plans.history import BatchLog

#: How byte-level BPE splits text before merging: endings, words, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ["source", "lang", "version"]


def count_tokens(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``docs`` with ``tokens``: the length of ``text`` under the byte-level BPE ranks in ``ranks_file``."""
    shared = docs.sparkSession.sparkContext.broadcast(Path(ranks_file).read_bytes())
    others = [c for c in docs.columns if c != "text"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, shared.value.splitlines())}
        encoding = tiktoken.Encoding("ledger", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            sizes = [len(encoding.encode_ordinary(t.as_py() or "")) for t in batch.column("text")]
            yield batch.select(others).append_column("tokens", pa.array(sizes, pa.int64()))

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
    return docs.select(*others, "text").mapInArrow(count, ", ".join([*fields, "tokens long"]))


class TokenLedger:
    """Token counts of documents and their totals, below one folder."""

    def __init__(self, spark: SparkSession, folder: str, ranks_file: str, version: str):
        self.entries = BatchLog(spark, f"{folder}/entries")
        self.sums = BatchLog(spark, f"{folder}/totals")
        self.spark, self.ranks_file, self.version = spark, ranks_file, version

    def apply(self, batch_id: int, changes: DataFrame, order: str | None = None) -> None:
        """Commit ``changes``: ``doc_id, source, lang, text, deleted``, and the column ``order`` if changes follow each other."""
        if batch_id not in self.entries.committed_ids():
            self.entries.append(batch_id, self._signed(changes, order))
        if batch_id not in self.sums.committed_ids():
            own = self.entries.read().where(F.col("batch_id") == batch_id)
            self.sums.append(batch_id, own.groupBy(*KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")))

    def _signed(self, changes: DataFrame, order: str | None) -> DataFrame:
        narrow = changes.select("doc_id", "source", "lang", "text", F.coalesce("deleted", F.lit(False)).alias("deleted"),
                                (F.col(order) if order else F.lit(0)).alias("_order"))
        counted = count_tokens(narrow.withColumn("text", F.when(~F.col("deleted"), F.col("text"))), self.ranks_file)
        last = counted.groupBy("doc_id").agg(F.max(F.struct("_order", "deleted", "tokens", "source", "lang")).alias("c"))
        new = last.where("NOT c.deleted").select("doc_id", "c.source", "c.lang", F.lit(self.version).alias("version"),
                                                 F.lit(1).cast("long").alias("docs"), "c.tokens")
        before = self.entries.read()
        if before is None:
            return new
        touched = small_side(changes.select("doc_id").distinct(), 2_000_000)
        held = before.where(F.col("version") == self.version).join(touched, "doc_id", "left_semi").groupBy(
            "doc_id", *KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).where("docs <> 0")
        return new.unionByName(held.withColumns({"docs": -F.col("docs"), "tokens": -F.col("tokens")}))

    def totals(self) -> DataFrame:
        """``source, lang, version, docs, tokens`` over all committed batches."""
        return self.sums.read().groupBy(*KEYS).agg(
            F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).where("docs <> 0")
