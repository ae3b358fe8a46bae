"""Exact duplicates: every document's group of identical texts and the row that stands for it.

Whole texts go into compressed radix tries, so two texts are equal only if all their bytes are.
Each task first collapses the texts that it reads; one record per different text goes on, with
its best id and its number of rows. Records meet in partitions by length and content hash, in
byte order. There a trie's finished subtrees are handed on and dropped, so that it holds little
more than the path to the last text, and sorting spills to disk where a partition is large.
The rows get their group by the record's number: no group is ever gathered in one task.

Defined cases: null counts as the empty text, and texts of any length are compared whole. A row
without doc_id stays only if no equal text has one. Of repeated rows with one doc_id, one stays.
Extra columns are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestcensus.llm.common import slices_by_bytes, stored, table

#: Bytes of text that are collapsed at a time, and that a trie holds before finished subtrees leave it.
GATHERED, HELD = 1 << 24, 1 << 24


def shared_length(a: bytes, b: bytes) -> int:
    """How many bytes two strings have in common at their start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Node:
    """The bytes on the way to a place in the trie, what follows by its first byte, and what a text ending here holds."""

    __slots__ = ("label", "next", "held")

    def __init__(self, label: bytes):
        self.label, self.next, self.held = label, {}, None


class Trie:
    """A compressed radix trie of byte strings."""

    def __init__(self):
        self.root, self.size = Node(b""), 0

    def place(self, text: bytes) -> Node:
        """The node at which ``text`` ends, made if needed."""
        node, at = self.root, 0
        while at < len(text):
            child = node.next.get(text[at])
            if child is None:
                child = node.next[text[at]] = Node(text[at:])
                self.size += len(child.label)
            elif not text.startswith(child.label, at):
                shared = shared_length(child.label, text[at:at + len(child.label)])
                fork = node.next[text[at]] = Node(child.label[:shared])
                child.label = child.label[shared:]
                fork.next[child.label[0]] = child
                child = fork
            node, at = child, at + len(child.label)
        return node

    def finished(self, last: bytes | None = None) -> Iterator:
        """Remove the subtrees beside the path to ``last`` (None: all), and return what their texts hold."""
        leaving, node, at = [], self.root, 0
        while last is not None and at < len(last):
            on = node.next[last[at]]
            leaving += [child for child in node.next.values() if child is not on]
            node.next = {last[at]: on}
            node, at = on, at + len(on.label)
        if last is None:
            leaving, self.root = [self.root], Node(b"")
        while leaving:
            node = leaving.pop()
            self.size -= len(node.label)
            leaving.extend(node.next.values())
            if node.held is not None:
                yield node.held


def _collapse(largest: bool):
    """Rows with the number of their record; the best row of each record carries its text and number of rows."""
    def better(a: int | None, b: int | None) -> bool:
        return a is not None and (b is None or (a > b if largest else a < b))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices_by_bytes(batch, "text", GATHERED):
                ids, texts = part.column("doc_id").to_pylist(), part.column("text").cast(pa.binary()).to_pylist()
                trie, groups, records = Trie(), [], []
                for row, text in enumerate(texts):
                    node = trie.place(text)
                    if node.held is None:
                        node.held = [number, row, 0, sha256(text).hexdigest()]
                        groups.append(node.held)
                        number += 1
                    elif better(ids[row], ids[node.held[1]]):
                        node.held[1] = row
                    node.held[2] += 1
                    records.append(node.held)
                sizes, whole = [None] * len(ids), [None] * len(ids)
                for _, best, size, _ in groups:
                    sizes[best], whole[best] = size, texts[best]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([r[0] for r in records], pa.int64()), pa.array([r[3] for r in records], pa.string()),
                     pa.array(sizes, pa.int64()), pa.array(whole, pa.binary())], ["doc_id", "record", "text_sha256", "size", "text"])

    return collapse


def _own(largest: bool):
    """For records in byte order: the id and the record that stand for each one's text, and the number of its rows."""
    def rank(record: tuple) -> tuple:
        doc, number = record
        return doc is not None, (doc if largest else -doc) if doc is not None else 0, -number

    def rows(groups: Iterator[list]) -> Iterator[pa.RecordBatch]:
        for size, members in groups:
            doc, best = max(members, key=rank)
            yield from ((number, doc, best, size) for _, number in members)

    def batch(found: Iterator[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["record", "keep_id", "keep_record", "group_size"])

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie()
        for records in batches:
            text = None
            for doc, number, size, text in zip(*(records.column(c).to_pylist() for c in ("doc_id", "record", "size", "text"))):
                node = trie.place(text)
                if node.held is None:
                    node.held = [0, []]
                node.held[0] += size
                node.held[1].append((doc, number))
            if trie.size > HELD:
                yield batch(rows(trie.finished(text)))
        yield batch(rows(trie.finished()))

    return own


def exact_duplicates(docs: DataFrame, largest: bool = False) -> DataFrame:
    """Per row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the smallest doc_id stays, or the one with the ``largest``.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = stored(texts.mapInArrow(_collapse(largest), "doc_id long, record long, text_sha256 string, size long, text binary"), "equal_texts")
    records = rows.where(F.col("text").isNotNull()).select("doc_id", "record", "size", "text")
    met = records.repartition(F.octet_length("text"), F.xxhash64("text")).sortWithinPartitions("text")
    owners = met.mapInArrow(_own(largest), "record long, keep_id long, keep_record long, group_size long")
    return rows.select("doc_id", "record", "text_sha256", F.col("size").isNotNull().alias("best")).join(owners, "record").select(
        "doc_id", "keep_id", "group_size", (F.col("best") & (F.col("record") == F.col("keep_record"))).alias("kept"), "text_sha256")


def latest_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of identical texts; the row with the largest id stays."""
    return exact_duplicates(table(spark, folder, "documents"), largest=True)


LATEST_EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (PARTITION BY coalesce(text, '') ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
