"""SimHash near-duplicates by anchor-point covering.

A fingerprint has 64 bits. It is cut into three segments; two fingerprints that differ
in at most ``max_bits`` bits differ in at most a third of them in some segment. The
codewords of a covering code are the anchors of a segment: every value lies within the
code's covering radius (one bit) of an anchor. A fingerprint has its home at the nearest
anchor and is copied to every anchor within the radius plus the segment's share of
``max_bits``, so each close pair meets at the home of one of the two. Only pairs that
pass the bit test leave an anchor. Equal fingerprints are compared once.

The code is a Hamming code on the first 15 bits of the segment with the other bits left
free, so a segment has about 2**17 anchors.

Defined cases: a text with fewer words than a shingle is one shingle; null or blank text
has fingerprint zero and is linked like any other. Equal texts share a component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestcensus.llm.common import slices_by_bytes, stored, table
from nestcensus.operators.graph import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
SEGMENTS = ((0, 21), (21, 21), (42, 22))  # first bit, bits
COVERING_RADIUS = 1
#: Parity checks of the Hamming code on 15 bits: bit i (from 1) takes part in check j if i has bit j set.
CHECKS = [sum(1 << (i - 1) for i in range(1, 16) if i >> j & 1) for j in range(4)]


def _shingle_hashes(text: bytes | None, size: int) -> list[int]:
    words = (text or b"").lower().split()
    if len(words) <= size:
        return [xxhash.xxh64_intdigest(b" ".join(words), SEED)] if words else []
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-size] + 1]).tolist()
    return [xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, ends[size - 1:].tolist())]


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One fingerprint per run of ``counts`` hashes: the bits set in over half of them."""
    out = np.zeros(len(counts), np.uint64)
    if filled := np.flatnonzero(counts).tolist():
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        first = np.concatenate([[0], np.cumsum(counts[filled])[:-1]])
        votes = np.add.reduceat(bits, first, axis=0, dtype=np.uint32)
        major = 2 * votes > counts[filled][:, None]
        out[filled] = np.packbits(major, axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (64 bits as a signed long) of whole texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, "text", 1 << 20):
                hashes = [_shingle_hashes(t, shingle_words) for t in part.column("text").cast(pa.binary()).to_pylist()]
                counts = np.fromiter(map(len, hashes), np.int64, len(hashes))
                flat = np.fromiter((h for each in hashes for h in each), np.uint64, int(counts.sum()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(_majority_bits(flat, counts).view(np.int64))],
                    ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _anchor_masks(width: int, distance: int) -> list[list[int]]:
    """For each syndrome, the bit changes of up to ``distance`` bits that lead to a codeword."""
    masks: list[list[int]] = [[] for _ in range(16)]
    for n in range(distance + 1):
        for bits in combinations(range(width), n):
            mask = sum(1 << b for b in bits)
            masks[sum(((mask & c).bit_count() & 1) << j for j, c in enumerate(CHECKS))].append(mask)
    return masks


def _anchors(fingerprint: Column, max_distance: int) -> Column:
    """The anchors within ``max_distance`` bits, over all segments, as one array of cell numbers."""
    cells = []
    for number, (first, width) in enumerate(SEGMENTS):
        segment = F.shiftrightunsigned(fingerprint, first).bitwiseAND(F.lit((1 << width) - 1))
        syndrome = sum(((F.bit_count(segment.bitwiseAND(F.lit(c))) % 2) * (1 << j) for j, c in enumerate(CHECKS)),
                       F.lit(0))
        masks = F.array(*[F.array(*[F.lit(m).cast("long") for m in each]) for each in _anchor_masks(width, max_distance)])
        cells.append(F.transform(F.get(masks, syndrome), lambda m: segment.bitwiseXOR(m) * len(SEGMENTS) + number))
    return F.concat(*cells)


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a, b`` of different fingerprints (each listed once in ``prints``) within ``max_bits`` bits.

    Both sides are many times larger than ``prints``, which Spark's size estimate of an
    exploded array leaves out, so they are joined by sorting and never broadcast.
    """
    reach = COVERING_RADIUS + max_bits // len(SEGMENTS)
    homes = prints.select(F.col("fingerprint").alias("a"), F.explode(_anchors(F.col("fingerprint"), COVERING_RADIUS)).alias("cell"))
    copies = prints.select(F.col("fingerprint").alias("b"), F.explode(_anchors(F.col("fingerprint"), reach)).alias("cell"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, max_bits)
    return homes.join(copies.hint("merge"), (homes["cell"] == copies["cell"]) & near).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id``: documents linked, directly or through others, by close fingerprints."""
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    unique = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "unique_fingerprints")
    links = close_fingerprints(unique, max_bits)
    first = lambda side: unique.select(F.col("fingerprint").alias(side), F.col("first").alias(f"first_{side}"))
    edges = stored(links, "fingerprint_links").join(first("a"), "a").join(first("b"), "b").select(
        F.col("first_a").alias("src"), F.col("first_b").alias("dst"))
    groups = connected_components(edges).select(F.col("node").alias("first"), "component")
    named = unique.join(groups, "first", "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(table(spark, folder, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
