"""Removal of repeated passages: every byte covered by a long string that starts earlier too.

Each string of ``window`` bytes contains a *marker*, the 16 bytes with the least hash.
Neighbouring strings with the same marker form a block, and blocks are dealt out by
marker, so equal strings always meet in one bucket. Blocks with the same bytes are merged
on the way, which keeps groups of copies small. In a bucket, the remaining blocks that
share a marker are suffix-sorted (see ``suffix_array``); neighbours with a common prefix of
``window`` bytes are equal strings, and all but the earliest are removed.

Defined cases: null or empty text has no bytes. Texts shorter than the window lose
nothing. Earlier means a smaller doc_id, or an earlier start in the same document.
Repeated rows with one doc_id count as the same document and lose nothing to each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestcensus.llm.common import slices_by_bytes, stored, table, text_buffer
from nestcensus.llm.suffix_array import share_prefix, sorted_suffixes
from nestcensus.session import shuffles_freed

WINDOW = 100
MARKER = 16
#: Bytes of text that are cut at a time, and that are gathered before blocks are dealt out.
PIECE, GATHERED = 1 << 20, 1 << 24
#: Bytes of text whose blocks one bucket takes on average, and buckets that one task takes. Larger buckets
#: leave the processor's caches and take more than twice as long for the same text.
BUCKET_BYTES, TASK_BUCKETS = 1 << 22, 4
#: Odd multipliers that spread bits.
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
BLOCK = np.dtype([("marker", "u8"), ("content", "u8"), ("doc", "i8"), ("start", "i8"), ("windows", "i4")])


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    size, base = PIECE + WINDOW, int(MIX[2])
    return tuple(np.multiply.accumulate(np.full(size, x, np.uint64)) for x in (base, pow(base, -1, 1 << 64)))


def _marker_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 16 bytes from each position."""
    words = data.astype(np.uint64)
    for step in (1, 2, 4):
        words = words[:-step] | (words[step:] << np.uint64(8 * step))
    mixed = words[:-8] * MIX[0]
    second = words[8:] * MIX[1]
    mixed ^= (second ^ (second >> np.uint64(29)))
    mixed ^= mixed >> np.uint64(32)
    mixed *= MIX[2]
    return mixed ^ (mixed >> np.uint64(31))


def _pieces(batch: pa.RecordBatch, window: int) -> Iterator[tuple]:
    """``doc ids, offset in the document, bytes, ends`` of pieces; long texts are cut with an overlap."""
    for part in slices_by_bytes(batch, "text", PIECE):
        data, ends = text_buffer(part.column("text"))
        data, ends = data[ends[0]:ends[-1]], ends - ends[0]
        ids = part.column("doc_id").to_numpy(zero_copy_only=False)
        if len(data) <= PIECE:
            yield ids, 0, data, ends
        else:
            for at in range(0, len(data) - window + 1, PIECE - window + 1):
                piece = data[at:at + PIECE]
                yield ids, at, piece, np.array([0, len(piece)])


def _cut(ids: np.ndarray, offset: int, data: np.ndarray, ends: np.ndarray, window: int) -> tuple:
    """The blocks of a piece, and where each begins in ``data``."""
    long = np.flatnonzero(np.diff(ends) >= window)
    if not len(long):
        return np.zeros(0, BLOCK), np.zeros(0, np.int64)
    hashes = _marker_hashes(data)
    place = np.uint64((1 << 21) - 1)
    least = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
    span, reach = window - MARKER + 1, 1
    while reach * 2 <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if span > reach:
        least = np.minimum(least[:reach - span], least[span - reach:])
    markers = (least & place).astype(np.int64)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[ends[long]] += 1
    inside[ends[long + 1] - window + 1] -= 1
    inside = np.cumsum(inside[:len(markers)], dtype=np.int8).astype(bool)
    new = inside.copy()
    new[1:] &= (markers[1:] != markers[:-1]) | ~inside[:-1]
    begin = np.flatnonzero(new)
    before = np.cumsum(inside)[begin] - 1
    blocks = np.zeros(len(begin), BLOCK)
    blocks["windows"] = np.diff(before, append=np.count_nonzero(inside))
    blocks["marker"] = hashes[markers[begin]]
    row = np.searchsorted(ends, begin, "right") - 1
    blocks["doc"], blocks["start"] = ids[row], begin - ends[row] + offset
    up, down = _powers()
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[:len(hashes)])])
    blocks["content"] = (total[begin + blocks["windows"] + window - MARKER] - total[begin]) * down[begin]
    return blocks, begin


def _merge_equal(blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order with equal blocks together, earliest first; whether each leads its group or repeats the leader elsewhere.

    Blocks at their leader's own place, from a row that came twice, do neither.
    """
    order = np.lexsort((blocks["start"], blocks["doc"], blocks["content"], blocks["marker"]))
    b = blocks[order]
    lead = np.ones(len(b), bool)
    lead[1:] = (b["content"][1:] != b["content"][:-1]) | (b["marker"][1:] != b["marker"][:-1])
    first = b[np.maximum.accumulate(np.where(lead, np.arange(len(b)), 0))]
    return order, lead, (b["doc"] != first["doc"]) | (b["start"] != first["start"])


def _gather(data: bytes, begin: np.ndarray, lengths: np.ndarray) -> bytes:
    return b"".join([data[a:b] for a, b in zip(begin.tolist(), (begin + lengths).tolist())])


def _deal(blocks: np.ndarray, begin: np.ndarray, data: np.ndarray, buckets: int, window: int) -> pa.RecordBatch:
    """One compressed parcel per bucket: blocks to compare with their bytes, and known repeats without."""
    order, lead, moved = _merge_equal(blocks)
    order, repeat = order[lead | moved], moved[lead | moved]
    blocks, begin = blocks[order], begin[order]
    bucket = (blocks["marker"] >> np.uint64(16)) % np.uint64(buckets)
    order = np.lexsort((begin, repeat, bucket))  # in the order of the text, which compresses best
    blocks, begin, repeat, bucket = blocks[order], begin[order], repeat[order], bucket[order]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
    pack, text, numbers, parcels = zstandard.ZstdCompressor(level=3), data.tobytes(), [], []
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        led = a + int(np.count_nonzero(~repeat[a:b]))
        content = _gather(text, begin[a:led], blocks["windows"][a:led].astype(np.int64) + window - 1)
        head = np.array([led - a, b - a], np.int64).tobytes()
        columns = b"".join(np.ascontiguousarray(blocks[name][a:b]).tobytes() for name in BLOCK.names)
        numbers.append(int(bucket[a]))
        parcels.append(pack.compress(head + columns + content))
    return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(parcels, pa.binary())], ["bucket", "parcel"])


def _open(parcel: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    raw = zstandard.ZstdDecompressor().decompress(parcel)
    led, count = np.frombuffer(raw, np.int64, 2).tolist()
    blocks, at = np.zeros(count, BLOCK), 16
    for name in BLOCK.names:
        blocks[name] = np.frombuffer(raw, BLOCK[name], count, at)
        at += count * BLOCK[name].itemsize
    return blocks[:led], blocks[led:], np.frombuffer(raw, np.uint8, offset=at)


def _ranges(doc: np.ndarray, start: np.ndarray, windows: np.ndarray, window: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array(start + windows + window - 1, pa.int64())],
        ["doc_id", "start", "stop"])


def _compare(blocks: np.ndarray, begin: np.ndarray, data: np.ndarray, window: int) -> pa.RecordBatch:
    """Removed ranges among different blocks that share markers; ``blocks`` are ordered by document and start."""
    lengths = blocks["windows"].astype(np.int64) + window - 1
    gathered = np.zeros(int(lengths.sum()) + len(blocks), np.uint8)
    starts = np.cumsum(lengths + 1) - lengths - 1
    free = np.zeros(len(gathered), bool)
    free[starts + lengths] = True
    gathered[~free] = np.frombuffer(_gather(data.tobytes(), begin, lengths), np.uint8)
    order = sorted_suffixes(gathered, starts, lengths, blocks["windows"], window)
    owner = np.searchsorted(starts, order, "right") - 1
    whole = order - starts[owner] < blocks["windows"][owner]
    order, owner = order[whole], owner[whole]
    same = share_prefix(gathered, order, window)
    heads = np.flatnonzero(np.concatenate([[True], ~same]))
    earliest = np.repeat(np.minimum.reduceat(owner, heads), np.diff(heads, append=len(order)))
    moved = (blocks["doc"][owner] != blocks["doc"][earliest]) | (blocks["start"][owner] != blocks["start"][earliest])
    removed = np.sort(order[moved])
    if not len(removed):
        return _ranges(*np.zeros((3, 0), np.int64), window)
    first = np.flatnonzero(np.diff(removed, prepend=-2) != 1)
    owner = np.searchsorted(starts, removed[first], "right") - 1
    return _ranges(blocks["doc"][owner], blocks["start"][owner] + removed[first] - starts[owner],
                   np.diff(first, append=len(removed)), window)


def _bucket_repeats(parcels: list[bytes], window: int) -> Iterator[pa.RecordBatch]:
    leads, known, texts = zip(*map(_open, parcels))
    for each in known:
        yield _ranges(each["doc"], each["start"], each["windows"], window)
    blocks, data = np.concatenate(leads), np.concatenate(texts)
    lengths = blocks["windows"].astype(np.int64) + window - 1
    begin = np.cumsum(lengths) - lengths
    order, lead, moved = _merge_equal(blocks)
    blocks, begin = blocks[order], begin[order]
    yield _ranges(blocks["doc"][moved], blocks["start"][moved], blocks["windows"][moved], window)
    blocks, begin = blocks[lead], begin[lead]
    near = np.zeros(len(blocks) + 1, bool)
    near[1:-1] = blocks["marker"][1:] == blocks["marker"][:-1]
    shared = near[1:] | near[:-1]
    blocks, begin = blocks[shared], begin[shared]
    if len(blocks):
        order = np.lexsort((blocks["start"], blocks["doc"]))
        yield _compare(blocks[order], begin[order], data, window)


def repeated_ranges(docs: DataFrame, window: int = WINDOW, buckets: int | None = None) -> DataFrame:
    """``doc_id, start, stop``: byte ranges covered by strings that also start earlier; ranges may overlap.

    The default number of ``buckets`` grows with the text, and so does the number of
    tasks that compare them: on a larger corpus each task stays as short and as small.
    """
    if buckets is None:
        with shuffles_freed(docs.sparkSession):
            size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        buckets = max(1 + size // BUCKET_BYTES, TASK_BUCKETS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for ids, offset, data, ends in _pieces(batch, window):
                blocks, begin = _cut(ids, offset, data, ends, window)
                held.append((blocks, begin + size, data))
                size += len(data)
                if size >= GATHERED:
                    yield _deal(*map(np.concatenate, zip(*held)), buckets, window)
                    held, size = [], 0
        if size:
            yield _deal(*map(np.concatenate, zip(*held)), buckets, window)

    def compare(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_bucket_repeats(group.column("parcel").to_pylist(), window))

    parcels = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "bucket int, parcel binary")
    return parcels.repartition(-(-buckets // TASK_BUCKETS), "bucket").groupBy("bucket").applyInArrow(compare, "doc_id long, start long, stop long")


def remove_repeats(docs: DataFrame, window: int = WINDOW, buckets: int | None = None, carried: str | None = None) -> DataFrame:
    """Per document: ``n_bytes``, the removed ``spans`` (start, stop; disjoint) and the ``kept`` bytes.

    One more column, ``carried``, may be returned unchanged, which spares a join of the whole texts.
    """
    found = repeated_ranges(docs, window, buckets).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "stop")).alias("ranges"))
    extra = [carried] if carried else []
    marked = docs.select(F.col("doc_id").cast("long"), "text", *extra).join(stored(found, "repeated_ranges"), "doc_id", "left")
    schema = StructType.fromDDL("doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary")
    for name in extra:
        schema = schema.add(docs.schema[name])

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for text, ranges in zip(texts, batch.column("ranges").to_pylist()):
                text, merged = text or b"", []
                for start, stop in sorted((r["start"], r["stop"]) for r in ranges or ()):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(stop, merged[-1][1])
                    else:
                        merged.append([start, stop])
                edges = [0, *(x for span in merged for x in span), len(text)]
                sizes.append(len(text))
                spans.append([{"start": a, "stop": b} for a, b in merged])
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary()),
                 *map(batch.column, extra)], schema.names)

    return marked.mapInArrow(drop, schema)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses to earlier text, with a digest of what remains."""
    done = remove_repeats(table(spark, folder, "documents"))
    return done.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
