"""WARC archives as seekable Zstandard bundles.

Records are gathered into frames that can be decompressed on their own. Each bundle ends
with a seek table (a skippable frame, so ordinary decoders ignore it). The index maps every
record to its bundle, frame and offset inside the frame. Records whose payload equals that
of another record are written as revisits without the payload.

A bundle counts only if the index names it: the index is committed by Spark, so bundles
of failed or repeated task attempts are never read.

Defined cases: null html is an empty payload, and a null url is written empty. Control
characters and spaces in urls are percent-encoded.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestcensus.llm.common import stored, table
from nestcensus.session import work_folder

FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 1 << 27
SEEK_TABLE, SEEK_TABLE_END = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seekable format
INDEX = "page_id long, bundle string, frame_start long, frame_bytes long, record_start long, record_bytes long"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _record(page: int, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """One WARC record; ``original`` is the page whose response holds the payload, None to write it here."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if original is None else http
    target = re.sub(r"[\x00-\x20\x7F]", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}"]
    if original is not None:
        head += [f"WARC-Refers-To: <urn:page:{original}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _parse(data: bytes, at: int) -> tuple[tuple, int]:
    """The record that starts at ``at``, and where the next one starts."""
    end = data.index(b"\r\n\r\n", at)
    head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
    body, size = end + 4, int(head["Content-Length"])
    http, _, payload = data[body:body + size].partition(b"\r\n\r\n")
    page = lambda name: int(head[name][len("<urn:page:"):-1]) if name in head else None
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return (page("WARC-Record-ID"), head["WARC-Target-URI"], length, head["WARC-Payload-Digest"].removeprefix("sha1:"),
            head["WARC-Type"], page("WARC-Refers-To"), payload if head["WARC-Type"] == "response" else None), body + size + 4


class _Bundle:
    """An open bundle file: add records, then close it with its seek table."""

    def __init__(self, folder: str):
        files, path = fs.FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        self.name = f"bundle-{uuid.uuid4().hex}.warc.zst"
        self.file = files.open_output_stream(f"{path}/{self.name}", compression=None)
        self.frames: list[tuple[int, int]] = []
        self.written, self.held, self.pending = 0, bytearray(), []

    def add(self, page: int, record: bytes) -> None:
        self.pending.append((page, len(self.held), len(record)))
        self.held += record

    def end_frame(self) -> Iterator[tuple]:
        if self.pending:
            frame = zstandard.ZstdCompressor(level=6).compress(bytes(self.held))
            self.file.write(frame)
            yield from ((page, self.name, self.written, len(frame), at, size) for page, at, size in self.pending)
            self.frames.append((len(frame), len(self.held)))
            self.written += len(frame)
            self.held, self.pending = bytearray(), []

    def close(self) -> None:
        entries = b"".join(struct.pack("<II", *f) for f in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEK_TABLE_END)
        self.file.write(struct.pack("<II", SEEK_TABLE, len(entries) + len(footer)) + entries + footer)
        self.file.close()


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, ddl.split(", "))])


def write_bundles(pages: DataFrame, folder: str, least_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page (``page_id, url, html``) below ``folder`` and return the stored index.

    Of pages with equal payloads of at least ``least_revisit_bytes``, the one with the
    greatest page_id holds the payload.
    """
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digested = pages.select("page_id", "url", html.alias("payload"), F.sha1(html).alias("digest"))
    shared = digested.where(F.octet_length("payload") >= least_revisit_bytes).groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    planned = digested.join(shared, "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("original") != F.col("page_id"), F.col("original")).alias("original"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, schema = None, _schema(INDEX)
        for batch in batches:
            rows = []
            for page, url, payload, original in zip(*(c.to_pylist() for c in batch.columns)):
                bundle = bundle or _Bundle(folder)
                bundle.add(page, _record(page, url, payload, original, date))
                if len(bundle.held) >= FRAME_BYTES:
                    rows += bundle.end_frame()
                if bundle.written >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            if rows:
                yield _rows(rows, schema)
        if bundle:
            rows = list(bundle.end_frame())
            bundle.close()
            if rows:
                yield _rows(rows, schema)

    return stored(planned.mapInArrow(write, INDEX), "warc_index")


def read_records(places: DataFrame, folder: str) -> DataFrame:
    """The records at ``bundle, frame_start, frame_bytes`` and, if given, ``record_start`` (null: the whole frame)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for bundle, start, size, record in zip(*(c.to_pylist() for c in batch.columns)):
                with files.open_input_file(f"{path}/{bundle}") as file:
                    file.seek(start)
                    data = zstandard.ZstdDecompressor().decompress(file.read(size))
                at, rows = record or 0, []
                while at < len(data):
                    row, at = _parse(data, at)
                    rows.append(row)
                    if record is not None:
                        break
                yield _rows(rows, _schema(RECORD))

    start = F.col("record_start") if "record_start" in places.columns else F.lit(None).cast("long")
    return places.select("bundle", "frame_start", "frame_bytes", start.alias("record_start")).mapInArrow(read, RECORD)


def frames_of(bundles: DataFrame, folder: str) -> DataFrame:
    """``bundle, frame_start, frame_bytes`` from the seek tables of the named bundles."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for bundle in batch.column(0).to_pylist():
                with files.open_input_file(f"{path}/{bundle}") as file:
                    end = file.size()
                    file.seek(end - 9)
                    count, _, magic = struct.unpack("<IBI", file.read(9))
                    if magic != SEEK_TABLE_END:
                        raise ValueError(f"{bundle} has no seek table")
                    file.seek(end - 9 - 8 * count)
                    sizes = [a for a, _ in struct.iter_unpack("<II", file.read(8 * count))]
                rows, at = [], 0
                for size in sizes:
                    rows.append((bundle, at, size))
                    at += size
                yield _rows(rows, _schema("bundle string, frame_start long, frame_bytes long"))

    return bundles.select("bundle").mapInArrow(scan, "bundle string, frame_start long, frame_bytes long")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then read all bundles back through their seek tables."""
    target = work_folder(spark, "warc")
    index = write_bundles(table(spark, folder, "pages"), target)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    frames = frames_of(index.select("bundle").distinct(), target).repartition(tasks)
    return read_records(frames, target).drop("url", "payload")
