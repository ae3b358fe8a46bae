"""Reading published archives through their descriptors, as data aggregators do.

A descriptor alone says which files hold which table, which column holds which term, and
the delimiter, quote character and header lines; file and header names count for nothing.
Archives with the same layout are read by one scan, so their number doesn't grow the plan.
"""

from __future__ import annotations

import posixpath
import re
import xml.etree.ElementTree as ET
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestcensus.schemas import EVENT_DDL, EVENT_ROW_TYPE, OCCURRENCE_DDL, OCCURRENCE_ROW_TYPE, ddl_schema
from nestcensus.sources.archive_io import DESCRIPTOR_NAME, TEXT_NS

HARVEST_COLUMNS = ["occurrenceID", "eventID", "organismQuantity", "scientificName", "vernacularName", "samplingProtocol",
                   "sampleSizeValue", "eventDate", "year", "countryCode", "verbatimLocality", "decimalLatitude",
                   "decimalLongitude", "coordinateUncertaintyInMeters"]


class DescriptorError(ValueError):
    """A descriptor is missing something, or asks for a form of text file that isn't supported."""


@dataclass(frozen=True)
class Layout:
    """How a table's files are to be read; equal for all archives that one scan can read together."""

    row_type: str
    separator: str
    quote: str
    encoding: str
    header: bool
    #: Position of the event's id, position and name of each term, and values that stand in for empty fields.
    key: int
    terms: tuple[tuple[int | None, str], ...]
    defaults: tuple[tuple[str, str], ...]
    #: How many path segments a file lies below its archive's folder.
    depth: int


def _character(text: str) -> str:
    """An attribute such as ``\\t`` as the character that it names."""
    return text.replace("\\t", "\t").replace("\\n", "\n").replace("\\r", "\r")


def parse_descriptor(text: str) -> dict[Layout, list[str]]:
    """The files of an archive, relative to its folder, by layout."""
    found: dict[Layout, list[str]] = {}
    name = lambda tag: f"{{{TEXT_NS}}}{tag}"
    for table in ET.fromstring(text):
        if table.tag not in (name("core"), name("extension")):
            continue
        key = table.find(name("id" if table.tag == name("core") else "coreid"))
        files = [posixpath.normpath((f.text or "").strip()) for f in table.iterfind(f"{name('files')}/{name('location')}")]
        header = int(table.get("ignoreHeaderLines", "0"))
        if key is None or not files or header > 1:
            raise DescriptorError("a table needs an id column, at least one file and at most one header line")
        fields = [(f.get("index"), f.get("term", "").rsplit("/", 1)[-1], f.get("default")) for f in table.iterfind(name("field"))]
        for file in files:
            layout = Layout(
                table.get("rowType", ""), _character(table.get("fieldsTerminatedBy", ",")), table.get("fieldsEnclosedBy", '"'),
                table.get("encoding", "UTF-8"), header == 1, int(key.get("index", "0")),
                tuple((int(i) if i is not None else None, term) for i, term, _ in fields),
                tuple((term, default) for _, term, default in fields if default is not None), file.count("/") + 1)
            found.setdefault(layout, []).append(file)
    return found


def find_archives(spark: SparkSession, folder: str) -> dict[Layout, list[str]]:
    """All files of the archives below ``folder`` by layout. Only the descriptors reach the driver."""
    documents = spark.read.text(folder, wholetext=True, pathGlobFilter=DESCRIPTOR_NAME, recursiveFileLookup=True)
    found: dict[Layout, list[str]] = {}
    for path, text in documents.select(F.col("_metadata.file_path"), "value").collect():
        base = unquote(path).rsplit("/", 1)[0]
        for layout, files in parse_descriptor(text).items():
            found.setdefault(layout, []).extend(f"{base}/{file}" for file in files)
    return found


def _read_files(spark: SparkSession, layout: Layout, files: Iterable[str], wanted: dict[str, str], line_breaks: bool) -> DataFrame:
    """``archive, _id`` and the ``wanted`` terms of some files; a missing file fails."""
    width = max([layout.key, *(i for i, _ in layout.terms if i is not None)]) + 1
    literal = [re.sub(r"([\[\]{}*?\\])", r"\\\1", f) for f in files]
    rows = (spark.read.option("sep", layout.separator).option("quote", layout.quote).option("escape", layout.quote or "\\")
            .option("encoding", layout.encoding).option("header", layout.header).option("multiLine", line_breaks)
            .option("mode", "FAILFAST").schema(", ".join(f"_{i} string" for i in range(width))).csv(literal))
    position, default = {term: i for i, term in layout.terms}, dict(layout.defaults)

    def term(name: str):
        held = F.nullif(F.col(f"_{position[name]}"), F.lit("")) if position.get(name) is not None else F.lit(None).cast("string")
        return F.coalesce(held, F.lit(default.get(name))).cast(wanted[name]).alias(name)

    archive = F.regexp_replace(F.col("_metadata.file_path"), f"(/[^/]*){{{layout.depth}}}$", "").alias("archive")
    return rows.select(archive, F.col(f"_{layout.key}").alias("_id"), *map(term, wanted))


def read_archives(spark: SparkSession, folder: str, row_type: str, wanted: dict[str, str], line_breaks: bool = True) -> DataFrame:
    """One table of all archives below ``folder``: ``archive, _id`` and the ``wanted`` terms with their types.

    Terms that an archive lacks and empty fields are null. Without ``line_breaks`` in quoted
    text, large files are split among tasks.
    """
    parts = [_read_files(spark, layout, files, wanted, line_breaks) for layout, files in find_archives(spark, folder).items()
             if layout.row_type == row_type]
    if not parts:
        raise DescriptorError(f"no archive below {folder} has a table of {row_type}")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def harvest_archives(spark: SparkSession, folder: str, output: str, line_breaks: bool = True) -> DataFrame:
    """Combine all archives below ``folder`` into one table of occurrences with their events' terms, written to ``output``.

    Events are looked up within the same archive; an occurrence without its event keeps null event terms.
    """
    types = {f.name: f.dataType.simpleString() for ddl in (EVENT_DDL, OCCURRENCE_DDL) for f in ddl_schema(ddl).fields}
    of_occurrence = {f.name for f in ddl_schema(OCCURRENCE_DDL).fields} - {"eventID"}
    terms = {c: types[c] for c in HARVEST_COLUMNS if c != "eventID"}
    occurrences = read_archives(spark, folder, OCCURRENCE_ROW_TYPE, {c: t for c, t in terms.items() if c in of_occurrence}, line_breaks)
    events = read_archives(spark, folder, EVENT_ROW_TYPE, {c: t for c, t in terms.items() if c not in of_occurrence}, line_breaks)
    combined = occurrences.join(events.dropDuplicates(["archive", "_id"]), ["archive", "_id"], "left")
    combined.withColumnRenamed("_id", "eventID").select(*HARVEST_COLUMNS).write.parquet(output)
    return spark.read.parquet(output)
