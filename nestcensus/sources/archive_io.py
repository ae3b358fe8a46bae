"""Writing and reading the archive: CSV tables, the descriptor and the side tables."""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass
from xml.sax.saxutils import quoteattr

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from nestcensus.schemas import EVENT_DDL, EVENT_ROW_TYPE, OCCURRENCE_DDL, OCCURRENCE_ROW_TYPE, term_iri
from nestcensus.sources.csv import read_csv_folder, write_csv_folder

DESCRIPTOR_NAME = "meta.xml"
TEXT_NS = "http://rs.tdwg.org/dwc/text/"


@dataclass(frozen=True)
class WrittenArchive:
    """Where an archive was written and which part files it holds."""

    directory: str
    event_dir: str
    occurrence_dir: str
    descriptor: str
    event_files: list[str]
    occurrence_files: list[str]


def _relative(files: list[str], directory: str) -> list[str]:
    base = directory.rstrip("/")
    out = []
    for f in files:
        i = f.find(base.split(":", 1)[-1].lstrip("/"))
        out.append(f[i + len(base.split(":", 1)[-1].lstrip("/")):].lstrip("/") if i >= 0 else f)
    return out


def descriptor_xml(event_columns: list[str], occurrence_columns: list[str], event_files: list[str],
                   occurrence_files: list[str], separator: str = ",", quote: str = '"', header: bool = True) -> str:
    """The structural descriptor: row types, every part file and each column's term.

    The core's id and the extension's link to it are the columns named eventID; files are UTF-8.
    """
    dialect = (f'encoding="UTF-8" fieldsTerminatedBy={_attribute(separator)} linesTerminatedBy="\\n" '
               f'fieldsEnclosedBy={_attribute(quote)} ignoreHeaderLines="{int(header)}"')
    key, link = event_columns.index("eventID"), occurrence_columns.index("eventID")
    lines = ['<?xml version="1.0" encoding="UTF-8"?>', f'<archive xmlns="{TEXT_NS}">',
             f'  <core {dialect} rowType="{EVENT_ROW_TYPE}">', "    <files>"]
    lines += [f"      <location>{_escape(f)}</location>" for f in event_files]
    lines += ["    </files>", f'    <id index="{key}"/>']
    lines += [f'    <field index="{i}" term={quoteattr(term_iri(c))}/>' for i, c in enumerate(event_columns)]
    lines += ["  </core>", f'  <extension {dialect} rowType="{OCCURRENCE_ROW_TYPE}">', "    <files>"]
    lines += [f"      <location>{_escape(f)}</location>" for f in occurrence_files]
    lines += ["    </files>", f'    <coreid index="{link}"/>']
    lines += [f'    <field index="{i}" term={quoteattr(term_iri(c))}/>' for i, c in enumerate(occurrence_columns) if i != link]
    lines += ["  </extension>", "</archive>"]
    return "\n".join(lines) + "\n"


def _attribute(text: str) -> str:
    """A delimiter as a quoted attribute; a tab is named, not written."""
    return '"' + _escape(text).replace('"', "&quot;").replace("\t", "\\t") + '"'


def _escape(text: str) -> str:
    return text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def write_text_document(spark: SparkSession, text: str, path: str) -> None:
    """Write one small document as the file ``path``, on any storage that Spark reaches; it must not exist yet."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = files.create(target, False)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()


def read_text_document(spark: SparkSession, path: str) -> str:
    """Read back a document written by ``write_text_document``."""
    rows = spark.read.option("wholetext", "true").text(path).collect()
    return "".join(r["value"] for r in rows)


def write_event(event: DataFrame, directory: str, prefix: str) -> tuple[str, list[str]]:
    """Write the Event table to ``<directory>/<prefix>_event``; returns the folder and its parts."""
    path = f"{directory.rstrip('/')}/{prefix}_event"
    return path, write_csv_folder(event, path)


def write_occurrence(occurrence: DataFrame, directory: str, prefix: str) -> tuple[str, list[str]]:
    """Write the Occurrence table to ``<directory>/<prefix>_occurrence``; returns the folder and its parts."""
    path = f"{directory.rstrip('/')}/{prefix}_occurrence"
    return path, write_csv_folder(occurrence, path)


def write_archive(event: DataFrame, occurrence: DataFrame, directory: str, prefix: str) -> WrittenArchive:
    """Write ``<prefix>_event`` and ``<prefix>_occurrence`` CSV folders and the descriptor.

    The tables are written by the executors in parallel; only file names reach the
    driver, to list them in the descriptor. Target folders must not exist yet.
    """
    spark = event.sparkSession
    base = directory.rstrip("/")
    event_dir, ev_files = write_event(event, base, prefix)
    occ_dir, oc_files = write_occurrence(occurrence, base, prefix)
    descriptor = f"{base}/{DESCRIPTOR_NAME}"
    xml = descriptor_xml(event.columns, occurrence.columns, _relative(ev_files, base), _relative(oc_files, base))
    write_text_document(spark, xml, descriptor)
    return WrittenArchive(base, event_dir, occ_dir, descriptor, ev_files, oc_files)


class RoundTripError(RuntimeError):
    """A written table reads back differently."""


def check_round_trip(original: DataFrame, written: DataFrame) -> None:
    """Compare two tables by their row count and the sum of their row hashes, in any row order.

    An empty field stands for null and for empty text alike, so these count as equal.
    """
    def value(field):
        held = F.col(f"`{field.name}`")
        return F.nullif(held, F.lit("")) if isinstance(field.dataType, StringType) else held

    row = F.xxhash64(*map(value, original.schema.fields)).cast("decimal(38,0)")
    digest = lambda df: df.agg(F.count(F.lit(1)), F.sum(row)).first()
    before, after = digest(original), digest(written)
    if before != after:
        raise RoundTripError(f"{before[0]} rows written, {after[0]} read back, or their values differ")


def read_event(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_folder(spark, path, EVENT_DDL)


def read_occurrence(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_folder(spark, path, OCCURRENCE_DDL)


def _as_array(doc: DataFrame, path: str):
    """A repeated XML element as an array column, also when the document held it once."""
    field = doc.select(path).schema.fields[0]
    return F.col(path) if isinstance(field.dataType, ArrayType) else F.array(F.col(path))


def descriptor_rows(spark: SparkSession, descriptor: str) -> DataFrame:
    """The written descriptor parsed back with Spark's XML reader, one row per column entry.

    Columns: ``file, row_type, role, index, term``; the id (core) and coreid
    (extension) entries are rows with a null term.
    """
    parts = []
    for tag, file_name, key_tag in (("core", "event", "id"), ("extension", "occurrence", "coreid")):
        doc = (spark.read.format("xml").option("rowTag", tag).option("attributePrefix", "_")
               .option("inferSchema", "false").load(descriptor))
        fields = doc.select(F.col("_rowType").alias("row_type"), F.explode(_as_array(doc, "field")).alias("f")).select(
            F.lit(file_name).alias("file"), "row_type", F.lit("field").alias("role"),
            F.col("f._index").cast("int").alias("index"), F.col("f._term").alias("term"))
        key = doc.select(F.lit(file_name).alias("file"), F.col("_rowType").alias("row_type"), F.lit(key_tag).alias("role"),
                         F.col(f"{key_tag}._index").cast("int").alias("index"), F.lit(None).cast("string").alias("term"))
        parts += [fields, key]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def descriptor_files(spark: SparkSession, descriptor: str) -> DataFrame:
    """``file, location``: the part files each archive file lists in the descriptor."""
    parts = []
    for tag, file_name in (("core", "event"), ("extension", "occurrence")):
        doc = spark.read.format("xml").option("rowTag", tag).option("inferSchema", "false").load(descriptor)
        parts.append(doc.select(F.lit(file_name).alias("file"), F.explode(_as_array(doc, "files.location")).alias("location")))
    return parts[0].unionByName(parts[1])


def new_version() -> str:
    """A version label that sorts by write time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_versioned(df: DataFrame, folder: str) -> str:
    """Replace the table stored under ``folder``; readers see only the newest version.

    Each write makes a ``version=<label>`` folder of its own, so an empty table replaces
    an earlier one too, and files that a reader still uses stay in place.
    """
    version = new_version()
    df.write.parquet(f"{folder}/version={version}")
    return version


def read_versioned(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of a table written with ``write_versioned``."""
    versions = {f.split("/version=")[1].split("/")[0] for f in spark.read.parquet(folder).inputFiles()}
    return spark.read.parquet(f"{folder}/version={max(versions)}")


def write_side_tables(taxon_information: DataFrame, location_information: DataFrame, directory: str) -> dict[str, str]:
    """Hand the taxon and site tables to the metadata job through storage."""
    base = directory.rstrip("/")
    return {"taxon_information": write_versioned(taxon_information, f"{base}/taxon_information"),
            "location_information": write_versioned(location_information, f"{base}/location_information")}


def read_side_tables(spark: SparkSession, directory: str) -> tuple[DataFrame, DataFrame]:
    """``(taxon_information, location_information)`` as last written."""
    base = directory.rstrip("/")
    return read_versioned(spark, f"{base}/taxon_information"), read_versioned(spark, f"{base}/location_information")
