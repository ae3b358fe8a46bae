"""Helpers shared by the corpus operators: written intermediates, text buffers, small joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestcensus.session import stored

__all__ = ["WHITE", "let", "slices_by_bytes", "small_side", "stored", "table", "text_buffer"]

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def small_side(df: DataFrame, most_rows: int = 200_000) -> DataFrame:
    """Mark a stored lookup for broadcasting if it has at most ``most_rows`` rows.

    Larger ones are returned unchanged, and Spark joins them by shuffling. The rows
    are meant to be narrow (keys and numbers), so the bound is some tens of megabytes.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.transform(F.array(value), body)[0]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, with the ``n + 1`` offsets of the rows (null: empty)."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), ends


def slices_by_bytes(batch: pa.RecordBatch, text: str, most: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``most`` text bytes (one row may exceed it)."""
    _, ends = text_buffer(batch.column(text))
    first = 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last
