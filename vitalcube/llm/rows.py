"""Arrow passes over a table of documents: keep rows, or replace them by one result row each."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Texts become Python strings in groups of about this many bytes, so that a task's memory does
# not depend on how many rows an Arrow batch holds.
BYTES_AT_ONCE = 500_000
REMEMBERED_BYTES = 24_000_000


ARROW_TYPES = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "string": pa.string()}


class Remembered(dict):
    """A function's value for each word, computed once for words that come early (the frequent ones)."""

    def __init__(self, value: Callable[[str], object]):
        super().__init__()
        self.value, self.room = value, REMEMBERED_BYTES

    def __missing__(self, word: str) -> object:
        found = self.value(word)
        self.room -= sys.getsizeof(word) + sys.getsizeof(found) + 100
        if self.room > 0:
            self[word] = found
        return found


def small_batches(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The same rows with about BYTES_AT_ONCE bytes of text in ``column`` at a time; a longer text stands alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        begin = 0
        while begin < batch.num_rows:
            before = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, before + BYTES_AT_ONCE, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


def keep_rows(docs: DataFrame, judge: Callable[[], Callable[[list[str | None]], list[bool]]]) -> DataFrame:
    """The rows of ``docs`` whose text passes, all columns unchanged.

    ``judge`` is called once a task and returns the function that judges a list of texts.
    """
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = judge()
        for batch in small_batches(batches, at):
            yield batch.filter(pa.array(passes(batch.column(at).to_pylist()), pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def per_text(docs: DataFrame, schema: str, judge: Callable[[], Callable[[list[str | None]], list[tuple]]]) -> DataFrame:
    """One row for each of ``docs``: its doc_id and the values that ``judge``'s function gives for its text.

    ``schema`` states the columns after doc_id.
    """
    full = f"doc_id long, {schema}"
    names, types = zip(*(part.split() for part in full.split(", ")), strict=True)

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = judge()
        for batch in small_batches(batches, 1):
            found = of(batch.column(1).to_pylist())
            columns = [pa.array(c, ARROW_TYPES[t]) for c, t in zip(zip(*found, strict=True), types[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], list(names))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(values, full)
