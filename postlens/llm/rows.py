"""Columns computed from whole texts, batch by batch, next to the rows they belong to."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 2 << 20


def append_columns(docs: DataFrame, text: str, fields: list[tuple[str, T.DataType]],
                   compute: Callable[[pa.Array], list], keep: list[str] | None = None) -> DataFrame:
    """``docs`` with one new column per field, computed from the text column.

    ``compute`` gets the texts of some neighbouring rows, a null as the empty
    text, and returns one array per field.  ``keep`` names the old columns to
    return, all by default.  A column of ``docs`` that has the name of a new
    one, in any case, is replaced by it.
    """
    new = {name.lower() for name, _ in fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    sources = docs.select(*dict.fromkeys([*kept, text]))
    schema = T.StructType([*(docs.schema[c] for c in kept), *(T.StructField(*field) for field in fields)])
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, text):
            computed = compute(rows.column(text).fill_null(""))
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), *map(as_array, computed)], names)

    return sources.mapInArrow(run, schema)


def as_array(values) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text, or of one row."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(text))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1)
            last = min(last, batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in a row, and where each text begins, with the end of the last."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One list per row: ``values`` cut at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
