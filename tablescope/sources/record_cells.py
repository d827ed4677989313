"""Cells of parsed records, read a batch of records at a time.

A column's type is only known once its texts are, and files differ in their number
of columns.  So a record stays a list of texts, and what is done to each cell is done
to all cells of an Arrow batch at once.  Spark deals the records out and adds up
what the batches give.

Records that are typed hold ``fields``, and of their file ``types``, a letter for each
column of its header, and ``shift``, about the mean of each column.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tablescope.options import MISSING_TOKENS

# Executors get these functions themselves, so that only the driver needs this package.
register_pickle_by_value(sys.modules[__name__])

#: The letter that stands for a type.
LETTERS = {"bigint": "i", "double": "d", "boolean": "b", "string": "s"}
_MISSING = tuple(MISSING_TOKENS)


def _present(cells: pa.Array) -> np.ndarray:
    """Which cells hold a value."""
    return ~pc.is_in(cells, value_set=pa.array([*_MISSING, None], cells.type)).to_numpy(zero_copy_only=False)


def _whole(text: str) -> int | None:
    """A whole number, if it fits 64 bits."""
    x = int(text)
    return x if -(1 << 63) <= x < 1 << 63 else None


def _numbers(texts: pa.Array, to: pa.DataType, read: Callable) -> pa.Array:
    """Texts of numbers as numbers: by ``read`` where there are forms that Arrow refuses, like a plus sign."""
    try:
        return texts.cast(to)
    except pa.ArrowInvalid:
        known = texts.dictionary_encode()
        return pa.array([read(x) for x in known.dictionary.to_pylist()], to).take(known.indices)


def _cells(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The cells of the columns of each record's header, null where it lacks them, their types, and where records start."""
    lists, types = batch.column("fields"), batch.column("types")
    cells, held = lists.flatten(), pc.list_value_length(lists).to_numpy()
    width = pc.utf8_length(types).to_numpy()
    starts = np.concatenate([[0], np.cumsum(width)])
    if (held != width).any():
        place = np.arange(starts[-1]) - np.repeat(starts[:-1], width)
        first = np.repeat(np.cumsum(held) - held, width)
        cells = cells.take(pa.array(first + place, mask=place >= np.repeat(held, width)))
    return cells, np.frombuffer("".join(types.to_pylist()).encode(), "S1"), starts.astype(np.int32)


def _typed(cells: pa.Array, types: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each cell: whether it holds a value, whether a number, which one, whether a whole one of 64 bits, which one."""
    there = _present(cells)
    numeric, integral = there & ((types == b"i") | (types == b"d")), there & (types == b"i")
    x, whole = np.zeros(len(cells)), np.zeros(len(cells), np.int64)
    x[numeric] = _numbers(cells.filter(pa.array(numeric)), pa.float64(), float).to_numpy(zero_copy_only=False)
    found = _numbers(cells.filter(pa.array(integral)), pa.int64(), _whole)
    whole[integral] = found.fill_null(0).to_numpy(zero_copy_only=False)
    exact = integral.copy()
    exact[integral] = found.is_valid().to_numpy(zero_copy_only=False)
    return there, numeric, x, exact, whole


def _mapped(records: DataFrame, kept: list[str], made: dict[str, T.DataType], read: Callable) -> DataFrame:
    """The columns ``kept`` of the records with the columns that ``read`` makes of a batch."""
    schema = T.StructType([*[records.schema[c] for c in kept], *[T.StructField(n, t) for n, t in made.items()]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], *read(batch)], names=[*kept, *made])

    return records.mapInArrow(run, schema)


def _less(batch: pa.RecordBatch, x: np.ndarray, exact: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Numbers less about the mean of their column; whole ones are shifted in 64-bit arithmetic."""
    shift = batch.column("shift").flatten().to_numpy(zero_copy_only=False)
    fits = np.abs(shift) < 2.0**63
    by = np.where(fits, shift, 0.0).astype(np.int64)
    less = whole - by
    fits &= exact & (((whole ^ by) & (whole ^ less)) >= 0)  # no overflow
    return np.where(fits, less.astype(float), x - shift)


def numbers(records: DataFrame, kept: list[str]) -> DataFrame:
    """kept, v, near, exact: each record's numbers, as they are and less about the mean of their column, and which are whole."""

    def read(batch: pa.RecordBatch) -> list[pa.Array]:
        cells, types, starts = _cells(batch)
        _, numeric, x, exact, whole = _typed(cells, types)
        near = _less(batch, x, exact, whole)
        return [pa.ListArray.from_arrays(starts, v) for v in (pa.array(x, mask=~numeric), pa.array(near, mask=~numeric), pa.array(exact))]

    doubles = T.ArrayType(T.DoubleType())
    return _mapped(records, kept, {"v": doubles, "near": doubles, "exact": T.ArrayType(T.BooleanType())}, read)


def outcome_and_numbers(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Where each record starts, and its values: the outcome ``t`` twice, then its numbers as ``near``; NaN where there is none."""
    cells, types, starts = _cells(batch)
    _, numeric, x, exact, whole = _typed(cells, types)
    first = starts + 2 * np.arange(len(starts), dtype=np.int32)
    values = np.empty(first[-1])
    values[first[:-1]] = values[first[:-1] + 1] = batch.column("t").to_numpy(zero_copy_only=False)
    own = np.ones(len(values), bool)
    own[first[:-1]] = own[first[:-1] + 1] = False
    values[own] = np.where(numeric, _less(batch, x, exact, whole), np.nan)
    return first, values


def digests(records: DataFrame, kept: list[str]) -> DataFrame:
    """kept, row: a digest of each record that is equal where all values are, however they are written."""

    def read(batch: pa.RecordBatch) -> list[pa.Array]:
        cells, types, starts = _cells(batch)
        there, numeric, x, exact, whole = _typed(cells, types)
        boolean, double = there & (types == b"b"), numeric & (types == b"d")
        cells = pc.if_else(pa.array(there), cells, pa.scalar("", cells.type))
        for where, texts in (
            (boolean, pc.utf8_lower(cells.filter(pa.array(boolean)))),
            (double, pa.array(x[double] + 0.0).cast(cells.type)),
            (exact, pa.array(whole[exact]).cast(cells.type)),
        ):
            if len(texts):
                cells = pc.replace_with_mask(cells, pa.array(where), texts)
        ends = np.frombuffer(cells.buffers()[1], np.int32)[cells.offset:cells.offset + len(cells) + 1]
        sizes, text, places, ends = memoryview(np.diff(ends).tobytes()), memoryview(cells.buffers()[2] or b""), (4 * starts).tolist(), ends[starts].tolist()
        found = []
        for i in range(batch.num_rows):  # the sizes tell 'ab', 'c' from 'a', 'bc'
            made = blake2b(sizes[places[i]:places[i + 1]], digest_size=16)
            made.update(text[ends[i]:ends[i + 1]])
            found.append(made.digest())
        return [pa.array(found, pa.binary())]

    return _mapped(records, kept, {"row": T.BinaryType()}, read)
