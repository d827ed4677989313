"""Running a Python function over a text column in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A batch from Spark holds up to 10,000 rows; texts are handled in slices of
#: about this many bytes, so that temporary arrays stay small beside long texts.
SLICE_BYTES = 1 << 20


def slices(texts: pa.Array, size_of_slice: int | None = None) -> Iterator[tuple[int, int]]:
    """``(start, length)`` of runs of rows holding about ``SLICE_BYTES``, or the given number (one row at least)."""
    full = size_of_slice or SLICE_BYTES
    start = size = 0
    for i, n in enumerate(pc.binary_length(texts).to_pylist()):
        size += n or 0
        if size >= full:
            yield start, i + 1 - start
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts) - start


def map_texts(df: DataFrame, text: str, fields: list[T.StructField], make: Callable[[], Callable], keep: bool = False) -> DataFrame:
    """``df`` without its ``text`` column and with ``fields`` computed from it; with ``keep`` the column stays.

    ``make()`` runs once per task and returns a function from a list of UTF-8
    byte strings (null texts are empty) to one Arrow array per field.  A column
    of ``df`` that has the name of a new field is replaced.
    """
    new = {f.name for f in fields}
    others = [c for c in df.columns if c != text and c not in new]
    kept = [*others, text] if keep else others
    read = F.col(f"`{text}`") if keep else F.coalesce(F.col(f"`{text}`").cast("binary"), F.lit(b""))
    source = df.select(*[F.col(f"`{c}`") for c in others], read)
    schema = T.StructType([*[df.schema[c] for c in kept], *fields])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for start, n in slices(batch.column(len(others))):
                part = batch.slice(start, n)
                texts = part.column(len(others))
                made = work([t or b"" for t in texts.cast(pa.binary()).to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], *made], names=names)

    return source.mapInArrow(run, schema)


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with its columns named c0, c1 and so on, so that none has the name of a result or of a column for work."""
    return df.toDF(*[f"c{i}" for i in range(len(df.columns))])


def renamed_as(df: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like`` under their own names again, from a table made of ``numbered(like)``."""
    return df.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(like.columns)])


def number_of(df: DataFrame, column: str) -> str:
    """The name of a column in ``numbered(df)``."""
    return f"c{df.columns.index(column)}"


def documents_of(df: DataFrame, *columns: str) -> DataFrame:
    """The named columns only, so that other columns are never read."""
    return df.select(*[F.col(f"`{c}`") for c in columns])
