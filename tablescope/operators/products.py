"""Sums over the complete pairs of all columns of a table, from matrix products.

A task takes rows as a matrix of values, with zeros where one is missing, and a
matrix of ones and zeros that says which are there.  Their products hold the
number of complete pairs, the sums, squares and products of every two columns,
so no row is ever expanded into its pairs.  The sums of a table are kept until
the task ends or holds too many; then they go on, to be added up by Spark.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Executors get these functions themselves, so that only the driver needs this package.
register_pickle_by_value(sys.modules[__name__])

#: Numbers of a matrix of rows, and sums that a task keeps.
_ROWS, _KEPT = 1 << 20, 1 << 23
_SUMS = ("n", "sx", "sy", "sxx", "syy", "sxy")


def _products(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The columns that hold any value, and for every two of them: pairs, sums of the first and its squares, products."""
    there = np.isfinite(values)
    held = np.flatnonzero(there.any(axis=0))
    there = there[:, held]
    x = np.where(there, values[:, held], 0.0)
    ones = there.astype(float)
    return held, np.stack([ones.T @ ones, x.T @ ones, (x * x).T @ ones, x.T @ x])


def _pairs(key: tuple, columns: np.ndarray, sums: np.ndarray, by: list[T.StructField]) -> pa.RecordBatch:
    """One row for each two columns with complete pairs, the first before the second."""
    a, b = np.nonzero(np.triu(sums[0], 1))
    made = [sums[0][a, b].astype(np.int64), sums[1][a, b], sums[1][b, a], sums[2][a, b], sums[2][b, a], sums[3][a, b]]
    from pyspark.sql.pandas.types import to_arrow_type

    keys = [pa.array([k] * len(a), to_arrow_type(f.dataType)) for k, f in zip(key, by)]
    places = [pa.array(columns[i].astype(np.int32)) for i in (a, b)]
    return pa.RecordBatch.from_arrays([*keys, *places, *map(pa.array, made)], names=[*(f.name for f in by), "a", "b", *_SUMS])


def _listed(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Where the values ``v`` of each row start, and all of them."""
    column = batch.column("v")
    return column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)


def pair_sums(vectors: DataFrame, by: list[str], read: Callable = _listed, first: int = 0) -> DataFrame:
    """by, a, b and n, sx, sy, sxx, syy, sxy over the rows where both values ``v[a]`` and ``v[b]`` are finite, a < b.

    ``read`` may make these values of other columns; the places of values count from ``first``."""
    keys = [vectors.schema[c] for c in by]
    schema = T.StructType([*keys, T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType()),
                           T.StructField("n", T.LongType()), *[T.StructField(c, T.DoubleType()) for c in _SUMS[1:]]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple, np.ndarray] = {}  # of each table: sums for all of its columns
        size = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            offsets, flat = read(batch)
            places: dict[tuple, list[int]] = {}
            for i, key in enumerate(zip(*(batch.column(c).to_pylist() for c in by))):
                places.setdefault(key, []).append(i)
            for key, rows in places.items():
                width = int(offsets[rows[0] + 1] - offsets[rows[0]])
                starts = offsets[rows]
                for i in range(0, len(rows), max(1, _ROWS // max(width, 1))):
                    part = starts[i:i + max(1, _ROWS // max(width, 1))]
                    held, new = _products(flat[part[:, None] + np.arange(width)])
                    if key not in known:
                        known[key] = np.zeros((4, width, width))
                        size += known[key].size
                    known[key][:, held[:, None], held] += new
                if size > _KEPT:
                    yield from (_pairs(k, first + np.arange(s.shape[1]), s, keys) for k, s in known.items())
                    known, size = {}, 0
        yield from (_pairs(k, first + np.arange(s.shape[1]), s, keys) for k, s in known.items())

    parts = (vectors.select(*by, "v") if read is _listed else vectors).mapInArrow(run, schema)
    return parts.groupBy(*by, "a", "b").agg(*[F.sum(c).alias(c) for c in _SUMS])
