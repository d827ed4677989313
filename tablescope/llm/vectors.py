"""Vectors in columns: which of them count, and how tasks see them as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def _wrong(x: Column) -> Column:
    return x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))


def quantised(vector: Column, levels: int = 256) -> Column:
    """Every component times ``levels``, rounded down; null where a component is null or not finite."""
    whole = F.transform(vector, lambda x: F.floor(F.lit(float(levels)) * x.cast("double")).cast("double"))
    return F.when(~F.exists(vector, _wrong), whole)


def has_direction(vector: Column) -> Column:
    """Whether all components are finite numbers and one at least isn't zero; false for nulls."""
    return F.coalesce(~F.exists(vector, _wrong) & F.exists(vector, lambda x: x != 0), F.lit(False))


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    size = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < size[:, None]] = vectors.flatten().to_numpy()
    return out


def whole_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``a`` with the same rows of ``b``, both whole numbers, held within 64 bits."""
    top = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if top < 2.0**53:
        return np.einsum("ij,ij->i", a, b).astype(np.int64)
    exact = [sum(int(x) * int(y) for x, y in zip(u, v)) for u, v in zip(a, b)]
    return np.array([max(min(x, 2**63 - 1), 1 - 2**63) for x in exact], np.int64)


def best_of(group: np.ndarray, key: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of every group, equal ones by key."""
    order = np.lexsort((key, -score, group))
    group = group[order]
    first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if len(group) else order
    nth = np.arange(len(group)) - np.repeat(first, np.diff(np.append(first, len(group))))
    kept = order[nth < k]
    return group[nth < k], key[kept], score[kept]
