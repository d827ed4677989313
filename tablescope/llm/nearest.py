"""Exact top-k search by inner product, as a Voronoi nearest-neighbour join.

One more component gives all data vectors the same length, which turns the
largest inner product into the smallest distance.  Pivots then divide queries
and data into cells.  From a few numbers for each cell (the radius of its
queries, the distances of its innermost data) follows how far from a pivot a
vector can lie and still be among the best ``k`` of some query in a cell; only
such vectors are sent to the groups of queries.  Groups are bounded in queries
and their data is dealt out in bounded blocks, so that no task holds more than
one block, however many vectors are equal or close.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.llm.vectors import as_matrix, quantised
from tablescope.operators.stage import materialize
from tablescope.sources.tables import read_table

#: Cells of the division; at most this many vectors are sampled as pivots.
PIVOTS = 64
#: Queries in a group, and data vectors in a block that a task compares with them.
GROUP, BLOCK = 2048, 32768
#: Share by which bounds are widened against rounding.
_SLACK = 1e-6
_CHUNK = 256


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def _lift(vectors: np.ndarray, square: float) -> np.ndarray:
    """Data vectors with the component that gives each the squared length ``square``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(square - (vectors * vectors).sum(1), 0))])


def _cells(df: DataFrame, pivots: np.ndarray, width: int, square: float) -> DataFrame:
    """``(id, is_query, v)`` with the nearest pivot as ``cell`` and the distance from it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = as_matrix(b.column("v"), width)
            asks = b.column("is_query").to_numpy(zero_copy_only=False)
            lifted = np.where(asks[:, None], np.column_stack([rows, np.zeros(len(rows))]), _lift(rows, square))
            far = _distances(lifted, pivots)
            cell = far.argmin(1)
            made = [pa.array(cell.astype(np.int32)), pa.array(far[np.arange(len(far)), cell])]
            yield pa.RecordBatch.from_arrays([*b.columns, *made], names=[*b.schema.names, "cell", "far"])

    return df.mapInArrow(run, "id long, is_query boolean, v array<double>, cell int, far double")


def _bounds(between: np.ndarray, radius: dict[int, float], inner: list, k: int) -> dict[int, float]:
    """Per query cell a distance within which each of its queries has ``k`` other vectors."""
    out = {}
    for cell, r in radius.items():
        best: dict[int, float] = {}
        for row in inner:
            best[row.id] = min(best.get(row.id, np.inf), r + between[cell, row.cell] + row.far)
        near = sorted(best.values())
        out[cell] = near[k] if len(near) > k else np.inf  # one of them may be the query itself
    return out


def _groups(counts: dict[int, int], between: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """``(cell, part, group)``: neighbouring cells share a group of ``size`` queries; larger cells are split into parts."""
    out, left, at, group, room = [], set(counts), min(counts), 0, size
    while left:
        at = min(left, key=lambda c: (between[at, c], c))
        left.remove(at)
        parts = -(-counts[at] // size)
        if parts > 1 or counts[at] > room:
            group, room = group + 1, size
        out += [(at, p, group + p) for p in range(parts)]
        group, room = group + parts - 1, 0 if parts > 1 else room - counts[at]
    return out


def _solve(queries: pa.Table, data: pa.Table, width: int, k: int) -> pa.Table:
    """The best ``k`` data vectors of every query; a repeated id counts once, with its best score."""

    def by_id(t: pa.Table):
        t = t.combine_chunks().sort_by("id")
        ids = t.column("id").to_numpy()
        rows = as_matrix(t.column("v").combine_chunks(), width) if len(ids) else np.zeros((0, width))
        starts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]])) if len(ids) else ids
        return ids[starts], rows, starts

    (asked, q, q_starts), (ids, d, d_starts) = by_id(queries), by_id(data)
    found = []
    if len(asked) and len(ids):
        top = np.abs(q).max(initial=0) * np.abs(d).max(initial=0) * width
        exact = top < 2.0**53
        if not exact:  # beyond the whole numbers that doubles hold
            q, d = (np.vectorize(int, otypes=[object])(x) for x in (q, d))
        ends = np.append(q_starts, len(q))
        for i in range(0, len(asked), _CHUNK):
            part = slice(ends[i], ends[min(i + _CHUNK, len(asked))])
            scores = q[part] @ d.T
            if not exact:
                scores = np.clip(scores, -(2**63) + 1, 2**63 - 1).astype(object)
            if len(d_starts) < scores.shape[1]:
                scores = np.maximum.reduceat(scores, d_starts, axis=1)
            if len(q_starts) < len(q):
                scores = np.maximum.reduceat(scores, ends[i:i + _CHUNK][: len(asked) - i] - ends[i], axis=0)
            mine = asked[i:i + _CHUNK]
            low = -np.inf if exact else -(2**70)
            own = np.searchsorted(ids, mine)
            same = np.flatnonzero((own < len(ids)) & (ids[np.minimum(own, len(ids) - 1)] == mine))
            scores[same, own[same]] = low
            for _ in range(min(k, len(ids))):
                best = scores.argmax(1)  # the first of equals, which has the smallest id
                value = scores[np.arange(len(mine)), best]
                there = value != low
                found.append((mine[there], ids[best[there]], value[there].astype(np.int64)))
                scores[np.arange(len(mine)), best] = low
    columns = [np.concatenate(c) if found else np.empty(0, np.int64) for c in (zip(*found) if found else [()] * 3)]
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])


def top_matches(
    vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "v",
    pivots: int = PIVOTS, group: int = GROUP, block: int = BLOCK,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest inner products of every query with other vectors.

    ``vector`` holds arrays of whole numbers as doubles.  Equal scores rank by
    the smaller key.  Rows with a null key or vector take no part; a vector
    shorter than others counts as filled up with zeros; rows that repeat a key
    act as one vector that scores as the best of them.  Queries are candidates
    for one another.  With fewer than ``k`` other vectors, all are returned.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).cast("long").alias("id"), is_query.alias("q"), F.col(vector).alias("v")).dropna(subset=["id", "v"])
    length = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    width, square, n = rows.agg(F.max(F.size("v")), F.max(length), F.count(F.lit(1))).first()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sample = rows.orderBy(F.xxhash64("id"), "id").select("v").limit(pivots).toArrow()
    centres = np.unique(_lift(as_matrix(sample.column("v").combine_chunks(), width), square), axis=0)
    asked = rows.filter("q").select("id", F.lit(True).alias("is_query"), "v")
    placed = _cells(rows.select("id", F.lit(False).alias("is_query"), "v").unionByName(asked), centres, width, square)
    placed = materialize(placed, "cells")
    data, queries = placed.filter("not is_query"), placed.filter("is_query")

    by_distance = Window.partitionBy("cell").orderBy("far", "id")
    inner = (
        data.groupBy("cell", "id").agg(F.min("far").alias("far"))
        .withColumn("nth", F.row_number().over(by_distance)).filter(F.col("nth") <= k + 1).collect()
    )
    held = {r.cell: r for r in queries.groupBy("cell").agg(F.max("far").alias("far"), F.count(F.lit(1)).alias("n")).collect()}
    if not held:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    between = _distances(centres, centres)
    slack = _SLACK * (1 + np.sqrt(square))
    bound = _bounds(between, {c: r.far for c, r in held.items()}, inner, k)
    groups = _groups({c: r.n for c, r in held.items()}, between, group)
    needed: dict[tuple[int, int], tuple[float, float]] = {}
    for cell, _, g in groups:
        for other in range(len(centres)):
            low = between[cell, other] - held[cell].far - bound[cell] - slack
            high = between[cell, other] + held[cell].far + bound[cell] + slack
            was = needed.get((other, g), (np.inf, -np.inf))
            needed[other, g] = (min(was[0], low), max(was[1], high))
    ranges = spark.createDataFrame([(c, g, float(a), float(b)) for (c, g), (a, b) in needed.items()], "cell int, g int, low double, high double")
    parts = {c: sum(x[0] == c for x in groups) for c in held}
    places = spark.createDataFrame([(c, parts[c], p, g) for c, p, g in groups], "cell int, parts int, part int, g int")

    blocks = -(-n // block)
    to_solve = (
        data.join(ranges, "cell").filter(F.col("far").between(F.col("low"), F.col("high")))
        .select("g", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("b"), "id", "v").toDF("g", "b", "id", "v")
    )
    asking = (
        queries.join(places, "cell").filter(F.pmod(F.xxhash64("id"), F.col("parts")) == F.col("part"))
        .select("g", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("b"), "id", "v").toDF("g", "b", "id", "v")
    )
    solved = asking.groupBy("g", "b").cogroup(to_solve.groupBy("g", "b")).applyInArrow(
        lambda q, d: _solve(q, d, width, k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = solved.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all other vectors."""
    table = read_table(spark, folder, "embeddings").select("vec_id", quantised(F.col("embedding")).alias("v"))
    return top_matches(table, F.col("vec_id") % 50 == 0)
