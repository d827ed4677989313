"""Groups of vectors that point nearly the same way, found in sorted projections.

Each pass gives every vector a word of random bits, one for each of many random
planes: the side on which it lies.  Vectors at a small angle mostly agree in
their first bits, so that they stand close together once all are sorted by
their words.  A vector is compared with a bounded window of neighbours in every
pass, and what the passes find is united into groups.

A window can't show all links of a vector that has more near neighbours than
it holds.  The links are therefore counted afterwards, among all members of a
group, which is cut into blocks so that no task holds more than two of them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.components import components
from tablescope.llm.vectors import as_matrix, has_direction
from tablescope.operators.stage import materialize
from tablescope.sources.tables import read_table

#: Least cosine of linked vectors.
SIMILARITY = 0.95
#: Share of the pairs at exactly that cosine which the passes find, where vectors lie in all directions; closer pairs are found more often.
RECALL = 0.9999
#: Neighbours with which a vector is compared at least, to either side, in each pass.
WINDOW = 128
#: Members of a group in a block, and rows that a partition of a pass holds at least.
BLOCK, PARTITION = 2048, 1 << 16
#: Random planes of a pass.
_PLANES = 48


def passes_needed(vectors: int, similarity: float = SIMILARITY, window: int = WINDOW, recall: float = RECALL) -> int:
    """Passes after which a pair at the angle of ``similarity`` has met in a window with probability ``recall``.

    Neighbours stay together if they agree in as many bits as it takes to cut
    all vectors into stretches of one window.
    """
    agree = 1 - math.acos(similarity) / math.pi
    met = agree ** max(1.0, math.log2(max(vectors, 1) / window))
    return math.ceil(math.log(1 - recall) / math.log(1 - met)) if met < 1 else 1


def _directions(vectors: pa.Array, width: int) -> np.ndarray:
    rows = as_matrix(vectors, width)
    rows /= np.abs(rows).max(axis=1, initial=0, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _words(df: DataFrame, width: int, passes: int) -> DataFrame:
    """``(node, v)`` with its word in every pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.random.default_rng(7).standard_normal((width, passes * _PLANES))
        places = np.int64(1) << np.arange(_PLANES - 1, -1, -1)
        for b in batches:
            sides = _directions(b.column(1), width) @ planes > 0
            words = (sides.reshape(-1, _PLANES) @ places).astype(np.int64)
            ends = pa.array(np.arange(0, len(words) + 1, passes, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([*b.columns, pa.ListArray.from_arrays(ends, words)], names=["node", "v", "words"])

    return df.mapInArrow(run, f"node long, v {df.schema['v'].dataType.simpleString()}, words array<long>")


def _joined(linked: np.ndarray) -> np.ndarray:
    """The first member of every row's group, from a symmetric matrix of links."""
    first = np.arange(len(linked))
    while True:
        lower = np.where(linked, first, len(linked)).min(axis=1)
        if (lower == first).all():
            return first
        first = lower


def _window_links(width: int, similarity: float, window: int) -> Callable:
    """A function over sorted (node, v) that joins each vector to the linked ones among its next neighbours."""

    def found(nodes: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
        near = rows @ rows.T >= similarity
        np.fill_diagonal(near, True)
        first = _joined(near)
        others = np.flatnonzero(first != np.arange(len(first)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[others]), pa.array(nodes[first[others]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, rows = np.empty(0, np.int64), np.empty((0, width))
        for b in batches:
            nodes = np.concatenate([nodes, b.column(0).to_numpy()])
            rows = np.concatenate([rows, _directions(b.column(1), width)])
            at = 0
            while len(nodes) - at >= 2 * window:
                yield found(nodes[at:at + 2 * window], rows[at:at + 2 * window])
                at += window
            nodes, rows = nodes[at:], rows[at:]
        if len(nodes):
            yield found(nodes, rows)

    return run


def _group_links(distinct: DataFrame, width: int, similarity: float, window: int, recall: float) -> DataFrame:
    """Pairs of nodes that connect the vectors of each group."""
    n = distinct.count()
    passes = passes_needed(n, similarity, window, recall)
    words = materialize(_words(distinct.select("node", "v"), width, passes), "projections")
    dealt = words.select(F.posexplode("words").alias("pass", "word"), "node", "v")
    order = ["pass", "word", "node"]
    dealt = dealt.repartitionByRange(max(1, n * passes // PARTITION), *order).sortWithinPartitions(*order)
    return dealt.select("node", "v").mapInArrow(_window_links(width, similarity, window), "a long, b long").distinct()


def _count_links(width: int, similarity: float) -> Callable:
    """A function from the blocks of some groups to the links that each member has with the other block."""

    def count(table: pa.Table) -> pa.Table:
        table = table.sort_by([("root", "ascending"), ("one", "ascending"), ("other", "ascending"), ("mine", "ascending")]).combine_chunks()
        root, one, other, mine, node, copies = (table.column(c).to_numpy() for c in ("root", "one", "other", "mine", "node", "copies"))
        rows = _directions(table.column("v").combine_chunks(), width)
        new = (root[1:] != root[:-1]) | (one[1:] != one[:-1]) | (other[1:] != other[:-1])
        edges = np.concatenate([[0], np.flatnonzero(new) + 1, [len(root)]])
        links = np.zeros(len(root), np.int64)
        for start, end in zip(edges[:-1], edges[1:]):
            if one[start] == other[start]:
                near = rows[start:end] @ rows[start:end].T >= similarity
                np.fill_diagonal(near, True)
                links[start:end] = near @ copies[start:end] - 1
            else:
                cut = start + np.searchsorted(mine[start:end], other[start])
                near = rows[start:cut] @ rows[cut:end].T >= similarity
                links[start:cut], links[cut:end] = near @ copies[cut:end], copies[start:cut] @ near
        return pa.table([pa.array(node), pa.array(links)], names=["node", "links"])

    return count


def _links_within(members: DataFrame, width: int, similarity: float, block: int) -> DataFrame:
    """``(node, links)`` for ``(node, root, v, copies)``: every pair of blocks of a group is compared once."""
    sizes = members.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    placed = members.join(sizes, "root").withColumn("mine", F.pmod(F.xxhash64("node"), "blocks"))
    rows = placed.agg(F.sum("blocks")).first()[0] or 0
    pairs = placed.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pairs = pairs.select("root", F.least("mine", "with").alias("one"), F.greatest("mine", "with").alias("other"), "mine", "node", "copies", "v")
    packed = pairs.groupBy(F.pmod(F.xxhash64("root", "one", "other"), F.lit(rows // block + 1)).alias("pack"))
    counted = packed.applyInArrow(_count_links(width, similarity), "node long, links long")
    return counted.groupBy("node").agg(F.sum("links").alias("links"))


def near_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", similarity: float = SIMILARITY,
    recall: float = RECALL, window: int = WINDOW, block: int = BLOCK,
) -> DataFrame:
    """``(key, n_links, component_id, kept)`` of every row, for links between vectors of cosine ``similarity`` or more.

    ``n_links`` counts the other rows linked to this one, ``component_id`` is
    the smallest key that links lead to, and ``kept`` marks the row that has it.
    Equal vectors cost no more than one.  Vectors that are null, zero or hold a
    null or non-finite component link with nothing and are kept.  A vector
    shorter than others counts as filled up with zeros.  Rows that repeat a key
    are vectors of their own; a row without a key links like others, and its
    group takes the smallest key of the rest, or null.
    """
    kind = "array<float>" if vectors.schema[vector].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select(F.col(f"`{key}`").alias("id"), F.col(f"`{vector}`").cast(kind).alias("v"))
    able = rows.filter(has_direction(F.col("v")))
    alone = rows.filter(~has_direction(F.col("v"))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    grouped = able.groupBy("v").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("least"))
    distinct = materialize(grouped.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    width = distinct.agg(F.max(F.size("v"))).first()[0] or 1

    roots = materialize(components(_group_links(distinct, width, similarity, window, recall)), "roots")
    members = materialize(distinct.join(roots, "node"), "members")
    links = _links_within(members, width, similarity, block)
    least = members.groupBy("root").agg(F.min("least").alias("component_id"))
    found = members.select("node", "root").join(least, "root").join(links, "node").select("node", "links", "component_id")
    told = distinct.join(found, "node", "left").select(
        "v", F.coalesce("links", F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "least").alias("component_id"))
    every = able.join(told, "v").select("id", "n_links", "component_id").unionByName(alone)
    return every.select(F.col("id").alias(key), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_vectors(read_table(spark, folder, "embeddings"))
