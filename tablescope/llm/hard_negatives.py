"""Hard negatives for anchors, filtered by one-bit codes before they are scored.

All vectors are turned by one random rotation.  A code keeps only the signs of
the turned components; stored beside it is how far the vector runs along that
code.  What is left of the vector gets the next code, and so on, until a short
rest remains of which only the length is stored.  Counting common bits of codes
and anchor then gives an estimate of an inner product, and the Cauchy-Schwarz
inequality, applied to the rest, an interval that surely holds the true one.  A single
code leaves a rest of 0.6 times the length, too wide an interval to exclude
anything; four leave about 0.15.

Candidates whose interval can't reach the results are dropped; the others are
scored in whole numbers.  The best estimates are scored first and say how high
a candidate must reach.  Anchors in groups meet all vectors in blocks, both of
bounded size, and only the best of each block go on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.llm.vectors import as_matrix, best_of, whole_products
from tablescope.operators.stage import materialize

#: Codes of a vector, and bits to which the components of an anchor are rounded.
CODES, BITS = 4, 6
#: Anchors in a group, and vectors in a block that a task compares with them.
GROUP, BLOCK = 2048, 32768
#: Share of the lengths by which intervals are widened against rounding.
_SLACK = 1e-9
#: Anchors estimated, and pairs scored, at a time.
_ANCHORS, _PAIRS = 32, 1 << 16


class Coded(NamedTuple):
    """Vectors with their codes (vector, code, 64 bits each), the run along each code, and the length of the rest."""

    ids: np.ndarray
    labels: np.ndarray
    rows: np.ndarray
    codes: np.ndarray
    along: np.ndarray
    rest: np.ndarray


def rotation(width: int) -> np.ndarray:
    """A random rotation of as many components as fill whole 64-bit words."""
    size = -(-max(width, 1) // 64) * 64
    return np.linalg.qr(np.random.default_rng(11).standard_normal((size, size)))[0][:width]


def _words(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1).view(np.uint64)


def encode(rows: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, runs along them and length of the rest of every row."""
    rest, codes, along = rows @ turn, [], []
    for _ in range(CODES):
        positive = rest > 0
        run = np.abs(rest).mean(axis=1)  # the code's components are 1 and -1
        rest = rest - np.where(positive, run[:, None], -run[:, None])
        codes.append(_words(positive))
        along.append(run)
    return np.stack(codes, axis=1), np.column_stack(along), np.sqrt((rest * rest).sum(axis=1))


def intervals(anchors: np.ndarray, data: Coded, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products, anchors by vectors, and how far the true ones may lie from them."""
    turned = anchors @ turn
    low = turned.min(axis=1)
    step = np.maximum((turned.max(axis=1) - low) / (2**BITS - 1), np.finfo(float).tiny)
    whole = np.rint((turned - low[:, None]) / step[:, None]).astype(np.int64)
    off = turned - (low[:, None] + step[:, None] * whole)
    planes = [_words((whole >> p) & 1 == 1) for p in range(BITS)]
    sums, size = whole.sum(axis=1), turned.shape[1]
    estimate = np.zeros((len(anchors), len(data.rows)))
    for code, along in zip(data.codes.transpose(1, 0, 2), data.along.T):
        ones = np.bitwise_count(code).sum(axis=1, dtype=np.int32)
        common = np.zeros(estimate.shape, np.int32)
        for p, plane in enumerate(planes):
            for word in range(code.shape[1]):
                common += np.bitwise_count(plane[:, word, None] & code[None, :, word]).astype(np.int32) << p
        estimate += along * (low[:, None] * (2 * ones - size) + step[:, None] * (2 * common - sums[:, None]))
    lengths = np.sqrt((anchors * anchors).sum(axis=1))[:, None]
    whole_lengths = np.sqrt((data.rows * data.rows).sum(axis=1))
    wrong = lengths * data.rest + np.sqrt((off * off).sum(axis=1))[:, None] * (whole_lengths + data.rest)
    return estimate, wrong + _SLACK * lengths * whole_lengths


def _scored(pairs: tuple[np.ndarray, np.ndarray], anchors: np.ndarray, data: Coded) -> np.ndarray:
    a, d = pairs
    parts = [whole_products(anchors[a[i:i + _PAIRS]], data.rows[d[i:i + _PAIRS]]) for i in range(0, len(a), _PAIRS)]
    return np.concatenate(parts) if parts else np.empty(0, np.int64)


def _reach(able: np.ndarray, estimate: np.ndarray, rows: np.ndarray, data: Coded, k: int, inside: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Per anchor a score that ``k`` able vectors ``inside`` the wanted range reach, found among the best estimates; else minus infinity."""
    tried = min(8 * k, estimate.shape[1])
    top = np.argpartition(np.where(able, -estimate, np.inf), tried - 1, axis=1)[:, :tried]
    scores = _scored((np.repeat(np.arange(len(rows)), tried), top.ravel()), rows, data).reshape(-1, tried)
    good = np.where(np.take_along_axis(able, top, axis=1) & inside(scores), scores, -np.inf)
    return np.sort(good, axis=1)[:, -k] if tried >= k else np.full(len(rows), -np.inf)


def _survivors(able: np.ndarray, estimate: np.ndarray, wrong: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which able vectors may score between ``low`` and ``high``."""
    low, high = (x[:, None] + side * _SLACK * np.abs(np.where(np.isinf(x), 0, x))[:, None] for x, side in ((low, -1), (high, 1)))
    return able & ~(estimate + wrong < low) & ~(estimate - wrong > high)  # a bound that overflows excludes nothing


def _within(scores: np.ndarray, positive: np.ndarray, share: tuple[int, int]) -> np.ndarray:
    """Which scores lie between the two percentages of the positive's, in whole numbers."""
    if max(np.abs(scores).max(initial=0), np.abs(positive).max(initial=0)) >= 2**55:
        scores, positive = scores.astype(object), positive.astype(object)
    return ((share[0] * positive <= 100 * scores) & (100 * scores <= share[1] * positive)).astype(bool)


def best_positives(anchors: Coded, data: Coded, turn: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``(anchor, id, score)`` of the best ``k`` other vectors with the label of each anchor."""
    for i in range(0, len(anchors.ids), _ANCHORS):
        ids, labels, rows = (x[i:i + _ANCHORS] for x in anchors[:3])
        estimate, wrong = intervals(rows, data, turn)
        able = (labels[:, None] == data.labels) & (ids[:, None] != data.ids)
        reach = _reach(able, estimate, rows, data, k, lambda scores: np.full(scores.shape, True))
        pairs = np.nonzero(_survivors(able, estimate, wrong, reach, np.full(len(ids), np.inf)))
        yield best_of(ids[pairs[0]], data.ids[pairs[1]], _scored(pairs, rows, data), k)


def best_negatives(
    anchors: Coded, positives: np.ndarray, there: np.ndarray, data: Coded, turn: np.ndarray, k: int, share: tuple[int, int]
) -> Iterator[tuple[np.ndarray, ...]]:
    """``(anchor, nth, id, score)`` of the best ``k`` vectors of other labels in the range of each anchor's nth positive.

    ``positives`` has the scores of each anchor's positives, and ``there`` which of them it has.
    """
    for i in range(0, len(anchors.ids), _ANCHORS):
        ids, labels, rows = (x[i:i + _ANCHORS] for x in anchors[:3])
        estimate, wrong = intervals(rows, data, turn)
        other = labels[:, None] != data.labels
        kept = np.zeros(other.shape, bool)
        for score, has in zip(positives[i:i + _ANCHORS].T, there[i:i + _ANCHORS].T):
            low, high = (score * (s / 100) for s in share)
            able = other & has[:, None]
            reach = _reach(able & (estimate <= high[:, None]), estimate, rows, data, k, lambda found: _within(found, score[:, None], share))
            kept |= _survivors(able, estimate, wrong, np.maximum(reach, low), high)
        pairs = np.nonzero(kept)
        scores = _scored(pairs, rows, data)
        for nth in range(positives.shape[1]):
            inside = there[i + pairs[0], nth] & _within(scores, positives[i + pairs[0], nth], share)
            found = best_of(ids[pairs[0][inside]], data.ids[pairs[1][inside]], scores[inside], k)
            yield found[0], np.full(len(found[0]), nth + 1), *found[1:]


def _coded(rows: DataFrame, width: int) -> DataFrame:
    """``rows`` of (id, label, anchor, v) with their codes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(width)
        for b in batches:
            codes, along, rest = encode(as_matrix(b.column("v"), width), turn)
            lists = [pa.ListArray.from_arrays(np.arange(len(b) + 1, dtype=np.int32) * (x.size // max(len(b), 1)), x.ravel()) for x in (codes.view(np.int64), along)]
            yield pa.RecordBatch.from_arrays([*b.columns, *lists, pa.array(rest)], names=[*b.schema.names, "codes", "along", "rest"])

    return rows.mapInArrow(run, "id long, label long, anchor boolean, v array<double>, codes array<long>, along array<double>, rest double")


def _as_coded(table: pa.Table, width: int) -> Coded:
    ids, labels, rest = (table.column(c).to_numpy() for c in ("id", "label", "rest"))
    codes, along = (table.column(c).combine_chunks().flatten().to_numpy() for c in ("codes", "along"))
    rows = as_matrix(table.column("v").combine_chunks(), width) if len(ids) else np.zeros((0, width))
    return Coded(ids, labels, rows, codes.view(np.uint64).reshape(len(ids), CODES, -1) if len(ids) else codes, along.reshape(-1, CODES), rest)


def _table(found: Iterator[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    columns = list(zip(*found)) or [[np.empty(0, np.int64)]] * len(names)
    return pa.table([pa.array(np.concatenate(c).astype(np.int64)) for c in columns], names=names)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, share: tuple[int, int] = (50, 95),
    key: str = "vec_id", label: str = "label", vector: str = "v", group: int = GROUP, block: int = BLOCK,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for training by contrast.

    The positives of an anchor are the other rows of its label with the largest
    inner products.  For each, the best rows of other labels are returned whose
    score lies within ``share`` per cent of the positive's: close enough to be
    hard, not so close that they may be positives themselves.  ``vector`` holds
    arrays of whole numbers as doubles; equal scores rank by the smaller key.

    Rows with a null key, label or vector take no part.  Of rows that repeat a
    key, the one with the smallest label, then vector, counts.  A vector shorter
    than others counts as filled up with zeros.  An anchor without positives, or
    a positive without negatives in its range, has no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{label}`").cast("long").alias("label"), F.col(f"`{vector}`").alias("v"), is_anchor.alias("anchor"))
    once = rows.dropna(subset=["id", "label", "v"]).groupBy("id").agg(F.min(F.struct("label", "v", F.coalesce("anchor", F.lit(False)).alias("anchor"))).alias("r"))
    once = materialize(once.select("id", "r.label", "r.anchor", "r.v"), "vectors")
    width, n, asked = once.agg(F.max(F.size("v")), F.count(F.lit(1)), F.count_if("anchor")).first()
    if not asked:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    width = max(width, 1)
    coded = materialize(_coded(once, width), "codes")
    groups, blocks = -(-asked // group), -(-n // block)

    def part(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    data = coded.select("*", part(blocks).alias("b")).select("*", every(groups).alias("g")).groupBy("g", "b")
    anchors = coded.filter("anchor").select("*", part(groups).alias("g"))
    anchors = anchors.toDF(*anchors.columns)  # columns of their own, which the joins below tell from those of the data
    turn = rotation(width)

    def rank_positives(a: pa.Table, d: pa.Table) -> pa.Table:
        some = len(a) and len(d)
        return _table(best_positives(_as_coded(a, width), _as_coded(d, width), turn, positives) if some else (), ["anchor_id", "positive_id", "positive_score"])

    found = anchors.select("*", every(blocks).alias("b")).groupBy("g", "b").cogroup(data).applyInArrow(
        rank_positives, "anchor_id long, positive_id long, positive_score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = materialize(found.withColumn("nth", F.row_number().over(best)).filter(F.col("nth") <= positives), "positives")
    scores = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("nth", "positive_score"))).alias("s"))
    wanting = anchors.join(scores.select("id", F.col("s.positive_score").alias("scores")), "id")

    def rank_negatives(a: pa.Table, d: pa.Table) -> pa.Table:
        names = ["anchor_id", "nth", "negative_id", "negative_score"]
        if not len(a) or not len(d):
            return _table((), names)
        lists = a.column("scores").combine_chunks()
        there = np.arange(positives) < np.diff(lists.offsets.to_numpy())[:, None]
        wanted = np.zeros(there.shape, np.int64)
        wanted[there] = lists.flatten().to_numpy()
        return _table(best_negatives(_as_coded(a, width), wanted, there, _as_coded(d, width), turn, negatives, share), names)

    near = wanting.select("*", every(blocks).alias("b")).groupBy("g", "b").cogroup(data).applyInArrow(
        rank_negatives, "anchor_id long, nth long, negative_id long, negative_score long")
    best = Window.partitionBy("anchor_id", "nth").orderBy(F.desc("negative_score"), "negative_id")
    ranked = near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= negatives)
    return ranked.join(chosen, ["anchor_id", "nth"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
