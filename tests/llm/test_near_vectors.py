"""Groups of near vectors against the cosine of every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablescope.llm.near_vectors import near_vectors, passes_needed


def expected(rows, similarity=0.95):
    able = [(i, np.array(v, float)) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    width = max((len(v) for _, v in able), default=1)
    m = np.array([np.pad(v / np.abs(v).max(), (0, width - len(v))) for _, v in able]).reshape(-1, width)
    m /= np.linalg.norm(m, axis=1)[:, None]
    near = m @ m.T >= similarity
    np.fill_diagonal(near, True)
    reach = near.copy()
    while (wider := reach @ reach).sum() > reach.sum():
        reach = wider
    out = [(i, 0, i, True) for i, v in rows if i not in {j for j, _ in able}]
    for (i, _), direct, group in zip(able, near, reach):
        least = min(able[j][0] for j in np.flatnonzero(group))
        out.append((i, int(direct.sum()) - 1, least, i == least))
    return sorted(out)


def beside(v, cosine, rng):
    """A vector at the given cosine from a unit vector."""
    side = rng.standard_normal(len(v))
    side -= (side @ v) * v
    return cosine * v + np.sqrt(1 - cosine**2) * side / np.linalg.norm(side)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    units = rng.standard_normal((700, 32))
    units /= np.linalg.norm(units, axis=1)[:, None]
    made = list(units)
    made += [beside(units[i], 0.951, rng) for i in range(60)] + [beside(units[i], 0.949, rng) for i in range(60, 90)]
    made += [beside(units[100], 0.985, rng) for _ in range(150)]  # more near copies than a window holds
    made += [units[100]] * 40 + [3.0 * units[200], -units[201]]
    out = [(i * 3 % 1009, [float(x) for x in v]) for i, v in enumerate(made)]
    return out + [(2000, None), (2001, []), (2002, [0.0] * 32), (2003, [None, 1.0]), (2004, [float("nan")] * 32), (2005, [float("inf"), 1.0]), (2006, [1e300, 1e300]), (2007, [1e-300, 1.1e-300])]


@pytest.mark.parametrize("window, block", [(128, 2048), (16, 30)])
def test_equals_brute_force(spark, rows, window, block):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("node", F.lit("x")).repartition(4)
    got = near_vectors(table, window=window, block=block)
    assert got.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_repeated_and_missing_keys(spark):
    table = spark.createDataFrame([(5, [1.0, 0.0]), (5, [1.0, 0.0]), (None, [1.0, 0.1]), (None, [0.0, 1.0])], "vec_id long, embedding array<float>")
    got = near_vectors(table).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(5, 2, 5, True), (5, 2, 5, True), (None, 2, 5, False), (None, 0, None, True)]))


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_more_vectors_take_more_passes():
    assert passes_needed(0) <= passes_needed(10_000) < passes_needed(10**9) < 200
