"""Correlations of wide tables and of values that doubles or sums would round."""

import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle

from tablescope.operators import products
from tablescope.operators.correlate import correlation_matrix, top_correlations
from tablescope.operators.dataset import from_table
from tablescope.operators.products import pair_sums
from tablescope.plans.uploads import typed_dataset
from tablescope.sources.uploads import parse_uploads


def expected(m):
    """(a, b) -> n, r over complete pairs of finite values; r is None where one side is constant."""
    out = {}
    for a in range(m.shape[1]):
        for b in range(a + 1, m.shape[1]):
            x, y = m[np.isfinite(m[:, a]) & np.isfinite(m[:, b])][:, [a, b]].T
            flat = len(x) < 2 or np.ptp(x) == 0 or np.ptp(y) == 0
            out[a, b] = len(x), None if flat else np.corrcoef(x, y)[0, 1]
    return out


def check(found, m):
    want = expected(m)
    got = {(r.a, r.b): (r.n, r.r) for r in found.collect()}
    assert set(got) == set(want)
    for pair, (n, r) in want.items():
        assert got[pair][0] == n, pair
        assert got[pair][1] == (None if r is None else pytest.approx(r, abs=1e-9)), pair


def test_two_hundred_columns_with_missing_values(spark):
    rng = np.random.default_rng(4)
    m = rng.standard_normal((300, 200)).round(3) * 10.0 ** rng.integers(-3, 6, 200) + 10.0 ** rng.integers(0, 7, 200)
    m[:, 1::2] += m[:, ::2] * rng.random(100)
    m[rng.random(m.shape) < 0.2] = np.nan
    m[:, 7], m[:, 8], m[5, 9] = 3.25, np.nan, np.inf
    df = spark.createDataFrame(m.tolist(), ", ".join(f"c{i} double" for i in range(200)))
    check(correlation_matrix(from_table(df, "wide")), m)


def test_a_column_that_is_constant_only_where_the_other_is_present(spark):
    x = np.array([0.1] * 50 + [1e7, -3e6, 5.0] * 20)
    y = np.array([float(i * i % 13) for i in range(50)] + [np.nan] * 60)
    z = np.array([0.1 + 1e-6 * (i % 7) for i in range(50)] + [1e7] * 60)
    m = np.column_stack([x, y, z])
    check(correlation_matrix(from_table(spark.createDataFrame(m.tolist(), "x double, y double, z double"), "t")), m)


def test_sums_are_passed_on_when_a_task_holds_too_many(spark, monkeypatch):
    rows = [(i % 40, [float(i), float(i * i % 7), None if i % 3 else 1.0 * i]) for i in range(400)]
    table = spark.createDataFrame(rows, "k long, v array<double>")
    whole = sorted(map(tuple, pair_sums(table, ["k"]).collect()))
    monkeypatch.setattr("tablescope.operators.products._KEPT", 50)
    monkeypatch.setattr("tablescope.operators.products._ROWS", 6)
    assert sorted(map(tuple, pair_sums(table, ["k"]).collect())) == whole
    assert len(whole) == 120 and whole[0][:4] == (0, 0, 1, 10)


def test_large_whole_numbers_of_uploaded_files(spark):
    ys = [i * i % 31 for i in range(60)]
    lines = ["id,y,z", *[f"{10**18 + y},{y},{-y if i % 9 else ''}" for i, y in enumerate(ys)]]
    raw = [(1, i, line.encode()) for i, line in enumerate(lines)] + [(2, i, line.encode()) for i, line in enumerate(["a;b", "1;2", "2;5", "4;1"])]
    ds, _, _ = typed_dataset(spark, parse_uploads(spark.createDataFrame(raw, "upload_id long, line_no long, raw binary")))
    got = {(r.upload_id, r.column_a, r.column_b): (r.n, r.r) for r in top_correlations(ds).collect()}
    assert got == {
        (1, "id", "y"): (60, pytest.approx(1, abs=1e-12)), (1, "id", "z"): (53, pytest.approx(-1, abs=1e-12)),
        (1, "y", "z"): (53, pytest.approx(-1, abs=1e-12)), (2, "a", "b"): (3, pytest.approx(np.corrcoef([1, 2, 4], [2, 5, 1])[0, 1])),
    }


def test_sums_run_where_the_package_is_missing():
    """A Python without this package on its path can load and call what the tasks run."""
    code = "import pickle, sys, numpy; print(pickle.load(sys.stdin.buffer)(numpy.ones((3, 2)))[1][0].tolist())"
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", code], input=cloudpickle.dumps(products._products), cwd="/", env=env, capture_output=True, check=True)
    assert out.stdout.split() == b"[[3.0, 3.0], [3.0, 3.0]]".split()
