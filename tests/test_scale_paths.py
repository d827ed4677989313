"""The paths large inputs take, forced on small inputs: sketch-bracketed
quantiles and multi-block running aggregates over file lines."""

import os
import random
from collections import defaultdict
from dataclasses import replace

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute_csv as B
from tablescope.operators.ordered import running
from tablescope.operators.quantiles import counted_quantiles, exact_quantiles
from tablescope.options import DEFAULT
from tablescope.sources import uploads as U

PROBS = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]
NAMES = ["q0", "q5", "q25", "q50", "q75", "q95", "q100"]


@settings(max_examples=6, deadline=None)
@given(st.lists(st.lists(st.integers(-50, 50), min_size=1, max_size=400), min_size=1, max_size=3))
def test_bracketed_quantiles_match_numpy(spark, groups):
    opts = replace(DEFAULT, quantile_accuracy=50, quantile_full_rank_max=0)
    rows = [(g, float(v) / 4) for g, vals in enumerate(groups) for v in vals]
    long = spark.createDataFrame(rows, "g int, x double")
    got = {r.g: r for r in exact_quantiles(long, ["g"], PROBS, NAMES, options=opts).collect()}
    for g, vals in enumerate(groups):
        want = np.quantile(np.array(vals, dtype=float) / 4, PROBS)
        assert got[g].m == len(vals)
        for n, w in zip(NAMES, want):
            assert abs(getattr(got[g], n) - w) <= 1e-9 * max(1.0, abs(w)), (g, n)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.integers(-30, 30), min_size=40, max_size=600))
def test_refined_brackets_match_numpy(spark, vals):
    opts = replace(DEFAULT, quantile_accuracy=50, quantile_full_rank_max=0, quantile_window_max=5,
                   quantile_refine_grid=8)
    long = spark.createDataFrame([(1, float(v) / 3) for v in vals], "g int, x double")
    got = exact_quantiles(long, ["g"], PROBS, NAMES, options=opts).collect()[0]
    want = np.quantile(np.array(vals, dtype=float) / 3, PROBS)
    for n, w in zip(NAMES, want):
        assert abs(getattr(got, n) - w) <= 1e-9 * max(1.0, abs(w)), n


def test_quantiles_of_counted_values(spark):
    """Distinct values with counts give the quantiles of all rows, with one value on most of them and brackets narrowed."""
    rnd = random.Random(3)
    counted = {v / 7: rnd.randint(1, 9) for v in range(300)} | {11.0: 2000}
    values = spark.createDataFrame([(g, x, n) for g in (1, 2) for x, n in counted.items() if g == 1 or x > 20], "g int, x double, n long")
    for limit in (50_000, 20):
        opts = replace(DEFAULT, quantile_full_rank_max=limit, quantile_refine_grid=8)
        for r in counted_quantiles(values, ["g"], PROBS, NAMES, "n", opts).collect():
            every = np.repeat(*zip(*((x, n) for x, n in counted.items() if r.g == 1 or x > 20)))
            assert r.m == len(every)
            assert np.allclose([getattr(r, n) for n in NAMES], np.quantile(every, PROBS), rtol=1e-12), (r.g, limit)


def test_running_sums_across_blocks(spark):
    rnd = random.Random(7)
    rows = []
    for u in range(3):
        ln = 0
        for _ in range(200):
            ln += rnd.randint(1, 4)
            rows.append((u, ln, rnd.randint(0, 3)))
    df = spark.createDataFrame(rows, "u int, ln long, v int")
    out = running(df, ["u"], "ln", sums={"s": F.col("v")}, maxes={"m": F.when(F.col("v") == 3, F.col("ln"))}, block=7)
    got = {(r.u, r.ln): (r.s_before, r.m_before) for r in out.collect()}
    acc, last = defaultdict(int), {}
    for u, ln, v in sorted(rows):
        assert got[(u, ln)] == (acc[u], last.get(u)), (u, ln)
        acc[u] += v
        if v == 3:
            last[u] = ln


def test_lines_are_counted_within_their_block(spark):
    """Repeated lines count once; blank ones only with their line feed."""
    lines = ["ab", "", "cde", "\r", "f", "gh"]
    given = spark.createDataFrame([(1, n, t.encode()) for n, t in enumerate(lines)] + [(1, 2, b"cde")], "upload_id long, line_no long, raw binary")
    encodings = spark.createDataFrame([(1, "utf-8")], "upload_id long, encoding string")
    placed = U.text_lines(given, encodings, block=4)
    assert [(r.text, r.chars, r.filled) for r in placed.orderBy("line_no").collect()] == list(zip(lines, [3, 4, 8, 10, 2, 5], [1, 1, 2, 2, 1, 2]))
    assert [tuple(r) for r in U.line_blocks(placed).orderBy("block").collect()] == [(1, 0, 0, 0), (1, 1, 10, 2)]


def test_parser_with_tiny_blocks(spark):
    from conftest import data_dir

    folder = os.path.join(data_dir(), "odd")
    lines = spark.read.parquet(os.path.join(folder, "upload_lines.parquet"))
    parsed = U.parse_uploads(lines, None, replace(DEFAULT, line_block=5, dialect_sample_chars=400))
    got = defaultdict(dict)
    for r in parsed.records.collect():
        got[r.upload_id][r.record_no] = (list(r.fields), r.first_line_no)
    per = defaultdict(list)
    for r in lines.collect():
        per[r.upload_id].append((r.line_no, r.raw))
    dia = {r.upload_id: (r.delimiter, r.quote) for r in parsed.dialects.collect()}
    for u, v in per.items():
        fb = B.file_bytes(v)
        text, _ = B.decode(fb)
        d, q = B.sniff(text, limit=400)
        assert dia[u] == (d, q), u
        recs = B.records(text, d, q)
        line_nos = [ln for ln, _ in fb]
        assert got.get(u, {}) == {i: (f, line_nos[s]) for i, (f, s) in enumerate(recs)}, u


def test_brackets_of_one_value_are_not_narrowed(spark, monkeypatch):
    """Many equal values fill a bracket beyond any limit; it is settled without another pass over them."""
    from tablescope.operators import stage

    written, write = [], stage.materialize
    monkeypatch.setattr(stage, "materialize", lambda df, label: written.append(label) or write(df, label))
    opts = replace(DEFAULT, quantile_accuracy=1000, quantile_full_rank_max=0, quantile_window_max=50)
    long = spark.range(3000).select(F.lit(1).alias("g"), (F.col("id") % 3).cast("double").alias("x"))
    got = exact_quantiles(long, ["g"], [0.1, 0.5, 0.9], ["a", "b", "c"], options=opts, few_groups=True).collect()[0]
    assert (got.a, got.b, got.c) == (0.0, 1.0, 2.0)
    assert written == ["quantile_brackets", "quantile_picks"]


def test_statistics_from_counted_values(spark):
    """A table whose values were counted for its column profile gives the same statistics as one scanned for them."""
    from tablescope.operators import columns, stats
    from tablescope.operators.dataset import from_table

    rnd = random.Random(5)
    rows = [(10**18 + rnd.randint(0, 40), rnd.choice([None, float("nan"), -0.0, 0.0, 1.5, rnd.gauss(3, 2)]), None, 7) for _ in range(500)]
    df = spark.createDataFrame(rows, "id long, x double, none double, same int")
    scanned, counted = from_table(df), from_table(df)
    columns.column_profile(counted)
    for of in (stats.moments, stats.quantiles, stats.tukey):
        a, b = (of(ds).orderBy("ordinal").toPandas() for ds in (scanned, counted))
        assert list(a.columns) == list(b.columns)
        for c in a.columns:
            if a[c].dtype == object:
                assert a[c].equals(b[c]), c
            else:
                assert np.allclose(a[c].astype(float), b[c].astype(float), rtol=1e-9, atol=1e-12, equal_nan=True), (of.__name__, c)


def test_small_groups_are_ranked_once_and_not_sketched(spark):
    """Of many groups only a large one is read for a sketch, and quantiles that share a bracket share its values."""
    from tablescope.operators import quantiles

    opts = replace(DEFAULT, quantile_full_rank_max=100)
    values = {1: [float(v * 7 % 31) for v in range(40)], 2: [float(v * v % 997) for v in range(400)]}
    long = spark.createDataFrame([(g, x) for g, xs in values.items() for x in xs], "g int, x double")
    sketches = {r.g: r.sk for r in quantiles.quantile_stats(long, ["g"], PROBS, options=opts, few_groups=False).collect()}
    assert sketches[1] is None and len(sketches[2]) == 2 * len(PROBS)
    shared = spark.createDataFrame([(1, qi, 0.0, 30.0) for qi in range(5)], "g int, qi int, L double, U double")
    assert quantiles._inside(long.filter("g = 1"), shared, ["g"], "x", False).count() == 40
    for r in exact_quantiles(long, ["g"], PROBS, NAMES, options=opts).collect():
        assert np.allclose([getattr(r, n) for n in NAMES], np.quantile(values[r.g], PROBS), rtol=1e-12)


def test_quantiles_of_many_groups_equal_numpy(spark):
    """Whether a group's values fit one window or need brackets first."""
    from tablescope.operators.quantiles import ranked_quantiles
    from tablescope.options import DEFAULT

    rng = np.random.default_rng(5)
    groups = {g: [(float(x), int(n)) for x, n in zip(rng.permutation(500)[:size] / 4, rng.integers(1, 5, size))] for g, size in enumerate([1, 2, 40, 300])}
    values = spark.createDataFrame([(g, x, n) for g, v in groups.items() for x, n in v], "g int, x double, n long")
    sizes = values.groupBy("g").agg(F.sum("n").alias("m"), F.count("x").alias("n_distinct"))
    probs = [0.05, 0.5, 0.95]
    for limit in (DEFAULT.quantile_window_max, 100):
        options = replace(DEFAULT, quantile_window_max=limit)
        got = ranked_quantiles(values, sizes, ["g"], probs, ["a", "b", "c"], "n", options).collect()
        assert len(got) == len(groups)
        for r in got:
            whole = np.repeat(*map(np.array, zip(*groups[r.g])))
            assert r.m == len(whole) and np.allclose([r.a, r.b, r.c], np.quantile(whole, probs))
