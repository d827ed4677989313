"""Rules on small tables built here, with edge rows (nulls, NaN, ties, boundaries)."""

import math

import pytest
from pyspark.sql import functions as F

from tablescope.operators import bins, columns, correlate, quality, stats
from tablescope.operators.dataset import from_table
from tablescope.operators.target import target_summary


def ds_of(spark, rows, schema, name="t"):
    return from_table(spark.createDataFrame(rows, schema), name)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_spread_and_outliers(spark):
    ds = ds_of(spark, [(float(x),) for x in [1, 2, 3, 4, 5, 6, 7, 8, 9, 100]], "x double")
    m = one(stats.moments(ds))
    assert m.n == 10 and m.mean == pytest.approx(14.5) and m.std == pytest.approx(30.152391, abs=1e-6)
    assert m.skew == pytest.approx(3.118896, abs=1e-6)
    q = one(stats.quantiles(ds))
    assert (q.p05, q.median, q.p95) == (pytest.approx(1.45), pytest.approx(5.5), pytest.approx(59.05))
    t = one(stats.tukey(ds))
    assert (t.low_fence, t.high_fence, t.n_low, t.n_high) == (pytest.approx(-3.5), pytest.approx(14.5), 0, 1)


def test_pairwise_complete_correlation(spark):
    rows = [(1.0, 2.0), (2.0, 1.0), (3.0, 4.0), (4.0, 3.0), (None, 99.0), (99.0, None)]
    r = one(correlate.correlation_matrix(ds_of(spark, rows, "a double, b double")))
    assert r.n == 4 and r.r == pytest.approx(0.6)


def test_constant_column_correlation_is_null(spark):
    rows = [(float(i), 1.0) for i in range(10)]
    r = one(correlate.correlation_matrix(ds_of(spark, rows, "a double, b double")))
    assert r.r is None and r.n == 10


def test_skew_small(spark):
    assert one(stats.moments(ds_of(spark, [(1.0,), (1.0,), (2.0,)], "x double"))).skew == pytest.approx(1.732051, abs=1e-6)
    assert one(stats.moments(ds_of(spark, [(3.0,), (3.0,), (3.0,)], "x double"))).skew == 0.0
    assert one(stats.moments(ds_of(spark, [(3.0,), (4.0,)], "x double"))).skew is None


def test_all_null_and_single(spark):
    m = one(stats.moments(ds_of(spark, [(None,), (None,)], "x double")))
    assert m.n == 0 and m.mean is None and m.std is None
    m = one(stats.moments(ds_of(spark, [(5.0,)], "x double")))
    assert m.n == 1 and m.std is None
    q = one(stats.quantiles(ds_of(spark, [(5.0,)], "x double")))
    assert q.p05 == q.median == q.p95 == 5.0


def test_nan_and_negative_zero(spark):
    p = one(columns.column_profile(ds_of(spark, [(float("nan"),), (0.0,), (-0.0,), (1.0,), (None,)], "x double")))
    assert (p.nulls, p.n_distinct, p.non_null) == (2, 2, 3)


def test_empty_table(spark):
    ds = ds_of(spark, [], "a bigint, b string")
    p = columns.column_profile(ds).orderBy("ordinal").collect()
    assert [r.null_frac for r in p] == [0.0, 0.0]
    assert quality.constant_columns(ds).count() == 2
    assert quality.id_columns(ds).count() == 0
    assert quality.high_missing_columns(ds).count() == 0


def test_id_boundary(spark):
    ds98 = ds_of(spark, [(i if i < 98 else 0,) for i in range(100)], "k bigint")
    ds97 = ds_of(spark, [(i if i < 97 else 0,) for i in range(100)], "k bigint")
    assert quality.id_columns(ds98).count() == 1
    assert quality.id_columns(ds97).count() == 0


def test_high_missing_boundary(spark):
    three = ds_of(spark, [(None if i < 3 else "v",) for i in range(10)], "s string")
    two = ds_of(spark, [(None if i < 2 else "v",) for i in range(10)], "s string")
    assert quality.high_missing_columns(three).count() == 1
    assert quality.high_missing_columns(two).count() == 0


def test_date_rate_boundary(spark):
    nine = ds_of(spark, [("2024-01-0%d" % (i + 1) if i < 9 else "x",) for i in range(10)], "d string")
    eight = ds_of(spark, [("2024-01-0%d" % (i + 1) if i < 8 else "x",) for i in range(10)], "d string")
    assert one(quality.datetime_columns(nine)).is_date is True
    assert one(quality.datetime_columns(eight)).is_date is False


def test_only_first_ten_text_columns_tried(spark):
    schema = ", ".join(f"s{i} string" for i in range(11))
    rows = [tuple(["a"] * 10 + ["2024-01-01"]) for _ in range(5)]
    d = quality.datetime_columns(ds_of(spark, rows, schema))
    assert d.filter("is_date").count() == 0
    assert d.filter(F.col("column_name") == "s10").count() == 0


def test_target_priority_and_case(spark):
    ds = ds_of(spark, [(1, 2)], "label int, Quality int")
    assert one(target_summary(ds)).target == "Quality"


def test_text_target_gets_classes_not_correlations(spark):
    rows = [(float(i), "yes" if i % 2 else "no") for i in range(40)]
    ds = ds_of(spark, rows, "x double, churn string")
    assert bins.target_classes(ds).count() == 2
    assert correlate.target_correlations(ds).count() == 0
    assert correlate.strongest_driver(ds).count() == 0


def test_target_correlation_row_floor(spark):
    ten = ds_of(spark, [(float(i), float(i) * 2 + (i % 3)) for i in range(10)], "x double, y double")
    nine = ds_of(spark, [(float(i), float(i) * 2 + (i % 3)) for i in range(9)], "x double, y double")
    assert correlate.target_correlations(ten).count() == 1
    assert correlate.target_correlations(nine).count() == 0


def test_classes_or_histogram(spark):
    ten = ds_of(spark, [(i % 10,) for i in range(50)], "y int")
    eleven = ds_of(spark, [(i % 11,) for i in range(55)], "y int")
    assert bins.target_classes(ten).count() == 10 and bins.target_histogram(ten).count() == 0
    assert bins.target_classes(eleven).count() == 0
    h = bins.target_histogram(eleven).orderBy("bin").collect()
    assert len(h) == 20 and sum(r.n for r in h) == 55 and h[-1].n == 5


def test_binned_gates(spark):
    def ds(n, distinct):
        return ds_of(spark, [(float(i % distinct), float(i % distinct) * 3 + (i % 2)) for i in range(n)], "x double, y double")

    assert bins.binned_target_mean(ds(30, 8)).count() > 0
    assert bins.binned_target_mean(ds(29, 8)).count() == 0
    assert bins.binned_target_mean(ds(30, 7)).count() == 0


def test_negative_name_rule(spark):
    ds = ds_of(spark, [(-1.0, -5.0), (2.0, -3.0)], "discount double, balance double")
    assert [r.column_name for r in quality.negative_values(ds).collect()] == ["discount"]


def test_quantile_bins_merge_and_counts(spark):
    vals = [1.0] * 50 + [2.0, 3.0, 4.0, 5.0] * 5
    long = spark.createDataFrame([("t", v) for v in vals], "k string, x double")
    b = bins.quantile_bins(long, ["k"]).orderBy("bin").collect()
    edges = [b[0].lo] + [r.hi for r in b]
    assert edges == sorted(set(edges))
    assert sum(r.n for r in b) == len(vals)
    const = spark.createDataFrame([("t", 7.0)] * 5, "k string, x double")
    c = bins.quantile_bins(const, ["k"]).collect()
    assert [(r.bin, r.lo, r.hi, r.n) for r in c] == [(1, 7.0, 7.0, 5)]


def test_equal_width_bins(spark):
    long = spark.createDataFrame([("t", float(v)) for v in range(0, 81)], "k string, x double")
    b = bins.equal_width_bins(long, ["k"]).orderBy("bin").collect()
    assert len(b) == 8 and sum(r.n for r in b) == 81
    assert b[0].lo == pytest.approx(-0.08) and b[-1].hi == 80.0
    const = spark.createDataFrame([("t", 0.0)] * 3, "k string, x double")
    c = bins.equal_width_bins(const, ["k"]).orderBy("bin").collect()
    assert c[0].lo == pytest.approx(-0.001) and c[-1].hi == pytest.approx(0.001) and sum(r.n for r in c) == 3
    assert not math.isnan(c[0].lo)
