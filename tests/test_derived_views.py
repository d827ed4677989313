"""Rules that need dirty data, on two views derived from orders and lineitem
with Spark SQL, against their expected figures at sf0.01."""

import os

import pytest
from pyspark.sql import functions as F

from tablescope.operators import bins, columns, correlate, quality, stats
from tablescope.operators.dataset import from_table
from tablescope.operators.target import target_summary

DIRTY_ORDERS = """
WITH b AS (
  SELECT o_orderkey AS order_id,
         CASE WHEN o_orderkey % 50 = 0 THEN -o_totalprice ELSE o_totalprice END AS amount,
         CASE WHEN o_orderkey % 5 < 2 THEN NULL ELSE o_orderpriority END AS priority,
         CASE WHEN o_orderkey % 25 = 1 THEN 'unknown' ELSE CAST(CAST(o_orderdate AS DATE) AS STRING) END AS order_date,
         CASE WHEN o_orderkey % 4 = 1 THEN 'unknown' ELSE CAST(CAST(o_orderdate AS DATE) AS STRING) END AS noisy_date,
         CASE WHEN o_orderkey % 10 = 3 THEN 'x' ELSE CAST(o_custkey AS STRING) END AS num_text,
         'EUR' AS currency,
         CAST(NULL AS DOUBLE) AS empty_score
  FROM orders)
SELECT * FROM b UNION ALL SELECT * FROM b WHERE order_id % 100 = 0
"""

SCORED_LINES = """
SELECT l_quantity AS quantity, l_extendedprice AS price,
       l_quantity * l_extendedprice AS revenue,
       l_extendedprice / l_quantity AS unit_price,
       CASE WHEN l_orderkey % 7 = 0 THEN NULL ELSE 100 - l_quantity - 200 * l_tax END AS stock,
       100 - 1000 * l_discount / l_quantity AS margin,
       1 AS batch,
       CAST(FLOOR(l_quantity / 10) + FLOOR(l_extendedprice / 40000) AS INT) AS quality
FROM lineitem
"""


@pytest.fixture(scope="module")
def views(spark, sf001):
    for t in ("orders", "lineitem"):
        spark.read.parquet(os.path.join(sf001, t + ".parquet")).createOrReplaceTempView(t)
    dirty = from_table(spark.sql(DIRTY_ORDERS), "dirty_orders").eager()
    scored = from_table(spark.sql(SCORED_LINES), "scored_lines").eager()
    return dirty, scored


def test_dirty_orders_profile(spark, views):
    dirty, _ = views
    p = columns.column_profile(dirty).orderBy("ordinal").collect()
    assert p[0].n_rows == 15150
    assert [r.n_distinct for r in p] == [15000, 14999, 5, 2400, 2380, 1501, 1, 0]
    assert sorted(r.column_name for r in quality.id_columns(dirty).collect()) == ["amount", "order_id"]
    assert sorted(r.column_name for r in quality.constant_columns(dirty).collect()) == ["currency", "empty_score"]
    hm = quality.high_missing_columns(dirty).orderBy("rank").collect()
    assert [(r.column_name, round(r.null_frac * 15150)) for r in hm] == [("empty_score", 15150), ("priority", 6150)]
    assert quality.duplicate_rows(dirty.source).collect()[0].n_duplicates == 150
    assert [(r.column_name, r.n_negative) for r in quality.negative_values(dirty).collect()] == [("amount", 450)]
    d = {r.column_name: r for r in quality.datetime_columns(dirty).collect()}
    assert d["order_date"].is_date and round(d["order_date"].parse_rate * 15150) == 14550
    assert not d["noisy_date"].is_date and round(d["noisy_date"].parse_rate * 15150) == 11400
    from tablescope.functions.values import coerce_number

    assert dirty.source.filter(coerce_number(F.col("num_text")).isNotNull()).count() == 13650
    assert target_summary(dirty).collect()[0].target is None


def test_scored_lines_relationships(spark, views):
    _, s = views
    cm = {(r.column_a, r.column_b): r.r for r in correlate.correlation_matrix(s).collect()}
    assert all(v is None for (a, b), v in cm.items() if "batch" in (a, b))
    top = [(r.column_a, r.column_b, round(r.r, 4)) for r in correlate.top_correlations(s).orderBy("rank").collect()]
    assert top == [("quantity", "stock", -0.9509), ("quantity", "quality", 0.8646), ("revenue", "quality", 0.857),
                   ("stock", "quality", -0.8217), ("unit_price", "margin", -0.6953), ("quantity", "revenue", 0.6588)]
    tc = [(r.feature, round(r.r, 4)) for r in correlate.target_correlations(s).orderBy("rank").collect()]
    assert tc == [("quantity", 0.8646), ("revenue", 0.857), ("stock", -0.8217), ("price", 0.4433), ("margin", 0.3849),
                  ("unit_price", -0.2681)]
    sk = {r.column_name: round(r.skew, 4) for r in stats.skewed_columns(s).collect()}
    assert sk == {"margin": -5.7954, "unit_price": 5.755}
    orc = {r.column_name: (r.n_low, r.n_high) for r in stats.outlier_rate_columns(s).collect()}
    assert orc["unit_price"][1] == 6848 and orc["margin"][0] == 6708 and "revenue" not in orc
    tv = [r.column_name for r in stats.top_variance_columns(s).orderBy("rank").collect()]
    assert tv == ["revenue", "price", "unit_price", "stock", "quantity", "margin", "quality", "batch"]
    assert correlate.strongest_driver(s).collect()[0].feature == "quantity"


def test_scored_lines_bins(spark, views):
    _, s = views
    tc = [r.n for r in bins.target_classes(s).orderBy(F.col("key").cast("int")).collect()]
    assert tc == [4136, 8610, 11816, 11973, 11971, 7872, 3322, 300]
    q = bins.quantile_bins(s.column_values(0), s.by).orderBy("bin").collect()
    assert [q[0].lo] + [r.hi for r in q] == [1, 7, 13, 19, 25, 32, 38, 44, 50]
    b = bins.binned_target_mean(s).orderBy("bin").collect()
    assert [r.n for r in b] == [8499, 7342, 7116, 7147, 8432, 7259, 7070, 7135]
    assert [round(r.mean_target, 4) for r in b] == [0.8736, 1.5211, 1.8685, 2.8648, 3.2973, 3.8621, 4.7109, 5.0356]


def test_events_value(spark, sf001):
    ev = from_table(spark.read.parquet(os.path.join(sf001, "events.parquet")).select("value"), "events").eager()
    m = stats.moments(ev).collect()[0]
    assert m.n == 10000 and round(m.mean, 6) == 49.630657 and round(m.std, 6) == 49.102351
    assert round(m.skew, 6) == 1.930182
    q = stats.quantiles(ev).collect()[0]
    assert (round(q.p05, 4), round(q.q1, 4), round(q.median, 4), round(q.q3, 4), round(q.p95, 4)) == (
        2.609, 14.56, 34.59, 69.1475, 147.3535)
    t = stats.tukey(ev).collect()[0]
    assert (t.n_low, t.n_high) == (0, 463)
    h = bins.histogram(ev.column_values(0), ev.by, 20).orderBy("bin").collect()
    assert [r.n for r in h] == [3854, 2409, 1449, 916, 532, 336, 192, 127, 67, 51, 25, 18, 8, 9, 4, 2, 0, 0, 0, 1]
