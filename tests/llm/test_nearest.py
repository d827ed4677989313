"""The Voronoi search against every inner product."""

import pytest
from pyspark.sql import functions as F

from tablescope.llm.nearest import top_matches
from tablescope.llm.vectors import quantised


def expected(rows, k):
    best = {}
    for a, v in rows:
        for b, w in rows:
            if a % 3 == 0 and a != b:
                best[a, b] = max(best.get((a, b), -1e9), sum(x * y for x, y in zip(v, w)))
    out = []
    for q in {a for a, _ in best}:
        ranked = sorted((-s, b) for (a, b), s in best.items() if a == q)
        out += [(q, i, b, -s) for i, (s, b) in enumerate(ranked[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("sizes", [(64, 2048, 32768), (5, 7, 20)])
def test_equals_brute_force(spark, sizes):
    rows = [(i, [float((i * 7919 + j * 104729) % 41 - 20) for j in range(6)]) for i in range(160)]
    rows += [(i, [1.0] * 6) for i in range(200, 290)] + [(300, [2.0]), (301, []), (5, [9.0] * 6), (6, [-9.0] * 6)]
    table = spark.createDataFrame([*rows, (None, [1.0] * 6), (999, None)], "vec_id long, v array<double>").withColumn("id", F.lit("x"))
    pivots, group, block = sizes
    got = top_matches(table, F.col("vec_id") % 3 == 0, k=4, pivots=pivots, group=group, block=block).collect()
    assert sorted(map(tuple, got)) == expected(rows, 4)


def test_vectors_that_take_no_part(spark):
    table = spark.createDataFrame([(1, [0.5, -0.001]), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [float("inf"), 0.0]), (5, None)], "i long, e array<float>")
    assert [r.v for r in table.select("i", quantised(F.col("e")).alias("v")).orderBy("i").collect()] == [[128.0, -1.0], None, None, None, None]
    assert top_matches(table.limit(0).withColumn("v", F.array(F.lit(1.0))), F.lit(True), key="i").count() == 0
