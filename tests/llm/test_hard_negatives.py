"""Mined negatives against the score of every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablescope.llm.hard_negatives import Coded, encode, hard_negatives, intervals, rotation


def expected(rows, step, positives=5, negatives=3):
    able = {}
    for i, label, v in rows:
        if None not in (i, label, v):
            able[i] = min(able.get(i, (label, v)), (label, v))
    score = lambda a, b: sum(int(x) * int(y) for x, y in zip(able[a][1], able[b][1]))
    out = []
    for a in (i for i in able if i % step == 0):
        ranked = sorted((-score(a, b), b) for b in able if b != a)
        same = [(-s, b) for s, b in ranked if able[b][0] == able[a][0]][:positives]
        other = [(-s, b) for s, b in ranked if able[b][0] != able[a][0]]
        for p, b in same:
            hard = [(s, c) for s, c in other if 50 * p <= 100 * s <= 95 * p][:negatives]
            out += [(a, b, r, c, p, s) for r, (s, c) in enumerate(hard, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    unit = rng.standard_normal((260, 70))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    unit = np.concatenate([unit, unit[:40] + rng.standard_normal((40, 70)) * 0.04, np.repeat(unit[:3], 20, axis=0)])
    made = [(i, int(i * 7 % 11 % 4), np.floor(256 * v).tolist()) for i, v in enumerate(unit)]
    odd = [(1000, 1, None), (1001, None, [1.0]), (None, 1, [1.0]), (1002, 1, []), (1005, 2, [0.0] * 70), (1010, 0, [300.0, -20.0]), (5, 3, [1.0] * 70), made[10], made[15]]
    return made + odd


@pytest.mark.parametrize("group, block", [(2048, 32768), (9, 50)])
def test_equals_brute_force(spark, rows, group, block):
    table = spark.createDataFrame(rows, "vec_id long, label int, v array<double>").withColumn("nth", F.lit("x"))
    got = hard_negatives(table, F.col("vec_id") % 5 == 0, group=group, block=block)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = expected(rows, 5)
    assert len(want) > 100 and sorted(map(tuple, got.collect())) == want


def test_scores_beyond_the_whole_numbers_of_doubles(spark):
    rows = [(i, i % 2, [2.0**31 + 256 * i, 2.0**24 * i, 1.0]) for i in range(12)] + [(20, 1, [2.0**30 + 3, 1.0, 7.0])]
    table = spark.createDataFrame(rows, "vec_id long, label int, v array<double>")
    assert sorted(map(tuple, hard_negatives(table, F.col("vec_id") % 5 == 0).collect())) == expected(rows, 5)


def test_intervals_hold_the_true_products_and_exclude_most_vectors():
    rng = np.random.default_rng(2)
    rows = rng.standard_normal((3000, 64)) * 30
    turn = rotation(64)
    data = Coded(np.arange(3000), np.zeros(3000), rows, *encode(rows, turn))
    estimate, wrong = intervals(rows[:20], data, turn)
    true = rows[:20] @ rows.T
    assert (np.abs(estimate - true) <= wrong).all()
    fifth = np.sort(true, axis=1)[:, -6, None]
    assert (estimate + wrong >= fifth).mean() < 0.1


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, label int, v array<double>")
    assert hard_negatives(table, F.lit(True)).count() == 0
