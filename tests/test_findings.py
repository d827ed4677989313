"""Rows of small tables whose result is known by hand or from numpy."""

import os

import numpy as np
import pyarrow.parquet as pq

from tablescope.operators import quality
from tablescope.operators.columns import column_profile
from tablescope.operators.dataset import from_table
from tablescope.plans import profiles as P


def test_heatmap_matches_numpy(spark, sf0001):
    """Every pair of the widest-spread columns, both ways, and the diagonal."""
    table = pq.read_table(os.path.join(sf0001, "wine_samples.parquet")).to_pandas()
    rows = P.heatmap_matrix_of(spark, sf0001).collect()
    names = {r.column_a for r in rows}
    assert len(names) == 12 and len(rows) == 144
    for r in rows:
        both = table[[r.column_a]].assign(other=table[r.column_b]).dropna()
        assert r.n == len(both)
        if r.column_a == r.column_b:
            assert r.r == 1.0
            continue
        a, b = both.iloc[:, 0], both["other"]
        a, b = (c - c.min() for c in (a, b))
        assert abs(r.r - np.corrcoef(a.astype(float), b.astype(float))[0, 1]) < 1e-9, (r.column_a, r.column_b)


def test_fill_rules_with_and_without_a_full_profile(spark):
    """Constant and mostly missing columns are the same however the counts were made."""
    rows = [(1, None, "a", None), (1, None, "b", None), (1, 2.0, "c", None), (None, None, "d", None)]
    df = spark.createDataFrame(rows, "same int, sparse double, text string, none string")

    def found(ds):
        const = {(r.column_name, r.n_distinct) for r in quality.constant_columns(ds).collect()}
        return const, [(r.rank, r.column_name, r.null_frac) for r in quality.high_missing_columns(ds).orderBy("rank").collect()]

    alone, profiled = from_table(df, "t"), from_table(df, "t")
    column_profile(profiled)
    want = ({("same", 1), ("sparse", 1), ("none", 0)}, [(1, "none", 1.0), (2, "sparse", 0.75)])
    assert found(alone) == found(profiled) == want


def test_repeated_rows_of_every_type(spark):
    """Also in a table with a column called c; a missing value is not an empty text."""
    nan = float("nan")
    rows = [(1, "a", 0.0, "1.10", [1]), (1, "a", -0.0, "1.10", [1]), (2, None, nan, None, None), (2, None, nan, None, None),
            (2, "", nan, None, None), (2, "null", nan, None, None), (2, None, None, None, None), (1, "a", 0.0, "1.10", [1, 2])]
    df = spark.createDataFrame(rows, "c int, row string, x double, d string, l array<int>").selectExpr("c", "row", "x", "cast(d as decimal(30,2)) d", "l")
    assert quality.duplicate_rows(df).first().n_duplicates == 2
    assert quality.duplicate_rows(df.limit(0)).first().n_duplicates == 0
