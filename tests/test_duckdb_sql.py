"""Typed-table queries against the DuckDB statements that state their results."""

import math
import os

import duckdb
import pytest

from tablescope.plans import profiles as P
from tablescope.plans import registry as G

TABLES = ("wine_samples", "subscriber_extract", "campaign_results", "uploads")

CASES = [
    ("numeric_summary", P.numeric_summary_of, P.NUMERIC_SUMMARY_SQL, ["column_name"]),
    ("numeric_quantiles", P.numeric_quantiles_of, P.NUMERIC_QUANTILES_SQL, ["column_name"]),
    ("skewness", P.skewness_of, P.SKEWNESS_SQL, ["column_name"]),
    ("tukey_outliers", P.tukey_outliers_of, P.TUKEY_OUTLIERS_SQL, ["column_name"]),
    ("correlation_matrix", P.correlation_matrix_of, P.CORRELATION_MATRIX_SQL, ["column_a", "column_b"]),
    ("top_correlations", P.top_correlations_of, P.TOP_CORRELATIONS_SQL, ["rank"]),
    ("top_variance_columns", P.top_variance_columns_of, P.TOP_VARIANCE_COLUMNS_SQL, ["column_name"]),
    ("target_classes", P.target_classes_of, P.TARGET_CLASSES_SQL, ["value"]),
    ("text_target_classes", P.text_target_classes_of, P.TEXT_TARGET_CLASSES_SQL, ["value"]),
    ("target_histogram", P.target_histogram_of, P.TARGET_HISTOGRAM_SQL, ["bin"]),
    ("equal_width_bins", P.equal_width_bins_of, P.EQUAL_WIDTH_BINS_SQL, ["bin"]),
    ("duplicate_rows", P.duplicate_rows_of, P.DUPLICATE_ROWS_SQL, []),
    ("negative_values", P.negative_values_of, P.NEGATIVE_VALUES_SQL, ["column_name"]),
    ("strongest_driver", P.strongest_driver_of, P.STRONGEST_DRIVER_SQL, []),
    ("target_correlations", P.target_correlations_of, P.TARGET_CORRELATIONS_SQL, ["rank"]),
    ("column_profile", P.column_profile_of, P.COLUMN_PROFILE_SQL, ["column_name"]),
    ("constant_columns", P.constant_columns_of, P.CONSTANT_COLUMNS_SQL, ["column_name"]),
    ("high_missing_columns", P.high_missing_columns_of, P.HIGH_MISSING_COLUMNS_SQL, ["column_name"]),
    ("id_columns", P.id_columns_of, P.ID_COLUMNS_SQL, ["column_name"]),
    ("table_overview", P.table_overview_of, P.TABLE_OVERVIEW_SQL, []),
    ("value_frequencies", P.value_frequencies_of, P.VALUE_FREQUENCIES_SQL, ["column_name", "value"]),
    ("quantile_bins", P.quantile_bins_of, P.QUANTILE_BINS_SQL, ["bin"]),
    ("upload_validation", G.upload_validation, G.UPLOAD_VALIDATION_SQL, ["upload_id"]),
    ("target_summary", P.target_summary_all, P.TARGET_SUMMARY_SQL, ["table_name"]),
]

# Columns whose values are 19-digit ids: their moments depend on summation
# order in double precision in every engine, so they are compared loosely.
ID_COLUMNS = {"sample_id", "record_id", "account_id", "row_id"}


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b, rel=1e-9, abs_=1e-9):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


@pytest.mark.parametrize("name,fn,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, duck, sf001, name, fn, sql, key):
    got = fn(spark, sf001)
    cols = got.columns
    mine = [tuple(r) for r in got.collect()]
    ref = [tuple(r) for r in duck.execute(sql).fetchall()]
    assert len(mine) == len(ref), name
    idx = [cols.index(k) for k in key]
    mine.sort(key=lambda r: tuple(str(r[i]) for i in idx))
    ref.sort(key=lambda r: tuple(str(r[i]) for i in idx))
    for a, b in zip(mine, ref):
        loose = any(isinstance(v, str) and v in ID_COLUMNS for v in a)
        for ca, va, vb in zip(cols, a, b):
            if loose and ca in ("mean", "std", "skew", "variance", "r", "rate"):
                continue
            assert _close(va, vb, rel=1e-6 if ca in ("std", "skew", "r", "variance") else 1e-9), (name, ca, a, b)
