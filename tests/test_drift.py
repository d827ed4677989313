"""Changes between successive uploads against plain Python, and files without a record."""

import os
from collections import defaultdict
from datetime import datetime
from statistics import fmean

import pytest

import brute_csv as B
from tablescope.plans import drift
from tablescope.plans.uploads import upload_column_profiles
from test_upload_profiles import _typed, odd


def figures(cells):
    t = B.infer_type(cells)
    values = [v for v in _typed(cells, t) if v is not None]
    mean = fmean(map(float, values)) if values and t in ("bigint", "double") else None
    return t, (len(cells) - len(values)) / len(cells) if cells else 0.0, mean, {c for c in cells if c is not None and c not in B.MISSING}


def expected(files, registry):
    first = {}
    for u, at in registry:
        first[u] = min(at, first.get(u, at))
    layouts = defaultdict(list)
    for u, at in sorted(first.items(), key=lambda x: (x[1], x[0])):
        if u in files:
            layouts[tuple(files[u][0])].append(u)
    out = {}
    for names, ids in layouts.items():
        for old, new in zip(ids, ids[1:]):
            for i, name in enumerate(names):
                t, nulls, mean, texts = figures(files[new][2][i])
                pt, pnulls, pmean, known = figures(files[old][2][i])
                out[new, i] = (old, name, t, pt, nulls, pnulls, mean, pmean, len(texts - known))
    return out


def check(rows, want):
    got = {(r.upload_id, r.ordinal): (r.previous_id, r.column_name, r.inferred_type, r.previous_type, r.null_frac, r.previous_null_frac,
                                      r.mean, r.previous_mean, r.n_new) for r in rows}
    assert len(got) == len(rows) and set(got) == set(want)
    for key, row in want.items():
        assert got[key] == tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row), key


def test_drift_of_given_uploads(spark, odd):
    folder, files = odd
    registry = [(r.upload_id, r.uploaded_at) for r in spark.read.parquet(os.path.join(folder, "uploads.parquet")).collect()]
    check(drift.upload_profile_drift(spark, folder).collect(), expected(files, registry))


def test_drift_and_profiles_with_files_without_records(spark, tmpdir_run):
    """Files 1, 3 and 2 share a layout in that order; 3 has a header only, and 4 another case of a name."""
    texts = {1: ["a,b", "1,x", "2,NA"], 2: ["a,b", "1.5,x", "3,y"], 3: ["a,b"], 4: ["A,b", "7,x"]}
    at = {1: 1, 2: 9, 3: 5, 4: 7}
    lines = [(u, i, t.encode()) for u, ls in texts.items() for i, t in enumerate(ls)]
    registry = [(u, datetime(2024, 1, d)) for u, d in at.items()] + [(1, datetime(2024, 1, 1))]
    spark.createDataFrame(lines, "upload_id long, line_no long, raw binary").write.parquet(os.path.join(tmpdir_run, "upload_lines.parquet"))
    spark.createDataFrame(registry, "upload_id long, uploaded_at timestamp").write.parquet(os.path.join(tmpdir_run, "uploads.parquet"))
    check(drift.upload_profile_drift(spark, tmpdir_run).collect(), {
        (3, 0): (1, "a", "double", "bigint", 0.0, 0.0, None, 1.5, 0), (3, 1): (1, "b", "double", "string", 0.0, 0.5, None, None, 0),
        (2, 0): (3, "a", "double", "double", 0.0, 0.0, 2.25, None, 2), (2, 1): (3, "b", "string", "double", 0.0, 0.0, None, None, 2)})
    profiles = {(r.upload_id, r.ordinal): (r.inferred_type, r.non_null, r.nulls, r.n_distinct) for r in upload_column_profiles(spark, tmpdir_run).collect()}
    assert profiles[3, 0] == profiles[3, 1] == ("double", 0, 0, 0) and len(profiles) == 8
