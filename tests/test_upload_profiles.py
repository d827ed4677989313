"""Per-upload profiles against plain Python/numpy over the character-level reader."""

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

import brute_csv as B
from tablescope.plans import uploads as U


@pytest.fixture(scope="module")
def odd(spark):
    from conftest import data_dir

    folder = os.path.join(data_dir(), "odd")
    rows = spark.read.parquet(os.path.join(folder, "upload_lines.parquet")).collect()
    per = defaultdict(list)
    for r in rows:
        per[r.upload_id].append((r.line_no, r.raw))
    files = {}
    for u, v in per.items():
        _, _, _, recs = B.parse(v)
        if not recs:
            continue
        names = B.names(recs[0][0])
        data = [f for f, _ in recs[1:]]
        cols = [[f[i] if i < len(f) else None for f in data] for i in range(len(names))]
        files[u] = (names, data, cols, [ln for _, ln in recs[1:]])
    return folder, files


def _typed(cells, t):
    out = []
    for c in cells:
        if c is None or c in B.MISSING:
            out.append(None)
        elif t == "bigint":
            out.append(int(c))
        elif t == "double":
            out.append(float(c) + 0.0)
        elif t == "boolean":
            out.append(c.lower() == "true")
        else:
            out.append(c)
    return out


def test_column_profiles(spark, odd):
    folder, files = odd
    got = {(r.upload_id, r.ordinal): r for r in U.upload_column_profiles(spark, folder).collect()}
    for u, (names, data, cols, _) in files.items():
        for i, cells in enumerate(cols):
            t = B.infer_type(cells)
            vals = _typed(cells, t)
            nulls = sum(v is None for v in vals)
            r = got[(u, i)]
            assert (r.inferred_type, r.nulls, r.non_null) == (t, nulls, len(vals) - nulls), (u, i)
            assert r.n_distinct == len({v for v in vals if v is not None}), (u, i)


def test_numeric_profiles(spark, odd):
    folder, files = odd
    got = {(r.upload_id, r.ordinal): r for r in U.upload_numeric_profiles(spark, folder).collect()}
    for u, (names, data, cols, _) in files.items():
        for i, cells in enumerate(cols):
            t = B.infer_type(cells)
            if t not in ("bigint", "double"):
                assert (u, i) not in got
                continue
            x = np.array([float(v) for v in _typed(cells, t) if v is not None])
            r = got[(u, i)]
            assert r.m == len(x)
            if len(x) == 0:
                assert r.mean is None and r.n_low == 0
                continue
            q = np.quantile(x, [0.05, 0.25, 0.5, 0.75, 0.95])
            for name, want in zip(["p05", "q1", "median", "q3", "p95"], q):
                assert math.isclose(getattr(r, name), want, rel_tol=1e-9, abs_tol=1e-9), (u, i, name)
            assert math.isclose(r.mean, x.mean(), rel_tol=1e-9, abs_tol=1e-9)
            iqr = q[3] - q[1]
            assert r.n_low == int((x < q[1] - 1.5 * iqr).sum()) and r.n_high == int((x > q[3] + 1.5 * iqr).sum())


def test_top_values_and_census(spark, odd):
    folder, files = odd
    top = defaultdict(list)
    for r in U.upload_top_values(spark, folder).collect():
        top[(r.upload_id, r.ordinal)].append((r.rank, r.value, r.n))
    census = {(r.upload_id, r.ordinal, r.token): r.n for r in U.missing_token_census(spark, folder).collect()}
    for u, (names, data, cols, _) in files.items():
        for i, cells in enumerate(cols):
            c = Counter(v for v in cells if v is not None and v not in B.MISSING)
            want = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-32-be")))[:5]
            assert [(v, n) for _, v, n in sorted(top[(u, i)])] == want, (u, i)
            for tok, n in Counter(v for v in cells if v is not None and v in B.MISSING).items():
                assert census[(u, i, tok)] == n


def test_malformed_and_row_cap(spark, odd):
    folder, files = odd
    bad = {(r.upload_id, r.record_no): (r.n_fields, r.n_expected, r.first_line_no)
           for r in U.malformed_record_quarantine(spark, folder).collect()}
    want = {}
    for u, (names, data, cols, lines) in files.items():
        for k, f in enumerate(data):
            if len(f) != len(names):
                want[(u, k + 1)] = (len(f), len(names), lines[k])
    assert bad == want
    caps = {r.upload_id: r for r in U.row_cap(spark, folder).collect()}
    for u, (names, data, cols, lines) in files.items():
        r = caps[u]
        assert r.n_records == len(data) and r.n_kept == min(len(data), 200000)
        assert r.last_kept_line == (lines[r.n_kept - 1] if r.n_kept else None)
    assert re.match(r"^\d", "1")


TARGETS = ["quality", "target", "label", "outcome", "y", "churn", "converted", "conversion"]


def _target(names):
    for want in TARGETS:
        hits = [i for i, n in enumerate(names) if n.lower() == want]
        if hits:
            return hits[-1]
    return None


def _num(c):
    if c is None:
        return None
    t = c.strip(" ")
    if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t):
        return float(t) + 0.0
    return None


def test_target_detection_charts_and_correlations(spark, odd):
    folder, files = odd
    det = {r.upload_id: (r.target, r.ordinal) for r in U.upload_target_detection(spark, folder).collect()}
    charts = defaultdict(list)
    for r in U.upload_target_charts(spark, folder).collect():
        charts[r.upload_id].append(r)
    corr = defaultdict(list)
    for r in U.upload_target_correlations(spark, folder).orderBy("upload_id", "rank").collect():
        corr[r.upload_id].append((r.feature, r.n, r.r))
    for u, (names, data, cols, _) in files.items():
        t = _target(names)
        assert det[u] == ((names[t], t) if t is not None else (None, None)), u
        if t is None:
            assert u not in charts and u not in corr
            continue
        ttype = B.infer_type(cols[t])
        typed = _typed(cols[t], ttype)
        present = [v for v in typed if v is not None]
        distinct = set(present)
        if 1 <= len(distinct) <= 10:
            got = {r.value: (r.n, r.share) for r in charts[u]}
            assert all(r.kind == "class" for r in charts[u])
            assert len(got) == len(distinct)
            assert sum(n for n, _ in got.values()) == len(present)
        elif len(distinct) > 10:
            nums = [v for v in (_num(c) for c in cols[t]) if v is not None]
            rows = sorted(charts[u], key=lambda r: r.bin)
            assert all(r.kind == "bin" for r in rows)
            if nums:
                assert len(rows) == 20 and sum(r.n for r in rows) == len(nums)
                counts, _ = np.histogram(nums, bins=20)
                assert [r.n for r in rows] == list(counts), u
        # outcome correlations over numeric features
        y = [_num(c) for c in cols[t]]
        keep = [i for i, v in enumerate(y) if v is not None]
        want = []
        if len({y[i] for i in keep}) >= 2 and len(keep) >= 10:
            for f, cells in enumerate(cols):
                ft = B.infer_type(cells)
                if f == t or ft not in ("bigint", "double"):
                    continue
                xs = _typed(cells, ft)
                pairs = [(float(xs[i]), y[i]) for i in keep if xs[i] is not None]
                if len(pairs) < 2:
                    continue
                a = np.array(pairs)
                if a[:, 0].std() == 0 or a[:, 1].std() == 0:
                    continue
                r = float(np.corrcoef(a[:, 0], a[:, 1])[0, 1])
                if abs(r) >= 0.15:
                    want.append((f, names[f], len(pairs), r))
            want.sort(key=lambda w: (-abs(w[3]), w[0]))
        got = corr.get(u, [])
        assert [(g[0], g[1]) for g in got] == [(w[1], w[2]) for w in want[:6]], u
        for g, w in zip(got, want):
            assert math.isclose(g[2], w[3], rel_tol=1e-9, abs_tol=1e-12)


def _skew(x):
    m = len(x)
    if m < 3:
        return None
    if x.min() == x.max():
        return 0.0
    d = x - x.mean()
    m2, m3 = (d ** 2).mean(), (d ** 3).mean()
    return math.sqrt(m * (m - 1)) / (m - 2) * m3 / m2 ** 1.5


def test_quality_and_distribution(spark, odd):
    folder, files = odd
    scan = defaultdict(dict)
    for r in U.upload_quality_scan(spark, folder).collect():
        scan[r.upload_id][(r.rule, r.column_name)] = r.value
    ins = defaultdict(dict)
    for r in U.upload_distribution_insights(spark, folder).collect():
        ins[r.upload_id][(r.rule, r.rank)] = (r.column_name, r.value)
    for u, (names, data, cols, _) in files.items():
        types = [B.infer_type(c) for c in cols]
        typed = [_typed(c, t) for c, t in zip(cols, types)]
        rows = list(zip(*typed)) if typed else []
        dups = len(rows) - len(set(rows))
        assert scan[u].get(("duplicates", None)) == (float(dups) if dups else None), u
        skews, rates = [], []
        for i, (t, vals) in enumerate(zip(types, typed)):
            if t not in ("bigint", "double"):
                continue
            x = np.array([float(v) for v in vals if v is not None])
            s = _skew(x) if len(x) else None
            if s is not None:
                skews.append((-abs(s), i, s))
            if len(x):
                q1, q3 = np.quantile(x, [0.25, 0.75])
                lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
                rates.append((-(((x < lo).sum() + (x > hi).sum()) / len(x)), i))
        want_skew = [(names[i], s) for _, i, s in sorted(skews)[:6] if abs(s) >= 1.0]
        got_skew = [ins[u][("skew", k)] for k in range(1, 7) if ("skew", k) in ins[u]]
        assert [g[0] for g in got_skew] == [w[0] for w in want_skew], u
        for g, w in zip(got_skew, want_skew):
            assert math.isclose(g[1], w[1], rel_tol=1e-6)
        want_out = [(names[i], -r) for r, i in sorted(rates)[:6] if -r >= 0.02]
        got_out = [ins[u][("outliers", k)] for k in range(1, 7) if ("outliers", k) in ins[u]]
        assert [(g[0], round(g[1], 12)) for g in got_out] == [(w[0], round(w[1], 12)) for w in want_out], u


def test_binned_driver(spark, odd):
    folder, files = odd
    got = defaultdict(list)
    for r in U.upload_binned_driver(spark, folder).orderBy("upload_id", "bin").collect():
        got[r.upload_id].append((r.feature, r.bin, r.n, r.mean_target))
    for u, (names, data, cols, _) in files.items():
        t = _target(names)
        want = []
        if t is not None:
            y = [_num(c) for c in cols[t]]
            if len({v for v in y if v is not None}) >= 2:
                best = None
                for f, cells in enumerate(cols):
                    ft = B.infer_type(cells)
                    if f == t or ft not in ("bigint", "double"):
                        continue
                    xs = _typed(cells, ft)
                    pairs = np.array([(float(xs[i]), y[i]) for i in range(len(y)) if xs[i] is not None and y[i] is not None])
                    if len(pairs) < 2 or pairs[:, 0].std() == 0 or pairs[:, 1].std() == 0:
                        continue
                    r = abs(float(np.corrcoef(pairs[:, 0], pairs[:, 1])[0, 1]))
                    if best is None or r > best[0]:
                        best = (r, f, pairs)
                if best is not None:
                    _, f, pairs = best
                    if len(pairs) >= 30 and len(set(pairs[:, 0])) >= 8:
                        edges = sorted(set(np.quantile(pairs[:, 0], [i / 8 for i in range(9)])))
                        b = np.maximum(np.searchsorted(np.array(edges), pairs[:, 0], side="left"), 1)
                        for k in sorted(set(b)):
                            sel = pairs[b == k]
                            want.append((names[f], int(k), len(sel), float(sel[:, 1].mean())))
        g = got.get(u, [])
        assert [(a, b_, n) for a, b_, n, _ in g] == [(a, b_, n) for a, b_, n, _ in want], u
        for x1, x2 in zip(g, want):
            assert math.isclose(x1[3], x2[3], rel_tol=1e-9, abs_tol=1e-12)
