"""Frequent values as text and approximate results, against pandas computations."""

import os
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq

from tablescope.plans import profiles as P


def _text(v, kind):
    if kind == "f":
        v = float(v) + 0.0
        r = repr(v)
        if "e" in r:
            from decimal import Decimal

            r = format(Decimal(r), "f")
            r = r if "." in r else r + ".0"
        return r
    if kind == "M":
        s = pd.Timestamp(v).tz_convert("UTC") if pd.Timestamp(v).tzinfo else pd.Timestamp(v)
        base = s.strftime("%Y-%m-%d %H:%M:%S")
        return base + (f".{s.microsecond:06d}" if s.microsecond else "")
    if kind in "iu":
        return str(int(v))
    return v


def test_top_values_match_pandas(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "subscriber_extract.parquet"))
    df = table.to_pandas()
    want = {}
    for field in table.schema:
        c = field.name
        t = str(field.type)
        kind = "i" if t.startswith("int") else "f" if t in ("double", "float") else "M" if t.startswith("timestamp") else "O"
        s = df[c].dropna()
        texts = s.map(lambda v: _text(v, kind))
        counts = texts.value_counts()
        rows = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-32-be")))[:5]
        want[c] = [(t, n) for t, n in rows]
    got = {}
    for r in P.top_values_of(spark, sf001).orderBy("column_name", "rank").collect():
        got.setdefault(r.column_name, []).append((r.value, r.n))
    assert {k: v for k, v in want.items() if v} == got


def test_approx_quantiles_within_rank(spark, sf001):
    df = pq.read_table(os.path.join(sf001, "wine_samples.parquet")).to_pandas()
    got = {r.column_name: r for r in P.approx_numeric_quantiles_of(spark, sf001).collect()}
    for c, row in got.items():
        x = sorted(float(v) for v in df[c].dropna() if v == v)
        m = len(x)
        for p, name in [(0.05, "p05"), (0.25, "q1"), (0.5, "median"), (0.75, "q3"), (0.95, "p95")]:
            v = getattr(row, name)
            lo = next(i for i, y in enumerate(x) if y == v)
            hi = max(i for i, y in enumerate(x) if y == v)
            target = (m - 1) * p
            assert lo - 0.01 * m <= target <= hi + 0.01 * m, (c, name)
        assert row.p05 <= row.q1 <= row.median <= row.q3 <= row.p95


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = {r.column_name: r.n_distinct for r in P.column_profile_of(spark, sf001).collect()}
    for r in P.approx_column_profile_of(spark, sf001).collect():
        e = exact[r.column_name]
        if e <= 1:
            assert r.n_distinct_approx == e
        else:
            assert abs(r.n_distinct_approx - e) <= 0.05 * e, r.column_name


def _py_parses(v):
    """Formats a value parses under, by Python's own calendar check."""
    import datetime as dt
    import re

    months = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
    v = v.strip(" ")
    pats = [
        ("yyyy-MM-dd", r"(\d{4})-(\d{2})-(\d{2})", "ymd"),
        ("yyyy-MM-dd HH:mm:ss", r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})", "ymdHMS"),
        ("yyyy/M/d", r"(\d{4})/(\d{1,2})/(\d{1,2})", "ymd"),
        ("M/d/yyyy", r"(\d{1,2})/(\d{1,2})/(\d{4})", "mdy"),
        ("d/M/yyyy", r"(\d{1,2})/(\d{1,2})/(\d{4})", "dmy"),
        ("d.M.yyyy", r"(\d{1,2})\.(\d{1,2})\.(\d{4})", "dmy"),
        ("MMM d, yyyy", r"([A-Za-z]{3}) (\d{1,2}), (\d{4})", "bdy"),
        ("d MMM yyyy", r"(\d{1,2}) ([A-Za-z]{3}) (\d{4})", "dby"),
    ]
    hits = []
    for name, pat, order in pats:
        m = re.fullmatch(pat, v)
        if not m:
            continue
        parts = dict(zip(order, m.groups()))
        try:
            month = months.index(parts["b"].lower()) + 1 if "b" in parts else int(parts["m"])
            dt.datetime(int(parts["y"]), month, int(parts["d"]), int(parts.get("H", 0)), int(parts.get("M", 0)),
                        int(parts.get("S", 0)))
            hits.append(name)
        except ValueError:
            pass
    return hits


def test_date_columns_match_python(spark, sf001):
    from tablescope.plans import profiles as P

    for table in ("subscriber_extract", "wine_samples"):
        t = pq.read_table(os.path.join(sf001, table + ".parquet"))
        df = t.to_pandas()
        text_cols = [f.name for f in t.schema if str(f.type) == "string" and df[f.name].notna().any()][:10]
        got = {r.column_name: r for r in P.datetime_columns_of(spark, sf001, table).collect()}
        for c in text_cols:
            vals = [v for v in df[c] if v is not None]
            per = [_py_parses(v) for v in vals]
            rate = sum(bool(h) for h in per) / len(vals)
            counts = Counter(h for hs in per for h in hs)
            order = ["yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "yyyy/M/d", "M/d/yyyy", "d/M/yyyy", "d.M.yyyy",
                     "MMM d, yyyy", "d MMM yyyy"]
            best = max(order, key=lambda f: (counts[f], -order.index(f))) if counts else None
            assert abs(got[c].parse_rate - rate) < 1e-12 and got[c].format == best, (table, c)
            assert got[c].is_date == (rate >= 0.9)


def test_column_histograms_match_numpy(spark, sf001):
    import numpy as np

    df = pq.read_table(os.path.join(sf001, "wine_samples.parquet")).to_pandas()
    got = {}
    for r in P.column_histograms_of(spark, sf001).collect():
        got.setdefault(r.column_name, {})[r.bin] = r.n
    assert len(got) == 15
    for c, bins_ in got.items():
        x = np.array([float(v) for v in df[c] if v is not None and v == v])
        counts, _ = np.histogram(x, bins=20)
        assert [bins_[b] for b in range(1, 21)] == list(counts), c
