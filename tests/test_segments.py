"""Monthly averages, outcome segments and report lines of uploads against plain Python."""

import re
from collections import Counter
from datetime import datetime
from statistics import fmean

import pytest

import brute_csv as B
from tablescope.plans import segments
from tablescope.plans.uploads import load
from test_upload_profiles import _target, _typed, odd

# Format names of the date columns, a pattern with the exact number of digits, and Python's format.
FORMATS = [
    ("yyyy-MM-dd", r"\d{4}-\d\d-\d\d", "%Y-%m-%d"), ("yyyy-MM-dd HH:mm:ss", r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S"),
    ("yyyy/M/d", r"\d{4}/\d\d?/\d\d?", "%Y/%m/%d"), ("M/d/yyyy", r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"), ("d/M/yyyy", r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y"),
    ("d.M.yyyy", r"\d\d?\.\d\d?\.\d{4}", "%d.%m.%Y"), ("MMM d, yyyy", r"[A-Za-z]{3} \d\d?, \d{4}", "%b %d, %Y"), ("d MMM yyyy", r"\d\d? [A-Za-z]{3} \d{4}", "%d %b %Y"),
]


def read(text, pattern, fmt):
    if text is not None and re.fullmatch(pattern, text.strip(" ")):
        try:
            return datetime.strptime(text.strip(" "), fmt).date().replace(day=1)
        except ValueError:
            return None


def first_date_column(columns, types):
    """Ordinal of the first date column and the month in every record."""
    texts = [i for i, t in enumerate(types) if t == "string"][:10]
    for i in texts:
        cells = _typed(columns[i], "string")
        by_format = [[read(c, p, f) for c in cells] for _, p, f in FORMATS]
        parsed = sum(any(m[k] for m in by_format) for k in range(len(cells)))
        if parsed >= 0.9 * sum(c is not None for c in cells):
            best = max(by_format, key=lambda m: sum(x is not None for x in m))
            return i, [next((m[k] for m in [best, *by_format] if m[k]), None) for k in range(len(cells))]
    return None, []


@pytest.fixture(scope="module")
def loaded(spark, odd):
    return load(spark, odd[0])


def test_monthly_trends(loaded, odd):
    want = {}
    for u, (names, _, columns, _) in odd[1].items():
        types = [B.infer_type(c) for c in columns]
        at, months = first_date_column(columns, types)
        for i, t in enumerate(types):
            if at is not None and t in ("bigint", "double"):
                values = _typed(columns[i], t)
                for m in {m for m in months if m}:
                    there = [v for v, x in zip(values, months) if x == m]
                    held = [v for v in there if v is not None]
                    want[u, m, i] = (names[at], names[i], len(there), len(held), pytest.approx(fmean(held)) if held else None)
    got = {(r.upload_id, r.month, r.ordinal): (r.date_column, r.column_name, r.n_records, r.n, r["mean"]) for r in segments.monthly_trends(loaded).collect()}
    assert want and got == want


def test_outcome_segments(loaded, odd):
    want = {}
    for u, (names, _, columns, _) in odd[1].items():
        types = [B.infer_type(c) for c in columns]
        at = _target(names)
        few = [2 <= len({v for v in _typed(c, t) if v is not None}) <= 10 for c, t in zip(columns, types)]
        if at is None or not few[at]:
            continue

        def texts(i):
            smallest = {}
            for c, v in zip(columns[i], _typed(columns[i], types[i])):
                if v is not None:
                    smallest[v] = min(smallest.get(v, c), c)
            return [None if v is None else smallest[v] for v in _typed(columns[i], types[i])]

        outcome = texts(at)
        for i, t in enumerate(types):
            if i != at and few[i] and t in ("string", "boolean"):
                both = [(s, o) for s, o in zip(texts(i), outcome) if s is not None and o is not None]
                size = Counter(s for s, _ in both)
                for (s, o), n in Counter(both).items():
                    want[u, i, s, o] = (names[at], names[i], n, pytest.approx(n / size[s]))
    got = {(r.upload_id, r.ordinal, r.segment, r.outcome): (r.target, r.column_name, r.n, r.share) for r in segments.outcome_segments(loaded).collect()}
    assert want and got == want
