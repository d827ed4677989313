"""Profile-request statuses against a plain Python evaluation of the rules."""

import os
from collections import defaultdict

import pyarrow.parquet as pq

import brute_csv as B
from tablescope.plans import requests as R

TARGETS = ["quality", "target", "label", "outcome", "y", "churn", "converted", "conversion"]


def test_batch_status(spark, sf001):
    reqs = pq.read_table(os.path.join(sf001, "profile_requests.parquet")).to_pylist()
    ups = pq.read_table(os.path.join(sf001, "uploads.parquet")).to_pylist()
    lines = pq.read_table(os.path.join(sf001, "upload_lines.parquet")).to_pylist()
    per = defaultdict(list)
    for r in lines:
        per[r["upload_id"]].append((r["line_no"], r["raw"]))
    parsed = {u: B.parse(v)[3] for u, v in per.items()}
    reg = {}
    for u in ups:
        reg.setdefault(u["upload_id"], u)
    latest = {}
    for r in reqs:
        if r["request_id"] not in latest or r["attempt"] > latest[r["request_id"]]["attempt"]:
            latest[r["request_id"]] = r
    got = {r.request_id: r for r in R.profile_request_batch(spark, sf001).collect()}
    assert set(got) == set(latest)
    for rid, r in latest.items():
        g = got[rid]
        u = reg.get(r["upload_id"])
        if u is None:
            assert g.status == "missing_upload"
            continue
        name = u["file_name"]
        bad = (u["byte_size"] is not None and u["byte_size"] > 52428800) or name == "" or not name.lower().endswith(".csv")
        if bad:
            assert g.status == "rejected"
            continue
        recs = parsed.get(r["upload_id"], [])
        if not recs:
            assert g.status == "empty"
            continue
        cap = r["max_rows"] if r["max_rows"] is not None else 200000
        names = B.names(recs[0][0])
        if r["target_name"] is None:
            t = next((max(i for i, n in enumerate(names) if n.lower() == w) for w in TARGETS
                      if any(n.lower() == w for n in names)), None)
        else:
            hits = [i for i, n in enumerate(names) if n.strip(" ").lower() == r["target_name"].strip(" ").lower()]
            t = hits[-1] if hits else None
        assert (g.status, g.cap, g.n_rows, g.n_cols) == ("done", cap, min(len(recs) - 1, cap), len(names)), rid
        assert g.target == (names[t] if t is not None else None), rid


def test_chart_tables_of_served_requests(spark, sf0001, tmpdir_run):
    """Every listed chart but that of a text outcome has its numbers, and they add up."""
    out = os.path.join(tmpdir_run, "batch")
    charts = R.request_charts(spark, sf0001, out).collect()
    data = defaultdict(list)
    for r in R.request_chart_data(spark, sf0001, out).collect():
        data[r.request_id, r.chart].append(r)
    listed = {(c.request_id, c.chart): c for c in charts}
    assert len(listed) == len(charts) and set(data) <= set(listed)
    for key, c in listed.items():
        rows = data[key]
        assert rows or (c.chart, c.kind) == ("target", "histogram"), key
        if c.kind == "classes":
            assert abs(sum(r.value for r in rows) - 1) < 1e-9
        if c.chart == "heatmap":
            cells = {(r.x, r.y): (r.n, r.value) for r in rows}
            assert all(cells[y, x] == v for (x, y), v in cells.items())
        if c.chart == "binned":
            assert {r.x for r in rows} == {c.feature}
