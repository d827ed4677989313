"""Reports as written, in a folder each and packed."""

import json
import os

from tablescope.sinks.report import write_reports

LINES = [(k, n, f"line {n} of {k}, café") for k in range(30) for n in range(1, 13)]
CHARTS = [(k, p, "target", "classes", None, f"chart {p}") for k in range(0, 30, 2) for p in (2, 1)]


def written(folder, suffix):
    return [os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.startswith("part-") and f.endswith(suffix)]


def test_packed_reports_hold_the_same_as_folders(spark, tmpdir_run):
    lines = spark.createDataFrame(LINES, "id long, line_no int, line string").repartition(6)
    charts = spark.createDataFrame(CHARTS, "id long, position int, chart string, kind string, feature string, title string")
    for packed in (False, True):
        write_reports(lines, charts, "id", os.path.join(tmpdir_run, str(packed)), packed=packed)
    texts, lists = ({}, {})
    for found, part in ((texts, "text"), (lists, "charts")):
        for path in written(os.path.join(tmpdir_run, "False", part), ".txt"):
            found[int(path.split("id=")[1].split("/")[0])] = open(path, encoding="utf-8").read().rstrip("\n")
    files = written(os.path.join(tmpdir_run, "True", "documents"), ".json")
    documents = [json.loads(line) for path in files for line in open(path, encoding="utf-8")]
    assert len(files) <= 8 and len(documents) == 30
    assert {d["id"]: d["text"] for d in documents} == texts == {k: "\n".join(t for i, _, t in LINES if i == k) for k in range(30)}
    assert {d["id"]: d["charts"] for d in documents} == {k: json.loads(v) for k, v in lists.items()}
    assert [c["title"] for c in documents[0]["charts"]] in (["chart 1", "chart 2"], [])
