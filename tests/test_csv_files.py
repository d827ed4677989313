"""CSV files on disk: dialects, encodings, quoted fields, header names, the
command-line report job, and a missing path."""

import os

import pytest
from pyspark.sql import functions as F

import tablescope
from tablescope.plans import jobs
from tablescope.sources import uploads as U
from tablescope.sources.csv_files import read_csv_lines

# Made-up rows for the test: a quoted delimiter, a doubled quote, a quoted line feed.
ROWS = [["id", "name", "note"], ["1", "Ann", "plain"], ["2", "Bo, Jr", 'says "hi"'], ["3", "Cy", "two\nlines"],
        ["4", "a,b;c|d\te", "ok"]]


def _write(path, rows, delim, quote='"', enc="utf-8", eol="\n"):
    def cell(v):
        if delim in v or quote in v or "\n" in v:
            return quote + v.replace(quote, quote * 2) + quote
        return v

    text = eol.join(delim.join(cell(v) for v in r) for r in rows) + eol
    with open(path, "wb") as f:
        f.write(text.encode(enc))


def _fields_by_file(spark, paths):
    lines, files = read_csv_lines(spark, paths)
    parsed = U.parse_uploads(lines)
    names = {r.upload_id: r.file_name for r in files.collect()}
    out = {}
    for r in parsed.records.orderBy("upload_id", "record_no").collect():
        out.setdefault(names[r.upload_id], []).append(list(r.fields))
    enc = {names[r.upload_id]: r.encoding for r in parsed.encodings.collect()}
    dia = {names[r.upload_id]: (r.delimiter, r.quote) for r in parsed.dialects.collect()}
    return out, enc, dia


def test_same_rows_in_every_dialect(spark, tmpdir_run):
    paths = []
    for name, d, q, eol in [("c.csv", ",", '"', "\n"), ("s.csv", ";", '"', "\r\n"), ("t.csv", "\t", "'", "\n"),
                            ("p.csv", "|", '"', "\n")]:
        p = os.path.join(tmpdir_run, name)
        _write(p, ROWS, d, q, eol=eol)
        paths.append(p)
    got, enc, dia = _fields_by_file(spark, paths)
    assert dia == {"c.csv": (",", '"'), "s.csv": (";", '"'), "t.csv": ("\t", "'"), "p.csv": ("|", '"')}
    for name in got:
        assert got[name] == ROWS, name
        assert enc[name] == "utf-8"


def test_latin1_and_bad_last_byte(spark, tmpdir_run):
    # made-up files for the test: one in Latin-1, one UTF-8 file with a deliberately invalid last byte
    a = os.path.join(tmpdir_run, "a.csv")
    with open(a, "wb") as f:
        f.write("a;b\n1;café\n".encode("latin-1"))
    b = os.path.join(tmpdir_run, "b.csv")
    with open(b, "wb") as f:
        f.write("x,y\n1,é\n2,z\xff".encode("utf-8").replace(b"\xc3\xbf", b"\xff"))
    got, enc, dia = _fields_by_file(spark, [a, b])
    assert enc == {"a.csv": "latin-1", "b.csv": "latin-1"}
    assert got["a.csv"][1] == ["1", "café"]


def test_single_column_and_header_names(spark, tmpdir_run):
    one = os.path.join(tmpdir_run, "one.csv")
    with open(one, "w") as f:
        f.write("value\n1\n2\n")
    dup = os.path.join(tmpdir_run, "dup.csv")
    with open(dup, "w") as f:
        f.write("q,q,\n1,2,3\n")
    lines, files = read_csv_lines(spark, [one, dup])
    parsed = U.parse_uploads(lines)
    dia = {r.delimiter for r in parsed.dialects.collect()}
    assert dia == {","}
    names = sorted(tuple(r.names) for r in parsed.headers.collect())
    assert names == [("q", "q.1", "Unnamed: 2"), ("value",)]


def test_missing_path(spark, tmpdir_run):
    with pytest.raises(FileNotFoundError):
        read_csv_lines(spark, os.path.join(tmpdir_run, "nope.csv"))


def test_report_job_and_api(spark, tmpdir_run):
    p = os.path.join(tmpdir_run, "wine.csv")
    rows = [["alcohol", "ph", "quality"]] + [[str(9 + i % 7), str(3 + (i % 5) / 10), str(3 + i % 6)] for i in range(60)]
    _write(p, rows, ";")
    out = os.path.join(tmpdir_run, "out")
    lines = jobs.profile_csv_files(spark, [p], out, as_of="2026-01-02")
    text = [r.value for r in spark.read.text(os.path.join(out, "text")).collect()]
    assert text[0] == "Table:" and "Name: wine.csv; Date: 2026-01-02" in text[1]
    assert lines.count() == len(text)
    charts = spark.read.text(os.path.join(out, "charts")).collect()
    assert len(charts) == 1 and charts[0].value.startswith("[")
    df = spark.createDataFrame([(float(i), i % 3) for i in range(40)], "x double, quality int")
    rep = tablescope.report(df, "t", as_of="2026-01-02").orderBy("line_no").collect()
    assert rep[0].line == "Table:" and rep[1].line.startswith("- Name: t; Date: 2026-01-02")
    assert tablescope.charts(df, "t").filter(F.col("chart") == "target").count() == 1


def test_report_jobs_write_the_table_behind_each_chart(spark, sf0001, tmpdir_run):
    p = os.path.join(tmpdir_run, "wine.csv")
    _write(p, [["alcohol", "ph", "quality"]] + [[str(9 + i % 7), str(3 + (i % 5) / 10), str(3 + i % 6)] for i in range(60)], ",")
    one, all_uploads = os.path.join(tmpdir_run, "one"), os.path.join(tmpdir_run, "all")
    jobs.profile_csv_files(spark, [p], one)
    jobs.profile_report_job(spark, sf0001, all_uploads)
    for out in (one, all_uploads):
        listed, drawn = ({tuple(r) for r in spark.read.parquet(os.path.join(out, name)).select("upload_id", "chart").distinct().collect()}
                         for name in ("chart_list", "chart_data"))
        assert listed and listed == drawn


def test_command_line(spark, tmpdir_run):
    p = os.path.join(tmpdir_run, "in.csv")
    _write(p, ROWS, ",")
    out = os.path.join(tmpdir_run, "cli")
    assert jobs.main(["--input", p, "--output", out, "--max-rows", "2"]) == 0
    text = [r.value for r in spark.read.text(os.path.join(out, "text")).collect()]
    assert text[0] == "Table:" and "Shape: 2 rows x 3 columns" in text[1]
