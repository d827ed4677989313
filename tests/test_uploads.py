"""The distributed upload parser against a character-by-character reader."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import brute_csv as B
from tablescope.plans import uploads as U
from tablescope.sources.uploads import parse_uploads


@pytest.fixture(scope="module")
def odd_dir():
    from conftest import data_dir

    return os.path.join(data_dir(), "odd")


@pytest.fixture(scope="module")
def expected(spark, odd_dir):
    rows = spark.read.parquet(os.path.join(odd_dir, "upload_lines.parquet")).collect()
    per = defaultdict(list)
    for r in rows:
        per[r.upload_id].append((r.line_no, r.raw))
    return {u: B.parse(v) for u, v in per.items()}


@pytest.fixture(scope="module")
def loaded(spark, odd_dir):
    return U.load(spark, odd_dir)


def test_encoding_and_dialect(loaded, expected):
    enc = {r.upload_id: r.encoding for r in loaded.parsed.encodings.collect()}
    dia = {r.upload_id: (r.delimiter, r.quote) for r in loaded.parsed.dialects.collect()}
    for u, (e, d, q, _) in expected.items():
        assert enc[u] == e, u
        assert dia[u] == (d, q), u


def test_records_and_cells(loaded, expected):
    got = defaultdict(dict)
    for r in loaded.parsed.records.collect():
        got[r.upload_id][r.record_no] = (list(r.fields), r.first_line_no)
    for u, (_, _, _, recs) in expected.items():
        want = {i: (f, ln) for i, (f, ln) in enumerate(recs)}
        assert got.get(u, {}) == want, u


def test_header_names_and_types(loaded, expected):
    hdr = {r.upload_id: list(r.names) for r in loaded.parsed.headers.collect()}
    types = defaultdict(dict)
    for r in loaded.types.collect():
        types[r.upload_id][r.ordinal] = r.inferred_type
    for u, (_, _, _, recs) in expected.items():
        if not recs:
            assert u not in hdr
            continue
        names = B.names(recs[0][0])
        assert hdr[u] == names, u
        for i in range(len(names)):
            col = [f[i] if i < len(f) else None for f, _ in recs[1:]]
            assert types[u][i] == B.infer_type(col), (u, i)


def test_scan_row_count(loaded, expected):
    n = {r.upload_id: r.c for r in loaded.cells.groupBy("upload_id").agg(F.count("*").alias("c")).collect()}
    for u, (_, _, _, recs) in expected.items():
        if recs:
            assert n.get(u, 0) == (len(recs) - 1) * len(recs[0][0]), u


def test_delimiter_beside_quoted_fields(spark):
    files = {
        1: ['id;"price, EUR";name', '7;"1,7";"x"', '8;"2,5";"y, z"'],
        2: ["a|'b|c'|d", "1|'x'|2", "3|'it's'|4\r"],
        3: ['a,"b;c;d"', '1,"2;3;4"', 'say "x;y;z",5'],
        4: ['"a""\t;"\t"b"', '""\t"c;"'],
    }
    rows = [(u, n, line.encode()) for u, lines in files.items() for n, line in enumerate(lines)]
    parsed = parse_uploads(spark.createDataFrame(rows + rows[:3], "upload_id long, line_no long, raw binary"))
    got = {r.upload_id: (r.delimiter, r.quote) for r in parsed.dialects.collect()}
    assert got == {u: B.sniff("\n".join(lines) + "\n") for u, lines in files.items()}
    assert got[1] == (";", '"') and got[2] == ("|", "'")
    assert [r.n_cols for r in parsed.headers.orderBy("upload_id").collect()] == [3, 3, 2, 2]
    assert "records" not in vars(parsed)  # neither of them splits the other records
