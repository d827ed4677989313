"""Archives give back what was written, and tell damage."""

import tempfile

import pytest

from tablescope.llm import warc


def test_round_trip(spark):
    # Made-up pages, one of which quotes an archive.
    quoted = "<pre>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n</pre>"
    pages = [(1, "http://a/", "x" * 5000), (2, "http://b/WARC/1.1", quoted * 30), (3, None, None), (4, "a\nb", ""), (5, "u", "é" * 700),
             (6, "u", "é" * 700), (7, "u", "é" * 700), (None, "n", "no key"), (9, "w", "short"), (10, "w", "short"), (11, "r", "z" * 3000), (11, "r", "z" * 3000)]
    path = tempfile.mkdtemp(prefix="warc-") + "/archive"
    frame = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, digest int").repartition(3)
    warc.write_archives(frame, path, segment=700)
    got = warc.read_archives(spark, path).collect()
    want = [(i, h or "") for i, _, h in pages]
    assert sorted((r.page_id or 0, r.payload.decode()) for r in got if r.record_type == "response") == sorted(
        (i or 0, h) for i, h in want if i not in (5, 6))
    by_id = {r.record_id: r.page_id for r in got}
    assert sorted((r.page_id, by_id[r.refers_to]) for r in got if r.record_type == "revisit") == [(5, 7), (6, 7)]


def test_damage_is_an_error():
    assert warc.dechunked(b"3;x=y\r\nabc\r\n0\r\nTrailer: 1\r\n\r\n") == b"abc"
    with pytest.raises(ValueError):
        warc.dechunked(b"2\r\nabc\r\n0\r\n\r\n")
    with pytest.raises(ValueError):
        list(warc._parsed(iter([b"1\r\nContent-Length: 9\r\n\r\nabc"])))


def test_empty_table(spark):
    path = tempfile.mkdtemp(prefix="warc-") + "/archive"
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0
