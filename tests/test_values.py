"""Value expressions: number text, number recognition, dates, header names."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablescope.functions import dates as D
from tablescope.functions import values as V
from tablescope.sources.uploads import resolve_names


def _plain(x: float) -> str:
    """Shortest round-trip text without exponent (Python's repr, expanded)."""
    if x == 0:
        return "0.0"
    r = repr(x)
    if "e" not in r and "inf" not in r:
        return r
    from decimal import Decimal

    s = format(Decimal(r), "f")
    return s if "." in s else s + ".0"


EDGE = [0.0, -0.0, 1.0, -1.5, 0.1, 0.1 + 0.2, 2e23, 1e-5, 5e-324, 1.7976931348623157e308, 123456789.123,
        1e7, 1e16, 12345678901234567890.0, 9007199254740993.0, 0.001, 3.3e18, -2.5e-7]


def test_double_text_edges(spark):
    df = spark.createDataFrame([(x,) for x in EDGE], "x double")
    got = [r[0] for r in df.select(V.double_text(F.col("x"))).collect()]
    assert got == [_plain(x) for x in EDGE]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=40))
def test_double_text_round_trips(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(V.double_text(F.col("x"))).collect()]
    assert got == [_plain(x) for x in xs]


def test_coerce_number(spark):
    cases = {"1": 1.0, " 2.5 ": 2.5, "-0": 0.0, ".5": 0.5, "1e3": 1000.0, "+7": 7.0, "1.": 1.0,
             "1d": None, "inf": None, "-": None, "NA": None, "0x10": None, "1,000": None, "": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r[0]: r[1] for r in df.select("s", V.coerce_number(F.col("s"))).collect()}
    for k, v in cases.items():
        assert got[k] == v, k


def test_date_formats(spark):
    # made-up date texts covering each format and invalid calendar dates
    cases = {
        "2024-01-05": "yyyy-MM-dd", "2024-02-30": None, " 2024-01-05 ": "yyyy-MM-dd",
        "2024-01-05 13:04:59": "yyyy-MM-dd HH:mm:ss", "2024-01-05 25:00:00": None,
        "2024/1/5": "yyyy/M/d", "1/31/2024": "M/d/yyyy", "31/1/2024": "d/M/yyyy", "5.1.2024": "d.M.yyyy",
        "Jan 5, 2024": "MMM d, yyyy", "5 FEB 2024": "d MMM yyyy", "0000-00-00": None, "unknown": None, "2024": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    exprs = [D.parses(F.col("s"), i).alias(f"f{i}") for i in range(len(D.DATE_FORMATS))]
    for r in df.select("s", *exprs).collect():
        hits = [D.FORMAT_NAMES[i] for i in range(len(D.DATE_FORMATS)) if r[f"f{i}"]]
        want = cases[r["s"]]
        if want is None:
            assert hits == [], r["s"]
        else:
            assert want in hits, (r["s"], hits)


def test_resolve_names(spark):
    df = spark.createDataFrame([(["q", "q", ""],), (["a", "a.1", "a", "A"],), (["x", "x", "x"],)], "h array<string>")
    got = [r[0] for r in df.select(resolve_names(F.col("h"))).collect()]
    assert got == [["q", "q.1", "Unnamed: 2"], ["a", "a.1", "a.2", "A"], ["x", "x.1", "x.2"]]


def test_timestamp_text(spark):
    import datetime as dt

    rows = [(dt.datetime(2026, 1, 2, 3, 4, 5),), (dt.datetime(2026, 1, 2, 3, 4, 5, 120000),)]
    df = spark.createDataFrame(rows, "t timestamp")
    got = [r[0] for r in df.select(V.timestamp_text(F.col("t"))).collect()]
    assert got == ["2026-01-02 03:04:05", "2026-01-02 03:04:05.120000"]
    assert not math.isnan(0.0)
