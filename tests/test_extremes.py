"""Uploads and numbers at the far end of what occurs."""

from fractions import Fraction

from pyspark.sql import functions as F

from tablescope.functions import values as V
from tablescope.operators import correlate
from tablescope.operators.dataset import from_table
from tablescope.sources import uploads as U


def records(spark, *files):
    rows = [(i, n, line.encode()) for i, text in enumerate(files) for n, line in enumerate(text.split("\n"))]
    parsed = U.parse_uploads(spark.createDataFrame(rows, "upload_id long, line_no long, raw binary"))
    return {(r.upload_id, r.record_no): r.fields for r in parsed.records.collect()}


def test_long_fields_and_wide_files(spark):
    long = "x, ''y" * 8000
    wide = 10_000
    got = records(spark, f'a,b\n"{long}",2', ",".join(f"c{i}" for i in range(wide)) + "\n" + ",".join(map(str, range(wide))))
    assert got[0, 1] == [long, "2"]
    assert got[1, 1] == [str(i) for i in range(wide)]


def test_a_line_feed_makes_text_of_a_number(spark):
    row = spark.createDataFrame([("5\n",)], "x string").select(
        F.col("x").rlike(V.INTEGER_PATTERN).alias("i"), F.col("x").rlike(V.NUMBER_PATTERN).alias("n"), V.coerce_number(F.col("x")).alias("c")).first()
    assert (row.i, row.n, row.c) == (False, False, None)


def test_correlation_of_nineteen_digit_numbers(spark):
    rows = [(4_000_000_000_000_000_000 + i * i % 97, float(i % 13)) for i in range(300)]
    got = correlate.correlation_matrix(from_table(spark.createDataFrame(rows, "id long, x double"))).first().r
    mean = [Fraction(sum(Fraction(v) for v in c), len(rows)) for c in zip(*rows)]
    d = [(Fraction(a) - mean[0], Fraction(b) - mean[1]) for a, b in rows]
    exact = float(sum(a * b for a, b in d)) / (float(sum(a * a for a, _ in d)) * float(sum(b * b for _, b in d))) ** 0.5
    assert abs(got - exact) < 1e-9
