"""Data-quality rules: identifier-like, constant, high-missing and date-like
columns, duplicate rows and impossible negative values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions import dates as D
from tablescope.functions import values as V
from tablescope.operators.columns import column_fill, column_profile, column_variety, counted_numbers, frequencies_of
from tablescope.operators.dataset import Dataset
from tablescope.options import DEFAULT, ProfileOptions


def id_columns(ds: Dataset, options: ProfileOptions = DEFAULT) -> DataFrame:
    """Columns where nearly every row has its own value (any type)."""
    p = column_profile(ds).filter(F.col("n_rows") > 0)
    ratio = F.col("n_distinct") / F.col("n_rows")
    return p.filter((F.col("null_frac") <= options.id_max_null_frac) & (ratio >= options.id_ratio)).select(
        *ds.keys, "column_name", ratio.alias("unique_ratio")
    )


def constant_columns(ds: Dataset) -> DataFrame:
    """Columns with at most one distinct non-missing value (all-null included)."""
    return column_variety(ds).filter(F.col("n_values") <= 1).select(*ds.keys, "column_name", F.col("n_values").alias("n_distinct"))


def high_missing_columns(ds: Dataset, options: ProfileOptions = DEFAULT) -> DataFrame:
    """Columns with null_frac >= threshold, ranked worst first (ties by ordinal)."""
    p = column_fill(ds).filter((F.col("n_rows") > 0) & (F.col("null_frac") >= options.missing_threshold))
    w = Window.partitionBy(*ds.by).orderBy(F.col("null_frac").desc(), "ordinal")
    return p.select(
        *ds.keys, "column_name", "null_frac", F.row_number().over(w).cast("int").alias("rank")
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """n_duplicates = rows - distinct rows over all columns (NULL = NULL, NaN = NaN)."""
    fields = df.schema.fields
    rows = df.toDF(*[f"c{i}" for i in range(len(fields))])
    exact = [
        F.col(f"c{i}").cast("string") if isinstance(f.dataType, T.DecimalType) else V.distinct_key(F.col(f"c{i}"), f.dataType)
        for i, f in enumerate(fields)
    ]
    digests = rows.select(V.row_digest(F.array(*exact) if exact else F.array().cast("array<string>")).alias("row"))
    return repeats(digests, []).select("n_duplicates")


def repeats(digests: DataFrame, by: list[str]) -> DataFrame:
    """by, n_duplicates: rows less distinct ones, from the digest ``row`` of each."""
    g = digests.groupBy(*by, "row").agg(F.count(F.lit(1)).alias("n"))
    return g.groupBy(*by).agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("n_duplicates"))


def negative_values(ds: Dataset, options: ProfileOptions = DEFAULT) -> DataFrame:
    """Numeric columns whose lower-cased name hints at a non-negative quantity,
    with the count of values below zero (only those above 0 are returned)."""
    return ds.memo("negative_values", lambda: _negative_values(ds, options))


def _negative_values(ds: Dataset, options: ProfileOptions) -> DataFrame:
    hint = None
    for h in options.non_negative_hints:
        c = F.lower(F.col("column_name")).contains(h)
        hint = c if hint is None else (hint | c)
    checked = ds.numeric_columns.filter(hint)
    values = counted_numbers(ds)
    values = ds.numeric_cells().withColumn("n", F.lit(1)) if values is None else values
    counts = (
        values
        .join(ds.small(checked.select(*ds.keys)), ds.keys, "left_semi")
        .groupBy(*ds.keys)
        .agg(F.sum(F.when(F.col("x") < 0, F.col("n")).otherwise(0)).cast("bigint").alias("n_negative"))
    )
    return checked.join(counts, ds.keys).filter(F.col("n_negative") > 0).select(*ds.keys, "column_name", "n_negative")


def datetime_columns(ds: Dataset, options: ProfileOptions = DEFAULT, typed_dates: bool = True) -> DataFrame:
    return ds.memo(f"datetime_columns_{typed_dates}", lambda: _datetime_columns(ds, options, typed_dates))


def _datetime_columns(ds: Dataset, options: ProfileOptions, typed_dates: bool) -> DataFrame:
    """by, ordinal, column_name, format, parse_rate, is_date.

    Candidates are the first ``date_candidates`` text columns that hold a
    value, plus (when ``typed_dates``) every date or timestamp column.  The
    formats are tested on each distinct value once, weighted by its count.
    """
    prof = column_fill(ds)
    w = Window.partitionBy(*ds.by).orderBy("ordinal")
    text = prof.filter((F.col("dtype") == "string") & (F.col("non_null") > 0))
    text = text.withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= options.date_candidates)
    freq = frequencies_of(ds, text)
    ok = [D.parses(F.col("key"), i) for i in range(len(D.DATE_FORMATS))]
    any_ok = ok[0]
    for o in ok[1:]:
        any_ok = any_ok | o
    n = F.col("n")
    agg = freq.groupBy(*ds.keys).agg(
        F.sum(n).alias("total"),
        F.sum(F.when(any_ok, n).otherwise(0)).alias("parsed"),
        *[F.sum(F.when(o, n).otherwise(0)).alias(f"f{i}") for i, o in enumerate(ok)],
    )
    # Best format: most parsed values, ties by list order.
    best = F.lit(None).cast("string")
    for i in reversed(range(len(ok))):
        c = F.col(f"f{i}")
        better = c >= F.greatest(*[F.col(f"f{j}") for j in range(len(ok))])
        best = F.when(better & (c > 0), F.lit(D.FORMAT_NAMES[i])).otherwise(best)
    rate = F.col("parsed") / F.col("total")
    text_rows = text.join(agg, ds.keys, "left").select(
        *ds.keys, "column_name", best.alias("format"), rate.alias("parse_rate"),
        (rate >= options.date_rate).alias("is_date"),
    )
    if not typed_dates:
        return text_rows
    typed = prof.filter(F.col("dtype").isin("date", "timestamp")).select(
        *ds.keys, "column_name", F.lit(None).cast("string").alias("format"),
        F.lit(None).cast("double").alias("parse_rate"), F.lit(True).alias("is_date"),
    )
    return text_rows.unionByName(typed)
