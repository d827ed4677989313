"""Column profile, distinct counts, frequent values and table shape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions import values as V
from tablescope.operators.dataset import Dataset
from tablescope.options import DEFAULT, ProfileOptions


def how_many(values: DataFrame) -> Column:
    """The number of values that some rows stand for: ``n`` each where they were counted, else one."""
    return F.sum("n") if "n" in values.columns else F.count(F.lit(1))


def frequencies(ds: Dataset) -> DataFrame:
    """by, ordinal, key, n: how often each distinct non-missing value occurs.

    The one wide shuffle of a profile; map-side partial counts shrink it to
    one row per distinct value and partition before it moves.
    """
    if "typed_long" in ds.extras:
        return ds.memo("frequencies", lambda: _typed_frequencies(ds).select(*ds.keys, "key", "n"), write=False)
    return ds.memo(
        "frequencies",
        lambda: _counted(ds, ds.cells),
    )


def _typed_frequencies(ds: Dataset) -> DataFrame:
    """As frequencies, with the value itself as ``whole`` or ``number``; its text is made once per distinct value."""
    value = ["whole", "number", "text"]

    def build():
        values = ds.extras["typed_long"]()
        return values.groupBy(*ds.keys, *value).agg(how_many(values).alias("n")).select(
            *ds.keys, V.typed_key_text().alias("key"), "whole", "number", "n")

    return ds.memo("typed_frequencies", build)


def counted_numbers(ds: Dataset) -> DataFrame | None:
    """by, ordinal, x, xl, n: the distinct values of numeric columns and how often each
    occurs.  They are there for uploaded files, and for a single DataFrame whose values
    have been counted already; else None."""
    if "texts" in ds.extras:
        x = F.coalesce("number", F.col("whole").cast("double"))
        return _typed_frequencies(ds).filter(x.isNotNull()).select(*ds.keys, x.alias("x"), F.col("whole").alias("xl"), "n")
    if "frequencies" not in ds.extras or "typed_long" not in ds.extras or ds.static is None:
        return None
    numeric = [i for i, _, _, is_numeric in ds.static if is_numeric]
    return _typed_frequencies(ds).filter(F.col("ordinal").isin(numeric)).select(
        *ds.keys, F.coalesce("number", F.col("whole").cast("double")).alias("x"), F.col("whole").alias("xl"), "n")


def frequencies_of(ds: Dataset, ordinals: DataFrame) -> DataFrame:
    """As frequencies, for the columns in ``ordinals`` (by, ordinal) only: taken
    from the counts of all columns where those exist, else counted alone."""
    if "frequencies" in ds.extras:
        return frequencies(ds).join(ds.small(ordinals.select(*ds.keys)), ds.keys, "left_semi")
    return _counted(ds, ds.cells_of(ordinals))


def target_frequencies(ds: Dataset, targets: DataFrame) -> DataFrame:
    """As frequencies, for the outcome columns only."""
    if "frequencies" in ds.extras:
        return frequencies(ds)
    return ds.memo("target_frequencies", lambda: _counted(ds, ds.target_cells(targets)))


def _counted(ds: Dataset, cells: DataFrame) -> DataFrame:
    return cells.filter(F.col("key").isNotNull()).groupBy(*ds.keys, "key").agg(how_many(cells).alias("n"))


def column_fill(ds: Dataset) -> DataFrame:
    """by, ordinal, column_name, dtype, n_rows, non_null, null_frac: how full each
    column is.  Where its missing cells were counted to type it, no cell is read."""
    if "column_profile" in ds.extras:
        return column_profile(ds)
    if "filled" not in ds.extras:
        return column_variety(ds)

    def build():
        non_null = F.col("n_rows") - F.col("n_missing")
        return ds.columns.join(ds.rows, ds.by).join(ds.extras["filled"], ds.keys).select(
            *ds.keys, "column_name", "dtype", "n_rows", non_null.alias("non_null"),
            F.when(F.col("n_rows") > 0, F.col("n_missing") / F.col("n_rows")).otherwise(0.0).alias("null_frac"))

    return ds.memo("column_fill", build)


def column_variety(ds: Dataset) -> DataFrame:
    """As column_fill, with ``n_values``: a column's number of distinct values up to
    1, and 2 for more.  One aggregate that moves no values, or the column profile."""
    if "column_profile" in ds.extras or "filled" in ds.extras:
        return column_profile(ds).withColumn("n_values", F.least("n_distinct", F.lit(2)).cast("bigint"))

    def build():
        k = F.col("key")
        agg = ds.cells.groupBy(*ds.keys).agg(F.count(k).alias("non_null"), F.min(k).alias("_lo"), F.max(k).alias("_hi"))
        non_null = F.coalesce("non_null", F.lit(0)).cast("bigint")
        return ds.columns.join(ds.rows, ds.by).join(agg, ds.keys, "left").select(
            *ds.keys, "column_name", "dtype", "n_rows", non_null.alias("non_null"),
            F.when(F.col("n_rows") > 0, (F.col("n_rows") - non_null) / F.col("n_rows")).otherwise(0.0).alias("null_frac"),
            F.when(non_null == 0, 0).when(F.col("_lo") == F.col("_hi"), 1).otherwise(2).cast("bigint").alias("n_values"),
        )

    return ds.memo("column_variety", build)


def column_profile(ds: Dataset) -> DataFrame:
    """by, ordinal, column_name, dtype, non_null, nulls, null_frac, n_distinct."""

    def build():
        per_col = frequencies(ds).groupBy(*ds.keys).agg(
            F.count(F.lit(1)).alias("n_distinct"), F.sum("n").alias("non_null")
        )
        out = ds.columns.join(ds.rows, ds.by).join(per_col, ds.keys, "left")
        non_null = F.coalesce(F.col("non_null"), F.lit(0)).cast("bigint")
        nulls = (F.col("n_rows") - non_null).cast("bigint")
        return out.select(
            *ds.keys, "column_name", "dtype",
            non_null.alias("non_null"), nulls.alias("nulls"),
            F.when(F.col("n_rows") > 0, nulls / F.col("n_rows")).otherwise(F.lit(0.0)).alias("null_frac"),
            F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"),
            F.col("n_rows"),
        )

    return ds.memo("column_profile", build)


def approx_column_profile(ds: Dataset, rsd: float = 0.01) -> DataFrame:
    """As column_profile, with a HyperLogLog++ distinct estimate (no shuffle of
    values).  An estimate is forced exact when a column holds 0 or 1 values."""
    k = F.col("key")
    agg = ds.cells.groupBy(*ds.keys).agg(
        F.count(k).alias("non_null"),
        F.approx_count_distinct(k, rsd).alias("est"),
        F.min(k).alias("kmin"),
        F.max(k).alias("kmax"),
    )
    out = ds.columns.join(ds.rows, ds.by).join(agg, ds.keys, "left")
    non_null = F.coalesce(F.col("non_null"), F.lit(0)).cast("bigint")
    nulls = (F.col("n_rows") - non_null).cast("bigint")
    est = (
        F.when(non_null == 0, F.lit(0))
        .when(F.col("kmin") == F.col("kmax"), F.lit(1))
        .otherwise(F.greatest(F.col("est"), F.lit(2)))
    )
    return out.select(
        *ds.keys, "column_name", "dtype", non_null.alias("non_null"), nulls.alias("nulls"),
        F.when(F.col("n_rows") > 0, nulls / F.col("n_rows")).otherwise(F.lit(0.0)).alias("null_frac"),
        est.cast("bigint").alias("n_distinct_approx"),
    )


def top_values(ds: Dataset, options: ProfileOptions = DEFAULT) -> DataFrame:
    """by, ordinal, column_name, rank, value, n: the most frequent values of
    each column as text; ties by text in code-point order.

    ``row_number() <= k`` over the frequency table plans a per-partition group
    limit before the shuffle, so only k candidates per column and partition move.
    """
    f = frequencies(ds).join(ds.small(ds.columns.select(*ds.keys, "column_name", "dtype")), ds.keys)
    f = f.withColumn("value", V.key_text(F.col("key"), F.col("dtype")))
    w = Window.partitionBy(*ds.keys).orderBy(F.col("n").desc(), F.col("value"))
    r = f.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= options.top_values)
    return r.select(*ds.keys, "column_name", F.col("rank").cast("int").alias("rank"), "value", F.col("n").cast("bigint").alias("n"))


def value_frequencies(ds: Dataset) -> DataFrame:
    """by, ordinal, column_name, value, n for every distinct value of every text column."""
    text_cols = ds.columns.filter(F.col("dtype") == "string").select(*ds.keys, "column_name")
    return frequencies(ds).join(ds.small(text_cols), ds.keys).select(
        *ds.keys, "column_name", F.col("key").alias("value"), F.col("n").cast("bigint").alias("n")
    )


def _cell_bytes(c, dt: T.DataType):
    if isinstance(dt, (T.LongType, T.DoubleType, T.TimestampType, T.TimestampNTZType)):
        size = F.lit(8)
    elif isinstance(dt, (T.IntegerType, T.FloatType, T.DateType)):
        size = F.lit(4)
    elif isinstance(dt, T.ShortType):
        size = F.lit(2)
    elif isinstance(dt, (T.BooleanType, T.ByteType)):
        size = F.lit(1)
    elif isinstance(dt, T.DecimalType):
        size = F.lit(16)
    elif isinstance(dt, (T.StringType, T.BinaryType)):
        size = F.octet_length(c)
    else:
        size = F.octet_length(F.to_json(c))
    return F.when(c.isNotNull(), size).otherwise(F.lit(0)).cast("bigint")


def table_overview(df: DataFrame) -> DataFrame:
    """n_rows, n_cols, logical_bytes of one DataFrame, in one aggregate."""
    fields = df.schema.fields
    sizes = [_cell_bytes(F.col("`" + f.name.replace("`", "``") + "`"), f.dataType) for f in fields]
    total = sum(sizes[1:], sizes[0]) if sizes else F.lit(0).cast("bigint")
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(total), F.lit(0)).cast("bigint").alias("logical_bytes"),
    ).select("n_rows", F.lit(len(fields)).cast("int").alias("n_cols"), "logical_bytes")
