"""Outcome column detection by name, and the counts that gate outcome charts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions import values as V
from tablescope.operators.columns import target_frequencies
from tablescope.operators.dataset import Dataset
from tablescope.options import DEFAULT, ProfileOptions


def target_priority(name: Column, options: ProfileOptions = DEFAULT) -> Column:
    """1-based position of the lower-cased whole name in the outcome list, or NULL."""
    names = F.array(*[F.lit(n) for n in options.target_names])
    pos = F.array_position(names, F.lower(name))
    return F.when(pos > 0, pos)


def detect_targets(columns: DataFrame, by: list[str], options: ProfileOptions = DEFAULT) -> DataFrame:
    """by, target, target_ordinal, target_dtype for tables that have an outcome.

    The earliest list entry wins over column order; among columns matching
    that entry (differing only in case) the highest ordinal wins.
    """
    c = columns.withColumn("prio", target_priority(F.col("column_name"), options)).filter(F.col("prio").isNotNull())
    w = Window.partitionBy(*by).orderBy(F.col("prio"), F.col("ordinal").desc())
    return c.withColumn("r", F.row_number().over(w)).filter("r = 1").select(
        *by, F.col("column_name").alias("target"), F.col("ordinal").alias("target_ordinal"),
        F.col("dtype").alias("target_dtype"),
    )


def targets(ds: Dataset, options: ProfileOptions = DEFAULT) -> DataFrame:
    return ds.memo("targets", lambda: detect_targets(ds.columns, ds.by, options))


def number_from_key(key: Column, dtype: Column) -> Column:
    """The value as a number: numeric columns as they are, text by the plain-number rule."""
    numeric = dtype.isin("bigint", "int", "smallint", "tinyint", "double", "float") | dtype.startswith("decimal")
    return F.when(numeric, key.try_cast("double")).when(dtype == "string", V.coerce_number(key)).when(
        dtype == "boolean", F.when(key == "true", 1.0).when(key == "false", 0.0)
    )


def target_summary(ds: Dataset, options: ProfileOptions = DEFAULT) -> DataFrame:
    """by, target, target_ordinal, target_dtype, non_null, n_distinct, n_distinct_numeric.

    One row per table; tables without an outcome have NULL target and counts.
    Only the outcome columns are counted.
    """

    def build():
        t = targets(ds, options)
        f = target_frequencies(ds, t).join(
            ds.small(t.select(*ds.by, F.col("target_ordinal").alias("ordinal"), "target_dtype")), ds.keys
        )
        num = number_from_key(F.col("key"), F.col("target_dtype"))
        counts = f.groupBy(*ds.by).agg(
            F.sum("n").cast("bigint").alias("non_null"),
            F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
            F.count_distinct(num + F.lit(0.0)).cast("bigint").alias("n_distinct_numeric"),
        )
        out = ds.rows.select(*ds.by).join(t, ds.by, "left").join(counts, ds.by, "left")
        has = F.col("target").isNotNull()
        return out.select(
            *ds.by, "target", "target_ordinal", "target_dtype",
            F.when(has, F.coalesce("non_null", F.lit(0))).cast("bigint").alias("non_null"),
            F.when(has, F.coalesce("n_distinct", F.lit(0))).cast("bigint").alias("n_distinct"),
            F.when(has, F.coalesce("n_distinct_numeric", F.lit(0))).cast("bigint").alias("n_distinct_numeric"),
        )

    return ds.memo("target_summary", build)
