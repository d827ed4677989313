"""Per-column statistics of numeric columns: moments, quantiles, outliers, skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.operators.columns import counted_numbers
from tablescope.operators.dataset import Dataset
from tablescope.operators.quantiles import (
    approx_quantiles,
    bracket_bounds,
    bracket_counts,
    count_arrays,
    counted_quantiles,
    exact_quantiles,
    quantile_stats,
    ranked_quantiles,
)
from tablescope.operators.stage import materialize
from tablescope.options import DEFAULT, ProfileOptions

SUMMARY_PROBS = [0.05, 0.25, 0.5, 0.75, 0.95]
SUMMARY_NAMES = ["p05", "q1", "median", "q3", "p95"]


def _shifted():
    """A value less its column's minimum (``sl`` of whole numbers, else ``sd``), and that minimum."""
    xs = F.coalesce(F.try_subtract(F.col("xl"), F.col("sl")).cast("double"), F.col("x") - F.col("sd"))
    return xs.alias("xs"), F.coalesce(F.col("sl").cast("double"), F.col("sd")).alias("base")


def _counted_passes(ds: Dataset, values: DataFrame):
    """As _passes, without what only quantiles need, from distinct values that each
    stand for ``n`` equal ones: often far fewer than the cells."""
    p1 = ds.memo("numeric_pass1", lambda: values.groupBy(*ds.keys).agg(
        F.sum("n").alias("m"), F.min("x").alias("lo"), F.max("x").alias("hi"), F.min("xl").alias("sl"), F.count(F.lit(1)).alias("n_distinct")))

    def build():
        n, m = F.col("n"), F.col("m")
        small = p1.select(*ds.keys, "m", "sl", F.col("lo").alias("sd"))
        j = values.join(ds.small(small), ds.keys).select(*ds.keys, "n", "m", *_shifted())
        centre = j.groupBy(*ds.keys).agg((F.sum(n * F.col("xs")) / F.first("m")).alias("centre"))
        d = F.col("xs") - F.col("centre")
        agg = j.join(ds.small(centre), ds.keys).groupBy(*ds.keys).agg(
            F.first("m").alias("m"), (F.first("centre") + F.first("base")).alias("mean"),
            F.sum(n * d * d).alias("m2"), F.sum(n * d * d * d).alias("m3"))
        variance = F.when(m > 1, F.col("m2") / (m - 1))
        g1 = F.when(F.col("m2") != 0, F.sqrt(m) * F.col("m3") / F.sqrt(F.col("m2") * F.col("m2") * F.col("m2")))
        return agg.select(*ds.keys, "mean", F.sqrt(variance).alias("std"), variance.alias("variance"), g1.alias("g1"))

    return p1, ds.memo("numeric_pass2", build)


def _passes(ds: Dataset, options: ProfileOptions = DEFAULT):
    """The two aggregate passes shared by moments and quantiles.

    Pass 1 (per column): count, min, max, minimum exact integer, and the
    quantile sketch.  Pass 2 joins pass 1 back and computes, in one
    aggregate, the moments of value - shift and the counts below and inside
    each quantile bracket.  The shift is the column minimum, subtracted in exact
    64-bit arithmetic for integer columns: 19-digit ids are not exact as
    doubles, and one-pass moments of large numbers with a small spread lose
    all precision, while shifted values are small and exact.
    """

    values = counted_numbers(ds)
    if values is not None:
        return _counted_passes(ds, values)

    def build1():
        return quantile_stats(ds.numeric_cells(), ds.keys, SUMMARY_PROBS, options=options,
                              extra=[F.min("xl").alias("sl")], few_groups=ds.static is not None)

    p1 = ds.memo("numeric_pass1", build1)

    def build2():
        lo_hi = bracket_bounds(SUMMARY_PROBS, options)
        small = p1.select(*ds.keys, "sl", F.col("lo").alias("sd"), lo_hi[0].alias("L"), lo_hi[1].alias("U"))
        j = ds.numeric_cells().join(ds.small(small), ds.keys)
        j = j.select(*ds.keys, "x", "L", "U", *_shifted())
        agg = j.groupBy(*ds.keys).agg(
            (F.avg("xs") + F.first("base")).alias("mean"),
            F.stddev_samp("xs").alias("std"),
            F.var_samp("xs").alias("variance"),
            F.skewness("xs").alias("g1"),
            *bracket_counts(F.col("x"), SUMMARY_PROBS),
        )
        return agg.select(*ds.keys, "mean", "std", "variance", "g1", *count_arrays(len(SUMMARY_PROBS)))

    p2 = ds.memo("numeric_pass2", build2)
    return p1, p2


def moments(ds: Dataset, options: ProfileOptions = DEFAULT) -> DataFrame:
    """by, ordinal, column_name, n, mean, std, min, max, variance, skew for every
    numeric column (n = 0 and NULL statistics when it has no values)."""

    def build():
        p1, p2 = _passes(ds, options)
        agg = p1.select(*ds.keys, F.col("m").alias("n"), F.col("lo").alias("min"), F.col("hi").alias("max")).join(
            p2, ds.keys)
        m = F.col("n").cast("double")
        skew = (
            F.when(F.col("n") < 3, F.lit(None).cast("double"))
            .when(F.col("min") == F.col("max"), F.lit(0.0))
            .otherwise(F.col("g1") * F.sqrt(m * (m - 1)) / (m - 2))
        )
        return ds.numeric_columns.join(agg, ds.keys, "left").select(
            *ds.keys, "column_name",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
            "mean", "std", "variance", "min", "max", skew.alias("skew"),
        )

    return ds.memo("moments", build, write=False)


def quantiles(ds: Dataset, options: ProfileOptions = DEFAULT) -> DataFrame:
    """by, ordinal, column_name, p05, q1, median, q3, p95 (exact)."""

    def build():
        values = counted_numbers(ds)
        if values is not None and ds.static is None:
            q = ranked_quantiles(values, _passes(ds, options)[0], ds.keys, SUMMARY_PROBS, SUMMARY_NAMES, "n", options)
            q = materialize(q, "quantiles") if ds.extras.get("_materialize") else q
            return ds.numeric_columns.join(q.drop("m"), ds.keys, "left")
        if values is not None:
            q = counted_quantiles(values, ds.keys, SUMMARY_PROBS, SUMMARY_NAMES, "n", options, few_groups=True)
            return ds.numeric_columns.join(q.drop("m"), ds.keys, "left")
        p1, p2 = _passes(ds, options)
        q = exact_quantiles(ds.numeric_cells(), ds.keys, SUMMARY_PROBS, SUMMARY_NAMES, options=options,
                            few_groups=ds.static is not None, stats=p1, counts=p2.select(*ds.keys, "below", "inside"))
        return ds.numeric_columns.join(q.drop("m"), ds.keys, "left")

    return ds.memo("quantiles", build, write=False)


def approximate_quantiles(ds: Dataset, accuracy: int = 1000) -> DataFrame:
    q = approx_quantiles(ds.numeric_cells(), ds.keys, SUMMARY_PROBS, SUMMARY_NAMES, accuracy=accuracy)
    return ds.numeric_columns.join(q, ds.keys, "left")


def tukey(ds: Dataset, options: ProfileOptions = DEFAULT) -> DataFrame:
    """by, ordinal, column_name, q1, q3, low_fence, high_fence, m, n_low, n_high, rate."""

    def build():
        q = quantiles(ds, options)
        iqr = F.col("q3") - F.col("q1")
        fences = q.select(
            *ds.keys, "q1", "q3",
            (F.col("q1") - options.fence * iqr).alias("low_fence"),
            (F.col("q3") + options.fence * iqr).alias("high_fence"),
        )
        x, n = F.col("x"), F.col("n")
        values = counted_numbers(ds)
        counts = (
            (ds.numeric_cells().withColumn("n", F.lit(1)) if values is None else values)
            .join(ds.small(fences.select(*ds.keys, "low_fence", "high_fence")), ds.keys)
            .groupBy(*ds.keys)
            .agg(
                F.sum(n).alias("m"),
                F.sum(F.when(x < F.col("low_fence"), n).otherwise(0)).alias("n_low"),
                F.sum(F.when(x > F.col("high_fence"), n).otherwise(0)).alias("n_high"),
            )
        )
        out = ds.numeric_columns.join(fences, ds.keys, "left").join(counts, ds.keys, "left")
        n_low = F.coalesce(F.col("n_low"), F.lit(0)).cast("bigint")
        n_high = F.coalesce(F.col("n_high"), F.lit(0)).cast("bigint")
        m = F.coalesce(F.col("m"), F.lit(0)).cast("bigint")
        return out.select(
            *ds.keys, "column_name", "q1", "q3", "low_fence", "high_fence", m.alias("m"),
            n_low.alias("n_low"), n_high.alias("n_high"),
            F.when(m > 0, (n_low + n_high) / m).alias("rate"),
        )

    return ds.memo("tukey", build)


def _ranked(df: DataFrame, by: list[str], order, limit: int) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= limit)


def skewed_columns(ds: Dataset, options: ProfileOptions = DEFAULT) -> DataFrame:
    """The top_n columns by |skew| (ties by ordinal), kept at |skew| >= floor."""
    m = moments(ds).filter(F.col("skew").isNotNull())
    r = _ranked(m, ds.by, [F.abs("skew").desc(), "ordinal"], options.top_n)
    r = r.filter(F.abs("skew") >= options.skew_floor)
    return r.select(
        *ds.by, F.col("rank").cast("int").alias("rank"), "ordinal", "column_name", "skew",
        F.when(F.col("skew") > 0, F.lit("right")).otherwise(F.lit("left")).alias("direction"),
    )


def outlier_rate_columns(ds: Dataset, options: ProfileOptions = DEFAULT) -> DataFrame:
    t = tukey(ds, options).filter(F.col("m") > 0)
    r = _ranked(t, ds.by, [F.col("rate").desc(), "ordinal"], options.top_n)
    r = r.filter(F.col("rate") >= options.outlier_rate_floor)
    return r.select(*ds.by, F.col("rank").cast("int").alias("rank"), "ordinal", "column_name", "n_low", "n_high", "rate")


def top_variance_columns(ds: Dataset, options: ProfileOptions = DEFAULT) -> DataFrame:
    """The heatmap_columns numeric columns of largest sample variance; none
    when a table has fewer than two numeric columns."""

    def build():
        m = moments(ds)
        n_num = ds.numeric_columns.groupBy(*ds.by).agg(F.count(F.lit(1)).alias("n_numeric"))
        m = m.join(n_num, ds.by).filter(F.col("n_numeric") >= 2)
        r = _ranked(m, ds.by, [F.col("variance").desc_nulls_last(), "ordinal"], options.heatmap_columns)
        return r.select(*ds.by, F.col("rank").cast("int").alias("rank"), "ordinal", "column_name", "variance")

    return ds.memo("top_variance", build, write=False)
