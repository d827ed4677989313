"""Histograms and binned means: the tables behind the outcome and driver charts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions import values as V
from tablescope.operators.columns import how_many, target_frequencies
from tablescope.operators.correlate import strongest_driver
from tablescope.operators.dataset import Dataset
from tablescope.operators.quantiles import counted_quantiles, exact_quantiles
from tablescope.operators.target import target_summary, targets
from tablescope.options import DEFAULT, ProfileOptions


def _count_below(edges: Column, x: Column, strict: bool = True) -> Column:
    if strict:
        return F.size(F.filter(edges, lambda e: e < x))
    return F.size(F.filter(edges, lambda e: e <= x))


def _per_group(df: DataFrame, few_groups: bool) -> DataFrame:
    """One row per group, sent to every task where the number of groups is bounded."""
    return F.broadcast(df) if few_groups else df


def quantile_edges(long: DataFrame, keys: list[str], n_bins: int, options: ProfileOptions = DEFAULT,
                   few_groups: bool = False) -> DataFrame:
    """keys, m, edges: distinct interpolated quantiles at 0, 1/n, ..., 1, ascending."""
    probs = [i / n_bins for i in range(n_bins + 1)]
    names = [f"e{i}" for i in range(n_bins + 1)]
    q = exact_quantiles(long, keys, probs, names, options=options, few_groups=few_groups)
    return q.select(*keys, "m", F.array_distinct(F.array(*[F.col(n) for n in names])).alias("edges"))


def bin_table(edges: DataFrame, keys: list[str]) -> DataFrame:
    """keys, bin, lo, hi for consecutive edges; one bin [v, v] for a single edge."""
    e = F.col("edges")
    nb = F.greatest(F.size(e) - 1, F.lit(1))
    return edges.select(
        *keys,
        F.inline(
            F.transform(
                F.sequence(F.lit(1), nb),
                lambda b: F.struct(
                    b.cast("int").alias("bin"),
                    e[F.least(b - 1, F.size(e) - 1)].alias("lo"),
                    e[F.least(b, F.size(e) - 1)].alias("hi"),
                ),
            )
        ),
    )


def quantile_bins(long: DataFrame, keys: list[str], options: ProfileOptions = DEFAULT, few_groups: bool = False) -> DataFrame:
    """keys, bin, lo, hi, n: equal-frequency bins; repeated edges merge; the
    first bin is [e0, e1], later ones (lo, hi]; empty bins have n = 0.
    ``few_groups`` says that the number of groups is bounded."""
    edges = quantile_edges(long, keys, options.quantile_bins, options, few_groups)
    assigned = long.join(_per_group(edges.select(*keys, "edges"), few_groups), keys).select(
        *keys, F.greatest(_count_below(F.col("edges"), F.col("x")), F.lit(1)).alias("bin")
    )
    counts = assigned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n"))
    return bin_table(edges, keys).join(counts, [*keys, "bin"], "left").select(
        *keys, "bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def equal_width_bins(long: DataFrame, keys: list[str], options: ProfileOptions = DEFAULT, few_groups: bool = False) -> DataFrame:
    """keys, bin, lo, hi, n: ``width_bins`` right-closed equal-width bins, the
    lowest edge moved down by 0.1% of the range (or of |value| when constant)."""
    k = options.width_bins
    rng = long.groupBy(*keys).agg(F.min("x").alias("a"), F.max("x").alias("b"))
    a, b = F.col("a"), F.col("b")
    d = F.when(a == 0, F.lit(0.001)).otherwise(F.abs(a) * 0.001)
    lo = F.when(a == b, a - d).otherwise(a)
    hi = F.when(a == b, a + d).otherwise(b)
    step = (hi - lo) / k
    raw = [F.lit(i) * step + lo for i in range(k)] + [hi]
    raw[0] = F.when(a == b, raw[0]).otherwise(raw[0] - (b - a) * 0.001)
    edges = rng.select(*keys, F.array(*raw).alias("edges"))
    assigned = long.join(_per_group(edges, few_groups), keys).select(
        *keys, F.least(F.greatest(_count_below(F.col("edges"), F.col("x")), F.lit(1)), F.lit(k)).alias("bin")
    )
    counts = assigned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n"))
    e = F.col("edges")
    table = edges.select(
        *keys,
        F.inline(F.transform(F.sequence(F.lit(1), F.lit(k)), lambda i: F.struct(i.cast("int").alias("bin"), e[i - 1].alias("lo"), e[i].alias("hi")))),
    )
    return table.join(counts, [*keys, "bin"], "left").select(
        *keys, "bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def histogram(long: DataFrame, keys: list[str], n_bins: int = 20, few_groups: bool = False) -> DataFrame:
    """keys, bin, lo, hi, n: equal-width [lo, hi) bins over [min, max], the last
    closed; a zero range is widened by 0.5 each way.  All bins are returned.
    A column ``n`` of ``long`` says how many equal values a row stands for."""
    rng = long.groupBy(*keys).agg(F.min("x").alias("a"), F.max("x").alias("b"))
    a = F.when(F.col("a") == F.col("b"), F.col("a") - 0.5).otherwise(F.col("a"))
    b = F.when(F.col("a") == F.col("b"), F.col("b") + 0.5).otherwise(F.col("b"))
    step = (b - a) / n_bins
    edges = rng.select(*keys, F.array(*([F.lit(i) * step + a for i in range(n_bins)] + [b])).alias("edges"))
    e = F.col("edges")
    inner = F.slice(e, 1, n_bins)
    assigned = long.join(_per_group(edges, few_groups), keys).select(
        *keys, *[c for c in long.columns if c == "n"], F.least(F.greatest(_count_below(inner, F.col("x"), strict=False), F.lit(1)), F.lit(n_bins)).alias("bin")
    )
    counts = assigned.groupBy(*keys, "bin").agg(how_many(long).alias("n"))
    table = edges.select(
        *keys,
        F.inline(F.transform(F.sequence(F.lit(1), F.lit(n_bins)), lambda i: F.struct(i.cast("int").alias("bin"), e[i - 1].alias("lo"), e[i].alias("hi")))),
    )
    return table.join(counts, [*keys, "bin"], "left").select(
        *keys, "bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def target_classes(ds: Dataset, options: ProfileOptions = DEFAULT) -> DataFrame:
    """by, key, value, n, share for an outcome with 1 to class_limit distinct
    values; ``value`` is the canonical text, ``key`` the exact value."""
    ts = target_summary(ds, options).filter(
        F.col("target").isNotNull() & F.col("n_distinct").between(1, options.class_limit)
    )
    f = target_frequencies(ds, targets(ds, options)).join(
        ts.select(*ds.by, F.col("target_ordinal").alias("ordinal"), "target_dtype", "non_null"), ds.keys
    )
    return f.select(
        *ds.by, "target_dtype", "key",
        V.key_text(F.col("key"), F.col("target_dtype")).alias("value"),
        F.col("n").cast("bigint").alias("n"), (F.col("n") / F.col("non_null")).alias("share"),
    )


def _target_long(ds: Dataset) -> DataFrame:
    return ds.vectors.filter(F.col("t").isNotNull()).select(*ds.by, F.col("t").alias("x"))


def target_histogram(ds: Dataset, options: ProfileOptions = DEFAULT) -> DataFrame:
    """by, bin, lo, hi, n over the numeric outcome, for outcomes with more than
    class_limit distinct values."""
    ts = target_summary(ds, options).filter(F.col("n_distinct") > options.class_limit)
    long = _target_long(ds).join(ds.small(ts.select(*ds.by)), ds.by, "left_semi")
    return histogram(long, ds.by, options.histogram_bins, few_groups=ds.static is not None)


def driver_values(ds: Dataset, options: ProfileOptions = DEFAULT) -> DataFrame:
    """by, feature, x, n, total: the distinct values of each table's strongest
    driver, with how many rows hold them and an outcome, and the outcomes' sum.

    Equal values merge before anything moves; the binned chart needs no more."""

    def build():
        sd = strongest_driver(ds, options).select(*ds.by, "f", "feature")
        pairs = ds.extras["outcome_by"](sd) if "outcome_by" in ds.extras else ds.vectors.join(ds.small(sd), ds.by).select(
            *ds.by, "feature", F.col("v")[F.col("f")].alias("x"), F.col("t").alias("y"))
        pairs = pairs.withColumn("x", F.col("x") + F.lit(0.0)).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
        return pairs.groupBy(*ds.by, "feature", "x").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("total"))

    return ds.memo("driver_values", build)


def binned_driver(ds: Dataset, options: ProfileOptions = DEFAULT) -> DataFrame:
    """by, feature: strongest drivers with enough rows and distinct values to bin."""
    sizes = driver_values(ds, options).groupBy(*ds.by, "feature").agg(F.sum("n").alias("pairs"), F.count(F.lit(1)).alias("distinct"))
    enough = (F.col("pairs") >= options.binned_min_pairs) & (F.col("distinct") >= options.binned_min_distinct)
    return sizes.filter(enough).select(*ds.by, "feature")


def binned_target_mean(ds: Dataset, options: ProfileOptions = DEFAULT) -> DataFrame:
    """by, feature, bin, lo, hi, n, mean_target over equal-frequency bins of the
    strongest driver; one row per non-empty bin."""
    keys, few, n_bins = [*ds.by, "feature"], ds.static is not None, options.quantile_bins
    values = driver_values(ds, options).join(ds.small(binned_driver(ds, options)), keys, "left_semi")
    names = [f"e{i}" for i in range(n_bins + 1)]
    edges = counted_quantiles(values, keys, [i / n_bins for i in range(n_bins + 1)], names, "n", options, few)
    edges = edges.select(*keys, F.array_distinct(F.array(*names)).alias("edges"))
    assigned = values.join(ds.small(edges), keys).withColumn("bin", F.greatest(_count_below(F.col("edges"), F.col("x")), F.lit(1)))
    means = assigned.groupBy(*keys, "bin").agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean_target"))
    return bin_table(edges, keys).join(means, [*keys, "bin"]).select(*keys, "bin", "lo", "hi", "n", "mean_target")
