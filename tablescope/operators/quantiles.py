"""Exact linear-interpolation quantiles without gathering a column in one task.

For a column of m values sorted as x[0..m-1] the p-quantile is
x[r] + (h - r) (x[r+1] - x[r]) with h = (m - 1) p and r = floor(h).

Plan (aggregates and small shuffles only):

1. One aggregate per group: count, min, max and a ``percentile_approx`` sketch
   at p +/- 3/accuracy.  The sketch's rank error is at most m/accuracy, so the
   two sketch values bracket ranks r and r + 1.  Groups with at most
   ``quantile_full_rank_max`` values use [min, max] as the bracket instead.
2. One aggregate counts, per quantile, the values below the bracket and the
   values inside it (about 6 m / accuracy).
3. A bracket holding more than ``quantile_window_max`` values is narrowed:
   its equal values are counted once; a sketch grid of ``quantile_refine_grid`` points over the values inside
   it and a histogram of those values per grid bucket give, exactly, the
   buckets holding ranks r and r + 1, their value range and the count below
   them.  This reads only in-bracket values and repeats until small.
4. The values inside each bracket are counted per distinct value and ranked
   with a running sum per (group, quantile), which finds x[r] and x[r+1]
   exactly.  A bracket that missed its ranks (only if a sketch exceeded its
   error bound) is redone from the group's full range, narrowed the same way.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.options import DEFAULT, ProfileOptions


def sketch_probs(probs: list[float], options: ProfileOptions = DEFAULT) -> list[float]:
    margin = 3.0 / options.quantile_accuracy
    out = []
    for p in probs:
        out += [max(p - margin, 0.0), min(p + margin, 1.0)]
    return out


def quantile_stats(long: DataFrame, keys: list[str], probs: list[float], value: str = "x",
                   options: ProfileOptions = DEFAULT, extra=(), few_groups: bool = True) -> DataFrame:
    """First pass: keys, m, lo, hi, sk (sketch values bracketing each p), plus ``extra`` aggregates.

    Of many groups most are small and need no sketch; only large ones are read again for it."""
    from tablescope.operators.stage import materialize

    x = F.col(value)
    sizes = [F.count(x).alias("m"), F.min(x).alias("lo"), F.max(x).alias("hi")]
    sketch = F.percentile_approx(x, sketch_probs(probs, options), options.quantile_accuracy).alias("sk")
    if few_groups:
        return long.groupBy(*keys).agg(*sizes, sketch, *extra)
    found = materialize(long.groupBy(*keys).agg(*sizes, *extra), "group_sizes")
    large = found.filter(F.col("m") > options.quantile_full_rank_max).select(*keys)
    if large.isEmpty():
        return found.withColumn("sk", F.lit(None).cast("array<double>"))
    return found.join(long.join(large, keys, "left_semi").groupBy(*keys).agg(sketch), keys, "left")


def bracket_bounds(probs: list[float], options: ProfileOptions = DEFAULT):
    """(L, U) array columns over a quantile_stats row."""
    full = F.col("m") <= F.lit(options.quantile_full_rank_max)
    lower, upper = [], []
    for i, p in enumerate(probs):
        lower.append(F.col("lo") if p <= 0 else F.when(full, F.col("lo")).otherwise(F.col("sk")[2 * i]))
        upper.append(F.col("hi") if p >= 1 else F.when(full, F.col("hi")).otherwise(F.col("sk")[2 * i + 1]))
    return F.array(*lower), F.array(*upper)


def bracket_counts(x, probs) -> list:
    """Aggregates b<i> (values under L[i]) and c<i> (values in [L[i], U[i]])."""
    out = []
    for i in range(len(probs)):
        out.append(F.sum(F.when(x < F.col("L")[i], 1).otherwise(0)).alias(f"b{i}"))
        out.append(F.sum(F.when((x >= F.col("L")[i]) & (x <= F.col("U")[i]), 1).otherwise(0)).alias(f"c{i}"))
    return out


def count_arrays(k: int) -> list:
    return [F.array(*[F.col(f"b{i}") for i in range(k)]).alias("below"),
            F.array(*[F.col(f"c{i}") for i in range(k)]).alias("inside")]


def exact_quantiles(
    long: DataFrame,
    keys: list[str],
    probs: list[float],
    names: list[str],
    value: str = "x",
    options: ProfileOptions = DEFAULT,
    few_groups: bool = False,
    stats: DataFrame | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """keys..., m, <names...>: one row per group that has at least one value.

    ``long`` holds keys and a non-null double ``value`` column.  ``few_groups``
    says the number of groups is bounded (e.g. by a schema's width), so the
    per-group tables are broadcast.  ``stats`` (from quantile_stats) and
    ``counts`` (keys, below array, inside array) may come precomputed from
    passes that also compute other statistics.
    """
    from tablescope.operators.stage import materialize

    k = len(probs)
    x = F.col(value)
    if stats is None:
        stats = quantile_stats(long, keys, probs, value, options, few_groups=few_groups)
    if counts is None:
        lower, upper = bracket_bounds(probs, options)
        small = stats.select(*keys, lower.alias("L"), upper.alias("U"))
        j = long.select(*keys, value).join(F.broadcast(small) if few_groups else small, keys)
        counts = j.groupBy(*keys).agg(*bracket_counts(x, probs)).select(*keys, *count_arrays(k))
    lower, upper = bracket_bounds(probs, options)
    small_counts = F.broadcast(counts) if few_groups else counts
    br = stats.join(small_counts, keys).select(*keys, "m", lower.alias("L"), upper.alias("U"), "below", "inside")
    br = _rows(br, keys, probs)
    br = materialize(br, "quantile_brackets")
    br = _refine(long, br, keys, value, options, few_groups)
    picked = materialize(_pick(long, br, keys, value, few_groups), "quantile_picks")
    missed = picked.filter(F.col("q").isNull()).select(*keys).distinct()
    if missed.isEmpty():
        return _wide(stats, picked, keys, names, few_groups)
    missed = F.broadcast(missed) if few_groups else missed
    again = long.join(missed, keys, "left_semi")
    whole = _whole_range(stats.join(missed, keys, "left_semi"), keys, probs)
    whole = _refine(again, materialize(whole, "quantile_brackets"), keys, value, options, few_groups)
    picked = picked.join(missed, keys, "left_anti").unionByName(_pick(again, whole, keys, value, few_groups))
    return _wide(stats, picked, keys, names, few_groups)


def counted_quantiles(values: DataFrame, keys: list[str], probs: list[float], names: list[str], count: str,
                      options: ProfileOptions = DEFAULT, few_groups: bool = False) -> DataFrame:
    """As exact_quantiles, for distinct values ``x`` that each stand for ``count`` equal ones."""
    from tablescope.operators.stage import materialize

    stats = values.groupBy(*keys).agg(F.sum(count).alias("m"), F.min("x").alias("lo"), F.max("x").alias("hi"))
    whole = materialize(_whole_range(stats, keys, probs), "quantile_brackets")
    whole = _refine(values, whole, keys, "x", options, few_groups, count, options.quantile_full_rank_max)
    return _wide(stats, _pick(values, whole, keys, "x", few_groups, count), keys, names, few_groups)


def ranked_quantiles(values: DataFrame, sizes: DataFrame, keys: list[str], probs: list[float], names: list[str], count: str,
                     options: ProfileOptions = DEFAULT) -> DataFrame:
    """As counted_quantiles, for many groups whose ``sizes`` (m, n_distinct) are known.

    The values of a group are put in order once, and one running sum finds all of
    its ranks.  Only groups of more than ``quantile_window_max`` distinct values need brackets."""
    large = sizes.filter(F.col("n_distinct") > options.quantile_window_max).select(*keys)
    some_large = not large.isEmpty()
    small = sizes.join(large, keys, "left_anti") if some_large else sizes
    last = F.sum(count).over(Window.partitionBy(*keys).orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = values.join(small.select(*keys, "m"), keys).select(*keys, "x", "m", F.col(count).alias("_n"), last.alias("_last"))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_last") - F.col("_n") <= rank) & (rank < F.col("_last")), F.col("x")))

    h = [(F.col("m") - 1).cast("double") * F.lit(float(p)) for p in probs]
    found = ranked.groupBy(*keys, "m").agg(*[
        at(F.least(F.floor(r) + i, F.col("m") - 1)).alias(f"_{name}{i}") for r, name in zip(h, names) for i in (0, 1)])

    def between(r: Column, name: str) -> Column:
        low, part = F.col(f"_{name}0"), r - F.floor(r)
        return F.when(part == 0, low).otherwise(low + part * (F.col(f"_{name}1") - low))

    out = found.select(*keys, "m", *[between(r, name).alias(name) for r, name in zip(h, names)])
    if not some_large:
        return out
    return out.unionByName(counted_quantiles(values.join(large, keys, "left_semi"), keys, probs, names, count, options))


def _whole_range(stats: DataFrame, keys, probs) -> DataFrame:
    """Brackets that hold every value of a group."""
    k = len(probs)
    return _rows(stats.select(
        *keys, "m", F.array(*[F.col("lo")] * k).alias("L"), F.array(*[F.col("hi")] * k).alias("U"),
        F.array(*[F.lit(0).cast("bigint")] * k).alias("below"), F.array(*[F.col("m")] * k).alias("inside"),
    ), keys, probs)


def _counted(count: str | None) -> Column:
    """How many values some rows stand for."""
    return F.count(F.lit(1)) if count is None else F.sum(count)


def _wide(stats: DataFrame, picked: DataFrame, keys, names, few_groups) -> DataFrame:
    """One row per group with its quantiles side by side."""
    wide = picked.groupBy(*keys).agg(
        *[F.max(F.when(F.col("qi") == i, F.col("q"))).alias(n) for i, n in enumerate(names)]
    )
    return stats.select(*keys, "m").join(F.broadcast(wide) if few_groups else wide, keys, "left")


def _rows(br: DataFrame, keys, probs) -> DataFrame:
    """One row per group and quantile: qi, L, U, below, inside, r0, r1, f."""
    ps = F.array(*[F.lit(float(p)) for p in probs])
    z = br.select(*keys, "m", F.posexplode(F.arrays_zip("L", "U", "below", "inside")).alias("qi", "z"))
    h = (F.col("m") - 1).cast("double") * ps[F.col("qi")]
    r = F.floor(h)
    return z.select(
        *keys, F.col("qi").cast("int").alias("qi"), F.col("z.L").alias("L"), F.col("z.U").alias("U"),
        F.col("z.below").cast("bigint").alias("below"), F.col("z.inside").cast("bigint").alias("inside"),
        r.cast("bigint").alias("r0"), F.least(r + 1, F.col("m") - 1).cast("bigint").alias("r1"), (h - r).alias("f"),
    )


def _inside(long: DataFrame, br: DataFrame, keys, value, few_groups, count=None) -> DataFrame:
    """keys, L, U, value (and its count) for every value inside a bracket, once where quantiles share it."""
    ranges = br.select(*keys, "L", "U").distinct()
    cols = [value] if count is None else [value, count]
    j = long.select(*keys, *cols).join(F.broadcast(ranges) if few_groups else ranges, keys)
    x = F.col(value)
    return j.filter((x >= F.col("L")) & (x <= F.col("U")))


def _bucket(grid: Column, marks: Column, x: Column, step: int) -> Column:
    """How many points of the sorted ``grid`` are not above ``x``; ``marks`` holds every ``step``-th of them."""
    passed = F.size(F.filter(marks, lambda v: v <= x)) * step
    return passed + F.size(F.filter(F.slice(grid, passed + 1, F.lit(step)), lambda v: v <= x))


def _refine(long: DataFrame, br: DataFrame, keys, value, options: ProfileOptions, few_groups, count=None, limit=None) -> DataFrame:
    """Narrow brackets holding more than ``limit`` (default ``quantile_window_max``) values.

    Equal values are counted first, so a column of few distinct values costs no
    more than one scan.  Quantiles with the same bracket share its histogram, and
    a bracket of one value is as narrow as can be."""
    from tablescope.operators.stage import materialize

    g = options.quantile_refine_grid
    grid_p = [i / g for i in range(1, g)]
    step = math.isqrt(g) + 1
    x = F.col(value)
    bracket = [*keys, "L", "U"]
    br = br.withColumn("stuck", F.col("L") == F.col("U"))
    while True:  # every pass makes a bracket smaller or marks it as stuck on few distinct values
        big = br.filter((F.col("inside") > (limit or options.quantile_window_max)) & ~F.col("stuck"))
        if big.isEmpty():
            break
        if count is None:
            count = "_count"
            found = _inside(long, big, keys, value, few_groups).groupBy(*bracket, value).agg(F.count(F.lit(1)).alias(count))
            long = materialize(found.groupBy(*keys, value).agg(F.first(count).alias(count)), "bracket_values")
        vals = _inside(long, big, keys, value, few_groups, count)
        grid = vals.groupBy(*bracket).agg(F.percentile_approx(x, grid_p, options.quantile_accuracy).alias("_grid"))
        marks = F.filter("_grid", lambda v, i: (i + 1) % step == 0)
        grid = grid.withColumn("_marks", marks)
        hist = vals.join(F.broadcast(grid) if few_groups else grid, bracket).groupBy(
            *bracket, _bucket(F.col("_grid"), F.col("_marks"), x, step).alias("j")
        ).agg(F.sum(count).alias("c"), F.min(x).alias("mn"), F.max(x).alias("mx"))
        w = Window.partitionBy(*bracket).orderBy("j").rowsBetween(Window.unboundedPreceding, -1)
        hist = hist.withColumn("cb", F.coalesce(F.sum("c").over(w), F.lit(0)))
        t = hist.join(big.select(*bracket, "qi", "below", "r0", "r1", "inside"), bracket)
        rel0 = F.col("r0") - F.col("below")
        rel1 = F.col("r1") - F.col("below")
        a = t.groupBy(*keys, "qi").agg(
            F.max_by(F.struct("mn", "cb"), F.when(F.col("cb") <= rel0, F.col("j"))).alias("a0"),
            F.max_by(F.struct("mx", "cb", "c"), F.when(F.col("cb") <= rel1, F.col("j"))).alias("a1"),
            F.first("below").alias("below"), F.first("inside").alias("old"),
        )
        new_inside = F.col("a1.cb") + F.col("a1.c") - F.col("a0.cb")
        narrowed = a.select(
            *keys, "qi", F.col("a0.mn").alias("L"), F.col("a1.mx").alias("U"),
            (F.col("below") + F.col("a0.cb")).cast("bigint").alias("below"), new_inside.cast("bigint").alias("inside"),
            ((new_inside >= F.col("old")) | (F.col("a0.mn") == F.col("a1.mx"))).alias("stuck"),
        )
        narrowed = narrowed.join(big.select(*keys, "qi", "r0", "r1", "f"), [*keys, "qi"])
        rest = br.join(big.select(*keys, "qi"), [*keys, "qi"], "left_anti")
        br = materialize(rest.unionByName(narrowed.select(*rest.columns)), "quantile_brackets")
    return br.drop("stuck")


def _pick(long: DataFrame, br: DataFrame, keys, value, few_groups, count=None) -> DataFrame:
    """keys, qi, q: the interpolated quantiles from values inside each bracket
    (q NULL when a bracket missed its ranks)."""
    x = F.col(value)
    bracket = [*keys, "L", "U"]
    freq = _inside(long, br, keys, value, few_groups, count).groupBy(*bracket, value).agg(_counted(count).alias("c"))
    w = Window.partitionBy(*bracket).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    freq = freq.withColumn("cum", F.coalesce(F.sum("c").over(w), F.lit(0)))
    # One aggregate per bracket finds the values of all ranks asked of it.
    wanted = br.groupBy(*bracket).agg(F.collect_list(F.struct("qi", "below", "r0", "r1")).alias("wanted"))
    ranked = freq.join(F.broadcast(wanted) if few_groups else wanted, bracket)

    def holds(rank):
        start = rank - F.col("w.below")
        return (F.col("cum") <= start) & (start < F.col("cum") + F.col("c"))

    def asked(w):
        return F.exists(F.array(w["r0"], w["r1"]), lambda r: (F.col("cum") <= r - w["below"]) & (r - w["below"] < F.col("cum") + F.col("c")))

    hits = ranked.select(*keys, value, "cum", "c", F.explode(F.filter("wanted", asked)).alias("w"))
    picked = hits.groupBy(*keys, F.col("w.qi").alias("qi")).agg(
        F.max(F.when(holds(F.col("w.r0")), x)).alias("v0"), F.max(F.when(holds(F.col("w.r1")), x)).alias("v1"),
    )
    out = br.select(*keys, "qi", "f").join(picked, [*keys, "qi"], "left")
    q = F.when(F.col("f") == 0, F.col("v0")).otherwise(F.col("v0") + F.col("f") * (F.col("v1") - F.col("v0")))
    return out.select(*keys, "qi", q.alias("q"))


def approx_quantiles(
    long: DataFrame,
    keys: list[str],
    probs: list[float],
    names: list[str],
    value: str = "x",
    accuracy: int = 1000,
) -> DataFrame:
    """Sketch quantiles: each result is a column value within m/accuracy ranks."""
    a = long.groupBy(*keys).agg(F.percentile_approx(F.col(value), probs, accuracy).alias("pa"))
    return a.select(*keys, *[F.col("pa")[i].alias(n) for i, n in enumerate(names)])


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
