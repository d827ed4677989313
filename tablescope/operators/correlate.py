"""Pearson correlations between numeric columns and against the outcome.

r = sxy / sqrt(sxx * syy) over the rows where both values are present and
finite.  r is NULL when fewer than two rows remain or either side is constant;
it never raises.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.operators.dataset import Dataset
from tablescope.operators.products import pair_sums
from tablescope.operators.stage import materialize
from tablescope.operators.stats import moments, top_variance_columns
from tablescope.operators.target import target_summary
from tablescope.options import DEFAULT, ProfileOptions


def _r(n: Column, sxy: Column, sxx: Column, syy: Column) -> Column:
    r = sxy / F.sqrt(sxx * syy)
    return F.when((n >= 2) & (sxx > 0) & (syy > 0), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))


def _moment_aggs(y: Column, x: Column):
    return [
        F.regr_count(y, x).alias("n"),
        F.regr_sxy(y, x).alias("sxy"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
    ]


def _numeric_ordinals(ds: Dataset) -> DataFrame:
    """by, nums: the ordinals of each table's numeric columns, ascending."""
    return ds.memo(
        "numeric_ordinals",
        lambda: ds.numeric_columns.groupBy(*ds.by).agg(F.array_sort(F.collect_list("ordinal")).alias("nums")),
        write=False,
    )


def _pairs_of(nums):
    """Array of (a, b) structs for a < b over an ascending ordinal array."""
    return F.flatten(
        F.transform(
            nums,
            lambda a, i: F.transform(F.slice(nums, i + 2, F.size(nums)), lambda b: F.struct(a.alias("a"), b.alias("b"))),
        )
    )


def _vectors(ds: Dataset, near_zero: bool = False) -> DataFrame:
    """Values to correlate; a shift of a whole column changes no correlation.

    Whole numbers are shifted so far that doubles hold them; with ``near_zero``
    so are all others, for sums of squares."""
    return ds.extras["centred"](near_zero) if "centred" in ds.extras else ds.vectors


#: Share of a sum of squares below which the spread in it is lost to rounding.
_LOST = 1e-4


def _row_by_row(vectors: DataFrame, by: list[str], pairs: DataFrame) -> DataFrame:
    """by, a, b, n, sxy, sxx, syy of the few ``pairs`` (by, a, b) that sums can't tell from constant ones.

    The outcome stands in the two places before the first column."""
    v = F.concat(F.array("t", "t"), "v")
    of_table = pairs.groupBy(*by).agg(F.collect_list(F.struct("a", "b")).alias("pairs"))
    rows = vectors.join(of_table, by).select(
        *by, F.inline(F.transform("pairs", lambda p: F.struct(p["a"].alias("a"), p["b"].alias("b"), v[p["a"] + 2].alias("x"), v[p["b"] + 2].alias("y")))))
    finite = [F.abs(c) < F.lit(float("inf")) for c in ("x", "y")]
    return rows.filter(finite[0] & finite[1]).groupBy(*by, "a", "b").agg(*_moment_aggs(F.col("y"), F.col("x")))


def _sums(ds: Dataset) -> DataFrame:
    """Sums over values near zero of every two columns; those of uploaded files are read from the records, outcome included."""
    made = ds.extras.get("column_sums", lambda: pair_sums(_vectors(ds, near_zero=True), ds.by))
    if "pair_sums" not in ds.extras:
        ds.extras["pair_sums"] = materialize(made(), "pair_sums")
    return ds.extras["pair_sums"]


def _figures(ds: Dataset) -> DataFrame:
    """by, a, b, n, sxy, sxx, syy for every pair of columns with complete pairs.

    They come from sums over values near zero.  Where both columns of a pair
    are present only in rows in which one of them hardly varies, its spread may
    be lost in these sums; such pairs are worked out again row by row."""

    def build():
        keys, sums = [*ds.by, "a", "b"], _sums(ds)

        def spread(s: str, square: str) -> Column:
            return F.col(square) - F.col(s) * F.col(s) / F.col("n")

        close = (spread("sx", "sxx") < _LOST * F.col("sxx")) | (spread("sy", "syy") < _LOST * F.col("syy"))
        found = sums.filter(~close).select(
            *keys, "n", (F.col("sxy") - F.col("sx") * F.col("sy") / F.col("n")).alias("sxy"),
            spread("sx", "sxx").alias("sxx"), spread("sy", "syy").alias("syy"))
        lost = sums.filter(close).select(*keys)
        if lost.isEmpty():
            return found
        rows = ds.extras["centred"](False, lost.select(*ds.by).distinct()) if "column_sums" in ds.extras else _vectors(ds)
        return found.unionByName(_row_by_row(rows, ds.by, lost))

    return ds.memo("pair_figures", build, write="column_sums" in ds.extras)


def pair_moments(ds: Dataset) -> DataFrame:
    """by, a, b, n, sxy, sxx, syy for every numeric pair a < b (n = 0 included)."""

    def build():
        keys, found = [*ds.by, "a", "b"], _figures(ds)
        if ds.static is not None:
            nums = [i for i, _, _, num in ds.static if num]
            nums_df = ds.rows.select(*ds.by, F.array(*[F.lit(i) for i in nums]).cast("array<int>").alias("nums"))
        else:
            nums_df = _numeric_ordinals(ds)
        pairs = nums_df.select(*ds.by, F.inline(_pairs_of(F.col("nums"))))
        out = pairs.join(found, keys, "left")
        return out.select(*keys, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "sxy", "sxx", "syy")

    return ds.memo("pair_moments", build)


def _names(ds: Dataset, df: DataFrame, col: str, alias: str) -> DataFrame:
    names = ds.columns.select(*ds.by, F.col("ordinal").alias(col), F.col("column_name").alias(alias))
    return df.join(names, [*ds.by, col])


def correlation_matrix(ds: Dataset) -> DataFrame:
    """by, a, b, column_a, column_b, n, r for every numeric pair a < b."""

    def build():
        pm = pair_moments(ds)
        out = pm.select(*ds.by, "a", "b", "n", _r(F.col("n"), F.col("sxy"), F.col("sxx"), F.col("syy")).alias("r"))
        out = _names(ds, _names(ds, out, "a", "column_a"), "b", "column_b")
        return out.select(*ds.by, "a", "b", "column_a", "column_b", F.col("n").cast("bigint").alias("n"), "r")

    return ds.memo("correlation_matrix", build, write=False)


def top_correlations(ds: Dataset, options: ProfileOptions = DEFAULT) -> DataFrame:
    def build():
        cm = correlation_matrix(ds).filter(F.col("r").isNotNull() & (F.abs("r") >= options.pair_floor))
        w = Window.partitionBy(*ds.by).orderBy(F.abs("r").desc(), "a", "b")
        r = cm.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= options.top_n)
        return r.select(*ds.by, F.col("rank").cast("int").alias("rank"), "a", "b", "column_a", "column_b", "n", "r")

    return ds.memo("top_correlations", build, write=False)


def target_moments(ds: Dataset, options: ProfileOptions = DEFAULT) -> DataFrame:
    """by, f, n, sxy, sxx, syy, n_target_rows: each numeric feature against the
    numeric outcome, over rows where the outcome is present."""

    def of_files():
        """From the sums of uploaded files, which hold the outcome as column -1 and again as -2."""
        ts = target_summary(ds, options).filter(F.col("target").isNotNull()).select(*ds.by, "target_ordinal")
        features = ds.numeric_columns.join(ts, ds.by).filter(F.col("ordinal") != F.col("target_ordinal")).select(*ds.by, F.col("ordinal").alias("f"))
        found = _figures(ds).filter("a = -1").select(*ds.by, F.col("b").alias("f"), "n", "sxy", F.col("syy").alias("sxx"), F.col("sxx").alias("syy"))
        n_rows = _sums(ds).filter("a = -2 and b = -1").select(*ds.by, F.col("n").alias("n_target_rows"))
        return features.join(found, [*ds.by, "f"], "left").join(n_rows, ds.by, "left").select(
            *ds.by, "f", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "sxy", "sxx", "syy",
            F.coalesce("n_target_rows", F.lit(0)).cast("bigint").alias("n_target_rows"))

    def build():
        if "column_sums" in ds.extras:
            return of_files()
        ts = target_summary(ds, options).filter(F.col("target").isNotNull())
        v = F.col("v")
        t = F.col("t")
        rows = _vectors(ds).filter(t.isNotNull())
        if ds.static is not None:
            t_ord = ds.extras.get("static_target_ordinal")
            feats = [i for i, _, _, num in ds.static if num and i != t_ord]
            lit_f = F.array(*[F.lit(i) for i in feats]) if feats else F.array().cast("array<int>")
            feats_df = ts.select(*ds.by, lit_f.alias("feats"))
            rows = rows.select(*ds.by, "v", "t", lit_f.alias("feats"))
        else:
            feats_df = ds.numeric_columns.join(ts.select(*ds.by, "target_ordinal"), ds.by).filter(
                F.col("ordinal") != F.col("target_ordinal")
            ).groupBy(*ds.by).agg(F.array_sort(F.collect_list("ordinal")).alias("feats"))
            rows = rows.join(feats_df, ds.by)
        n_rows = _vectors(ds).filter(t.isNotNull()).groupBy(*ds.by).agg(F.count(F.lit(1)).alias("n_target_rows"))
        long = rows.select(
            *ds.by, t.alias("y"),
            F.inline(F.transform(F.col("feats"), lambda f: F.struct(f.alias("f"), v[f].alias("x")))),
        ).filter(F.col("x").isNotNull())
        agg = long.groupBy(*ds.by, "f").agg(*_moment_aggs(F.col("y"), F.col("x")))
        all_f = feats_df.select(*ds.by, F.explode("feats").alias("f"))
        out = all_f.join(agg, [*ds.by, "f"], "left").join(n_rows, ds.by, "left")
        return out.select(
            *ds.by, "f", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "sxy", "sxx", "syy",
            F.coalesce("n_target_rows", F.lit(0)).cast("bigint").alias("n_target_rows"),
        )

    return ds.memo("target_moments", build)


def _target_pairs(ds: Dataset, options: ProfileOptions) -> DataFrame:
    tm = target_moments(ds, options)
    ts = target_summary(ds, options).select(*ds.by, "target", "target_ordinal", "n_distinct_numeric")
    out = tm.join(ts, ds.by).select(
        *ds.by, "target", "f", "n", "n_target_rows", "n_distinct_numeric",
        _r(F.col("n"), F.col("sxy"), F.col("sxx"), F.col("syy")).alias("r"),
    )
    return _names(ds, out, "f", "feature")


def target_correlations(ds: Dataset, options: ProfileOptions = DEFAULT) -> DataFrame:
    """by, rank, target, f, feature, n, r: strongest features against the outcome,
    |r| >= target_floor, top_n.  Needs 2 distinct numeric outcome values and
    ``target_min_rows`` rows with an outcome."""

    def build():
        p = _target_pairs(ds, options).filter(
            (F.col("n_distinct_numeric") >= 2)
            & (F.col("n_target_rows") >= options.target_min_rows)
            & F.col("r").isNotNull()
            & (F.abs("r") >= options.target_floor)
        )
        w = Window.partitionBy(*ds.by).orderBy(F.abs("r").desc(), "f")
        r = p.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= options.top_n)
        return r.select(*ds.by, F.col("rank").cast("int").alias("rank"), "target", "f", "feature", "n", "r")

    return ds.memo("target_correlations", build, write=False)


def strongest_driver(ds: Dataset, options: ProfileOptions = DEFAULT) -> DataFrame:
    """by, target, f, feature, n, r: the feature with the largest defined |r|
    against the outcome (no floor), when the outcome has 2 distinct numbers."""

    def build():
        p = _target_pairs(ds, options).filter((F.col("n_distinct_numeric") >= 2) & F.col("r").isNotNull())
        w = Window.partitionBy(*ds.by).orderBy(F.abs("r").desc(), "f")
        r = p.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") == 1)
        return r.select(*ds.by, "target", "f", "feature", "n", "r")

    return ds.memo("strongest_driver", build, write=False)


def heatmap_matrix(ds: Dataset, options: ProfileOptions = DEFAULT) -> DataFrame:
    """by, column_a, column_b, rank_a, rank_b, n, r over the top-variance
    columns: both orders of each pair plus the diagonal."""
    tv = top_variance_columns(ds, options).select(*ds.by, "ordinal", "rank", "column_name")
    cm = correlation_matrix(ds).select(*ds.by, "a", "b", "n", "r")
    both = cm.unionByName(cm.select(*ds.by, F.col("b").alias("a"), F.col("a").alias("b"), "n", "r"))
    mom = moments(ds).select(
        *ds.by, F.col("ordinal").alias("a"), F.col("ordinal").alias("b"), "n",
        F.when((F.col("n") >= 2) & (F.col("variance") > 0), F.lit(1.0)).alias("r"),
    )
    allp = both.unionByName(mom)
    ta = tv.select(*ds.by, F.col("ordinal").alias("a"), F.col("rank").alias("rank_a"), F.col("column_name").alias("column_a"))
    tb = tv.select(*ds.by, F.col("ordinal").alias("b"), F.col("rank").alias("rank_b"), F.col("column_name").alias("column_b"))
    out = allp.join(ta, [*ds.by, "a"]).join(tb, [*ds.by, "b"])
    return out.select(*ds.by, "column_a", "column_b", "rank_a", "rank_b", F.col("n").cast("bigint").alias("n"), "r")
