"""Profiles of typed tables: one function per published result.

Each function reads its table from ``folder``, wraps it as a
:class:`~tablescope.operators.dataset.Dataset` and selects the public columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.operators import bins, columns, correlate, quality, stats, target
from tablescope.operators.dataset import Dataset, from_table
from tablescope.operators.quantiles import union_all
from tablescope.options import DEFAULT, ProfileOptions
from tablescope.sources.tables import read_table

WINE = "wine_samples"
SUBSCRIBERS = "subscriber_extract"
CAMPAIGNS = "campaign_results"
TYPED_TABLES = (WINE, SUBSCRIBERS, CAMPAIGNS)


def dataset(spark: SparkSession, folder: str, name: str, options: ProfileOptions = DEFAULT) -> Dataset:
    """The table as a Dataset whose shared intermediates are written once."""
    return from_table(read_table(spark, folder, name), name, options=options).eager()


def eager_dataset(spark: SparkSession, folder: str, name: str, options: ProfileOptions = DEFAULT) -> Dataset:
    """For results that combine many operators: shared statistics are written once."""
    return dataset(spark, folder, name, options).eager()


# --- columns and shape -------------------------------------------------------

def table_overview_of(spark: SparkSession, folder: str, name: str = SUBSCRIBERS) -> DataFrame:
    return columns.table_overview(read_table(spark, folder, name))


def column_profile_of(spark: SparkSession, folder: str, name: str = SUBSCRIBERS) -> DataFrame:
    p = columns.column_profile(dataset(spark, folder, name))
    return p.select(
        F.col("ordinal").cast("int").alias("ordinal"), "column_name", "dtype", "non_null", "nulls", "null_frac", "n_distinct"
    )


def approx_column_profile_of(spark: SparkSession, folder: str, name: str = SUBSCRIBERS) -> DataFrame:
    p = columns.approx_column_profile(dataset(spark, folder, name))
    return p.select(
        F.col("ordinal").cast("int").alias("ordinal"), "column_name", "dtype", "non_null", "nulls", "null_frac",
        "n_distinct_approx",
    )


def top_values_of(spark: SparkSession, folder: str, name: str = SUBSCRIBERS) -> DataFrame:
    return columns.top_values(dataset(spark, folder, name)).select("column_name", "rank", "value", "n")


def value_frequencies_of(spark: SparkSession, folder: str, name: str = SUBSCRIBERS) -> DataFrame:
    return columns.value_frequencies(dataset(spark, folder, name)).select("column_name", "value", "n")


def numeric_cells_of(spark: SparkSession, folder: str, name: str = WINE) -> DataFrame:
    ds = dataset(spark, folder, name)
    names = ds.numeric_columns.select("ordinal", "column_name")
    return ds.cells.join(F.broadcast(names), "ordinal").select("column_name", F.col("x").alias("value"))


def drop_missing_of(spark: SparkSession, folder: str, name: str = WINE, column: str = "quality") -> DataFrame:
    """Rows whose ``column`` is present; other columns untouched."""
    df = read_table(spark, folder, name)
    return df.dropna(subset=[column])


# --- numeric statistics --------------------------------------------------------

def numeric_summary_of(spark: SparkSession, folder: str, name: str = WINE) -> DataFrame:
    m = stats.moments(dataset(spark, folder, name))
    return m.select("column_name", "n", "mean", "std", "min", "max")


def numeric_quantiles_of(spark: SparkSession, folder: str, name: str = WINE) -> DataFrame:
    return stats.quantiles(dataset(spark, folder, name)).select("column_name", *stats.SUMMARY_NAMES)


def approx_numeric_quantiles_of(spark: SparkSession, folder: str, name: str = WINE) -> DataFrame:
    return stats.approximate_quantiles(dataset(spark, folder, name)).select("column_name", *stats.SUMMARY_NAMES)


def tukey_outliers_of(spark: SparkSession, folder: str, name: str = SUBSCRIBERS) -> DataFrame:
    t = stats.tukey(dataset(spark, folder, name))
    return t.select("column_name", "low_fence", "high_fence", "n_low", "n_high", "rate")


def skewness_of(spark: SparkSession, folder: str, name: str = SUBSCRIBERS) -> DataFrame:
    return stats.moments(dataset(spark, folder, name)).select("column_name", F.col("n").alias("m"), "skew")


def skewed_columns_of(spark: SparkSession, folder: str, name: str = SUBSCRIBERS) -> DataFrame:
    return stats.skewed_columns(dataset(spark, folder, name)).select("rank", "column_name", "skew", "direction")


def outlier_rate_columns_of(spark: SparkSession, folder: str, name: str = SUBSCRIBERS) -> DataFrame:
    return stats.outlier_rate_columns(dataset(spark, folder, name)).select("rank", "column_name", "n_low", "n_high", "rate")


def top_variance_columns_of(spark: SparkSession, folder: str, name: str = CAMPAIGNS) -> DataFrame:
    return stats.top_variance_columns(dataset(spark, folder, name)).select("rank", "column_name", "variance")


# --- quality rules -------------------------------------------------------------

def id_columns_of(spark: SparkSession, folder: str, name: str = SUBSCRIBERS) -> DataFrame:
    return quality.id_columns(dataset(spark, folder, name)).select(
        F.col("ordinal").cast("int").alias("ordinal"), "column_name", "unique_ratio"
    )


def constant_columns_of(spark: SparkSession, folder: str, name: str = SUBSCRIBERS) -> DataFrame:
    return quality.constant_columns(dataset(spark, folder, name)).select(
        F.col("ordinal").cast("int").alias("ordinal"), "column_name", "n_distinct"
    )


def high_missing_columns_of(spark: SparkSession, folder: str, name: str = SUBSCRIBERS) -> DataFrame:
    return quality.high_missing_columns(dataset(spark, folder, name)).select(
        "rank", F.col("ordinal").cast("int").alias("ordinal"), "column_name", "null_frac"
    )


def duplicate_rows_of(spark: SparkSession, folder: str, name: str = SUBSCRIBERS) -> DataFrame:
    return quality.duplicate_rows(read_table(spark, folder, name))


def negative_values_of(spark: SparkSession, folder: str, name: str = SUBSCRIBERS) -> DataFrame:
    return quality.negative_values(dataset(spark, folder, name)).select("column_name", "n_negative")


def datetime_columns_of(spark: SparkSession, folder: str, name: str = SUBSCRIBERS) -> DataFrame:
    return quality.datetime_columns(dataset(spark, folder, name)).select("column_name", "format", "parse_rate", "is_date")


# --- outcome and correlations ---------------------------------------------------

def target_summary_all(spark: SparkSession, folder: str, names=TYPED_TABLES) -> DataFrame:
    frames = [
        target.target_summary(dataset(spark, folder, n)).select(
            F.col("dataset").alias("table_name"), "target", "non_null", "n_distinct", "n_distinct_numeric"
        )
        for n in names
    ]
    return union_all(frames)


def target_classes_of(spark: SparkSession, folder: str, name: str = WINE, value_type: str = "int") -> DataFrame:
    tc = bins.target_classes(dataset(spark, folder, name))
    return tc.select(F.col("key").cast(value_type).alias("value"), "n", "share")


def text_target_classes_of(spark: SparkSession, folder: str, name: str = SUBSCRIBERS) -> DataFrame:
    return target_classes_of(spark, folder, name, value_type="string")


def target_histogram_of(spark: SparkSession, folder: str, name: str = CAMPAIGNS) -> DataFrame:
    return bins.target_histogram(dataset(spark, folder, name)).select("bin", "lo", "hi", "n")


def correlation_matrix_of(spark: SparkSession, folder: str, name: str = WINE) -> DataFrame:
    return correlate.correlation_matrix(dataset(spark, folder, name)).select("column_a", "column_b", "n", "r")


def top_correlations_of(spark: SparkSession, folder: str, name: str = WINE) -> DataFrame:
    return correlate.top_correlations(dataset(spark, folder, name)).select("rank", "column_a", "column_b", "n", "r")


def target_correlations_of(spark: SparkSession, folder: str, name: str = WINE) -> DataFrame:
    return correlate.target_correlations(dataset(spark, folder, name)).select("rank", "feature", "n", "r")


def strongest_driver_of(spark: SparkSession, folder: str, name: str = CAMPAIGNS) -> DataFrame:
    return correlate.strongest_driver(dataset(spark, folder, name)).select("feature", "n", "r")


def heatmap_matrix_of(spark: SparkSession, folder: str, name: str = WINE) -> DataFrame:
    return correlate.heatmap_matrix(dataset(spark, folder, name)).select("column_a", "column_b", "rank_a", "rank_b", "n", "r")


# --- bins ------------------------------------------------------------------------

def _column_values(ds: Dataset, column: str) -> DataFrame:
    ords = [i for i, n, _, num in ds.static if n == column and num]
    if not ords:
        raise ValueError(f"no numeric column named {column!r}")
    return ds.column_values(ords[0])


def quantile_bins_of(spark: SparkSession, folder: str, name: str = WINE, column: str = "alcohol") -> DataFrame:
    ds = dataset(spark, folder, name)
    return bins.quantile_bins(_column_values(ds, column), ds.by, few_groups=True).select("bin", "lo", "hi", "n")


def equal_width_bins_of(spark: SparkSession, folder: str, name: str = SUBSCRIBERS, column: str = "support_minutes") -> DataFrame:
    ds = dataset(spark, folder, name)
    return bins.equal_width_bins(_column_values(ds, column), ds.by, few_groups=True).select("bin", "lo", "hi", "n")


def binned_target_mean_of(spark: SparkSession, folder: str, name: str = CAMPAIGNS) -> DataFrame:
    ds = dataset(spark, folder, name)
    return bins.binned_target_mean(ds).select("feature", "bin", "lo", "hi", "n", "mean_target")


# --- findings and report ------------------------------------------------------------

def _meta(ds: Dataset, as_of=None) -> DataFrame:
    when = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return ds.rows.select(*ds.by, F.col("dataset").alias("dataset_name"), when.alias("as_of"))


def key_insights_of(spark: SparkSession, folder: str, name: str = SUBSCRIBERS) -> DataFrame:
    from tablescope.operators import findings

    return findings.key_insights(eager_dataset(spark, folder, name)).select("position", "rule", "subject", "value", "label", "message")


def trend_findings_of(spark: SparkSession, folder: str, name: str = WINE) -> DataFrame:
    from tablescope.operators import findings

    return findings.trend_findings(eager_dataset(spark, folder, name)).select("position", "rule", "subject", "value", "label", "message")


def quality_findings_of(spark: SparkSession, folder: str, name: str = SUBSCRIBERS) -> DataFrame:
    from tablescope.operators import findings

    return findings.quality_findings(eager_dataset(spark, folder, name)).select("position", "rule", "subject", "value", "message")


def implications_of(spark: SparkSession, folder: str, name: str = SUBSCRIBERS) -> DataFrame:
    from tablescope.operators import findings

    return findings.implications(eager_dataset(spark, folder, name)).select("position", "rule", "message")


def stats_appendix_of(spark: SparkSession, folder: str, name: str = WINE) -> DataFrame:
    from tablescope.operators import findings

    a = findings.stats_appendix(eager_dataset(spark, folder, name))
    return a.select("position", "rule", "subject", "dtype", "null_frac", "n_distinct", "n", "median", "p05", "p95",
                    "n_low", "n_high", "r")


def chart_manifest_all(spark: SparkSession, folder: str, names=TYPED_TABLES) -> DataFrame:
    from tablescope.operators import findings

    frames = [
        findings.chart_manifest(eager_dataset(spark, folder, n)).select(
            F.col("dataset").alias("table_name"), "chart", "position", "kind", "feature", "title")
        for n in names
    ]
    return union_all(frames)


def report_of(spark: SparkSession, folder: str, name: str = WINE, as_of=None) -> DataFrame:
    """The whole report of one table as (line_no, line)."""
    from tablescope.operators import findings

    ds = eager_dataset(spark, folder, name)
    ds.extras["logical_bytes"] = columns.table_overview(ds.source).select(F.lit(name).alias("dataset"), "logical_bytes")
    return findings.report(ds, _meta(ds, as_of)).select("line_no", "line")


# --- DuckDB statements of the same results over the same tables, used by the tests ---
# Numeric columns of the three typed tables, in table order.
WINE_NUMERIC = (
    "sample_id", "fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
    "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol", "quality",
    "cellar_days", "bottle_price",
)
SUBSCRIBER_NUMERIC = (
    "record_id", "account_id", "monthly_amount", "total_revenue", "age", "tenure_days", "sessions_count",
    "avg_usage_minutes", "support_minutes", "discount_rate", "balance", "legacy_score", "nps",
)
CAMPAIGN_NUMERIC = ("row_id", "spend_amount", "impressions_count", "ctr", "avg_watch_minutes", "budget_days", "Conversion")


def _x(col: str) -> str:
    return f'CASE WHEN isnan(CAST("{col}" AS DOUBLE)) THEN NULL ELSE CAST("{col}" AS DOUBLE) END'


def _long_sql(table: str, cols) -> str:
    """ordinal, column_name, x over all numeric cells (NaN as NULL)."""
    parts = [f"SELECT {i} AS ordinal, '{c}' AS column_name, {_x(c)} AS x FROM {table}" for i, c in enumerate(cols)]
    return " UNION ALL ".join(parts)


def _summary_sql(table: str, cols) -> str:
    return f"""
WITH c AS ({_long_sql(table, cols)})
SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, max(x) AS max
FROM c GROUP BY ordinal, column_name"""


def _quantile_sql(table: str, cols) -> str:
    return f"""
WITH c AS ({_long_sql(table, cols)})
SELECT column_name, quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, quantile_cont(x, 0.95) AS p95
FROM c GROUP BY ordinal, column_name"""


def _skew_sql(table: str, cols) -> str:
    return f"""
WITH c AS ({_long_sql(table, cols)})
SELECT column_name, count(x) AS m,
       CASE WHEN count(x) < 3 THEN NULL WHEN min(x) = max(x) THEN 0.0 ELSE skewness(x) END AS skew
FROM c GROUP BY ordinal, column_name"""


def _tukey_sql(table: str, cols) -> str:
    return f"""
WITH c AS ({_long_sql(table, cols)}),
q AS (SELECT ordinal, column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3, count(x) AS m
      FROM c GROUP BY ordinal, column_name),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence FROM q)
SELECT f.column_name, f.low_fence, f.high_fence,
       CAST(count(*) FILTER (WHERE c.x < f.low_fence) AS BIGINT) AS n_low,
       CAST(count(*) FILTER (WHERE c.x > f.high_fence) AS BIGINT) AS n_high,
       CASE WHEN f.m > 0 THEN (count(*) FILTER (WHERE c.x < f.low_fence) + count(*) FILTER (WHERE c.x > f.high_fence)) / f.m END AS rate
FROM f JOIN c USING (ordinal) GROUP BY f.ordinal, f.column_name, f.low_fence, f.high_fence, f.m"""


def _pairs_sql(table: str, cols) -> str:
    """a, b, column_a, column_b, n, r for every pair a < b."""
    parts = []
    for i, a in enumerate(cols):
        for j in range(i + 1, len(cols)):
            b = cols[j]
            parts.append(
                f"SELECT {i} AS a, {j} AS b, '{a}' AS column_a, '{b}' AS column_b, regr_count(y, x) AS n, "
                f"CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 "
                f"THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END AS r "
                f"FROM (SELECT {_x(a)} AS x, {_x(b)} AS y FROM {table})"
            )
    return " UNION ALL ".join(parts)


NUMERIC_SUMMARY_SQL = _summary_sql(WINE, WINE_NUMERIC)
NUMERIC_QUANTILES_SQL = _quantile_sql(WINE, WINE_NUMERIC)
SKEWNESS_SQL = _skew_sql(SUBSCRIBERS, SUBSCRIBER_NUMERIC)
TUKEY_OUTLIERS_SQL = _tukey_sql(SUBSCRIBERS, SUBSCRIBER_NUMERIC)
CORRELATION_MATRIX_SQL = f"SELECT column_a, column_b, CAST(n AS BIGINT) AS n, r FROM ({_pairs_sql(WINE, WINE_NUMERIC)})"
TOP_CORRELATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC, a, b) AS INTEGER) AS rank, column_a, column_b, CAST(n AS BIGINT) AS n, r
FROM ({_pairs_sql(WINE, WINE_NUMERIC)}) WHERE r IS NOT NULL AND abs(r) >= 0.3
ORDER BY abs(r) DESC, a, b LIMIT 6"""
TOP_VARIANCE_COLUMNS_SQL = f"""
WITH c AS ({_long_sql(CAMPAIGNS, CAMPAIGN_NUMERIC)}),
v AS (SELECT ordinal, column_name, var_samp(x) AS variance FROM c GROUP BY ordinal, column_name)
SELECT CAST(row_number() OVER (ORDER BY variance DESC NULLS LAST, ordinal) AS INTEGER) AS rank, column_name, variance
FROM v ORDER BY variance DESC NULLS LAST, ordinal LIMIT 12"""
TARGET_CLASSES_SQL = """
SELECT quality AS value, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM wine_samples WHERE quality IS NOT NULL GROUP BY quality
HAVING (SELECT count(DISTINCT quality) FROM wine_samples) BETWEEN 1 AND 10"""
TEXT_TARGET_CLASSES_SQL = """
SELECT "Churn" AS value, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM subscriber_extract WHERE "Churn" IS NOT NULL GROUP BY "Churn"
HAVING (SELECT count(DISTINCT "Churn") FROM subscriber_extract) BETWEEN 1 AND 10"""
TARGET_HISTOGRAM_SQL = f"""
WITH v AS (SELECT {_x("Conversion")} AS x FROM campaign_results),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS a,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS b,
             count(DISTINCT x) AS nd FROM v WHERE x IS NOT NULL),
e AS (SELECT i AS bin, (i - 1) * ((b - a) / 20) + a AS lo, CASE WHEN i = 20 THEN b ELSE i * ((b - a) / 20) + a END AS hi
      FROM r, range(1, 21) t(i) WHERE nd > 10)
SELECT CAST(e.bin AS INTEGER) AS bin, e.lo, e.hi,
       CAST(count(v.x) FILTER (WHERE v.x >= e.lo AND (v.x < e.hi OR (e.bin = 20 AND v.x <= e.hi))) AS BIGINT) AS n
FROM e, v GROUP BY e.bin, e.lo, e.hi"""
EQUAL_WIDTH_BINS_SQL = f"""
WITH v AS (SELECT {_x("support_minutes")} AS x FROM subscriber_extract),
r AS (SELECT min(x) AS a, max(x) AS b FROM v WHERE x IS NOT NULL),
s AS (SELECT a, b,
             CASE WHEN a = b THEN a - (CASE WHEN a = 0 THEN 0.001 ELSE abs(a) * 0.001 END) ELSE a END AS lo0,
             CASE WHEN a = b THEN a + (CASE WHEN a = 0 THEN 0.001 ELSE abs(a) * 0.001 END) ELSE b END AS hi0
      FROM r WHERE a IS NOT NULL),
e AS (SELECT i AS bin,
             CASE WHEN i = 1 AND a <> b THEN lo0 - (b - a) * 0.001 ELSE (i - 1) * ((hi0 - lo0) / 8) + lo0 END AS lo,
             CASE WHEN i = 8 THEN hi0 ELSE i * ((hi0 - lo0) / 8) + lo0 END AS hi
      FROM s, range(1, 9) t(i))
SELECT CAST(e.bin AS INTEGER) AS bin, e.lo, e.hi,
       CAST(count(v.x) FILTER (WHERE v.x > e.lo AND v.x <= e.hi) AS BIGINT) AS n
FROM e, v GROUP BY e.bin, e.lo, e.hi"""
DUPLICATE_ROWS_SQL = """
SELECT CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS n_duplicates
FROM (SELECT *, count(*) AS c FROM subscriber_extract GROUP BY ALL)"""
NEGATIVE_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {_x(c)} < 0) AS BIGINT) AS n_negative FROM subscriber_extract "
    f"HAVING count(*) FILTER (WHERE {_x(c)} < 0) > 0"
    for c in SUBSCRIBER_NUMERIC
    if any(h in c.lower() for h in DEFAULT.non_negative_hints)
)
DROP_MISSING_SQL = "SELECT * FROM wine_samples WHERE quality IS NOT NULL"
NUMERIC_CELLS_SQL = f"SELECT column_name, x AS value FROM ({_long_sql(WINE, WINE_NUMERIC)})"
STRONGEST_DRIVER_SQL = f"""
WITH p AS (
  {" UNION ALL ".join(
      f"SELECT {i} AS f, '{c}' AS feature, regr_count(y, x) AS n, "
      f"CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 "
      f"THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END AS r "
      f"FROM (SELECT {_x(c)} AS x, {_x('Conversion')} AS y FROM campaign_results WHERE {_x('Conversion')} IS NOT NULL)"
      for i, c in enumerate(CAMPAIGN_NUMERIC) if c != "Conversion")})
SELECT feature, CAST(n AS BIGINT) AS n, r FROM p
WHERE r IS NOT NULL AND (SELECT count(DISTINCT {_x('Conversion')}) FROM campaign_results) >= 2
ORDER BY abs(r) DESC, f LIMIT 1"""
TARGET_CORRELATIONS_SQL = f"""
WITH p AS (
  {" UNION ALL ".join(
      f"SELECT {i} AS f, '{c}' AS feature, regr_count(y, x) AS n, "
      f"CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 "
      f"THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END AS r "
      f"FROM (SELECT {_x(c)} AS x, {_x('quality')} AS y FROM wine_samples WHERE quality IS NOT NULL)"
      for i, c in enumerate(WINE_NUMERIC) if c != "quality")})
SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC, f) AS INTEGER) AS rank, feature, CAST(n AS BIGINT) AS n, r FROM p
WHERE r IS NOT NULL AND abs(r) >= 0.15
  AND (SELECT count(DISTINCT quality) FROM wine_samples) >= 2
  AND (SELECT count(*) FROM wine_samples WHERE quality IS NOT NULL) >= 10
ORDER BY abs(r) DESC, f LIMIT 6"""


def table_profile_of(spark: SparkSession, folder: str, name: str = "lineitem") -> DataFrame:
    """One row per column of a whole table (no row cap): type, null counts,
    distinct count, and for numeric columns moments, exact quantiles and
    Tukey outlier counts."""
    ds = dataset(spark, folder, name)
    prof = columns.column_profile(ds).select(*ds.keys, "column_name", "dtype", "non_null", "nulls", "null_frac", "n_distinct")
    mom = stats.moments(ds).select(*ds.keys, "mean", "std", "min", "max", "skew")
    q = stats.quantiles(ds).select(*ds.keys, *stats.SUMMARY_NAMES)
    t = stats.tukey(ds).select(*ds.keys, "n_low", "n_high")
    out = prof.join(mom, ds.keys, "left").join(q, ds.keys, "left").join(t, ds.keys, "left")
    return out.select(
        F.col("ordinal").cast("int").alias("ordinal"), "column_name", "dtype", "non_null", "nulls", "null_frac",
        "n_distinct", "mean", "std", "min", "p05", "q1", "median", "q3", "p95", "max", "skew", "n_low", "n_high",
    )

# Columns of the subscriber extract with their type names, in table order.
SUBSCRIBER_COLUMNS = (
    ("record_id", "bigint"), ("account_id", "bigint"), ("signup_date", "string"), ("last_login", "string"),
    ("plan", "string"), ("monthly_amount", "double"), ("total_revenue", "double"), ("age", "int"),
    ("tenure_days", "int"), ("sessions_count", "bigint"), ("avg_usage_minutes", "double"),
    ("support_minutes", "double"), ("discount_rate", "double"), ("balance", "double"), ("source_system", "string"),
    ("legacy_score", "double"), ("nps", "int"), ("Churn", "string"), ("notes", "string"), ("exported_at", "timestamp"),
)


def _profile_sql(table: str, cols) -> str:
    parts = []
    for i, (c, t) in enumerate(cols):
        v = f'CASE WHEN isnan("{c}") THEN NULL ELSE "{c}" + 0.0 END' if t == "double" else f'"{c}"'
        parts.append(
            f"SELECT {i} AS ordinal, '{c}' AS column_name, '{t}' AS dtype, count(v) AS non_null, count(*) - count(v) AS nulls, "
            f"CASE WHEN count(*) > 0 THEN (count(*) - count(v)) / count(*) ELSE 0.0 END AS null_frac, "
            f"count(DISTINCT v) AS n_distinct, count(*) AS n_rows FROM (SELECT {v} AS v FROM {table})"
        )
    return " UNION ALL ".join(parts)


_SUB_PROFILE = _profile_sql(SUBSCRIBERS, SUBSCRIBER_COLUMNS)
COLUMN_PROFILE_SQL = f"""
SELECT CAST(ordinal AS INTEGER) AS ordinal, column_name, dtype, CAST(non_null AS BIGINT) AS non_null,
       CAST(nulls AS BIGINT) AS nulls, null_frac, CAST(n_distinct AS BIGINT) AS n_distinct
FROM ({_SUB_PROFILE})"""
CONSTANT_COLUMNS_SQL = f"""
SELECT CAST(ordinal AS INTEGER) AS ordinal, column_name, CAST(n_distinct AS BIGINT) AS n_distinct
FROM ({_SUB_PROFILE}) WHERE n_distinct <= 1"""
HIGH_MISSING_COLUMNS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY null_frac DESC, ordinal) AS INTEGER) AS rank, CAST(ordinal AS INTEGER) AS ordinal,
       column_name, null_frac
FROM ({_SUB_PROFILE}) WHERE n_rows > 0 AND null_frac >= 0.3"""
ID_COLUMNS_SQL = f"""
SELECT CAST(ordinal AS INTEGER) AS ordinal, column_name, n_distinct / n_rows AS unique_ratio
FROM ({_SUB_PROFILE}) WHERE n_rows > 0 AND null_frac <= 0.2 AND n_distinct / n_rows >= 0.98"""
TABLE_OVERVIEW_SQL = "SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(20 AS INTEGER) AS n_cols, CAST(" + " + ".join(
    (f'coalesce(strlen("{c}"), 0)' if t == "string" else f'CASE WHEN "{c}" IS NULL THEN 0 ELSE {4 if t == "int" else 8} END')
    for c, t in SUBSCRIBER_COLUMNS
).join(["sum(", ")"]) + f" AS BIGINT) AS logical_bytes FROM {SUBSCRIBERS}"
VALUE_FREQUENCIES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, \"{c}\" AS value, CAST(count(*) AS BIGINT) AS n FROM {SUBSCRIBERS} "
    f"WHERE \"{c}\" IS NOT NULL GROUP BY \"{c}\""
    for c, t in SUBSCRIBER_COLUMNS if t == "string"
)
QUANTILE_BINS_SQL = f"""
WITH v AS (SELECT x FROM (SELECT {_x("alcohol")} AS x FROM {WINE}) WHERE x IS NOT NULL),
e AS (SELECT list_sort(list_distinct(quantile_cont(x, [0, 0.125, 0.25, 0.375, 0.5, 0.625, 0.75, 0.875, 1]))) AS edges
      FROM v HAVING count(x) > 0),
b AS (SELECT i AS bin, edges[i] AS lo, edges[i + 1] AS hi FROM e, range(1, len(e.edges)) t(i)
      UNION ALL SELECT 1 AS bin, edges[1] AS lo, edges[1] AS hi FROM e WHERE len(edges) = 1)
SELECT CAST(b.bin AS INTEGER) AS bin, b.lo, b.hi,
       CAST(count(v.x) FILTER (WHERE (b.bin = 1 AND v.x >= b.lo AND v.x <= b.hi) OR (b.bin > 1 AND v.x > b.lo AND v.x <= b.hi)) AS BIGINT) AS n
FROM b, v GROUP BY b.bin, b.lo, b.hi"""


def column_histograms_of(spark: SparkSession, folder: str, name: str = WINE, n_bins: int = 20) -> DataFrame:
    """Equal-width histogram of every numeric column (the data behind
    per-column distribution charts): column_name, bin, lo, hi, n.  Bins are
    [lo, hi) over [min, max], the last closed; all bins are returned."""
    ds = dataset(spark, folder, name)
    h = bins.histogram(ds.numeric_cells().select(*ds.keys, "x"), ds.keys, n_bins)
    names = ds.numeric_columns.select(*ds.keys, "column_name")
    return h.join(F.broadcast(names), ds.keys).select("column_name", "bin", "lo", "hi", "n")
_NUM = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
TARGET_SUMMARY_SQL = f"""
SELECT 'wine_samples' AS table_name, 'quality' AS target, CAST(count(quality) AS BIGINT) AS non_null,
       CAST(count(DISTINCT quality) AS BIGINT) AS n_distinct, CAST(count(DISTINCT quality) AS BIGINT) AS n_distinct_numeric
FROM wine_samples
UNION ALL
SELECT 'subscriber_extract', 'Churn', CAST(count("Churn") AS BIGINT), CAST(count(DISTINCT "Churn") AS BIGINT),
       CAST(count(DISTINCT CASE WHEN regexp_full_match(trim("Churn"), '{_NUM}') THEN CAST(trim("Churn") AS DOUBLE) END) AS BIGINT)
FROM subscriber_extract
UNION ALL
SELECT 'campaign_results', 'Conversion', CAST(count({_x("Conversion")}) AS BIGINT),
       CAST(count(DISTINCT {_x("Conversion")} + 0.0) AS BIGINT), CAST(count(DISTINCT {_x("Conversion")} + 0.0) AS BIGINT)
FROM campaign_results"""
