"""Profiles of every uploaded CSV file at once, keyed by ``upload_id``.

The files are parsed once (:func:`tablescope.sources.uploads.parse_uploads`),
typed per column, and wrapped as one keyed :class:`Dataset`; every operator
then runs for all files in the same job.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions import values as V
from tablescope.operators import bins, columns, correlate, quality, stats
from tablescope.operators.dataset import Dataset
from tablescope.operators.products import pair_sums
from tablescope.operators.quantiles import union_all
from tablescope.operators.stage import materialize
from tablescope.operators.target import detect_targets
from tablescope.options import DEFAULT, MISSING_TOKENS, ProfileOptions
from tablescope.sources import record_cells
from tablescope.sources import uploads as U
from tablescope.sources.tables import read_table

BY = ["upload_id"]
NUMERIC_TYPES = ("bigint", "double")
#: Bits for what the cells of a column look like; together they give its type.
KINDS = {"bigint": 1, "double": 2, "boolean": 4, "string": 8}


@dataclass
class Uploads:
    parsed: U.ParsedUploads
    cells: DataFrame  # upload_id, record_no, ordinal, column_name, cell
    types: DataFrame  # upload_id, ordinal, column_name, inferred_type, n_missing
    typed: Dataset
    options: ProfileOptions = DEFAULT

    @cached_property
    def dataset(self) -> Dataset:
        """The typed Dataset, written once on first use (profiles run many operators on it)."""
        return typed_dataset(self.parsed.records.sparkSession, self.parsed, options=self.options, written=True)[0]


def with_file_values(records: DataFrame, files: DataFrame, by: list[str], block: int) -> DataFrame:
    """Records with the columns of ``files``, which has one row per file.

    They meet per block of ``block`` records: a file's row is repeated for each
    of its blocks.  So a large file is spread over many tasks, in this join and
    in the aggregates that follow it.  Where ``files`` has the number of each
    file's last record as ``_last``, the records aren't read for it."""
    if "_last" not in files.columns:
        files = files.join(records.groupBy(*by).agg(F.max("record_no").alias("_last")), by)
    of_block = files.filter("_last is not null").withColumn(
        "_block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(F.col("_last") / block)))
    ).drop("_last")
    return records.withColumn("_block", F.floor(F.col("record_no") / block)).join(of_block, [*by, "_block"]).drop("_block")


def x_of(cell: Column, dtype: Column) -> Column:
    """A cell of a numeric column as a double."""
    ok = ~U.is_missing_cell(cell) & dtype.isin(*NUMERIC_TYPES)
    return F.when(ok, cell.try_cast("double"))


def key_of(cell: Column, dtype: Column) -> Column:
    """A text that is equal for cells that denote the same value of the column's type."""
    as_long = cell.try_cast("bigint").cast("string")
    k = (
        F.when(dtype == "bigint", F.coalesce(as_long, cell))
        .when(dtype == "double", (cell.try_cast("double") + F.lit(0.0)).cast("string"))
        .when(dtype == "boolean", F.lower(cell))
        .otherwise(cell)
    )
    return F.when(~U.is_missing_cell(cell), k)


def typed_dataset(spark: SparkSession, parsed: U.ParsedUploads, records: DataFrame | None = None,
                  by: list[str] | None = None, targets: DataFrame | None = None, tables: DataFrame | None = None,
                  options: ProfileOptions = DEFAULT, written: bool = False) -> tuple[Dataset, DataFrame, DataFrame]:
    """Type each column and build the keyed Dataset.

    ``records`` (default: all data records) may be a subset, e.g. the first
    rows under a row cap, with extra key columns ``by``; types are inferred on
    that subset.  ``tables`` (by, upload_id) lists what is profiled, by default
    every file with a header, also those without a record.  ``targets`` (by,
    target, target_ordinal) overrides detection.  With ``written``, the cells
    and what is known of each file are written once, for many operators to read.
    """
    by = by or BY

    def step(df: DataFrame, name: str) -> DataFrame:
        return materialize(df, name) if written else df

    recs = records if records is not None else parsed.records.filter(F.col("record_no") >= 1)  # before the headers, which then come from them
    hdr = parsed.headers.select("upload_id", "names", "n_cols")
    if tables is not None:
        hdr = tables.select(*dict.fromkeys([*by, "upload_id"])).distinct().join(hdr, "upload_id")
    recs = recs.select(*by, "record_no", "fields")
    sizes = recs.groupBy(*by).agg(F.max("record_no").alias("_last"), F.count(F.lit(1)).alias("n_rows"))
    keys = step(hdr.select(*by, "names", "n_cols").join(sizes, by, "left"), "tables")
    r = with_file_values(recs, keys, by, options.line_block)
    raw_cells = r.select(
        *by, "record_no", F.posexplode("names").alias("ordinal", "column_name"), "fields"
    ).select(
        *by, "record_no", F.col("ordinal").cast("int").alias("ordinal"), "column_name",
        F.try_element_at(F.col("fields"), F.col("ordinal") + 1).alias("cell"),
    )
    # What a column holds needs no names: cells past the header drop out, and trailing ones that a record lacks are missing.
    c, kind, n = F.col("cell"), F.col("kind"), F.col("n")
    cell_texts = recs.select(*by, F.posexplode("fields").alias("ordinal", "cell")).filter(~U.is_missing_cell(c))
    if written:  # most texts of a column are there many times: they are typed once each
        cell_texts = step(cell_texts.groupBy(*by, "ordinal", "cell").agg(F.count(F.lit(1)).alias("n")), "cell_texts")
    else:
        cell_texts = cell_texts.withColumn("n", F.lit(1).cast("bigint"))
    number = F.when(c.contains(".") | c.contains("e") | c.contains("E"), KINDS["double"]).otherwise(KINDS["bigint"])
    held = cell_texts.select(
        *by, "ordinal", "cell", "n",
        F.when(c.rlike(V.NUMBER_PATTERN), number).when(V.is_boolean_token(c), KINDS["boolean"]).otherwise(KINDS["string"]).alias("kind"))
    x = F.when(kind <= KINDS["double"], V.finite(c.try_cast("double")))
    agg = held.withColumn("x", x).groupBy(*by, "ordinal").agg(
        F.sum(n).alias("n_present"), F.bit_or("kind").alias("kinds"),
        F.try_divide(F.sum(F.col("x") * n), F.sum(F.when(F.col("x").isNotNull(), n))).alias("mean"),
    )
    cols = keys.select(*by, "n_rows", F.posexplode("names").alias("ordinal", "column_name"))
    kinds = F.col("kinds")
    typ = (
        F.when(kinds.isNull(), F.lit("double"))
        .when(kinds == KINDS["bigint"], F.lit("bigint"))
        .when(kinds < KINDS["boolean"], F.lit("double"))
        .when(kinds == KINDS["boolean"], F.lit("boolean"))
        .otherwise(F.lit("string"))
    )
    types = step(cols.join(agg, [*by, "ordinal"], "left").select(
        *by, F.col("ordinal").cast("int").alias("ordinal"), "column_name", typ.alias("inferred_type"),
        (F.coalesce("n_rows", F.lit(0)) - F.coalesce("n_present", F.lit(0))).cast("bigint").alias("n_missing"), "mean",
    ), "columns")
    columns_df = types.select(
        *by, "ordinal", "column_name", F.col("inferred_type").alias("dtype"),
        F.col("inferred_type").isin(*NUMERIC_TYPES).alias("is_numeric"),
    )
    tgt = targets if targets is not None else detect_targets(columns_df, by, options)
    tgt = tgt.select(*by, "target", "target_ordinal", "target_dtype") if "target_dtype" in tgt.columns else tgt.join(
        columns_df.select(*by, F.col("ordinal").alias("target_ordinal"), F.col("dtype").alias("target_dtype")),
        [*by, "target_ordinal"], "left",
    ).select(*by, "target", "target_ordinal", "target_dtype")
    tgt = step(tgt, "targets")
    # Of each file: the types of its columns, and about what their numbers are shifted by.
    letter = F.create_map(*[F.lit(x) for item in record_cells.LETTERS.items() for x in item])[F.col("inferred_type")]
    shift = F.coalesce(V.finite(F.col("mean")), F.lit(0.0))
    in_order = F.array_sort(F.collect_list(F.struct("ordinal", letter.alias("type"), shift.alias("shift"))))
    type_arr = types.groupBy(*by).agg(in_order.alias("_of")).select(
        *by, F.array_join(F.col("_of")["type"], "").alias("types"), F.col("_of")["shift"].alias("shift"))
    typed_files = keys.join(type_arr, by).join(tgt.select(*by, "target_ordinal"), by, "left")
    tr = with_file_values(recs, step(typed_files.drop("n_rows", "names", "n_cols"), "typed_tables"), by, options.line_block)

    def xl_of(cell, dtype):
        return F.when((dtype == "bigint") & ~U.is_missing_cell(cell), cell.try_cast("bigint"))

    def typed(cells: DataFrame) -> DataFrame:
        """Cells or texts with their value as a number (``x``, of whole ones also ``whole``) or else as ``text``."""
        cell, dtype = F.col("cell"), F.col("dtype")
        found = cells.join(columns_df.select(*by, "ordinal", "dtype"), [*by, "ordinal"]).withColumn("whole", xl_of(cell, dtype))
        found = found.withColumn("x", x_of(cell, dtype)).withColumn(
            "text", F.when((dtype != "double") & F.col("whole").isNull(), key_of(cell, dtype)))
        return found.withColumn("number", F.when(F.col("whole").isNull(), F.col("x") + F.lit(0.0))).drop("dtype")

    def read_cells() -> DataFrame:
        cells = typed(raw_cells.drop("column_name"))
        return step(cells.select(*by, "record_no", "ordinal", "cell", "x", V.typed_key_text().alias("key"), F.col("whole").alias("xl")), "cells")

    t_cell = F.try_element_at("fields", F.col("target_ordinal") + 1)
    t = F.when(F.col("target_ordinal").isNotNull(), V.coerce_number(t_cell))

    def read_numbers(of: DataFrame) -> DataFrame:
        """Each record's numbers, as they are and less about the mean of their column, and its outcome."""
        return record_cells.numbers(of.select(*by, t.alias("t"), "fields", "types", "shift"), [*by, "t"])

    def column_sums() -> DataFrame:
        """``pair_sums`` of the columns, in which the outcome stands in the two places before the first."""
        near = (t - F.try_element_at("shift", F.col("target_ordinal") + 1)).alias("t")
        return pair_sums(tr.select(*by, near, "fields", "types", "shift"), by, record_cells.outcome_and_numbers, first=-2)

    def outcome_by(features: DataFrame) -> DataFrame:
        """by, feature, x, y: the column ``f`` of each table in ``features`` and its outcome, record by record."""
        cell = F.try_element_at("fields", F.col("f") + 1)
        return tr.join(features, by).select(*by, "feature", F.when(~U.is_missing_cell(cell), cell.try_cast("double")).alias("x"), t.alias("y"))

    rows = keys.select(*by, F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))
    ds = Dataset(spark, by, columns_df, rows, read_cells, lambda: step(read_numbers(tr), "vectors"))
    if written:
        ds.eager()
    ds.extras["targets"] = tgt
    ds.extras["filled"] = types.select(*by, "ordinal", "n_missing")
    ds.extras["cell_texts"] = cell_texts
    ds.extras["texts"] = lambda: typed(cell_texts).select(*by, "ordinal", "cell", V.typed_key_text().alias("key"), "n")
    ds.extras["typed_long"] = lambda: typed(cell_texts).select(*by, "ordinal", "whole", "number", "text", "n")
    ds.extras["row_digests"] = lambda: record_cells.digests(tr.select(*by, "fields", "types"), by)
    ds.extras["column_sums"] = column_sums
    ds.extras["outcome_by"] = outcome_by

    def centred(all_values: bool, tables: DataFrame | None = None) -> DataFrame:
        """The vectors less about the mean of each column; of some ``tables`` (by) only, they are read from the records."""
        near = F.col("near") if all_values else F.transform("near", lambda x, i: F.when(F.col("exact")[i], x).otherwise(F.col("v")[i]))
        vectors = ds.vectors if tables is None else read_numbers(tr.join(tables, by, "left_semi"))
        return vectors.select(*by, near.alias("v"), "t")

    ds.extras["centred"] = centred
    return ds, raw_cells, types.drop("mean")


def parsed_files(spark: SparkSession, folder: str, options: ProfileOptions = DEFAULT) -> U.ParsedUploads:
    """The uploaded files of a folder, of which only what is used is parsed."""
    return U.parse_uploads(read_table(spark, folder, "upload_lines"), read_table(spark, folder, "uploads"), options)


def load(spark: SparkSession, folder: str, options: ProfileOptions = DEFAULT) -> Uploads:
    parsed = parsed_files(spark, folder, options)
    ds, raw_cells, types = typed_dataset(spark, parsed, options=options)
    return Uploads(parsed, raw_cells, types, ds, options)


# --- parsing results --------------------------------------------------------------

def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    u = load(spark, folder)
    return u.cells.select("upload_id", F.col("record_no").cast("bigint").alias("record_no"), "ordinal", "column_name", "cell")


def csv_encoding_detect(spark: SparkSession, folder: str) -> DataFrame:
    return parsed_files(spark, folder).encodings


def csv_dialect_detect(spark: SparkSession, folder: str) -> DataFrame:
    return parsed_files(spark, folder).dialects


def csv_header_names(spark: SparkSession, folder: str) -> DataFrame:
    h = parsed_files(spark, folder).headers
    return h.select(
        "upload_id", F.posexplode(F.arrays_zip(F.col("raw_names").alias("raw_name"), F.col("names").alias("column_name"))).alias("ordinal", "z")
    ).select("upload_id", F.col("ordinal").cast("int").alias("ordinal"), F.col("z.raw_name").alias("raw_name"), F.col("z.column_name").alias("column_name"))


def csv_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder).types


def row_cap(spark: SparkSession, folder: str, cap: int = DEFAULT.row_cap) -> DataFrame:
    """How many records of each file a row cap keeps, and on which line it cuts; no field is split for it."""
    parsed = parsed_files(spark, folder)
    data = parsed.record_starts.filter(F.col("record_no") >= 1)
    n = data.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_records"))
    out = parsed.record_starts.filter(F.col("record_no") == 0).select("upload_id").join(n, "upload_id", "left").select(
        "upload_id", F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records")
    ).withColumn("n_kept", F.least(F.col("n_records"), F.lit(cap)).cast("bigint"))
    last = data.select("upload_id", F.col("record_no").alias("n_kept"), F.col("first_line_no").alias("last_kept_line"))
    return out.join(last, ["upload_id", "n_kept"], "left").select(
        "upload_id", "n_records", "n_kept", F.col("last_kept_line").cast("bigint").alias("last_kept_line")
    )


def malformed_records(parsed: U.ParsedUploads) -> DataFrame:
    """Data records whose number of fields differs from their header's."""
    r = parsed.records.filter(F.col("record_no") >= 1).join(parsed.headers.select("upload_id", "n_cols"), "upload_id")
    return r.filter(F.col("n_fields") != F.col("n_cols")).select(
        "upload_id", F.col("record_no").cast("bigint").alias("record_no"), F.col("first_line_no").cast("bigint").alias("first_line_no"),
        F.col("n_fields").cast("int").alias("n_fields"), F.col("n_cols").cast("int").alias("n_expected"),
    )


def quarantine(parsed: U.ParsedUploads, out_path: str) -> DataFrame:
    """Write records whose field count differs from their header to
    ``out_path`` (with their fields, for review) and return the list.  The
    records stay in the profile: short ones with missing trailing cells, long
    ones cut to the header width."""
    bad = malformed_records(parsed)
    side = bad.join(parsed.records.select("upload_id", "record_no", "fields"), ["upload_id", "record_no"])
    side.write.parquet(out_path)
    return parsed.records.sparkSession.read.parquet(out_path).select(*bad.columns)


def malformed_record_quarantine(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    from tablescope.operators.stage import scratch_path

    return quarantine(parsed_files(spark, folder), out_path or scratch_path(spark, "quarantine"))


def missing_token_census(spark: SparkSession, folder: str) -> DataFrame:
    c = load(spark, folder).cells
    return c.filter(F.col("cell").isin(*MISSING_TOKENS)).groupBy("upload_id", "ordinal", "column_name", F.col("cell").alias("token")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    )


def numeric_coerce(spark: SparkSession, folder: str) -> DataFrame:
    c = load(spark, folder).cells
    return c.select("upload_id", F.col("record_no").cast("bigint").alias("record_no"), "ordinal", V.coerce_number(F.col("cell")).alias("value"))


def upload_overview(spark: SparkSession, folder: str) -> DataFrame:
    parsed = parsed_files(spark, folder)
    n_lines = parsed.lines.groupBy("upload_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_lines"))
    n_rows = parsed.record_starts.filter(F.col("record_no") >= 1).groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_rows"))
    out = n_lines.join(parsed.headers.select("upload_id", "n_cols"), "upload_id", "left").join(n_rows, "upload_id", "left")
    return out.select(
        "upload_id", "n_lines",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.col("n_cols").cast("int").alias("n_cols"),
    )


def upload_target_detection(spark: SparkSession, folder: str) -> DataFrame:
    u = load(spark, folder)
    t = u.typed.extras["targets"]
    return u.parsed.headers.select("upload_id").join(t, "upload_id", "left").select(
        "upload_id", "target", F.col("target_ordinal").cast("int").alias("ordinal")
    )


# --- profiles ------------------------------------------------------------------------

def upload_column_profiles(spark: SparkSession, folder: str) -> DataFrame:
    ds = load(spark, folder).dataset
    p = columns.column_profile(ds)
    return p.select(
        "upload_id", F.col("ordinal").cast("int").alias("ordinal"), "column_name", F.col("dtype").alias("inferred_type"),
        "non_null", "nulls", "null_frac", "n_distinct",
    )


def upload_numeric_profiles(spark: SparkSession, folder: str) -> DataFrame:
    ds = load(spark, folder).dataset
    m = stats.moments(ds)
    q = stats.quantiles(ds).select(*ds.keys, *stats.SUMMARY_NAMES)
    t = stats.tukey(ds).select(*ds.keys, "n_low", "n_high")
    out = m.join(q, ds.keys, "left").join(t, ds.keys, "left")
    return out.select(
        "upload_id", F.col("ordinal").cast("int").alias("ordinal"), "column_name", F.col("n").alias("m"), "mean", "std",
        "min", "p05", "q1", "median", "q3", "p95", "max", "n_low", "n_high",
    )


def upload_top_values(spark: SparkSession, folder: str, options: ProfileOptions = DEFAULT) -> DataFrame:
    from pyspark.sql import Window

    c = load(spark, folder).cells.filter(~U.is_missing_cell(F.col("cell")))
    f = c.groupBy("upload_id", "ordinal", "column_name", F.col("cell").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("upload_id", "ordinal").orderBy(F.col("n").desc(), "value")
    r = f.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= options.top_values)
    return r.select("upload_id", "ordinal", "column_name", F.col("rank").cast("int").alias("rank"), "value", F.col("n").cast("bigint").alias("n"))


def upload_date_columns(spark: SparkSession, folder: str) -> DataFrame:
    ds = load(spark, folder).dataset
    d = quality.datetime_columns(ds, typed_dates=False)
    return d.select("upload_id", F.col("ordinal").cast("int").alias("ordinal"), "column_name", "format", "parse_rate", "is_date")


def upload_top_correlations(spark: SparkSession, folder: str) -> DataFrame:
    ds = load(spark, folder).dataset
    return correlate.top_correlations(ds).select("upload_id", "rank", "column_a", "column_b", "n", "r")


def upload_target_correlations(spark: SparkSession, folder: str) -> DataFrame:
    ds = load(spark, folder).dataset
    return correlate.target_correlations(ds).select("upload_id", "rank", "target", "feature", "n", "r")


def target_charts(ds: Dataset, options: ProfileOptions = DEFAULT) -> DataFrame:
    """by, kind, value, bin, lo, hi, n, share: class counts for 1..class_limit
    distinct typed values, else a histogram of the coerced outcome."""
    from tablescope.operators.target import target_summary

    ts = target_summary(ds, options).filter(F.col("target").isNotNull())
    texts = ds.target_cells(ts).join(
        ts.select(*ds.by, F.col("target_ordinal").alias("ordinal"), "target_dtype", "n_distinct", "non_null"), ds.keys
    )
    few = texts.filter(F.col("n_distinct").between(1, options.class_limit))
    classes = few.groupBy(*ds.by, "key", "target_dtype", "non_null").agg(
        F.min("cell").alias("value"), F.sum("n").alias("n")
    )
    sort_num = F.when(F.col("target_dtype").isin(*NUMERIC_TYPES), F.col("key").try_cast("double"))
    classes = classes.select(
        *ds.by, F.lit("class").alias("kind"), "value", F.lit(None).cast("int").alias("bin"),
        F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"),
        F.col("n").cast("bigint").alias("n"), (F.col("n") / F.col("non_null")).alias("share"),
        sort_num.alias("_sn"), F.col("key").alias("_sk"),
    )
    many = texts.filter(F.col("n_distinct") > options.class_limit)
    long = many.select(*ds.by, V.coerce_number(F.col("cell")).alias("x"), "n").filter(F.col("x").isNotNull())
    hist = bins.histogram(long, ds.by, options.histogram_bins).select(
        *ds.by, F.lit("bin").alias("kind"), F.lit(None).cast("string").alias("value"), "bin", "lo", "hi", "n",
        F.lit(None).cast("double").alias("share"), F.lit(None).cast("double").alias("_sn"), F.lit(None).cast("string").alias("_sk"),
    )
    return classes.unionByName(hist)


def upload_target_charts(spark: SparkSession, folder: str) -> DataFrame:
    ds = load(spark, folder).dataset
    return target_charts(ds).select("upload_id", "kind", "value", "bin", "lo", "hi", "n", "share")


def upload_binned_driver(spark: SparkSession, folder: str) -> DataFrame:
    ds = load(spark, folder).dataset
    return bins.binned_target_mean(ds).select("upload_id", "feature", "bin", "lo", "hi", "n", "mean_target")


def distribution_insights(ds: Dataset, options: ProfileOptions = DEFAULT) -> DataFrame:
    sk = stats.skewed_columns(ds, options).select(
        *ds.by, F.lit("skew").alias("rule"), "rank", "column_name", F.col("skew").alias("value"), F.col("direction").alias("label")
    )
    orc = stats.outlier_rate_columns(ds, options).select(
        *ds.by, F.lit("outliers").alias("rule"), "rank", "column_name", F.col("rate").alias("value"), F.lit(None).cast("string").alias("label")
    )
    return sk.unionByName(orc)


def upload_distribution_insights(spark: SparkSession, folder: str) -> DataFrame:
    return distribution_insights(load(spark, folder).dataset).select("upload_id", "rule", "rank", "column_name", "value", "label")


def quality_scan(ds: Dataset, options: ProfileOptions = DEFAULT) -> DataFrame:
    ids = quality.id_columns(ds, options).join(columns.column_profile(ds).select(*ds.keys, "n_distinct"), ds.keys).select(
        *ds.by, F.lit("id").alias("rule"), "ordinal", "column_name", F.col("n_distinct").cast("double").alias("value")
    )
    const = quality.constant_columns(ds).select(
        *ds.by, F.lit("constant").alias("rule"), "ordinal", "column_name", F.col("n_distinct").cast("double").alias("value")
    )
    miss = quality.high_missing_columns(ds, options).select(
        *ds.by, F.lit("high_missing").alias("rule"), "ordinal", "column_name", F.col("null_frac").alias("value")
    )
    from tablescope.operators.findings import duplicates

    dup = duplicates(ds).filter(F.col("n_duplicates") > 0).select(
        *ds.by, F.lit("duplicates").alias("rule"), F.lit(None).cast("int").alias("ordinal"),
        F.lit(None).cast("string").alias("column_name"), F.col("n_duplicates").cast("double").alias("value"),
    )
    neg = quality.negative_values(ds, options).select(
        *ds.by, F.lit("negative").alias("rule"), "ordinal", "column_name", F.col("n_negative").cast("double").alias("value")
    )
    return union_all([ids, const, miss, dup, neg])


def upload_quality_scan(spark: SparkSession, folder: str) -> DataFrame:
    return quality_scan(load(spark, folder).dataset).select("upload_id", "rule", "column_name", "value")


def upload_chart_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The charts a report would carry for every uploaded file."""
    from tablescope.operators import findings

    ds = load(spark, folder).dataset
    return findings.chart_manifest(ds).select("upload_id", "chart", "position", "kind", "feature", "title")
