"""Averages by month and outcomes by category, for every uploaded file at once.

Both join each record with what is known of its file, a row per file, and add up
within the tasks that read the records; no record is shuffled as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.functions.dates import read_any
from tablescope.operators import columns, quality
from tablescope.options import DEFAULT, ProfileOptions
from tablescope.plans.uploads import BY, Uploads, key_of, load, with_file_values, x_of
from tablescope.sources.uploads import is_missing_cell


def _records_with(u: Uploads, files: DataFrame, options: ProfileOptions) -> DataFrame:
    records = u.parsed.records.filter(F.col("record_no") >= 1).select("upload_id", "record_no", "fields")
    return with_file_values(records, files, BY, options.line_block)


def _cell(ordinal):
    cell = F.try_element_at("fields", ordinal + 1)
    return F.when(~is_missing_cell(cell), cell)


def monthly_trends(u: Uploads, options: ProfileOptions = DEFAULT) -> DataFrame:
    """upload_id, date_column, month, ordinal, column_name, n_records, n, mean.

    Months are those of the first column of a file that holds dates; records
    without a readable date there are left out.  ``n_records`` counts the
    month's records and ``n`` those with a value in the numeric column."""
    ds = u.dataset
    dates = quality.datetime_columns(ds, options, typed_dates=False).filter("is_date").groupBy("upload_id").agg(
        F.min(F.struct("ordinal", "column_name", "format")).alias("date"))
    numeric = ds.columns.filter("is_numeric").groupBy("upload_id").agg(F.collect_list(F.struct("ordinal", "column_name", "dtype")).alias("numeric"))
    month = F.trunc(read_any(_cell(F.col("date.ordinal")), F.col("date.format")), "month")
    rows = _records_with(u, dates.join(numeric, "upload_id"), options).withColumn("month", month).filter(F.col("month").isNotNull())
    values = rows.select("upload_id", F.col("date.column_name").alias("date_column"), "month", F.inline(F.transform("numeric", lambda c: F.struct(
        c["ordinal"].alias("ordinal"), c["column_name"].alias("column_name"), x_of(_cell(c["ordinal"]), c["dtype"]).alias("x")))))
    return values.groupBy("upload_id", "date_column", "month", "ordinal", "column_name").agg(
        F.count(F.lit(1)).alias("n_records"), F.count("x").alias("n"), F.avg("x").alias("mean"))


def outcome_segments(u: Uploads, options: ProfileOptions = DEFAULT) -> DataFrame:
    """upload_id, target, ordinal, column_name, segment, outcome, n, share.

    How the outcomes of a file spread over the categories of its text and
    boolean columns, where both have 2 to ``class_limit`` values.  ``share`` is
    the outcome's part of the segment's records.  Of several texts for one
    value, such as ``true`` and ``True``, the smallest stands for all."""
    ds = u.dataset
    few = columns.column_profile(ds).filter(F.col("n_distinct").between(2, options.class_limit)).select("upload_id", "ordinal", "column_name", "dtype")
    outcome = ds.extras["targets"].select("upload_id", "target", F.col("target_ordinal").alias("ordinal")).join(
        few.drop("column_name"), ["upload_id", "ordinal"]).select("upload_id", "target", F.struct("ordinal", "dtype").alias("outcome"))
    sides = few.filter(F.col("dtype").isin("string", "boolean")).join(outcome, "upload_id").filter(F.col("ordinal") != F.col("outcome.ordinal"))
    files = sides.groupBy("upload_id", "target", "outcome").agg(F.collect_list(F.struct("ordinal", "column_name", "dtype")).alias("sides"))
    rows = _records_with(u, files, options).withColumn("o", _cell(F.col("outcome.ordinal")))
    pairs = rows.select("upload_id", "target", "o", key_of(F.col("o"), F.col("outcome.dtype")).alias("o_key"), F.inline(F.transform("sides", lambda c: F.struct(
        c["ordinal"].alias("ordinal"), c["column_name"].alias("column_name"), _cell(c["ordinal"]).alias("s"), key_of(_cell(c["ordinal"]), c["dtype"]).alias("s_key")))))
    counts = pairs.groupBy("upload_id", "target", "ordinal", "column_name", "s_key", "o_key").agg(
        F.count(F.lit(1)).alias("n"), F.min("s").alias("s"), F.min("o").alias("o"))
    named = counts.select(
        "*", F.min("s").over(Window.partitionBy("upload_id", "ordinal", "s_key")).alias("segment"),
        F.min("o").over(Window.partitionBy("upload_id", "o_key")).alias("outcome")).filter("s_key is not null and o_key is not null")
    share = F.col("n") / F.sum("n").over(Window.partitionBy("upload_id", "ordinal", "s_key"))
    return named.select("upload_id", "target", "ordinal", "column_name", "segment", "outcome", "n", share.alias("share"))


def upload_monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly averages of the numeric columns of every dated upload."""
    return monthly_trends(load(spark, folder))


def upload_outcome_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome classes by category of every upload that has an outcome column."""
    return outcome_segments(load(spark, folder))
