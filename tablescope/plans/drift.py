"""What changed in the columns of an uploaded file since the one before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.functions import values as V
from tablescope.operators import columns, stats
from tablescope.options import DEFAULT, ProfileOptions
from tablescope.plans.uploads import Uploads, load
from tablescope.sources.tables import read_table


def previous_uploads(headers: DataFrame, registry: DataFrame) -> DataFrame:
    """upload_id, previous_id, next_id: the neighbours of each registered file among those with the same column names.

    They are ordered by their first ``uploaded_at`` (files without one come
    first), ties by ``upload_id``; how often or how late a file was registered
    doesn't matter.  Only ids, times and a digest of the names are ordered."""
    when = registry.groupBy("upload_id").agg(F.min("uploaded_at").alias("at"))
    files = headers.join(when, "upload_id").select("upload_id", "at", V.row_digest(F.col("names")).alias("layout"))
    w = Window.partitionBy("layout").orderBy("at", "upload_id")
    return files.select("upload_id", F.lag("upload_id").over(w).alias("previous_id"), F.lead("upload_id").over(w).alias("next_id"))


def new_values(texts: DataFrame, order: DataFrame) -> DataFrame:
    """upload_id, ordinal, n_new: distinct cell texts that the previous file's column lacks.

    Each text is counted once for its own file and once as known to the next
    one, so that both meet in a single aggregate, as digests of a fixed width."""
    texts = texts.select("upload_id", "ordinal", F.unhex(F.sha2(F.col("cell").cast("binary"), 256)).alias("text"))
    sides = F.array(F.struct(F.col("upload_id").alias("file"), F.lit(True).alias("own")), F.struct(F.col("next_id").alias("file"), F.lit(False).alias("own")))
    seen = texts.join(order, "upload_id").select("ordinal", "text", F.inline(sides)).filter("file is not null")
    new = seen.groupBy("file", "ordinal", "text").agg(F.bool_and("own").alias("new"))
    return new.groupBy(F.col("file").alias("upload_id"), "ordinal").agg(F.count_if("new").alias("n_new"))


def profile_drift(u: Uploads, registry: DataFrame, options: ProfileOptions = DEFAULT) -> DataFrame:
    """One row per column of every file that has a previous one of the same layout.

    Type, share of missing cells and mean of the column in both files, and
    ``n_new``, the number of distinct texts that weren't there before.  The mean
    is null for columns that aren't numeric or hold no value."""
    ds = u.dataset
    order = previous_uploads(u.parsed.headers, registry)
    figures = columns.column_profile(ds).join(stats.moments(ds, options).select(*ds.keys, "mean"), ds.keys, "left").select(
        *ds.keys, "column_name", F.col("dtype").alias("inferred_type"), "null_frac", "mean")
    before = figures.select(
        F.col("upload_id").alias("previous_id"), "ordinal", F.col("inferred_type").alias("previous_type"),
        F.col("null_frac").alias("previous_null_frac"), F.col("mean").alias("previous_mean"))
    pairs = figures.join(order.filter("previous_id is not null").drop("next_id"), "upload_id")
    out = pairs.join(before, ["previous_id", "ordinal"]).join(new_values(ds.extras["cell_texts"], order), ds.keys, "left")
    return out.select(
        "upload_id", "previous_id", "ordinal", "column_name", "inferred_type", "previous_type", "null_frac", "previous_null_frac",
        "mean", "previous_mean", F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new"))


def upload_profile_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Every registered upload against the previous one of the same layout, column by column."""
    return profile_drift(load(spark, folder), read_table(spark, folder, "uploads"))
