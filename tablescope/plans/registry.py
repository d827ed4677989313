"""The upload registry: validation of registered uploads and an idempotent merge."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.options import DEFAULT, ProfileOptions
from tablescope.sources.tables import exists, read_table

REGISTRY_COLUMNS = ["upload_id", "file_name", "uploaded_at", "ingested_at", "byte_size", "uploader", "source"]


def validation_columns(file_name, byte_size, options: ProfileOptions = DEFAULT):
    """(accepted, reason): too_large, then no_file, then not_csv; accepted when no reason."""
    reason = (
        F.when(byte_size > F.lit(options.max_upload_bytes), F.lit("too_large"))
        .when(file_name == "", F.lit("no_file"))
        .when(~F.lower(file_name).endswith(".csv"), F.lit("not_csv"))
    )
    return reason.isNull().alias("accepted"), reason.alias("reason")


def validate(registry: DataFrame, options: ProfileOptions = DEFAULT) -> DataFrame:
    """upload_id, file_name, accepted, reason: one row per distinct upload."""
    u = registry.dropDuplicates(["upload_id"])
    accepted, reason = validation_columns(F.col("file_name"), F.col("byte_size"), options)
    return u.select("upload_id", "file_name", accepted, reason)


def upload_validation(spark: SparkSession, folder: str) -> DataFrame:
    return validate(read_table(spark, folder, "uploads"))


def canonical(feed: DataFrame) -> DataFrame:
    """One row per upload_id.  Copies are identical; picking the smallest row
    makes the result independent of arrival order even if they were not."""
    cols = [c for c in REGISTRY_COLUMNS if c != "upload_id"]
    g = feed.groupBy("upload_id").agg(F.min(F.struct(*cols)).alias("r"))
    return g.select("upload_id", *[F.col("r")[c].alias(c) for c in cols])


def merge_registry(feed: DataFrame, registry_path: str) -> int:
    """Upsert ``feed`` into the Parquet registry at ``registry_path``, keyed by
    upload_id.  Only uploads not yet registered are appended, so merging the
    same feed (or any subset) again adds and changes nothing.  Returns the
    number of rows appended."""
    spark = feed.sparkSession
    new = canonical(feed.select(*REGISTRY_COLUMNS))
    if exists(spark, registry_path):
        new = new.join(spark.read.parquet(registry_path).select("upload_id"), "upload_id", "left_anti")
    new = new.cache()
    n = new.count()
    if n:
        new.write.mode("append").parquet(registry_path)
    new.unpersist()
    return n


def upload_registry_merge(spark: SparkSession, folder: str, registry_path: str | None = None) -> DataFrame:
    """Merge the uploads feed into a registry (a fresh one under the
    checkpoint folder unless ``registry_path`` is given) and return it."""
    from tablescope.operators.stage import scratch_path

    path = registry_path or scratch_path(spark, "registry")
    feed = read_table(spark, folder, "uploads")
    merge_registry(feed, path)
    merge_registry(feed, path)
    return spark.read.parquet(path).select(*REGISTRY_COLUMNS)


UPLOAD_VALIDATION_SQL = """
SELECT upload_id, file_name, reason IS NULL AS accepted, reason FROM (
  SELECT upload_id, file_name,
         CASE WHEN byte_size > 52428800 THEN 'too_large'
              WHEN file_name = '' THEN 'no_file'
              WHEN NOT lower(file_name) LIKE '%.csv' THEN 'not_csv' END AS reason
  FROM (SELECT upload_id, min(file_name) AS file_name, min(byte_size) AS byte_size FROM uploads GROUP BY upload_id))"""
