"""A column profile maintained while a table arrives as a stream.

Each micro-batch is reduced to partial value counts per column (one row per
column and distinct value, plus the count of missing cells); ``foreachBatch``
writes them to ``counts/batch=<id>/attempt=<random>`` and, once they are all
there, adds the attempt to the list in ``finished``.  A batch replayed after a
stop may leave a broken or a second attempt; readers use one finished attempt
per batch, so no batch is lost or counted twice and nothing is deleted.  Progress lives in the stream's
checkpoint.  The profile is the sum of all partial counts, so its size
depends on the number of distinct values, never on how many batches ran.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.operators.dataset import from_table
from tablescope.sources.tables import exists
from tablescope.streaming.source import read_parquet_stream


def partial_counts(batch: DataFrame) -> DataFrame:
    """ordinal, key, n over one batch (key NULL counts missing cells)."""
    ds = from_table(batch, "batch")
    return ds.cells.groupBy("ordinal", "key").agg(F.count(F.lit(1)).alias("n"))


def profile_from_counts(counts: DataFrame, columns: DataFrame) -> DataFrame:
    """ordinal, column_name, dtype, non_null, nulls, null_frac, n_distinct from
    summed partial counts; ``columns`` holds ordinal, column_name, dtype."""
    per_value = counts.groupBy("ordinal", "key").agg(F.sum("n").alias("n"))
    per_col = per_value.groupBy("ordinal").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("key").isNotNull(), F.col("n")).otherwise(0)).alias("non_null"),
        F.count("key").alias("n_distinct"),
    )
    out = columns.join(per_col, "ordinal", "left")
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0))
    non_null = F.coalesce(F.col("non_null"), F.lit(0)).cast("bigint")
    nulls = (n_rows - non_null).cast("bigint")
    return out.select(
        F.col("ordinal").cast("int").alias("ordinal"), "column_name", "dtype", non_null.alias("non_null"),
        nulls.alias("nulls"), F.when(n_rows > 0, nulls / n_rows).otherwise(F.lit(0.0)).alias("null_frac"),
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"),
    )


def run_profile_stream(spark: SparkSession, source_path: str, out_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None):
    src = read_parquet_stream(spark, source_path, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        import uuid

        attempt = f"a{uuid.uuid4().hex}"
        partial_counts(batch).write.parquet(os.path.join(out_path, "counts", f"batch={batch_id}", f"attempt={attempt}"))
        done = spark.createDataFrame([(batch_id, attempt)], "batch bigint, attempt string")
        done.coalesce(1).write.mode("append").parquet(os.path.join(out_path, "finished"))

    q = (
        src.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def read_profile(spark: SparkSession, out_path: str, schema) -> DataFrame:
    from tablescope.functions.values import type_name

    cols = spark.createDataFrame(
        [(i, f.name, type_name(f.dataType)) for i, f in enumerate(schema.fields)], "ordinal int, column_name string, dtype string"
    )
    if exists(spark, os.path.join(out_path, "finished")):
        used = spark.read.parquet(os.path.join(out_path, "finished")).groupBy("batch").agg(F.min("attempt").alias("attempt"))
        counts = spark.read.parquet(os.path.join(out_path, "counts"))
        counts = counts.join(used, ["batch", "attempt"], "left_semi").select("ordinal", "key", "n")
    else:  # no batch has run yet
        counts = spark.createDataFrame([], "ordinal int, key string, n bigint")
    return profile_from_counts(counts, cols)


def streaming_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    from tablescope.operators.stage import scratch_path

    base = scratch_path(spark, "profile_stream")
    src = os.path.join(folder, "subscriber_extract.parquet")
    out = os.path.join(base, "counts")
    run_profile_stream(spark, src, out, os.path.join(base, "checkpoint"))
    return read_profile(spark, out, spark.read.parquet(src).schema)
