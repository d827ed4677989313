"""Upload intake as a stream.

The registry feed is read as a file stream; each upload's accept-or-reject
decision is emitted once.  ``dropDuplicates(["upload_id"])`` keeps the seen
ids in checkpointed state (no watermark, so late rows are never dropped), and
the Parquet file sink commits each micro-batch exactly once through its
metadata log.  A stopped query restarted on the same checkpoint resumes where
it left off without loss or duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.streaming.source import read_parquet_stream

from tablescope.options import DEFAULT, ProfileOptions
from tablescope.plans.registry import validation_columns


def intake_decisions(stream: DataFrame, options: ProfileOptions = DEFAULT) -> DataFrame:
    accepted, reason = validation_columns(F.col("file_name"), F.col("byte_size"), options)
    return stream.dropDuplicates(["upload_id"]).select("upload_id", "file_name", accepted, reason)


def run_intake(spark: SparkSession, source_path: str, out_path: str, checkpoint: str,
               max_files_per_trigger: int | None = None, options: ProfileOptions = DEFAULT):
    """Process everything available now and stop; returns the finished query."""
    src = read_parquet_stream(spark, source_path, max_files_per_trigger)
    q = (
        intake_decisions(src, options)
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def streaming_upload_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Run the intake stream over ``<folder>/uploads.parquet`` into a fresh
    sink under the checkpoint folder and return the decisions."""
    import os

    from tablescope.operators.stage import scratch_path

    base = scratch_path(spark, "intake")
    out = os.path.join(base, "decisions")
    run_intake(spark, os.path.join(folder, "uploads.parquet"), out, os.path.join(base, "checkpoint"))
    return spark.read.parquet(out).select("upload_id", "file_name", "accepted", "reason")
