"""CSV files on disk (or any Hadoop file system) as raw lines.

Files are read with the text source split on line feeds only, so bytes are
kept as they are (carriage returns and invalid UTF-8 included).  A file's
line order is recovered without ordering the file in one task: within a
file split, rows keep their order (``monotonically_increasing_id`` grows by
one per row); splits are ordered by their start offset, and a small window
over (file, split) counts gives each split's first line number.  The result
has the ``upload_lines`` layout, so the upload parser handles it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_csv_lines(spark: SparkSession, paths) -> tuple[DataFrame, DataFrame]:
    """(lines, files): lines as (upload_id, line_no, raw), files as
    (upload_id, path, file_name, byte_size).  A missing path raises
    FileNotFoundError."""
    if isinstance(paths, str):
        paths = [paths]
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        if not fs.exists(hp) and not fs.globStatus(hp):
            raise FileNotFoundError(p)
    raw = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_size").alias("byte_size"),
        F.col("_metadata.file_block_start").alias("blk"),
        F.monotonically_increasing_id().alias("mid"),
        F.col("value").cast("binary").alias("raw"),
    )
    splits = raw.groupBy("path", "blk").agg(F.min("mid").alias("mid0"), F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("path").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("first", F.coalesce(F.sum("n").over(w), F.lit(0)))
    files = raw.select("path", "file_name", "byte_size").distinct()
    files = files.withColumn("upload_id", F.xxhash64("path"))
    lines = raw.join(splits, ["path", "blk"]).join(files.select("path", "upload_id"), "path").select(
        "upload_id", (F.col("first") + F.col("mid") - F.col("mid0") + 1).alias("line_no"), "raw"
    )
    return lines, files.select("upload_id", "path", "file_name", "byte_size")
