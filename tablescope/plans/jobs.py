"""Report jobs: profile CSV files or uploaded files and write their reports.

Command line::

    python -m tablescope.plans.jobs --input data/*.csv --output out/ [--max-rows N] [--target NAME]

writes, per input file, the report text, its chart list and the table behind
each chart (see :mod:`tablescope.sinks.report`).  Without ``--max-rows`` every row is profiled.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.operators import findings
from tablescope.options import DEFAULT, ProfileOptions
from tablescope.plans.requests import capped_profile, chart_data
from tablescope.sinks.report import write_reports
from tablescope.sources import uploads as U
from tablescope.sources.csv_files import read_csv_lines
from tablescope.sources.tables import read_table


def _served(parsed: U.ParsedUploads, names: DataFrame, max_rows: int | None, target: str | None,
            options: ProfileOptions) -> DataFrame:
    """upload_id, cap, target, target_ordinal, dataset_name for files with a header."""
    from tablescope.operators.target import target_priority

    parsed.records  # all are profiled: split them first, so that the headers are read from them
    cap = F.lit(max_rows).cast("bigint")
    cols = parsed.headers.select("upload_id", F.posexplode("names").alias("ordinal", "column_name"))
    if target is None:
        c = cols.withColumn("prio", target_priority(F.col("column_name"), options)).filter(F.col("prio").isNotNull())
        t = c.groupBy("upload_id").agg(F.min_by(F.struct("column_name", "ordinal"), F.struct("prio", -F.col("ordinal"))).alias("m"))
    else:
        c = cols.filter(F.col("column_name") == target)
        t = c.groupBy("upload_id").agg(F.max_by(F.struct("column_name", "ordinal"), F.col("ordinal")).alias("m"))
    t = t.select("upload_id", F.col("m.column_name").alias("target"), F.col("m.ordinal").cast("int").alias("target_ordinal"))
    return parsed.headers.select("upload_id").join(t, "upload_id", "left").join(names, "upload_id", "left").select(
        "upload_id", cap.alias("cap"), "target", "target_ordinal", "dataset_name"
    )


def report_lines(lines: DataFrame, names: DataFrame, max_rows: int | None = None, target: str | None = None,
                 as_of=None, options: ProfileOptions = DEFAULT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(report lines, charts, chart tables) per upload_id for files given as raw lines."""
    parsed = U.parse_uploads(lines, None, options)
    served = _served(parsed, names, max_rows, target, options)
    ds = capped_profile(parsed, served, "upload_id", options)
    when = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    meta = served.select("upload_id", "dataset_name", when.alias("as_of"))
    return findings.report(ds, meta, options), findings.chart_manifest(ds, options), chart_data(ds, options)


def profile_csv_files(spark: SparkSession, paths, out_dir: str, max_rows: int | None = None,
                      target: str | None = None, as_of=None, options: ProfileOptions = DEFAULT) -> DataFrame:
    """Detect encoding, dialect and outcome of each CSV file, build the chart
    tables and the report, write both under ``out_dir``; returns the lines."""
    lines, files = read_csv_lines(spark, paths)
    names = files.select("upload_id", F.col("file_name").alias("dataset_name"))
    rep, charts, data = report_lines(lines, names, max_rows, target, as_of, options)
    write_reports(rep, charts, "upload_id", out_dir, data)
    return spark.read.parquet(os.path.join(out_dir, "lines"))


def profile_report_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The report job over every uploaded file in ``folder`` (as the command
    line would run it per file: all records of each)."""
    from tablescope.operators.stage import scratch_path

    lines = read_table(spark, folder, "upload_lines")
    names = read_table(spark, folder, "uploads").dropDuplicates(["upload_id"]).select(
        "upload_id", F.col("file_name").alias("dataset_name"))
    rep, charts, data = report_lines(lines, names)
    out = out_dir or scratch_path(spark, "reports")
    write_reports(rep, charts, "upload_id", out, data, packed=True)
    return spark.read.parquet(os.path.join(out, "lines")).select("upload_id", "line_no", "line")


def main(argv=None) -> int:
    ap = argparse.ArgumentParser(description="Profile CSV files and write plain-English reports.")
    ap.add_argument("--input", nargs="+", required=True, help="CSV files, folders or globs")
    ap.add_argument("--output", required=True, help="output folder")
    ap.add_argument("--max-rows", type=int, default=None, help="profile only the first N rows of each file")
    ap.add_argument("--target", default=None, help="outcome column (detected by name when omitted)")
    args = ap.parse_args(argv)
    from tablescope.session import builder, ensure_checkpoint_dir

    spark = builder("tablescope-report").getOrCreate()
    ensure_checkpoint_dir(spark, os.path.join(args.output, "_checkpoint"))
    profile_csv_files(spark, args.input, args.output, args.max_rows, args.target)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
