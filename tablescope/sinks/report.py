"""Writing finished reports.

``write_reports`` writes into a folder that must not exist yet:

* ``lines``, ``chart_list``, ``chart_data``: Parquet tables of all reports, with
  the key (a table, an upload or a request) as a column;
* ``text/<key>=<v>/part-*.txt``: the lines of one report in order, UTF-8;
* ``charts/<key>=<v>/part-*.txt``: one JSON array listing its charts.

Two folders a report are too many where thousands are written.  Then, with
``packed``, these two are replaced by ``documents/part-*.json``: one JSON object
to a line, with the key, text and charts of a report, in as few files as the
size of the data asks for.

Nothing already on disk is replaced or removed; jobs that run repeatedly give
each run its own folder and record which run holds a key's report.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_reports(lines: DataFrame, charts: DataFrame, key: str, out_dir: str, data: DataFrame | None = None, packed: bool = False) -> None:
    """Write reports, their chart lists and, where given, the tables behind the charts."""

    def table(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(out_dir, name)
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)

    lines = table(lines.select(key, "line_no", "line"), "lines")
    charts = table(charts.select(key, "position", "chart", "kind", "feature", "title"), "chart_list")
    if data is not None:
        table(data, "chart_data")
    listed = F.transform(
        F.array_sort(F.collect_list(F.struct("position", "chart", "title", "kind", "feature"))),
        lambda c: F.struct(c["title"].alias("title"), c["chart"].alias("table"), c["kind"].alias("kind"), c["feature"].alias("feature")),
    )
    lists = charts.groupBy(key).agg(listed.alias("charts"))
    if packed:
        text = F.array_join(F.array_sort(F.collect_list(F.struct("line_no", "line")))["line"], "\n")
        documents = lines.groupBy(key).agg(text.alias("text")).join(lists, key, "left")
        documents.withColumn("charts", F.coalesce("charts", F.array())).write.json(os.path.join(out_dir, "documents"))
        return
    (
        lines.repartition(key)
        .sortWithinPartitions(key, "line_no")
        .select(key, "line")
        .write.partitionBy(key)
        .option("encoding", "UTF-8")
        .text(os.path.join(out_dir, "text"))
    )
    json = lists.select(key, F.to_json("charts").alias("json"))
    json = lines.select(key).distinct().join(json, key, "left").select(key, F.coalesce("json", F.lit("[]")).alias("json"))
    json.repartition(key).write.partitionBy(key).text(os.path.join(out_dir, "charts"))


def report_sink(spark, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the report of the wine samples table and read the written text back
    (value per line, in file order within the report's folder)."""
    from tablescope.operators import findings
    from tablescope.operators.columns import table_overview
    from tablescope.operators.stage import scratch_path
    from tablescope.plans.profiles import WINE, _meta, eager_dataset

    ds = eager_dataset(spark, folder, WINE)
    ds.extras["logical_bytes"] = table_overview(ds.source).select(F.lit(WINE).alias("dataset"), "logical_bytes")
    lines = findings.report(ds, _meta(ds))
    charts = findings.chart_manifest(ds)
    out = out_dir or scratch_path(spark, "report_sink")
    write_reports(lines, charts, "dataset", out)
    text = spark.read.text(os.path.join(out, "text")).select(F.col("dataset"), F.col("value").alias("line"))
    chart_json = spark.read.text(os.path.join(out, "charts")).select(F.col("dataset"), F.col("value").alias("line"))
    return text.withColumn("file", F.lit("report.txt")).unionByName(chart_json.withColumn("file", F.lit("charts.json"))).select(
        "dataset", "file", "line"
    )
