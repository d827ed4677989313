"""Serving profile requests and report jobs over uploaded files.

A request names an upload, an optional row cap and an optional outcome
column.  All requests of a batch are profiled together: the first ``cap``
records of each request's file form one table keyed by ``request_id``, so the
whole batch is a single keyed profile, not a loop over requests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.operators import bins, correlate, findings
from tablescope.operators.quantiles import union_all
from tablescope.operators.stage import materialize, scratch_path
from tablescope.options import DEFAULT, ProfileOptions
from tablescope.plans.registry import validate
from tablescope.plans.uploads import target_charts, typed_dataset
from tablescope.sinks.report import write_reports
from tablescope.sources import uploads as U
from tablescope.sources.tables import exists, read_table


def latest_attempts(requests: DataFrame) -> DataFrame:
    """request_id, upload_id, max_rows, target_name, as_of of each request's highest attempt."""
    g = requests.groupBy("request_id").agg(
        F.max_by(F.struct("upload_id", "max_rows", "target_name", "as_of", "attempt"), F.col("attempt")).alias("l")
    )
    return g.select("request_id", "l.upload_id", "l.max_rows", "l.target_name", "l.as_of")


def resolve_targets(req: DataFrame, parsed: U.ParsedUploads, options: ProfileOptions = DEFAULT) -> DataFrame:
    """request_id, target, target_ordinal: the named column (case and
    surrounding spaces ignored, last match wins) or, when none is named, the
    detected outcome column."""
    from tablescope.operators.target import target_priority

    names = parsed.headers.select("upload_id", F.posexplode("names").alias("ordinal", "column_name"))
    j = req.select("request_id", "upload_id", "target_name").join(names, "upload_id")
    named = j.filter(F.col("target_name").isNotNull() & (F.lower(F.trim("column_name")) == F.lower(F.trim("target_name"))))
    named = named.groupBy("request_id").agg(F.max_by(F.struct("column_name", "ordinal"), F.col("ordinal")).alias("m"))
    named = named.select("request_id", F.col("m.column_name").alias("n_target"), F.col("m.ordinal").alias("n_ord"))
    det = j.filter(F.col("target_name").isNull()).withColumn("prio", target_priority(F.col("column_name"), options)).filter(
        F.col("prio").isNotNull()
    )
    det = det.groupBy("request_id").agg(
        F.min_by(F.struct("column_name", "ordinal"), F.struct(F.col("prio"), -F.col("ordinal"))).alias("m")
    ).select("request_id", F.col("m.column_name").alias("d_target"), F.col("m.ordinal").alias("d_ord"))
    out = req.select("request_id").join(named, "request_id", "left").join(det, "request_id", "left")
    return out.select(
        "request_id", F.coalesce("n_target", "d_target").alias("target"),
        F.coalesce("n_ord", "d_ord").cast("int").alias("target_ordinal"),
    )


def batch_status(requests: DataFrame, registry: DataFrame, parsed: U.ParsedUploads,
                 options: ProfileOptions = DEFAULT) -> DataFrame:
    """request_id, upload_id, status, cap, n_rows, n_cols, target, as_of."""
    req = latest_attempts(requests)
    val = validate(registry, options).select("upload_id", "accepted")
    n_rec = parsed.records.filter(F.col("record_no") >= 1).groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_records"))
    hdr = parsed.headers.select("upload_id", "n_cols").join(n_rec, "upload_id", "left")
    j = req.join(val, "upload_id", "left").join(hdr, "upload_id", "left")
    status = (
        F.when(F.col("accepted").isNull(), F.lit("missing_upload"))
        .when(~F.col("accepted"), F.lit("rejected"))
        .when(F.col("n_cols").isNull(), F.lit("empty"))
        .otherwise(F.lit("done"))
    )
    j = j.withColumn("status", status)
    done = F.col("status") == "done"
    cap = F.coalesce(F.col("max_rows"), F.lit(options.row_cap))
    j = j.join(resolve_targets(req, parsed, options), "request_id", "left")
    return j.select(
        "request_id", "upload_id", "status",
        F.when(done, cap).cast("int").alias("cap"),
        F.when(done, F.least(F.coalesce("n_records", F.lit(0)), cap)).cast("bigint").alias("n_rows"),
        F.when(done, F.col("n_cols")).cast("int").alias("n_cols"),
        F.when(done, F.col("target")).alias("target"),
        F.when(done, F.col("target_ordinal")).alias("target_ordinal"),
        "as_of",
    )


def _inputs(spark: SparkSession, folder: str, options: ProfileOptions = DEFAULT):
    lines = read_table(spark, folder, "upload_lines")
    registry = read_table(spark, folder, "uploads")
    requests = read_table(spark, folder, "profile_requests")
    parsed = U.parse_uploads(lines, registry, options)
    return requests, registry, parsed


def profile_request_batch(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Serve every open request (see :func:`run_request_batch`); the status of each."""
    st = run_request_batch(spark, folder, out_dir or scratch_path(spark, "requests"))
    return st.select("request_id", "upload_id", "status", "cap", "n_rows", "n_cols", "target")


def request_overview(spark: SparkSession, folder: str) -> DataFrame:
    requests, registry, parsed = _inputs(spark, folder)
    st = batch_status(requests, registry, parsed).filter(F.col("status") == "done")
    names = registry.dropDuplicates(["upload_id"]).select("upload_id", F.col("file_name").alias("dataset_name"))
    return st.join(names, "upload_id", "left").select(
        "request_id", "upload_id", "dataset_name", "as_of", "n_rows", "n_cols"
    )


def capped_profile(parsed: U.ParsedUploads, served: DataFrame, key, options: ProfileOptions = DEFAULT):
    """A Dataset keyed by ``key`` (a column or list of columns) over the first
    ``cap`` records, all where it is null, of each served row's upload.  ``served`` holds the key,
    upload_id, cap, target, target_ordinal."""
    by = [key] if isinstance(key, str) else list(key)
    recs = parsed.records.filter(F.col("record_no") >= 1)
    served = materialize(served, "served")  # a row per profile: with its size known, it goes to the records and not they to it
    sel = list(dict.fromkeys([*by, "upload_id", "cap"]))
    keyed = recs.join(served.select(*sel), "upload_id").filter(F.col("cap").isNull() | (F.col("record_no") <= F.col("cap")))
    if "cap" not in by:
        keyed = keyed.drop("cap")
    targets = served.filter(F.col("target").isNotNull()).select(*by, "target", "target_ordinal")
    return typed_dataset(parsed.records.sparkSession, parsed, keyed, by, targets, served, options, written=True)[0]


AS_OF = "{as_of}"  # placeholder in a shared report's overview line, filled per request


def run_request_batch(spark: SparkSession, folder: str, out_dir: str, options: ProfileOptions = DEFAULT) -> DataFrame:
    """Serve every request once: write a report, a chart list and the table
    behind each chart per finished request under ``out_dir``, dated by its
    latest attempt.

    Each run writes into its own folder ``out_dir/runs/run=<id>``; only after
    its reports are complete are (request_id, run) rows appended to the
    ledger ``out_dir/ledger``.  Requests in the ledger are skipped, so a rerun
    after a stop serves only what is missing; a run stopped before its ledger
    update leaves an uncommitted folder that readers ignore.  Missing or
    rejected uploads only get a status and never fail the batch.
    """
    import uuid

    requests, registry, parsed = _inputs(spark, folder, options)
    st = batch_status(requests, registry, parsed, options)
    ledger = os.path.join(out_dir, "ledger")
    todo = st.filter(F.col("status") == "done")
    if exists(spark, ledger):
        todo = todo.join(spark.read.parquet(ledger).select("request_id"), "request_id", "left_anti")
    todo = materialize(todo, "open_requests")
    if not todo.isEmpty():
        run = uuid.uuid4().hex
        # Requests that ask for the same upload, cap and outcome share one
        # profile; only the date in the overview line differs per request.
        prof_key = ["upload_id", "cap", "tkey"]
        todo = todo.withColumn("tkey", F.coalesce(F.col("target_ordinal"), F.lit(-1)))
        profiles = todo.select(*prof_key, "target", "target_ordinal").distinct()
        ds = capped_profile(parsed, profiles, prof_key, options)
        names = registry.dropDuplicates(["upload_id"]).select("upload_id", F.col("file_name").alias("dataset_name"))
        meta = profiles.join(names, "upload_id", "left").select(*prof_key, "dataset_name", F.lit(AS_OF).alias("as_of"))
        shared = findings.report(ds, meta, options)
        lines = todo.select("request_id", *prof_key, "as_of").join(shared, prof_key).select(
            "request_id", "line_no", F.replace(F.col("line"), F.lit(AS_OF), F.col("as_of").cast("string")).alias("line")
        )
        of_request = todo.select("request_id", *prof_key)
        charts = of_request.join(findings.chart_manifest(ds, options), prof_key).drop(*prof_key)
        data = of_request.join(chart_data(ds, options), prof_key).drop(*prof_key)
        write_reports(lines, charts, "request_id", os.path.join(out_dir, "runs", f"run={run}"), data, packed=True)
        todo.select("request_id", F.lit(run).alias("run")).write.mode("append").parquet(ledger)
    return st


def chart_data(ds, options: ProfileOptions = DEFAULT) -> DataFrame:
    """by, chart, x, y, bin, lo, hi, n, value: the numbers drawn in every chart.

    ``target``: classes with their share, or bins; ``heatmap``: r of each pair
    of columns; ``binned``: mean outcome per bin of the strongest driver."""
    no_text, no_bin, no_edge = F.lit(None).cast("string"), F.lit(None).cast("int"), F.lit(None).cast("double")
    return union_all([
        target_charts(ds, options).select(
            *ds.by, F.lit("target").alias("chart"), F.col("value").alias("x"), no_text.alias("y"), "bin", "lo", "hi", "n",
            F.col("share").alias("value")),
        correlate.heatmap_matrix(ds, options).select(
            *ds.by, F.lit("heatmap").alias("chart"), F.col("column_a").alias("x"), F.col("column_b").alias("y"),
            no_bin.alias("bin"), no_edge.alias("lo"), no_edge.alias("hi"), "n", F.col("r").alias("value"),
            F.count(F.lit(1)).over(Window.partitionBy(*ds.by)).alias("_cells")).filter("_cells > 1").drop("_cells"),
        bins.binned_target_mean(ds, options).select(
            *ds.by, F.lit("binned").alias("chart"), F.col("feature").alias("x"), no_text.alias("y"), "bin", "lo", "hi", "n",
            F.col("mean_target").alias("value")),
    ])


def _served(spark: SparkSession, out_dir: str, part: str) -> DataFrame:
    """One written table of all finished runs of a batch folder."""
    ledger = spark.read.parquet(os.path.join(out_dir, "ledger"))
    runs = spark.read.parquet(os.path.join(out_dir, "runs", "*", part)).withColumn(
        "run", F.regexp_extract(F.input_file_name(), r"/run=([0-9a-f]+)/", 1)
    )
    return runs.join(ledger, ["request_id", "run"], "left_semi").drop("run")


def served_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """request_id, line_no, line of every committed report of a batch folder."""
    return _served(spark, out_dir, "lines")


def request_charts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Serve every open request; the list of charts written for each served one."""
    out = out_dir or scratch_path(spark, "requests")
    st = run_request_batch(spark, folder, out).select("request_id", "upload_id")
    return _served(spark, out, "chart_list").join(st, "request_id").select(
        "request_id", "upload_id", "position", "chart", "kind", "feature", "title")


def request_chart_data(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Serve every open request; the numbers drawn in each of its charts."""
    out = out_dir or scratch_path(spark, "requests")
    run_request_batch(spark, folder, out)
    return _served(spark, out, "chart_data")


def upload_findings_table(ds, options: ProfileOptions = DEFAULT) -> DataFrame:
    cols = ["position", "rule", "subject", "value", "message"]
    parts = [
        findings.key_insights(ds, options).select(*ds.by, F.lit("key_insights").alias("section"), *cols),
        findings.trend_findings(ds, options).select(*ds.by, F.lit("trends").alias("section"), *cols),
        findings.quality_findings(ds, options).select(*ds.by, F.lit("quality").alias("section"), *cols),
        findings.implications(ds, options).select(
            *ds.by, F.lit("implications").alias("section"), "position", "rule",
            F.lit(None).cast("string").alias("subject"), F.lit(None).cast("double").alias("value"), "message"),
    ]
    return union_all(parts)


def upload_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Findings of every uploaded file (all records), one row per finding."""
    from tablescope.plans.uploads import load

    ds = load(spark, folder).dataset
    return upload_findings_table(ds).select("upload_id", "section", "position", "rule", "subject", "value", "message")


def accepted_uploads(registry: DataFrame, parsed: U.ParsedUploads, options: ProfileOptions = DEFAULT) -> DataFrame:
    """upload_id, cap, target, target_ordinal for accepted uploads with a header."""
    from tablescope.operators.target import detect_targets

    parsed.records  # all are profiled: split them first, so that the headers are read from them
    val = validate(registry, options).filter("accepted").select("upload_id", "file_name")
    names = parsed.headers.select("upload_id", F.posexplode("names").alias("ordinal", "column_name"))
    cols = names.withColumn("dtype", F.lit("string"))
    tg = detect_targets(cols, ["upload_id"], options)
    return val.join(parsed.headers.select("upload_id"), "upload_id").join(tg, "upload_id", "left").select(
        "upload_id", "file_name", F.lit(options.row_cap).alias("cap"), "target", "target_ordinal"
    )


def upload_reports(spark: SparkSession, folder: str, as_of=None, options: ProfileOptions = DEFAULT):
    """(lines, charts, chart tables) of every accepted upload, at most ``row_cap`` records each."""
    lines = read_table(spark, folder, "upload_lines")
    registry = read_table(spark, folder, "uploads")
    parsed = U.parse_uploads(lines, registry, options)
    served = accepted_uploads(registry, parsed, options)
    ds = capped_profile(parsed, served, "upload_id", options)
    when = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    meta = served.select("upload_id", F.col("file_name").alias("dataset_name"), when.alias("as_of"))
    return findings.report(ds, meta, options), findings.chart_manifest(ds, options), chart_data(ds, options)


def upload_report_lines(spark: SparkSession, folder: str, options: ProfileOptions = DEFAULT) -> DataFrame:
    """The report of every accepted upload over all its records, line by line, with what each line is about."""
    registry = read_table(spark, folder, "uploads")
    parsed = U.parse_uploads(read_table(spark, folder, "upload_lines"), registry, options)
    served = accepted_uploads(registry, parsed, options).withColumn("cap", F.lit(None).cast("bigint"))
    ds = capped_profile(parsed, served, "upload_id", options)
    return findings.report_rows(ds, served.select("upload_id", F.col("file_name").alias("dataset_name")), options)


def web_report_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Upload flow for every registered upload: validate, profile at most
    ``row_cap`` rows, render the report, persist it with its charts and the table behind each."""
    lines, charts, data = upload_reports(spark, folder)
    out = out_dir or scratch_path(spark, "web_reports")
    write_reports(lines, charts, "upload_id", out, data, packed=True)
    return spark.read.parquet(os.path.join(out, "lines")).select("upload_id", "line_no", "line")
