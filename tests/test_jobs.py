"""Restartable jobs: streaming intake, streaming profile, registry merge, request batch."""

import os
import shutil

from pyspark.sql import functions as F

from tablescope.operators.columns import column_profile
from tablescope.operators.dataset import from_table
from tablescope.plans import registry as G
from tablescope.plans import requests as R
from tablescope.streaming import column_profile as SP
from tablescope.streaming import intake


def _split_parquet(spark, src, out, parts):
    """Write ``src`` as several files, in reverse arrival order, repeating some rows."""
    df = spark.read.parquet(src)
    rows = df.collect()
    n = len(rows)
    os.makedirs(out, exist_ok=True)
    paths = []
    for i in range(parts):
        chunk = rows[n - (i + 1) * n // parts: n - i * n // parts] + rows[:3]
        p = os.path.join(out, f"part{i}")
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _stage_file(folder, dest, name):
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(folder, f), os.path.join(dest, name))


def test_intake_survives_restart(spark, sf001, tmpdir_run):
    src = os.path.join(sf001, "uploads.parquet")
    parts = _split_parquet(spark, src, os.path.join(tmpdir_run, "parts"), 3)
    feed = os.path.join(tmpdir_run, "feed")
    os.makedirs(feed)
    out, ck = os.path.join(tmpdir_run, "out"), os.path.join(tmpdir_run, "ck")
    _stage_file(parts[0], feed, "a.parquet")
    intake.run_intake(spark, feed, out, ck)
    _stage_file(parts[1], feed, "b.parquet")
    _stage_file(parts[2], feed, "c.parquet")
    intake.run_intake(spark, feed, out, ck)
    intake.run_intake(spark, feed, out, ck)
    got = spark.read.parquet(out)
    want = G.validate(spark.read.parquet(src))
    assert got.count() == want.count() == got.select("upload_id").distinct().count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_stream_profile_equals_batch(spark, sf001, tmpdir_run):
    src = os.path.join(sf001, "subscriber_extract.parquet")
    parts = _split_parquet(spark, src, os.path.join(tmpdir_run, "parts"), 2)
    feed = os.path.join(tmpdir_run, "feed")
    os.makedirs(feed)
    out, ck = os.path.join(tmpdir_run, "out"), os.path.join(tmpdir_run, "ck")
    _stage_file(parts[0], feed, "a.parquet")
    SP.run_profile_stream(spark, feed, out, ck)
    _stage_file(parts[1], feed, "b.parquet")
    SP.run_profile_stream(spark, feed, out, ck)
    SP.run_profile_stream(spark, feed, out, ck)
    streamed = SP.read_profile(spark, out, spark.read.parquet(src).schema)
    batch = column_profile(from_table(spark.read.parquet(feed), "x")).select(*streamed.columns)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_registry_merge_is_idempotent(spark, sf001, tmpdir_run):
    feed = spark.read.parquet(os.path.join(sf001, "uploads.parquet"))
    path = os.path.join(tmpdir_run, "registry")
    half = feed.filter(F.col("upload_id") % 2 == 0)
    assert G.merge_registry(half, path) > 0
    G.merge_registry(feed, path)
    first = spark.read.parquet(path).collect()
    assert G.merge_registry(feed, path) == 0
    assert G.merge_registry(half, path) == 0
    again = spark.read.parquet(path).collect()
    assert sorted(first) == sorted(again)
    assert len(again) == feed.select("upload_id").distinct().count()


def test_request_batch_rerun_writes_nothing_twice(spark, sf0001, tmpdir_run):
    out = os.path.join(tmpdir_run, "batch")
    st = R.run_request_batch(spark, sf0001, out)
    done = {r.request_id for r in st.filter("status = 'done'").collect()}
    lines = R.served_reports(spark, out)
    assert {r.request_id for r in lines.select("request_id").distinct().collect()} == done
    dates = {r.request_id: str(r.as_of) for r in st.collect()}
    for r in lines.filter("line_no = 2").collect():
        assert f"Date: {dates[r.request_id]};" in r.line
    n1 = lines.count()
    R.run_request_batch(spark, sf0001, out)
    lines2 = R.served_reports(spark, out)
    assert lines2.count() == n1
    assert lines2.groupBy("request_id", "line_no").count().filter("count > 1").count() == 0
    ledger = spark.read.parquet(os.path.join(out, "ledger"))
    assert ledger.count() == len(done)
    assert len(os.listdir(os.path.join(out, "runs"))) == 1
