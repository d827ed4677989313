"""SparkSession settings the library relies on.

The library itself never creates a session; jobs and tests call
``configure(builder)`` or ``ensure_settings(spark)``.  Settings that a cluster
already defines (checkpoint folder, shuffle partitions) are left alone.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def builder(app_name: str = "tablescope", master: str | None = None) -> SparkSession.Builder:
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in _DEFAULTS.items():
        b = b.config(k, v)
    return b


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir``, else the
    SparkContext's checkpoint folder.  Only a local-mode session with neither
    gets a folder of its own; a cluster session must name a shared one."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    sc = spark.sparkContext
    d = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if d:
        return d
    if sc.master.startswith("local"):
        return ensure_checkpoint_dir(spark)
    raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Use the session's checkpoint folder; set one only when none is configured.

    ``fallback`` is meant for local runs and tests; on a cluster the folder
    comes from ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        if not fallback and not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
        d = fallback or tempfile.mkdtemp(prefix="tablescope-ckpt-")
        spark.conf.set("spark.checkpoint.dir", d)
    spark.sparkContext.setCheckpointDir(d)
    return d


def local_session(app_name: str = "tablescope", cores: int | None = None) -> SparkSession:
    cores = cores or int(os.environ.get("BENCH_CPUS", "8"))
    spark = (
        builder(app_name, f"local[{cores}]")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.driver.memory", "16g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark
