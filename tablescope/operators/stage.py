"""Stage boundaries: write an intermediate result once to the shared
checkpoint folder and read it back.

This cuts lineage (a lost executor recomputes from the written table, not
from the raw input) and lets several later steps read one result without
recomputing it.  The folder comes from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame

from tablescope.session import checkpoint_dir

_RUN = uuid.uuid4().hex[:12]


def scratch_path(spark, label: str) -> str:
    """A new, unused folder name under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "tablescope", _RUN, f"{label}-{uuid.uuid4().hex[:8]}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
