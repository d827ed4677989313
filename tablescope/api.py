"""One-call entry points for a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.operators import findings
from tablescope.operators.columns import table_overview
from tablescope.operators.dataset import from_table
from tablescope.options import DEFAULT, ProfileOptions


def report(df: DataFrame, name: str = "dataset", as_of: dt.date | str | None = None, target: str | None = None,
           options: ProfileOptions = DEFAULT) -> DataFrame:
    """The plain-English profile report of ``df`` as (line_no, line).

    ``target`` names the outcome column (detected by name when omitted);
    ``as_of`` is the date printed in the overview (today when omitted).
    """
    ds = from_table(df, name, target=target, options=options).eager()
    ds.extras["logical_bytes"] = table_overview(df).select(F.lit(name).alias("dataset"), "logical_bytes")
    when = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    meta = ds.rows.select("dataset", F.col("dataset").alias("dataset_name"), when.alias("as_of"))
    return findings.report(ds, meta, options).select("line_no", "line")


def charts(df: DataFrame, name: str = "dataset", target: str | None = None,
           options: ProfileOptions = DEFAULT) -> DataFrame:
    """The charts a report of ``df`` carries: chart, position, kind, feature, title."""
    ds = from_table(df, name, target=target, options=options).eager()
    return findings.chart_manifest(ds, options).select("chart", "position", "kind", "feature", "title")
