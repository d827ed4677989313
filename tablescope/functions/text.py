"""Number formatting for report sentences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fmt_pct(x: Column) -> Column:
    """0.1234 -> '12.3%'."""
    return F.concat(F.format_number(x * 100, 1), F.lit("%"))


def fmt_num(x: Column) -> Column:
    """'n/a' when missing or infinite; thousands separators and 2 decimals from
    magnitude 1,000; otherwise 3 significant digits without trailing zeros."""
    g = F.format_string("%.3g", x)
    mant = F.regexp_extract(g, r"^([^e]*)(e.*)?$", 1)
    exp = F.regexp_extract(g, r"^([^e]*)(e.*)?$", 2)
    mant = F.when(mant.contains("."), F.regexp_replace(F.regexp_replace(mant, "0+$", ""), r"\.$", "")).otherwise(mant)
    bad = x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return F.when(bad, F.lit("n/a")).when(F.abs(x) >= 1000, F.format_number(x, 2)).otherwise(F.concat(mant, exp))


def fmt_r(x: Column) -> Column:
    """Correlation with two decimals, e.g. '-0.95'."""
    return F.format_string("%.2f", x)
