"""Running aggregates along an ordered key inside very large groups.

A running sum over all lines of one file would put the whole file in one
window partition.  Instead the order key is cut into fixed blocks: block
totals (one row per block) are prefix-summed with a small window, joined
back, and only a block's own rows are ordered together.  No window partition
ever holds more than ``block`` consecutive keys, however large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 16


def running(
    df: DataFrame,
    group: list[str],
    order: str,
    sums: dict[str, Column] | None = None,
    maxes: dict[str, Column] | None = None,
    block: int = BLOCK,
    keep_block=None,
) -> DataFrame:
    """Add ``<name>_before`` columns: the sum (or max) of an expression over all
    earlier rows of the group in ``order`` (exclusive; sums start at 0, maxes
    at NULL).  ``keep_block(offsets)`` may drop whole blocks before the
    per-block window runs (offsets hold ``<name>_off`` columns)."""
    sums = sums or {}
    maxes = maxes or {}
    d = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block)))
    for n, c in sums.items():
        d = d.withColumn(f"_v_{n}", c)
    for n, c in maxes.items():
        d = d.withColumn(f"_v_{n}", c)
    totals = d.groupBy(*group, "_blk").agg(
        *[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums],
        *[F.max(f"_v_{n}").alias(f"_t_{n}") for n in maxes],
    )
    wb = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group, "_blk",
        *[F.coalesce(F.sum(f"_t_{n}").over(wb), F.lit(0)).alias(f"{n}_off") for n in sums],
        *[F.max(f"_t_{n}").over(wb).alias(f"{n}_off") for n in maxes],
    )
    if keep_block is not None:
        offsets = offsets.filter(keep_block(offsets))
    d = d.join(offsets, [*group, "_blk"])
    w = Window.partitionBy(*group, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    for n in sums:
        d = d.withColumn(f"{n}_before", F.col(f"{n}_off") + F.coalesce(F.sum(f"_v_{n}").over(w), F.lit(0)))
    for n in maxes:
        d = d.withColumn(f"{n}_before", F.greatest(F.col(f"{n}_off"), F.max(f"_v_{n}").over(w)))
    drop = ["_blk", *[f"_v_{n}" for n in [*sums, *maxes]], *[f"{n}_off" for n in [*sums, *maxes]]]
    return d.drop(*drop)
