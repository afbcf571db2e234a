"""Distributed running aggregates over a global order.

A running aggregate over one global order would need a single task.  Instead the
order is cut into ranges at approximate quantiles of its leading column; each
range is scanned by its own task and the per-range totals (one row per range,
a bounded broadcast) are folded in.  Range numbers are computed from the data,
so a re-executed task assigns every row to the same range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def range_index(df: DataFrame, lead: str, ranges: int) -> Column:
    """A column numbering ``ranges`` contiguous ranges of ``lead`` (0 = smallest values).

    Boundaries are approximate quantiles (``ranges - 1`` values computed by one
    aggregation); rows with equal ``lead`` share a range, so the ranges keep any
    order that starts with ``lead``.
    """
    if ranges <= 1:
        return F.lit(0)
    is_time = str(df.schema[lead].dataType).startswith("Timestamp")
    key = F.unix_micros(F.col(lead)) if is_time else F.col(lead).cast("long")
    probabilities = [i / ranges for i in range(1, ranges)]
    bounds = df.select(F.percentile_approx(key, probabilities, 10_000).alias("b")).first()["b"] or []
    bounds = sorted(set(b for b in bounds if b is not None))
    if not bounds:
        return F.lit(0)
    return _count_below(key, bounds, 0, len(bounds))


def _count_below(key: Column, bounds: list, lo: int, hi: int) -> Column:
    """The number of ``bounds`` (sorted) below ``key``, known to lie in [lo, hi]: a
    balanced tree of comparisons, so each row makes about log2(len(bounds)) of them."""
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(key <= F.lit(bounds[mid]), _count_below(key, bounds, lo, mid)).otherwise(
        _count_below(key, bounds, mid + 1, hi)
    )


def max_before(df: DataFrame, order_cols: list[str], value: str, out: str, partitions: int) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over all rows strictly before each row in
    ``order_cols`` order (null when there is none or all are null)."""
    ranged = df.withColumn("_range", range_index(df, order_cols[0], partitions))
    within = Window.partitionBy("_range").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_within", F.max(value).over(within))
    range_max = ranged.groupBy("_range").agg(F.max(value).alias("_rmax"))
    before = range_max.select(
        "_range",
        F.max("_rmax").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    joined = local.join(F.broadcast(before), "_range", "left")
    return joined.withColumn(out, F.greatest("_within", "_before")).drop("_range", "_within", "_before")


def number_in_order(df: DataFrame, order: list[Column], lead: str, partitions: int) -> DataFrame:
    """Add ``seq``: 1, 2, ... in ``order`` (whose first key is ``lead``), without a single task.

    Each range is numbered locally; a range's first number is the count of rows in
    earlier ranges (one row per range, a bounded broadcast).
    """
    ranged = df.withColumn("_range", range_index(df, lead, partitions))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_range",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
    )
    numbered = local.join(F.broadcast(offsets), "_range", "left")
    return numbered.withColumn("seq", (F.col("_before") + F.col("_local")).cast("bigint")).drop(
        "_range", "_local", "_before"
    )
