"""Speed radar: fines for reports above the speed limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.schema import SPEED_FINE_COLUMNS, SPEED_LIMIT_MPH


def speed_fines(reports: DataFrame, limit: int = SPEED_LIMIT_MPH) -> DataFrame:
    """One fine per report with ``spd > limit``: time_s, vid, xway, seg, dir, spd.

    Nothing is deduplicated and nothing is dropped as late; a null speed is never
    fined.  A filter and a projection: one scan stage, no shuffle.
    """
    return reports.where(F.col("spd") > limit).select(*SPEED_FINE_COLUMNS)


def speed_fines_deduplicated(reports: DataFrame, limit: int = SPEED_LIMIT_MPH) -> DataFrame:
    """One fine per distinct (time_s, vid, xway, seg, dir, spd): retransmitted reports are fined once."""
    return speed_fines(reports, limit).distinct()


def top_speeding_vehicles(reports: DataFrame, k: int = 10, limit: int = SPEED_LIMIT_MPH) -> DataFrame:
    """The ``k`` vehicles with the most speed fines (ties: smaller vid first).

    rank, vid, n_fines, max_spd.  The per-vehicle counts are a partial
    aggregation; the top k is taken per partition and merged, so only ``k``
    rows reach the final ranking.
    """
    per_vehicle = speed_fines(reports, limit).groupBy("vid").agg(
        F.count(F.lit(1)).alias("n_fines"), F.max("spd").alias("max_spd")
    )
    top = per_vehicle.orderBy(F.col("n_fines").desc(), F.col("vid").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("n_fines").desc(), F.col("vid").asc())).cast("int")
    )
    return ranked.select("rank", "vid", "n_fines", "max_spd")


# Reference SQL (DuckDB, over a view named position_reports), used by the tests.
SPEED_FINES_SQL = """
SELECT time_s, vid, xway, seg, dir, spd FROM position_reports WHERE spd > 90
"""

SPEED_FINES_DEDUPLICATED_SQL = """
SELECT DISTINCT time_s, vid, xway, seg, dir, spd FROM position_reports WHERE spd > 90
"""

TOP_SPEEDING_VEHICLES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_fines DESC, vid) AS INTEGER) AS rank, vid, n_fines, max_spd
FROM (SELECT vid, count(*) AS n_fines, max(spd) AS max_spd FROM position_reports WHERE spd > 90 GROUP BY vid)
ORDER BY rank LIMIT 10
"""
