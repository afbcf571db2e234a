"""Data-quality operators over typed position reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.time import hour_start
from roadwatch.schema import PLACEHOLDER_VID, POS_RANGE, REPORT_FIELDS, SEG_RANGE, SPEED_RANGE


def dedupe_position_reports(reports: DataFrame) -> DataFrame:
    """One row per distinct report (all eight columns, nulls equal).

    Copies are collapsed by the partial aggregation before the shuffle, so a
    report retransmitted many times costs one row per map task.
    """
    return reports.select(*REPORT_FIELDS).distinct()


def _outside(col: str, bounds: tuple[int, int]):
    lo, hi = bounds
    return (F.col(col) < lo) | (F.col(col) > hi)


def range_checks():
    """Quality checks in report order: (name, condition).  A null field fails its
    *_null check only; range checks apply to present values."""
    return [
        ("spd_null", F.col("spd").isNull()),
        ("spd_range", _outside("spd", SPEED_RANGE)),
        ("dir_range", ~F.col("dir").isin(0, 1)),
        ("lane_null", F.col("lane").isNull()),
        ("seg_null", F.col("seg").isNull()),
        ("seg_range", _outside("seg", SEG_RANGE)),
        ("pos_null", F.col("pos").isNull()),
        ("pos_range", _outside("pos", POS_RANGE)),
    ]


def report_range_violations(reports: DataFrame) -> DataFrame:
    """Reports that miss a field or break a documented range: the eight columns and
    ``problems``, the names of all failed checks in check order."""
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in range_checks()]
    checked = reports.select(*REPORT_FIELDS, F.array_compact(F.array(*flags)).alias("problems"))
    return checked.where(F.size("problems") > 0)


def latest_vehicle_positions(reports: DataFrame) -> DataFrame:
    """The latest report of every vehicle: the row with the greatest time_s, ties broken by
    the greatest (xway, dir, seg, pos, lane, spd) with nulls lowest.

    A struct maximum per vehicle: rows are reduced map-side before the shuffle,
    so even the placeholder id shared by many transponders costs one row per task.
    """
    latest = reports.groupBy("vid").agg(
        F.max(F.struct("time_s", "xway", "dir", "seg", "pos", "lane", "spd")).alias("r")
    )
    return latest.select("vid", "r.time_s", "r.spd", "r.xway", "r.lane", "r.dir", "r.seg", "r.pos")


def missed_reports(reports: DataFrame, period_s: int = 30, longest_gap_s: int = 300) -> DataFrame:
    """How many reports arrived and how many are missing, per segment and hour.

    A vehicle reports every ``period_s`` seconds.  A gap of up to ``longest_gap_s`` seconds to its next report on the
    same highway and direction holds missed ones, placed where the vehicle was before; a longer one ends a trip.
    Repeated reports count once; vehicle 0, which stands for many, is left out.  A vehicle sends few reports a day, so its
    order is short.  Columns: xway, dir, seg, hour_start, n_reports, n_missed.
    """
    keys = ["vid", "xway", "dir"]
    once = reports.where(F.col("vid") != PLACEHOLDER_VID).groupBy(*keys, "time_s").agg(F.min("seg").alias("seg"))
    gap = F.lead("time_s").over(Window.partitionBy(*keys).orderBy("time_s")) - F.col("time_s")
    missed = F.when(gap <= longest_gap_s, F.greatest(F.floor(gap / period_s) - 1, F.lit(0))).otherwise(0)
    counted = once.withColumn("missed", missed).where(F.col("seg").isNotNull())
    return counted.groupBy("xway", "dir", "seg", hour_start().alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_reports"), F.sum("missed").cast("bigint").alias("n_missed")
    )


# Reference SQL (DuckDB, over a view named position_reports), used by the tests.
DEDUPE_POSITION_REPORTS_SQL = """
SELECT DISTINCT time_s, vid, spd, xway, lane, dir, seg, pos FROM position_reports
"""

REPORT_RANGE_VIOLATIONS_SQL = """
SELECT * FROM (
  SELECT time_s, vid, spd, xway, lane, dir, seg, pos,
         list_filter([
           CASE WHEN spd IS NULL THEN 'spd_null' END,
           CASE WHEN spd < 0 OR spd > 100 THEN 'spd_range' END,
           CASE WHEN dir NOT IN (0, 1) THEN 'dir_range' END,
           CASE WHEN lane IS NULL THEN 'lane_null' END,
           CASE WHEN seg IS NULL THEN 'seg_null' END,
           CASE WHEN seg < 0 OR seg > 99 THEN 'seg_range' END,
           CASE WHEN pos IS NULL THEN 'pos_null' END,
           CASE WHEN pos < 0 OR pos > 527999 THEN 'pos_range' END
         ], lambda x: x IS NOT NULL) AS problems
  FROM position_reports
) WHERE len(problems) > 0
"""

LATEST_VEHICLE_POSITIONS_SQL = """
SELECT vid, time_s, spd, xway, lane, dir, seg, pos FROM position_reports
QUALIFY row_number() OVER (PARTITION BY vid ORDER BY time_s DESC, xway DESC NULLS LAST, dir DESC NULLS LAST,
                           seg DESC NULLS LAST, pos DESC NULLS LAST, lane DESC NULLS LAST, spd DESC NULLS LAST) = 1
"""

MISSED_REPORTS_SQL = """
WITH once AS (SELECT vid, xway, dir, time_s, min(seg) AS seg FROM position_reports WHERE vid <> 0 GROUP BY ALL), gaps AS (
  SELECT *, lead(time_s) OVER (PARTITION BY vid, xway, dir ORDER BY time_s) - time_s AS gap FROM once
)
SELECT xway, dir, seg, to_timestamp(time_s - time_s % 3600) AS hour_start, count(*) AS n_reports,
       CAST(sum(CASE WHEN gap <= 300 THEN greatest(gap // 30 - 1, 0) ELSE 0 END) AS BIGINT) AS n_missed
FROM gaps WHERE seg IS NOT NULL GROUP BY ALL
"""
