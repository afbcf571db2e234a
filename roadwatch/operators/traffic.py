"""Traffic statistics: per segment and minute, per trip, per vehicle track."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.scan import number_in_order
from roadwatch.functions.time import floor_seconds
from roadwatch.operators.sessions import order_key
from roadwatch.operators.zone import speed_runs
from roadwatch.schema import PASS_GAP_S, REPORT_FIELDS, WESTBOUND

SEGMENT_KEYS = ["xway", "dir", "seg"]


def vehicle_minute_partials(reports: DataFrame) -> DataFrame:
    """Partial counts per (xway, dir, seg, minute, vid): the first step of an exact distinct count."""
    rows = reports.where(F.col("seg").isNotNull()).select(
        *SEGMENT_KEYS, floor_seconds(F.col("time_s"), 60).alias("minute"), "vid", "spd"
    )
    return rows.groupBy(*SEGMENT_KEYS, "minute", "vid").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("spd").cast("bigint")).alias("sum_spd"),
        F.count("spd").alias("n_spd"),
    )


def segment_minute_traffic(reports: DataFrame) -> DataFrame:
    """Per (xway, dir, seg, minute) with reports: n_reports, n_vehicles (distinct vid) and
    avg_spd (exact mean of non-null speeds).  Minutes start at multiples of 60 epoch seconds.

    The distinct count is two partial aggregations, first per vehicle and then per
    segment-minute, so no group is ever collected into a set.
    """
    return minute_columns(minute_sums(reports))


def minute_aggregates() -> list[Column]:
    """Sums over the vehicles of a segment and minute."""
    return [
        F.sum("n").alias("n_reports"),
        F.count(F.lit(1)).alias("n_vehicles"),
        F.sum("sum_spd").alias("sum_spd"),
        F.sum("n_spd").alias("n_spd"),
    ]


def minute_sums(reports: DataFrame) -> DataFrame:
    """Per (xway, dir, seg, minute) with reports: minute (epoch seconds), n_reports,
    n_vehicles, sum_spd and n_spd, from which exact means combine."""
    return vehicle_minute_partials(reports).groupBy(*SEGMENT_KEYS, "minute").agg(*minute_aggregates())


def minute_columns(sums: DataFrame) -> DataFrame:
    """The statistics of each segment and minute from their sums."""
    return sums.select(
        *SEGMENT_KEYS,
        F.timestamp_seconds("minute").alias("minute_start"),
        F.col("n_reports").cast("bigint"),
        F.col("n_vehicles").cast("bigint"),
        F.when(F.col("n_spd") > 0, F.col("sum_spd") / F.col("n_spd")).cast("double").alias("avg_spd"),
    )


def approx_segment_minute_traffic(reports: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per (xway, dir, seg, minute): n_reports (exact) and n_vehicles_est, a HyperLogLog
    estimate of the distinct vehicles from a sketch of 2**``lg_config_k`` registers.

    One partial aggregation with a sketch of bounded size per group (about 2 KB at
    the default) instead of a vehicle set.  The default keeps a 10% error bound at
    five standard deviations; small counts are exact.  The estimate
    is kept within [1, n_reports], bounds that the exact count also obeys.
    """
    rows = reports.where(F.col("seg").isNotNull()).select(
        *SEGMENT_KEYS, floor_seconds(F.col("time_s"), 60).alias("minute"), "vid"
    )
    per_minute = rows.groupBy(*SEGMENT_KEYS, "minute").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.hll_sketch_estimate(F.hll_sketch_agg("vid", lg_config_k)).alias("est"),
    )
    return per_minute.select(
        *SEGMENT_KEYS,
        F.timestamp_seconds("minute").alias("minute_start"),
        F.col("n_reports").cast("bigint"),
        F.least(F.greatest(F.col("est"), F.lit(1)), F.col("n_reports")).cast("bigint").alias("n_vehicles_est"),
    )


def trip_summary(reports: DataFrame, gap_s: int = PASS_GAP_S) -> DataFrame:
    """Per-trip statistics: a trip is a vehicle's run of reports on one highway and
    direction, split where reports stop for more than ``gap_s`` seconds.

    vid, xway, dir, time1, time2, first_seg, last_seg (in time order, segments
    descending westbound on ties), n, avg_spd (exact mean) and max_spd.
    """
    rows = reports.where(F.col("seg").isNotNull() & F.col("spd").isNotNull()).select(
        "vid", "xway", "dir", "time_s", "spd", "seg",
        order_key(F.col("time_s"), F.col("seg"), F.col("dir"), WESTBOUND).alias("ord"),
    )
    trips = speed_runs(rows, gap_s, n_rows=reports.count())
    return trips.select(
        "vid", "xway", "dir",
        F.col("time1").cast("int").alias("time1"),
        F.col("time2").cast("int").alias("time2"),
        "first_seg", "last_seg",
        F.col("n").cast("bigint").alias("n"),
        (F.col("sum_spd") / F.col("n")).cast("double").alias("avg_spd"),
        "max_spd",
    )


def vehicle_track(reports: DataFrame, vid: int, from_s: int, to_s: int, partitions: int = 8) -> DataFrame:
    """All reports of vehicle ``vid`` with ``from_s <= time_s < to_s``, numbered in order of
    time_s, xway, dir, seg, pos, lane, spd (nulls first): seq and the eight columns.

    The filter is pushed into the scan.  Numbering is distributed over time
    ranges (``roadwatch.functions.scan.number_in_order``), so no single task has
    to see the whole track.
    """
    order = [F.col(c).asc_nulls_first() for c in ("time_s", "xway", "dir", "seg", "pos", "lane", "spd")]
    track = reports.where((F.col("vid") == vid) & (F.col("time_s") >= from_s) & (F.col("time_s") < to_s))
    numbered = number_in_order(track.select(*REPORT_FIELDS), order, "time_s", partitions)
    return numbered.select("seq", *REPORT_FIELDS)


# Reference SQL (DuckDB, over a view named position_reports), used by the tests.
SEGMENT_MINUTE_TRAFFIC_SQL = """
SELECT xway, dir, seg, to_timestamp(time_s - ((time_s % 60) + 60) % 60) AS minute_start,
       count(*) AS n_reports, count(DISTINCT vid) AS n_vehicles, avg(spd) AS avg_spd
FROM position_reports WHERE seg IS NOT NULL
GROUP BY xway, dir, seg, time_s - ((time_s % 60) + 60) % 60
"""

TRIP_SUMMARY_SQL = """
WITH trip_rows AS (
  SELECT vid, xway, dir, time_s, spd, seg FROM position_reports WHERE seg IS NOT NULL AND spd IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN time_s - lag(time_s) OVER (PARTITION BY vid, xway, dir ORDER BY time_s) <= 30
                 THEN 0 ELSE 1 END AS opens
  FROM trip_rows
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY vid, xway, dir ORDER BY time_s) AS trip_no FROM marked
)
SELECT vid, xway, dir, min(time_s) AS time1, max(time_s) AS time2,
       first(seg ORDER BY time_s, CASE WHEN dir = 1 THEN -seg ELSE seg END) AS first_seg,
       first(seg ORDER BY time_s DESC, CASE WHEN dir = 1 THEN -seg ELSE seg END DESC) AS last_seg,
       count(*) AS n, avg(spd) AS avg_spd, max(spd) AS max_spd
FROM numbered GROUP BY vid, xway, dir, trip_no
"""
