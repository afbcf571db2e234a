"""Checks on finished reports: fines that may hit the wrong vehicle, and what accidents did to the traffic behind them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.operators import radar, stops, traffic, zone
from roadwatch.schema import EASTBOUND, PLACEHOLDER_VID, SEG_RANGE, SPEED_RANGE, WESTBOUND

FINE_COLUMNS = ["report", "time1", "time2", "vid", "xway", "dir", "spd"]


def _buckets(first: Column, last: Column, size_s: int) -> Column:
    """The numbers of all time buckets that a span of seconds touches."""
    return F.sequence(F.floor(first / size_s), F.floor(last / size_s))


def _elsewhere(rows: DataFrame, trips: DataFrame, bucket_s: int) -> DataFrame:
    """The ``rows`` (vid, xway, time1, time2, ...) with each trip of the vehicle on another highway that shares a second with them.

    The column ``other`` names that highway.  Rows and trips meet in the time buckets they touch; a pair that meets in
    several is returned for each.
    """
    spans = trips.select("vid", F.col("xway").alias("other"), F.col("time1").alias("from_s"), F.col("time2").alias("to_s"))
    meeting = rows.withColumn("bucket", F.explode(_buckets(F.col("time1"), F.col("time2"), bucket_s))).join(
        spans.withColumn("bucket", F.explode(_buckets(F.col("from_s"), F.col("to_s"), bucket_s))), ["vid", "bucket"]
    )
    return meeting.where("xway <> other and from_s <= time2 and time1 <= to_s").select(*rows.columns, "other")


def doubtful_fines(reports: DataFrame, bucket_s: int = 1800) -> DataFrame:
    """Fines of a vehicle that was also on another highway at the time, as a cloned or misread transponder is.

    A fine is doubtful if the vehicle has a trip on another highway that shares a second with it; vehicle 0, which
    stands for many, is left out.  Columns: report, time1, time2, vid, xway, dir, spd and other_xways, ascending.
    """
    speed = radar.speed_fines(reports).select(F.lit("speedfines").alias("report"), F.col("time_s").alias("time1"), F.col("time_s").alias("time2"), "vid", "xway", "dir", F.col("spd").cast("double"))
    average = zone.avg_speed_fines(reports).select(F.lit("avgspeedfines").alias("report"), "time1", "time2", "vid", "xway", "dir", F.col("avg_spd").alias("spd"))
    fines = speed.unionByName(average).where("vid <> 0").groupBy(FINE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    doubtful = _elsewhere(fines, traffic.trip_summary(reports).where("vid <> 0"), bucket_s).groupBy(*FINE_COLUMNS, "n")
    listed = doubtful.agg(F.array_sort(F.collect_set("other")).alias("other_xways"))
    return listed.withColumn("n", F.explode(F.sequence(F.lit(1), F.col("n").cast("int")))).select(*FINE_COLUMNS, "other_xways")


def fine_notices(reports: DataFrame, bucket_s: int = 1800) -> DataFrame:
    """One notice for each trip with fines, to be sent or held back.

    Only plausible reports of known vehicles count, and repeated ones once, so that glitches and retransmissions
    aren't fined.  Columns: vid, xway, dir, time1 and time2 of the trip; n_speed_fines and max_spd; n_avg_speed_fines and
    max_avg_spd; held, true if the vehicle was also on another highway during the trip.
    """
    plausible = (F.col("vid") != PLACEHOLDER_VID) & F.col("dir").isin(EASTBOUND, WESTBOUND) & F.col("spd").between(*SPEED_RANGE) & F.col("seg").between(*SEG_RANGE)
    once = reports.where(plausible).select("time_s", "vid", "spd", "xway", "dir", "seg").distinct()
    trip = ["vid", "xway", "dir", "time1", "time2"]
    trips = traffic.trip_summary(once).select(trip)
    speed = radar.speed_fines(once).select("vid", "xway", "dir", F.col("time_s").alias("at"), "spd")
    average = zone.avg_speed_fines(once).select("vid", "xway", "dir", F.col("time1").alias("at"), "avg_spd")
    fined = trips.join(speed.unionByName(average, allowMissingColumns=True), ["vid", "xway", "dir"]).where("at between time1 and time2")
    notices = fined.groupBy(trip).agg(
        F.count("spd").alias("n_speed_fines"), F.max("spd").alias("max_spd"), F.count("avg_spd").alias("n_avg_speed_fines"), F.max("avg_spd").alias("max_avg_spd")
    )
    held = _elsewhere(notices.select(trip), trips, bucket_s).select(trip).distinct().withColumn("held", F.lit(True))
    return notices.join(held, trip, "left").withColumn("held", F.coalesce("held", F.lit(False)))


def accident_impact(reports: DataFrame, segments: int = 4, before_s: int = 600, bucket_s: int = 300) -> DataFrame:
    """How fast traffic approached each accident before and during the stop.

    The approach is the accident's segment and the ``segments`` before it in the direction of travel; before means the
    ``before_s`` seconds up to the stop.  One row for each accident with a direction, with or without traffic: the
    columns of ``accident_incidents`` but n_rows, and n_before, n_during, avg_spd_before and avg_spd_during of all other
    vehicles' reports there.

    Reports are first summed by segment and second, so an accident meets a bounded number of sums however dense the
    traffic is.  The accident's own vehicle is summed in the same way and taken off.
    """
    accidents = stops.accident_incidents(reports).drop("n_rows").where(F.col("dir").isin(EASTBOUND, WESTBOUND))
    back = F.when(F.col("dir") == EASTBOUND, -segments).otherwise(segments)
    start = F.col("time1") - before_s
    cells = (
        accidents.where(F.col("seg").isNotNull())
        .withColumn("at_seg", F.explode(F.sequence(F.col("seg"), F.col("seg") + back)))
        .withColumn("bucket", F.explode(_buckets(start, F.col("time2"), bucket_s)))
    )
    moving = reports.where(F.col("spd").isNotNull() & F.col("seg").isNotNull())
    keys = ["xway", "dir", "at_seg", "bucket"]
    near = None
    for sign, more in ((1, []), (-1, ["vid"])):
        sums = moving.groupBy(*more, "xway", "dir", F.col("seg").alias("at_seg"), "time_s").agg(
            (sign * F.count(F.lit(1))).alias("n"), (sign * F.sum(F.col("spd").cast("bigint"))).alias("speeds")
        )
        met = cells.join(sums.withColumn("bucket", F.floor(F.col("time_s") / bucket_s)), [*more, *keys])
        met = met.where((F.col("time_s") >= start) & (F.col("time_s") <= F.col("time2")))
        met = met.select(*accidents.columns, (F.col("time_s") >= F.col("time1")).alias("during"), "n", "speeds")
        near = met if near is None else near.unionByName(met)
    nothing = accidents.select("*", F.lit(None).cast("boolean").alias("during"), F.lit(0).alias("n"), F.lit(0).alias("speeds"))
    summed = near.unionByName(nothing).groupBy(accidents.columns)

    def total(name: str, during: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("during") == during, F.col(name))), F.lit(0)).cast("bigint")

    counted = summed.agg(*[total(c, d).alias(f"{c}_{d}") for c in ("n", "speeds") for d in (False, True)])

    def mean(during: bool) -> Column:
        return F.when(F.col(f"n_{during}") > 0, F.col(f"speeds_{during}") / F.col(f"n_{during}"))

    return counted.select(
        *accidents.columns,
        F.col("n_False").alias("n_before"),
        F.col("n_True").alias("n_during"),
        mean(False).alias("avg_spd_before"),
        mean(True).alias("avg_spd_during"),
    )


# Reference SQL (DuckDB, over a view named position_reports), used by the tests.
DOUBTFUL_FINES_SQL = f"""
WITH fines AS (
  SELECT row_number() OVER () AS fine, * FROM (
    SELECT 'speedfines' AS report, time_s AS time1, time_s AS time2, vid, xway, dir, CAST(spd AS DOUBLE) AS spd FROM ({radar.SPEED_FINES_SQL})
    UNION ALL SELECT 'avgspeedfines', time1, time2, vid, xway, dir, avg_spd FROM ({zone.AVG_SPEED_FINES_SQL})) WHERE vid <> 0
)
SELECT f.report, f.time1, f.time2, f.vid, f.xway, f.dir, f.spd, list_sort(list(DISTINCT t.xway)) AS other_xways
FROM fines f JOIN ({traffic.TRIP_SUMMARY_SQL}) t ON t.vid = f.vid AND t.xway <> f.xway AND t.time1 <= f.time2 AND f.time1 <= t.time2
GROUP BY f.fine, f.report, f.time1, f.time2, f.vid, f.xway, f.dir, f.spd
"""

FINE_NOTICES_SQL = f"""
WITH position_reports AS (
  SELECT DISTINCT time_s, vid, spd, xway, dir, seg FROM position_reports
  WHERE vid <> 0 AND dir IN (0, 1) AND spd BETWEEN 0 AND 100 AND seg BETWEEN 0 AND 99
), trips AS MATERIALIZED ({traffic.TRIP_SUMMARY_SQL}), fines AS (
  SELECT vid, xway, dir, time_s AS at, spd, NULL AS avg_spd FROM ({radar.SPEED_FINES_SQL})
  UNION ALL SELECT vid, xway, dir, time1, NULL, avg_spd FROM ({zone.AVG_SPEED_FINES_SQL})
)
SELECT t.vid, t.xway, t.dir, t.time1, t.time2, count(f.spd) AS n_speed_fines, max(f.spd) AS max_spd, count(f.avg_spd) AS n_avg_speed_fines,
       max(f.avg_spd) AS max_avg_spd,
       EXISTS (SELECT 1 FROM trips o WHERE o.vid = t.vid AND o.xway <> t.xway AND o.time1 <= t.time2 AND t.time1 <= o.time2) AS held
FROM trips t JOIN fines f ON f.vid = t.vid AND f.xway = t.xway AND f.dir = t.dir AND f.at BETWEEN t.time1 AND t.time2
GROUP BY t.vid, t.xway, t.dir, t.time1, t.time2
"""

ACCIDENT_IMPACT_SQL = f"""
SELECT a.vid, a.dir, a.pos, a.time1, a.time2, a.xway, a.seg,
       count(r.time_s) FILTER (r.time_s < a.time1) AS n_before, count(r.time_s) FILTER (r.time_s >= a.time1) AS n_during,
       avg(r.spd) FILTER (r.time_s < a.time1) AS avg_spd_before, avg(r.spd) FILTER (r.time_s >= a.time1) AS avg_spd_during
FROM ({stops.ACCIDENT_INCIDENTS_SQL}) a LEFT JOIN position_reports r
  ON r.xway = a.xway AND r.dir = a.dir AND r.vid <> a.vid AND r.spd IS NOT NULL AND r.time_s BETWEEN a.time1 - 600 AND a.time2
  AND r.seg BETWEEN CASE WHEN a.dir = 0 THEN a.seg - 4 ELSE a.seg END AND CASE WHEN a.dir = 0 THEN a.seg ELSE a.seg + 4 END
WHERE a.dir IN (0, 1) GROUP BY ALL
"""
