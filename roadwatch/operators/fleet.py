"""Fleet statistics: per-vehicle daily figures and congestion episodes on segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.time import floor_seconds
from roadwatch.operators import traffic
from roadwatch.operators.sessions import sessionize
from roadwatch.schema import SEG_RANGE, SPEED_LIMIT_MPH

DAY_S = 86400


def vehicle_daily_statistics(reports: DataFrame) -> DataFrame:
    """Per vehicle and UTC day: reports, trips (runs on one highway and direction split at
    gaps over 30 seconds, counted on the day they start), seconds driven (sum of trip
    spans), stopped reports (speed 0), speed fines, mean and largest reported speed.

    vid, day_start, n_reports, n_trips, driven_s, n_stopped, n_speed_fines, avg_spd,
    max_spd.  Both halves are partial aggregations per (vid, day), joined on that key.
    """
    per_report = reports.groupBy("vid", floor_seconds(F.col("time_s"), DAY_S).alias("day")).agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count(F.when(F.col("spd") == 0, F.lit(1))).alias("n_stopped"),
        F.count(F.when(F.col("spd") > SPEED_LIMIT_MPH, F.lit(1))).alias("n_speed_fines"),
        F.avg("spd").alias("avg_spd"),
        F.max("spd").alias("max_spd"),
    )
    trips = traffic.trip_summary(reports)
    per_trip = trips.groupBy("vid", floor_seconds(F.col("time1"), DAY_S).alias("day")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum((F.col("time2") - F.col("time1")).cast("bigint")).alias("driven_s"),
    )
    joined = per_report.join(per_trip, ["vid", "day"], "left")
    return joined.select(
        "vid",
        F.timestamp_seconds("day").alias("day_start"),
        "n_reports",
        F.coalesce(F.col("n_trips"), F.lit(0)).cast("bigint").alias("n_trips"),
        F.coalesce(F.col("driven_s"), F.lit(0)).cast("bigint").alias("driven_s"),
        "n_stopped",
        "n_speed_fines",
        F.col("avg_spd").cast("double").alias("avg_spd"),
        "max_spd",
    )


def congestion_episodes(reports: DataFrame, max_mean_mph: float = 40.0, min_vehicles: int = 2) -> DataFrame:
    """Runs of consecutive congested minutes on one highway segment and direction.

    A minute is congested when its mean reported speed is below ``max_mean_mph`` with at
    least ``min_vehicles`` distinct vehicles.  Congested minutes of a segment that follow
    each other without a gap form one episode: xway, dir, seg, start and end (start of
    the first minute, end of the last), n_minutes, min_minute_spd (lowest minute mean),
    avg_spd (mean over all its reports with a speed) and max_vehicles.
    """
    minutes = traffic.minute_sums(reports)
    congested = minutes.where(
        (F.col("n_spd") > 0)
        & (F.col("sum_spd") < F.lit(max_mean_mph) * F.col("n_spd"))
        & (F.col("n_vehicles") >= min_vehicles)
    ).withColumn("minute_spd", F.col("sum_spd") / F.col("n_spd"))
    episodes = sessionize(
        congested, ["xway", "dir", "seg"], "minute", 60,
        partials={
            "n_minutes": F.count(F.lit(1)),
            "sum_spd": F.sum("sum_spd"),
            "n_spd": F.sum("n_spd"),
            "min_minute_spd": F.min("minute_spd"),
            "max_vehicles": F.max("n_vehicles"),
        },
        merges={
            "n_minutes": F.sum("n_minutes"),
            "sum_spd": F.sum("sum_spd"),
            "n_spd": F.sum("n_spd"),
            "min_minute_spd": F.min("min_minute_spd"),
            "max_vehicles": F.max("max_vehicles"),
        },
        bucket_s=3600,
    )
    return episodes.select(
        "xway", "dir", "seg",
        F.timestamp_seconds("time1").alias("start"),
        F.timestamp_seconds(F.col("time2") + F.lit(60)).alias("end"),
        F.col("n_minutes").cast("bigint").alias("n_minutes"),
        F.col("min_minute_spd").cast("double").alias("min_minute_spd"),
        (F.col("sum_spd") / F.col("n_spd")).cast("double").alias("avg_spd"),
        F.col("max_vehicles").cast("bigint").alias("max_vehicles"),
    )


def _of_single_vehicles(reports: DataFrame) -> DataFrame:
    """Reports in the documented segments, without those of vehicle 0, the id that all unregistered transponders send."""
    return reports.where((F.col("vid") != 0) & F.col("seg").between(*SEG_RANGE))


def segment_travel_times(reports: DataFrame) -> DataFrame:
    """Time to cross a segment, per highway, direction, segment and UTC hour.

    Every trip (see ``trip_summary``) that moves at least one segment in its
    direction of travel has a pace: its duration divided by the number of
    segments it advanced.  The pace is credited to each segment the trip covered,
    from its first to its last segment, in the hour the trip started.  Columns:
    xway, dir, seg, hour_start, n_trips, avg_s (mean seconds per segment), min_s,
    max_s.  A trip covers at most the highway's segments, so the expansion is
    bounded, and the result is a partial aggregation.
    """
    trips = traffic.trip_summary(_of_single_vehicles(reports))
    advanced = F.when(F.col("dir") == 1, F.col("first_seg") - F.col("last_seg")).otherwise(
        F.col("last_seg") - F.col("first_seg")
    )
    moving = trips.where(advanced >= 1).select(
        "xway", "dir", "time1",
        ((F.col("time2") - F.col("time1")) / advanced).alias("pace"),
        F.explode(F.sequence(F.least("first_seg", "last_seg"), F.greatest("first_seg", "last_seg"))).alias("seg"),
    )
    per_segment = moving.groupBy("xway", "dir", "seg", floor_seconds(F.col("time1"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.avg("pace").alias("avg_s"),
        F.min("pace").alias("min_s"),
        F.max("pace").alias("max_s"),
    )
    return per_segment.select(
        "xway", "dir", "seg", F.timestamp_seconds("hour").alias("hour_start"),
        "n_trips", "avg_s", F.col("min_s").cast("double"), F.col("max_s").cast("double"),
    )


def segment_crossing_times(reports: DataFrame, gap_s: int = 30, bucket_s: int = 600) -> DataFrame:
    """Measured time to cross a segment, per highway, direction, segment and UTC hour.

    A *visit* is a vehicle's run of reports in one segment (gap over ``gap_s``
    seconds splits).  When a vehicle's next visit (on the same highway and
    direction, ordered by start time, then segment) is the next segment in its
    direction of travel and starts at most ``gap_s`` seconds after the visit ends,
    the crossing time is the time between the two visits' first reports.  Columns:
    xway, dir, seg, hour_start (hour of entering the segment), n_crossings, avg_s,
    min_s, max_s.

    Visits come from the skew-safe sessionization; the next visit is found per
    (vehicle, highway, direction, time bucket), and only the last visit of each
    bucket looks across the bucket edge, among the first and last visits of the
    buckets, so no vehicle's visits are ordered in one task.
    """
    rows = _of_single_vehicles(reports).select("vid", "xway", "dir", "seg", "time_s")
    visits = sessionize(rows, ["vid", "xway", "dir", "seg"], "time_s", gap_s,
                        partials={"n": F.count(F.lit(1))}, merges={"n": F.sum("n")})
    keys = ["vid", "xway", "dir"]
    visits = visits.select(*keys, "seg", "time1", "time2", floor_seconds(F.col("time1"), bucket_s).alias("bucket"))
    in_bucket = Window.partitionBy(*keys, "bucket").orderBy("time1", "seg")
    ranked = visits.select(
        "*",
        F.row_number().over(in_bucket).alias("rn"),
        F.count(F.lit(1)).over(Window.partitionBy(*keys, "bucket")).alias("cnt"),
        F.lead("seg").over(in_bucket).alias("next_seg"),
        F.lead("time1").over(in_bucket).alias("next_time1"),
    )
    inside = ranked.where(F.col("rn") < F.col("cnt"))
    edges = ranked.where((F.col("rn") == 1) | (F.col("rn") == F.col("cnt"))).drop("next_seg", "next_time1")
    across_order = Window.partitionBy(*keys).orderBy("bucket", "rn")
    across = edges.select(
        "*", F.lead("seg").over(across_order).alias("next_seg"), F.lead("time1").over(across_order).alias("next_time1")
    ).where(F.col("rn") == F.col("cnt"))
    columns = ["xway", "dir", "seg", "time1", "time2", "next_seg", "next_time1"]
    pairs = inside.select(*columns).unionByName(across.select(*columns))
    step = F.when(F.col("dir") == 0, F.lit(1)).when(F.col("dir") == 1, F.lit(-1))
    crossings = pairs.where(
        (F.col("next_seg") == F.col("seg") + step)
        & (F.col("next_time1") - F.col("time2")).between(0, gap_s)
    ).select("xway", "dir", "seg", floor_seconds(F.col("time1"), 3600).alias("hour"),
             (F.col("next_time1") - F.col("time1")).alias("secs"))
    per_hour = crossings.groupBy("xway", "dir", "seg", "hour").agg(
        F.count(F.lit(1)).alias("n_crossings"),
        F.avg("secs").alias("avg_s"),
        F.min("secs").alias("min_s"),
        F.max("secs").alias("max_s"),
    )
    return per_hour.select(
        "xway", "dir", "seg", F.timestamp_seconds("hour").alias("hour_start"), "n_crossings", "avg_s",
        F.col("min_s").cast("int"), F.col("max_s").cast("int"),
    )


# Reference SQL (DuckDB, over a view named position_reports), used by the tests.
VEHICLE_DAILY_STATISTICS_SQL = f"""
WITH per_report AS (
  SELECT vid, time_s - ((time_s % {DAY_S}) + {DAY_S}) % {DAY_S} AS day, count(*) AS n_reports,
         count(*) FILTER (WHERE spd = 0) AS n_stopped, count(*) FILTER (WHERE spd > 90) AS n_speed_fines,
         avg(spd) AS avg_spd, max(spd) AS max_spd
  FROM position_reports GROUP BY ALL
), per_trip AS (
  SELECT vid, time1 - ((time1 % {DAY_S}) + {DAY_S}) % {DAY_S} AS day, count(*) AS n_trips,
         CAST(sum(time2 - time1) AS BIGINT) AS driven_s
  FROM ({traffic.TRIP_SUMMARY_SQL}) GROUP BY ALL
)
SELECT r.vid, to_timestamp(r.day) AS day_start, r.n_reports, coalesce(t.n_trips, 0) AS n_trips,
       coalesce(t.driven_s, 0) AS driven_s, r.n_stopped, r.n_speed_fines, r.avg_spd, r.max_spd
FROM per_report r LEFT JOIN per_trip t USING (vid, day)
"""

CONGESTION_EPISODES_SQL = """
WITH minutes AS (
  SELECT xway, dir, seg, time_s - ((time_s % 60) + 60) % 60 AS minute,
         count(DISTINCT vid) AS n_vehicles, sum(spd) AS sum_spd, count(spd) AS n_spd
  FROM position_reports WHERE seg IS NOT NULL GROUP BY ALL
), congested AS (
  SELECT *, sum_spd / n_spd AS minute_spd FROM minutes WHERE n_spd > 0 AND sum_spd < 40 * n_spd AND n_vehicles >= 2
), marked AS (
  SELECT *, CASE WHEN minute - lag(minute) OVER (PARTITION BY xway, dir, seg ORDER BY minute) <= 60
                 THEN 0 ELSE 1 END AS opens
  FROM congested
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY xway, dir, seg ORDER BY minute) AS episode FROM marked
)
SELECT xway, dir, seg, to_timestamp(min(minute)) AS start, to_timestamp(max(minute) + 60) AS "end",
       count(*) AS n_minutes, min(minute_spd) AS min_minute_spd, sum(sum_spd) / sum(n_spd) AS avg_spd,
       max(n_vehicles) AS max_vehicles
FROM numbered GROUP BY xway, dir, seg, episode
"""

_SINGLE_VEHICLE_TRIPS_SQL = traffic.TRIP_SUMMARY_SQL.replace(
    "WHERE seg IS NOT NULL AND", "WHERE vid <> 0 AND seg BETWEEN 0 AND 99 AND"
)

SEGMENT_TRAVEL_TIMES_SQL = f"""
WITH trips AS ({_SINGLE_VEHICLE_TRIPS_SQL}), moving AS (
  SELECT xway, dir, time1, CAST(time2 - time1 AS DOUBLE) / adv AS pace, least(first_seg, last_seg) AS lo,
         greatest(first_seg, last_seg) AS hi
  FROM (SELECT *, CASE WHEN dir = 1 THEN first_seg - last_seg ELSE last_seg - first_seg END AS adv FROM trips)
  WHERE adv >= 1
), covered AS (
  SELECT xway, dir, time1, pace, CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS seg FROM moving
)
SELECT xway, dir, seg, to_timestamp(time1 - ((time1 % 3600) + 3600) % 3600) AS hour_start, count(*) AS n_trips,
       avg(pace) AS avg_s, min(pace) AS min_s, max(pace) AS max_s
FROM covered GROUP BY xway, dir, seg, time1 - ((time1 % 3600) + 3600) % 3600
"""

SEGMENT_CROSSING_TIMES_SQL = """
WITH marked AS (
  SELECT vid, xway, dir, seg, time_s,
         CASE WHEN time_s - lag(time_s) OVER (PARTITION BY vid, xway, dir, seg ORDER BY time_s) <= 30
              THEN 0 ELSE 1 END AS opens
  FROM position_reports WHERE vid <> 0 AND seg BETWEEN 0 AND 99
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY vid, xway, dir, seg ORDER BY time_s) AS visit FROM marked
), visits AS (
  SELECT vid, xway, dir, seg, min(time_s) AS time1, max(time_s) AS time2 FROM numbered
  GROUP BY vid, xway, dir, seg, visit
), ordered AS (
  SELECT *, lead(seg) OVER w AS next_seg, lead(time1) OVER w AS next_time1
  FROM visits WINDOW w AS (PARTITION BY vid, xway, dir ORDER BY time1, seg)
)
SELECT xway, dir, seg, to_timestamp(time1 - ((time1 % 3600) + 3600) % 3600) AS hour_start,
       count(*) AS n_crossings, avg(next_time1 - time1) AS avg_s,
       min(next_time1 - time1) AS min_s, max(next_time1 - time1) AS max_s
FROM ordered
WHERE dir IN (0, 1) AND next_seg = seg + CASE WHEN dir = 1 THEN -1 ELSE 1 END
  AND next_time1 - time2 BETWEEN 0 AND 30
GROUP BY xway, dir, seg, time1 - ((time1 % 3600) + 3600) % 3600
"""
