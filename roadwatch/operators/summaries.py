"""Statistics across the three enforcement reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.time import floor_seconds
from roadwatch.operators.radar import SPEED_FINES_SQL, speed_fines
from roadwatch.operators.stops import ACCIDENTS_SQL, accidents
from roadwatch.operators.zone import AVG_SPEED_FINES_SQL, avg_speed_fines


def _tagged_reports(reports: DataFrame) -> DataFrame:
    """The three reports as one stream of (vid, xway, dir, time_s, kind, spd) rows.

    Each row is placed in time by the moment that matters for it: the report
    time of a speed fine, the zone exit (time2) of an average-speed fine, and the
    start (time1) of an accident.
    """
    fines = speed_fines(reports).select("vid", "xway", "dir", "time_s", F.lit(0).alias("kind"), "spd")
    avg = avg_speed_fines(reports).select(
        "vid", "xway", "dir", F.col("time2").alias("time_s"), F.lit(1).alias("kind"), F.lit(None).cast("int").alias("spd")
    )
    acc = accidents(reports).select(
        "vid", "xway", "dir", F.col("time1").alias("time_s"), F.lit(2).alias("kind"), F.lit(None).cast("int").alias("spd")
    )
    return fines.unionByName(avg).unionByName(acc)


def _counts(kind_col: str = "kind"):
    return [
        F.count(F.when(F.col(kind_col) == k, F.lit(1))).alias(name)
        for k, name in ((0, "n_speed_fines"), (1, "n_avg_speed_fines"), (2, "n_accidents"))
    ]


def vehicle_violation_summary(reports: DataFrame) -> DataFrame:
    """Per vehicle in any report: n_speed_fines, n_avg_speed_fines, n_accidents (repeats
    counted) and max_spd, the largest fined speed (null without speed fines)."""
    return _tagged_reports(reports).groupBy("vid").agg(*_counts(), F.max("spd").alias("max_spd"))


def highway_hourly_report_counts(reports: DataFrame) -> DataFrame:
    """Per highway, direction and UTC hour with any report row: the numbers of speed fines,
    average-speed fines (by zone exit time) and accidents (by start time)."""
    tagged = _tagged_reports(reports).withColumn("hour", floor_seconds(F.col("time_s"), 3600))
    counts = tagged.groupBy("xway", "dir", "hour").agg(*_counts())
    return counts.select(
        "xway", "dir", F.timestamp_seconds("hour").alias("hour_start"),
        "n_speed_fines", "n_avg_speed_fines", "n_accidents",
    )



# Reference SQL (DuckDB, over a view named position_reports), used by the tests.
_TAGGED_SQL = f"""
WITH speed AS ({SPEED_FINES_SQL}), avg AS ({AVG_SPEED_FINES_SQL}), acc AS ({ACCIDENTS_SQL}),
tagged AS (
  SELECT vid, xway, dir, time_s, 0 AS kind, spd FROM speed
  UNION ALL SELECT vid, xway, dir, time2, 1, NULL FROM avg
  UNION ALL SELECT vid, xway, dir, time1, 2, NULL FROM acc
)
"""

VEHICLE_VIOLATION_SUMMARY_SQL = _TAGGED_SQL + """
SELECT vid, count(*) FILTER (WHERE kind = 0) AS n_speed_fines, count(*) FILTER (WHERE kind = 1) AS n_avg_speed_fines,
       count(*) FILTER (WHERE kind = 2) AS n_accidents, max(spd) AS max_spd
FROM tagged GROUP BY vid
"""

HIGHWAY_HOURLY_REPORT_COUNTS_SQL = _TAGGED_SQL + """
SELECT xway, dir, to_timestamp(time_s - ((time_s % 3600) + 3600) % 3600) AS hour_start,
       count(*) FILTER (WHERE kind = 0) AS n_speed_fines, count(*) FILTER (WHERE kind = 1) AS n_avg_speed_fines,
       count(*) FILTER (WHERE kind = 2) AS n_accidents
FROM tagged GROUP BY xway, dir, time_s - ((time_s % 3600) + 3600) % 3600
"""
