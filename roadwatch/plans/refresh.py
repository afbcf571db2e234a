"""Stored reports that stay right while feed files come in, in any order and more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators import radar, stops, zone
from roadwatch.operators.feed import INGEST_WITH_QUARANTINE_SQL
from roadwatch.schema import REPORT_FIELDS, STOP_WINDOW_S
from roadwatch.session import scratch_path
from roadwatch.sinks import files

HOUR_S = 3600
LINES = ", ".join(f"{name} INT" for name in REPORT_FIELDS) + ", hour BIGINT"
REPORT_COLUMNS = ["report", "time1", "time2", "vid", "xway", "dir", "seg", "pos", "spd"]
REPORT_ROWS = "report STRING, time1 INT, time2 INT, vid INT, xway INT, dir INT, seg INT, pos INT, spd DOUBLE, hour BIGINT"


def _hour(time_s: str):
    return F.floor(F.col(time_s) / HOUR_S).alias("hour")


def in_one_layout(speed: DataFrame, average: DataFrame, accidents: DataFrame) -> DataFrame:
    """The rows of the three reports together: report, time1, time2, vid, xway, dir, seg, pos and spd, null where a report lacks it."""
    speed = speed.select(
        F.lit("speedfines").alias("report"), F.col("time_s").alias("time1"), F.col("time_s").alias("time2"), "vid", "xway", "dir", "seg",
        F.col("spd").cast("double"),
    )
    average = average.withColumnRenamed("avg_spd", "spd").withColumn("report", F.lit("avgspeedfines"))
    accidents = accidents.withColumn("report", F.lit("accidents"))
    rows = speed.unionByName(average, allowMissingColumns=True).unionByName(accidents, allowMissingColumns=True)
    return rows.select(REPORT_COLUMNS)


def report_rows(reports: DataFrame) -> DataFrame:
    """The rows of the three reports over ``reports`` in one layout, with the hour of time1."""
    return in_one_layout(radar.speed_fines(reports), zone.avg_speed_fines(reports), stops.accidents(reports)).select("*", _hour("time1"))


def report_corrections(streamed: DataFrame, correct: DataFrame) -> DataFrame:
    """What to withdraw from and add to ``streamed`` report rows so that they equal the ``correct`` ones.

    Both have the columns of ``refreshed_reports``.  One row for each distinct report row that they hold a different
    number of times, with these numbers, n_streamed and n_correct; nulls are equal.  A changed fine gives two rows.
    """
    both = streamed.select(*REPORT_COLUMNS, F.lit(1).alias("s"), F.lit(0).alias("c")).unionByName(
        correct.select(*REPORT_COLUMNS, F.lit(0).alias("s"), F.lit(1).alias("c"))
    )
    counted = both.groupBy(REPORT_COLUMNS).agg(F.sum("s").alias("n_streamed"), F.sum("c").alias("n_correct"))
    return counted.where("n_streamed <> n_correct")


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if files.exists(spark, path) else spark.createDataFrame([], schema)


def _hours_to_refresh(lines: DataFrame, added: DataFrame, vehicles: DataFrame) -> set[int]:
    """The hours in which report rows of the ``vehicles`` may change: those of the added lines and of the stop windows and
    passes that they belong to.  There is one value for each hour."""
    first = F.floor((F.col("time_s") - STOP_WINDOW_S + 1) / HOUR_S)
    hours, reach = {r[0] for r in added.select(F.explode(F.array(first, _hour("time_s")))).distinct().collect()}, 1
    while hours:
        near = {h + d for h in hours for d in range(-reach, reach + 1)}
        rows = lines.where(F.col("hour").isin(list(near))).join(vehicles, "vid", "left_semi")
        spans = zone.zone_passes(rows).select(_hour("time1").alias("a"), _hour("time2").alias("b")).where("a < b").distinct().collect()
        wider, size = set(hours), 0
        while size < len(wider):
            size = len(wider)
            wider.update(*[range(a, b + 1) for a, b in spans if not wider.isdisjoint(range(a, b + 1))])
        hours = wider
        if near.issuperset(h + d for h in hours for d in (-1, 1)):
            break
        # Passes may go on beyond what was read.  A long chain of them takes few rounds, as each looks further.
        reach *= 4
    return hours


def refresh_reports(reports: DataFrame, path: str) -> None:
    """Take in valid ``reports`` (the eight columns) and correct the stored report rows under ``path``.

    Afterwards these equal the three reports over all distinct lines ever taken in.  Only vehicles with new lines are
    computed again, in the hours that these lines touch; rows that no longer hold are withdrawn.  Lines that are
    known change nothing.  The lines are stored last, so a run that failed can be repeated.  Runs must not overlap.
    """
    spark, path, work = reports.sparkSession, path.rstrip("/"), scratch_path(reports.sparkSession, "refresh")
    known = _stored(spark, f"{path}/lines", LINES)
    new = reports.select(*REPORT_FIELDS, _hour("time_s")).distinct().join(known, [*REPORT_FIELDS, "hour"], "left_anti")
    new.write.parquet(f"{work}/lines")
    added = spark.read.schema(LINES).parquet(f"{work}/lines")
    vehicles, lines = added.select("vid").distinct(), known.unionByName(added)
    hours = sorted(_hours_to_refresh(lines, added, vehicles))
    if not hours:
        return
    near = lines.where(F.col("hour").isin([h + d for h in hours for d in (-1, 0, 1)])).join(vehicles, "vid", "left_semi")
    others = _stored(spark, f"{path}/reports", REPORT_ROWS).where("report is not null").join(vehicles, "vid", "left_anti")
    rows = report_rows(near).unionByName(others).where(F.col("hour").isin(hours))
    # An empty row for each hour makes sure that its old rows are replaced even if none are left.
    marks = spark.createDataFrame([(h,) for h in hours], "hour BIGINT")
    rows.unionByName(marks, allowMissingColumns=True).write.parquet(f"{work}/reports")
    fresh = spark.read.schema(REPORT_ROWS).parquet(f"{work}/reports")
    fresh.hint("rebalance", "hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour").parquet(f"{path}/reports")
    added.hint("rebalance", "hour").write.mode("append").partitionBy("hour").parquet(f"{path}/lines")


def refreshed_reports(spark: SparkSession, path: str) -> DataFrame:
    """The stored report rows: report, time1, time2, vid, xway, dir, seg, pos, spd; null where a report has no such column."""
    return _stored(spark, f"{path.rstrip('/')}/reports", REPORT_ROWS).where("report is not null").drop("hour")


# Reference SQL (DuckDB, over views of the feed tables), used by the tests.
REFRESHED_REPORTS_SQL = f"""
WITH position_reports AS (
  SELECT DISTINCT time_s, vid, spd, xway, lane, dir, seg, pos FROM ({INGEST_WITH_QUARANTINE_SQL}) WHERE accepted
)
SELECT 'speedfines' AS report, time_s AS time1, time_s AS time2, vid, xway, dir, seg, NULL::INT AS pos, spd::DOUBLE AS spd FROM ({radar.SPEED_FINES_SQL})
UNION ALL SELECT 'avgspeedfines', time1, time2, vid, xway, dir, NULL, NULL, avg_spd FROM ({zone.AVG_SPEED_FINES_SQL})
UNION ALL SELECT 'accidents', time1, time2, vid, xway, dir, seg, pos, NULL FROM ({stops.ACCIDENTS_SQL})
"""
