"""Accident reporter: stopped vehicles.

As coded, a vehicle is reported when a 120-second window sliding by 30 seconds
holds exactly four of its zero-speed reports from one position (vehicle,
direction and position form the key; highway and lane do not).  As documented,
every four consecutive reports of a vehicle from one position are an accident,
whatever their speed or spacing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.time import floor_seconds
from roadwatch.operators.sessions import sessionize
from roadwatch.schema import ACCIDENT_COLUMNS, ACCIDENT_REPORTS, PLACEHOLDER_VID, REPORT_FIELDS, STOP_SLIDE_S, STOP_WINDOW_S

STOP_KEYS = ["vid", "dir", "pos"]


def stopped_reports(reports: DataFrame) -> DataFrame:
    """Reports with speed exactly zero (a null speed is not zero).  All eight columns."""
    return reports.where(F.col("spd") == 0).select(*REPORT_FIELDS)


def _window_starts(time_s: Column, size_s: int, slide_s: int) -> Column:
    """Starts of the ``size_s/slide_s`` sliding windows holding ``time_s``."""
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    base = floor_seconds(time_s, slide_s)
    return F.array(*[base - F.lit(slide_s * i) for i in range(size_s // slide_s)])


def stop_window_summary(reports: DataFrame, size_s: int = STOP_WINDOW_S, slide_s: int = STOP_SLIDE_S) -> DataFrame:
    """One row per (vid, dir, pos, window) holding zero-speed reports with a position.

    vid, dir, pos, win_start, win_end (epoch seconds), n (reports, repeats
    counted), time1 and time2 (first and last report time), and xway and seg of
    the first report (smallest time, then xway, then seg, nulls first).  Each
    report is expanded to its windows in the scan stage and aggregated
    partially before the shuffle.
    """
    return window_summary_columns(stop_window_partials(reports, size_s, slide_s), size_s)


def stop_window_partials(reports: DataFrame, size_s: int = STOP_WINDOW_S, slide_s: int = STOP_SLIDE_S) -> DataFrame:
    """Per (vid, dir, pos, win_start): n, time1, time2 and ``first`` (struct of time_s, xway,
    seg of the first report)."""
    stopped = reports.where((F.col("spd") == 0) & F.col("pos").isNotNull())
    expanded = stopped.select(
        *STOP_KEYS,
        "time_s",
        F.struct("time_s", "xway", "seg").alias("first"),
        F.explode(_window_starts(F.col("time_s"), size_s, slide_s)).alias("win_start"),
    )
    return expanded.groupBy(*STOP_KEYS, "win_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("time_s").alias("time1"),
        F.max("time_s").alias("time2"),
        F.min("first").alias("first"),
    )


def window_summary_columns(windows: DataFrame, size_s: int = STOP_WINDOW_S) -> DataFrame:
    return windows.select(
        *STOP_KEYS,
        "win_start",
        (F.col("win_start") + F.lit(size_s)).alias("win_end"),
        F.col("n").cast("bigint").alias("n"),
        "time1",
        "time2",
        F.col("first.xway").alias("xway"),
        F.col("first.seg").alias("seg"),
    )


def stop_windows(reports: DataFrame, size_s: int = STOP_WINDOW_S, slide_s: int = STOP_SLIDE_S) -> DataFrame:
    """Zero-speed report counts per vid, dir, pos and sliding window: vid, dir, pos, win_start, win_end, n."""
    return stop_window_summary(reports, size_s, slide_s).select(*STOP_KEYS, "win_start", "win_end", "n")


def accidents(reports: DataFrame, n_reports: int = ACCIDENT_REPORTS,
              size_s: int = STOP_WINDOW_S, slide_s: int = STOP_SLIDE_S) -> DataFrame:
    """Accidents as coded: one row per stop window with exactly ``n_reports`` zero-speed
    reports: time1, time2, vid, xway, seg, dir, pos.  Overlapping windows each give a row."""
    return stop_window_summary(reports, size_s, slide_s).where(F.col("n") == n_reports).select(*ACCIDENT_COLUMNS)


def accidents_consecutive(reports: DataFrame, n_reports: int = ACCIDENT_REPORTS, bucket_s: int = 600) -> DataFrame:
    """Accidents as documented: every ``n_reports`` consecutive reports of a vehicle that
    share highway, direction and position, whatever their speed or spacing.

    A vehicle's reports (with a position) are ordered by time_s, xway, dir, pos, seg.  The order is cut into
    ``bucket_s``-second time buckets, and those of the placeholder vehicle 0, which stands for many, into seconds first,
    so that no vehicle id fills a task.  Each level finds the runs inside its pieces and passes on the first and last
    ``n_reports - 1`` reports of each piece, among which are all runs that cross its edges.
    """
    k = n_reports - 1
    base = ["vid", "bucket", "cell", "time_s", "xway", "dir", "pos", "seg"]
    second = F.when(F.col("vid") == PLACEHOLDER_VID, F.col("time_s")).otherwise(0)
    rows = reports.where(F.col("pos").isNotNull()).withColumn("bucket", floor_seconds(F.col("time_s"), bucket_s))
    rows = rows.withColumn("cell", second).select(*base, F.lit(0).alias("place"))
    in_order = [F.col(c).asc_nulls_first() for c in ("time_s", "xway", "dir", "pos", "seg")]
    found = None
    for keys, order in ((["vid", "bucket", "cell"], in_order), (["vid", "bucket"], ["cell", "place"]), (["vid"], ["bucket", "place"])):
        piece = Window.partitionBy(*keys)
        along = piece.orderBy(*order)
        same = F.lit(True)
        for c in ("xway", "dir", "pos"):
            for i in range(1, k + 1):
                same = same & (F.lag(c, i).over(along) == F.col(c))
        ranked = rows.select(
            *base, F.col("place").alias("below"), F.row_number().over(along).alias("place"), F.count(F.lit(1)).over(piece).alias("n"),
            F.lag("time_s", k).over(along).alias("time1"), F.lag("seg", k).over(along).alias("seg1"), same.alias("run"),
        )
        # A run that ends later in its piece below was found there.
        runs = ranked.where(F.col("run") & (F.col("below") <= k))
        runs = runs.select("time1", F.col("time_s").alias("time2"), "vid", "xway", F.col("seg1").alias("seg"), "dir", "pos")
        found = runs if found is None else found.unionByName(runs)
        rows = ranked.where((F.col("place") <= k) | (F.col("place") > F.col("n") - k)).select(*base, "place")
    return found


def accident_incidents(reports: DataFrame, n_reports: int = ACCIDENT_REPORTS,
                       size_s: int = STOP_WINDOW_S, slide_s: int = STOP_SLIDE_S) -> DataFrame:
    """Merge overlapping or touching accident rows of one vid, dir and pos into incidents.

    vid, dir, pos, time1 (smallest), time2 (largest), xway and seg of the row with
    the smallest time1 (ties: smallest xway, then seg), n_rows (rows merged).
    """
    rows = incident_pieces(accidents(reports, n_reports, size_s, slide_s))
    incidents = sessionize(
        rows.drop("n_rows"), STOP_KEYS, "time1", 0,
        partials={"n_rows": F.count(F.lit(1)), "first_row": F.min("first_row")},
        merges=incident_merges(),
        end="time2",
        max_span_s=size_s - 1,
    )
    return incident_columns(incidents)


def incident_pieces(accident_rows: DataFrame) -> DataFrame:
    """Accident rows as mergeable incident pieces: vid, dir, pos, time1, time2, n_rows, first_row."""
    return accident_rows.select(
        *STOP_KEYS, "time1", "time2", F.lit(1).cast("bigint").alias("n_rows"),
        F.struct("time1", "xway", "seg").alias("first_row"),
    )


def incident_merges() -> dict:
    return {"n_rows": F.sum("n_rows"), "first_row": F.min("first_row")}


def incident_columns(incidents: DataFrame) -> DataFrame:
    return incidents.select(
        *STOP_KEYS,
        F.col("time1").cast("int").alias("time1"),
        F.col("time2").cast("int").alias("time2"),
        F.col("first_row.xway").alias("xway"),
        F.col("first_row.seg").alias("seg"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def accident_rule_differences(reports: DataFrame, n_reports: int = ACCIDENT_REPORTS) -> DataFrame:
    """Accident rows whose number of occurrences differs between the coded and the
    documented rule, compared as multisets: the seven columns, rule ('coded_only'
    when the coded rule holds it more often, else 'documented_only') and n, the
    difference.  Computed as one signed count per tuple, without a join."""
    coded = accidents(reports, n_reports).withColumn("_sign", F.lit(1))
    documented = accidents_consecutive(reports, n_reports).withColumn("_sign", F.lit(-1))
    balance = coded.unionByName(documented).groupBy(*ACCIDENT_COLUMNS).agg(F.sum("_sign").alias("_d"))
    return balance.where(F.col("_d") != 0).select(
        *ACCIDENT_COLUMNS,
        F.when(F.col("_d") > 0, F.lit("coded_only")).otherwise(F.lit("documented_only")).alias("rule"),
        F.abs(F.col("_d")).cast("bigint").alias("n"),
    )


# Reference SQL (DuckDB, over a view named position_reports), used by the tests.
# Each stopped report joins the four windows starting 0, 30, 60 and 90 seconds
# before its own 30-second slot.
STOP_WINDOW_SUMMARY_SQL = """
SELECT vid, dir, pos, CAST(slot - 30 * back.i AS BIGINT) AS win_start, CAST(slot - 30 * back.i + 120 AS BIGINT) AS win_end,
       count(*) AS n, min(time_s) AS time1, max(time_s) AS time2,
       first(xway ORDER BY time_s, xway, seg NULLS FIRST) AS xway,
       first(seg ORDER BY time_s, xway, seg NULLS FIRST) AS seg
FROM (SELECT *, CAST(floor(time_s / 30.0) * 30 AS BIGINT) AS slot FROM position_reports
      WHERE spd = 0 AND pos IS NOT NULL) AS stopped
CROSS JOIN (VALUES (0), (1), (2), (3)) AS back(i)
GROUP BY vid, dir, pos, slot - 30 * back.i
"""

STOP_WINDOWS_SQL = f"SELECT vid, dir, pos, win_start, win_end, n FROM ({STOP_WINDOW_SUMMARY_SQL})"

ACCIDENTS_SQL = f"SELECT time1, time2, vid, xway, seg, dir, pos FROM ({STOP_WINDOW_SUMMARY_SQL}) WHERE n = 4"

STOPPED_REPORTS_SQL = """
SELECT time_s, vid, spd, xway, lane, dir, seg, pos FROM position_reports WHERE spd = 0
"""

# Four consecutive reports share a place when the third earlier report of the
# same (xway, dir, pos) is exactly three positions back in the vehicle's order.
ACCIDENTS_CONSECUTIVE_SQL = """
WITH marked AS (
  SELECT *, row_number() OVER (PARTITION BY vid ORDER BY time_s, xway, dir, pos, seg NULLS FIRST) AS rn
  FROM position_reports WHERE pos IS NOT NULL
), lagged AS (
  SELECT *, lag(rn, 3) OVER w AS rn1, lag(time_s, 3) OVER w AS time1, lag(seg, 3) OVER w AS seg1
  FROM marked WINDOW w AS (PARTITION BY vid, xway, dir, pos ORDER BY rn)
)
SELECT time1, time_s AS time2, vid, xway, seg1 AS seg, dir, pos FROM lagged WHERE rn - rn1 = 3
"""

ACCIDENT_INCIDENTS_SQL = f"""
WITH acc AS ({ACCIDENTS_SQL}), ordered AS (
  SELECT *, max(time2) OVER (PARTITION BY vid, dir, pos ORDER BY time1, time2
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM acc
), grouped AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR time1 > reach THEN 1 ELSE 0 END)
              OVER (PARTITION BY vid, dir, pos ORDER BY time1, time2 ROWS UNBOUNDED PRECEDING) AS incident
  FROM ordered
)
SELECT vid, dir, pos, min(time1) AS time1, max(time2) AS time2,
       first(xway ORDER BY time1, xway, seg NULLS FIRST) AS xway,
       first(seg ORDER BY time1, xway, seg NULLS FIRST) AS seg,
       count(*) AS n_rows
FROM grouped GROUP BY vid, dir, pos, incident
"""

ACCIDENT_RULE_DIFFERENCES_SQL = f"""
WITH both_rules AS (
  SELECT *, 1 AS sign FROM ({ACCIDENTS_SQL})
  UNION ALL
  SELECT *, -1 AS sign FROM ({ACCIDENTS_CONSECUTIVE_SQL})
), balance AS (
  SELECT time1, time2, vid, xway, seg, dir, pos, CAST(sum(sign) AS BIGINT) AS d
  FROM both_rules GROUP BY time1, time2, vid, xway, seg, dir, pos
)
SELECT time1, time2, vid, xway, seg, dir, pos,
       CASE WHEN d > 0 THEN 'coded_only' ELSE 'documented_only' END AS rule, abs(d) AS n
FROM balance WHERE d <> 0
"""
