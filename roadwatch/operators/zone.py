"""Average-speed control in the control zone (segments 52 to 56).

A *pass* is a vehicle's run of zone reports on one highway and direction; a gap
of more than 30 seconds starts a new pass.  Within a pass reports are ordered by
time, then by segment in the direction of travel (descending westbound).  The
coded rule fines a pass that starts at either zone end, leaves at the exit for its
direction, has at least two reports, and whose truncated mean reported speed is
above the limit.  The documented rule additionally requires entering at the entry
for the direction; its exact-mean variant does not truncate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.operators.sessions import order_key, sessionize
from roadwatch.schema import (
    AVG_SPEED_FINE_COLUMNS,
    AVG_SPEED_LIMIT_MPH,
    EASTBOUND,
    PASS_GAP_S,
    REPORT_FIELDS,
    WESTBOUND,
    ZONE_FIRST_SEG,
    ZONE_LAST_SEG,
)

PASS_KEYS = ["vid", "xway", "dir"]


def control_zone_reports(reports: DataFrame, lo: int = ZONE_FIRST_SEG, hi: int = ZONE_LAST_SEG) -> DataFrame:
    """Reports with ``lo <= seg <= hi``; a null segment is outside.  All eight columns."""
    return reports.where(F.col("seg").between(lo, hi)).select(*REPORT_FIELDS)


def zone_rows(reports: DataFrame, lo: int = ZONE_FIRST_SEG, hi: int = ZONE_LAST_SEG) -> DataFrame:
    """Zone reports with a speed, keyed for passes, with their in-pass order key."""
    return reports.where(F.col("seg").between(lo, hi) & F.col("spd").isNotNull()).select(
        *PASS_KEYS, "time_s", "spd", "seg",
        order_key(F.col("time_s"), F.col("seg"), F.col("dir"), WESTBOUND).alias("ord"),
    )


def run_partials() -> dict:
    """Per-piece aggregates of a run of reports (rows carry spd, seg and ord)."""
    return {
        "n": F.count(F.lit(1)),
        "sum_spd": F.sum(F.col("spd").cast("bigint")),
        "max_spd": F.max("spd"),
        "first_ord": F.min("ord"),
        "first_seg": F.min_by("seg", "ord"),
        "last_ord": F.max("ord"),
        "last_seg": F.max_by("seg", "ord"),
    }


def run_merges() -> dict:
    """How pieces of one run combine their ``run_partials``."""
    return {
        "n": F.sum("n"),
        "sum_spd": F.sum("sum_spd"),
        "max_spd": F.max("max_spd"),
        "first_ord": F.min("first_ord"),
        "first_seg": F.min_by("first_seg", "first_ord"),
        "last_ord": F.max("last_ord"),
        "last_seg": F.max_by("last_seg", "last_ord"),
    }


def speed_runs(rows: DataFrame, gap_s: int = PASS_GAP_S, bucket_s: int = 600, n_rows: int = 0) -> DataFrame:
    """Sessionize reports (vid, xway, dir, time_s, spd, seg, ord) into runs.

    One row per run: vid, xway, dir, time1, time2, n, sum_spd, max_spd,
    first_ord, first_seg, last_ord, last_seg.
    """
    return sessionize(rows, PASS_KEYS, "time_s", gap_s, run_partials(), run_merges(), bucket_s=bucket_s, n_rows=n_rows)


def zone_passes(reports: DataFrame, lo: int = ZONE_FIRST_SEG, hi: int = ZONE_LAST_SEG,
                gap_s: int = PASS_GAP_S) -> DataFrame:
    """Passes with all their statistics (internal form shared by the zone reports)."""
    return speed_runs(zone_rows(reports, lo, hi), gap_s)


def zone_sessions(reports: DataFrame, lo: int = ZONE_FIRST_SEG, hi: int = ZONE_LAST_SEG,
                  gap_s: int = PASS_GAP_S) -> DataFrame:
    """One row per pass: vid, xway, dir, time1, time2, n."""
    passes = zone_passes(reports, lo, hi, gap_s)
    return passes.select(*PASS_KEYS, F.col("time1").cast("int"), F.col("time2").cast("int"), "n")


def pass_summary_columns(passes: DataFrame) -> DataFrame:
    truncated = F.expr("sum_spd div n").cast("double")
    exact = (F.col("sum_spd") / F.col("n")).cast("double")
    return passes.select(
        *PASS_KEYS,
        F.col("time1").cast("int").alias("time1"),
        F.col("time2").cast("int").alias("time2"),
        "first_seg",
        "last_seg",
        "n",
        truncated.alias("avg_spd"),
        exact.alias("exact_spd"),
    )


def zone_pass_summary(reports: DataFrame, lo: int = ZONE_FIRST_SEG, hi: int = ZONE_LAST_SEG,
                      gap_s: int = PASS_GAP_S) -> DataFrame:
    """One row per pass: vid, xway, dir, time1, time2, first_seg, last_seg, n and
    avg_spd, the sum of speeds divided by n truncated toward zero, as a double."""
    return pass_summary_columns(zone_passes(reports, lo, hi, gap_s)).drop("exact_spd")


def _leaves_at_exit(lo: int, hi: int):
    return ((F.col("dir") == EASTBOUND) & (F.col("last_seg") == hi)) | (
        (F.col("dir") == WESTBOUND) & (F.col("last_seg") == lo)
    )


def coded_traversal(lo: int, hi: int):
    """Starts at either end, leaves at the exit, at least two reports."""
    return (F.col("n") > 1) & F.col("first_seg").isin(lo, hi) & _leaves_at_exit(lo, hi)


def full_traversal(lo: int, hi: int):
    """Enters at the entry and leaves at the exit for its direction, at least two reports."""
    enters = ((F.col("dir") == EASTBOUND) & (F.col("first_seg") == lo)) | (
        (F.col("dir") == WESTBOUND) & (F.col("first_seg") == hi)
    )
    return (F.col("n") > 1) & enters & _leaves_at_exit(lo, hi)


def zone_traversals(reports: DataFrame, lo: int = ZONE_FIRST_SEG, hi: int = ZONE_LAST_SEG) -> DataFrame:
    """Passes (columns of ``zone_pass_summary``) that start at either zone end and
    leave at the exit for their direction, with at least two reports."""
    return zone_pass_summary(reports, lo, hi).where(coded_traversal(lo, hi))


def avg_speed_fines(reports: DataFrame, limit: int = AVG_SPEED_LIMIT_MPH,
                    lo: int = ZONE_FIRST_SEG, hi: int = ZONE_LAST_SEG) -> DataFrame:
    """Average-speed fines as coded: time1, time2, vid, xway, dir, avg_spd (truncated mean)."""
    return (
        zone_pass_summary(reports, lo, hi)
        .where(coded_traversal(lo, hi) & (F.col("avg_spd") > limit))
        .select(*AVG_SPEED_FINE_COLUMNS)
    )


def avg_speed_fines_full_zone(reports: DataFrame, limit: int = AVG_SPEED_LIMIT_MPH,
                              lo: int = ZONE_FIRST_SEG, hi: int = ZONE_LAST_SEG) -> DataFrame:
    """Average-speed fines as documented: only passes from the entry to the exit; mean truncated."""
    return (
        zone_pass_summary(reports, lo, hi)
        .where(full_traversal(lo, hi) & (F.col("avg_spd") > limit))
        .select(*AVG_SPEED_FINE_COLUMNS)
    )


def avg_speed_fines_exact_mean(reports: DataFrame, limit: int = AVG_SPEED_LIMIT_MPH,
                               lo: int = ZONE_FIRST_SEG, hi: int = ZONE_LAST_SEG) -> DataFrame:
    """The coded rule with the exact mean speed, so a mean of 60.8 is fined."""
    summary = pass_summary_columns(zone_passes(reports, lo, hi))
    return (
        summary.where(coded_traversal(lo, hi) & (F.col("exact_spd") > limit))
        .select("time1", "time2", "vid", "xway", "dir", F.col("exact_spd").alias("avg_spd"))
    )


def avg_speed_rule_differences(reports: DataFrame, limit: int = AVG_SPEED_LIMIT_MPH,
                               lo: int = ZONE_FIRST_SEG, hi: int = ZONE_LAST_SEG) -> DataFrame:
    """Passes fined by exactly one of the coded rule (either end, truncated mean) and the
    documented rule (entry to exit, exact mean), with both means and the rule that fines it."""
    summary = pass_summary_columns(zone_passes(reports, lo, hi))
    coded = coded_traversal(lo, hi) & (F.col("avg_spd") > limit)
    documented = full_traversal(lo, hi) & (F.col("exact_spd") > limit)
    return summary.where(coded != documented).select(
        "time1", "time2", "vid", "xway", "dir", "avg_spd", "exact_spd",
        F.when(coded, F.lit("coded_only")).otherwise(F.lit("documented_only")).alias("rule"),
    )


# Reference SQL (DuckDB, over a view named position_reports), used by the tests.
# Passes: a report more than 30 s after the previous one of its vid, xway and dir
# opens a pass; a running count of openings numbers the passes.
ZONE_PASSES_SQL = """
WITH zone_rows AS (
  SELECT vid, xway, dir, time_s, spd, seg FROM position_reports
  WHERE seg BETWEEN 52 AND 56 AND spd IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN time_s - lag(time_s) OVER (PARTITION BY vid, xway, dir ORDER BY time_s) <= 30
                 THEN 0 ELSE 1 END AS opens
  FROM zone_rows
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY vid, xway, dir ORDER BY time_s) AS pass_no FROM marked
), passes AS (
  SELECT vid, xway, dir, min(time_s) AS time1, max(time_s) AS time2,
         first(seg ORDER BY time_s, CASE WHEN dir = 1 THEN -seg ELSE seg END) AS first_seg,
         first(seg ORDER BY time_s DESC, CASE WHEN dir = 1 THEN -seg ELSE seg END DESC) AS last_seg,
         count(*) AS n,
         CAST(CAST(sum(spd) AS BIGINT) // count(*) AS DOUBLE) AS avg_spd,
         CAST(sum(spd) AS DOUBLE) / count(*) AS exact_spd
  FROM numbered GROUP BY vid, xway, dir, pass_no
)
"""

ZONE_SESSIONS_SQL = ZONE_PASSES_SQL + "SELECT vid, xway, dir, time1, time2, n FROM passes"

ZONE_PASS_SUMMARY_SQL = (
    ZONE_PASSES_SQL + "SELECT vid, xway, dir, time1, time2, first_seg, last_seg, n, avg_spd FROM passes"
)

_CODED = "n > 1 AND first_seg IN (52, 56) AND ((dir = 0 AND last_seg = 56) OR (dir = 1 AND last_seg = 52))"
_FULL = ("n > 1 AND ((dir = 0 AND first_seg = 52 AND last_seg = 56) "
         "OR (dir = 1 AND first_seg = 56 AND last_seg = 52))")

ZONE_TRAVERSALS_SQL = ZONE_PASS_SUMMARY_SQL + f" WHERE {_CODED}"

AVG_SPEED_FINES_SQL = (
    ZONE_PASSES_SQL + f"SELECT time1, time2, vid, xway, dir, avg_spd FROM passes WHERE {_CODED} AND avg_spd > 60"
)

AVG_SPEED_FINES_FULL_ZONE_SQL = (
    ZONE_PASSES_SQL + f"SELECT time1, time2, vid, xway, dir, avg_spd FROM passes WHERE {_FULL} AND avg_spd > 60"
)

AVG_SPEED_FINES_EXACT_MEAN_SQL = (
    ZONE_PASSES_SQL
    + f"SELECT time1, time2, vid, xway, dir, exact_spd AS avg_spd FROM passes WHERE {_CODED} AND exact_spd > 60"
)

AVG_SPEED_RULE_DIFFERENCES_SQL = ZONE_PASSES_SQL + f"""
, judged AS (
  SELECT *, ({_CODED} AND avg_spd > 60) AS coded, ({_FULL} AND exact_spd > 60) AS documented FROM passes
)
SELECT time1, time2, vid, xway, dir, avg_spd, exact_spd,
       CASE WHEN coded THEN 'coded_only' ELSE 'documented_only' END AS rule
FROM judged WHERE coded <> documented
"""

CONTROL_ZONE_REPORTS_SQL = """
SELECT time_s, vid, spd, xway, lane, dir, seg, pos FROM position_reports WHERE seg BETWEEN 52 AND 56
"""
