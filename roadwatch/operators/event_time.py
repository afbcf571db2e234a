"""Event-time stamping of reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadwatch.functions.time import event_time
from roadwatch.schema import REPORT_FIELDS


def event_time_reports(reports: DataFrame) -> DataFrame:
    """Every report, unchanged, plus ``event_time``: the instant ``time_s`` seconds after the
    epoch (UTC), independent of the session time zone and valid for all 32-bit seconds."""
    return reports.select(*REPORT_FIELDS, event_time("time_s").alias("event_time"))


# Reference SQL (DuckDB, over a view named position_reports), used by the tests.
EVENT_TIME_REPORTS_SQL = """
SELECT time_s, vid, spd, xway, lane, dir, seg, pos, to_timestamp(time_s) AS event_time FROM position_reports
"""
