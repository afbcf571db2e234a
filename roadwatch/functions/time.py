"""Event-time expressions.

Report times are epoch seconds.  All bucketing is done on the integer seconds,
which is exact and independent of the session time zone; timestamps are made
with ``timestamp_seconds``, an instant, so the result does not depend on the
time zone either and covers the whole 32-bit range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_time(time_s: str | Column = "time_s") -> Column:
    """The instant ``time_s`` seconds after 1970-01-01 00:00:00 UTC."""
    col = F.col(time_s) if isinstance(time_s, str) else time_s
    return F.timestamp_seconds(col)


def floor_seconds(time_s: str | Column, step_s: int) -> Column:
    """Start of the ``step_s``-second span holding ``time_s`` (spans start at multiples of it), as BIGINT."""
    col = (F.col(time_s) if isinstance(time_s, str) else time_s).cast("bigint")
    return col - F.pmod(col, F.lit(step_s))


def span_start(time_s: str | Column, step_s: int) -> Column:
    """Start of the ``step_s``-second span holding ``time_s``, as a timestamp."""
    return F.timestamp_seconds(floor_seconds(time_s, step_s))


def minute_start(time_s: str | Column = "time_s") -> Column:
    return span_start(time_s, 60)


def hour_start(time_s: str | Column = "time_s") -> Column:
    return span_start(time_s, 3600)
