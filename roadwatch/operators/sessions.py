"""Skew-safe sessionization: group rows of a key into runs split by time gaps.

A row covers the interval ``[start, end]`` in epoch seconds (``end = start`` for
point reports).  Rows of one key belong to the same session when each starts at
most ``gap_s`` seconds after the latest end seen before it in the session.

Spark's ``session_window`` sorts all rows of a key in one task, so a single hot
key (the placeholder vehicle id, a busy highway) would land on one executor.
Sessions are therefore built in two levels:

1. rows are sessionized per key *and* per ``bucket_s``-second time bucket, which
   spreads a hot key over many tasks;
2. only pieces that can reach across a bucket edge (they start within
   ``gap_s + max_span_s`` of their bucket's start, or end within ``gap_s`` of its
   end) are merged again per key.  That is at most a few pieces per key and
   bucket, whatever the key's row count.  Other pieces are already complete and
   pass through as their own group.

Aggregates must be mergeable: ``partials`` computes per-piece columns from the
rows, and ``merges`` recombines the same columns across pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.time import event_time, floor_seconds
from roadwatch.session import spread_for_sorting


def gap_interval(start: Column, end: Column, gap_s: int) -> Column:
    # The session of a row is [start, end + gap + 1 microsecond): the extra
    # microsecond makes "at most gap_s seconds later" inclusive for integer
    # seconds and keeps the gap positive for zero-length rows.
    secs = (end.cast("bigint") - start.cast("bigint") + F.lit(gap_s)).cast("decimal(18,6)") + F.lit(0.000001)
    return F.make_interval(secs=secs)


def sessionize(
    rows: DataFrame,
    keys: list[str],
    start: str,
    gap_s: int,
    partials: dict[str, Column],
    merges: dict[str, Column],
    end: str | None = None,
    max_span_s: int = 0,
    bucket_s: int = 600,
    n_rows: int = 0,
) -> DataFrame:
    """Return one row per session: ``keys``, ``time1`` (first start), ``time2`` (last end)
    and the merged aggregate columns named in ``partials``.

    ``max_span_s`` bounds ``end - start`` of any row; it must hold for correctness.
    ``n_rows``, the number of rows if known, keeps the partitions of a large table small enough to sort in memory.
    """
    if bucket_s <= gap_s + max_span_s:
        raise ValueError("bucket_s must exceed gap_s + max_span_s")
    start_col = F.col(start)
    end_col = F.col(end) if end else start_col
    staged = rows.select(
        "*",
        start_col.alias("_start"),
        end_col.alias("_end"),
        floor_seconds(start_col, bucket_s).alias("_bucket"),
    )
    staged = spread_for_sorting(staged, n_rows, [*keys, "_bucket"])

    if end is None:
        # Point rows: a fixed gap; Spark merges sessions that touch, so a report
        # exactly gap_s seconds later joins.
        piece_window = F.session_window(event_time(F.col("_start")), f"{gap_s} seconds")
    else:
        piece_window = F.session_window(
            event_time(F.col("_start")), gap_interval(F.col("_start"), F.col("_end"), gap_s)
        )
    pieces = staged.groupBy(*keys, "_bucket", piece_window.alias("_sw")).agg(
        F.min("_start").alias("time1"),
        F.max("_end").alias("time2"),
        *[expr.alias(name) for name, expr in partials.items()],
    )
    # A piece is complete unless a row of another bucket can reach it.
    at_edge = (F.col("time1") < F.col("_bucket") + F.lit(gap_s + max_span_s)) | (
        F.col("time2") + F.lit(gap_s) >= F.col("_bucket") + F.lit(bucket_s)
    )
    pieces = pieces.select(
        *keys,
        "time1",
        "time2",
        *partials.keys(),
        F.when(at_edge, F.lit(None)).otherwise(F.col("time1")).alias("_solo"),
    )
    return merge_pieces(pieces, keys, gap_s, merges, solo="_solo").select(*keys, "time1", "time2", *partials.keys())


def merge_pieces(pieces: DataFrame, keys: list[str], gap_s: int, merges: dict[str, Column],
                 solo: str | None = None) -> DataFrame:
    """Merge session pieces (keys, time1, time2 and partial aggregates) whose intervals
    come within ``gap_s`` seconds of each other, recombining the partials with ``merges``.

    Pieces with a non-null ``solo`` value form groups of their own.
    """
    group = [*keys, solo] if solo else list(keys)
    merge_window = F.session_window(event_time(F.col("time1")), gap_interval(F.col("time1"), F.col("time2"), gap_s))
    merged = pieces.groupBy(*group, merge_window.alias("_sw")).agg(
        F.min("time1").alias("time1"),
        F.max("time2").alias("time2"),
        *[expr.alias(name) for name, expr in merges.items()],
    )
    return merged.select(*keys, "time1", "time2", *merges.keys())


def order_key(time_s: Column, seg: Column, dir_: Column, westbound: int = 1) -> Column:
    """A BIGINT that orders reports by time, then by segment in the direction of travel.

    Segments ascend except for westbound traffic, where they descend.  The time
    fills the high 32 bits and the mapped segment the low 32 bits, so the
    encoding is exact for all 32-bit values.
    """
    seg_l = seg.cast("bigint")
    along = F.when(dir_ == F.lit(westbound), F.lit(2**31 - 1) - seg_l).otherwise(seg_l + F.lit(2**31))
    return F.shiftleft(time_s.cast("bigint"), 32) + along
