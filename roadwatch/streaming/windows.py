"""The windowed reports as streams whose open windows live in Spark's state store.

Each report is a function of a stream of on-time reports (``roadwatch.streaming.on_time``) and appends a row once the
watermark closes its window.  Reports that build on another report's rows read that report's output as a stream of their own.

Spark moves filters that don't mention the event time below the watermark, where only stopped vehicles, say, would move
it.  Filters here therefore also accept a null event time, which no row has, and so stay above it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadwatch.operators import stops, traffic, zone
from roadwatch.operators.sessions import gap_interval, order_key
from roadwatch.schema import (
    ACCIDENT_COLUMNS,
    ACCIDENT_REPORTS,
    AVG_SPEED_FINE_COLUMNS,
    AVG_SPEED_LIMIT_MPH,
    PASS_GAP_S,
    PLACEHOLDER_VID,
    STOP_SLIDE_S,
    STOP_WINDOW_S,
    WESTBOUND,
    ZONE_FIRST_SEG,
    ZONE_LAST_SEG,
)

ACCIDENT_SCHEMA = ", ".join(f"{name} INT" for name in ACCIDENT_COLUMNS)


def above_watermark(condition: Column) -> Column:
    return condition | F.col("event_time").isNull()


def accidents(reports: DataFrame, n_reports: int = ACCIDENT_REPORTS) -> DataFrame:
    """Stop windows with exactly ``n_reports`` zero-speed reports from one position."""
    stopped = reports.where(above_watermark((F.col("spd") == 0) & F.col("pos").isNotNull()))
    windows = stopped.groupBy(*stops.STOP_KEYS, F.window("event_time", f"{STOP_WINDOW_S} seconds", f"{STOP_SLIDE_S} seconds")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("time_s").alias("time1"),
        F.max("time_s").alias("time2"),
        F.min(F.struct("time_s", "xway", "seg")).alias("first"),
    )
    return windows.where(F.col("n") == n_reports).select(
        "time1", "time2", "vid", F.col("first.xway").alias("xway"), F.col("first.seg").alias("seg"), "dir", "pos"
    )


def accident_incidents(accident_rows: DataFrame, reports: DataFrame, delay_s: int) -> DataFrame:
    """Overlapping accidents merged into incidents.

    ``accident_rows`` is the output of ``accidents`` as a stream.  An accident comes at most the delay and a stop window
    after its first report; the on-time reports serve as the clock, so an incident doesn't wait for the next accident.
    """
    pieces = stops.incident_pieces(accident_rows)
    clock = reports.select(F.col("time_s").alias("time1"))
    rows = pieces.unionByName(clock, allowMissingColumns=True).withColumn("event_time", F.timestamp_seconds("time1"))
    rows = rows.withWatermark("event_time", f"{delay_s + STOP_WINDOW_S} seconds").where(above_watermark(F.col("n_rows").isNotNull()))
    merged = rows.groupBy(*stops.STOP_KEYS, F.session_window("event_time", gap_interval(F.col("time1"), F.col("time2"), 0))).agg(
        F.min("time1").alias("time1"),
        F.max("time2").alias("time2"),
        *[column.alias(name) for name, column in stops.incident_merges().items()],
    )
    return stops.incident_columns(merged)


def _passes(reports: DataFrame) -> DataFrame:
    inside = F.col("seg").between(ZONE_FIRST_SEG, ZONE_LAST_SEG) & F.col("spd").isNotNull()
    rows = reports.where(above_watermark(inside)).withColumn("ord", order_key(F.col("time_s"), F.col("seg"), F.col("dir"), WESTBOUND))
    passes = rows.groupBy(*zone.PASS_KEYS, F.session_window("event_time", f"{PASS_GAP_S} seconds")).agg(
        F.min("time_s").alias("time1"),
        F.max("time_s").alias("time2"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("spd").cast("bigint")).alias("sum_spd"),
        F.min_by("seg", "ord").alias("first_seg"),
        F.max_by("seg", "ord").alias("last_seg"),
    )
    return zone.pass_summary_columns(passes)


def avg_speed_fines(reports: DataFrame, limit: int = AVG_SPEED_LIMIT_MPH) -> DataFrame:
    """Passes through the control zone that are fined by the coded rule."""
    traversal = zone.coded_traversal(ZONE_FIRST_SEG, ZONE_LAST_SEG)
    return _passes(reports).where(traversal & (F.col("avg_spd") > limit)).select(*AVG_SPEED_FINE_COLUMNS)


def avg_speed_fines_full_zone(reports: DataFrame, limit: int = AVG_SPEED_LIMIT_MPH) -> DataFrame:
    """Passes through the whole control zone that are fined."""
    traversal = zone.full_traversal(ZONE_FIRST_SEG, ZONE_LAST_SEG)
    return _passes(reports).where(traversal & (F.col("avg_spd") > limit)).select(*AVG_SPEED_FINE_COLUMNS)


def segment_minute_traffic(reports: DataFrame) -> DataFrame:
    """Traffic of each segment and minute: first summed by vehicle, then over the vehicles, so that they count exactly."""
    rows = reports.where(above_watermark(F.col("seg").isNotNull()))
    by_vehicle = rows.groupBy(*traffic.SEGMENT_KEYS, "vid", F.window("event_time", "60 seconds")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("spd").cast("bigint")).alias("sum_spd"), F.count("spd").alias("n_spd")
    )
    minutes = by_vehicle.groupBy(*traffic.SEGMENT_KEYS, F.window(F.window_time("window"), "60 seconds")).agg(*traffic.minute_aggregates())
    return traffic.minute_columns(minutes.withColumn("minute", F.unix_seconds("window.start")))


def report_runs(reports: DataFrame, n_reports: int = ACCIDENT_REPORTS) -> DataFrame:
    """Each vehicle's reports of ten minutes in order, cut to what later steps need.

    The placeholder vehicle 0 stands for many vehicles; its reports are ordered second by second.  Columns: vid, start and
    cell (the order of the pieces), runs (accidents inside the piece) and ends, its first and last ``n_reports - 1``
    reports, which may belong to accidents across pieces; whole tells that no report between them is missing.
    """
    k = n_reports - 1
    cell = F.when(F.col("vid") == PLACEHOLDER_VID, F.col("time_s")).otherwise(0)
    pieces = reports.where(above_watermark(F.col("pos").isNotNull())).groupBy("vid", cell.alias("cell"), F.window("event_time", "600 seconds"))
    listed = pieces.agg(F.array_sort(F.collect_list(F.struct("time_s", "xway", "dir", "pos", "seg"))).alias("r"))
    same = " and ".join(f"r[i + {j}].{c} = x.{c}" for j in range(1, n_reports) for c in ("xway", "dir", "pos"))
    found = f"""filter(transform(slice(r, 1, greatest(size(r) - {k}, 0)), (x, i) ->
        if({same}, struct(x.time_s as time1, r[i + {k}].time_s as time2, x.xway, x.seg, x.dir, x.pos), null)), x -> x is not null)"""
    whole = F.size("r") <= 2 * k
    return listed.select(
        "vid",
        F.unix_seconds("window.start").alias("start"),
        "cell",
        F.expr(found).alias("runs"),
        F.when(whole, F.col("r")).otherwise(F.concat(F.slice("r", 1, k), F.slice("r", -k, k))).alias("ends"),
        whole.alias("whole"),
    )


REPORT_RUNS_SCHEMA = (
    "vid INT, start BIGINT, cell INT, runs ARRAY<STRUCT<time1: INT, time2: INT, xway: INT, seg: INT, dir: INT, pos: INT>>,"
    " ends ARRAY<STRUCT<time_s: INT, xway: INT, dir: INT, pos: INT, seg: INT>>, whole BOOLEAN"
)


#: Vehicles are handed to Python in so many groups, as each group costs milliseconds whatever it holds.
VEHICLE_GROUPS = 2048


def accidents_consecutive(runs: DataFrame, n_reports: int = ACCIDENT_REPORTS) -> DataFrame:
    """Every ``n_reports`` consecutive reports of a vehicle from one place, from the output of ``report_runs`` as a stream.

    That output comes in the order of time, so the state of a vehicle is its last ``n_reports - 1`` reports.  A group of
    vehicles keeps its states together.
    """
    k = n_reports - 1

    def across(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        lasts = {vid: [tuple(r) for r in last] for vid, last in zip(*state.get, strict=True)} if state.exists else {}
        pieces = [piece for frame in frames for piece in zip(*[frame[c].tolist() for c in ("vid", "start", "cell", "whole", "ends")], strict=True)]
        found = []
        for vid, _, _, whole, numbers in sorted(pieces, key=lambda piece: piece[:3]):
            last = lasts.get(vid, [])
            # A null makes the numbers floating ones, with NaN in its place.
            values = [None if v != v else int(v) for v in numbers.tolist()]
            ends = list(zip(*[iter(values)] * 5, strict=True))
            row = last + ends[:k]
            for i in range(max(len(last) - k, 0), min(len(last), len(row) - k)):
                if all(r[1:4] == row[i][1:4] for r in row[i : i + n_reports]):
                    time1, xway, dir_, pos, seg = row[i]
                    found.append((time1, row[i + k][0], vid, xway, seg, dir_, pos))
            lasts[vid] = ((last if whole else []) + ends)[-k:]
        state.update((list(lasts), [[list(r) for r in last] for last in lasts.values()]))
        if found:
            yield pd.DataFrame(found, columns=ACCIDENT_COLUMNS).astype("Int32")

    state = "vids ARRAY<INT>, lasts ARRAY<ARRAY<ARRAY<INT>>>"
    # Five plain numbers for each report, as nested rows take longer to hand over.
    numbers = F.flatten(F.transform("ends", lambda r: F.array(*[r[c] for c in ("time_s", "xway", "dir", "pos", "seg")])))
    group = F.pmod(F.hash("vid"), F.lit(VEHICLE_GROUPS)).alias("group")
    pieces = runs.select(group, "vid", "start", "cell", "whole", numbers.alias("ends"))
    crossing = pieces.groupBy("group").applyInPandasWithState(across, ACCIDENT_SCHEMA, state, "append", GroupStateTimeout.NoTimeout)
    inside = runs.select("vid", F.inline("runs")).select(*ACCIDENT_COLUMNS)
    return inside.unionByName(crossing)
