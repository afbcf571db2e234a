"""Abnormal driving: vehicles that drive far off the speed of the traffic around them.

The fixed rules fine absolute speeds.  This operator compares every report with
its *peers*, the reports of other vehicles in the same highway, direction and segment
within the same few minutes, and flags vehicles that repeatedly drive much faster or much slower
(while moving) than those peers: weaving through or holding up traffic.
Only speeds in the documented 0..100 mph range are used; glitch readings belong
to the collector quality check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.time import floor_seconds
from roadwatch.schema import SPEED_RANGE

CELL = ["xway", "dir", "seg", "span"]


def abnormal_driving_detection(
    reports: DataFrame,
    min_peers: int = 3,
    min_gap_mph: float = 20.0,
    sigmas: float = 3.0,
    min_flagged: int = 3,
    min_share: float = 0.2,
    cell_s: int = 300,
) -> DataFrame:
    """Vehicles whose speed departs from their peers' in at least ``min_flagged`` reports
    and at least ``min_share`` of their compared reports.

    A cell is a highway, direction and segment over ``cell_s`` seconds.  A report
    departs when it differs from the mean speed of the other vehicles' reports in its cell
    by more than ``max(min_gap_mph, sigmas * peer standard deviation)`` and the
    cell has at least ``min_peers`` of these.  Columns: vid, n_reports,
    n_compared, n_fast, n_slow, share (departing share of compared reports),
    max_over_peers and max_under_peers (largest mph above and below the peer
    mean, 0 when never).  Cells are aggregated once and joined back on their key,
    so a busy cell is one partial aggregate, and per-vehicle counts are partial
    aggregations too.
    """
    lo, hi = SPEED_RANGE
    rows = reports.where(F.col("seg").isNotNull() & F.col("spd").between(lo, hi)).select(
        "vid", "xway", "dir", "seg", floor_seconds(F.col("time_s"), cell_s).alias("span"),
        F.col("spd").cast("double").alias("spd"),
    )
    cells = rows.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("spd").alias("_s"), F.sum(F.col("spd") * F.col("spd")).alias("_q")
    )
    own = rows.groupBy(*CELL, "vid").agg(
        F.count(F.lit(1)).alias("_own_n"), F.sum("spd").alias("_own_s"), F.sum(F.col("spd") * F.col("spd")).alias("_own_q")
    )
    joined = rows.join(own.join(cells, CELL), [*CELL, "vid"])
    peers = F.col("_n") - F.col("_own_n")
    peer_mean = (F.col("_s") - F.col("_own_s")) / peers
    peer_var = F.greatest((F.col("_q") - F.col("_own_q")) / peers - peer_mean * peer_mean, F.lit(0.0))
    band = F.greatest(F.lit(min_gap_mph), F.lit(sigmas) * F.sqrt(peer_var))
    compared = joined.where(peers >= min_peers).select(
        "vid", (F.col("spd") - peer_mean).alias("delta"), band.alias("band"), "spd"
    )
    per_vehicle = compared.groupBy("vid").agg(
        F.count(F.lit(1)).alias("n_compared"),
        F.count(F.when(F.col("delta") > F.col("band"), F.lit(1))).alias("n_fast"),
        F.count(F.when((F.col("delta") < -F.col("band")) & (F.col("spd") > 0), F.lit(1))).alias("n_slow"),
        F.max("delta").alias("max_over_peers"),
        F.min("delta").alias("min_delta"),
    )
    totals = rows.groupBy("vid").agg(F.count(F.lit(1)).alias("n_reports"))
    flagged = per_vehicle.withColumn("share", (F.col("n_fast") + F.col("n_slow")) / F.col("n_compared")).where(
        (F.col("n_fast") + F.col("n_slow") >= min_flagged) & (F.col("share") >= min_share)
    )
    return flagged.join(totals, "vid").select(
        "vid", "n_reports", "n_compared", "n_fast", "n_slow", "share",
        F.round(F.greatest(F.col("max_over_peers"), F.lit(0.0)), 1).alias("max_over_peers"),
        F.round(F.greatest(-F.col("min_delta"), F.lit(0.0)), 1).alias("max_under_peers"),
    )
