"""Where and how vehicles travel: journeys between segments, the time to cross a segment, and tracks of vehicles without an id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.time import hour_start
from roadwatch.operators.traffic import trip_summary
from roadwatch.schema import EASTBOUND, PASS_GAP_S, PLACEHOLDER_VID, WESTBOUND
from roadwatch.session import scratch_path, spread_for_sorting


def _of_known_vehicles(reports: DataFrame) -> DataFrame:
    """Reports with a segment and a direction of travel, without the id that many vehicles share."""
    return reports.where((F.col("vid") != PLACEHOLDER_VID) & F.col("dir").isin(EASTBOUND, WESTBOUND) & F.col("seg").isNotNull())


def origin_destination_flows(reports: DataFrame, gap_s: int = 300) -> DataFrame:
    """How many journeys lead from each segment to each other one.

    A journey is a vehicle's run of reports on one highway and direction; more than ``gap_s`` seconds without a report end
    it, so a few missed reports don't.  Columns: xway, dir, from_seg, to_seg, n_journeys, n_vehicles and avg_duration_s.
    Vehicles are counted in two steps, so a busy pair of segments costs one row per vehicle and no set.
    """
    journeys = trip_summary(_of_known_vehicles(reports).withColumn("spd", F.lit(0)), gap_s)
    flow = ["xway", "dir", F.col("first_seg").alias("from_seg"), F.col("last_seg").alias("to_seg")]
    by_vehicle = journeys.groupBy("vid", *flow).agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("time2") - F.col("time1")).cast("bigint")).alias("seconds")
    )
    return by_vehicle.groupBy("xway", "dir", "from_seg", "to_seg").agg(
        F.sum("n").alias("n_journeys"),
        F.count(F.lit(1)).alias("n_vehicles"),
        (F.sum("seconds") / F.sum("n")).alias("avg_duration_s"),
    )


def segment_crossings(reports: DataFrame, gap_s: int = PASS_GAP_S) -> DataFrame:
    """Each measured crossing of a segment: vid, xway, dir, seg, time_s (the first report there) and seconds.

    A vehicle's successive reports in one segment are a visit.  It is a crossing if the next visit is one segment
    further on and no two reports from its first to that visit's first are more than ``gap_s`` seconds apart.
    Repeated reports change nothing.  A vehicle sends one report every 30 seconds, so its order is short.
    """
    ahead = F.when(F.col("dir") == EASTBOUND, F.col("seg")).otherwise(-F.col("seg"))
    rows = _of_known_vehicles(reports).select("vid", "xway", "dir", "seg", "time_s", ahead.alias("ahead"))
    order = Window.partitionBy("vid", "xway", "dir").orderBy("time_s", "ahead")
    late = (F.col("time_s") - F.lag("time_s").over(order) > gap_s).cast("int")
    marked = rows.withColumn("late", F.coalesce(late, F.lit(0))).withColumn("before", F.lag("ahead").over(order))
    counted = marked.withColumn("gaps", F.sum("late").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    visits = counted.where("before is null or before <> ahead")
    following = visits.select("*", *[F.lead(name).over(order).alias(f"next_{name}") for name in ("ahead", "time_s", "gaps")])
    crossed = following.where("next_ahead = ahead + 1 and next_gaps = gaps")
    return crossed.select("vid", "xway", "dir", "seg", "time_s", (F.col("next_time_s") - F.col("time_s")).cast("bigint").alias("seconds"))


def segment_crossing_quantiles(reports: DataFrame, accuracy: int = 1000) -> DataFrame:
    """The median and the 90th percentile of the time to cross a segment, per hour.

    Columns: xway, dir, seg, hour_start, n, p50_s and p90_s, in seconds.  The quantiles come from sketches that merge before
    the shuffle; each is a measured time whose rank is off by at most 1 / ``accuracy`` of the group.
    """
    by_hour = segment_crossings(reports).groupBy("xway", "dir", "seg", hour_start().alias("hour_start"))
    sketched = by_hour.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("seconds", [0.5, 0.9], accuracy).alias("q"))
    return sketched.select("xway", "dir", "seg", "hour_start", "n", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p90_s"))


POINT = ["time_s", "pos", "spd"]


def _links(points: DataFrame, period_s: int, within_ft: int, n_points: int) -> DataFrame:
    """Pairs of reports that are each other's nearest: xway, dir, the later report (POINT) and the earlier one (``before``).

    Every report stands on the road twice: where it is, and where its vehicle is expected ``period_s`` seconds later.  Along
    the road of one second, running maxima and minima give the nearest of the other kind on both sides, without pairs.
    """
    feet = F.round(F.col("spd") * period_s * 5280 / 3600).cast("int")
    expected = F.when(F.col("dir") == EASTBOUND, F.col("pos") + feet).otherwise(F.col("pos") - feet)
    stands = F.array(
        F.struct(F.lit(False).alias("earlier"), F.col("time_s").alias("second"), F.col("pos").alias("place")),
        F.struct(F.lit(True).alias("earlier"), (F.col("time_s") + period_s).alias("second"), expected.alias("place")),
    )
    road = spread_for_sorting(points.select("*", F.inline(stands)), 2 * n_points, ["xway", "dir", "second"])
    keys = Window.partitionBy("xway", "dir", "second")
    up, down = keys.orderBy("place"), keys.orderBy(F.desc("place"))

    def nearest(earlier: bool) -> Column:
        """The nearest report of one kind; of equally near ones that with the smaller position, then speed."""
        kind = F.col("earlier") == earlier
        below = F.max(F.when(kind, F.struct("place", (-F.col("pos")).alias("p"), (-F.col("spd")).alias("s")))).over(up)
        above = F.min(F.when(kind, F.struct("place", F.col("pos").alias("p"), F.col("spd").alias("s")))).over(down)

        def at(found: Column, sign: int) -> Column:
            distance = F.abs(found["place"] - F.col("place"))
            one = F.struct(distance.alias("ft"), (sign * found["p"]).alias("pos"), (sign * found["s"]).alias("spd"))
            return F.when(distance <= within_ft, one)

        return F.least(at(below, -1), at(above, 1))

    met = road.withColumn("a", nearest(True)).withColumn("b", nearest(False))
    other = F.when(F.col("earlier"), F.col("b")).otherwise(F.col("a"))
    own = F.struct("pos", "spd")
    chosen = met.withColumn("other", other).where("other is not null").withColumn("other", F.struct("other.pos", "other.spd"))
    pairs = chosen.select(
        "xway", "dir", "second",
        F.when(F.col("earlier"), F.col("other")).otherwise(own).alias("later"),
        F.when(F.col("earlier"), own).otherwise(F.col("other")).alias("from"),
    )
    mutual = pairs.groupBy("xway", "dir", "second", "later", "from").agg(F.count(F.lit(1)).alias("n")).where("n = 2")
    before = F.struct((F.col("second") - period_s).alias("time_s"), "from.pos", "from.spd")
    return mutual.select("xway", "dir", F.col("second").alias("time_s"), "later.pos", "later.spd", before.alias("before"))


def unregistered_vehicle_tracks(reports: DataFrame, within_ft: int = 440, period_s: int = 30) -> DataFrame:
    """Tracks of the vehicles that all report under the placeholder id, told apart by where each must be next.

    A vehicle is expected ``period_s`` seconds later as far on as its speed takes it.  Two reports are linked if each is the
    other's nearest there and at most ``within_ft`` feet off; linked reports form a track.  Columns: xway, dir; time1,
    pos1, time2 and pos2 of the first and last report; n, the reports; avg_spd, their mean speed.  Repeated reports
    count once; those without a position, speed or direction take no part.

    A report first points to the one before it.  Each step doubles how far back it points, until all point to
    the beginning of their track: a track of a whole day takes twelve steps.  Each step's table is written to the shared
    scratch folder, so that a lost executor costs one step.
    """
    spark = reports.sparkSession
    usable = reports.where((F.col("vid") == PLACEHOLDER_VID) & F.col("dir").isin(EASTBOUND, WESTBOUND) & F.col("pos").isNotNull() & F.col("spd").isNotNull())
    points = usable.select("xway", "dir", *POINT).distinct()
    n_points = usable.count()
    work = scratch_path(spark, "tracks")
    spread = spread_for_sorting(points, n_points, ["xway", "dir", *POINT])
    spread.join(_links(points, period_s, within_ft, n_points), ["xway", "dir", *POINT], "left").write.parquet(f"{work}/0")
    step = 0
    while True:
        tracks = spark.read.parquet(f"{work}/{step}")
        linked = tracks.where("before is not null")
        known = linked.select("xway", "dir", F.struct(*POINT).alias("before"), F.col("before").alias("further"))
        moved = spread_for_sorting(tracks, n_points, ["xway", "dir", "before"]).join(known, ["xway", "dir", "before"], "left")
        if linked.join(known, ["xway", "dir", "before"], "left_semi").isEmpty():
            break
        step += 1
        moved.select("xway", "dir", *POINT, F.coalesce("further", "before").alias("before")).write.parquet(f"{work}/{step}")
    own = F.struct(*POINT)
    return (
        tracks.groupBy("xway", "dir", F.coalesce("before", own).alias("first"))
        .agg(F.max(own).alias("last"), F.count(F.lit(1)).alias("n"), F.avg("spd").alias("avg_spd"))
        .select("xway", "dir", F.col("first.time_s").alias("time1"), F.col("first.pos").alias("pos1"),
                F.col("last.time_s").alias("time2"), F.col("last.pos").alias("pos2"), "n", "avg_spd")
    )


# Reference SQL (DuckDB, over a view named position_reports), used by the tests.
ORIGIN_DESTINATION_FLOWS_SQL = """
WITH marked AS (
  SELECT *, CASE WHEN dir = 1 THEN -seg ELSE seg END AS ahead,
         coalesce(time_s - lag(time_s) OVER (PARTITION BY vid, xway, dir ORDER BY time_s) > 300, true)::INT AS opens
  FROM position_reports WHERE vid <> 0 AND dir IN (0, 1) AND seg IS NOT NULL
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY vid, xway, dir ORDER BY time_s RANGE UNBOUNDED PRECEDING) AS journey FROM marked
), journeys AS (
  SELECT vid, xway, dir, abs(min((time_s, ahead))[2]) AS from_seg, abs(max((time_s, ahead))[2]) AS to_seg, max(time_s) - min(time_s) AS seconds
  FROM numbered GROUP BY vid, xway, dir, journey
)
SELECT xway, dir, from_seg, to_seg, count(*) AS n_journeys, count(DISTINCT vid) AS n_vehicles, avg(seconds) AS avg_duration_s
FROM journeys GROUP BY ALL
"""

SEGMENT_CROSSINGS_SQL = """
WITH once AS (
  SELECT DISTINCT vid, xway, dir, seg, time_s, CASE WHEN dir = 1 THEN -seg ELSE seg END AS ahead
  FROM position_reports WHERE vid <> 0 AND dir IN (0, 1) AND seg IS NOT NULL
), marked AS (
  SELECT *, coalesce(ahead <> lag(ahead) OVER w, true)::INT AS opens, coalesce(time_s - lag(time_s) OVER w > 30, false)::INT AS late
  FROM once WINDOW w AS (PARTITION BY vid, xway, dir ORDER BY time_s, ahead)
), numbered AS (
  SELECT *, sum(opens) OVER w AS visit, sum(late) OVER w AS gaps
  FROM marked WINDOW w AS (PARTITION BY vid, xway, dir ORDER BY time_s, ahead)
), visits AS (
  SELECT vid, xway, dir, visit, any_value(seg) AS seg, any_value(ahead) AS ahead, min(time_s) AS time_s, min(gaps) AS gaps FROM numbered GROUP BY ALL
)
SELECT a.vid, a.xway, a.dir, a.seg, a.time_s, b.time_s - a.time_s AS seconds
FROM visits a JOIN visits b ON a.vid = b.vid AND a.xway = b.xway AND a.dir = b.dir AND b.visit = a.visit + 1 AND b.ahead = a.ahead + 1 AND b.gaps = a.gaps
"""

UNREGISTERED_VEHICLE_TRACKS_SQL = """
WITH RECURSIVE once AS (
  SELECT row_number() OVER () AS id, *, CASE WHEN dir = 0 THEN pos + 44 * spd ELSE pos - 44 * spd END AS expected
  FROM (SELECT DISTINCT time_s, xway, dir, pos, spd FROM position_reports WHERE vid = 0 AND dir IN (0, 1) AND pos IS NOT NULL AND spd IS NOT NULL)
), pairs AS (
  SELECT a.id AS a, b.id AS b, row_number() OVER (PARTITION BY a.id ORDER BY abs(b.pos - a.expected), b.pos, b.spd) AS of_a,
         row_number() OVER (PARTITION BY b.id ORDER BY abs(b.pos - a.expected), a.pos, a.spd) AS of_b
  FROM once a JOIN once b ON b.time_s = a.time_s + 30 AND b.xway = a.xway AND b.dir = a.dir AND abs(b.pos - a.expected) <= 440
), links AS MATERIALIZED (SELECT a, b FROM pairs WHERE of_a = 1 AND of_b = 1), tracks AS (
  SELECT id AS first, id FROM once WHERE id NOT IN (SELECT b FROM links)
  UNION ALL SELECT first, b FROM tracks JOIN links ON a = id
)
SELECT xway, dir, min(time_s) AS time1, arg_min(pos, time_s) AS pos1, max(time_s) AS time2, arg_max(pos, time_s) AS pos2, count(*) AS n, avg(spd) AS avg_spd
FROM tracks JOIN once USING (id) GROUP BY first, xway, dir
"""
