"""Named queries over a data folder.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (``<data_dir>/<table>.parquet``) and returns the query's
DataFrame.  Jobs that write outputs put them in a fresh folder under the
session's ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators import abnormal, feed, fleet, journeys, quality, radar, review, stops, summaries, traffic, zone
from roadwatch.operators import event_time as stamps
from roadwatch.plans import jobs, refresh
from roadwatch.session import scratch_path, shuffle_partitions
from roadwatch.sinks import csv, tables
from roadwatch.sources.tables import feed_files, feed_lines, position_reports


# --- speed radar -------------------------------------------------------------

def speed_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fine per report above 90 mph (time_s, vid, xway, seg, dir, spd)."""
    return radar.speed_fines(position_reports(spark, data_dir))


def speed_fines_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fines with retransmitted copies fined once."""
    return radar.speed_fines_deduplicated(position_reports(spark, data_dir))


def top_speeding_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vehicles with the most speed fines, ranked."""
    return radar.top_speeding_vehicles(position_reports(spark, data_dir))


# --- average-speed control -----------------------------------------------------

def control_zone_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports in segments 52 to 56."""
    return zone.control_zone_reports(position_reports(spark, data_dir))


def zone_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passes per vehicle, highway and direction (gap over 30 s splits)."""
    return zone.zone_sessions(position_reports(spark, data_dir))


def zone_pass_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pass: times, first and last segment, reports, truncated mean speed."""
    return zone.zone_pass_summary(position_reports(spark, data_dir))


def zone_traversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passes that start at either zone end and leave at the exit."""
    return zone.zone_traversals(position_reports(spark, data_dir))


def avg_speed_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average-speed fines, the rule as coded."""
    return zone.avg_speed_fines(position_reports(spark, data_dir))


def avg_speed_fines_full_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average-speed fines, only entry-to-exit passes."""
    return zone.avg_speed_fines_full_zone(position_reports(spark, data_dir))


def avg_speed_fines_exact_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coded rule with the exact mean."""
    return zone.avg_speed_fines_exact_mean(position_reports(spark, data_dir))


def avg_speed_rule_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passes fined by only one of the coded and documented rules."""
    return zone.avg_speed_rule_differences(position_reports(spark, data_dir))


# --- accident reporter -----------------------------------------------------------

def stopped_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports with speed 0."""
    return stops.stopped_reports(position_reports(spark, data_dir))


def stop_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-speed reports per vehicle, direction, position and 120 s window."""
    return stops.stop_windows(position_reports(spark, data_dir))


def stop_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-speed reports per vehicle, direction, position and 120 s window."""
    return stops.stop_window_summary(position_reports(spark, data_dir))


def accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows with exactly four zero-speed reports at one position."""
    return stops.accidents(position_reports(spark, data_dir))


def accidents_consecutive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every four consecutive reports of a vehicle at one place."""
    return stops.accidents_consecutive(position_reports(spark, data_dir))


def accident_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping accident rows merged into one incident per stop."""
    return stops.accident_incidents(position_reports(spark, data_dir))


def accident_rule_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident rows the two rules report a different number of times."""
    return stops.accident_rule_differences(position_reports(spark, data_dir))


# --- report quality and statistics ---------------------------------------------

def event_time_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports with their event timestamp."""
    return stamps.event_time_reports(position_reports(spark, data_dir))


def dedupe_position_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct report."""
    return quality.dedupe_position_reports(position_reports(spark, data_dir))


def report_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports missing a field or outside the documented ranges, with the failed checks."""
    return quality.report_range_violations(position_reports(spark, data_dir))


def latest_vehicle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest report of every vehicle."""
    return quality.latest_vehicle_positions(position_reports(spark, data_dir))


def segment_minute_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment and minute: reports, distinct vehicles, mean speed."""
    return traffic.segment_minute_traffic(position_reports(spark, data_dir))


def approx_segment_minute_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same with a HyperLogLog estimate of distinct vehicles."""
    return traffic.approx_segment_minute_traffic(position_reports(spark, data_dir))


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip: times, segments, reports, mean and top speed."""
    return traffic.trip_summary(position_reports(spark, data_dir))


def vehicle_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """The track of the vehicle with the most speed fines (rank 1) over the whole table's time
    range: the report a reviewer opens first."""
    reports = position_reports(spark, data_dir)
    top = radar.top_speeding_vehicles(reports, k=1).select("vid").first()
    span = reports.agg(F.min("time_s").alias("lo"), F.max("time_s").alias("hi")).first()
    if top is None or span["lo"] is None:
        return traffic.vehicle_track(reports, vid=0, from_s=0, to_s=0)
    return traffic.vehicle_track(reports, vid=top["vid"], from_s=span["lo"], to_s=span["hi"] + 1,
                                 partitions=shuffle_partitions(spark))


# Reference SQL: the track the registered query reviews (rank 1 of the speeders, whole time range).
VEHICLE_TRACK_SQL = f"""
WITH top AS (SELECT vid FROM ({radar.TOP_SPEEDING_VEHICLES_SQL}) WHERE rank = 1),
span AS (SELECT min(time_s) AS lo, max(time_s) AS hi FROM position_reports)
SELECT row_number() OVER (ORDER BY time_s NULLS FIRST, xway NULLS FIRST, dir NULLS FIRST, seg NULLS FIRST,
                          pos NULLS FIRST, lane NULLS FIRST, spd NULLS FIRST) AS seq,
       time_s, vid, spd, xway, lane, dir, seg, pos
FROM position_reports, span
WHERE vid = (SELECT vid FROM top) AND time_s >= span.lo AND time_s <= span.hi
"""


def vehicle_violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: speed fines, average-speed fines, accidents, top fined speed."""
    return summaries.vehicle_violation_summary(position_reports(spark, data_dir))


def highway_hourly_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per highway, direction and hour: counts of the three reports."""
    return summaries.highway_hourly_report_counts(position_reports(spark, data_dir))


def vehicle_daily_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle and day: reports, trips, time driven, stops, fines, speeds."""
    return fleet.vehicle_daily_statistics(position_reports(spark, data_dir))


def segment_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment and hour: seconds per segment from the pace of the trips that covered it."""
    return fleet.segment_travel_times(position_reports(spark, data_dir))


def segment_crossing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment and hour: measured times from entering a segment to entering the next one."""
    return fleet.segment_crossing_times(position_reports(spark, data_dir))


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of slow minutes on a segment."""
    return fleet.congestion_episodes(position_reports(spark, data_dir))


def abnormal_driving_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles repeatedly far faster or slower than the traffic around them."""
    return abnormal.abnormal_driving_detection(position_reports(spark, data_dir))


# --- the raw feed -------------------------------------------------------------------

def ingest_position_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed feed; fails on the first invalid line."""
    return feed.ingest_position_reports(feed_lines(spark, data_dir))


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line judged; valid ones to a typed table, the rest to a quarantine."""
    return feed.ingest_with_quarantine(feed_lines(spark, data_dir))


def feed_file_ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: lines, valid and invalid lines, time span."""
    return feed.feed_file_ingest_summary(feed_lines(spark, data_dir), feed_files(spark, data_dir))


def duplicate_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that repeat an earlier file line for line."""
    return feed.duplicate_feed_files(feed_lines(spark, data_dir), feed_files(spark, data_dir))


def late_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines a stream with a 600 s allowance drops, and how late they were."""
    return feed.late_feed_lines(
        feed_lines(spark, data_dir), feed_files(spark, data_dir), partitions=shuffle_partitions(spark)
    )


def watermarked_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid lines that are not late, with their event time."""
    return feed.watermarked_reports(
        feed_lines(spark, data_dir), feed_files(spark, data_dir), partitions=shuffle_partitions(spark)
    )


# --- writers and whole jobs --------------------------------------------------------
# These write into a fresh folder under the session's checkpoint root and return
# what they wrote, read back from storage.

def ingest_with_quarantine_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the feed into a typed table and a quarantine table; returns both, read back."""
    out = scratch_path(spark, "ingest")
    return jobs.ingest_to_tables(feed_lines(spark, data_dir), f"{out}/typed", f"{out}/quarantine")


# Reference SQL for the written lines (DuckDB renders integers and one-decimal doubles
# as Spark writes them; a null is an empty field).
def _csv_line_sql(columns: list[str]) -> str:
    return "concat_ws(',', " + ", ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in columns) + ") AS line"


WRITE_REPORT_CSV_SQL = (
    f"SELECT {_csv_line_sql(['time1', 'time2', 'vid', 'xway', 'dir', 'avg_spd'])} "
    f"FROM ({zone.AVG_SPEED_FINES_SQL})"
)

WRITE_REPORT_SINGLE_FILE_SQL = (
    f"SELECT {_csv_line_sql(['time_s', 'vid', 'xway', 'seg', 'dir', 'spd'])} "
    f"FROM ({radar.SPEED_FINES_SQL})"
)

WRITE_PARTITIONED_REPORTS_SQL = """
SELECT xway, to_timestamp(time_s - ((time_s % 3600) + 3600) % 3600) AS hour_start, count(*) AS n_rows
FROM position_reports GROUP BY xway, time_s - ((time_s % 3600) + 3600) % 3600
"""


def write_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the average-speed fines as a CSV report folder; returns its lines."""
    out = scratch_path(spark, "avgspeedfines")
    csv.write_report_csv(zone.avg_speed_fines(position_reports(spark, data_dir)), out)
    return csv.read_report_lines(spark, out)


def write_report_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the speed fines as one file ``speedfines.csv``; returns its lines."""
    out = scratch_path(spark, "reports")
    path = csv.write_report_single_file(radar.speed_fines(position_reports(spark, data_dir)), out, "speedfines.csv")
    return csv.read_report_lines(spark, path)


def write_partitioned_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reports stored by highway and hour."""
    return tables.write_partitioned_reports(position_reports(spark, data_dir), scratch_path(spark, "reports-by-hour"))


def telematics_reports_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job from the typed table or the raw feed."""
    return jobs.telematics_reports_batch(position_reports(spark, data_dir), scratch_path(spark, "telematics"))


def telematics_feed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job from the typed table or the raw feed."""
    return jobs.telematics_feed_batch(feed_lines(spark, data_dir), scratch_path(spark, "telematics-feed"))


def telematics_feed_batch_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job from the typed table or the raw feed."""
    return jobs.telematics_feed_batch_quarantine(feed_lines(spark, data_dir), scratch_path(spark, "telematics-feed"))


def _first_half_and_all(files: DataFrame) -> list[DataFrame]:
    """Two runs: the files that arrived in the first half of the feed's arrival span, then every file."""
    span = files.agg(F.min(F.unix_micros("arrived_at")).alias("lo"), F.max(F.unix_micros("arrived_at")).alias("hi"))
    bounds = span.first()
    middle = (bounds["lo"] + bounds["hi"]) // 2 if bounds["lo"] is not None else 0
    return [files.where(F.unix_micros("arrived_at") <= middle), files]


def incremental_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two merge runs; the first one's files load again in the second and change nothing."""
    runs = _first_half_and_all(feed_files(spark, data_dir))
    return jobs.incremental_feed_upsert(feed_lines(spark, data_dir), runs, scratch_path(spark, "typed-feed"))


def incremental_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored reports after two runs that correct them, the first one's files loaded again in the second."""
    path = scratch_path(spark, "refreshed-reports")
    for files in _first_half_and_all(feed_files(spark, data_dir)):
        lines = feed_lines(spark, data_dir).join(files.select("file_id").distinct(), "file_id", "left_semi")
        refresh.refresh_reports(feed.ingest_with_quarantine(lines).where("accepted"), path)
    return refresh.refreshed_reports(spark, path)


def doubtful_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fines of vehicles that were also reporting from another highway."""
    return review.doubtful_fines(position_reports(spark, data_dir))


def accident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speeds on the approach to each accident, before and during the stop."""
    return review.accident_impact(position_reports(spark, data_dir))


def missed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports that arrived and reports that are missing, per segment and hour."""
    return quality.missed_reports(position_reports(spark, data_dir))


def fine_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One notice for each trip with fines, held back where the vehicle was also elsewhere."""
    return review.fine_notices(position_reports(spark, data_dir))


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys from each entry segment to each exit segment."""
    return journeys.origin_destination_flows(position_reports(spark, data_dir))


def segment_crossing_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of the time to cross each segment, per hour."""
    return journeys.segment_crossing_quantiles(position_reports(spark, data_dir))


def unregistered_vehicle_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tracks of the vehicles that report under the placeholder id."""
    return journeys.unregistered_vehicle_tracks(position_reports(spark, data_dir))
