"""Every query with reference SQL returns exactly the rows of that SQL (as multisets),
on the sf0.01 tables and on the small tables with nulls, repeats and glitches."""

import pytest

from roadwatch.operators import event_time, feed, fleet, journeys, quality, radar, review, stops, summaries, traffic, zone
from roadwatch.plans import catalog, jobs, refresh

from tests.helpers import assert_same_rows, duck

CASES = [
    (catalog.speed_fines, radar.SPEED_FINES_SQL),
    (catalog.speed_fines_deduplicated, radar.SPEED_FINES_DEDUPLICATED_SQL),
    (catalog.top_speeding_vehicles, radar.TOP_SPEEDING_VEHICLES_SQL),
    (catalog.control_zone_reports, zone.CONTROL_ZONE_REPORTS_SQL),
    (catalog.zone_sessions, zone.ZONE_SESSIONS_SQL),
    (catalog.zone_pass_summary, zone.ZONE_PASS_SUMMARY_SQL),
    (catalog.zone_traversals, zone.ZONE_TRAVERSALS_SQL),
    (catalog.avg_speed_fines, zone.AVG_SPEED_FINES_SQL),
    (catalog.avg_speed_fines_full_zone, zone.AVG_SPEED_FINES_FULL_ZONE_SQL),
    (catalog.avg_speed_fines_exact_mean, zone.AVG_SPEED_FINES_EXACT_MEAN_SQL),
    (catalog.avg_speed_rule_differences, zone.AVG_SPEED_RULE_DIFFERENCES_SQL),
    (catalog.stopped_reports, stops.STOPPED_REPORTS_SQL),
    (catalog.stop_windows, stops.STOP_WINDOWS_SQL),
    (catalog.stop_window_summary, stops.STOP_WINDOW_SUMMARY_SQL),
    (catalog.accidents, stops.ACCIDENTS_SQL),
    (catalog.accidents_consecutive, stops.ACCIDENTS_CONSECUTIVE_SQL),
    (catalog.accident_incidents, stops.ACCIDENT_INCIDENTS_SQL),
    (catalog.accident_rule_differences, stops.ACCIDENT_RULE_DIFFERENCES_SQL),
    (catalog.event_time_reports, event_time.EVENT_TIME_REPORTS_SQL),
    (catalog.dedupe_position_reports, quality.DEDUPE_POSITION_REPORTS_SQL),
    (catalog.report_range_violations, quality.REPORT_RANGE_VIOLATIONS_SQL),
    (catalog.latest_vehicle_positions, quality.LATEST_VEHICLE_POSITIONS_SQL),
    (catalog.segment_minute_traffic, traffic.SEGMENT_MINUTE_TRAFFIC_SQL),
    (catalog.trip_summary, traffic.TRIP_SUMMARY_SQL),
    (catalog.vehicle_violation_summary, summaries.VEHICLE_VIOLATION_SUMMARY_SQL),
    (catalog.highway_hourly_report_counts, summaries.HIGHWAY_HOURLY_REPORT_COUNTS_SQL),
    (catalog.ingest_with_quarantine, feed.INGEST_WITH_QUARANTINE_SQL),
    (catalog.feed_file_ingest_summary, feed.FEED_FILE_INGEST_SUMMARY_SQL),
    (catalog.late_feed_lines, feed.LATE_FEED_LINES_SQL),
    (catalog.watermarked_reports, feed.WATERMARKED_REPORTS_SQL),
    (catalog.duplicate_feed_files, feed.DUPLICATE_FEED_FILES_SQL),
    (catalog.vehicle_daily_statistics, fleet.VEHICLE_DAILY_STATISTICS_SQL),
    (catalog.segment_travel_times, fleet.SEGMENT_TRAVEL_TIMES_SQL),
    (catalog.segment_crossing_times, fleet.SEGMENT_CROSSING_TIMES_SQL),
    (catalog.incremental_feed_upsert, jobs.INCREMENTAL_FEED_UPSERT_SQL),
    (catalog.telematics_reports_batch, jobs.TELEMATICS_REPORTS_BATCH_SQL),
    (catalog.telematics_feed_batch_quarantine, jobs.TELEMATICS_FEED_BATCH_QUARANTINE_SQL),
    (catalog.write_report_csv, catalog.WRITE_REPORT_CSV_SQL),
    (catalog.write_report_single_file, catalog.WRITE_REPORT_SINGLE_FILE_SQL),
    (catalog.write_partitioned_reports, catalog.WRITE_PARTITIONED_REPORTS_SQL),
    (catalog.ingest_with_quarantine_tables, feed.INGEST_WITH_QUARANTINE_SQL),
    (catalog.vehicle_track, catalog.VEHICLE_TRACK_SQL),
    (catalog.incremental_report_refresh, refresh.REFRESHED_REPORTS_SQL),
    (catalog.missed_reports, quality.MISSED_REPORTS_SQL),
    (catalog.doubtful_fines, review.DOUBTFUL_FINES_SQL),
    (catalog.accident_impact, review.ACCIDENT_IMPACT_SQL),
    (catalog.fine_notices, review.FINE_NOTICES_SQL),
    (catalog.origin_destination_flows, journeys.ORIGIN_DESTINATION_FLOWS_SQL),
    (catalog.unregistered_vehicle_tracks, journeys.UNREGISTERED_VEHICLE_TRACKS_SQL),
    (catalog.congestion_episodes, fleet.CONGESTION_EPISODES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
def test_matches_reference_sql(spark, data_root, folder, query, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(query(spark, data_dir), duck(data_dir), sql)
