"""Extreme and misleading values: hand-made rows with the results they must give."""

from datetime import UTC, datetime

from roadwatch.operators.abnormal import abnormal_driving_detection
from roadwatch.operators.feed import late_feed_lines, watermarked_reports
from roadwatch.operators.fleet import segment_crossing_times, segment_travel_times
from roadwatch.plans.jobs import incremental_feed_upsert
from roadwatch.schema import REPORT_SCHEMA
from roadwatch.session import scratch_path
from roadwatch.sinks.csv import csv_lines

SMALLEST = -(2**31)


def test_doubles_are_written_without_exponent(spark):
    rows = spark.createDataFrame([(12_000_000.0,), (61.0,), (60.25,), (0.00001,), (None,), (-1.5e9,)], "avg_spd double")
    assert [r["value"] for r in csv_lines(rows).collect()] == ["12000000.0", "61.0", "60.25", "0.00001", "", "-1500000000.0"]


def test_lateness_near_the_smallest_time(spark):
    files = spark.createDataFrame([(i, datetime(2026, 3, 2, i, tzinfo=UTC)) for i in (1, 2)], "file_id long, arrived_at timestamp")
    line = f"{SMALLEST},1,50,0,1,0,1,1"
    lines = spark.createDataFrame([(i, i, 1, line) for i in (1, 2)], "line_id long, file_id long, line_no int, line string")
    assert late_feed_lines(lines, files).count() == 0
    assert {r["line_id"] for r in watermarked_reports(lines, files).collect()} == {1, 2}


def test_upsert_without_a_valid_line_is_an_empty_table(spark):
    lines = spark.createDataFrame([(1, 1, 1, "x")], "line_id long, file_id long, line_no int, line string")
    files = spark.createDataFrame([(1, datetime(2026, 3, 2, tzinfo=UTC))], "file_id long, arrived_at timestamp")
    table = incremental_feed_upsert(lines, [files], scratch_path(spark, "upsert"))
    assert table.count() == 0 and table.columns[:2] == ["file_id", "line_no"]


def test_a_crawling_vehicle_is_not_its_own_peer(spark):
    rows = [(10 * i, 7, 5, 0, 1, 0, 10, i) for i in range(30)]
    rows += [(60 * i, vid, 65, 0, 1, 0, 10, i) for i in range(5) for vid in (1, 2, 3)]
    flagged = abnormal_driving_detection(spark.createDataFrame(rows, REPORT_SCHEMA)).collect()
    assert [(r["vid"], r["n_slow"], r["max_under_peers"]) for r in flagged if r["vid"] == 7] == [(7, 30, 60.0)]


def test_segment_times_leave_out_shared_ids_and_absurd_segments(spark):
    def trip(vid, start, segs):
        return [(start + 30 * i, vid, 60, 0, 1, 0, seg, 5280 * min(seg, 99)) for i, seg in enumerate(segs)]

    rows = trip(5, 0, [10, 11, 12]) + trip(0, 1, [10, 11, 12]) + trip(6, 0, [20, 2**31 - 1])
    reports = spark.createDataFrame(rows, REPORT_SCHEMA)
    assert sorted((r["seg"], r["n_trips"], r["avg_s"]) for r in segment_travel_times(reports).collect()) == [(s, 1, 30.0) for s in (10, 11, 12)]
    assert sorted((r["seg"], r["n_crossings"], r["min_s"]) for r in segment_crossing_times(reports).collect()) == [(10, 1, 30), (11, 1, 30)]
