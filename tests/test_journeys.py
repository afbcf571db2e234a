"""Crossing times within their error, tracks that part and meet, and corrections of streamed reports."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from roadwatch.operators import journeys
from roadwatch.plans import catalog, refresh
from roadwatch.sources.tables import position_reports

from tests.helpers import assert_same_rows, duck

FIELDS = "time_s int, vid int, spd int, xway int, lane int, dir int, seg int, pos int"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crossing_quantiles_are_measured_times_of_the_right_rank(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    con = duck(data_dir)
    assert_same_rows(journeys.segment_crossings(position_reports(spark, data_dir)), con, journeys.SEGMENT_CROSSINGS_SQL)
    times = defaultdict(list)
    for _, xway, dir_, seg, time_s, seconds in con.execute(journeys.SEGMENT_CROSSINGS_SQL).fetchall():
        times[xway, dir_, seg, time_s // 3600].append(seconds)
    rows = catalog.segment_crossing_quantiles(spark, data_dir).withColumn("hour", F.unix_seconds("hour_start") / 3600).collect()
    assert len(rows) == len(times)
    for r in rows:
        group = times[r["xway"], r["dir"], r["seg"], int(r["hour"])]
        assert r["n"] == len(group)
        for p, value in ((0.5, r["p50_s"]), (0.9, r["p90_s"])):
            assert value in group
            assert sum(t <= value for t in group) >= (p - 0.01) * len(group)
            assert sum(t < value for t in group) <= (p + 0.01) * len(group)


def test_a_crossing_needs_reports_without_a_gap(spark):
    def drive(vid, dir_, *reports):
        return [(t, vid, 50, 0, 1, dir_, seg, 0) for t, seg in reports]

    rows = drive(1, 0, (0, 4), (0, 4), (30, 4), (60, 5), (90, 7)) + drive(2, 1, (0, 5), (30, 4), (61, 3)) + drive(3, 0, (0, 5), (30, 4))
    rows += drive(4, 0, (0, 8), (0, 9), (31, 9), (40, 10)) + drive(0, 0, (0, 4), (30, 5)) + drive(5, 2, (0, 4), (30, 5)) + drive(6, 0, (0, 4), (30, None), (31, 5))
    found = {(r["vid"], r["seg"]): r["seconds"] for r in journeys.segment_crossings(spark.createDataFrame(rows, FIELDS)).collect()}
    assert found == {(1, 4): 60, (2, 5): 30, (4, 8): 0}


def test_tracks_of_unregistered_vehicles(spark):
    def report(time_s, pos, spd, dir_=0):
        return (time_s, 0, spd, 0, 1, dir_, 0, pos)

    rows = [report(30 * i, 44 * 50 * i, 50) for i in range(40)] * 2  # a long track, each report sent twice
    rows += [report(30 * i, 90000 - 44 * 60 * i, 60, 1) for i in range(3)]
    rows += [report(0, 50000, 0), report(30, 49600, 0), report(30, 50400, 0), report(60, 50841, 0)]  # two equally near, one too far
    rows += [report(0, None, 50), report(0, 7, None), report(0, 7, 50, 2)]
    found = {tuple(r)[1:7] for r in journeys.unregistered_vehicle_tracks(spark.createDataFrame(rows, FIELDS)).collect()}
    assert found == {
        (0, 0, 0, 1170, 85800, 40), (1, 0, 90000, 60, 84720, 3), (0, 0, 50000, 30, 49600, 2), (0, 30, 50400, 30, 50400, 1), (0, 60, 50841, 60, 50841, 1),
    }
    assert journeys.unregistered_vehicle_tracks(spark.createDataFrame([], FIELDS)).count() == 0


def test_corrections_withdraw_and_add(spark):
    def rows(*some):
        return spark.createDataFrame(some, refresh.REPORT_ROWS.rsplit(",", 1)[0])

    fine, repeated = ("avgspeedfines", 0, 60, 1, 0, 0, None, None, 65.0), ("speedfines", 5, 5, 2, 0, 0, 9, None, 95.0)
    changed, crash = (*fine[:8], 66.0), ("accidents", 0, 90, 3, 0, 1, 4, 700, None)
    found = refresh.report_corrections(rows(fine, repeated, repeated), rows(changed, repeated, crash)).collect()
    assert {tuple(r) for r in found} == {(*fine, 1, 0), (*changed, 0, 1), (*repeated, 2, 1), (*crash, 0, 1)}
    assert refresh.report_corrections(rows(fine, crash), rows(crash, fine)).count() == 0
