"""Refreshed reports equal those computed afresh, whatever the order and grouping of the files."""

import random

from pyspark.sql import functions as F

from roadwatch.operators import feed, zone
from roadwatch.plans.refresh import LINES, _hours_to_refresh, refresh_reports, refreshed_reports, report_rows
from roadwatch.session import scratch_path

from tests.test_streaming import make_feed, rows_of, tables


def test_any_order_of_runs_gives_the_same_reports(spark):
    rows = make_feed(seed=21, n_files=15)
    # A late line turns a stop of four reports into five, which withdraws an accident.
    rows.append((10**6, 99, 1, "3400,3,0,0,1,0,53,3000", "in/late.csv", rows[-1][5]))
    lines, _ = tables(spark, rows)
    valid = feed.ingest_with_quarantine(lines).where("accepted")
    ids = sorted({r[1] for r in rows} - {99})
    random.Random(3).shuffle(ids)
    path = scratch_path(spark, "refresh-test")
    seen, before = [], None
    for run in (ids[:9], ids[5:], ids[:3], [99]):
        seen += run
        refresh_reports(valid.where(F.col("file_id").isin(run)), path)
        stored = rows_of(refreshed_reports(spark, path))
        distinct = valid.where(F.col("file_id").isin(seen)).select("time_s", "vid", "spd", "xway", "lane", "dir", "seg", "pos").distinct()
        assert stored and stored == rows_of(report_rows(distinct).drop("hour"))
        if run == [99]:
            assert before - stored and stored - before
        before = stored


def test_nothing_to_take_in(spark):
    lines, _ = tables(spark, make_feed(n_files=4)[:1])
    path = scratch_path(spark, "refresh-empty")
    refresh_reports(feed.ingest_with_quarantine(lines).where("accepted").limit(0), path)
    assert refreshed_reports(spark, path).count() == 0


def test_a_pass_of_many_hours_is_followed_in_few_rounds(spark, monkeypatch):
    # A made-up vehicle that stands in the control zone for twelve hours, and a line that comes last.
    rows = [(t, 7, 0, 0, 1, 0, 53, 9, t // 3600) for t in range(0, 12 * 3600, 30)]
    lines = spark.createDataFrame(rows, LINES)
    rounds, passes = [], zone.zone_passes
    monkeypatch.setattr(zone, "zone_passes", lambda reports: rounds.append(1) or passes(reports))
    added = lines.where(F.col("time_s") == 12 * 3600 - 30)
    assert _hours_to_refresh(lines, added, added.select("vid")) == set(range(12))
    assert len(rounds) <= 3
