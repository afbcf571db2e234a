"""Relations between the reports that hold on any data."""

from roadwatch.operators import radar, stops, zone
from roadwatch.sources.tables import position_reports


def test_rule_variants_nest(spark, data_root):
    reports = position_reports(spark, f"{data_root}/sf0.01")
    coded = zone.avg_speed_fines(reports)
    full = zone.avg_speed_fines_full_zone(reports)
    exact = zone.avg_speed_fines_exact_mean(reports)
    keys = ["vid", "xway", "dir", "time1"]
    assert full.join(coded, [*keys, "time2", "avg_spd"], "left_anti").count() == 0
    joined = coded.alias("c").join(exact.alias("e"), keys)
    assert joined.count() == coded.count()
    assert joined.where("e.avg_spd < c.avg_spd").count() == 0


def test_deduplicated_fines_are_the_distinct_fines(spark, data_root):
    reports = position_reports(spark, f"{data_root}/odd")
    fines = radar.speed_fines(reports)
    distinct = radar.speed_fines_deduplicated(reports)
    assert distinct.count() == fines.distinct().count()
    same = [fines[c].eqNullSafe(distinct[c]) for c in fines.columns]
    assert fines.join(distinct, same, "left_anti").count() == 0


def test_accident_rows_lie_inside_their_stop_windows(spark, data_root):
    reports = position_reports(spark, f"{data_root}/odd")
    summary = stops.stop_window_summary(reports)
    bad = summary.where("time1 < win_start or time2 >= win_end or time1 > time2 or n < 1")
    assert bad.count() == 0
    assert stops.accidents(reports).count() == summary.where("n = 4").count()


def test_crossing_times_do_not_depend_on_the_time_buckets(spark, data_root):
    from collections import Counter

    from roadwatch.operators import fleet

    reports = position_reports(spark, f"{data_root}/odd")
    fine = Counter(tuple(r) for r in fleet.segment_crossing_times(reports, bucket_s=45).collect())
    coarse = Counter(tuple(r) for r in fleet.segment_crossing_times(reports, bucket_s=3600).collect())
    assert fine == coarse and len(fine) > 0
