"""The skew-safe operators against direct Python computations on random reports.

Small time buckets force many bucket edges, so the cross-bucket merging paths
are exercised; one vehicle id is made hot on purpose.
"""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from roadwatch.functions.scan import max_before
from roadwatch.operators import stops, traffic, zone
from roadwatch.operators.sessions import order_key, sessionize
from roadwatch.schema import REPORT_SCHEMA


def random_reports(seed, n=3000):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        vid = 0 if rng.random() < 0.35 else rng.randint(1, 25)
        t = rng.randint(0, 4000)
        rows.append((
            t, vid,
            None if rng.random() < 0.02 else rng.choice([0, 0, 55, 61, 70, 95]),
            rng.randint(0, 2), rng.choice([None, 1, 2]), rng.choice([0, 1, 1, 2]),
            None if rng.random() < 0.02 else rng.randint(50, 58),
            None if rng.random() < 0.02 else rng.choice([100, 200, 300]),
        ))
    rows += rows[:50]
    return rows


def brute_runs(rows, gap):
    """Runs per (vid, xway, dir): sort by time, split where the gap exceeds ``gap``."""
    groups = defaultdict(list)
    for r in rows:
        groups[(r[1], r[3], r[5])].append(r)
    out = []
    for key, items in groups.items():
        items.sort(key=lambda r: r[0])
        run = [items[0]]
        for r in items[1:]:
            if r[0] - run[-1][0] <= gap:
                run.append(r)
            else:
                out.append((key, run))
                run = [r]
        out.append((key, run))
    return out


def along(r):
    return (r[0], -r[6] if r[5] == 1 else r[6])


@pytest.mark.parametrize("seed", [1, 2])
def test_trip_summary_matches_brute_force(spark, seed):
    rows = random_reports(seed)
    usable = [r for r in rows if r[6] is not None and r[2] is not None]
    want = Counter()
    for (vid, xway, dir_), run in brute_runs(usable, 30):
        first = min(run, key=along)
        last = max(run, key=along)
        speeds = [r[2] for r in run]
        want[(vid, xway, dir_, run[0][0], run[-1][0], first[6], last[6], len(run),
              round(sum(speeds) / len(run), 6), max(speeds))] += 1
    df = spark.createDataFrame(rows, REPORT_SCHEMA)
    rows_for_runs = df.where(F.col("seg").isNotNull() & F.col("spd").isNotNull()).select(
        "vid", "xway", "dir", "time_s", "spd", "seg", order_key(F.col("time_s"), F.col("seg"), F.col("dir")).alias("ord"))
    got = Counter()
    for bucket in (40, 600):
        runs = zone.speed_runs(rows_for_runs, 30, bucket_s=bucket)
        got = Counter(
            (r["vid"], r["xway"], r["dir"], r["time1"], r["time2"], r["first_seg"], r["last_seg"], r["n"],
             round(r["sum_spd"] / r["n"], 6), r["max_spd"]) for r in runs.collect())
        assert got == want, f"bucket {bucket}"
    trips = Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r)
                    for r in traffic.trip_summary(df).collect())
    assert trips == want


def test_interval_sessions_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(600):
        key = rng.choice([0, 0, 0, 1, 2])
        start = rng.randint(0, 3000)
        rows.append((key, start, start + rng.randint(0, 119)))
    want = Counter()
    for key in {r[0] for r in rows}:
        items = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        lo, hi, n = items[0][1], items[0][2], 1
        for _, s, e in items[1:]:
            if s <= hi:
                hi, n = max(hi, e), n + 1
            else:
                want[(key, lo, hi, n)] += 1
                lo, hi, n = s, e, 1
        want[(key, lo, hi, n)] += 1
    df = spark.createDataFrame(rows, "k int, s int, e int")
    got = sessionize(df, ["k"], "s", 0, {"n": F.count(F.lit(1))}, {"n": F.sum("n")}, end="e",
                     max_span_s=119, bucket_s=150)
    assert Counter((r["k"], r["time1"], r["time2"], r["n"]) for r in got.collect()) == want


@pytest.mark.parametrize("seed", [3, 4])
def test_consecutive_accidents_match_brute_force(spark, seed):
    rows = random_reports(seed, 2500)
    rng = random.Random(seed)
    # Add real stops so that runs exist.
    for vid in range(1, 6):
        t0 = rng.randint(0, 3000)
        rows += [(t0 + 30 * i, vid, 0, 1, 1, 0, 7, 999) for i in range(rng.randint(3, 9))]
    by_vid = defaultdict(list)
    for r in rows:
        if r[7] is not None:
            by_vid[r[1]].append(r)
    want = Counter()
    key = lambda r: (r[0], r[3], r[5], r[7], -1 if r[6] is None else r[6])
    for vid, items in by_vid.items():
        items.sort(key=key)
        for i in range(3, len(items)):
            window = items[i - 3:i + 1]
            if len({(r[3], r[5], r[7]) for r in window}) == 1:
                a, d = window[0], window[3]
                want[(a[0], d[0], vid, a[3], a[6], a[5], a[7])] += 1
    df = spark.createDataFrame(rows, REPORT_SCHEMA)
    for bucket in (45, 600):
        got = Counter(tuple(r) for r in stops.accidents_consecutive(df, bucket_s=bucket).collect())
        assert got == want, f"bucket {bucket}"


def test_max_before_matches_running_maximum(spark):
    rng = random.Random(11)
    rows = [(i, rng.randint(0, 50), None if rng.random() < 0.2 else rng.randint(0, 10_000)) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, t int, v int")
    got = {r["id"]: r["m"] for r in max_before(df, ["t", "id"], "v", "m", 7).collect()}
    best = None
    for i, t, v in sorted(rows, key=lambda r: (r[1], r[0])):
        assert got[i] == best
        if v is not None:
            best = v if best is None else max(best, v)


def test_vehicle_track_numbers_rows_in_order(spark):
    rows = random_reports(5, 4000)
    df = spark.createDataFrame(rows, REPORT_SCHEMA).repartition(6)
    track = traffic.vehicle_track(df, vid=0, from_s=100, to_s=3500).collect()
    chosen = [r for r in rows if r[1] == 0 and 100 <= r[0] < 3500]
    assert sorted(r["seq"] for r in track) == list(range(1, len(chosen) + 1))
    nulls_first = lambda v: (v is not None, v)
    ordered = sorted(track, key=lambda r: r["seq"])
    keys = [tuple(nulls_first(r[c]) for c in ("time_s", "xway", "dir", "seg", "pos", "lane", "spd")) for r in ordered]
    assert keys == sorted(keys)
    assert Counter(tuple(r)[1:] for r in track) == Counter(chosen)


def test_approximate_vehicle_counts_stay_within_ten_percent(spark, data_root):
    reports = spark.read.parquet(f"{data_root}/sf0.1/position_reports.parquet")
    exact = traffic.segment_minute_traffic(reports).select("xway", "dir", "seg", "minute_start", "n_vehicles")
    approx = traffic.approx_segment_minute_traffic(reports)
    joined = exact.join(approx, ["xway", "dir", "seg", "minute_start"], "full")
    assert joined.where(F.col("n_vehicles").isNull() | F.col("n_vehicles_est").isNull()).count() == 0
    off = joined.where(
        (F.abs(F.col("n_vehicles_est") - F.col("n_vehicles")) > 0.1 * F.col("n_vehicles"))
        | (F.col("n_vehicles_est") < 1) | (F.col("n_vehicles_est") > F.col("n_reports"))
    )
    assert off.count() == 0


def test_abnormal_driving_flags_a_vehicle_far_off_its_peers(spark):
    from roadwatch.operators.abnormal import abnormal_driving_detection
    rng = random.Random(21)
    rows = []
    for minute in range(20):
        for vid in range(1, 9):
            rows.append((60 * minute + vid, vid, rng.randint(58, 66), 0, 1, 0, 10, 100 * vid))
        rows.append((60 * minute + 30, 99, 98, 0, 1, 0, 10, 5))
    flagged = abnormal_driving_detection(spark.createDataFrame(rows, REPORT_SCHEMA)).collect()
    assert [r["vid"] for r in flagged] == [99]
    assert flagged[0]["n_fast"] == 20 and flagged[0]["max_under_peers"] == 0.0
