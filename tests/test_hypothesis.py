"""Generated inputs: passes and consecutive-report accidents against direct computations."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadwatch.operators import stops, zone
from roadwatch.schema import REPORT_SCHEMA

report = st.tuples(
    st.integers(0, 400),            # time_s
    st.sampled_from([0, 7]),        # vid (0 is the shared placeholder)
    st.sampled_from([0, 40, 75, None]),
    st.sampled_from([0, 1]),        # xway
    st.just(1),                     # lane
    st.sampled_from([0, 1, 2]),     # dir
    st.sampled_from([51, 52, 54, 56, None]),
    st.sampled_from([100, 200, None]),
)

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def brute_consecutive(rows):
    out = Counter()
    by_vid = {}
    for r in rows:
        if r[7] is not None:
            by_vid.setdefault(r[1], []).append(r)
    for vid, items in by_vid.items():
        items.sort(key=lambda r: (r[0], r[3], r[5], r[7], -1 if r[6] is None else r[6]))
        for i in range(3, len(items)):
            run = items[i - 3:i + 1]
            if len({(r[3], r[5], r[7]) for r in run}) == 1:
                out[(run[0][0], run[3][0], vid, run[0][3], run[0][6], run[0][5], run[0][7])] += 1
    return out


@SLOW
@given(st.lists(report, min_size=0, max_size=60))
def test_consecutive_accidents_on_generated_reports(spark, rows):
    df = spark.createDataFrame(rows, REPORT_SCHEMA)
    got = Counter(tuple(r) for r in stops.accidents_consecutive(df, bucket_s=60).collect())
    assert got == brute_consecutive(rows)


def brute_pass_counts(rows):
    usable = sorted((r for r in rows if r[6] is not None and 52 <= r[6] <= 56 and r[2] is not None),
                    key=lambda r: r[0])
    groups = {}
    for r in usable:
        groups.setdefault((r[1], r[3], r[5]), []).append(r[0])
    out = Counter()
    for key, times in groups.items():
        start, last, n = times[0], times[0], 1
        for t in times[1:]:
            if t - last <= 30:
                last, n = t, n + 1
            else:
                out[(*key, start, last, n)] += 1
                start, last, n = t, t, 1
        out[(*key, start, last, n)] += 1
    return out


@SLOW
@given(st.lists(report, min_size=0, max_size=60))
def test_zone_sessions_on_generated_reports(spark, rows):
    df = spark.createDataFrame(rows, REPORT_SCHEMA)
    got = Counter(tuple(r) for r in zone.zone_sessions(df).collect())
    assert got == brute_pass_counts(rows)
