"""Hand-derived expectations for the three reports and the documented rules.

Each vehicle id is one case: speed exactly at the limit, repeated rows, passes
starting at either end, gaps of 30 and 31 seconds, changes of highway or
direction, stops of 3 to 6 reports, reports a second apart, lane changes.
"""

from collections import Counter

import pytest

from roadwatch.operators import radar, stops, zone
from roadwatch.schema import REPORT_SCHEMA

GOLDEN_ROWS = """
0,1,90,0,1,0,10,52800
0,2,91,2,3,1,10,52900
0,2,91,2,3,1,10,52900
0,10,20,0,1,0,51,269280
30,10,70,0,1,0,52,275060
60,10,70,0,1,0,53,280840
90,10,70,0,1,0,54,286620
120,10,70,0,1,0,55,292400
150,10,70,0,1,0,56,298180
180,10,20,0,1,0,57,303960
0,11,61,0,1,1,56,300680
30,11,62,0,1,1,56,300180
60,11,62,0,1,1,55,294400
90,11,62,0,1,1,54,288620
120,11,62,0,1,1,53,282840
150,11,62,0,1,1,52,277060
180,11,62,0,1,1,52,276560
0,12,60,0,1,0,52,274560
30,12,61,0,1,0,53,280340
60,12,61,0,1,0,54,286120
90,12,61,0,1,0,55,291900
120,12,61,0,1,0,56,297680
0,13,80,0,1,0,52,274560
30,13,80,0,1,0,53,280340
60,13,80,0,1,0,54,286120
0,14,80,0,1,0,55,290400
30,14,80,0,1,0,56,296180
0,15,80,0,1,0,56,295680
30,15,80,0,1,0,56,296180
0,16,80,0,1,0,52,274560
31,16,80,0,1,0,56,296180
0,17,80,0,1,0,52,274560
30,17,80,0,1,0,56,296180
0,18,80,0,1,0,52,274560
30,18,80,1,1,0,56,296180
0,19,80,0,1,1,52,279560
30,19,80,0,1,1,56,300180
0,20,80,0,1,0,56,295680
0,30,0,0,1,0,1,6000
30,30,0,0,1,0,1,6000
60,30,0,0,1,0,1,6000
0,31,0,0,1,0,1,6100
30,31,0,0,1,0,1,6100
60,31,0,0,1,0,1,6100
90,31,0,0,1,0,1,6100
120,31,0,0,1,0,1,6100
150,31,0,0,1,0,1,6100
0,32,5,0,1,0,1,6200
30,32,0,0,1,0,1,6200
60,32,0,0,1,0,1,6200
90,32,0,0,1,0,1,6200
0,33,0,0,1,0,1,6300
30,33,0,0,1,0,1,6300
90,33,0,0,1,0,1,6300
120,33,0,0,1,0,1,6300
0,34,0,0,1,0,1,6400
1,34,0,0,1,0,1,6400
2,34,0,0,1,0,1,6400
3,34,0,0,1,0,1,6400
0,35,0,0,1,0,1,6500
1,35,0,0,1,0,1,6500
2,35,0,0,1,0,1,6500
3,35,0,0,1,0,1,6500
4,35,0,0,1,0,1,6500
0,36,0,1,1,0,1,6600
30,36,0,1,1,0,1,6600
60,36,0,0,1,0,1,6600
90,36,0,0,1,0,1,6600
0,37,0,0,1,0,1,6700
30,37,0,0,1,0,1,6700
45,37,5,0,1,0,1,6710
60,37,0,0,1,0,1,6700
90,37,0,0,1,0,1,6700
7432,1355,0,0,1,1,6,10969
7462,1355,0,0,1,1,6,10969
7492,1355,0,0,3,1,6,10969
7522,1355,0,0,3,1,6,10969
"""

EXPECTED = {
    "speed_fines": ["0,2,2,10,1,91", "0,2,2,10,1,91"],
    "avg_speed_fines": ["30,150,10,0,0,70.0", "0,180,11,0,1,61.0", "0,30,15,0,0,80.0", "0,30,17,0,0,80.0"],
    "avg_speed_fines_full_zone": ["30,150,10,0,0,70.0", "0,180,11,0,1,61.0", "0,30,17,0,0,80.0"],
    "accidents": [
        "0,90,31,0,1,0,6100", "30,120,31,0,1,0,6100", "60,150,31,0,1,0,6100",
        "0,3,34,0,1,0,6400", "0,3,34,0,1,0,6400", "0,3,34,0,1,0,6400", "0,3,34,0,1,0,6400",
        "0,90,36,1,1,0,6600", "0,90,37,0,1,0,6700", "7432,7522,1355,0,6,1,10969",
    ],
    "accidents_consecutive": [
        "0,90,31,0,1,0,6100", "30,120,31,0,1,0,6100", "60,150,31,0,1,0,6100", "0,90,32,0,1,0,6200",
        "0,120,33,0,1,0,6300", "0,3,34,0,1,0,6400", "0,3,35,0,1,0,6500", "1,4,35,0,1,0,6500",
        "7432,7522,1355,0,6,1,10969",
    ],
}

OPERATORS = {
    "speed_fines": radar.speed_fines,
    "avg_speed_fines": zone.avg_speed_fines,
    "avg_speed_fines_full_zone": zone.avg_speed_fines_full_zone,
    "accidents": stops.accidents,
    "accidents_consecutive": stops.accidents_consecutive,
}


def golden_reports(spark):
    rows = [tuple(int(v) for v in line.split(",")) for line in GOLDEN_ROWS.split()]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def as_text(df):
    return Counter(",".join(str(v) for v in row) for row in df.collect())


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_golden_cases(spark, name):
    assert as_text(OPERATORS[name](golden_reports(spark))) == Counter(EXPECTED[name])


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_row_order_and_partitioning_do_not_matter(spark, name):
    shuffled = golden_reports(spark).repartition(5).orderBy("pos", "time_s").repartition(3)
    assert as_text(OPERATORS[name](shuffled)) == Counter(EXPECTED[name])


def test_exact_mean_fines_the_60_8_pass(spark):
    fines = as_text(zone.avg_speed_fines_exact_mean(golden_reports(spark)))
    assert "0,120,12,0,0,60.8" in fines
    truncated = as_text(zone.avg_speed_fines(golden_reports(spark)))
    assert not any(line.split(",")[2] == "12" for line in truncated)


def test_regular_stop_of_k_reports_gives_k_minus_3_rows(spark):
    for k in range(1, 9):
        rows = [(30 * i, 900 + k, 0, 0, 1, 0, 3, 7000) for i in range(k)]
        df = spark.createDataFrame(rows, REPORT_SCHEMA)
        assert stops.accidents(df).count() == max(0, k - 3)
        assert stops.accidents_consecutive(df).count() == max(0, k - 3)


def test_incidents_merge_the_windows_of_one_stop(spark):
    incidents = {row["vid"]: row for row in stops.accident_incidents(golden_reports(spark)).collect()}
    assert (incidents[31]["time1"], incidents[31]["time2"], incidents[31]["n_rows"]) == (0, 150, 3)
    assert (incidents[34]["time1"], incidents[34]["time2"], incidents[34]["n_rows"]) == (0, 3, 4)
    assert incidents[36]["xway"] == 1
