"""Rejected lines and missed reports on hand-made rows."""

from pyspark.sql import functions as F

from roadwatch.operators.feed import rejected_feed_lines
from roadwatch.operators.quality import missed_reports


def test_the_first_bad_field_of_a_line(spark):
    # Made-up lines, each with the field that fails first.
    lines = {
        "1,2,3,4,5,6,7,8": None, "+1,-2,03,4,5,6,7,8,x": None, "1,2,3,4,5,6,7,8,": None,
        "": (1, ""), "Time,VID": (1, "Time"), "1,2,61.0,4,5,6,7,8": (3, "61.0"), "1,2,3": (4, None),
        "1,2,3,4,5,6,7,": (8, ""), "1, 2,x,4,5,6,7,8": (2, " 2"), "1;2;3;4;5;6;7;8": (1, "1;2;3;4;5;6;7;8"),
        "2147483648,2,3,4,5,6,7,8": (1, "2147483648"), "1,2,3,4,5,6,7,8\t": (8, "8\t"), "1,2,3,4,5,6,7,8\r": (8, "8\r"), "1,2,3,4,5,6,+,8": (7, "+"),
    }
    rows = spark.createDataFrame([("f", i, text) for i, text in enumerate(lines)], "file_name string, line_no int, line string")
    found = {r["line_no"]: (r["bad_field"], r["value"]) for r in rejected_feed_lines(rows).collect()}
    assert found == {i: bad for i, bad in enumerate(lines.values()) if bad}


def test_looking_for_bad_fields_splits_a_line_once(spark):
    lines = spark.range(5).select(F.lit("f").alias("file_name"), F.col("id").cast("int").alias("line_no"), F.concat(F.col("id").cast("string"), F.lit(",2")).alias("line"))
    found = rejected_feed_lines(lines)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    assert {(r["bad_field"], r["value"]) for r in found.collect()} == {(3, None)}


def test_gaps_hold_missed_reports_up_to_five_minutes(spark):
    def report(time_s, vid=1, seg=5, spd=50):
        return (time_s, vid, spd, 0, 1, 0, seg, 100)

    rows = [report(t) for t in (0, 30, 30, 90, 149, 449, 750)] + [report(30, seg=None), report(3590, seg=6), report(3650, seg=None), report(3710)]
    rows += [report(t, vid=0) for t in (0, 300)]
    reports = spark.createDataFrame(rows, "time_s int, vid int, spd int, xway int, lane int, dir int, seg int, pos int")
    found = {(r["seg"], r["hour_start"].minute + r["hour_start"].hour * 60): (r["n_reports"], r["n_missed"]) for r in missed_reports(reports).collect()}
    assert found == {(5, 0): (6, 1 + 9), (6, 0): (1, 1), (5, 60): (1, 0)}
