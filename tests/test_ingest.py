"""Line typing: which raw feed lines are accepted, and how a strict ingest fails."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from roadwatch.functions.lines import with_typed_fields
from roadwatch.operators.feed import ingest_position_reports

# Accepted lines and their typed values.
ACCEPTED = {
    "1,2,3,4,5,6,7,8": (1, 2, 3, 4, 5, 6, 7, 8),
    "1,2,3,4,5,6,7,8,9": (1, 2, 3, 4, 5, 6, 7, 8),
    "1,2,3,4,5,6,7,8,": (1, 2, 3, 4, 5, 6, 7, 8),
    "+1,-2,03,4,5,6,7,8": (1, -2, 3, 4, 5, 6, 7, 8),
    "1,2,3,4,5,6,7,8\r": (1, 2, 3, 4, 5, 6, 7, 8),
    "1,2,3,4,5,6,7,8,extra words; x\r": (1, 2, 3, 4, 5, 6, 7, 8),
    "-2147483648,2147483647,0,0,0,0,0,0": (-2147483648, 2147483647, 0, 0, 0, 0, 0, 0),
    "0000000000001,2,3,4,5,6,7,8": (1, 2, 3, 4, 5, 6, 7, 8),
}

REJECTED = [
    "",
    "\r",
    "Time,VID,Spd,XWay,Lane,Dir,Seg,Pos",
    "1,2,3",
    "1, 2,3,4,5,6,7,8",
    " 1,2,3,4,5,6,7,8",
    "1,2,3,4,5,6,7,8 ",
    "1,2,3,4,5,6,7,8\t",
    "1,,3,4,5,6,7,8",
    "1,2,3.0,4,5,6,7,8",
    "1,2,61.0,4,5,6,7,8",
    "2147483648,2,3,4,5,6,7,8",
    "1,2,3,4,x,6,7,8",
    "1;2;3;4;5;6;7;8",
    "1,2,NA,4,5,6,7,8",
    "1,2,null,4,5,6,7,8",
    "1,2,3,4,5,6,7,8\r\r",
    "++1,2,3,4,5,6,7,8",
    "1,2,3,4,5,6,7,٣",
    # Made-up collector log text, as junk lines look in a feed.
    "2026-03-02 04:11:09 collector 7: buffer flushed, 118 records, retry=0 " * 200,
]


def _judged(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id long, line string")
    return {row["line_id"]: row for row in with_typed_fields(df).collect()}


def test_accepted_lines_are_typed(spark):
    lines = list(ACCEPTED)
    judged = _judged(spark, lines)
    for i, line in enumerate(lines):
        row = judged[i]
        assert row["accepted"], line
        values = (row["time_s"], row["vid"], row["spd"], row["xway"], row["lane"], row["dir"], row["seg"], row["pos"])
        assert values == ACCEPTED[line], line


def test_rejected_lines_have_no_values(spark):
    judged = _judged(spark, REJECTED)
    for i, line in enumerate(REJECTED):
        row = judged[i]
        assert row["accepted"] is False, repr(line[:40])
        assert row["time_s"] is None and row["pos"] is None


def test_strict_ingest_fails_naming_the_line(spark):
    lines = spark.createDataFrame(
        [(1, 10, 1, "1,2,3,4,5,6,7,8"), (2, 10, 2, "1,2,3.0,4,5,6,7,8")],
        "line_id long, file_id long, line_no int, line string",
    )
    with pytest.raises(PySparkException, match="line_id=2"):
        ingest_position_reports(lines).collect()
    with pytest.raises(PySparkException, match="line_id=2"):
        ingest_position_reports(lines).count()


def test_strict_ingest_types_a_clean_feed(spark):
    lines = spark.createDataFrame([(1, 10, 1, "5,6,7,8,9,10,11,12\r")], "line_id long, file_id long, line_no int, line string")
    assert [tuple(r) for r in ingest_position_reports(lines).collect()] == [(5, 6, 7, 8, 9, 10, 11, 12)]


def test_judging_keeps_every_line(spark):
    lines = list(ACCEPTED) + REJECTED
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id long, line string")
    judged = with_typed_fields(df)
    assert judged.count() == len(lines)
    assert judged.where(F.col("accepted")).count() == len(ACCEPTED)


def test_filters_do_not_make_spark_judge_a_line_twice(spark):
    df = spark.range(5).select(F.concat(F.col("id").cast("string"), F.lit(",2,99,4,5,6,7,8")).alias("line"))
    fast = with_typed_fields(df).where("accepted").where("spd > 90 and time_s > 1").select("time_s", "spd")
    assert fast._jdf.queryExecution().executedPlan().toString().count("RLIKE") == 1
    assert sorted(row["time_s"] for row in fast.collect()) == [2, 3, 4]
