"""The command line writes the three reports from a raw text feed and from a typed table."""

import os

from roadwatch.__main__ import main
from roadwatch.session import scratch_path

from tests.test_golden import GOLDEN_ROWS, golden_reports


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_batch_command(spark, capsys):
    work = _local(scratch_path(spark, "cli"))
    os.makedirs(work)
    feed = os.path.join(work, "feed.csv")
    with open(feed, "w") as handle:
        handle.write("\r\n".join(GOLDEN_ROWS.split()) + "\r\n")
    main(["batch", feed, os.path.join(work, "out")])
    assert capsys.readouterr().out.split() == ["speedfines,2", "avgspeedfines,4", "accidents,10"]
    with open(feed, "a") as handle:
        handle.write("1,2\r3\r\n")
    main(["batch", feed, os.path.join(work, "tolerant"), "--tolerant", "--single-file"])
    assert capsys.readouterr().out.split() == ["speedfines,2", "avgspeedfines,4", "accidents,10", "rejected,1"]
    assert os.path.isfile(os.path.join(work, "tolerant", "accidents.csv"))
    rejected = spark.read.parquet(os.path.join(work, "tolerant", "quarantine")).collect()
    assert [(r["file_id"], r["line_no"], r["line"]) for r in rejected] == [("feed.csv", len(GOLDEN_ROWS.split()) + 1, "1,2\r3")]


def test_table_command(spark, capsys):
    work = _local(scratch_path(spark, "cli-table"))
    golden_reports(spark).write.parquet(os.path.join(work, "tables", "position_reports.parquet"))
    main(["table", os.path.join(work, "tables"), os.path.join(work, "out")])
    assert capsys.readouterr().out.split() == ["speedfines,2", "avgspeedfines,4", "accidents,10"]


def test_stream_command(spark, capsys):
    work = _local(scratch_path(spark, "cli-stream"))
    os.makedirs(os.path.join(work, "landing"))
    rows = GOLDEN_ROWS.split()
    with open(os.path.join(work, "landing", "feed.csv"), "w") as handle:
        handle.write("\r\n".join([*rows, "Time,VID"]))
    main(["stream", *(os.path.join(work, f) for f in ("landing", "work", "out")), "--finish"])
    assert sorted(capsys.readouterr().out.split()) == ["accidents,10", "avgspeedfines,4", "rejected,1", "speedfines,2"]
