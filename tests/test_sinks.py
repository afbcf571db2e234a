"""Report files and tables: exact bytes, replacement on rerun, round trips."""

import datetime as dt
import glob
import os
from collections import Counter

from pyspark.sql import functions as F

from roadwatch.plans import jobs
from roadwatch.schema import REPORT_SCHEMA
from roadwatch.session import scratch_path
from roadwatch.sinks import csv, tables
from roadwatch.operators import zone

from tests.test_golden import golden_reports


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _bytes_of_folder(folder):
    data = b""
    for name in sorted(glob.glob(os.path.join(_local(folder), "part-*"))):
        with open(name, "rb") as handle:
            data += handle.read()
    return data


def test_report_csv_bytes_and_replacement(spark):
    out = scratch_path(spark, "csv")
    fines = zone.avg_speed_fines(golden_reports(spark))
    csv.write_report_csv(fines, out)
    csv.write_report_csv(fines, out)
    data = _bytes_of_folder(out)
    assert b"0,180,11,0,1,61.0\r\n" in data
    lines = data.split(b"\r\n")
    assert lines[-1] == b"" and len(lines) - 1 == 4
    assert b"\n" not in data.replace(b"\r\n", b"")
    assert Counter(r["line"] for r in csv.read_report_lines(spark, out).collect()) == Counter(
        ["30,150,10,0,0,70.0", "0,180,11,0,1,61.0", "0,30,15,0,0,80.0", "0,30,17,0,0,80.0"]
    )


def test_csv_fields_nulls_and_quoting(spark):
    df = spark.createDataFrame([(1, None, "a,b", 2.5)], "a int, b int, c string, d double")
    assert [r["value"] for r in csv.csv_lines(df).collect()] == ['1,,"a,b",2.5']


def test_single_file_replaces_only_its_name(spark):
    folder = scratch_path(spark, "single")
    os.makedirs(_local(folder), exist_ok=True)
    with open(os.path.join(_local(folder), "keep.txt"), "w") as handle:
        handle.write("other file")
    reports = golden_reports(spark)
    csv.write_report_single_file(reports.where(F.col("vid") == 2).select("vid"), folder, "speedfines.csv")
    path = csv.write_report_single_file(reports.where(F.col("spd") > 90).select("time_s", "vid"), folder, "speedfines.csv")
    names = sorted(os.listdir(_local(folder)))
    assert names == ["keep.txt", "speedfines.csv"]
    with open(_local(path), "rb") as handle:
        assert handle.read() == b"0,2\r\n0,2\r\n"


def test_partitioned_store_round_trip_and_partition_replacement(spark):
    path = scratch_path(spark, "by-hour")
    rows = [(3600 * h + 5, 7, 50, x, None, 0, None, 10) for h in range(3) for x in range(2)] * 2
    rows.append((-1, 7, None, 0, 1, 1, 2, None))
    reports = spark.createDataFrame(rows, REPORT_SCHEMA)
    written = tables.write_partitioned_reports(reports, path)
    assert written.count() == 7 and written.agg(F.sum("n_rows")).first()[0] == len(rows)
    back = tables.read_partitioned_reports(spark, path)
    assert Counter(tuple(r) for r in back.collect()) == Counter(rows)
    # Rewriting one hour replaces that partition and keeps the others.
    tables.write_partitioned_reports(reports.where(F.col("time_s") == 5).limit(1), path)
    assert tables.read_partitioned_reports(spark, path).count() == len(rows) - 1


def test_merge_is_idempotent(spark):
    table = scratch_path(spark, "typed")
    lines = spark.createDataFrame(
        [(1, 10, 1, "1,2,3,4,5,6,7,8"), (2, 10, 2, "x"), (3, 11, 1, "9,2,3,4,5,6,7,8"), (4, 12, 1, "9,2,3,4,5,6,7,8")],
        "line_id long, file_id long, line_no int, line string",
    )
    files = spark.createDataFrame(
        [(10, dt.datetime(2026, 3, 2, 1)), (11, dt.datetime(2026, 3, 2, 2)), (12, dt.datetime(2026, 3, 3, 1))],
        "file_id long, arrived_at timestamp",
    )
    first = jobs.incremental_feed_upsert(lines, [files.where("file_id = 10")], table)
    assert first.count() == 1
    final = jobs.incremental_feed_upsert(lines, [files.where("file_id <= 11"), files, files], table)
    assert sorted((r["file_id"], r["line_no"]) for r in final.collect()) == [(10, 1), (11, 1), (12, 1)]


def test_reports_job_counts_what_it_wrote(spark):
    out = scratch_path(spark, "job")
    counts = {r["report"]: r["n_rows"] for r in jobs.telematics_reports_batch(golden_reports(spark), out).collect()}
    assert counts == {"speedfines": 2, "avgspeedfines": 4, "accidents": 10}
    again = {r["report"]: r["n_rows"] for r in jobs.telematics_reports_batch(golden_reports(spark), out).collect()}
    assert again == counts


def test_feed_job_fails_before_writing_on_an_invalid_line(spark):
    out = scratch_path(spark, "feed-job")
    lines = spark.createDataFrame([(1, 10, 1, "1,2,3,4,5,6,7,8"), (2, 10, 2, "bad")],
                                  "line_id long, file_id long, line_no int, line string")
    try:
        jobs.telematics_feed_batch(lines, out)
        raised = False
    except Exception as error:
        raised = "line_id=2" in str(error)
    assert raised
    assert not os.path.exists(os.path.join(_local(out), "speedfines.csv"))
    counts = {r["report"]: r["n_rows"] for r in jobs.telematics_feed_batch_quarantine(lines, out).collect()}
    assert counts == {"speedfines": 0, "avgspeedfines": 0, "accidents": 0, "rejected": 1}
