"""Streaming jobs over a feed whose files land in a folder.

* ``run_feed_reports``: the windowed reports, on Spark's state store, with lateness decided per delivered file.
* ``run_speed_fines_stream``, ``run_quarantine_stream`` and ``run_ingest_stream``: reports without windows.
* ``run_latest_positions_stream``: a table with the latest report of every vehicle.
* ``run_telematics_feed_stream``: the whole job, with three CSV reports and a quarantine.

Each job takes ``lines``, the feed as a stream (``feed_line_stream`` or ``feed_text_stream``), takes in all files that are
there and ends.  Run again with the same folders, it goes on where it stopped; ``keep_running`` does so at an interval.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadwatch.functions.lines import with_typed_fields
from roadwatch.operators.radar import speed_fines
from roadwatch.schema import REPORT_FIELDS, SPEED_LIMIT_MPH
from roadwatch.session import few_listing_tasks
from roadwatch.sinks import files
from roadwatch.sinks.csv import CRLF, csv_lines
from roadwatch.sources.feed_text import without_carriage_return
from roadwatch.streaming import windows
from roadwatch.streaming.on_time import close_on_time_reports, judged, judged_line_stream, on_time_stream, write_on_time_reports

DEFAULT_DELAY_S = 600
REJECTED_COLUMNS = ["line_id", "file_id", "line_no", "line", "file_name"]
SPEED_FINE_SCHEMA = "time_s INT, vid INT, xway INT, seg INT, dir INT, spd INT"

REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "accidents": windows.accidents,
    "avgspeedfines": windows.avg_speed_fines,
    "avgspeedfines_full_zone": windows.avg_speed_fines_full_zone,
    "segment_minute_traffic": windows.segment_minute_traffic,
    "report_runs": windows.report_runs,
}
#: Reports that are made from the output of another one.
BUILT_ON = {"accident_incidents": "accidents", "accidents_consecutive": "report_runs"}


def _append(df: DataFrame, path: str, checkpoint: str, csv: bool = False) -> StreamingQuery:
    """Start a stream that appends all rows that are there to ``path``; Spark's file sink adds each of them once."""
    writer = csv_lines(df).writeStream.format("text").option("lineSep", CRLF) if csv else df.writeStream.format("parquet")
    writer = writer.option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    return writer.trigger(availableNow=True).start()


def _append_all(df: DataFrame, path: str, checkpoint: str, csv: bool = False) -> None:
    """Append all rows that are there to ``path``."""
    with few_listing_tasks(df.sparkSession):
        _append(df, path, checkpoint, csv).awaitTermination()


def _update(spark: SparkSession, work: str, out: str, reports: list[str], delay_s: int, csv: bool) -> None:
    """Bring the windowed reports up to date with the on-time table."""
    table = f"{work}/on_time"
    if not files.exists(spark, f"{table}/reports"):
        return
    steps = sorted({BUILT_ON[name] for name in reports if name in BUILT_ON})
    direct = [(name, f"{work}/steps/{name}", False) for name in steps]
    direct += [(name, f"{out}/{name}", csv) for name in reports if name not in BUILT_ON]
    running = [
        _append(REPORTS[name](on_time_stream(spark, table, delay_s)), path, f"{work}/checkpoints/{path.split('/')[-2]}-{name}", as_csv)
        for name, path, as_csv in direct
    ]
    for query in running:
        query.awaitTermination()
    running = []
    for name in reports:
        if name == "accident_incidents":
            rows = spark.readStream.schema(windows.ACCIDENT_SCHEMA).parquet(f"{work}/steps/accidents")
            clock = on_time_stream(spark, table, delay_s, watermark=False)
            built = windows.accident_incidents(rows, clock, delay_s)
        elif name == "accidents_consecutive":
            built = windows.accidents_consecutive(spark.readStream.schema(windows.REPORT_RUNS_SCHEMA).parquet(f"{work}/steps/report_runs"))
        else:
            continue
        running.append(_append(built, f"{out}/{name}", f"{work}/checkpoints/{name}", csv))
    for query in running:
        query.awaitTermination()


def run_feed_reports(lines: DataFrame, work_dir: str, output_dir: str, reports: list[str],
                     delay_s: int = DEFAULT_DELAY_S, csv: bool = False) -> None:
    """Bring ``reports`` (of ``REPORTS`` and ``BUILT_ON``) up to date with the feed.

    Lines ``delay_s`` seconds or more behind an earlier file are ignored.  Rows are appended under
    ``output_dir/<report>`` once no later line can change them; checkpoints and on-time reports live in ``work_dir``.
    """
    work = work_dir.rstrip("/")
    write_on_time_reports(lines, f"{work}/on_time", delay_s)
    with few_listing_tasks(lines.sparkSession):
        _update(lines.sparkSession, work, output_dir.rstrip("/"), reports, delay_s, csv)


def finish_feed_reports(spark: SparkSession, work_dir: str, output_dir: str, reports: list[str],
                        delay_s: int = DEFAULT_DELAY_S, csv: bool = False) -> None:
    """Close all open windows of a complete feed and append their rows."""
    work = work_dir.rstrip("/")
    close_on_time_reports(spark, f"{work}/on_time")
    with few_listing_tasks(spark):
        _update(spark, work, output_dir.rstrip("/"), reports, delay_s, csv)


def taken_in(lines: DataFrame, work_dir: str) -> DataFrame:
    """The lines that ``run_feed_reports`` has taken in from ``lines``, judged and typed, as a stream for other reports."""
    return judged_line_stream(lines.sparkSession, f"{work_dir.rstrip('/')}/on_time", lines.schema["file_id"].dataType.simpleString())


def run_speed_fines_stream(lines: DataFrame, output: str, checkpoint: str, limit: int = SPEED_LIMIT_MPH, csv: bool = True) -> None:
    """Append the speed fines of every valid line.  Event time plays no part, so no line is late."""
    typed = judged(lines)
    _append_all(speed_fines(typed.where(F.col("accepted")), limit), output, checkpoint, csv)


def run_quarantine_stream(lines: DataFrame, output: str, checkpoint: str) -> None:
    """Append the invalid lines with their place (line_id, file_id, line_no, line, file_name), as Parquet."""
    rejected = judged(lines, *REJECTED_COLUMNS).where(~F.col("accepted"))
    _append_all(rejected.select(REJECTED_COLUMNS), output, checkpoint)


def run_ingest_stream(lines: DataFrame, output: str, checkpoint: str) -> None:
    """Append every valid line, typed (line_id, file_id, line_no and the eight fields), as Parquet.

    No line is late, and repeated lines stay.
    """
    typed = with_typed_fields(lines.select("line_id", "file_id", "line_no", "line")).where(F.col("accepted"))
    _append_all(typed.select("line_id", "file_id", "line_no", *REPORT_FIELDS), output, checkpoint)


LATEST_ORDER = ["time_s", "line_id", "spd", "xway", "lane", "dir", "seg", "pos"]


def run_latest_positions_stream(lines: DataFrame, table: str, checkpoint: str) -> None:
    """Keep the latest valid report of every vehicle (greatest time_s, then line_id) as a table.

    Spark's state store holds the report of each vehicle.  A micro-batch writes the whole table, in turn into one of
    two folders, so that one of them is always complete.
    """
    typed = with_typed_fields(lines.select("line_id", "line")).where(F.col("accepted"))
    latest = typed.groupBy("vid").agg(F.max(F.struct(*LATEST_ORDER)).alias("r")).select("vid", "r.*")

    def write(rows: DataFrame, batch_id: int) -> None:
        rows.withColumn("version", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{table.rstrip('/')}/{batch_id % 2}")

    writer = latest.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def latest_positions(spark: SparkSession, table: str) -> DataFrame:
    """The current per-vehicle table: vid, time_s, spd, xway, lane, dir, seg, pos, line_id."""
    versions = spark.read.option("recursiveFileLookup", True).parquet(table)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == newest).select("vid", "time_s", "spd", "xway", "lane", "dir", "seg", "pos", "line_id")


TELEMATICS_REPORTS = ["avgspeedfines", "accidents"]


def run_telematics_feed_stream(lines: DataFrame, work_dir: str, output_dir: str, delay_s: int = DEFAULT_DELAY_S) -> None:
    """Bring the whole job up to date with the feed, each output with its own checkpoint under ``work_dir``:

    * ``speedfines``: the speed fines of every valid line;
    * ``avgspeedfines`` and ``accidents``: the windowed reports, without lines that are late by ``delay_s`` seconds;
    * ``rejected``: the invalid lines with their place, as Parquet.

    The three reports are CSV with CRLF line ends and no header.
    """
    work, out = work_dir.rstrip("/"), output_dir.rstrip("/")
    run_feed_reports(lines, work, out, TELEMATICS_REPORTS, delay_s, csv=True)
    # The outputs of a feed without files are made too.
    typed = taken_in(lines, work) if files.exists(lines.sparkSession, f"{work}/on_time/lines") else lines
    run_speed_fines_stream(typed, f"{out}/speedfines", f"{work}/checkpoints/speedfines")
    run_quarantine_stream(typed, f"{out}/rejected", f"{work}/checkpoints/rejected")


def finish_telematics_feed_stream(spark: SparkSession, work_dir: str, output_dir: str, delay_s: int = DEFAULT_DELAY_S) -> None:
    """Close the windowed reports of a complete feed."""
    finish_feed_reports(spark, work_dir, output_dir, TELEMATICS_REPORTS, delay_s, csv=True)


def keep_running(update: Callable[[], None], interval_s: float) -> None:
    """Call ``update`` again and again, ``interval_s`` seconds apart at least, until it fails or the process ends."""
    while True:
        started = time.monotonic()
        update()
        time.sleep(max(0.0, started + interval_s - time.monotonic()))


def telematics_stream_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """All rows of the job's outputs as text: report (the output), file_name and line_no of a rejected line, and line."""
    out = output_dir.rstrip("/")
    place = [F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("int").alias("line_no")]
    rows = spark.read.parquet(f"{out}/rejected")
    rows = rows.select(F.lit("rejected").alias("report"), "file_name", F.col("line_no").cast("int"), without_carriage_return("line").alias("line"))
    for name in ("speedfines", *TELEMATICS_REPORTS):
        written = spark.read.option("lineSep", CRLF).text(f"{out}/{name}")
        rows = rows.unionByName(written.select(F.lit(name).alias("report"), *place, F.col("value").alias("line")))
    return rows


def telematics_stream_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """(report, n_rows) for each output of the job; 0 for an empty one."""
    names = spark.createDataFrame([(n,) for n in ("speedfines", *TELEMATICS_REPORTS, "rejected")], "report string")
    lines = telematics_stream_lines(spark, output_dir)
    return names.join(lines, "report", "left").groupBy("report").agg(F.count("line").alias("n_rows"))
