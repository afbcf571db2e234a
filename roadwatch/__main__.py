"""Command line: the three reports from a raw feed, a typed table or a landing folder.

    python -m roadwatch batch INPUT OUTPUT [--tolerant] [--single-file]
        INPUT is a text feed (a file or a folder of files, one report per line);
        writes speedfines.csv, avgspeedfines.csv and accidents.csv into OUTPUT.
        Without --tolerant an invalid line fails the job before anything is
        written; with it, invalid lines go to OUTPUT/quarantine.

    python -m roadwatch table DATA_DIR OUTPUT [--single-file]
        The same reports from DATA_DIR/position_reports.parquet.

    python -m roadwatch stream LANDING WORK OUTPUT [--delay SECONDS] [--every SECONDS] [--finish]
        The reports kept up to date with text files that land in LANDING, one report
        per line; checkpoints and open windows under WORK, invalid lines with their
        file and line number in OUTPUT/rejected.  Takes in what is there and stops, or
        with --every goes on at that interval.  --finish then closes all open windows
        (the feed is complete).

Prints one ``report,n_rows`` line per output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roadwatch")
    sub = parser.add_subparsers(dest="command", required=True)
    batch = sub.add_parser("batch")
    batch.add_argument("input")
    batch.add_argument("output")
    batch.add_argument("--tolerant", action="store_true")
    batch.add_argument("--single-file", action="store_true")
    table = sub.add_parser("table")
    table.add_argument("data_dir")
    table.add_argument("output")
    table.add_argument("--single-file", action="store_true")
    stream = sub.add_parser("stream")
    stream.add_argument("landing")
    stream.add_argument("work")
    stream.add_argument("output")
    stream.add_argument("--delay", type=int, default=600)
    stream.add_argument("--every", type=float)
    stream.add_argument("--finish", action="store_true")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("roadwatch").getOrCreate()
    from roadwatch.plans import jobs
    from roadwatch.sources.feed_text import feed_text_stream, read_feed_text
    from roadwatch.sources.tables import position_reports
    from roadwatch.streaming import jobs as streams

    if args.command == "batch":
        lines = read_feed_text(spark, args.input)
        if args.tolerant:
            lines = lines.select(F.lit(None).cast("long").alias("line_id"), F.col("file_name").alias("file_id"), "line_no", "line")
            counts = jobs.telematics_feed_batch_quarantine(lines, args.output, args.single_file)
        else:
            counts = jobs.telematics_feed_batch(lines, args.output, args.single_file)
    elif args.command == "table":
        counts = jobs.telematics_reports_batch(position_reports(spark, args.data_dir), args.output, args.single_file)
    else:
        def update() -> None:
            streams.run_telematics_feed_stream(feed_text_stream(spark, args.landing), args.work, args.output, args.delay)

        if args.every:
            streams.keep_running(update, args.every)
        update()
        if args.finish:
            streams.finish_telematics_feed_stream(spark, args.work, args.output, args.delay)
        counts = streams.telematics_stream_counts(spark, args.output)
    for row in counts.collect():
        print(f"{row['report']},{row['n_rows']}")


if __name__ == "__main__":
    main()
