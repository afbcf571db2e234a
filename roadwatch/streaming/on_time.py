"""The reports of a feed that are not late, as a table that other streams read.

A valid line is late when its time is at least ``delay_s`` seconds behind the largest valid time of all files that
arrived before its own.  Spark's watermark moves only between micro-batches and drops a late row only when its window has
closed, so lateness is decided here, file by file, and the streams behind this table never see a late row.

Each micro-batch adds one folder of reports and a clock row: a report without a vehicle whose time is the largest one seen.
The next micro-batch starts from it, and it moves the watermark of every reader, whatever they filter.

The feed is read and typed once: a micro-batch first stores its judged lines, late ones too, for all steps that follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadwatch.functions.lines import with_typed_fields
from roadwatch.functions.scan import max_before
from roadwatch.schema import REPORT_FIELDS
from roadwatch.session import few_listing_tasks

#: Where a line stands in the feed; a feed of text files has names as file_id.
PLACE_COLUMNS = ["line_id", "file_id", "line_no", "file_name", "arrived_at"]
ON_TIME_SCHEMA = ", ".join(f"{name} INT" for name in REPORT_FIELDS)
#: Later than any real report; as a clock row it closes every window.
END_OF_FEED_S = 2**31 - 1


def judged(lines: DataFrame, *columns: str) -> DataFrame:
    """The ``columns`` of ``lines``, accepted and the typed fields; lines that have these already aren't typed again."""
    if "accepted" in lines.columns:
        return lines.select(*columns, "accepted", *REPORT_FIELDS)
    return with_typed_fields(lines.select(*dict.fromkeys([*columns, "line"])))


def on_time_reports(lines: DataFrame, seen_before: int | None, delay_s: int) -> DataFrame:
    """The valid reports of ``lines`` (file_id, arrived_at and line, or judged lines) that are not late.

    ``seen_before`` is the largest valid time of all files that arrived before these.
    """
    typed = judged(lines, "file_id", "arrived_at").where(F.col("accepted"))
    files = typed.groupBy("file_id", "arrived_at").agg(F.max("time_s").alias("file_max"))
    # One row for each file of a micro-batch, which the source bounds.
    files = max_before(files, ["arrived_at", "file_id"], "file_max", "in_batch", 1)
    seen = F.greatest("in_batch", F.lit(seen_before).cast("int")).cast("bigint")
    # Without the hint Spark may send the lines themselves through its driver, as their compressed files look small.
    marked = typed.join(F.broadcast(files.select("file_id", seen.alias("seen_max"))), "file_id")
    return marked.where(F.col("seen_max").isNull() | (F.col("time_s") > F.col("seen_max") - delay_s)).select(*REPORT_FIELDS)


def _clock(spark: SparkSession, time_s: int | None) -> DataFrame:
    return spark.createDataFrame([(time_s, *[None] * (len(REPORT_FIELDS) - 1))], ON_TIME_SCHEMA)


def write_on_time_reports(lines: DataFrame, table: str, delay_s: int) -> StreamingQuery:
    """Start the stream that keeps ``table`` and let it take in all files that are there."""
    if delay_s < 1:
        raise ValueError("the lateness allowance must be at least one second")
    table = table.rstrip("/")

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = None
        if batch_id:
            previous = spark.read.schema(ON_TIME_SCHEMA).parquet(f"{table}/reports/{batch_id - 1}")
            before = previous.agg(F.max("time_s")).first()[0]
        typed = judged(batch, *PLACE_COLUMNS, "line").withColumn("line", F.when(~F.col("accepted"), F.col("line")))
        typed.write.mode("overwrite").parquet(f"{table}/lines/{batch_id}")
        lines = spark.read.schema(typed.schema).parquet(f"{table}/lines/{batch_id}")
        # The largest time of all is never late.
        times = [t for t in (before, lines.agg(F.max("time_s")).first()[0]) if t is not None]
        reports = on_time_reports(lines, before, delay_s)
        reports.unionByName(_clock(spark, max(times, default=None))).write.mode("overwrite").parquet(f"{table}/reports/{batch_id}")

    with few_listing_tasks(lines.sparkSession):
        query = lines.writeStream.foreachBatch(add).option("checkpointLocation", f"{table}/checkpoint").trigger(availableNow=True).start()
        query.awaitTermination()
    return query


def judged_line_stream(spark: SparkSession, table: str, file_id: str = "BIGINT") -> DataFrame:
    """Every line that the table has taken in, as a stream: its place, accepted, the typed fields, and the text of an invalid line.

    ``file_id`` is that column's type in the feed.
    """
    schema = f"line_id BIGINT, file_id {file_id}, line_no INT, file_name STRING, arrived_at TIMESTAMP, line STRING, accepted BOOLEAN, {ON_TIME_SCHEMA}"
    return spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(f"{table.rstrip('/')}/lines")


def close_on_time_reports(spark: SparkSession, table: str) -> None:
    """Add the clock row that ends a complete feed."""
    _clock(spark, END_OF_FEED_S).write.mode("overwrite").parquet(f"{table.rstrip('/')}/reports/end")


def on_time_stream(spark: SparkSession, table: str, delay_s: int, watermark: bool = True) -> DataFrame:
    """The table as a stream, with event_time and a watermark ``delay_s`` behind the clock unless that is not wanted.

    A run takes all new folders in one micro-batch.  So its rows come from later files than any row before them, and none
    is behind the watermark.
    """
    rows = spark.readStream.schema(ON_TIME_SCHEMA).option("recursiveFileLookup", True).parquet(f"{table.rstrip('/')}/reports")
    if not watermark:
        return rows
    return rows.withColumn("event_time", F.timestamp_seconds("time_s")).withWatermark("event_time", f"{delay_s} seconds")
