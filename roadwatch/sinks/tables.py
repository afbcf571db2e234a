"""Table outputs: the partitioned report store and the incremental typed feed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.time import floor_seconds
from roadwatch.schema import REPORT_FIELDS
from roadwatch.sinks import files


def write_partitioned_reports(reports: DataFrame, path: str) -> DataFrame:
    """Store reports as Parquet partitioned by ``xway`` and ``hour_start`` (epoch seconds of
    the UTC hour), replacing only the partitions this write touches.

    The ``rebalance`` hint lets adaptive execution split a hot partition (a busy
    highway hour) over several writers and merge small ones, instead of one task
    per partition value.  Returns xway, hour_start (timestamp) and n_rows for every
    partition written, read back from the stored table.
    """
    spark = reports.sparkSession
    staged = reports.select(*REPORT_FIELDS, floor_seconds(F.col("time_s"), 3600).alias("hour_start"))
    (
        staged.hint("rebalance", "xway", "hour_start")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("xway", "hour_start")
        .parquet(path)
    )
    touched = staged.select("xway", "hour_start").distinct()
    stored = spark.read.parquet(path).select(
        F.col("xway").cast("int").alias("xway"), F.col("hour_start").cast("bigint").alias("hour_start")
    )
    counts = stored.join(touched, ["xway", "hour_start"], "left_semi").groupBy("xway", "hour_start").count()
    return counts.select("xway", F.timestamp_seconds("hour_start").alias("hour_start"), F.col("count").alias("n_rows"))


def read_partitioned_reports(spark, path: str) -> DataFrame:
    """Read the partitioned store back as the eight report columns."""
    return spark.read.parquet(path).select(*[F.col(c).cast("int").alias(c) for c in REPORT_FIELDS])


TYPED_FEED_COLUMNS = ["file_id", "line_no", *REPORT_FIELDS]


def arrival_day(arrived_at: str = "arrived_at"):
    """Days since the epoch (UTC) of a file's arrival: the partition of the typed table."""
    return F.floor(F.unix_seconds(F.col(arrived_at)) / 86400).cast("int")


def merge_typed_lines(typed: DataFrame, path: str) -> int:
    """Merge typed feed lines (arrival_day, file_id, line_no and the eight fields) into the
    table at ``path``, stored as Parquet partitioned by ``arrival_day``.

    Keys (file_id, line_no) already stored stay as they are; new keys are
    appended, so loading the same file again changes nothing.  The stored keys are
    joined on their partition column too, so only the arrival days of the incoming
    files are read (dynamic partition pruning), not the whole table.  Returns the
    number of rows appended.
    """
    spark = typed.sparkSession
    incoming = typed.select("arrival_day", *TYPED_FEED_COLUMNS).dropDuplicates(["file_id", "line_no"])
    if files.exists(spark, path):
        stored = spark.read.parquet(path).select(
            F.col("arrival_day").cast("int").alias("arrival_day"), "file_id", "line_no"
        )
        incoming = incoming.join(stored, ["arrival_day", "file_id", "line_no"], "left_anti")
    incoming = incoming.persist()
    added = incoming.count()
    if added:
        incoming.write.mode("append").partitionBy("arrival_day").parquet(path)
    incoming.unpersist()
    return added
