"""Typed tables stored as Parquet, one folder or file per table.

Readers select only the columns a table defines, so later projections prune
the Parquet scan and filters reach it as pushed predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.schema import REPORT_FIELDS

FEED_FILE_COLUMNS = ["file_id", "file_name", "arrived_at", "n_lines", "n_bytes"]
FEED_LINE_COLUMNS = ["line_id", "file_id", "line_no", "line"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def position_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed position reports: time_s, vid, spd, xway, lane, dir, seg, pos."""
    return read_table(spark, data_dir, "position_reports").select(*REPORT_FIELDS)


def feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivered feed file: file_id, file_name, arrived_at, n_lines, n_bytes."""
    return read_table(spark, data_dir, "feed_files").select(*FEED_FILE_COLUMNS)


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines of the feed files: line_id, file_id, line_no, line."""
    return read_table(spark, data_dir, "feed_lines").select(*FEED_LINE_COLUMNS)
