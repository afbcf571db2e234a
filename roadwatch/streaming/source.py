"""The feed as a stream: delivered files landing in a folder.

Delivered feed files land as Parquet files that hold their lines with the
delivery metadata (line_id, file_id, line_no, line, file_name, arrived_at).  A
Parquet file may hold many deliveries, each with all its lines.
Spark's file source picks new files up in order of their modification time;
``max_files_per_trigger`` bounds the size of one micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_STREAM_SCHEMA = (
    "line_id BIGINT, file_id BIGINT, line_no INT, line STRING, file_name STRING, arrived_at TIMESTAMP"
)


def feed_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """A streaming DataFrame of the lines of feed files landing in ``folder``."""
    return (
        spark.readStream.schema(FEED_STREAM_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )
