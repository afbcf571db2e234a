"""Helpers that read settings from the caller's Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Rows that one task sorts at most, on average.
ROWS_PER_SORT = 250_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    It must be set, to a folder that every executor can reach, such as one on HDFS or an object store.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/roadwatch/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def spread_for_sorting(rows: DataFrame, n_rows: int, keys: list[str]) -> DataFrame:
    """``rows`` spread by ``keys`` over more partitions if the session's number would leave large ones to sort."""
    partitions = -(-n_rows // ROWS_PER_SORT)
    return rows.repartition(partitions, *keys) if partitions > shuffle_partitions(rows.sparkSession) else rows


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Streams that run here look up the files of a micro-batch in a few tasks for each core, not in a task for each file."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)
