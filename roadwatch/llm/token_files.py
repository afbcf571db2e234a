"""Tokenized documents as Parquet files that allow selective reads.

A token dataset is a folder with two tables.  ``tokens`` holds a row for each document in
ascending doc_id order, file by file: doc_id, part (the file's number), part_start (ids of
the documents before it in its file), n_tokens and tokens, a list of ids.  ``parts`` holds each
file's first position in the whole sequence of ids.  The ids are dictionary-encoded, the
other columns delta-encoded; row groups and pages are small and have indexes, so that a reader
of a doc_id range or of the metadata alone reads little else.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.llm.encoding import encoder

TOKENS = "doc_id long, part int, part_start long, n_tokens int, tokens array<int>"
SUMS = "doc_id long, part int, part_start long, n_tokens long, ids_crc32 long"


def _encode(batches: Iterable[pa.RecordBatch], tokenizer_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    part, start = TaskContext.get().partitionId(), 0
    end = np.array([end_id], "<u4").tobytes()
    for batch in batches:
        texts = batch.column("text")
        for first in range(0, len(texts), 500):
            some = texts.slice(first, 500)
            ids = [x + end for x in encoder(tokenizer_file).encode(some.to_pylist())]
            ends = np.cumsum([0, *[len(x) // 4 for x in ids]])
            tokens = pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(ids), "<i4"))
            n = np.diff(ends)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, 500),
                    pa.array(np.full(len(n), part, np.int32)),
                    pa.array(start + ends[:-1]),
                    pa.array(n.astype(np.int32)),
                    tokens,
                ],
                ["doc_id", "part", "part_start", "n_tokens", "tokens"],
            )
            start += int(ends[-1])


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, row_group_mb: int = 32) -> None:
    """Encode every whole text, end each document with ``end_id``, and write a token dataset to ``path``.

    Null and empty texts have the end id alone.  Repeated doc_ids keep a row each.
    An empty table gives an empty dataset.  ``path`` must not exist yet.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = ordered.mapInArrow(partial(_encode, tokenizer_file=tokenizer_file, end_id=end_id), TOKENS)
    (
        encoded.write.option("compression", "zstd")
        .option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.enable.dictionary", "false")
        .option("parquet.enable.dictionary#tokens.list.element", "true")
        .option("parquet.block.size", row_group_mb << 20)
        .option("parquet.page.size", 256 << 10)
        .parquet(f"{path}/tokens")
    )
    spark = docs.sparkSession
    sizes = spark.read.schema(TOKENS).parquet(f"{path}/tokens").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    # One row for each file.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token dataset: doc_id, start (ids of all documents before it), n_tokens, tokens."""
    rows = spark.read.schema(TOKENS).parquet(f"{path}/tokens")
    parts = spark.read.schema("part int, first long").parquet(f"{path}/parts")
    start = (F.col("first") + F.col("part_start")).alias("start")
    return rows.join(parts, "part").select("doc_id", start, F.col("n_tokens").cast("long").alias("n_tokens"), "tokens")


def _sum(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch.column("tokens")
        ids, ends = tokens.values.to_numpy().astype("<u4", copy=False), tokens.offsets.to_numpy()
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("part"),
                batch.column("part_start"),
                pa.array(np.diff(ends), pa.int64()),
                pa.array(sums, pa.int64()),
            ],
            ["doc_id", "part", "part_start", "n_tokens", "ids_crc32"],
        )


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Each document of a token dataset with its start, its size and the CRC-32 of its ids.

    The checksum covers the ids as little-endian unsigned 32-bit integers, read
    back from the files, so that a copy of the dataset can be verified.
    """
    parts = spark.read.schema("part int, first long").parquet(f"{path}/parts")
    sums = spark.read.schema(TOKENS).parquet(f"{path}/tokens").mapInArrow(_sum, SUMS)
    start = (F.col("first") + F.col("part_start")).alias("start")
    return sums.join(F.broadcast(parts), "part").select("doc_id", start, "n_tokens", "ids_crc32")
