"""Draw the documents that are most like a target, by importance resampling over hashed word runs.

Every run of words falls into one of a fixed number of buckets.  How much more often the target fills a bucket than the
documents do is the bucket's gain; a document's weight is the mean gain of its runs.  Adding Gumbel noise to the weights
and taking the largest sums draws documents without replacement, in proportion to their importance.

The largest sums are found without sorting all of them: a quantile sketch gives a bracket around the cutoff, exact counts
outside the bracket confirm or widen it, and only the rows inside it are put in order.

All counts are whole numbers and all noise comes from a document's id, so a draw can be repeated.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.scan import number_in_order
from roadwatch.session import scratch_path, shuffle_partitions

N_BUCKETS = 10_000
PART_BYTES = 1 << 20
#: Maps A-Z to lower case and every ASCII character but letters and digits to a space.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
WEIGHTS = "doc_id long, n_words long, n_features long, weight long"


def feature_buckets(text: bytes, max_words: int, n_buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The number of words and the buckets of all runs of 1 to ``max_words`` words, for one part of the text after another."""
    text = text.translate(FOLDED)
    first, tail = 0, []
    while first < len(text):
        last = text.find(b" ", first + PART_BYTES)
        last = len(text) if last < 0 else last
        words = text[first:last].split()
        runs = list(words)
        for n in range(2, max_words + 1):
            near = tail[max(0, len(tail) - n + 1) :] + words
            runs += [b" ".join(near[i : i + n]) for i in range(len(near) - n + 1)]
        yield len(words), np.fromiter(map(crc32, runs), np.uint32, len(runs)) % n_buckets
        tail = (tail + words)[-max_words:]
        first = last


def _count(batches: Iterable[pa.RecordBatch], max_words: int, n_buckets: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(n_buckets, np.int64)
    for batch in batches:
        for text in batch.column("text"):
            for _, buckets in feature_buckets(text.as_py(), max_words, n_buckets):
                counts += np.bincount(buckets, minlength=n_buckets)
    filled = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "n"])


def bucket_counts(texts: DataFrame, max_words: int = 1, n_buckets: int = N_BUCKETS) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    rows = texts.where("text is not null").select(F.col("text").cast("binary").alias("text"))
    counted = rows.mapInArrow(partial(_count, max_words=max_words, n_buckets=n_buckets), "bucket long, n long")
    counts = np.zeros(n_buckets, np.int64)
    # One row for each bucket.
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between each bucket's smoothed share of the target and of the corpus, rounded down."""
    of_corpus, of_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    ratios = [(t + 1.0) * of_corpus / ((s + 1.0) * of_target) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def _weigh(batches: Iterable[pa.RecordBatch], gains: np.ndarray, max_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            n_words = n_features = total = 0
            for words, buckets in feature_buckets(text.as_py() or b"", max_words, len(gains)):
                n_words += words
                n_features += len(buckets)
                total += int(gains[buckets].sum())
            rows.append((n_words, n_features, total // n_features if n_features else 0))
        columns = np.array(rows, np.int64).reshape(-1, 3).T
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])


def weigh_documents(docs: DataFrame, target: DataFrame, max_words: int = 1, n_buckets: int = N_BUCKETS) -> DataFrame:
    """Each document's n_words, n_features (its word runs) and weight, the mean gain of these runs rounded down.

    Null and empty texts have no words and the weight 0.
    """
    gains = bucket_gains(bucket_counts(docs, max_words, n_buckets), bucket_counts(target, max_words, n_buckets))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(partial(_weigh, gains=gains, max_words=max_words), WEIGHTS)


def gumbel_noise(seed: int) -> Column:
    """Thousandths of a standard Gumbel draw, rounded down, that depends on the seed and the doc_id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(uniform)))


def rank_largest(rows: DataFrame, eligible: Column, percent: int, accuracy: int = 10_000) -> DataFrame:
    """Add rank: 1, 2, ... for the ``percent`` of the eligible rows with the highest scores, null for all others.

    ``rows`` is a stored table with whole scores, a doc_id and a distinct row number.  Ties go to the smaller doc_id (null
    last), then to the smaller row number.
    """
    rows = rows.withColumn("_key", -F.col("score")).withColumn("_eligible", eligible)
    some = rows.where("_eligible")
    total = some.count()
    wanted = percent * total // 100
    unranked = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return rows.select("*", unranked).drop("_key", "_eligible")
    order = [F.col("_key"), F.col("doc_id").asc_nulls_last(), F.col("row")]
    parts = shuffle_partitions(rows.sparkSession)
    share, margin = wanted / total, 2 / accuracy
    while True:
        around = [max(share - margin, 0.0), min(share + margin, 1.0)]
        low, high = some.agg(F.percentile_approx("_key", around, accuracy)).first()[0]
        before, inside = some.agg(F.count_if(F.col("_key") < low), F.count_if(F.col("_key").between(low, high))).first()
        if before < wanted <= before + inside:
            break
        margin *= 4
    bracket = number_in_order(some.where(F.col("_key").between(low, high)).select("_key", "doc_id", "row"), order, "_key", parts)
    last = bracket.where(F.col("seq") == wanted - before).first()
    place = F.struct("_key", F.col("doc_id").isNull(), "doc_id", "row")
    cutoff = F.struct(*[F.lit(x).cast(t) for x, t in zip((last["_key"], last["doc_id"] is None, last["doc_id"], last["row"]), ("long", "boolean", "long", "long"), strict=True)])
    drawn = F.col("_eligible") & (place <= cutoff)
    ranked = number_in_order(rows.where(drawn), order, "_key", parts).withColumnRenamed("seq", "rank")
    return ranked.unionByName(rows.where(~drawn).select("*", unranked)).drop("_key", "_eligible")


def resample_documents(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024, max_words: int = 1
) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, those like ``target`` (a table with a text) first.

    Returns every row of ``docs``: doc_id, n_words, n_features, weight, score (the weight with noise) and rank, the order of
    the draw from 1, null for rows that aren't drawn.  Null texts are empty.  Rows that repeat a doc_id are
    documents of their own.  With an empty target, rare words weigh most.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "weights")
    weighed = weigh_documents(docs, target, max_words).withColumn("score", F.col("weight") + gumbel_noise(seed))
    weighed.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.schema(f"{WEIGHTS}, score long, row long").parquet(path)
    return rank_largest(stored, F.col("n_words") >= min_words, percent).drop("row")
