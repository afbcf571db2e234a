"""Nearest vectors by inner product, found with a forest of sorted hash strings.

Each tree hashes every vector to a string of 64 bits, one for the side of each random hyperplane
it lies on, and keeps the strings sorted.  A query descends to its longest matching prefix in every tree,
then all trees ascend together, one bit at a time, until the ranges that share the prefix hold
``candidates`` vectors in all.  Exact inner products rank these.  Vectors get one more component that makes
their lengths equal, so that the smallest angle is the largest inner product.

Vectors lie in blocks of bounded size, each with its own forest; every block of queries meets every block of
vectors, and only the nearest of each meeting are kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

FOUND = "query_id long, vec_id long, score double"
QUERY_BATCH = 128


class PrefixForest:
    """Trees of sorted hash strings over the rows of a matrix."""

    def __init__(self, vectors: np.ndarray, trees: int, bits: int = 64, seed: int = 7):
        norms = np.einsum("ij,ij->i", vectors, vectors)
        longer = np.sqrt(np.maximum(norms.max() - norms, 0.0))
        whole = np.column_stack([vectors, longer]).astype(np.float32)
        self.center = whole.mean(axis=0)
        self.planes = np.random.default_rng(seed).standard_normal((trees, whole.shape[1], bits)).astype(np.float32)
        self.bits = bits
        codes = self._codes(whole)
        self.orders = np.argsort(codes, axis=1, kind="stable")
        self.codes = np.take_along_axis(codes, self.orders, axis=1)

    def _codes(self, whole: np.ndarray) -> np.ndarray:
        values = np.uint64(1) << np.arange(self.bits - 1, -1, -1, dtype=np.uint64)
        return np.stack([((whole - self.center) @ p > 0) @ values for p in self.planes])

    def candidates(self, queries: np.ndarray, wanted: int) -> list[np.ndarray]:
        """For each query, the rows that share the longest prefix for which the trees hold ``wanted`` rows in all."""
        codes = self._codes(np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32))
        low = np.zeros(codes.shape, np.int64)
        high = np.full(codes.shape, self.codes.shape[1])
        going = np.ones(len(queries), bool)
        for depth in range(1, self.bits + 1):
            rest = np.uint64((1 << (self.bits - depth)) - 1)
            at = np.flatnonzero(going)
            new_low = np.stack([np.searchsorted(c, q[at] & ~rest) for c, q in zip(self.codes, codes, strict=True)])
            new_high = np.stack([np.searchsorted(c, q[at] | rest, "right") for c, q in zip(self.codes, codes, strict=True)])
            enough = (new_high - new_low).sum(axis=0) >= wanted
            low[:, at[enough]], high[:, at[enough]] = new_low[:, enough], new_high[:, enough]
            going[at[~enough]] = False
            if not enough.any():
                break
        found = []
        mark = np.zeros(self.codes.shape[1], bool)
        for q in range(len(queries)):
            for order, a, b in zip(self.orders, low[:, q], high[:, q], strict=True):
                mark[order[a:b]] = True
            found.append(np.flatnonzero(mark))
            mark[found[-1]] = False
        return found


def _searched(index: pd.DataFrame, queries: pd.DataFrame, k: int, trees: int, candidates: int) -> pd.DataFrame:
    """The ``k`` nearest candidates of each query.  Queries go in batches, so that memory holds the candidates of one batch."""
    if index.empty or queries.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
    index = index.sort_values("vec_id", kind="stable").drop_duplicates("vec_id")
    queries = queries.drop_duplicates("vec_id")
    ids, vectors = index["vec_id"].to_numpy(), np.stack(index["vector"].to_list()).astype(float)
    query_ids, wanted = queries["vec_id"].to_numpy(), np.stack(queries["vector"].to_list()).astype(float)
    forest = PrefixForest(vectors, trees)
    longest = np.sqrt(np.einsum("ij,ij->i", vectors, vectors).max())
    asked, found, scored = [], [], []
    for start in range(0, len(wanted), QUERY_BATCH):
        batch = wanted[start : start + QUERY_BATCH]
        # One product of matrices costs less than picking out each query's candidates, but its last digits vary.
        products = batch @ vectors.T
        for query_id, vector, rough, rows in zip(query_ids[start:], batch, products, forest.candidates(batch, candidates), strict=False):
            rows = rows[ids[rows] != query_id]
            if len(rows) > k:
                near = rough[rows]
                doubt = 1e-11 * longest * np.sqrt(vector @ vector)
                rows = rows[~(near < np.partition(near, -k)[-k] - doubt)]
            scores = np.einsum("ij,j->i", vectors[rows], vector)
            best = np.lexsort((ids[rows], -scores))[:k]
            asked.append(np.full(len(best), query_id))
            found.append(ids[rows][best])
            scored.append(scores[best])
    return pd.DataFrame({"query_id": np.concatenate(asked), "vec_id": np.concatenate(found), "score": np.concatenate(scored)})


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    trees: int = 16,
    candidates: int = 40_000,
    index_rows: int = 50_000,
    query_rows: int = 20_000,
) -> DataFrame:
    """The ``k`` nearest other vectors found for each query: query_id, rank from 1, vec_id, score.

    ``vectors`` has vec_id and embedding, and ``is_query`` picks the queries among its rows.  The score is the inner
    product in double precision; ties go to the smaller vec_id.  Vectors that are null, zero or
    hold null or non-finite components take no part, and vectors of different lengths don't meet.  Rows that repeat a
    vec_id count once.  ``candidates`` bounds the rows that a query compares in each block of ``index_rows``
    vectors; a block that holds fewer is compared whole.
    """
    # Every block of queries gets its copy of the vectors: single precision stays as small as it is.
    single = vectors.schema["embedding"].dataType == ArrayType(FloatType(), True)
    vector = F.col("embedding").cast("array<float>" if single else "array<double>").alias("vector")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector, is_query.alias("is_query")).where(
        "vec_id is not null and not exists(vector, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
        " and exists(vector, x -> x <> 0)"
    )
    n, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    blocks, query_blocks = -(-n // index_rows) or 1, -(-n_queries // query_rows) or 1

    own, size = F.xxhash64("vec_id"), F.size("vector").alias("size")
    index = rows.select(
        "vec_id", "vector", size, F.pmod(own, F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"),
    )
    queries = rows.where("is_query").select(
        "vec_id", "vector", size, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        F.pmod(own, F.lit(query_blocks)).cast("int").alias("query_block"),
    )
    keys = ["block", "query_block", "size"]

    def searched(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        return _searched(block, asked, k, trees, candidates)

    found = index.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(searched, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
