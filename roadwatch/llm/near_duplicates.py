"""Group near-duplicate documents by the shingles of five words that they share.

Each distinct text gets a ProbMinHash signature of its shingles, weighted by how often they
occur: every shingle's arrivals follow a Poisson process whose rate is its weight, each arrival falls on
a random component, and a component keeps its earliest shingle.  The process stops once no
later arrival can win.  Two signatures agree in a component with the probability Jaccard
similarity of the texts.  A text that repeats shingles has a second signature in which all weigh the
same, so that its set of shingles alone also finds it copies.  Texts that agree in all components of a band are candidates:

* each bucket's most central text is compared with all others of the bucket, so that a large group
  of copies costs one comparison a copy;
* the texts that no such link joins with the center, however indirectly, are compared with all texts of the
  bucket, in blocks of bounded size, of which only the links that join them leave a task.

A link needs a Jaccard similarity of the whole texts' shingle sets of ``threshold`` or more.
Linked texts form a class, found by repeated joins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.text_arrays import mixed, shingles, slices

BANDS, ROWS = 32, 7
SIGNED = "id long, key_a long, key_b long, buckets array<long>"
BLOCK = 1000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def signatures(owner: np.ndarray, values: np.ndarray, weights: np.ndarray, n: int, size: int) -> np.ndarray:
    """The ProbMinHash signature, ``size`` components, of each of n owners' weighted values.

    An owner without values has a signature of zeros.
    """
    earliest = np.full(n * size, np.inf)
    winner = np.zeros(n * size, np.uint64)
    last = np.full(n, np.inf)
    active, time, step = np.arange(len(values)), np.zeros(len(values)), 0
    while len(active):
        many = int(max(1, min(64, 100_000 // len(active))))
        turns = np.arange(step + 1, step + many + 1, dtype=np.uint64) * _STEP
        draws = mixed(values[active][:, None] + turns[None, :])
        waits = -np.log(((draws >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)) / weights[active][:, None]
        times = time[:, None] + np.cumsum(waits, axis=1)
        cells = owner[active][:, None] * size + (mixed(draws) % np.uint64(size)).astype(np.int64)
        row, turn = np.nonzero(times < earliest[cells])
        order = np.argsort(-times[row, turn], kind="stable")
        row, turn = row[order], turn[order]
        earliest[cells[row, turn]] = times[row, turn]
        winner[cells[row, turn]] = values[active[row]]
        np.maximum.reduce(earliest.reshape(n, size), axis=1, out=last)
        step += many
        going = times[:, -1] < last[owner[active]]
        active, time = active[going], times[going, -1]
    return winner.reshape(n, size)


def _counted(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values of each owner and how often they occur."""
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    new = np.ones(len(values), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])
    at = np.flatnonzero(new)
    return owner[at], values[at], np.diff(np.append(at, len(values)))


def _buckets(owner: np.ndarray, values: np.ndarray, weights: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all texts with shingles, one text after the other, and how many each of the n texts has.

    Where no shingle occurs twice both signatures are the same, and one is enough.
    """
    repeats = np.bincount(owner[weights > 1], minlength=n) > 0
    some = repeats[owner]
    texts = np.concatenate([np.unique(owner), np.flatnonzero(repeats)])
    signed = np.concatenate(
        [
            signatures(owner, values, weights, n, BANDS * ROWS)[np.unique(owner)],
            signatures(np.cumsum(repeats)[owner[some]] - 1, values[some], np.ones(some.sum()), repeats.sum(), BANDS * ROWS),
        ]
    ).reshape(len(texts), BANDS, ROWS)
    buckets = np.arange(1, BANDS + 1, dtype=np.uint64)[None, :] * _STEP
    for k in range(ROWS):
        buckets = mixed(buckets + signed[:, :, k])
    return buckets[np.argsort(texts, kind="stable")].ravel(), np.bincount(texts, minlength=n) * BANDS


def _sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for texts in slices(batch.column("text"), 1 << 20):
            n = len(texts)
            owner, values = shingles(texts, 5)
            keys = []
            for base in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F):
                # A text's key sums its shingles, each mixed with its place.
                place = np.arange(len(owner)) - np.searchsorted(owner, owner)
                parts = mixed(values + (place.astype(np.uint64) + np.uint64(1)) * np.uint64(base))
                total = np.concatenate([[np.uint64(0)], np.cumsum(parts, dtype=np.uint64)])
                keys.append(np.diff(total[np.searchsorted(owner, np.arange(n + 1))]))
            filled = np.bincount(owner, minlength=n) > 0
            owner, values, weights = _counted(owner, values)
            buckets, filling = _buckets(owner, values, weights, n)
            where = np.flatnonzero(filled)
            offsets = np.concatenate([[0], np.cumsum(filling[where])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").slice(done, n).take(pa.array(where)),
                    *[pa.array(k[where].view(np.int64)) for k in keys],
                    pa.ListArray.from_arrays(offsets, buckets.view(np.int64)),
                ],
                ["id", "key_a", "key_b", "buckets"],
            )
            done += n


def _similar(batches: Iterable[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Of pairs (a, text_a, b, text_b), whether the texts' shingle sets are similar enough."""
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            some = batch.slice(first, 500)
            n = some.num_rows
            sets = []
            for name in ("text_a", "text_b"):
                done = 0
                for texts in slices(some.column(name)):
                    owner, values = shingles(texts, 5)
                    sets.append(_counted(owner + done, values)[:2])
                    done += len(texts)
            owner, values = (np.concatenate(x) for x in zip(*sets, strict=True))
            union = _counted(owner, values)
            union_size = np.bincount(union[0], minlength=n)
            shared = np.bincount(owner, minlength=n) - union_size
            yield pa.RecordBatch.from_arrays(
                [some.column("a"), some.column("b"), pa.array(shared >= threshold * union_size)], ["a", "b", "linked"]
            )


def _joined(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """The links between similar texts that join a block's texts of different roots: a spanning forest of them."""
    group = group.drop_duplicates("id").sort_values("own")
    ids = group["id"].to_numpy()
    sets = [
        (owner + 0, values)
        for texts in slices(pa.array(group["text"].tolist(), pa.string()), 1 << 40)
        for owner, values in [shingles(texts, 5)]
    ]
    owner, values, _ = _counted(*sets[0])
    number = np.unique(values, return_inverse=True)[1]
    starts = np.searchsorted(owner, np.arange(len(ids) + 1))
    size = np.diff(starts)
    root = group["root"].to_numpy(copy=True)
    links = []
    for i in range(1, len(ids)):
        if (root[:i] == root[i]).all():
            continue
        mark = np.zeros(number.max() + 1, bool)
        mark[number[starts[i] : starts[i + 1]]] = True
        shared = np.bincount(owner[: starts[i]][mark[number[: starts[i]]]], minlength=i)[:i]
        for j in np.flatnonzero(shared >= threshold * (size[:i] + size[i] - shared)):
            if root[i] != root[j]:
                root[root == root[i]] = root[j]
                links.append((ids[i], ids[j]))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def smallest_connected(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id is connected with: columns id and root.

    Turns links (a, b) into stars by joins alone: first each id's larger neighbours, then its smaller
    ones, are linked to the smallest of them, until nothing changes.  No
    neighbourhood is gathered in one place.
    """
    large, small = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = links.where("a <> b").select(large, small).distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        linked = edges.join(least, "a")
        edges = linked.select("a", F.col("m").alias("b")).union(linked.where("b <> m").select("b", "m")).distinct()
        edges = edges.checkpoint()
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        state = new


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The class of each document: doc_id, class_id (its smallest doc_id) and class_size.

    Letters A to Z count as lower case, and texts whose words are equal are copies.  A text of fewer than five
    words is one shingle.  Null texts and texts without words have nothing in
    common: each is a class of its own.  Repeated rows are returned each; rows that share a doc_id share a class.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    signed = rows.mapInArrow(_sign, SIGNED).checkpoint()

    # One of each group of equal texts stands for them all.
    distinct = signed.groupBy("key_a", "key_b").agg(F.min("id").alias("rep"), F.min_by("buckets", "id").alias("buckets"))
    members = distinct.select("rep", F.explode(F.array_distinct("buckets")).alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = (
        members.join(sizes, "bucket")
        .groupBy("rep")
        .agg(F.sum(F.log("n")).alias("weight"), F.collect_list("bucket").alias("buckets"))
        .select("rep", "weight", F.explode("buckets").alias("bucket"))
        .checkpoint()
    )
    centers = shared.groupBy("bucket").agg(F.max(F.struct("weight", -F.col("rep"))).alias("top"))
    starred = (
        shared.join(centers.select("bucket", (-F.col("top")["col2"]).alias("center")), "bucket")
        .where("rep <> center")
        .select(F.col("rep").alias("a"), F.col("center").alias("b"), "bucket")
    )
    pairs = starred.select("a", "b").distinct()
    involved = shared.select(F.col("rep").alias("id")).distinct()
    texts = rows.join(involved, "id", "left_semi").dropDuplicates(["id"]).checkpoint()
    text_a = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    text_b = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    compared = (
        pairs.join(text_a, "a")
        .join(text_b, "b")
        .select("a", "text_a", "b", "text_b")
        .mapInArrow(partial(_similar, threshold=threshold), "a long, b long, linked boolean")
        .checkpoint()
    )

    # Texts that other links already join with their bucket's center need no comparison with one another.
    stars = smallest_connected(compared.where("linked").select("a", "b"))
    placed = shared.select("bucket", F.col("rep").alias("id")).join(stars, "id", "left")
    placed = placed.select("bucket", "id", F.coalesce("root", "id").alias("root"))
    main = placed.join(centers.select("bucket", (-F.col("top")["col2"]).alias("id")), ["bucket", "id"])
    placed = placed.join(main.select("bucket", F.col("root").alias("main")), "bucket")
    placed = placed.select("bucket", "id", "root", (F.col("root") == F.col("main")).alias("joined")).checkpoint()
    blocks = placed.groupBy("bucket").agg(
        F.ceil(F.count_if("joined") / BLOCK).alias("n_joined"), F.ceil(F.count_if(~F.col("joined")) / BLOCK).alias("n_left")
    )
    # Blocks of joined texts have negative numbers and meet only blocks of texts left over.
    own = F.when(F.col("joined"), -1 - F.pmod(F.xxhash64("id"), "n_joined")).otherwise(F.pmod(F.xxhash64("id"), "n_left"))
    others = F.sequence(F.when(F.col("joined"), F.lit(0)).otherwise(-F.col("n_joined")), F.col("n_left") - 1)
    blocked = (
        placed.join(blocks.where("n_left > 0"), "bucket")
        .select("bucket", "id", "root", own.alias("own"), F.explode(others).alias("other"))
        .select("id", "root", "own", "bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .join(texts, "id")
    )

    def joined(block: pd.DataFrame) -> pd.DataFrame:
        return _joined(block, threshold)

    rest = blocked.groupBy("bucket", "low", "high").applyInPandas(joined, "a long, b long")

    roots = smallest_connected(stars.select(F.col("id").alias("a"), F.col("root").alias("b")).union(rest))
    classes = distinct.select("key_a", "key_b", "rep").join(roots.withColumnRenamed("id", "rep"), "rep", "left")
    classes = classes.select("key_a", "key_b", F.coalesce("root", "rep").alias("class_id"))
    placed = signed.select("id", "key_a", "key_b").join(classes, ["key_a", "key_b"])
    placed = placed.groupBy("id").agg(F.min("class_id").alias("class_id"))
    sizes = placed.groupBy("class_id").agg(F.count("*").alias("class_size"))
    placed = placed.join(sizes, "class_id")
    return rows.select("id").join(placed, "id", "left").select(
        F.col("id").alias("doc_id"),
        F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"),
    )
