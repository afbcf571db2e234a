"""Count how conversations share their beginnings, with a burst trie over their turns.

Every conversation is a sequence of turn ids.  All sequences start in one container at the root.  A container with too many
of them bursts: it becomes a head of the trie, and its sequences move on, by their next turn id, to containers below it.
The containers that remain are sorted and swept into nodes, each in one task, with memory for one path and the children of
the nodes on it.  Heads sum up what lies below them.

Equal conversations are one sequence with a count from the start, so copies never fill a container.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import md5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.session import scratch_path

#: A container bursts when it holds more sequences.
CAPACITY = 2_000
#: Containers grow with the table where there would be more trie heads than this, so that heads fit in any task.
MAX_HEADS = 50_000
ROOT = ""
BATCH = 10_000
NODE = (
    "node string, parent string, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long,"
    " n_leaves long, saved_bytes long"
)
#: What containers give to the heads above them, beside their own nodes.
SWEPT = f"kind string, {NODE}, last_bytes long"
PLACED = "head string, depth int, conv_id long, n_convs long, ids array<string>, sizes array<long>"


def conversation_sequences(turns: DataFrame) -> DataFrame:
    """The conversations of ``turns`` (conv_id, position, role, text) as stored sequences.

    Turns follow their position; equal positions are put in an order that depends on their content alone.  A row without a
    position adds no turn but makes sure that its conversation exists.  Null roles and texts are empty; rows without a
    conv_id are left out.  Columns: conv_id; node, the id of the trie node where the conversation ends; ids and sizes, the
    ids of its turns and the UTF-8 bytes of their texts.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        F.col("position").cast("long").alias("position"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("id"),
        F.octet_length(text).cast("long").alias("size"),
    )
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.when(F.col("position").isNotNull(), turn).alias("turn"))
    listed = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    sequences = listed.select(
        "conv_id",
        F.expr("aggregate(turns, '', (above, t) -> md5(concat(above, t.id)))").alias("node"),
        F.col("turns.id").alias("ids"),
        F.col("turns.size").alias("sizes"),
    )
    path = scratch_path(turns.sparkSession, "sequences")
    sequences.write.parquet(path)
    return turns.sparkSession.read.schema(sequences.schema).parquet(path)


def below(node: str, turn_id: str) -> str:
    """The id of the node that a turn leads to; it depends on all turns from the root."""
    return md5((node + turn_id).encode()).hexdigest()


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)


def _prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for batch in batches:
            for ids in batch.column("ids"):
                node = ROOT
                yield (node,)
                for turn_id in ids.as_py():
                    node = below(node, turn_id)
                    yield (node,)

    return _batches(rows(), ["node"], [pa.string()])


def _place(batches: Iterable[pa.RecordBatch], burst: set[str]) -> Iterator[pa.RecordBatch]:
    """Move every sequence down from head to head until its container is not a burst one, or it ends."""
    for batch in batches:
        heads, depths = [], []
        for ids in batch.column("ids"):
            node, depth, ids = ROOT, 0, ids.as_py()
            while node in burst and depth < len(ids):
                node, depth = below(node, ids[depth]), depth + 1
            heads.append(node)
            depths.append(depth)
        columns = [batch.column(c) for c in ("conv_id", "n_convs", "ids", "sizes")]
        yield pa.RecordBatch.from_arrays(
            [pa.array(heads, pa.string()), pa.array(depths, pa.int32()), *columns], ["head", "depth", "conv_id", "n_convs", "ids", "sizes"]
        )


class _Node:
    __slots__ = ("node", "depth", "size", "conv_id", "n_convs", "n_leaves", "saved", "children")

    def __init__(self, node: str, depth: int, size: int, conv_id: int):
        self.node, self.depth, self.size, self.conv_id = node, depth, size, conv_id
        self.n_convs = self.n_leaves = self.saved = 0
        self.children: list[tuple] = []

    def row(self) -> tuple:
        return self.depth, self.conv_id, self.n_convs, len(self.children), self.n_leaves, self.saved

    def close(self) -> Iterator[tuple]:
        """Finish the counts and give out the children, whose parent is now known in full."""
        self.n_leaves = self.n_leaves or 1
        self.saved += (self.n_convs - 1) * self.size
        for node, (depth, conv_id, *counts) in self.children:
            yield "node", node, self.node, depth, conv_id, self.conv_id, *counts, None

    def add(self, child: _Node) -> None:
        self.conv_id = min(self.conv_id, child.conv_id)
        self.n_convs += child.n_convs
        self.n_leaves += child.n_leaves
        self.saved += child.saved
        self.children.append((child.node, child.row()))


def _above(ids: list[str], sizes: list[int], depth: int) -> Iterator[tuple[str, str | None, int, int]]:
    """Id, parent, depth and last text's bytes of the first nodes of a path, from the root to ``depth``."""
    node, parent = ROOT, None
    for d in range(depth + 1):
        yield node, parent, d, sizes[d - 1] if d else 0
        if d < depth:
            node, parent = below(node, ids[d]), node


def _sweep(batches: Iterable[pa.RecordBatch], burst: set[str]) -> Iterator[pa.RecordBatch]:
    def finish(path: list[_Node], first: tuple[list[str], list[int]]) -> Iterator[tuple]:
        yield from close(path, 1)
        top = path.pop()
        yield from top.close()
        *heads, (_, parent, _, _) = _above(*first, top.depth)
        depth, conv_id, *counts = top.row()
        yield "top", top.node, parent, depth, conv_id, None, *counts, None
        for node, above, d, size in heads:
            yield "share", node, above, d, conv_id, None, top.n_convs, int(node == parent), top.n_leaves, top.saved, size

    def close(path: list[_Node], keep: int) -> Iterator[tuple]:
        while len(path) > keep:
            node = path.pop()
            yield from node.close()
            path[-1].add(node)

    def rows() -> Iterator[tuple]:
        path: list[_Node] = []
        ids, sizes = [], []
        for batch in batches:
            for head, depth, conv_id, n_convs, now, now_sizes in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if path and path[0].node != head:
                    yield from finish(path, (ids, sizes))
                if head in burst:
                    # The sequence ends at a trie head.
                    for node, above, d, size in _above(now, now_sizes, depth):
                        yield "share", node, above, d, conv_id, None, n_convs, 0, 0, 0, size
                    continue
                if path:
                    same = depth
                    while same < len(ids) and same < len(now) and ids[same] == now[same]:
                        same += 1
                    yield from close(path, same - depth + 1)
                else:
                    path.append(_Node(head, depth, now_sizes[depth - 1] if depth else 0, conv_id))
                for d in range(depth + len(path) - 1, len(now)):
                    path.append(_Node(below(path[-1].node, now[d]), d + 1, now_sizes[d], conv_id))
                path[-1].n_convs += n_convs
                path[-1].conv_id = min(path[-1].conv_id, conv_id)
                ids, sizes = now, now_sizes
        if path:
            yield from finish(path, (ids, sizes))

    types = [pa.string()] * 3 + [pa.int64()] * 8
    return _batches(rows(), [c.split()[0] for c in SWEPT.split(", ")], types)


def _finished_heads(shares: DataFrame) -> list[tuple]:
    """The trie heads with all that lies below them.  There are at most MAX_HEADS."""
    summed = shares.groupBy("node", "parent", "depth", "last_bytes").agg(
        *[F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]]
    )
    heads = {r["node"]: r.asDict() for r in summed.collect()}
    for head in sorted(heads.values(), key=lambda h: -h["depth"]):
        head["own"] = (head["n_convs"] - 1) * head["last_bytes"]
        head["saved_bytes"] += head["own"] + head.get("heads_saved", 0)
        above = heads.get(head["parent"])
        if above:
            above["n_children"] += 1
            above["heads_saved"] = above.get("heads_saved", 0) + head["own"] + head.get("heads_saved", 0)
    return [
        (
            h["node"], h["parent"], h["depth"], h["conv_id"], heads[h["parent"]]["conv_id"] if h["parent"] in heads else None,
            h["n_convs"], h["n_children"], h["n_leaves"], h["saved_bytes"],
        )
        for h in heads.values()
    ]


def prefix_trie(sequences: DataFrame, capacity: int = CAPACITY, max_heads: int = MAX_HEADS) -> DataFrame:
    """One row for each distinct beginning of the conversations that ``conversation_sequences`` stored.

    Columns: node and parent, ids of the beginning and of the one a turn shorter (null at the root, which has no turn);
    depth, its turns; conv_id, the smallest conversation that starts so, and parent_conv_id, the parent's; n_convs, how many
    do; n_children, the longer beginnings by one turn; n_leaves, the whole conversations below it, or itself, that
    nothing continues; saved_bytes, the bytes of texts that a cache of all beginnings from here on saves.  Without
    conversations there is no root either.
    """
    spark = sequences.sparkSession
    root = scratch_path(spark, "trie")
    distinct = sequences.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.any_value("ids").alias("ids"), F.any_value("sizes").alias("sizes")
    )
    distinct.select("conv_id", "n_convs", "ids", "sizes").write.parquet(f"{root}/distinct")
    distinct = spark.read.schema("conv_id long, n_convs long, ids array<string>, sizes array<long>").parquet(f"{root}/distinct")
    n_prefixes = distinct.agg(F.sum(F.size("ids") + 1)).first()[0] or 0
    limit = max(capacity, 1, n_prefixes // max_heads)
    counts = distinct.select("ids").mapInArrow(_prefixes, "node string").groupBy("node").count()
    # Their counts add up to n_prefixes at most, so there are at most max_heads.
    burst = {r["node"] for r in counts.where(F.col("count") > limit).select("node").collect()}
    placed = distinct.mapInArrow(partial(_place, burst=burst), PLACED)
    containers = placed.repartition("head").sortWithinPartitions("head", "ids")
    containers.mapInArrow(partial(_sweep, burst=burst), SWEPT).write.parquet(f"{root}/swept")
    swept = spark.read.schema(SWEPT).parquet(f"{root}/swept")
    names = [c.split()[0] for c in NODE.split(", ")]
    heads = spark.createDataFrame(_finished_heads(swept.where("kind = 'share'")), NODE)
    parents = F.broadcast(heads.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")))
    tops = swept.where("kind = 'top'").drop("parent_conv_id").join(parents, "parent", "left")
    return swept.where("kind = 'node'").select(names).unionByName(tops.select(names)).unionByName(heads)
