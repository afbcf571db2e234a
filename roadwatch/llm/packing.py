"""Pack tokenized documents into training sequences with hardly any padding.

A document longer than a sequence first fills whole sequences of its own.  What remains of
each document has a length below the sequence's.  For a block of documents, non-negative least
squares finds how often each combination of two or three such lengths that fills a sequence
exactly should be used, so that the uses of each length match its histogram.  The rounded plan
is carried out as far as the documents reach; what it leaves is laid end to end and cut
at the sequences' ends.  The last sequences of a block have powers of two as lengths, which need no
padding.  Blocks are packed where they are read, so nothing is shuffled.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Generator, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.encoding import encoder

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids array<int>"
SUMS = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
#: A block ends at the first of these bounds.
BLOCK_TOKENS, BLOCK_DOCS = 8_000_000, 20_000


def combinations(lengths: np.ndarray, counts: np.ndarray, window: int, common: int = 24) -> np.ndarray:
    """Rows (a, b, c) of held lengths with a + b + c = window, a <= b <= c; a is 0 in pairs.

    All pairs are listed, and the triples with at least one of the ``common`` most frequent lengths.
    """
    held = np.zeros(window + 1, bool)
    held[lengths] = True
    pairs = lengths[held[window - lengths] & (2 * lengths <= window)]
    rows = [np.stack([np.zeros_like(pairs), pairs, window - pairs], 1)]
    for a in lengths[np.argsort(-counts, kind="stable")[:common]]:
        rest = window - a
        b = lengths[lengths < rest]
        b = b[held[rest - b] & (2 * b <= rest)]
        rows.append(np.sort(np.stack([np.full_like(b, a), b, rest - b], 1), axis=1))
    return np.unique(np.concatenate(rows), axis=0)


def repeat_counts(combos: np.ndarray, histogram: np.ndarray, steps: int = 60) -> np.ndarray:
    """Non-negative least squares: repeats x that bring the combinations' uses of each length near the histogram.

    Accelerated projected gradient; a column's squared norm times the most columns that
    share a length bounds the step.
    """
    if not len(combos):
        return np.zeros(0)
    uses = (combos > 0).astype(float)

    def used(x: np.ndarray) -> np.ndarray:
        return np.bincount(combos.ravel(), (uses * x[:, None]).ravel(), minlength=len(histogram))

    bound = (uses * used(np.ones(len(combos)))[combos]).sum(1).max()
    x = y = np.zeros(len(combos))
    t = 1.0
    for _ in range(steps):
        slope = (uses * (used(y) - histogram)[combos]).sum(1)
        new = np.maximum(0, y - slope / bound)
        t_new = (1 + (1 + 4 * t * t) ** 0.5) / 2
        y, x, t = new + (t - 1) / t_new * (new - x), new, t_new
    return x


def plan(lengths: list[int], window: int) -> list[list[tuple[int, int, int]]]:
    """Sequences for documents of these lengths, each a list of (document, start, length)."""
    sequences, rest = [], []
    waiting: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for i, n in enumerate(lengths):
        whole = n - n % window
        sequences += [[(i, at, window)] for at in range(0, whole, window)]
        if n > whole:
            waiting[n - whole].append((i, whole))
    histogram = np.bincount([n for n, x in waiting.items() for _ in x], minlength=window + 1)
    held = np.flatnonzero(histogram)
    combos = combinations(held, histogram[held], window)
    repeats = repeat_counts(combos, histogram.astype(float))
    for k in np.argsort(-repeats, kind="stable"):
        if repeats[k] < 0.25:
            break
        sizes = [int(n) for n in combos[k] if n]
        for _ in range(max(1, round(float(repeats[k])))):
            if any(len(waiting[n]) < sizes.count(n) for n in sizes):
                break
            sequences.append([(*waiting[n].pop(), n) for n in sizes])
    rest = sorted((i, at, n) for n, x in waiting.items() for i, at in x)
    left = sum(n for _, _, n in rest)
    room, current = 0, []
    for i, at, n in rest:
        while n:
            if not room:
                room = window if left >= window else 1 << (left.bit_length() - 1)
                sequences.append(current := [])
            take = min(n, room)
            current.append((i, at, take))
            at, n, room, left = at + take, n - take, room - take, left - take
    return sequences


def _pack_block(doc_ids: list[int], ids: list[bytes], window: int, first: int) -> Generator[pa.RecordBatch, None, int]:
    """The pieces of a block, some sequences at a time; returns the number after its last sequence."""
    names = [x.split()[0] for x in PIECES.split(", ")]
    sequences = plan([len(x) // 4 for x in ids], window)
    for some in range(0, len(sequences), 500):
        columns: list[list[int]] = [[] for _ in range(6)]
        parts = []
        for k, sequence in enumerate(sequences[some : some + 500], first + some):
            offset = 0
            for i, at, n in sequence:
                parts.append(memoryview(ids[i])[4 * at : 4 * (at + n)])
                for column, value in zip(columns, (doc_ids[i], at, n, len(ids[i]) // 4, k, offset), strict=True):
                    column.append(value)
                offset += n
        ends = np.cumsum([0, *columns[2]]).astype(np.int32)
        tokens = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(parts), "<i4"))
        yield pa.RecordBatch.from_arrays([*[pa.array(c, pa.int64()) for c in columns], tokens], names)
    return first + len(sequences)


def _pack(batches: Iterable[pa.RecordBatch], tokenizer_file: str, end_id: int, window: int) -> Iterator[pa.RecordBatch]:
    end = np.array([end_id], "<u4").tobytes()
    first = TaskContext.get().partitionId() << 40
    doc_ids: list[int] = []
    ids: list[bytes] = []
    size = 0
    for batch in batches:
        keys = batch.column("doc_id").to_pylist()
        for first_row in range(0, len(keys), 500):
            texts = batch.column("text").slice(first_row, 500).to_pylist()
            for doc_id, encoded in zip(keys[first_row : first_row + 500], encoder(tokenizer_file).encode(texts), strict=True):
                doc_ids.append(doc_id)
                ids.append(encoded + end)
                size += len(encoded) // 4 + 1
                if size >= BLOCK_TOKENS or len(ids) >= BLOCK_DOCS:
                    first = yield from _pack_block(doc_ids, ids, window, first)
                    doc_ids, ids, size = [], [], 0
    if ids:
        yield from _pack_block(doc_ids, ids, window, first)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, window: int = 4096) -> DataFrame:
    """The pieces of all documents, each with its place in a sequence of at most ``window`` tokens.

    Columns: doc_id; start, the document's tokens before the piece; length; doc_tokens with the end id;
    sequence_id; offset in the sequence, without gaps from 0; ids, the piece's tokens.  Every token lies in exactly one piece.  A sequence is
    full or has a power of two as its length.  Null and empty texts have the end id alone, repeated
    rows are packed each, and an empty table has no pieces.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(partial(_pack, tokenizer_file=tokenizer_file, end_id=end_id, window=window), PIECES)


def _sum(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in SUMS.split(", ")]
    for batch in batches:
        tokens = batch.column("ids")
        ids, ends = tokens.values.to_numpy().astype("<u4", copy=False), tokens.offsets.to_numpy()
        sums = pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.int64())
        yield pa.RecordBatch.from_arrays([sums if name == "ids_crc32" else batch.column(name) for name in names], names)


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with ids_crc32, of their ids as little-endian unsigned 32-bit integers, in place of the ids."""
    return pieces.mapInArrow(_sum, SUMS)
