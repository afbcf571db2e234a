"""Encode texts with a SentencePiece vocabulary in sampled segmentations, and decode them without loss.

The pieces that match a text form a lattice.  Forward filtering sums, for every place in the
text, the weight of all segmentations that lead there; backward sampling then draws one segmentation from the end,
each with a probability in proportion to the product of its pieces' weights.  A piece's weight falls with its rank in the
vocabulary.  The draws are seeded by the row's key, so that a row always gets the same pieces.

Characters outside the vocabulary become their UTF-8 bytes.  That includes U+2581, with which the
vocabulary writes a space, so decoding returns exactly the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.text_arrays import mixed, powers

SPACE = 32
GROUP_CHARS = 500_000
#: So few parts left are filtered one by one, so many characters at a time.
FEW, LONG_CHARS = 8, 100_000
_CODE_BITS = 21


def _utf8(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of each code point in rows of four, and how many count."""
    n = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
    rows = np.zeros((len(codes), 4), np.int64)
    for size, lead in ((1, 0), (2, 0xC0), (3, 0xE0), (4, 0xF0)):
        at = np.flatnonzero(n == size)
        rest = codes[at]
        for k in range(size - 1, 0, -1):
            rows[at, k] = 0x80 | (rest & 0x3F)
            rest = rest >> 6
        rows[at, 0] = lead | rest
    return rows, n


class PieceSampler:
    """Samples segmentations; ``sharpness`` is the power of a piece's frequency, estimated from its rank."""

    def __init__(self, model_file: str, sharpness: float = 1.0):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.byte_ids = np.zeros(256, np.int64)
        self.bytes_of: list[bytes] = []
        self.weights: dict[str, tuple[float, int]] = {}
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.bytes_of.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.bytes_of.append(b"")
            else:
                text = piece.replace("\u2581", " ")
                self.weights[text] = ((10.0 + abs(model.get_score(i))) ** -sharpness, i)
                self.bytes_of.append(text.encode())
        self.rare = (10.0 + size) ** -sharpness
        self.longest = max(map(len, self.weights))

        # The pieces as a tree of characters: a step's key is the node it leaves and the character.
        nodes = {"": 0}
        for text in self.weights:
            for n in range(1, len(text) + 1):
                nodes.setdefault(text[:n], len(nodes))
        steps = sorted((nodes[text[:-1]] << _CODE_BITS | ord(text[-1]), node) for text, node in nodes.items() if text)
        self.step_keys, self.step_nodes = (np.array(x, np.int64) for x in zip(*steps, strict=True))
        self.node_weight, self.node_id = np.zeros(len(nodes)), np.full(len(nodes), -1)
        for text, (weight, i) in self.weights.items():
            self.node_weight[nodes[text]], self.node_id[nodes[text]] = weight, i

    def _matches(self, codes: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weight and id of the piece of each length from each place; left: the characters up to the stretch's end."""
        weights = np.zeros((self.longest + 1, len(codes)))
        ids = np.full((self.longest + 1, len(codes)), -1, np.int32)
        at, node = np.arange(len(codes)), np.zeros(len(codes), np.int64)
        for n in range(1, self.longest + 1):
            inside = left[at] >= n
            at, node = at[inside], node[inside]
            key = node << _CODE_BITS | codes[at + n - 1]
            step = np.minimum(np.searchsorted(self.step_keys, key), len(self.step_keys) - 1)
            known = self.step_keys[step] == key
            at, node = at[known], self.step_nodes[step[known]]
            weights[n, at], ids[n, at] = self.node_weight[node], self.node_id[node]
        unknown = np.flatnonzero(ids[1] < 0)
        weights[1, unknown] = self.rare ** _utf8(codes[unknown])[1]
        return weights, ids

    def _parts(self, weights: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the parts of the stretches start, and their sizes.

        A place that no piece spans parts a stretch, as all its segmentations lead through it.
        """
        # How far the pieces from each place and before it reach.
        reach = np.arange(1, weights.shape[1] + 1)
        for n in range(2, self.longest + 1):
            at = np.flatnonzero(weights[n])
            reach[at] = at + n
        begins = np.concatenate([[True], np.maximum.accumulate(reach)[:-1] <= np.arange(1, weights.shape[1])])
        begins[starts] = True
        parts = np.flatnonzero(begins)
        return parts, np.diff(np.append(parts, weights.shape[1]))

    def _shares(self, weights: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """For each place but a part's start, the cumulative shares of the lengths that end there.

        Row ``start + j - 1`` is for the place after j characters.
        """
        longest = self.longest
        shares = np.ones((int(sizes.sum()), longest), np.float32)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        recent = np.zeros((longest, len(sizes)))
        recent[0] = 1.0
        for j in range(1, int(sizes[0]) + 1 if len(sizes) else 0):
            n = int(np.searchsorted(-sizes, -j, "right"))
            if n <= FEW:
                for i in range(n):
                    self._finish(weights, shares, int(starts[i]), j, int(sizes[i]), recent[:, i].tolist())
                break
            recent = recent[:, :n]
            most = min(j, longest)
            ways = np.stack([recent[k - 1] * weights[k, starts[:n] + j - k] for k in range(1, most + 1)])
            total = np.cumsum(ways, axis=0)
            shares[starts[:n] + j - 1, :most] = (total / total[-1]).T
            recent = np.concatenate([total[-1:], recent[:-1]])
            if total[-1].min() < 1e-100:
                # Only ratios count.
                recent = recent * np.where(total[-1] < 1e-100, 1e100, 1.0)
        return shares

    def _finish(self, weights: np.ndarray, shares: np.ndarray, start: int, j: int, size: int, recent: list[float]) -> None:
        """The shares of one long part from its j-th character on; ``recent`` has the ways to the places before it, last first."""
        longest = self.longest
        for first in range(j, size + 1, LONG_CHARS):
            last = min(first + LONG_CHARS, size + 1)
            # The pieces that end in these places, in order of the places and then of their lengths.
            ends, lengths = np.arange(first, last)[:, None], np.arange(1, longest + 1)
            begin = ends - lengths
            weight = np.where(begin >= 0, weights[lengths, start + np.maximum(begin, 0)], 0.0)
            place, k = np.nonzero(weight)
            many = np.bincount(place, minlength=last - first).tolist()
            pieces = zip(k.tolist(), weight[place, k].tolist(), strict=True)
            ways = []
            for count in many:
                total = 0.0
                for _ in range(count):
                    back, w = next(pieces)
                    way = recent[back] * w
                    total += way
                    ways.append(way)
                recent.insert(0, total)
                recent.pop()
                if total < 1e-100:
                    recent = [x * 1e100 for x in recent]
            table = np.zeros((last - first, longest))
            table[place, k] = ways
            table = np.cumsum(table, axis=1)
            shares[start + first - 1 : start + last - 1] = table / table[:, -1:]

    def encode(self, texts: list[str], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts' segmentations, and where each text's ids start; equal seeds give equal pieces."""
        sizes = np.array([len(t) + 1 if t else 0 for t in texts], np.int64)
        joined = "".join([" " + t for t in texts if t])
        codes = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.int64)
        first = np.concatenate([[0], np.cumsum(sizes)])
        if not len(codes):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)

        # No piece has a space after another character, so each stretch from a run of spaces on has a lattice of its own.
        begins = codes == SPACE
        begins[1:] &= codes[:-1] != SPACE
        begins[first[:-1][sizes > 0]] = True
        begin = np.flatnonzero(begins)
        size = np.diff(np.append(begin, len(codes)))
        base, inverse = 0xD6E8FEB86659FD93, pow(0xD6E8FEB86659FD93, -1, 1 << 64)
        total = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * powers(base, len(codes))[: len(codes)], out=total[1:])
        key = mixed((total[begin + size] - total[begin]) * powers(inverse, len(codes) + 1)[begin])
        _, example, which = np.unique(key, return_index=True, return_inverse=True)
        order = np.argsort(-size[example], kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        example, which = example[order], place[which]

        own = size[example]
        starts = np.cumsum(own) - own
        within = np.arange(int(own.sum())) - np.repeat(starts, own)
        chars = codes[np.repeat(begin[example], own) + within]
        weights, ids = self._matches(chars, np.repeat(own, own) - within)
        part_start, part_size = self._parts(weights, starts)
        shares = self._shares(weights, part_start, part_size)
        # The parts of every stretch in the texts; shift leads from a part's place here to its place there.
        first_part = np.searchsorted(part_start, starts)
        n_parts = np.diff(np.append(first_part, len(part_start)))[which]
        part = np.arange(int(n_parts.sum())) + np.repeat(first_part[which] - (np.cumsum(n_parts) - n_parts), n_parts)
        shift = np.repeat(begin - starts[which], n_parts)
        begin, first_row = part_start[part] + shift, part_start[part]

        salt = np.repeat(mixed(seeds.astype(np.uint64) + np.uint64(1)), sizes) + np.uint64(base) * (
            np.arange(len(codes)) - np.repeat(first[:-1], sizes)
        ).astype(np.uint64)
        def lengths(rows: np.ndarray, at: np.ndarray) -> np.ndarray:
            """The length drawn for the piece that ends with the character of each row, which is at ``at`` in the texts."""
            draw = ((mixed(salt[at]) >> np.uint64(41)).astype(np.float32) + np.float32(0.5)) / np.float32(1 << 23)
            return 1 + (shares[rows] < draw[:, None]).sum(axis=1)

        found = np.full(len(codes), -1, np.int32)
        going, end = np.arange(len(begin)), part_size[part]
        while len(going) > FEW:
            row = first_row[going] + end - 1
            length = lengths(row, begin[going] + end - 1)
            end = end - length
            piece = ids[length, row + 1 - length]
            found[begin[going] + end] = np.where(piece < 0, -2, piece)
            more = end > 0
            going, end = going[more], end[more]
        for one, last in zip(going.tolist(), end.tolist(), strict=True):
            inside = np.arange(last)
            drawn = np.concatenate([lengths(first_row[one] + some, begin[one] + some) for some in np.split(inside, range(LONG_CHARS, last, LONG_CHARS))])
            back, taken = drawn.tolist(), []
            while last:
                taken.append(last - 1)
                last -= back[last - 1]
            taken = np.array(taken)
            start = taken + 1 - drawn[taken]
            piece = ids[drawn[taken], first_row[one] + start]
            found[begin[one] + start] = np.where(piece < 0, -2, piece)

        places = np.flatnonzero(found != -1)
        found = found[places]
        spelled = np.flatnonzero(found == -2)
        as_bytes, n_bytes = _utf8(codes[places[spelled]])
        many = np.ones(len(places), np.int64)
        many[spelled] = n_bytes
        ends = np.concatenate([[0], np.cumsum(many)])
        out = np.repeat(found, many)
        for k in range(4):
            has = n_bytes > k
            out[ends[spelled[has]] + k] = self.byte_ids[as_bytes[has, k]]
        return out, ends[np.searchsorted(places, first)]

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode()[1:]


_samplers: dict[tuple[str, float], PieceSampler] = {}


def sampler(model_file: str, sharpness: float = 1.0) -> PieceSampler:
    """The sampler of a file, one for each worker process."""
    key = model_file, sharpness
    if key not in _samplers:
        _samplers[key] = PieceSampler(*key)
    return _samplers[key]


def _encode(batches: Iterable[pa.RecordBatch], model_file: str, sharpness: float) -> Iterator[pa.RecordBatch]:
    pieces = sampler(model_file, sharpness)
    for batch in batches:
        first = size = 0
        texts = [text or "" for text in batch.column("text").to_pylist()]
        for last, text in enumerate(texts, 1):
            size += len(text)
            if size >= GROUP_CHARS or last == len(texts):
                keys = batch.column("doc_id").slice(first, last - first)
                ids, starts = pieces.encode(texts[first:last], keys.fill_null(0).to_numpy())
                lists = pa.ListArray.from_arrays(starts.astype(np.int32), ids)
                yield pa.RecordBatch.from_arrays([keys, lists], ["doc_id", "pieces"])
                first, size = last, 0


def _decode(batches: Iterable[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    pieces = sampler(model_file)
    for batch in batches:
        for first in range(0, batch.num_rows, 200):
            some = batch.slice(first, 200)
            texts = [pieces.decode(ids or ()) for ids in some.column("pieces").to_pylist()]
            yield pa.RecordBatch.from_arrays([some.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])


def encode_sampled(docs: DataFrame, model_file: str, sharpness: float = 1.0) -> DataFrame:
    """A sampled segmentation of each whole text: doc_id and pieces, a list of ids.

    Null and empty texts have no pieces.  Rows that repeat a doc_id and its text get the same pieces.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(partial(_encode, model_file=model_file, sharpness=sharpness), "doc_id long, pieces array<int>")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """The texts that ``encode_sampled`` encoded: doc_id and text; no pieces decode to an empty text."""
    rows = encoded.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("pieces").cast("array<int>").alias("pieces"))
    return rows.mapInArrow(partial(_decode, model_file=model_file), "doc_id long, text string")
