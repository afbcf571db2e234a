"""Words, lines and hashes of many texts at once, as numpy arrays over their UTF-8 bytes.

Words are runs of bytes other than space and ``\\x09`` to ``\\x0D``.  Hashes are 64 bits
wide and depend only on the hashed bytes, so they compare across tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first n or more powers of base, modulo 2**64."""
    held = _powers.get(base)
    if held is None or len(held) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        held = _powers[base] = np.multiply.accumulate(steps)
    return held


def mixed(x: np.ndarray) -> np.ndarray:
    """The values with their bits spread evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Texts:
    """Consecutive texts: ``data[starts[i]:starts[i + 1]]`` are the bytes of text i."""

    data: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return np.diff(total[self.starts])

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every run of flagged bytes within one text, and each text's first run."""
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.starts] = True
        before = np.concatenate([[False], inside[:-1]])
        after = np.concatenate([inside[1:], [False]])
        begin = np.flatnonzero(inside & (~before | edge[:-1]))
        end = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return begin, end, np.searchsorted(begin, self.starts)

    def lower(self) -> Texts:
        """The same texts with A to Z in lower case."""
        return Texts(self.data + np.uint8(32) * ((self.data >= 65) & (self.data <= 90)), self.starts)

    def hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each span."""
        n = len(self.data)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, n)[:n], out=total[1:])
        return mixed((total[end] - total[begin]) * powers(_INVERSE, n + 1)[begin])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.runs(~IS_SPACE[self.data])


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow column in order, in parts of about ``limit`` bytes; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column):
        return
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(starts, starts[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(whole[starts[first] : starts[last]], starts[first : last + 1] - starts[first])
        first = last


def shingles(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The text's number and the hash of every run of ``size`` words, in order.

    Letters A to Z count as lower case.  A text of fewer words has one shingle, all
    of them; a text without words has none.
    """
    texts = texts.lower()
    begin, end, first = texts.words()
    words = np.concatenate([texts.hashes(begin, end), np.zeros(size, np.uint64)])
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(texts)), counts)
    left = np.repeat(first[1:], counts) - np.arange(len(begin))
    at = np.flatnonzero((left >= size) | (np.arange(len(begin)) == np.repeat(first[:-1], counts)))
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total = total * _WORD_BASE + np.where(left[at] > k, words[at + k], np.uint64(0))
    return owner[at], mixed(total)


def repeated(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the values of each owner: whether one occurs again, and whether it has occurred before."""
    if not len(values):
        return np.zeros(0, bool), np.zeros(0, bool)
    key = mixed(values + owner.astype(np.uint64) * _WORD_BASE)
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    before, again = np.zeros(len(key), bool), np.zeros(len(key), bool)
    before[order[1:]] = same
    again[order[:-1]] = same
    return before | again, before
