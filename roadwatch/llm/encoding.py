"""Token ids of many texts from a tokenizer file, with a memory of the words already encoded."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np

#: A text may be cut before a space that a visible character follows: no token of either
#: tokenizer kind used here, byte-level or word-end BPE, reaches across such a place.
CUT = re.compile(r" (?=\S)")
#: A space with another end: where it occurs, not every space is a place to cut.
OTHER_SPACE = re.compile(r" (?!\S)")
#: A control character that parts words encoded together; it is a token of its own after a space.
MARK = "\x03"
POINTS = (".", ",")
#: So many new words are encoded as one text; the tokenizer is slower on much longer or shorter ones.
WORDS_AT_ONCE = 50
LONGEST_KEPT = 40
MOST_KEPT = 500_000


class WordEncoder:
    """Encodes texts word by word, asking the tokenizer only for words not seen lately.

    When the memory holds more than ``MOST_KEPT`` words, only those that the next texts use stay, so a worker's memory
    stays bounded however many texts it encodes, and frequent words are not encoded again.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.mark = self.tokenizer.encode(f" {MARK}", add_special_tokens=False).ids
        #: Which tokens end a word, or begin one after a space where the vocabulary has no word ends.
        suffix = self.tokenizer.model.end_of_word_suffix
        self.has_ends = bool(suffix)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.is_edge = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_edge[[i for t, i in vocabulary.items() if (t.endswith(suffix) if suffix else t.startswith("\u0120"))]] = True
        #: The ids of words as they follow a space.
        self.kept: dict[str, bytes] = {}
        self.points: dict[str, bytes] = {}

    def _bytes(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]

    def _encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids after a space; many are encoded as one text."""
        letters, others = [], []
        for word in words:
            (letters if word.isalpha() else others).append(word)
        groups = [letters[i : i + WORDS_AT_ONCE] for i in range(0, len(letters), WORDS_AT_ONCE)]
        texts = [" " + " ".join(group) for group in groups]
        for group, encoded in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            ids = np.array(encoded.ids, "<u4")
            edges = np.flatnonzero(self.is_edge[ids])
            if len(edges) != len(group):
                # A letter whose small form is no single letter, for example.
                others += group
                continue
            bounds = [0, *(4 * (edges + 1)).tolist()] if self.has_ends else [*(4 * edges).tolist(), 4 * len(ids)]
            data = ids.tobytes()
            yield from zip(group, [data[a:b] for a, b in pairwise(bounds)], strict=True)
        yield from self._encode_marked(others)

    def _encode_marked(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids after a space; words of any kind, encoded with marks between them."""
        marked = [word for word in words if MARK in word]
        yield from zip(marked, self._bytes([" " + word for word in marked]), strict=True)
        if marked:
            words = [word for word in words if MARK not in word]
        groups = [words[i : i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
        texts = ["".join([f" {word} {MARK}" for word in group]) for group in groups]
        for group, encoded in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            ids = np.array(encoded.ids, "<u4")
            after = 4 * (np.flatnonzero(ids == self.mark[-1]) + 1)
            ends = (after - 4 * len(self.mark)).tolist()
            data = ids.tobytes()
            yield from zip(group, [data[a:b] for a, b in zip([0, *after[:-1].tolist()], ends, strict=True)], strict=True)

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; none for null."""
        firsts: list[str] = []
        rests: list[list[str]] = []
        size = 0
        for text in texts:
            text = text or ""
            first, *rest = CUT.split(text) if OTHER_SPACE.search(text) else text.split(" ")
            firsts.append(first)
            rests.append(rest)
            size += len(rest) + 1
            if size > 200_000:
                yield from self._encode_group(firsts, rests)
                firsts, rests, size = [], [], 0
        yield from self._encode_group(firsts, rests)

    def _encode_group(self, firsts: list[str], rests: list[list[str]]) -> Iterator[bytes]:
        words = set().union(*rests)
        if len(self.kept) > MOST_KEPT:
            self.kept = {word: self.kept[word] for word in words.intersection(self.kept)}
        known = self.kept
        new = words.difference(known)
        # Points and commas after a letter or digit are tokens of their own, so words share what is before them.  The small
        # form of a letter may end in a mark, which would join them.
        ended = [(word, stem) for word in new if word[-1:] in POINTS and (stem := word.rstrip(".,"))[-1:].isalnum() and stem[-1].lower()[-1].isalnum()]
        new.difference_update([word for word, _ in ended])
        new.update([stem for _, stem in ended if stem not in known])
        known.update(self._encode_words(list(new)))
        for word, stem in ended:
            points = word[len(stem) :]
            if points not in self.points:
                self.points[points] = self._bytes([points])[0]
            known[word] = known[stem] + self.points[points]
        for first, rest in zip(self._bytes(firsts), rests, strict=True):
            yield first + b"".join(map(known.__getitem__, rest))
        new.update([word for word, _ in ended])
        for word in new:
            if len(word) > LONGEST_KEPT:
                del known[word]


_encoders: dict[str, WordEncoder] = {}


def encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of a file, one for each worker process."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
    return _encoders[tokenizer_file]
