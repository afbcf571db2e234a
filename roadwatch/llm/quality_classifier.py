"""A text quality classifier: a linear hinge-loss model over n-grams scaled by naive Bayes.

A text is the set of its n-grams: runs of four bytes, and runs of four word shapes, which say how a word
is written (case, digits, symbols) and whether it repeats the word before it.  Each n-gram's indicator is
scaled by the log ratio of its frequencies in the two classes, each text's vector to length 1, and dual
coordinate descent fits the weights.  A logistic curve over held-back margins turns margins into scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.text_arrays import IS_SPACE, Texts, mixed, slices

BITS = 18
#: Classes of bytes in word shapes: small letter or byte of a longer character, capital, digit, other sign.
SHAPE = np.full(256, 3, np.uint8)
SHAPE[97:123] = SHAPE[128:] = 0
SHAPE[65:91] = 1
SHAPE[48:58] = 2


def ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The text's number and the n-gram's number for each distinct n-gram of each text."""
    data, n = texts.data, len(texts)
    owners, grams = [], []
    if len(data) > 3:
        code = data[:-3].astype(np.uint32)
        for k in range(1, 4):
            code = (code << np.uint32(8)) | data[k : len(data) - 3 + k]
        owner = np.repeat(np.arange(n), np.diff(texts.starts))
        whole = owner[:-3] == owner[3:]
        owners.append(owner[:-3][whole])
        grams.append((code * np.uint32(2654435761) >> np.uint32(32 - BITS))[whole].astype(np.int64))
    begin, end, first = texts.words()
    if len(begin) > 3:
        in_word = ~IS_SPACE[data]
        seen = np.zeros(len(begin), np.uint64)
        for k in range(4):
            total = np.concatenate([[0], np.cumsum(in_word & (SHAPE[data] == k))])
            part = total[end] - total[begin]
            seen = seen * np.uint64(4) + np.minimum(part, 2).astype(np.uint64)
        words = texts.hashes(begin, end)
        seen[1:] = seen[1:] * np.uint64(2) + (words[1:] == words[:-1])
        owner = np.repeat(np.arange(n), np.diff(first))
        whole = np.flatnonzero(owner[:-3] == owner[3:])
        code = seen[whole]
        for k in range(1, 4):
            code = code * np.uint64(1021) + seen[whole + k]
        owners.append(owner[whole])
        grams.append((mixed(code) >> np.uint64(64 - BITS)).astype(np.int64) + (1 << BITS))
    if not owners:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    key = np.unique((np.concatenate(owners) << (BITS + 1)) | np.concatenate(grams))
    return key >> (BITS + 1), key & ((2 << BITS) - 1)


def fit_hinge(rows: list[np.ndarray], scale: np.ndarray, signs: np.ndarray, cost: float, rounds: int) -> np.ndarray:
    """Weights of an L2-regularised hinge-loss model over unit-length rows, by dual coordinate descent."""
    weights, alpha = np.zeros(len(scale)), np.zeros(len(rows))
    values = []
    for row in rows:
        value = scale[row]
        values.append((value / max(float(np.sqrt(value @ value)), 1e-12)).astype(np.float32))
    order = np.random.default_rng(1)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            slope = signs[i] * float(weights[rows[i]] @ values[i]) - 1
            new = min(max(alpha[i] - slope, 0.0), cost)
            if new != alpha[i]:
                weights[rows[i]] += (new - alpha[i]) * signs[i] * values[i]
                alpha[i] = new
    return weights


def _logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through the margins, by Newton's steps, each class with half the weight."""
    weight = np.where(good, 0.5 / max(good.sum(), 1), 0.5 / max((~good).sum(), 1))
    a, b = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * margins + b, -30, 30)))
        slope = np.array([(weight * (p - good) * margins).sum() + 1e-3 * a, (weight * (p - good)).sum()])
        curve = weight * p * (1 - p)
        bend = np.array([[(curve * margins**2).sum() + 1e-3, (curve * margins).sum()], [(curve * margins).sum(), curve.sum() + 1e-6]])
        step = np.linalg.solve(bend, slope)
        a, b = a - float(np.clip(step[0], -2, 2)), b - float(np.clip(step[1], -2, 2))
    return max(a, 1e-3), b


@dataclass
class QualityModel:
    """weights and scale: per n-gram; slope and shift: from margin to score."""

    weights: np.ndarray
    scale: np.ndarray
    slope: float
    shift: float

    def margins(self, texts: Texts) -> np.ndarray:
        owner, gram = ngrams(texts)
        n = len(texts)
        length = np.sqrt(np.bincount(owner, self.scale[gram] ** 2, minlength=n))
        return np.bincount(owner, self.weights[gram], minlength=n) / np.maximum(length, 1e-12)

    def scores(self, texts: Texts) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts) + self.shift, -30, 30)))


def fit_quality_model(rows: list[np.ndarray], good: list[bool], cost: float = 1.0, rounds: int = 12, folds: int = 3) -> QualityModel:
    """Fit the model to labelled texts, given as their n-grams; without both classes, every score is the one class's, or 0.5
    for no text."""
    is_good = np.array(good, bool)
    size = 2 << BITS
    if is_good.all() or not is_good.any():
        shift = 0.0 if not len(is_good) else 4.0 if is_good[0] else -4.0
        return QualityModel(np.zeros(size, np.float32), np.zeros(size, np.float32), 1.0, shift)

    def fit(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count = np.ones((2, size))
        for i in chosen:
            count[int(is_good[i]), rows[i]] += 1
        ratio = np.log(count[1] / count[1].sum()) - np.log(count[0] / count[0].sum())
        ratio[(count[0] == 1) & (count[1] == 1)] = 0
        signs = np.where(is_good[chosen], 1.0, -1.0)
        return fit_hinge([rows[i] for i in chosen], ratio, signs, cost, rounds), ratio

    margins = np.zeros(len(rows))
    fold = np.arange(len(rows)) % folds
    for k in range(folds):
        weights, ratio = fit(np.flatnonzero(fold != k))
        for i in np.flatnonzero(fold == k):
            length = float(np.sqrt((ratio[rows[i]] ** 2).sum()))
            margins[i] = float((weights[rows[i]] * ratio[rows[i]]).sum()) / max(length, 1e-12)
    slope, shift = _logistic(margins, is_good)
    weights, ratio = fit(np.arange(len(rows)))
    return QualityModel((weights * ratio).astype(np.float32), ratio.astype(np.float32), slope, shift)


def _labelled_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for texts in slices(batch.column("text"), 1 << 18):
            owner, gram = ngrams(texts)
            ends = np.searchsorted(owner, np.arange(len(texts) + 1))
            rows += [gram[a:b].astype("<i4").tobytes() for a, b in pairwise(ends)]
        yield pa.RecordBatch.from_arrays([batch.column("place"), batch.column("good"), pa.array(rows, pa.binary())], ["place", "good", "grams"])


def train_quality_model(docs: DataFrame, labels: DataFrame, rows_per_class: int = 1500) -> QualityModel:
    """Fit a model to at most ``rows_per_class`` labelled documents of either quality, chosen by a hash of doc_id.

    Tasks take the texts apart; the driver holds their distinct n-grams, of which there are at most 2 ** 19 a text.
    Scoring has no bound.
    """
    keyed = docs.select("doc_id", F.xxhash64("doc_id").alias("place"), F.col("text").cast("string").alias("text"))
    chosen = None
    for quality in (0, 1):
        some = labels.where(F.col("quality") == quality).select("doc_id", F.lit(bool(quality)).alias("good"))
        some = some.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
        chosen = some if chosen is None else chosen.unionByName(some)
    parts = keyed.join(F.broadcast(chosen), "doc_id").select("place", "good", "text")
    parts = parts.mapInArrow(_labelled_ngrams, "place long, good boolean, grams binary").orderBy("place", "good", "grams")
    rows, good = [], []
    for row in parts.toLocalIterator():
        rows.append(np.frombuffer(row["grams"], "<i4"))
        good.append(row["good"])
    return fit_quality_model(rows, good)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The score of each whole text, 0 to 1, higher for likelier good ones: columns doc_id and score.

    Null texts score as empty ones do; repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [shared.value.scores(texts) for texts in slices(batch.column("text"), 1 << 18)]
            if parts:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(parts))], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The documents whose score is at least ``least``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [shared.value.scores(texts) for texts in slices(batch.column("text"), 1 << 18)]
            if parts:
                yield batch.filter(pa.array(np.concatenate(parts) >= least))

    return docs.mapInArrow(keep, docs.schema)
