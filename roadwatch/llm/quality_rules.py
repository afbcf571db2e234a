"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject.

Every document gets a risk: the largest of its measures, each divided by a reference value.
Labelled good documents that pass the base rules choose, per stratum, the strictest cutoff for which an exact
binomial test shows that at most ``max_false_rejection`` of such documents lie above it.  The cutoffs
of a stratum are tried from loose to strict and the first that fails ends the search, so they
share one error probability; the strata split ``error`` between them.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.text_arrays import IS_SPACE, Texts, repeated, slices

MEASURES = (
    "doc_id long, stratum string, n_words long, word_chars long, n_symbols long, n_dup_lines long,"
    " n_repeat_words long, risk double"
)
#: A document at one of these values has risk 1: symbols a word, repeated lines a line,
#: repeated words a word, capitals a byte of its words.
REFERENCES = {"symbols": 0.5, "dup_lines": 0.5, "repeat_words": 0.5, "capitals": 0.5}
#: The cutoffs tried, from loose to strict: from 100 down to 0.01 in steps of 2%, then 0.
CUTOFFS = (*(100 / 1.02**k for k in range(466)), 0.0)
IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True


def _measure(texts: Texts) -> dict[str, np.ndarray]:
    data = texts.data
    begin, end, first = texts.words()
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    n_words = np.diff(first)
    words = texts.hashes(begin, end)

    covered = np.zeros(len(words) + 2, bool)
    if len(words) > 2:
        whole = owner[2:] == owner[:-2]
        at = np.flatnonzero(whole)
        window = (words[at] * np.uint64(3) + words[at + 1]) * np.uint64(0xD6E8FEB86659FD93) + words[at + 2]
        at = at[repeated(owner[at], window)[0]]
        for k in range(3):
            covered[at + k] = True
    n_repeat = np.bincount(owner[covered[: len(words)]], minlength=len(texts))

    # A line without a word never counts, so runs of bytes other than line feeds are enough.
    line_begin, line_end, line_first = texts.runs(data != 10)
    line_owner = np.repeat(np.arange(len(texts)), np.diff(line_first))
    filled = np.searchsorted(begin, line_end) > np.searchsorted(begin, line_begin)
    line_begin, line_end, line_owner = line_begin[filled], line_end[filled], line_owner[filled]
    earlier = repeated(line_owner, texts.hashes(line_begin, line_end))[1]
    n_lines = np.bincount(line_owner, minlength=len(texts))
    n_dup = np.bincount(line_owner[earlier], minlength=len(texts))

    in_word = ~IS_SPACE[data]
    n_symbols = texts.count(IS_SYMBOL[data])
    word_chars = texts.count(in_word & ((data & 0xC0) != 0x80))
    capitals = texts.count((data >= 65) & (data <= 90))
    shares = {
        "symbols": n_symbols / np.maximum(n_words, 1),
        "dup_lines": n_dup / np.maximum(n_lines, 1),
        "repeat_words": n_repeat / np.maximum(n_words, 1),
        "capitals": capitals / np.maximum(word_chars, 1),
    }
    risk = np.max([share / REFERENCES[name] for name, share in shares.items()], axis=0)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": n_dup,
        "n_repeat_words": n_repeat,
        "risk": risk,
    }


def _measure_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [_measure(texts) for texts in slices(batch.column("text"))]
        if parts:
            values = [np.concatenate([p[name] for p in parts]) for name in parts[0]]
            arrays = [pa.array(v, pa.float64() if v.dtype.kind == "f" else pa.int64()) for v in values]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("stratum"), *arrays], ["doc_id", "stratum", *parts[0]]
            )


def text_measures(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Word, line and symbol counts of each document and its risk; null text counts as empty."""
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
        F.col("text").cast("string").alias("text"),
    )
    return rows.mapInArrow(_measure_batches, MEASURES)


def at_most(k: int, n: int, p: float) -> float:
    """The probability of k or fewer successes in n trials of probability p."""
    logs = [
        math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)
        for i in range(k + 1)
    ]
    top = max(logs)
    return min(1.0, math.exp(top) * math.fsum(math.exp(x - top) for x in logs))


def certified_cutoff(above: list[int], n: int, max_false_rejection: float, error: float) -> float | None:
    """The strictest of CUTOFFS shown to reject at most that share; above: good documents over each one."""
    chosen = None
    for cutoff, rejected in zip(CUTOFFS, above, strict=True):
        if not n or rejected >= n * max_false_rejection or at_most(rejected, n, max_false_rejection) > error:
            break
        chosen = cutoff
    return chosen


def fails_base_rules() -> Column:
    """Whether measured documents have fewer than 50 words, or over half of them in repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def risk_cutoffs(
    measures: DataFrame, labels: DataFrame, max_false_rejection: float = 0.02, error: float = 0.05
) -> dict[str, float]:
    """The certified cutoff of each stratum, from all documents that pass the base rules and that ``labels`` calls good (quality 1).

    A stratum with too few good documents to certify any cutoff has no entry: the risk
    rejects nothing there.  Only counts a stratum and cutoff reach the driver.
    """
    good = labels.where("quality = 1").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    exceeded = F.size(F.filter(F.array(*map(F.lit, CUTOFFS)), lambda cutoff: F.col("risk") > cutoff))
    counts: dict[str, list[int]] = defaultdict(lambda: [0] * (len(CUTOFFS) + 1))
    passed = measures.where(~fails_base_rules()).join(good, "doc_id")
    for row in passed.groupBy("stratum", exceeded.alias("exceeded")).agg(F.count("*").alias("n")).collect():
        counts[row["stratum"]][len(CUTOFFS) - row["exceeded"]] = row["n"]
    # A document above one cutoff is above all stricter ones.
    found = {
        stratum: certified_cutoff(list(accumulate(first[:-1])), sum(first), max_false_rejection, error / len(counts))
        for stratum, first in counts.items()
    }
    return {stratum: cutoff for stratum, cutoff in found.items() if cutoff is not None}


def apply_quality_rules(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang", max_false_rejection: float = 0.02, error: float = 0.05
) -> DataFrame:
    """The counts of each document, whether it fails the base rules, and whether it is kept.

    The base rules reject documents of fewer than 50 words and those with over half
    of their words in repeated three-word windows.  A document that passes them is kept
    unless its risk is above its stratum's certified cutoff.  Empty and null texts
    have no words and fail; repeated rows each get their own row.
    """
    measures = text_measures(docs, stratum).checkpoint()
    chosen = risk_cutoffs(measures, labels, max_false_rejection, error)
    cutoff = F.lit(None).cast("double")
    for name, value in chosen.items():
        cutoff = F.when(F.col("stratum") == name, F.lit(value)).otherwise(cutoff)
    failed = fails_base_rules()
    return measures.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & F.coalesce(F.col("risk") <= cutoff, F.lit(True))).alias("kept"),
        "risk",
    )


def keep_by_rules(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang", max_false_rejection: float = 0.02, error: float = 0.05
) -> DataFrame:
    """The documents that ``apply_quality_rules`` keeps, with all their columns."""
    chosen = risk_cutoffs(text_measures(docs, stratum), labels, max_false_rejection, error)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_measure(texts) for texts in slices(batch.column("text"))]
            if parts:
                n_words, n_repeat, risk = (np.concatenate([p[k] for p in parts]) for k in ("n_words", "n_repeat_words", "risk"))
                cutoffs = np.array([chosen.get(str(s or ""), np.inf) for s in batch.column(stratum).to_pylist()])
                yield batch.filter(pa.array((n_words >= 50) & (100 * n_repeat <= 50 * n_words) & (risk <= cutoffs)))

    return docs.mapInArrow(keep, docs.schema)
