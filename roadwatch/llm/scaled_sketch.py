"""Fingerprint documents by the hashes of word shingles that lie below a fixed fraction of all hashes.

The bound is the same for every text, so a fingerprint grows with its text, and whether a shingle is kept never depends on
the others.  A short passage is therefore found in a long document at the same precision as in a short one, and
the fingerprint of several documents together is the union of theirs.

Everything here is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: One in so many shingle hashes is kept.
ONE_IN = 4
SPACES = "\t\n\x0b\x0c\r"


def highest_kept(one_in: int) -> int:
    """The largest hash that fingerprints keep."""
    return -(2**63) + 2**64 // one_in - 1


def with_fingerprint(rows: DataFrame, text: str, name: str, words: int = SHINGLE_WORDS, one_in: int = ONE_IN) -> DataFrame:
    """Add ``name``: the kept shingle hashes of the column ``text``, distinct and ascending.

    Words are parted by ASCII white space, A to Z count as lower case.  A text of fewer than ``words`` words has one
    shingle, all of them.  A text with words of which no hash is kept has its smallest hash alone, so only texts
    without words, null included, have an empty fingerprint.
    """
    parts = F.split(F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), SPACES, " " * len(SPACES)), " ")
    lower = F.transform(F.array_remove(parts, ""), lambda w: F.xxhash64(F.translate(w, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
    others = "".join(f", get(_words, i + {k})" for k in range(1, words))
    shingles = f"transform(slice(_words, 1, greatest(size(_words) - {words - 1}, 1)), (w, i) -> xxhash64(w{others}))"
    return (
        rows.withColumn("_words", lower)
        .withColumn("_shingles", F.expr(shingles))
        .withColumn("_kept", F.expr(f"filter(_shingles, h -> h <= {highest_kept(one_in)})"))
        .withColumn(name, F.expr("array_sort(array_distinct(if(size(_kept) = 0 and size(_shingles) > 0, array(array_min(_shingles)), _kept)))"))
        .drop("_words", "_shingles", "_kept")
    )


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of common shingles among all shingles of two fingerprinted texts; 1 for two empty ones."""
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.greatest(F.size(F.array_union(a, b)), F.lit(1)))


def containment(a: Column, b: Column) -> Column:
    """The estimated share of the first text's shingles that the second one has too; 1 if the first is empty."""
    return F.when(F.size(a) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.lit(1)))


def merged_fingerprints(rows: DataFrame, key: str, name: str, one_in: int = ONE_IN) -> DataFrame:
    """One row for each fingerprinted hash of each group of rows: ``key`` and ``hash``, the fingerprint of the group's texts.

    The hashes stay rows, so that a group may be as large as the corpus.  Hashes above the bound, which stand
    alone for short texts, count only among short texts and are left out.
    """
    hashes = rows.select(key, F.explode(name).alias("hash"))
    return hashes.where(F.col("hash") <= highest_kept(one_in)).distinct()
