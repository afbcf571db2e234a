"""Fingerprints against whole shingle sets."""

import random

import pytest
from pyspark.sql import functions as F

from roadwatch.llm.scaled_sketch import containment, likeness, merged_fingerprints, with_fingerprint


def shingle_set(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def compared(spark, pairs, one_in):
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "words int, a string, b string")
    rows = with_fingerprint(with_fingerprint(rows, "a", "x", one_in=one_in), "b", "y", one_in=one_in)
    return rows.select("words", "x", "y", likeness(F.col("x"), F.col("y")), containment(F.col("x"), F.col("y"))).orderBy("words").collect()


def test_with_every_hash_kept_the_measures_are_exact(spark):
    draw = random.Random(5)
    some = [" ".join(draw.choices("ab cd ÉF Gh\n x".split(" "), k=n)) for n in (0, 1, 4, 5, 6, 9, 40, 200)] + [None, " \t\n", "A B", "a  b"]
    pairs = [(a, b) for a in some for b in some]
    for (a, b), (_, x, y, near, inside) in zip(pairs, compared(spark, pairs, 1), strict=True):
        a, b = shingle_set(a), shingle_set(b)
        assert (len(x), len(y)) == (len(a), len(b)) and x == sorted(x)
        assert near == pytest.approx(len(a & b) / len(a | b) if a | b else 1)
        assert inside == pytest.approx(len(a & b) / len(a) if a else 1)


def test_a_passage_is_found_in_a_much_longer_text(spark):
    draw = random.Random(6)
    words = [f"w{draw.randrange(10**6)}" for _ in range(60_000)]
    long, passage, other = " ".join(words), " ".join(words[30_000:31_000]), " ".join(f"v{i}" for i in range(1000))
    (_, x, y, near, inside), (_, _, _, _, none) = compared(spark, [(passage, long), (other, long)], 4)
    assert inside == 1 and none == 0 and near == pytest.approx(1 / 60, rel=0.2)
    assert 200 < len(x) < 300 and 14_500 < len(y) < 15_500


def test_merged_fingerprints_are_those_of_all_texts(spark):
    texts = [("s", "a b c d e f g h i j"), ("s", "k l m n o p q"), ("s", None), ("t", "k l m n o p q")]
    rows = with_fingerprint(spark.createDataFrame(texts, "source string, text string"), "text", "sketch", one_in=1)
    merged = merged_fingerprints(rows, "source", "sketch", one_in=1).groupBy("source").count()
    assert {tuple(r) for r in merged.collect()} == {("s", 9), ("t", 3)}
    assert merged_fingerprints(rows.limit(0), "source", "sketch").count() == 0
