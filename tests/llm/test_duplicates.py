"""Near duplicates against all pairs of small texts, and signatures against the similarity they estimate."""

import random

import numpy as np
import pyarrow as pa

from corpus_pipeline import drop_near_duplicates
from roadwatch.llm.near_duplicates import _buckets, _counted, near_duplicate_classes, signatures, smallest_connected
from roadwatch.llm.text_arrays import shingles, slices


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_classes(texts):
    root = {i: i for i in texts}
    sets = {i: shingle_set(t) for i, t in texts.items()}
    for i in texts:
        for j in texts:
            if i < j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = {k: new if r == old else r for k, r in root.items()}
    return root


def variants(seed, copies, edits, words=120):
    """Copies of one invented text, each with some words replaced."""
    draw = random.Random(seed)
    base = [f"w{draw.randrange(10**6)}" for _ in range(words)]
    for _ in range(copies):
        text = list(base)
        for _ in range(draw.choice(edits)):
            text[draw.randrange(words)] = f"v{draw.randrange(10**6)}"
        yield " ".join(text)


def test_classes_match_all_pairs(spark):
    lists = [list(variants(1, 60, [0, 1, 1, 2, 4, 8])), list(variants(2, 5, [0, 1])), list(variants(3, 30, [6, 9])), list(variants(4, 1, [0]))]
    texts = [None, "", " \n", "a b", "A  b", "a b c", *[t for x in lists for t in x], lists[0][0].upper()]
    texts = {100 - i: t for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, bucket string")
    found = {r["doc_id"]: (r["class_id"], r["class_size"]) for r in near_duplicate_classes(docs).collect()}
    expected = expected_classes(texts)
    assert {i: c for i, (c, _) in found.items()} == expected
    assert all(n == list(expected.values()).count(c) for c, n in found.values())


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")] * 3, "doc_id long, text string")
    assert [tuple(r) for r in near_duplicate_classes(docs).collect()] == [(1, 1, 1)] * 3
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 30)] + [(50, 40), (40, 50), (60, 60)], "a long, b long")
    found = {r["id"]: r["root"] for r in smallest_connected(links).collect()}
    assert found == {i: 1 for i in range(2, 31)} | {50: 40}


def test_signatures_estimate_weighted_similarity():
    words = [f"w{i}" for i in range(300)]
    changed = [w if i % 60 else "x" for i, w in enumerate(words)]
    for texts in slices(pa.array([" ".join(words), " ".join(changed)])):
        owner, values, weights = _counted(*shingles(texts, 5))
        signed = signatures(owner, values, weights, 2, 4000)
    a, b = shingle_set(" ".join(words)), shingle_set(" ".join(changed))
    assert abs(np.mean(signed[0] == signed[1]) - len(a & b) / len(a | b)) < 0.03


def test_copies_that_repeat_a_line_are_found():
    draw = random.Random(8)
    texts = []
    for _ in range(60):
        text, line = ([f"w{draw.randrange(10**6)}" for _ in range(n)] for n in (300, 12))
        texts += [" ".join(text), " ".join(text + line * 25)]
    for some in slices(pa.array(texts)):
        buckets, filling = _buckets(*_counted(*shingles(some, 5)), len(texts))
    found = [set(x.tolist()) for x in np.split(buckets, np.cumsum(filling)[:-1])]
    assert all(a & b for a, b in zip(found[::2], found[1::2], strict=True))


def test_copies_of_copies_join_a_large_group(spark):
    draw = random.Random(1)

    def changed(words, edits):
        words = list(words)
        for _ in range(edits):
            words[draw.randrange(300)] = f"w{draw.randrange(10**9)}"
        return words

    base = [f"w{draw.randrange(10**9)}" for _ in range(300)]
    copies = [changed(base, draw.choice([1, 3, 5, 6])) for _ in range(300)]
    copies += [changed(t, 6) for t in copies[:40]]
    texts = {i: " ".join(t) for i, t in enumerate(copies)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(docs).collect()}
    assert found == expected_classes(texts)


def test_one_row_of_each_class_stays(spark):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "A b c d e f"), (2, "g h i j k l"), (None, "g h i j k l"), (None, "m n"), (None, "m n")]
    rows += [(7, "o p"), (7, "q r"), (8, None), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r["doc_id"], (r["text"] or "").lower()) for r in drop_near_duplicates(spark, docs, "").collect()]
    expected = [(3, "a b c d e f"), (2, "g h i j k l"), (None, "m n"), (7, "o p"), (7, "q r"), (8, ""), (9, "")]
    assert sorted(kept, key=str) == sorted(expected, key=str)
    assert drop_near_duplicates(spark, docs.limit(0), "").count() == 0
