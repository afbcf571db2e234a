"""The draw of target-like documents against a plain version that sorts everything."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from roadwatch.llm import target_resampling
from roadwatch.llm.target_resampling import feature_buckets, rank_largest, resample_documents

SEPARATORS = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_runs(text, max_words):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in SEPARATORS.split(lower) if w]
    return len(words), [" ".join(words[i : i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]


def plain_draw(rows, target, percent, min_words, seed, max_words):
    def bucket(run):
        return zlib.crc32(run.encode()) % 10_000

    corpus = Counter(bucket(r) for _, text in rows for r in plain_runs(text, max_words)[1])
    wanted = Counter(bucket(r) for text in target for r in plain_runs(text, max_words)[1])
    of_corpus, of_target = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    result, order = [], []
    for doc_id, text in rows:
        n_words, runs = plain_runs(text, max_words)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * of_corpus / ((corpus[b] + 1) * of_target))) for b in map(bucket, runs)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        result.append([doc_id, n_words, len(runs), weight, score, None])
        if n_words >= min_words:
            order.append((-score, doc_id is None, doc_id or 0, len(result) - 1))
    for rank, (*_, i) in enumerate(sorted(order)[: percent * len(order) // 100], 1):
        result[i][5] = rank
    return sorted(map(tuple, result), key=str)


def texts(seed, n):
    draw = random.Random(seed)
    words = [f"{a}{b}" for a in ("Ab", "çe", "x9", "Über", "q") for b in range(40)]
    return [draw.choice([" ", "\n", ", ", "-"]).join(draw.choices(words, k=draw.randrange(60))) for _ in range(n)]


def test_draw_matches_a_full_sort(spark):
    rows = [(i * 7 % 400, t) for i, t in enumerate(texts(1, 400))] + [(3, None), (None, texts(2, 1)[0] * 3), (5, ""), (6, "\x00 İ ß")]
    rows += [rows[8]] * 40
    target = [t.replace("q", "Ab") for t in texts(3, 20)] + [None, ""]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, rank int").repartition(5)
    like = spark.createDataFrame([(t,) for t in target], "text string")
    for percent, max_words in ((10, 1), (37, 3), (100, 1), (0, 1)):
        found = resample_documents(docs, like, percent, 20, 2024, max_words).collect()
        assert sorted(map(tuple, found), key=str) == plain_draw(rows, target, percent, 20, 2024, max_words)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert resample_documents(docs.limit(0), docs).count() == 0
    assert [tuple(r) for r in resample_documents(docs, docs.limit(0), 100, 1).select("doc_id", "weight", "rank").collect()] == [(1, -693, 1)]


def test_parts_of_a_long_text_join(monkeypatch):
    text = " ".join(texts(4, 30)).encode()
    whole = [x.tolist() for _, x in feature_buckets(text, 3, 1000)]
    monkeypatch.setattr(target_resampling, "PART_BYTES", 100)
    parts = [x.tolist() for _, x in feature_buckets(text, 3, 1000)]
    assert len(whole) == 1 and len(parts) > 10
    assert Counter(whole[0]) == Counter(b for part in parts for b in part)


def test_a_wrong_bracket_widens(spark):
    """A sketch of two values can't place the cutoff; most scores are the same."""
    rows = spark.range(2000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(7).alias("score"), F.col("id").alias("row")
    )
    expected = sorted(rows.collect(), key=lambda r: (-r["score"], r["doc_id"]))[:600]
    found = rank_largest(rows, F.lit(True), 30, accuracy=2).where("rank is not null").orderBy("rank").collect()
    assert [r["doc_id"] for r in found] == [r["doc_id"] for r in expected]
