"""Word measures, rules and their certified cutoffs."""

import re
from collections import Counter

from pyspark.sql import functions as F

from roadwatch.llm.quality_rules import CUTOFFS, apply_quality_rules, at_most, certified_cutoff, keep_by_rules, text_measures

TEXTS = [None, "", " \t\n", "a a a a", "x\n\nx\n x\nx", "a b c a b c", "é é é é\r\né é", "#a $b|\n#a $b|", "one two three " * 40, "w " * 49]


def measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(covered),
    )


def rows(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string, risk string")


def test_measures_match_a_plain_count(spark, data_root):
    docs = rows(spark, TEXTS).select("doc_id", "text", "lang")
    real = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select(F.col("doc_id") + 1000, "text", "lang").toDF(*docs.columns)
    docs = docs.union(real)
    found = {r["doc_id"]: tuple(r)[2:7] for r in text_measures(docs).collect()}
    expected = {r["doc_id"]: measured(r["text"] or "") for r in docs.collect()}
    assert found == expected


def test_base_rules_and_clashing_columns(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = rows(spark, TEXTS + [" ".join(f"w{i}" for i in range(50))])
    verdicts = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in apply_quality_rules(docs, labels).collect()}
    assert verdicts == {i: (True, False) for i in range(len(TEXTS))} | {len(TEXTS): (False, True)}
    assert [tuple(r) for r in keep_by_rules(docs, labels).collect()] == [tuple(docs.collect()[-1])]
    assert apply_quality_rules(docs.limit(0), labels).count() == 0


def test_cutoffs_reject_risky_documents_but_few_good_ones(spark):
    good = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(400)]
    risky = [" ".join(f"#w{i}#%" for i in range(60))]
    docs = rows(spark, good + risky)
    labels = spark.createDataFrame([(i, 1) for i in range(400)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in apply_quality_rules(docs, labels).where("kept").collect()}
    assert kept == set(range(400))


def test_the_bound_alone_ends_the_search_for_a_cutoff(spark):
    good = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(400)]
    short = ["#a #b"] * 40  # They fail the base rules, whatever the cutoff.
    risky = [" ".join(f"{'#' * (i % 5 == 0)}w{i}" for i in range(60))]
    docs = rows(spark, good + short + risky)
    labels = spark.createDataFrame([(i, 1) for i in range(440)], "doc_id long, quality int")
    assert {r["doc_id"] for r in apply_quality_rules(docs, labels).where("kept").collect()} == set(range(400))
    assert {r["doc_id"] for r in keep_by_rules(docs, labels).collect()} == set(range(400))


def test_binomial_bound():
    assert abs(at_most(1, 3, 0.5) - 0.5) < 1e-12
    assert certified_cutoff([0] * 6, 10, 0.02, 0.05) is None
    assert certified_cutoff([0, 0, 0, 0, 0, 400], 1000, 0.02, 0.05) == CUTOFFS[4]
