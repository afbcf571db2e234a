"""The quality classifier, article extraction, sampled pieces and vector search."""

import itertools
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from roadwatch.llm.main_text import article_text, extract_main_text, minimum_cut, text_blocks
from roadwatch.llm.quality_classifier import keep_good, score_quality, train_quality_model
from roadwatch.llm.sampled_pieces import decode_pieces, encode_sampled, sampler
from roadwatch.llm.vector_search import _searched, nearest_vectors


def test_quality_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held_out = F.col("doc_id") % 4 == 0
    model = train_quality_model(docs, labels.where(~held_out))
    scored = score_quality(docs, model).join(labels.where(held_out), "doc_id").toPandas()
    right = (scored.score >= 0.5) == (scored.quality == 1)
    assert right[scored.quality == 1].mean() > 0.97 and right[scored.quality == 0].mean() > 0.97


def test_quality_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (3, "a", 0.5), (3, "a", 0.5)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(3, 1)], "doc_id long, quality int")
    model = train_quality_model(docs, labels)
    scores = [r["score"] for r in score_quality(docs, model).collect()]
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    assert keep_good(docs, model).columns == docs.columns
    assert score_quality(docs.limit(0), train_quality_model(docs, labels.limit(0))).count() == 0


PAGE = """<html><head><title>T</title><script>var x = "<p>no</p>";</script></head><body>
<header class="top"><h1>Site</h1><p>Slogan of the site</p></header><div class="cookie-notice">We use cookies to make this page better.</div>
<div id=content><h1>Real &amp; true</h1><p>First <i>para</i>graph with quite some text in it,<br>so that it is long enough to count.</p>
<p>Short.</p><p>Another longer paragraph, with 1 < 2 and more of it still to come here.</p><form><label>Name</label></form></div>
<aside>About us: a long text about us and who we are and so on.</aside>
<section id="comments"><p>Great post! I liked it very much, and I will read it again tomorrow.</p></section><footer>&copy; x</footer></body></html>"""


def test_article_of_a_page(spark):
    text = (
        "Real & true First paragraph with quite some text in it, so that it is long enough to count. Short."
        " Another longer paragraph, with 1 < 2 and more of it still to come here."
    )
    assert article_text(PAGE) == text
    pages = spark.createDataFrame([(1, "u", PAGE, 1), (2, None, None, 1), (3, "u", "", 1), (4, "u", "<nav>x", 1)], "page_id long, url string, html string, text int")
    assert [tuple(r) for r in extract_main_text(pages).collect()] == [(1, "u", text, len(text)), (2, None, "", 0), (3, "u", "", 0), (4, "u", "", 0)]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_names_around_an_article_do_not_count_against_it():
    text = "A paragraph of the article, with quite some text in it, so that it is long enough to count."
    comment = "<article><p>Great post, I liked it.</p></article>"
    for page in (
        f'<html class="no-sidebar"><body class="has-sidebar"><nav>Home</nav><p>{text}</p></body></html>',
        f'<body><div class="has-sidebar"><div class="sidebar">About us and all that we do.</div><article><p>{text}</p></article></div>',
        f'<div id="search"><main class="no-comments"><p>{text}</p></main></div><footer>x</footer>',
        f'<body class="has-sidebar"><article><p>{text}</p></article><div class="comments">{comment * 3}</div></body>',
    ):
        assert article_text(page) == text


def test_what_stands_in_an_article_stays():
    text = "A paragraph of the article, with quite some text in it, so that it is long enough to count."
    linked = "The whole report is on another page."
    for page, expected in (
        (f'<article><p>{text}</p><svg class="i"/><p>{text}</p></article>', f"{text} {text}"),
        (f"<article><template-card><p>{text}</p></template-card><title-bar></title-bar><p>{text}</p></article>", f"{text} {text}"),
        (f"<article><p>{text}</p><svg><text>Icon</text></svg><template>x</template></article>", text),
        (f'<article class="post category-social"><p>{text}</p></article>', text),
        (f'<div class="content has-sidebar"><p>{text}</p></div><div class="cookie-notice">We use cookies on this page.</div>', text),
    ):
        assert article_text(page) == expected
    # The cut overrules what speaks against a linked sentence between paragraphs, but not against a list of links.
    page = f'<article><p>{text}</p><p><a href="/r">{linked}</a></p><p>{text}</p></article>'
    assert text_blocks(page)[1][1] < 0 and article_text(page) == f"{text} {linked} {text}"
    links = "".join(f'<li><a href="/{i}">{linked}</a></li>' for i in range(5))
    assert article_text(f"<article><p>{text}</p><ul>{links}</ul><p>{text}</p></article>") == f"{text} {text}"


def test_minimum_cut_costs_least():
    draw = random.Random(5)
    for _ in range(200):
        n = draw.randint(1, 7)
        weights = [draw.uniform(-2, 2) for _ in range(n)]
        edges = {pair: draw.uniform(0, 1.5) for pair in itertools.combinations(range(n), 2) if draw.random() < 0.5}

        def cost(side, weights=weights, edges=edges):
            cut = sum(c for (a, b), c in edges.items() if side[a] != side[b])
            return cut + sum(max(w, 0) if not s else max(-w, 0) for w, s in zip(weights, side, strict=True))

        least = min(map(cost, itertools.product([False, True], repeat=n)))
        assert abs(cost(minimum_cut(weights, edges)) - least) < 1e-6


def test_pieces_decode_to_the_text(spark, data_root):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    odd = [None, "", "a  b", " x", "\n a\tb", "▁a ▁", "漢字☃\x00😀", "x" * 5000, " " * 3000, "é" * 2000, "a  b"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(odd)], "doc_id long, text string, pieces int")
    docs = docs.union(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select(F.col("doc_id") + 100, "text", F.lit(1)))
    encoded = encode_sampled(docs, model)
    texts = {r["doc_id"]: r["text"] for r in decode_pieces(encoded, model).collect()}
    assert texts == {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    again = encode_sampled(docs.repartition(3), model)
    assert encoded.exceptAll(again).count() == 0
    assert encode_sampled(docs.limit(0), model).count() == 0


def test_pieces_of_very_long_texts_without_spaces():
    pieces = sampler(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    draw = random.Random(3)
    texts = ["".join(draw.choices(letters, k=300_000)) for letters in ("abcdefghijklmnopqrstuvwxyz", "a", "0123456789abcdef", "漢字中文é")]
    ids, starts = pieces.encode(texts, np.arange(4))
    assert [pieces.decode(ids[a:b].tolist()) for a, b in itertools.pairwise(starts)] == texts
    alone, _ = pieces.encode(texts[:1], np.arange(1))
    assert np.array_equal(alone, ids[: starts[1]])


def test_pieces_are_drawn_by_weight():
    pieces = sampler(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), 0.3)

    def ways(text):
        if not text:
            yield 1.0, ()
        for n in range(1, len(text) + 1):
            if text[:n] in pieces.weights:
                weight, i = pieces.weights[text[:n]]
                for rest, ids in ways(text[n:]):
                    yield weight * rest, (i, *ids)

    ids, starts = pieces.encode(["hat"] * 20_000, np.arange(20_000))
    drawn = Counter(tuple(ids[a:b].tolist()) for a, b in itertools.pairwise(starts))
    expected = {ids: weight for weight, ids in ways(" hat")}
    total = sum(expected.values())
    assert all(abs(drawn[ids] / 20_000 - weight / total) < 0.015 for ids, weight in expected.items())


def test_nearest_vectors(spark, data_root):
    vectors = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").select("vec_id", "embedding")
    odd = [(-1, None), (-2, []), (-3, [0.0] * 64), (-4, [float("nan")] + [1.0] * 63), (-5, [None] + [1.0] * 63), (-20, [1.0, 2.0]), (-40, [1.0, 1.0]), (-6, [1.0, 1.0])]
    both = vectors.union(spark.createDataFrame(odd, vectors.schema))
    found = nearest_vectors(both, F.col("vec_id") % 20 == 0, k=20, candidates=1200, index_rows=900, query_rows=60).toPandas()
    table = vectors.toPandas()
    ids, matrix = table.vec_id.to_numpy(), np.stack(table.embedding).astype(float)
    hits = 0
    for q in np.flatnonzero(ids % 20 == 0):
        scores = matrix @ matrix[q]
        scores[q] = -np.inf
        best = ids[np.lexsort((ids, -scores))[:20]]
        mine = found[found.query_id == ids[q]].sort_values("rank")
        assert mine["rank"].tolist() == list(range(1, 21))
        assert np.allclose(mine.score, matrix[np.searchsorted(ids, mine.vec_id)] @ matrix[q]) and mine.score.is_monotonic_decreasing
        hits += len(set(best) & set(mine.vec_id))
    assert hits >= 0.9 * 20 * (ids % 20 == 0).sum()
    small = found[found.query_id < 0].sort_values(["query_id", "rank"])
    assert small[["query_id", "vec_id", "score"]].values.tolist() == [[-40, -20, 3], [-40, -6, 2], [-20, -40, 3], [-20, -6, 3]]
    assert nearest_vectors(both.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_memory_of_a_search_does_not_grow_with_its_queries():
    vectors = np.random.default_rng(3).standard_normal((2000, 8))
    table = pd.DataFrame({"vec_id": np.arange(2000), "vector": list(vectors)})
    tracemalloc.start()
    found = _searched(table, table, k=3, trees=2, candidates=4000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # The candidates of all queries together are 32 MB.
    assert len(found) == 6000 and peak < 16_000_000
