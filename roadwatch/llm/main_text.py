"""Extract the article of a web page by a minimum cut through its text blocks.

A page is cut into blocks at its block elements.  Signs such as the elements around a block, their
class names, the block's length and its share of links make it cost something to call the block
boilerplate, or to call it content; these costs are the capacities from the source and to the sink.
Names such as ``has-sidebar`` don't count against the whole page or what encloses its article.
Neighbours on the page and in the document tree are joined by edges, which it costs to part, so a linked sentence between
paragraphs stays with them and a list of links does not.  The minimum cut is the
cheapest labelling; the blocks on the source's side are the article.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])(?:\"[^\"]*\"|'[^']*'|[^'\">])*+(?<=/)>"
    r"|<(?P<raw>script|style|title|textarea|noscript|iframe|template|svg)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
    r"|<[/!?a-z][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.IGNORECASE)
#: Elements inside a line of text: they neither end a block nor enclose others.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub"
    " sup time tt u var wbr".split()
)
#: Elements that end a block and enclose nothing that counts.
BREAKS = frozenset("br hr p h1 h2 h3 h4 h5 h6 li dt dd tr td th link meta base source track col embed area param".split())
#: What it speaks for or against being content when a block lies inside such an element.
ELEMENTS = {
    "article": 4.0, "main": 3.0, "nav": -9.0, "footer": -9.0, "aside": -9.0, "form": -9.0, "header": -6.0, "menu": -9.0,
    "button": -9.0, "select": -9.0, "dialog": -9.0, "head": -9.0,
}
AGAINST = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar navigation"
    " breadcrumb breadcrumbs footer masthead cookie cookies consent gdpr notice alert newsletter subscribe subscription share"
    " sharing social related recommended recommendations comment comments reply replies discussion disqus widget popup modal"
    " login signup search pagination pager toolbar complementary contentinfo".split()
)
#: A name that begins so tells what an element has or is about, such as has-sidebar or category-social, not what it is.
ABOUT = frozenset("has no with without category tag topic".split())
FOR = frozenset("article content story post entry main".split())
NEAR, SAME_PARENT = 0.4, 0.8


def _names_weight(rest: str) -> float:
    if "=" not in rest:
        return -9.0 if re.search(r"\bhidden\b", rest, re.IGNORECASE) else 0.0
    names = [re.findall(r"[a-z]+", name) for value in NAMED.findall(rest) for name in value.lower().split()]
    words = {w for name in names if name and name[0] not in ABOUT for w in name}
    return -9.0 if words & AGAINST else 2.0 if words & FOR else 0.0


def _element_weights(tree: list[tuple[str, int, float, float]], blocks: list[tuple[str, float, int]]) -> list[float]:
    """What each element and those around it speak for together.

    Names don't count against html, body and main, nor against what encloses a main or an article.  Articles of less
    than half the longest one's length are left out of this: they may be comments or teasers in a box of their own.
    """
    encloses = [False] * len(tree)
    if any(against for *_, against in tree):
        length = [0] * len(tree)
        for text, _, parent in blocks:
            length[parent] += len(text)
        for i in range(len(tree) - 1, 0, -1):
            length[tree[i][1]] += length[i]
        longest = max((n for n, (name, *_) in zip(length, tree, strict=True) if name == "article"), default=0)
        for i in range(len(tree) - 1, 0, -1):
            name, parent, _, _ = tree[i]
            if encloses[i] or name == "main" or name == "article" and 2 * length[i] >= longest:
                encloses[parent] = True
    weights = [0.0]
    for i, (name, parent, weight, against) in enumerate(tree[1:], 1):
        spared = encloses[i] or name in ("html", "body", "main")
        weights.append(weights[parent] + weight + (0.0 if spared else against))
    return weights


def text_blocks(page: str) -> list[tuple[str, float, int]]:
    """Each block's text, what speaks for it (negative: against it), and the number of its parent element."""
    blocks: list[tuple[str, float, int]] = []
    stack: list[tuple[str, int]] = [("", 0)]
    # Of each element: its name, its parent, what it speaks for, and what its class, id and role speak against.
    tree: list[tuple[str, int, float, float]] = [("", 0, 0.0, 0.0)]
    words: list[str] = []
    linked = size = 0
    in_link = heading = False
    has_article = False
    at = 0

    def end_block() -> None:
        nonlocal words, linked, size, heading
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            weight = min(len(text), 200) / 100 - 0.5 - 3.0 * (linked > 0.5 * size) + 3.0 * heading
            blocks.append((text, weight, stack[-1][1]))
        words, linked, size = [], 0, 0

    def add(text: str) -> None:
        nonlocal linked, size
        if text:
            words.append(text)
            size += len(text)
            linked += len(text) * in_link

    for token in TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                in_link = not token["end"]
            continue
        end_block()
        heading = name == "h1" and not token["end"]
        if name in BREAKS:
            continue
        if token["end"]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
        elif not token["rest"].endswith("/"):
            weight, named = ELEMENTS.get(name, 0.0), _names_weight(token["rest"])
            against = named if named < 0 and "=" in token["rest"] else 0.0
            has_article |= name in ("article", "main")
            tree.append((name, stack[-1][1], weight + named - against, against))
            stack.append((name, len(tree) - 1))
    add(page[at:])
    end_block()
    weights = _element_weights(tree, blocks)
    blocks = [(text, weights[parent] + weight, parent) for text, weight, parent in blocks]
    if has_article and any(weight > 0 for _, weight, _ in blocks):
        blocks = [(text, weight - 2.5, parent) for text, weight, parent in blocks]
    return blocks


def minimum_cut(weights: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes lie on the source's side of a minimum cut.

    A positive weight is the capacity from the source, a negative one that to the sink.  A
    node whose weight exceeds all its edges together is on that side in every minimum
    cut, so it is merged with it first; augmenting paths settle the others.
    """
    n = len(weights)
    joined: list[dict[int, float]] = [{} for _ in range(n)]
    for (a, b), capacity in edges.items():
        joined[a][b] = joined[a].get(b, 0.0) + capacity
        joined[b][a] = joined[b].get(a, 0.0) + capacity
    weights, side = list(weights), [None] * n
    waiting = deque(range(n))
    while waiting:
        i = waiting.popleft()
        if side[i] is None and abs(weights[i]) >= sum(joined[i].values()):
            side[i] = weights[i] > 0
            for j, capacity in joined[i].items():
                del joined[j][i]
                weights[j] += capacity if side[i] else -capacity
                waiting.append(j)
            joined[i] = {}
    rest = [i for i in range(n) if side[i] is None]
    if rest:
        source, sink = n, n + 1
        left: dict[int, dict[int, float]] = {i: dict(joined[i]) for i in rest} | {source: {}, sink: {}}
        for i in rest:
            left[source][i], left[i][source] = max(weights[i], 0.0), 0.0
            left[i][sink], left[sink][i] = max(-weights[i], 0.0), 0.0
        while True:
            before = {source: source}
            queue = deque([source])
            while queue and sink not in before:
                i = queue.popleft()
                for j, capacity in left[i].items():
                    if capacity > 1e-9 and j not in before:
                        before[j] = i
                        queue.append(j)
            if sink not in before:
                break
            path = [sink]
            while path[-1] != source:
                path.append(before[path[-1]])
            steps = list(zip(path[1:], path, strict=False))
            flow = min(left[a][b] for a, b in steps)
            for a, b in steps:
                left[a][b] -= flow
                left[b][a] += flow
        for i in rest:
            side[i] = i in before
    return [bool(x) for x in side]


def article_text(page: str | None) -> str:
    """The text of the page's article, its blocks joined by spaces; empty if there is none."""
    blocks = text_blocks(page or "")
    edges: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, (_, _, parent) in enumerate(blocks):
        if i:
            edges[i - 1, i] = NEAR
        if parent in last:
            edges[last[parent], i] = edges.get((last[parent], i), 0.0) + SAME_PARENT
        last[parent] = i
    kept = minimum_cut([weight for _, weight, _ in blocks], edges)
    return " ".join(text for (text, _, _), keep in zip(blocks, kept, strict=True) if keep)


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            some = batch.slice(first, 500)
            texts = [article_text(page) for page in some.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [some.column("page_id"), some.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of each page: page_id, url, text and n_chars, its code points.

    Character references are decoded and white space is reduced to single spaces.  A null or
    empty page, or one of boilerplate alone, has an empty text; repeated rows are extracted each.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")
    )
    return rows.mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
