"""Find secrets in texts: by patterns, and by a comparison of two character Markov models.

The patterns find values assigned to names such as ``password``, access keys and long runs of
hexadecimal digits.  Of the other strings of 12 characters or more, those are secrets that a model of random strings explains much better
than a model of ordinary words and identifiers: the log-likelihood ratio, summed over the
string's character pairs, reaches a threshold.  Both models are trained from labelled strings.

Everything here is a DataFrame expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "random")
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
STRING = "[A-Za-z0-9+/_=-]{12,}"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Words that names in programs, paths and product codes are made of; ordinary strings are trained from them too.
NAME_WORDS = (
    "get set is has add remove create update delete find load save read write open close start stop run main test user name id key value"
    " list map set array string object index count size length type class method function module package import export config setting"
    " option default version build release master branch source target input output file path folder directory local system service"
    " server client request response session context handler manager factory provider controller model view component button window"
    " screen page image video audio color style script json xml html http https www com org net java python javascript example sample"
    " usr lib bin etc var tmp home src app api node pool data base table column row query cache memory thread process worker queue event"
    " listener message notification error exception warning info debug log logger date time stamp order item product part number customer"
    " account address email phone payment price total summary report analysis control center network connection socket stream"
)
SPANS = "array<struct<start:bigint,kind:int,end:bigint,value:string>>"


def _spans(text: Column, pattern: str, kind: str, value_group: int = 0) -> Column:
    """The pattern's matches from left to right, with start and end in characters.

    The texts between the matches give the distances.
    """
    matches = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("value"),
    )
    empty = F.array().cast(SPANS)

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + F.char_length(match["gap"])
        end = start + F.char_length(match["whole"])
        span = F.struct(
            start.cast("long").alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.cast("long").alias("end"), match["value"].alias("value")
        )
        return F.struct(end.cast("long").alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    # The last gap has no match after it.
    found = F.aggregate(
        F.filter(matches, lambda m: m["whole"].isNotNull()),
        F.struct(F.lit(0).cast("long").alias("at"), empty.alias("found")),
        add,
        lambda state: state["found"],
    )
    return F.when(text.rlike(pattern), found).otherwise(empty)


def _score(value: Column, ratios: Column) -> Column:
    """The summed log-likelihood ratio of the value's character pairs."""
    n = len(LETTERS)
    places = F.transform(
        F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.position(c, F.lit(LETTERS)) - 1
    )
    return F.aggregate(
        places,
        F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum")),
        lambda s, c: F.struct(
            c.alias("last"), (s["sum"] + F.when(s["last"] < 0, 0.0).otherwise(F.get(ratios, s["last"] * n + c))).alias("sum")
        ),
        lambda s: s["sum"],
    )


def labelled_strings(docs: DataFrame, sample: int = 2000) -> DataFrame:
    """Strings to train from: value and is_random, made from at most ``sample`` documents chosen by a hash of doc_id.

    The ordinary strings are the documents' words and identifiers of four characters or more, without what the patterns
    call secret, and names made of these words and of NAME_WORDS in the usual ways: joined by capitals, underscores, hyphens or
    slashes, some with a date or a number.  The random ones are digests of the texts, written in hexadecimal digits and in base 64.
    """
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").where("text is not null")
    plain = F.regexp_replace(F.col("text"), f"{ASSIGN}|{ACCESS}|{HEX}", " ")
    words = texts.select(F.regexp_extract_all(plain, F.lit("[A-Za-z0-9+/_=-]{4,}"), F.lit(0)).alias("words"), "text")
    known = F.split(F.lit(NAME_WORDS), " +")
    # Every text gives the known words in an order of its own.
    mixed = words.select("words", F.transform(known, lambda w: F.struct(F.xxhash64("text", w).alias("place"), w.alias("word"))).alias("known"))
    mixed = mixed.select("words", F.sort_array("known")["word"].alias("known"))
    number = "if(i % 3 = 0, cast(abs(hash(w)) % 100 as string), '')"
    names = "flatten(transform(slice({0}, 1, greatest(size({0}) - 2, 0)), (w, i) -> array(" + ", ".join([
        "concat(w, initcap({0}[i + 1]), initcap({0}[i + 2]), " + number + ")",
        "concat(initcap(w), initcap({0}[i + 1]), initcap({0}[i + 2]))",
        "concat_ws('_', w, {0}[i + 1], {0}[i + 2])",
        "concat_ws('_', upper(w), upper({0}[i + 1]))",
        "concat_ws('-', w, {0}[i + 1], concat({0}[i + 2], " + number + "))",
        "concat(initcap(w), upper(left({0}[i + 1], 1)), abs(hash(w)) % 100, initcap({0}[i + 2]))",
        "concat_ws('_', upper(w), cast(abs(xxhash64(w)) as string))",
        "concat_ws('-', w, 2000 + abs(hash(w)) % 30, lpad(abs(hash(w)) % 12 + 1, 2, '0'), lpad(abs(hash(w)) % 28 + 1, 2, '0'))",
        "concat('/', w, '/', {0}[i + 1], '/', {0}[i + 2], " + number + ")",
    ]) + ")))"
    ordinary = mixed.select(F.explode(F.concat("words", F.expr(names.format("known")), F.expr(names.format("slice(words, 1, 50)")))).alias("value"))
    digests = F.array(*[F.sha2(F.concat(F.lit(str(i)), F.col("text")), 256) for i in range(4)])
    random = texts.select(F.explode(digests).alias("digest")).select(
        F.explode(F.array("digest", F.upper("digest"), *[F.base64(F.unhex("digest"))] * 4)).alias("value")
    )
    return ordinary.withColumn("is_random", F.lit(False)).union(random.withColumn("is_random", F.lit(True)))


def train_secret_model(strings: DataFrame) -> list[float]:
    """The log-likelihood ratio, random to ordinary, of each pair of characters, from labelled strings.

    At most one count for each pair and label reaches the driver.  Every pair counts once more
    than it occurs, so an empty table gives ratios of zero.
    """
    n = len(LETTERS)
    pairs = strings.where("length(value) > 1").select(
        "is_random", F.explode(F.expr("transform(sequence(1, length(value) - 1), i -> substring(value, i, 2))")).alias("pair")
    )
    counts = {(r["is_random"], r["pair"]): r["count"] for r in pairs.groupBy("is_random", "pair").count().collect()}
    tables = []
    for label in (True, False):
        rows = [[1 + counts.get((label, a + b), 0) for b in LETTERS] for a in LETTERS]
        tables.append([math.log(count / sum(row)) for row in rows for count in row])
    assert len(tables[0]) == n * n
    return [a - b for a, b in zip(*tables, strict=True)]


def secret_spans(text: Column, ratios: list[float], threshold: float = 12.0) -> Column:
    """The secrets of a text by start and then kind; none for null.

    A span has start and end (in code points, the end exclusive), kind (its place in KINDS) and value.
    A string that overlaps a pattern's match is left to the pattern.
    """
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    text = F.coalesce(text.cast("string"), F.lit(""))
    assigned = F.filter(_spans(text, ASSIGN, "assign", 1), lambda s: F.char_length(s["value"]) >= 8)
    random = F.filter(_spans(text, STRING, "random"), lambda s: _score(s["value"], table) >= threshold)
    both = F.struct(F.concat(assigned, _spans(text, ACCESS, "access"), _spans(text, HEX, "hex")).alias("base"), random.alias("random"))

    def merged(found: Column) -> Column:
        apart = F.filter(
            found["random"], lambda r: ~F.exists(found["base"], lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"]))
        )
        return F.array_sort(F.concat(found["base"], apart))

    # An array of one, so that each pattern runs once however often its spans are used.
    return F.get(F.transform(F.array(both), merged), 0)


def scan_secrets(docs: DataFrame, ratios: list[float], threshold: float = 12.0) -> DataFrame:
    """All secrets of each whole text: doc_id and spans, as ``secret_spans`` has them.

    Null and empty texts have none; repeated rows are scanned each.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), secret_spans(F.col("text"), ratios, threshold).alias("spans"))


def mask_secrets(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every span replaced by the mask; overlapping spans share one."""
    state = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("done"))

    def add(s: Column, span: Column) -> Column:
        between = F.substring(text, (s["at"] + 1).cast("int"), F.greatest(span["start"] - s["at"], F.lit(0)).cast("int"))
        part = F.when(span["start"] >= s["at"], F.concat(s["done"], between, F.lit(mask))).otherwise(s["done"])
        return F.struct(F.greatest(span["end"], s["at"]).alias("at"), part.alias("done"))

    rest = F.aggregate(spans, state, add, lambda s: F.concat(s["done"], F.substring(text, (s["at"] + 1).cast("int"), F.lit(2**31 - 1))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)
