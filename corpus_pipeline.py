"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept.  Between stages they are written to the
folder that ``spark.checkpoint.dir`` names and read again, so a lost executor never costs a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm import queries
from roadwatch.llm.near_duplicates import near_duplicate_classes
from roadwatch.llm.packing import pack_documents
from roadwatch.llm.quality_classifier import keep_good, train_quality_model
from roadwatch.llm.quality_rules import keep_by_rules
from roadwatch.llm.secret_scan import labelled_strings, mask_secrets, secret_spans, train_secret_model
from roadwatch.session import scratch_path


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier scores below one half."""
    return keep_good(docs, train_quality_model(docs, queries.table(spark, sf_dir, "labels")))


def check_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail the quality rules."""
    return keep_by_rules(docs, queries.table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies, the one with the smallest doc_id; null comes last.

    Rows are told apart by numbers of their own, as several may share a doc_id or have none.  The numbers
    are written with the rows, so that they stay the same whenever the rows are read.
    """
    path = scratch_path(spark, "numbered")
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    numbered.write.parquet(path)
    numbered = spark.read.schema(numbered.schema).parquet(path)
    classes = near_duplicate_classes(numbered.select(F.col("_row").alias("doc_id"), "text")).where("class_size > 1")
    members = classes.select(F.col("doc_id").alias("_row"), "class_id").join(numbered.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row"))["_row"].alias("kept")
    copies = members.join(members.groupBy("class_id").agg(first), "class_id").where("_row <> kept").select("_row")
    return numbered.join(copies, "_row", "left_anti").select(docs.columns)


def mask_found_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mask."""
    ratios = train_secret_model(labelled_strings(docs))
    # An array of one, so that the spans are found once and need no column.
    masked = F.get(F.transform(F.array(secret_spans(F.col("text"), ratios)), lambda spans: mask_secrets(F.col("text"), spans)), 0)
    return docs.withColumn("text", masked).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of at most 4096 tokens."""
    return pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"), queries.END_ID)


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", check_rules),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_found_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; the result is the last stage's."""
    kept = queries.table(spark, sf_dir, "documents")
    root = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, kept, sf_dir)
        result.write.parquet(f"{root}/{number}")
        kept = spark.read.schema(result.schema).parquet(f"{root}/{number}")
    return kept
