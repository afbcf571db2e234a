"""The operators of this subpackage applied to the whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.license_scan import scan_licenses
from roadwatch.llm.main_text import extract_main_text
from roadwatch.llm.near_duplicates import near_duplicate_classes
from roadwatch.llm.packing import pack_documents, piece_checksums
from roadwatch.llm.quality_classifier import score_quality, train_quality_model
from roadwatch.llm.quality_rules import apply_quality_rules
from roadwatch.llm.sampled_pieces import encode_sampled
from roadwatch.llm.secret_scan import KINDS, labelled_strings, scan_secrets, train_secret_model
from roadwatch.llm.target_resampling import resample_documents
from roadwatch.llm.token_files import token_checksums, write_token_files
from roadwatch.llm.vector_search import nearest_vectors
from roadwatch.session import scratch_path

END_ID = 2


def is_held_out() -> Column:
    """Whether a document is held out of training, by the remainder of its doc_id's checksum."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files in the shared folder and checksum them from there."""
    path = scratch_path(spark, "tokens")
    write_token_files(table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), END_ID)
    return token_checksums(spark, path)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of the labelled ones that are not held out."""
    docs = table(spark, data_dir, "documents")
    model = train_quality_model(docs, table(spark, data_dir, "labels").where(~is_held_out()))
    return score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the secrets of all documents and list their places, with a digest of those that patterns find."""
    docs = table(spark, data_dir, "documents")
    found = scan_secrets(docs, train_secret_model(labelled_strings(docs)))

    def joined(spans: str) -> str:
        names = ", ".join(f"'{kind}'" for kind in KINDS)
        return f"array_join(transform({spans}, s -> concat_ws(':', array({names})[s.kind], s.start, s.end)), ',')"

    base = "filter(spans, s -> s.kind < 3)"
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = {i})) as bigint)").alias(f"n_{KINDS[i]}") for i in range(3)]
    return found.select(
        "doc_id", *counts, F.expr(f"sha2({joined(base)}, 256)").alias("base_sha256"), F.expr(joined("spans")).alias("spans")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    return extract_main_text(table(spark, data_dir, "pages"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_duplicate_classes(table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document, with cutoffs by language."""
    return apply_quality_rules(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens, with a checksum of each piece's ids."""
    return piece_checksums(pack_documents(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), END_ID))


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled segmentation of every document into the pieces of a SentencePiece vocabulary."""
    encoded = encode_sampled(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def license_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license phrases and passages of every document."""
    return scan_licenses(table(spark, data_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those whose words are like the benchmark's first."""
    drawn = resample_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
