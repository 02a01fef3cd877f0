"""Corpus jobs as functions of `(spark, sf_dir)`, where `sf_dir` contains one `<table>.parquet` per table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, format_string, lit, sha2

from portledger.files import literal
from portledger.llm import bpe
from portledger.llm.extraction import extract_main_text
from portledger.llm.language import identify_languages, train_language_model
from portledger.llm.licences import scan_licences, train_licence_model
from portledger.llm.mixing import MixConfig, mix_sources
from portledger.llm.quality import STAT_COLUMNS, apply_quality_rules
from portledger.llm.search import quantize, top_inner_products
from portledger.llm.simhash import near_duplicate_groups
from portledger.llm.texts import word_count
from portledger.scratch import materialize

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(literal(f"{str(sf_dir).rstrip('/')}/{name}.parquet"))


def tokenize(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add each document's packed token ids, plus SHA-256 digests of the ids and of the decoded bytes."""
    ranks = bpe.read_ranks(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    digests = {
        "ids_sha256": sha2("packed_ids", 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return bpe.encode_and_decode(documents, ranks).withColumns(digests).drop("decoded")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the digests used to verify that its encoding is lossless."""
    documents = read_table(spark, sf_dir, "documents")
    return tokenize(documents).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics, counts of removed source boilerplate, and quality flags."""
    evaluated = apply_quality_rules(read_table(spark, sf_dir, "documents"))
    result_cols = (
        "base_failed",
        "kept",
        "depleted",
        "n_removed_lines",
        "n_removed_words",
    )
    return evaluated.select("doc_id", *STAT_COLUMNS, *result_cols)


def training_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample a mix 1.5 times the corpus size, with near-uniform source weights and at most four epochs per source."""
    documents = read_table(spark, sf_dir, "documents")
    token_counts = materialize(
        documents.select("doc_id", "source", word_count(col("text")).alias("n_tokens"))
    )
    return mix_sources(
        token_counts,
        MixConfig(budget=1.5, target_entropy=0.99, max_epochs=4),
        col("n_tokens"),
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, excluding the third of the documents marked `held_out` from training."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    documents = read_table(spark, sf_dir, "documents").withColumn("held_out", held_out)
    model = train_language_model(documents.filter("NOT held_out"))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every fiftieth embedding, quantized to 8-bit precision."""
    vectors = read_table(spark, sf_dir, "embeddings").withColumn(
        "embedding", quantize(col("embedding"), 256)
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licence family and the paragraphs that declare it."""
    documents = read_table(spark, sf_dir, "documents")
    return scan_licences(documents, train_licence_model(documents)).select(
        "doc_id", "licence", "licences", "notices"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's main text and the number of its blocks that belong to the site template."""
    extracted = extract_main_text(read_table(spark, sf_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", "n_chars", "n_blocks", "n_template_blocks"
    )
