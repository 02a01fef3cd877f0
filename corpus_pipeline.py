"""From raw documents to a tokenised training mix, in five stages that each store their result as Parquet.

Each stage takes the session, the previous stage's output and the input table directory. It processes only the
documents passed to it, and every stage but the last preserves column names and order. Nulls, duplicate rows,
extra columns and empty input are handled as documented by the stage's operator.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from portledger.files import Folder, literal
from portledger.llm.frames import pack_row, unpack_row
from portledger.llm.language import identify_languages, train_language_model
from portledger.llm.mixing import MixConfig, mix_sources
from portledger.llm.quality import apply_quality_rules
from portledger.llm.queries import read_table, tokenize
from portledger.llm.simhash import SimHash, drop_near_duplicates
from portledger.scratch import create_scratch_folder, scratch_scope
from portledger.session import build_session

# Sample 80% of the tokens, balancing sources as evenly as possible without repeating any document.
MIX_CONFIG = MixConfig(budget=0.8, target_entropy=1.0, max_epochs=1.0)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents it cannot classify confidently."""
    classified_df = identify_languages(
        pack_row(docs, text=col("text")), train_language_model(docs)
    )
    return unpack_row(classified_df.filter("NOT rejected"), {})


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip each source's boilerplate lines and drop documents that are short, repetitive or mostly boilerplate."""
    filtered_df = apply_quality_rules(_pack_with_input_columns(docs)).filter("kept")
    return unpack_row(
        filtered_df, {"text": col("text"), "n_chars": length("text").cast("long")}
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first of each group of exact and near duplicates."""
    return drop_near_duplicates(docs, SimHash(shingle_words=3, max_distance=3))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents from each source according to `MIX_CONFIG`."""
    return unpack_row(
        mix_sources(_pack_with_input_columns(docs), MIX_CONFIG, positions=False), {}
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its packed token ids, plus SHA-256 digests of the ids and the decoded text."""
    return tokenize(docs).select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "lang",
        "source",
        "packed_ids",
    )


def _pack_with_input_columns(docs: DataFrame) -> DataFrame:
    """Pack each row alongside the operator's input columns, so its output cannot overwrite the caller's columns."""
    return pack_row(docs, doc_id=col("doc_id"), text=col("text"), source=col("source"))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each),
    ("source_mixing", balance_sources),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Each stage writes to a subfolder of `output_dir` named after it, by default under `spark.checkpoint.dir`.
    Stages whose output is already complete are skipped, so an interrupted run can resume.
    """
    output_folder = Folder(spark, output_dir or create_scratch_folder(spark))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not output_folder.has(name):
            temp_name = f"{name}.{uuid.uuid4().hex}.draft"
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(output_folder.child(temp_name))
            output_folder.rename(temp_name, name)
        docs = spark.read.parquet(literal(output_folder.child(name)))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the stages' results")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
