import hashlib

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from portledger.llm.queries import read_table
from portledger.scratch import materialize
from tests.comparison import collect_rows
from tests.llm import corpus
from tests.llm.corpus import DOCUMENTS_SCHEMA, prose, table


def run_stages(spark, docs_df) -> dict[str, list[dict]]:
    results, columns = {}, docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, ""))
        results[name] = collect_rows(docs_df)
    return results


def with_lengths(df):
    return df.withColumn("n_chars", length("text").cast("long"))


def test_each_stage_filters_expected_documents(spark):
    clean_rows = [
        (
            100 + n,
            f"{prose(100 + n, 80, language)}\nBack to top",
            language,
            "big" if n % 4 else "small",
        )
        for n, language in enumerate(["aa", "bb", "cc"] * 20)
    ]
    unknown_language_row = (
        200,
        " ".join(f"сло{chr(0x430 + n % 32)}во{chr(0x430 + n // 3)}" for n in range(80)),
        None,
        "big",
    )
    repetitive_row = (201, "kalo mine " * 50, "aa", "big")
    duplicate_row = (202, *clean_rows[0][1:])
    docs_df = with_lengths(
        table(
            spark,
            DOCUMENTS_SCHEMA,
            [*clean_rows, unknown_language_row, repetitive_row, duplicate_row],
        )
    )
    results = run_stages(spark, docs_df)
    ids_by_stage = {
        name: sorted(row["doc_id"] for row in rows) for name, rows in results.items()
    }

    clean_ids = [row[0] for row in clean_rows]
    assert ids_by_stage["language_id"] == [*clean_ids, 201, 202]
    assert ids_by_stage["quality_rules"] == [*clean_ids, 202]
    assert all(
        "\n" not in row["text"] and row["n_chars"] == len(row["text"])
        for row in results["quality_rules"]
    )
    assert ids_by_stage["simhash_near_dedup"] == clean_ids
    assert (
        sorted(row["source"] for row in results["source_mixing"])
        == ["big"] * 33 + ["small"] * 15
    )
    digests = {
        row["doc_id"]: hashlib.sha256(row["text"].encode()).hexdigest()
        for row in results["source_mixing"]
    }
    assert {
        row["doc_id"]: row["decoded_sha256"] for row in results["byte_bpe"]
    } == digests


def test_edge_case_rows_and_column_name_collisions(spark):
    clashing_columns = dict.fromkeys(
        ["rejected", "kept", "score", "epoch", "n_tokens"], lit("mine")
    )
    results = run_stages(
        spark,
        with_lengths(corpus.make_edge_case_documents(spark)).withColumns(
            clashing_columns
        ),
    )
    corpus.assert_clashing_columns_preserved(results["source_mixing"])
    assert all(
        row[name] == "mine"
        for row in results["source_mixing"]
        for name in clashing_columns
    )
    assert len(results["simhash_near_dedup"]) == 5 and len(results["byte_bpe"]) == len(
        results["source_mixing"]
    )


def test_empty_table(spark):
    assert not any(
        run_stages(spark, with_lengths(corpus.make_documents(spark, []))).values()
    )


def test_rerun_on_sample_documents_skips_completed_stages(
    spark, data_root, tmp_path, monkeypatch
):
    input_dir = str(data_root / "sf0.001")
    encoded_rows = collect_rows(corpus_pipeline.run(spark, input_dir, tmp_path))
    assert (
        len({row["doc_id"] for row in encoded_rows})
        == len({row["decoded_sha256"] for row in encoded_rows})
        == len(encoded_rows)
    )
    assert len(encoded_rows) / read_table(
        spark, input_dir, "documents"
    ).count() == pytest.approx(0.7, abs=0.15)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, input_dir, tmp_path).count() == len(encoded_rows)
