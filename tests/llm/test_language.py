import zlib

import numpy as np
import pytest

from portledger.llm import queries
from portledger.llm.language import (
    UNDETERMINED,
    TrainingConfig,
    identify_languages,
    train_language_model,
)
from tests.comparison import collect_rows
from tests.llm import corpus
from tests.llm.corpus import DOCUMENTS_SCHEMA, SYLLABLES, prose, table

FAST_TRAINING_CONFIG = TrainingConfig(max_documents=90, steps=400)
LANGUAGES = ["aa"] * 300 + ["bb"] * 40 + ["cc"] * 20
LABELLED_DOCUMENTS = [
    (doc_id, prose(doc_id, 40, language), language, "site")
    for doc_id, language in enumerate(LANGUAGES)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        table(spark, DOCUMENTS_SCHEMA, LABELLED_DOCUMENTS), FAST_TRAINING_CONFIG
    )


def test_held_out_accuracy_on_sample_documents(spark, data_dir):
    labels = dict(
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "lang")
        .collect()
    )
    predictions = collect_rows(queries.predicted_languages(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in predictions
    )
    held_out = [row for row in predictions if row["held_out"]]
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]] and not row["rejected"]
                for row in held_out
            ]
        )
        > 0.98
    )
    assert len(predictions) == len(labels) and all(
        0 <= row["score"] <= 1 for row in predictions
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (i, text, "leak" if zlib.crc32(b"%d" % i) % 3 == 1 else lang, source)
        for i, text, lang, source in LABELLED_DOCUMENTS
    ]
    table(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert {
        row["lang_pred"]
        for row in collect_rows(queries.predicted_languages(spark, tmp_path))
    } == set(SYLLABLES)


def test_learns_rare_languages_and_rejects_unknown_scripts(model):
    for language in SYLLABLES:
        assert model.predict(prose(1000, 12, language))[::2] == (language, False)
    for unknown_script_text in (
        "Это предложение написано на языке, которого модель никогда не видела",
        "这句话是用模型从未见过的语言写成的",
    ):
        language, _, rejected = model.predict(unknown_script_text)
        assert language in SYLLABLES and rejected


def test_uninformative_labels_keep_rejection_rate_low(spark):
    rows = [
        (doc_id, prose(doc_id, 40), "xyz"[doc_id % 3], "site") for doc_id in range(150)
    ]
    model = train_language_model(
        table(spark, DOCUMENTS_SCHEMA, rows), TrainingConfig(steps=400)
    )
    assert np.mean([model.predict(text)[2] for _, text, *_ in rows]) < 0.2


def test_prediction_uses_full_text(model):
    assert model.predict(f"{prose(1, 5000, 'aa')} {prose(2, 20_000, 'bb')}")[0] == "bb"


def test_training_is_independent_of_row_order_and_partitioning(spark, model):
    retrained = train_language_model(
        table(spark, DOCUMENTS_SCHEMA, LABELLED_DOCUMENTS[::-1]).repartition(3),
        FAST_TRAINING_CONFIG,
    )
    assert (
        np.array_equal(retrained.embeddings, model.embeddings)
        and retrained.threshold == model.threshold
    )


def test_handles_edge_case_rows(spark):
    documents = corpus.make_edge_case_documents(spark)
    predictions = collect_rows(
        identify_languages(
            documents, train_language_model(documents, FAST_TRAINING_CONFIG)
        )
    )
    corpus.assert_clashing_columns_preserved(predictions)
    assert len(predictions) == len(corpus.EDGE_CASE_DOCUMENTS)
    for row in predictions:
        if row["doc_id"] in (1, 2, 3, 4):
            assert (row["lang_pred"], row["score"], row["rejected"]) == (
                UNDETERMINED,
                0,
                True,
            )
        else:
            assert row["lang_pred"] == (row["lang"] or "bb")


@pytest.mark.parametrize(
    ("training_texts", "expected"),
    [([], (UNDETERMINED, 0, False)), (["kalo"], ("aa", 1, False))],
)
def test_handles_empty_or_single_language_training_set(spark, training_texts, expected):
    model = train_language_model(corpus.make_documents(spark, training_texts))
    assert model.predict("some words") == expected
    assert identify_languages(corpus.make_documents(spark, []), model).collect() == []
