import pytest
from pyspark.sql.functions import col

from portledger.llm.licence_notices import NOTICES
from portledger.llm.licences import UNKNOWN, scan_licences, train_licence_model
from portledger.llm.queries import read_table
from tests.comparison import physical_plan, collect_rows
from tests.llm import corpus
from tests.llm.corpus import prose

# Synthetic test data. None of these sentences appears in the training templates.
HELD_OUT_CASES = {
    "This library is distributed under the terms of the GNU General Public Licence, either version 2.": "gpl",
    "// Licensed under the Apache License, Version 2.0 (the 'License');": "apache",
    "(c) 2031 Example Press. ALL RIGHTS RESERVED.": "proprietary",
    "Photos are shared under CC BY-SA 4.0, thanks!": "cc-by-sa",
    "The data are licensed under CC-BY 4.0": "cc-by",
    "Our code is offered under the MIT license.": "mit",
    "The server is made available under the GNU Affero General Public License.": "agpl",
    "You need a license to fish in public waters.": UNKNOWN,
    "An Apache helicopter landed near the MIT campus.": UNKNOWN,
    "Human rights are universal, and a table was reserved.": UNKNOWN,
    "Er geht mit ihr und mit dem Hund.": UNKNOWN,
}


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return train_licence_model(read_table(spark, data_dir, "documents"))


def run_licence_scan(spark, model, texts, **options) -> list[dict]:
    return collect_rows(
        scan_licences(corpus.make_documents(spark, texts), model, **options).orderBy(
            "doc_id"
        )
    )


def test_classifies_standard_and_held_out_notices(spark, model):
    expected = {
        template: family
        for family, templates in NOTICES.items()
        for template in templates
    } | HELD_OUT_CASES
    assert {
        row["text"]: row["licence"]
        for row in run_licence_scan(spark, model, list(expected))
    } == expected


def test_detects_licence_in_exactly_the_documents_with_a_notice(spark, data_dir, model):
    scanned_df = scan_licences(read_table(spark, data_dir, "documents"), model)
    has_notice = col("text").rlike("(?i)licensed under|MIT License|rights reserved")
    outcomes_df = scanned_df.select(has_notice, col("licence") != UNKNOWN)
    assert set(map(tuple, outcomes_df.collect())) == {(True, True), (False, False)}


def test_scans_every_paragraph_of_long_text(spark, model):
    last_paragraph = f"{prose(1, 3000)} Licensed under the MIT License"
    text = "\n".join(["All rights reserved.", *map(prose, range(500)), last_paragraph])
    (row,) = run_licence_scan(spark, model, [text])
    assert [(notice["paragraph"], notice["family"]) for notice in row["notices"]] == [
        (1, "proprietary"),
        (502, "mit"),
    ]
    assert (row["licence"], row["licences"]) == ("proprietary", ["mit", "proprietary"])


def test_unconfirmed_prediction_is_reported_but_not_assigned(spark, model):
    (row,) = run_licence_scan(spark, model, ["Rights reserved"])
    assert [(n["family"], n["similarity"], n["confirmed"]) for n in row["notices"]] == [
        ("proprietary", 0.5, False)
    ]
    assert (row["licence"], row["licences"]) == (UNKNOWN, [])


def test_scan_plan_has_no_python_udf_or_shuffle(spark, data_dir, model):
    plan = physical_plan(scan_licences(read_table(spark, data_dir, "documents"), model))
    assert "Python" not in plan and "Exchange" not in plan


def test_edge_case_rows_with_model_trained_on_empty_table(spark):
    model = train_licence_model(corpus.make_documents(spark, []))
    scanned_rows = collect_rows(
        scan_licences(corpus.make_edge_case_documents(spark), model)
    )
    corpus.assert_clashing_columns_preserved(scanned_rows)
    assert [(row["licence"], row["notices"]) for row in scanned_rows] == [
        (UNKNOWN, [])
    ] * len(corpus.EDGE_CASE_DOCUMENTS)
    assert run_licence_scan(spark, model, []) == []


def test_trains_on_edge_case_rows_with_custom_notices(spark):
    # Synthetic notices.
    notices = {
        "house": ["Shared under the Example House Terms"],
        "closed": ["For internal eyes only"],
    }
    model = train_licence_model(corpus.make_edge_case_documents(spark), notices)
    assert [
        row["licence"]
        for row in run_licence_scan(spark, model, ["For internal eyes only.", "x"])
    ] == ["closed", UNKNOWN]
