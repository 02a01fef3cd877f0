import re
from collections import Counter

import pytest

from portledger.definitions import load_sql
from portledger.llm import queries
from portledger.llm.quality import STAT_COLUMNS, QualityThresholds, apply_quality_rules
from portledger.llm.recurrence import BROADCAST_KEYS
from portledger.session import session_settings
from tests.comparison import assert_same_table, collect_rows, run_duckdb
from tests.llm import corpus
from tests.llm.corpus import DOCUMENTS_SCHEMA, prose, table


@pytest.fixture(params=["broadcast", "join"])
def either_plan(request, spark):
    if request.param == "join":
        request.getfixturevalue("as_if_large")
    with session_settings(
        spark, {BROADCAST_KEYS.name: "-1"} if request.param == "join" else {}
    ):
        yield


def reference_text_statistics(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def run_quality_filter(spark, rows, **thresholds) -> dict[int, dict]:
    result_df = apply_quality_rules(
        table(spark, DOCUMENTS_SCHEMA, rows), QualityThresholds(**thresholds)
    )
    return {row["doc_id"]: row for row in collect_rows(result_df)}


def test_statistics_match_reference_sql(spark, data_dir):
    stats_df = queries.quality_verdicts(spark, data_dir).select(
        "doc_id", *STAT_COLUMNS, "base_failed"
    )
    assert_same_table(stats_df, run_duckdb(data_dir, load_sql("text_statistics")))


def test_statistics_and_base_thresholds_match_hand_computed_values(spark):
    half_repeated = " ".join([prose(1, 15), prose(2, 30), prose(1, 15)])
    texts = [
        "a b c <x>\n\na b c é\na b c é",
        prose(3, 49),
        prose(3, 50),
        half_repeated,
        half_repeated + " x x x x",
    ]
    results = run_quality_filter(
        spark, [(doc_id, text, "aa", "site") for doc_id, text in enumerate(texts)]
    )
    assert [results[0][name] for name in STAT_COLUMNS] == [12, 14, 2, 1, 11]
    assert [results[doc_id]["base_failed"] for doc_id in range(1, 5)] == [
        True,
        False,
        False,
        True,
    ]


def test_removes_lines_above_host_threshold_and_rejects_depleted_documents(
    spark, either_plan
):
    notice = prose(99, 60)
    footers = [
        "Posted on 1 May!",
        "posted  on 2 may",
        "POSTED ON 3 MAY.",
        "Posted on 4 May",
        "Posted on 5 May",
    ]
    rows = [
        (n, f"{notice}\n{prose(n)}\n\n---\n{footer}", "aa", "busy")
        for n, footer in enumerate(footers)
    ]
    rows += [(10, f"{prose(10, 10)}\n{notice}", "aa", "busy")]
    rows += [
        (20 + n, f"{notice}\n{prose(20 + n, 400)}\n{notice}", "aa", "quiet")
        for n in range(4)
    ]
    results = run_quality_filter(spark, rows)

    for doc_id in range(5):
        assert results[doc_id]["text"] == f"{prose(doc_id)}\n\n---"
        assert (
            results[doc_id]["n_removed_lines"],
            results[doc_id]["n_removed_words"],
        ) == (2, 64)
        assert results[doc_id]["kept"]
    assert [results[10][name] for name in ("base_failed", "depleted", "kept")] == [
        False,
        True,
        False,
    ]
    assert all(
        results[doc_id]["text"] == text and results[doc_id]["kept"]
        for doc_id, text, *_ in rows[6:]
    )


def test_keeps_lines_not_exceeding_max_line_share(spark):
    rows = [(n, prose(n) + "\nshared line" * (n < 5), "aa", "site") for n in range(20)]
    assert not any(
        row["n_removed_lines"]
        for row in run_quality_filter(spark, rows, max_line_share=0.25).values()
    )


def test_removes_boilerplate_and_keeps_one_near_duplicate_for_large_host(
    spark, either_plan
):
    notice = prose(20_000, 60)
    article = f"{prose(20_001, 100)}\n{prose(20_002, 100)}"
    texts = [f"{prose(n)}\n{notice}" for n in range(18)] + [
        f"{prose(n, 5)}\n{notice}" for n in (18, 19)
    ]
    texts += [f"{article}\n{prose(n, 6 if n == 25 else 5)}" for n in range(20, 30)]
    texts += [
        prose(n) + "\nRead more" * (n < 81) + "\nThank you" * (n >= 19_990)
        for n in range(30, 20_000)
    ]
    for size in (10_000, 20_000):
        results = run_quality_filter(
            spark, [(n, text, "aa", "site") for n, text in enumerate(texts[:size])]
        )
        assert all(
            results[n]["kept"] and results[n]["text"] == prose(n)
            for n in [*range(18), *range(30, 81)]
        )
        assert [n for n in range(18, 30) if not results[n]["depleted"]] == [25]
        assert results[25]["kept"] and results[25]["text"] == texts[25]
        assert all(results[n]["text"] == texts[n] for n in range(81, size))


def test_removes_only_boilerplate_from_retained_near_duplicate(spark, either_plan):
    article = prose(99, 200)
    texts = [f"menu\n{article}\n{prose(n, 3 + n)}" for n in range(6)] + [
        f"menu\n{prose(n)}" for n in range(6, 11)
    ]
    results = run_quality_filter(
        spark, [(n, text, "aa", "site") for n, text in enumerate(texts)]
    )
    assert [results[n]["text"] for n in range(6) if results[n]["kept"]] == [
        f"{article}\n{prose(5, 8)}"
    ]


def test_exact_duplicates_are_not_treated_as_boilerplate(spark, either_plan):
    rows = [(n, f"{prose(max(n, 60))}\nmenu", "aa", None) for n in range(70)]
    assert all(
        row["kept"] and row["text"] == prose(max(n, 60))
        for n, row in run_quality_filter(spark, rows).items()
    )


def test_removes_boilerplate_from_documents_differing_only_in_blank_lines(
    spark, either_plan
):
    rows = [(n, f"menu\n{prose(n)}", "aa", "site") for n in range(5)] + [
        (5, f"\nmenu\n{prose(0)}", "aa", "site")
    ]
    results = run_quality_filter(spark, rows)
    assert (results[0]["text"], results[5]["text"]) == (prose(0), f"\n{prose(0)}")


def test_edge_case_rows(spark, either_plan):
    results = collect_rows(apply_quality_rules(corpus.make_edge_case_documents(spark)))
    corpus.assert_clashing_columns_preserved(results)
    assert Counter((row["doc_id"], row["text"]) for row in results) == Counter(
        row[:2] for row in corpus.EDGE_CASE_DOCUMENTS
    )
    for row in results:
        assert tuple(row[name] for name in STAT_COLUMNS) == reference_text_statistics(
            row["text"] or ""
        )
        assert row["kept"] == (row["n_words"] >= 50)


def test_empty_table(spark):
    assert apply_quality_rules(corpus.make_documents(spark, [])).collect() == []
