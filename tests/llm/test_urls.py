import random
from collections import Counter
from itertools import combinations

import pytest

from portledger.llm.urls import MiningConfig, filter_urls, mine_block_rules
from tests.comparison import physical_plan, collect_rows
from tests.llm import corpus
from tests.llm.corpus import table

LABELS_SCHEMA = "url string, blocked boolean"
RULES_SCHEMA = (
    "antecedent array<string>, anchor string, support bigint, confidence double"
)
ENTRIES_SCHEMA = "host string, path string, verdict string"
LIST_ENTRIES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("tie.org", "", "allow"),
    ("tie.org", "", "block"),
    (None, "/", "block"),
]
# Maps each synthetic URL to its expected (host, path, rule, verdict).
EXPECTED_VERDICTS = {
    "https://A.Example.COM/en/x?q=/fr/#top": (
        "a.example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "http://example.com?x=http://a.com/": ("example.com", "", None, "allow"),
    "x://ÉX.com:80/en/\n": ("Éx.com:80", "/en/\n", None, "allow"),
    "ftp://tie.org": ("tie.org", "", "tie.org", "block"),
    "http://free.net/win/7": ("free.net", "/win/7", None, "block"),
    "http://free.com/win/7": ("free.com", "/win/7", "com/", "allow"),
    "http://win.net/free": ("win.net", "/free", None, "allow"),
    "http://" + "a." * 5000 + "com/": ("a." * 5000 + "com", "/", "com/", "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@pytest.mark.parametrize("is_large", [False, True])
def test_longest_matching_entry_takes_precedence_over_mined_rules(
    spark, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    duplicated_rows = [(None, url) for url in EXPECTED_VERDICTS] * 2
    pages_df = corpus.with_clashing_columns(
        table(spark, "page_id bigint, url string", duplicated_rows)
    )
    rules_df = table(
        spark, RULES_SCHEMA, [(["host:free", "path:win"], "path:win", 9, 0.95)]
    )
    result_df = filter_urls(
        pages_df, table(spark, ENTRIES_SCHEMA, LIST_ENTRIES), rules_df
    )
    result_rows = collect_rows(result_df)
    corpus.assert_clashing_columns_preserved(result_rows, but=("host",))
    outcomes = Counter(
        (row["url"], (row["host"], row["path"], row["rule"], row["verdict"]))
        for row in result_rows
    )
    assert outcomes == dict.fromkeys(EXPECTED_VERDICTS.items(), 2)
    assert "Python" not in physical_plan(result_df)


@pytest.mark.parametrize("wide_tokens", [10, 4, 0])
def test_mined_rules_match_brute_force(spark, wide_tokens):
    rng = random.Random(0)
    words = "ant bee cat dog eel fox gnu hen".split()
    baskets = [set(rng.sample(words, rng.randint(3, 5))) for _ in range(300)]
    labels = [
        ({"ant", "bee"} <= basket or {"cat", "dog", "eel"} <= basket)
        != (rng.random() < 0.04)
        for basket in baskets
    ]
    rows = [
        (f"http://1/{'-'.join(basket)}/{index}", label)
        for index, (basket, label) in enumerate(zip(baskets, labels))
    ]

    expected = {}
    for itemset in (
        set(items) for size in (1, 2, 3) for items in combinations(words, size)
    ):
        matched_labels = [
            label for basket, label in zip(baskets, labels) if itemset <= basket
        ]
        tokens = frozenset(f"path:{word}" for word in itemset)
        if (
            sum(matched_labels) >= 8
            and sum(matched_labels) / len(matched_labels) >= 0.85
            and not any(rule < tokens for rule in expected)
        ):
            expected[tokens] = sum(matched_labels), sum(matched_labels) / len(
                matched_labels
            )

    edge_case_rows = [(None, True), ("http://1/ant-bee", None), *rows[:50]]
    config = MiningConfig(min_count=8, min_confidence=0.85, wide_tokens=wide_tokens)
    mined_rules = collect_rows(
        mine_block_rules(table(spark, LABELS_SCHEMA, rows + edge_case_rows), config)
    )
    assert {
        frozenset(rule["antecedent"]): (rule["support"], rule["confidence"])
        for rule in mined_rules
    } == expected
    assert {"path:ant", "path:bee"} in list(expected)


@pytest.mark.parametrize("wide_tokens", [10, 0])
def test_mines_rule_with_long_antecedent(spark, wide_tokens):
    # Synthetic URLs: those with only four of the five words are not blocked.
    words = "ant bee cat dog eel".split()
    paths = [(words, True)] * 6 + [
        (subset, False) for subset in combinations(words, 4)
    ] * 2
    rows = [
        (f"http://1/{'-'.join(path)}/{index}", blocked)
        for index, (path, blocked) in enumerate(paths)
    ]
    rules = mine_block_rules(
        table(spark, LABELS_SCHEMA, rows), MiningConfig(wide_tokens=wide_tokens)
    ).collect()
    assert [(rule.antecedent, rule.support) for rule in rules] == [
        ([f"path:{word}" for word in words], 6)
    ]


def test_frequent_urls_with_many_tokens_avoid_combinatorial_explosion(spark):
    words = ["".join(pair) for pair in combinations("abcdefghijkl", 2)]
    path = "/".join(words)
    rules_df = mine_block_rules(
        table(
            spark,
            LABELS_SCHEMA,
            [(f"http://1/{path}/{index}", True) for index in range(6)],
        )
    )
    assert {tuple(rule.antecedent) for rule in rules_df.collect()} == {
        (f"path:{word}",) for word in words
    }


def test_mines_rule_from_low_confidence_tokens_across_short_and_long_urls(spark):
    # Individually, "win" and "now" are less predictive than any filler token, and the pair lacks support in short or long URLs alone.
    filler = "/".join(letter * 3 for letter in "abcdefghijkl")
    paths = (
        [(f"{filler}/win/now", True)] * 2
        + [("win/now", True)] * 3
        + [(filler, True), (filler, False)] * 4
    )
    paths += [("win", False), ("now", False)] * 20
    rows = [
        (f"http://1/{path}/{index}", blocked)
        for index, (path, blocked) in enumerate(paths)
    ]
    rules = mine_block_rules(table(spark, LABELS_SCHEMA, rows)).collect()
    assert [(rule.antecedent, rule.support) for rule in rules] == [
        (["path:now", "path:win"], 5)
    ]


def test_empty_tables(spark):
    rules_df = mine_block_rules(table(spark, LABELS_SCHEMA, []))
    entries_df = table(spark, ENTRIES_SCHEMA, [])
    pages_df = table(spark, "page_id bigint, url string", [(1, "http://a.com/")])
    assert [
        row.verdict for row in filter_urls(pages_df, entries_df, rules_df).collect()
    ] == ["allow"]
    assert filter_urls(pages_df.limit(0), entries_df, rules_df).collect() == []
