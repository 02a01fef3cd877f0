"""Tests that compare the skew-resistant operators with brute force, using a hot key that holds a third of the rows."""

import random
import statistics
from collections import Counter, defaultdict
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lead, spark_partition_id

from portledger.operators import conflicts
from portledger.operators.aggregates import DistinctCount, summarize
from portledger.operators.components import connected_components, group_by_shared_values
from portledger.operators.conflicts import resolve_insert_conflicts
from portledger.operators.dedupe import deduplicate_new_rows, last_per_key
from portledger.operators.frequent import count_frequent
from portledger.operators.joins import lookup, prefilter
from portledger.operators.numbering import number_rows, with_lag_or_lead
from portledger.operators.running import running_totals
from portledger.operators.selection import exact_median
from portledger.operators.skew import find_hot_keys
from tests.builders import make_df_from_columns
from tests.comparison import (
    reference_connected_components,
    physical_plan,
    collect_sorted_values,
)


def generate_skewed_keys(count: int, seed: int = 0, others: int = 40) -> list[int]:
    rng = random.Random(seed)
    return [7 if rng.random() < 1 / 3 else rng.randrange(others) for _ in range(count)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, how):
    df = make_df_from_columns(
        spark, key=generate_skewed_keys(600) + [None] * 200, id=range(800)
    )
    lookup_df = make_df_from_columns(
        spark, key=range(1, 30, 2), name=map(str, range(15))
    )
    expected_df = df.join(lookup_df, "key", how)
    assert collect_sorted_values(
        lookup(df, lookup_df, "key", how), *expected_df.columns
    ) == collect_sorted_values(expected_df, *expected_df.columns)


@pytest.mark.parametrize(
    ("table_rows", "is_broadcast"), [(10**3, True), (10**9, False)]
)
def test_lookup_broadcasts_only_small_tables(spark, table_rows, is_broadcast):
    lookup_df = spark.range(table_rows).withColumn("twice", col("id") * 2)
    assert (
        "BroadcastExchange" in physical_plan(lookup(spark.range(10), lookup_df, "id"))
    ) == is_broadcast


def test_salted_lookup_spreads_hot_key_across_partitions(spark, as_if_large):
    df = make_df_from_columns(
        spark, key=generate_skewed_keys(3000, others=1000), id=range(3000)
    )
    joined_df = lookup(df, make_df_from_columns(spark, key=range(1000)), "key", "inner")
    partition_sizes = Counter(
        collect_sorted_values(
            joined_df.select(spark_partition_id().alias("task")), "task"
        )
    )
    assert max(partition_sizes.values()) < 3000 / 5


def test_find_hot_keys_returns_only_keys_that_skew_a_shuffle(spark, as_if_large):
    uniform_df = spark.range(32_000).selectExpr("id % 100 AS key")
    assert find_hot_keys(uniform_df, ["key"]) is None
    skewed_df = uniform_df.selectExpr(
        "CASE WHEN key < 25 THEN 0 WHEN key >= 35 THEN key END AS key"
    )
    assert collect_sorted_values(
        find_hot_keys(skewed_df, ["key"]), "key", "pieces"
    ) == [(None, 4), (0, 8)]


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(-50_000, 50_000).selectExpr("id", "string(id % 3) AS code")
    keys_df = spark.range(-300, 300, 7).selectExpr(
        "int(id) AS id", "string(id % 3) AS code"
    )
    candidate_ids = set(collect_sorted_values(prefilter(df, keys_df), "id"))
    assert candidate_ids >= set(range(-300, 300, 7)) and len(candidate_ids) < 100


def test_distinct_counts_are_exact_for_negative_extreme_and_null_values(
    spark, as_if_large
):
    rng = random.Random(5)
    value_pool = [None, -(2**63), 2**63 - 1, 2**40, *range(-130, 130)]
    rows = [
        (key, rng.choice(value_pool), rng.choice(value_pool[:4]))
        for key in generate_skewed_keys(2000)
    ]
    rows += [(None, 1, 1), (99, None, None)]
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values)
    expected = [
        (
            key,
            len({a for a, _ in group} - {None}),
            len(group),
            len({b for _, b in group} - {None}),
        )
        for key, group in groups.items()
        if key is not None
    ]
    df = make_df_from_columns(spark, **dict(zip(["key", "a", "b"], zip(*rows))))
    result_df = summarize(
        df, ["key"], in_a=DistinctCount("a"), rows=F.count("*"), in_b=DistinctCount("b")
    )
    assert collect_sorted_values(result_df, *result_df.columns) == sorted(expected)


@pytest.mark.parametrize("offset", [-1, 2])
def test_with_lag_or_lead_matches_window_function(spark, as_if_large, offset):
    df = make_df_from_columns(
        spark,
        key=generate_skewed_keys(600),
        id=random.Random(6).sample(range(5000), 600),
    )
    expected_df = df.withColumn(
        "other", lead("id", offset).over(Window.partitionBy("key").orderBy("id"))
    )
    result_df = with_lag_or_lead(df, ["key"], ["id"], "other", offset)
    assert collect_sorted_values(result_df, "id", "other.id") == collect_sorted_values(
        expected_df, "id", "other"
    )


def test_rows_are_numbered_consecutively_across_partitions(spark, as_if_large):
    shuffled = random.Random(0).sample(range(1000), 1000)
    numbered_df = number_rows(
        make_df_from_columns(spark, x=shuffled), [desc("x")], "number", after=2**40
    )
    assert collect_sorted_values(numbered_df, "x", "number") == [
        (x, 2**40 + 1000 - x) for x in range(1000)
    ]
    assert numbered_df.rdd.getNumPartitions() > 1


def test_number_rows_handles_empty_input(spark):
    assert number_rows(spark.range(0), ["id"], "number").collect() == []


def test_deduplication_keeps_first_or_last_row_per_key(spark):
    incoming_df = make_df_from_columns(
        spark, key=["a", "a", "b", "A", None], order=[2, 1, 3, 4, 5]
    )
    existing_df = make_df_from_columns(spark, key=["b", "b", None])
    assert collect_sorted_values(
        deduplicate_new_rows(incoming_df, existing_df, ["key"], ["order"]),
        "key",
        "order",
    ) == [("A", 4), ("a", 1)]
    assert collect_sorted_values(
        last_per_key(incoming_df, ["key"], ["order"]), "order"
    ) == [2, 3, 4, 5]


def test_running_totals_carry_over_between_hot_key_blocks(spark, as_if_large):
    rng = random.Random(1)
    ids = rng.sample(range(-500, 500), 600)
    rows = [
        (key, rng.randrange(12), row_id, rng.randrange(9))
        for key, row_id in zip(generate_skewed_keys(600), ids)
    ]
    expected, totals, last_day = [], Counter(), {}
    for key, day, row_id, amount in sorted(rows):
        totals[key] += amount
        expected.append((row_id, totals[key], last_day.get(key)))
        last_day[key] = day
    df = make_df_from_columns(
        spark, **dict(zip(["key", "day", "id", "amount"], zip(*rows)))
    )
    result_df = running_totals(
        df, "key", "day", "id", {"total": col("amount")}, ids_per_block=128
    )
    assert collect_sorted_values(result_df, "id", "total", "previous_period") == sorted(
        expected
    )


@pytest.mark.parametrize("max_bins", [4, 2**16])
def test_exact_median(spark, max_bins):
    rng = random.Random(2)
    groups = {
        "single": [3.0],
        "far apart": [1e-9, 1e9],
        "all equal": [2.5] * 10,
        "dense, odd": [1 + rng.random() / 1000 for _ in range(301)],
        "dense, even": [1 + rng.random() / 1000 for _ in range(300)],
        "ties": [float(rng.randrange(1000, 1004)) for _ in range(100)],
        "wide": [rng.lognormvariate(0, 5) for _ in range(200)],
    }
    pairs = [(name, value) for name, values in groups.items() for value in values]
    df = make_df_from_columns(
        spark, key=(name for name, _ in pairs), value=(value for _, value in pairs)
    )
    expected = sorted(
        (name, len(values), statistics.median(values))
        for name, values in groups.items()
    )
    assert (
        collect_sorted_values(
            exact_median(df, ["key"], "value", max_bins), "key", "size", "median"
        )
        == expected
    )


def test_connected_components_on_long_chains_stars_and_random_edges(spark, as_if_large):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(400)] + [
        (-(2**62), 2**62 + leaf) for leaf in range(300)
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1400, 1500)) for _ in range(200)
    ]
    edges_df = make_df_from_columns(
        spark, source=(a for a, _ in edges), target=(b for _, b in edges)
    )
    assert dict(
        connected_components(edges_df).collect()
    ) == reference_connected_components(edges)


def test_nodes_without_shared_values_are_not_grouped(spark):
    memberships_df = make_df_from_columns(spark, node=[1, 1, 2], mark=["a", "a", "b"])
    assert group_by_shared_values(memberships_df, "node", ["mark"]).collect() == []


def test_skipped_row_does_not_block_later_inserts(spark):
    incoming_df = make_df_from_columns(
        spark, key=[1, 2, 2], code=["a", "a", "b"], order=[1, 2, 3]
    )
    assert collect_sorted_values(
        resolve_insert_conflicts(
            incoming_df, incoming_df.limit(0), ["key", "code"], ["order"]
        ),
        "order",
    ) == [1, 3]


def assert_matches_sequential_insert(spark, key_pairs: list[tuple[int, str]]):
    used_keys, expected = {3, "n5"}, []
    for order, pair in enumerate(key_pairs):
        if used_keys.isdisjoint(pair):
            used_keys.update(pair)
            expected.append(order)
    keys, codes = zip(*key_pairs)
    incoming_df = make_df_from_columns(
        spark, key=keys, code=codes, order=range(len(key_pairs))
    )
    existing_df = make_df_from_columns(spark, key=[3], code=["n5"])
    assert (
        collect_sorted_values(
            resolve_insert_conflicts(
                incoming_df, existing_df, ["key", "code"], ["order"]
            ),
            "order",
        )
        == expected
    )


def build_conflict_chain(length: int) -> list[tuple[int, str]]:
    """Return (key, code) pairs that each conflict with the previous pair, alternating between code and key."""
    return [(1000 + (i + 1) // 2, f"c{i // 2}") for i in range(length)]


def test_resolves_conflict_chains_across_partitions(spark, as_if_large):
    rng = random.Random(4)
    noise = [(key, f"n{rng.randrange(60)}") for key in generate_skewed_keys(300)]
    assert_matches_sequential_insert(
        spark,
        [pair for pairs in zip(build_conflict_chain(300), noise) for pair in pairs],
    )


def test_conflict_chain_spanning_all_partitions_needs_one_replay(
    spark, as_if_large, monkeypatch
):
    replay_spy = Mock(wraps=conflicts._replay)
    monkeypatch.setattr(conflicts, "_replay", replay_spy)
    assert_matches_sequential_insert(spark, build_conflict_chain(500))
    assert replay_spy.call_count == 1


def test_first_occurrences_and_their_direct_conflicts_need_no_replay(
    spark, monkeypatch
):
    monkeypatch.setattr(conflicts, "_replay", Mock(side_effect=AssertionError))
    assert_matches_sequential_insert(
        spark,
        [(key, f"n{key}") for key in range(100)]
        + [(key, "other") for key in range(10, 50)],
    )


@pytest.mark.parametrize(("task_rows", "most_replays"), [(1_000_000, 1), (150, 3)])
def test_branching_conflicts_do_not_need_one_replay_per_partition(
    spark, as_if_large, monkeypatch, task_rows, most_replays
):
    replay_spy = Mock(wraps=conflicts._replay)
    monkeypatch.setattr(conflicts, "_replay", replay_spy)
    monkeypatch.setattr(conflicts, "_REPLAYED_ROWS", task_rows)
    assert_matches_sequential_insert(
        spark,
        [(1000 + key, f"c{key + offset}") for key in range(100) for offset in range(3)],
    )
    assert replay_spy.call_count <= most_replays


def test_count_frequent_estimates_stay_within_error_bound(spark):
    keys = generate_skewed_keys(6000, others=500)
    estimates = defaultdict(
        int,
        count_frequent(
            make_df_from_columns(spark, key=keys), ["key"], error=0.02
        ).collect(),
    )
    assert len(estimates) < len(set(keys))
    assert all(
        count - 0.02 * 6000 <= estimates[key] <= count
        for key, count in Counter(keys).items()
    )


def test_conflict_chain_resolution_has_no_false_positives(spark):
    rng = random.Random(8)
    key_pairs = list(
        dict.fromkeys(
            (rng.randrange(1500), f"c{rng.randrange(1500)}") for _ in range(2500)
        )
    )
    used_keys, expected = set(), set()
    for order, pair in enumerate(key_pairs):
        if used_keys.isdisjoint(pair):
            used_keys.update(pair)
            expected.add(order)
    keys, codes = zip(*key_pairs)
    df = make_df_from_columns(spark, key=keys, code=codes, order=range(len(key_pairs)))
    resolved_df = conflicts._resolve_conflict_chains(df, ["key", "code"], ["order"])
    accepted = set(collect_sorted_values(resolved_df.filter("wins"), "order"))
    assert accepted <= expected and len(accepted) > len(expected) / 2
