import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from portledger.llm.mixing import MixConfig, mix_sources, compute_source_weights
from portledger.session import session_settings
from tests.comparison import collect_rows, collect_sorted_values
from tests.llm import corpus
from tests.llm.corpus import table

SOURCE_SIZES = {"web": 810_000, "books": 90_000, "code": 10_000}


def compute_weights(spark, **options) -> dict[str, dict]:
    sizes_df = table(spark, "source string, tokens bigint", list(SOURCE_SIZES.items()))
    return {
        row["source"]: row
        for row in collect_rows(compute_source_weights(sizes_df, MixConfig(**options)))
    }


def make_sized_documents(spark):
    sources = ["web"] * 1500 + ["books"] * 400 + [None] * 100
    return table(
        spark,
        "doc_id bigint, source string, size int",
        [(n, s, 5 + n % 40) for n, s in enumerate(sources)],
    )


def test_exponent_achieves_target_entropy(spark):
    # The square roots of the source sizes are in the ratio 9:3:1.
    expected_weights = [9 / 13, 3 / 13, 1 / 13]
    entropy = -sum(weight * math.log(weight) for weight in expected_weights) / math.log(
        3
    )
    weights = compute_weights(spark, target_entropy=entropy, max_epochs=100)
    assert weights["web"]["exponent"] == pytest.approx(0.5, abs=1e-6)
    assert [weights[name]["source_weight"] for name in SOURCE_SIZES] == pytest.approx(
        expected_weights, rel=1e-5
    )


def test_max_epochs_caps_upsampling(spark):
    weights = compute_weights(spark, max_epochs=3)
    assert weights["code"]["quota"] == pytest.approx(30_000, abs=1)
    assert sum(row["quota"] for row in weights.values()) == pytest.approx(
        910_000, abs=3
    )


@pytest.mark.parametrize(
    ("recipe", "exponent"), [({"target_entropy": 0.1}, 1.0), ({"max_epochs": 100}, 0.0)]
)
def test_exponent_is_clamped_between_0_and_1(spark, recipe, exponent):
    assert compute_weights(spark, **recipe)["web"]["exponent"] == exponent


def test_rejects_budget_above_max_epochs():
    with pytest.raises(ValueError, match="budget"):
        MixConfig(budget=3, max_epochs=2)


def test_mix_meets_quotas_and_reshuffles_whole_blocks_each_epoch(spark):
    docs_df = make_sized_documents(spark)
    budget = 1.5 * docs_df.agg(F.sum("size")).first()[0]
    rows_by_source = defaultdict(list)
    for row in collect_rows(
        mix_sources(
            docs_df,
            MixConfig(budget=1.5, max_epochs=3.5, block_tokens=200),
            col("size"),
        )
    ):
        rows_by_source[row["source"]].append(row)

    assert sum(
        source_rows[0]["source_weight"] for source_rows in rows_by_source.values()
    ) == pytest.approx(1)
    for source_rows in rows_by_source.values():
        assert sum(row["size"] for row in source_rows) == pytest.approx(
            source_rows[0]["source_weight"] * budget, abs=23
        )
        repeat_counts = Counter(row["doc_id"] for row in source_rows).values()
        assert max(repeat_counts) - min(repeat_counts) <= 1
        first_half_tokens = sum(
            row["size"] for row in source_rows if row["mix_position"] < 0.5
        )
        assert first_half_tokens == pytest.approx(
            source_rows[0]["source_weight"] * budget / 2, abs=600
        )
    block_order = sorted(
        {
            (row["mix_position"], row["epoch"], row["block"])
            for row in rows_by_source[None]
        }
    )
    first_epoch, second_epoch = (
        [block for _, epoch, block in block_order if epoch == target_epoch]
        for target_epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(
        second_epoch
    ) == sorted(set(first_epoch))


def test_mix_is_independent_of_partitioning(spark, request):
    def collect_sample(df):
        mixed_df = mix_sources(df, MixConfig(budget=0.5, block_tokens=500), col("size"))
        return collect_sorted_values(mixed_df, "doc_id", "epoch", "mix_position")

    expected = collect_sample(make_sized_documents(spark))
    request.getfixturevalue("as_if_large")
    assert collect_sample(make_sized_documents(spark).repartition(5)) == expected


def test_disabling_positions_samples_same_rows_without_shuffle(spark):
    docs_df = make_sized_documents(spark)
    config = MixConfig(budget=1.5, block_tokens=20)
    # The threshold is high enough to broadcast the sources but too low to broadcast their blocks.
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        positioned_df, sampled_df = (
            mix_sources(docs_df, config, col("size"), positions=enabled)
            for enabled in (True, False)
        )
        plans = [
            df._jdf.queryExecution().executedPlan().toString()
            for df in (positioned_df, sampled_df)
        ]
    assert ["Exchange hashpartitioning" in plan for plan in plans] == [True, False]
    assert collect_sorted_values(
        sampled_df, "doc_id", "epoch", "block"
    ) == collect_sorted_values(positioned_df, "doc_id", "epoch", "block")


def test_edge_case_rows(spark):
    mixed_rows = collect_rows(
        mix_sources(
            corpus.make_edge_case_documents(spark), MixConfig(budget=2, max_epochs=2)
        )
    )
    corpus.assert_clashing_columns_preserved(mixed_rows)
    expected_counts = Counter(row[:2] for row in 2 * corpus.EDGE_CASE_DOCUMENTS)
    assert (
        Counter((row["doc_id"], row["text"]) for row in mixed_rows) == expected_counts
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_table_without_tokens_returns_no_rows(spark, texts):
    assert mix_sources(corpus.make_documents(spark, texts)).collect() == []
