import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from portledger.definitions import load_sql
from portledger.llm import queries
from portledger.llm.cover_tree import CoverTree, TopKNeighbours
from portledger.llm.search import quantize, top_inner_products
from tests.comparison import assert_same_table, run_duckdb, collect_sorted_values
from tests.llm import corpus
from tests.llm.corpus import table

VECTORS_SCHEMA = "vec_id bigint, embedding array<bigint>"


def brute_force_top_k(query_vectors: dict, candidates: dict, k: int) -> list[tuple]:
    matches = []
    for query_id, query_vector in sorted(query_vectors.items()):
        scores = [
            (-sum(a * b for a, b in zip(query_vector, candidate)), vec_id)
            for vec_id, candidate in candidates.items()
            if vec_id != query_id
        ]
        matches += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return matches


def collect_matches(matches_df) -> list[tuple]:
    return collect_sorted_values(matches_df, "query_id", "rank", "vec_id", "score")


def make_clustered_vectors(size: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.integers(-1000, 1000, (20, 8))[
        rng.integers(20, size=size)
    ] + rng.integers(-20, 20, (size, 8))


def test_nearest_vectors_matches_reference_sql(spark, data_dir):
    expected = run_duckdb(data_dir, load_sql("nearest_vectors"))
    assert_same_table(queries.nearest_vectors(spark, data_dir), expected)


def test_every_node_covers_its_points():
    tree = CoverTree.grow(np.arange(2000), make_clustered_vectors(2000), leaf_size=16)
    assert sorted(tree.ids) == list(range(2000))
    for node, radius in enumerate(tree.radii):
        points = tree.points[tree.span(node)].astype(float)
        assert (
            np.linalg.norm(points - tree.centres[node], axis=1).max() <= radius + 1e-9
        )
        assert len(points) <= 16 or not tree.is_leaf(node)


def test_search_prunes_most_clustered_candidates_and_stays_exact():
    points = make_clustered_vectors(3000)
    ids = np.arange(3000)
    neighbours = TopKNeighbours(CoverTree.grow(ids[::10], points[::10], 16), k=3)
    neighbours.search(CoverTree.from_bytes(CoverTree.grow(ids, points, 16).to_bytes()))
    scores = points[neighbours.queries.ids] @ points.T
    scores[np.arange(300), neighbours.queries.ids] = -(2**62)
    assert (neighbours.ids == np.argsort(-scores, kind="stable")[:, :3]).all()
    assert neighbours.products_computed < scores.size / 4


def test_multiple_blocks_with_ties_and_skew_match_brute_force(spark, as_if_large):
    points = np.random.default_rng(1).integers(-2, 3, (600, 3))
    points[::3] = [2, 2, 1]
    vectors = dict(enumerate(points.tolist(), start=-50))
    vectors_df = table(spark, VECTORS_SCHEMA, list(vectors.items()))
    matches_df = top_inner_products(
        vectors_df.filter("vec_id % 7 = 0"), vectors_df, 4, block_size=30, leaf_size=4
    )
    assert collect_matches(matches_df) == brute_force_top_k(
        {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 7 == 0},
        vectors,
        4,
    )


def test_edge_case_rows(spark):
    valid_vectors = {
        1: [3, 1],
        2: [],
        3: [0, 0],
        4: [1, 1, 9],
        5: [2**31 + 1, -1],
        6: [2**31 + 3, 1],
    }
    invalid_rows = [(7, None), (8, [1, None]), (None, [5, 5]), (1, [3, 1]), (1, [4, 0])]
    vectors_df = corpus.with_clashing_columns(
        table(spark, VECTORS_SCHEMA, [*valid_vectors.items(), *invalid_rows])
    )
    assert collect_matches(
        top_inner_products(vectors_df, vectors_df, 10)
    ) == brute_force_top_k(valid_vectors, valid_vectors, 10)


def test_scores_saturate_on_overflow(spark):
    vectors_df = table(
        spark, VECTORS_SCHEMA, [(1, [2**62]), (2, [2**62]), (3, [-(2**63)])]
    )
    matches = collect_matches(
        top_inner_products(vectors_df.filter("vec_id = 1"), vectors_df, 2)
    )
    assert matches == [(1, 1, 2, 2**63 - 1), (1, 2, 3, 1 - 2**63)]


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.999, -0.001], [math.nan], [1.0, -math.inf], [None, 1.0], None]
    vectors_df = table(spark, "vector array<float>", [(vector,) for vector in vectors])
    assert [
        row[0] for row in vectors_df.select(quantize(col("vector"), 256)).collect()
    ] == [[255, -1], *[None] * 4]


@pytest.mark.parametrize("empty_side", [0, 1])
def test_empty_table_returns_no_rows(spark, empty_side):
    input_dfs = [
        table(spark, VECTORS_SCHEMA, [] if side == empty_side else [(1, [1]), (2, [2])])
        for side in (0, 1)
    ]
    assert top_inner_products(*input_dfs, 3).collect() == []
