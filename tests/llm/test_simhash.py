import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, lit, xxhash64

from portledger.llm import queries
from portledger.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from portledger.llm.vantage import build_similarity_edges, find_close_pairs
from tests.comparison import (
    reference_connected_components,
    collect_rows,
    collect_sorted_values,
)
from tests.llm import corpus
from tests.llm.corpus import prose, table


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hash_bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bit_column.count("1") > len(hash_bits)]
            for bit_column in zip(*hash_bits)
        ),
        2,
    )


def brute_force_close_pairs(
    points: np.ndarray, max_distance: int
) -> set[tuple[int, int]]:
    is_close = (
        np.bitwise_count((points[:, None] ^ points).view(np.uint64)) <= max_distance
    )
    return set(map(tuple, np.argwhere(np.triu(is_close, 1)).tolist()))


def make_test_fingerprints(size: int) -> np.ndarray:
    """Generate random fingerprints, random walks from some of them, and a dense cluster with identical even bits."""
    rng = np.random.default_rng(0)
    points = rng.integers(-(2**63), 2**63, size)
    flip_masks = np.bitwise_or.reduce(
        1 << rng.integers(64, size=(size // 4, 4, 3)), axis=2
    )
    walks = points[: size // 4, None] ^ np.bitwise_xor.accumulate(flip_masks, axis=1)
    return np.unique(
        np.concatenate(
            [points, walks.ravel(), rng.integers(2**30, size=size) & 0x2AAAAAAA]
        )
    )


def test_sample_document_groups_match_brute_force(spark, data_dir):
    texts = dict(
        sorted(
            queries.read_table(spark, data_dir, "documents")
            .select("doc_id", "text")
            .collect()
        )
    )
    ids = list(texts)
    fingerprints = [reference_fingerprint(text) for text in texts.values()]
    components = reference_connected_components(
        brute_force_close_pairs(np.array(fingerprints, np.uint64), 3)
    )
    expected = [
        (ids[index], f"{simhash:016x}", ids[components.get(index, index)])
        for index, simhash in enumerate(fingerprints)
    ]
    assert (
        collect_sorted_values(
            queries.near_duplicates(spark, data_dir),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


def test_single_shingle_fingerprint_equals_shingle_hash(spark):
    docs_df = corpus.make_documents(spark, ["  Two\tWORDS\n"])
    assert docs_df.select(
        fingerprint(col("text")) == xxhash64(lit("two words"))
    ).first()[0]


def test_vp_tree_finds_all_close_pairs():
    points = make_test_fingerprints(800)
    pairs = np.hstack(list(find_close_pairs(points, 3, mask=-1, reach=3)))
    assert set(map(tuple, pairs.T.tolist())) == brute_force_close_pairs(points, 3)


@pytest.mark.parametrize(
    ("distance", "shard_size"), [(3, 20), (3, 5000), (4, 100), (1, 100)]
)
def test_sharded_tree_components_match_brute_force(spark, distance, shard_size):
    points = make_test_fingerprints(500)
    fingerprints_df = table(
        spark, "fingerprint bigint", [(point,) for point in points.tolist()]
    )
    edges_df = build_similarity_edges(fingerprints_df, distance, shard_size)
    expected = reference_connected_components(
        [
            points[list(pair)].tolist()
            for pair in brute_force_close_pairs(points, distance)
        ]
    )
    assert reference_connected_components(edges_df.distinct().collect()) == expected


def test_keeps_one_document_per_near_duplicate_group_under_skew(spark, as_if_large):
    original = prose(0, 3000)
    texts = [
        prose(1),
        f"{original} more",
        original.upper(),
        f"less {original}",
        *[prose(2)] * 100,
        prose(3),
    ]
    deduplicated_df = drop_near_duplicates(
        corpus.make_documents(spark, texts), SimHash(shard_size=2)
    )
    assert collect_sorted_values(deduplicated_df, "doc_id") == [0, 1, 4, 104]


def test_edge_case_rows(spark):
    docs_df = corpus.make_edge_case_documents(spark)
    groups = Counter(
        (doc_id, simhash % 2**64, component_id)
        for doc_id, simhash, component_id in near_duplicate_groups(docs_df).collect()
    )
    expected = [
        (doc_id, reference_fingerprint(text), 1 if doc_id in (2, 3) else doc_id)
        for doc_id, text, *_ in corpus.EDGE_CASE_DOCUMENTS
    ]
    assert groups == Counter(expected)
    deduplicated_rows = collect_rows(drop_near_duplicates(docs_df))
    corpus.assert_clashing_columns_preserved(deduplicated_rows)
    assert Counter(row["doc_id"] for row in deduplicated_rows) == Counter(
        [1, 4, 5, 6, 7, 7, None, None, -10]
    )


def test_empty_table(spark):
    assert near_duplicate_groups(corpus.make_documents(spark, [])).collect() == []
