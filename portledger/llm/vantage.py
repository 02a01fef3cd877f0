"""Exact Hamming-distance similarity search over 64-bit fingerprints, using vantage-point trees.

Each node splits its fingerprints by their distance to a vantage point. By the triangle inequality, that distance
differs by at most `reach` for two fingerprints within `reach` of each other. If the two branches overlap by
`reach`, every close pair therefore shares a branch, and no cross-branch comparisons are needed.

Distances between fingerprints concentrate around their mean, so an overlap of three would replicate nearly a third
of them at every level. The search instead builds one tree per slice of the bits, with enough slices that a close
pair differs in at most one bit of some slice. An overlap of one replicates a seventh.

The top levels of each tree are Spark expressions that assign fingerprints to shards. Each task builds the
remaining levels locally.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from portledger.operators.joins import lookup
from portledger.scratch import materialize

_LEAF_SIZE = 256
_VANTAGE_TRIALS = 3
_COMPARISON_BATCH_SIZE = 2**21
# A shard that exceeds this multiple of the target size is too large for a single task.
_OVERSIZE_FACTOR = 16


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return edges (`source`, `target`) with the same connected components as all pairs within `max_distance`.

    `fingerprints` must be materialized and have distinct values in its `fingerprint` column. Each shard returns a
    spanning forest of its pairs, so the edge count stays linear even for dense clusters.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must lie between 0 and 31")
    n_trees = max_distance // 2 + 1
    reach = max_distance // n_trees
    masks = [
        sum(1 << bit for bit in range(tree, 64, n_trees)) for tree in range(n_trees)
    ]
    masks = np.array(masks, np.uint64).view(np.int64).tolist()

    def build_shard_edges(shard: pa.Table) -> pa.Table:
        points = np.sort(shard["fingerprint"].to_numpy())
        pairs = find_close_pairs(points, max_distance, shard["mask"][0].as_py(), reach)
        roots = points[_find_component_roots(len(points), pairs)]
        return pa.table(
            {"source": roots[roots != points], "target": points[roots != points]}
        )

    shards = _assign_shards(
        fingerprints,
        masks,
        reach,
        _estimate_tree_depth(fingerprints.count() / shard_size, 64 // n_trees, reach),
    )
    groups = _split_oversized_shards(shards, _OVERSIZE_FACTOR * shard_size).groupBy(
        "mask", "shard", "low_piece", "high_piece"
    )
    return groups.applyInArrow(build_shard_edges, "source bigint, target bigint")


def _estimate_tree_depth(target_shards: float, n_bits: int, reach: int) -> int:
    """Estimate the tree depth at which a shard of random fingerprints shrinks to the target size."""
    branch_fraction = (1 + reach * math.comb(n_bits, n_bits // 2) / 2**n_bits) / 2
    return math.ceil(math.log(max(target_shards, 1), 1 / branch_fraction))


def _assign_shards(
    fingerprints: DataFrame, masks: list[int], reach: int, depth: int
) -> DataFrame:
    """Route each fingerprint to its shards in every tree. A node's vantage point is the hash of its node id."""
    root = lit(1).cast("long")
    assignments = fingerprints.select(
        "fingerprint", explode(lit(masks)).alias("mask"), root.alias("shard")
    )
    radius_offset = expr(
        "bit_count((fingerprint ^ xxhash64(shard)) & mask) - bit_count(bigint(mask)) div 2"
    )
    first_child, last_child = (
        (radius_offset > margin).cast("long") + 2 * col("shard")
        for margin in (0, -reach)
    )
    for _ in range(depth):
        assignments = assignments.withColumn(
            "shard", explode(sequence(first_child, last_child))
        )
    return assignments


def _split_oversized_shards(shards: DataFrame, max_size: int) -> DataFrame:
    """Hash-partition shards skewed by a dense cluster into buckets, and form one group per pair of buckets."""
    bucket_counts = shards.groupBy("mask", "shard").agg(
        ceil(count("*") / max_size).alias("pieces")
    )
    joined = lookup(
        shards, materialize(bucket_counts.filter("pieces > 1")), ["mask", "shard"]
    )
    n_buckets = coalesce("pieces", lit(1))
    bucket = pmod(xxhash64("fingerprint"), n_buckets)
    return joined.withColumn("other", explode(sequence(lit(0), n_buckets - 1))).select(
        *shards.columns,
        least(bucket, "other").alias("low_piece"),
        greatest(bucket, "other").alias("high_piece"),
    )


def find_close_pairs(
    points: np.ndarray, max_distance: int, mask: int, reach: int
) -> Iterator[np.ndarray]:
    """Yield batches of index pairs within `max_distance`.

    Every such pair that differs in at most `reach` bits of `mask` is guaranteed to be included.
    """
    rng = np.random.default_rng(0)
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        node_points = points[indices]
        # Fingerprints that match on the masked bits can still be split by their full Hamming distance.
        if len(node_points) > _LEAF_SIZE and (
            branches := _split_node(node_points & mask, reach, rng)
            or _split_node(node_points, max_distance, rng)
        ):
            stack += [indices[branch] for branch in branches]
            continue
        step = max(1, _COMPARISON_BATCH_SIZE // max(1, len(node_points)))
        for start in range(0, len(node_points), step):
            is_close = (
                _hamming_distances(
                    node_points[start : start + step, None], node_points[start:]
                )
                <= max_distance
            )
            pairs = np.array(np.nonzero(is_close)) + start
            yield indices[pairs[:, pairs[0] < pairs[1]]]


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _split_node(
    points: np.ndarray, reach: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return boolean masks for the inner and outer branches around a randomly sampled vantage point.

    Returns None if no trial reduces the number of comparisons by more than 10%.
    """
    for vantage_point in rng.choice(points, _VANTAGE_TRIALS):
        distances = _hamming_distances(points, vantage_point)
        cdf = np.cumsum(np.bincount(distances, minlength=65)) / len(points)
        cost = cdf[reach:] ** 2 + (1 - cdf[: len(cdf) - reach]) ** 2
        if cost.min() < 0.9:
            radius = int(cost.argmin())
            return distances <= radius + reach, distances > radius
    return None


def _find_component_roots(
    n_points: int, pair_batches: Iterator[np.ndarray]
) -> np.ndarray:
    """Map each index to the minimum index in its connected component, using union-find."""
    parent = np.arange(n_points)

    def find(nodes: np.ndarray) -> np.ndarray:
        while (parent[nodes] != nodes).any():
            parent[nodes] = parent[parent[nodes]]
            nodes = parent[nodes]
        return nodes

    for pairs in pair_batches:
        while pairs.size:
            pairs = find(pairs)
            pairs = pairs[:, pairs[0] != pairs[1]]
            np.minimum.at(parent, pairs.max(axis=0), pairs.min(axis=0))
    return find(np.arange(n_points))
