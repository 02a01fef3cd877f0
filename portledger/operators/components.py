"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges with the neighbour that ranks first in a random order, and the edges are
rewritten to connect the merged nodes. The graph shrinks by a constant factor per iteration, regardless of its
diameter. Each task first runs union-find on its local edges as a combiner, which reduces the iteration count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from portledger.operators.joins import lookup, with_known_size
from portledger.scratch import checkpoint, materialize

# Bounds the combiner's memory usage regardless of partition size.
_EDGES_PER_CHUNK = 2_000_000


def group_by_shared_values(
    memberships: DataFrame, node: str, link_cols: Sequence[str]
) -> DataFrame:
    """Group integer nodes that share a value of `link_cols`, directly or transitively.

    Returns `node` and `component`, the minimum node in its group, for every node that is linked to another.
    Nodes that share a value are connected to their minimum node rather than pairwise, so the edge count stays linear.
    """
    shared_values = (
        memberships.groupBy(*link_cols)
        .agg(F.min(node).alias("source"), F.max(node).alias("greatest"))
        .filter("source < greatest")
    )
    joined = lookup(memberships, with_known_size(shared_values), link_cols, "inner")
    edges = joined.select("source", col(node).alias("target"))
    return connected_components(edges).withColumnRenamed("node", node)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each endpoint of the edges (`source`, `target`) with `component`, the minimum node reachable from it."""
    labels = edges.select(
        col("source").alias("node"), col("source").alias("leader")
    ).limit(0)
    contractions = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        representatives = materialize(
            _choose_representatives(edges, seed=len(contractions))
        )
        contractions.append(representatives)
        edges = _normalize_edges(_contract(edges, representatives))
    for index, representatives in enumerate(reversed(contractions)):
        labels = (
            materialize(_propagate_labels(representatives, labels))
            if index
            else representatives
        )
    component_ids = labels.groupBy("leader").agg(F.min("node").alias("component"))
    return lookup(labels, component_ids, "leader", "inner").select("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("source", "target").alias("source"), greatest(
        "source", "target"
    ).alias("target")
    return checkpoint(edges.filter("source != target").select(*endpoints).distinct())


def _contract(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    source_mapped = lookup(
        edges, representatives.toDF("source", "new_source"), "source", "inner"
    )
    both_mapped = lookup(
        source_mapped,
        representatives.toDF("target", "new_target"),
        "target",
        "inner",
        skew_of=edges,
    )
    return both_mapped.select(
        col("new_source").alias("source"), col("new_target").alias("target")
    )


def _propagate_labels(representatives: DataFrame, final_labels: DataFrame) -> DataFrame:
    """Assign each node the final label of its representative."""
    joined = lookup(representatives, final_labels.toDF("leader", "final"), "leader")
    return joined.select("node", coalesce("final", "leader").alias("leader"))


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """For each node, choose the node with the lowest hash among those that any task connects it to locally.

    The helper functions are nested so that Spark serializes them by value, which lets them run on executors that
    do not have this package installed.
    """

    def union_find(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        source, target, source_rank, target_rank = (
            c.to_numpy() for c in pa.Table.from_batches(chunk).columns
        )
        # Hashing a single long is collision-free, so a rank uniquely identifies its node.
        ranks, first_indices, endpoints = np.unique(
            np.concatenate([source_rank, target_rank]),
            return_index=True,
            return_inverse=True,
        )
        nodes = np.concatenate([source, target])[first_indices]
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while (parent[endpoints[0]] != parent[endpoints[1]]).any():
            roots = parent[endpoints]
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while (parent[parent] != parent).any():
                parent = parent[parent]
        return pa.record_batch(
            [nodes, nodes[parent], ranks[parent]], names=["node", "leader", "rank"]
        )

    def union_find_in_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, size = [], 0
        for batch in batches:
            chunk.append(batch)
            size += batch.num_rows
            if size >= _EDGES_PER_CHUNK:
                yield union_find(chunk)
                chunk, size = [], 0
        if size:
            yield union_find(chunk)

    ranked = edges.withColumns(
        {
            f"{endpoint}_rank": xxhash64(lit(seed), endpoint)
            for endpoint in ("source", "target")
        }
    )
    candidates = ranked.mapInArrow(
        union_find_in_chunks, "node bigint, leader bigint, rank bigint"
    )
    return candidates.groupBy("node").agg(min_by("leader", "rank").alias("leader"))
