"""Exact top-k search by inner product, with dual cover trees.

Queries and candidates are hash-partitioned into blocks of bounded size. Each block is indexed once and then shuffled
as a single row. A task keeps a batch of query trees in memory and streams a shard of candidate trees. It retains the
top-k state between trees, so its pruning bounds only tighten, and returns at most `k` rows per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from portledger.llm.cover_tree import EMPTY_SLOT, CoverTree, TopKNeighbours
from portledger.scratch import materialize
from portledger.session import SHUFFLE_PARTITIONS

# Trees per query batch, which bounds a task's memory, and per candidate shard, which bounds its runtime.
_TREES_PER_BATCH, _TREES_PER_SHARD = 64, 32


def quantize(vector: Column, scale: int) -> Column:
    """Multiply each component by `scale` and round down. Return null if any component is null or non-finite."""
    vector = vector.cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    block_size: int = 4096,
    leaf_size: int = 256,
) -> DataFrame:
    """Return the top `k` candidates by inner product for each query, excluding self-matches.

    The output columns are `query_id`, `rank` (1-based), the candidate's `key_col`, and `score`.

    Both tables have integer keys and integer vectors (see `quantize`), so scores are exact; they saturate beyond
    64 bits. Ties are broken by the smaller key, and a query with fewer than `k` candidates returns them all. Rows
    with a null key, vector or component are skipped, and duplicate keys are deduplicated to their minimum vector.
    Vectors of unequal length are zero-padded. Other columns are ignored, and an empty input yields no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row for record_batch in record_batches for row in zip(*record_batch.columns)
        )
        for _, group in groupby(rows, lambda row: row[0].as_py()):
            query_batch = []
            for _, is_candidate, tree_bytes in group:
                tree = CoverTree.from_bytes(tree_bytes.as_py())
                if not is_candidate.as_py():
                    query_batch.append(TopKNeighbours(tree, k))
                    continue
                for rankings in query_batch:
                    rankings.search(tree)
            yield from map(_to_record_batch, query_batch)

    num_partitions = SHUFFLE_PARTITIONS.get(queries.sparkSession)
    query_trees, num_query_blocks = _build_index(
        queries, key_col, vector_col, block_size, leaf_size
    )
    candidate_trees, num_candidate_blocks = _build_index(
        candidates, key_col, vector_col, block_size, leaf_size
    )
    num_batches = math.ceil(num_query_blocks / _TREES_PER_BATCH)
    num_shards = max(
        math.ceil(num_candidate_blocks / _TREES_PER_SHARD),
        min(num_candidate_blocks, num_partitions // num_batches),
    )
    replicated_queries = query_trees.select(
        col("block") % num_batches, _explode_range(num_shards), lit(False), "tree"
    )
    replicated_candidates = candidate_trees.select(
        _explode_range(num_batches), col("block") % num_shards, lit(True), "tree"
    )
    matches = (
        replicated_queries.union(replicated_candidates)
        .toDF("batch", "shard", "is_data", "tree")
        .selectExpr(f"batch * {num_shards} + shard AS group", "is_data", "tree")
        .repartition(num_partitions, "group")
        .sortWithinPartitions("group", "is_data")
        .mapInArrow(search_partition, "query_id bigint, id bigint, score bigint")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return matches.select(
        "query_id", rank.alias("rank"), col("id").alias(key_col), "score"
    ).filter(col("rank") <= k)


def _to_record_batch(rankings: TopKNeighbours) -> pa.RecordBatch:
    is_filled = rankings.scores != EMPTY_SLOT
    query_ids = np.repeat(rankings.queries.ids, is_filled.sum(axis=1))
    return pa.record_batch(
        {
            "query_id": query_ids,
            "id": rankings.ids[is_filled],
            "score": rankings.scores[is_filled],
        }
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1)))


def _build_index(
    df: DataFrame, key_col: str, vector_col: str, block_size: int, leaf_size: int
) -> tuple[DataFrame, int]:
    """Return a materialized DataFrame with one serialized `tree` per non-empty `block`, and the number of blocks."""

    def build_tree(block: pa.Table) -> pa.Table:
        vectors = block["vector"].combine_chunks()
        lengths = vectors.value_lengths().to_numpy()
        points = np.zeros((len(vectors), lengths.max()), np.int64)
        points[np.arange(lengths.max()) < lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
        tree = CoverTree.grow(block["id"].to_numpy(), points, leaf_size)
        return pa.table({"block": block["block"][:1], "tree": [tree.to_bytes()]})

    valid_df = df.select(
        col(key_col).cast("long").alias("id"),
        col(vector_col).cast("array<bigint>").alias("vector"),
    )
    valid_df = valid_df.filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    num_blocks = max(1, math.ceil(df.count() / block_size))
    return (
        materialize(
            valid_df.groupBy("id")
            .agg(F.min("vector").alias("vector"))
            .withColumn("block", pmod(xxhash64("id"), lit(num_blocks)))
            .groupBy("block")
            .applyInArrow(build_tree, "block bigint, tree binary")
        ),
        num_blocks,
    )
