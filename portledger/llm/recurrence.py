"""Detect document parts, such as lines or subtrees, that recur across a host.

A document is a row with a `host` and an array `keys` containing the hash of each part, seeded with the host.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    posexplode,
    sort_array,
)

from portledger.llm.texts import nondeterministic_arrow_udf, to_list_array
from portledger.operators.joins import lookup
from portledger.scratch import materialize
from portledger.session import Setting

# Maximum number of keys (eight bytes each) to broadcast to the executors.
BROADCAST_KEYS = Setting("spark.portledger.broadcastKeys", 4_000_000)


def distinct_documents(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Deduplicate documents on `host` and `keys`, add the hash of `keys` as `content`, and materialize the result.

    Duplicates count once, so a widely copied article is left for deduplication rather than removed as boilerplate.
    Any `aggregates` are computed over each group of duplicates and included in the result.
    """
    distinct_docs = (
        df.groupBy("host", "keys").agg(*aggregates)
        if aggregates
        else df.select("host", "keys").distinct()
    )
    return materialize(distinct_docs.withColumn("content", _content_hash(col("keys"))))


def _content_hash(keys: Column) -> Column:
    return nondeterministic_arrow_udf(_hash_key_lists, "bigint")(keys)


def _hash_key_lists(keys: pa.Array) -> pa.Array:
    """Hash each list of keys. Nulls must affect the hash because they shift the positions of later keys."""
    values = keys.flatten().fill_null(0).to_numpy()
    offsets = keys.offsets.to_numpy()
    spans = zip(offsets[:-1] - offsets[0], offsets[1:] - offsets[0])
    return pa.array(
        [
            xxhash.xxh3_64_intdigest(values[start:end].tobytes()) - 2**63
            for start, end in spans
        ],
        pa.int64(),
    )


def find_recurring_keys(distinct_docs: DataFrame, min_documents: int) -> DataFrame:
    """Return each `key` found in at least `min_documents` documents, with its `documents` count and host `share`.

    `distinct_docs` is the output of `distinct_documents`. Both counts use map-side partial aggregation, and a host's
    keys are distributed across all tasks.
    """
    key_counts = materialize(
        distinct_docs.select(
            "host", explode(array_distinct(array_compact("keys"))).alias("key")
        )
        .groupBy("host", "key")
        .agg(count("*").alias("documents"))
        .filter(col("documents") >= min_documents)
    )
    host_counts = materialize(
        distinct_docs.groupBy("host").agg(count("*").alias("host_documents"))
    )
    share = col("documents") / col("host_documents")
    return lookup(key_counts, host_counts, "host", "inner").select(
        "key", "documents", share.alias("share")
    )


def find_key_positions(
    df: DataFrame,
    keys: Column,
    distinct_docs: DataFrame,
    target_keys: DataFrame,
    spread_by: str,
    spared: DataFrame | None = None,
) -> tuple[DataFrame, Column]:
    """Return the rows and a column for them: the 0-based positions of the `keys` matching a `key` in `target_keys`.

    If the key count is within `BROADCAST_KEYS`, the keys are broadcast and `df` is not shuffled. Otherwise they are
    joined to `distinct_docs` (the output of `distinct_documents`) and the resulting positions are joined back to
    `df`, salting duplicates by the `spread_by` column. Each (`key`, `content`) pair in `spared` excludes that key
    from matching in documents with that content hash.
    """
    spark = df.sparkSession
    target_keys = materialize(target_keys.select("key"))
    key_tables = (
        [target_keys]
        if spared is None
        else [target_keys, materialize(spared.selectExpr("key ^ content AS key"))]
    )
    if sum(table.count() for table in key_tables) <= BROADCAST_KEYS.get(spark):
        broadcast_keys = spark.sparkContext.broadcast(
            [np.sort(table.toArrow()["key"].to_numpy()) for table in key_tables]
        )

        def find_positions(batch: pa.Array) -> pa.Array:
            return _matching_positions(batch, *broadcast_keys.value)

        return df, nondeterministic_arrow_udf(find_positions, "array<int>")(keys)

    exploded = distinct_docs.select(
        "content", posexplode("keys").alias("place", "key")
    ).filter("key IS NOT NULL")
    matches = lookup(exploded, target_keys, "key", "left_semi")
    if spared is not None:
        matches = lookup(matches, spared, ["content", "key"], "left_anti")
    positions = materialize(
        matches.groupBy("content").agg(
            sort_array(collect_list("place")).alias("places")
        )
    )
    keyed = df.withColumn("content", _content_hash(keys))
    return lookup(keyed, positions, "content", spread_by=[spread_by]), coalesce(
        "places", array()
    )


def _matching_positions(
    keys: pa.ListArray, target_keys: np.ndarray, spared: np.ndarray | None = None
) -> pa.ListArray:
    values = keys.flatten()
    offsets = keys.offsets.to_numpy()
    flat_keys = values.fill_null(0).to_numpy()
    is_match = _isin_sorted(flat_keys, target_keys)
    if spared is not None:
        is_match &= ~_isin_sorted(
            flat_keys ^ np.repeat(_hash_key_lists(keys).to_numpy(), np.diff(offsets)),
            spared,
        )
    match_indices = (
        np.flatnonzero(is_match & values.is_valid().to_numpy(zero_copy_only=False))
        + offsets[0]
    )
    row_indices = np.searchsorted(offsets, match_indices, side="right") - 1
    return to_list_array(
        (match_indices - offsets[row_indices]).astype(np.int32),
        np.bincount(row_indices, minlength=len(keys)),
    )


def _isin_sorted(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_keys, values) < np.searchsorted(
        sorted_keys, values, side="right"
    )
