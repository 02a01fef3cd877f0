"""Resolve conflicts on multiple unique keys, with the same result as inserting rows sequentially.

Deduplicating on one key at a time is incorrect: given (1, a), (2, a), (2, b), the second row is rejected because
of the first and so must not block the third. These conflict chains can be arbitrarily long.

Most rows have no conflicts. They are identified by their key hashes and accepted without being shuffled or materialized.

For the rest, each pass finds rows that are certain to be accepted, then removes them and their conflicts from the
pending set. A row that comes first on every key is accepted, which resolves nearly all rows in one pass of joins. When
progress stalls, pending rows are grouped into connected components and each component is replayed in one task. If one
is too large for a task, its earliest rows are replayed and its simple chains are resolved in logarithmic steps.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    struct,
    xxhash64,
)

from portledger.operators.aggregates import summarize
from portledger.operators.components import connected_components
from portledger.operators.dedupe import first_per_key, top_per_key
from portledger.operators.joins import lookup, prefilter, union_all
from portledger.operators.numbering import number_rows
from portledger.operators.sizes import fits_broadcast
from portledger.scratch import checkpoint, materialize

# Maximum rows replayed per connected component. The task holds a few integers per row in memory.
_REPLAYED_ROWS = 1_000_000


def resolve_insert_conflicts(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Return the incoming rows that share none of the `keys` with an existing row or an earlier inserted row.

    Keys must not be null, and `order` must be a total order over distinct rows. `incoming_df` is read several times.
    """
    keys, order = list(keys), list(order)
    flagged_df, shuffle_count, flag_columns = incoming_df, 0, []
    for key in keys:
        key_hash, duplicate_hashes_df = _find_duplicate_key_hashes(
            incoming_df, existing_df, key
        )
        if duplicate_hashes_df.isEmpty():
            continue
        shuffle_count += not fits_broadcast(duplicate_hashes_df)
        if shuffle_count > 1:
            # Shuffling once per key to isolate the conflicting rows would cost more than resolving all rows.
            return _select_insertable_rows(incoming_df, existing_df, keys, order)
        flag_columns.append(f"_shares_{key}")
        hash_flags_df = duplicate_hashes_df.withColumn(flag_columns[-1], lit(True))
        hashes_df = incoming_df.select(key_hash)
        flagged_df = lookup(
            flagged_df.select("*", key_hash),
            hash_flags_df,
            "_hash",
            spread_by=order,
            skew_of=hashes_df,
        ).drop("_hash")
    if not flag_columns:
        return incoming_df
    flagged_df = flagged_df.select(
        *incoming_df.columns, coalesce(*flag_columns, lit(False)).alias("_contested")
    )
    if shuffle_count:
        flagged_df = materialize(flagged_df)
    conflicting_df, conflict_free_df = (
        flagged_df.filter(condition).drop("_contested")
        for condition in ("_contested", "NOT _contested")
    )
    return conflict_free_df.unionByName(
        _select_insertable_rows(conflicting_df, existing_df, keys, order)
    )


def _find_duplicate_key_hashes(
    incoming_df: DataFrame, existing_df: DataFrame, key: str
) -> tuple[Column, DataFrame]:
    """Return the key's `_hash` expression and the hashes an incoming row shares with any other row, incoming or existing.

    A hash collision only sends extra rows through conflict resolution, which compares the actual keys.
    """
    existing_keys_df = prefilter(existing_df.select(key), incoming_df.select(key))
    all_keys_df = incoming_df.selectExpr(key, "true AS _is_new").union(
        existing_keys_df.selectExpr(key, "false")
    )
    # Cast to the common type, because equal numbers of different types hash differently.
    key_hash = xxhash64(col(key).cast(all_keys_df.schema[key].dataType)).alias("_hash")
    hash_flags_df = all_keys_df.groupBy(key_hash).agg(
        expr("count(*) > 1 AND any(_is_new) AS is_shared")
    )
    return key_hash, materialize(hash_flags_df.filter("is_shared").select("_hash"))


def _select_insertable_rows(
    incoming_df: DataFrame, existing_df: DataFrame, keys: list[str], order: list[str]
) -> DataFrame:
    """Iteratively select the insertable rows. All of a row's conflicts must be in `incoming_df` or `existing_df`."""
    candidates_df = materialize(first_per_key(incoming_df, keys, order))
    pending_df = _drop_conflicting_rows(
        candidates_df.select(*keys, *order), existing_df, keys
    )
    accepted_dfs = []
    pending_count = pending_df.count()
    resolver = _mark_first_on_all_keys
    fallback_resolvers = cycle([_replay, _resolve_conflict_chains])
    while pending_count:
        flagged_df = materialize(resolver(pending_df, keys, order))
        accepted_dfs.append(flagged_df.filter("wins").select(*keys))
        unresolved_df = flagged_df.filter("NOT wins").drop("wins")
        if unresolved_df.isEmpty():
            break
        pending_df = _drop_conflicting_rows(unresolved_df, accepted_dfs[-1], keys)
        previous_count = pending_count
        pending_count = pending_df.count()
        resolver = (
            next(fallback_resolvers)
            if pending_count > previous_count / 4
            else _mark_first_on_all_keys
        )
    if not accepted_dfs:
        return candidates_df.limit(0)
    return candidates_df.join(union_all(accepted_dfs), keys, "left_semi").select(
        *incoming_df.columns
    )


def _drop_conflicting_rows(
    rows: DataFrame, inserted: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the rows that share no key with an inserted row."""
    remaining_df = rows
    for key in keys:
        inserted_keys_df = prefilter(inserted.select(key), rows.select(key)).distinct()
        remaining_df = lookup(
            remaining_df, inserted_keys_df, key, "left_anti", skew_of=rows
        )
    return checkpoint(remaining_df)


def _with_first_positions(
    rows: DataFrame, keys: list[str], position: Column
) -> DataFrame:
    """Add `first_<key>` for each key: the minimum position among rows with the same key value."""
    result_df = rows
    for key in keys:
        first_positions_df = rows.groupBy(key).agg(
            F.min(position).alias(f"first_{key}")
        )
        result_df = lookup(result_df, first_positions_df, key, "inner", skew_of=rows)
    return result_df


def _mark_first_on_all_keys(
    rows: DataFrame, keys: list[str], order: list[str]
) -> DataFrame:
    """Add a `wins` flag that is true for rows that come first on every key."""
    is_first_sql = " AND ".join(
        f"struct({', '.join(order)}) = first_{key}" for key in keys
    )
    return _with_first_positions(rows, keys, struct(*order)).selectExpr(
        *rows.columns, f"{is_first_sql} AS wins"
    )


def _replay(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Add a `wins` flag for the rows accepted when each group of conflicting rows is inserted sequentially.

    Each outcome depends on all earlier rows, so this step needs a loop. It processes only integers, and only for
    rows on which earlier passes stalled.
    """
    first_position_columns = [f"first_{key}" for key in keys]

    def simulate_inserts(batch: pa.Table) -> pa.Table:
        batch, seen_keys, accepted_mask = batch.sort_by("place"), set(), []
        encoded_keys = [
            (batch[name].to_numpy() * len(first_position_columns) + key_index).tolist()
            for key_index, name in enumerate(first_position_columns)
        ]
        for row_keys in zip(*encoded_keys):
            accepted_mask.append(seen_keys.isdisjoint(row_keys))
            if accepted_mask[-1]:
                seen_keys.update(row_keys)
        return batch.select(["place"]).filter(accepted_mask)

    numbered_df = materialize(
        _with_first_positions(number_rows(rows, order, "place"), keys, col("place"))
    )
    components_df = connected_components(
        numbered_df.select("place", explode(array(*first_position_columns))).toDF(
            "source", "target"
        )
    )
    replay_order_df = number_rows(
        components_df.withColumnRenamed("node", "place"), ["component", "place"], "turn"
    )
    component_starts_df = replay_order_df.groupBy("component").agg(
        F.min("turn").alias("start")
    )
    inserted_df = (
        lookup(replay_order_df, component_starts_df, "component", "inner")
        .filter(f"turn - start < {_REPLAYED_ROWS}")
        .join(numbered_df, "place")
        .selectExpr(
            f"start div {_REPLAYED_ROWS} AS stretch", "place", *first_position_columns
        )
        .groupBy("stretch")
        .applyInArrow(simulate_inserts, "place bigint")
    )
    flagged_df = numbered_df.join(
        inserted_df.withColumn("is_inserted", lit(True)), "place", "left"
    )
    is_first = least("place", *first_position_columns) == col("place")
    return flagged_df.select(
        *rows.columns, coalesce("is_inserted", is_first).alias("wins")
    )


def _resolve_conflict_chains(
    rows: DataFrame, keys: list[str], order: list[str]
) -> DataFrame:
    """Add a `wins` flag for rows with no earlier conflict, and for alternating rows in the chains they start.

    A row with exactly one earlier conflicting row is accepted if and only if that row is rejected. Rows two such
    edges apart therefore have the same outcome, so a whole connected component shares its earliest row's outcome.
    """
    annotated_df = numbered_df = number_rows(rows, order, "place")
    for key in keys:
        position_aggs = {
            f"first_{key}": F.min("place"),
            f"second_{key}": F.max("place"),
        }
        first_two_df = summarize(
            top_per_key(numbered_df, [key], ["place"], 2, "rank"),
            [key],
            **position_aggs,
        )
        annotated_df = lookup(
            annotated_df, first_two_df, key, "inner", spread_by=["place"], skew_of=rows
        )
    conflict_count_sql = " + ".join(
        f"CASE place WHEN first_{key} THEN 0 WHEN second_{key} THEN 1 ELSE 2 END"
        for key in keys
    )
    earliest_conflict = least("place", *(f"first_{key}" for key in keys))
    annotated_df = checkpoint(
        annotated_df.select(
            *numbered_df.columns,
            expr(conflict_count_sql).alias("rivals"),
            earliest_conflict.alias("rival"),
        )
    )

    edges_df = annotated_df.filter("rivals = 1").select("place", "rival")
    two_hop_edges_df = edges_df.toDF("source", "between").join(
        edges_df.toDF("between", "target"), "between"
    )
    roots_df = annotated_df.filter("rivals = 0").selectExpr("place AS component")
    accepted_nodes_df = lookup(
        connected_components(two_hop_edges_df), roots_df, "component", "inner"
    )
    return annotated_df.join(
        accepted_nodes_df.withColumnRenamed("node", "place"), "place", "left"
    ).selectExpr(*rows.columns, "rivals = 0 OR component IS NOT NULL AS wins")
