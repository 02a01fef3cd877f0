"""Inserts and upserts of typed rows that enforce a table's unique keys and generate surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from portledger.ingest.numbers import keeping_numbers, find_existing_declarations
from portledger.operators.conflicts import resolve_insert_conflicts
from portledger.operators.dedupe import (
    deduplicate_new_rows,
    all_not_null,
    last_per_key,
    drop_existing_keys,
)
from portledger.operators.joins import lookup, prefilter, union_all
from portledger.operators.numbering import get_max_key, number_rows
from portledger.operators.sizes import fits_broadcast
from portledger.schema import ARRIVAL_ORDER, FACT, IMPORTERS, IMPORTER_FEED, Table
from portledger.scratch import materialize
from portledger.sources.table_files import FOLDER_COLUMN
from portledger.sources.warehouse import Transaction, Warehouse

INSERTED = "INSERTED"
UPDATED = "UPDATED"
UNCHANGED = "UNCHANGED"
SKIPPED, INVALID = "SKIPPED", "INVALID"


def filter_new_rows(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    table: Table,
    order_by: Sequence[str],
) -> DataFrame:
    """Return the incoming rows that have no unique key conflict with an existing row or an earlier accepted row.

    As in SQL, a key that contains a null never conflicts. A surrogate key supplied in the input is also checked.
    """
    keys = (
        table.with_own_key if table.surrogate_key in incoming_df.columns else table
    ).unique_keys
    if len(keys) > 1:

        def build_key_columns(null_placeholder_sql: str) -> dict[str, Column]:
            placeholder = expr(null_placeholder_sql)
            structs = (
                struct(*key, when(~all_not_null(key), placeholder).alias("own"))
                for key in keys
            )
            return {
                f"_key_{index}": key_struct for index, key_struct in enumerate(structs)
            }

        key_cols = build_key_columns(f"to_json(struct({', '.join(order_by)}))")
        existing_keys_df = existing_df.withColumns(build_key_columns("''"))
        return resolve_insert_conflicts(
            incoming_df.withColumns(key_cols),
            existing_keys_df,
            list(key_cols),
            order_by,
        ).drop(*key_cols)
    new_df = deduplicate_new_rows(incoming_df, existing_df, keys[0], order_by)
    if all(field.required for field in table.fields if field.name in keys[0]):
        return new_df
    return new_df.unionByName(incoming_df.filter(~all_not_null(keys[0])))


def with_surrogate_keys(
    txn: Transaction, table: Table, df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Assign the table's next surrogate keys, in the given order, to rows without one. No-op if it has no such key."""
    key = table.surrogate_key
    if not key:
        return df
    max_key = txn.last_key(table)
    if key not in df.columns:
        return number_rows(df, order_by, key, max_key)
    if df.filter(f"{key} IS NULL").isEmpty():
        return df
    df = materialize(df)
    max_key = max(max_key, get_max_key(df, key))
    return df.filter(f"{key} IS NOT NULL").unionByName(
        number_rows(df.filter(f"{key} IS NULL"), order_by, key, max_key)
    )


def insert_rows(
    txn: Transaction, table: Table, df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Append non-conflicting rows with supplied or generated keys, and return them with `order_by` columns first."""
    natural_key_only = table is FACT and table.surrogate_key not in df.columns
    existing_df = (
        find_existing_declarations(txn, df)
        if natural_key_only
        else txn.warehouse.read(table.name)
    )
    keyed_df = with_surrogate_keys(
        txn, table, filter_new_rows(df, existing_df, table, order_by), order_by
    )
    return txn.append(
        table.name, keyed_df.selectExpr(*dict.fromkeys([*order_by, *table.columns]))
    )


def _with_audit_timestamps(messages_df: DataFrame) -> DataFrame:
    return messages_df.selectExpr(
        "*", "received_at AS created_at", "received_at AS updated_at"
    )


def assign_declaration_ids(feed: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Assign each distinct message the declaration id it would get if all were inserted in arrival order."""
    messages_df = feed.select("feed_id", "received_at", "declaration_no").distinct()
    return number_rows(
        messages_df,
        ARRIVAL_ORDER,
        FACT.surrogate_key,
        get_max_key(fact_df, FACT.surrogate_key),
    )


def insert_new_declarations(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Append the earliest message for each new declaration number, and return the inserted rows.

    Values are neither cleaned nor validated. The operation is idempotent.
    """
    with warehouse.change() as txn:
        return insert_rows(txn, FACT, _with_audit_timestamps(feed), ARRIVAL_ORDER).drop(
            "received_at"
        )


def insert_keyed_importers(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Append registry messages with their supplied `importer_key`, and return each message's `outcome`.

    A message is skipped if its `importer_key` or `importer_id` already exists in the table, or conflicts with
    an earlier message that was inserted.
    """
    keys = ["importer_key", "importer_id"]
    is_valid = all_not_null(
        [field.name for field in IMPORTER_FEED.fields if field.required]
    )
    with warehouse.change() as txn:
        new_df = resolve_insert_conflicts(
            feed.filter(is_valid), warehouse.importers, keys, ARRIVAL_ORDER
        )
        inserted_df = txn.append(
            IMPORTERS.name,
            _with_audit_timestamps(new_df).select("feed_id", *IMPORTERS.columns),
        )
    messages_df = feed.select(
        "feed_id", *keys, when(is_valid, SKIPPED).otherwise(INVALID).alias("otherwise")
    )
    return (
        messages_df.distinct()
        .join(
            inserted_df.select("feed_id", lit(INSERTED).alias("outcome")),
            "feed_id",
            "left",
        )
        .select("feed_id", *keys, coalesce("outcome", "otherwise").alias("outcome"))
    )


def upsert_latest(warehouse: Warehouse, table: Table, feed: DataFrame) -> DataFrame:
    """Upsert the latest message for each natural key, and return the full table with each row's `action`.

    A changed row is updated but keeps its surrogate key and `created_at`; a new natural key is inserted.
    Only folders that contain a changed row are rewritten. Change detection compares keys and row hashes,
    which avoids shuffling the table's other columns.
    """
    (key,), surrogate_key = map(list, table.unique_keys), table.surrogate_key
    keyed_df = feed.filter(all_not_null(key)).select(
        *table.business_columns, *ARRIVAL_ORDER
    )
    # xxhash64 ignores nulls, so include a null indicator for each column.
    row_hash = xxhash64(*table.business_columns, *map(isnull, table.business_columns))

    with warehouse.change() as txn:
        latest_df = materialize(last_per_key(keyed_df, key, ARRIVAL_ORDER))
        files = txn.warehouse.files(table.name)
        existing_df = files.located().select(
            *key,
            surrogate_key,
            "created_at",
            FOLDER_COLUMN,
            row_hash.alias("stored_digest"),
        )
        candidates_df = prefilter(existing_df, latest_df.select(key))
        matched_df = materialize(
            lookup(candidates_df, latest_df, key, "inner", spread_by=[surrogate_key])
        )
        updated_df = matched_df.filter(row_hash != col("stored_digest")).withColumn(
            "updated_at", col("received_at")
        )

        changed_paths = files.paths_of(updated_df)
        result_dfs = [
            _with_action(
                files.rows(sorted(set(files.table.paths) - set(changed_paths))),
                table,
                UNCHANGED,
            )
        ]
        if changed_paths:
            ids_df = updated_df.select(surrogate_key)
            can_broadcast = fits_broadcast(ids_df)
            unchanged_df = files.rows(changed_paths).join(
                broadcast(ids_df) if can_broadcast else ids_df,
                surrogate_key,
                "left_anti",
            )
            merged_df = _with_action(unchanged_df, table, UNCHANGED).unionByName(
                _with_action(updated_df, table, UPDATED)
            )
            with keeping_numbers(txn, table.name):
                result_dfs.append(
                    txn.replace_folders(
                        table.name,
                        changed_paths,
                        merged_df,
                        rearrange=not can_broadcast,
                    )
                )
        unmatched_df = materialize(drop_existing_keys(latest_df, matched_df, key))
        if not unmatched_df.isEmpty():
            new_df = _with_audit_timestamps(
                with_surrogate_keys(txn, table, unmatched_df, ARRIVAL_ORDER)
            )
            result_dfs.append(
                txn.append(table.name, _with_action(new_df, table, INSERTED))
            )
    return union_all(result_dfs)


def _with_action(df: DataFrame, table: Table, action: str) -> DataFrame:
    return df.selectExpr(*table.columns, f"'{action}' AS action")


def upsert_declarations(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Upsert amended and new declarations into the fact table without cleaning or validation."""
    return upsert_latest(warehouse, FACT, feed)


def filter_valid_registry_messages(feed: DataFrame) -> DataFrame:
    """Return the registry messages that have all required importer fields, ignoring the surrogate key."""
    return feed.filter(
        all_not_null(
            [field.name for field in IMPORTERS.business_fields if field.required]
        )
    )


def upsert_importers(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Upsert valid registry messages into the importer dimension."""
    return upsert_latest(warehouse, IMPORTERS, filter_valid_registry_messages(feed))
