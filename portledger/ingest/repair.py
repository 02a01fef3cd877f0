"""Add placeholder dimension rows for orphan foreign keys so that joins no longer drop their declarations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, regexp_extract

from portledger.functions.csv import default_cell_expr
from portledger.functions.measures import sum_measure
from portledger.ingest.numbers import keeping_numbers
from portledger.operators.joins import union_all
from portledger.operators.numbering import get_max_key, number_rows
from portledger.schema import DATES, FACT, STAR_TABLES, Field, Table
from portledger.scratch import materialize
from portledger.session import run_concurrently
from portledger.sources.star import Star
from portledger.sources.warehouse import Warehouse

UNKNOWN_MEMBER_KEY = -1
PLACEHOLDER = "UNKNOWN"
REPAIRABLE_FOREIGN_KEYS = {
    key: parent for key, parent in FACT.foreign_keys.items() if parent != DATES.name
}

_MEMBER_COLUMNS = ["table_name", "member_key"]


def repair_orphan_keys(warehouse: Warehouse, now: datetime | None = None) -> DataFrame:
    """Insert a placeholder for each orphan trader, commodity, route and post key, and return them with trade totals.

    Null keys are set to -1, rewriting only the folders that contain them. Placeholders are named
    UNKNOWN, and their unique codes are `?` followed by a number. The repair is idempotent and runs in a single
    transaction, which commits only if no orphans remain.
    """
    now = now or datetime.now()
    with warehouse.change() as txn:
        before = txn.warehouse
        fact_files = txn.warehouse.files(FACT.name)
        if paths := fact_files.paths_of(
            fact_files.located().filter(
                " OR ".join(f"{key} IS NULL" for key in REPAIRABLE_FOREIGN_KEYS)
            )
        ):
            with keeping_numbers(txn, FACT.name):
                filled_keys = {
                    key: coalesce(key, lit(UNKNOWN_MEMBER_KEY))
                    for key in REPAIRABLE_FOREIGN_KEYS
                }
                txn.replace_folders(
                    FACT.name, paths, fact_files.rows(paths).withColumns(filled_keys)
                )
        referenced_keys = materialize(
            _aggregate_trade_by_member(txn.result).select(_MEMBER_COLUMNS)
        )
        orphans = materialize(
            referenced_keys.join(
                _read_dimension_keys(before), _MEMBER_COLUMNS, "left_anti"
            )
        )

        def add_placeholders(name: str) -> None:
            keys = orphans.filter(col("table_name") == name)
            if not keys.isEmpty():
                txn.append(
                    name,
                    _build_placeholder_rows(
                        STAR_TABLES[name], keys, before.read(name), now
                    ),
                )

        run_concurrently(
            warehouse.spark, add_placeholders, REPAIRABLE_FOREIGN_KEYS.values()
        )
        if remaining_orphan := referenced_keys.join(
            _read_dimension_keys(txn.result), _MEMBER_COLUMNS, "left_anti"
        ).first():
            raise RuntimeError(
                f"{remaining_orphan.table_name} would still lack the key {remaining_orphan.member_key}"
            )
    added_keys = _read_dimension_keys(txn.result).join(
        _read_dimension_keys(before), _MEMBER_COLUMNS, "left_anti"
    )
    return added_keys.join(_aggregate_trade_by_member(txn.result), _MEMBER_COLUMNS)


def _read_dimension_keys(star: Star) -> DataFrame:
    return union_all(
        star.read(name).selectExpr(f"'{name}' AS table_name", f"{key} AS member_key")
        for key, name in REPAIRABLE_FOREIGN_KEYS.items()
    )


def _aggregate_trade_by_member(star: Star) -> DataFrame:
    """Aggregate by all five foreign keys in one pass, before any join, so that hot keys cannot skew the join."""
    stack_args = ", ".join(
        f"'{name}', {key}" for key, name in REPAIRABLE_FOREIGN_KEYS.items()
    )
    return (
        star.fact.selectExpr(
            "*",
            f"stack({len(REPAIRABLE_FOREIGN_KEYS)}, {stack_args}) AS (table_name, member_key)",
        )
        .groupBy(_MEMBER_COLUMNS)
        .agg(
            count("*").alias("declarations"),
            sum_measure("declared_value").alias("total_value"),
            F.min("created_at").alias("first_seen_at"),
        )
    )


def _build_placeholder_rows(
    table: Table, keys: DataFrame, existing: DataFrame, now: datetime
) -> DataFrame:
    """Build rows that satisfy the table's constraints. Routes have no code, and their null ports never conflict."""
    values = {field.name: _placeholder_value(field, now) for field in table.fields} | {
        table.surrogate_key: col("member_key")
    }
    if len(unique_key := table.unique_keys[0]) == 1:
        used_numbers = existing.select(
            regexp_extract(*unique_key, r"^\?([0-9]{1,9})$", 1)
            .try_cast("long")
            .alias("number")
        )
        keys = number_rows(
            keys, ["member_key"], "number", after=get_max_key(used_numbers, "number")
        )
        values[unique_key[0]] = expr("'?' || number")
    return keys.select(*(value.alias(name) for name, value in values.items()))


def _placeholder_value(field: Field, now: datetime) -> Column:
    if field.type == "string" and field.required and field.default is None:
        return lit(
            PLACEHOLDER
            if field.max_length >= len(PLACEHOLDER)
            else "?" * field.max_length
        )
    return expr(default_cell_expr(field, now)).cast(field.type)
