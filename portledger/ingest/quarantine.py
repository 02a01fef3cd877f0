"""Load the valid records in a batch and quarantine the invalid ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, coalesce, col, count, expr, lit, when

from portledger.ingest.insert import INSERTED, SKIPPED, insert_rows
from portledger.ingest.load_log import (
    LOAD_LOG,
    TableLoadResult,
    build_log_entries,
    report,
)
from portledger.ingest.records import (
    IS_FAULTY,
    IS_SOUND,
    RECORD_KEY,
    RecordsLost,
    parse_records,
    read_headers,
    validate_record_counts,
    resolve_input_tables,
    with_foreign_key_violations,
)
from portledger.schema import FACT, Table
from portledger.scratch import materialize
from portledger.session import run_concurrently
from portledger.sources.warehouse import Transaction, Warehouse

QUARANTINE_TABLE = "quarantined_declarations"
QUARANTINED = "QUARANTINED"


def quarantine_table_name(table: Table) -> str:
    return QUARANTINE_TABLE if table.name == FACT.name else f"quarantined_{table.name}"


def load_with_quarantine(
    warehouse: Warehouse, lines: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Load declarations with row-level validation and return each record's `outcome` and `fault_count`."""
    outcomes = load_records(warehouse, lines, [FACT], now)[FACT.name]
    return outcomes.select(*RECORD_KEY, "declaration_no", "outcome", "fault_count")


def load_records(
    warehouse: Warehouse,
    lines: DataFrame,
    tables: Sequence[Table],
    now: datetime | None = None,
    *,
    in_key_order: bool = False,
    expected_records: Mapping[str, int] | None = None,
) -> dict[str, DataFrame]:
    """Load `tables` in one transaction and return each table's records with `outcome` and `fault_count`.

    An invalid record is written to its table's quarantine with its raw line and violations. It does not block its
    file or a later record with the same key. Non-UTF-8 files are quarantined in full. Every file gets a load log
    entry; apart from that, reloading the same files is idempotent.

    Records are processed in file and line order, or by the table's first column if `in_key_order` is set. If
    `expected_records` is given, nothing is written unless every table's record count matches.
    """
    now = now or datetime.now()
    lines = lines.filter(col("target_table").isin([table.name for table in tables]))
    headers = read_headers(lines)
    input_tables = resolve_input_tables(headers, tables)

    def parse_and_validate(table: Table) -> DataFrame:
        parsed = parse_records(
            lines, headers, input_tables.get(table.name, table), now
        ).drop("is_well_formed")
        validated = with_foreign_key_violations(parsed, table, warehouse)
        records = materialize(
            validated.withColumn("line_text", expr(f"if({IS_FAULTY}, line_text, NULL)"))
        )
        if (
            expected_records
            and (actual_count := records.count()) != expected_records[table.name]
        ):
            raise RecordsLost(
                f"{table.name} has {actual_count} records instead of {expected_records[table.name]}"
            )
        return records

    def write_table(table: Table) -> TableLoadResult:
        order_by = (
            [*table.columns[:1], *RECORD_KEY]
            if in_key_order and table.name in input_tables
            else RECORD_KEY
        )
        return _write_records(
            txn, table, records_by_table[table.name], headers, order_by
        )

    table_names = [table.name for table in tables]
    records_by_table = dict(
        zip(table_names, run_concurrently(warehouse.spark, parse_and_validate, tables))
    )
    with warehouse.change() as txn:
        table_results = dict(
            zip(table_names, run_concurrently(warehouse.spark, write_table, tables))
        )
        log_entries = txn.append(
            LOAD_LOG, build_log_entries(headers, table_results, None, now)
        )
    report(log_entries)
    return {
        name: _with_outcomes(records_by_table[name], table_results[name].inserted)
        for name in table_names
    }


def _write_records(
    txn: Transaction,
    table: Table,
    records: DataFrame,
    headers: DataFrame,
    order_by: list[str],
) -> TableLoadResult:
    file_stats = records.groupBy("file_name").agg(
        count("*").alias("parsed"), expr(f"count_if({IS_FAULTY}) AS set_aside")
    )
    validate_record_counts(headers, table, file_stats)
    inserted = insert_rows(
        txn, table, records.filter(IS_SOUND).drop("line_text", "faults"), order_by
    )
    invalid_records = records.filter(IS_FAULTY).select(
        *RECORD_KEY, "line_text", "faults"
    )
    quarantine_table = quarantine_table_name(table)
    if txn.warehouse.has(quarantine_table):
        invalid_records = invalid_records.join(
            txn.warehouse.read(quarantine_table),
            [*RECORD_KEY, "line_text"],
            "left_anti",
        )
    txn.append(quarantine_table, invalid_records)
    return TableLoadResult(inserted, file_stats)


def _with_outcomes(records: DataFrame, inserted: DataFrame) -> DataFrame:
    joined = records.join(
        inserted.select(*RECORD_KEY, lit(INSERTED).alias("outcome")), RECORD_KEY, "left"
    )
    outcome = coalesce("outcome", when(expr(IS_FAULTY), QUARANTINED).otherwise(SKIPPED))
    return joined.withColumns(
        {"outcome": outcome, "fault_count": array_size("faults").cast("bigint")}
    )
