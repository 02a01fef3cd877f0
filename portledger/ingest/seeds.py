"""Seed dimension tables with generated or literal rows. Seeding is idempotent."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit

from portledger.functions.csv import default_cell_expr
from portledger.functions.dates import calendar_attributes
from portledger.ingest.insert import insert_rows
from portledger.ingest.loader import LoadRejected
from portledger.ingest.records import (
    IS_FAULTY,
    cast_and_validate,
    with_foreign_key_violations,
)
from portledger.schema import DATES, Table
from portledger.sources.warehouse import Warehouse

FIRST_DAY = date(2022, 1, 1)
LAST_DAY = date(2024, 12, 31)


def build_calendar(
    spark: SparkSession,
    start_date: date,
    end_date: date,
    four_fiscal_quarters: bool = False,
) -> DataFrame:
    """Build one date dimension row per day from `start_date` to `end_date`, inclusive."""
    days = spark.range((end_date - start_date).days + 1, numPartitions=1)
    attributes = calendar_attributes(
        date_add(lit(start_date), col("id").cast("int")), four_fiscal_quarters
    )
    return days.select(
        *(
            attributes[field.name].cast(field.type).alias(field.name)
            for field in DATES.fields
        )
    )


def seed_calendar(
    warehouse: Warehouse,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
    four_fiscal_quarters: bool = False,
) -> DataFrame:
    """Append the dates in the range that are missing from the date dimension, and return them."""
    days = build_calendar(warehouse.spark, start_date, end_date, four_fiscal_quarters)
    with warehouse.change() as txn:
        return txn.append(
            DATES.name, days.join(warehouse.dates, "date_key", "left_anti")
        )


def seed_rows(
    warehouse: Warehouse,
    table: Table,
    rows: Sequence[Mapping[str, object]],
    now: datetime | None = None,
) -> DataFrame:
    """Insert literal rows in order, skipping duplicate unique keys, and return the inserted rows.

    Columns absent from every row get their defaults. If any row violates a constraint, nothing is inserted.
    """
    now = now or datetime.now()
    provided_columns = {column for row in rows for column in row}
    if unknown_columns := provided_columns - {
        field.name for field in table.input_fields
    }:
        raise ValueError(
            f"{table.name} takes no column {', '.join(sorted(unknown_columns))}"
        )

    def to_string_array(column: str) -> pa.Array:
        return pa.array(
            [None if row.get(column) is None else str(row[column]) for row in rows],
            pa.string(),
        )

    arrow_table = pa.table(
        {"line_no": pa.array(range(len(rows)), pa.int64())}
        | {name: to_string_array(name) for name in provided_columns}
    )
    cells = ", ".join(
        field.name if field.name in provided_columns else default_cell_expr(field, now)
        for field in table.input_fields
    )
    raw_records = warehouse.spark.createDataFrame(arrow_table).selectExpr(
        "'' AS file_name", "line_no", f"array({cells}) AS texts"
    )
    records = with_foreign_key_violations(
        cast_and_validate(raw_records, table), table, warehouse
    )
    if (
        violation := records.filter(IS_FAULTY)
        .selectExpr("line_no", "inline(faults)")
        .first()
    ):
        raise LoadRejected(
            f"row {violation.line_no} for {table.name} breaks {violation.column_name}:{violation.rule}"
        )

    with warehouse.change() as txn:
        return insert_rows(txn, table, records.drop("faults"), ["line_no"]).drop(
            "line_no"
        )
