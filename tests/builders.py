"""Builders for small test tables. Tests specify only the relevant columns; the rest get valid defaults."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from portledger import Frames, Snapshot, Warehouse
from portledger.ingest.seeds import build_calendar
from portledger.schema import CSV_LINES, DATES, FACT, STAR_TABLES, Field, Table

NOW = datetime(2027, 1, 1)
_DEFAULTS_BY_TYPE = {"date": date(2026, 1, 5), "timestamp_ntz": datetime(2026, 1, 5)}


def _default_value(table: Table, field: Field, row_number: int):
    if field.name == "date_key":
        return 20260105
    if field.type == "string":
        return field.default or (
            f"N{row_number}"[: field.max_length] if field.required else None
        )
    if field.type == "boolean":
        return field.default == "true"
    return _DEFAULTS_BY_TYPE.get(
        field.type, row_number if field is table.fields[0] else 1
    )


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from partial rows.

    By default, the first column counts from 1, required strings are N1, N2, ... and foreign keys are 1.
    """

    def resolve_value(row: Mapping, field: Field, row_number: int):
        value = row.get(field.name, _default_value(table, field, row_number))
        return (
            Decimal(str(value))
            if field.type.startswith("decimal") and value is not None
            else value
        )

    full_rows = [
        {field.name: resolve_value(row, field, row_number) for field in table.fields}
        for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(
        full_rows, to_arrow_schema(StructType.fromDDL(table.ddl))
    )


def make_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def make_df_from_columns(spark: SparkSession, **columns: Iterable) -> DataFrame:
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def make_star(
    spark: SparkSession,
    declarations: Iterable[Mapping] = (),
    **dimensions: Iterable[Mapping],
) -> Frames:
    """Build a star schema with a 2024-2026 date dimension. Omitted dimensions get a single row with key 1."""
    rows_by_table = {FACT.name: declarations} | dimensions
    frames = {
        name: make_df(spark, table, rows_by_table.get(name, [{}]))
        for name, table in STAR_TABLES.items()
    }
    return Frames(
        **frames
        | {DATES.name: build_calendar(spark, date(2024, 1, 1), date(2026, 12, 31))}
    )


def warehouse(
    spark: SparkSession,
    folder: Path,
    declarations: Iterable[Mapping] = (),
    **dimensions,
) -> Warehouse:
    """Create a warehouse under `folder` containing the tables built by `make_star`."""
    tables = make_star(spark, declarations, **dimensions)
    snapshot_dir = folder / "snapshot"
    snapshot_dir.mkdir(parents=True)
    for name in STAR_TABLES:
        pq.write_table(tables.read(name).toArrow(), snapshot_dir / f"{name}.parquet")
    return Warehouse.from_snapshot(
        Snapshot(spark, snapshot_dir), str(folder / "warehouse")
    )


def make_line_rows(table_name: str, files: Mapping[str, Iterable[str]]) -> list[dict]:
    return [
        {
            "file_name": file_name,
            "target_table": table_name,
            "line_no": line_no,
            "line_text": text,
        }
        for file_name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def csv_lines(
    spark: SparkSession, table: Table, files: Mapping[str, Iterable[str]]
) -> DataFrame:
    return make_df(spark, CSV_LINES, make_line_rows(table.name, files))


DECLARATION_HEADER = ",".join(
    ["declaration_no", *FACT.foreign_keys, "declared_value", "weight_kg"]
)


def make_declaration_line(
    declaration_no: str, importer_key: object = 1, value: object = 10
) -> str:
    """Return a CSV line with the columns of `DECLARATION_HEADER`."""
    return f"{declaration_no},20260105,{importer_key},1,1,1,1,{value},2.5"
