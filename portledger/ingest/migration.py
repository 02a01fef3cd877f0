"""Migrate a warehouse via CSV files, preserving surrogate keys and reconciling every row."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from portledger.ingest.insert import INSERTED
from portledger.ingest.quarantine import load_records
from portledger.operators.joins import union_all
from portledger.schema import (
    COMMODITIES,
    DATES,
    EXPORTERS,
    FACT,
    IMPORTERS,
    POSTS,
    ROUTES,
    STAR_TABLES,
)
from portledger.session import run_concurrently
from portledger.sources.csv_export import write_csv
from portledger.sources.drop_folder import read_csv_files
from portledger.sources.star import Star
from portledger.sources.warehouse import Warehouse

# The human-readable column used to identify a row in each table.
SAMPLE_TEXT_COLUMNS = {
    FACT.name: "declaration_no",
    DATES.name: "month_name",
    IMPORTERS.name: "importer_name",
    EXPORTERS.name: "exporter_name",
    COMMODITIES.name: "description",
    ROUTES.name: "route_description",
    POSTS.name: "post_name",
}


def dump_tables(source: Star, folder: str) -> dict[str, int]:
    """Export all seven tables in full to a drop folder and return the row count of each."""
    tables = {name: source.read(name) for name in STAR_TABLES}

    def dump_table(name: str) -> int:
        write_csv(tables[name], f"{folder}/{name}")
        return tables[name].count()

    return dict(
        zip(
            tables, run_concurrently(tables[FACT.name].sparkSession, dump_table, tables)
        )
    )


def load_dump(
    warehouse: Warehouse,
    folder: str,
    expected_counts: Mapping[str, int],
    now: datetime | None = None,
) -> DataFrame:
    """Load a dump, dimensions first, and return the outcome of each row.

    Surrogate keys are preserved. Rows are deduplicated by unique key, keeping the lowest surrogate key. Invalid rows
    are quarantined, along with the declarations that reference them. Record counts must match `expected_counts`.
    `stored_text` is read back from the warehouse to verify the text round trip. An interrupted load is safe to rerun.
    """
    lines = read_csv_files(warehouse.spark, [str(folder)])
    dimensions = [table for table in STAR_TABLES.values() if table is not FACT]
    outcomes = {}
    for tables in (dimensions, [FACT]):
        outcomes |= load_records(
            warehouse,
            lines,
            tables,
            now,
            in_key_order=True,
            expected_records=expected_counts,
        )

    def reconcile_table(name: str) -> DataFrame:
        key = STAR_TABLES[name].columns[0]
        stored = warehouse.read(name).select(
            key, col(SAMPLE_TEXT_COLUMNS[name]).alias("stored_text")
        )
        return (
            outcomes[name]
            .join(stored.withColumn("outcome", lit(INSERTED)), [key, "outcome"], "left")
            .selectExpr(
                f"'{name}' AS table_name",
                f"{key} AS row_key",
                "outcome",
                "fault_count",
                "stored_text",
            )
        )

    return union_all(map(reconcile_table, STAR_TABLES))
