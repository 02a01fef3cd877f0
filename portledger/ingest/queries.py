"""Ingestion jobs exposed as queries over a snapshot folder.

Each query runs a job against a writable copy of the snapshot in scratch space and returns the job's result.
The snapshot itself is never modified.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from portledger.functions.measures import sum_measure
from portledger.ingest import (
    insert,
    layout,
    loader,
    migration,
    quarantine,
    records,
    repair,
    seeds,
    setup,
)
from portledger.schema import (
    COMMODITIES,
    CSV_LINES,
    EXPORTERS,
    FACT,
    IMPORTERS,
    ROUTES,
    Table,
)
from portledger.scratch import create_scratch_folder
from portledger.sources.star import Snapshot
from portledger.sources.warehouse import Warehouse

# New rows get a fixed timestamp so that results are comparable across runs.
FIXED_LOAD_TIME = datetime(2027, 1, 1)


def _load_drop_folder(
    snapshot: Snapshot, warehouse: Warehouse, table: str | None = None, **options
) -> loader.LoadResult:
    drop_folder = snapshot.path(CSV_LINES.name)
    return loader.load_csv(
        warehouse, drop_folder, table, strict=False, now=FIXED_LOAD_TIME, **options
    )


def _load(
    spark: SparkSession, data_dir: str, table: Table, truncate: bool = False
) -> DataFrame:
    snapshot = Snapshot(spark, data_dir)
    return _load_drop_folder(
        snapshot, Warehouse.from_snapshot(snapshot), table.name, truncate=truncate
    ).inserted[table.name]


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse, import the snapshot, rerun table creation and return a null count profile per column."""
    warehouse = Warehouse(spark, create_scratch_folder(spark))
    warehouse.create_tables()
    setup.import_tables(warehouse, Snapshot(spark, data_dir))
    warehouse.create_tables()
    return setup.profile_null_counts(warehouse)


def seed_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the date dimension for 2022 to 2024 and return the inserted rows."""
    return seeds.seed_calendar(Warehouse.from_snapshot(Snapshot(spark, data_dir)))


def csv_read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell of the input files as a string, with the column name from its file's header."""
    return records.read_cells(Snapshot(spark, data_dir).csv_lines)


def csv_conform_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return well-formed declaration records, valid or not, with the fact table's columns, types and defaults."""
    snapshot = Snapshot(spark, data_dir)
    return loader.conform_to_schema(
        Warehouse.from_snapshot(snapshot), snapshot.csv_lines, FACT, FIXED_LOAD_TIME
    )


def csv_constraint_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all type, length, not-null, check and foreign key violations in the input files."""
    snapshot = Snapshot(spark, data_dir)
    return records.list_violations(snapshot.csv_lines, snapshot)


def load_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts and matched, extra and missing columns per file, without loading anything."""
    return loader.preview(Snapshot(spark, data_dir).csv_lines)


def load_declarations_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the declaration files into the fact table and return the inserted rows."""
    return _load(spark, data_dir, FACT)


def load_importers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the importer dimension from CSV and return the inserted rows."""
    return _load(spark, data_dir, IMPORTERS)


def load_exporters_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exporter dimension from CSV and return the inserted rows."""
    return _load(spark, data_dir, EXPORTERS)


def load_commodities_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load tariff codes from CSV into the commodity dimension and return the inserted rows."""
    return _load(spark, data_dir, COMMODITIES)


def load_routes_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the route dimension from CSV and return the inserted rows. A route with a null port is always new."""
    return _load(spark, data_dir, ROUTES)


def load_all_tables_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the entire drop folder and return the status and row counts of each file."""
    snapshot = Snapshot(spark, data_dir)
    result = _load_drop_folder(snapshot, Warehouse.from_snapshot(snapshot))
    return result.files.select(
        *records.FILE_KEY, "status", "rows_read", "rows_inserted", "rows_skipped"
    )


def reload_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and reload the fact table from CSV and return the inserted rows."""
    return _load(spark, data_dir, FACT, truncate=True)


def reload_dimension_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row count before and after an importer reload, which also truncates the fact table."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.from_snapshot(snapshot)
    counts_before = setup.row_counts(warehouse, "rows_before")
    _load_drop_folder(snapshot, warehouse, IMPORTERS.name, truncate=True, cascade=True)
    return counts_before.join(setup.row_counts(warehouse, "rows_after"), "table_name")


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each declaration record's outcome when invalid records are quarantined instead of rejecting the file."""
    snapshot = Snapshot(spark, data_dir)
    return quarantine.load_with_quarantine(
        Warehouse.from_snapshot(snapshot), snapshot.csv_lines, FIXED_LOAD_TIME
    )


def insert_new_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return the feed's new declarations, skipping existing ones and keeping the first of any duplicates."""
    snapshot = Snapshot(spark, data_dir)
    inserted = insert.insert_new_declarations(
        Warehouse.from_snapshot(snapshot), snapshot.declaration_feed
    )
    return inserted.drop("created_at", "updated_at")


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ids to feed messages in arrival order, starting after the fact table's maximum id."""
    snapshot = Snapshot(spark, data_dir)
    return insert.assign_declaration_ids(snapshot.declaration_feed, snapshot.fact)


def insert_importers_two_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registry message's outcome (inserted, skipped or invalid) when both of its keys must be unique."""
    snapshot = Snapshot(spark, data_dir)
    return insert.insert_keyed_importers(
        Warehouse.from_snapshot(snapshot), snapshot.importer_feed
    )


def upsert_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each declaration in the feed and return the fact table."""
    snapshot = Snapshot(spark, data_dir)
    return insert.upsert_declarations(
        Warehouse.from_snapshot(snapshot), snapshot.declaration_feed
    )


def upsert_importers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest registry message for each importer and return the importer dimension."""
    snapshot = Snapshot(spark, data_dir)
    return insert.upsert_importers(
        Warehouse.from_snapshot(snapshot), snapshot.importer_feed
    )


def cluster_fact_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the fact table by date and return daily control totals from the written table."""
    clustered = layout.cluster_fact_by_date(
        Warehouse.from_snapshot(Snapshot(spark, data_dir))
    )
    return clustered.groupBy("date_year", "date_key").agg(
        count("*").alias("row_count"),
        sum_measure("declared_value").alias("total_declared_value"),
        F.min("declaration_id").alias("min_declaration_id"),
        F.max("declaration_id").alias("max_declaration_id"),
    )


def migrate_warehouse_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate all seven tables to an empty warehouse via CSV and return the outcome of each row."""
    dump_dir = create_scratch_folder(spark)
    warehouse = Warehouse(spark, create_scratch_folder(spark))
    warehouse.create_tables()
    return migration.load_dump(
        warehouse,
        dump_dir,
        migration.dump_tables(Snapshot(spark, data_dir), dump_dir),
        FIXED_LOAD_TIME,
    )


def repair_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add placeholder dimension rows for orphan and null foreign keys and return them with their trade totals."""
    return repair.repair_orphan_keys(
        Warehouse.from_snapshot(Snapshot(spark, data_dir)), FIXED_LOAD_TIME
    )
