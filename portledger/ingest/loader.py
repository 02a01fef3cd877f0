"""Load CSV files into the warehouse, all-or-nothing per file.

A single violation rejects a file. Records from accepted files are processed in file name and line order, and those
with a duplicate unique key are skipped. A surrogate key supplied in the input is preserved unless already in use.
All files are validated before anything is written, and new rows are committed atomically with the load log.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit

from portledger.ingest.insert import filter_new_rows, with_surrogate_keys
from portledger.ingest.load_log import (
    LOAD_LOG,
    REJECTED,
    TableLoadResult,
    build_log_entries,
    report,
)
from portledger.ingest.numbers import find_existing_declarations
from portledger.ingest.records import (
    FILE_KEY,
    IS_FAULTY,
    IS_SOUND,
    RECORD_KEY,
    compare_headers,
    log_header_mismatches,
    parse_records,
    read_headers,
    validate_record_counts,
    resolve_input_tables,
    with_foreign_key_violations,
)
from portledger.operators.joins import lookup, prefilter
from portledger.schema import FACT, STAR_TABLES, Table, get_star_table
from portledger.scratch import materialize, scratch_scope
from portledger.session import run_concurrently
from portledger.sources.drop_folder import read_drop_folder
from portledger.sources.warehouse import Transaction, Warehouse

logger = logging.getLogger(__name__)

DRY_RUN = "DRY_RUN"
HEADER_REPORT = "header_report"

_HEADER_REPORT_COLUMNS = [
    *FILE_KEY,
    "rows_read",
    "matched_columns",
    "extra_columns",
    "missing_columns",
]


class LoadRejected(Exception):
    """Raised when input fails schema validation and is not loaded."""


@dataclass(frozen=True)
class LoadResult:
    """Load log entries per file (`files`) and new rows per table with their source file and line (`inserted`)."""

    files: DataFrame
    inserted: dict[str, DataFrame]


def load_csv(
    warehouse: Warehouse,
    path: str,
    table: str | None = None,
    *,
    truncate: bool = False,
    cascade: bool = False,
    dry_run: bool = False,
    strict: bool = True,
    now: datetime | None = None,
) -> LoadResult:
    """Load a CSV file or folder into `table`, or a drop folder with one subfolder per table.

    See `load_lines` for `truncate` and `cascade`. With `dry_run`, only the `preview` is returned. Rejected files are
    logged and, if `strict`, raise `LoadRejected`; the remaining files are loaded either way.
    """
    tables = [get_star_table(table)] if table else STAR_TABLES.values()
    if dry_run:
        header_report = preview(read_drop_folder(warehouse.spark, path, table))
        log_header_mismatches(header_report)
        return LoadResult(header_report.withColumn("status", lit(DRY_RUN)), {})
    with scratch_scope():
        lines = read_drop_folder(warehouse.spark, path, table)
        result = load_lines(
            warehouse, lines, tables, truncate=truncate, cascade=cascade, now=now
        )
    rejected_count = report(result.files)
    if rejected_count and strict:
        raise LoadRejected(
            f"{rejected_count} file(s) were not loaded; see the table {LOAD_LOG}"
        )
    return result


def preview(lines: DataFrame) -> DataFrame:
    """Return the record count and header-to-schema comparison for each file that targets a warehouse table."""
    comparison = compare_headers(
        read_headers(lines.filter(col("target_table").isin(*STAR_TABLES)))
    )
    return comparison.select(_HEADER_REPORT_COLUMNS)


def conform_to_schema(
    warehouse: Warehouse, lines: DataFrame, table: Table, now: datetime | None = None
) -> DataFrame:
    """Return the well-formed records for `table`, valid or not, with its columns, types and defaults applied.

    No records are loaded. The header comparison is written to the `header_report` table and mismatches are logged.
    """
    lines = lines.filter(col("target_table") == table.name)
    headers = read_headers(lines)
    with warehouse.change() as txn:
        log_header_mismatches(
            txn.replace(
                HEADER_REPORT, compare_headers(headers).select(_HEADER_REPORT_COLUMNS)
            )
        )
    parsed = parse_records(lines, headers, table, now or datetime.now())
    return parsed.filter("is_well_formed").drop("line_text", "is_well_formed", "faults")


def load_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    tables: Iterable[Table] = STAR_TABLES.values(),
    *,
    truncate: bool = False,
    cascade: bool = False,
    now: datetime | None = None,
) -> LoadResult:
    """Load each file in `lines` into its target table. Targets not in `tables` are treated as unknown.

    Foreign keys are validated against the dimensions as of the start of the run. With `truncate`, the
    accepted files overwrite their table, unless none of them contains a record. Overwriting a dimension orphans
    the fact table's foreign keys, so it requires `cascade`, which also truncates the fact table.
    """
    tables = list(tables)
    if truncate and len(tables) != 1:
        raise ValueError("truncate replaces one table; name it")
    with warehouse.change() as txn:
        return BatchLoad(txn, now or datetime.now(), truncate, cascade).run(
            lines, tables
        )


@dataclass
class BatchLoad:
    """A single batch load within a warehouse transaction.

    Previously loaded declarations are skipped, so they are exempt from foreign key validation. The exemption
    covers ids up to the watermark `excused_up_to`, which defaults to the last stored id. A file that was already
    rejected with the same name and content reuses its original watermark. A rerun therefore rejects the
    same files again, while a corrected file is validated against the current watermark.
    """

    change: Transaction
    now: datetime
    truncate: bool = False
    cascade: bool = False
    excused_up_to: int | None = None

    @property
    def warehouse(self) -> Warehouse:
        return self.change.warehouse

    def run(self, lines: DataFrame, tables: list[Table]) -> LoadResult:
        """Load the tables concurrently and append each file's status to the load log."""
        headers = read_headers(lines)
        input_tables = resolve_input_tables(headers, tables)
        # Avoid scanning or writing tables that have no input files, especially the fact table.
        tables = [table for table in tables if table.name in input_tables] or tables[
            -1:
        ]
        if FACT in tables and self.excused_up_to is None:
            self.excused_up_to = self.change.last_key(FACT)

        def load_table(table: Table) -> TableLoadResult:
            parsed = parse_records(
                lines, headers, input_tables.get(table.name, table), self.now
            )
            return self._load(
                table, materialize(parsed.drop("line_text", "is_well_formed")), headers
            )

        results = run_concurrently(self.warehouse.spark, load_table, tables)
        table_results = {table.name: result for table, result in zip(tables, results)}
        log_entries = self.change.append(
            LOAD_LOG,
            build_log_entries(headers, table_results, self.excused_up_to, self.now),
        )
        return LoadResult(
            log_entries,
            {name: result.inserted for name, result in table_results.items()},
        )

    def _load(
        self, table: Table, records: DataFrame, headers: DataFrame
    ) -> TableLoadResult:
        invalid_records = records.filter(IS_FAULTY).select(*RECORD_KEY, "faults")
        if table is FACT:
            tasks = partial(self._stored, table, records), partial(
                self._orphans, records
            )
            existing, orphans = run_concurrently(
                self.warehouse.spark, lambda task: task(), tasks
            )
            invalid_records = invalid_records.unionByName(
                self._unexcused(orphans, records, existing, headers)
            )
        else:
            existing = self._stored(table, records)
        violations = invalid_records.selectExpr(
            "file_name",
            "struct(line_no, faults[0].column_name, faults[0].rule) AS fault",
        )
        file_stats = materialize(
            violations.unionByName(
                records.groupBy("file_name").count(), allowMissingColumns=True
            )
            .groupBy("file_name")
            .agg(F.sum("count").alias("parsed"), F.min("fault").alias("first_fault"))
        )
        validate_record_counts(headers, table, file_stats)

        rejected_files = file_stats.filter("first_fault IS NOT NULL").select(
            "file_name"
        )
        accepted_records = lookup(
            records, rejected_files, "file_name", "left_anti", spread_by=RECORD_KEY
        )
        new_records = filter_new_rows(
            accepted_records.drop("faults"), existing, table, RECORD_KEY
        )
        rows = with_surrogate_keys(
            self.change, table, new_records, RECORD_KEY
        ).selectExpr(*RECORD_KEY, *table.columns)
        return TableLoadResult(self._write(table, rows), file_stats)

    def _stored(self, table: Table, records: DataFrame) -> DataFrame:
        """Return existing rows that may conflict with `records`. For declarations, this is the only fact table lookup."""
        if self.truncate:
            return self.warehouse.read(table.name).limit(0)
        if table is FACT and FACT.surrogate_key not in records.columns:
            return materialize(find_existing_declarations(self.change, records))
        return self.warehouse.read(table.name)

    def _orphans(self, records: DataFrame) -> DataFrame:
        keys = records.filter(IS_SOUND).select(
            *RECORD_KEY, "declaration_no", *FACT.foreign_keys, "faults"
        )
        validated = with_foreign_key_violations(
            keys, FACT, self.warehouse, skew_of=records
        )
        return materialize(
            validated.filter(IS_FAULTY).select(*RECORD_KEY, "declaration_no", "faults")
        )

    def _unexcused(
        self,
        orphans: DataFrame,
        records: DataFrame,
        existing: DataFrame,
        headers: DataFrame,
    ) -> DataFrame:
        """Return orphans that are their file's first record for a new declaration number. Only the few orphan numbers are looked up."""
        orphan_numbers = orphans.select("declaration_no")
        group_keys = ["file_name", "declaration_no"]
        first_lines = (
            prefilter(records, orphan_numbers)
            .groupBy(group_keys)
            .agg(F.min("line_no").alias("line_no"))
        )
        first_ids = (
            prefilter(existing, orphan_numbers)
            .groupBy("declaration_no")
            .agg(F.min("declaration_id").alias("first_id"))
        )
        candidates = lookup(
            orphans.join(first_lines, [*group_keys, "line_no"]),
            first_ids,
            "declaration_no",
            skew_of=orphans,
        )

        watermark = lit(self.excused_up_to)
        if self.warehouse.has(LOAD_LOG):
            rejections = self.warehouse.read(LOAD_LOG).filter(
                f"target_table = '{FACT.name}' AND status = '{REJECTED}'"
            )
            unchanged_files = rejections.join(
                headers, [*FILE_KEY, "fingerprint"], "left_semi"
            )
            original_watermarks = unchanged_files.groupBy("file_name").agg(
                F.min("excused_up_to").alias("excused_up_to")
            )
            candidates = lookup(
                candidates,
                original_watermarks,
                "file_name",
                spread_by=RECORD_KEY,
                skew_of=orphans,
            )
            watermark = least(watermark, "excused_up_to")
        return candidates.filter(
            ~coalesce(col("first_id") <= watermark, lit(False))
        ).select(*RECORD_KEY, "faults")

    def _write(self, table: Table, rows: DataFrame) -> DataFrame:
        if not self.truncate:
            return self.change.append(table.name, rows)
        if rows.isEmpty():
            logger.warning(
                "no accepted file has a record, so %s stays as it is", table.name
            )
            return rows.limit(0)
        if table is not FACT:
            if not self.cascade and not self.warehouse.fact.isEmpty():
                raise ValueError(
                    f"replacing {table.name} would strand the fact's keys; pass cascade to empty it"
                )
            self.change.truncate(FACT.name)
        return self.change.replace(table.name, rows)
