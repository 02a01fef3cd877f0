"""Parse CSV lines into typed, validated records. This module does not write to any table.

Each file has its own header. Headers are aggregated to one row per file and joined back to the lines,
so a single job handles any number of files and layouts, and a large file is split across many tasks.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by

from portledger.functions import csv
from portledger.ingest.foreign_keys import is_orphan_key, join_parent_tables
from portledger.operators.joins import lookup, union_all
from portledger.operators.sizes import fits_broadcast
from portledger.schema import STAR_TABLES, Table
from portledger.scratch import checkpoint, materialize
from portledger.sources.star import Star

logger = logging.getLogger(__name__)

FILE_KEY = ["target_table", "file_name"]
# These two columns identify a record and define the load order.
RECORD_KEY = ["file_name", "line_no"]
# A validated record has a `faults` array with the `column_name` and `rule` of each violation.
IS_FAULTY = "array_size(faults) > 0"
IS_SOUND = "array_size(faults) = 0"


class RecordsLost(Exception):
    """Raised when the parsed record count does not match the input. Nothing from the load is stored."""


def read_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its `header_line`, column `names` (null if malformed) and `rows_read`.

    Also includes a content hash (`fingerprint`), the first non-UTF-8 line (`undecodable_line`) and an `is_hidden` flag.
    """
    header_expr = r"regexp_replace(header, r'\A\x{FEFF}', '')"
    headers = (
        lines.groupBy(FILE_KEY)
        .agg(
            F.min("line_no").alias("header_line"),
            min_by("line_text", "line_no").alias("header"),
            expr("count_if(line_text != '') AS filled_lines"),
            expr("bit_xor(xxhash64(line_no, line_text)) AS fingerprint"),
            expr(
                "min(line_no) FILTER (WHERE NOT is_valid_utf8(line_text)) AS undecodable_line"
            ),
        )
        .selectExpr(
            *FILE_KEY,
            "header_line",
            f"transform({csv.split_cells(header_expr)}, name -> {csv.unescape_cell('name')}) AS names",
            "filled_lines - if(header != '', 1, 0) AS rows_read",
            "fingerprint",
            "undecodable_line",
            "header IS NULL AS is_hidden",
        )
    )
    return checkpoint(headers) if fits_broadcast(headers) else materialize(headers)


def resolve_input_tables(
    headers: DataFrame, tables: Sequence[Table]
) -> dict[str, Table]:
    """Return the tables that have input files, using `with_own_key` where a header includes the surrogate key."""
    key_cases = " ".join(
        f"WHEN '{table.name}' THEN '{table.surrogate_key or ''}'" for table in tables
    )
    table_headers = headers.filter(
        col("target_table").isin([table.name for table in tables])
    )
    key_flags = table_headers.groupBy("target_table").agg(
        expr(f"any(array_contains(names, CASE target_table {key_cases} END))")
    )
    has_surrogate_key = dict(key_flags.collect())
    return {
        t.name: t.with_own_key if has_surrogate_key[t.name] else t
        for t in tables
        if t.name in has_surrogate_key
    }


def validate_record_counts(
    headers: DataFrame, table: Table, file_stats: DataFrame
) -> None:
    """Raise `RecordsLost` if `parsed` differs from `rows_read` for any of the table's files."""
    counts = headers.filter(col("target_table") == table.name).join(
        file_stats, "file_name", "left"
    )
    if mismatch := counts.filter("rows_read != coalesce(parsed, 0)").first():
        raise RecordsLost(
            f"{mismatch.file_name} has {mismatch.rows_read} records, but {mismatch.parsed or 0} were parsed"
        )


def compare_headers(headers: DataFrame) -> DataFrame:
    """Add `matched_columns`, `extra_columns` and `missing_columns` as comma-separated strings.

    All three are null for files whose target is not a warehouse table.
    """
    column_cases = " ".join(
        f"WHEN '{name}' THEN split('{','.join(table.columns)}', ',')"
        for name, table in STAR_TABLES.items()
    )
    expected_columns = f"CASE target_table {column_cases} END"
    actual_columns = "array_compact(coalesce(names, array()))"
    return headers.selectExpr(
        "*",
        f"array_join(array_intersect({actual_columns}, {expected_columns}), ', ') AS matched_columns",
        f"array_join(array_except({actual_columns}, {expected_columns}), ', ') AS extra_columns",
        f"array_join(array_except({expected_columns}, {actual_columns}), ', ') AS missing_columns",
    )


def log_header_mismatches(comparison: DataFrame) -> None:
    """Log each header layout in `comparison`, as a warning if it has extra columns or lacks a business column."""
    with_content = comparison.filter("rows_read > 0 OR extra_columns != ''")
    layouts = with_content.groupBy("target_table", "extra_columns", "missing_columns")
    for table, extra, missing, file_count in layouts.count().dropna().toLocalIterator():
        should_warn = extra or set(missing.split(", ")) & set(
            STAR_TABLES[table].business_columns
        )
        level = logging.WARNING if should_warn else logging.INFO
        logger.log(
            level,
            "%d file(s) for %s: ignoring [%s], filling in [%s]",
            file_count,
            table,
            extra,
            missing,
        )


def _split_records(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the non-empty lines after each header, with their file's layout, `cells` and `is_well_formed`."""
    return (
        lookup(
            lines.filter("line_text != ''"),
            layouts,
            FILE_KEY,
            "inner",
            spread_by=["line_no"],
        )
        .filter("line_no > header_line")
        .selectExpr("*", f"{csv.split_cells('line_text')} AS cells")
        .selectExpr(
            "*", "coalesce(array_size(cells) <= width, false) AS is_well_formed"
        )
    )


def read_cells(lines: DataFrame) -> DataFrame:
    """Return one row per well-formed record and header position, with the cell value as an uncast string."""
    layouts = read_headers(lines).selectExpr(
        *FILE_KEY, "header_line", "names", "array_size(names) AS width"
    )
    return (
        _split_records(lines, layouts)
        .selectExpr(
            *FILE_KEY,
            "line_no",
            "posexplode(if(is_well_formed, arrays_zip(names, cells), NULL))",
        )
        .selectExpr(
            *FILE_KEY,
            "line_no",
            "pos + 1 AS cell_position",
            "col.names AS column_name",
            f"{csv.unescape_cell('col.cells')} AS cell_text",
        )
    )


def parse_records(
    lines: DataFrame, headers: DataFrame, table: Table, now: datetime
) -> DataFrame:
    """Parse the files that target `table` into its schema, listing each record's violations in `faults`.

    Columns are matched by exact name. A column missing from the file gets its default, while an empty cell
    stays null. Malformed records are kept, with `malformed` as their only violation. Records from a
    non-UTF-8 file are also kept, with `encoding` as their only violation.
    """
    fields = table.input_fields
    is_target = col("target_table") == table.name
    field_names = ", ".join(f"'{field.name}'" for field in fields)
    layouts = headers.filter(is_target).selectExpr(
        *FILE_KEY,
        "header_line",
        "if(undecodable_line IS NULL, array_size(names), NULL) AS width",
        "undecodable_line",
        f"transform(array({field_names}), name -> int(array_position(names, name)) - 1) AS places",
    )
    defaults = ", ".join(csv.default_cell_expr(field, now) for field in fields)
    cell_expr = f"if(place < 0, array({defaults})[index], {csv.unescape_cell('get(cells, place)')})"
    cells_expr = (
        f"if(is_well_formed, transform(places, (place, index) -> {cell_expr}), NULL)"
    )
    # `explode` blocks predicate pushdown, which would re-split the line for every cell a filter references.
    records = _split_records(lines.filter(is_target), layouts).selectExpr(
        *RECORD_KEY,
        "line_text",
        "undecodable_line",
        f"explode(array({cells_expr})) AS texts",
    )
    validated = cast_and_validate(
        records.selectExpr("*", "texts IS NOT NULL AS is_well_formed"), table
    )
    violations = expr(
        f"if(undecodable_line IS NULL, faults, array({csv.violation_struct('', 'encoding')}))"
    )
    return validated.withColumn("faults", violations).drop("undecodable_line")


def cast_and_validate(records: DataFrame, table: Table) -> DataFrame:
    """Replace `texts` (one cell per input field, or null for a malformed record) with typed columns and `faults`.

    All cells of the same type are cast in one `transform`. Casting per column would make Spark's codegen emit a single
    method too large for the JVM to JIT-compile, which runs several times slower.
    """
    fields = table.input_fields
    raw_exprs = {field: f"texts[{index}]" for index, field in enumerate(fields)}
    value_exprs = {
        field: csv.pad_fixed_width(raw_exprs[field], field) for field in fields
    }
    cast_exprs = []
    for type_index, data_type in enumerate(
        sorted({field.type for field in fields} - {"string"})
    ):
        fields_of_type = [field for field in fields if field.type == data_type]
        cells = ", ".join(raw_exprs[field] for field in fields_of_type)
        cast_exprs.append(
            f"transform(array({cells}), text -> {csv.cast_cell('text', data_type)}) AS typed_{type_index}"
        )
        value_exprs |= {
            field: f"typed_{type_index}[{index}]"
            for index, field in enumerate(fields_of_type)
        }

    violation_exprs = ", ".join(
        csv.first_violation_expr(raw_exprs[field], value_exprs[field], field)
        for field in fields
    )
    return records.selectExpr("*", *cast_exprs).selectExpr(
        *records.drop("texts").columns,
        *(f"{value_exprs[field]} AS {field.name}" for field in fields),
        f"if(texts IS NULL, array({csv.violation_struct('', 'malformed')}), array_compact(array({violation_exprs}))) AS faults",
    )


def with_foreign_key_violations(
    records: DataFrame, table: Table, star: Star, skew_of: DataFrame | None = None
) -> DataFrame:
    """Append a violation to `faults` for each successfully parsed foreign key with no match in its dimension."""
    if not table.foreign_keys:
        return records
    violation_exprs = ", ".join(
        f"if({is_orphan_key(key)}, {csv.violation_struct(key, 'foreign_key')}, NULL)"
        for key in table.foreign_keys
    )
    violations = expr(f"concat(faults, array_compact(array({violation_exprs})))")
    joined = join_parent_tables(
        records, table.foreign_keys, star, spread_by=RECORD_KEY, skew_of=skew_of
    )
    return joined.withColumn("faults", violations).selectExpr(*records.columns)


def list_violations(lines: DataFrame, star: Star) -> DataFrame:
    """Return one row per record and invalid column across all files that target a warehouse table."""
    headers, now = read_headers(lines), datetime.now()

    def list_table_violations(table: Table) -> DataFrame:
        records = parse_records(lines, headers, table, now).select(
            *RECORD_KEY, *table.foreign_keys, "faults"
        )
        validated = with_foreign_key_violations(records, table, star)
        return validated.selectExpr(
            f"'{table.name}' AS target_table", *RECORD_KEY, "inline_outer(faults)"
        )

    # With a plain `inline`, Spark would infer a filter on `faults` and evaluate every check twice.
    return union_all(map(list_table_violations, STAR_TABLES.values())).filter(
        "rule IS NOT NULL"
    )
