"""The load log: one row per file seen by a load, with its status and any rejection reason."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, lit, when

from portledger.functions.arithmetic import zero_if_null
from portledger.functions.dates import timestamp_ntz_literal
from portledger.functions.measures import sum_measure
from portledger.ingest.records import FILE_KEY, compare_headers, log_header_mismatches
from portledger.operators.aggregates import summarize
from portledger.operators.joins import union_all
from portledger.schema import FACT

logger = logging.getLogger(__name__)

LOAD_LOG = "load_log"
LOAD_LOG_SCHEMA = (
    "target_table string, file_name string, status string, rows_read bigint, rows_inserted bigint,"
    " rows_skipped bigint, rows_quarantined bigint, inserted_value decimal(25,2), extra_columns string,"
    " missing_columns string, first_fault struct<line_no: bigint, column_name: string, rule: string>,"
    " fingerprint bigint, excused_up_to bigint, loaded_at timestamp_ntz"
)
LOADED = "LOADED"
REJECTED = "REJECTED"
EMPTY = "EMPTY"
UNKNOWN_TABLE = "UNKNOWN_TABLE"
# Spark cannot read a file whose name starts with `_` or `.`.
HIDDEN = "HIDDEN"


class TableLoadResult(NamedTuple):
    """One table's `inserted` rows and `files`, each with a rejection (`first_fault`) or quarantine count (`set_aside`)."""

    inserted: DataFrame
    files: DataFrame


def build_log_entries(
    headers_df: DataFrame,
    results: Mapping[str, TableLoadResult],
    excused_up_to: int | None,
    now: datetime,
) -> DataFrame:
    """Build a load log row for each file in `headers_df`. Target tables missing from `results` count as unknown."""
    file_dfs, inserted_dfs = [], []
    for table, result in results.items():
        target_expr = f"'{table}' AS target_table"
        value_expr = "declared_value" if table == FACT.name else "0.00"
        file_cols = result.files.columns
        validation_exprs = (
            name if name in file_cols else f"NULL AS {name}"
            for name in ("first_fault", "set_aside")
        )
        file_dfs.append(
            result.files.selectExpr(target_expr, "file_name", *validation_exprs)
        )
        inserted_dfs.append(
            result.inserted.selectExpr(
                target_expr, "file_name", f"{value_expr} AS declared_value"
            )
        )
    totals_df = summarize(
        union_all(inserted_dfs),
        FILE_KEY,
        inserted=count("*"),
        value=sum_measure("declared_value"),
    )
    status = (
        when(col("is_hidden"), HIDDEN)
        .when(~col("target_table").isin(*results), UNKNOWN_TABLE)
        .when(col("first_fault").isNotNull(), REJECTED)
        .when(col("rows_read") == 0, EMPTY)
        .otherwise(LOADED)
    )
    encoding_violation = "named_struct('line_no', undecodable_line, 'column_name', '', 'rule', 'encoding')"
    return (
        compare_headers(headers_df)
        .join(union_all(file_dfs), FILE_KEY, "left")
        .join(totals_df, FILE_KEY, "left")
        .withColumn(
            "first_fault",
            expr(f"if(undecodable_line IS NULL, first_fault, {encoding_violation})"),
        )
        .withColumns(
            {
                "status": status,
                "rows_inserted": zero_if_null("inserted"),
                "set_aside": zero_if_null("set_aside").cast("bigint"),
            }
        )
        .select(
            *FILE_KEY,
            "status",
            "rows_read",
            "rows_inserted",
            expr(
                f"if(status = '{LOADED}', rows_read - rows_inserted - set_aside, 0) AS rows_skipped"
            ),
            col("set_aside").alias("rows_quarantined"),
            zero_if_null("value").alias("inserted_value"),
            "extra_columns",
            "missing_columns",
            "first_fault",
            "fingerprint",
            lit(excused_up_to).cast("bigint").alias("excused_up_to"),
            timestamp_ntz_literal(now).alias("loaded_at"),
        )
    )


def report(entries_df: DataFrame) -> int:
    """Log header mismatches and rejection reasons, and return the number of rejected files.

    Files for unknown tables and hidden files with a `.csv` extension also count as rejected.
    """
    log_header_mismatches(entries_df)
    is_hidden_csv = (col("status") == HIDDEN) & col("file_name").ilike("%.csv")
    rejected_df = entries_df.filter(
        col("status").isin(REJECTED, UNKNOWN_TABLE) | is_hidden_csv
    )
    violation_expr = "trim(first_fault.column_name || ' ' || first_fault.rule)"
    reason_col = expr(f"coalesce({violation_expr}, lower(replace(status, '_', ' ')))")
    example_col = F.min(concat_ws(" line ", "file_name", "first_fault.line_no"))
    # Safe to collect: there is at most one reason per schema column and rule.
    reason_counts = (
        rejected_df.groupBy(reason_col).agg(count("*"), example_col).collect()
    )
    for reason, file_count, example in sorted(reason_counts):
        logger.warning(
            "%d file(s) refused (%s), such as %s", file_count, reason, example
        )
    return sum(file_count for _, file_count, _ in reason_counts)
