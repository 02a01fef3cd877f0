"""Export standard reports or custom SQL query results to CSV."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc, desc_nulls_first
from pyspark.sql.types import StructType

from portledger.plans.publishing import DERIVED_TABLES, PublishedStar
from portledger.schema import STAR_TABLES
from portledger.sources.csv_export import read_csv, read_numbered_csv, write_csv
from portledger.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """A stored summary table with a deterministic sort order. Nulls sort as the largest value; keys break ties."""

    summary: str
    order: Callable[[], list[Column | str]]
    limit: int | None = None


REPORTS = {
    "daily_trade": Report("daily_trade_summary", lambda: [desc("full_date")]),
    "monthly_risk": Report(
        "monthly_risk_trends", lambda: ["year", "month", asc_nulls_last("risk_level")]
    ),
    "top_risk_importers": Report(
        "importer_risk_profile",
        lambda: [desc_nulls_first("avg_risk_score"), "importer_key"],
        limit=50,
    ),
    "commodity_concentration": Report(
        "commodity_concentration",
        lambda: [desc_nulls_first("total_declared_value"), "commodity_key"],
    ),
    "route_analysis": Report(
        "route_analysis",
        lambda: [desc_nulls_first("total_declared_value"), "route_key"],
    ),
}
CUSTOM_REPORT = "custom_query"

_TABLE_ALIASES = {"top_risk_importers": "importer_risk_profile"}
SQL_TABLE_NAMES = (*STAR_TABLES, *DERIVED_TABLES, *_TABLE_ALIASES)


@dataclass(frozen=True)
class ExportResult:
    """The output path, schema and row count of an exported report."""

    spark: SparkSession
    path: str
    schema: StructType
    row_count: int

    def read(self) -> DataFrame:
        return read_csv(self.spark, self.path, self.schema)

    def read_numbered(self) -> DataFrame:
        return read_numbered_csv(self.spark, self.path, self.schema)


def report_rows(warehouse: Warehouse, name: str) -> DataFrame:
    if name not in REPORTS:
        raise ValueError(f"{name!r} is not a report; choose from {', '.join(REPORTS)}")
    report = REPORTS[name]
    sorted_df = warehouse.read(report.summary).orderBy(*report.order())
    return sorted_df if report.limit is None else sorted_df.limit(report.limit)


def register_views(
    warehouse: Warehouse, names: Iterable[str] = SQL_TABLE_NAMES
) -> None:
    """Register tables, models and summaries as temp views. Any that were never stored are computed on demand."""
    published_star = PublishedStar(warehouse)
    for name in names:
        published_star.read(_TABLE_ALIASES.get(name, name)).createOrReplaceTempView(
            name
        )


def run_sql(warehouse: Warehouse, sql: str) -> DataFrame:
    """Run a Spark SQL statement that may reference any table in `SQL_TABLE_NAMES`."""
    register_views(
        warehouse, set(SQL_TABLE_NAMES) & set(re.findall(r"\w+", sql.lower()))
    )
    return warehouse.spark.sql(sql)


def export_report(
    warehouse: Warehouse,
    report: str | None = None,
    *,
    sql: str | None = None,
    path: str | None = None,
    folder: str = "reports",
) -> ExportResult:
    """Write a named report, or the result of `sql` if given, to a directory of CSV part files.

    `path` defaults to `<folder>/<name>_<yyyyMMdd_HHmmss>.csv`. An existing export at that path is overwritten.
    """
    if not sql and not report:
        raise ValueError("name a report or give an SQL statement")
    name, df = (
        (CUSTOM_REPORT, run_sql(warehouse, sql))
        if sql
        else (report, report_rows(warehouse, report))
    )
    return export_rows(
        df, str(path or f"{folder}/{name}_{datetime.now():%Y%m%d_%H%M%S}.csv")
    )


def export_rows(df: DataFrame, path: str) -> ExportResult:
    """Write `df` as CSV and read it back to count the rows written. Log a warning if the export is empty."""
    write_csv(df, path)
    row_count = read_csv(df.sparkSession, path, df.schema).count()
    logger.log(
        logging.INFO if row_count else logging.WARNING,
        "exported %d row(s) to %s",
        row_count,
        path,
    )
    return ExportResult(df.sparkSession, path, df.schema, row_count)
