"""Initialize a warehouse from existing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from portledger.operators.joins import union_all
from portledger.schema import STAR_TABLES, Table
from portledger.session import run_concurrently
from portledger.sources.star import Star
from portledger.sources.warehouse import Warehouse


def import_tables(warehouse: Warehouse, source: Star) -> None:
    """Copy the source tables as is, without validation, into the warehouse tables that are still empty."""
    with warehouse.change() as txn:
        empty_tables = [name for name in STAR_TABLES if warehouse.read(name).isEmpty()]
        run_concurrently(
            warehouse.spark,
            lambda name: txn.append(name, source.read(name)),
            empty_tables,
        )


def profile_null_counts(star: Star) -> DataFrame:
    """Return row and null counts for every column of the seven star schema tables, scanning each table once."""

    def profile_table(table: Table) -> DataFrame:
        column_stats_sql = ", ".join(
            f"struct('{column}', {position}, count(*), count(*) - count({column}))"
            for position, column in enumerate(table.columns, start=1)
        )
        return (
            star.read(table.name)
            .selectExpr(f"array({column_stats_sql}) AS fill")
            .selectExpr(f"'{table.name}'", "inline(fill)")
            .toDF(
                "table_name",
                "column_name",
                "column_position",
                "row_count",
                "null_count",
            )
        )

    return union_all(map(profile_table, STAR_TABLES.values()))


def row_counts(star: Star, count_col: str) -> DataFrame:
    """Return the row count of each of the seven star schema tables, in a column named `count_col`."""
    return union_all(
        star.read(table).agg(
            lit(table).alias("table_name"), count("*").alias(count_col)
        )
        for table in STAR_TABLES
    )
