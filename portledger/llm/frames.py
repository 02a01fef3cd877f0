"""DataFrame helpers for isolating input columns from intermediate ones, and for building literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, inline, lit, struct


def pack_row(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack all input columns into a `row` struct, so the working columns can be added without name collisions."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in working_cols.items()),
    )


def unpack_row(rows: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Unpack the `row` struct and append the result columns. A result replaces a packed column of the same name."""
    result_cols = {name.lower(): column.alias(name) for name, column in results.items()}
    input_cols = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(*(input_cols | result_cols).values())


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal that is sent to the JVM in one call, regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame that, unlike one from `createDataFrame`, needs no Python on the executors."""
    return spark.range(0, 1, 1, 1).select(
        inline(nested_literal(list(rows), f"array<struct<{schema}>>"))
    )
