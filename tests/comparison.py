"""Helpers for comparing Spark results with expected rows. Doubles use a tolerance; other values must match exactly."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"create view {path.stem} as from read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Return the sorted values of one column, or sorted tuples for multiple columns. Nulls sort first."""
    tuples = sorted(
        (tuple(row) for row in df.select(*columns).collect()), key=_sort_key
    )
    return tuples if len(columns) > 1 else [value for (value,) in tuples]


def assert_same_rows(
    actual: list[dict], expected: list[dict], ordered: bool = False
) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not actual:
        return
    columns = list(actual[0])
    assert set(columns) == set(expected[0])
    row_lists = [
        [tuple(row[column] for column in columns) for row in side]
        for side in (actual, expected)
    ]
    if not ordered:
        row_lists = [sorted(side, key=_sort_key) for side in row_lists]
    for actual_row, expected_row in zip(*row_lists):
        if actual_row != expected_row:
            diffs = {
                name: (a, b)
                for name, a, b in zip(columns, actual_row, expected_row)
                if not _values_equal(a, b)
            }
            assert not diffs, f"{diffs} in {actual_row}"


def assert_same_table(
    actual: DataFrame, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that both the rows and the schemas (column names, order and types) match."""
    actual_table = actual.toArrow()
    schemas = [
        [(field.name, field.type) for field in side.schema]
        for side in (actual_table, expected)
    ]
    assert schemas[0] == schemas[1], [
        pair for pair in zip(*schemas) if pair[0] != pair[1]
    ]
    assert_same_rows(actual_table.to_pylist(), expected.to_pylist(), ordered)


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, round(value, 4) if isinstance(value, float) else value)
        for value in row
    ]


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def reference_connected_components(edges: list[tuple]) -> dict:
    """Map each node in `edges` to the smallest node in its connected component."""
    components: dict = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
