"""Change detection between a row and its previous version, stored in a struct column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_join, expr


def column_diffs(columns: Sequence[str], previous_col: str) -> Column:
    """Return an array with a struct of `column_name`, `old_value` and `new_value` strings per changed column."""
    diff_exprs = ", ".join(
        f"""if({column} <=> {previous_col}.{column}, NULL, named_struct(
            'column_name', '{column}', 'old_value', string({previous_col}.{column}), 'new_value', string({column})))"""
        for column in columns
    )
    return expr(f"array_compact(array({diff_exprs}))")


def changed_columns(columns: Sequence[str], previous_col: str) -> Column:
    """Return the comma-separated names of the changed columns, or an empty string if none changed."""
    return array_join(column_diffs(columns, previous_col)["column_name"], ", ")
