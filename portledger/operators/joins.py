"""Skew-aware many-to-one joins that avoid broadcasting a large table or sending a hot key to one task."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence

from portledger.operators.sizes import fits_broadcast
from portledger.operators.skew import find_hot_keys, with_salt_bucket_count
from portledger.scratch import materialize


def with_known_size(table: DataFrame) -> DataFrame:
    """Materialize a result that may be far smaller than its estimate, so that joins are planned on its actual size."""
    return table if fits_broadcast(table) else materialize(table)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str] | None = None,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a `table` that has one row per join key (`how`: inner, left, left_semi or left_anti).

    A small table is broadcast. Otherwise each hot key is salted across several tasks, and only the table
    rows for those keys are replicated. The salt is a hash of the `spread_by` columns (all columns by
    default), so partitioning is deterministic across task retries. Pass `skew_of` to detect hot keys
    from a DataFrame that is cheaper to read than `rows`.
    """
    on = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        return rows.join(broadcast(table), on, how)
    # A stream cannot be sampled up front; streaming jobs look up growing dimensions in their sinks instead.
    hot_keys_df = (
        None
        if rows.isStreaming
        else find_hot_keys(rows if skew_of is None else skew_of, on)
    )
    if hot_keys_df is None:
        return rows.join(table, on, how)
    salt = pmod(F.hash(*(spread_by or rows.columns)), col("_pieces"))
    all_salts = explode(sequence(lit(0), col("_pieces") - 1))
    salted_df = with_salt_bucket_count(rows, hot_keys_df, on, "_pieces").select(
        *rows.columns, salt.alias("_salt")
    )
    replicated_df = with_salt_bucket_count(table, hot_keys_df, on, "_pieces").select(
        *table.columns, all_salts.alias("_salt")
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def star_join(
    rows: DataFrame,
    *required: DataFrame,
    optional: Sequence[DataFrame] = (),
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Join `rows`, whose first column is the row ID, to dimensions keyed on their first column.

    `required` dimensions are inner-joined, dropping unmatched rows; `optional` ones are left-joined, giving nulls.
    Dimension attributes are appended after the columns of `rows`.
    """
    lookup_options = {
        "spread_by": rows.columns[:1],
        "skew_of": rows if skew_of is None else skew_of,
    }
    joined_df, columns = rows, rows.columns
    for dimensions, how in ((required, "inner"), (optional, "left")):
        for dimension_df in dimensions:
            join_key, *attributes = dimension_df.columns
            joined_df = lookup(joined_df, dimension_df, join_key, how, **lookup_options)
            columns = columns + attributes
    return joined_df.selectExpr(*columns)


def prefilter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `rows` to `keys_df` if it is small enough to broadcast; otherwise return `rows` unchanged.

    This lets a batch be checked against a very large table by scanning the table instead of shuffling it.
    """
    if not fits_broadcast(keys_df):
        return rows
    return rows.join(broadcast(keys_df), keys_df.columns, "left_semi").selectExpr(
        *rows.columns
    )
