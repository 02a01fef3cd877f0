"""Top-N per key, deduplication, and filtering of keys that already exist.

Spark applies a rank filter in each task before the shuffle (a partial `WindowGroupLimit` in the plan).
A hot key therefore shuffles only a few rows from each task, and no single task sorts all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit

from portledger.operators.joins import prefilter


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `limit` rows per key, with their 1-based row number in `rank_column`."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn(rank_column, row_number).filter(f"{rank_column} <= {limit:d}")


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    return top_per_key(df, key, order, 1, "_place").drop("_place")


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    return first_per_key(df, key, [desc(column) for column in order])


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true when none of the columns is null."""
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def drop_existing_keys(
    df: DataFrame,
    existing_df: DataFrame,
    key: Sequence[str],
    keys_of: DataFrame | None = None,
) -> DataFrame:
    """Drop rows whose key is in `existing_df`. `df` has one row per key; `keys_of` is an optional cheaper source of its keys."""
    existing_keys_df = prefilter(
        existing_df.select(*key), (df if keys_of is None else keys_of).select(*key)
    ).distinct()
    # Avoid an anti-join: Spark would push it below the deduplication and shuffle every duplicate of a key to one task.
    flagged_df = df.join(
        existing_keys_df.withColumn("_taken", lit(True)), list(key), "left"
    )
    return flagged_df.filter("_taken IS NULL").selectExpr(*df.columns)


def deduplicate_new_rows(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Return the earliest incoming row for each key not in `existing_df`. Rows with a null key column are dropped."""
    non_null_df = incoming_df.filter(all_not_null(key))
    return drop_existing_keys(
        first_per_key(non_null_df, key, order), existing_df, key, keys_of=non_null_df
    )
