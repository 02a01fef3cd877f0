"""Consecutive row numbers without a single-partition window.

Each task numbers its own rows. Only one count per partition or file split is gathered to compute the
offsets that turn local row numbers into global ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lead,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    struct,
)

from portledger.operators.joins import lookup, with_known_size
from portledger.operators.sizes import fits_broadcast
from portledger.operators.skew import split_by_hot_keys
from portledger.scratch import checkpoint, materialize


def number_rows(
    rows: DataFrame, order: Sequence[str | Column], name: str, after: int = 0
) -> DataFrame:
    """Add the column `name` with consecutive row numbers in the given order, starting at `after + 1`.

    The sorted rows are checkpointed, so losing an executor cannot change numbers that were already assigned.
    """
    sorted_df = checkpoint(
        rows.orderBy(*order).withColumns(
            {"_task": spark_partition_id(), "_slot": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.groupBy("_task").agg(F.min("_slot"), count("*")).collect()
    )
    offsets, next_number = {}, after + 1
    for partition_id, min_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_number - min_row_id
        next_number += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return sorted_df.withColumn(
        name, expr(f"_slot + array({offsets_sql})[_task]")
    ).drop("_task", "_slot")


def with_lag_or_lead(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], name: str, offset: int
) -> DataFrame:
    """Add the struct column `name`: the row with the same key `offset` positions later in `order`, or null.

    This is a skew-safe `lag` or `lead`. Regular keys use a single window. Rows with hot keys are sorted across
    many tasks and then self-joined on row number.
    """
    regular_df, hot_df = split_by_hot_keys(rows, key)
    window = Window.partitionBy(*key).orderBy(*order)
    windowed_df = regular_df.withColumn(
        name, lead(struct(*rows.columns), offset).over(window)
    )
    if hot_df is None:
        return windowed_df
    numbered_df = number_rows(hot_df, [*key, *order], "_place")
    shifted_df = numbered_df.select(
        *key,
        (col("_place") - offset).alias("_place"),
        struct(*rows.columns).alias(name),
    )
    return windowed_df.unionByName(
        numbered_df.join(shifted_df, [*key, "_place"], "left").drop("_place")
    )


def number_scanned_rows(scan_df: DataFrame, name: str, within: Column) -> DataFrame:
    """Number the rows of a file scan from 1, ordered by file name and then by position in the file.

    Numbering restarts for each value of `within`, an expression on the scan's `_metadata` that is returned
    as the column `source`. The rows are not shuffled, but they are materialized: file splits can change
    between jobs, so the counts and row numbers must come from the same scan. The result can be read
    repeatedly without being materialized again.
    """
    split_key = ["source", "_file", "_offset"]
    indexed_df = scan_df.select(
        "*",
        within.alias("source"),
        col("_metadata.file_name").alias("_file"),
        col("_metadata.file_block_start").alias("_offset"),
        monotonically_increasing_id().alias("_slot"),
    )
    # Raw text does not benefit from Parquet's column encodings, so its size depends on the compression codec.
    indexed_df = materialize(indexed_df, compression="zstd")
    split_stats_df = indexed_df.groupBy(split_key).agg(
        count("*").alias("size"), F.max("_slot").alias("last_slot")
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy("source").orderBy("_file", "_offset")
    )
    offsets_df = with_known_size(
        split_stats_df.select(
            *split_key, (cumulative_count - col("last_slot")).alias("_shift")
        )
    )
    joined_df = lookup(indexed_df, offsets_df, split_key, spread_by=["_slot"])
    if not fits_broadcast(offsets_df):
        joined_df = materialize(joined_df, compression="zstd")
    row_offset = coalesce("_shift", raise_error("a piece of a file was not counted"))
    return joined_df.select(
        *scan_df.columns, "source", (col("_slot") + row_offset).alias(name)
    )


def get_max_key(rows: DataFrame, key: str) -> int:
    """Return the maximum value of an integer key, or 0 for an empty table."""
    max_key = rows.agg(F.max(key)).first()[0]
    return 0 if max_key is None else max_key
