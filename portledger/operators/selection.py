"""Exact k-th smallest value per group, without sorting a group or collecting it in one task.

A histogram locates the bin containing the target rank. Each later pass re-bins only the values in that bin,
until few enough remain to count individually. Only counts are shuffled, and each group's window runs over bins.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log2,
    when,
)

from portledger.operators.joins import lookup, union_all
from portledger.scratch import materialize

_BINS_PER_DOUBLING = 32


def values_at_rank(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    rank_fn: Callable[[Column], Column],
    first_bin: Column,
    max_bins: int = 2**16,
) -> DataFrame:
    """Return each group's `size` and the `lower` and `upper` values on either side of rank `rank_fn(size)`.

    Ranks are 1-based; for an integer rank the two values are equal. `first_bin` is the initial binning expression,
    a coarse, non-decreasing function of the value. Keys and values must not be null.
    """
    keys = list(keys)
    bin_aggs = [
        count("*").alias("rows"),
        F.min(value_column).alias("least"),
        F.max(value_column).alias("greatest"),
    ]
    histogram_df = (
        df.groupBy(*keys, first_bin.alias("bin"))
        .agg(*bin_aggs)
        .withColumns(
            {"size": F.sum("rows").over(Window.partitionBy(*keys)), "skipped": lit(0)}
        )
    )
    resolved_dfs = []
    while True:
        bounds_df = materialize(
            _narrow_bounds(histogram_df, keys, rank_fn(col("size")))
        )
        resolved_dfs.append(
            bounds_df.filter("is_exact").select(*keys, "size", "lower", "upper")
        )
        pending_df = bounds_df.filter("NOT is_exact")
        if pending_df.isEmpty():
            return union_all(resolved_dfs)
        candidates_df = lookup(df, pending_df, keys, "inner").filter(
            col(value_column).between(col("lower"), col("upper"))
        )
        normalized_value = (col(value_column) - col("lower")) / (
            col("upper") - col("lower")
        )
        refined_bin = when(
            col("candidates") > max_bins, floor(normalized_value * max_bins)
        )
        histogram_df = candidates_df.groupBy(
            *keys, "size", "skipped", coalesce(refined_bin, value_column).alias("bin")
        ).agg(*bin_aggs)


def _narrow_bounds(histogram_df: DataFrame, keys: list[str], rank: Column) -> DataFrame:
    """Compute bounds on the values at `rank`. They are exact if it falls between bins or in a single-value bin."""
    cumulative_count = col("skipped") + F.sum("rows").over(
        Window.partitionBy(*keys).orderBy("bin")
    )
    cumulative_df = histogram_df.withColumn("before", cumulative_count - col("rows"))
    target_bins_df = cumulative_df.filter(
        (col("before") < ceil(rank)) & (col("before") + col("rows") >= floor(rank))
    )
    bin_edges = F.min("greatest"), F.max("least")
    return target_bins_df.groupBy(*keys, "size").agg(
        least(*bin_edges).alias("lower"),
        greatest(*bin_edges).alias("upper"),
        (bin_edges[0] <= bin_edges[1]).alias("is_exact"),
        F.min("before").alias("skipped"),
        F.sum("rows").alias("candidates"),
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_column: str, max_bins: int = 2**16
) -> DataFrame:
    """Return each group's `size` and the exact `median` of a positive double column."""
    log_bin = floor(log2(value_column) * _BINS_PER_DOUBLING)
    median_bounds_df = values_at_rank(
        df, keys, value_column, lambda size: (size + 1) / 2, log_bin, max_bins
    )
    return median_bounds_df.select(
        *keys, "size", ((col("lower") + col("upper")) / 2).alias("median")
    )
