"""Grouped aggregations with efficient exact distinct counts.

Within a single `agg`, Spark replicates every row once per distinct count, and shuffles the buffers of all the
other aggregates along with every distinct value. This module computes distinct counts in a separate branch of the
plan, which reads only key columns and shuffles them as bitmap words.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, size

from portledger.operators import bitmaps
from portledger.operators.dedupe import all_not_null
from portledger.operators.skew import split_by_hot_keys


@dataclass(frozen=True)
class DistinctCount:
    """A measure for `summarize`: the number of distinct non-null values of an integer column."""

    column: str


def summarize(
    rows: DataFrame, keys: Sequence[str], /, **measures: Column | DistinctCount
) -> DataFrame:
    """Group by `keys` and compute the named measures. Rows with a null key are excluded."""
    valid_rows = rows.filter(all_not_null(keys))
    distinct_cols = {
        name: measure.column
        for name, measure in measures.items()
        if isinstance(measure, DistinctCount)
    }
    other_aggs = [
        measure.alias(name)
        for name, measure in measures.items()
        if name not in distinct_cols
    ]
    totals = valid_rows.groupBy(*keys).agg(*other_aggs)
    if not distinct_cols:
        return totals
    counts = bitmaps.bitmap_cardinalities(
        bitmaps.collect_bitmaps(valid_rows, keys, distinct_cols.values()),
        keys,
        distinct_cols,
    )
    return totals.join(counts, list(keys), "left").selectExpr(*keys, *measures)


def summarize_small_groups(
    rows: DataFrame,
    keys: Sequence[str],
    skew_of: DataFrame,
    /,
    **measures: Column | DistinctCount,
) -> DataFrame:
    """Like `summarize`, for groups too small to benefit from bitmaps.

    Distinct values are collected as sets in the same shuffle as the other measures. Only groups whose first key is
    a hot key in `skew_of` could be too large for one task, so those are counted with bitmaps.
    """
    regular_rows, hot_rows = split_by_hot_keys(rows, keys[:1], skew_of)
    set_measures = {
        name: (
            size(collect_set(measure.column)).cast("bigint")
            if isinstance(measure, DistinctCount)
            else measure
        )
        for name, measure in measures.items()
    }
    summary = summarize(regular_rows, keys, **set_measures)
    return (
        summary
        if hot_rows is None
        else summary.unionByName(summarize(hot_rows, keys, **measures))
    )


def representative_keys(
    dimension: DataFrame, key: str, attributes: Sequence[str], output_col: str
) -> DataFrame:
    """Map each key of a small dimension to the minimum key with the same attributes, returned as `output_col`.

    Grouping by that key gives the same groups as grouping by the attributes, without shuffling their string values.
    """
    return dimension.select(
        key, F.min(key).over(Window.partitionBy(*attributes)).alias(output_col)
    )


def merge_partial_totals(
    partials: Sequence[DataFrame], key: str, greatest: Sequence[str] = ()
) -> DataFrame:
    """Merge partial aggregates by key, preserving column types. Inputs may have missing columns.

    Columns listed in `greatest` take the maximum; all others are summed.
    """
    unioned = partials[0]
    for partial in partials[1:]:
        unioned = unioned.unionByName(partial, allowMissingColumns=True)
    agg_exprs = [
        expr(
            f"cast({'max' if name in greatest else 'sum'}({name}) AS {dtype}) AS {name}"
        )
        for name, dtype in unioned.dtypes
        if name != key
    ]
    return unioned.groupBy(key).agg(*agg_exprs)
