"""Skew-safe running totals per key that avoid processing a hot key's full history in one task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, when

from portledger.functions.arithmetic import zero_if_null
from portledger.operators.aggregates import summarize
from portledger.operators.skew import find_hot_keys, with_salt_bucket_count
from portledger.scratch import checkpoint


def running_totals(
    df: DataFrame,
    key: str,
    period: str,
    row_id: str,
    totals: Mapping[str, Column],
    ids_per_block: int = 2**20,
) -> DataFrame:
    """Add a cumulative sum for each expression in `totals`, and the preceding row's period as `previous_period`.

    Within a key, rows are ordered by `period` and then the unique integer `row_id`; none of the three may be null.
    Regular keys use a single window. A hot key is split by period and ID range into blocks of at most
    `ids_per_block` rows; each block is summed independently and offset by the total of the preceding blocks.
    """
    hot_keys_df = find_hot_keys(df, [key])
    if hot_keys_df is None:
        return _running_totals_within_block(df, [key], period, row_id, totals)

    is_hot = col("pieces") > 1
    block_key = [key, "_period", "_range"]
    blocks_df = with_salt_bucket_count(df, hot_keys_df, [key]).withColumns(
        {
            "_period": when(is_hot, col(period)),
            "_range": when(is_hot, F.expr(f"{row_id} div {ids_per_block}")),
        }
    )
    block_totals_df = checkpoint(
        summarize(
            blocks_df, block_key, **{name: F.sum(expr) for name, expr in totals.items()}
        )
    )
    local_totals_df = _running_totals_within_block(
        blocks_df, block_key, period, row_id, totals
    )
    dtypes = dict(local_totals_df.dtypes)
    return local_totals_df.join(
        _compute_block_offsets(block_totals_df, key, list(totals)), block_key, "left"
    ).select(
        *df.columns,
        *(
            (col(name) + zero_if_null(f"_before_{name}")).cast(dtypes[name]).alias(name)
            for name in totals
        ),
        coalesce("previous_period", "_period_before").alias("previous_period"),
    )


def _running_totals_within_block(
    df: DataFrame,
    block_key: list[str],
    period: str,
    row_id: str,
    totals: Mapping[str, Column],
) -> DataFrame:
    window = Window.partitionBy(*block_key).orderBy(period, row_id)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative_sums = {
        name: F.sum(expr).over(cumulative_window) for name, expr in totals.items()
    }
    return df.withColumns(
        cumulative_sums | {"previous_period": lag(period).over(window)}
    )


def _compute_block_offsets(
    block_totals_df: DataFrame, key: str, total_columns: list[str]
) -> DataFrame:
    """Compute each block's starting totals from earlier periods of its key plus earlier blocks of its period."""
    period_window = Window.partitionBy(key).orderBy("_period")
    range_window = Window.partitionBy(key, "_period").orderBy("_range")

    def sum_preceding(name: str, window) -> Column:
        return zero_if_null(
            F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    period_offsets_df = (
        block_totals_df.groupBy(key, "_period")
        .agg(*(F.sum(name).alias(name) for name in total_columns))
        .select(
            key,
            "_period",
            lag("_period").over(period_window).alias("_earlier_period"),
            *(
                sum_preceding(name, period_window).alias(f"_earlier_{name}")
                for name in total_columns
            ),
        )
    )
    return block_totals_df.join(period_offsets_df, [key, "_period"]).select(
        key,
        "_period",
        "_range",
        coalesce(lag("_period").over(range_window), "_earlier_period").alias(
            "_period_before"
        ),
        *(
            (col(f"_earlier_{name}") + sum_preceding(name, range_window)).alias(
                f"_before_{name}"
            )
            for name in total_columns
        ),
    )
