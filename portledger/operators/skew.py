"""Detect hot keys, which have too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    grouping_id,
    lit,
)

from portledger.operators.sizes import fits_broadcast
from portledger.session import HOT_KEY_ROWS, SHUFFLE_PARTITIONS

# Expected number of sampled rows for a key exactly at the hot-key threshold.
_MIN_SAMPLE_HITS = 50
# Salt buckets are sized so that this many add up to an average task.
_SALT_BUCKETS_PER_TASK = 4


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame | None:
    """Return the keys (including null) that would skew a shuffle, with their salt bucket count in `pieces`, or None.

    There are at most a few per shuffle partition regardless of data size, so the result is safe to broadcast.
    It is estimated from a sample and only affects partitioning: a missed key hurts performance, not correctness.
    It is computed eagerly so that all tasks and retries use the same keys. A DataFrame small enough to
    broadcast is treated as having no hot keys and is not sampled.
    """
    if fits_broadcast(df):
        return None
    spark = df.sparkSession
    total_buckets = _SALT_BUCKETS_PER_TASK * SHUFFLE_PARTITIONS.get(spark)
    hot_key_threshold = HOT_KEY_ROWS.get(spark)
    fraction = min(1.0, _MIN_SAMPLE_HITS / hot_key_threshold)

    sample_df = df.select(*on).sample(fraction, seed=0)
    counts_df = sample_df.groupingSets([on, []], *on).agg(
        count("*").alias("seen"), grouping_id().alias("is_total")
    )
    frequent_df = counts_df.filter(col("seen") > hot_key_threshold * fraction).orderBy(
        desc("is_total"), desc("seen")
    )
    total_and_key_counts = frequent_df.limit(total_buckets + 1).toArrow()
    if len(total_and_key_counts) < 2:
        return None
    bucket_size = max(
        hot_key_threshold * fraction,
        total_and_key_counts["seen"][0].as_py() / total_buckets,
    )
    hot_keys = total_and_key_counts[1:].filter(
        pc.greater(total_and_key_counts["seen"][1:], bucket_size)
    )
    if not len(hot_keys):
        return None
    return spark.createDataFrame(hot_keys).select(
        *on, ceil(col("seen") / bucket_size).cast("int").alias("pieces")
    )


def with_salt_bucket_count(
    df: DataFrame,
    hot_keys_df: DataFrame | None,
    on: Sequence[str],
    name: str = "pieces",
) -> DataFrame:
    """Add the number of salt buckets for each row's key, defaulting to 1 for keys not in `hot_keys_df`."""
    if hot_keys_df is None:
        return df.withColumn(name, lit(1))
    bucket_counts_df = hot_keys_df.toDF(*(f"_hot_{column}" for column in on), name)
    join_condition = [col(column).eqNullSafe(col(f"_hot_{column}")) for column in on]
    joined_df = df.join(broadcast(bucket_counts_df), join_condition, "left")
    return joined_df.select(*df.columns, coalesce(name, lit(1)).alias(name))


def split_by_hot_keys(
    df: DataFrame, on: Sequence[str], skew_of: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into rows with regular keys, which each fit in one task, and rows with hot keys (None if there are none).

    Pass `skew_of` to detect hot keys from a DataFrame that is cheaper to read than `df`.
    """
    hot_keys_df = find_hot_keys(df if skew_of is None else skew_of, on)
    if hot_keys_df is None:
        return df, None
    annotated_df = with_salt_bucket_count(df, hot_keys_df, on, "_pieces")
    return annotated_df.filter("_pieces = 1").drop("_pieces"), annotated_df.filter(
        "_pieces > 1"
    ).drop("_pieces")
