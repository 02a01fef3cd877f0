"""Foreign key validation that checks all keys together and avoids shuffling the incoming rows where possible."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from portledger.operators.joins import lookup, union_all
from portledger.operators.sizes import fits_broadcast
from portledger.scratch import materialize
from portledger.sources.star import Star


def join_parent_tables(
    df: DataFrame,
    foreign_keys: Mapping[str, str],
    star: Star,
    spread_by: Sequence[str],
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Join each foreign key to its parent table, adding the flag columns that `lacks_parent` checks.

    Joins to large parents use `skew_of` to detect hot keys. If it is omitted, a first pass finds the orphan keys for
    large parents. Only if those are too large to broadcast is `df` materialized, checked for skew and shuffled.
    """
    parents = {
        key: star.read(parent).selectExpr(key, f"true AS _has_{key}")
        for key, parent in foreign_keys.items()
    }
    if skew_of is None and (
        large_parents := {
            key: keys_df
            for key, keys_df in parents.items()
            if not fits_broadcast(keys_df)
        }
    ):
        orphans_df = _find_orphan_keys(df, large_parents)
        if fits_broadcast(orphans_df):
            for key in large_parents:
                key_orphans_df = orphans_df.filter(col("key") == key).selectExpr(
                    f"value AS {key}", "true AS _lacks"
                )
                has_parent = when(expr(f"{key} IS NOT NULL AND _lacks IS NULL"), True)
                df = (
                    lookup(df, key_orphans_df, key)
                    .withColumn(f"_has_{key}", has_parent)
                    .drop("_lacks")
                )
                del parents[key]
        else:
            df = skew_of = materialize(df)
    for key, keys_df in parents.items():
        df = lookup(df, keys_df, key, spread_by=spread_by, skew_of=skew_of)
    return df


def _find_orphan_keys(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct foreign `key` and `value` pairs in `df` that have no match in their parent table."""
    refs_df = df.unpivot([], list(parents), "key", "value").dropna().distinct()
    known_df = union_all(
        parent.selectExpr(f"'{key}' AS key", f"{key} AS value", "true AS is_known")
        for key, parent in parents.items()
    )
    # Spark would push an anti-join below the deduplication, sending all rows with a hot key to one task.
    return materialize(
        refs_df.join(known_df, ["key", "value"], "left")
        .filter("is_known IS NULL")
        .drop("is_known")
    )


def lacks_parent(key: str) -> str:
    """Return a SQL predicate for a key that is null or has no parent row. Use after `join_parent_tables`."""
    return f"_has_{key} IS NULL"


def is_orphan_key(key: str) -> str:
    """Return a SQL predicate for a non-null key that has no parent row. Use after `join_parent_tables`."""
    return f"{key} IS NOT NULL AND {lacks_parent(key)}"
