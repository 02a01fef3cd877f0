"""Exact integer sets stored as bitmap rows: `word` indexes a range of 64 values, and `bits` is its bitmask (a long).

Surrogate keys are dense, so a set needs far fewer rows than it has members. A large set is distributed across many
tasks, and sets merge with a plain `bit_or`, so no task ever holds an entire set.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, shiftright


def word_index(column: str) -> Column:
    return shiftright(column, 6).alias("word")


def bitmap_word_agg(column: str) -> Column:
    """Aggregate the values within one word into a bitmask, with one bit per distinct value. Nulls are ignored."""
    return expr(f"coalesce(bit_or(shiftleft(1L, int({column} & 63))), 0) AS bits")


def collect_bitmaps(
    df: DataFrame, keys: Sequence[str], columns: Iterable[str]
) -> DataFrame:
    """Build a bitmap of each column's values per group. `which` is the column's index in `columns`."""
    values = df.selectExpr(
        *keys, f"posexplode(array({', '.join(columns)})) AS (which, _value)"
    )
    return values.groupBy(*keys, "which", word_index("_value")).agg(
        bitmap_word_agg("_value")
    )


def subtract(words: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the set difference of `words` and `existing`. A word may span multiple rows in `existing`."""
    join_keys = words.drop("bits").columns
    existing_words = existing.groupBy(join_keys).agg(bit_or("bits").alias("old_bits"))
    remaining = words.join(existing_words, join_keys, "left").withColumn(
        "bits", expr("bits & ~coalesce(old_bits, 0)")
    )
    return remaining.filter("bits != 0").drop("old_bits")


def bitmap_cardinalities(
    words: DataFrame, keys: Sequence[str], names: Iterable[str]
) -> DataFrame:
    """Return the cardinality of each bitmap per group. `names` are the output columns, in `collect_bitmaps` order."""
    counts = [
        expr(f"sum(if(which = {index}, bit_count(bits), 0)) AS {name}")
        for index, name in enumerate(names)
    ]
    return words.groupBy(*keys).agg(*counts)
