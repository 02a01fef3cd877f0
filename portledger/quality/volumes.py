"""Volume anomaly detection for missing or duplicate loads, which rules on stored rows cannot catch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, sequence, sqrt, when

from portledger.operators.aggregates import summarize
from portledger.scratch import checkpoint
from portledger.sources.star import Star


def daily_volume_check(star: Star, weeks: int = 8, limit: float = 3.0) -> DataFrame:
    """Compare each customs post's daily declaration count with its same-weekday mean over the previous `weeks` weeks.

    `deviation` is measured in standard deviations of a Poisson count; `verdict` is LOW or HIGH when its magnitude
    exceeds `limit`. Holidays are excluded from both the output and the baseline. Each post's series runs from its
    first declaration to the latest date across all posts, so a post that stops reporting is still detected.
    """
    counts = summarize(
        star.fact, ["customs_post_key", "date_key"], declarations=count("*")
    )
    observed_counts = checkpoint(
        counts.join(star.dates, "date_key")
        .join(star.posts, "customs_post_key")
        .select("customs_post_key", "full_date", "declarations")
    )
    date_ranges = summarize(
        observed_counts,
        ["customs_post_key"],
        first=F.min("full_date"),
        last=F.max("full_date"),
    )
    global_window = Window.partitionBy()
    daily_counts = (
        date_ranges.withColumn("last", F.max("last").over(global_window))
        .select(
            "customs_post_key", explode(sequence("first", "last")).alias("full_date")
        )
        .join(star.dates.filter("NOT is_holiday"), "full_date")
        .join(observed_counts, ["customs_post_key", "full_date"], "left")
        .fillna(0, "declarations")
    )

    trailing_window = (
        Window.partitionBy("customs_post_key", "day_of_week")
        .orderBy("full_date")
        .rowsBetween(-weeks, -1)
    )
    expected = when(
        count("*").over(trailing_window) == weeks,
        avg("declarations").over(trailing_window),
    )
    deviation = _anscombe_transform("declarations") - _anscombe_transform("expected")
    verdict = (
        when(deviation < -limit, "LOW").when(deviation > limit, "HIGH").otherwise("OK")
    )
    comparison_df = daily_counts.select(
        "customs_post_key", "full_date", "declarations", expected.alias("expected")
    )
    return comparison_df.filter("expected IS NOT NULL").withColumns(
        {"deviation": deviation, "verdict": verdict}
    )


def _anscombe_transform(count_column: str) -> Column:
    """Apply the Anscombe transform to stabilise the variance of Poisson counts across low- and high-volume posts."""
    return 2 * sqrt(col(count_column) + 3 / 8)
