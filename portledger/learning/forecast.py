"""Forecast daily declaration volume per customs post.

Total volume across all posts is modelled as a daily mean multiplied by a day type factor (day of week or
holiday), a month factor and a growth trend. The total is then allocated by each post's share for that day
type. Pooling the posts stabilises the factors for small posts, whose own history is mostly zeros.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
    unix_date,
    when,
)

from portledger.functions.arithmetic import zero_if_null
from portledger.scratch import checkpoint
from portledger.sources.star import Star

# Prior weights, in declarations, that shrink each estimate towards "no effect".
_SEASON_PRIOR = 10
_GROWTH_PRIOR = 100
_POST_HABIT_PRIOR = 200


def forecast_post_volume(star: Star, first: date, last: date) -> DataFrame:
    """Return a `forecast` for every post and calendar day from `first` to `last`, fitted on the days before `first`.

    For evaluation, `actual` is the volume currently stored for that day and `baseline` is the post's historical mean.
    """
    is_past = col("full_date") < first
    dates = star.dates.filter(col("full_date") <= last).selectExpr(
        "date_key", "full_date", "month", "if(is_holiday, 0, day_of_week) AS day_kind"
    )
    posts = star.posts.select("customs_post_key")
    volumes = checkpoint(
        star.fact.groupBy("customs_post_key", "date_key")
        .agg(count("*").alias("volume"))
        .join(posts, "customs_post_key", "left_semi")
    )
    total_forecast = checkpoint(_forecast_total_volume(dates, volumes, is_past))
    history = volumes.join(
        total_forecast.filter(is_past).select("date_key", "day_kind"), "date_key"
    )
    post_totals = history.groupBy("customs_post_key").agg(
        F.sum("volume").alias("post_total")
    )
    day_type_totals = history.groupBy("customs_post_key", "day_kind").agg(
        F.sum("volume").alias("post_kind_total")
    )

    share = zero_if_null(try_divide("post_total", "network_total"))
    day_type_factor = (zero_if_null("post_kind_total") + _POST_HABIT_PRIOR) / (
        share * col("kind_total") + _POST_HABIT_PRIOR
    )
    return (
        posts.withColumn("full_date", explode(sequence(lit(first), lit(last))))
        .join(total_forecast, "full_date")
        .join(volumes, ["customs_post_key", "date_key"], "left")
        .join(post_totals, "customs_post_key", "left")
        .join(day_type_totals, ["customs_post_key", "day_kind"], "left")
        .select(
            "customs_post_key",
            "full_date",
            zero_if_null("volume").alias("actual"),
            zero_if_null(try_divide("post_total", "past_days")).alias("baseline"),
            (zero_if_null("expected") * share * day_type_factor).alias("forecast"),
        )
    )


def _forecast_total_volume(
    dates: DataFrame, volumes: DataFrame, is_past: Column
) -> DataFrame:
    """Return the `expected` daily volume across all posts. The windows only process one row per calendar day."""
    global_window, day_type_window, month_window = (
        Window.partitionBy(*key) for key in ([], ["day_kind"], ["month"])
    )
    observed = col("observed")
    expected = col("expected")

    def sum_history(term: Column, window) -> Column:
        return zero_if_null(F.sum(when(is_past, term)).over(window))

    def apply_seasonality(window) -> Column:
        return (
            expected
            * (sum_history(observed, window) + _SEASON_PRIOR)
            / (sum_history(expected, window) + _SEASON_PRIOR)
        )

    # Estimate growth year over year within each month, so that seasonality is not mistaken for trend.
    year = unix_date("full_date") / 365.25
    year_offset = col("years_from_centre")
    growth_precision = (
        sum_history(expected * year_offset * year_offset, global_window) + _GROWTH_PRIOR
    )
    growth_rate = (
        sum_history((observed - expected) * year_offset, global_window)
        / growth_precision
    )
    history_totals = {
        "network_total": sum_history(observed, global_window),
        "kind_total": sum_history(observed, day_type_window),
        "past_days": sum_history(lit(1), global_window),
    }
    return (
        dates.join(
            volumes.groupBy("date_key").agg(F.sum("volume").alias("observed")),
            "date_key",
            "left",
        )
        .fillna(0, "observed")
        .withColumns(history_totals)
        .withColumn("expected", try_divide("network_total", "past_days"))
        .withColumn("expected", apply_seasonality(day_type_window))
        .withColumn("expected", apply_seasonality(month_window))
        .withColumn(
            "years_from_centre",
            zero_if_null(year - avg(when(is_past, year)).over(month_window)),
        )
        .withColumn(
            "expected", expected * greatest(1 + growth_rate * year_offset, lit(0.0))
        )
    )
