"""Trade time series. All window functions run over monthly or quarterly aggregates, never individual declarations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    expr,
    lag,
    sqrt,
    try_divide,
    when,
)

from portledger.functions.arithmetic import (
    percent_change,
    rounded_mean,
    rounded_mean_of_quotients,
    rounded_ratio,
)
from portledger.functions.declarations import has_unit_value
from portledger.functions.measures import rounded_mean_score, sum_measure
from portledger.operators.aggregates import (
    DistinctCount,
    representative_keys,
    summarize,
)
from portledger.operators.joins import star_join
from portledger.plans.staging import staged
from portledger.sources.star import Star

_MONTH_COLUMNS = ["year", "month", "month_name"]


def _month_lookup(star: Star) -> DataFrame:
    return star.dates.selectExpr(
        "date_key", "year", "month", "trim(month_name) AS month_name"
    )


def _prior_year_value(column: str, *partition_columns: str) -> Column:
    """Return the prior year's value, or null if that year is missing. Expects one row per year in each partition."""
    return F.max(column).over(
        Window.partitionBy(*partition_columns)
        .orderBy(col("year").cast("int"))
        .rangeBetween(-1, -1)
    )


def seasonal_patterns(
    star: Star, peak_index: int = 120, normal_index: int = 80
) -> DataFrame:
    """Compute seasonal indexes per calendar month from raw declarations, where 100 is the average month.

    Each month is averaged over the years in which it had trade, with all years weighted equally.
    """
    monthly_df = summarize(
        star_join(star.fact, _month_lookup(star)),
        _MONTH_COLUMNS,
        declarations=count("*"),
        value=sum_measure("declared_value"),
        weight=sum_measure("weight_kg"),
        duty=sum_measure("duty_amount"),
        mean_score=try_divide(sum_measure("risk_score"), count("risk_score")),
        flagged=count_if("is_flagged"),
        importers=DistinctCount("importer_key"),
    )
    avg_exprs = {
        "avg_declarations": rounded_mean("declarations", 0).cast("bigint"),
        "avg_value": rounded_mean("value", 2).cast("decimal(25,2)"),
        "avg_weight_kg": rounded_mean("weight", 2).cast("decimal(22,2)"),
        "avg_duty": rounded_mean("duty", 2).cast("decimal(22,2)"),
        "avg_risk_score": rounded_mean_of_quotients("mean_score", 2).cast(
            "decimal(5,2)"
        ),
        "avg_flagged": rounded_mean("flagged", 0).cast("bigint"),
        "avg_importers": rounded_mean("importers", 0).cast("bigint"),
    }
    monthly_avg_df = summarize(
        monthly_df, ["month", "month_name"], **avg_exprs, years_observed=count("*")
    )

    def seasonal_index(column: str) -> Column:
        all_months_window = Window.partitionBy()
        numerator = col(column) * 100 * count(column).over(all_months_window)
        return rounded_ratio(numerator, F.sum(column).over(all_months_window), 1).cast(
            "decimal(25,1)"
        )

    volume_index = col("volume_index")
    season = (
        when(volume_index >= peak_index, "PEAK")
        .when(volume_index >= normal_index, "NORMAL")
        .otherwise("LOW")
    )
    return (
        monthly_avg_df.withColumns(
            {
                "volume_index": seasonal_index("avg_declarations"),
                "value_index": seasonal_index("avg_value"),
            }
        )
        .orderBy("month")
        .select(
            "month_name",
            *avg_exprs,
            volume_index,
            "value_index",
            "years_observed",
            season.alias("season_category"),
        )
    )


def commodity_trends(star: Star, fast_pct: int = 50, slow_pct: int = 10) -> DataFrame:
    """Aggregate raw declarations by tariff chapter and month, and compare with the previous month with trade.

    A chapter with multiple descriptions in the commodity dimension gets one row per description. These rows
    are consecutive in the lag window, so each is compared with the one before it.
    """
    chapter_columns = ["hs_chapter", "chapter_desc"]
    exact_unit_value = try_divide("declared_value", "weight_kg")
    agg_exprs = {
        "declarations": count("*"),
        "total_value": sum_measure("declared_value"),
        "avg_unit_value": rounded_mean_of_quotients(exact_unit_value, 2).cast(
            "decimal(25,2)"
        ),
        "avg_risk_score": rounded_mean_score(),
        "flagged_count": count_if("is_flagged"),
        "distinct_importers": DistinctCount("importer_key"),
    }
    chapter_keys_df = representative_keys(
        star.commodities, "commodity_key", chapter_columns, "chapter_key"
    )
    monthly_df = summarize(
        star_join(star.fact, _month_lookup(star), chapter_keys_df),
        [*_MONTH_COLUMNS, "chapter_key"],
        **agg_exprs,
    )
    chapters_df = star.commodities.selectExpr(
        "commodity_key AS chapter_key", *chapter_columns
    )
    chapter_window = Window.partitionBy("hs_chapter").orderBy(
        "year", "month", asc_nulls_last("chapter_desc")
    )

    def pct_change_from_previous(column: str) -> Column:
        return percent_change(col(column), lag(column).over(chapter_window))

    risk_score = col("avg_risk_score")
    growth_pct = col("value_change_pct")
    changes_df = monthly_df.join(chapters_df, "chapter_key").select(
        *_MONTH_COLUMNS,
        *chapter_columns,
        *agg_exprs,
        pct_change_from_previous("total_value").alias("value_change_pct"),
        pct_change_from_previous("declarations").alias("volume_change_pct"),
        (risk_score - coalesce(lag(risk_score).over(chapter_window), risk_score)).alias(
            "risk_score_delta"
        ),
    )
    trend_status = (
        when(
            F.abs(growth_pct) > fast_pct,
            when(growth_pct > 0, "SURGE").otherwise("DECLINING_FAST"),
        )
        .when(
            F.abs(growth_pct) > slow_pct,
            when(growth_pct > 0, "GROWING").otherwise("DECLINING"),
        )
        .otherwise("STABLE")
    )
    sort_order = [
        desc("year"),
        desc("month"),
        desc_nulls_first("total_value"),
        *chapter_columns,
    ]
    return (
        changes_df.withColumn("trend_status", trend_status)
        .orderBy(*sort_order)
        .drop("month")
    )


def route_monthly_trends(star: Star) -> DataFrame:
    """Aggregate staged declarations by route and month, with year-over-year change.

    Comparing the same calendar month removes seasonality, which makes shifts between routes visible. If the route
    had no trade in that month of the prior year, the prior value and the change are null.
    """
    grain = ["route_key", "year", "month"]
    route_attributes = ["origin_country_code", "dest_country_code", "transport_mode"]
    monthly_df = summarize(
        star_join(staged(star), _month_lookup(star)),
        grain,
        declarations=count("*"),
        total_value=sum_measure("declared_value"),
        total_weight_kg=sum_measure("weight_kg"),
    )
    return (
        monthly_df.join(star.routes, "route_key")
        .select(
            *grain, *route_attributes, "declarations", "total_value", "total_weight_kg"
        )
        .withColumn(
            "prior_year_value", _prior_year_value("total_value", "route_key", "month")
        )
        .withColumn(
            "value_change_pct",
            percent_change(col("total_value"), col("prior_year_value")),
        )
    )


def fiscal_revenue(star: Star) -> DataFrame:
    """Aggregate staged duty and tax by fiscal quarter and currency, with a fiscal year-to-date total.

    These amounts are owed to the treasury, so they are never summed across currencies; a null currency forms
    its own group. Fiscal periods come from the date dimension.
    """
    declarations_df = star_join(
        staged(star), star.dates.select("date_key", "fiscal_year", "fiscal_quarter")
    )
    quarterly_df = declarations_df.groupBy(
        "fiscal_year", "fiscal_quarter", "currency_code"
    ).agg(
        count("*").alias("declarations"),
        sum_measure("duty_amount").alias("total_duty"),
        sum_measure("tax_amount").alias("total_tax"),
        (sum_measure("duty_amount") + sum_measure("tax_amount"))
        .cast("decimal(25,2)")
        .alias("revenue"),
    )
    ytd_window = Window.partitionBy("fiscal_year", "currency_code").orderBy(
        "fiscal_quarter"
    )
    return quarterly_df.withColumn(
        "revenue_to_date", F.sum("revenue").over(ytd_window).cast("decimal(25,2)")
    )


def unit_value_indexes(star: Star) -> DataFrame:
    """Decompose each tariff chapter's year-over-year change in value into price and volume indexes.

    For each quarter and currency, commodities traded in both years are compared by value per kilogram. The
    Laspeyres index uses prior-year kilograms as weights and the Paasche index uses current-year kilograms.
    `price_index` is their geometric mean (Fisher), and `volume_index` is the remaining change. 100 means no change.
    """
    series_keys = ["commodity_key", "currency_code", "quarter"]
    quarterly_df = summarize(
        star_join(
            staged(star).filter(has_unit_value()),
            star.dates.select("date_key", "year", "quarter"),
        ),
        [*series_keys, "year"],
        value=sum_measure("declared_value").cast("double"),
        weight=sum_measure("weight_kg").cast("double"),
    )
    matched_df = (
        quarterly_df.withColumns(
            {
                f"old_{name}": _prior_year_value(name, *series_keys)
                for name in ("value", "weight")
            }
        )
        .filter("old_value IS NOT NULL")
        .join(star.commodities, "commodity_key")
    )
    indexes_df = summarize(
        matched_df,
        ["year", "quarter", "hs_chapter", "currency_code"],
        commodities=count("*"),
        value_index=expr("100 * sum(value) / sum(old_value)"),
        laspeyres_index=expr("100 * sum(value / weight * old_weight) / sum(old_value)"),
        paasche_index=expr("100 * sum(value) / sum(old_value / old_weight * weight)"),
    )
    price_index = sqrt(col("laspeyres_index") * col("paasche_index"))
    return indexes_df.withColumns(
        {
            "price_index": price_index,
            "volume_index": 100 * col("value_index") / price_index,
        }
    )
