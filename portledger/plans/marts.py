"""Data marts: business tables built on the cleaned declarations.

Declarations are aggregated before being joined to their dimensions, so a trader with a large share of the
rows contributes only a few rows to each join. Values are summed across currencies without conversion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, median, stddev_samp

from portledger.functions.arithmetic import mean_from_total, percentage, zero_if_null
from portledger.functions.declarations import sector
from portledger.functions.measures import (
    CLEAN_PREFIX,
    flagged_percentage,
    count_risk_level,
    mean,
    sum_measure,
)
from portledger.operators.aggregates import (
    DistinctCount,
    summarize,
    summarize_small_groups,
)
from portledger.operators.joins import lookup, star_join
from portledger.plans.rollups import DISTINCT_COUNTS_BY_KEY, Rollups
from portledger.plans.staging import staged
from portledger.sources.star import Star


def fct_daily_trade(star: Star) -> DataFrame:
    """Aggregate volume, value, distinct traders and risk for each calendar day with trade.

    Distinct counts include every non-null key, even those with no matching dimension row.
    """
    rollups = Rollups.of(star)
    declaration_count = col("total_declarations")
    daily_df = rollups.by_day().join(rollups.variety("date_key"), "date_key", "left")
    dates_df = star.dates.select(
        "date_key",
        "full_date",
        "year",
        "quarter",
        "month",
        "month_name",
        "day_of_week",
        "day_name",
        "is_weekend",
    )
    summed_measures = (
        "declared_value",
        "statistical_value",
        "weight_kg",
        "duty_amount",
        "tax_amount",
    )
    return dates_df.join(daily_df, "date_key").select(
        *dates_df.columns,
        declaration_count,
        *DISTINCT_COUNTS_BY_KEY["date_key"],
        *(_cleaned_measure(f"total_{measure}") for measure in summed_measures),
        mean_from_total(
            col(f"{CLEAN_PREFIX}total_declared_value"), declaration_count
        ).alias("avg_declared_value"),
        mean_from_total(
            col(f"{CLEAN_PREFIX}total_risk_score"), declaration_count
        ).alias("avg_risk_score"),
        _cleaned_measure("max_risk_score"),
        "flagged_count",
        _cleaned_measure("high_risk_count"),
        _cleaned_measure("critical_risk_count"),
        percentage(col("flagged_count"), declaration_count, 2).alias("flagged_pct"),
    )


def _cleaned_measure(measure: str) -> Column:
    return col(CLEAN_PREFIX + measure).alias(measure)


def fct_risk_summary(star: Star) -> DataFrame:
    """Aggregate risk score statistics, level counts, flags and distinct counts for each importer and month with trade.

    The median and standard deviation distinguish a consistently risky importer from one with a single outlier.
    Declarations with no matching importer or date are excluded. Unrecognized risk levels are in no level count.
    """
    grain = ["importer_key", "year", "month"]
    metrics_df = summarize_small_groups(
        star_join(staged(star), star.dates.select("date_key", "year", "month")),
        grain,
        star.fact,
        total_declarations=count("*"),
        total_declared_value=sum_measure("declared_value"),
        total_duty_amount=sum_measure("duty_amount"),
        avg_declared_value=mean("declared_value"),
        avg_risk_score=mean("risk_score"),
        max_risk_score=F.max("risk_score"),
        min_risk_score=F.min("risk_score"),
        # The exact median keeps one counter per distinct score, and cleaned scores have at most 10,001 distinct values.
        median_risk_score=median(col("risk_score").cast("double")),
        stddev_risk_score=stddev_samp("risk_score"),
        low_risk_count=count_risk_level("LOW"),
        medium_risk_count=count_risk_level("MEDIUM"),
        high_risk_count=count_risk_level("HIGH"),
        critical_risk_count=count_risk_level("CRITICAL"),
        flagged_count=count_if("is_flagged"),
        flagged_pct=flagged_percentage(2),
        distinct_commodities=DistinctCount("commodity_key"),
        distinct_routes=DistinctCount("route_key"),
        distinct_exporters=DistinctCount("exporter_key"),
    )
    months_df = summarize(
        star.dates,
        ["year", "month"],
        quarter=F.min("quarter"),
        month_name=F.min("month_name"),
    )
    importers_df = star.importers.selectExpr(
        "importer_key",
        "importer_id",
        "importer_name",
        "country_code AS importer_country",
    )
    return (
        lookup(metrics_df, months_df, ["year", "month"])
        .join(importers_df, "importer_key")
        .select(
            "year",
            "quarter",
            "month",
            "month_name",
            *importers_df.columns,
            *metrics_df.drop(*grain).columns,
        )
    )


def dim_commodity_enriched(star: Star) -> DataFrame:
    """Enrich each commodity with its sector and usage metrics. Untraded ones get zeros, with null unit value and dates.

    `avg_unit_value` is the mean of each declaration's value per kilogram, not total value divided by total weight.
    """
    rollups = Rollups.of(star)
    usage_df = rollups.by_commodity().join(
        rollups.variety("commodity_key"), "commodity_key", "left"
    )
    usage_df = usage_df.select(
        "commodity_key",
        "total_declarations",
        *DISTINCT_COUNTS_BY_KEY["commodity_key"],
        *map(
            _cleaned_measure,
            (
                "total_declared_value",
                "total_weight_kg",
                "avg_unit_value",
                "avg_risk_score",
            ),
        ),
        "flagged_count",
        "first_seen_date_key",
        "last_seen_date_key",
    )
    commodities_df = star.commodities.select(
        "commodity_key",
        "hs_code",
        "hs_chapter",
        "hs_heading",
        "hs_subheading",
        col("chapter_desc").alias("hs_chapter_description"),
        col("heading_desc").alias("hs_heading_description"),
        col("description").alias("commodity_description"),
        sector("hs_chapter").alias("commodity_sector"),
        "unit_of_measure",
        "duty_rate",
        "is_restricted",
        "is_prohibited",
    )
    no_fill_columns = {
        "commodity_key",
        "avg_unit_value",
        "first_seen_date_key",
        "last_seen_date_key",
    }
    zero_filled_columns = {
        name: zero_if_null(name)
        for name in usage_df.columns
        if name not in no_fill_columns
    }
    return commodities_df.join(usage_df, "commodity_key", "left").withColumns(
        zero_filled_columns
    )


MARTS = {
    "fct_daily_trade": fct_daily_trade,
    "fct_risk_summary": fct_risk_summary,
    "dim_commodity_enriched": dim_commodity_enriched,
}
