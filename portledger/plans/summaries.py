"""Summary tables for the standard reports.

Unlike the marts, summaries read the raw fact table, so the two can differ on dirty data. Declarations are not
deduplicated, and values are summed across currencies without conversion.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from portledger.functions.arithmetic import mean_from_total, percentage
from portledger.functions.measures import (
    CLEAN_PREFIX,
    flagged_percentage,
    mean,
    sum_measure,
)
from portledger.operators.aggregates import summarize
from portledger.plans.rollups import DISTINCT_COUNTS_BY_KEY, Rollups
from portledger.sources.star import Star


def daily_totals(daily_rollup: DataFrame) -> DataFrame:
    """Select the raw sums and counts from a daily rollup. These are additive across sets of declarations."""
    return daily_rollup.drop(
        *(
            name
            for name in daily_rollup.columns
            if name.startswith((CLEAN_PREFIX, "max_"))
        )
    )


def summarize_daily_totals(totals: DataFrame, dates: DataFrame) -> DataFrame:
    """Build the daily summary from `daily_totals` output, dropping days missing from the date dimension."""
    return dates.join(totals, "date_key").select(
        "full_date",
        "year",
        "month",
        "day_of_week",
        "day_name",
        "total_declarations",
        "total_declared_value",
        "total_weight_kg",
        "total_duty_amount",
        "total_tax_amount",
        mean_from_total(col("total_declared_value"), col("valued_count")).alias(
            "avg_declared_value"
        ),
        mean_from_total(col("total_risk_score"), col("scored_count")).alias(
            "avg_risk_score"
        ),
        "flagged_count",
        percentage(col("flagged_count"), col("total_declarations"), 2).alias(
            "flagged_pct"
        ),
    )


def daily_trade_summary(star: Star) -> DataFrame:
    """Compute totals, averages and the flag rate for each calendar day with declarations."""
    return summarize_daily_totals(daily_totals(Rollups.of(star).by_day()), star.dates)


def monthly_risk_trends(star: Star) -> DataFrame:
    """Aggregate counts, value and risk scores by month and raw risk level, including null levels."""
    daily_by_level = Rollups.of(star).by_day_and_level().join(star.dates, "date_key")
    return daily_by_level.groupBy("year", "month", "month_name", "risk_level").agg(
        F.sum("total_declarations").alias("declaration_count"),
        F.sum("total_declared_value").cast("decimal(25,2)").alias("total_value"),
        mean_from_total(F.sum("total_risk_score"), F.sum("scored_count")).alias(
            "avg_risk_score"
        ),
        F.max("max_risk_score").alias("max_risk_score"),
        F.sum("flagged_count").alias("flagged_count"),
    )


def importer_risk_profile(star: Star) -> DataFrame:
    """Compute the all-time risk profile of each importer with declarations.

    Importers are grouped by `importer_key`, so registrations that share an `importer_id` are not merged.
    Declarations are included regardless of their date key.
    """
    importer_metrics = summarize(
        star.fact,
        ["importer_key"],
        total_declarations=count("*"),
        total_declared_value=sum_measure("declared_value"),
        avg_risk_score=mean("risk_score"),
        max_risk_score=F.max("risk_score"),
        flagged_count=count_if("is_flagged"),
        flagged_pct=flagged_percentage(2),
    ).join(Rollups.of(star).variety("importer_key"), "importer_key", "left")
    importers = star.importers.selectExpr(
        "importer_key",
        "importer_id",
        "importer_name",
        "country_code AS importer_country",
    )
    return importers.join(importer_metrics, "importer_key")


def commodity_concentration(star: Star) -> DataFrame:
    """Compute distinct trader counts, value, average value per kilogram and risk for each traded commodity.

    `avg_unit_value` averages the per-declaration ratios, excluding zero weights but including negative ones.
    """
    rollups = Rollups.of(star)
    commodity_metrics = rollups.by_commodity().join(
        rollups.variety("commodity_key"), "commodity_key", "left"
    )
    commodity_metrics = commodity_metrics.select(
        "commodity_key",
        "total_declarations",
        *DISTINCT_COUNTS_BY_KEY["commodity_key"],
        "total_declared_value",
        "total_weight_kg",
        "avg_unit_value",
        "avg_risk_score",
        "flagged_count",
    )
    commodities = star.commodities.selectExpr(
        "commodity_key", "hs_code", "hs_chapter", "description AS commodity_description"
    )
    return commodities.join(commodity_metrics, "commodity_key")


def route_analysis(star: Star) -> DataFrame:
    """Compute volume, duty and risk metrics for each route with declarations."""
    route_metrics = summarize(
        star.fact,
        ["route_key"],
        total_declarations=count("*"),
        total_declared_value=sum_measure("declared_value"),
        total_weight_kg=sum_measure("weight_kg"),
        total_duty_collected=sum_measure("duty_amount"),
        avg_risk_score=mean("risk_score"),
        flagged_count=count_if("is_flagged"),
    ).join(Rollups.of(star).variety("route_key"), "route_key", "left")
    routes = star.routes.select(
        "route_key",
        "origin_country_code",
        "origin_country_name",
        "dest_country_code",
        "dest_country_name",
        "transport_mode",
    )
    return routes.join(route_metrics, "route_key")


@dataclass(frozen=True)
class Summary:
    """A summary table's build function and grain (the columns that must uniquely identify a row)."""

    build: Callable[[Star], DataFrame]
    grain: tuple[str, ...]


DAILY_SUMMARY = "daily_trade_summary"

SUMMARIES = {
    DAILY_SUMMARY: Summary(daily_trade_summary, ("full_date",)),
    "monthly_risk_trends": Summary(
        monthly_risk_trends, ("year", "month", "risk_level")
    ),
    "importer_risk_profile": Summary(importer_risk_profile, ("importer_key",)),
    "commodity_concentration": Summary(commodity_concentration, ("commodity_key",)),
    "route_analysis": Summary(route_analysis, ("route_key",)),
}
