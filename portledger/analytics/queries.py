"""Query entry points that run each analysis against a snapshot directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from portledger.analytics import (
    compliance,
    dashboards,
    estimates,
    history,
    inspections,
    networks,
    publishing,
    rankings,
    traders,
    trends,
)
from portledger.ingest.setup import import_tables
from portledger.operators.joins import union_all
from portledger.plans.publishing import control_totals
from portledger.scratch import checkpoint, create_scratch_folder
from portledger.sources.star import Snapshot
from portledger.sources.warehouse import Warehouse

# Snapshots are static, so rankings use a fixed reporting date instead of the current date.
REPORTING_DATE = date(2026, 8, 31)


def top_risk_importers(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the 25 highest-risk importers with at least five declarations since one year before `as_of`."""
    return rankings.top_risk_importers(Snapshot(spark, data_dir), as_of)


def trade_corridor_analysis(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Rank trade corridors by value and risk for the year of `as_of`."""
    return rankings.trade_corridor_analysis(Snapshot(spark, data_dir), as_of)


def seasonal_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seasonal volume and value indexes for each calendar month."""
    return trends.seasonal_patterns(Snapshot(spark, data_dir))


def commodity_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month change per tariff chapter, with a trend label."""
    return trends.commodity_trends(Snapshot(spark, data_dir))


def publish_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four analyses to fixed paths for two dates a year apart, and return each run's control totals."""
    warehouse = Warehouse(spark, create_scratch_folder(spark))
    warehouse.create_tables()
    import_tables(warehouse, Snapshot(spark, data_dir))

    def publish(as_of: date) -> DataFrame:
        exports = publishing.publish_analyses(
            warehouse, as_of, warehouse.folder.child("reports")
        )
        totals_df = control_totals(
            {name: export.read() for name, export in exports.items()}
        )
        metric_exprs = (
            "row_count",
            "declarations",
            "coalesce(total_value, 0) AS total_value",
        )
        return checkpoint(
            totals_df.selectExpr(
                f"DATE '{as_of}' AS as_of", "name AS report", *metric_exprs
            )
        )

    return union_all(
        [
            publish(REPORTING_DATE.replace(year=REPORTING_DATE.year - 1)),
            publish(REPORTING_DATE),
        ]
    )


def route_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly traffic per route, with year-over-year change."""
    return trends.route_monthly_trends(Snapshot(spark, data_dir))


def fiscal_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate duty and tax by fiscal quarter and currency."""
    return trends.fiscal_revenue(Snapshot(spark, data_dir))


def unit_value_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly indexes per tariff chapter that separate price changes from volume changes."""
    return trends.unit_value_indexes(Snapshot(spark, data_dir))


def trade_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trade by month, importer and commodity, including all subtotals."""
    return dashboards.trade_dashboard(Snapshot(spark, data_dir))


def risk_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily time series for each risk level."""
    return dashboards.risk_dashboard(Snapshot(spark, data_dir))


def hs_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trade to each level of the tariff hierarchy."""
    return dashboards.hs_hierarchy_rollup(Snapshot(spark, data_dir))


def country_trade_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly direct and indirect trade flows between countries."""
    return dashboards.country_trade_flows(Snapshot(spark, data_dir))


def importer_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each importer's declarations with running totals in date order."""
    return traders.importer_drilldown(Snapshot(spark, data_dir))


def exporter_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trade and inspection metrics for each exporter."""
    return traders.exporter_risk_profile(Snapshot(spark, data_dir))


def commodity_market_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute importer market concentration for each commodity."""
    return traders.commodity_market_shares(Snapshot(spark, data_dir))


def importer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and flag rates for quarterly cohorts of new importers."""
    return traders.importer_cohorts(Snapshot(spark, data_dir))


def inspection_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-priority declarations awaiting inspection at each customs post."""
    return inspections.inspection_worklist(Snapshot(spark, data_dir))


def customs_post_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly workload and hit rate of each customs post."""
    return inspections.customs_post_workload(Snapshot(spark, data_dir))


def filing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late declarations reach the warehouse, by customs post and month."""
    return inspections.filing_delays(Snapshot(spark, data_dir))


def risk_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well upstream risk scores predict inspection findings, by year."""
    return inspections.risk_score_calibration(Snapshot(spark, data_dir))


def sample_for_inspection(
    spark: SparkSession, data_dir: str, rate: float = 0.02, seed: int = 0
) -> DataFrame:
    """Draw a reproducible audit sample of unflagged declarations, stratified by customs post and month."""
    return inspections.sample_for_inspection(Snapshot(spark, data_dir), rate, seed)


def restricted_goods_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each importer's trade in controlled goods and how much of it went unchecked."""
    return compliance.restricted_goods_compliance(Snapshot(spark, data_dir))


def duty_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find imports with underpaid duty."""
    return compliance.duty_shortfall(Snapshot(spark, data_dir))


def undervaluation_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find declarations priced below half of their commodity's median."""
    return compliance.undervaluation_screen(Snapshot(spark, data_dir))


def split_consignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of small imports that suggest a consignment was split to stay under a value threshold."""
    return compliance.split_consignments(Snapshot(spark, data_dir))


def tariff_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find importers that switched to a neighbouring tariff code with a lower duty rate."""
    return compliance.tariff_shifts(Snapshot(spark, data_dir))


def importer_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit candidates: importers for which inspections and compliance screens agree."""
    return compliance.importer_watchlist(Snapshot(spark, data_dir))


def link_duplicate_importers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each importer registration to its underlying firm."""
    return networks.link_duplicate_importers(Snapshot(spark, data_dir))


def offending_trader_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find networks of traders connected by failed inspections."""
    return networks.offending_trader_networks(Snapshot(spark, data_dir))


def propagate_trader_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trader's risk, including risk propagated from its trading partners."""
    return networks.propagate_trader_risk(Snapshot(spark, data_dir))


def declaration_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of every field changed by a later feed message."""
    return history.declaration_amendments(Snapshot(spark, data_dir).declaration_feed)


def importer_standing_at_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each declaration message to its importer's registration as of the message time."""
    snapshot = Snapshot(spark, data_dir)
    return history.importer_standing_at_filing(
        snapshot.importers, snapshot.importer_feed, snapshot.declaration_feed
    )


def importer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each importer in the registry feed, with its validity period."""
    return history.importer_history(Snapshot(spark, data_dir).importer_feed)


def approx_active_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active traders per month, per year and overall."""
    return estimates.approx_active_traders(Snapshot(spark, data_dir))


def approx_rolling_importers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rolling 30-day count of active importers, by day and transport mode."""
    return estimates.approx_rolling_importers(Snapshot(spark, data_dir))


def approx_unit_value_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate value-per-kilogram bands for each tariff heading."""
    return estimates.approx_unit_value_bands(Snapshot(spark, data_dir))


def approx_heavy_trade_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: importer-commodity pairs that account for a large share of all declarations."""
    return estimates.approx_heavy_trade_pairs(Snapshot(spark, data_dir))
