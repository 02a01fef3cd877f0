"""Registry of jobs that the CLI and schedulers can look up by name."""

from __future__ import annotations

from collections.abc import Callable

from portledger.analytics import (
    compliance,
    dashboards,
    estimates,
    history,
    inspections,
    networks,
    rankings,
    traders,
    trends,
)
from portledger.ingest import insert
from portledger.learning import anomalies, findings, forecast, segments, valuation
from portledger.quality import duplicates, reconcile, volumes
from portledger.schema import DECLARATION_FEED, IMPORTER_FEED
from portledger.streaming import daily_trade, loading, monitors


def _index_by_name(*jobs: Callable) -> dict[str, Callable]:
    return {job.__name__: job for job in jobs}


# Read-only jobs that take a `Star` and return a DataFrame.
ANALYSES = _index_by_name(
    rankings.top_risk_importers,
    rankings.trade_corridor_analysis,
    trends.seasonal_patterns,
    trends.commodity_trends,
    trends.route_monthly_trends,
    trends.fiscal_revenue,
    trends.unit_value_indexes,
    dashboards.trade_dashboard,
    dashboards.risk_dashboard,
    dashboards.hs_hierarchy_rollup,
    dashboards.country_trade_flows,
    traders.importer_drilldown,
    traders.exporter_risk_profile,
    traders.commodity_market_shares,
    traders.importer_cohorts,
    inspections.inspection_worklist,
    inspections.customs_post_workload,
    inspections.filing_delays,
    inspections.risk_score_calibration,
    inspections.sample_for_inspection,
    compliance.restricted_goods_compliance,
    compliance.duty_shortfall,
    compliance.undervaluation_screen,
    compliance.split_consignments,
    compliance.tariff_shifts,
    compliance.importer_watchlist,
    networks.link_duplicate_importers,
    networks.offending_trader_networks,
    networks.propagate_trader_risk,
    estimates.approx_active_traders,
    estimates.approx_rolling_importers,
    estimates.approx_unit_value_bands,
    estimates.approx_heavy_trade_pairs,
    findings.predict_inspection_findings,
    forecast.forecast_post_volume,
    segments.segment_importers,
    valuation.fit_value_weight_curves,
    anomalies.score_declaration_anomalies,
    reconcile.reconcile_raw_and_staged,
    duplicates.repeated_declarations,
    volumes.daily_volume_check,
)
# (job, feed) pairs. Each job takes the feed's data and returns a DataFrame.
FEED_ANALYSES = {
    "declaration_amendments": (history.declaration_amendments, DECLARATION_FEED),
    "importer_history": (history.importer_history, IMPORTER_FEED),
}
# (job, feed) pairs. Each job takes a warehouse and the feed's data, and writes to a table.
MERGES = {
    "insert_new_declarations": (insert.insert_new_declarations, DECLARATION_FEED),
    "upsert_declarations": (insert.upsert_declarations, DECLARATION_FEED),
    "insert_keyed_importers": (insert.insert_keyed_importers, IMPORTER_FEED),
    "upsert_importers": (insert.upsert_importers, IMPORTER_FEED),
}
# Jobs that take the streaming declaration feed and a warehouse, and start a streaming query.
FEED_STREAMS = _index_by_name(
    loading.insert_declarations,
    loading.track_importer_risk,
    daily_trade.track_daily_trade,
    monitors.raise_risk_alerts,
    monitors.track_post_traffic,
    monitors.monitor_feed_quality,
)
