"""Export the four recurring analyses to the fixed paths that downstream consumers read."""

from __future__ import annotations

from datetime import date

from portledger.analytics.rankings import top_risk_importers, trade_corridor_analysis
from portledger.analytics.trends import commodity_trends, seasonal_patterns
from portledger.plans.reports import ExportResult, export_rows
from portledger.session import run_concurrently
from portledger.sources.warehouse import Warehouse


def publish_analyses(
    warehouse: Warehouse, as_of: date, report_folder: str
) -> dict[str, ExportResult]:
    """Write each analysis to `<report_folder>/<name>.csv` in its own sort order, overwriting the previous export.

    All four read the same warehouse snapshot, and the two that depend on `as_of` scan only the years they need.
    """
    snapshot = warehouse.frozen()
    analyses = {
        "top_risk_importers": lambda: top_risk_importers(snapshot, as_of),
        "trade_corridor_analysis": lambda: trade_corridor_analysis(snapshot, as_of),
        "seasonal_patterns": lambda: seasonal_patterns(snapshot),
        "commodity_trends": lambda: commodity_trends(snapshot),
    }

    def publish(name: str) -> ExportResult:
        return export_rows(analyses[name](), f"{report_folder}/{name}.csv")

    return dict(zip(analyses, run_concurrently(warehouse.spark, publish, analyses)))
