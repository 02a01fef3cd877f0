"""Check each query against hand-computed results for five sample declarations."""

from datetime import date
from decimal import Decimal
from math import log

import pytest

from portledger.analytics import queries as analytics
from portledger.learning import queries as learning
from portledger.plans import queries as plans
from portledger.quality import queries as quality
from tests import builders
from tests.comparison import assert_same_rows, collect_rows

COLUMNS = "date_key importer_key commodity_key declared_value weight_kg duty_amount tax_amount risk_score risk_level"
DECLARATION_CASES = [
    ((20250106, 1, 1, 100, 10, 10, 2, 20, "LOW"), {}),
    (
        (20260105, 1, 1, 150.05, 20, 5, 3, 80, " high "),
        {"is_flagged": True, "statistical_value": None},
    ),
    (
        (20260105, 2, 2, -50, 5, 0, -1, 120, "CRITICAL"),
        {"is_flagged": True, "inspection_result": "seized", "currency_code": "eur"},
    ),
    (
        (20260110, 1, 2, 30, None, 3, 1, None, "ODD"),
        {"inspection_result": "CLEARED", "route_key": 9},
    ),
    ((None, 2, 1, 50, 1, 5, 1, 40, None), {"exporter_key": None}),
]
DIMENSIONS = {
    "dim_importer": [{"country_code": "XA"}, {"country_code": "XB"}],
    "dim_exporter": [{"country_code": "XC"}, {"country_code": "XD"}],
    "dim_commodity": [
        {
            "hs_chapter": "08",
            "hs_heading": "0805",
            "duty_rate": 10,
            "is_restricted": True,
        },
        {
            "hs_chapter": "08",
            "hs_heading": "0806",
            "duty_rate": None,
            "is_prohibited": True,
        },
    ],
    "dim_route": [
        {
            "origin_country_code": "XD",
            "dest_country_code": "XA",
            "transport_mode": "SEA",
        }
    ],
}

# Per query: the columns to compare, followed by every expected row after applying any `RESULT_FILTERS` entry.
EXPECTED_RESULTS = {
    plans.fct_daily_trade: (
        "date_key total_declarations distinct_importers total_declared_value total_statistical_value total_tax_amount"
        " avg_risk_score max_risk_score high_risk_count critical_risk_count flagged_pct",
        (20250106, 1, 1, 100, 1, 2, 20, 20, 0, 0, 0),
        (20260105, 2, 2, 150.05, 151.05, 3, 90, 100, 1, 1, 100),
        (20260110, 1, 1, 30, 1, 1, 0, 0, 0, 0, 0),
    ),
    plans.monthly_risk_trends: (
        "year risk_level declaration_count total_value avg_risk_score flagged_count",
        (2025, "LOW", 1, 100, 20, 0),
        (2026, " high ", 1, 150.05, 80, 1),
        (2026, "CRITICAL", 1, -50, 120, 1),
        (2026, "ODD", 1, 30, None, 0),
    ),
    plans.importer_risk_profile: (
        "importer_country total_declarations total_declared_value avg_risk_score max_risk_score flagged_pct"
        " distinct_commodities distinct_routes",
        ("XA", 3, 280.05, 50, 80, 33.33, 2, 2),
        ("XB", 2, 0, 80, 120, 50, 2, 1),
    ),
    plans.route_analysis: (
        "route_key total_declarations total_declared_value total_weight_kg total_duty_collected avg_risk_score"
        " flagged_count distinct_importers distinct_commodities",
        (1, 4, 250.05, 36, 20, 65, 2, 2, 2),
    ),
    quality.missing_values: (
        "column_name declaration_id",
        ("date_key", 5),
        ("exporter_key", 5),
        ("risk_level", 5),
    ),
    quality.unexpected_levels: ("risk_level n_records", ("ODD", 1)),
    quality.negative_amounts: ("layer declaration_id declared_value", ("raw", 3, -50)),
    quality.invalid_risk: (
        "layer declaration_id risk_score",
        ("raw", 2, 80),
        ("raw", 3, 120),
        ("raw", 4, None),
        ("staged", 4, 0),
    ),
    quality.reconcile_raw_and_staged: (
        "year declarations raw_value staged_value value_gap amounts_changed scores_changed levels_changed",
        (None, 1, 50, 50, 0, 0, 0, 0),
        (2025, 1, 100, 100, 0, 0, 0, 0),
        (2026, 3, 130.05, 180.05, 50, 2, 2, 1),
    ),
    analytics.inspection_worklist: (
        "priority declaration_id risk_level",
        (1, 2, "HIGH"),
    ),
    analytics.importer_drilldown: (
        "declaration_id sequence_no running_value running_duty days_since_previous transport_mode",
        (1, 1, 100, 10, None, "SEA"),
        (2, 2, 250.05, 15, 364, "SEA"),
        (3, 1, 0, 0, None, "SEA"),
        (4, 3, 280.05, 18, 5, None),
    ),
    analytics.exporter_risk_profile: (
        "exporter_key total_declarations total_declared_value distinct_importers avg_risk_score flagged_count"
        " inspected_count finding_count first_date last_date",
        (1, 4, 280.05, 2, 50, 2, 2, 1, date(2025, 1, 6), date(2026, 1, 10)),
        (2, 0, 0, 0, None, 0, 0, 0, None, None),
    ),
    analytics.trade_dashboard: (
        "month_key importer_key declarations total_declared_value avg_risk_score",
        (None, None, 4, 280.05, 50),
        (None, 1, 3, 280.05, 100 / 3),
        (None, 2, 1, 0, 100),
        (202501, None, 1, 100, 20),
        (202501, 1, 1, 100, 20),
        (202601, None, 3, 180.05, 60),
        (202601, 1, 2, 180.05, 40),
        (202601, 2, 1, 0, 100),
    ),
    analytics.risk_dashboard: (
        "full_date declarations avg_risk_score day_share declarations_7d",
        (date(2026, 1, 4), 0, None, None, 0),
        (date(2026, 1, 5), 1, 80, 0.5, 1),
        (date(2026, 1, 11), 0, None, None, 1),
        (date(2026, 1, 12), 0, None, None, 0),
    ),
    analytics.hs_hierarchy_rollup: (
        "hs_level hs_heading declarations total_value distinct_importers parent_share",
        ("TOTAL", None, 5, 330.05, 2, None),
        ("CHAPTER", None, 5, 330.05, 2, 1),
        ("HEADING", "0805", 3, 300.05, 2, 300.05 / 330.05),
        ("HEADING", "0806", 2, 30, 2, 30 / 330.05),
    ),
    analytics.route_monthly_trends: (
        "year declarations total_value prior_year_value value_change_pct",
        (2025, 1, 100, None, None),
        (2026, 2, 150.05, 100, 50.1),
    ),
    analytics.customs_post_workload: (
        "year declarations off_day_declarations peak_date peak_declarations inspected_count finding_count hit_pct",
        (2025, 1, 0, date(2025, 1, 6), 1, 0, 0, None),
        (2026, 3, 1, date(2026, 1, 5), 2, 2, 1, 50),
    ),
    analytics.fiscal_revenue: (
        "fiscal_year fiscal_quarter currency_code declarations total_duty total_tax revenue_to_date",
        (2025, 1, "USD", 1, 10, 2, 12),
        (2026, 1, "EUR", 1, 0, 0, 0),
        (2026, 1, "USD", 2, 8, 4, 12),
    ),
    analytics.restricted_goods_compliance: (
        "importer_key control_class declarations total_value finding_count unchecked_count unchecked_value",
        (1, "PROHIBITED", 1, 30, 0, 0, 0),
        (1, "RESTRICTED", 2, 250.05, 0, 1, 100),
        (2, "PROHIBITED", 1, 0, 1, 0, 0),
        (2, "RESTRICTED", 1, 50, 0, 1, 50),
    ),
    analytics.duty_shortfall: (
        "declaration_id expected_duty shortfall",
        (2, 15.01, 10.01),
    ),
    analytics.commodity_market_shares: (
        "commodity_key total_value importers top_importer_key top_share top3_share concentration_index",
        (1, 300.05, 2, 1, 250.05 / 300.05, 1.0, (250.05**2 + 50**2) / 300.05**2),
        (2, 30, 1, 1, 1, 1, 1),
    ),
    analytics.country_trade_flows: (
        "year exporter_country importer_country declarations trader_pairs indirect_declarations indirect_value",
        (2025, "XC", "XA", 1, 1, 1, 100),
        (2026, "XC", "XA", 2, 1, 1, 150.05),
        (2026, "XC", "XB", 1, 1, 1, 0),
    ),
    learning.segment_importers: (
        "importer_key log_declarations log_mean_value avg_risk_score flagged_share log_commodities",
        (1, log(4), log(1 + 280.05 / 3), 100 / 3, 1 / 3, log(3)),
        (2, log(3), log(26), 70, 0.5, log(3)),
    ),
}
RESULT_FILTERS = {
    analytics.trade_dashboard: "commodity_key IS NULL",
    analytics.risk_dashboard: "risk_level = 'HIGH' AND datediff(full_date, DATE '2026-01-05') IN (-1, 0, 6, 7)",
    analytics.hs_hierarchy_rollup: "hs_level != 'SUBHEADING'",
}


@pytest.fixture(scope="module")
def snapshot_dir(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("by_hand")
    rows = [
        dict(zip(COLUMNS.split(), values)) | overrides
        for values, overrides in DECLARATION_CASES
    ]
    builders.warehouse(spark, base_dir, rows, **DIMENSIONS)
    return str(base_dir / "snapshot")


@pytest.mark.parametrize("job", EXPECTED_RESULTS, ids=lambda job: job.__name__)
def test_query_matches_hand_computed_results(spark, snapshot_dir, job):
    columns, *expected = EXPECTED_RESULTS[job]
    result = collect_rows(
        job(spark, snapshot_dir)
        .filter(RESULT_FILTERS.get(job, "true"))
        .select(columns.split())
    )
    actual = [
        {
            name: float(value) if isinstance(value, Decimal) else value
            for name, value in row.items()
        }
        for row in result
    ]
    assert_same_rows(actual, [dict(zip(columns.split(), row)) for row in expected])
