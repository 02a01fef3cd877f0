"""Tests with hand-computed expected values, to catch logic errors shared by a job and its SQL definition."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from portledger.analytics import (
    compliance,
    history,
    inspections,
    rankings,
    traders,
    trends,
)
from portledger.learning.valuation import fit_value_weight_curves
from portledger.plans import marts, summaries
from portledger.plans.staging import clean, staged
from portledger.quality import checks, duplicates, model_tests, volumes
from portledger.quality.rules import QualityFailure, require_pass
from portledger.schema import DECLARATION_FEED, IMPORTER_FEED
from tests.builders import make_df, make_star
from tests.comparison import assert_same_rows, collect_rows, collect_sorted_values

AS_OF_DATE = date(2026, 8, 31)


def test_staging_clamps_fills_and_normalises_idempotently(spark):
    raw_rows = [
        {
            "declared_value": -5,
            "statistical_value": None,
            "risk_score": -1,
            "risk_level": " high ",
        },
        {
            "declared_value": None,
            "statistical_value": None,
            "risk_score": 120,
            "risk_level": "sévère\t",
        },
        {"risk_score": None, "risk_level": None, "is_flagged": None},
    ]
    cleaned_df = staged(make_star(spark, raw_rows))
    columns = [
        "declaration_id",
        "declared_value",
        "statistical_value",
        "risk_score",
        "risk_level",
        "is_flagged",
    ]
    assert collect_sorted_values(cleaned_df, *columns) == [
        (1, 0, -5, 0, "HIGH", False),
        (2, 0, None, 100, "SÉVÈRE\t", False),
        (3, 1, 1, 0, None, False),
    ]
    non_null_df = cleaned_df.filter("statistical_value IS NOT NULL")
    assert_same_rows(collect_rows(clean(non_null_df)), collect_rows(non_null_df))


def test_unit_value_is_mean_of_ratios_and_untraded_commodities_default_to_zero(spark):
    tables = make_star(
        spark,
        [{"declared_value": 10, "weight_kg": kg} for kg in (1, 4, 0)],
        dim_commodity=[{}, {}],
    )
    assert collect_sorted_values(
        summaries.commodity_concentration(tables), "avg_unit_value"
    ) == [6.25]
    enriched_df = marts.dim_commodity_enriched(tables)
    assert collect_sorted_values(
        enriched_df,
        "total_declarations",
        "avg_risk_score",
        "avg_unit_value",
        "first_seen_date_key",
    ) == [
        (0, 0.0, None, None),
        (3, 1.0, 6.25, 20260105),
    ]


def test_risk_score_median_and_stddev(spark):
    scores_by_importer = {
        1: ["0.01", "0.02"],
        2: [7],
        3: ["33.33"] * 3,
        4: [10, 10, 10, 20, 90, 90],
    }
    rows = [
        {"importer_key": key, "risk_score": score}
        for key, scores in scores_by_importer.items()
        for score in scores
    ]
    summary_rows = (
        marts.fct_risk_summary(make_star(spark, rows, dim_importer=[{}] * 4))
        .orderBy("importer_key")
        .collect()
    )
    assert [row.median_risk_score for row in summary_rows] == pytest.approx(
        [0.015, 7, 33.33, 15]
    )
    assert [row.stddev_risk_score for row in summary_rows[:3]] == [
        pytest.approx(0.005 * 2**0.5),
        None,
        0,
    ]


def test_ranking_requires_five_rows_on_or_after_cutoff_with_no_end_date(spark):
    dates_by_importer = {1: [20250830] + [20260101] * 4, 2: [20250831] * 4 + [99991231]}
    rows = [
        {"importer_key": key, "date_key": date_key}
        for key, date_keys in dates_by_importer.items()
        for date_key in date_keys
    ]
    ranked_df = rankings.top_risk_importers(
        make_star(spark, rows, dim_importer=[{}, {}]), AS_OF_DATE
    )
    assert collect_sorted_values(ranked_df, "importer_id") == ["N2"]


def test_ranking_groups_importers_with_identical_attributes(spark):
    rows = [
        {"importer_key": 1 + i % 2, "is_flagged": i < 23, "risk_level": None}
        for i in range(80)
    ]
    duplicate_importers = [
        {"importer_id": None, "importer_name": "Twin", "country_name": "Here"}
    ] * 2
    ranked_df = rankings.top_risk_importers(
        make_star(spark, rows, dim_importer=duplicate_importers), AS_OF_DATE
    )
    assert collect_sorted_values(
        ranked_df, "flagged_pct", "distinct_routes", "risk_levels_seen"
    ) == [(Decimal("28.8"), 1, None)]


def test_tied_corridors_share_rank_but_not_quartile(spark):
    rows = [
        {"route_key": key, "risk_score": score, "declared_value": 10 - key}
        for key, score in enumerate([90, 80, 80, 70, 60, 50], start=1)
    ]
    ranked_rows = rankings.trade_corridor_analysis(
        make_star(spark, rows, dim_route=[{}] * 6), AS_OF_DATE
    ).collect()
    assert [row.risk_rank for row in ranked_rows] == [1, 2, 2, 4, 5, 6]
    assert [
        rankings.RISK_CATEGORIES.index(row.risk_category) for row in ranked_rows
    ] == [0, 0, 1, 1, 2, 3]


def test_season_thresholds_are_inclusive(spark):
    rows = [
        {"date_key": 20260001 + 100 * month}
        for month, row_count in enumerate([12, 8, 7, 13], 1)
        for _ in range(row_count)
    ]
    season_rows = trends.seasonal_patterns(make_star(spark, rows)).collect()
    assert [row.season_category for row in season_rows] == [
        "PEAK",
        "NORMAL",
        "LOW",
        "PEAK",
    ]


def test_trends_use_exclusive_thresholds_and_skip_months_without_trade(spark):
    cases = [
        (100, "150.10", "SURGE"),
        (100, "150.04", "GROWING"),
        (100, "110", "STABLE"),
        (100, "90", "STABLE"),
        (100, "50", "DECLINING"),
        (100, "49.90", "DECLINING_FAST"),
        (0, "500", "STABLE"),
    ]
    rows = [
        {"commodity_key": key, "date_key": date_key, "declared_value": value}
        for key, (january_value, april_value, _) in enumerate(cases, start=1)
        for date_key, value in ((20260101, january_value), (20260401, april_value))
    ]
    april_df = trends.commodity_trends(
        make_star(spark, rows, dim_commodity=[{}] * 7)
    ).filter("month_name = 'April'")
    assert [
        status
        for _, status in collect_sorted_values(april_df, "hs_chapter", "trend_status")
    ] == [case[2] for case in cases]


def test_undervaluation_uses_exclusive_threshold_and_requires_five_peers(spark):
    prices_by_commodity = {1: [4, 5, 10, 20, 30], 2: [1, 10, 20, 30]}
    rows = [
        {"commodity_key": key, "declared_value": price}
        for key, prices in prices_by_commodity.items()
        for price in prices
    ]
    undervalued_df = compliance.undervaluation_screen(
        make_star(spark, rows, dim_commodity=[{}, {}])
    )
    assert collect_sorted_values(
        undervalued_df, "unit_value", "median_unit_value", "peer_count"
    ) == [(4.0, 10.0, 5)]


def test_curve_fit_requires_three_distinct_weights_and_is_flat_for_constant_values(
    spark,
):
    weights_by_commodity = {
        1: ["0.001", "999999999.999"] * 5,
        2: ["0.001"] * 8 + ["0.002", "999999999.999"],
    }
    rows = [
        {"commodity_key": key, "weight_kg": kg, "declared_value": 7}
        for key, weights in weights_by_commodity.items()
        for kg in weights
    ]
    curves_df = fit_value_weight_curves(make_star(spark, rows, dim_commodity=[{}, {}]))
    assert collect_sorted_values(
        curves_df, "commodity_key", "elasticity", "r_squared"
    ) == [(2, 0.0, None)]


def test_quality_checks_count_nulls_but_model_tests_ignore_them(spark):
    declaration_nos = ["a", "a", "a", None, None]
    importer_keys = [1, 1, 1, 9, None]
    tables = make_star(
        spark,
        [
            {"declaration_no": no, "importer_key": key}
            for no, key in zip(declaration_nos, importer_keys)
        ],
    )
    report_df = checks.quality_report(tables, [checks.UNIQUENESS, checks.REFERENTIAL])
    assert collect_sorted_values(report_df, "detail", "total_checks") == [
        ("2 duplicate group(s)", 12),
        ("2 orphan(s)", 12),
    ]
    assert collect_sorted_values(
        model_tests.repeated_keys(tables), "repeated_value", "n_records"
    ) == [("a", 3)]
    assert collect_sorted_values(model_tests.unknown_keys(tables), "missing_key") == [9]
    for results_df in (report_df, model_tests.run_model_tests(tables)):
        with pytest.raises(QualityFailure, match="importer_key"):
            require_pass(results_df)


@pytest.mark.parametrize("declarations", [[], [{}, {}]])
def test_empty_and_valid_tables_pass_all_checks(spark, declarations):
    tables = make_star(spark, declarations)
    report_df = checks.quality_report(tables, verbose=True)
    model_results_df = model_tests.run_model_tests(tables)
    assert (
        collect_sorted_values(report_df, "detail", "run_passed") == [("OK", True)] * 33
    )
    assert collect_sorted_values(model_results_df, "passed") == [True] * 31
    require_pass(report_df)


def test_custom_range_check_reports_violations(spark):
    check = checks.in_range(
        "fact_declarations", "buyer's tax >= 0", "negative", "tax_amount < 0"
    )
    results_df = checks.run_checks(make_star(spark, [{"tax_amount": -1}]), [check])
    assert collect_sorted_values(results_df, "name", "detail") == [
        ("fact_declarations.buyer's tax >= 0", "1 negative")
    ]


def test_split_consignment_session_ends_after_gap_of_more_than_seven_days(spark):
    value_by_date = {
        20260101: 6000,
        20260108: 4000,
        20260112: 10_000,
        20260116: 6000,
        20260124: 6000,
    }
    rows = [
        {"date_key": date_key, "declared_value": value}
        for date_key, value in value_by_date.items()
    ]
    rows.append({"date_key": 20260116, "declared_value": 6000, "currency_code": "EUR"})
    sessions_df = compliance.split_consignments(make_star(spark, rows))
    assert collect_sorted_values(
        sessions_df, "first_date", "last_date", "total_value"
    ) == [(date(2026, 1, 1), date(2026, 1, 8), 10_000)]


def test_tariff_shift_requires_lower_duty_rate_within_same_heading(spark):
    commodities = [
        {"hs_heading": heading, "duty_rate": rate}
        for heading, rate in [("0805", 12), ("0805", 2), ("0901", 0)]
    ]
    declarations = [
        (20250101, 1, 100),
        (20250701, 1, 50),
        (20250701, 2, 300),
        (20251001, 3, 900),
        (20260101, 1, 10),
    ]
    rows = [
        dict(zip(["date_key", "commodity_key", "declared_value"], row))
        for row in declarations
    ]
    shifts_df = compliance.tariff_shifts(
        make_star(spark, rows, dim_commodity=commodities)
    )
    assert collect_sorted_values(
        shifts_df, "quarter", "previous_commodity_key", "commodity_key", "duty_at_stake"
    ) == [(3, 1, 2, 30)]


def test_value_index_is_unchanged_when_price_doubles_and_weight_halves(spark):
    declarations = [
        (20250101, 1, 100, 10),
        (20260101, 1, 100, 5),
        (20260101, 2, 999, 1),
        (20240401, 1, 5, 1),
    ]
    rows = [
        dict(zip(["date_key", "commodity_key", "declared_value", "weight_kg"], row))
        for row in declarations
    ]
    indexes_df = trends.unit_value_indexes(
        make_star(spark, rows, dim_commodity=[{"hs_chapter": "08"}] * 2)
    )
    assert collect_sorted_values(
        indexes_df, "commodities", "value_index", "price_index", "volume_index"
    ) == [(1, 100, 200, 50)]


def test_cohort_retention_counts_returning_importer(spark):
    declarations = [(1, 20250101), (2, 20250331), (1, 20250701), (1, 20250702)]
    rows = [
        {"importer_key": key, "date_key": date_key} for key, date_key in declarations
    ]
    cohorts_df = traders.importer_cohorts(make_star(spark, rows, dim_importer=[{}, {}]))
    assert collect_sorted_values(cohorts_df, "quarter_start", "retained_pct") == [
        (date(2025, 1, 1), 100),
        (date(2025, 7, 1), 50),
    ]


def test_declaration_is_late_when_delay_exceeds_seven_days(spark):
    rows = [
        {"date_key": 20260101, "created_at": datetime(2026, 1, day, 23, 59)}
        for day in (1, 1, 8, 9)
    ]
    delays_df = inspections.filing_delays(make_star(spark, rows))
    assert collect_sorted_values(
        delays_df, "late_count", "median_delay_days", "max_delay_days"
    ) == [(1, 3.5, 8)]


def test_top_score_band_includes_100(spark):
    inspection_results = [
        (100, "NO_PERMIT"),
        (90, "CLEARED"),
        (None, "CLEARED"),
        ("9.99", " cleared"),
        (5, None),
    ]
    rows = [
        {"risk_score": score, "inspection_result": result}
        for score, result in inspection_results
    ]
    bands_df = inspections.risk_score_calibration(make_star(spark, rows))
    assert collect_sorted_values(
        bands_df, "score_from", "declarations", "hit_pct", "lift"
    ) == [(0, 3, 0, 0), (90, 2, 50, 2)]


def test_duplicates_are_compared_with_lowest_id_after_cleaning(spark):
    rows = [{"declaration_no": "A"}, {"declaration_no": " A", "risk_level": "low"}]
    rows += [
        {"declaration_no": "A", "quantity": None, "route_key": 2},
        *[{"declaration_no": None}] * 2,
    ]
    duplicates_df = duplicates.repeated_declarations(make_star(spark, rows))
    assert collect_sorted_values(
        duplicates_df, "declaration_id", "original_id", "differs_in"
    ) == [
        (2, 1, ""),
        (3, 1, "route_key, quantity"),
    ]


def test_amendments_include_null_transitions_and_ignore_duplicate_messages(spark):
    messages = [
        {"feed_id": feed_id, "declaration_no": "A", "quantity": quantity}
        for feed_id, quantity in [(1, 2), (2, None), (3, 2)]
    ]
    amendments_df = history.declaration_amendments(
        make_df(spark, DECLARATION_FEED, messages * 2)
    )
    assert collect_sorted_values(
        amendments_df, "feed_id", "old_value", "new_value"
    ) == [(2, "2.000", None), (3, None, "2.000")]


def test_unchanged_registry_message_does_not_create_new_version(spark):
    importer = {
        "importer_id": "A",
        "importer_name": "Firm",
        "country_code": "NA",
        "country_name": "Nowhere",
    }
    timestamps = [datetime(2026, 1, day) for day in (1, 2, 3, 4)]
    messages = [
        importer | {"received_at": timestamp, "city": city}
        for timestamp, city in zip(timestamps, ["X", "X", None, "X"])
    ]
    versions_df = history.importer_history(make_df(spark, IMPORTER_FEED, messages))
    assert collect_sorted_values(versions_df, "valid_from", "valid_to", "changed") == [
        (timestamps[0], timestamps[2], None),
        (timestamps[2], timestamps[3], "city"),
        (timestamps[3], None, "city"),
    ]


def test_volume_check_flags_customs_post_with_no_declarations(spark):
    *baseline_dates, zero_volume_date = (
        int(f"{date(2026, 1, 5) + timedelta(weeks=week):%Y%m%d}") for week in range(9)
    )
    rows = [{"date_key": monday} for monday in baseline_dates] * 10 + [
        {"date_key": zero_volume_date, "customs_post_key": 2}
    ]
    results_df = volumes.daily_volume_check(
        make_star(spark, rows, dim_customs_post=[{}, {}])
    )
    assert collect_sorted_values(
        results_df, "customs_post_key", "declarations", "expected", "verdict"
    ) == [(1, 0, 10, "LOW")]


def test_watchlist_requires_two_distinct_signal_types(spark):
    underpaid_row = {"declared_value": 500, "duty_amount": 0}
    rows = [
        underpaid_row,
        underpaid_row,
        underpaid_row | {"importer_key": 2, "inspection_result": "NO_PERMIT"},
    ]
    watchlist_df = compliance.importer_watchlist(
        make_star(spark, rows, dim_importer=[{}, {}])
    )
    assert collect_sorted_values(
        watchlist_df, "importer_key", "findings", "duty_shortfalls", "kinds_of_signal"
    ) == [(2, 1, 1, 2)]
