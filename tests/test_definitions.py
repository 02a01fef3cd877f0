"""Check that queries with a reference SQL definition return the same rows and schema as that SQL."""

import pytest

from portledger.analytics import queries as analytics
from portledger.definitions import SQL_PATHS, load_sql
from portledger.ingest import queries as ingest
from portledger.learning import queries as learning
from portledger.plans import queries as plans
from portledger.quality import queries as quality
from portledger.streaming import queries as streaming
from tests.comparison import assert_same_table, run_duckdb

QUERY_FUNCTIONS = {
    name: getattr(module, name)
    for module in (ingest, plans, quality, analytics, learning, streaming)
    for name in sorted(SQL_PATHS)
    if hasattr(module, name)
}
ORDERED_QUERIES = {
    "top_risk_importers",
    "trade_corridor_analysis",
    "seasonal_patterns",
    "commodity_trends",
}


def assert_query_matches_reference(spark, data_dir, query_name):
    expected = run_duckdb(data_dir, load_sql(query_name))
    assert expected.num_rows
    assert_same_table(
        QUERY_FUNCTIONS[query_name](spark, data_dir),
        expected,
        ordered=query_name in ORDERED_QUERIES,
    )


@pytest.mark.parametrize(
    "name",
    [
        "country_trade_flows",
        "declaration_amendments",
        "dq_referential",
        "fct_risk_summary",
        "importer_drilldown",
        "importer_standing_at_filing",
        "repeated_declarations",
        "top_risk_importers",
        "unknown_keys",
        "upsert_declarations",
    ],
)
def test_matches_reference_on_edge_cases_without_broadcast_joins(
    spark, awkward_dir, as_if_large, name
):
    assert_query_matches_reference(spark, awkward_dir, name)
