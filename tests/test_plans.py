"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from datetime import date
from inspect import signature

import pytest

from portledger import Snapshot
from portledger.analytics import inspections, queries
from portledger.catalogue import ANALYSES
from portledger.operators.dedupe import deduplicate_new_rows
from portledger.plans.publishing import DERIVED_TABLES
from portledger.schema import ARRIVAL_ORDER
from tests import builders
from tests.comparison import physical_plan

READ_ONLY_JOBS = ANALYSES | DERIVED_TABLES
# These jobs run a map-side combine in NumPy before the shuffle, on graph edges or frequent-key counts.
JOBS_WITH_COMBINER = {
    "link_duplicate_importers",
    "offending_trader_networks",
    "approx_heavy_trade_pairs",
}
DATE_PARAMS = {
    "cutoff": date(2026, 1, 1),
    "first": date(2026, 7, 1),
    "last": date(2026, 7, 3),
}


def run(job_name, tables):
    job = READ_ONLY_JOBS[job_name]
    return job(
        tables,
        **{
            param: value
            for param, value in DATE_PARAMS.items()
            if param in signature(job).parameters
        }
    )


@pytest.fixture
def earlier_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plans of intermediate checkpoints and writes, which the final plan no longer shows."""
    plans, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(physical_plan(df)) or checkpoint(df),
    )
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(physical_plan(df)) or write(df)),
    )
    return plans


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_cross_joins_and_no_python_udfs_except_combiners(
    spark, awkward_dir, earlier_plans, name
):
    plans = physical_plan(run(name, Snapshot(spark, awkward_dir))) + "".join(
        earlier_plans
    )
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plans)
    assert bool(re.search("InArrow|InPandas", plans)) == (name in JOBS_WITH_COMBINER)


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_empty_fact_table_yields_only_dimension_driven_rows(spark, name):
    expected_counts = {
        "approx_active_traders": 1,
        "dim_commodity_enriched": 1,
        "exporter_risk_profile": 1,
        "forecast_post_volume": 3,
        "link_duplicate_importers": 1,
        "risk_dashboard": 4 * 1096,
    }
    assert len(run(name, builders.make_star(spark)).collect()) == expected_counts.get(
        name, 0
    )


def test_year_filter_is_pushed_down_to_fact_scan(spark, data_dir):
    plan = physical_plan(queries.trade_corridor_analysis(spark, data_dir))
    assert (
        "GreaterThanOrEqual(date_key,20260101), LessThanOrEqual(date_key,20261231)"
        in plan
    )


def test_staging_preserves_column_pruning(spark, data_dir):
    plan = physical_plan(queries.fiscal_revenue(spark, data_dir))
    read_schema = re.search(r"ReadSchema: struct<(.*currency_code.*)>", plan)[1]
    assert re.findall(r"(\w+):", read_schema) == [
        "date_key",
        "duty_amount",
        "tax_amount",
        "currency_code",
    ]


def test_top_ten_per_post_limit_is_applied_before_shuffle(spark, data_dir):
    plan = physical_plan(inspections.inspection_worklist(Snapshot(spark, data_dir)))
    assert re.search(r"row_number\(\), 10, Partial", plan)


def test_duplicates_are_dropped_before_shuffle_against_fact_table(
    spark, data_dir, as_if_large
):
    snapshot = Snapshot(spark, data_dir)
    plan = physical_plan(
        deduplicate_new_rows(
            snapshot.declaration_feed, snapshot.fact, ["declaration_no"], ARRIVAL_ORDER
        )
    )
    assert re.search(r"row_number\(\), 1, Partial", plan)
