"""Compare sketch-based estimates and stratified samples with exact results."""

import math
from collections import Counter

import pytest

from portledger import Frames, Snapshot
from portledger.analytics import queries
from portledger.analytics.inspections import sample_for_inspection
from portledger.definitions import load_sql
from tests.comparison import collect_rows, run_duckdb, collect_sorted_values


@pytest.fixture(params=["large", "awkward"])
def folder(request, data_root, awkward_dir) -> str:
    return str(data_root / "sf0.1") if request.param == "large" else awkward_dir


def index_by_key(result, num_key_columns: int) -> dict:
    rows = [tuple(row.values()) for row in collect_rows(result)]
    rows_by_key = {row[:num_key_columns]: row[num_key_columns:] for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_counts_close(estimated: dict, exact: dict):
    assert estimated.keys() == exact.keys()
    for key, (row_count, *distinct_counts) in exact.items():
        assert estimated[key][0] == row_count
        assert list(estimated[key][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=3
        )


def test_approx_active_traders_within_tolerance(spark, folder):
    exact_sql = """
        select year, month, count(*), count(distinct importer_key), count(distinct exporter_key),
               count(distinct importer_key || '/' || exporter_key)
        from fact_declarations join dim_date using (date_key) group by rollup (year, month)
    """
    assert_counts_close(
        index_by_key(queries.approx_active_traders(spark, folder), 2),
        index_by_key(run_duckdb(folder, exact_sql), 2),
    )


def test_approx_rolling_importers_within_tolerance(spark, folder):
    exact_sql = """
        select full_date, transport_mode, count(*), count(distinct importer_key)
        from (select full_date + unnest(range(30))::int as full_date, transport_mode, importer_key
              from fact_declarations join dim_date using (date_key) join dim_route using (route_key))
        semi join dim_date using (full_date) group by all
    """
    estimated_df = queries.approx_rolling_importers(spark, folder)
    assert_counts_close(
        index_by_key(estimated_df, 2), index_by_key(run_duckdb(folder, exact_sql), 2)
    )


def test_approx_unit_value_quantiles_within_rank_error(spark, folder):
    priced_sql = load_sql("priced_declarations")
    exact = index_by_key(
        run_duckdb(
            folder,
            f"select hs_heading, list_sort(list(unit_value)) from ({priced_sql}) group by 1",
        ),
        1,
    )
    estimated = index_by_key(queries.approx_unit_value_bands(spark, folder), 1)
    assert estimated.keys() == exact.keys()
    for heading, (values,) in exact.items():
        count, *quantile_estimates = estimated[heading]
        assert count == len(values) and quantile_estimates == sorted(quantile_estimates)
        for quantile, estimate in zip((0.05, 0.5, 0.95), quantile_estimates):
            lower_bound = values[max(math.floor((quantile - 0.01) * count), 1) - 1]
            upper_bound = values[min(math.ceil((quantile + 0.01) * count), count - 1)]
            assert lower_bound * (1 - 1e-9) <= estimate <= upper_bound * (1 + 1e-9)


def test_approx_heavy_hitters_within_error_bounds(spark, folder):
    counts_sql = "select importer_key, commodity_key, count(*) from fact_declarations"
    exact = index_by_key(
        run_duckdb(
            folder,
            f"{counts_sql} where importer_key || commodity_key is not null group by all",
        ),
        2,
    )
    total = sum(count for (count,) in exact.values())
    estimated = index_by_key(queries.approx_heavy_trade_pairs(spark, folder), 2)
    assert estimated.keys() >= {
        pair for pair, (count,) in exact.items() if count >= 0.0005 * total
    }
    for pair, (estimate, reported_total) in estimated.items():
        (count,) = exact[pair]
        assert (
            reported_total == total
            and count >= 0.0004 * total
            and abs(estimate - count) <= 0.0001 * total
        )


def test_stratified_sample_meets_exact_quota_without_id_bias(spark, folder):
    eligible_sql = """
        select declaration_id, customs_post_key, year, month, count(*) over stratum as size,
               (row_number() over (stratum order by declaration_id) - 0.5) / size as place
        from fact_declarations join dim_date using (date_key) semi join dim_customs_post using (customs_post_key)
        where is_flagged is not true window stratum as (partition by customs_post_key, year, month)
    """
    population = index_by_key(run_duckdb(folder, eligible_sql), 1)
    sample = index_by_key(queries.sample_for_inspection(spark, folder), 1)
    for key, (*stratum, quota, weight) in sample.items():
        stratum_size = population[key][3]
        assert (tuple(stratum), quota, weight) == (
            population[key][:4],
            math.ceil(stratum_size / 50),
            stratum_size / quota,
        )
    assert Counter(row[:4] for row in sample.values()) == {
        row[:4]: math.ceil(row[3] / 50) for row in population.values()
    }
    percentile_ranks = [
        population[key][4] for key in sample if population[key][3] >= 10
    ]
    assert sum(percentile_ranks) / len(percentile_ranks) == pytest.approx(
        0.5, abs=1.5 / math.sqrt(len(percentile_ranks))
    )


def test_sample_depends_on_seed_not_row_order(spark, data_dir):
    snapshot = Snapshot(spark, data_dir)
    repartitioned = Frames(
        fact_declarations=snapshot.fact.repartition(5, "route_key"),
        dim_date=snapshot.dates,
        dim_customs_post=snapshot.posts,
    )
    baseline_ids, repartitioned_ids, other_seed_ids = (
        collect_sorted_values(
            sample_for_inspection(tables, rate=0.1, seed=seed), "declaration_id"
        )
        for tables, seed in ((snapshot, 1), (repartitioned, 1), (snapshot, 2))
    )
    assert baseline_ids == repartitioned_ids != other_seed_ids
