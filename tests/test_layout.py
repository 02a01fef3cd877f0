"""Tests for table layout: partition pruning, shuffle avoidance and file rewrites."""

import re
from datetime import date
from urllib.parse import urlparse

import pyarrow.parquet as pq

from portledger.analytics.rankings import top_risk_importers, trade_corridor_analysis
from portledger.ingest import insert, layout, repair
from portledger.ingest.numbers import DECLARATION_NO_INDEX, find_existing_declarations
from portledger.quality import checks
from portledger.schema import DECLARATION_FEED, FACT
from tests import builders
from tests.comparison import (
    assert_same_rows,
    physical_plan,
    collect_rows,
    collect_sorted_values,
)


def feed(spark, *messages):
    return builders.make_df(spark, DECLARATION_FEED, messages)


def get_table_files(warehouse, table_name=FACT.name) -> set[str]:
    return set(warehouse.read(table_name).inputFiles())


def test_clustered_fact_is_sorted_within_year_partitions(spark, tmp_path):
    date_keys = [20250301, 20240101, None, 20250101, 7, 20250101, 20260101, 20250132]
    rows = [
        {"date_key": date_key, "importer_key": -i}
        for i, date_key in enumerate(date_keys)
    ]
    warehouse = builders.warehouse(spark, tmp_path, rows)
    layout.cluster_fact_by_date(warehouse)
    clustered_df = layout.cluster_fact_by_date(warehouse)

    assert collect_sorted_values(clustered_df, "date_year") == [
        None,
        None,
        None,
        2024,
        2025,
        2025,
        2025,
        2026,
    ]
    (file,) = (
        urlparse(file).path
        for file in clustered_df.inputFiles()
        if "date_year=2025" in file
    )
    assert pq.ParquetFile(file).read()["declaration_id"].to_pylist() == [6, 4, 1]
    assert collect_sorted_values(
        warehouse.fact_between(date(2025, 1, 1), date(2025, 2, 28)), "declaration_id"
    ) == [4, 6, 8]
    assert (
        get_table_files(warehouse) == set(clustered_df.inputFiles())
        and warehouse.fact.columns == FACT.columns
    )


def test_rankings_prune_year_partitions_after_each_write(spark, tmp_path):
    warehouse = builders.warehouse(
        spark,
        tmp_path,
        [{"date_key": date_key} for date_key in (20250101, 20260101, None)],
    )
    new_row, updated_row = (
        {"declaration_no": number, "date_key": 20250102} for number in ("NEW", "N2")
    )
    steps = [
        (lambda: layout.cluster_fact_by_date(warehouse), [1]),
        (
            lambda: insert.insert_new_declarations(warehouse, feed(spark, new_row)),
            [1, 4],
        ),
        (
            lambda: insert.upsert_declarations(warehouse, feed(spark, updated_row)),
            [1, 2, 4],
        ),
        (lambda: layout.compact_table(warehouse, FACT.name), [1, 2, 4]),
    ]
    for step, expected_ids in steps:
        files_before = get_table_files(warehouse)
        step()
        assert get_table_files(warehouse) != files_before
        assert (
            collect_sorted_values(
                warehouse.fact_between(date(2025, 1, 1), date(2025, 1, 31)),
                "declaration_id",
            )
            == expected_ids
        )
        for ranking_query in (top_risk_importers, trade_corridor_analysis):
            plan = physical_plan(ranking_query(warehouse, date(2025, 6, 1)))
            assert re.search(r"PartitionFilters: .*date_year#\d+ >= 202", plan)
    assert warehouse.fact.count() == 4


def test_upsert_rewrites_only_changed_partitions(spark, tmp_path):
    existing_rows = [
        {"declaration_no": f"Y{year}", "date_key": year * 10_000 + 101}
        for year in (2024, 2025, 2026)
    ]
    warehouse = builders.warehouse(spark, tmp_path, existing_rows)
    layout.cluster_fact_by_date(warehouse)
    version = warehouse.version
    files_before = get_table_files(warehouse)
    insert.upsert_declarations(warehouse, feed(spark, *existing_rows))
    assert warehouse.version == version
    insert.upsert_declarations(
        warehouse, feed(spark, existing_rows[0], existing_rows[1] | {"quantity": None})
    )
    assert [
        re.search(r"date_year=(\d+)", file)[1]
        for file in files_before - get_table_files(warehouse)
    ] == ["2025"]
    assert [folder.rpartition("/")[2] for folder in warehouse.unused_folders()] == [
        "date_year=2025"
    ]


def test_large_batch_lookup_does_not_shuffle_bucketed_index(
    spark, tmp_path, as_if_large
):
    warehouse = builders.warehouse(spark, tmp_path / "it's [odd] 100%", [{}, {}])
    for numbers in (["N1", "A"], ["A", "B"]):
        insert.insert_new_declarations(
            warehouse, feed(spark, *({"declaration_no": number} for number in numbers))
        )
    index_files_before = get_table_files(warehouse, DECLARATION_NO_INDEX)
    layout.compact_table(warehouse, FACT.name)
    with warehouse.change() as txn:
        existing_df = find_existing_declarations(
            txn,
            feed(spark, *({"declaration_no": number} for number in ("B", "N2", "C"))),
        )
        plan = physical_plan(existing_df)
        assert "Bucketed: true" in plan and not re.search(
            r"Exchange\nInput.*declaration_id", plan
        )
        assert collect_sorted_values(
            existing_df, "declaration_no", "declaration_id"
        ) == [("B", 4), ("N2", 2)]
    assert (
        get_table_files(warehouse, DECLARATION_NO_INDEX) > index_files_before
        and warehouse.fact.count() == 4
    )


def test_repair_resolves_orphan_keys_with_unique_codes_and_is_idempotent(
    spark, tmp_path
):
    declarations = [
        {"customs_post_key": key, "route_key": key, "date_key": None}
        for key in (1, None, 2**40)
    ]
    warehouse = builders.warehouse(
        spark, tmp_path, declarations, dim_customs_post=[{"post_code": "?1"}]
    )
    rows_before = collect_rows(warehouse.fact.drop("customs_post_key", "route_key"))
    assert repair.repair_orphan_keys(warehouse).count() == 4
    assert collect_sorted_values(
        warehouse.posts, "customs_post_key", "post_code", "post_name", "country_code"
    ) == [
        (-1, "?2", "UNKNOWN", "??"),
        (1, "?1", "N1", "N1"),
        (2**40, "?3", "UNKNOWN", "??"),
    ]
    assert_same_rows(
        collect_rows(warehouse.fact.drop("customs_post_key", "route_key")), rows_before
    )
    assert all(
        "date_key" in name
        for name in collect_sorted_values(checks.quality_report(warehouse), "name")
    )
    version = warehouse.version
    assert (
        repair.repair_orphan_keys(warehouse).isEmpty() and warehouse.version == version
    )
