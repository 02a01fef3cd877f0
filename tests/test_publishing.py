"""Tests for materialized summaries, incremental refreshes, report exports and the end-to-end pipeline."""

import re
from datetime import date
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from portledger import Snapshot, full_run
from portledger.analytics.queries import publish_analyses
from portledger.definitions import load_sql
from portledger.ingest.insert import insert_new_declarations, upsert_declarations
from portledger.ingest.load_log import LOAD_LOG
from portledger.ingest.seeds import seed_calendar
from portledger.plans import publishing, reports, summaries
from portledger.plans.rollups import MaterializedRollups
from portledger.schema import (
    DECLARATION_FEED,
    FACT,
    IMPORTERS,
    INPUT_TABLES,
    STAR_TABLES,
)
from tests import builders, sequential_loader
from tests.comparison import (
    assert_same_rows,
    assert_same_table,
    collect_rows,
    run_duckdb,
    collect_sorted_values,
)
from tests.test_definitions import ORDERED_QUERIES


@pytest.fixture
def warehouse(spark, tmp_path):
    return builders.warehouse(
        spark, tmp_path, [{"date_key": 20260105}, {"date_key": 20260106}]
    )


def test_grain_violation_during_refresh_leaves_all_summaries_unchanged(
    spark, warehouse
):
    publishing.refresh_summaries(warehouse)
    with warehouse.change() as txn:
        txn.append(
            IMPORTERS.name, builders.make_df(spark, IMPORTERS, [{"importer_key": 1}])
        )
        txn.append(
            FACT.name,
            builders.make_df(
                spark, FACT, [{"declaration_id": 3, "date_key": 20260107}]
            ),
        )
    with pytest.raises(publishing.GrainViolation):
        publishing.refresh_summaries(warehouse)
    assert warehouse.read("importer_risk_profile").count() == 1
    assert warehouse.read("daily_trade_summary").count() == 2


def test_empty_report_is_written_to_default_path_with_header(spark, tmp_path, caplog):
    warehouse = builders.warehouse(spark, tmp_path)
    publishing.refresh_summaries(warehouse, ["monthly_risk_trends"])
    export = reports.export_report(
        warehouse, "monthly_risk", folder=str(tmp_path / "out" / "reports")
    )
    assert re.search(r"/out/reports/monthly_risk_\d{8}_\d{6}\.csv$", export.path)
    (part_file,) = Path(export.path).glob("*.csv")
    assert part_file.read_text() == ",".join(export.schema.names) + "\n"
    assert export.read_numbered().collect() == []
    assert [
        record.levelname
        for record in caplog.records
        if "exported 0 row" in record.getMessage()
    ] == ["WARNING"]


def test_export_overwrites_only_previous_exports(warehouse, tmp_path):
    for row_count in (3, 2):
        export = reports.export_report(
            warehouse,
            sql=f"SELECT * FROM range({row_count})",
            path=tmp_path / "nightly.csv",
        )
    assert (export.row_count, collect_sorted_values(export.read(), "id")) == (2, [0, 1])
    with pytest.raises(FileExistsError, match="no earlier export"):
        reports.export_report(warehouse, sql="SELECT 1", path=tmp_path / "snapshot")
    assert warehouse.fact.count() == 2


def test_published_analyses_match_sql_for_each_as_of_date(spark, awkward_dir):
    expected = []
    for year, name in product((2025, 2026), ORDERED_QUERIES):
        sql = (
            load_sql(name)
            .replace("20250831", f"{year - 1}0831")
            .replace("year = 2026", f"year = {year}")
        )
        columns = (
            "columns('^(total_|avg_|)declarations$')",
            "columns('^(total_declared|avg|total)_value$')",
        )
        sum_exprs = f"sum({columns[0]}) declarations, sum({columns[1]}) total_value"
        totals_sql = f"select count(*) row_count, {sum_exprs} from ({sql})"
        expected.append(
            {"as_of": date(year, 8, 31), "report": name}
            | collect_rows(run_duckdb(awkward_dir, totals_sql))[0]
        )
    assert_same_rows(collect_rows(publish_analyses(spark, awkward_dir)), expected)


def test_tables_built_from_materialized_rollups_match_sql_definitions(
    spark, awkward_dir
):
    rollups = MaterializedRollups(Snapshot(spark, awkward_dir))
    for name, build_table in publishing.DERIVED_TABLES.items():
        assert_same_table(build_table(rollups), run_duckdb(awkward_dir, load_sql(name)))


def test_custom_sql_overrides_report_and_can_query_every_table(warehouse, tmp_path):
    sql = " UNION ALL ".join(
        f"SELECT count(*) AS n FROM {name.upper()}" for name in reports.SQL_TABLE_NAMES
    )
    export = reports.export_report(
        warehouse, "daily_trade", sql=sql, folder=str(tmp_path)
    )
    counts = collect_sorted_values(export.read(), "n")
    assert "/custom_query_" in export.path and len(counts) == 17 and min(counts) > 0


def test_export_requires_report_or_sql(warehouse):
    with pytest.raises(ValueError):
        reports.export_report(warehouse)


def test_interrupted_run_resumes_with_new_files_without_duplicate_loads(
    spark, warehouse, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "drop" / FACT.name
    landing_dir.mkdir(parents=True)
    (landing_dir / "a.csv").write_text(
        f"{builders.DECLARATION_HEADER}\n{builders.make_declaration_line('NEW')}\n"
    )

    def run_pipeline() -> list[dict]:
        result = full_run.run_warehouse(
            spark,
            str(landing_dir.parent),
            warehouse.folder.path,
            str(tmp_path / "reports"),
        )
        return collect_rows(result.control_totals())

    def interrupt(*_, **__):
        raise InterruptedError

    for step in ("store_mart", "export_report"):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(full_run, step, interrupt)
            run_pipeline()
    (landing_dir / "b.csv").write_text(
        f"{builders.DECLARATION_HEADER}\n{builders.make_declaration_line('LATER')}\n"
    )
    resumed_totals = run_pipeline()
    assert collect_sorted_values(
        warehouse.read(LOAD_LOG).filter("rows_inserted > 0"), "file_name"
    ) == ["a.csv", "b.csv"]
    assert {
        "output_name": FACT.name,
        "row_count": 4,
        "total_value": 22,
    } in resumed_totals
    assert {
        "output_name": "export_route_analysis",
        "row_count": 1,
        "total_value": 22,
    } in resumed_totals
    assert_same_rows(run_pipeline(), resumed_totals)


def test_full_run_control_totals_match_sql_definitions(spark, awkward_dir, tmp_path):
    tables = {
        name: pq.read_table(f"{awkward_dir}/{name}.parquet")
        for name in (*STAR_TABLES, *INPUT_TABLES)
    }
    rows_by_table = {name: table.to_pylist() for name, table in tables.items()}
    files = sequential_loader.load(rows_by_table["csv_lines"], rows_by_table)
    inserted_rows = [
        row for file in files if file.target_table == FACT.name for row in file.inserted
    ]
    tables[FACT.name] = builders.make_arrow_table(
        FACT, rows_by_table[FACT.name] + inserted_rows
    )
    for name, table in tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")

    control_totals = collect_rows(full_run.run_on_snapshot(spark, awkward_dir))
    assert len(control_totals) == 16
    for row in control_totals:
        name = row["output_name"]
        expected = (
            tables[name] if name in tables else run_duckdb(tmp_path, load_sql(name))
        )
        value_cols = {"declared_value", "total_declared_value", "total_value"} & set(
            expected.column_names
        )
        values = [
            value
            for column in value_cols
            for value in expected[column].drop_null().to_pylist()
        ]
        assert (row["row_count"], row["total_value"]) == (
            expected.num_rows,
            sum(values) if values else None,
        ), name
