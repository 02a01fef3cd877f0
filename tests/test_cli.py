"""End-to-end tests for the command-line interface."""

import csv
import json

import pytest

from portledger import Warehouse
from portledger.cli import main
from tests.builders import DECLARATION_HEADER, make_declaration_line

DIMENSION_FILES = {
    "dim_importer": "importer_id,importer_name,country_code,country_name\nI1,Buyer,NA,Nowhere",
    "dim_exporter": "exporter_id,exporter_name,country_code,country_name\nE1,Seller,XB,Elsewhere",
    "dim_commodity": 'hs_code,hs_chapter,hs_heading,hs_subheading,description\n0805,08,0805,080510,"Fruit,\nfresh"',
    "dim_route": "origin_country_code,origin_country_name,dest_country_code,dest_country_name,transport_mode\n"
    "XB,Elsewhere,NA,Nowhere,SEA",
    "dim_customs_post": "post_code,post_name,country_code\nP1,Harbour,NA",
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda *args: main(
        ["--warehouse", str(tmp_path / "warehouse"), *map(str, args)]
    )


def test_batch_workflow_from_empty_warehouse_to_reports(run, tmp_path, capsys):
    for table, csv_text in DIMENSION_FILES.items():
        (tmp_path / "drop" / table).mkdir(parents=True)
        (tmp_path / "drop" / table / "first.csv").write_text(csv_text)
    valid_csv = tmp_path / "sound.csv"
    negative_value_csv = tmp_path / "negative.csv"
    valid_csv.write_text(f"{DECLARATION_HEADER}\n{make_declaration_line('A')}")
    negative_value_csv.write_text(
        f"{DECLARATION_HEADER}\n{make_declaration_line('B', value=-1)}"
    )

    assert run("init") == run("calendar", "2026-01-01", "2026-12-31") == 0
    assert run("load", valid_csv, "--table", "fact_declarations") == 1
    assert run("faults", valid_csv, "--table", "fact_declarations") == 0
    assert capsys.readouterr().out.count("foreign_key") == 5
    assert (
        run("load", tmp_path / "drop")
        == run("load", valid_csv, "--table", "fact_declarations")
        == 0
    )
    assert run("build") == run("refresh") == run("check") == run("test") == 0
    assert run("analyse", "trade_corridor_analysis", "--as-of", "2026-06-30") == 0
    assert (
        run(
            "export",
            "--report",
            "commodity_concentration",
            "--output",
            tmp_path / "report.csv",
        )
        == 0
    )
    (part_file,) = (tmp_path / "report.csv").glob("*.csv")
    with part_file.open(newline="") as file:
        (row,) = csv.DictReader(file)
    assert (row["hs_code"], row["commodity_description"], row["avg_unit_value"]) == (
        "0805",
        "Fruit,\nfresh",
        "4.0",
    )

    assert run("load", negative_value_csv, "--table", "fact_declarations") == 0
    assert (
        run("check", "--category", "uniqueness"),
        run("check", "--category", "range"),
    ) == (0, 1)

    fk_check = {
        "check": "has_parent",
        "table": "dim_route",
        "key": "origin_country_code",
        "parent_key": "country_code",
    }
    for parent, exit_code in (("dim_exporter", 0), ("dim_importer", 1)):
        (tmp_path / "checks.json").write_text(
            json.dumps([fk_check | {"parent": parent}])
        )
        assert run("check-own", tmp_path / "checks.json") == exit_code
    assert (
        run("repair")
        == run("publish", "--as-of", "2026-06-30", "--reports", tmp_path / "standing")
        == 0
    )
    assert len(list((tmp_path / "standing").glob("*.csv"))) == 4

    assert (
        run("cluster")
        == run("compact", "load_log")
        == run("refresh", "--new-days")
        == 0
    )
    capsys.readouterr()
    assert (
        run("analyse", "split_consignments", "--threshold", "5") == run("unused") == 0
    )
    assert "/tables/fact_declarations/" in capsys.readouterr().out


def test_feed_and_streaming_workflow_from_snapshot(
    spark, run, tmp_path, data_root, capsys
):
    snapshot = data_root / "sf0.001"
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    assert run("init", "--snapshot", snapshot) == 0
    initial_importer_count = warehouse.importers.count()
    assert run("merge", "upsert_importers", snapshot / "importer_feed.parquet") == 0
    assert (
        run("stream", "raise_risk_alerts", snapshot / "declaration_feed.parquet") == 0
    )
    assert run("quarantine", snapshot / "csv_lines.parquet") == 0
    assert run("history", "importer_history", snapshot / "importer_feed.parquet") == 0
    assert (
        warehouse.importers.count() > initial_importer_count
        and not warehouse.read("risk_alerts").isEmpty()
    )
    assert (
        run(
            "run",
            snapshot / "csv_lines.parquet",
            "--reports",
            tmp_path / "reports",
            "--strict",
        )
        == 1
    )
    assert len(list((tmp_path / "reports").iterdir())) == 5
    stdout = capsys.readouterr().out
    assert all(
        word in stdout for word in ("QUARANTINED", "valid_from", "export_daily_trade")
    )


def test_user_errors_log_message_without_traceback(run, caplog):
    assert (
        run("export", "--report", "daily_trade")
        == run("export", "--sql", "SELECT nothing")
        == run("export")
        == 1
    )
    assert "has no table 'daily_trade_summary' yet" in caplog.text
