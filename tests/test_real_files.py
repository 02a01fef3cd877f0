"""Tests that CSV loads neither drop nor add records and report a status for every input file."""

import logging
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from portledger import Warehouse
from portledger.cli import main
from portledger.ingest import loader, migration, queries
from portledger.ingest.load_log import LOAD_LOG
from portledger.ingest.loader import LoadRejected, load_csv
from portledger.ingest.quarantine import QUARANTINE_TABLE, load_with_quarantine
from portledger.ingest.records import RecordsLost
from portledger.operators import numbering
from portledger.schema import FACT, IMPORTERS, STAR_TABLES, Field
from portledger.session import session_settings
from portledger.sources.drop_folder import read_drop_folder
from tests import builders
from tests.builders import DECLARATION_HEADER as HEADER
from tests.builders import make_declaration_line
from tests.comparison import assert_same_rows, collect_rows, collect_sorted_values


@pytest.fixture
def warehouse(spark, tmp_path):
    return builders.warehouse(
        spark, tmp_path, [{"declaration_id": 50, "declaration_no": "OLD"}]
    )


@pytest.fixture
def drop(tmp_path):
    (tmp_path / "drop").mkdir()
    return tmp_path / "drop"


def test_large_multiline_record_loads_as_one_row(warehouse, drop):
    note = "\n".join([f"{make_declaration_line('GHOST')},x"] * 20_000)
    (drop / "a.csv").write_text(
        f'{HEADER},note\n{make_declaration_line("A")},"{note}"\n{make_declaration_line("B")},\n'
    )
    assert collect_sorted_values(
        load_csv(warehouse, drop, FACT.name).files, "rows_read", "rows_inserted"
    ) == [(2, 2)]
    assert collect_sorted_values(warehouse.fact, "declaration_no") == ["A", "B", "OLD"]


def test_reads_all_lines_when_split_size_changes_between_jobs(spark, drop, monkeypatch):
    (drop / "a.csv").write_text("\n".join(map(str, range(1, 3001))))
    split_size_key = "spark.sql.files.maxPartitionBytes"

    def materialize_and_change_split_size(offsets_df):
        materialized_df = numbering.materialize(offsets_df)
        spark.conf.set(split_size_key, "2300")
        return materialized_df

    monkeypatch.setattr(numbering, "with_known_size", materialize_and_change_split_size)
    with session_settings(spark, {split_size_key: "4000"}):
        lines = collect_sorted_values(
            read_drop_folder(spark, drop, FACT.name), "line_no", "line_text"
        )
    assert lines == [(line_no, str(line_no)) for line_no in range(1, 3001)]


def test_record_count_mismatch_aborts_load_without_commit(warehouse, drop, monkeypatch):
    (drop / "a.csv").write_text(
        "\n".join([HEADER, make_declaration_line("A"), make_declaration_line("B")])
    )
    original_parse = loader.parse_records
    monkeypatch.setattr(
        loader,
        "parse_records",
        lambda *args: original_parse(*args).filter("line_no != 2"),
    )
    with pytest.raises(RecordsLost, match="a.csv has 2 records, but 1"):
        load_csv(warehouse, drop, FACT.name)
    assert warehouse.version == 1


def test_reports_every_header_layout_and_dry_run_writes_all_rows(
    spark, warehouse, drop, tmp_path, caplog
):
    for i in range(125):
        (drop / f"{i}.csv").write_text(
            f"{HEADER},Extra_{i % 25}\n{make_declaration_line('A')},x"
        )
    loader.conform_to_schema(warehouse, read_drop_folder(spark, drop, FACT.name), FACT)
    warnings = [
        record.getMessage()
        for record in caplog.records
        if record.levelno == logging.WARNING
    ]
    assert all(
        any(
            f"5 file(s) for {FACT.name}: ignoring [Extra_{n}]" in message
            for message in warnings
        )
        for n in range(25)
    )
    assert warehouse.read(loader.HEADER_REPORT).count() == 125

    command = [
        "load",
        str(drop),
        "--table",
        FACT.name,
        "--dry-run",
        "--output",
        str(tmp_path / "preview"),
    ]
    assert main(["--warehouse", warehouse.folder.path, *command]) == 0
    assert spark.read.csv(str(tmp_path / "preview"), header=True).count() == 125


def test_load_log_includes_empty_hidden_and_undecodable_files(spark, warehouse, drop):
    # The Latin-1 byte is deliberately invalid UTF-8 and comes right before a line ending.
    latin1_bytes = f"{HEADER},note\r\n{make_declaration_line('A')},tea\r\n{make_declaration_line('B')},Café\r\n".encode(
        "latin-1"
    )
    files = {
        "latin.csv": latin1_bytes,
        "zero bytes.csv": b"",
        "_jan.csv": HEADER.encode(),
        ".cache": b"x",
        "_SUCCESS": b"",
    }
    for name, content in files.items():
        (drop / name).write_bytes(content)
    with pytest.raises(LoadRejected, match="2 file"):
        load_csv(warehouse, drop, FACT.name)
    assert collect_sorted_values(
        warehouse.read(LOAD_LOG), "file_name", "status", "rows_read", "first_fault"
    ) == [
        (".cache", "HIDDEN", 0, None),
        ("_jan.csv", "HIDDEN", 0, None),
        ("latin.csv", "REJECTED", 2, (3, "", "encoding")),
        ("zero bytes.csv", "EMPTY", 0, None),
    ]
    load_with_quarantine(warehouse, read_drop_folder(spark, drop, FACT.name))
    assert (
        collect_sorted_values(warehouse.read(QUARANTINE_TABLE), "faults")
        == [[("", "encoding")]] * 2
    )
    assert warehouse.fact.count() == 1


@pytest.mark.parametrize(
    ("name", "content", "line"), [("_jan.csv", HEADER, None), ("zero.csv", "", "")]
)
def test_hidden_or_empty_file_read_directly_yields_placeholder_row(
    spark, drop, name, content, line
):
    (drop / name).write_text(content)
    assert collect_sorted_values(
        read_drop_folder(spark, drop / name, FACT.name), "file_name", "line_text"
    ) == [(name, line)]


def test_rejected_file_is_revalidated_when_content_changes(warehouse, drop):
    (drop / "a.csv").write_text("\n".join([HEADER, make_declaration_line("A")]))
    statuses = []
    for value in ("lots", 7):
        records = [
            make_declaration_line("A", importer_key=9),
            make_declaration_line("B", value=value),
        ]
        (drop / "daily.csv").write_text("\n".join([HEADER, *records]))
        statuses += collect_sorted_values(
            load_csv(warehouse, drop, FACT.name, strict=False).files,
            "file_name",
            "status",
        )[1:]
    assert statuses == [("daily.csv", "REJECTED"), ("daily.csv", "LOADED")]


def test_load_accepts_surrogate_keys_from_source_file(warehouse, drop):
    rows = ["70,A", "70,B", "1,C", ",D", "71,A", "71,B"]
    header = "importer_key,importer_id,importer_name,country_code,country_name"
    (drop / "a.csv").write_text(
        "\n".join([header, *(f"{row},Firm,NA,Nowhere" for row in rows)])
    )
    load_csv(warehouse, drop, IMPORTERS.name)
    assert collect_sorted_values(
        warehouse.importers, "importer_key", "importer_id"
    ) == [(1, "N1"), (70, "A"), (71, "B"), (72, "D")]


def test_migration_preserves_keys_and_text_and_reports_every_row(spark, tmp_path):
    text = ' "a", \\ b\r\n\nж😀\r '
    created_at = datetime(2026, 1, 2, 3, 4, 5, 678901)
    declarations = [
        {"declaration_id": 2**40, "declaration_no": "A"},
        {"declaration_id": 9, "declaration_no": "A", "created_at": created_at},
        {
            "declaration_id": 8,
            "declaration_no": "A",
            "importer_key": 2,
            "weight_kg": None,
        },
    ]
    importers = [{}, {"importer_name": ""}]
    source = builders.make_star(
        spark,
        declarations,
        dim_importer=importers,
        dim_commodity=[{"description": text}],
        dim_route=[{}, {}],
    )
    warehouse = Warehouse(spark, tmp_path / "new")
    warehouse.create_tables()
    row_counts = migration.dump_tables(source, tmp_path / "dump")
    with pytest.raises(RecordsLost):
        migration.load_dump(
            warehouse, tmp_path / "dump", row_counts | {IMPORTERS.name: 3}
        )

    outcomes_df = migration.load_dump(warehouse, tmp_path / "dump", row_counts)
    assert collect_sorted_values(
        outcomes_df.filter("table_name RLIKE 'fact|importer|commodity|route'"),
        *outcomes_df.columns,
    ) == [
        ("dim_commodity", 1, "INSERTED", 0, text),
        ("dim_importer", 1, "INSERTED", 0, "N1"),
        ("dim_importer", 2, "QUARANTINED", 1, None),
        ("dim_route", 1, "INSERTED", 0, None),
        ("dim_route", 2, "INSERTED", 0, None),
        ("fact_declarations", 8, "QUARANTINED", 2, None),
        ("fact_declarations", 9, "INSERTED", 0, "A"),
        ("fact_declarations", 2**40, "SKIPPED", 0, None),
    ]
    first_load_rows = {
        name: collect_rows(warehouse.read(name))
        for name in (*STAR_TABLES, QUARANTINE_TABLE)
    }
    assert first_load_rows[FACT.name] == collect_rows(
        source.fact.filter("declaration_id = 9")
    )
    migration.load_dump(warehouse, tmp_path / "dump", row_counts)
    for name, expected_rows in first_load_rows.items():
        assert_same_rows(collect_rows(warehouse.read(name)), expected_rows)


def test_migration_matches_row_by_row_reference_on_edge_case_data(spark, awkward_dir):
    assert_same_rows(
        collect_rows(queries.migrate_warehouse_csv(spark, awkward_dir)),
        migrate_row_by_row(awkward_dir),
    )


def migrate_row_by_row(source_dir: str) -> list[dict]:
    def is_invalid(field: Field, value) -> bool:
        if value in (None, ""):
            return field.required
        if field.parent:
            return value not in inserted_keys[field.parent]
        return field.type == "string" and (
            len(value) > field.max_length or value not in (field.allowed or [value])
        )

    inserted_keys = {name: set() for name in STAR_TABLES}
    outcomes = []
    for name, table in reversed(STAR_TABLES.items()):
        key_column, seen_values = table.columns[0], set()
        for row in (
            pq.read_table(f"{source_dir}/{name}.parquet")
            .sort_by(key_column)
            .to_pylist()
        ):
            error_count = sum(
                is_invalid(field, row[field.name]) for field in table.fields
            )
            unique_key_values = {
                tuple(row[column] or None for column in unique_key)
                for unique_key in table.unique_keys
            }
            outcome = (
                "QUARANTINED"
                if error_count
                else "SKIPPED" if unique_key_values & seen_values else "INSERTED"
            )
            stored_text = None
            if outcome == "INSERTED":
                inserted_keys[name].add(row[key_column])
                seen_values |= {
                    key_value
                    for key_value in unique_key_values
                    if None not in key_value
                }
                stored_text = row[migration.SAMPLE_TEXT_COLUMNS[name]] or None
            outcome_fields = {
                "outcome": outcome,
                "fault_count": error_count,
                "stored_text": stored_text,
            }
            outcomes.append(
                {"table_name": name, "row_key": row[key_column]} | outcome_fields
            )
    return outcomes
