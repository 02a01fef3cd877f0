"""Compare the CSV ingest queries with the sequential reference loader on sample and fuzzed input."""

import random
import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from portledger.ingest import queries
from portledger.schema import CSV_LINES, FACT, IMPORTERS, STAR_TABLES, Field
from tests import builders, sequential_loader
from tests.comparison import assert_same_rows, collect_rows

# Synthetic malformed and boundary values for each data type.
EDGE_CASE_VALUES = {
    "bigint": [
        " 1 ",
        "+1",
        "-0",
        "1.0",
        "1e1",
        "\t1",
        "1\n",
        "9223372036854775807",
        "9223372036854775808",
        "١",
    ],
    "int": [
        "2147483647",
        "2147483648",
        "-2147483648",
        "0x1",
        "1_0",
        "000000000000000000000007",
    ],
    "smallint": ["32767", "32768", "-32768", "-"],
    "decimal": [
        "1.005",
        "-1.005",
        ".5",
        "5.",
        ".",
        "1e2",
        "1E-2",
        "1e",
        "999.994",
        "999.995",
        "NaN",
        "Infinity",
    ]
    + [
        "0e99",
        "1e-999999999",
        "1e999999",
        "1,5",
        "1d",
        " 2.50 ",
        "0." + "3" * 60,
        "0" * 50 + "1",
    ],
    "boolean": ["YES", "n", " On ", "oFF", "0", "1", "2", "tr", "true\n", "yeſ"],
    "date": [
        "2024-02-29",
        "2023-02-29",
        "2024-1-1",
        "2024-01-01 00:00:00",
        " 2024-01-01 ",
        "0000-01-01",
        "2024",
    ],
    "timestamp_ntz": [
        "2024-01-01",
        "2024-01-01T01:02:03.5",
        "2024-01-01 01:02",
        "2024-01-01 25:00:00",
    ]
    + ["2024-01-01 01:02:03Z", "2024-09-29 03:00:00.123456"],
    "string": [
        "N",
        "NA",
        "😀😀",
        "a,b",
        'q"',
        "x\ny",
        "low",
        "LOW ",
        "\\",
        'é""' * 4000,
    ],
}


def generate_valid_value(field: Field, rng: random.Random) -> str:
    if field.parent:
        return (
            "20240101" if field.name == "date_key" else rng.choice(["1"] * 60 + ["-5"])
        )
    if field.type == "string":
        return field.default or rng.choice("ABCDEFG" if field.required else ["P", ""])
    date_str = f"2031-01-0{rng.randint(1, 9)}"
    return {"boolean": "t", "date": date_str, "timestamp_ntz": date_str}.get(
        field.type, str(rng.randint(1, 9))
    )


def generate_fuzzed_csv_lines(table, rng: random.Random, is_dirty: bool) -> list[str]:
    def format_line(cells: list[str]) -> str:
        needs_quotes = [set(cell) & set('",\n') or rng.random() < 0.2 for cell in cells]
        return ",".join(
            '"' + c.replace('"', '""') + '"' if quote else c
            for c, quote in zip(cells, needs_quotes)
        )

    def generate_cell(field: Field) -> str:
        edge_cases = [*EDGE_CASE_VALUES[field.type.partition("(")[0]], "", " "]
        return (
            rng.choice(edge_cases)
            if is_dirty and rng.random() < 0.4
            else generate_valid_value(field, rng)
        )

    fields = [
        f
        for f in table.input_fields
        if (f.required and not f.default and not is_dirty) or rng.random() < 0.8
    ]
    fields += [rng.choice(fields), Field("Note", "string"), Field("", "string")]
    rng.shuffle(fields)
    lines = [
        format_line([generate_cell(field) for field in fields])
        for _ in range(25 if is_dirty else 6)
    ]
    if is_dirty:
        lines += [lines[0] + ",", lines[1] + '"', "A", " ", '"a"b', 'a"b"', ","]
    return [
        rng.choice(["", "\N{BYTE ORDER MARK}"])
        + format_line([field.name for field in fields]),
        "",
        *lines,
    ]


@pytest.fixture(scope="module")
def hostile_dir(spark, data_root, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("hostile")
    rng = random.Random(5)
    lines = builders.make_line_rows("Dim_Route", {"a.csv": ["h", "1"]})
    for name, table in STAR_TABLES.items():
        shutil.copyfile(
            data_root / "sf0.001" / f"{name}.parquet", folder / f"{name}.parquet"
        )
        files = {
            f"{letter}.csv": generate_fuzzed_csv_lines(
                table, rng, is_dirty=letter in "xyz"
            )
            for letter in "aBcéxyz"
        }
        files |= {
            "header.csv": ["a,b", ""],
            "blank.csv": ["", "1", "1,2"],
            "cut.csv": ['"a', "1"],
        }
        lines += builders.make_line_rows(name, files)
    for line in lines:
        line["line_no"] = line["line_no"] * 5_000_000_000 - 7_000_000_000
    rng.shuffle(lines)
    pq.write_table(
        builders.make_arrow_table(CSV_LINES, lines), folder / "csv_lines.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module", params=["data_dir", "hostile_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def stored(folder) -> dict:
    return {
        name: pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()
        for name in (*STAR_TABLES, "csv_lines")
    }


@pytest.fixture(scope="module")
def files(stored) -> list[sequential_loader.File]:
    return sequential_loader.load(stored["csv_lines"], stored)


def filter_files_by_table(files, table):
    return [file for file in files if file.target_table == table.name]


def get_file_load_summary(file) -> dict:
    rows_skipped = (
        len(file.records) - len(file.inserted) if file.status == "LOADED" else 0
    )
    counts = {
        "rows_read": len(file.records),
        "rows_inserted": len(file.inserted),
        "rows_skipped": rows_skipped,
    }
    return {"file_name": file.file_name, "status": file.status, **counts}


def assert_inserted(result_df, files, table, stored):
    rows = [
        row for file in filter_files_by_table(files, table) for row in file.inserted
    ]
    max_key = max(row[table.surrogate_key] for row in stored[table.name])
    assert rows and result_df.columns == ["file_name", "line_no", *table.columns]
    assert_same_rows(
        collect_rows(result_df),
        [row | {table.surrogate_key: key} for key, row in enumerate(rows, max_key + 1)],
    )


def test_conformed_declarations_match_reference(spark, folder, files):
    expected = [
        {"file_name": file.file_name, "line_no": record.line_no, **record.values}
        for file in filter_files_by_table(files, FACT)
        for record in file.records
        if record.values
    ]
    assert_same_rows(
        collect_rows(queries.csv_conform_declarations(spark, folder)), expected
    )


def test_constraint_violations_match_reference(spark, folder, files):
    columns = ["target_table", "file_name", "line_no", "column_name", "rule"]
    expected = [
        dict(
            zip(
                columns, (file.target_table, file.file_name, record.line_no, *violation)
            )
        )
        for file in files
        for record in file.records
        for violation in record.faults.items()
        if file.target_table in STAR_TABLES
    ]
    assert_same_rows(
        collect_rows(queries.csv_constraint_faults(spark, folder)), expected
    )


def test_dry_run_reports_matched_extra_and_missing_columns(spark, folder, files):
    expected = []
    for file in (file for file in files if file.target_table in STAR_TABLES):
        schema_columns, header_columns = STAR_TABLES[
            file.target_table
        ].columns, dict.fromkeys(filter(None, file.names or []))
        expected.append(
            {
                "target_table": file.target_table,
                "file_name": file.file_name,
                "rows_read": len(file.records),
                "matched_columns": ", ".join(
                    name for name in header_columns if name in schema_columns
                ),
                "extra_columns": ", ".join(
                    name for name in header_columns if name not in schema_columns
                ),
                "missing_columns": ", ".join(
                    name for name in schema_columns if name not in header_columns
                ),
            }
        )
    assert_same_rows(collect_rows(queries.load_dry_run(spark, folder)), expected)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.load_declarations_csv, "fact_declarations"),
        (queries.load_importers_csv, "dim_importer"),
        (queries.load_exporters_csv, "dim_exporter"),
        (queries.load_commodities_csv, "dim_commodity"),
        (queries.load_routes_csv, "dim_route"),
    ],
)
def test_loaded_rows_match_reference(spark, folder, files, stored, query, table):
    assert_inserted(query(spark, folder), files, STAR_TABLES[table], stored)


def test_load_summary_includes_every_file(spark, folder, files):
    expected = [
        {"target_table": file.target_table, **get_file_load_summary(file)}
        for file in files
    ]
    assert_same_rows(collect_rows(queries.load_all_tables_csv(spark, folder)), expected)


def test_fact_reload_matches_reference(spark, folder, stored):
    files = sequential_loader.load(stored["csv_lines"], stored | {FACT.name: []})
    assert_inserted(queries.reload_declarations(spark, folder), files, FACT, stored)


def test_dimension_reload_cascades_to_fact_table(spark, folder, stored):
    files = filter_files_by_table(
        sequential_loader.load(stored["csv_lines"], stored | {IMPORTERS.name: []}),
        IMPORTERS,
    )
    tables_after = stored | {
        FACT.name: [],
        IMPORTERS.name: [row for file in files for row in file.inserted],
    }
    expected = [
        {
            "table_name": name,
            "rows_before": len(stored[name]),
            "rows_after": len(tables_after[name]),
        }
        for name in STAR_TABLES
    ]
    assert_same_rows(
        collect_rows(queries.reload_dimension_cascade(spark, folder)), expected
    )


def test_quarantine_outcomes_match_reference(spark, folder, files, stored):
    loaded_counts = Counter(row["declaration_no"] for row in stored[FACT.name])
    expected = []
    for file in filter_files_by_table(files, FACT):
        for record in file.records:
            declaration_no = (record.values or {}).get("declaration_no")
            outcome = (
                "QUARANTINED"
                if record.faults
                else "SKIPPED" if loaded_counts[declaration_no] else "INSERTED"
            )
            loaded_counts[declaration_no] += outcome == "INSERTED"
            location = {"file_name": file.file_name, "line_no": record.line_no}
            expected.append(
                location
                | {
                    "declaration_no": declaration_no,
                    "outcome": outcome,
                    "fault_count": len(record.faults),
                }
            )
    assert_same_rows(
        collect_rows(queries.load_with_quarantine(spark, folder)), expected
    )
