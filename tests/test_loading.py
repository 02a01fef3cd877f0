"""Tests for warehouse loads, merges and seeds, including reruns and rejected input."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from portledger import scratch
from portledger.ingest import insert, layout, queries, seeds
from portledger.ingest.load_log import LOAD_LOG
from portledger.ingest.loader import LoadRejected, load_csv, load_lines
from portledger.ingest.quarantine import QUARANTINE_TABLE, load_with_quarantine
from portledger.schema import (
    DECLARATION_FEED,
    FACT,
    IMPORTERS,
    IMPORTER_FEED,
    POSTS,
    STAR_TABLES,
)
from tests import builders
from tests.builders import DECLARATION_HEADER as HEADER
from tests.builders import NOW, csv_lines, make_declaration_line
from tests.comparison import assert_same_rows, collect_rows, collect_sorted_values

IMPORTER_CSV_LINES = [
    "importer_id,importer_name,country_code,country_name",
    "007,Fresh Firm,NA,Nowhere",
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return builders.warehouse(
        spark, tmp_path, [{"declaration_id": 50, "declaration_no": "OLD"}]
    )


def test_rejected_file_raises_but_valid_files_are_loaded(warehouse, tmp_path, caplog):
    landing_dir = tmp_path / "drop"
    files = {
        "fact_declarations/good.csv": [
            HEADER,
            make_declaration_line("A"),
            make_declaration_line("OLD"),
        ],
        "fact_declarations/bad.csv": [
            HEADER,
            make_declaration_line("B"),
            make_declaration_line("C", value="lots"),
        ],
        "dim_importer/new.csv": IMPORTER_CSV_LINES,
        "dim_broker/odd.csv": ["a", "1"],
    }
    for name, lines in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_text("\n".join(lines))
    with pytest.raises(LoadRejected, match="2 file"):
        load_csv(warehouse, landing_dir)
    assert collect_sorted_values(
        warehouse.fact, "declaration_id", "declaration_no"
    ) == [(50, "OLD"), (51, "A")]
    assert collect_sorted_values(
        warehouse.importers, "importer_id", "country_code"
    ) == [("007", "NA"), ("N1", "N1")]
    assert collect_sorted_values(warehouse.read(LOAD_LOG), "status") == [
        "LOADED",
        "LOADED",
        "REJECTED",
        "UNKNOWN_TABLE",
    ]
    assert collect_sorted_values(warehouse.read(LOAD_LOG), "first_fault") == [
        None,
        None,
        None,
        (3, "declared_value", "type"),
    ]
    assert (
        "1 file(s) refused (declared_value type), such as bad.csv line 3"
        in caplog.messages
    )


def test_load_without_declarations_leaves_fact_table_unchanged(spark, warehouse):
    position_before = warehouse.position(FACT.name)
    load_lines(warehouse, csv_lines(spark, IMPORTERS, {"new.csv": IMPORTER_CSV_LINES}))
    unknown_table_result = load_lines(
        warehouse, csv_lines(spark, IMPORTER_FEED, {"stray.csv": IMPORTER_CSV_LINES})
    )
    assert collect_sorted_values(unknown_table_result.files, "status") == [
        "UNKNOWN_TABLE"
    ]
    assert (warehouse.importers.count(), warehouse.position(FACT.name)) == (
        2,
        position_before,
    )


def test_load_cleans_up_scratch_directory(spark, warehouse, tmp_path, monkeypatch):
    (tmp_path / "one.csv").write_text("\n".join(IMPORTER_CSV_LINES))
    scratch.shared_root(spark)
    # Use an isolated directory, since other applications may be using the session's shared one.
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path / "scratch"))
    result = load_csv(warehouse, tmp_path / "one.csv", IMPORTERS.name)
    assert list((tmp_path / "scratch").iterdir()) == []
    assert collect_sorted_values(result.inserted[IMPORTERS.name], "importer_id") == [
        "007"
    ]


def test_dry_run_writes_nothing(warehouse, tmp_path):
    (tmp_path / "one.csv").write_text("\n".join(IMPORTER_CSV_LINES))
    result = load_csv(
        warehouse, tmp_path / "one.csv", IMPORTERS.name, truncate=True, dry_run=True
    )
    assert (
        collect_sorted_values(result.files, "rows_read") == [1]
        and warehouse.version == 1
    )


def test_load_rejects_non_warehouse_table(warehouse, tmp_path):
    with pytest.raises(ValueError, match="not a warehouse table"):
        load_csv(warehouse, tmp_path, "load_log")


def test_orphan_keys_are_ignored_only_for_duplicates_of_existing_or_earlier_same_file_rows(
    spark, warehouse
):
    files = {
        "1.csv": [
            HEADER,
            make_declaration_line("OLD", importer_key=9),
            make_declaration_line("A"),
        ],
        "2.csv": [
            HEADER,
            make_declaration_line("B"),
            make_declaration_line("B", importer_key=9),
        ],
        "3.csv": [
            HEADER,
            make_declaration_line("A", importer_key=9),
            make_declaration_line("C"),
        ],
    }
    for expected_inserts in ([1, 1, 0], [0, 0, 0]):
        log_df = load_lines(warehouse, csv_lines(spark, FACT, files), [FACT]).files
        assert collect_sorted_values(
            log_df, "file_name", "status", "rows_inserted"
        ) == list(zip(files, ["LOADED", "LOADED", "REJECTED"], expected_inserts))
        assert collect_sorted_values(warehouse.fact, "declaration_no") == [
            "A",
            "B",
            "OLD",
        ]


def test_reload_without_accepted_records_does_not_truncate_dimension_or_fact(
    spark, warehouse
):
    lines_df = csv_lines(
        spark,
        IMPORTERS,
        {"empty.csv": IMPORTER_CSV_LINES[:1], "bad.csv": [*IMPORTER_CSV_LINES, "008"]},
    )
    result = load_lines(warehouse, lines_df, [IMPORTERS], truncate=True, cascade=True)
    assert result.inserted[IMPORTERS.name].collect() == []
    assert (
        collect_sorted_values(warehouse.importers, "importer_id"),
        warehouse.fact.count(),
    ) == (["N1"], 1)


def test_dimension_reload_requires_cascade_and_does_not_reuse_keys(spark, warehouse):
    lines_df = csv_lines(spark, IMPORTERS, {"new.csv": IMPORTER_CSV_LINES})
    with pytest.raises(ValueError, match="cascade"):
        load_lines(warehouse, lines_df, [IMPORTERS], truncate=True)
    assert warehouse.version == 1
    load_lines(warehouse, lines_df, [IMPORTERS], truncate=True, cascade=True)
    assert collect_sorted_values(
        warehouse.importers, "importer_key", "importer_id"
    ) == [(2, "007")]
    assert warehouse.fact.isEmpty() and warehouse.fact.columns == FACT.columns


def test_quarantine_stores_invalid_line_and_errors_once(spark, warehouse):
    invalid_line = make_declaration_line("A", importer_key=9, value="")
    lines_df = csv_lines(
        spark, FACT, {"a.csv": [HEADER, invalid_line, make_declaration_line("A")]}
    )
    for _ in range(2):
        load_with_quarantine(warehouse, lines_df)
        assert collect_sorted_values(warehouse.fact, "declaration_no") == ["A", "OLD"]
        assert collect_sorted_values(
            warehouse.read(QUARANTINE_TABLE), "line_text", "faults"
        ) == [
            (
                invalid_line,
                [("declared_value", "required"), ("importer_key", "foreign_key")],
            )
        ]


@pytest.mark.parametrize(
    "merge", [insert.insert_new_declarations, insert.upsert_declarations]
)
def test_feed_merge_is_idempotent(spark, warehouse, merge):
    messages = [
        {"declaration_no": number, "declared_value": value}
        for value, number in enumerate(["OLD", "A", "A"])
    ]
    feed_df = builders.make_df(spark, DECLARATION_FEED, messages)
    merge(warehouse, feed_df)
    first_run_rows = collect_rows(warehouse.fact)
    merge(warehouse, feed_df)
    assert len(first_run_rows) == 2
    assert_same_rows(collect_rows(warehouse.fact), first_run_rows)


def test_upsert_into_empty_table(spark, tmp_path):
    warehouse = builders.warehouse(spark, tmp_path)
    with warehouse.change() as txn:
        txn.truncate(FACT.name)
    merged_df = insert.upsert_declarations(
        warehouse, builders.make_df(spark, DECLARATION_FEED, [{}])
    )
    assert collect_sorted_values(merged_df, "declaration_id", "action") == [
        (1, "INSERTED")
    ]


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_insert_with_two_unique_keys_matches_sequential_insert(spark, request, folder):
    folder = request.getfixturevalue(folder)
    existing_rows = pq.read_table(f"{folder}/dim_importer.parquet").to_pylist()
    messages = {
        row["feed_id"]: row
        for row in pq.read_table(f"{folder}/importer_feed.parquet").to_pylist()
    }
    required_cols = [
        "importer_key",
        "importer_id",
        "importer_name",
        "country_code",
        "country_name",
        "is_active",
    ]
    used_keys = {row[key] for row in existing_rows for key in required_cols[:2]}
    expected = []
    for message in sorted(
        messages.values(), key=lambda row: (row["received_at"], row["feed_id"])
    ):
        keys = {key: message[key] for key in required_cols[:2]}
        if any(message[column] is None for column in required_cols):
            outcome = "INVALID"
        elif used_keys.isdisjoint(keys.values()):
            outcome = "INSERTED"
            used_keys.update(keys.values())
        else:
            outcome = "SKIPPED"
        expected.append({"feed_id": message["feed_id"], **keys, "outcome": outcome})
    assert_same_rows(
        collect_rows(queries.insert_importers_two_keys(spark, folder)), expected
    )


def test_importer_insert_preserves_explicit_keys_and_is_idempotent(spark, warehouse):
    key_pairs = [(11, "a"), (12, "a"), (12, "b"), (1, "c")]
    feed_df = builders.make_df(
        spark,
        IMPORTER_FEED,
        [{"importer_key": key, "importer_id": code} for key, code in key_pairs],
    )
    for _ in range(2):
        insert.insert_keyed_importers(warehouse, feed_df)
        assert collect_sorted_values(
            warehouse.importers, "importer_key", "importer_id"
        ) == [(1, "N1"), (11, "a"), (12, "b")]


def test_seeding_assigns_defaults_and_surrogate_keys_and_is_idempotent(warehouse):
    posts = [
        {"post_code": code, "post_name": name, "country_code": "X"}
        for code, name in ["Bb", "Aa", "Bc"]
    ]
    for _ in range(2):
        seeds.seed_rows(warehouse, POSTS, posts, NOW)
        seeded_df = warehouse.posts.filter("customs_post_key > 1")
        assert collect_sorted_values(seeded_df, *POSTS.columns) == [
            (2, "B", "b", None, "BORDER", "X ", True, datetime(2027, 1, 1)),
            (3, "A", "a", None, "BORDER", "X ", True, datetime(2027, 1, 1)),
        ]


def test_invalid_seed_row_rejects_whole_batch(warehouse):
    posts = [
        {"post_code": "A", "post_name": "a", "country_code": code}
        for code in ("XA", "far")
    ]
    with pytest.raises(LoadRejected, match="country_code:length"):
        seeds.seed_rows(warehouse, POSTS, posts)
    assert warehouse.posts.count() == 1


def test_seed_calendar_is_idempotent(warehouse):
    inserted_counts = [
        seeds.seed_calendar(warehouse, date(2023, 12, 30), date(2024, 1, 2)).count()
        for _ in range(2)
    ]
    assert inserted_counts == [2, 0]


def test_init_warehouse_reports_row_and_null_counts_per_column(spark, awkward_dir):
    columns = [
        "table_name",
        "column_name",
        "column_position",
        "row_count",
        "null_count",
    ]
    tables = {
        name: pq.read_table(f"{awkward_dir}/{name}.parquet") for name in STAR_TABLES
    }
    expected = [
        dict(
            zip(
                columns,
                (name, column, position, table.num_rows, table[column].null_count),
            )
        )
        for name, table in tables.items()
        for position, column in enumerate(table.column_names, start=1)
    ]
    assert_same_rows(collect_rows(queries.init_warehouse(spark, awkward_dir)), expected)


def test_surrogate_key_sequence_continues_after_explicit_keys_and_truncation(
    spark, warehouse
):
    def load_importer(importer_id: str) -> list[int]:
        lines_df = csv_lines(
            spark,
            IMPORTERS,
            {"a.csv": [IMPORTER_CSV_LINES[0], f"{importer_id},Firm,NA,Nowhere"]},
        )
        return collect_sorted_values(
            load_lines(warehouse, lines_df, [IMPORTERS]).inserted[IMPORTERS.name],
            "importer_key",
        )

    assert load_importer("A") == [2]
    explicit_key_df = builders.make_df(
        spark, IMPORTER_FEED, [{"importer_key": 2**40, "importer_id": "B"}]
    )
    insert.insert_keyed_importers(warehouse, explicit_key_df)
    assert load_importer("C") == [2**40 + 1]
    with warehouse.change() as txn:
        txn.truncate(IMPORTERS.name)
    assert load_importer("D") == [2**40 + 2]


def test_compaction_merges_small_files_and_skips_large_files(spark, tmp_path):
    warehouse = builders.warehouse(spark, tmp_path, [{}] * 5000)
    (large_file,) = warehouse.fact.inputFiles()
    for number in "ABC":
        insert.insert_new_declarations(
            warehouse,
            builders.make_df(spark, DECLARATION_FEED, [{"declaration_no": number}]),
        )
    rows_before = collect_rows(warehouse.fact)
    layout.compact_table(warehouse, FACT.name, small_bytes=20_000)
    files = warehouse.fact.inputFiles()
    assert len(files) == 2 and large_file in files
    assert_same_rows(collect_rows(warehouse.fact), rows_before)
