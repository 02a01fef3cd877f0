import csv
import io
import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

from portledger import Warehouse
from portledger.files import Folder
from portledger.plans.staging import staged
from portledger.schema import FACT, IMPORTERS, STAR_TABLES
from portledger.scratch import create_scratch_folder, scratch_scope, shared_root
from portledger.session import session_settings
from portledger.sources.csv_export import read_csv, read_numbered_csv, write_csv
from portledger.sources.drop_folder import read_drop_folder
from portledger.sources.manifest import ConflictingChange
from tests import builders
from tests.comparison import collect_sorted_values

EDGE_CASE_STRINGS = [
    '"',
    'a "b"',
    "a,b",
    "x\ny",
    "x\r\ny",
    "\n",
    " pad ",
    "\\",
    '\\"',
    "#",
    "NA",
    "007",
    "ж😀",
    '",\n"',
]


def build_declarations_df(spark, *ids):
    return builders.make_df(
        spark, FACT, [{"declaration_id": declaration_id} for declaration_id in ids]
    ).coalesce(1)


def test_declared_schemas_match_parquet_schemas(spark, data_dir):
    for name, table in STAR_TABLES.items():
        actual_dtypes = spark.read.parquet(f"{data_dir}/{name}.parquet").dtypes
        assert actual_dtypes == [(field.name, field.type) for field in table.fields]


def test_create_tables_creates_empty_tables_and_is_idempotent(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.create_tables()
    assert (
        warehouse.importers.columns == IMPORTERS.columns
        and warehouse.importers.isEmpty()
    )
    with warehouse.change() as txn:
        txn.append(FACT.name, build_declarations_df(spark, 1))
    warehouse.create_tables()
    reopened = Warehouse(spark, tmp_path)
    assert (reopened.version, reopened.fact.count()) == (2, 1)


def test_failed_transaction_leaves_all_tables_unchanged(spark, tmp_path):
    warehouse = builders.warehouse(spark, tmp_path, [{}])
    with pytest.raises(RuntimeError), warehouse.change() as txn:
        txn.replace(FACT.name, build_declarations_df(spark, 5, 6))
        txn.truncate(IMPORTERS.name)
        raise RuntimeError("stopped")
    assert (
        collect_sorted_values(warehouse.fact, "declaration_id"),
        warehouse.importers.count(),
    ) == ([1], 1)


def test_stale_transaction_raises_commit_conflict(spark, tmp_path):
    warehouse = builders.warehouse(spark, tmp_path)
    with pytest.raises(ConflictingChange), warehouse.change() as stale_txn:
        stale_txn.mark("job", 1)
        with Warehouse(spark, warehouse.folder.path).change() as concurrent_txn:
            concurrent_txn.mark("job", 2)
    assert warehouse.mark("job") == 2


def test_only_first_writer_can_claim_version(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    assert [
        folder.claim("versions/1", "note", text) for text in ("first", "second")
    ] == [True, False]
    assert folder.read_text("versions/1/note") == "first"


def test_concurrent_transactions_on_different_tables_both_commit(spark, tmp_path):
    warehouse = builders.warehouse(spark, tmp_path, [{}])
    with warehouse.change() as txn:
        with Warehouse(spark, warehouse.folder.path).change() as concurrent_txn:
            concurrent_txn.append(FACT.name, build_declarations_df(spark, 2))
        txn.replace("ids", txn.warehouse.fact.select("declaration_id"))
    assert collect_sorted_values(warehouse.fact, "declaration_id") == [1, 2]
    assert collect_sorted_values(warehouse.read("ids"), "declaration_id") == [1]


def test_published_view_reflects_fact_table_updates(spark, tmp_path):
    warehouse = builders.warehouse(spark, tmp_path, [{}])
    warehouse.publish_view("followed", staged)
    with warehouse.change() as txn:
        txn.append(FACT.name, build_declarations_df(spark, 2))
    assert collect_sorted_values(
        spark.sql("SELECT * FROM followed"), "declaration_id"
    ) == [1, 2]


def test_upsert_rewrites_only_folders_with_matching_keys(spark, tmp_path):
    warehouse = builders.warehouse(spark, tmp_path / "with space + 100%", [{}])
    with warehouse.change() as txn:
        txn.append(FACT.name, build_declarations_df(spark, 2, 3))
    files_before = set(warehouse.fact.inputFiles())
    with warehouse.change() as txn:
        txn.upsert(FACT.name, build_declarations_df(spark, 3, 4), ["declaration_id"])
    assert collect_sorted_values(warehouse.fact, "declaration_id") == [1, 2, 3, 4]
    assert len(files_before & set(warehouse.fact.inputFiles())) == 1
    assert len(warehouse.unused_folders()) == 1


def test_scratch_folder_is_created_under_shared_root_and_deleted_on_scope_exit(spark):
    with scratch_scope():
        folder = Path(urlparse(create_scratch_folder(spark)).path)
        assert folder.is_dir() and folder.parent == Path(
            urlparse(shared_root(spark)).path
        )
    assert not folder.exists() and folder.parent.exists()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_are_preserved_across_input_splits(spark, tmp_path, line_end):
    rng, records = random.Random(0), []
    for i in range(400):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(
            [i, rng.choice(EDGE_CASE_STRINGS), rng.choice(EDGE_CASE_STRINGS)]
        )
        records.append(buffer.getvalue().removesuffix("\r\n"))
    (tmp_path / "dim_route").mkdir()
    (tmp_path / "dim_route" / "a b+c.csv").write_bytes(line_end.join(records).encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines = read_drop_folder(spark, tmp_path).orderBy("line_no").collect()
    assert [line.line_text for line in lines] == records
    assert {(line.target_table, line.file_name) for line in lines} == {
        ("dim_route", "a b+c.csv")
    }


def test_unbalanced_quotes_do_not_affect_other_lines(spark, tmp_path):
    # The malformed quoting is synthetic test data.
    (tmp_path / "a.csv").write_text('h\n12" pipe\n"two\nlines"\n\n"cut')
    (tmp_path / "b.csv").write_text('h\nend"')
    assert collect_sorted_values(
        read_drop_folder(spark, tmp_path, "dim_route"),
        "file_name",
        "line_no",
        "line_text",
    ) == [
        ("a.csv", 1, "h"),
        ("a.csv", 2, '12" pipe'),
        ("a.csv", 3, '"two\nlines"'),
        ("a.csv", 5, ""),
        ("a.csv", 6, '"cut'),
        ("b.csv", 1, "h"),
        ("b.csv", 2, 'end"'),
    ]


def test_rejects_duplicate_file_names_for_same_table(spark, tmp_path):
    for day in ("monday", "tuesday"):
        (tmp_path / day).mkdir()
        (tmp_path / day / "a.csv").write_text("h\n1")
    with pytest.raises(ValueError, match="same name"):
        read_drop_folder(spark, tmp_path, "dim_route")


def test_export_preserves_text_and_row_order_across_part_files(
    spark, tmp_path, as_if_large
):
    texts = EDGE_CASE_STRINGS * 10
    df = builders.make_df_from_columns(spark, text=texts, place=range(len(texts)))
    write_csv(df.orderBy("place"), str(tmp_path / "new" / "report.csv"))
    round_trip_df = read_numbered_csv(
        spark, str(tmp_path / "new" / "report.csv"), df.schema
    )
    assert len(round_trip_df.inputFiles()) > 1
    assert collect_sorted_values(round_trip_df, "report_row", "text") == list(
        enumerate(texts, start=1)
    )


def test_single_column_export_preserves_null_rows(spark, tmp_path):
    df = builders.make_df_from_columns(spark, text=["a", None, ""])
    write_csv(df, str(tmp_path / "report.csv"))
    assert collect_sorted_values(
        read_csv(spark, str(tmp_path / "report.csv"), df.schema), "text"
    ) == [None, None, "a"]


def test_brackets_in_path_are_not_treated_as_glob(spark, tmp_path):
    df = builders.make_df_from_columns(spark, text=["a"])
    path = str(tmp_path / "report [final].csv")
    write_csv(df, path)
    assert collect_sorted_values(read_csv(spark, path, df.schema), "text") == ["a"]
