"""A folder of Parquet tables with atomic multi-table transactions.

Data files are never overwritten or deleted, so a job that fails midway leaves the tables unchanged, and a job
can replace a table while reading it. Jobs that write to different tables can run concurrently.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from portledger.files import Folder
from portledger.functions.dates import between_dates
from portledger.operators.joins import lookup
from portledger.operators.numbering import get_max_key
from portledger.schema import FACT, STAR_TABLES, Table
from portledger.scratch import create_scratch_folder, scratch_scope
from portledger.sources.manifest import (
    Layout,
    Manifest,
    StoredTable,
    commit,
    get_latest_manifest,
)
from portledger.sources.star import Snapshot, Star
from portledger.sources.table_files import FOLDER_COLUMN, TableFiles

# Partitioned by year. declaration_id is the last sort key so that even a skewed importer-day can be split across files.
FACT_LAYOUT = Layout(
    partition="date_year",
    partition_value="if(date_key BETWEEN 19000000 AND 21999999, int(date_key div 10000), NULL)",
    order=["date_key", "importer_key", "commodity_key", "declaration_id"],
)


class MissingTable(LookupError):
    """The table does not exist because the job that creates it has not run yet."""


class Warehouse(Star):
    """The star schema and its derived tables, stored under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._manifest = Manifest()
        self._is_frozen = False
        self._views: dict[str, Callable[[Star], DataFrame]] = {}

    @classmethod
    def from_snapshot(cls, snapshot: Snapshot, root: str | None = None) -> Warehouse:
        """Create a writable shallow clone of a snapshot, in scratch space unless `root` is given.

        The clone references the snapshot's files and never modifies them, so no data is copied.
        Tables that already exist at `root` are left unchanged, and those missing from the snapshot start empty.
        """
        warehouse = cls(snapshot.spark, root or create_scratch_folder(snapshot.spark))
        source = Folder(snapshot.spark, snapshot.folder)
        if not source.has("."):
            raise FileNotFoundError(source.path)
        with warehouse.change() as txn:
            for name, table in STAR_TABLES.items():
                file_name = f"{name}.parquet"
                txn.create(
                    name,
                    table.ddl,
                    [source.child(file_name)] if source.has(file_name) else [],
                )
        return warehouse

    def create_tables(self) -> None:
        """Create any missing star schema tables as empty tables with their declared schema."""
        with self.change() as txn:
            for name, table in STAR_TABLES.items():
                txn.create(name, table.ddl)

    def frozen(self) -> Warehouse:
        """Return a view pinned to the current version, for consistent multi-table reads during concurrent writes."""
        return self._as_of(self._current())

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction whose writes are committed atomically when the block exits without an error.

        Scratch data created inside the block is deleted on exit, so only use data written to a table afterwards.
        """
        base = self._current()
        draft = copy.deepcopy(base)
        with scratch_scope():
            yield Transaction(self._as_of(base), self._as_of(draft), draft)
        if draft != base:
            self._manifest = commit(self.folder, base, draft)
            for name in self._views:
                self.read(name).createOrReplaceTempView(name)

    def publish_view(self, name: str, definition: Callable[[Star], DataFrame]) -> None:
        """Register a view for `read` and Spark SQL. It is refreshed after each commit made through this instance."""
        self._views[name] = definition
        self.read(name).createOrReplaceTempView(name)

    @property
    def version(self) -> int:
        return self._current().version

    def has(self, name: str) -> bool:
        return name in self._current().tables

    def mark(self, name: str) -> int | None:
        """Return a job's last committed offset, or None if it has none."""
        return self._current().marks.get(name)

    def files(self, name: str) -> TableFiles:
        table = self._current().tables.get(name)
        if table is None:
            raise MissingTable(
                f"the warehouse at {self.folder.path} has no table {name!r} yet"
            )
        return TableFiles(self.spark, self.folder.child(f"tables/{name}"), table)

    def read(self, name: str) -> DataFrame:
        return (
            self._views[name](self) if name in self._views else self.files(name).rows()
        )

    def fact_between(self, start_date: date, end_date: date | None = None) -> DataFrame:
        """Return the declarations in the date range, scanning only the matching year partitions and the null one."""
        year = col(FACT_LAYOUT.partition)
        partition_filter = year.isNull() | year.between(
            start_date.year, (end_date or date.max).year
        )
        pruned_df = self.files(FACT.name).located().filter(partition_filter)
        return pruned_df.filter(between_dates(start_date, end_date)).selectExpr(
            *FACT.columns
        )

    def position(self, name: str) -> int:
        """Return the table's current offset, to pass to `appended_since` for a later incremental read."""
        return self.files(name).table.position

    def appended_since(
        self, name: str, position: int | None, extra_columns_ddl: str = ""
    ) -> DataFrame | None:
        """Return the rows appended after `position`, or None if it is None or the table was rewritten since.

        `extra_columns_ddl` declares additional columns that were written with the appended rows.
        """
        files = self.files(name)
        paths = files.table.paths_since(position)
        return None if paths is None else files.rows(paths, extra_columns_ddl)

    def unused_folders(self) -> list[str]:
        """List the data folders that no current table references, for a retention job to expire."""
        referenced_paths = {
            path for table in self._current().tables.values() for path in table.paths
        }
        referenced_parents = {path.rpartition("/")[0] for path in referenced_paths}
        partition_paths = [
            path
            for path in self.folder.find("tables/*/*/*=*")
            if path.rpartition("/")[0] in referenced_parents
        ]
        return sorted(
            set(self.folder.find("tables/*/*") + partition_paths)
            - referenced_paths
            - referenced_parents
        )

    def _as_of(self, manifest: Manifest) -> Warehouse:
        view = copy.copy(self)
        view._manifest, view._is_frozen = manifest, True
        return view

    def _current(self) -> Manifest:
        if self._is_frozen:
            return self._manifest
        self._manifest = latest = get_latest_manifest(self.folder, self._manifest)
        return latest


class Transaction:
    """A set of uncommitted writes. Different tables may be written from different threads.

    `warehouse` shows the tables as of the start of the transaction, and `result` includes its pending writes. Writes
    return the rows as read back from storage. Columns outside a table's schema, such as a row's source, are kept in
    the written files but are not part of the table.
    """

    def __init__(self, warehouse: Warehouse, result: Warehouse, draft: Manifest):
        self.warehouse, self.result = warehouse, result
        self._tables = draft.tables
        self._marks = draft.marks

    def create(
        self,
        name: str,
        schema: StructType | str,
        paths: Sequence[str] = (),
        layout: Layout = Layout(),
    ) -> None:
        """Create a table if it does not exist, either empty or backed by existing Parquet files."""
        if name not in self._tables:
            layout = FACT_LAYOUT if name == FACT.name else layout
            self._tables[name] = StoredTable(
                _schema_to_ddl(name, schema), list(paths), layout
            )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        self.create(name, df.schema)
        paths, written_df = self.result.files(name).write(df)
        self._tables[name].paths += paths
        return written_df

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df`."""
        self.create(name, df.schema)
        paths, written_df = self.result.files(name).write(df)
        self._tables[name].schema = _schema_to_ddl(name, df.schema)
        self._tables[name].rewrite(paths)
        return written_df

    def replace_folders(
        self, name: str, paths: Sequence[str], df: DataFrame, rearrange: bool = False
    ) -> DataFrame:
        """Replace the table's folders at `paths` with `df`, which must not introduce new surrogate keys."""
        table = self._tables[name]
        replaced_paths = set(paths)
        new_paths, written_df = self.result.files(name).write(df, rearrange)
        is_last_key_current = table.last_key_at == table.position
        table.rewrite(
            [path for path in table.paths if path not in replaced_paths] + new_paths
        )
        if is_last_key_current:
            table.last_key_at = table.position
        return written_df

    def upsert(self, name: str, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Upsert `df` on `key_cols`, rewriting only the folders that contain matching keys."""
        files = self.result.files(name)
        keys_df = df.select(*key_cols)
        if matched_paths := files.paths_of(
            lookup(
                files.located().select(*key_cols, FOLDER_COLUMN),
                keys_df,
                key_cols,
                "left_semi",
            )
        ):
            self.replace_folders(
                name,
                matched_paths,
                lookup(files.rows(matched_paths), keys_df, key_cols, "left_anti"),
            )
        self.append(name, df)

    def truncate(self, name: str) -> None:
        """Remove all rows from a table. Its surrogate keys are not reused."""
        if name in STAR_TABLES and STAR_TABLES[name].surrogate_key:
            self.last_key(STAR_TABLES[name])
        self._tables[name].rewrite([])

    def last_key(self, table: Table) -> int:
        """Return the surrogate key high-water mark. Only rows written since the last call are scanned."""
        stored_table = self._tables[table.name]
        if unscanned_paths := stored_table.paths_since(
            max(stored_table.last_key_at, stored_table.rewritten_at)
        ):
            max_key = get_max_key(
                self.result.files(table.name).rows(unscanned_paths), table.surrogate_key
            )
            stored_table.last_key, stored_table.last_key_at = (
                max(stored_table.last_key, max_key),
                stored_table.position,
            )
        return stored_table.last_key

    def mark(self, name: str, position: int) -> None:
        """Record a job's offset so that it is committed atomically with the job's output."""
        self._marks[name] = position


def _schema_to_ddl(name: str, schema: StructType | str) -> str:
    if name in STAR_TABLES:
        return STAR_TABLES[name].ddl
    return schema if isinstance(schema, str) else schema.toNullable().toDDL()
