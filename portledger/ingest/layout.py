"""Table layout maintenance: fact table clustering for date range and drill-down queries, and small file compaction.

Neither job modifies row values. After a table is rewritten, its next incremental refresh is a full refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from portledger.files import Folder
from portledger.ingest.numbers import keeping_numbers
from portledger.operators.joins import star_join
from portledger.schema import FACT
from portledger.sources.warehouse import FACT_LAYOUT, Warehouse


def cluster_fact_by_date(warehouse: Warehouse) -> DataFrame:
    """Rewrite the fact table partitioned by year, in evenly sized files sorted by date, importer and commodity.

    Regular writes also partition by year but only sort their own files. This sorts across all files, so date filters
    can also skip most files within a year. Rows with no date dimension match get a null year. Returns the written rows.
    """
    with warehouse.change() as txn, keeping_numbers(txn, FACT.name):
        years_df = txn.warehouse.dates.select(
            "date_key", col("year").cast("int").alias(FACT_LAYOUT.partition)
        )
        files = txn.warehouse.files(FACT.name)
        fact_with_year_df = star_join(files.rows(), optional=[years_df])
        return txn.replace_folders(
            FACT.name, files.table.paths, fact_with_year_df, rearrange=True
        )


def compact_table(
    warehouse: Warehouse, table_name: str, small_bytes: int = 32 * 1024 * 1024
) -> None:
    """Compact the folders of small files left by frequent loads and streams. Other folders are not rewritten."""
    with warehouse.change() as txn, keeping_numbers(txn, table_name):
        files = txn.warehouse.files(table_name)
        usage_by_path = {
            path: Folder(warehouse.spark, path).usage() for path in files.table.paths
        }
        small_paths = [
            path
            for path, (file_count, size) in usage_by_path.items()
            if size <= file_count * small_bytes
        ]
        partitions = {files.folder_of(path).partition("/")[2] for path in small_paths}
        if sum(usage_by_path[path].files for path in small_paths) > len(partitions):
            txn.replace_folders(
                table_name, small_paths, files.rows(small_paths), rearrange=True
            )
