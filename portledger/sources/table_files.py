"""Read and write the Parquet folders of a warehouse table.

Every write goes to `<table>/write_id=<id>`, with one subfolder per partition if the table is partitioned. Spark
reads both levels as partition columns, so filters on them benefit from partition pruning.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr
from pyspark.sql.types import StructType

from portledger.files import Folder, literal
from portledger.operators.joins import prefilter
from portledger.operators.sizes import fits_broadcast
from portledger.sources.manifest import StoredTable

# The column that `TableFiles.located` adds to identify each row's source folder.
FOLDER_COLUMN = "_folder"

_WRITE_ID_COLUMN = "write_id"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableFiles:
    spark: SparkSession
    root: str
    table: StoredTable

    def rows(
        self, paths: Sequence[str] | None = None, extra_columns_ddl: str = ""
    ) -> DataFrame:
        """Read `paths`, or the whole table by default. `extra_columns_ddl` declares additional columns in the files."""
        paths = self.table.paths if paths is None else paths
        schema = ", ".join(filter(None, [self.table.schema, extra_columns_ddl]))
        if paths:
            return self.spark.read.schema(schema).parquet(*map(literal, paths))
        null_exprs = [
            f"cast(NULL AS {c.dataType.simpleString()}) AS `{c.name}`"
            for c in StructType.fromDDL(schema)
        ]
        return self.spark.range(1).selectExpr(null_exprs).limit(0)

    def located(self) -> DataFrame:
        """Read all rows with their partition column and `FOLDER_COLUMN`.

        External files, such as those of a snapshot, count as a single folder with a null partition value.
        """
        partition_cols = (
            [self.table.layout.partition] if self.table.layout.partition else []
        )
        external_df = self.rows(
            [path for path in self.table.paths if not self.folder_of(path)]
        )
        external_df = external_df.selectExpr(
            "*",
            *(f"int(NULL) AS {name}" for name in partition_cols),
            f"'' AS {FOLDER_COLUMN}",
        )
        if not (
            managed_paths := [
                literal(path) for path in self.table.paths if self.folder_of(path)
            ]
        ):
            return external_df
        schema = ", ".join(
            [
                self.table.schema,
                f"{_WRITE_ID_COLUMN} string",
                *(f"{name} int" for name in partition_cols),
            ]
        )
        managed_df = (
            self.spark.read.schema(schema)
            .option("basePath", self.root)
            .parquet(*managed_paths)
        )
        return external_df.unionByName(
            managed_df.withColumn(
                FOLDER_COLUMN, concat_ws("/", _WRITE_ID_COLUMN, *partition_cols)
            ).drop(_WRITE_ID_COLUMN)
        )

    def folder_of(self, path: str) -> str:
        """Return the `FOLDER_COLUMN` value for the rows stored at one of the table's paths."""
        partition_values = (
            re.findall(r"=([^/]+)", path[len(self.root) :])
            if path.startswith(f"{self.root}/{_WRITE_ID_COLUMN}=")
            else []
        )
        return "/".join(value for value in partition_values if value != _NULL_PARTITION)

    def paths_of(self, located_df: DataFrame) -> list[str]:
        """Return the paths that contain the given rows, which must come from `located`."""
        folders = {
            folder
            for (folder,) in located_df.select(FOLDER_COLUMN).distinct().collect()
        }
        return [path for path in self.table.paths if self.folder_of(path) in folders]

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Semi-join a bucketed table with `keys_df` on the bucket key, without shuffling the stored rows."""
        bucket_key = self.table.layout.bucket_key
        num_buckets = self.table.layout.buckets
        keys_df = keys_df.select(bucket_key)
        if fits_broadcast(keys_df) or not self.table.paths:
            return prefilter(self.rows(), keys_df)
        folders = ",".join(path.rpartition("/")[2] for path in self.table.paths)
        location = re.sub(r"[\\']", r"\\\g<0>", f"{literal(self.root)}/{{{folders}}}")
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({self.table.schema}) USING parquet"
                f" CLUSTERED BY ({bucket_key}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
            )
            bucketed_df = self.spark.table(table_name)
        return bucketed_df.join(
            keys_df.distinct()
            .repartition(num_buckets, bucket_key)
            .hint("shuffle_hash"),
            bucket_key,
            "left_semi",
        )

    def write(
        self, df: DataFrame, rearrange: bool = False
    ) -> tuple[list[str], DataFrame]:
        """Write `df` in the table's layout and return the new paths and the rows read back from them.

        If `rearrange` is set, repartition first to produce evenly sized files.
        """
        layout = self.table.layout
        path = f"{self.root}/{_WRITE_ID_COLUMN}={uuid.uuid4().hex}"
        output_df = df
        sort_cols = [*filter(None, [layout.partition]), *layout.order]
        if layout.partition and layout.partition not in df.columns:
            output_df = df.withColumn(layout.partition, expr(layout.partition_value))
        if rearrange:
            output_df = (
                output_df.repartitionByRange(*sort_cols)
                if layout.order
                else output_df.hint("rebalance")
            )
        if layout.bucket_key:
            bucket_spec = layout.buckets, layout.bucket_key
            writer = output_df.repartition(*bucket_spec).write.bucketBy(*bucket_spec)
            with self._catalog_entry() as table_name:
                writer.option("__globPaths__", False).saveAsTable(
                    table_name, "parquet", path=path
                )
        else:
            (
                output_df.sortWithinPartitions(*sort_cols) if sort_cols else output_df
            ).write.parquet(path, partitionBy=layout.partition)
        paths = Folder(self.spark, path).find("*=*") if layout.partition else [path]
        written_df = self.spark.read.schema(output_df.schema).parquet(literal(path))
        return paths, written_df.drop(*(set(output_df.columns) - set(df.columns)))

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a unique name for an external table, and drop the table on exit without deleting its files.

        Spark only supports bucketing through catalog tables.
        """
        table_name = f"portledger_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
