"""Helpers for streaming queries that write to the warehouse and resume from their checkpoints."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from portledger.files import literal
from portledger.schema import DECLARATION_FEED, Table
from portledger.scratch import scratch_scope
from portledger.session import session_settings
from portledger.sources.warehouse import Transaction, Warehouse

Sink = Callable[[DataFrame, int], None]

BYTES_PER_BATCH = 16 * 1024**3

# Duplicates can arrive at any time, so deduplication state never expires. RocksDB keeps it on disk, not on the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and state settings for a streaming query.

    With a trigger `interval`, such as "1 minute", the query runs until stopped. Without one, it processes the
    available data and terminates.
    `state_partitions` is fixed when the query first starts and defaults to the session's shuffle partitions.
    """

    interval: str | None = None
    state_partitions: int | None = None


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    table: Table = DECLARATION_FEED,
    bytes_per_batch: int | None = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files at or below `path`, oldest first, using the schema of `table`.

    A backlog is processed in micro-batches of about `bytes_per_batch`; None reads all available files in one batch.
    """
    reader = spark.readStream.schema(table.ddl).option("recursiveFileLookup", True)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # Spark requires a plain path to be a directory, whereas a glob pattern can also match a single file.
    parent, separator, name = literal(path).rstrip("/").rpartition("/")
    return reader.parquet(
        f"{parent}{separator}{{{name}}}" if name.endswith(".parquet") else literal(path)
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate a stream by `feed_id`, keeping the first delivery no matter how late duplicates arrive.

    Streaming deduplication shuffles every row, so a heavily duplicated message would overload a single task.
    To limit this skew, each task first deduplicates within each Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["feed_id"].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return messages.mapInArrow(
        deduplicate_batches, messages.schema.toNullable()
    ).dropDuplicates(["feed_id"])


def start_stream(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    sink: Sink,
    options: StreamOptions,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `sink`, checkpointing under `name` in the warehouse directory.

    Spark may replay the last batch after a restart, so the sink must be idempotent or wrapped with `idempotent_sink`.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            sink(batch, batch_id)

    writer = (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", warehouse.folder.child(f"streams/{name}"))
        .trigger(
            **(
                {"processingTime": options.interval}
                if options.interval
                else {"availableNow": True}
            )
        )
        .foreachBatch(process_batch)
    )
    shuffle_conf = (
        {"spark.sql.shuffle.partitions": str(options.state_partitions)}
        if options.state_partitions
        else {}
    )
    # The query copies the session config at start, so the overrides only need to be set temporarily.
    with _start_lock, session_settings(
        df.sparkSession, _ROCKSDB_STATE_CONFIG | shuffle_conf
    ):
        return writer.start()


def idempotent_sink(
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[Transaction, DataFrame], object],
) -> Sink:
    """Return a sink that commits the batch ID atomically with its writes, so a batch is never applied twice."""
    last_batch_key = f"{name}_last_batch"

    def sink(batch: DataFrame, batch_id: int) -> None:
        if warehouse.mark(last_batch_key) == batch_id:
            # Spark's state store only advances if the batch is computed, so force it with a no-op write.
            batch.write.format("noop").mode("append").save()
            return
        with warehouse.change() as txn:
            write_batch(txn, batch)
            txn.mark(last_batch_key, batch_id)

    return sink
