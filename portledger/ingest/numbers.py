"""Find which declaration numbers in a batch already exist, without shuffling the existing data.

For a small batch, the numbers are broadcast against a scan of the fact table's `declaration_no` column. A large batch
uses a narrow index bucketed by `declaration_no`, so each stored number is shuffled only once, when it is indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from portledger.operators.joins import prefilter
from portledger.operators.sizes import fits_broadcast
from portledger.schema import FACT
from portledger.session import SHUFFLE_PARTITIONS
from portledger.sources.manifest import Layout
from portledger.sources.warehouse import Transaction

DECLARATION_NO_INDEX = "declaration_numbers"


def find_existing_declarations(change: Transaction, batch: DataFrame) -> DataFrame:
    """Return each existing `declaration_no` in `batch` with its lowest `declaration_id`, and possibly higher ids too."""
    batch_numbers = batch.select("declaration_no")
    if fits_broadcast(batch_numbers):
        return prefilter(
            change.result.fact.select("declaration_no", "declaration_id"), batch_numbers
        )
    _update_index(change)
    return change.result.files(DECLARATION_NO_INDEX).matching(batch_numbers)


@contextmanager
def keeping_numbers(change: Transaction, table: str) -> Iterator[None]:
    """Keep the index valid across a rewrite of `table`. The rewrite must not change any declaration number or id."""
    is_indexed = table == FACT.name and change.result.has(DECLARATION_NO_INDEX)
    if is_indexed:
        _update_index(change)
    yield
    if is_indexed:
        change.mark(DECLARATION_NO_INDEX, change.result.position(FACT.name))


def _update_index(change: Transaction) -> None:
    tables = change.result
    if tables.mark(DECLARATION_NO_INDEX) == tables.position(FACT.name):
        return
    appended = tables.appended_since(FACT.name, tables.mark(DECLARATION_NO_INDEX))
    index_rows = (
        (tables.fact if appended is None else appended)
        .groupBy("declaration_no")
        .min("declaration_id")
    )
    index_rows = index_rows.toDF("declaration_no", "declaration_id")
    layout = Layout(
        bucket_key="declaration_no", buckets=SHUFFLE_PARTITIONS.get(tables.spark)
    )
    change.create(DECLARATION_NO_INDEX, index_rows.schema, layout=layout)
    (change.replace if appended is None else change.append)(
        DECLARATION_NO_INDEX, index_rows
    )
    change.mark(DECLARATION_NO_INDEX, tables.position(FACT.name))
