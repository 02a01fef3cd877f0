"""Rebuild the materialized marts and summaries.

Each rebuild is a single warehouse transaction: readers see the old tables until all the new ones are
complete, and continue to see them if the rebuild fails.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import DataFrame

from portledger.operators.joins import union_all
from portledger.plans.marts import MARTS
from portledger.plans.staging import STAGING_VIEW, staged
from portledger.plans.summaries import SUMMARIES
from portledger.session import run_concurrently
from portledger.sources.star import Star
from portledger.sources.warehouse import Transaction, Warehouse

MODELS = {STAGING_VIEW: staged, **MARTS}
DERIVED_TABLES = MODELS | {name: summary.build for name, summary in SUMMARIES.items()}

# Candidate column names for the declaration count and declared value, which vary by table.
_COUNT_COLUMNS = (
    "total_declarations",
    "declaration_count",
    "avg_declarations",
    "declarations",
)
_VALUE_COLUMNS = ("declared_value", "total_declared_value", "total_value", "avg_value")


class GrainViolation(Exception):
    """Raised when a summary is not unique on its grain, which happens when a dimension has duplicate keys."""


class PublishedStar(Star):
    """A star schema that also exposes models and summaries by name, computing any that are not materialized."""

    def __init__(self, star: Star):
        def read_or_compute(name: str) -> DataFrame:
            return (
                DERIVED_TABLES[name](star)
                if name in DERIVED_TABLES and not star.has(name)
                else star.read(name)
            )

        self._read = cache(read_or_compute)

    def read(self, name: str) -> DataFrame:
        return self._read(name)


def store_mart(change: Transaction, name: str, source: Star) -> None:
    change.replace(name, MARTS[name](source))


def store_summary(change: Transaction, name: str, source: Star) -> None:
    summary = SUMMARIES[name]
    written_df = change.replace(name, summary.build(source))
    if (
        duplicate_key := written_df.groupBy(*summary.grain)
        .count()
        .filter("count > 1")
        .first()
    ):
        raise GrainViolation(
            f"{name} is not unique on its grain: {duplicate_key.asDict()}"
        )


def build_marts(warehouse: Warehouse) -> None:
    """Publish the staging view and fully rebuild the three marts."""
    warehouse.publish_view(STAGING_VIEW, staged)
    with warehouse.change() as transaction:
        run_concurrently(
            warehouse.spark,
            lambda name: store_mart(transaction, name, transaction.warehouse),
            MARTS,
        )


def refresh_summaries(warehouse: Warehouse, names: Iterable[str] = SUMMARIES) -> None:
    """Fully refresh the materialized summaries. They do not reflect new declarations until refreshed."""
    with warehouse.change() as transaction:
        run_concurrently(
            warehouse.spark,
            lambda name: store_summary(transaction, name, transaction.warehouse),
            names,
        )


def control_totals(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count`, `declarations` and `total_value` control totals for each output."""

    def compute_totals(name: str, df: DataFrame) -> DataFrame:
        count_sql = next(
            (column for column in _COUNT_COLUMNS if column in df.columns), "1L"
        )
        value_sql = next(
            (column for column in _VALUE_COLUMNS if column in df.columns), "NULL"
        )
        return df.selectExpr(
            f"'{name}' AS name",
            "count(*) AS row_count",
            f"bigint(coalesce(sum({count_sql}), 0)) AS declarations",
            f"cast(sum({value_sql}) AS decimal(25,2)) AS total_value",
        )

    return union_all(compute_totals(name, df) for name, df in outputs.items())
