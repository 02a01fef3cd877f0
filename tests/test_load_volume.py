"""Tests that loads avoid materializing or shuffling full rows when the key columns are sufficient."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from portledger import Warehouse
from portledger.ingest import migration
from portledger.ingest.foreign_keys import (
    is_orphan_key,
    lacks_parent,
    join_parent_tables,
)
from portledger.operators.conflicts import resolve_insert_conflicts
from portledger.schema import IMPORTERS
from portledger.session import BROADCAST_BYTES, session_settings
from tests import builders
from tests.comparison import physical_plan, collect_sorted_values


@pytest.fixture
def stored_values(spark, monkeypatch) -> Counter:
    """Count the values written or checkpointed per column, for DataFrames that carry a payload column."""
    counts, df_class = Counter(), type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget

    def record_counts(df):
        if {"value", "line_text", "weight_kg"} & set(df.columns):
            counts.update(dict.fromkeys(df.columns, df.count()))
        return df

    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: checkpoint(record_counts(df))
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: write(record_counts(df)))
    )
    return counts


@pytest.fixture
def small_broadcasts(spark):
    """Lower the broadcast thresholds so that a few keys can be broadcast, but thousands cannot."""
    with session_settings(
        spark,
        {BROADCAST_BYTES.name: "5000", "spark.sql.autoBroadcastJoinThreshold": "5000"},
    ):
        yield


def test_migration_materializes_lines_and_records_once(spark, tmp_path, stored_values):
    source = builders.make_star(
        spark,
        [{}] * 199 + [{"declaration_no": "N1"}],
        dim_commodity=[{"description": "a\nb"}],
    )
    warehouse = Warehouse(spark, tmp_path / "new")
    warehouse.create_tables()
    outcomes_df = migration.load_dump(
        warehouse, tmp_path / "dump", migration.dump_tables(source, tmp_path / "dump")
    )
    assert collect_sorted_values(
        outcomes_df.filter("outcome != 'INSERTED'"), "row_key", "outcome"
    ) == [(200, "SKIPPED")]
    # Raw text is stored twice (lines, parsed records); weights three times (dump, parsed records, fact table).
    assert (
        stored_values["value"] + stored_values["line_text"] < 2.1 * outcomes_df.count()
    )
    assert stored_values["weight_kg"] < 3.1 * 200


def test_foreign_key_check_against_large_parent_does_not_shuffle_rows(
    spark, tmp_path, small_broadcasts, stored_values
):
    warehouse = builders.warehouse(spark, tmp_path, dim_importer=[{}] * 10_000)
    df = builders.make_df_from_columns(
        spark, importer_key=[1, 10_000, 10_001, 10_001, None], weight_kg=range(5)
    )
    joined_df = join_parent_tables(
        df, {"importer_key": IMPORTERS.name}, warehouse, ["weight_kg"]
    )
    assert collect_sorted_values(
        joined_df.filter(is_orphan_key("importer_key")), "weight_kg"
    ) == [2, 3]
    assert collect_sorted_values(
        joined_df.filter(lacks_parent("importer_key")), "weight_kg"
    ) == [2, 3, 4]
    assert joined_df.count() == 5
    assert (
        "hashpartitioning" not in physical_plan(joined_df)
        and not stored_values["weight_kg"]
    )


def test_conflict_resolution_materializes_only_conflicting_rows(spark, stored_values):
    incoming_df = spark.range(500).selectExpr(
        "int(id) AS key", "least(id, 498) AS code", "id", "2.5 AS weight_kg"
    )
    existing_df = builders.make_df_from_columns(spark, key=[3, 2**40], code=[-1, 4])
    accepted_df = resolve_insert_conflicts(
        incoming_df.union(incoming_df.filter("key = 7")),
        existing_df,
        ["key", "code"],
        ["id"],
    )
    assert collect_sorted_values(accepted_df, "key") == [
        key for key in range(499) if key not in (3, 4)
    ]
    assert stored_values["weight_kg"] == 5


@pytest.mark.parametrize("key", ["id", "id div 2"])
def test_resolves_conflicts_above_broadcast_threshold(spark, small_broadcasts, key):
    incoming_df = spark.range(1, 6000).selectExpr(
        f"{key} AS key", "id div 2 AS code", "id"
    )
    accepted_df = resolve_insert_conflicts(
        incoming_df, incoming_df.limit(0), ["key", "code"], ["id"]
    )
    assert collect_sorted_values(accepted_df, "id") == [1, *range(2, 6000, 2)]


def test_hash_collisions_are_not_treated_as_key_conflicts(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda key: key % 2)
    incoming_df = builders.make_df_from_columns(
        spark, key=[1, 3, 3, 5], code=[2, 2, 4, 6], order=range(4)
    )
    existing_df = builders.make_df_from_columns(spark, key=[7], code=[8])
    assert collect_sorted_values(
        resolve_insert_conflicts(incoming_df, existing_df, ["key", "code"], ["order"]),
        "order",
    ) == [0, 2, 3]
