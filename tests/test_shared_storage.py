"""Tests that jobs run on a Hadoop file system whose URIs include a scheme and host, as on a cluster."""

import pyarrow.parquet as pq
import pytest

from portledger import Snapshot, Warehouse
from portledger.ingest import insert, layout
from portledger.ingest.loader import load_csv
from portledger.plans.reports import export_report
from portledger.schema import DECLARATION_FEED, FACT
from portledger.session import session_settings
from portledger.streaming import monitors
from portledger.streaming.runner import StreamOptions, read_parquet_stream
from tests import builders
from tests.comparison import collect_sorted_values

WAREHOUSE_ROOT = "viewfs://cluster/trade"


@pytest.fixture
def mounted(spark, tmp_path):
    """Mount the test's temporary directory at `WAREHOUSE_ROOT` via ViewFS and yield its local path."""
    with session_settings(
        spark, {"fs.viewfs.mounttable.cluster.link./trade": tmp_path.as_uri()}
    ):
        yield tmp_path


def test_load_upsert_stream_and_export_on_viewfs(spark, mounted):
    builders.warehouse(spark, mounted, [{"declaration_no": "OLD"}])
    warehouse = Warehouse.from_snapshot(
        Snapshot(spark, f"{WAREHOUSE_ROOT}/snapshot"),
        f"{WAREHOUSE_ROOT}/on the cluster",
    )
    (mounted / "new.csv").write_text(
        f"{builders.DECLARATION_HEADER}\n{builders.make_declaration_line('NEW')}"
    )
    amendment = {"declaration_no": "NEW", "declared_value": 7, "risk_level": "CRITICAL"}
    pq.write_table(
        builders.make_arrow_table(DECLARATION_FEED, [amendment]),
        mounted / "feed.parquet",
    )

    load_csv(warehouse, f"{WAREHOUSE_ROOT}/new.csv", FACT.name)
    insert.upsert_declarations(
        warehouse, spark.read.parquet(f"{WAREHOUSE_ROOT}/feed.parquet")
    )
    layout.cluster_fact_by_date(warehouse)
    feed_stream = read_parquet_stream(spark, f"{WAREHOUSE_ROOT}/feed.parquet")
    monitors.raise_risk_alerts(
        feed_stream, warehouse, StreamOptions(state_partitions=1)
    ).awaitTermination()
    export = export_report(
        warehouse,
        sql=f"SELECT declaration_no, declared_value FROM {FACT.name}",
        folder=WAREHOUSE_ROOT,
    )

    assert collect_sorted_values(export.read(), "declaration_no", "declared_value") == [
        ("NEW", 7),
        ("OLD", 1),
    ]
    assert collect_sorted_values(warehouse.read(monitors.RISK_ALERTS), "reason") == [
        "CRITICAL_RISK"
    ]
