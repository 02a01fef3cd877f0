from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from portledger import build_session
from portledger.session import BROADCAST_BYTES, HOT_KEY_ROWS, session_settings
from tests.awkward import write_edge_case_snapshot


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "2g",
        # The suite runs thousands of tiny jobs, where the optimising JIT and large memory pages only add overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseSerialGC",
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset with daylight saving to verify that results do not depend on the time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    # Allow one retry per task to mimic task retries on a cluster.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory) -> str:
    return write_edge_case_snapshot(
        data_root / "sf0.001", tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force large-input code paths: no broadcast joins, a low hot-key threshold and no partition coalescing."""
    settings = {
        BROADCAST_BYTES.name: "-1",
        HOT_KEY_ROWS.name: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
