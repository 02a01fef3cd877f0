"""Streaming jobs exposed as queries over a snapshot directory.

Each query streams the snapshot's archived input through a job, against a writable copy of the snapshot in
scratch space, and returns the job's output table. Jobs that keep the first arrival replay the archive in order;
the others read the archived files as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from portledger.ingest.load_log import LOAD_LOG
from portledger.ingest.queries import FIXED_LOAD_TIME
from portledger.schema import CSV_LINES, DECLARATION_FEED, FACT
from portledger.sources.star import Snapshot
from portledger.sources.warehouse import Warehouse
from portledger.streaming import daily_trade, monitors
from portledger.streaming.runner import StreamOptions, read_parquet_stream

FeedJob = Callable[[DataFrame, Warehouse, StreamOptions], StreamingQuery]

_ZERO_INTERVAL_OPTIONS = StreamOptions(interval="0 seconds")
