"""Streaming daily totals in which an amended declaration supersedes its previous version.

Accepted versions are appended to a table bucketed by declaration number, so that table is never shuffled. Each
micro-batch looks up the current version of its declarations. If the batch has a newer one, the old version is
subtracted from its day's totals and the new version is added to its own day's totals.
Duplicate and stale messages are never newer than the stored version, so results do not depend on arrival order,
batch boundaries or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from portledger.functions.arithmetic import mean_from_total
from portledger.operators.aggregates import merge_partial_totals
from portledger.operators.dedupe import last_per_key
from portledger.plans.staging import cleaning_rules
from portledger.schema import ARRIVAL_ORDER
from portledger.session import SHUFFLE_PARTITIONS
from portledger.sources.manifest import Layout
from portledger.sources.warehouse import Warehouse
from portledger.streaming.runner import StreamOptions, start_stream

VERSIONS_TABLE = "live_declaration_versions"
LIVE_DAILY_TOTALS = "live_daily_totals"

_MEASURE_COLUMNS = ("declared_value", "duty_amount", "risk_score", "is_flagged")


def track_daily_trade(
    feed: DataFrame, warehouse: Warehouse, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Start a stream that maintains daily declaration totals. Read them with `live_daily_trade`."""
    cleaned = cleaning_rules()
    version = struct(
        *ARRIVAL_ORDER,
        "date_key",
        *(cleaned[name].alias(name) for name in _MEASURE_COLUMNS),
    )
    messages = feed.filter("declaration_no IS NOT NULL").select(
        "declaration_no", version.alias("version")
    )
    schema_template = messages.withColumn("replaced", col("version"))
    with warehouse.change() as txn:
        buckets = options.state_partitions or SHUFFLE_PARTITIONS.get(warehouse.spark)
        txn.create(
            VERSIONS_TABLE,
            schema_template.schema,
            layout=Layout(bucket_key="declaration_no", buckets=buckets),
        )
        txn.create(LIVE_DAILY_TOTALS, _compute_deltas(schema_template).schema)
    return start_stream(
        messages,
        warehouse,
        "daily_trade",
        lambda batch, _: _apply_batch(warehouse, batch),
        options,
    )


def live_daily_trade(warehouse: Warehouse) -> DataFrame:
    """Return totals for each calendar day with declarations, using the latest version of each declaration."""
    totals_with_dates = warehouse.read(LIVE_DAILY_TOTALS).join(
        warehouse.dates, "date_key"
    )
    return totals_with_dates.select(
        "full_date",
        "total_declarations",
        "total_declared_value",
        "total_duty_amount",
        mean_from_total(col("total_risk_score"), col("total_declarations")).alias(
            "avg_risk_score"
        ),
        "flagged_count",
    )


def _apply_batch(warehouse: Warehouse, messages: DataFrame) -> None:
    key_columns = ["declaration_no"]
    with warehouse.change() as txn:
        history = (
            txn.warehouse.files(VERSIONS_TABLE).matching(messages).drop("replaced")
        )
        current = last_per_key(history, key_columns, ["version"]).withColumnRenamed(
            "version", "replaced"
        )
        incoming = last_per_key(messages, key_columns, ["version"]).join(
            current, key_columns, "left"
        )
        accepted = txn.append(
            VERSIONS_TABLE, incoming.filter("replaced IS NULL OR version > replaced")
        )
        totals = merge_partial_totals(
            [warehouse.read(LIVE_DAILY_TOTALS), _compute_deltas(accepted)], "date_key"
        )
        txn.replace(LIVE_DAILY_TOTALS, totals.filter("total_declarations > 0"))


def _compute_deltas(accepted: DataFrame) -> DataFrame:
    """Return signed deltas to the daily totals: add each accepted version and retract the version it replaced."""
    return (
        accepted.selectExpr("stack(2, 1L, version, -1L, replaced) AS (sign, part)")
        .filter("part IS NOT NULL")
        .selectExpr(
            "part.date_key",
            "sign AS total_declarations",
            "cast(sign * part.declared_value AS decimal(25,2)) AS total_declared_value",
            "cast(sign * part.duty_amount AS decimal(22,2)) AS total_duty_amount",
            "cast(sign * part.risk_score AS decimal(25,2)) AS total_risk_score",
            "if(part.is_flagged, sign, 0) AS flagged_count",
        )
    )
