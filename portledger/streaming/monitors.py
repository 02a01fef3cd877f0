"""Streaming alerts and metrics for the declaration feed.

Duplicate messages are dropped by Spark's stateful deduplication. There is deliberately no watermark: duplicates
and late messages can arrive at any time, and no message may be double-counted or lost.

Importers and exporters are joined per micro-batch, which allows salting skewed trader keys and picks up newly
registered traders. Stream-static joins see commodities and customs posts as of the stream's last start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, window
from pyspark.sql.streaming import StreamingQuery

from portledger.functions.declarations import (
    LATE_THRESHOLD_DAYS,
    clean_amount,
    clean_code,
    clean_flag,
)
from portledger.ingest.foreign_keys import lacks_parent, join_parent_tables
from portledger.operators.aggregates import merge_partial_totals
from portledger.operators.joins import star_join
from portledger.quality import checks
from portledger.schema import FACT
from portledger.scratch import checkpoint, materialize
from portledger.sources.manifest import Layout
from portledger.sources.warehouse import Transaction, Warehouse
from portledger.streaming.runner import (
    StreamOptions,
    deduplicate_messages,
    idempotent_sink,
    start_stream,
)

RISK_ALERTS = "risk_alerts"
POST_TRAFFIC = "post_traffic"
FEED_QUALITY = "feed_quality"

_ALERTS_SCHEMA = (
    "feed_id bigint, received_at timestamp_ntz, declaration_no string, importer_id string, hs_code string,"
    " post_code string, risk_level string, reason string"
)
_QUALITY_COUNTERS = (
    "deliveries",
    "messages",
    "incomplete",
    "orphaned",
    "out_of_range",
    "late",
)
_QUALITY_SCHEMA = ", ".join(
    ["received_date date", *(f"{name} bigint" for name in _QUALITY_COUNTERS)]
)


def raise_risk_alerts(
    feed: DataFrame, warehouse: Warehouse, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Append one alert for each message that declares controlled goods or has a high risk level.

    The alert records the most severe applicable reason. High risk and restricted goods alert only if the message is
    not already flagged. An amendment is a separate message and may alert again; a duplicate never does.
    """
    risk_level = clean_code("risk_level")
    is_unflagged = ~clean_flag()
    reason = (
        when(col("is_prohibited"), "PROHIBITED_GOODS")
        .when(risk_level == "CRITICAL", "CRITICAL_RISK")
        .when((risk_level == "HIGH") & is_unflagged, "UNFLAGGED_HIGH_RISK")
        .when(col("is_restricted") & is_unflagged, "UNFLAGGED_RESTRICTED")
    )
    commodities = warehouse.commodities.select(
        "commodity_key", "hs_code", "is_prohibited", "is_restricted"
    )
    enriched = star_join(
        feed,
        optional=[commodities, warehouse.posts.select("customs_post_key", "post_code")],
    ).select(
        "feed_id",
        "received_at",
        "declaration_no",
        "importer_key",
        "hs_code",
        "post_code",
        risk_level.alias("risk_level"),
        reason.alias("reason"),
    )
    # Filter before deduplicating so the state store only holds the IDs of messages that raise an alert.
    alerts = deduplicate_messages(enriched.filter("reason IS NOT NULL"))

    def append_alerts(txn: Transaction, batch: DataFrame) -> None:
        joined = star_join(
            checkpoint(batch),
            optional=[warehouse.importers.select("importer_key", "importer_id")],
        )
        txn.append(RISK_ALERTS, joined.select(warehouse.read(RISK_ALERTS).columns))

    with warehouse.change() as txn:
        txn.create(RISK_ALERTS, _ALERTS_SCHEMA)
    return start_stream(
        alerts,
        warehouse,
        RISK_ALERTS,
        idempotent_sink(warehouse, RISK_ALERTS, append_alerts),
        options,
    )


def track_post_traffic(
    feed: DataFrame, warehouse: Warehouse, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Count messages per known customs post in 24-hour sliding windows with a six-hour slide.

    Windows use the stored wall-clock arrival time, so each message falls into four. A window's row is inserted with
    its first message and upserted whenever a later batch adds to it.
    """
    at_known_posts = star_join(feed, warehouse.posts.select("customs_post_key"))
    messages = at_known_posts.select(
        "feed_id", "customs_post_key", "received_at", "is_flagged", "declared_value"
    )
    metrics = {
        "messages": count("*"),
        "flagged_count": count_if("is_flagged"),
        "total_value": F.sum(clean_amount("declared_value")),
    }
    traffic = (
        deduplicate_messages(messages)
        .groupBy("customs_post_key", window("received_at", "24 hours", "6 hours"))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .selectExpr(
            "customs_post_key",
            "window.start AS window_start",
            "window.end AS window_end",
            *metrics,
        )
    )

    def upsert_windows(changed_windows: DataFrame, _: int) -> None:
        with warehouse.change() as txn:
            txn.upsert(
                POST_TRAFFIC,
                materialize(changed_windows),
                ["customs_post_key", "window_start"],
            )

    with warehouse.change() as txn:
        monthly_layout = Layout(
            partition="month",
            partition_value="year(window_start) * 100 + month(window_start)",
        )
        txn.create(POST_TRAFFIC, traffic.schema, layout=monthly_layout)
    return start_stream(
        traffic, warehouse, POST_TRAFFIC, upsert_windows, options, mode="update"
    )


def monitor_feed_quality(
    feed: DataFrame, warehouse: Warehouse, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Count deliveries, distinct messages, messages that fail a check, and late messages per arrival date.

    Uses the same data quality checks as the stored fact table.
    """
    feed_with_date = feed.withColumn("received_date", col("received_at").cast("date"))
    messages = feed_with_date.selectExpr(
        "feed_id",
        "received_date",
        *FACT.foreign_keys,
        "true AS messages",
        f"{_any_check_fails_sql(checks.COMPLETENESS)} AS incomplete",
        f"{_any_check_fails_sql(checks.RANGE)} AS out_of_range",
    )
    deliveries = feed_with_date.selectExpr(
        "feed_id", "received_date", "true AS deliveries"
    )
    events = deduplicate_messages(messages).unionByName(
        deliveries, allowMissingColumns=True
    )

    def merge_counts(txn: Transaction, batch: DataFrame) -> None:
        batch = checkpoint(batch)
        joined = join_parent_tables(
            batch.filter("messages"),
            FACT.foreign_keys,
            warehouse,
            ["feed_id"],
            skew_of=batch,
        )
        validated = star_join(
            joined, optional=[warehouse.dates.select("date_key", "full_date")]
        ).selectExpr(
            "*",
            f"{' OR '.join(map(lacks_parent, FACT.foreign_keys))} AS orphaned",
            f"datediff(received_date, full_date) > {LATE_THRESHOLD_DAYS} AS late",
        )
        per_day = validated.unionByName(
            batch.filter("deliveries"), allowMissingColumns=True
        ).groupBy("received_date")
        deltas = per_day.agg(
            *(count_if(name).alias(name) for name in _QUALITY_COUNTERS)
        )
        txn.replace(
            FEED_QUALITY,
            merge_partial_totals(
                [warehouse.read(FEED_QUALITY), deltas], "received_date"
            ),
        )

    with warehouse.change() as txn:
        txn.create(FEED_QUALITY, _QUALITY_SCHEMA)
    return start_stream(
        events,
        warehouse,
        FEED_QUALITY,
        idempotent_sink(warehouse, FEED_QUALITY, merge_counts),
        options,
    )


def _any_check_fails_sql(category: str) -> str:
    """Return a SQL predicate that is true when a declaration fails any standard row-level check in `category`."""
    rules = [
        check.rule
        for check in checks.standard_checks(category)
        if check.rule.table == FACT.name
    ]
    return " OR ".join(f"({rule.broken_when})" for rule in rules)
