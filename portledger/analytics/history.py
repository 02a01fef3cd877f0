"""Change history reconstructed from the feeds, since the warehouse tables keep only one version of each row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, struct, to_date, when

from portledger.functions.changes import changed_columns, column_diffs
from portledger.ingest.insert import filter_valid_registry_messages
from portledger.operators.joins import lookup
from portledger.operators.numbering import number_rows, with_lag_or_lead
from portledger.operators.running import running_totals
from portledger.schema import ARRIVAL_ORDER, FACT, IMPORTERS
from portledger.scratch import materialize


def declaration_amendments(feed: DataFrame) -> DataFrame:
    """Build the audit trail of the declaration feed, with one row per message and changed column.

    Each message is compared with the previous one for the same declaration number, using the raw values.
    """
    messages_df = feed.filter("declaration_no IS NOT NULL").distinct()
    lagged_df = with_lag_or_lead(
        messages_df, ["declaration_no"], ARRIVAL_ORDER, "previous", offset=-1
    )
    return lagged_df.filter("previous IS NOT NULL").select(
        "declaration_no",
        "feed_id",
        "received_at",
        col("previous.feed_id").alias("previous_feed_id"),
        inline(column_diffs(FACT.business_columns, "previous")),
    )


def importer_history(feed: DataFrame) -> DataFrame:
    """Build a Type 2 slowly changing dimension from the registry feed, with one row per importer id and version.

    A version is valid from its message up to, but not including, the next message that changes an attribute;
    `valid_to` is null for the current version. `changed` lists the changed columns, and is null for the first version.
    """
    columns = IMPORTERS.business_columns
    messages_df = (
        filter_valid_registry_messages(feed).select(*ARRIVAL_ORDER, *columns).distinct()
    )
    changes = when(col("previous").isNotNull(), changed_columns(columns, "previous"))
    versions_df = (
        with_lag_or_lead(
            messages_df, ["importer_id"], ARRIVAL_ORDER, "previous", offset=-1
        )
        .select(*messages_df.columns, changes.alias("changed"))
        .filter("changed IS DISTINCT FROM ''")
    )
    return with_lag_or_lead(
        versions_df, ["importer_id"], ARRIVAL_ORDER, "next", offset=1
    ).selectExpr(
        "feed_id",
        *columns,
        "changed",
        "received_at AS valid_from",
        "next.received_at AS valid_to",
    )


def build_importer_versions(
    importers_df: DataFrame, registry_df: DataFrame
) -> DataFrame:
    """Return every version of each stored importer key, with `version_no` and `valid_from`.

    The stored row is version 1 and has no start time. Each valid registry message for its `importer_id` that
    changes an attribute starts a new version, in arrival order.
    """
    columns = IMPORTERS.business_columns
    stored_df = importers_df.select(
        "importer_key", "importer_id", struct(*columns).alias("stored")
    )
    messages_df = (
        filter_valid_registry_messages(registry_df)
        .select(*ARRIVAL_ORDER, *columns)
        .distinct()
    )
    lagged_df = with_lag_or_lead(
        messages_df, ["importer_id"], ARRIVAL_ORDER, "previous", offset=-1
    )
    changes = when(col("previous").isNull(), changed_columns(columns, "stored"))
    updates_df = lagged_df.join(stored_df, "importer_id").filter(
        changes.otherwise(changed_columns(columns, "previous")) != ""
    )
    updates_df = number_rows(
        updates_df.drop("previous", "stored"), ["importer_key", *ARRIVAL_ORDER], "place"
    )
    offsets_df = updates_df.groupBy("importer_key").agg(
        F.min("place").alias("first_place")
    )
    numbered_df = lookup(
        updates_df, offsets_df, "importer_key", "inner", spread_by=["place"]
    ).selectExpr(
        "importer_key",
        *columns,
        "place - first_place + 2 AS version_no",
        "received_at AS valid_from",
    )
    initial_df = importers_df.selectExpr("importer_key", *columns, "1L AS version_no")
    return numbered_df.unionByName(initial_df, allowMissingColumns=True)


def importer_standing_at_filing(
    importers_df: DataFrame, registry_df: DataFrame, feed: DataFrame
) -> DataFrame:
    """As-of join each declaration message to the importer version in effect when it arrived.

    `standing` is ACTIVE, INACTIVE or, for a key that is not stored, UNKNOWN. A change with the same timestamp as
    the message applies. The version comes from a running count of the importer's changes, which avoids a join
    explosion for importers with many filings and many changes.
    """
    versions_df = materialize(build_importer_versions(importers_df, registry_df))
    filings_df = materialize(
        feed.select(
            "feed_id", "received_at", "declaration_no", "importer_key"
        ).distinct()
    )
    event_keys = ["importer_key", "received_at"]
    changes_df = versions_df.filter("version_no > 1").selectExpr(
        "importer_key", "valid_from AS received_at", "1 AS changes"
    )
    events_df = (
        changes_df.unionByName(
            filings_df.filter("importer_key IS NOT NULL").selectExpr(
                *event_keys, "0 AS changes"
            )
        )
        .groupBy(event_keys)
        .agg(F.sum("changes").alias("changes"))
        .withColumn(
            "microsecond",
            expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', received_at)"),
        )
        .withColumn("day", to_date("received_at"))
    )
    cumulative_df = running_totals(
        events_df,
        "importer_key",
        "day",
        "microsecond",
        {"so_far": col("changes")},
        2**26,
    )
    effective_versions_df = materialize(
        cumulative_df.selectExpr(*event_keys, "so_far + 1 AS version_no")
    )
    versioned_filings_df = lookup(
        filings_df, effective_versions_df, event_keys, spread_by=["feed_id"]
    )
    return lookup(
        versioned_filings_df,
        versions_df,
        ["importer_key", "version_no"],
        spread_by=["feed_id"],
    ).selectExpr(
        *filings_df.columns,
        "importer_id",
        "if(is_active IS NULL, NULL, version_no) AS version_no",
        "importer_name",
        "importer_type",
        "CASE is_active WHEN true THEN 'ACTIVE' WHEN false THEN 'INACTIVE' ELSE 'UNKNOWN' END AS standing",
    )
