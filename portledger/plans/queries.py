"""Query entry points that run models, summaries and reports against a snapshot directory.

Queries that persist or export data write it to scratch storage and return the result read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from portledger.functions.arithmetic import zero_if_null
from portledger.ingest import insert
from portledger.plans import marts, publishing, reports, summaries
from portledger.plans.staging import STAGING_VIEW, staged
from portledger.sources.star import Snapshot
from portledger.sources.warehouse import Warehouse

TRADE_BY_IMPORTER_KIND = """
    SELECT country_code, importer_type,
           count(*) AS importers,
           sum(total_declarations) AS total_declarations,
           cast(sum(total_declared_value) AS decimal(25, 2)) AS total_declared_value,
           sum(flagged_count) AS flagged_count
    FROM top_risk_importers JOIN dim_importer USING (importer_key)
    GROUP BY country_code, importer_type
"""


def stg_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cleaned and standardised declarations from the published staging view."""
    warehouse = Warehouse.from_snapshot(Snapshot(spark, data_dir))
    warehouse.publish_view(STAGING_VIEW, staged)
    return warehouse.read(STAGING_VIEW)


def fct_daily_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume, value, distinct traders and risk from cleaned declarations."""
    return marts.fct_daily_trade(Snapshot(spark, data_dir))


def fct_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk distribution per importer and month from cleaned declarations."""
    return marts.fct_risk_summary(Snapshot(spark, data_dir))


def dim_commodity_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every commodity, including untraded ones, with its sector and usage metrics."""
    return marts.dim_commodity_enriched(Snapshot(spark, data_dir))


def daily_trade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals, averages and flag rate from raw declarations."""
    return summaries.daily_trade_summary(Snapshot(spark, data_dir))


def monthly_risk_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, value and risk score per month and risk level from raw declarations."""
    return summaries.monthly_risk_trends(Snapshot(spark, data_dir))


def importer_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time risk profile of each importer with trade, from raw declarations."""
    return summaries.importer_risk_profile(Snapshot(spark, data_dir))


def commodity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trader counts, value and risk per traded commodity from raw declarations."""
    return summaries.commodity_concentration(Snapshot(spark, data_dir))


def route_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, duty and risk per route with trade, from raw declarations."""
    return summaries.route_analysis(Snapshot(spark, data_dir))


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view and the marts, and return the control totals of each."""
    warehouse = Warehouse.from_snapshot(Snapshot(spark, data_dir))
    publishing.build_marts(warehouse)
    is_view = col("name") == STAGING_VIEW
    return publishing.control_totals(
        {name: warehouse.read(name) for name in publishing.MODELS}
    ).select(
        col("name").alias("model"),
        when(is_view, "staging").otherwise("marts").alias("layer"),
        when(is_view, "view").otherwise("table").alias("kind"),
        "row_count",
        "declarations",
        zero_if_null("total_value").alias("total_value"),
    )


def refresh_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the declaration feed and return each summary's control totals before and after a refresh."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.from_snapshot(snapshot)

    def read_control_totals(suffix: str) -> DataFrame:
        totals_df = publishing.control_totals(
            {name: warehouse.read(name) for name in summaries.SUMMARIES}
        )
        return totals_df.toDF(
            "summary", f"rows_{suffix}", f"declarations_{suffix}", f"value_{suffix}"
        )

    publishing.refresh_summaries(warehouse)
    insert.insert_new_declarations(warehouse, snapshot.declaration_feed)
    stale_totals_df = read_control_totals("before").drop("value_before")
    publishing.refresh_summaries(warehouse)
    return stale_totals_df.join(read_control_totals("after"), "summary").withColumn(
        "value_after", zero_if_null("value_after")
    )


def _export(spark: SparkSession, data_dir: str, report: str) -> DataFrame:
    warehouse = Warehouse.from_snapshot(Snapshot(spark, data_dir))
    publishing.refresh_summaries(warehouse, [reports.REPORTS[report].summary])
    return reports.export_report(
        warehouse, report, folder=warehouse.folder.child("reports")
    ).read_numbered()


def export_daily_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the daily trade report, ordered by date descending."""
    return _export(spark, data_dir, "daily_trade")


def export_monthly_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the monthly risk report, ordered by year, month and risk level."""
    return _export(spark, data_dir, "monthly_risk")


def export_top_risk_importers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the 50 importers with the highest all-time average risk score."""
    return _export(spark, data_dir, "top_risk_importers")


def export_commodity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the commodity report, ordered by value descending."""
    return _export(spark, data_dir, "commodity_concentration")


def export_route_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the route report, ordered by value descending."""
    return _export(spark, data_dir, "route_analysis")


def export_custom_sql(
    spark: SparkSession, data_dir: str, sql: str = TRADE_BY_IMPORTER_KIND
) -> DataFrame:
    """Export and return the result of a SQL query, which defaults to trade by country and importer type."""
    warehouse = Warehouse.from_snapshot(Snapshot(spark, data_dir))
    return reports.export_report(
        warehouse, sql=sql, folder=warehouse.folder.child("reports")
    ).read()
