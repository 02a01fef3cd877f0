"""Importer and exporter analytics: drilldowns, risk profiles, market shares and cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    least,
    lit,
    min_by,
)

from portledger.functions.arithmetic import percentage, zero_if_null
from portledger.functions.declarations import has_finding, was_inspected
from portledger.functions.measures import mean, sum_measure
from portledger.operators.aggregates import DistinctCount, summarize
from portledger.operators.dedupe import top_per_key
from portledger.operators.joins import star_join
from portledger.operators.running import running_totals
from portledger.plans.staging import staged
from portledger.sources.star import Star


def importer_drilldown(star: Star) -> DataFrame:
    """Return each known importer's staged declarations with dimension attributes and running totals.

    Case officers use this as an account statement. Running totals are ordered by date, then by declaration ID.
    Declarations with no match in the date or importer dimension are dropped; other unmatched keys yield null
    attributes.
    """
    declarations_df = star_join(
        staged(star).filter("importer_key IS NOT NULL"),
        star.dates.select("date_key", "full_date"),
    )
    running_exprs = {
        "sequence_no": lit(1),
        "running_value": col("declared_value"),
        "running_duty": col("duty_amount"),
    }
    enriched_df = star_join(
        running_totals(
            declarations_df,
            "importer_key",
            "full_date",
            "declaration_id",
            running_exprs,
        ),
        star.importers.select("importer_key", "importer_id"),
        optional=[
            star.exporters.select("exporter_key", "exporter_name"),
            star.commodities.select("commodity_key", "hs_code"),
            star.routes.select("route_key", "origin_country_code", "transport_mode"),
            star.posts.select("customs_post_key", "post_code"),
        ],
        skew_of=star.fact,
    )
    return enriched_df.select(
        "declaration_id",
        "importer_key",
        "importer_id",
        "full_date",
        "exporter_name",
        "hs_code",
        "origin_country_code",
        "transport_mode",
        "post_code",
        "declared_value",
        "duty_amount",
        *running_exprs,
        datediff("full_date", "previous_period").alias("days_since_previous"),
    )


def exporter_risk_profile(star: Star) -> DataFrame:
    """Compute volume, importer count, risk and inspection metrics for each exporter.

    This reveals exporters whose goods fail inspection across many buyers, which per-importer profiles would miss.
    Exporters with no declarations get zero counts and totals. All staged declarations are included, but only those
    with a match in the date dimension contribute to the first and last dates.
    """
    metrics_df = summarize(
        star_join(staged(star), optional=[star.dates.select("date_key", "full_date")]),
        ["exporter_key"],
        total_declarations=count("*"),
        total_declared_value=sum_measure("declared_value"),
        distinct_importers=DistinctCount("importer_key"),
        avg_risk_score=mean("risk_score"),
        flagged_count=count_if("is_flagged"),
        inspected_count=count_if(was_inspected()),
        finding_count=count_if(has_finding()),
        first_date=F.min("full_date"),
        last_date=F.max("full_date"),
    )
    no_fill_columns = {"exporter_key", "avg_risk_score", "first_date", "last_date"}
    zero_fill_exprs = {
        name: zero_if_null(name)
        for name in metrics_df.columns
        if name not in no_fill_columns
    }
    exporters_df = star.exporters.select(
        "exporter_key", "exporter_id", "exporter_name", "country_code"
    )
    return exporters_df.join(metrics_df, "exporter_key", "left").withColumns(
        zero_fill_exprs
    )


def commodity_market_shares(star: Star) -> DataFrame:
    """Compute importer market concentration for each commodity, by declared value.

    `concentration_index` is the Herfindahl-Hirschman index, ranging from near 0 to 1 (a single importer).
    """
    positive_value_df = star.fact.filter("declared_value > 0")
    importer_totals_df = summarize(
        positive_value_df,
        ["commodity_key", "importer_key"],
        value=sum_measure("declared_value"),
    ).join(star.importers, "importer_key", "left_semi")
    market_totals_df = summarize(
        importer_totals_df,
        ["commodity_key"],
        total_value=F.sum("value").cast("decimal(25,2)"),
        importers=count("*"),
        squares=F.sum(F.pow("value", 2)),
    )
    top_importers_df = summarize(
        top_per_key(
            importer_totals_df,
            ["commodity_key"],
            [desc("value"), "importer_key"],
            3,
            "place",
        ),
        ["commodity_key"],
        top_importer_key=min_by("importer_key", "place"),
        top_value=F.max("value").cast("double"),
        top3_value=F.sum("value").cast("double"),
    )
    market_value = col("total_value").cast("double")
    enriched_df = market_totals_df.join(top_importers_df, "commodity_key").join(
        star.commodities, "commodity_key"
    )
    return enriched_df.select(
        "commodity_key",
        "hs_code",
        "total_value",
        "importers",
        "top_importer_key",
        (col("top_value") / market_value).alias("top_share"),
        (col("top3_value") / market_value).alias("top3_share"),
        least(col("squares") / F.pow(market_value, 2), lit(1.0)).alias(
            "concentration_index"
        ),
    )


def importer_cohorts(star: Star) -> DataFrame:
    """Group known importers into cohorts by the quarter of their first trade, and compute quarterly retention.

    Short-lived firms set up for only a few consignments show up as a cohort with low retention
    and a high flag rate.
    """
    activity_df = summarize(
        star_join(
            staged(star),
            star.dates.selectExpr(
                "date_key", "trunc(full_date, 'quarter') AS quarter_start"
            ),
        ),
        ["importer_key", "quarter_start"],
        rows=count("*"),
        value=sum_measure("declared_value"),
        flagged=count_if("is_flagged"),
    )
    first_quarter = F.min("quarter_start").over(Window.partitionBy("importer_key"))
    cohorts_df = summarize(
        activity_df.join(star.importers, "importer_key", "left_semi").withColumn(
            "cohort_start", first_quarter
        ),
        ["cohort_start", "quarter_start"],
        active_importers=count("*"),
        declarations=F.sum("rows"),
        total_value=F.sum("value").cast("decimal(25,2)"),
        flagged_pct=percentage(F.sum("flagged"), F.sum("rows"), 2),
    )
    # Every member is active in the cohort's first quarter, so the maximum active count is the cohort size.
    cohort_size = F.max("active_importers").over(Window.partitionBy("cohort_start"))
    return cohorts_df.withColumn(
        "retained_pct", percentage(col("active_importers"), cohort_size, 2)
    )
