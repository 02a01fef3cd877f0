"""Pre-aggregated dashboard tables built from the cleaned declarations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    elt,
    explode,
    expr,
    grouping_id,
    lit,
    try_divide,
    unix_date,
    when,
)

from portledger.functions.arithmetic import mean_from_total, zero_if_null
from portledger.functions.measures import (
    finalize_total,
    mean,
    partial_totals,
    sum_measure,
)
from portledger.operators import bitmaps
from portledger.operators.aggregates import representative_keys, summarize
from portledger.operators.joins import lookup, star_join, union_all
from portledger.plans.staging import staged
from portledger.schema import RISK_LEVELS
from portledger.sources.star import Star

HS_LEVELS = ("TOTAL", "CHAPTER", "HEADING", "SUBHEADING")
HS_CODE_COLUMNS = ("hs_chapter", "hs_heading", "hs_subheading")


def trade_dashboard(star: Star) -> DataFrame:
    """Build a cube of totals by month, importer and commodity; a null dimension means all values.

    A plain cube would shuffle every declaration eight times. Instead, the finest-grain totals are partitioned by
    importer, each with at most one row per month and commodity, so per-importer subtotals need no further shuffle.
    Subtotals across importers are computed from the small month-by-commodity aggregate.
    """
    month_col, importer_col, commodity_col = dimensions = [
        "month_key",
        "importer_key",
        "commodity_key",
    ]
    months_df = star.dates.selectExpr("date_key", "year * 100 + month AS month_key")
    base_aggs = {
        "declarations": count("*"),
        "flagged_count": count_if("is_flagged"),
        **partial_totals("declared_value", "weight_kg", "duty_amount", "risk_score"),
    }
    rollup_aggs = [F.sum(name).alias(name) for name in base_aggs]
    base_df = (
        summarize(
            star_join(staged(star), months_df, star.commodities.select(commodity_col)),
            dimensions,
            **base_aggs,
        )
        .repartition(importer_col)
        .join(star.importers, importer_col, "left_semi")
    )
    # Unlike grouping sets, the stack() generator preserves the partitioning.
    stack_expr = f"stack(3, {month_col}, NULL, NULL, {commodity_col}, NULL, NULL) AS ({month_col}, {commodity_col})"
    per_importer_df = (
        base_df.selectExpr(stack_expr, importer_col, *base_aggs)
        .groupBy(dimensions)
        .agg(*rollup_aggs)
    )
    overall_df = (
        base_df.groupBy(month_col, commodity_col)
        .agg(*rollup_aggs)
        .cube(month_col, commodity_col)
        .agg(*rollup_aggs)
    )
    return union_all(
        [base_df, per_importer_df, overall_df.withColumn(importer_col, lit(None))]
    ).select(
        *dimensions,
        "declarations",
        finalize_total("declared_value").alias("total_declared_value"),
        finalize_total("weight_kg").alias("total_weight_kg"),
        finalize_total("duty_amount").alias("total_duty_amount"),
        mean_from_total(finalize_total("risk_score"), col("declarations")).alias(
            "avg_risk_score"
        ),
        "flagged_count",
    )


def risk_dashboard(star: Star) -> DataFrame:
    """Return metrics for every calendar day and risk level, including daily share and rolling seven-day volume.

    Charts need a dense series, so days without trade get zeros and a null mean. Declarations whose cleaned risk
    level is not one of the four known levels are excluded, including from the daily total.
    """
    daily_df = summarize(
        staged(star),
        ["date_key", "risk_level"],
        declarations=count("*"),
        total_value=sum_measure("declared_value"),
        flagged_count=count_if("is_flagged"),
        avg_risk_score=mean("risk_score"),
    )
    date_spine_df = star.dates.select(
        "date_key", "full_date", explode(lit(list(RISK_LEVELS))).alias("risk_level")
    )
    series_df = date_spine_df.join(daily_df, ["date_key", "risk_level"], "left").select(
        "full_date",
        "risk_level",
        *(
            zero_if_null(name).alias(name)
            for name in ("declarations", "total_value", "flagged_count")
        ),
        "avg_risk_score",
    )
    seven_day_window = (
        Window.partitionBy("risk_level")
        .orderBy(unix_date("full_date"))
        .rangeBetween(-6, 0)
    )
    return series_df.withColumns(
        {
            "day_share": try_divide(
                "declarations",
                F.sum("declarations").over(Window.partitionBy("full_date")),
            ),
            "declarations_7d": F.sum("declarations").over(seven_day_window),
        }
    )


def hs_hierarchy_rollup(star: Star) -> DataFrame:
    """Roll up totals to every traded node of the tariff hierarchy, with each node's share of its parent's value.

    Distinct importers are tracked as bitmap words, which can be merged up the hierarchy along with the sums.
    """
    leaf_keys_df = representative_keys(
        star.commodities, "commodity_key", HS_CODE_COLUMNS, "leaf_key"
    )
    leaf_totals_df = (
        star_join(staged(star), leaf_keys_df)
        .groupBy("leaf_key", bitmaps.word_index("importer_key"))
        .agg(
            count("*").alias("declarations"),
            sum_measure("declared_value").alias("total_value"),
            sum_measure("duty_amount").alias("total_duty"),
            bitmaps.bitmap_word_agg("importer_key"),
        )
    )
    rollup_aggs = [
        F.sum("declarations").alias("declarations"),
        F.sum("total_value").cast("decimal(25,2)").alias("total_value"),
        F.sum("total_duty").cast("decimal(22,2)").alias("total_duty"),
    ]
    nodes_df = (
        lookup(
            leaf_totals_df,
            star.commodities.selectExpr("commodity_key AS leaf_key", *HS_CODE_COLUMNS),
            "leaf_key",
        )
        .groupingSets(
            [["word", *HS_CODE_COLUMNS[:depth]] for depth in range(len(HS_LEVELS))],
            "word",
            *HS_CODE_COLUMNS,
        )
        .agg(
            (len(HS_CODE_COLUMNS) - bit_count(grouping_id())).alias("depth"),
            *rollup_aggs,
            bit_or("bits").alias("bits"),
        )
        .groupBy("depth", *HS_CODE_COLUMNS)
        .agg(*rollup_aggs, F.sum(bit_count("bits")).alias("distinct_importers"))
    )
    depth = col("depth")
    value = col("total_value")
    sibling_window = Window.partitionBy(
        depth, when(depth > 1, col("hs_chapter")), when(depth > 2, col("hs_heading"))
    )
    parent_share = try_divide(
        value.cast("double"), F.sum(value).over(sibling_window).cast("double")
    )
    return nodes_df.select(
        elt(depth + 1, *map(lit, HS_LEVELS)).alias("hs_level"),
        *nodes_df.drop("depth").columns,
        when(depth > 0, parent_share).alias("parent_share"),
    )


def country_trade_flows(star: Star) -> DataFrame:
    """Aggregate yearly total and indirect trade by exporter country and importer country.

    A declaration is indirect if its route starts outside the exporter's country, which warrants a rules-of-origin
    review. Declarations without a known route are not counted as indirect.
    """
    enriched_df = star_join(
        staged(star),
        star.dates.select("date_key", "year"),
        star.exporters.selectExpr("exporter_key", "country_code AS exporter_country"),
        optional=[star.routes.select("route_key", "origin_country_code")],
    )
    is_indirect = "origin_country_code != exporter_country"
    pairs_df = summarize(
        enriched_df,
        ["exporter_key", "importer_key", "year", "exporter_country"],
        rows=count("*"),
        value=sum_measure("declared_value"),
        weight=sum_measure("weight_kg"),
        indirect_rows=count_if(expr(is_indirect)),
        indirect_value=sum_measure("declared_value", where=is_indirect),
    )
    importers_df = star.importers.selectExpr(
        "importer_key", "country_code AS importer_country"
    )
    return summarize(
        star_join(pairs_df, importers_df, skew_of=star.fact),
        ["year", "exporter_country", "importer_country"],
        declarations=F.sum("rows"),
        total_value=F.sum("value").cast("decimal(25,2)"),
        total_weight_kg=F.sum("weight").cast("decimal(22,3)"),
        trader_pairs=count("*"),
        indirect_declarations=F.sum("indirect_rows"),
        indirect_value=zero_if_null(F.sum("indirect_value").cast("decimal(25,2)")),
    )
