"""Approximate aggregates from mergeable sketches: one fact table scan, and only fixed-size sketches are shuffled."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
)

from portledger.functions.arithmetic import zero_if_null
from portledger.functions.declarations import has_unit_value, unit_value
from portledger.operators.aggregates import summarize
from portledger.operators.frequent import count_frequent
from portledger.operators.joins import star_join
from portledger.sources.star import Star

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 1000


def approx_active_traders(star: Star) -> DataFrame:
    """Estimate distinct importers, exporters and trading pairs per month, per year (null month) and overall.

    Yearly counts merge the monthly sketches, so a trader active in several months counts once. The declaration
    count is exact; the other counts are typically within one percent.
    """
    pair_hash = expr(
        "if(importer_key IS NULL OR exporter_key IS NULL, NULL, xxhash64(importer_key, exporter_key))"
    )
    sketch_cols = {
        "importers": col("importer_key"),
        "exporters": col("exporter_key"),
        "trader_pairs": pair_hash,
    }
    monthly_df = summarize(
        star_join(star.fact, star.dates.select("date_key", "year", "month")),
        ["year", "month"],
        rows=count("*"),
        **{
            name: hll_sketch_agg(column, _HLL_LG_CONFIG_K)
            for name, column in sketch_cols.items()
        },
    )
    rollup_aggs = [
        zero_if_null(F.sum("rows")).alias("declarations"),
        *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketch_cols),
    ]
    periods_df = monthly_df.groupingSets(
        [["year", "month"], ["year"]], "year", "month"
    ).agg(*rollup_aggs)
    # Unlike a rollup, a global aggregate returns the grand total row even for empty input.
    return periods_df.unionByName(
        monthly_df.agg(*rollup_aggs), allowMissingColumns=True
    )


def approx_rolling_importers(star: Star, days: int = 30) -> DataFrame:
    """Count declarations and distinct importers over the last `days` days, per calendar day and transport mode.

    Each daily sketch is merged into every rolling window that contains it, so each declaration is read only once.
    The declaration count is exact; the importer count is typically within one percent.
    """
    enriched_df = star_join(
        star.fact,
        star.dates.select("date_key", "full_date"),
        star.routes.select("route_key", "transport_mode"),
    )
    daily_df = enriched_df.groupBy("full_date", "transport_mode").agg(
        count("*").alias("rows"),
        hll_sketch_agg("importer_key", _HLL_LG_CONFIG_K).alias("importers"),
    )
    window_end_dates = explode(sequence("full_date", date_add("full_date", days - 1)))
    return (
        daily_df.withColumn("full_date", window_end_dates)
        .groupBy("full_date", "transport_mode")
        .agg(
            F.sum("rows").alias(f"declarations_{days}d"),
            hll_sketch_estimate(hll_union_agg("importers")).alias(f"importers_{days}d"),
        )
        .join(star.dates, "full_date", "left_semi")
    )


def approx_unit_value_bands(star: Star) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of value per kilogram for each tariff heading.

    Officers compare declared prices with this band. Each percentile is an observed price with a rank error of at
    most 0.1% of the heading's declarations with a positive value and weight.
    """
    priced_df = star_join(
        star.fact.filter(has_unit_value()),
        star.commodities.select("commodity_key", "hs_heading"),
    )
    return (
        priced_df.groupBy("hs_heading")
        .agg(
            count("*").alias("declarations"),
            percentile_approx(
                unit_value(), [0.05, 0.5, 0.95], _QUANTILE_ACCURACY
            ).alias("band"),
        )
        .selectExpr(
            "hs_heading",
            "declarations",
            "band[0] AS p05",
            "band[1] AS p50",
            "band[2] AS p95",
        )
    )


def approx_heavy_trade_pairs(
    star: Star, share: float = 0.0005, error: float = 0.0001
) -> DataFrame:
    """Find heavy hitters: importer-commodity pairs with at least `share` of the declarations that have both keys.

    There are no false negatives, and no pair below `share - error` is reported. Counts are underestimated by at
    most `error` times the total.
    """
    pairs_df = star.fact.select("importer_key", "commodity_key").dropna()
    total_count = pairs_df.count()
    min_count = (Decimal(str(share)) - Decimal(str(error))) * total_count
    return (
        count_frequent(pairs_df, pairs_df.columns, error)
        .filter(col("estimate") >= min_count)
        .withColumnRenamed("estimate", "estimated_declarations")
        .withColumn("total_declarations", lit(total_count).cast("bigint"))
    )
