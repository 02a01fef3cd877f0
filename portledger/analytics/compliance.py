"""Compliance screens for controlled goods, unpaid duty, undervaluation and tariff evasion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    lag,
)

from portledger.functions.arithmetic import sum_where
from portledger.functions.declarations import (
    duty_at_rate,
    has_finding,
    has_unit_value,
    unit_value,
    was_inspected,
)
from portledger.functions.measures import sum_measure
from portledger.operators.aggregates import merge_partial_totals, summarize
from portledger.operators.dedupe import first_per_key
from portledger.operators.joins import star_join
from portledger.operators.selection import exact_median
from portledger.plans.staging import staged
from portledger.sources.star import Star


def _import_declarations(star: Star) -> DataFrame:
    return staged(star).filter("declaration_type = 'IMPORT'")


def restricted_goods_compliance(star: Star) -> DataFrame:
    """Aggregate each importer's trade in restricted and prohibited goods, including unchecked declarations.

    Unchecked declarations were neither flagged nor inspected, and are the starting point for a licence audit.
    A commodity that is both restricted and prohibited counts as prohibited.
    """
    controlled_df = star.commodities.filter(
        "is_restricted OR is_prohibited"
    ).selectExpr(
        "commodity_key",
        "if(is_prohibited, 'PROHIBITED', 'RESTRICTED') AS control_class",
    )
    is_unchecked = ~col("is_flagged") & ~was_inspected()
    metrics_df = summarize(
        star_join(staged(star), controlled_df),
        ["importer_key", "control_class"],
        declarations=count("*"),
        total_value=sum_measure("declared_value"),
        distinct_commodities=count_distinct("commodity_key"),
        finding_count=count_if(has_finding()),
        unchecked_count=count_if(is_unchecked),
        unchecked_value=sum_where(is_unchecked, "declared_value"),
    )
    return star.importers.select("importer_key", "importer_id").join(
        metrics_df, "importer_key"
    )


def duty_shortfall(star: Star) -> DataFrame:
    """Return import declarations that paid less duty than their commodity's rate requires.

    Each row is a duty claim, computed from the cleaned amounts in the declaration's own currency. Commodities
    without a rate cannot be assessed and are excluded.
    """
    rates_df = star.commodities.filter("duty_rate IS NOT NULL").select(
        "commodity_key", "hs_code", "duty_rate"
    )
    assessed_df = star_join(_import_declarations(star), rates_df).select(
        "declaration_id",
        "importer_key",
        "hs_code",
        "currency_code",
        "declared_value",
        "duty_rate",
        "duty_amount",
        duty_at_rate(col("declared_value"), col("duty_rate"))
        .cast("decimal(18,2)")
        .alias("expected_duty"),
    )
    shortfall = (col("expected_duty") - col("duty_amount")).cast("decimal(18,2)")
    return assessed_df.filter("expected_duty > duty_amount").withColumn(
        "shortfall", shortfall
    )


def undervaluation_screen(
    star: Star, below_share: float = 0.5, min_peers: int = 5
) -> DataFrame:
    """Return declarations whose value per kilogram is below `below_share` of their commodity's exact median.

    Undervaluation is the most common way to underpay duty. The median covers all of the commodity's stored
    declarations with a positive value and weight, and is used only if there are at least `min_peers` of them.
    """
    prices_df = star_join(
        star.fact.filter(has_unit_value()), star.commodities.select("commodity_key")
    ).select(
        "declaration_id",
        "importer_key",
        "commodity_key",
        unit_value().alias("unit_value"),
    )
    medians_df = exact_median(prices_df, ["commodity_key"], "unit_value").filter(
        col("size") >= min_peers
    )
    return (
        star_join(prices_df, medians_df)
        .filter(col("unit_value") < col("median") * below_share)
        .selectExpr(
            *prices_df.columns,
            "median AS median_unit_value",
            "unit_value / median AS value_ratio",
            "size AS peer_count",
        )
    )


def split_consignments(
    star: Star, threshold: int = 10_000, max_gap_days: int = 7
) -> DataFrame:
    """Find runs of imports whose values are each below `threshold` but together reach it.

    This pattern suggests a consignment was split to avoid the controls that apply at or above the threshold.
    Imports are sessionized by importer, exporter, commodity and currency; a gap longer than `max_gap_days` starts
    a new run. Declarations are pre-aggregated by day, so each window partition has at most one row per day.
    """
    trade_keys = ["importer_key", "exporter_key", "commodity_key", "currency_code"]
    low_value_df = _import_declarations(star).filter(
        (col("declared_value") > 0) & (col("declared_value") < threshold)
    )
    daily_df = summarize(
        star_join(low_value_df, star.dates.select("date_key", "full_date")),
        [*trade_keys, "full_date"],
        rows=count("*"),
        value=sum_measure("declared_value"),
        inspected=count_if(was_inspected()),
    )
    date_window = Window.partitionBy(*trade_keys).orderBy("full_date")
    is_new_run = (
        datediff("full_date", lag("full_date").over(date_window)) > max_gap_days
    )
    runs_df = summarize(
        daily_df.withColumn("after_pause", is_new_run).withColumn(
            "run", count_if("after_pause").over(date_window)
        ),
        [*trade_keys, "run"],
        first_date=F.min("full_date"),
        last_date=F.max("full_date"),
        declarations=F.sum("rows"),
        total_value=F.sum("value").cast("decimal(25,2)"),
        inspected_count=F.sum("inspected"),
    )
    return runs_df.filter(col("total_value") >= threshold).drop("run")


def tariff_shifts(star: Star) -> DataFrame:
    """Find importers whose top commodity within a tariff heading changed to one with a lower duty rate.

    Goods under one heading are similar, so such a change may indicate misclassification. The top commodity has
    the highest imported value in a quarter, and is compared with that of the previous quarter in which the
    importer used the heading. `duty_at_stake` is the additional duty that the previous rate would have incurred.
    """
    partition_keys = ["importer_key", "hs_heading"]
    quarterly_df = summarize(
        star_join(
            _import_declarations(star), star.dates.select("date_key", "year", "quarter")
        ),
        ["importer_key", "commodity_key", "year", "quarter"],
        total_value=sum_measure("declared_value"),
    )
    rates_df = star.commodities.filter("duty_rate IS NOT NULL").select(
        "commodity_key", "hs_heading", "duty_rate"
    )
    # Each importer has at most one row per commodity and quarter here, and both windows reuse this shuffle.
    with_rates_df = star_join(quarterly_df, rates_df).repartition(*partition_keys)
    top_df = first_per_key(
        with_rates_df,
        [*partition_keys, "year", "quarter"],
        [desc("total_value"), "commodity_key"],
    )
    quarter_window = Window.partitionBy(*partition_keys).orderBy("year", "quarter")
    lagged_df = top_df.select(
        *partition_keys,
        "year",
        "quarter",
        lag("commodity_key").over(quarter_window).alias("previous_commodity_key"),
        lag("duty_rate").over(quarter_window).alias("previous_duty_rate"),
        "commodity_key",
        "duty_rate",
        "total_value",
    )
    duty_diff = duty_at_rate(
        col("total_value"), col("previous_duty_rate") - col("duty_rate")
    )
    return lagged_df.filter("duty_rate < previous_duty_rate").withColumn(
        "duty_at_stake", duty_diff.cast("decimal(25,2)")
    )


def importer_watchlist(star: Star, min_kinds: int = 2) -> DataFrame:
    """Return known importers with at least `min_kinds` types of risk signal, and the count of each type.

    The signals are inspection findings and hits from this module's five screens. Each screen alone produces many
    false positives, so audits should target importers with several signal types and high counts for their volume.
    """
    group_keys = ["importer_key"]
    partial_counts = [
        summarize(
            staged(star),
            group_keys,
            declarations=count("*"),
            findings=count_if(has_finding()),
        ),
        summarize(duty_shortfall(star), group_keys, duty_shortfalls=count("*")),
        summarize(undervaluation_screen(star), group_keys, undervaluations=count("*")),
        summarize(
            restricted_goods_compliance(star),
            group_keys,
            unchecked_controls=F.sum("unchecked_count"),
        ),
        summarize(split_consignments(star), group_keys, split_runs=count("*")),
        summarize(tariff_shifts(star), group_keys, tariff_shifts=count("*")),
    ]
    counts_df = merge_partial_totals(partial_counts, "importer_key").fillna(0)
    signal_cols = counts_df.drop("importer_key", "declarations").columns
    scored_df = counts_df.withColumn(
        "kinds_of_signal", sum((col(name) > 0).cast("int") for name in signal_cols)
    )
    importers_df = star.importers.select("importer_key", "importer_id", "importer_name")
    return importers_df.join(
        scored_df.filter(col("kinds_of_signal") >= min_kinds), "importer_key"
    )
