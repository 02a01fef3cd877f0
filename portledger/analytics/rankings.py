"""Risk rankings of importers and trade corridors, computed from raw declarations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    broadcast,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc_nulls_first,
    elt,
    expr,
    lit,
    ntile,
    rank,
    size,
    when,
)

from portledger.functions.arithmetic import percentage, rounded_ratio
from portledger.functions.dates import subtract_months
from portledger.functions.measures import (
    flagged_percentage,
    rounded_mean_score,
    sum_measure,
)
from portledger.operators.aggregates import (
    DistinctCount,
    representative_keys,
    summarize,
)
from portledger.operators.joins import star_join, with_known_size
from portledger.scratch import checkpoint
from portledger.sources.star import Star

# Routes with the same values in these columns form one corridor.
CORRIDOR_COLUMNS = (
    "origin_country_code",
    "origin_country_name",
    "dest_country_code",
    "dest_country_name",
    "transport_mode",
)
# Corridor quartile labels, from highest to lowest risk.
RISK_CATEGORIES = ("HIGH RISK", "ELEVATED", "MODERATE", "LOW RISK")
# Safe to broadcast: this many importer rows, including names, take a few megabytes at most.
_MAX_BROADCAST_TOP_N = 10_000


def top_risk_importers(
    star: Star,
    as_of: date | None = None,
    months: int = 12,
    min_declarations: int = 5,
    limit: int = 25,
) -> DataFrame:
    """Return the importers with the highest mean risk score since `months` months before `as_of`.

    Importers need at least `min_declarations` declarations to qualify. Registrations with the same ID, name and
    country count as one importer. The ranking only needs sums, so the expensive distinct counts are computed
    afterwards, for the top `limit` importers only.
    """
    recent_df = star.fact_between(subtract_months(as_of or date.today(), months))
    firms_df = star.importers.selectExpr(
        "importer_key",
        "struct(importer_id, importer_name, country_name AS importer_country) AS firm",
    )
    importer_totals_df = summarize(
        recent_df,
        ["importer_key"],
        rows=count("*"),
        value=sum_measure("declared_value"),
        score=sum_measure("risk_score"),
        scored=count("risk_score"),
        top_score=F.max("risk_score"),
        flagged=count_if("is_flagged"),
    )
    firm_metrics_df = summarize(
        importer_totals_df.join(firms_df, "importer_key"),
        ["firm"],
        total_declarations=F.sum("rows"),
        total_declared_value=F.sum("value").cast("decimal(25,2)"),
        avg_risk_score=rounded_ratio(F.sum("score"), F.sum("scored"), 2).cast(
            "decimal(5,2)"
        ),
        max_risk_score=F.max("top_score"),
        flagged_count=F.sum("flagged"),
        flagged_pct=percentage(F.sum("flagged"), F.sum("rows"), 1),
    )
    sort_order = [
        desc_nulls_first("avg_risk_score"),
        desc_nulls_first("total_declared_value"),
        *(
            asc_nulls_last(f"firm.{name}")
            for name in ("importer_id", "importer_name", "importer_country")
        ),
    ]
    eligible_df = firm_metrics_df.filter(col("total_declarations") >= min_declarations)
    top_firms_df = checkpoint(eligible_df.orderBy(*sort_order).limit(limit))
    if limit <= _MAX_BROADCAST_TOP_N:
        top_firms_df = broadcast(top_firms_df)

    top_keys_df = with_known_size(
        firms_df.join(top_firms_df, "firm", "left_semi").select("importer_key", "firm")
    )
    risk_levels = expr("sort_array(collect_list(DISTINCT risk_level))")
    distinct_metrics_df = summarize(
        star_join(recent_df, top_keys_df),
        ["firm"],
        distinct_commodities=count_distinct("commodity_key"),
        distinct_routes=count_distinct("route_key"),
        risk_levels_seen=when(size(risk_levels) > 0, array_join(risk_levels, ", ")),
    )
    return (
        top_firms_df.join(distinct_metrics_df, "firm")
        .orderBy(*sort_order)
        .limit(limit)
        .select("firm.*", "*")
        .drop("firm")
    )


def trade_corridor_analysis(star: Star, as_of: date | None = None) -> DataFrame:
    """Rank trade corridors by value and risk for the year of `as_of`, and label them by risk quartile.

    A corridor groups all routes with the same origin country, destination country and transport mode. The ranking
    windows are unpartitioned, but their input is bounded by the number of routes.
    """
    year = (as_of or date.today()).year
    declarations_df = star_join(
        star.fact_between(date(year, 1, 1), date(year, 12, 31)),
        star.dates.filter(col("year") == year).select("date_key"),
        representative_keys(star.routes, "route_key", CORRIDOR_COLUMNS, "corridor_key"),
    )
    metrics_df = summarize(
        declarations_df,
        ["corridor_key"],
        total_declarations=count("*"),
        distinct_importers=DistinctCount("importer_key"),
        total_declared_value=sum_measure("declared_value"),
        total_weight_kg=sum_measure("weight_kg"),
        total_duty_collected=sum_measure("duty_amount"),
        avg_risk_score=rounded_mean_score(),
        flagged_count=count_if("is_flagged"),
        flagged_pct=flagged_percentage(1),
    )
    by_risk = desc_nulls_first("avg_risk_score")
    by_value = desc_nulls_first("total_declared_value")
    quartile = ntile(len(RISK_CATEGORIES)).over(
        Window.orderBy(by_risk, by_value, *CORRIDOR_COLUMNS)
    )
    ranked_df = metrics_df.join(
        star.routes.selectExpr("route_key AS corridor_key", *CORRIDOR_COLUMNS),
        "corridor_key",
    ).withColumns(
        {
            "value_rank": rank().over(Window.orderBy(by_value)),
            "risk_rank": rank().over(Window.orderBy(by_risk)),
            "risk_category": elt(quartile, *map(lit, RISK_CATEGORIES)),
        }
    )
    return ranked_df.orderBy(by_risk, by_value, *CORRIDOR_COLUMNS).select(
        concat("origin_country_code", lit(" → "), "dest_country_code").alias(
            "corridor"
        ),
        "origin_country_name",
        "dest_country_name",
        "transport_mode",
        *ranked_df.drop("corridor_key", *CORRIDOR_COLUMNS).columns,
    )
