"""Rank declarations by their deviation from the importer's profile. Inspection results are not used.

Every score component is a surprisal in nats, so components can be summed and compared. For goods, partner
and route it measures how much rarer the value is for this importer than the importer's typical value: an
importer with a single declaration, or with no repeated values, scores zero. For amounts it is the tail of a
Student's t distribution fitted to the other declarations of the importer (value, weight) or of the
commodity (price per kilogram).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    ln,
    log1p,
    rint,
    try_divide,
    when,
)

from portledger.functions.arithmetic import zero_if_null
from portledger.operators.aggregates import summarize
from portledger.operators.joins import lookup, star_join, with_known_size
from portledger.operators.numbering import number_rows
from portledger.operators.skew import split_by_hot_keys
from portledger.scratch import materialize
from portledger.sources.star import Star

_CATEGORICAL_KEYS = {
    "goods": "commodity_key",
    "partner": "exporter_key",
    "route": "route_key",
}
# Prior variance of each log amount. It counts as a few declarations, so it dominates when history is sparse.
_PRIOR_VARIANCE = {"log_value": 1.0, "log_weight": 1.0, "log_price": 0.25}
_PRIOR_DECLARATIONS = 4


def score_declaration_anomalies(star: Star) -> DataFrame:
    """Return the surprisals, total score, rank and main reason for every declaration with a known importer."""
    declarations = star.fact.filter("importer_key IS NOT NULL").selectExpr(
        "declaration_id",
        "importer_key",
        *_CATEGORICAL_KEYS.values(),
        "ln(declared_value) AS log_value",
        "ln(weight_kg) AS log_weight",
        "ln(declared_value) - ln(weight_kg) AS log_price",
    )
    importers = star.importers.select("importer_key", "importer_id")
    regular_df, hot_df = split_by_hot_keys(declarations, ["importer_key"])
    profiled = _with_profile_by_window(regular_df).join(importers, "importer_key")
    if hot_df is not None:
        profiled = profiled.unionByName(
            _with_profile_by_join(materialize(hot_df), importers)
        )

    moments = (
        moment.alias(name) for name, moment in _moment_aggregates("log_price").items()
    )
    price_stats = declarations.groupBy("commodity_key").agg(*moments)
    enriched = star_join(
        profiled.select("declaration_id", *profiled.drop("declaration_id").columns),
        optional=[
            with_known_size(
                price_stats.join(
                    star.commodities.select("commodity_key", "hs_code"),
                    "commodity_key",
                    "left",
                )
            ),
            star.routes.select("route_key", "origin_country_code", "transport_mode"),
            star.exporters.select("exporter_key", "exporter_id"),
        ],
        skew_of=declarations,
    )

    surprisals = {
        name: expr(f"greatest({name}_usual - ln({name}_uses), 0)")
        for name in _CATEGORICAL_KEYS
    }
    surprisals["amount"] = greatest(*map(_tail_surprisal, _PRIOR_VARIANCE))
    # Round so that floating-point summation order cannot break ties between equal scores.
    components = enriched.select(
        "declaration_id",
        "importer_key",
        "importer_id",
        "exporter_id",
        "hs_code",
        "origin_country_code",
        "transport_mode",
        *(
            (rint(surprisal * 1e6) / 1e6).alias(f"{name}_surprise")
            for name, surprisal in surprisals.items()
        ),
    )
    score_cols = {name.upper(): col(f"{name}_surprise") for name in surprisals}
    max_score = greatest(*score_cols.values())
    reason = coalesce(
        *(
            when((column == max_score) & (max_score > 0), name)
            for name, column in score_cols.items()
        )
    )
    scored = components.withColumns(
        {"anomaly_score": sum(score_cols.values()), "main_reason": reason}
    )
    return number_rows(
        scored, [desc("anomaly_score"), "declaration_id"], "anomaly_rank"
    )


def _with_profile_by_window(declarations: DataFrame) -> DataFrame:
    """Add category counts and importer profile columns, using windows that share one shuffle by importer."""
    category_counts = {
        f"{name}_uses": when(
            col(key).isNotNull(),
            count("*").over(Window.partitionBy("importer_key", key)),
        )
        for name, key in _CATEGORICAL_KEYS.items()
    }
    profile_cols = {
        name: agg.over(Window.partitionBy("importer_key"))
        for name, agg in _profile_aggregates().items()
    }
    return (
        declarations.repartition("importer_key")
        .withColumns(category_counts)
        .withColumns(profile_cols)
    )


def _with_profile_by_join(declarations: DataFrame, importers: DataFrame) -> DataFrame:
    """Add category counts and profile columns by aggregating and joining back, for importers too large for one task."""
    with_counts = declarations
    for name, key in _CATEGORICAL_KEYS.items():
        counts = with_known_size(
            summarize(
                declarations, ["importer_key", key], **{f"{name}_uses": count("*")}
            )
        )
        with_counts = lookup(
            with_counts,
            counts,
            ["importer_key", key],
            spread_by=["declaration_id"],
            skew_of=declarations,
        )
    with_counts = materialize(with_counts)
    profiles = with_known_size(
        summarize(with_counts, ["importer_key"], **_profile_aggregates()).join(
            importers, "importer_key"
        )
    )
    return lookup(
        with_counts, profiles, "importer_key", "inner", spread_by=["declaration_id"]
    )


def _profile_aggregates() -> dict[str, Column]:
    mean_log_counts = {
        f"{name}_usual": avg(ln(f"{name}_uses")) for name in _CATEGORICAL_KEYS
    }
    return (
        mean_log_counts
        | _moment_aggregates("log_value")
        | _moment_aggregates("log_weight")
    )


def _moment_aggregates(amount: str) -> dict[str, Column]:
    sum_of_squares = F.sum(col(amount) * col(amount))
    return {
        f"{amount}_count": count(amount),
        f"{amount}_sum": F.sum(amount),
        f"{amount}_squares": sum_of_squares,
    }


def _tail_surprisal(amount: str) -> Column:
    """Return the leave-one-out surprisal of a log amount in its group, or 0 if it is null or the group's only value."""
    value = col(amount)
    peer_count = col(f"{amount}_count") - 1
    peer_mean = try_divide(col(f"{amount}_sum") - value, peer_count)
    squared_deviations = (
        col(f"{amount}_squares") - value * value - peer_count * peer_mean * peer_mean
    )
    scale = (
        squared_deviations + _PRIOR_DECLARATIONS * _PRIOR_VARIANCE[amount]
    ) * try_divide(peer_count + 1, peer_count)
    return zero_if_null(
        (peer_count + _PRIOR_DECLARATIONS)
        / 2
        * log1p(F.pow(value - peer_mean, 2) / scale)
    )
