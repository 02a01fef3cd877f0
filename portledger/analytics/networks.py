"""Graph analytics on traders: entity resolution, offender networks and risk propagation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    pmod,
    struct,
    when,
)

from portledger.functions.arithmetic import zero_if_null
from portledger.functions.declarations import has_finding
from portledger.functions.measures import sum_measure
from portledger.operators.aggregates import summarize
from portledger.operators.components import group_by_shared_values
from portledger.operators.joins import lookup, star_join, with_known_size
from portledger.operators.skew import find_hot_keys, with_salt_bucket_count
from portledger.plans.staging import staged
from portledger.scratch import materialize
from portledger.sources.star import Star

IMPORTER, EXPORTER = "IMPORTER", "EXPORTER"
# Steps between checkpoints reuse one shuffle of the edges, and are the most that executor loss forces to be recomputed.
_STEPS_PER_CHECKPOINT = 5


def _normalize_text(column: str) -> Column:
    """Uppercase and trim the text and collapse repeated spaces; return null if the result is empty."""
    return expr(f"nullif(upper(regexp_replace(trim({column}), ' +', ' ')), '')")


def _build_match_key(kind: str, text: Column, country: Column | str = "") -> Column:
    """Build a match key that identifies a firm, either globally or within one country."""
    return struct(
        lit(kind).alias("kind"), text.alias("text"), lit(country).alias("country")
    )


def link_duplicate_importers(star: Star) -> DataFrame:
    """Transitively group importer registrations that share an id, a tax id, or a name and country.

    Each importer gets `firm_key`, the minimum importer key in its firm, plus the firm's size and declaration counts.
    """
    match_keys = array(
        _build_match_key("id", _normalize_text("importer_id")),
        _build_match_key("tax", _normalize_text("tax_id")),
        _build_match_key(
            "name", _normalize_text("importer_name"), _normalize_text("country_code")
        ),
    )
    match_keys_df = star.importers.select("importer_key", inline(match_keys)).dropna()
    components_df = group_by_shared_values(
        match_keys_df, "importer_key", ["kind", "text", "country"]
    )

    counts_df = summarize(
        star.fact, ["importer_key"], rows=count("*"), flagged=count_if("is_flagged")
    )
    members_df = materialize(
        star.importers.select("importer_key")
        .join(components_df, "importer_key", "left")
        .join(counts_df, "importer_key", "left")
        .withColumn("firm_key", coalesce("component", "importer_key"))
    )
    firms_df = members_df.groupBy("firm_key").agg(
        count("*").alias("firm_size"),
        zero_if_null(F.sum("rows")).alias("firm_declarations"),
        zero_if_null(F.sum("flagged")).alias("firm_flagged"),
    )
    return star_join(members_df.select("importer_key", "firm_key"), firms_df)


def _aggregate_trading_pairs(
    star: Star, declarations_df: DataFrame, **aggs: Column
) -> DataFrame:
    """Aggregate declarations by importer and exporter, keeping pairs where both exist in their dimension tables."""
    pairs_df = summarize(declarations_df, ["importer_key", "exporter_key"], **aggs)
    for trader_keys_df in (
        star.importers.select("importer_key"),
        star.exporters.select("exporter_key"),
    ):
        pairs_df = lookup(
            pairs_df,
            trader_keys_df,
            trader_keys_df.columns,
            "left_semi",
            skew_of=declarations_df,
        )
    return pairs_df


def offending_trader_networks(star: Star) -> DataFrame:
    """Find the connected components of traders linked by declarations that failed inspection.

    Each such trader gets `network_key`, the minimum importer key in its network, plus the network's size.
    """
    edges_df = materialize(
        _aggregate_trading_pairs(
            star, staged(star).filter(has_finding()), findings=count("*")
        )
    )
    components_df = group_by_shared_values(
        edges_df.select("importer_key", "exporter_key"),
        "importer_key",
        ["exporter_key"],
    )
    # An exporter belongs to the component of any importer it is linked to; an importer uses its own key.
    endpoints_expr = f"stack(2, '{IMPORTER}', importer_key, '{EXPORTER}', exporter_key) AS (trader_role, trader_key)"
    traders_df = (
        edges_df.selectExpr(endpoints_expr, "importer_key", "findings")
        .groupBy("trader_key", "trader_role")
        .agg(
            F.min("importer_key").alias("importer_key"),
            F.sum("findings").alias("findings"),
        )
    )
    with_component_df = star_join(
        traders_df, optional=[with_known_size(components_df)], skew_of=edges_df
    )
    members_df = materialize(
        with_component_df.withColumn(
            "network_key", coalesce("component", "importer_key")
        )
    )
    is_importer = col("trader_role") == IMPORTER
    networks_df = members_df.groupBy("network_key").agg(
        count_if(is_importer).alias("network_importers"),
        count_if(~is_importer).alias("network_exporters"),
        F.sum(when(is_importer, col("findings"))).alias("network_findings"),
    )
    enriched_df = star_join(
        members_df.select("trader_key", "trader_role", "network_key"), networks_df
    )
    return enriched_df.select("trader_role", "trader_key", *networks_df.columns)


def propagate_trader_risk(
    star: Star, steps: int = 10, own_weight: float = 0.5
) -> DataFrame:
    """Return each trader's own mean risk score and its score after propagating risk through the trade graph.

    Each step blends a trader's own score, weighted by `own_weight`, with the mean of its partners' previous
    scores, weighted by shared declarations. The edges of high-degree traders are salted once, so each step only
    replicates their scores across the salt buckets.
    """
    trader_keys = ["is_importer", "trader_key"]
    sender_keys = ["from_importer", "sender_key"]
    risk_score_sum = sum_measure("risk_score").cast("double")
    pairs_df = materialize(
        _aggregate_trading_pairs(
            star, staged(star), shared=count("*"), points=risk_score_sum
        )
    )
    edges_df = pairs_df.selectExpr(
        "stack(2, true, importer_key, false, exporter_key, false, exporter_key, true, importer_key)"
        f" AS ({', '.join(trader_keys + sender_keys)})",
        "shared",
        "points",
    )
    hot_keys = find_hot_keys(edges_df, sender_keys)
    salted_df = with_salt_bucket_count(
        with_salt_bucket_count(edges_df, hot_keys, trader_keys),
        hot_keys,
        sender_keys,
        "sender_pieces",
    ).withColumn("salt", pmod(F.hash("trader_key"), col("sender_pieces")))
    own_score = F.sum("points") / F.sum("shared")
    partner_score = F.sum(col("shared") * col("score")) / F.sum("shared")

    def aggregate_by_trader(df: DataFrame, score: Column) -> DataFrame:
        aggs = (
            count("*").alias("partners"),
            own_score.alias("own_score"),
            score.alias("network_score"),
        )
        return df.groupBy(*trader_keys, "pieces").agg(*aggs)

    blended_score = own_score * own_weight + partner_score * (1 - own_weight)
    scores_df = aggregate_by_trader(salted_df, own_score)
    for step in range(steps):
        if step and step % _STEPS_PER_CHECKPOINT == 0:
            scores_df = materialize(scores_df)
        messages_df = scores_df.selectExpr(
            *trader_keys, "explode(sequence(0, pieces - 1))", "network_score"
        )
        scores_df = aggregate_by_trader(
            salted_df.join(
                messages_df.toDF(*sender_keys, "salt", "score"), [*sender_keys, "salt"]
            ),
            blended_score,
        )
    role = when(col("is_importer"), IMPORTER).otherwise(EXPORTER)
    return scores_df.select(
        role.alias("trader_role"),
        "trader_key",
        "partners",
        "own_score",
        "network_score",
    )
