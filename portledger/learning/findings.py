"""Predict which declarations will yield a finding, based on past inspections.

A logistic regression combines the upstream risk score with signals that score can miss: a price far below
the commodity's average, underpaid duty, controlled goods, and the target-encoded inspection history of the
importer, the exporter and the commodity.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, expr, lit, log, when

from portledger.functions.declarations import (
    has_finding,
    has_unit_value,
    unit_value,
    was_inspected,
)
from portledger.operators.aggregates import summarize
from portledger.operators.joins import star_join, with_known_size
from portledger.plans.staging import staged
from portledger.scratch import checkpoint, materialize
from portledger.sources.star import Star
from portledger.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

FINDING_SCORES = "finding_scores"
FINDING_QUALITY = "finding_score_quality"

_TARGET_ENCODING_KEYS = ("importer_key", "exporter_key", "commodity_key")
# Target encoding smoothing: the overall finding rate counts as this many inspections.
_PRIOR_INSPECTIONS = 10
# Knots of the piecewise linear function of the discount, log(typical price / declared price).
_DISCOUNT_KNOTS = (0.0, 0.25, 0.5, 0.75, 1.25)
# L2 penalty on the summed (not mean) log-likelihood, so its effect shrinks as the training set grows.
_REGULARIZATION = 20
_PROBABILITY_BINS = 10_000


@dataclass(frozen=True)
class _Model:
    """Fitted coefficients, plus the inspection count tables (`records`) used for target encoding."""

    base_rate: float
    intercept: float
    weights: Sequence[float] = ()
    records: Sequence[DataFrame] = ()


def predict_inspection_findings(star: Star, cutoff: date) -> DataFrame:
    """Train on inspections dated before `cutoff` and score every declaration dated on or after it.

    `label` is the inspection outcome of a scored declaration, if it was inspected. It does not affect any score
    and is included so the model can be evaluated with `evaluate_ranking`.
    """
    declarations = _prepare_dataset(star)
    model = _fit(
        materialize(
            declarations.filter((col("full_date") < cutoff) & col("label").isNotNull())
        )
    )

    scoring_df = star_join(
        declarations.filter(col("full_date") >= cutoff),
        optional=model.records,
        skew_of=star.fact,
    )
    weighted_features = (
        feature * weight
        for feature, weight in zip(_build_features(model.base_rate), model.weights)
    )
    probability = 1 / (1 + exp(-sum(weighted_features, lit(model.intercept))))
    return scoring_df.select(
        "declaration_id", "label", probability.alias("finding_probability")
    )


def publish_finding_scores(
    warehouse: Warehouse, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Write and return the scores and their `evaluate_ranking` metrics. Earlier metrics are kept to track drift."""
    with warehouse.change() as txn:
        scored = txn.replace(
            FINDING_SCORES, predict_inspection_findings(txn.warehouse, cutoff)
        )
        metrics = txn.append(
            FINDING_QUALITY,
            evaluate_ranking(scored).select(lit(cutoff).alias("cutoff"), "*"),
        )
    logger.info("ranking quality: %s", metrics.first())
    return scored, metrics


def _fit(labelled_df: DataFrame) -> _Model:
    """Fit the logistic regression, falling back to the smoothed finding rate unless both classes are present."""
    inspection_count, finding_count = labelled_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    base_rate = (finding_count + 1) / (inspection_count + 2)
    if finding_count in (0, inspection_count):
        return _Model(base_rate, intercept=math.log(base_rate / (1 - base_rate)))

    encoding_tables = [
        with_known_size(
            summarize(
                labelled_df,
                [key],
                **{f"{key}_seen": count("*"), f"{key}_found": F.sum("label")},
            )
        )
        for key in _TARGET_ENCODING_KEYS
    ]
    features = array_to_vector(array(*_build_features(base_rate, is_training=True)))
    train_df = checkpoint(
        star_join(labelled_df, optional=encoding_tables).select(
            "label", features.alias("features")
        )
    )
    # With so few features, Newton's method converges in a few passes over the data.
    glm = GeneralizedLinearRegression(
        family="binomial", regParam=_REGULARIZATION / inspection_count, tol=1e-3
    ).fit(train_df)
    return _Model(
        base_rate, glm.intercept, glm.coefficients.toArray().tolist(), encoding_tables
    )


def _prepare_dataset(star: Star) -> DataFrame:
    """Return dated declarations with their label and the attributes available before inspection."""
    with_price = staged(star).withColumn(
        "log_price", when(has_unit_value(), log(unit_value()))
    )
    price_stats = with_price.groupBy("commodity_key").agg(
        F.sum("log_price").alias("price_total"), count("log_price").alias("prices")
    )
    commodities = star.commodities.select(
        "commodity_key", "duty_rate", "is_restricted", "is_prohibited"
    )
    dates = star.dates.select("date_key", "full_date")
    return star_join(
        with_price, dates, optional=[commodities, with_known_size(price_stats)]
    ).select(
        "declaration_id",
        "full_date",
        *_TARGET_ENCODING_KEYS,
        "risk_score",
        "is_flagged",
        "is_restricted",
        "is_prohibited",
        expr("try_divide(price_total - log_price, prices - 1) - log_price AS discount"),
        expr(
            "try_divide(double(duty_amount) * 100, double(declared_value) * duty_rate) AS duty_paid_share"
        ),
        when(was_inspected(), has_finding().cast("int")).alias("label"),
    )


def _build_features(base_rate: float, is_training: bool = False) -> list[Column]:
    """Build the feature columns, filling nulls with 0. Training rows use leave-one-out target encoding."""
    own_inspection, own_finding = ("1", "label") if is_training else ("0", "0")
    target_encodings = [
        f"ln((({key}_found - {own_finding}) / {base_rate}D + {_PRIOR_INSPECTIONS})"
        f" / ({key}_seen - {own_inspection} + {_PRIOR_INSPECTIONS}))"
        for key in _TARGET_ENCODING_KEYS
    ]
    discount_terms = [
        f"least(greatest(discount, {low}D), {high}D)"
        for low, high in zip(_DISCOUNT_KNOTS, _DISCOUNT_KNOTS[1:])
    ]
    base_terms = [
        "risk_score / 25",
        "is_flagged",
        "is_restricted",
        "is_prohibited",
        "duty_paid_share < 0.9",
    ]
    return [
        expr(f"coalesce(double({term}), 0)")
        for term in (*base_terms, *discount_terms, *target_encodings)
    ]


def evaluate_ranking(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC, the observed finding rate and the mean predicted probability over the labelled rows.

    Probabilities are grouped into a fixed number of bins and treated as ties within a bin, so only bins are sorted.
    """
    bins = (
        scored.filter("label IS NOT NULL")
        .groupBy(F.round(col("finding_probability") * _PROBABILITY_BINS).alias("bin"))
        .agg(
            expr("count_if(label = 1) AS found"),
            expr("count_if(label = 0) AS cleared"),
            F.sum("finding_probability").alias("expected"),
        )
    )
    negatives_below = F.sum("cleared").over(Window.orderBy("bin")) - col("cleared") / 2
    return bins.withColumn("outranked", negatives_below).selectExpr(
        "sum(found + cleared) AS inspections",
        "sum(found) / sum(found + cleared) AS finding_rate",
        "sum(expected) / sum(found + cleared) AS mean_probability",
        "try_divide(sum(found * outranked), double(sum(found)) * sum(cleared)) AS area_under_roc",
    )
