"""Query entry points that run the models on a snapshot directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from portledger.learning import anomalies, findings, forecast, segments, valuation
from portledger.sources.star import Snapshot
from portledger.sources.warehouse import Warehouse

# Default holdout periods for scoring and forecasting.
SCORING_START_DATE = date(2026, 1, 1)
FORECAST_FROM = date(2026, 7, 1)
FORECAST_TO = date(2026, 9, 30)


def predict_inspection_findings(
    spark: SparkSession, data_dir: str, cutoff: date = SCORING_START_DATE
) -> DataFrame:
    """Predict the finding probability of every declaration from `cutoff` on, and store the scores and ranking metrics."""
    scored, _ = findings.publish_finding_scores(
        Warehouse.from_snapshot(Snapshot(spark, data_dir)), cutoff
    )
    return scored


def segment_importers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster importers into six segments by volume, value, risk and commodity diversity."""
    return segments.segment_importers(Snapshot(spark, data_dir))


def forecast_post_volume(
    spark: SparkSession,
    data_dir: str,
    first: date = FORECAST_FROM,
    last: date = FORECAST_TO,
) -> DataFrame:
    """Return each post's forecast and actual daily declaration counts, for one quarter by default."""
    return forecast.forecast_post_volume(Snapshot(spark, data_dir), first, last)


def fit_value_weight_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-log regression of declared value on weight for each commodity."""
    return valuation.fit_value_weight_curves(Snapshot(spark, data_dir))


def score_declaration_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank declarations by how anomalous they are for their importer."""
    return anomalies.score_declaration_anomalies(Snapshot(spark, data_dir))
