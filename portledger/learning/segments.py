"""Importer segmentation with k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit, log1p

from portledger.functions.measures import mean
from portledger.operators.aggregates import DistinctCount, summarize
from portledger.plans.staging import staged
from portledger.scratch import checkpoint
from portledger.sources.star import Star


def build_importer_features(star: Star) -> DataFrame:
    """Build volume, value, risk and diversity features per known, active importer. Long tails are log-transformed."""
    profiles = summarize(
        staged(star),
        ["importer_key"],
        log_declarations=log1p(count("*")),
        log_mean_value=log1p(mean("declared_value")),
        avg_risk_score=mean("risk_score"),
        flagged_share=count_if("is_flagged") / count("*"),
        commodities=DistinctCount("commodity_key"),
    )
    matched_profiles = star.importers.select("importer_key").join(
        profiles, "importer_key"
    )
    return matched_profiles.withColumn("log_commodities", log1p("commodities")).drop(
        "commodities"
    )


def segment_importers(star: Star, segments: int = 6, seed: int = 0) -> DataFrame:
    """Return each importer's features and `segment`. Features are standardised for clustering to weight them equally.

    Segments allow one control policy to be applied to a group of similar importers. Segment ids are arbitrary and
    can change between runs when the data changes.
    """
    importers = checkpoint(build_importer_features(star))
    feature_cols = importers.columns[1:]
    moments = importers.selectExpr(
        *(f"struct(avg({name}), stddev_pop({name}))" for name in feature_cols)
    ).first()
    standardised = [
        (col(name) - avg) / stddev
        for name, (avg, stddev) in zip(feature_cols, moments)
        if stddev
    ]
    if not standardised:
        return importers.withColumn("segment", lit(0))
    features_df = importers.withColumn(
        "features", array_to_vector(array(*standardised))
    )
    # Spark's k-means fails if k exceeds the number of distinct points.
    num_clusters = features_df.select(feature_cols).distinct().limit(segments).count()
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=0.02, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
