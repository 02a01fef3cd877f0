"""DataFrame size estimates from query plan statistics, without reading the data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from portledger.session import BROADCAST_BYTES


def estimated_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate, which is based on file sizes for a scan and tends to be far too high for a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within both the library's and the cluster's broadcast join thresholds."""
    spark = df.sparkSession
    cluster_threshold = (
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= min(BROADCAST_BYTES.get(spark), cluster_threshold)
