"""Heavy-hitter detection with mergeable Misra-Gries summaries (Agarwal et al., PODS 2012).

Exact counting shuffles one row per distinct key, and most keys are rare. Instead, each task keeps a
fixed number of counters, and only those are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

_ROWS_PER_MERGE = 500_000


def count_frequent(df: DataFrame, keys: Sequence[str], error: float) -> DataFrame:
    """Return a count `estimate` per key that never overcounts, and undercounts by at most `error` times the total rows.

    Keys with an estimate of 0 are omitted.
    """
    keys, max_counters = list(keys), math.ceil(1 / error)

    def merge_summaries(summaries: list[pa.Table]) -> pa.Table:
        merged = (
            pa.concat_tables(summaries)
            .group_by(keys, use_threads=False)
            .aggregate([("estimate", "sum")])
        )
        counts = merged["estimate_sum"].to_numpy()
        if len(counts) > max_counters:
            counts = counts - np.partition(counts, -max_counters - 1)[-max_counters - 1]
        return pa.table(
            [*merged.select(keys).columns, counts], [*keys, "estimate"]
        ).filter(counts > 0)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries, buffered_rows = [], 0
        for batch in batches:
            summaries.append(
                pa.table(
                    [*batch.columns, np.ones(batch.num_rows, np.int64)],
                    [*keys, "estimate"],
                )
            )
            buffered_rows += batch.num_rows
            if buffered_rows >= _ROWS_PER_MERGE:
                summaries = [merge_summaries(summaries)]
                buffered_rows = 0
        if summaries:
            yield from merge_summaries(summaries).to_batches()

    keys_df = df.select(*keys)
    schema = keys_df.withColumn("estimate", lit(0).cast("bigint")).schema.toNullable()
    return (
        keys_df.mapInArrow(summarize_partition, schema)
        .groupBy(*keys)
        .agg(F.sum("estimate").alias("estimate"))
    )
