"""Temperature sampling: smooth the sources' token shares and sample a training mix with the resulting weights.

A source's weight is its token share raised to an exponent and normalised: 1 keeps the natural distribution, and 0
weights all sources equally. Its documents are hashed into blocks, and each epoch over the source visits the blocks
in a new pseudo-random order until its token quota is used up. Planning uses only counts per source and block, so
a large source is distributed over many tasks. The plan reduces to one row per source holding its sampling cutoff,
which is used to filter and replicate the documents without shuffling them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from portledger.llm.frames import pack_row, unpack_row
from portledger.llm.texts import word_count
from portledger.operators.joins import lookup
from portledger.scratch import materialize

# Each job evaluates the midpoints of six bisection steps, so four jobs determine the exponent to 24 bits.
_HALVINGS_PER_JOB, _JOBS = 6, 4
# Each epoch's permutation is split into range buckets by this many leading bits, to compute running totals in parallel.
_RANGE_BUCKET_BITS = 10
# The sort order in which a source's documents are sampled.
_SAMPLING_ORDER = ("epoch", "turn", "block", "rank")


@dataclass(frozen=True)
class MixConfig:
    """Sampling parameters for a training mix.

    `budget` is the size of the mix, as a multiple of the corpus token count. The exponent is lowered from 1 until
    the weights reach `target_entropy` (1 for equal weights) or a source would be read more than `max_epochs` times.
    """

    budget: float = 1.0
    target_entropy: float = 1.0
    max_epochs: float = 4.0
    block_tokens: int = 2**14
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "the budget must be positive and within max_epochs times the corpus"
            )


def mix_sources(
    documents: DataFrame,
    config: MixConfig = MixConfig(),
    tokens: Column | None = None,
    source_col: str = "source",
    key_col: str = "doc_id",
    positions: bool = True,
) -> DataFrame:
    """Return one row per sampled occurrence of a document. `tokens` is its size, by default the word count of `text`.

    Adds or replaces `source_weight`, `epoch` (0-based), `block` and `mix_position` (0 to 1). Sorting by
    `mix_position` interleaves whole blocks from all sources in proportion to their weights. That column requires a
    join on block, which shuffles the rows of a large corpus; set `positions=False` to omit it.

    Each source meets its quota to within half a document, and the sample counts of any two of its documents differ
    by at most one. A null source is treated as a regular source. A null or negative size counts as 0: such rows are
    sampled with their block, and a source with no tokens is excluded. Rows that share a key, including null, are
    sampled together. The result depends on the seed, but not on row order or partitioning.
    """
    token_count = greatest(
        (word_count(col("text")) if tokens is None else tokens).cast("long"), lit(0)
    )
    # Wrap the source in a struct for null-safe joins: structs compare equal even if they contain nulls.
    sampling_keys = {
        "source": struct(col(source_col).alias("name")),
        "rank": xxhash64(lit(config.seed), key_col),
    }
    ranked = materialize(
        pack_row(documents, tokens=token_count, **sampling_keys).drop("row")
    )
    source_sizes = materialize(
        ranked.groupBy("source")
        .agg(F.sum("tokens").alias("tokens"))
        .filter("tokens > 0")
    )
    num_blocks = ceil(col("source_tokens") / config.block_tokens)
    sources = materialize(
        compute_source_weights(source_sizes, config).withColumn("blocks", num_blocks)
    )

    def assign_blocks(df: DataFrame, source_plans: DataFrame) -> DataFrame:
        joined = lookup(
            df, source_plans, "source", "inner", spread_by=["rank"], skew_of=ranked
        )
        return joined.withColumn("block", pmod("rank", "blocks"))

    schedule = _build_schedule(assign_blocks(ranked, sources), config.seed)
    cutoffs = schedule.groupBy("source").agg(
        F.max(struct(*_SAMPLING_ORDER)).alias("stop")
    )
    sampled = (
        assign_blocks(
            pack_row(documents, **sampling_keys),
            materialize(sources.join(cutoffs, "source")),
        )
        .withColumn("epoch", explode(sequence(lit(0), "stop.epoch")))
        .withColumn("turn", _block_shuffle_key(config.seed))
        .filter(struct(*_SAMPLING_ORDER) <= col("stop"))
    )
    output_cols = ["source_weight", "epoch", "block"]
    if positions:
        join_keys = ["source", "epoch", "block"]
        sampled = sampled.join(schedule.select(*join_keys, "mix_position"), join_keys)
        output_cols.append("mix_position")
    return unpack_row(sampled, {name: col(name) for name in output_cols})


def compute_source_weights(source_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute `source_tokens`, `exponent`, `source_weight` and token `quota` from each `source`'s positive `tokens`."""
    low, high, norm, total_tokens = 0.0, 1.0, 1.0, 0
    for _ in range(_JOBS):
        trials = _evaluate_exponents(
            source_sizes,
            np.linspace(low, high, 2**_HALVINGS_PER_JOB + 1).tolist(),
            config,
        )
        if not trials:
            break
        first_feasible = next(
            (index for index, trial in enumerate(trials) if not trial.too_flat), None
        )
        high, norm, total_tokens, _ = trials[
            -1 if first_feasible is None else first_feasible
        ]
        if not first_feasible:
            break
        low = trials[first_feasible - 1].exponent
    weight = F.pow("tokens", lit(high)) / norm
    quota = least(
        F.round(weight * (config.budget * total_tokens)),
        floor(col("tokens") * float(config.max_epochs)),
    )
    return source_sizes.select(
        "source",
        col("tokens").alias("source_tokens"),
        lit(high).alias("exponent"),
        weight.alias("source_weight"),
        quota.cast("long").alias("quota"),
    )


def _evaluate_exponents(
    source_sizes: DataFrame, exponents: list[float], config: MixConfig
) -> list:
    """Return sorted rows of exponent, normaliser, total tokens, and whether the entropy or epoch limit is exceeded.

    Entropy and epoch count both decrease as the exponent increases. The sources are aggregated in Spark rather than
    collected to the driver, since there may be one per host.
    """
    raw_weight = F.pow("tokens", "exponent")
    stats = (
        source_sizes.select("tokens", explode(lit(exponents)).alias("exponent"))
        .groupBy("exponent")
        .agg(
            F.sum(raw_weight).alias("norm"),
            F.sum("tokens").alias("total"),
            F.sum(raw_weight * log(raw_weight)).alias("log_terms"),
            F.max(raw_weight / col("tokens")).alias("densest"),
            log(count("*")).alias("greatest_entropy"),
        )
    )
    tolerance = 1 + math.ulp(1.0) * 2**10
    exceeds_entropy = expr(
        "ln(norm) - log_terms / norm"
    ) > tolerance * config.target_entropy * col("greatest_entropy")
    exceeds_epochs = (
        expr("densest / norm * total") * config.budget > tolerance * config.max_epochs
    )
    return sorted(
        stats.select(
            "exponent",
            "norm",
            "total",
            (exceeds_entropy | exceeds_epochs).alias("too_flat"),
        ).collect()
    )


def _block_shuffle_key(seed: int) -> Column:
    """Return the pseudo-random sort key of a block within one epoch of its source."""
    return xxhash64(lit(seed), "source", "epoch", "block")


def _build_schedule(df: DataFrame, seed: int) -> DataFrame:
    """Return one row per sampled block and `epoch`, with its `turn`, `mix_position` and inclusive `rank` cutoff."""
    blocks = df.groupBy("source", "block", "source_tokens", "quota").agg(
        F.sum("tokens").alias("tokens")
    )
    epochs = explode(sequence(lit(0), expr("int((quota - 1) div source_tokens)")))
    permuted = materialize(
        blocks.filter("quota > 0")
        .withColumn("epoch", epochs)
        .withColumn("turn", _block_shuffle_key(seed))
        .withColumn("stretch", shiftright("turn", 64 - _RANGE_BUCKET_BITS))
    )
    epoch_keys = ["source", "epoch"]
    bucket_keys = ["source", "epoch", "stretch"]
    bucket_totals = permuted.groupBy(*bucket_keys).agg(F.sum("tokens").alias("tokens"))
    bucket_offsets = bucket_totals.select(
        *bucket_keys, _preceding_token_count(epoch_keys, "stretch").alias("start")
    )
    tokens_used = expr("epoch * source_tokens + start") + _preceding_token_count(
        bucket_keys, "turn", "block"
    )
    scheduled = permuted.join(bucket_offsets, bucket_keys).withColumn(
        "room", col("quota") - tokens_used
    )
    scheduled = materialize(scheduled.filter("room >= 0"))

    # At most one block per source exceeds the remaining quota. Truncate it at a document boundary.
    partial_blocks = scheduled.filter("tokens > room").drop("tokens")
    partial_rows = lookup(
        df.select("source", "block", "rank", "tokens"),
        partial_blocks,
        ["source", "block"],
        "inner",
    )
    truncated_blocks = (
        partial_rows.groupBy(*partial_blocks.columns, "rank")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn(
            "middle", _preceding_token_count(["source"], "rank") + col("tokens") / 2
        )
        .filter("middle <= room")
        .groupBy(*partial_blocks.columns)
        .agg(F.max("rank").alias("rank"))
    )
    full_blocks = (
        scheduled.filter("tokens <= room")
        .drop("tokens")
        .withColumn("rank", lit(2**63 - 1))
    )
    position = expr("(quota - room) / quota AS mix_position")
    return materialize(
        full_blocks.unionByName(truncated_blocks).select(
            "source", *_SAMPLING_ORDER, position
        )
    )


def _preceding_token_count(partition_cols: list[str], *order_cols: str) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum("tokens").over(window), lit(0))
