"""Near-duplicate detection with SimHash (Charikar, 2002).

Texts are read once to compute their fingerprints. Fingerprints are deduplicated before the similarity search, so a
group of exact duplicates costs no more than one document, and only eight-byte fingerprints and ids are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct, xxhash64

from portledger.llm.frames import pack_row, unpack_row
from portledger.llm.texts import map_texts
from portledger.llm.vantage import build_similarity_edges
from portledger.operators.components import connected_components
from portledger.operators.joins import lookup
from portledger.scratch import materialize

_SHINGLE_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Documents are linked if their fingerprints differ in at most `max_distance` bits.

    `shard_size` is the target number of fingerprints per task-local tree. It affects the plan, never the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    shard_size: int = 2**15


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text.

    A bit is set if it is set in the XXH64 hash of more than half of the text's word shingles, including repeats.
    Only ASCII letters are lowercased. A text with fewer than `shingle_words` words is treated as a single shingle.
    Null texts and texts without words have fingerprint 0.
    """

    def compute_simhash(content: bytes) -> int:
        words = content.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), "<u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
        )

    return map_texts(
        lambda texts: pa.array(map(compute_simhash, texts.to_pylist()), pa.int64()),
        text,
        "bigint",
    )


def near_duplicate_groups(
    documents: DataFrame,
    config: SimHash = SimHash(),
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Return `key`, `fingerprint` and `component_id` (the minimum key in the connected component) for each input row.

    Texts without words share fingerprint 0 and are linked like any others. Links depend only on the text, so keys
    may be duplicated or null; `component_id` is null only if every key in the group is null.
    """
    fingerprints = _compute_fingerprints(documents, config, text, key)
    representatives = materialize(
        _with_representatives(fingerprints, config).filter("rows > 1 OR own != leader")
    )
    component_ids = representatives.select(
        "fingerprint", col("leader.id").alias("component_id")
    )
    joined = lookup(
        fingerprints.select("id", "fingerprint"), component_ids, "fingerprint"
    )
    return joined.select(
        col("id").alias(key),
        "fingerprint",
        coalesce("component_id", "id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimHash = SimHash(),
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by `near_duplicate_groups`.

    The row with the minimum key is kept, nulls last. Ties are broken by a hash of the text. Among rows with the
    same key and text, an arbitrary one is kept.
    """
    representatives = _with_representatives(
        _compute_fingerprints(documents, config, text, key), config
    ).filter("own = leader")
    keys_to_keep = materialize(
        representatives.select(xxhash64("leader.id").alias("id"), "leader.content")
    )
    packed = pack_row(documents, id=xxhash64(key), content=xxhash64(text))
    return unpack_row(
        packed.dropDuplicates(keys_to_keep.columns).join(
            keys_to_keep, keys_to_keep.columns
        ),
        {},
    )


def _compute_fingerprints(
    documents: DataFrame, config: SimHash, text: str, key: str
) -> DataFrame:
    fingerprint_col = fingerprint(col(text), config.shingle_words).alias("fingerprint")
    return materialize(
        documents.select(
            col(key).alias("id"), xxhash64(text).alias("content"), fingerprint_col
        )
    )


def _with_representatives(fingerprints: DataFrame, config: SimHash) -> DataFrame:
    """Return each distinct `fingerprint` with its row count (`rows`) and representative rows.

    `own` is the first row with that fingerprint, and `leader` is the first row in its connected component.
    """
    first_row = F.min(struct(isnull("id").alias("unnamed"), "id", "content"))
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            first_row.alias("own"), count("*").alias("rows")
        )
    )
    edges = build_similarity_edges(distinct, config.max_distance, config.shard_size)
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = materialize(
        components.join(distinct.select("fingerprint", "own"), "fingerprint")
    )
    representatives = lookup(
        members,
        members.groupBy("component").agg(F.min("own").alias("leader")),
        "component",
        "inner",
    )
    joined = distinct.join(
        representatives.select("fingerprint", "leader"), "fingerprint", "left"
    )
    return joined.withColumn("leader", coalesce("leader", "own"))
