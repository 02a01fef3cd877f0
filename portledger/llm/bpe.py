"""Byte-level BPE encoding and decoding, implemented as DuckDB queries inside each Spark partition.

Texts are pre-tokenized into words by `SPLIT_PATTERN`. Each word that is not in the partition's cache is exploded
into one row per byte. A recursive query joins these rows to the merge table and merges each word's leftmost
lowest-rank pair until no mergeable pair remains. An ordered aggregation decodes ids to bytes. No shuffle is needed.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator, Mapping
from itertools import filterfalse
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr

from portledger.llm.frames import pack_row, unpack_row
from portledger.llm.pieces import (
    BoundedCache,
    get_binary_buffers,
    from_bytes,
    concat_segments,
    map_segments,
)
from portledger.llm.texts import (
    slice_by_size,
    decode_texts,
    nondeterministic_arrow_udf,
    iter_text_slices,
    to_utf8_bytes,
)

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)
_LETTER_OR_DIGIT = regex.compile(r"[\p{L}\p{N}]")

# Possible first bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3")

# Bound task memory by limiting the bytes of text processed at once and the input rows per query.
_SLICE_BYTES = 2**21
_MAX_QUERY_ROWS = 100_000
# Words longer than stride + overlap bytes are merged in sliding windows of that size.
_STRIDE, _OVERLAP = 192, 64

# Two tokens can merge if their concatenated bytes form a token. That token's id is the rank of the merge.
MERGE_TABLE_SQL = """
CREATE TABLE merges AS
SELECT head.id AS token, tail.id AS follower, whole.id AS merged
FROM (SELECT id, digits, unnest(range(2, length(digits), 2)) AS split FROM vocabulary) AS whole
JOIN vocabulary AS head ON head.digits = left(whole.digits, split)
JOIN vocabulary AS tail ON tail.digits = substr(whole.digits, split + 1)
"""

# Each row is a token at bytes [start, stop) of a word. Storing the next token in `follower` avoids a window function:
# a merge drops the pair's left token, extends the right one and updates the preceding token's `follower`.
APPLY_MERGES_SQL = """
WITH RECURSIVE tokens AS (
    SELECT word, start, start + 1 AS stop, token, follower, merged, false AS settled
    FROM bytes LEFT JOIN merges USING (token, follower)
    UNION ALL
    SELECT word, start, stop, token, follower, merged, settled
    FROM (
        SELECT
            word,
            if(start = seam, first_byte, start) AS start,
            stop,
            if(start = seam, least_rank, token) AS token,
            if(stop = first_byte, least_rank, follower) AS follower,
            least_rank IS NULL AS settled
        FROM tokens
        JOIN (
            SELECT
                word,
                min(merged) AS least_rank,
                (min(merged * 4294967296 + start) & 4294967295)::INTEGER AS first_byte,
                (min(merged * 4294967296 + stop) & 4294967295)::INTEGER AS seam
            FROM tokens
            WHERE NOT settled
            GROUP BY word
        ) USING (word)
        WHERE start IS DISTINCT FROM first_byte
    )
    LEFT JOIN merges USING (token, follower)
)
SELECT word, start, stop, token FROM tokens WHERE settled ORDER BY word, start
"""

# Out-of-vocabulary ids decode to U+FFFD.
DECODE_SQL = """
SELECT unhex(string_agg(coalesce(digits, 'efbfbd'), '' ORDER BY place)) AS content
FROM ids LEFT JOIN vocabulary USING (id)
GROUP BY run
ORDER BY run
"""


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a vocabulary file on the submitting machine. Each line holds a base64 token and its rank, which is its id."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    documents: DataFrame, ranks: Mapping[bytes, int], text_col: str = "text"
) -> DataFrame:
    """Add a `token_ids` column, replacing any existing one. All rows are kept, including duplicates.

    Texts are encoded without truncation or special tokens. A null or empty text yields an empty array, and
    malformed UTF-8 is encoded as U+FFFD.
    """

    def encode_batches(codec: Codec, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches, _SLICE_BYTES):
            offsets, data = get_binary_buffers(codec.encode(texts))
            yield pa.ListArray.from_arrays(offsets // 4, data.view("<i4"))

    encode_udf = _make_codec_udf(documents, ranks, encode_batches, "array<int>")
    return documents.withColumn("token_ids", encode_udf(to_utf8_bytes(col(text_col))))


def decode(
    df: DataFrame, ranks: Mapping[bytes, int], token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add a binary `decoded` column. A null array is treated as empty, and a null or unknown id decodes to U+FFFD."""

    def decode_batches(codec: Codec, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for ids in slice_by_size(
                batch, 4 * batch.value_lengths().to_numpy(), _SLICE_BYTES
            ):
                offsets = ids.offsets.to_numpy()
                yield codec.decode(
                    from_bytes(
                        4 * (offsets - offsets[0]),
                        ids.flatten().fill_null(-1).to_numpy(),
                    )
                )

    decode_udf = _make_codec_udf(df, ranks, decode_batches, "binary")
    return df.withColumn(
        "decoded",
        decode_udf(coalesce(col(token_ids_col).try_cast("array<int>"), array())),
    )


def encode_and_decode(
    documents: DataFrame, ranks: Mapping[bytes, int], text_col: str = "text"
) -> DataFrame:
    """Encode as `encode` does and decode in the same pass, so that a job can verify a lossless round trip.

    Adds `n_tokens`, `packed_ids` (little-endian uint32, the layout that trainers memory-map) and `decoded`.
    """

    def round_trip_batches(
        codec: Codec, batches: Iterator[pa.Array]
    ) -> Iterator[pa.Array]:
        for ids in map(codec.encode, iter_text_slices(batches, _SLICE_BYTES)):
            yield pa.StructArray.from_arrays(
                [ids, codec.decode(ids)], ["packed_ids", "decoded"]
            )

    round_trip_udf = _make_codec_udf(
        documents, ranks, round_trip_batches, "packed_ids binary, decoded binary"
    )
    return unpack_row(
        pack_row(documents, trip=round_trip_udf(to_utf8_bytes(col(text_col)))),
        {
            "n_tokens": expr("length(trip.packed_ids) div 4"),
            "packed_ids": col("trip.packed_ids"),
            "decoded": col("trip.decoded"),
        },
    )


def _make_codec_udf(
    df: DataFrame, ranks: Mapping[bytes, int], batch_fn: Callable, result_type: str
) -> Callable[..., Column]:
    """Build a UDF that runs `batch_fn` with one codec per partition. The vocabulary is fixed-size, so it is broadcast."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    broadcast_ranks = df.sparkSession.sparkContext.broadcast(ranks)

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with duckdb.connect(config={"threads": 1, "temp_directory": ""}) as database:
            for result in batch_fn(Codec(database, broadcast_ranks.value), batches):
                # Arrow's pool otherwise retains freed memory, which DuckDB cannot reuse.
                pa.default_memory_pool().release_unused()
                yield result

    return nondeterministic_arrow_udf(process_partition, result_type)


class Codec:
    """Encodes texts to packed token ids and decodes them, using a per-partition in-memory database."""

    def __init__(self, database: duckdb.DuckDBPyConnection, ranks: Mapping[bytes, int]):
        self._database, self._ranks = database, ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._opening_ids = np.array(
            [rank for token, rank in ranks.items() if token.startswith(b" ")], np.int32
        )
        self._phrases = BoundedCache()
        self._words = BoundedCache()
        self._runs = BoundedCache()
        vocabulary = pa.table(
            {
                "id": pa.array(ranks.values(), pa.int32()),
                "digits": [token.hex() for token in ranks],
            }
        )
        database.from_arrow(vocabulary).create("vocabulary")
        database.execute(MERGE_TABLE_SQL)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts to packed ids, first splitting at spaces before non-whitespace, which always start a word."""
        _, data = get_binary_buffers(texts)
        space_offsets = np.flatnonzero(data[:-1] == ord(" "))
        split_offsets = space_offsets[
            ~np.isin(data[space_offsets + 1], _WHITESPACE_LEAD_BYTES)
        ]
        return map_segments(
            texts,
            split_offsets,
            lambda phrases: self._phrases.map(self._encode_phrases, phrases),
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode packed ids in runs split at tokens with a leading space, since most runs repeat and can be cached."""
        _, data = get_binary_buffers(packed_ids)
        split_offsets = 4 * np.flatnonzero(np.isin(data.view("<i4"), self._opening_ids))
        return map_segments(
            packed_ids,
            split_offsets,
            lambda runs: self._runs.map(self._decode_runs, runs),
        )

    def _decode_runs(self, runs: pa.Array) -> Iterator[pa.Array]:
        for batch in iter_text_slices([runs], 4 * _MAX_QUERY_ROWS):
            run_indices, positions, ids = _explode_binary(batch, np.dtype("<i4"))
            self._database.register(
                "ids", pa.table({"run": run_indices, "place": positions, "id": ids})
            )
            yield from self._database.sql(DECODE_SQL).to_arrow_table()["content"].chunks

    def _encode_phrases(self, phrases: pa.Array) -> Iterator[pa.Array]:
        words = pa.array(
            _pretokenize(decode_texts(phrases)),
            pa.list_(pa.binary()),
            size=len(phrases),
        )
        yield concat_segments(
            self._words.map(self._encode_words, words.values), words.offsets.to_numpy()
        )

    def _encode_words(self, words: pa.Array) -> Iterator[pa.Array]:
        for batch in iter_text_slices([words], _MAX_QUERY_ROWS):
            pre_encoded = pa.array(
                map(self._encode_apart, batch.to_pylist()), pa.binary()
            )
            rows = self._contract(pc.if_else(pre_encoded.is_null(), batch, b""))
            offsets = 4 * np.searchsorted(rows["word"], np.arange(len(batch) + 1))
            yield pc.coalesce(
                pre_encoded, from_bytes(offsets, rows["token"].astype("<i4"))
            )

    def _encode_apart(self, word: bytes) -> bytes | None:
        """Return packed ids for a long word or a vocabulary token (even one unreachable by merges), otherwise None."""
        if word in self._ranks:
            return self._ranks[word].to_bytes(4, "little")
        if len(word) > _STRIDE + _OVERLAP:
            return np.array(self._merge_in_windows(word), "<i4").tobytes()
        return None

    def _contract(self, words: pa.Array) -> dict[str, np.ndarray]:
        """Apply merges until none remain and return the tokens in order, as `word`, `start`, `stop` and `token` arrays."""
        word_indices, positions, data = _explode_binary(words, np.dtype(np.uint8))
        token_ids = self._byte_ids[data]
        next_ids = pa.array(np.roll(token_ids, -1), mask=np.roll(positions, -1) == 0)
        rows = pa.table(
            {
                "word": word_indices,
                "start": positions,
                "token": token_ids,
                "follower": next_ids,
            }
        )
        return (
            self._database.register("bytes", rows)
            .execute(APPLY_MERGES_SQL)
            .fetchnumpy()
        )

    def _merge_in_windows(self, word: bytes) -> list[int]:
        """Encode a long word in overlapping windows, since one merge per iteration would take quadratic time.

        A token sequence is a valid encoding if and only if every adjacent pair is the encoding of its own bytes,
        so the encodings of overlapping windows can be stitched together at any shared token. If they share none,
        the remaining windows are realigned to a token boundary, and widened if that also fails.
        """
        tokens: dict[tuple[int, int], int] = {}
        encoded_bytes, stride, overlap, batch_size = 0, _STRIDE, _OVERLAP, 16
        while encoded_bytes < len(word):
            first_offset = next(
                (
                    start
                    for start, _ in reversed(tokens)
                    if start <= encoded_bytes - overlap
                ),
                0,
            )
            offsets = range(first_offset, len(word), stride)[:batch_size]
            rows = self._contract(
                pa.array(
                    [word[offset : offset + stride + overlap] for offset in offsets]
                )
            )
            num_stitched = 0
            for offset in offsets:
                row_slice = slice(
                    *np.searchsorted(rows["word"], [num_stitched, num_stitched + 1])
                )
                spans = zip(
                    (rows["start"][row_slice] + offset).tolist(),
                    (rows["stop"][row_slice] + offset).tolist(),
                )
                if not _merge_window_tokens(
                    tokens, list(zip(spans, rows["token"][row_slice].tolist()))
                ):
                    break
                num_stitched += 1
            encoded_bytes = next(reversed(tokens))[1]
            if not num_stitched:
                stride, overlap = 2 * stride, 2 * overlap
            batch_size = max(1, min(4 * num_stitched, _MAX_QUERY_ROWS // stride))
        return list(tokens.values())


def _pretokenize(phrases: list[str]) -> Iterator[list[str]]:
    """Split each phrase into words.

    `regex` recognises letters and digits that are unassigned in Unicode 16, which both tiktoken and Arrow follow.
    These are replaced with a non-alphanumeric placeholder during matching, so that they are treated as symbols.
    """
    chars = "".join(set("".join(filterfalse(str.isascii, phrases))))
    alnum_chars = pa.array(_LETTER_OR_DIGIT.findall(chars), pa.string())
    unassigned_chars = alnum_chars.filter(
        pc.invert(pc.utf8_is_alnum(alnum_chars))
    ).to_pylist()
    if not unassigned_chars:
        return map(_SPLIT_REGEX.findall, phrases)
    placeholders = dict.fromkeys(map(ord, unassigned_chars), "\ufffd")
    return (
        [
            phrase[slice(*match.span())]
            for match in _SPLIT_REGEX.finditer(phrase.translate(placeholders))
        ]
        for phrase in phrases
    )


def _explode_binary(
    values: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Explode binary values into `dtype` elements, returning arrays of value index, position in the value and element."""
    offsets, data = get_binary_buffers(values)
    offsets = offsets // dtype.itemsize
    value_indices = np.repeat(np.arange(len(values), dtype=np.int32), np.diff(offsets))
    return (
        value_indices,
        np.arange(len(value_indices), dtype=np.int32) - offsets[value_indices],
        data.view(dtype),
    )


def _merge_window_tokens(
    tokens: dict[tuple[int, int], int], window: list[tuple[tuple[int, int], int]]
) -> bool:
    """Splice the window into `tokens` (ids keyed by span) at the first shared span, and return whether it succeeded."""
    splice_index = next(
        (i for i, (span, _) in enumerate(window) if span in tokens or span[0] == 0),
        None,
    )
    if splice_index is None:
        return False
    start = window[splice_index][0][0]
    while tokens and next(reversed(tokens))[0] >= start:
        tokens.popitem()
    tokens.update(window[splice_index:])
    return True
