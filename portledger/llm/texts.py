"""Helpers for applying Arrow UDFs to text columns. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Intermediate arrays are many times larger than the input text, so batches are processed in slices of about this size.
SLICE_BYTES = 2**20


def to_utf8_bytes(text: Column) -> Column:
    """Cast text to binary so that malformed UTF-8 passes through Arrow unchanged. Null is treated as empty."""
    return coalesce(text.cast("string"), lit("")).cast("binary")


def decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def slice_by_size(
    values: pa.Array, sizes: np.ndarray, limit: int
) -> Iterator[pa.Array]:
    """Yield consecutive slices with a total size of at most `limit`. An oversized value gets its own slice."""
    end_offsets, start = np.cumsum(sizes), 0
    while start < len(values):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets, end_offsets[start] - sizes[start] + limit, side="right"
                )
            ),
        )
        yield values[start:stop]
        start = stop


def iter_text_slices(
    batches: Iterable[pa.Array], limit: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split batches into arrays of bounded size, preserving order and never splitting a text."""
    for texts in batches:
        yield from slice_by_size(texts, pc.binary_length(texts).to_numpy(), limit)


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column, result_type: str
) -> Column:
    """Apply `func` as an Arrow UDF. It receives an array of UTF-8 encoded texts and returns one value per text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, iter_text_slices(batches))

    return nondeterministic_arrow_udf(apply, result_type)(to_utf8_bytes(text))


def nondeterministic_arrow_udf(
    func: Callable, result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF marked nondeterministic, so Catalyst does not re-evaluate it in filters on its result."""
    return arrow_udf(func, result_type).asNondeterministic()


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Iterable[int]
) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def word_count(text: Column) -> Column:
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array([len(text.split()) for text in texts.to_pylist()], pa.int64())

    return map_texts(count_words, text, "bigint")
