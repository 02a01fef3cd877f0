"""Transform Arrow binary arrays segment by segment, caching the result for each distinct segment."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A cache is cleared when its keys use more memory than this.
_MEMO_BYTES = 12 * 2**20


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's offsets, rebased to 0, and a zero-copy view of its data buffer."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def from_bytes(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_segments(segments: pa.Array, boundaries: np.ndarray) -> pa.Array:
    """Concatenate the segments between each pair of consecutive boundaries."""
    offsets, data = get_binary_buffers(segments)
    return from_bytes(offsets[boundaries], data)


def map_segments(
    values: pa.Array,
    split_offsets: np.ndarray,
    transform: Callable[[pa.Array], pa.Array],
) -> pa.Array:
    """Split the values into segments, transform the non-empty ones, and concatenate the results per value.

    `split_offsets` are byte positions in the data buffer returned by `get_binary_buffers`.
    """
    offsets, data = get_binary_buffers(values)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[split_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return concat_segments(
        transform(from_bytes(boundaries, data)), np.searchsorted(boundaries, offsets)
    )


class BoundedCache:
    """Memory-bounded cache of a single function's results, keyed by byte string."""

    def __init__(self):
        self._forget()

    def _forget(self) -> None:
        self._known = self._results = pa.array([], pa.binary())

    def map(
        self, func: Callable[[pa.Array], Iterable[pa.Array]], segments: pa.Array
    ) -> pa.Array:
        """Return the result for each segment. `func` receives the cache misses and yields results in any chunk size."""
        if self._known.nbytes > _MEMO_BYTES:
            self._forget()
        encoded = segments.dictionary_encode()
        # Look up the cached keys in this batch's smaller dictionary, which keeps the hash table small.
        matches = pc.index_in(self._known, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1, np.int32)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        if len(misses := encoded.dictionary.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
            self._results = pa.concat_arrays([self._results, *func(misses)])
            self._known = pa.concat_arrays([self._known, misses])
        return self._results.take(cache_indices).take(encoded.indices)
