"""Helpers for processing Arrow batches of text within a task, with memory use independent of partition size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

ArrayFunction = Callable[[pa.Array], pa.Array]

SLICE_BYTES = 8 << 20
CACHE_BYTES = 32 << 20


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of a string or binary array, about ``limit`` bytes each. Values are never split."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit)) + 1
    return (
        values[start:end]
        for start, end in pairwise([0, *boundaries, len(values)])
        if start < end
    )


def map_texts(
    text: Column | str, func_factory: Callable[[], ArrayFunction], returns: str
) -> Column:
    """Apply a function to slices of ``text`` in an Arrow UDF. Each task calls ``func_factory`` once to build it."""

    @F.arrow_udf(returns)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = None
        for texts in batches:
            compute = compute or func_factory()
            yield from map(compute, iter_slices(texts.cast(pa.string())))

    return apply(text)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    filled = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one element per segment of ``values`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace. A null text yields an empty list."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return pa.ListArray.from_arrays(words.offsets, words.values)


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` between consecutive offsets. Empty segments sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(
        (len(non_empty), *values.shape[1:]), np.result_type(values, np.int64)
    )
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


class WordCache:
    """Memoizes an expensive per-word function so that a task computes it once per distinct word.

    The cache is cleared when it exceeds ``CACHE_BYTES``, which causes recomputation but does not affect results.
    """

    def __init__(self, compute: ArrayFunction):
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each word's index into the array of cached results, along with that array."""
        if self._words.nbytes + self._values.nbytes > CACHE_BYTES:
            self._words, self._values = self._words[:0], self._values[:0]
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = encoded.dictionary
        self._values = pa.concat_arrays(
            [self._values, self._compute(self._words[num_cached:])]
        )
        return encoded.indices.to_numpy()[num_cached:], self._values
