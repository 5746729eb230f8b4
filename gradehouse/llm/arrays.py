"""Shared executor-side helpers for processing text batches as flat arrays of bytes and words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_SHORT_WORD_BYTES = 32
_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

SPANS_TYPE = "array<struct<start:bigint,stop:bigint>>"


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    mixed = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def fast_mix_inplace(values: np.ndarray) -> np.ndarray:
    """Apply a cheaper, in-place :func:`mix`, for hashes that don't need statistical randomness."""
    values ^= values >> 32
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 29
    return values


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort uint64 keys and return the sorted keys with their original indices.

    Sorting values is several times faster than argsort, so the indices are packed into the keys'
    low bits. A second pass reorders the few keys that differ only in those bits.
    """
    mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys & ~mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= mask
    order = packed.view(np.int64)
    sorted_keys = keys.take(order)
    if (sorted_keys[1:] >= sorted_keys[:-1]).all():
        return sorted_keys, order
    fixup_order = sorted_keys.argsort(kind="stable")
    return sorted_keys[fixup_order], order[fixup_order]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    shifts = (starts - counts.cumsum() + counts).repeat(counts)
    return shifts + np.arange(len(shifts))


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive equal values."""
    return runs_from_breaks(values[1:] != values[:-1], len(values))


def runs_from_breaks(breaks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return run starts and lengths for ``size`` elements, given a mask of breaks between them."""
    is_boundary = np.ones(size + 1, bool)
    is_boundary[1:-1] = breaks
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def merged(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    starts, stops = np.sort(starts), np.sort(stops)
    run_starts, counts = runs_from_breaks(starts[1:] > stops[:-1], len(starts))
    return starts[run_starts], stops[run_starts + counts - 1]


def build_span_lists(
    starts: np.ndarray, stops: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Group sorted ranges into a ``SPANS_TYPE`` list per text, relative to its start in ``bounds``."""
    list_offsets = np.searchsorted(starts, bounds)
    text_starts = bounds[:-1].repeat(np.diff(list_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, stops - text_starts], ["start", "stop"]
    )
    return pa.ListArray.from_arrays(list_offsets.astype(np.int32), spans)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary column and the offsets of its values."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def build_binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split an array of any dtype at ``bounds`` into binary values; inverts :func:`flatten_bytes`."""
    offsets = np.asarray(bounds, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 18, max_rows: int = 1 << 13
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``max_bytes`` of text. Oversized rows are kept whole."""
    for batch in batches:
        row_sizes = np.zeros(len(batch), np.int64)
        for column in batch.columns:
            if not pa.types.is_primitive(column.type):
                row_sizes += np.diff(flatten_bytes(column)[1])
        row_offsets = counts_to_offsets(np.maximum(row_sizes, max_bytes // max_rows))[
            :-1
        ]
        for start, count in zip(*find_runs(row_offsets // max_bytes)):
            yield batch.slice(start, count)


def is_not_blank(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace (space, or tab to carriage return)."""
    return (data != 0x20) & (data - 0x09 > 0x0D - 0x09)


class TokenizedBatch:
    """A batch of texts split into words: maximal runs of bytes that satisfy ``is_word_byte``.

    ``starts`` and ``stops`` index ``data``; text ``i`` has the words ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = is_not_blank,
    ):
        self.data, self.byte_bounds = flatten_bytes(texts)
        in_word = is_word_byte(self.data)
        is_continuation = np.zeros(len(in_word) + 1, bool)
        is_continuation[1:-1] = in_word[1:] & in_word[:-1]
        is_continuation[self.byte_bounds] = False
        self.starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        self.stops = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def holders(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.arange(len(self.counts)).repeat(self.counts)

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return word positions and text offsets, reserving a separator slot after each text."""
        return np.arange(len(self.starts)) + self.holders(), counts_to_offsets(
            self.counts + 1
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.stops - self.starts
        hashes = lengths.view(np.uint64) * GOLDEN_GAMMA
        hashes ^= windows[self.starts] & _LEADING_BYTE_MASKS.take(lengths, mode="clip")
        fast_mix_inplace(hashes)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunks = windows[self.starts[pending] + offset] & _LEADING_BYTE_MASKS.take(
                remaining, mode="clip"
            )
            hashes[pending] = fast_mix_inplace(hashes[pending] * GOLDEN_GAMMA + chunks)
            pending = pending[remaining > 8]
        hashes[pending] = hash_byte_ranges(
            self.data, self.starts[pending], self.stops[pending]
        )
        return hashes

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(counts_to_offsets(values)[self.bounds])


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range."""
    view = memoryview(data)
    hash_fn = xxhash.xxh3_64_intdigest
    digests = (
        hash_fn(view[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    )
    return np.fromiter(digests, np.uint64, len(starts))


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the polynomial hash of the window starting at each position, zero-padding the end."""
    window_hashes = hashes.copy()
    for shift in range(1, window_size):
        window_hashes *= GOLDEN_GAMMA
        window_hashes[:-shift] += hashes[shift:]
    return window_hashes
