"""NumPy helpers for ragged arrays: flat values split into segments by ascending `offsets`."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of every value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the last axis; empty segments sum to zero."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((*values.shape[:-1], len(non_empty)), values.dtype)
    sums[..., non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], axis=-1)
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield `start, stop` chunks totalling at most `max_size`; an oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


def segment_value_counts(
    segment_ids: np.ndarray, values: np.ndarray, num_segments: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return offsets, sorted distinct values and counts per segment; `values` must be < 2**31."""
    keys, counts = np.unique(segment_ids << 31 | values, return_counts=True)
    offsets = np.searchsorted(keys, np.arange(num_segments + 1) << 31)
    return offsets, (keys & (2**31 - 1)).astype(np.int32), counts


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Convert offsets and flat values to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flat values of a numeric Arrow list array."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return (
        lengths_to_offsets(list_array.value_lengths().to_numpy()),
        list_array.flatten().to_numpy(),
    )


def mix64(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    keys = keys + np.uint64(0x9E3779B97F4A7C15)
    keys ^= keys >> np.uint64(30)
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(27)
    keys *= np.uint64(0x94D049BB133111EB)
    keys ^= keys >> np.uint64(31)
    return keys


def ngram_hashes(
    tokens: np.ndarray, offsets: np.ndarray, max_n: int
) -> Iterator[np.ndarray]:
    """For each n from 1 to `max_n`, yield the hashes of the n-grams starting at every position.

    N-grams are truncated at segment boundaries; use `remaining_lengths` to find the complete ones.
    """
    remaining = remaining_lengths(offsets)
    hashes = mix64(tokens.astype(np.uint64))
    yield hashes
    for shift in range(1, max_n):
        hashes = np.where(
            remaining > shift, mix64(hashes ^ np.roll(tokens, -shift)), hashes
        )
        yield hashes


def remaining_lengths(offsets: np.ndarray) -> np.ndarray:
    """Return the number of values from each position (inclusive) to the end of its segment."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])
