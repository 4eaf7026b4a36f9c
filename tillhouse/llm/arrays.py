"""NumPy helpers for code that runs on executors."""

import numpy as np

# The multipliers of the SplitMix64 finalizer, and 2^64 divided by the golden ratio.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# `LOW_BYTE_MASKS[n]` selects the n low-order bytes of a uint64.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= _MIX_SECOND
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(prefix_hashes: np.ndarray, suffix_hashes: np.ndarray) -> np.ndarray:
    """Combine prefix and suffix hashes into one hash per sequence."""
    return mix64(prefix_hashes * GOLDEN_RATIO_64 + suffix_hashes)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset of `data`, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans may have any nonzero length."""
    lane_counts = (lengths + 7) >> 3
    offsets = positions_in_group(lane_counts) << 3
    remaining = np.repeat(lengths, lane_counts) - offsets
    values = (
        sliding_uint64(data)[np.repeat(starts, lane_counts) + offsets]
        & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return np.add.reduceat(
        combine_hashes(remaining.view(np.uint64), mix64(values)),
        sizes_to_offsets(lane_counts)[:-1],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(offsets: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the offsets of consecutive groups."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_group(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group, given the sizes of consecutive groups."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive rows that are equal in all `columns`."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def binary_search(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each of `values` in `sorted_array`, or -1 if not found."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)
