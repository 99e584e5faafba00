"""Compressed offset set with rank and select, based on Lemire et al., "Roaring bitmaps" (2018).

Offsets with the same high bits (all but the low 16) share a container: a sorted array for sparse
data, a bitmap for dense data, or a run-length encoding, whichever is smallest. Finding the k-th
offset takes one binary search over the containers' cumulative cardinalities and one select within
the matching container.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

_LOW_BITS = 16
_CONTAINER_SPAN = 2**_LOW_BITS
_BITMAP_BYTES = _CONTAINER_SPAN // 8


class ArrayContainer:
    """Container that stores its values as a sorted array."""

    def __init__(self, values: np.ndarray):
        self.values = values.astype(np.uint16)

    def rank(self, values: np.ndarray) -> np.ndarray:
        """Return the number of members less than each value."""
        return self.values.searchsorted(values)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the member at each zero-based rank."""
        return self.values[ranks]


class BitmapContainer:
    """Container that stores one bit per value, packed into 64-bit words."""

    def __init__(self, is_member: np.ndarray):
        packed_bytes = np.packbits(is_member, bitorder="little")
        self.words = np.pad(packed_bytes, (0, _BITMAP_BYTES - len(packed_bytes))).view(
            "<u8"
        )

    def rank(self, values: np.ndarray) -> np.ndarray:
        """Return the number of members less than each value."""
        word_idx, bit_idx = np.divmod(values, 64)
        lower_bits = self.words[word_idx] & ((1 << bit_idx.astype(np.uint64)) - 1)
        return _exclusive_cumsum(np.bitwise_count(self.words))[
            word_idx
        ] + np.bitwise_count(lower_bits)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the member at each zero-based rank."""
        word_idx, local_ranks = _locate_ranks(
            _exclusive_cumsum(np.bitwise_count(self.words)), ranks
        )
        bits = np.unpackbits(
            self.words[word_idx, None].view(np.uint8), axis=1, bitorder="little"
        )
        return 64 * word_idx + (
            bits.cumsum(axis=1, dtype=np.uint8) > local_ranks[:, None]
        ).argmax(axis=1)


class RunContainer:
    """Container that stores the start and length of each run of consecutive values."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray):
        self.starts = starts.astype(np.uint16)
        # Store length - 1 so that a run spanning the whole container still fits in 16 bits.
        self.further = (ends - starts - 1).astype(np.uint16)

    def rank(self, values: np.ndarray) -> np.ndarray:
        """Return the number of members less than each value."""
        lengths = self.further + np.int64(1)
        run_idx = np.maximum(self.starts.searchsorted(values, side="right") - 1, 0)
        return _exclusive_cumsum(lengths)[run_idx] + np.clip(
            values - self.starts[run_idx], 0, lengths[run_idx]
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the member at each zero-based rank."""
        run_idx, local_ranks = _locate_ranks(
            _exclusive_cumsum(self.further + np.int64(1)), ranks
        )
        return self.starts[run_idx] + local_ranks


Container = ArrayContainer | BitmapContainer | RunContainer


class BoundarySet:
    """Set of the offsets where `is_member` is true, with vectorized `rank` and `select`."""

    def __init__(self, is_member: np.ndarray):
        chunks = [
            is_member[start : start + _CONTAINER_SPAN]
            for start in range(0, len(is_member) + 1, _CONTAINER_SPAN)
        ]
        self.containers = [_smallest_container(chunk) for chunk in chunks]
        self.before = _exclusive_cumsum(
            np.array([np.count_nonzero(chunk) for chunk in chunks])
        )

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        """Return the number of members less than each offset."""
        keys, low_bits = np.divmod(offsets, _CONTAINER_SPAN)
        ranks = self.before[keys]
        for key, indices in _group_indices_by_key(keys):
            ranks[indices] += self.containers[key].rank(low_bits[indices])
        return ranks

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the member at each zero-based rank."""
        keys, local_ranks = _locate_ranks(self.before, ranks)
        offsets = keys * _CONTAINER_SPAN
        for key, indices in _group_indices_by_key(keys):
            offsets[indices] += self.containers[key].select(local_ranks[indices])
        return offsets


def _smallest_container(is_member: np.ndarray) -> Container:
    transitions = np.diff(is_member, prepend=False, append=False)
    array_bytes = 2 * np.count_nonzero(is_member)
    run_bytes = 2 * np.count_nonzero(transitions)
    if run_bytes < min(array_bytes, _BITMAP_BYTES):
        return RunContainer(*np.flatnonzero(transitions).reshape(-1, 2).T)
    if array_bytes <= _BITMAP_BYTES:
        return ArrayContainer(np.flatnonzero(is_member))
    return BitmapContainer(is_member)


def _exclusive_cumsum(counts: np.ndarray) -> np.ndarray:
    return counts.cumsum(dtype=np.int64) - counts


def _locate_ranks(
    prefix_counts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each rank to (segment index, local rank), given the member count before each segment."""
    segment_idx = prefix_counts.searchsorted(ranks, side="right") - 1
    return segment_idx, ranks - prefix_counts[segment_idx]


def _group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with the indices where it occurs."""
    order = keys.argsort(kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    for key, (start, end) in zip(unique_keys, pairwise([*starts, len(keys)])):
        yield key, order[start:end]
