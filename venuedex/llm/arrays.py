"""NumPy helpers for ragged arrays stored as flat values and offsets.

``offsets`` always has one more entry than there are lists: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each value's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers. Empty lists sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def iter_blocks(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive lists totaling at most ``max_size`` values. An oversized list gets its own block."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers. Packing key and index into one int64 is over twice as fast."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sliding_window_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the minimum hash in each sliding window, taking the leftmost on ties.

    Only the upper half of each hash's bits is compared. Hashes must be unsigned, and positions must fit the lower half.
    """
    half_bits = 4 * hashes.itemsize
    packed_mins = (hashes >> half_bits << half_bits) | np.arange(
        len(hashes), dtype=hashes.dtype
    )
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        packed_mins = np.minimum(packed_mins[:-step], packed_mins[step:])
        current_size += step
    return (packed_mins & (1 << half_bits) - 1).view(f"i{hashes.itemsize}")


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unnest(lists: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Flatten lists of numeric structs into parent row indices, then one array per field. Null lists count as empty."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    row_indices = parent_indices(
        lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    )
    return [
        row_indices,
        *(field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()),
    ]


class Spans(NamedTuple):
    """Half-open intervals over a flat values array. ``owner`` is the index of the list containing each span."""

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def from_lists(
        cls, lists: pa.Array | pa.ChunkedArray, offsets: np.ndarray
    ) -> Spans:
        """Build spans from per-owner lists of relative positions. Inverse of ``to_lists``."""
        owner, start, end = unnest(lists)
        return cls(owner, start + offsets[owner], end + offsets[owner])

    def merged(self) -> Spans:
        """Merge overlapping or adjacent spans with the same owner, and return them sorted by start."""
        order = stable_argsort(self.start)
        owner = self.owner[order]
        start = self.start[order]
        running_max_end = np.maximum.accumulate(self.end[order])
        group_offsets = run_offsets(
            owner, np.cumsum(start > np.roll(running_max_end, 1))
        )
        return Spans(
            owner[group_offsets[:-1]],
            start[group_offsets[:-1]],
            running_max_end[group_offsets[1:] - 1],
        )

    def covered(self, owner_count: int) -> np.ndarray:
        """Count the covered positions per owner. The spans must already be merged."""
        return list_sums(self.end - self.start, self._per_owner(owner_count))

    def to_lists(self, offsets: np.ndarray) -> pa.ListArray:
        """Convert merged spans to one list per owner, with positions relative to the owner's start offset."""
        base_offsets = offsets[self.owner]
        spans = pa.StructArray.from_arrays(
            [self.start - base_offsets, self.end - base_offsets], ["start", "end"]
        )
        return list_array(self._per_owner(len(offsets) - 1), spans)

    def _per_owner(self, owner_count: int) -> np.ndarray:
        return np.searchsorted(self.owner, np.arange(owner_count + 1))
