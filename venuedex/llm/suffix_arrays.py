"""In-memory construction of suffix arrays and longest common prefix (LCP) arrays for a single shard."""

import numpy as np

from venuedex.llm.arrays import run_offsets, stable_argsort
from venuedex.llm.texts import Texts

_STEPS_PER_LANE = 32


def build_suffix_array(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order, using Larsson-Sadakane prefix doubling.

    Suffixes with an equal prefix form a group, ranked by its first index in the array. Each pass sorts only the tied
    groups, by the rank of a later suffix, which doubles the sorted prefix length. If ``depth`` is given, only that
    many symbols are compared and ties are ordered by position. Symbols must be small non-negative integers.
    """
    size = len(symbols)
    depth = min(depth or size, size)
    keys, sorted_depth = _pack_prefix_keys(symbols, depth)
    suffixes = np.arange(size)
    unsorted = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    while len(unsorted):
        order = stable_argsort(keys)
        members = suffixes[unsorted] = suffixes[unsorted[order]]
        if sorted_depth >= depth:
            break
        group_offsets = run_offsets(keys[order])
        group_sizes = np.diff(group_offsets)
        member_ranks = ranks[members] = np.repeat(
            unsorted[group_offsets[:-1]] + 1, group_sizes
        )
        is_tied = np.repeat(group_sizes > 1, group_sizes)
        step = min(sorted_depth, depth - sorted_depth)
        keys = member_ranks[is_tied] * (size + 1) + ranks[members[is_tied] + step]
        unsorted = unsorted[is_tied]
        sorted_depth = sorted_depth + step
    return suffixes


def build_lcp_array(text: Texts, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor, capped at ``depth`` bytes, using Kasai's algorithm.

    The LCP decreases by at most one from one text position to the next, so comparison resumes from that bound. The
    text is processed in many short vectorized lanes, eight bytes per comparison. If the array is sorted only to
    ``depth``, the bound holds after a full match only if the predecessor also advances by one position.
    """
    size = len(suffixes)
    predecessor = np.full(size, size)
    lcp = np.zeros(size, np.int64)
    predecessor[suffixes[1:]] = suffixes[:-1]
    for step in range(_STEPS_PER_LANE):
        pos = np.arange(step, size, _STEPS_PER_LANE)
        pred_pos = predecessor[pos]
        prev_lcp = lcp[pos - 1]
        length = np.where(
            (prev_lcp < depth) | (pred_pos == predecessor[pos - 1] + 1),
            np.maximum(prev_lcp - 1, 0),
            0,
        )
        limit = np.minimum(size - np.maximum(pos, pred_pos), depth)
        lanes = np.flatnonzero(length < limit)
        while len(lanes):
            diff_bits = (
                text.octets[pos[lanes] + length[lanes]]
                ^ text.octets[pred_pos[lanes] + length[lanes]]
            )
            length[lanes] += np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
            lanes = lanes[(diff_bits == 0) & (length[lanes] < limit[lanes])]
        lcp[pos] = np.minimum(length, limit)
    return lcp[suffixes]


def _pack_prefix_keys(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, int]:
    """Pack each suffix's prefix into a sort key and return the keys and prefix length. End of text sorts first."""
    codes = np.cumsum(np.bincount(symbols) > 0)[symbols]
    bits_per_symbol = int(codes.max(initial=1)).bit_length()
    prefix_length = min(
        max((63 - len(symbols).bit_length()) // bits_per_symbol, 1), depth
    )
    keys = np.zeros(len(symbols), np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_symbol
        keys[: len(codes) - offset] |= codes[offset:]
    return keys, prefix_length
