"""An FM-index over a single shard, with vectorized multi-pattern search."""

import numpy as np

from venuedex.llm.arrays import lengths_to_offsets, run_offsets
from venuedex.llm.suffix_arrays import build_suffix_array


class BitVector:
    """A bit vector packed into 64-bit words, with cumulative popcounts for constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A pointerless wavelet tree (wavelet matrix): one bit vector per level, with all left children before the right."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        self._leaf_starts = np.zeros(symbols.max() + 1, np.int64)
        for shift in reversed(range(int(symbols.max()).bit_length())):
            goes_right = symbols & (1 << shift) != 0
            self._levels.append((shift, BitVector(goes_right)))
            symbols = symbols[
                np.concatenate(
                    [np.flatnonzero(~goes_right), np.flatnonzero(goes_right)]
                )
            ]
        leaf_offsets = run_offsets(symbols)[:-1]
        self._leaf_starts[symbols[leaf_offsets]] = leaf_offsets

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its given position. Every symbol must appear in the sequence."""
        for shift, level in self._levels:
            positions = self._descend(level, positions, symbols & (1 << shift) != 0)
        return positions - self._leaf_starts[symbols]

    def symbols_and_ranks(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (the number of earlier occurrences)."""
        symbols = np.zeros(len(positions), np.int64)
        for _, level in self._levels:
            goes_right = level[positions]
            symbols = 2 * symbols + goes_right
            positions = self._descend(level, positions, goes_right)
        return symbols, positions - self._leaf_starts[symbols]

    @staticmethod
    def _descend(
        level: BitVector, positions: np.ndarray, goes_right: np.ndarray
    ) -> np.ndarray:
        ones = level.rank(positions)
        return np.where(goes_right, level.zeros + ones, positions - ones)


class FmIndex:
    """The Burrows-Wheeler transform of positive symbols, with a suffix array sampled every ``sample_rate`` positions."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 8) -> None:
        text = np.pad(symbols, (0, 1))
        suffix_array = build_suffix_array(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._first_rows = lengths_to_offsets(np.bincount(text))
        is_sampled = suffix_array % sample_rate == 0
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the match count for each pattern ``symbols[start:end]``.

        Uses backward search. Patterns must contain only symbols that appear in the indexed text.
        """
        rows = np.tile([[0], [self._first_rows[-1]]], len(starts))
        active, depth = np.flatnonzero(ends > starts), 0
        while len(active):
            depth += 1
            symbol = symbols[ends[active] - depth]
            low, high = rows[:, active] = self._first_rows[
                symbol
            ] + self._transform.rank(symbol, rows[:, active])
            active = active[(low < high) & (ends[active] - depth > starts[active])]
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by following the LF mapping back to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_found = self._is_sampled[rows]
            positions[pending[is_found]] = (
                self._samples[self._is_sampled.rank(rows[is_found])] + steps
            )
            symbols, ranks = self._transform.symbols_and_ranks(rows[~is_found])
            rows = self._first_rows[symbols] + ranks
            pending = pending[~is_found]
            steps = steps + 1
        return positions
