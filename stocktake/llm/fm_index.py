"""An FM-index (Ferragina and Manzini, FOCS 2000) with batched pattern search."""

import numpy as np

from stocktake.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
)

# Sentinel that terminates each indexed sequence and left-pads short patterns.
BOUNDARY = 0


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    Boundaries are ordered by position, so comparisons never cross into the next sequence.
    """
    size = len(symbols)
    is_boundary = symbols == BOUNDARY
    n_boundaries = np.count_nonzero(is_boundary)
    codes = symbols.astype(np.int64) + n_boundaries
    codes[is_boundary] = np.arange(n_boundaries)
    bit_width = max(int(codes.max()).bit_length(), 1)
    keys = codes.copy()
    prefix_length = 63 // bit_width
    for step in range(1, prefix_length):
        keys <<= bit_width
        keys[:-step] |= codes[step:]

    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        order = np.argsort(keys)
        suffix_array[rows] = suffixes = suffixes[order]
        is_first = run_start_mask(keys[order])
        rank[suffixes] = np.maximum.accumulate(rows * is_first)
        tied = np.flatnonzero(~(is_first & np.append(is_first[1:], True)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


class _BitVector:
    """A packed bit vector that stores a cumulative popcount every 64 bits for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self._words = packed.view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64)
        ) & np.uint64(1) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )


class WaveletTree:
    """A wavelet tree that answers symbol rank queries using one bit vector per symbol bit.

    All nodes on a level share a bit vector, with left children stored before right children. This
    pointerless wavelet matrix layout (Claude and Navarro, SPIRE 2012) suits large alphabets such as
    word vocabularies.
    """

    def __init__(self, symbols: np.ndarray):
        alphabet_size = int(symbols.max()) + 1
        self._levels = []
        for shift in reversed(range((alphabet_size - 1).bit_length())):
            goes_right = symbols & (1 << shift) != 0
            self._levels.append((1 << shift, _BitVector(goes_right)))
            symbols = np.concatenate(
                [symbols.compress(~goes_right), symbols.compress(goes_right)]
            )
        run_starts = np.flatnonzero(run_start_mask(symbols))
        self._leaf_starts = np.zeros(alphabet_size, np.int64)
        self._leaf_starts[symbols[run_starts]] = run_starts

    @staticmethod
    def _descend(
        bits: _BitVector, positions: np.ndarray, goes_right: np.ndarray
    ) -> np.ndarray:
        ones = bits.rank(positions)
        return np.where(goes_right, bits.zeros + ones, positions - ones)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Every symbol must be in the tree."""
        for mask, bits in self._levels:
            positions = self._descend(bits, positions, symbols & mask != 0)
        return positions - self._leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for mask, bits in self._levels:
            goes_right = bits.at(positions)
            symbols += goes_right * mask
            positions = self._descend(bits, positions, goes_right)
        return symbols, positions - self._leaf_starts[symbols]


class FMIndex:
    """An index over concatenated sequences of positive symbols, each terminated by `BOUNDARY`.

    The Burrows-Wheeler transform is stored in a wavelet tree. The suffix array is sampled at every
    `sample_rate`-th text position and at the start of each sequence.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 8):
        suffixes = build_suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        self._tree = WaveletTree(bwt)
        self._first_rows = lengths_to_offsets(np.bincount(symbols))
        is_sampled = (suffixes % sample_rate == 0) | (bwt == BOUNDARY)
        self._sampled_rows = _BitVector(is_sampled)
        self._samples = suffixes.compress(is_sampled)

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and start position of every match.

        Each row of `patterns` must contain indexed symbols, optionally left-padded with `BOUNDARY`.
        """
        pattern_idx, (low, high) = self._search_backward(patterns)
        return pattern_idx[segment_ids(high - low)], self._locate(
            concat_ranges(low, high - low)
        )

    def _search_backward(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching patterns and their suffix array ranges."""
        pattern_idx = np.arange(len(patterns))
        bounds = np.repeat([[0], [self._first_rows[-1]]], len(patterns), axis=1)
        for column in patterns.T[::-1]:
            active = np.flatnonzero(column[pattern_idx] != BOUNDARY)
            symbols = column[pattern_idx[active]]
            ranks = self._tree.rank(symbols, bounds.take(active, axis=1))
            bounds[:, active] = self._first_rows[symbols] + ranks
            has_match = bounds[0] < bounds[1]
            pattern_idx = pattern_idx[has_match]
            bounds = bounds.compress(has_match, axis=1)
        return pattern_idx, bounds

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by following the LF mapping to a sample."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled_rows.at(rows)
            samples = self._samples[self._sampled_rows.rank(rows[is_sampled])]
            positions[pending[is_sampled]] = samples + steps
            symbols, ranks = self._tree.symbol_and_rank(rows[~is_sampled])
            rows = self._first_rows[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
