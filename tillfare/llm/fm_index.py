"""An FM-index over a sequence of integer symbols. All operations are vectorized across queries."""

import numpy as np

from tillfare.llm.blocks import lengths_to_offsets


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes. The input must end in a unique 0."""
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    position_bits = size.bit_length()
    prefix_length = min((63 - position_bits) // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - shift] |= symbols[shift:]
    indices = np.arange(size)
    packed = np.sort(keys << position_bits | indices)
    keys = packed >> position_bits
    suffix_array = packed & (1 << position_bits) - 1

    suffixes = suffix_array
    rank = np.empty(size, np.int32)
    while True:
        is_group_start = np.diff(keys, prepend=-1, append=-1) != 0
        rank[suffixes] = np.maximum.accumulate(indices * is_group_start[:-1])
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        if not len(tied):
            return suffix_array
        indices, suffixes = indices[tied], suffixes[tied]
        keys = rank[suffixes] * np.int64(size) + rank[suffixes + prefix_length]
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        suffixes = suffixes[sort_order]
        suffix_array[indices] = suffixes
        prefix_length *= 2


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_index = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[word_index] + np.bitwise_count(
            self._words[word_index] & mask
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level (a wavelet matrix).

    Levels start from the least significant bit, so they order the sequence like an LSD radix sort. Traversing all
    levels therefore maps a position to the number of smaller symbols plus the symbol's rank, which is the LF mapping
    that an FM-index needs.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & 1 << level != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_positions(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the stable-sort index of a symbol at each position. ``symbols`` defaults to those stored there."""
        for level, bits in enumerate(self._levels):
            is_set = bits.get(positions) if symbols is None else symbols >> level & 1
            ones_before = bits.rank(positions)
            positions = np.where(
                is_set, bits.zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """A substring index over positive symbols that stores neither the sequence nor its full suffix array.

    It stores the Burrows-Wheeler transform in a wavelet tree and samples every ``sample_rate``-th suffix position.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        terminated = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(terminated)
        is_sampled = suffix_array // sample_rate * sample_rate == suffix_array
        self._size = len(terminated)
        self._transform = WaveletTree(terminated[suffix_array - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for the patterns ``symbols[start : start + length]``. All their symbols must be indexed.

        Returns each pattern's first suffix array row and its number of occurrences.
        """
        intervals = np.tile([[0], [self._size]], len(starts))
        active = np.flatnonzero(lengths)
        matched_length = 0
        while len(active):
            matched_length += 1
            preceding_symbols = symbols[
                starts[active] + lengths[active] - matched_length
            ]
            first, end = intervals[:, active] = self._transform.sorted_positions(
                intervals[:, active], preceding_symbols
            )
            active = active[(first < end) & (lengths[active] > matched_length)]
        return intervals[0], intervals[1] - intervals[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row, by following the LF mapping to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        active, steps = np.arange(len(rows)), 0
        while len(active):
            is_sampled = self._sampled.get(rows)
            positions[active[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            active = active[~is_sampled]
            rows = self._transform.sorted_positions(rows[~is_sampled])
            steps += 1
        return positions
