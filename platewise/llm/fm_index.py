"""A per-shard FM-index, with search vectorized across all passages in the shard.

Matching statistics follow Ohlebusch, Gog and Kügel (SPIRE 2010): extend a match to the left by
backward search, and where that fails, shorten it on the right by moving to the parent interval.
"""

import numpy as np

from platewise.llm.arrays import lengths_to_offsets, parent_indices


class WaveletTree:
    """A wavelet matrix that stores a sequence in about log2(alphabet size) bits per symbol.

    Each level stores one bit of every symbol and stably partitions the symbols by it, zeros first
    (Claude and Navarro, SPIRE 2012). Levels start at the least significant bit, so the leaves are
    sorted.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols >> level & 1).astype(bool)
            padded = np.pad(bits, (0, 64 - len(bits) % 64))
            packed = np.packbits(padded, bitorder="little").view("<u8")
            ones_before = lengths_to_offsets(np.bitwise_count(packed))
            self.levels.append((packed, ones_before, len(bits) - ones_before[-1]))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position (LF mapping)."""
        low_bit_masks = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)
        for level, (packed, ones_before, zeros) in enumerate(self.levels):
            word_idx = positions >> 6
            ones = ones_before[word_idx] + np.bitwise_count(
                packed[word_idx] & low_bit_masks[positions & 63]
            )
            positions = np.where(symbols >> level & 1, zeros + ones, positions - ones)
        return positions


class FMIndex:
    """An index over sequences of positive symbols. Stores neither the text nor its suffix array."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        text = np.zeros(len(symbols) + len(offsets) - 1, np.int32)
        text[np.arange(len(symbols)) + parent_indices(offsets)] = symbols
        suffix_array, self.common = _sort_suffixes(text)
        self.size = len(text)
        self.transform = WaveletTree(text[suffix_array - 1])
        self.smaller_before = _nearest_smaller(self.common, -1)
        self.smaller_after = _nearest_smaller(self.common, 1)

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, min_counts: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each symbol of the query sequences.

        A match must stay within its sequence `s` and occur at least `min_counts[s]` times in the
        index.
        """
        statistics = np.zeros(len(symbols), np.int64)
        root_interval = np.array([[0], [self.size]])
        positions = offsets[1:] - 1
        intervals = np.repeat(root_interval, len(positions), axis=1)
        match_lengths = np.zeros(len(positions), np.int64)
        while len(active := np.flatnonzero(positions >= offsets[:-1])):
            extended = self.transform.sorted_rank(
                symbols[positions[active]], intervals[:, active]
            )
            is_match = extended[1] - extended[0] >= min_counts[active]
            matched = active[is_match]
            unmatched = active[~is_match]
            intervals[:, matched] = extended[:, is_match]
            match_lengths[matched] += 1
            statistics[positions[matched]] = match_lengths[matched]
            positions[matched] -= 1
            positions[unmatched[match_lengths[unmatched] == 0]] -= 1

            low, high = intervals[:, unmatched]
            boundary = np.where(self.common[low] >= self.common[high], low, high)
            match_lengths[unmatched] = self.common[boundary]
            parent_intervals = np.stack(
                [self.smaller_before[boundary], self.smaller_after[boundary]]
            )
            intervals[:, unmatched] = np.where(
                match_lengths[unmatched] > 0, parent_intervals, root_interval
            )
        return statistics


def _sort_suffixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and longest common prefix (LCP) array by prefix doubling.

    Each 0 is treated as a unique sequence terminator. The LCP array is zero-padded at both ends.
    """
    terminators = np.flatnonzero(text == 0)
    rank = text + len(terminators)
    rank[terminators] = np.arange(len(terminators))
    ranks = []
    while True:
        keys = rank.astype(np.int64) << 32
        step = 1 << len(ranks)
        keys[:-step] |= rank[step:]
        ranks.append(rank)
        suffix_array = np.argsort(keys)
        rank = np.empty_like(rank)
        rank[suffix_array] = lengths_to_offsets(np.diff(keys[suffix_array]) != 0)
        if rank[suffix_array[-1]] == len(text) - 1:
            break
    lcp = np.zeros(len(text) - 1, np.int32)
    while ranks:
        rank = ranks.pop()
        same_rank = rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]
        lcp += same_rank.astype(np.int32) << len(ranks)
    return suffix_array, np.pad(lcp, 1).astype(np.min_scalar_type(lcp.max(initial=0)))


def _nearest_smaller(values: np.ndarray, direction: int) -> np.ndarray:
    """For each positive value, return the index of the nearest smaller value in `direction`."""
    nearest = np.arange(len(values), dtype=np.int32) + direction
    pending = np.flatnonzero(values)
    while len(pending := pending[values[nearest[pending]] >= values[pending]]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest
