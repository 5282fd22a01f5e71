"""An FM-index (Ferragina and Manzini, 2000) over one shard's words, with vectorized multi-phrase search."""

import numpy as np

from helioframe.llm.ragged import lengths_to_offsets, mark_run_starts

SAMPLE_RATE = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be a unique sentinel."""
    last = len(symbols) - 1
    rank = symbols.astype(np.int64)
    order = np.arange(last + 1)
    tied = np.arange(last + 1)
    step = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] << 32 | rank[np.minimum(suffixes + step, last)]
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_run_start = mark_run_starts(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        step *= 2
    return order


class RankedBits:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_index = positions >> 6
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self._before[word_index] + np.bitwise_count(
            self._words[word_index] & low_bits_mask
        )

    def route(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions through a stable partition (zeros before ones), to the side selected by `bits`."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletTree:
    """Rank and access queries over a large alphabet, using one bit vector per level (wavelet matrix layout)."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self._levels = []
        for level in range((alphabet_size - 1).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(RankedBits(bits))
            symbols = np.concatenate((symbols.compress(~bits), symbols.compress(bits)))
        leaf_offsets = np.flatnonzero(mark_run_starts(symbols))
        self._leaf_starts = np.zeros(alphabet_size, np.int64)
        self._leaf_starts[symbols[leaf_offsets]] = leaf_offsets

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before the corresponding position. Every symbol must be in the tree."""
        for level, bit_vector in enumerate(self._levels):
            positions = bit_vector.route(positions, symbols >> level & 1)
        return positions - self._leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for level, bit_vector in enumerate(self._levels):
            bits = bit_vector.at(positions)
            symbols |= bits.astype(np.int64) << level
            positions = bit_vector.route(positions, bits)
        return symbols, positions - self._leaf_starts[symbols]


class FmIndex:
    """An FM-index over a sequence of positive symbols that stores one in every `sample_rate` suffix positions."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = SAMPLE_RATE) -> None:
        terminated = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(terminated)
        self._smaller = lengths_to_offsets(np.bincount(terminated))
        self._preceding = WaveletTree(terminated[suffixes - 1], len(self._smaller) - 1)
        is_sampled = suffixes % sample_rate == 0
        self._sampled = RankedBits(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backward-search the phrases `symbols[start : start + length]`, where 0 marks an out-of-vocabulary symbol.

        Return the first matching suffix array row and the match count for each phrase.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._smaller[-1])
        for n_matched in range(lengths.max(initial=0)):
            active = np.flatnonzero((lengths > n_matched) & (low < high))
            next_symbols = symbols[starts[active] + lengths[active] - 1 - n_matched]
            high[active[next_symbols == 0]] = 0
            active = active[next_symbols > 0]
            next_symbols = next_symbols[next_symbols > 0]
            bounds = self._smaller[next_symbols] + self._preceding.rank(
                next_symbols, np.stack((low[active], high[active]))
            )
            low[active], high[active] = bounds
        return low, np.maximum(high - low, 0)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.symbol_and_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            rows = self._smaller[symbols] + ranks
            steps = steps + 1
        return positions
