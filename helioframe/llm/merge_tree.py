"""Byte-pair merging with a segment tree over the ranks of adjacent pairs.

Each word has a tree whose leaf `i` holds the rank of the pair that starts at symbol `i`, with `i` itself in the
low bits, and whose inner nodes hold minima. The root is therefore the leftmost pair of lowest rank. A merge
changes three leaves and their paths to the root, so a word of n symbols costs O(n log n).

Trees of the same height are stored contiguously in one array per level, and their words are merged as a vectorised
batch. The last few words use a scalar loop, so a single very long word avoids array overhead on every merge.
"""

from collections.abc import Mapping

import numpy as np

from helioframe.llm.ragged import lengths_to_offsets, concat_ranges

ABSENT = -1

_NO_PAIR = np.iinfo(np.int64).max
_MIN_VECTORIZED_BATCH = 16


class MergeRules:
    """Ranked BPE merge rules, given as `{(left id, right id): (rank, merged id)}`."""

    def __init__(self, merges: Mapping[tuple[int, int], tuple[int, int]]) -> None:
        table = np.array(
            sorted((*pair, *rule) for pair, rule in merges.items()), np.int64
        ).reshape(-1, 4)
        left, right, ranks, merged = table.T
        self._pairs = np.append(left << 32 | right, _NO_PAIR)
        self._ranks = np.append(ranks, 0)
        self._merged = np.zeros(ranks.max(initial=0) + 1, np.int64)
        self._merged[ranks] = merged
        self._merges = merges

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        pairs = left << 32 | right
        rule_indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[rule_indices] == pairs,
            self._ranks[rule_indices] << 32 | positions,
            _NO_PAIR,
        )

    def _merge_alone(self, word_index: int, *forest: np.ndarray) -> None:
        """Apply the remaining merges to one word in a forest. Tree updates stop at the first unchanged node."""
        symbols, prev_pos, next_pos, *levels, roots = map(memoryview, forest)
        while roots[word_index] != _NO_PAIR:
            left = roots[word_index] & 0xFFFFFFFF
            right = next_pos[left]
            symbols[left], symbols[right] = (
                self._merges[symbols[left], symbols[right]][1],
                ABSENT,
            )
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[right]] = left

            for node in (prev_pos[left], right, left):
                rule = self._merges.get((symbols[node], symbols[next_pos[node]]))
                min_key = rule[0] << 32 | node if rule else _NO_PAIR
                for level in levels:
                    if level[node] == min_key:
                        break
                    level[node] = min_key
                    min_key = min(min_key, level[node ^ 1])
                    node = node >> 1
                else:
                    roots[node] = min_key

    def _merge_forest(self, symbols: np.ndarray, height: int) -> None:
        """Apply merges in place to words padded with `ABSENT` on both sides to `2 ** height` symbols."""
        positions = np.arange(len(symbols))
        prev_pos, next_pos = positions - 1, positions + 1
        occupied = np.flatnonzero(symbols != ABSENT)
        levels = [np.full(len(symbols), _NO_PAIR)]
        levels[0][occupied] = self._leaves(
            symbols[occupied], symbols[occupied + 1], occupied
        )
        for _ in range(height):
            levels.append(np.minimum(levels[-1][0::2], levels[-1][1::2]))

        active_words = np.flatnonzero(levels[-1] != _NO_PAIR)
        while len(active_words) >= _MIN_VECTORIZED_BATCH:
            root_keys = levels[-1][active_words]
            left = root_keys & 0xFFFFFFFF
            right = next_pos[left]
            symbols[left], symbols[right] = self._merged[root_keys >> 32], ABSENT
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[right]] = left

            nodes = np.concatenate((prev_pos[left], left, right))
            levels[0][nodes] = self._leaves(
                symbols[nodes], symbols[next_pos[nodes]], nodes
            )
            for child_level, parent_level in zip(levels, levels[1:], strict=False):
                min_keys = np.minimum(child_level[nodes], child_level[nodes ^ 1])
                nodes >>= 1
                parent_level[nodes] = min_keys
            active_words = active_words[levels[-1][active_words] != _NO_PAIR]
        for word_index in active_words.tolist():
            self._merge_alone(word_index, symbols, prev_pos, next_pos, *levels)

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply merges to concatenated words of the given lengths. Each merged pair's right symbol becomes `ABSENT`."""
        result = np.empty(len(symbols), np.int32)
        starts = lengths_to_offsets(lengths)[:-1]
        heights = np.ceil(np.log2(lengths + 2)).astype(np.int64)
        for height in np.unique(heights):
            word_indices = np.flatnonzero(heights == height)
            source = concat_ranges(starts[word_indices], lengths[word_indices])
            target = concat_ranges(
                (np.arange(len(word_indices)) << height) + 1, lengths[word_indices]
            )
            forest = np.full(len(word_indices) << height, ABSENT, np.int64)
            forest[target] = symbols[source]
            self._merge_forest(forest, height)
            result[source] = forest[target]
        return result
