"""Memoization for vectorised functions of byte strings."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_CACHE_BYTES = 32 << 20


class MemoizedFunction:
    """A vectorised bytes-to-bytes function with an LRU cache of about `limit` bytes.

    When the cache is full, the least recently used third of its entries is evicted.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], limit: int = MAX_CACHE_BYTES
    ) -> None:
        self._compute, self._limit = compute, limit
        self._keys = pa.array([], pa.binary())
        self._results = pa.array([], pa.large_binary())
        self._ages = np.empty(0, np.int32)

    def __call__(self, arguments: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the results for the distinct `arguments` and each argument's index into those results."""
        encoded = arguments.dictionary_encode()
        match_indices = pc.index_in(self._keys, encoded.dictionary)
        slots = np.full(len(encoded.dictionary), -1)
        slots[match_indices.drop_null().to_numpy()] = np.flatnonzero(
            match_indices.is_valid().to_numpy(zero_copy_only=False)
        )
        if len(misses := np.flatnonzero(slots < 0)):
            slots[misses] = len(self._keys) + np.arange(len(misses))
            self._remember(encoded.dictionary.take(misses))
        self._ages += 1
        self._ages[slots] = 0
        results = self._results.take(slots)
        if self._keys.nbytes + self._results.nbytes > self._limit:
            retained = np.sort(
                np.argsort(self._ages, kind="stable")[: len(self._ages) * 2 // 3]
            )
            self._keys, self._results, self._ages = (
                self._keys.take(retained),
                self._results.take(retained),
                self._ages[retained],
            )
        return results, encoded.indices

    def _remember(self, keys: pa.Array) -> None:
        self._results = pa.concat_arrays(
            [self._results, self._compute(keys).cast(pa.large_binary())]
        )
        self._keys, self._ages = pa.concat_arrays([self._keys, keys]), np.pad(
            self._ages, (0, len(keys))
        )
