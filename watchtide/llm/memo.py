"""Cache per-string results across recent batches, since most words in a batch have been seen before."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MOST_KEY_BYTES = 6 * 2**20


class BatchMemoizer:
    """An LRU cache around a vectorized function that returns one result per element of an array of distinct strings."""

    def __init__(self, compute: Callable[[pa.StringArray], pa.Array]):
        self._compute = compute
        self._recent: pa.RecordBatch | None = None

    def __call__(self, keys: pa.StringArray) -> pa.Array:
        cache = self._recent or pa.record_batch(
            {"key": keys[:0], "result": self._compute(keys[:0])}
        )
        matches = pc.index_in(cache["key"], keys)
        result_indices = np.full(len(keys), -1)
        result_indices[matches.drop_null()] = np.flatnonzero(matches.is_valid())
        misses = np.flatnonzero(result_indices < 0)
        result_indices[misses] = len(cache) + np.arange(len(misses))
        results = pa.concat_arrays(
            [cache["result"], self._compute(keys.take(misses))]
        ).take(result_indices)
        cache = pa.concat_batches(
            [
                pa.record_batch({"key": keys, "result": results}),
                cache.filter(matches.is_null()),
            ]
        )
        self._recent = cache[
            : np.searchsorted(np.cumsum(pc.binary_length(cache["key"])), MOST_KEY_BYTES)
        ]
        return results

    def __reduce__(self):
        """Pickle without the cache, so a copy in another process starts empty."""
        return BatchMemoizer, (self._compute,)
