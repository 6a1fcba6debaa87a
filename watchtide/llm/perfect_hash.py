"""A minimal perfect hash over 128-bit keys, using about five bits per key (BBHash; Limasset et al., 2017).

Keys are hashed into a bit array. A key with no collision sets its bit, and colliding keys are rehashed into a smaller
array at the next level. A key's slot is the rank of its bit: the number of set bits before it.
"""

import numpy as np

from watchtide.llm.arrays import mix64, sizes_to_offsets

_KEYS_PER_WORD = 32


class PerfectHash:
    """Maps each of n known keys to a unique slot in [0, n). Keys are the rows of an array with two 64-bit columns."""

    def __init__(self, words: np.ndarray, level_offsets: np.ndarray):
        self.words = words
        self.level_offsets = level_offsets
        self._bits_before = sizes_to_offsets(np.bitwise_count(words)).astype(np.uint32)

    @classmethod
    def over(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash for ``keys``, which must be distinct."""
        levels = []
        while len(keys):
            n_bits = 64 * (len(keys) // _KEYS_PER_WORD + 1)
            positions = _positions(keys, len(levels), n_bits)
            is_unique = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        sizes = np.array([len(level) for level in levels], np.int64)
        return cls(
            np.concatenate([np.empty(0, np.uint64), *levels]), sizes_to_offsets(sizes)
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (offset, n_words) in enumerate(
            zip(self.level_offsets[:-1], np.diff(self.level_offsets), strict=True)
        ):
            word, bit = np.divmod(
                _positions(keys[pending], level, 64 * int(n_words)) + 64 * offset, 64
            )
            prefix_bits = self.words[word] << (63 - bit).astype(np.uint64)
            found = prefix_bits >> 63 == 1
            slots[pending[found]] = (
                self._bits_before[word[found]]
                + np.bitwise_count(prefix_bits[found])
                - 1
            )
            pending = pending[~found]
        return slots


def _positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (mix64(keys[:, 0] + level * keys[:, 1]) % n_bits).astype(np.int64)
