"""Vectorized byte-pair encoding (BPE) using speculation and verification.

A token sequence is a word's BPE encoding if and only if every token and every adjacent pair encodes to itself
(Berglund and van der Merwe, 2023). The encoder therefore proposes greedy longest matches, verifies all adjacent pairs
at once, and falls back to step-by-step merging only for words with an incompatible pair.

Token IDs in this module follow creation order: base symbols first, then one ID per merge.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from watchtide.llm.arrays import sizes_to_offsets, owners, concat_ranges, segment_sums

# A base symbol is a byte value, plus 256 if the byte has the end-of-word marker.
NUM_BASE_SYMBOLS = 512

NO_TOKEN = -1
_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """An ordered list of BPE merge rules, each combining two earlier tokens.

    Words are passed as ``starts`` and ``sizes`` into a symbol array. Each word's tokens are written in order to the
    same span of an equally long output array, with ``NO_TOKEN`` in all unused positions.
    """

    def __init__(self, pairs: Sequence[tuple[int, int]]):
        self._left, self._right = np.array(
            [(symbol, symbol) for symbol in range(NUM_BASE_SYMBOLS)] + list(pairs)
        ).T.copy()
        self._pairs = pd.Index(
            self._left[NUM_BASE_SYMBOLS:] * len(self._left)
            + self._right[NUM_BASE_SYMBOLS:]
        )
        token_symbols = [(symbol,) for symbol in range(NUM_BASE_SYMBOLS)]
        for left, right in pairs:
            token_symbols.append(token_symbols[left] + token_symbols[right])
        self._edges, self._token_at = self._trie(token_symbols)

    def encode(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Encode words as BPE tokens. Words must be non-empty and sorted by start offset."""
        tokens = self.propose(symbols, starts, sizes)
        positions = np.flatnonzero(tokens != NO_TOKEN)
        word_ids = owners(np.searchsorted(positions, np.append(starts, len(symbols))))
        pair_starts = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        is_compatible = self.compatible(
            tokens[positions[pair_starts]], tokens[positions[pair_starts + 1]]
        )
        failed_words = np.flatnonzero(
            np.bincount(word_ids[pair_starts[~is_compatible]])
        )
        tokens[concat_ranges(starts[failed_words], sizes[failed_words])] = NO_TOKEN
        return np.maximum(
            tokens, self.merge(symbols, starts[failed_words], sizes[failed_words])
        )

    def propose(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Tokenize words by greedy longest match."""
        tokens = np.full(len(symbols), NO_TOKEN, np.int32)
        ends = starts + sizes
        while len(starts):
            active = np.arange(len(starts))
            state = np.zeros(len(starts), np.int64)
            cursor = starts
            match_ends = starts.copy()
            while len(active):
                state = (
                    self._edges.get_indexer(state * NUM_BASE_SYMBOLS + symbols[cursor])
                    + 1
                )
                cursor = cursor + 1
                token = self._token_at[state]
                matched = np.flatnonzero(token != NO_TOKEN)
                tokens[starts[active[matched]]], match_ends[active[matched]] = (
                    token[matched],
                    cursor[matched],
                )
                remaining = np.flatnonzero((state > 0) & (cursor < ends[active]))
                active = active[remaining]
                state = state[remaining]
                cursor = cursor[remaining]
            starts = match_ends[match_ends < ends]
            ends = ends[match_ends < ends]
        return tokens

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE would produce each ``(left, right)`` pair as adjacent tokens.

        Merges along the token boundary are undone in reverse order. A pair is incompatible if, at any step, a merge
        across the boundary ranks before the one just undone. Ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        rank_limit = np.full(len(left), _NO_MERGE)
        while len(pending):
            crosses_boundary = self._merged(left, right) < rank_limit
            is_compatible[pending[crosses_boundary]] = False
            remaining = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left, right) >= NUM_BASE_SYMBOLS)
            )
            pending = pending[remaining]
            left = left[remaining]
            right = right[remaining]
            undo_left = left > right
            rank_limit = np.where(undo_left, left, right + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return is_compatible

    def merge(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Tokenize words by exact BPE merging. Each step is vectorized over all words with the same token count."""
        tokens = np.full(len(symbols), NO_TOKEN, np.int32)
        max_width = sizes.max(initial=0)
        row_starts = starts[:0]
        rows = np.empty((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            columns = np.arange(width)
            new_starts = starts[sizes == width]
            row_starts = np.append(row_starts, new_starts)
            rows = np.vstack([rows, symbols[new_starts[:, None] + columns]])
            candidates = self._merged(rows[:, :-1], rows[:, 1:])
            best_merge = candidates.min(axis=1, initial=_NO_MERGE)
            done = best_merge == _NO_MERGE
            tokens[row_starts[done, None] + columns] = rows[done]
            if width > 1:
                row_starts = row_starts[~done]
                rows = rows[~done]
                merge_index = candidates.argmin(axis=1)[~done]
                rows = np.where(
                    columns[:-1] < merge_index[:, None], rows[:, :-1], rows[:, 1:]
                )
                rows[np.arange(len(rows)), merge_index] = best_merge[~done]
        return tokens

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rank = self._pairs.get_indexer(
            (left.astype(np.int64) * len(self._left) + right).ravel()
        )
        return np.where(rank < 0, _NO_MERGE, rank + NUM_BASE_SYMBOLS).reshape(
            left.shape
        )

    def _trie(
        self, token_symbols: list[tuple[int, ...]]
    ) -> tuple[pd.Index, np.ndarray]:
        """Build a trie of the tokens that encode to themselves. Edge i, a (state, symbol) key, leads to state i + 1."""
        offsets = sizes_to_offsets(
            np.array([len(sequence) for sequence in token_symbols])
        )
        symbols = np.array(
            [symbol for sequence in token_symbols for symbol in sequence], np.int32
        )
        is_single_token = (
            segment_sums(
                offsets, self.merge(symbols, offsets[:-1], np.diff(offsets)) != NO_TOKEN
            )
            == 1
        )
        edges = {}
        token_by_state = np.full(len(symbols) + 1, NO_TOKEN, np.int32)
        for token in np.flatnonzero(is_single_token):
            state = 0
            for symbol in token_symbols[token]:
                state = edges.setdefault(
                    state * NUM_BASE_SYMBOLS + symbol, len(edges) + 1
                )
            token_by_state[state] = token
        return pd.Index(list(edges)), token_by_state[: len(edges) + 1]
