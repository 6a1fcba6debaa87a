"""A hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001; Mikolov et al., 2011).

The model predicts an outcome (a token ID) by descending a tree: it picks a frequency class, then a subclass, and so on
down to a single outcome. Levels are added as needed, so the vocabulary can be any size. At each node, every context
feature is hashed to a weight row, which is added to the log priors of the node's children. With all weights at zero,
the model therefore reduces to the unigram model. During training, decisions with the same (context, node) pair, called
a "situation", share one softmax computation.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from watchtide.llm.arrays import (
    leading_hash_bits,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)

BRANCHES = 32
_BRANCH_BITS = (BRANCHES - 1).bit_length()

# The back-off feature uses only the previous token's category ("kind"), which is informative even for rare tokens.
FEATURES = BIGRAM, TRIGRAM, SKIP_GRAM, BACK_OFF = range(4)
_CONTEXT_LENGTH = 2

# Each token needs about 200 bytes of working memory, so texts are processed in chunks.
_TOKENS_PER_STRETCH = 2**18

_SITUATIONS_PER_STEP = 1024
_PRIOR_PRECISION = 4.0
_WHOLE_ROW = np.dtype((np.void, 4 * BRANCHES))
_PAIRS_OF_ROWS = np.tile(np.arange(BRANCHES // 2), len(FEATURES) * _SITUATIONS_PER_STEP)

# Minibatches are prepared in blocks large enough to amortize NumPy call overhead but small enough for the CPU cache.
_SITUATIONS_PER_BLOCK = 8 * _SITUATIONS_PER_STEP

# Every chunk visits most nodes in the top levels, so those levels are cached. They use at most 14 MB.
_KEPT_LEVELS = 4


class _Level(NamedTuple):
    """The nodes at one tree depth in ascending order, each with its child boundaries, child log priors and hash."""

    edges: np.ndarray
    priors: np.ndarray
    hashes: np.ndarray


class _ClassHierarchy(NamedTuple):
    """A tree of nested token ID ranges, computed lazily from runs of IDs with the same mass and category."""

    offsets: np.ndarray
    masses: np.ndarray
    kinds: np.ndarray
    kept: list[_Level]

    def run_of(self, outcomes: np.ndarray) -> np.ndarray:
        """Return the index of the run that contains each token ID."""
        return np.searchsorted(self.offsets, outcomes, "right") - 1

    def levels(
        self, unique_ids: np.ndarray
    ) -> Iterator[tuple[_Level, np.ndarray, np.ndarray]]:
        """Yield each level top-down, with the indices of the sorted ``unique_ids`` that reach it and their choices.

        A choice is a flat index into the level's priors, which have one row per node.
        """
        indices = np.arange(len(unique_ids))
        starts = self.offsets[:1]
        ends = self.offsets[-1:]
        depth = 0
        while len(indices):
            level = (
                self._whole_level(depth)
                if depth < _KEPT_LEVELS
                else self._divided(starts, ends)
            )
            edges = level.edges.ravel()
            bins = _find_bins(edges, unique_ids.take(indices))
            yield level, indices, bins - bins // (BRANCHES + 1)
            non_leaf = np.flatnonzero(edges[1:].take(bins) - edges.take(bins) > 1)
            indices = indices.take(non_leaf)
            bins = bins.take(non_leaf)
            bins = bins.take(_run_offsets(bins)[:-1])
            starts = edges.take(bins)
            ends = edges[1:].take(bins)
            depth = depth + 1

    def _whole_level(self, depth: int) -> _Level:
        if not self.kept:
            self.kept.append(self._divided(self.offsets[:1], self.offsets[-1:]))
        if depth == len(self.kept):
            starts = self.kept[-1].edges[:, :-1]
            ends = self.kept[-1].edges[:, 1:]
            self.kept.append(
                self._divided(starts[ends - starts > 1], ends[ends - starts > 1])
            )
        return self.kept[depth]

    def _divided(self, starts: np.ndarray, ends: np.ndarray) -> _Level:
        """Split nodes into children of roughly equal mass. Only nodes smaller than ``BRANCHES`` have empty children.

        Most nodes cover a few token IDs from a single run, so each ID becomes a child and the prior is uniform.
        """
        cum_mass = np.append(0, np.cumsum(self.masses * np.diff(self.offsets)))
        steps = np.arange(BRANCHES + 1)
        uniform_edges = np.minimum(steps, steps[1:, None])
        sizes = ends - starts
        edges = uniform_edges.take(sizes - 1, axis=0, mode="clip")
        edges += starts[:, None]
        priors = _log_priors(uniform_edges).take(sizes - 1, axis=0, mode="clip")
        nontrivial = np.flatnonzero(
            (sizes > BRANCHES) | (ends > self.offsets[self.run_of(starts) + 1])
        )
        offsets = self.offsets.astype(np.float64)
        for start in range(0, len(nontrivial), _SITUATIONS_PER_STEP):
            nodes = nontrivial[start : start + _SITUATIONS_PER_STEP]
            first = starts[nodes, None]
            end = ends[nodes, None]
            low, high = np.interp([first, end], offsets, cum_mass)
            quantiles = np.interp(
                low + (high - low) * steps[1:-1] / BRANCHES, cum_mass, offsets
            ).astype(np.int64)
            slack = np.maximum(
                np.minimum(quantiles - steps[1:-1], end - BRANCHES), first
            )
            edges[nodes] = np.minimum(
                np.maximum.accumulate(np.hstack([first, slack, end]), axis=1) + steps,
                end,
            )
            priors[nodes] = _log_priors(np.interp(edges[nodes], offsets, cum_mass))
        return _Level(edges, priors, mix64(mix64(starts) + ends.view(np.uint64)))


class _TokenChunk(NamedTuple):
    """A chunk of tokens starting at ``first``, with their ``contexts`` and their ``positions`` sorted by token ID.

    ``offsets`` delimits the positions that belong to each of the ``distinct`` IDs.
    """

    first: int
    contexts: np.ndarray
    positions: np.ndarray
    offsets: np.ndarray
    distinct: np.ndarray

    def spread(
        self, indices: np.ndarray, choices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand indices into ``distinct`` to indices into ``positions``, repeating each choice once per token."""
        starts = self.offsets.take(indices)
        counts = self.offsets[1:].take(indices) - starts
        return concat_ranges(starts, counts), choices.repeat(counts)


class _Minibatch(NamedTuple):
    """Distinct (context, node) pairs with their nodes, weight rows, decision counts and flat target indices."""

    nodes: np.ndarray
    rows: np.ndarray
    decisions: np.ndarray
    cells: np.ndarray


class _SharedWeightRows(NamedTuple):
    """Weight rows used by multiple (context, node) pairs in a minibatch, with their batch indices and step sizes."""

    places: np.ndarray
    rows: np.ndarray
    steps: np.ndarray


@dataclass(frozen=True)
class MaxEntModel:
    """A language model with ``2 ** hash_bits`` rows of ``weights`` per feature. ``seen`` counts updates per row."""

    classes: _ClassHierarchy
    weights: np.ndarray
    seen: np.ndarray
    hash_bits: int

    @classmethod
    def untrained(
        cls,
        masses: np.ndarray,
        hash_bits: int,
        run_lengths: np.ndarray | int = 1,
        kinds: np.ndarray | int = 0,
    ) -> "MaxEntModel":
        """Create a unigram model proportional to ``masses``. Each mass and kind covers ``run_lengths`` adjacent IDs."""
        classes = _ClassHierarchy(
            sizes_to_offsets(np.full(len(masses), run_lengths)),
            masses,
            np.full(len(masses), kinds),
            [],
        )
        num_rows = len(FEATURES) << hash_bits
        return cls(classes, _aligned_zero_rows(num_rows), np.zeros(num_rows), hash_bits)

    def __setstate__(self, state: dict) -> None:
        """Copy unpickled arrays into NumPy-allocated memory, where huge pages speed up random row access.

        This also restores NumPy's built-in dtype objects: ``np.add.at`` is many times slower with an unpickled dtype.
        """
        vars(self).update(
            state,
            weights=_aligned_zero_rows(len(state["weights"])),
            seen=state["seen"].view(np.float64).copy(),
        )
        self.weights[:] = state["weights"]

    def log10_masses(self, outcomes: np.ndarray) -> np.ndarray:
        """Return the log10 unigram mass of each token. IDs are sorted first to speed up the run lookup."""
        log_masses = np.empty(len(outcomes))
        run_log_masses = np.log10(self.classes.masses)
        for first in range(0, len(outcomes), _TOKENS_PER_STRETCH):
            positions, offsets, unique_ids = _group_by_outcome(
                outcomes[first : first + _TOKENS_PER_STRETCH]
            )
            log_masses[first:][positions] = run_log_masses[
                self.classes.run_of(unique_ids)
            ].repeat(np.diff(offsets))
        return log_masses

    def log10_chances(self, offsets: np.ndarray, outcomes: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens in its text.

        Tokens are processed in ID order, which groups accesses to each node's weight rows.
        """
        probs = np.empty(len(outcomes))
        scratch = _scratch_buffers()
        for chunk in self._stretches(offsets, outcomes):
            path_probs = np.ones(len(chunk.positions))
            contexts = chunk.contexts.take(chunk.positions, axis=0)
            for level, width, tokens, choices in self._decisions_by_width(chunk):
                for start in range(0, len(tokens), _SITUATIONS_PER_BLOCK):
                    block = slice(start, start + _SITUATIONS_PER_BLOCK)
                    branch_probs = self._chances(
                        level,
                        contexts.take(tokens[block], axis=0),
                        choices[block],
                        scratch,
                        width,
                    )
                    path_probs[tokens[block]] = (
                        path_probs.take(tokens[block]) * branch_probs
                    )
            probs[chunk.first :][chunk.positions] = path_probs
        return np.log10(probs, out=probs)

    def learn(self, offsets: np.ndarray, outcomes: np.ndarray) -> None:
        """Train on the given texts, taking one gradient step on the log-likelihood per minibatch.

        A row's step size decays with its update count. It also shrinks with the row's uses in the minibatch, enough
        to prevent overshooting: softmax curvature is at most 1/2 per feature.
        """
        scratch = _scratch_buffers()
        for level, block in self._blocks(offsets, outcomes):
            for batch, (step_sizes, shared) in zip(
                block, [self._count_uses(batch) for batch in block], strict=True
            ):
                self._step(level, batch, step_sizes, shared, scratch)

    def updated_since(self, seen: np.ndarray, rows: slice) -> np.ndarray:
        """Return each row's weights and update count since the ``seen`` snapshot, or zeros if it was not updated."""
        counts = (self.seen[rows] - seen[rows]).astype(np.float32)[:, None]
        return np.hstack([np.where(counts > 0, self.weights[rows], 0), counts])

    def progress_to(self, updated: np.ndarray, rows: slice) -> np.ndarray:
        """Return summable statistics for each row of a replica: count-weighted delta, update count and updated flag."""
        weights, counts = np.hsplit(updated.reshape(-1, BRANCHES + 1), [BRANCHES])
        return np.hstack(
            [
                np.where(counts > 0, (weights - self.weights[rows]) * counts, 0),
                counts,
                counts > 0,
            ]
        )

    def advance(self, progress: np.ndarray, rows: slice) -> None:
        """Set rows to the average of the replicas summed in ``progress``, weighted by update count."""
        progress = progress.reshape(-1, BRANCHES + 2)
        deltas = progress[:, :BRANCHES]
        counts = progress[:, BRANCHES]
        num_replicas = progress[:, BRANCHES + 1]
        self.weights[rows] += deltas / np.maximum(counts, 1)[:, None]
        self.seen[rows] += counts / np.maximum(num_replicas, 1)

    def _stretches(
        self, offsets: np.ndarray, outcomes: np.ndarray
    ) -> Iterator[_TokenChunk]:
        for first in range(0, len(outcomes), _TOKENS_PER_STRETCH):
            yield self._stretch(offsets, outcomes[: first + _TOKENS_PER_STRETCH], first)

    def _stretch(
        self, offsets: np.ndarray, outcomes: np.ndarray, first: int
    ) -> _TokenChunk:
        """Build the chunk starting at ``first``. A chunk that starts mid-text keeps the preceding tokens as context."""
        overlap = min(first, _CONTEXT_LENGTH)
        starts = offsets[(offsets >= first - overlap) & (offsets < len(outcomes))] - (
            first - overlap
        )
        positions, id_offsets, unique_ids = _group_by_outcome(outcomes[first:])
        kinds = np.empty(overlap + len(positions), self.classes.kinds.dtype)
        kinds[:overlap] = self.classes.kinds.take(
            self.classes.run_of(outcomes[first - overlap : first])
        )
        kinds[overlap:][positions] = self.classes.kinds.take(
            self.classes.run_of(unique_ids)
        ).repeat(np.diff(id_offsets))
        return _TokenChunk(
            first,
            _context_keys(starts, outcomes[first - overlap :], kinds)[overlap:],
            positions,
            id_offsets,
            unique_ids,
        )

    def _decisions(
        self, chunk: _TokenChunk
    ) -> Iterator[tuple[_Level, np.ndarray, np.ndarray]]:
        """Yield each level top-down, with the indices of the chunk's tokens that reach it and their choices."""
        for level, indices, choices in self.classes.levels(chunk.distinct):
            yield level, *chunk.spread(indices, choices)

    def _decisions_by_width(
        self, chunk: _TokenChunk
    ) -> Iterator[tuple[_Level, int, np.ndarray, np.ndarray]]:
        """Yield decisions grouped by softmax width. Small nodes use only the first half of a weight row."""
        for level, indices, choices in self.classes.levels(chunk.distinct):
            is_small = (level.edges[:, BRANCHES // 2] == level.edges[:, -1]).take(
                choices >> _BRANCH_BITS
            )
            for width, selected in (BRANCHES // 2, np.flatnonzero(is_small)), (
                BRANCHES,
                np.flatnonzero(~is_small),
            ):
                yield level, width, *chunk.spread(
                    indices.take(selected), choices.take(selected)
                )

    def _blocks(
        self, offsets: np.ndarray, outcomes: np.ndarray
    ) -> Iterator[tuple[_Level, list[_Minibatch]]]:
        """Yield minibatch blocks per chunk and level. Sorting by hash groups and shuffles the (context, node) pairs."""
        for chunk in self._stretches(offsets, outcomes):
            trigrams = chunk.contexts[:, TRIGRAM].take(chunk.positions)
            for level, tokens, choices in self._decisions(chunk):
                pair_hashes = trigrams.take(tokens)
                pair_hashes += level.hashes.take(choices >> _BRANCH_BITS)
                positions, choices, group_offsets = _group_by_context(
                    chunk, level, pair_hashes, tokens, choices
                )
                for start in range(0, len(group_offsets) - 1, _SITUATIONS_PER_BLOCK):
                    bounds = group_offsets[start : start + _SITUATIONS_PER_BLOCK + 1]
                    contexts = chunk.contexts.take(positions.take(bounds[:-1]), axis=0)
                    yield level, list(
                        self._minibatches(
                            level,
                            contexts,
                            bounds - bounds[0],
                            choices[bounds[0] : bounds[-1]],
                        )
                    )

    def _minibatches(
        self,
        level: _Level,
        contexts: np.ndarray,
        offsets: np.ndarray,
        choices: np.ndarray,
    ) -> Iterator[_Minibatch]:
        """Split a block of (context, node) pairs into minibatches. ``offsets`` delimits each pair's choices."""
        nodes = choices.take(offsets[:-1]) >> _BRANCH_BITS
        counts = np.diff(offsets).astype(np.float64)
        rows = self._rows(contexts, level.hashes.take(nodes))
        targets = np.zeros(len(choices), np.int64)
        targets[offsets[1:-1]] = BRANCHES
        targets = targets.cumsum() + (choices & BRANCHES - 1)
        for start in range(0, len(nodes), _SITUATIONS_PER_STEP):
            batch = slice(start, min(start + _SITUATIONS_PER_STEP, len(nodes)))
            batch_targets = (
                targets[offsets[start] : offsets[batch.stop]] - start * BRANCHES
            )
            yield _Minibatch(
                nodes[batch], rows[:, batch].copy(), counts[batch], batch_targets
            )

    def _count_uses(self, batch: _Minibatch) -> tuple[np.ndarray, _SharedWeightRows]:
        """Add a minibatch's counts to ``seen``. Return per-row step sizes (0 for shared rows) and the shared rows."""
        rows = batch.rows.ravel()
        counts = np.concatenate([batch.decisions] * len(FEATURES))
        curvature = self.seen.take(rows, mode="clip")
        np.add.at(self.seen, rows, counts)
        uses = self.seen.take(rows, mode="clip")
        uses -= curvature
        shared_indices = (uses > counts).nonzero()[0]
        curvature *= 1 / BRANCHES
        curvature += _PRIOR_PRECISION
        uses *= len(FEATURES) / 2
        curvature += uses
        step_sizes = np.reciprocal(curvature, out=curvature).astype(np.float32)
        shared = _SharedWeightRows(
            shared_indices, rows.take(shared_indices), step_sizes.take(shared_indices)
        )
        step_sizes[shared_indices] = 0
        return step_sizes.reshape(batch.rows.shape), shared

    def _step(
        self,
        level: _Level,
        batch: _Minibatch,
        step_sizes: np.ndarray,
        shared: _SharedWeightRows,
        scratch: np.ndarray,
    ) -> None:
        """Apply one gradient step. Rows are written back whole; only ``shared`` rows need the slow scatter-add.

        Re-reading rows is cheaper than spending CPU cache on copies, and the most recently read rows are still cached.
        """
        gradient, normalizers = self._odds(level, batch.nodes, batch.rows, scratch)
        flat_gradient = gradient.ravel()
        weights = scratch[1, : len(gradient)]
        flat_gradient *= (
            (-batch.decisions / normalizers).astype(np.float32).repeat(BRANCHES)
        )
        np.add.at(flat_gradient, batch.cells, np.float32(1))
        table = self.weights.view(_WHOLE_ROW).ravel()
        updated_rows = weights.view(_WHOLE_ROW).ravel()
        for feature in reversed(FEATURES):
            rows = batch.rows[feature]
            self.weights.take(rows, 0, weights, "clip")
            weights += _scale_rows(gradient, step_sizes[feature])
            table[rows] = updated_rows
        deltas = _scale_rows(
            gradient.take(shared.places, axis=0, mode="wrap"), shared.steps
        )
        _scatter_add_rows(self.weights, shared.rows, deltas)

    def _rows(self, contexts: np.ndarray, node_hashes: np.ndarray) -> np.ndarray:
        """Hash each (context, node) pair to one weight row index per feature."""
        rows = leading_hash_bits(
            np.add(contexts.T, node_hashes, order="C"), self.hash_bits
        )
        rows += np.array(FEATURES, np.uint64)[:, None] << self.hash_bits
        return rows.view(np.int64)

    def _chances(
        self,
        level: _Level,
        contexts: np.ndarray,
        choices: np.ndarray,
        scratch: np.ndarray,
        width: int,
    ) -> np.ndarray:
        """Return the probability of each choice given its context and node, which has at most ``width`` children."""
        nodes = choices >> _BRANCH_BITS
        branches = choices & BRANCHES - 1
        rows = self._rows(contexts, level.hashes.take(nodes))
        probs = np.empty(len(choices), np.float32)
        if width < BRANCHES:
            nodes = nodes * (BRANCHES // width)
            rows = rows * (BRANCHES // width)
        scratch = scratch.reshape(2, -1, width)
        row_starts = np.arange(0, _SITUATIONS_PER_STEP * width, width)
        for start in range(0, len(nodes), _SITUATIONS_PER_STEP):
            batch = slice(start, start + _SITUATIONS_PER_STEP)
            exp_logits, normalizers = self._odds(
                level, nodes[batch], rows[:, batch], scratch
            )
            np.divide(
                exp_logits.take(branches[batch] + row_starts[: len(exp_logits)]),
                normalizers,
                out=probs[batch],
            )
        return probs

    def _odds(
        self, level: _Level, nodes: np.ndarray, rows: np.ndarray, scratch: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unnormalized softmax, stored in ``scratch[0]``, and its normalizers.

        Priors and weights are indexed in rows as wide as that buffer. Indices are always in range; clip mode is only
        used because ``take`` buffers its output through a copy by default.
        """
        logits = scratch[0, : len(nodes)]
        weights = scratch[1, : len(nodes)]
        priors = level.priors.reshape(-1, logits.shape[1])
        table = self.weights.reshape(-1, logits.shape[1])
        priors.take(nodes, 0, logits, "clip")
        for feature in FEATURES:
            logits += table.take(rows[feature], 0, weights, "clip")
        return logits, np.einsum("ij->i", np.exp(logits, out=logits))


def _scratch_buffers() -> np.ndarray:
    """Allocate two minibatch-sized buffers. Every step reuses them, so they stay in the CPU cache."""
    return _aligned_zero_rows(2 * _SITUATIONS_PER_STEP).reshape(2, -1, BRANCHES)


def _scale_rows(rows: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply each row by its factor. For rows this short, ``repeat`` is faster than broadcasting."""
    scaled = factors.repeat(BRANCHES).reshape(rows.shape)
    scaled *= rows
    return scaled


def _scatter_add_rows(
    weights: np.ndarray, rows: np.ndarray, deltas: np.ndarray
) -> None:
    """Add ``deltas`` at row indices that may repeat. Viewing float pairs as complex numbers halves the cost."""
    flat_indices = (rows * (BRANCHES // 2)).repeat(BRANCHES // 2)
    flat_indices += _PAIRS_OF_ROWS[: len(flat_indices)]
    np.add.at(
        weights.view(np.complex64).ravel(),
        flat_indices,
        deltas.view(np.complex64).ravel(),
    )


def _log_priors(cum_mass: np.ndarray) -> np.ndarray:
    """Compute each child's log prior within its node from the cumulative mass at the child boundaries."""
    probs = np.diff(cum_mass) / (cum_mass[:, -1:] - cum_mass[:, :1])
    return np.log(np.maximum(probs, 1e-300)).astype(np.float32)


def _aligned_zero_rows(rows: int) -> np.ndarray:
    """Allocate zeroed weights aligned to the row size, so each row spans two cache lines instead of three."""
    buffer = np.zeros((rows + 1) * _WHOLE_ROW.itemsize, np.uint8)
    return np.ndarray(
        (rows, BRANCHES), np.float32, buffer, -buffer.ctypes.data % _WHOLE_ROW.itemsize
    )


def _group_by_outcome(
    outcomes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group a chunk by token ID. Return the positions in ID order, the group offsets and the unique IDs."""
    sorted_ids, positions = _sort_with_positions(
        outcomes.astype(np.int64, copy=False), np.arange(len(outcomes))
    )
    offsets = _run_offsets(sorted_ids)
    return positions, offsets, sorted_ids[offsets[:-1]]


def _group_by_context(
    chunk: _TokenChunk,
    level: _Level,
    pair_hashes: np.ndarray,
    tokens: np.ndarray,
    choices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group tokens by (context, node) hash. Return their reordered positions and choices, and the group offsets.

    Tokens are sorted by the low 32 bits, so full hashes are compared only between neighbors that tie on those bits.
    """
    positions = chunk.positions.take(tokens)
    choice_by_position = np.empty(len(chunk.positions), np.int32)
    choice_by_position[positions] = choices.astype(np.int32)
    low_bits, positions = _sort_with_positions(
        pair_hashes.view(np.int64) & 0xFFFFFFFF, positions
    )
    choices = choice_by_position.take(positions).astype(np.int64)
    is_boundary = _run_boundary_mask(low_bits)
    ties = np.flatnonzero(~is_boundary) - [[0], [1]]
    full_hashes = chunk.contexts[:, TRIGRAM][positions.take(ties)]
    full_hashes += level.hashes.take(choices.take(ties) >> _BRANCH_BITS)
    is_boundary[ties[0]] = full_hashes[0] != full_hashes[1]
    return positions, choices, np.flatnonzero(is_boundary)


def _sort_with_positions(
    keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys along with their chunk positions. Packing each pair into one integer is faster than ``argsort``."""
    position_bits = _TOKENS_PER_STRETCH.bit_length()
    packed = keys << position_bits
    packed |= positions
    packed.sort()
    return packed >> position_bits, np.bitwise_and(
        packed, (1 << position_bits) - 1, out=packed
    )


def _find_bins(edges: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the bin index of each value. Both arrays must be sorted, with all values inside the edges.

    When values far outnumber edges, the edges are searched for in the values instead.
    """
    if len(values) <= 4 * len(edges):
        return np.searchsorted(edges, values, "right") - 1
    return np.arange(len(edges) - 1).repeat(np.diff(np.searchsorted(values, edges)))


def _run_boundary_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where a run of equal values starts or ends."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return is_boundary


def _run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    return np.flatnonzero(_run_boundary_mask(values))


def _context_keys(
    starts: np.ndarray, outcomes: np.ndarray, kinds: np.ndarray
) -> np.ndarray:
    """Return a context hash per position and feature. Context before the start of a text is padded with -1."""
    prev_ids = np.roll(outcomes, 1).astype(np.int64, copy=False)
    prev_kinds = np.roll(kinds, 1).astype(np.int64)
    prev_ids[starts] = prev_kinds[starts] = -1
    prev2_ids = np.roll(prev_ids, 1)
    contexts = np.empty((len(prev_ids), len(FEATURES)), np.uint64)
    prev2_ids[starts] = -1
    for start in range(0, len(prev_ids), _SITUATIONS_PER_BLOCK):
        block = slice(start, start + _SITUATIONS_PER_BLOCK)
        keys = {
            BIGRAM: mix64(prev_ids[block]),
            SKIP_GRAM: mix64(prev2_ids[block]),
            BACK_OFF: mix64(prev_kinds[block]),
        }
        keys[TRIGRAM] = mix64(keys[SKIP_GRAM]) + keys[BIGRAM]
        np.stack([keys[feature] for feature in FEATURES], axis=1, out=contexts[block])
    return contexts
