"""Per-task neighbor selection for ``overlap``, within one tile of very large groups.

A tile holds the group memberships of one block of probe items and one block of candidate neighbors. Overlaps are
counted, filtered and discarded one probe at a time, so the tile's pairs are never all materialized at once. A probe
may represent other items, so it is also a candidate neighbor of itself.
"""

import sys
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps one probe's neighbors (ascending), shared group counts and similarities to the indices of the selected ones.
SelectNeighborsFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

NEIGHBOR_SCHEMA = "probe string, partner string, shared bigint, similarity double"


class NeighborSelector(NamedTuple):
    """A neighbor selection strategy. ``for_tile`` builds the selection function from a tile's item count.

    If set, ``enough`` is the number of top neighbors needed per item, and equivalent items are collapsed before the scan.
    """

    for_tile: Callable[[int], SelectNeighborsFn]
    enough: int | None = None


def top_k_selector(k: int) -> NeighborSelector:
    """Select each probe's top ``k`` neighbors in addition to itself, ranked by similarity, shared groups, then ID."""
    limit = k + 1

    def select_neighbors(
        neighbors: np.ndarray, shared_counts: np.ndarray, similarity: np.ndarray
    ) -> np.ndarray:
        if len(neighbors) <= limit:
            return np.arange(len(neighbors))
        candidates = np.flatnonzero(
            similarity >= np.partition(similarity, -limit)[-limit]
        )
        return candidates[
            np.lexsort((-shared_counts[candidates], -similarity[candidates]))[:limit]
        ]

    return NeighborSelector(lambda num_items: select_neighbors, limit)


def all_neighbors_selector() -> NeighborSelector:
    """Select all neighbors."""
    return NeighborSelector(
        lambda num_items: lambda neighbors, shared_counts, similarity: np.arange(
            len(neighbors)
        )
    )


def connectivity_selector(min_similarity: float) -> NeighborSelector:
    """Select one neighbor meeting ``min_similarity`` per connected component formed by earlier probes (union-find)."""

    def for_tile(num_items: int) -> SelectNeighborsFn:
        parent = np.arange(num_items)

        def select_neighbors(
            neighbors: np.ndarray, shared_counts: np.ndarray, similarity: np.ndarray
        ) -> np.ndarray:
            candidates = np.flatnonzero(similarity >= min_similarity)
            if not len(candidates):
                return candidates
            roots = parent[neighbors[candidates]]
            while not np.array_equal(roots, parent[roots]):
                roots = parent[roots]
            distinct_roots, first_indices = np.unique(roots, return_index=True)
            parent[distinct_roots] = parent[neighbors[candidates]] = distinct_roots[0]
            return candidates[first_indices]

        return select_neighbors

    return NeighborSelector(for_tile, enough=1)


def make_tile_scanner(
    selector: NeighborSelector, min_shared: int
) -> Callable[[pa.Table], pa.Table]:
    """Build a function that maps a tile (``group``, ``item``, ``size``, ``is_probe``) to ``NEIGHBOR_SCHEMA`` rows."""

    def scan(tile: pa.Table) -> pa.Table:
        item_ids = pc.unique(tile["item"]).sort()
        item_indices = pc.index_in(tile["item"], item_ids).to_numpy()
        group_ids = tile["group"].to_numpy()
        is_probe = tile["is_probe"].to_numpy()
        sizes = np.zeros(len(item_ids), np.int64)
        sizes[item_indices] = tile["size"].to_numpy()
        items_by_group = _values_by_key(
            group_ids[~is_probe], item_indices[~is_probe], 1
        )
        select_neighbors = selector.for_tile(len(item_ids))
        results = [np.empty((3, 0), np.int64)]
        for probe, groups in _values_by_key(
            item_indices[is_probe], group_ids[is_probe], min_shared
        ).items():
            neighbors, shared_counts = _count_frequent_values(
                np.concatenate([items_by_group[key] for key in groups]),
                len(item_ids),
                min_shared,
            )
            selected = select_neighbors(
                neighbors,
                shared_counts,
                shared_counts / (sizes[probe] + sizes[neighbors] - shared_counts),
            )
            results.append(
                np.stack(
                    [
                        np.full(len(selected), probe),
                        neighbors[selected],
                        shared_counts[selected],
                    ]
                )
            )
        probes, neighbors, shared_counts = np.concatenate(results, axis=1)
        id_columns = {
            "probe": item_ids.take(probes),
            "partner": item_ids.take(neighbors),
        }
        return pa.table(
            {
                **id_columns,
                "shared": shared_counts,
                "similarity": shared_counts
                / (sizes[probes] + sizes[neighbors] - shared_counts),
            }
        )

    return scan


def _count_frequent_values(
    values: np.ndarray, upper_bound: int, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted values seen at least ``min_count`` times and their counts. Inputs are below ``upper_bound``."""
    if len(values) * 16 < upper_bound:
        distinct, counts = np.unique(values, return_counts=True)
        return distinct[counts >= min_count], counts[counts >= min_count]
    counts = np.bincount(values)
    distinct = np.flatnonzero(counts >= min_count)
    return distinct, counts[distinct]


def _values_by_key(
    keys: np.ndarray, values: np.ndarray, min_count: int
) -> dict[int, np.ndarray]:
    """Group values by key, dropping keys with fewer than ``min_count`` values."""
    order = np.argsort(keys, kind="stable")
    distinct, starts, counts = np.unique(
        keys[order], return_index=True, return_counts=True
    )
    values, is_frequent = values[order], counts >= min_count
    spans = zip(
        distinct[is_frequent], starts[is_frequent], counts[is_frequent], strict=True
    )
    return {key: values[start : start + count] for key, start, count in spans}
