"""Group near-duplicates into connected components and find each component's minimum ID."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtide.operators.graph import connected_components
from watchtide.operators.skew import as_lookup
from watchtide.sources.scratch import materialize

EDGE_SCHEMA = "a bigint, b bigint"


def with_component_min_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``lowest_id``, the minimum ``id`` in each ``node``'s connected component. Edges must have ``a`` < ``b``."""
    labelled_nodes = materialize(connected_components(nodes, edges))
    min_ids = labelled_nodes.groupBy("component").agg(F.min("id").alias("lowest_id"))
    return labelled_nodes.join(as_lookup(min_ids), "component").drop("component")


def spanning_edges(edge_arrays: list[np.ndarray]) -> np.ndarray:
    """Reduce a task's edges to a spanning forest, with one edge from each component's minimum node to each other node.

    The input arrays and the result have shape ``(2, n_edges)``, with one edge per column.
    """
    nodes, edges = np.unique(
        np.concatenate([np.empty((2, 0), np.int64), *edge_arrays], axis=1),
        return_inverse=True,
    )
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    return np.stack([nodes[root], nodes])[:, nodes[root] != nodes]


def spanning_edges_batch(edge_arrays: list[np.ndarray]) -> pa.RecordBatch:
    """Return the spanning edges as a record batch matching ``EDGE_SCHEMA``."""
    return pa.record_batch(list(spanning_edges(edge_arrays)), names=["a", "b"])
