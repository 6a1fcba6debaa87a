"""Find near-duplicate vectors with an exact epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity of at least c are within epsilon = sqrt(2 - 2c) of each other, and projection
never increases that distance. Vectors are sorted by cell in an epsilon grid over the top principal components, then
self-joined recursively: interval pairs whose bounding boxes are more than epsilon apart are pruned, and the rest are
split. The recursion runs as Spark joins down to the block level and continues locally within each task.

Pruning efficiency depends on how much variance those components explain. If they explain little, every pair of
blocks with the same label is multiplied.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtide.llm.arrays import to_list_array, from_list_array, owners
from watchtide.llm.components import spanning_edges, with_component_min_id
from watchtide.llm.tasks import (
    Batches,
    make_batch_udf,
    map_batches,
    materialize_and_clean_shuffle,
    sum_over_tasks,
)
from watchtide.sources.scratch import materialize_with_metrics

BLOCK_ROWS, TILE_ROWS, FAN_OUT = 4096, 256, 16

# Tolerance added to epsilon so that floating-point error never prunes a valid candidate.
_SLACK = 1e-6

# monotonically_increasing_id() stores the row offset in this many low bits and the partition ID in the high bits.
_PLACE_BITS = 33


def near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = 0.93, grid_dims: int = 8
) -> DataFrame:
    """Cluster near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows match if they have the same ``label`` and the cosine similarity of their ``embedding`` values, in double
    precision, is at least ``min_cosine``. ``n_links`` counts a row's direct matches, ``component_id`` is the minimum
    ID in its connected component, and ``kept`` marks the row with that ID.

    A row has no matches if its label is null, or its vector is null, empty, all zeros, or contains a null or
    non-finite value. Vectors of different lengths never match. Matching ignores IDs, so duplicate rows match each
    other. A row with a null ID is kept only if every ID in its component is null. Exact duplicates are collapsed
    before comparison and joined back on a 128-bit hash. Other columns are ignored, and empty input produces empty
    output.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError(f"min_cosine lies from -1 to 1, not at {min_cosine}")
    rows = vectors.select("vec_id", "label", "embedding")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.isnotnull("label")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    digest = F.struct(
        *(
            F.xxhash64(F.lit(half), "label", "embedding").alias(half)
            for half in ("high", "low")
        )
    )
    grouped_vectors = rows.filter(is_valid).groupBy("label", "embedding")
    deduped = grouped_vectors.agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")
    )
    points = materialize_and_clean_shuffle(
        deduped.withColumns({"node": F.monotonically_increasing_id(), "digest": digest})
    )
    (max_dims,) = points.agg(F.max(F.size("embedding"))).first()
    grid = _Grid(_principal_axes(points, max_dims or 1, grid_dims), min_cosine)
    blocks = _sorted_blocks(points, grid)
    matches = materialize_and_clean_shuffle(
        _join_blocks(_candidate_block_pairs(blocks, grid), blocks, grid)
    )
    edges = matches.filter("root < node").selectExpr("root AS a", "node AS b")
    degrees = matches.groupBy("node").agg(F.sum("neighbours").alias("neighbours"))
    components = with_component_min_id(
        points.select("node", "id", "copies", "digest"), edges
    ).join(degrees, "node", "left")
    return (
        rows.select("vec_id", F.when(is_valid, digest).alias("digest"))
        .join(components, "digest", "left")
        .selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(neighbours, 0) AS n_links",
            "coalesce(lowest_id, vec_id) AS component_id",
            "vec_id <=> coalesce(lowest_id, vec_id) AS kept",
        )
    )


class _Grid(NamedTuple):
    """An epsilon grid: orthonormal axes (one per column) and the cosine threshold that determines cell width."""

    axes: np.ndarray
    min_cosine: float

    @property
    def epsilon(self) -> float:
        return math.sqrt(2 - 2 * self.min_cosine) + _SLACK

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        return unit_vectors @ self.axes[: unit_vectors.shape[1]]


class _Interval(NamedTuple):
    """A contiguous slice of a block: its start index, unit vectors and their projections."""

    first: int
    units: np.ndarray
    projected: np.ndarray

    def halves(self) -> list["_Interval"]:
        spans = pairwise((0, len(self.units) // 2, len(self.units)))
        return [
            _Interval(
                self.first + start, self.units[start:end], self.projected[start:end]
            )
            for start, end in spans
        ]


def _to_unit_vectors(embeddings: pa.ListArray) -> np.ndarray:
    """Convert embeddings to a float64 matrix of L2-normalized rows, zero-padding shorter vectors."""
    offsets, values = from_list_array(embeddings)
    row_indices = owners(offsets)
    matrix = np.zeros((len(embeddings), np.diff(offsets).max()))
    matrix[row_indices, np.arange(len(values)) - offsets[row_indices]] = values
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _principal_axes(points: DataFrame, dims: int, n_components: int) -> np.ndarray:
    """Compute the top ``n_components`` principal axes of the normalized embeddings.

    The last row of the moment matrix holds the per-dimension sums and the row count.
    """

    def compute_moments(batches: Batches) -> np.ndarray:
        moments = np.zeros((dims + 1, dims + 1))
        for batch in batches:
            vectors = _to_unit_vectors(batch["embedding"])
            augmented = np.hstack(
                [
                    vectors,
                    np.zeros((len(vectors), dims - vectors.shape[1])),
                    np.ones((len(vectors), 1)),
                ]
            )
            moments += augmented.T @ augmented
        return moments

    moments = sum_over_tasks(
        points.select("embedding"), compute_moments, np.zeros((dims + 1, dims + 1))
    )
    sums = moments[dims, :dims]
    count = max(moments[dims, dims], 1)
    _, axes = np.linalg.eigh(moments[:dims, :dims] - np.outer(sums, sums) / count)
    return axes[:, ::-1][:, :n_components].copy()


def _sorted_blocks(points: DataFrame, grid: _Grid) -> DataFrame:
    """Sort points in grid order and return one row per ``block``, with its members and bounding box.

    Each block belongs to one ``family``: vectors with the same label and dimension.
    """

    def compute_cells(embeddings: pa.Array) -> pa.Array:
        cells = np.floor(
            grid.project(_to_unit_vectors(embeddings)) / grid.epsilon
        ).astype(np.int32)
        return to_list_array(
            np.arange(0, cells.size + 1, cells.shape[1]), cells.ravel()
        )

    def split_blocks(batches: Batches) -> Batches:
        for batch in batches:
            boundaries = np.flatnonzero(np.diff(batch["family"].to_numpy())) + 1
            for family_start, family_end in pairwise([0, *boundaries, len(batch)]):
                for start in range(family_start, family_end, block_rows):
                    block = batch.slice(start, min(block_rows, family_end - start))
                    projected = grid.project(_to_unit_vectors(block["embedding"]))
                    members = block.select(
                        ["node", "copies", "embedding"]
                    ).to_struct_array()
                    bbox = {
                        "low": [projected.min(axis=0)],
                        "high": [projected.max(axis=0)],
                    }
                    members = to_list_array(np.array([0, len(block)]), members)
                    yield pa.record_batch(
                        {"family": block["family"][:1], **bbox, "members": members}
                    )

    block_rows = BLOCK_ROWS
    cell = make_batch_udf(points.sparkSession, compute_cells, "array<int>")("embedding")
    family_key = F.xxhash64("label", F.size("embedding"))
    gridded = points.select(
        family_key.alias("family"), cell.alias("cell"), "node", "copies", "embedding"
    )
    order = ["family", "cell", "node"]
    members_type = f"array<struct<node: bigint, copies: bigint, embedding: {dict(points.dtypes)['embedding']}>>"
    schema = (
        f"family bigint, low array<double>, high array<double>, members {members_type}"
    )
    blocks = map_batches(
        gridded.repartitionByRange(*order).sortWithinPartitions(*order).drop("cell"),
        split_blocks,
        schema,
    )
    return materialize_and_clean_shuffle(
        blocks.withColumn("block", F.monotonically_increasing_id())
    )


def _candidate_block_pairs(blocks: DataFrame, grid: _Grid) -> DataFrame:
    """Find candidate (``block_a``, ``block_b``) pairs by repeatedly splitting block ranges and pruning distant ones."""
    partition_id = F.shiftright("block", _PLACE_BITS)
    offset = F.col("block") % 2**_PLACE_BITS
    bboxes, maxima = materialize_with_metrics(
        blocks.drop("members"), task=F.max(partition_id), place=F.max(offset)
    )
    n_partitions, stride = ((maxima[name] or 0) + 1 for name in ("task", "place"))
    bboxes = bboxes.withColumn("number", partition_id * stride + offset)
    dims = range(grid.axes.shape[1])
    squared_gaps = (
        F.expr(
            f"pow(greatest(0D, low_a[{d}] - high_b[{d}], low_b[{d}] - high_a[{d}]), 2)"
        )
        for d in dims
    )
    within_epsilon = sum(squared_gaps) <= grid.epsilon**2
    widths = [1]
    while widths[-1] * FAN_OUT < n_partitions * stride:
        widths.append(widths[-1] * FAN_OUT)
    pairs = (
        bboxes.select("family")
        .distinct()
        .selectExpr("family", "0L AS parent_a", "0L AS parent_b")
    )
    for width in reversed(widths):
        intervals = bboxes.groupBy(
            "family", F.expr(f"number DIV {width}").alias("part")
        ).agg(
            F.array(*(F.min(F.col("low")[d]) for d in dims)).alias("low"),
            F.array(*(F.max(F.col("high")[d]) for d in dims)).alias("high"),
            F.min("block").alias("block"),
        )
        for side in "ab":
            aliased_cols = (
                f"{name} AS {name}_{side}" for name in ("part", "low", "high", "block")
            )
            child_intervals = intervals.selectExpr(
                "family", f"part DIV {FAN_OUT} AS parent_{side}", *aliased_cols
            )
            pairs = pairs.drop(f"block_{side}").join(
                child_intervals, ["family", f"parent_{side}"]
            )
        pairs = pairs.filter(within_epsilon & (F.col("part_a") <= F.col("part_b")))
        pairs = pairs.selectExpr(
            "family", "part_a AS parent_a", "part_b AS parent_b", "block_a", "block_b"
        )
    return pairs.select("block_a", "block_b")


def _join_blocks(pairs: DataFrame, blocks: DataFrame, grid: _Grid) -> DataFrame:
    """Run the similarity join on each block pair, returning one row per pair and matched ``node``.

    Within the pair, ``neighbours`` counts the node's matches, including their exact duplicates, and ``root`` is the
    minimum node in its connected component.
    """

    def build_interval(start: int, members: pa.StructArray) -> _Interval:
        unit_vectors = _to_unit_vectors(members.field("embedding"))
        return _Interval(start, unit_vectors, grid.project(unit_vectors))

    def join_batches(batches: Batches) -> Batches:
        for is_self_join, left, right in (
            row for batch in batches for row in zip(*batch.columns, strict=True)
        ):
            sides = (
                [left.values] if is_self_join.as_py() else [left.values, right.values]
            )
            nodes, copy_counts = (
                np.concatenate([side.field(name) for side in sides])
                for name in ("node", "copies")
            )
            intervals = [
                build_interval(i * len(left), side) for i, side in enumerate(sides)
            ]
            degrees = np.zeros(len(nodes), np.int64)
            node_roots = nodes.copy()
            edge_arrays = []
            for edges in _join_intervals(intervals[0], intervals[-1], grid):
                np.add.at(degrees, edges.ravel(), copy_counts[edges[::-1]].ravel())
                edge_arrays.append(spanning_edges([nodes[edges]]))
            roots, leaves = spanning_edges(edge_arrays)
            node_order = np.argsort(nodes)
            node_roots[
                node_order[np.searchsorted(nodes, leaves, sorter=node_order)]
            ] = roots
            yield pa.record_batch(
                {"node": nodes, "neighbours": degrees, "root": node_roots}
            ).filter(degrees > 0)

    for side in "ab":
        pairs = pairs.join(
            blocks.selectExpr(f"block AS block_{side}", f"members AS {side}"),
            f"block_{side}",
        )
    pairs = pairs.selectExpr("block_a = block_b AS same", "a", "b")
    return map_batches(
        pairs, join_batches, "node bigint, neighbours bigint, root bigint"
    )


def _join_intervals(
    left: _Interval, right: _Interval, grid: _Grid
) -> Iterator[np.ndarray]:
    """Yield the index pairs of matching vectors, one tile at a time. Pass the same interval twice for a self-join."""
    gaps = [
        a.projected.min(axis=0) - b.projected.max(axis=0)
        for a, b in ((left, right), (right, left))
    ]
    if np.linalg.norm(np.maximum(np.maximum(*gaps), 0)) > grid.epsilon:
        return
    if max(len(left.units), len(right.units)) <= TILE_ROWS:
        is_match = left.units @ right.units.T >= grid.min_cosine
        is_match = np.triu(is_match, 1) if left is right else is_match
        if is_match.any():
            yield np.stack(np.nonzero(is_match)) + [[left.first], [right.first]]
    elif left is right:
        lower, upper = left.halves()
        for pair in ((lower, lower), (lower, upper), (upper, upper)):
            yield from _join_intervals(*pair, grid)
    else:
        shorter, longer = sorted(
            (left, right), key=lambda interval: len(interval.units)
        )
        for half in longer.halves():
            yield from _join_intervals(shorter, half, grid)
