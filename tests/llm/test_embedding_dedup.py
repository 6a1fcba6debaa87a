"""Test the grid order join against a brute-force pairwise comparison."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import min_component_ids, with_conflicting_columns
from tests.support import to_multiset
from watchtide.llm import embedding_dedup

VECTOR_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [1.0, -math.inf],
]


def create_vectors_df(spark, rows: list[tuple]):
    table = pa.Table.from_pylist(
        [dict(zip(VECTOR_SCHEMA.names, row, strict=True)) for row in rows],
        VECTOR_SCHEMA,
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def brute_force(rows: list[tuple]) -> Counter:
    def is_near_duplicate(left: tuple, right: tuple) -> bool:
        (_, a, label), (_, b, other_label) = left, right
        if (
            label is None
            or label != other_label
            or a in INVALID_EMBEDDINGS
            or b in INVALID_EMBEDDINGS
            or len(a) != len(b)
        ):
            return False
        return np.dot(a, b) / math.hypot(*a) / math.hypot(*b) >= 0.93

    ids = [row[0] for row in rows]
    edges = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if is_near_duplicate(rows[i], rows[j])
    ]
    degree = Counter(node for edge in edges for node in edge)
    return Counter(
        (ids[i], degree[i], min_id, ids[i] == min_id)
        for i, min_id in enumerate(min_component_ids(ids, edges))
    )


def random_rows(num_rows: int, dims: int, num_labels: int) -> list[tuple]:
    vectors = (
        np.random.default_rng(dims).normal(size=(num_rows, dims)).astype(np.float32)
    )
    return [(i, vector, i % num_labels) for i, vector in enumerate(vectors.tolist())]


def test_edge_case_vectors_across_blocks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 10)
    monkeypatch.setattr(embedding_dedup, "FAN_OUT", 4)
    rows = random_rows(300, 5, 2)
    rows += [(400 + i, vector, 0) for i, vector in enumerate(INVALID_EMBEDDINGS * 2)]
    rows += [(500 + i, rows[0][1], 0) for i in range(60)]
    rows += [rows[1], (None, rows[3][1], 1), (None, [1.0], 7), (5, rows[7][1], 1)]
    rows += [
        (600, [1.0, 0.0], None),
        (601, [1.0, 0.0], None),
        (602, [3e38, 0.0], 0),
        (603, [1e-40, 0.0], 0),
    ]
    assert to_multiset(
        embedding_dedup.near_duplicate_vectors(
            create_vectors_df(spark, rows), grid_dims=3
        )
    ) == brute_force(rows)


def test_blocks_larger_than_tile_match_brute_force():
    vectors = np.array([vector for _, vector, _ in random_rows(1500, 3, 1)])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    unit_vectors = unit_vectors[np.argsort(unit_vectors[:, 0])]
    grid = embedding_dedup._Grid(np.eye(3)[:, :2], 0.93)
    interval = embedding_dedup._Interval(0, unit_vectors, grid.project(unit_vectors))
    pairs = np.sort(
        np.hstack(list(embedding_dedup._join_intervals(interval, interval, grid))),
        axis=0,
    )
    assert (
        sorted(pairs.T.tolist())
        == np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.93, 1)).tolist()
    )


@pytest.mark.parametrize("blocks_of_tasks", [[40], [3, 0, 20, 1, 16]])
def test_candidate_pairs_exclude_distant_blocks(spark, blocks_of_tasks):
    block_ids = [
        task << 33 | index
        for task, count in enumerate(blocks_of_tasks)
        for index in range(count)
    ]
    bounds = [[i * 0.3] for i in range(40)]
    blocks = spark.createDataFrame(
        pa.table(
            {"family": [0] * 40, "low": bounds, "high": bounds, "block": block_ids}
        )
    )
    pairs = embedding_dedup._candidate_block_pairs(
        blocks, embedding_dedup._Grid(np.eye(1), 0.93)
    )
    assert to_multiset(pairs) == Counter(
        (block_ids[a], block_ids[b])
        for a in range(40)
        for b in range(a, min(a + 2, 40))
    )
