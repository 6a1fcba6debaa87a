"""Near-duplicate paragraph detection using MinHash LSH, exact Jaccard verification and connected components.

A paragraph is one line of text. Its ``node`` is a hash of its shingles, so exact duplicates share a node. Buckets are
neither capped nor expanded into all pairs. Members are first compared with the bucket's leader, and only those that
do not match are compared with the other members, in tiles of bounded size.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtide.llm.arrays import (
    to_list_array,
    to_struct_array,
    from_list_array,
    isin_row_lists,
    mix64,
    sizes_to_offsets,
    owners,
    concat_ranges,
    take_items,
    segment_sums,
    window_hashes,
)
from watchtide.llm.components import (
    EDGE_SCHEMA,
    spanning_edges_batch,
    spanning_edges,
    with_component_min_id,
)
from watchtide.llm.tasks import map_whole_groups, materialize_and_clean_shuffle
from watchtide.llm.words import WordBatch
from watchtide.operators.skew import as_lookup

SKETCHES = (
    "array<struct<node: bigint, start: bigint, size: bigint, buckets: array<bigint>>>"
)
SHINGLES = "array<struct<node: bigint, shingles: array<bigint>>>"

# Approximate number of shingles per tile side, including a fixed overhead per paragraph.
TILE_SHINGLES, _PARAGRAPH_OVERHEAD = 50_000, 64
_COLUMNS_AT_ONCE = 2048


class Banding(NamedTuple):
    """LSH parameters for signatures of ``bands`` * ``rows`` MinHash values."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, similarity: float, recall: float, max_hashes: int = 64) -> "Banding":
        """Return the most selective banding with ``recall`` at ``similarity``, within ``max_hashes`` if possible."""
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise ValueError(
                "the similarity lies above 0 and up to 1, and the recall between 0 and 1"
            )
        for rows in range(max_hashes, 0, -1):
            for banding in (
                cls(bands, rows) for bands in range(1, max_hashes // rows + 1)
            ):
                if banding.recall(similarity) >= recall:
                    return banding
        return cls(math.ceil(math.log1p(-recall) / math.log1p(-similarity)), 1)

    def recall(self, similarity: float) -> float:
        """Return the probability that two paragraphs with this similarity share a bucket."""
        return 1 - (1 - similarity**self.rows) ** self.bands


class ParagraphBatch:
    """The paragraphs in a batch of texts that are long enough to contain at least one shingle."""

    def __init__(self, words: WordBatch, hashes: np.ndarray, shingle_size: int):
        line_offsets = words.line_offsets()
        long_enough = np.diff(line_offsets) >= shingle_size
        starts = line_offsets[:-1][long_enough]
        self._sizes = np.diff(line_offsets)[long_enough]
        self._text = words.text_of(starts)
        self._text_offsets = np.searchsorted(starts, words.offsets)
        self._starts = starts - words.offsets[self._text]
        self._offsets = sizes_to_offsets(self._sizes - shingle_size + 1)
        self._shingles = mix64(
            window_hashes(hashes, shingle_size)[
                concat_ranges(starts, np.diff(self._offsets))
            ]
        ).view(np.int64)
        self._nodes = segment_sums(self._offsets, self._shingles)

    def sketches(self, banding: Banding) -> pa.ListArray:
        """Return ``SKETCHES`` for each text: the word span of each paragraph and its LSH bucket in each band."""
        values = self._shingles.astype(np.uint32)
        multipliers = (
            mix64(np.arange(banding.bands * banding.rows)).astype(np.uint32) | 1
        )
        buckets = np.empty((len(self._nodes), banding.bands), np.uint64)
        for band, band_multipliers in enumerate(multipliers.reshape(banding)):
            bucket = np.full(len(self._nodes), band)
            for multiplier in band_multipliers:
                bucket = mix64(bucket) + np.minimum.reduceat(
                    values * multiplier, self._offsets[:-1]
                )
            buckets[:, band] = bucket
        buckets = to_list_array(
            np.arange(0, buckets.size + 1, banding.bands),
            buckets.ravel().view(np.int64),
        )
        sketches = to_struct_array(
            node=self._nodes, start=self._starts, size=self._sizes, buckets=buckets
        )
        return to_list_array(self._text_offsets, sketches)

    def shingles(self, requested_nodes: pa.ListArray) -> pa.ListArray:
        """Return ``SHINGLES`` for each text, limited to the paragraphs in its ``requested_nodes`` list."""
        selected = np.flatnonzero(
            isin_row_lists(self._text, self._nodes, requested_nodes)
        )
        shingles = to_list_array(*take_items(self._offsets, self._shingles, selected))
        paragraphs = to_struct_array(node=self._nodes[selected], shingles=shingles)
        return to_list_array(np.searchsorted(selected, self._text_offsets), paragraphs)


def distinct_paragraphs(sketches: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``buckets``, minimum ``doc_id`` and a ``copied`` flag for cross-document duplicates."""
    is_duplicated = F.max("doc_id") > F.min("doc_id")
    return materialize_and_clean_shuffle(
        sketches.groupBy("node", "buckets").agg(
            F.min("doc_id").alias("doc_id"), is_duplicated.alias("copied")
        )
    )


def find_bucket_collisions(paragraphs: DataFrame) -> DataFrame:
    """Return the ``bucket``, ``node`` and minimum ``doc_id`` of distinct paragraphs that share a bucket."""
    members = paragraphs.select(F.explode("buckets").alias("bucket"), "node", "doc_id")
    shared_buckets = materialize_and_clean_shuffle(
        members.groupBy("bucket").count().filter("count > 1").drop("count")
    )
    return materialize_and_clean_shuffle(members.join(shared_buckets, "bucket", "semi"))


def first_similar_documents(
    members: DataFrame, shingles: DataFrame, similarity: float
) -> DataFrame:
    """Return each candidate ``node`` with ``lowest_id``, the minimum document id in its connected component."""
    grouped = shingles.groupBy(
        "node", F.sort_array(F.array_distinct("shingles")).alias("shingles")
    )
    candidates = _filter_by_overlap_bound(
        materialize_and_clean_shuffle(grouped.agg(F.min("doc_id").alias("id"))),
        similarity,
    )
    weight = F.size("shingles") + _PARAGRAPH_OVERHEAD
    members = materialize_and_clean_shuffle(
        members.join(
            candidates.select("node", "shared", weight.alias("weight")), "node"
        ).drop("doc_id")
    )
    leaders = members.groupBy("bucket").agg(
        F.max(F.struct("shared", "node"))["node"].alias("leader")
    )
    followers = materialize_and_clean_shuffle(
        members.join(as_lookup(leaders), "bucket")
        .filter("node != leader")
        .drop("shared")
    )
    leader_matches = materialize_and_clean_shuffle(
        _similar_to_leaders(followers, candidates, similarity)
    )
    flagged = followers.join(
        leader_matches.withColumn("led", F.lit(True)), ["leader", "node"], "left"
    )
    tiled = _assign_tiles(
        materialize_and_clean_shuffle(
            flagged.selectExpr("bucket", "node", "weight", "led IS NULL AS stray")
        )
    ).join(candidates, "node")

    def find_edges(batch: pa.RecordBatch) -> pa.RecordBatch:
        nodes, (offsets, values) = batch["node"].to_numpy(), from_list_array(
            batch["shingles"]
        )
        tile_edges = []
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(batch["tile"].to_numpy())) + 1, len(batch)]
        ):
            pairs = _similar_pairs(
                offsets[start : end + 1],
                values[offsets[start] : offsets[end]],
                similarity,
            )
            if pairs.size:
                tile_edges.append(spanning_edges([nodes[start + pairs]]))
        return spanning_edges_batch(tile_edges)

    edges = map_whole_groups(
        tiled.select("tile", "node", "shingles"), "tile", find_edges, EDGE_SCHEMA
    )
    edges = edges.union(
        leader_matches.selectExpr("least(leader, node)", "greatest(leader, node)")
    )
    return with_component_min_id(candidates.select("node", "id"), edges).drop("id")


def with_exact_duplicates(min_ids: DataFrame, paragraphs: DataFrame) -> DataFrame:
    """Add the ``node`` and ``lowest_id`` of exact duplicates, which share a node and so may have no bucket collision."""
    combined = min_ids.unionByName(
        paragraphs.filter("copied").selectExpr("node", "doc_id AS lowest_id")
    )
    return as_lookup(
        combined.groupBy("node").agg(F.min("lowest_id").alias("lowest_id"))
    )


def _filter_by_overlap_bound(paragraphs: DataFrame, similarity: float) -> DataFrame:
    """Keep paragraphs whose fraction of ``shared`` shingles, an upper bound on Jaccard, reaches ``similarity``.

    This prunes, in linear time, the many candidates that collide only because they quote the same passage.
    """
    by_shingle = paragraphs.select(
        "node", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    singletons = by_shingle.agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    ).filter("holders = 1")
    with_counts = paragraphs.join(singletons.groupBy("node").count(), "node", "left")
    shared_fraction = F.expr("(size(shingles) - coalesce(count, 0)) / size(shingles)")
    return materialize_and_clean_shuffle(
        with_counts.withColumn("shared", shared_fraction)
        .filter(F.col("shared") >= similarity)
        .drop("count")
    )


def _similar_to_leaders(
    followers: DataFrame, paragraphs: DataFrame, similarity: float
) -> DataFrame:
    pairs = (
        followers.select("leader", "node")
        .distinct()
        .join(paragraphs.select("node", "shingles"), "node")
    )
    pairs = pairs.join(
        paragraphs.selectExpr("node AS leader", "shingles AS leading"), "leader"
    )
    overlap = F.size(F.array_intersect("shingles", "leading"))
    jaccard = overlap / (F.size("shingles") + F.size("leading") - overlap)
    return pairs.filter(jaccard >= similarity).select("leader", "node")


def _assign_tiles(followers: DataFrame) -> DataFrame:
    """Assign nodes to tiles so that each unmatched (``stray``) follower shares a tile with every other in its bucket.

    A bucket's tiles form a grid. Each follower is replicated across one column, and unmatched ones also across one row.
    """
    grids = followers.groupBy("bucket").agg(
        F.ceil(F.sum(F.when(F.col("stray"), F.col("weight"))) / TILE_SHINGLES).alias(
            "rows"
        ),
        F.ceil(F.sum("weight") / TILE_SHINGLES).alias("columns"),
        F.count("*").alias("followers"),
    )
    column_tiles = "transform(sequence(0L, rows - 1), r -> xxhash64(bucket, r, pmod(node, columns)))"
    row_tiles = "transform(sequence(0L, columns - 1), c -> xxhash64(bucket, pmod(node, rows), c))"
    joined = followers.join(
        as_lookup(grids.filter("rows > 0 AND followers > 1")), "bucket"
    )
    return joined.selectExpr(
        f"explode(if(stray, array_union({column_tiles}, {row_tiles}), {column_tiles})) AS tile",
        "node",
    )


def _similar_pairs(
    offsets: np.ndarray, shingles: np.ndarray, similarity: float
) -> np.ndarray:
    """Return a tile's similar pairs as a (2, n) index array. Overlaps are computed by multiplying incidence matrices."""
    sizes = np.diff(offsets)
    paragraph_idx = owners(offsets)
    _, inverse, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    column_idx = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[inverse]
    overlap = np.zeros((len(sizes), len(sizes)))
    n_columns = column_idx.max() + 1
    for start in range(0, n_columns, _COLUMNS_AT_ONCE):
        incidence = np.zeros(
            (len(sizes), min(_COLUMNS_AT_ONCE, n_columns - start)), np.float32
        )
        in_chunk = (column_idx >= start) & (column_idx < start + _COLUMNS_AT_ONCE)
        incidence[paragraph_idx[in_chunk], column_idx[in_chunk] - start] = 1
        overlap += incidence @ incidence.T
    return np.stack(
        np.nonzero(
            np.triu(overlap / (sizes[:, None] + sizes - overlap) >= similarity, 1)
        )
    )
