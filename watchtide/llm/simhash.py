"""Near-duplicate document detection using SimHash with pigeonring filtering (Qin and Xiao, 2018).

Arrange a fingerprint's m segments in a ring. If two fingerprints differ in at most d bits, there is a segment from
which every chain of l consecutive segments differs in at most l * d / m bits. With m = 2d + 1 these limits are
0, 0, 1, 1, 2, ..., so the first two segments and one of the next two match exactly. Those segments form the blocking
key, the limits prune candidate pairs, and only the remaining pairs get the full Hamming distance check.
"""

import operator
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchtide.llm.arrays import (
    from_binary_array,
    sizes_to_offsets,
    owners,
    concat_ranges,
)
from watchtide.llm.components import (
    EDGE_SCHEMA,
    spanning_edges_batch,
    with_component_min_id,
)
from watchtide.llm.documents import (
    document_join_condition,
    unwrap_documents,
    with_version,
    wrap_documents,
)
from watchtide.llm.tasks import make_batch_udf, map_whole_groups
from watchtide.llm.words import WordBatch
from watchtide.operators.skew import broadcast_if_small
from watchtide.sources.scratch import materialize, materialize_with_metrics

SEED = 42

# Buckets with more distinct fingerprints than this are split using another ring over the bits outside their key.
MAX_BUCKET = 1024

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def simhash_groups(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint`` and ``component_id`` for each row of ``docs``.

    A fingerprint bit is set if it is set in over half of the XXH64 hashes of the text's ``shingle_size``-word
    shingles; shorter text is a single shingle. Fingerprints within Hamming distance ``max_distance`` are linked,
    and ``component_id`` is the minimum id in the connected component.

    Null, empty or blank text has fingerprint zero and is linked normally. Tied bits are 0. Rows are linked by
    fingerprint only, even if their ids are duplicated or null; a component with only null ids has a null
    ``component_id``. Text is never truncated, other columns are ignored, and empty input returns no rows.
    """
    fingerprints = _fingerprint_documents(docs, shingle_size)
    hex_fingerprint = F.lower(F.lpad(F.hex("node"), 16, "0"))
    clustered = fingerprints.join(
        _cluster_fingerprints(fingerprints, max_distance), "node"
    )
    return clustered.select(
        "doc_id",
        hex_fingerprint.alias("fingerprint"),
        F.col("lowest_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row of ``docs`` with the minimum id in each ``simhash_groups`` component, unchanged.

    If that id has multiple texts in the component, or all its ids are null, one row per distinct text is kept.
    """
    fingerprints = _fingerprint_documents(docs, shingle_size)
    canonical = fingerprints.join(
        _cluster_fingerprints(fingerprints, max_distance), "node"
    ).filter("doc_id <=> lowest_id")
    canonical, metrics = materialize_with_metrics(
        canonical.groupBy("doc_id", "version").count(),
        rows=F.count("*"),
        most_copies=F.max("count"),
    )
    wrapped = with_version(wrap_documents(docs))
    deduplicated = wrapped.join(
        broadcast_if_small(canonical, metrics["rows"]),
        document_join_condition(wrapped, canonical),
        "semi",
    )
    if metrics["most_copies"] != 1:
        dedup_window = Window.partitionBy("doc_id", "version").orderBy(
            F.col("others").cast("string")
        )
        deduplicated = deduplicated.withColumn(
            "copy", F.row_number().over(dedup_window)
        ).filter("copy = 1")
    return unwrap_documents(deduplicated, docs.columns)


def link_fingerprints(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``a`` < ``b``) connecting distinct ``node`` fingerprints within Hamming distance ``max_distance``."""
    if not 0 <= max_distance < 32:
        raise ValueError(f"max_distance lies from 0 to 31, not at {max_distance}")
    if max_distance == 0:
        return nodes.selectExpr("node AS a", "node AS b").limit(0)
    members, chains = _assign_buckets(nodes, max_distance)
    prefixes = np.array([chain.prefixes for chain in chains], np.uint64)
    limits = _chain_distance_limits(max_distance)

    def find_edges(batch: pa.RecordBatch) -> pa.RecordBatch:
        bucket, chain, node = (
            batch[name].to_numpy() for name in ("bucket", "chain", "node")
        )
        edges, left_idx = [], np.arange(len(node))
        for lag in count(1):
            left_idx = left_idx[left_idx + lag < len(node)]
            left_idx = candidates = left_idx[bucket[left_idx] == bucket[left_idx + lag]]
            if not len(left_idx):
                return spanning_edges_batch(edges)
            for length in range(limits.count(0), len(limits)):
                diff_bits = (node[candidates] ^ node[candidates + lag]).view(np.uint64)
                within_limit = (
                    np.bitwise_count(diff_bits & prefixes[chain[candidates], length])
                    <= limits[length]
                )
                candidates = candidates[within_limit]
            is_match = (
                np.bitwise_count(
                    (node[candidates] ^ node[candidates + lag]).view(np.uint64)
                )
                <= max_distance
            )
            edges.append(
                np.stack([node[candidates[is_match]], node[candidates[is_match] + lag]])
            )

    return map_whole_groups(members, "bucket", find_edges, EDGE_SCHEMA)


class _Chain(NamedTuple):
    """Bitmasks for the blocking key and for each prefix of a chain of consecutive ring segments."""

    key: int
    prefixes: list[int]


def _chain_distance_limits(max_distance: int) -> list[int]:
    """Return the maximum Hamming distance for each chain length, from one segment up to but excluding the full ring."""
    n_segments = 2 * max_distance + 1
    return [length * max_distance // n_segments for length in range(1, n_segments)]


def _generate_chains(fixed_mask: int, max_distance: int) -> Iterator[_Chain]:
    """Yield chains over the bits outside ``fixed_mask``. Any pair within ``max_distance`` satisfies at least one."""
    free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
    segments = [
        sum(1 << int(bit) for bit in part)
        for part in np.array_split(free_bits, 2 * max_distance + 1)
    ]
    for start in range(len(segments)):
        ring = segments[start:] + segments[:start]
        for excluded_segment in ring[2:4]:
            yield _Chain(
                fixed_mask | sum(ring[:4]) - excluded_segment,
                list(accumulate(ring[:-1], operator.or_)),
            )


def _assign_buckets(
    nodes: DataFrame, max_distance: int
) -> tuple[DataFrame, list[_Chain]]:
    """Return each ``node`` with its ``bucket`` per ``chain``, along with the chains. Oversized buckets are split."""
    chains, levels = list(_generate_chains(0, max_distance)), []
    initial_keys = F.lit(_signed_chain_keys(chains).tolist()).cast("array<bigint>")
    members = nodes.select("node", F.posexplode(initial_keys).alias("chain", "key"))
    while True:
        members = members.selectExpr(
            "xxhash64(chain, node & key) AS bucket", "chain", "key", "node"
        )
        splittable = members.filter(64 - F.bit_count("key") > 2 * max_distance)
        oversized, metrics = materialize_with_metrics(
            splittable.groupBy("bucket", "chain")
            .count()
            .filter(F.col("count") > MAX_BUCKET),
            rows=F.count("*"),
            chains=F.collect_set("chain"),
        )
        if not metrics["rows"]:
            return reduce(DataFrame.union, levels, members).drop("key"), chains
        oversized = broadcast_if_small(oversized, metrics["rows"])
        levels.append(members.join(oversized, ["bucket", "chain"], "anti"))
        pending = members.join(oversized, ["bucket", "chain"], "semi").selectExpr(
            "node", "chain AS parent"
        )
        splits = [
            (n, chain)
            for n in sorted(metrics["chains"])
            for chain in _generate_chains(chains[n].key, max_distance)
        ]
        parents, children = zip(*splits, strict=True)
        keys = pa.table(
            {
                "parent": parents,
                "chain": np.arange(len(children)) + len(chains),
                "key": _signed_chain_keys(children),
            }
        )
        members = pending.join(
            broadcast_if_small(nodes.sparkSession.createDataFrame(keys), len(keys)),
            "parent",
        )
        chains += children


def _signed_chain_keys(chains: Sequence[_Chain]) -> np.ndarray:
    """Reinterpret the chain keys as signed 64-bit integers for Spark."""
    return np.array([chain.key for chain in chains], np.uint64).view(np.int64)


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint with its component's ``lowest_id``. Duplicates collapse into a single node."""
    nodes = materialize(fingerprints.groupBy("node").agg(F.min("doc_id").alias("id")))
    return with_component_min_id(nodes, link_fingerprints(nodes, max_distance))


def _fingerprint_documents(docs: DataFrame, shingle_size: int) -> DataFrame:
    fingerprint_udf = make_batch_udf(
        docs.sparkSession,
        lambda texts: _compute_fingerprints(texts, shingle_size),
        "bigint",
    )
    versioned = with_version(docs.select("doc_id", "text"))
    return materialize(
        versioned.select("doc_id", "version", fingerprint_udf("text").alias("node"))
    )


def _compute_fingerprints(texts: pa.Array, shingle_size: int) -> pa.Array:
    words = WordBatch(texts)
    word_starts, buffer = from_binary_array(
        pc.binary_join_element_wise(words.strings(), b"", b" ")
    )
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
    shingle_starts = concat_ranges(words.offsets[:-1], n_shingles)
    text_idx = owners(sizes_to_offsets(n_shingles))
    ends = (
        word_starts[
            np.minimum(shingle_starts + shingle_size, words.offsets[text_idx + 1])
        ]
        - 1
    )
    buffer, digest = buffer.tobytes(), xxhash.xxh64_intdigest
    spans = zip(memoryview(word_starts[shingle_starts]), memoryview(ends), strict=True)
    hashes = np.fromiter(
        (digest(buffer[start:end], SEED) for start, end in spans),
        "<u8",
        len(shingle_starts),
    )
    bit_counts = [
        np.bincount(256 * text_idx + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )
