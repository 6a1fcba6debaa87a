"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import (
    documents,
    ascii_lower,
    min_component_ids,
    edge_case_rows,
    random_text,
    words_of,
)
from tests.support import to_multiset, collect_tuples
from watchtide.llm import simhash

BASE_TEXT = random_text(1, 900)
ROWS = [
    *edge_case_rows(),
    *((i, random_text(i, 40)) for i in range(2, 20)),
    *((i, f"{BASE_TEXT} {random_text(i, i % 7)}") for i in range(20, 60)),
    (60, BASE_TEXT.replace("e", "E").replace(" ", "\n\t")),
    (61, "four words tie bits"),
]


def fingerprint(text: str | None) -> int:
    words = words_of(ascii_lower(text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def near_pairs(fingerprints: list[int], distance: int) -> list[tuple[int, int]]:
    return [
        (i, j)
        for i, j in combinations(range(len(fingerprints)), 2)
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= distance
    ]


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    ids = [doc_id for doc_id, _ in ROWS]
    fingerprints = [fingerprint(text) for _, text in ROWS]
    return list(
        zip(
            ids,
            (f"{fp:016x}" for fp in fingerprints),
            min_component_ids(ids, near_pairs(fingerprints, 2)),
            strict=True,
        )
    )


def test_groups_match_brute_force(spark, expected):
    assert (
        len({fp for _, fp, component in expected if component == expected[-2][2]}) > 3
    )
    assert to_multiset(simhash.simhash_groups(documents(spark, ROWS))) == Counter(
        expected
    )


def test_keeps_one_row_per_group(spark, expected):
    docs = documents(spark, ROWS)
    deduped_df = simhash.drop_near_duplicates(docs)
    canonical_rows = {
        row
        for row, (doc_id, _, component) in zip(ROWS, expected, strict=True)
        if doc_id == component
    }
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df.select("doc_id", "text")) == Counter(canonical_rows)


@pytest.mark.parametrize(("distance", "bucket"), [(0, 1024), (1, 8), (2, 8), (3, 1024)])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, monkeypatch, distance, bucket
):
    monkeypatch.setattr(simhash, "MAX_BUCKET", bucket)
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(30)] + [
        rng.getrandbits(22) << 42 for _ in range(60)
    ]
    for _ in range(300):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    fingerprints = sorted(set(fingerprints))
    nodes = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = collect_tuples(
        simhash.link_fingerprints(
            spark.createDataFrame(pa.table({"node": nodes})), distance
        )
    )
    component_ids = min_component_ids(
        fingerprints, ((nodes.index(a), nodes.index(b)) for a, b in edges)
    )
    assert component_ids == min_component_ids(
        fingerprints, near_pairs(fingerprints, distance)
    )
