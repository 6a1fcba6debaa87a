"""Test line deduplication against a dictionary-based reference, and the perfect hash in isolation."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import documents, ascii_lower, edge_case_rows, random_text
from tests.support import to_multiset, plan_of
from watchtide.llm import line_dedup
from watchtide.llm.perfect_hash import PerfectHash

LINES = [
    "ten chars!",
    "nine char",
    "é" * 9,
    "É" * 10,
    "é" * 10,
    " \tTEN Chars!\r",
    "\u00a0ten chars!",
    "",
]


def brute_force(rows: list[tuple]) -> Counter:
    def key(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    first_doc_ids, results = {}, Counter()
    for doc_id, text in sorted(rows, key=lambda row: row[0] or 0):
        lines = (text or "").split("\n")
        retained = [
            x
            for x in lines
            if doc_id is None
            or len(key(x)) < 10
            or first_doc_ids.setdefault(key(x), doc_id) == doc_id
        ]
        results[
            doc_id, len(lines), len(lines) - len(retained), text and "\n".join(retained)
        ] += 1
    return results


@pytest.mark.parametrize("broadcast_keys", [line_dedup.MAX_BROADCAST_KEYS, 0])
def test_broadcast_and_join_lookups_match_brute_force(
    spark, monkeypatch, broadcast_keys
):
    for name, value in {
        "MAX_BROADCAST_KEYS": broadcast_keys,
        "KEYS_PER_SHARD": 20,
        "PROBES_PER_TASK": 100,
    }.items():
        monkeypatch.setattr(line_dedup, name, value)
    rng = random.Random(0)
    lines = LINES * 5 + [random_text(seed, 4) for seed in range(300)]
    texts = [
        "\n".join([*rng.choices(lines, k=i % 9), "the same footer"]) for i in range(120)
    ]
    rows = [*edge_case_rows(), *enumerate(texts, -10), (None, texts[8]), (20, texts[8])]
    result = line_dedup.dedup_lines(documents(spark, rows))
    assert ("Join" in plan_of(result)) == (broadcast_keys == 0)
    assert to_multiset(result) == brute_force(rows)


def test_preserves_columns_and_respects_min_copies(spark):
    docs = documents(
        spark,
        [
            (1, "three copies\nonly two copies"),
            (2, "only two copies"),
            (3, "three copies\n" * 2),
        ],
    )
    result = line_dedup.drop_duplicate_lines(docs, min_copies=3)
    expected = [
        (1, "three copies\nonly two copies", 28),
        (2, "only two copies", 15),
        (3, "", 0),
    ]
    assert result.columns == docs.columns
    assert to_multiset(result.select("doc_id", "text", "n_chars")) == Counter(expected)


@pytest.mark.parametrize("size", [0, 1, 2, 50_000])
def test_perfect_hash_is_minimal_and_compact(size):
    keys = np.random.default_rng(size).integers(-(2**63), 2**63, (size, 2))
    keys[1:2, 0] = keys[:1, 0]
    perfect_hash = PerfectHash.over(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert 64 * len(perfect_hash.words) <= 4 * size + 256
