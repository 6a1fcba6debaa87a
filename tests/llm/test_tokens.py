"""Test token encoding, decoding and counting against the reference tokenizer libraries."""

import json
import random
import re
import struct
from collections import Counter
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.support import to_multiset, plan_of, collect_tuples
from watchtide.llm import bpe, memo
from watchtide.llm.arrays import sizes_to_offsets
from watchtide.llm.merges import NO_TOKEN, NUM_BASE_SYMBOLS, MergeTable
from watchtide.llm.queries import PIECE_TOKENIZER, WORD_TOKENIZER, get_tokenizer_path
from watchtide.llm.token_counts import count_tokens, load_counter
from watchtide.llm.vocabulary import PLAIN_CHARACTERS, Vocabulary, load_vocabulary

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "'",
    "'s",
    "'ll",
    "the",
    "A",
    "é",
    "\u0301",
    "Σ",
    "\u00a0",
    "▁",
    "7",
    "!",
]
FRAGMENTS += ["<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
    min_size=1,
    max_size=6,
)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, "byte_bpe_50k.json"])
def path(request) -> str:
    return get_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def pieces() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_TOKENIZER))


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_matches_reference_tokenizer(
    path: str, tokenizer: Tokenizer, texts: list[str]
) -> None:
    expected = [reference_token_ids(tokenizer, text) for text in texts]
    offsets, ids = load_vocabulary(path).encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
    assert load_vocabulary(path).decode(
        offsets, ids
    ).to_pylist() == tokenizer.decode_batch(expected, False)
    assert load_counter(path).count(pa.array(texts)).to_pylist() == list(
        map(len, expected)
    )


def test_edge_case_round_trip_matches_reference(spark, path, library):
    docs_df = documents(spark, edge_case_rows())
    ids = [
        (doc_id, reference_token_ids(library, text))
        for doc_id, text in edge_case_rows()
    ]
    expected = [
        (doc_id, struct.pack(f"<{len(row)}I", *row), library.decode(row, False))
        for doc_id, row in ids
    ]
    assert to_multiset(bpe.round_trip(docs_df, path)) == Counter(expected)
    assert to_multiset(bpe.decode(bpe.encode(docs_df, path), path)) == Counter(
        (doc_id, text) for doc_id, _, text in expected
    )
    assert "Exchange" not in plan_of(bpe.round_trip(docs_df, path))


def test_decode_skips_null_and_unknown_ids(spark, path, library):
    encoded_df = spark.createDataFrame(
        pa.table({"doc_id": [1, 2], "ids": [None, struct.pack("<2I", 2**31, 500)]})
    )
    assert sorted(collect_tuples(bpe.decode(encoded_df, path))) == [
        (1, ""),
        (2, library.decode([500])),
    ]


@settings(max_examples=80, deadline=None)
@given(texts=TEXTS)
def test_arbitrary_text_matches_reference(path, library, texts):
    assert_matches_reference_tokenizer(path, library, texts)


def test_all_fast_path_characters_match_reference(path, library):
    fast_path_chars = re.findall(
        f"[{PLAIN_CHARACTERS}]", "".join(map(chr, range(0x3000)))
    )
    assert_matches_reference_tokenizer(
        path, library, [f"{c} a{c}b {c}{c} 1{c}! {c}'s" for c in fast_path_chars]
    )


def test_word_cache_eviction_does_not_change_results(path, library, monkeypatch):
    monkeypatch.setattr(memo, "MOST_KEY_BYTES", 3000)
    for seed in range(8):
        assert_matches_reference_tokenizer(
            path, library, [random_text(seed % 3, 300), random_text(seed, 40 * seed)]
        )


@pytest.mark.parametrize("seed", range(5))
def test_verified_proposals_match_sequential_bpe(seed):
    rng = random.Random(seed)
    tokens = [0, 1]
    pairs = []
    while len(pairs) < 14:
        if (pair := (rng.choice(tokens[:7]), rng.choice(tokens[:7]))) not in pairs:
            tokens.append(NUM_BASE_SYMBOLS + len(pairs))
            pairs.append(pair)

    def merge_sequentially(word: list[int]) -> list[int]:
        while candidates := [
            (pairs.index(pair), i)
            for i, pair in enumerate(pairwise(word))
            if pair in pairs
        ]:
            rank, i = min(candidates)
            word[i : i + 2] = [NUM_BASE_SYMBOLS + rank]
        return word

    words = [
        list(word) for size in range(1, 10) for word in product([0, 1], repeat=size)
    ]
    offsets = sizes_to_offsets(np.array(list(map(len, words))))
    merges = MergeTable(pairs)
    args = (np.concatenate(words), offsets[:-1], np.diff(offsets))
    encoded = merges.encode(*args)
    assert [
        [t for t in encoded[start:end] if t != NO_TOKEN]
        for start, end in pairwise(offsets)
    ] == list(map(merge_sequentially, words))
    assert not np.array_equal(merges.propose(*args), encoded)


def test_rejects_unsupported_tokenizer(path):
    spec = json.loads(Path(path).read_text(encoding="utf-8")) | {
        "normalizer": {"type": "NFKC"}
    }
    with pytest.raises(ValueError, match="supported"):
        Vocabulary(json.dumps(spec))


def test_edge_case_token_counts_match_sentencepiece(spark, pieces):
    limit = len(pieces.encode("Two WORDS "))
    sizes = [
        (i, len((text or "").encode()), len(pieces.encode(text or "")))
        for i, text in edge_case_rows()
    ]
    counts_df = count_tokens(
        documents(spark, edge_case_rows()), get_tokenizer_path(PIECE_TOKENIZER), limit
    )
    assert "Exchange" not in plan_of(counts_df)
    assert to_multiset(counts_df) == Counter((*row, row[2] > limit) for row in sizes)


@settings(max_examples=150, deadline=None)
@given(texts=TEXTS)
def test_arbitrary_text_token_counts_match_sentencepiece(pieces, texts):
    counts = load_counter(get_tokenizer_path(PIECE_TOKENIZER)).count(pa.array(texts))
    assert counts.to_pylist() == list(map(len, pieces.encode(texts)))


def test_whole_tokens_remain_single_tokens_when_concatenated(pieces):
    whole_tokens = [
        word
        for word in load_counter(
            get_tokenizer_path(PIECE_TOKENIZER)
        ).whole_tokens.to_pylist()
        if word.strip(" ")
    ]
    assert len(whole_tokens) > 10_000
    assert len(pieces.encode("a" + "".join(whole_tokens))) == 1 + len(whole_tokens)
