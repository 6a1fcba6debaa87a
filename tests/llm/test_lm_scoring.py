"""Test unigram scores against reference counts, and the maximum-entropy model on held-out text."""

import math
import pickle
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    ascii_lower,
    edge_case_rows,
    random_text,
    words_of,
)
from tests.support import assert_same_rows
from watchtide.llm import lm_scoring, maxent
from watchtide.llm.arrays import leading_hash_bits, mix64
from watchtide.llm.maxent import MaxEntModel


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0


@pytest.mark.parametrize("common_share", [lm_scoring.COMMON_SHARE, 1e-4])
def test_counts_are_exact_and_untrained_model_matches_unigram_model(
    spark, monkeypatch, common_share
):
    monkeypatch.setattr(lm_scoring, "COMMON_SHARE", common_share)
    rows = [*edge_case_rows(), *((i, random_text(i, 150)) for i in range(60))]
    tokenized_docs = [
        (doc_id, [*words_of(ascii_lower(text or "")), ""]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, tokens in tokenized_docs:
        base_score = sum(math.log10((counts[t] + 0.1) / total) for t in tokens)
        num_known = sum(t in counts for t in tokens)
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(tokens),
                num_known,
                counts.total(),
                base_score,
            )
        )
    result = lm_scoring.score_documents(documents(spark, rows), passes=0).collect()
    assert_same_rows([row[:6] for row in result], expected)
    oov_correction = math.log10(total / (total + 0.1 * (lm_scoring.ENDINGS - 1)))
    assert all(
        row.score == pytest.approx(row.base_score + row.n_tokens * oov_correction)
        for row in result
    )


def test_learns_word_order_from_training_documents_only(spark):
    rng = random.Random(0)
    texts = [
        [w for n in rng.choices(range(40), k=300) for w in (f"ask{n}", f"reply{n}")]
        for _ in range(300)
    ]
    ordered_id, shuffled_id, oov_id = [i for i in range(300) if is_held_out(i)][:3]
    texts[shuffled_id], texts[oov_id] = (
        rng.sample(texts[ordered_id], 600),
        ["unseen"] * 600,
    )
    result = (
        lm_scoring.score_documents(documents(spark, enumerate(map(" ".join, texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert result[ordered_id].base_score == pytest.approx(
        result[shuffled_id].base_score
    )
    assert result[ordered_id].score > 0.75 * result[ordered_id].base_score
    assert result[shuffled_id].score < result[shuffled_id].base_score
    assert result[oov_id].n_known == 1


@pytest.mark.parametrize("common_share", [lm_scoring.COMMON_SHARE, 1e-3])
def test_learns_bigrams_of_rare_words_with_shared_suffix(
    spark, monkeypatch, common_share
):
    monkeypatch.setattr(lm_scoring, "COMMON_SHARE", common_share)
    rng = random.Random(0)
    frequent_words = [f"filler{n}" for n in range(1100)] * 2
    bigrams = [f"{n}asking {n}replying" for n in range(20)]
    rows = [
        (
            i,
            " ".join(
                rng.sample(frequent_words + bigrams, len(frequent_words + bigrams))
            ),
        )
        for i in range(60)
    ]
    matched_id, mismatched_id = [i for i in range(60, 200) if is_held_out(i)][:2]
    rows += [
        (matched_id, " ".join(bigrams)),
        (
            mismatched_id,
            " ".join(f"{n}asking {(n + 7) % 20}replying" for n in range(20)),
        ),
    ]
    result = {
        row.doc_id: row
        for row in lm_scoring.score_documents(documents(spark, rows)).collect()
    }
    assert result[matched_id].base_score == pytest.approx(
        result[mismatched_id].base_score
    )
    assert result[matched_id].score > result[mismatched_id].score + len(
        bigrams
    ) * math.log10(2)


def test_scores_are_finite_without_training_documents(spark):
    (row,) = lm_scoring.score_documents(documents(spark, [(None, "a b")])).collect()
    assert row[:6] == (None, True, 3, 0, 0, pytest.approx(0))
    assert -10 < row.score < 0


@pytest.mark.parametrize("outcomes", [3, 1024, 40_000])
def test_conditional_probabilities_sum_to_one(outcomes):
    rng = np.random.default_rng(0)
    model = MaxEntModel.untrained(rng.random(outcomes), hash_bits=8)
    model.learn(np.array([0, 20_000]), rng.zipf(1.5, 20_000) % outcomes)
    texts = np.array([[1, 2, 1, outcome] for outcome in range(outcomes)])
    log_probs = model.log10_chances(np.arange(0, texts.size + 1, 4), texts.ravel())
    assert model.weights.any()
    assert (10 ** log_probs[3::4]).sum() == pytest.approx(1, rel=1e-5)


def test_training_memory_does_not_grow_with_input_size():
    def peak_memory(num_tokens: int) -> int:
        model = MaxEntModel.untrained(np.ones(20), hash_bits=8)
        outcomes = np.arange(num_tokens) % 20
        tracemalloc.start()
        try:
            model.learn(np.array([0, num_tokens]), outcomes)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert peak_memory(2_000_000) < 1.5 * peak_memory(500_000)


@pytest.mark.parametrize("stretch", [1, 2, 7])
def test_chunking_preserves_tokens_and_context(monkeypatch, stretch):
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 7, 13, 14, 15, 200])
    outcomes = rng.integers(30, size=200)
    model = MaxEntModel.untrained(rng.random(30), hash_bits=8, kinds=np.arange(30) % 4)
    with monkeypatch.context() as patch:
        patch.setattr(maxent, "_TOKENS_PER_STRETCH", stretch)
        model.learn(offsets, outcomes)
        chunked_log_probs = model.log10_chances(offsets, outcomes)
    assert model.seen.sum() == len(outcomes) * len(maxent.FEATURES)
    assert chunked_log_probs == pytest.approx(model.log10_chances(offsets, outcomes))


def test_training_does_not_mutate_broadcast_model(spark):
    broadcast_model = spark.sparkContext.broadcast(
        MaxEntModel.untrained(np.ones(20), hash_bits=8)
    )
    local_model = lm_scoring._copy_broadcast_model(broadcast_model)
    local_model.learn(np.array([0, 100]), np.arange(100) % 20)
    assert local_model.weights.any()
    assert not lm_scoring._copy_broadcast_model(broadcast_model).weights.any()


def test_class_hierarchy_splits_are_cached_across_chunks(monkeypatch):
    split_counts = []
    original_split = maxent._ClassHierarchy._divided

    def counting_split(hierarchy, starts, ends):
        split_counts.append(len(starts))
        return original_split(hierarchy, starts, ends)

    monkeypatch.setattr(maxent._ClassHierarchy, "_divided", counting_split)
    monkeypatch.setattr(maxent, "_TOKENS_PER_STRETCH", 32**3)
    model = MaxEntModel.untrained(np.ones(32**3), hash_bits=8)
    outcomes = np.tile(np.arange(32**3), 3)
    model.learn(np.array([0, len(outcomes)]), outcomes)
    model.log10_chances(np.array([0, len(outcomes)]), outcomes)
    assert sum(split_counts) == 1 + 32 + 32**2


def test_pickle_round_trip_preserves_weight_alignment_and_native_dtypes():
    model = MaxEntModel.untrained(np.ones(20), hash_bits=16)
    model.learn(np.array([0, 100]), np.arange(100) % 20)
    unpickled = pickle.loads(pickle.dumps(model))
    assert np.array_equal(unpickled.weights, model.weights)
    assert np.array_equal(unpickled.seen, model.seen)
    assert unpickled.seen.dtype is np.dtype(np.float64)
    assert model.weights.ctypes.data % 64 == unpickled.weights.ctypes.data % 64 == 0


@pytest.mark.parametrize("kept_levels, block", [(0, 1024), (2, 3072), (9, 2**20)])
def test_training_is_independent_of_cached_levels_and_block_size(
    monkeypatch, kept_levels, block
):
    masses = np.array([9000.1, 40.1, 2.1, 1.1, 700.1, 1.1, 0.1])
    repeats = np.array([9, 50, 3, 60_000, 7, 45, 256])
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 5000, 30_000])
    outcomes = rng.zipf(1.1, 30_000) % repeats.sum()

    def train_and_score() -> np.ndarray:
        model = MaxEntModel.untrained(masses, 8, repeats, np.arange(len(masses)))
        log_masses = np.log10(masses.repeat(repeats)[outcomes])
        assert model.log10_masses(outcomes) == pytest.approx(log_masses)
        assert model.log10_chances(offsets, outcomes) == pytest.approx(
            log_masses - math.log10(masses @ repeats)
        )
        model.learn(offsets, outcomes)
        return model.log10_chances(offsets, outcomes)

    expected = train_and_score()
    monkeypatch.setattr(maxent, "_KEPT_LEVELS", kept_levels)
    monkeypatch.setattr(maxent, "_SITUATIONS_PER_BLOCK", block)
    assert np.array_equal(train_and_score(), expected)


@pytest.mark.parametrize(
    "held, expected", [(2**20, [[1, 2, 3, 3]]), (4, [[1, 2, 2, 2], [1, 1]])]
)
def test_partial_counts_aggregate_batches_up_to_buffer_limit(
    monkeypatch, held, expected
):
    monkeypatch.setattr(lm_scoring, "_HELD_COUNTS", held)
    batches = (pa.record_batch({"text": [text]}) for text in ["a b a", "B c", "a"])
    assert [
        sorted(batch["count"].to_pylist())
        for batch in lm_scoring._partial_counts(batches)
    ] == expected


def test_scoring_reads_half_of_each_weight_row_for_small_classes():
    model = MaxEntModel.untrained(np.ones(16), hash_bits=8)
    model.weights[:, 16:] = np.nan
    assert model.log10_chances(np.array([0, 16]), np.arange(16)) == pytest.approx(
        [-math.log10(16)] * 16
    )


def test_training_step_allocates_less_than_one_copy_of_its_weight_rows(monkeypatch):
    peak_bytes, original_step = [], MaxEntModel._step

    def profiled_step(*args):
        tracemalloc.start()
        try:
            original_step(*args)
            peak_bytes.append(tracemalloc.get_traced_memory()[1])
        finally:
            tracemalloc.stop()

    monkeypatch.setattr(MaxEntModel, "_step", profiled_step)
    model = MaxEntModel.untrained(
        np.ones(30_000), hash_bits=16, kinds=np.arange(30_000)
    )
    model.learn(
        np.array([0, 5000]), np.random.default_rng(0).integers(30_000, size=5000)
    )
    assert (
        max(peak_bytes)
        < len(maxent.FEATURES) * maxent._SITUATIONS_PER_STEP * model.weights[0].nbytes
    )


@pytest.mark.parametrize("hash_bits", [4, 12])
def test_training_matches_reference_gradient_updates(hash_bits):
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 700, 6000])
    outcomes = rng.zipf(1.2, 6000) % 3000
    model = MaxEntModel.untrained(
        rng.random(3000), hash_bits, kinds=np.arange(3000) % 7
    )
    weights = np.zeros(model.weights.shape)
    total_counts = np.zeros(len(model.seen))
    for level, block in model._blocks(offsets, outcomes):
        for nodes, rows, context_counts, target_indices in block:
            exp_logits = np.exp(level.priors[nodes] + weights[rows].sum(axis=0))
            observed = np.bincount(target_indices, minlength=exp_logits.size).reshape(
                exp_logits.shape
            )
            gradient = observed - context_counts[:, None] * exp_logits / exp_logits.sum(
                axis=1, keepdims=True
            )
            step_counts = np.bincount(
                rows.ravel(), np.tile(context_counts, len(rows)), len(total_counts)
            )
            np.add.at(
                weights,
                rows,
                gradient / (4 + total_counts / 32 + 2 * step_counts)[rows, None],
            )
            total_counts += step_counts
    model.learn(offsets, outcomes)
    assert np.array_equal(model.seen, total_counts)
    assert np.allclose(model.weights, weights, rtol=0, atol=1e-5)


def test_contexts_with_partial_hash_collision_are_not_merged():
    context_hashes = np.array([7, 5, 5, 5 + 2**32, 7], np.uint64)
    tokens = np.arange(5)
    contexts = context_hashes[:, None].repeat(len(maxent.FEATURES), axis=1)
    chunk = maxent._TokenChunk(0, contexts, tokens, np.arange(6), tokens)
    level = maxent._Level(np.empty(0), np.empty(0), np.zeros(1, np.uint64))
    positions, targets, offsets = maxent._group_by_context(
        chunk, level, context_hashes, tokens, tokens
    )
    assert positions.tolist() == targets.tolist() == [1, 2, 3, 0, 4]
    assert offsets.tolist() == [0, 2, 3, 5]


@pytest.mark.parametrize("bits", [0, 1, 17, 31])
def test_leading_hash_bits_match_full_hash_prefix(bits):
    values = np.random.default_rng(0).integers(2**64, size=1000, dtype=np.uint64)
    assert np.array_equal(
        leading_hash_bits(values.copy(), bits), mix64(values) >> 64 - bits
    )
