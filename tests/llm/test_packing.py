"""Test best-fit packing against a reference that places one piece at a time."""

import struct
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, edge_case_rows, random_text
from watchtide.llm import packing
from watchtide.llm.queries import WORD_TOKENIZER, get_tokenizer_path


def best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=None
        )
        if best_load is None:
            loads.append(length)
        else:
            loads[loads.index(best_load)] += length
    return sorted(loads)


def assert_best_fit_without_gaps(rows: list, capacity: int) -> None:
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        assert [piece.offset for piece in pieces] == [
            0,
            *accumulate(piece.length for piece in pieces[:-1]),
        ]
    loads = sorted(
        sum(piece.length for piece in pieces) for pieces in sequences.values()
    )
    assert loads == best_fit_loads([row.length for row in rows], capacity)


@given(st.lists(st.integers(1, 24), max_size=120))
def test_plan_matches_reference_best_fit(lengths):
    loads = Counter()
    for placement in packing.plan_best_fit(Counter(lengths), 24):
        for i in range(placement.pieces):
            loads[
                placement.first_sequence + i // placement.per_sequence
            ] += placement.length
    assert sorted(loads.values()) == best_fit_loads(lengths, 24)


def test_plan_size_is_bounded_for_trillions_of_pieces():
    histogram = {length: 10**12 // length + length % 7 for length in range(1, 4097)}
    plan = packing.plan_best_fit(histogram, 4096)
    assert sum(placement.pieces for placement in plan) == sum(histogram.values())
    assert len(plan) < 2 * 4096 * 14


def test_edge_case_documents_are_split_packed_and_assembled(spark):
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    capacity = 256
    rows = [
        *edge_case_rows(),
        (1, "a " * 255),
        (2, "a " * 256),
        *((i, random_text(i, i % 90)) for i in range(3, 200)),
    ]
    expected = Counter()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece = token_ids[start : start + capacity]
            expected[
                doc_id,
                piece_index,
                start,
                len(piece),
                struct.pack(f"<{len(piece)}I", *piece),
            ] += 1
    packed_df = packing.pack_documents(
        documents(spark, rows), tokenizer_path, 1, capacity
    )
    packed_rows = packed_df.collect()
    assert Counter(row[:5] for row in packed_rows) == expected
    assert_best_fit_without_gaps(packed_rows, capacity)
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_assigns_distinct_slots_to_ties_and_duplicates_and_preserves_columns(spark):
    table = pa.table(
        {
            "length": [3] * 400 + [7, 5] * 30,
            "rank": [i % 50 for i in range(460)],
            "band": ["x"] * 460,
        }
    )
    packed_rows = packing.assign_slots(spark.createDataFrame(table), 10).collect()
    assert Counter(row[:3] for row in packed_rows) == Counter(
        zip(*table.to_pydict().values(), strict=True)
    )
    assert_best_fit_without_gaps(packed_rows, 10)


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        packing.assign_slots(
            spark.createDataFrame(pa.table({"length": [None, 0, 10, 11]})), 10
        )
