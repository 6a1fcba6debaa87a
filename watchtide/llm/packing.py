"""Best-fit packing of documents into training sequences, planned on a histogram of piece lengths.

In best-fit decreasing, pieces of equal length are interchangeable, as are sequences with equal remaining capacity, so
they can be assigned in bulk (Krell et al., 2021). The plan size is therefore bounded by the capacity, regardless of
corpus size. Each piece is mapped to its slot by its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchtide.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    owners,
)
from watchtide.llm.bpe import ID_BYTES, make_vocabulary_udf
from watchtide.llm.vocabulary import Vocabulary
from watchtide.sources.scratch import materialize

MAX_PIECES_PER_BAND = 1_000_000


class Placement(NamedTuple):
    """Assignment of a rank range of equal-length pieces to consecutive sequences, ``per_sequence`` pieces each."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Split documents with ``split_into_pieces`` and assign each piece a ``sequence_id`` and ``offset``."""
    return assign_slots(
        split_into_pieces(docs, tokenizer_file, end_id, capacity), capacity
    )


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``end_id`` is appended to each document. Only documents with more than ``capacity`` ids are split, into full
    pieces and a remainder. Null or empty text yields just the end id. Duplicate rows and rows with a null id are
    processed normally. Other columns are ignored, and empty input returns no rows.
    """

    def tokenize_and_split(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
        offsets, ids = vocabulary.encode(texts)
        offsets, ids = offsets + np.arange(len(offsets)), np.insert(
            ids, offsets[1:], end_id
        )
        piece_offsets = sizes_to_offsets(-(-np.diff(offsets) // capacity))
        text_idx = owners(piece_offsets)
        starts = offsets[text_idx] + capacity * (
            np.arange(len(text_idx)) - piece_offsets[text_idx]
        )
        return to_list_array(
            piece_offsets, to_binary_array(np.append(starts, len(ids)), ids)
        )

    pieces = make_vocabulary_udf(
        docs.sparkSession, tokenizer_file, tokenize_and_split, "array<binary>"
    )("text")
    return docs.select("doc_id", F.posexplode(pieces).alias("piece", "ids")).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"length(ids) DIV {ID_BYTES} AS length",
        "ids",
    )


def assign_slots(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``, filling sequences contiguously from 0.

    Pieces of equal length are ordered deterministically by a hash of their columns. Duplicate rows each get
    their own slot.
    """
    rows = materialize(
        pieces.select(F.col("length").cast("bigint"), F.struct("*").alias("piece"))
    )
    lengths = rows.select(
        F.when(F.col("length").between(1, capacity), F.col("length")).alias("length")
    )
    histogram = dict(lengths.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    plan = _create_lookup_df(
        pieces, plan_best_fit(histogram, capacity), Placement._fields
    )
    joined = (
        _with_rank(rows, histogram)
        .join(plan, "length")
        .withColumn("nth", F.col("rank") - F.col("first_rank"))
    )
    return joined.filter("nth >= 0 AND nth < pieces").selectExpr(
        "piece.*",
        "first_sequence + nth DIV per_sequence AS sequence_id",
        "first_offset + nth % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and start ``offsets`` of its pieces."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(F.col("parts.ids"), F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute a best-fit decreasing plan from a mapping of piece length to count.

    Each length adds at most two runs of sequences, and a run filled with as many pieces as fit loses over half of its
    remaining capacity. The plan therefore has fewer than ``2 * capacity * (log2(capacity) + 2)`` placements.
    """
    plan = []
    runs = [(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            remaining, first_sequence, n_sequences = runs.pop(
                bisect_left(runs, (length,))
            )
            per_sequence = min(remaining // length, count - rank)
            n_used = min(n_sequences, (count - rank) // per_sequence)
            plan.append(
                Placement(
                    length,
                    rank,
                    n_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - remaining,
                )
            )
            insort(runs, (remaining - per_sequence * length, first_sequence, n_used))
            if n_used < n_sequences:
                insort(runs, (remaining, first_sequence + n_used, n_sequences - n_used))
            rank += n_used * per_sequence
    return plan


def _with_rank(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add each piece's ``rank`` within its length. Skewed lengths are salted into bands and sorted in parallel."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_band = min(
        sum(histogram.values()) // (4 * n_partitions) + 1, MAX_PIECES_PER_BAND
    )
    bands = _create_lookup_df(
        df,
        [(length, n // per_band + 1) for length, n in histogram.items()],
        ("length", "bands"),
    )
    banded = df.join(bands, "length").withColumn("tie", F.xxhash64("piece"))
    banded = banded.withColumn("band", F.pmod("tie", "bands"))
    band_size = F.count("*")
    preceding_count = (
        F.sum(band_size).over(Window.partitionBy("length").orderBy("band")) - band_size
    )
    band_offsets = banded.groupBy("length", "band").agg(preceding_count.alias("ahead"))
    rank = (
        F.col("ahead")
        + F.row_number().over(Window.partitionBy("length", "band").orderBy("tie"))
        - 1
    )
    return banded.join(band_offsets, ["length", "band"]).select(
        "length", "piece", rank.alias("rank")
    )


def _create_lookup_df(
    df: DataFrame, rows: list[tuple], columns: tuple[str, ...]
) -> DataFrame:
    """Create a broadcast lookup table of integers in the session of ``df``. Its size is bounded by the capacity."""
    values = np.array(rows, np.int64).reshape(-1, len(columns))
    return F.broadcast(
        df.sparkSession.createDataFrame(pa.table(list(values.T), names=list(columns)))
    )
