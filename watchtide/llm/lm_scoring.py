"""Score documents with a maximum-entropy language model trained on the corpus itself.

Every training word gets its own token ID (an "outcome"), used both as a target and as context, so the vocabulary is
never truncated and grows with the corpus. IDs are ordered by suffix bucket ("ending") and then by descending count,
which places similar words in the same class. Only out-of-vocabulary (OOV) words share IDs, one per suffix bucket.
Words are identified by 64-bit hashes.

Training makes several passes, each over a different shard of the training set. Within a pass, every task applies
gradient updates to a local copy of the weights, and the copies are then averaged (McDonald et al., 2010).
"""

import math
from copy import deepcopy
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtide.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    from_binary_array,
    from_list_array,
    sizes_to_offsets,
    owners,
    concat_ranges,
    segment_sums,
)
from watchtide.llm.maxent import MaxEntModel
from watchtide.llm.tasks import (
    Batches,
    make_batch_udf,
    map_batches,
    materialize_and_clean_shuffle,
)
from watchtide.llm.words import WordBatch, hash_strings

SMOOTHING = 0.1
ENDINGS = 256

# Words above this relative frequency are broadcast, so there are fewer than 1 / COMMON_SHARE. The rest are joined.
COMMON_SHARE = 2**-21

# A task flushes its partial counts once it has buffered this many. Merging them takes about 70 MB.
_HELD_COUNTS = 2**20

# To avoid skew when assigning IDs, each run of words is split into slices by this many leading hash bits.
_RUN, _SLICE_BITS = ["ending", "count"], 6

# Weight updates are sent in blocks of rows so that no process holds a second full weight table.
_BLOCKS = "first bigint, progress binary"
_ROWS_PER_BLOCK = 1024


def score_documents(
    docs: DataFrame, folds: int = 10, passes: int = 3, hash_bits: int | None = None
) -> DataFrame:
    """Return one row per row of ``docs`` with the log10 probability of its text under two models.

    A text is tokenized into ASCII-lowercased words plus one end token. A document is ``held_out`` of training if the
    CRC-32 of its ID is divisible by ``folds``. ``n_known`` counts how many of its ``n_tokens`` occur in the training
    set, which has ``train_tokens`` tokens. ``base_score`` comes from the smoothed unigram model and ``score`` from the
    maximum-entropy model, which has ``2 ** hash_bits`` weight rows per feature. By default, ``hash_bits`` scales with
    the corpus size.

    A null or empty text yields only the end token, and long texts are never truncated. Rows with a null ID are held
    out, and training rows are not deduplicated. Frequency ties are broken by word hash. Extra columns are ignored,
    and empty input produces empty output. ``score`` varies slightly with the input partitioning.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    split_df = docs.select(
        "doc_id", F.coalesce(fold == 0, F.lit(True)).alias("held_out"), "text"
    )
    counts_df = materialize_and_clean_shuffle(
        _word_counts(split_df.filter("NOT held_out"))
    )
    lexicon = _Lexicon.of(counts_df)
    encoded_df = materialize_and_clean_shuffle(_encode_documents(split_df, lexicon))
    encoded_df = materialize_and_clean_shuffle(
        _with_rare_outcomes(
            encoded_df, _rare_outcomes(counts_df, lexicon), lexicon.size
        )
    )
    hash_bits = _choose_hash_bits(lexicon.tokens) if hash_bits is None else hash_bits
    model = _train(encoded_df.filter("NOT held_out"), lexicon, hash_bits, passes)
    return encoded_df.withColumn(
        "sums", _log_prob_sums(encoded_df, model, lexicon.size)
    ).selectExpr(
        "doc_id",
        "held_out",
        "sums.n_tokens",
        "sums.n_known",
        f"{lexicon.tokens}L AS train_tokens",
        f"sums.mass_logs - sums.n_tokens * log10({lexicon.smoothed_total}D) AS base_score",
        "sums.score",
    )


def _choose_hash_bits(num_tokens: int) -> int:
    """Scale the weight table like a vocabulary, with roughly the square root of the token count (Heaps' law)."""
    return max(16, round(math.log2(num_tokens + 1) / 2) + 4)


class _TokenBatch:
    """A dictionary-encoded token batch. ``sequence`` indexes ``words`` and ``endings``; the end token is ``b""``."""

    def __init__(self, texts: pa.Array):
        words = WordBatch(texts)
        encoded = words.strings().dictionary_encode()
        dictionary = pa.concat_arrays([encoded.dictionary, pa.array([b""])])
        self.sequence = np.insert(
            encoded.indices.to_numpy(), words.offsets[1:], len(dictionary) - 1
        )
        self.offsets = words.offsets + np.arange(len(words.offsets))
        self.words = hash_strings(dictionary).view(np.int64)
        suffixes = pc.binary_slice(dictionary, -2, 2**31).dictionary_encode()
        self.endings = (hash_strings(suffixes.dictionary) % ENDINGS).astype(np.int16)[
            suffixes.indices.to_numpy()
        ]


class _Lexicon(NamedTuple):
    """The sorted hashes of common words with their token IDs, plus ``runs`` and totals for the full vocabulary.

    A run is a group of ``size`` words with the same ``ending`` and ``count``, numbered consecutively from ``first``.
    """

    words: np.ndarray
    outcomes: np.ndarray
    runs: pa.Table
    size: int
    tokens: int
    smoothed_total: float

    @classmethod
    def of(cls, counts: DataFrame) -> "_Lexicon":
        sort_keys = [("ending", "ascending"), ("count", "descending")]
        runs = (
            counts.groupBy(_RUN)
            .agg(F.count("*").alias("size"))
            .toArrow()
            .sort_by(sort_keys)
        )
        freqs = runs["count"].to_numpy()
        sizes = runs["size"].to_numpy()
        vocab_size = int(sizes.sum())
        num_tokens = int(freqs @ sizes)
        run_starts = sizes_to_offsets(sizes)[:-1]
        common_df = counts.filter(F.col("count") > num_tokens * COMMON_SHARE)
        is_common = freqs > num_tokens * COMMON_SHARE
        words = (
            common_df.toArrow()
            .sort_by([*sort_keys, ("word", "ascending")])["word"]
            .to_numpy()
        )
        outcomes = concat_ranges(run_starts[is_common], sizes[is_common])[
            np.argsort(words)
        ]
        runs = runs.append_column("first", pa.array(run_starts))
        return cls(
            np.sort(words),
            outcomes,
            runs,
            vocab_size,
            num_tokens,
            num_tokens + SMOOTHING * (vocab_size + 1),
        )

    def look_up(self, tokens: _TokenBatch) -> np.ndarray:
        """Return each distinct word's token ID if it is common, otherwise the OOV ID of its suffix bucket."""
        order = np.argsort(tokens.words)
        outcomes = self.size + tokens.endings.astype(_outcome_dtype(self.size))
        indices = np.searchsorted(self.words, tokens.words[order])
        order = order[indices < len(self.words)]
        indices = indices[indices < len(self.words)]
        matched = np.flatnonzero(self.words[indices] == tokens.words[order])
        outcomes[order[matched]] = self.outcomes[indices[matched]]
        return outcomes

    def unigram_model(self, hash_bits: int) -> MaxEntModel:
        """Build an untrained model over the vocabulary, followed by one OOV token per suffix bucket."""
        masses = np.append(self.runs["count"].to_numpy(), np.zeros(ENDINGS)) + SMOOTHING
        run_lengths = np.append(
            self.runs["size"].to_numpy(), np.ones(ENDINGS, np.int64)
        )
        suffix_buckets = np.append(
            self.runs["ending"].to_numpy(), np.arange(ENDINGS, dtype=np.int16)
        )
        return MaxEntModel.untrained(masses, hash_bits, run_lengths, suffix_buckets)


def _outcome_dtype(vocab_size: int) -> np.dtype:
    return np.min_scalar_type(vocab_size + ENDINGS)


def _word_counts(train_df: DataFrame) -> DataFrame:
    partial_df = map_batches(
        train_df.select("text"),
        _partial_counts,
        "word bigint, ending smallint, count bigint",
    )
    return partial_df.groupBy("word", "ending").agg(F.sum("count").alias("count"))


def _partial_counts(batches: Batches) -> Batches:
    """Pre-aggregate word counts across batches (a map-side combine), since batches share many words."""
    buffer, num_buffered = [], 0
    for batch in batches:
        tokens = _TokenBatch(batch["text"])
        buffer.append(
            (
                tokens.words,
                tokens.endings,
                np.bincount(tokens.sequence, minlength=len(tokens.words)),
            )
        )
        num_buffered += len(tokens.words)
        if num_buffered >= _HELD_COUNTS:
            yield _merge_counts(buffer)
            buffer, num_buffered = [], 0
    if buffer:
        yield _merge_counts(buffer)


def _merge_counts(
    buffer: list[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    words, endings, counts = map(np.concatenate, zip(*buffer, strict=True))
    order = np.argsort(words)
    words = words.take(order)
    endings = endings.take(order)
    counts = counts.take(order)
    starts = np.flatnonzero(
        np.append(True, (words[1:] != words[:-1]) | (endings[1:] != endings[:-1]))
    )
    return pa.record_batch(
        {
            "word": words[starts],
            "ending": endings[starts],
            "count": np.add.reduceat(counts, starts),
        }
    )


def _rare_outcomes(counts: DataFrame, lexicon: _Lexicon) -> DataFrame:
    """Assign a token ID (``outcome``) to each rare ``word``."""
    rare_df = counts.filter(F.col("count") <= lexicon.tokens * COMMON_SHARE)
    rare_df = rare_df.withColumn("slice", F.shiftright("word", 64 - _SLICE_BITS))
    runs_df = F.broadcast(
        counts.sparkSession.createDataFrame(lexicon.runs).drop("size")
    )
    slices_df = (
        rare_df.groupBy(*_RUN, "slice")
        .agg(F.count("*").alias("size"))
        .join(runs_df, _RUN)
    )
    slice_offset = F.sum("size").over(
        Window.partitionBy(_RUN).orderBy("slice")
    ) - F.col("size")
    rank = F.row_number().over(Window.partitionBy(*_RUN, "slice").orderBy("word")) - 1
    ranked_df = rare_df.withColumn("place", rank).join(
        slices_df.withColumn("earlier", slice_offset), [*_RUN, "slice"]
    )
    return ranked_df.selectExpr("word", "first + earlier + place AS outcome")


def _encode_documents(rows: DataFrame, lexicon: _Lexicon) -> DataFrame:
    """Encode each document as token IDs, with OOV placeholders for the ``rare`` words that a later join resolves."""
    broadcast_lexicon = rows.sparkSession.sparkContext.broadcast(lexicon)

    def encode(texts: pa.Array) -> pa.Array:
        tokens = _TokenBatch(texts)
        outcomes = broadcast_lexicon.value.look_up(tokens)[tokens.sequence]
        is_rare = outcomes >= broadcast_lexicon.value.size
        return to_struct_array(
            outcomes=to_binary_array(tokens.offsets, outcomes),
            rare=to_list_array(
                sizes_to_offsets(is_rare)[tokens.offsets],
                tokens.words[tokens.sequence[is_rare]],
            ),
        )

    schema = "outcomes binary, rare array<bigint>"
    encoded_df = rows.withColumn(
        "parts", make_batch_udf(rows.sparkSession, encode, schema)("text")
    )
    return encoded_df.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "parts.*"
    )


def _with_rare_outcomes(
    encoded_df: DataFrame, outcomes: DataFrame, vocab_size: int
) -> DataFrame:
    """Add a ``found`` column with the token IDs of each document's in-vocabulary rare words.

    Each ID is packed with its index in ``rare`` into one integer, which is cheaper to collect and store than a pair.
    """
    matched_df = encoded_df.select(
        "row", F.posexplode("rare").alias("place", "word")
    ).join(outcomes, "word")
    matched_df = matched_df.groupBy("row").agg(
        F.expr(f"collect_list(place * {vocab_size}L + outcome)").alias("found")
    )
    return encoded_df.join(matched_df, "row", "left").select(
        "doc_id", "held_out", "outcomes", "found"
    )


def _unpack_outcomes(
    vocab_size: int, packed: pa.Array, rare_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a batch into document offsets and token IDs, filling in the IDs of rare words."""
    (offsets, data), (rare_offsets, rare_ids), dtype = (
        from_binary_array(packed),
        from_list_array(rare_ids),
        _outcome_dtype(vocab_size),
    )
    offsets = offsets // dtype.itemsize
    outcomes = data.view(dtype).astype(np.int64)
    oov_positions, (rare_indices, rare_ids) = np.flatnonzero(
        outcomes >= vocab_size
    ), np.divmod(rare_ids, vocab_size)
    outcomes[
        oov_positions[
            np.searchsorted(oov_positions, offsets)[owners(rare_offsets)] + rare_indices
        ]
    ] = rare_ids
    return offsets, outcomes


def _train(
    train_df: DataFrame, lexicon: _Lexicon, hash_bits: int, passes: int
) -> MaxEntModel:
    """Train the model by parameter averaging, using one shard of the data per pass.

    Each task emits a full weight table, so a pass is limited to as many tasks as can run concurrently. A task holds
    only one table: training tasks update a local copy, and aggregation tasks diff against the broadcast model.
    """
    sc = train_df.sparkSession.sparkContext
    model = lexicon.unigram_model(hash_bits)
    vocab_size = lexicon.size

    def train_partition(batches: Batches) -> Batches:
        pa.default_memory_pool().release_unused()
        local_model = _copy_broadcast_model(broadcast_model)
        initial_counts = local_model.seen.copy()
        for batch in batches:
            local_model.learn(*_unpack_outcomes(vocab_size, *batch.columns))
        for first in range(0, len(local_model.weights), _ROWS_PER_BLOCK):
            yield _block(
                first,
                local_model.updated_since(
                    initial_counts, slice(first, first + _ROWS_PER_BLOCK)
                ),
            )

    def sum_updates(batches: Batches) -> Batches:
        return _sum_model_updates(batches, broadcast_model.value)

    for shard in range(passes):
        broadcast_model, num_tasks = sc.broadcast(model), sc.defaultParallelism
        shard_df = train_df.filter(F.pmod(F.xxhash64("doc_id"), F.lit(passes)) == shard)
        blocks_df = map_batches(
            shard_df.select("outcomes", "found").coalesce(num_tasks),
            train_partition,
            _BLOCKS,
        )
        sums_df = materialize_and_clean_shuffle(
            map_batches(blocks_df.repartition(num_tasks, "first"), sum_updates, _BLOCKS)
        )
        for first, deltas in sums_df.toLocalIterator():
            model.advance(
                np.frombuffer(deltas, np.float32), slice(first, first + _ROWS_PER_BLOCK)
            )
        broadcast_model.destroy()
    return model


def _copy_broadcast_model(shared: Broadcast) -> MaxEntModel:
    """Return a mutable copy of a broadcast model, bypassing ``value`` if possible so the worker caches no second copy."""
    path = getattr(shared, "_path", None)
    return shared.load_from_path(path) if path else deepcopy(shared.value)


def _block(first: int, progress: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"first": [first], "progress": [progress.tobytes()]})


def _sum_model_updates(batches: Batches, start: MaxEntModel) -> Batches:
    sums = {}
    for batch in batches:
        for first, updated in zip(*batch.to_pydict().values(), strict=True):
            deltas = start.progress_to(
                np.frombuffer(updated, np.float32),
                slice(first, first + _ROWS_PER_BLOCK),
            )
            sums[first] = sums.get(first, 0) + deltas
    for first, deltas in sums.items():
        yield _block(first, deltas)


def _log_prob_sums(
    encoded_df: DataFrame, model: MaxEntModel, vocab_size: int
) -> Column:
    """Return each document's total and in-vocabulary token counts, and its summed log10 masses and probabilities."""
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(model)

    def score(*columns: pa.Array) -> pa.Array:
        offsets, outcomes = _unpack_outcomes(vocab_size, *columns)
        return to_struct_array(
            n_tokens=np.diff(offsets),
            n_known=segment_sums(offsets, outcomes < vocab_size),
            mass_logs=np.add.reduceat(
                broadcast_model.value.log10_masses(outcomes), offsets[:-1]
            ),
            score=np.add.reduceat(
                broadcast_model.value.log10_chances(offsets, outcomes), offsets[:-1]
            ),
        )

    schema = "n_tokens bigint, n_known bigint, mass_logs double, score double"
    return make_batch_udf(encoded_df.sparkSession, score, schema)("outcomes", "found")
