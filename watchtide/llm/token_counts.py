"""Shuffle-free token counting with a fast path for single-token strings.

Before any text is read, each vocabulary entry is encoded on its own to verify which entries are exactly one token.
Pre-tokens in that set count as one token, and only the rest go through the merge step.
"""

from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from watchtide.llm.arrays import to_python_list, segment_sums
from watchtide.llm.memo import BatchMemoizer
from watchtide.llm.tasks import make_batch_udf
from watchtide.llm.vocabulary import cut_at_spaces, load_vocabulary

_SPACE_MARKER = "▁"


def count_tokens(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 4096
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag for each input row.

    Counts match SentencePiece for a ``.model`` file and ``tokenizers`` otherwise, excluding BOS and EOS tokens. A
    text with exactly ``max_tokens`` tokens is not over the limit. Null texts are treated as empty, texts are never
    truncated, and duplicate rows and rows with a null id are preserved. Other columns are ignored, and empty input
    yields no rows.
    """
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(
        load_counter(tokenizer_file)
    )
    count_udf = make_batch_udf(
        docs.sparkSession, lambda texts: broadcast_counter.value.count(texts), "bigint"
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    counts = docs.select(
        "doc_id", n_bytes.alias("n_bytes"), count_udf("text").alias("n_tokens")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > max_tokens)


@cache
def load_counter(tokenizer_file: str) -> "TokenCounter":
    """Load and cache a tokenizer's counter, precomputing its single-token strings."""
    return TokenCounter(
        (_PieceModel if Path(tokenizer_file).suffix == ".model" else _ByteLevelBPE)(
            tokenizer_file
        )
    )


class TokenCounter:
    """Counts tokens in batches of texts. ``whole_tokens`` holds the pre-tokens that can skip the merge step."""

    def __init__(self, model: "_PieceModel | _ByteModel"):
        self._model = model
        vocab_strings = pa.array(model.strings(), pa.string())
        self.whole_tokens = vocab_strings.filter(model.merged_sizes(vocab_strings) == 1)
        self._sizes_of_chunks = BatchMemoizer(self._count_chunks)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        text_offsets, chunks = self._model.chunks(texts)
        return pa.array(
            segment_sums(
                text_offsets,
                self._sizes_of_chunks(chunks.dictionary)
                .take(chunks.indices)
                .to_numpy(),
            )
        )

    def _count_chunks(self, chunks: pa.StringArray) -> pa.Array:
        chunk_offsets, pre_tokens = self._model.pre_tokens(chunks)
        needs_merge = ~pc.is_in(pre_tokens.dictionary, self.whole_tokens).to_numpy(
            zero_copy_only=False
        )
        token_counts = np.ones(len(needs_merge), np.int64)
        token_counts[needs_merge] = self._model.merged_sizes(
            pre_tokens.dictionary.filter(needs_merge)
        )
        return pa.array(
            segment_sums(chunk_offsets, token_counts[pre_tokens.indices.to_numpy()])
        )


class _PieceModel:
    """SentencePiece adapter. A pre-token is a word with its leading spaces, and each text is prefixed with a space."""

    def __init__(self, path: str):
        self._library = processor = SentencePieceProcessor(model_file=path)
        self._pieces = [
            processor.id_to_piece(i).replace(_SPACE_MARKER, " ")
            for i in range(processor.get_piece_size())
        ]
        probe = " A  ﬁ\t\n"
        preserves_text = processor.normalize(probe) == f" {probe}".replace(
            " ", _SPACE_MARKER
        )
        if (
            not preserves_text
            or " " not in self._pieces
            or any(" " in piece.lstrip(" ") for piece in self._pieces)
        ):
            raise ValueError(
                "only models that leave text as it is, with no piece across words, are supported"
            )

    def strings(self) -> list[str]:
        return [piece for piece in self._pieces if piece.startswith(" ")]

    def chunks(self, texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
        texts = texts.cast(pa.string())
        return cut_at_spaces(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        )

    def pre_tokens(
        self, chunks: pa.StringArray
    ) -> tuple[np.ndarray, pa.DictionaryArray]:
        offsets = np.arange(len(chunks) + 1)
        return offsets, pa.DictionaryArray.from_arrays(offsets[:-1], chunks)

    def merged_sizes(self, pre_tokens: pa.StringArray) -> np.ndarray:
        """Return the token count of each pre-token.

        The leading space is stripped because SentencePiece adds it back. It does not do so for an empty string, so
        a lone space is explicitly counted as one token.
        """
        encoded = self._library.encode(
            [text[1:] for text in to_python_list(pre_tokens)], num_threads=1
        )
        return np.maximum(np.fromiter(map(len, encoded), np.int64, len(pre_tokens)), 1)


class _ByteLevelBPE:
    """Byte-level BPE adapter. Pre-tokens are the normalized words."""

    def __init__(self, path: str):
        self._vocabulary = load_vocabulary(path)
        self.strings, self.chunks, self.pre_tokens = (
            self._vocabulary.strings,
            cut_at_spaces,
            self._vocabulary.words_of,
        )

    def merged_sizes(self, pre_tokens: pa.StringArray) -> np.ndarray:
        return np.diff(self._vocabulary.encode_words(pre_tokens)[0])
