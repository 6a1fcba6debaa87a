"""Byte-pair encoding and decoding of documents, without a shuffle.

Token IDs are stored in the format trainers consume: packed little-endian uint32 values in a binary column.
Output matches the ``tokenizers`` library with no truncation, padding or added special tokens. A special token
that appears literally in the text is encoded as that token.

Each transform returns one row per input row, including duplicates and rows with a null ``doc_id``. Null ``text`` or
``ids`` values are treated as empty, text is never truncated, other columns are ignored, and empty input produces
empty output. Merges of equal rank within a word are applied left to right.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from watchtide.llm.arrays import to_binary_array, to_struct_array, from_binary_array
from watchtide.llm.tasks import make_batch_udf
from watchtide.llm.vocabulary import Vocabulary, load_vocabulary

ID_BYTES = 4


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each document's ``text``, returning ``doc_id`` and packed token ``ids``."""

    def encode_batch(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
        return to_binary_array(*vocabulary.encode(texts))

    encode_udf = make_vocabulary_udf(
        docs.sparkSession, tokenizer_path, encode_batch, "binary"
    )
    return docs.select("doc_id", encode_udf("text").alias("ids"))


def decode(encoded_docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each document's token ``ids``, returning ``doc_id`` and ``text``. Out-of-vocabulary IDs are skipped."""

    def decode_batch(vocabulary: Vocabulary, packed_ids: pa.Array) -> pa.Array:
        offsets, data = from_binary_array(packed_ids)
        if (offsets % ID_BYTES).any():
            raise ValueError(f"ids take {ID_BYTES} bytes each")
        return vocabulary.decode(offsets // ID_BYTES, data.view("<u4"))

    decode_udf = make_vocabulary_udf(
        encoded_docs.sparkSession, tokenizer_path, decode_batch, "string"
    )
    return encoded_docs.select("doc_id", decode_udf("ids").alias("text"))


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode each document, returning ``doc_id``, ``ids`` and ``decoded`` (the text a model sees)."""

    def round_trip_batch(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
        offsets, ids = vocabulary.encode(texts)
        return to_struct_array(
            ids=to_binary_array(offsets, ids), decoded=vocabulary.decode(offsets, ids)
        )

    round_trip_udf = make_vocabulary_udf(
        docs.sparkSession,
        tokenizer_path,
        round_trip_batch,
        "ids binary, decoded string",
    )
    return docs.select("doc_id", round_trip_udf("text").alias("result")).select(
        "doc_id", "result.*"
    )


def make_vocabulary_udf(
    spark: SparkSession,
    tokenizer_path: str,
    kernel: Callable[[Vocabulary, pa.Array], pa.Array],
    return_type: str,
) -> Callable[[str], Column]:
    """Create a batch UDF that calls ``kernel`` with the broadcast tokenizer vocabulary and each input batch."""
    broadcast_vocabulary = spark.sparkContext.broadcast(load_vocabulary(tokenizer_path))
    return make_batch_udf(
        spark, lambda values: kernel(broadcast_vocabulary.value, values), return_type
    )
