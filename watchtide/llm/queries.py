"""Queries that run each operator with its production parameters on a full table from a corpus directory.

The directory contains ``documents.parquet``, ``embeddings.parquet`` and ``pages.parquet``. Token ids and rewritten
lines are reported as digests; the underlying operators return them in full.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtide.llm import bpe, packing
from watchtide.llm.embedding_dedup import near_duplicate_vectors
from watchtide.llm.line_dedup import dedup_lines
from watchtide.llm.lm_scoring import score_documents
from watchtide.llm.quality import evaluate_quality
from watchtide.llm.simhash import simhash_groups
from watchtide.llm.substring_dedup import dedup_substrings
from watchtide.llm.token_counts import count_tokens
from watchtide.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
SEQUENCE_TOKENS, END_ID = 4096, 1
SIMHASH_SHINGLE, SIMHASH_DISTANCE = 3, 2

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, sf_dir: str, table: str = "documents") -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document piece to a position in a 4,096-token training sequence."""
    pieces = packing.split_into_pieces(
        read_table(spark, sf_dir),
        get_tokenizer_path(WORD_TOKENIZER),
        END_ID,
        SEQUENCE_TOKENS,
    )
    return packing.assign_slots(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum document id in its near-duplicate cluster."""
    return simhash_groups(read_table(spark, sf_dir), SIMHASH_SHINGLE, SIMHASH_DISTANCE)


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's same-label matches at cosine similarity >= 0.93 and the first vector in its cluster."""
    return near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings"), min_cosine=0.93
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and SentencePiece tokens, and flag those exceeding the sequence length."""
    return count_tokens(
        read_table(spark, sf_dir), get_tokenizer_path(PIECE_TOKENIZER), SEQUENCE_TOKENS
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, by a matching rule or by similarity to URLs the rules cover."""
    return filter_urls(read_table(spark, sf_dir, "pages"), URL_RULES)


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove paragraphs and long passages that already appear in an earlier document."""
    return dedup_substrings(read_table(spark, sf_dir))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, sf_dir), get_tokenizer_path(WORD_TOKENIZER)
    ).selectExpr(
        "doc_id",
        f"length(ids) DIV {bpe.ID_BYTES} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's likelihood under language models trained on 90% of the corpus."""
    return score_documents(read_table(spark, sf_dir))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the quality filters."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_quality(read_table(spark, sf_dir))
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "failed", "host_failure_rate"
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, returning total and dropped line counts and a digest of the remaining text."""
    digest_expr = "sha2(coalesce(text, ''), 256) AS kept_sha256"
    return dedup_lines(read_table(spark, sf_dir)).selectExpr(
        "doc_id", "n_lines", "n_dropped", digest_expr
    )
