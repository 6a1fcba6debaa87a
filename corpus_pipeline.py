"""Turn raw documents into packed training sequences: filter, deduplicate at three granularities, tokenize and pack.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage consumes the full output of the previous one and is materialized as Parquet before the next begins, so
losing an executor recomputes at most part of one stage. Every stage except the last preserves its input columns,
regardless of their names. Nulls, empty and very long texts, ties, duplicate rows and empty tables are handled as
documented by each stage's operator.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtide.llm import queries
from watchtide.llm.line_dedup import drop_duplicate_lines
from watchtide.llm.packing import pack_documents
from watchtide.llm.quality import drop_low_quality
from watchtide.llm.simhash import drop_near_duplicates
from watchtide.llm.substring_dedup import drop_repeated_passages
from watchtide.llm.tasks import materialize_and_clean_shuffle
from watchtide.session import open_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty texts) or come from a rejected source."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicate line only in the first document containing it. All rows are kept, even if left empty."""
    return drop_duplicate_lines(docs)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group. Texts with no words form a single group."""
    return drop_near_duplicates(docs, queries.SIMHASH_SHINGLE, queries.SIMHASH_DISTANCE)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove paragraphs and long passages that appear in an earlier document. All rows are kept."""
    return drop_repeated_passages(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its pieces into sequences. Each piece includes its token ``ids``."""
    tokenizer_path = queries.get_tokenizer_path(queries.WORD_TOKENIZER)
    return pack_documents(
        docs, tokenizer_path, queries.END_ID, queries.SEQUENCE_TOKENS
    ).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_dedup", simhash_dedup),
    ("substring_dedup", substring_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory and return the packed pieces."""
    docs = queries.read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    corpus_folder, output_folder = sys.argv[1:]
    run(open_session("corpus pipeline"), corpus_folder).write.parquet(output_folder)
