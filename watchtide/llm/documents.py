"""Helpers for passing arbitrary columns through operators that filter or rewrite documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and an ``others`` struct containing every column except ``text``."""
    return docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )


def unwrap_documents(
    wrapped_docs: DataFrame, columns: Sequence[str], is_rewritten: Column | None = None
) -> DataFrame:
    """Restore the original columns, recomputing ``n_chars`` (if present) where ``is_rewritten`` is true."""
    restored_cols = {
        name: F.col("text") if name == "text" else F.col("others")[name]
        for name in columns
    }
    if is_rewritten is not None and "n_chars" in restored_cols:
        restored_cols["n_chars"] = F.when(is_rewritten, F.length("text")).otherwise(
            restored_cols["n_chars"]
        )
    return wrapped_docs.select(
        *(column.alias(name) for name, column in restored_cols.items())
    )


def with_version(docs: DataFrame) -> DataFrame:
    """Add ``version``, a hash of ``text`` that distinguishes rows with a duplicate or null ``doc_id``."""
    return docs.withColumn("version", F.xxhash64("text"))


def document_join_condition(left: DataFrame, right: DataFrame) -> Column:
    """Return a join condition on ``doc_id`` (null-safe) and ``version``."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (
        left["version"] == right["version"]
    )
