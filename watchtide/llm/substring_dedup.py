"""Remove paragraphs and passages that already appear in an earlier document.

The ``paragraphs`` module finds near-duplicate paragraphs with MinHash LSH banding, and ``passages`` finds exact
duplicate passages within or across paragraphs. They share three passes over the texts: one to compute compact
sketches, one to compute details for the colliding candidates, and one to remove the duplicate spans.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtide.llm import paragraphs, passages
from watchtide.llm.arrays import to_struct_array
from watchtide.llm.documents import unwrap_documents, with_version, wrap_documents
from watchtide.llm.tasks import make_batch_udf, materialize_and_clean_shuffle
from watchtide.llm.words import WordBatch

_SPANS_TYPE = "array<struct<start: bigint, size: bigint>>"


@dataclass(frozen=True)
class DedupConfig:
    """Duplicate criteria: ``min_words`` consecutive matching words, or a sufficiently similar paragraph.

    ``similarity`` is the Jaccard similarity threshold over sets of ``shingle``-word shingles. ``recall`` is the
    minimum probability that LSH banding finds a pair at that threshold. Every paragraph with at least one shingle
    is compared.
    """

    min_words: int = 50
    shingle: int = 5
    similarity: float = 0.8
    recall: float = 0.999

    def __post_init__(self):
        if not 0 < self.shingle < self.min_words:
            raise ValueError(
                "a shingle has at least one word, and fewer than min_words"
            )


def dedup_substrings(docs: DataFrame, config: DedupConfig = DedupConfig()) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_removed_words`` and the ``removed`` spans for each input row.

    Duplicate text is kept only in the lowest-id document that contains it or, for a paragraph, any member of its
    connected component. Words are compared after ASCII lowercasing, ignoring the whitespace between them. Each span
    has a zero-based start word index and a size in words. A span in the middle of a text is replaced with a newline
    if the removed text contained one, and with a space otherwise.

    Null texts, empty texts and texts without duplicates are unchanged; fully duplicated texts become empty. Rows
    with the same id form one document, which is not deduplicated against itself. Rows with a null id are unchanged
    and do not affect other rows. Texts are never truncated, other columns are ignored, and empty input yields no
    rows.
    """
    return _deduplicate(docs, config).drop("others")


def drop_repeated_passages(
    docs: DataFrame, config: DedupConfig = DedupConfig()
) -> DataFrame:
    """Deduplicate the texts as in ``dedup_substrings``, preserving all rows and columns of ``docs``."""
    return unwrap_documents(
        _deduplicate(docs, config), docs.columns, F.col("n_removed_words") > 0
    )


def _deduplicate(docs: DataFrame, config: DedupConfig) -> DataFrame:
    versioned_docs = with_version(wrap_documents(docs))
    spans = _repeated_spans(
        versioned_docs.filter("doc_id IS NOT NULL").drop("others"), config
    )
    spans = materialize_and_clean_shuffle(
        spans.groupBy("doc_id", "version").agg(
            F.collect_set(F.struct("start", "size")).alias("spans")
        )
    )
    remove_spans_udf = make_batch_udf(
        docs.sparkSession, _remove_spans_batch, f"text string, removed {_SPANS_TYPE}"
    )
    result = remove_spans_udf(F.when(F.isnotnull("spans"), F.col("text")), "spans")
    n_removed_words = F.aggregate(
        "result.removed.size", F.lit(0).cast("bigint"), lambda acc, size: acc + size
    )
    return (
        versioned_docs.join(spans, ["doc_id", "version"], "left")
        .withColumn("result", result)
        .withColumns(
            {
                "text": F.coalesce("result.text", "text"),
                "n_removed_words": n_removed_words,
            }
        )
        .select("doc_id", "others", "text", "n_removed_words", "result.removed")
    )


def _repeated_spans(docs: DataFrame, config: DedupConfig) -> DataFrame:
    """Return the ``doc_id``, ``version``, ``start`` and ``size`` of each span to remove. Spans may overlap."""
    sketches = materialize_and_clean_shuffle(_compute_sketches(docs, config))
    paragraph_sketches = sketches.select("doc_id", "version", F.inline("paragraphs"))
    distinct_paragraphs = paragraphs.distinct_paragraphs(paragraph_sketches)
    collisions = paragraphs.find_bucket_collisions(distinct_paragraphs)
    anchors = passages.shared_anchors(
        sketches.select("doc_id", F.explode("anchors").alias("anchor"))
    )
    candidate_keys = collisions.selectExpr("doc_id", "node AS key").union(
        anchors.select("doc_id", "anchor")
    )
    candidate_keys = materialize_and_clean_shuffle(
        candidate_keys.groupBy("doc_id").agg(F.collect_set("key").alias("wanted"))
    )
    details = materialize_and_clean_shuffle(
        _compute_candidate_details(docs.join(candidate_keys, "doc_id"), config)
    )
    shingles = details.select("doc_id", F.inline("paragraphs"))
    canonical_docs = paragraphs.first_similar_documents(
        collisions, shingles, config.similarity
    )
    canonical_docs = paragraphs.with_exact_duplicates(
        canonical_docs, distinct_paragraphs
    )
    paragraph_spans = (
        paragraph_sketches.join(canonical_docs, "node")
        .filter("lowest_id < doc_id")
        .select("doc_id", "version", "start", "size")
    )
    runs = details.select("doc_id", "version", F.inline("runs"))
    return paragraph_spans.union(passages.repeated_spans(runs, config.min_words))


def _extract_paragraphs_and_runs(
    texts: pa.Array, config: DedupConfig
) -> tuple[paragraphs.ParagraphBatch, passages.AnchorRuns]:
    words = WordBatch(texts)
    hashes = words.hashes()
    paragraph_batch = paragraphs.ParagraphBatch(words, hashes, config.shingle)
    return paragraph_batch, passages.AnchorRuns(words, hashes, config.min_words)


def _compute_sketches(docs: DataFrame, config: DedupConfig) -> DataFrame:
    banding = paragraphs.Banding.tuned(config.similarity, config.recall)

    def compute_batch_sketches(texts: pa.Array) -> pa.Array:
        paragraph_batch, runs = _extract_paragraphs_and_runs(texts, config)
        return to_struct_array(
            paragraphs=paragraph_batch.sketches(banding), anchors=runs.anchors()
        )

    schema = f"paragraphs {paragraphs.SKETCHES}, anchors {passages.ANCHORS_TYPE}"
    sketch_udf = make_batch_udf(docs.sparkSession, compute_batch_sketches, schema)
    return docs.withColumn("sketch", sketch_udf("text")).select(
        "doc_id", "version", "sketch.*"
    )


def _compute_candidate_details(docs: DataFrame, config: DedupConfig) -> DataFrame:
    def compute_batch_details(texts: pa.Array, candidate_keys: pa.Array) -> pa.Array:
        paragraph_batch, runs = _extract_paragraphs_and_runs(texts, config)
        return to_struct_array(
            paragraphs=paragraph_batch.shingles(candidate_keys),
            runs=runs.windows(candidate_keys),
        )

    details_udf = make_batch_udf(
        docs.sparkSession,
        compute_batch_details,
        f"paragraphs {paragraphs.SHINGLES}, runs {passages.RUNS_TYPE}",
    )
    return docs.withColumn("details", details_udf("text", "wanted")).select(
        "doc_id", "version", "details.*"
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    """Return the remaining text and merged spans for each row. Null spans yield a null text and an empty list."""
    words = WordBatch(texts)
    cleaned_texts = [None] * len(texts)
    removed_spans = [[]] * len(texts)
    for row in np.flatnonzero(spans.is_valid()):
        word_slice = slice(*words.offsets[row : row + 2])
        text = texts[row].as_buffer().to_pybytes()
        word_starts, word_ends = (
            words.starts[word_slice] - words.text_starts[row],
            words.ends[word_slice] - words.text_starts[row],
        )
        span_starts, span_sizes = (
            spans[row].values.field(name).to_numpy() for name in ("start", "size")
        )
        start_counts, end_counts = (
            np.bincount(boundaries, minlength=len(word_starts) + 1)
            for boundaries in (span_starts, span_starts + span_sizes)
        )
        merged_spans = (
            np.flatnonzero(
                np.diff(np.cumsum(start_counts - end_counts) > 0, prepend=False)
            )
            .reshape(-1, 2)
            .tolist()
        )
        cleaned_texts[row] = _remove_spans(text, word_starts, word_ends, merged_spans)
        removed_spans[row] = [(start, end - start) for start, end in merged_spans]
    span_type = pa.list_(pa.struct({"start": pa.int64(), "size": pa.int64()}))
    return to_struct_array(
        text=pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        removed=pa.array(removed_spans, span_type),
    )


def _remove_spans(
    text: bytes, word_starts: np.ndarray, word_ends: np.ndarray, spans: list[list[int]]
) -> bytes:
    """Remove disjoint word spans and their surrounding whitespace, leaving one separator for each interior span."""
    parts, cursor = [], 0
    for start, end in spans:
        byte_start = word_ends[start - 1] if start else 0
        byte_end = word_starts[end] if end < len(word_starts) else len(text)
        parts.append(text[cursor:byte_start])
        if start and end < len(word_starts):
            parts.append(b"\n" if b"\n" in text[byte_start:byte_end] else b" ")
        cursor = byte_end
    return b"".join([*parts, text[cursor:]])
