"""Detection of exact duplicate passages across documents, at any word offset.

Two paragraphs can quote the same passage and still be dissimilar, so a finer-grained check is needed. Each fixed-width
word window has an anchor: the minimum hash of its shingles, a MinHash that adjacent windows usually share (winnowing;
Schleimer et al., 2003). Identical windows have identical anchors, so only windows whose anchor appears in multiple
documents are compared, by their 64-bit hashes, and no duplicate is missed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtide.llm.arrays import (
    to_list_array,
    to_struct_array,
    reduce_windows,
    isin_row_lists,
    sizes_to_offsets,
    concat_ranges,
    window_hashes,
)
from watchtide.llm.tasks import materialize_and_clean_shuffle
from watchtide.llm.words import WordBatch

ANCHORS_TYPE = "array<bigint>"
RUNS_TYPE = "array<struct<start: bigint, windows: array<bigint>>>"


class AnchorRuns:
    """Sliding windows of ``width`` words over a batch of texts, grouped into consecutive runs with the same anchor."""

    def __init__(self, words: WordBatch, hashes: np.ndarray, width: int):
        self._words = words
        self._hashes = hashes
        self._width = width
        shingle_size = width // 3 + 1
        positions = concat_ranges(
            words.offsets[:-1], np.maximum(np.diff(words.offsets) - width + 1, 0)
        )
        anchors = reduce_windows(
            window_hashes(hashes, shingle_size), width - shingle_size + 1, np.minimum
        )[positions]
        is_run_start = np.ones(len(positions), bool)
        is_run_start[1:] = (anchors[1:] != anchors[:-1]) | (np.diff(positions) > 1)
        self._firsts = positions[is_run_start]
        self._anchors = anchors[is_run_start].view(np.int64)
        self._sizes = np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))

    def anchors(self) -> pa.ListArray:
        """Return each text's anchors as ``ANCHORS_TYPE``."""
        return to_list_array(
            np.searchsorted(self._firsts, self._words.offsets), self._anchors
        )

    def windows(self, requested_anchors: pa.ListArray) -> pa.ListArray:
        """Return each text's runs for its requested anchors as ``RUNS_TYPE``: start word offset and window hashes."""
        text_idx = self._words.text_of(self._firsts)
        selected = isin_row_lists(text_idx, self._anchors, requested_anchors)
        batch_starts = self._firsts[selected]
        sizes = self._sizes[selected]
        windows = window_hashes(self._hashes, self._width)[
            concat_ranges(batch_starts, sizes)
        ].view(np.int64)
        starts = batch_starts - self._words.offsets[text_idx[selected]]
        runs = to_struct_array(
            start=starts, windows=to_list_array(sizes_to_offsets(sizes), windows)
        )
        return to_list_array(np.searchsorted(batch_starts, self._words.offsets), runs)


def shared_anchors(anchors: DataFrame) -> DataFrame:
    """Keep the (``doc_id``, ``anchor``) rows whose anchor appears in multiple documents."""
    return anchors.join(_min_doc_id_per_shared_key(anchors, "anchor"), "anchor", "semi")


def repeated_spans(runs: DataFrame, width: int) -> DataFrame:
    """Return spans (``doc_id``, ``version``, ``start``, ``size``) covering windows also found under a lower ``doc_id``.

    Most runs are duplicated in full and are matched by run hash. Only first occurrences are compared window by window.
    """
    runs = runs.withColumn("run", F.xxhash64("windows"))
    runs = runs.join(_min_doc_id_per_shared_key(runs, "run"), "run", "left").selectExpr(
        "doc_id",
        "version",
        "start",
        f"size(windows) + {width - 1}L AS size",
        "if(first_holder < doc_id, NULL, windows) AS unsettled",
    )
    runs = materialize_and_clean_shuffle(runs)
    windows = runs.selectExpr(
        "doc_id", "version", "start", "posexplode(unsettled) AS (step, window)"
    )
    duplicates = windows.join(
        _min_doc_id_per_shared_key(windows, "window"), "window"
    ).filter("first_holder < doc_id")
    duplicates = duplicates.selectExpr(
        "doc_id", "version", "start + step AS start", f"{width}L AS size"
    )
    return runs.filter("unsettled IS NULL").drop("unsettled").union(duplicates)


def _min_doc_id_per_shared_key(df: DataFrame, key: str) -> DataFrame:
    """Return the minimum document id for each ``key`` value that appears in multiple documents."""
    id_bounds = df.groupBy(key).agg(
        F.min("doc_id").alias("first_holder"), F.max("doc_id").alias("last_holder")
    )
    return materialize_and_clean_shuffle(
        id_bounds.filter("first_holder < last_holder").drop("last_holder")
    )
