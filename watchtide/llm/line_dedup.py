"""Deduplicate lines across documents using a compact hash index instead of a join on lines.

Lines are counted by 128-bit hash. Those that occur in multiple documents are partitioned into shards, where a
minimal perfect hash maps each line to its fingerprint, count and owner (minimum ``doc_id``). A small index is
broadcast and probed map-side. A large index stays distributed, and only line hashes are shuffled to it.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtide.llm.arrays import (
    to_list_array,
    to_struct_array,
    isin_row_lists,
    sizes_to_offsets,
    owners,
    to_python_list,
    segment_sums,
)
from watchtide.llm.documents import unwrap_documents, wrap_documents
from watchtide.llm.perfect_hash import PerfectHash
from watchtide.llm.tasks import make_batch_udf
from watchtide.sources.scratch import materialize, materialize_with_metrics

KEYS_PER_SHARD = 2**16
PROBES_PER_TASK = 2**20

# The index uses under 21 bytes per key, which caps the broadcast at 44 MB.
MAX_BROADCAST_KEYS = 2**21

_ARRAY_TYPES = {
    "words": "<u8",
    "level_offsets": "<i8",
    "fingerprints": "<i8",
    "counts": "<u4",
    "owners": "<i8",
}
_REWRITTEN = "n_lines bigint, n_dropped bigint, text string"


def dedup_lines(docs: DataFrame, min_chars: int = 10, min_copies: int = 2) -> DataFrame:
    """Deduplicate lines, returning ``doc_id``, ``n_lines``, ``n_dropped`` and the remaining ``text`` per input row.

    Lines are normalized for comparison by trimming ASCII whitespace and lowercasing ASCII letters. A normalized line
    of at least ``min_chars`` code points that occurs in multiple documents, at least ``min_copies`` times in total,
    is kept only in the document with the minimum ID.

    Null or empty text counts as one empty line and is returned unchanged. Rows with the same ID are treated as one
    document and are not deduplicated against each other. Rows with a null ID pass through and do not affect other
    rows. Text is never truncated, other columns are ignored, and empty input produces empty output.
    """
    return _deduplicate(docs, min_chars, min_copies).select(
        "doc_id", "n_lines", "n_dropped", "text"
    )


def drop_duplicate_lines(
    docs: DataFrame, min_chars: int = 10, min_copies: int = 2
) -> DataFrame:
    """Deduplicate lines as in ``dedup_lines``, preserving all rows and columns of ``docs``."""
    return unwrap_documents(
        _deduplicate(docs, min_chars, min_copies), docs.columns, F.col("n_dropped") > 0
    )


class _Shard(NamedTuple):
    """One shard of the line index, with arrays indexed by perfect hash slot."""

    hash: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    owners: np.ndarray

    @classmethod
    def from_row(cls, row: dict) -> "_Shard":
        words, level_offsets, *arrays = (
            np.frombuffer(row[name], dtype) for name, dtype in _ARRAY_TYPES.items()
        )
        return cls(PerfectHash(words, level_offsets), *arrays)

    def drops(
        self, keys: np.ndarray, doc_ids: np.ndarray, min_copies: int
    ) -> np.ndarray:
        """Return a mask indicating whether to drop the line with ``keys[i]`` from document ``doc_ids[i]``."""
        slots = self.hash.slots(keys)
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == keys[:, 1])
        return (
            is_indexed
            & (self.counts[slots] >= min_copies)
            & (self.owners[slots] < doc_ids)
        )


class _LineBatch:
    """A batch of texts split into lines. ``keys`` holds a hash and fingerprint for each line meeting ``min_chars``."""

    def __init__(self, texts: pa.Array, min_chars: int):
        line_lists = pc.split_pattern(texts.cast(pa.string()).fill_null(""), "\n")
        self._offsets = line_lists.offsets.to_numpy().astype(np.int64)
        self._lines = line_lists.flatten()
        normalized = pc.ascii_lower(pc.ascii_trim_whitespace(self._lines))
        self._keyed = np.flatnonzero(pc.utf8_length(normalized).to_numpy() >= min_chars)
        digests = map(
            xxhash.xxh3_128_digest,
            to_python_list(normalized.take(self._keyed).cast(pa.binary())),
        )
        self.keys = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
        self.rows = owners(self._offsets)[self._keyed]

    def keys_by_text(self) -> pa.ListArray:
        keys = to_struct_array(hash=self.keys[:, 0], fingerprint=self.keys[:, 1])
        return to_list_array(np.searchsorted(self._keyed, self._offsets), keys)

    def without(self, drop_mask: np.ndarray) -> pa.StructArray:
        """Drop lines whose keys are flagged in ``drop_mask``. Return line counts and new text (null if unchanged)."""
        keep_mask = np.ones(len(self._lines), bool)
        keep_mask[self._keyed[drop_mask]] = False
        texts = pc.binary_join(
            to_list_array(
                sizes_to_offsets(keep_mask)[self._offsets],
                self._lines.filter(keep_mask),
            ),
            "\n",
        )
        n_dropped = segment_sums(self._offsets, ~keep_mask)
        return to_struct_array(
            n_lines=np.diff(self._offsets),
            n_dropped=n_dropped,
            text=pc.if_else(n_dropped > 0, texts, None),
        )


def _deduplicate(docs: DataFrame, min_chars: int, min_copies: int) -> DataFrame:
    rows = wrap_documents(docs)
    line_keys_udf = make_batch_udf(
        docs.sparkSession,
        lambda texts: _LineBatch(texts, min_chars).keys_by_text(),
        "array<struct<hash: bigint, fingerprint: bigint>>",
    )
    keys = rows.filter("doc_id IS NOT NULL").select(
        "doc_id", F.inline(line_keys_udf("text"))
    )
    key_counts = keys.groupBy("hash", "fingerprint").agg(
        F.count("*").alias("count"),
        F.min("doc_id").alias("owner"),
        F.max("doc_id").alias("last_holder"),
    )
    duplicates, metrics = materialize_with_metrics(
        key_counts.filter("owner < last_holder").drop("last_holder"), keys=F.count("*")
    )
    n_shards = metrics["keys"] // KEYS_PER_SHARD + 1
    shard_id = F.pmod("hash", F.lit(n_shards))
    schema = ", ".join(["shard bigint", *(f"{name} binary" for name in _ARRAY_TYPES)])
    index = (
        duplicates.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(_build_shard, schema)
    )
    if metrics["keys"] <= MAX_BROADCAST_KEYS:
        result = _probe_broadcast_index(index, n_shards, min_chars, min_copies)
    else:
        rows = rows.join(
            _probe_sharded_index(index, keys.withColumn("shard", shard_id), min_copies),
            "doc_id",
            "left",
        )
        result = _drop_lines_by_fingerprint(rows, min_chars)
    text = F.coalesce("result.text", "text").alias("text")
    return rows.withColumn("result", result).select(
        "doc_id", "others", "result.n_lines", "result.n_dropped", text
    )


def _extract_keys(table: pa.Table) -> np.ndarray:
    return np.column_stack([table["hash"].to_numpy(), table["fingerprint"].to_numpy()])


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = _extract_keys(lines)
    mphf = PerfectHash.over(keys)
    slot_order = np.argsort(mphf.slots(keys))
    counts = np.minimum(lines["count"].to_numpy(), np.iinfo(np.uint32).max)
    arrays = (keys[:, 1], counts, lines["owner"].to_numpy())
    arrays = zip(
        _ARRAY_TYPES,
        (mphf.words, mphf.level_offsets, *(a[slot_order] for a in arrays)),
        strict=True,
    )
    serialized = {
        name: [values.astype(_ARRAY_TYPES[name]).tobytes()] for name, values in arrays
    }
    return pa.table({"shard": lines["shard"][:1], **serialized})


def _probe_broadcast_index(
    index: DataFrame, n_shards: int, min_chars: int, min_copies: int
) -> Column:
    spark = index.sparkSession
    shards = spark.sparkContext.broadcast(
        {row["shard"]: _Shard.from_row(row.asDict()) for row in index.collect()}
    )

    def dedup_batch(doc_ids: pa.Array, texts: pa.Array) -> pa.Array:
        lines = _LineBatch(texts, min_chars)
        line_doc_ids = doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy()[lines.rows]
        shard_ids = lines.keys[:, 0] % n_shards
        drop_mask = np.zeros(len(lines.keys), bool)
        for shard_id, shard in shards.value.items():
            key_indices = np.flatnonzero(shard_ids == shard_id)
            drop_mask[key_indices] = shard.drops(
                lines.keys[key_indices], line_doc_ids[key_indices], min_copies
            )
        return lines.without(drop_mask)

    return make_batch_udf(spark, dedup_batch, _REWRITTEN)(
        F.col("doc_id").cast("bigint"), "text"
    )


def _probe_sharded_index(
    index: DataFrame, keys: DataFrame, min_copies: int
) -> DataFrame:
    """Return each ``doc_id`` that has lines to remove, with their fingerprints in ``dropped``.

    Probes are salted by ``lane`` and each shard is replicated once per salt value. The number of salts scales with
    the shard's probe count, so hot keys do not overload a single task.
    """

    def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        drop_mask = _Shard.from_row(shard.to_pylist()[0]).drops(
            _extract_keys(probes), probes["doc_id"].to_numpy(), min_copies
        )
        return probes.filter(drop_mask).select(["doc_id", "fingerprint"])

    keys = materialize(keys)
    salt_counts = keys.groupBy("shard").agg(
        F.ceil(F.count("*") / PROBES_PER_TASK).alias("lanes")
    )
    index = materialize(index.join(salt_counts, "shard"))
    probes = keys.join(index.select("shard", "lanes"), "shard")
    probes = probes.selectExpr(*keys.columns, "pmod(xxhash64(doc_id), lanes) AS lane")
    replicated_index = index.selectExpr(
        "shard", *_ARRAY_TYPES, "explode(sequence(0, lanes - 1)) AS lane"
    )
    cogrouped = probes.groupBy("shard", "lane").cogroup(
        replicated_index.groupBy("shard", "lane")
    )
    dropped_lines = cogrouped.applyInArrow(
        probe_shard, keys.select("doc_id", "fingerprint").schema
    )
    return dropped_lines.groupBy("doc_id").agg(
        F.collect_set("fingerprint").alias("dropped")
    )


def _drop_lines_by_fingerprint(rows: DataFrame, min_chars: int) -> Column:
    def dedup_batch(texts: pa.Array, dropped_fingerprints: pa.Array) -> pa.Array:
        lines = _LineBatch(texts, min_chars)
        return lines.without(
            isin_row_lists(lines.rows, lines.keys[:, 1], dropped_fingerprints)
        )

    return make_batch_udf(rows.sparkSession, dedup_batch, _REWRITTEN)("text", "dropped")
