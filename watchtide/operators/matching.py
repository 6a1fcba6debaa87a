"""Match a batch of rows against a much larger stored table without shuffling that table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtide.functions.times import HOUR, epoch_seconds

# Maximum rows in the broadcast Bloom filter (32 MB of data), regardless of batch size. The false positive
# rate is about 2% for a batch of ten million rows, and near zero for a small one.
FILTER_WORDS = 2**21

# The low bits of the hash select a 64-bit word, and three groups of high bits each select a bit in that word.
_MASK = " | ".join(
    f"shiftleft(1L, CAST(shiftright(_hash, {shift}) & 63 AS INT))"
    for shift in (46, 52, 58)
)


def get_epoch_hours(events: DataFrame, margin_secs: int = 0) -> list[int]:
    """Return the distinct hours since the Unix epoch that contain an event or are within ``margin_secs`` of one."""
    first_hour, last_hour = (
        F.floor((epoch_seconds("timestamp") + margin) / HOUR)
        for margin in (-margin_secs, margin_secs)
    )
    return [
        hour
        for (hour,) in events.select(F.explode(F.sequence(first_hour, last_hour)))
        .distinct()
        .collect()
    ]


def prefilter_with_bloom(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows that match a batch row on ``keys``, plus a few possible false positives.

    Builds a blocked Bloom filter from the batch, represented as a DataFrame with one row per non-zero word.
    The filter is broadcast, so non-matching stored rows are dropped during the scan.
    """

    def with_bloom_columns(df: DataFrame) -> DataFrame:
        hashed = df.withColumn("_hash", F.xxhash64(*keys))
        return hashed.selectExpr(
            "*", f"pmod(_hash, {FILTER_WORDS}) AS _word", f"{_MASK} AS _mask"
        )

    bloom_filter = (
        with_bloom_columns(batch).groupBy("_word").agg(F.bit_or("_mask").alias("_bits"))
    )
    return (
        with_bloom_columns(stored)
        .join(F.broadcast(bloom_filter), "_word")
        .filter("(_bits & _mask) = _mask")
        .select(*stored.columns)
    )


def compare_with_stored(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each distinct batch row with its count (``copies``) and whether it is absent from ``stored`` (``unseen``).

    The comparison is null-safe. It uses an aggregation instead of a join, so duplicates combine before the shuffle.
    """
    keys = batch.columns
    return (
        batch.withColumn("_in_batch", F.lit(True))
        .unionByName(
            prefilter_with_bloom(stored.select(*keys), batch, keys).withColumn(
                "_in_batch", F.lit(False)
            )
        )
        .groupBy(*keys)
        .agg(
            F.count_if("_in_batch").alias("copies"),
            F.bool_and("_in_batch").alias("unseen"),
        )
        .filter("copies > 0")
    )
