"""Helpers for mitigating join skew, so that a hot key is not processed by a single task.

Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly from a shuffle and
no downstream operator relies on the join's partitioning. Ordinary code often silently violates one of these conditions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000
ROWS_PER_TASK = 500_000


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``count`` is within the limit. Otherwise joins shuffle as usual."""
    return F.broadcast(rows) if count <= MAX_BROADCAST_ROWS else rows


def as_lookup(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate before it is joined on its grouping key to a DataFrame that may be skewed on that key."""
    return aggregated.hint("rebalance")


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], count: int
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for downstream steps that hold up to ``count`` rows in total.

    AQE sizes partitions by compressed input bytes, regardless of how much a task then sorts or expands the data.
    """
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(count / ROWS_PER_TASK),
    )
    return rows.repartition(num_partitions, *keys)


def count_row_occurrences(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each distinct row as ``copies``, partitioning by all columns even after a join on one of them."""
    return (
        rows.groupBy(F.struct(*columns).alias("row"))
        .agg(F.count("*").alias("copies"))
        .select("row.*", "copies")
    )
