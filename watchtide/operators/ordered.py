"""Skew-resistant window and ranking helpers that avoid sorting all rows of a hot key in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

TIME_BUCKET_SECS = 600


def bucket_index(position: Column | str, width: int) -> Column:
    """Return the index of the bucket of size ``width`` that contains ``position``."""
    return F.floor((F.col(position) if isinstance(position, str) else position) / width)


def window_by_keys(*keys: Column | str) -> WindowSpec:
    """Return a window partitioned by ``keys``.

    Ids share long prefixes, which defeats the prefix comparison in Spark's sort. Prepending a hash of the keys
    leaves the window partitions unchanged and makes the sort much faster.
    """
    return Window.partitionBy(F.xxhash64(*keys), *keys)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their 1-based ``position``.

    Spark limits each group to ``k`` rows per task before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def with_previous_row(
    df: DataFrame, keys: Sequence[str], tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Add ``previous``: the ``second`` and ``tiebreakers`` of the preceding row in the group, or null for the first.

    Rows are ordered by ``second``, then ``tiebreakers``, which together must be unique within a group. Each group
    is sorted in ten-minute buckets; only the first and last row of each bucket are sorted across buckets.
    """
    order_by = ["second", *tiebreakers]
    bucket_window = window_by_keys(
        *keys, bucket_index("second", TIME_BUCKET_SECS)
    ).orderBy(*order_by)
    group_window = window_by_keys(*keys).orderBy(*order_by)
    previous = F.lag(F.struct(*order_by))
    lagged = df.withColumns(
        {
            "previous": previous.over(bucket_window),
            "_next": F.lead("second").over(bucket_window),
        }
    )
    is_first_in_bucket = F.isnull("previous")
    first_rows = (
        lagged.filter(is_first_in_bucket | F.isnull("_next"))
        .withColumn("_earlier", previous.over(group_window))
        .filter(is_first_in_bucket)
        .select(*df.columns, F.col("_earlier").alias("previous"))
    )
    return lagged.filter(~is_first_in_bucket).drop("_next").unionByName(first_rows)


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    block: int = 2**16,
) -> DataFrame:
    """Add ``greatest_before``: the maximum ``value_col`` over the group's preceding rows, or null if there are none.

    Rows are ordered by ``position_col``, which must be numeric and unique within a group. Each block of positions
    is scanned separately, seeded with the maximum of all preceding blocks. The input is evaluated twice.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    bucketed = df.withColumn("_block", bucket_index(position_col, block))
    preceding_blocks = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(*preceding_frame)
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_block")
        .orderBy(position_col)
        .rowsBetween(*preceding_frame)
    )
    block_prefix_max = bucketed.groupBy(*keys, "_block").agg(
        F.max(F.max(value_col)).over(preceding_blocks).alias("_carried")
    )
    preceding_max = F.greatest("_carried", F.max(value_col).over(preceding_rows))
    return bucketed.join(block_prefix_max, [*keys, "_block"]).select(
        *df.columns, preceding_max.alias("greatest_before")
    )


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the ``count``, cumulative count (``at_or_below``) and group ``total`` for each group and value.

    Only a group's distinct values are sorted, not its rows.
    """
    cumulative_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        "at_or_below": F.sum("count").over(cumulative_window),
        "total": F.sum("count").over(group_window),
    }
    return df.groupBy(*keys, value_col).count().withColumns(totals)


def histogram_percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate expression for the nearest-rank percentile of a cumulative histogram."""
    return F.expr(
        f"min({value_col}) FILTER (WHERE at_or_below * 100 >= total * {percent})"
    )


def with_overall_rank(
    df: DataFrame, count_col: str, key_col: str, bands: int = 256
) -> DataFrame:
    """Add a 1-based global ``rank`` by descending ``count_col``, without sorting all rows in one task.

    Tied rows are hashed into bands by the unique ``key_col``, then ordered by band and key. Only the running
    total of the band sizes is computed in a single partition.
    """
    banded = df.withColumn("_band", F.pmod(F.xxhash64(key_col), F.lit(bands)))
    band_size = F.count("*")
    band_offset = (
        F.sum(band_size).over(Window.orderBy(F.desc(count_col), "_band")) - band_size
    )
    offsets = banded.groupBy(count_col, "_band").agg(band_offset.alias("_ahead"))
    rank = F.col("_ahead") + F.row_number().over(
        Window.partitionBy(count_col, "_band").orderBy(key_col)
    )
    return banded.join(offsets, [count_col, "_band"]).select(
        *df.columns, rank.alias("rank")
    )
