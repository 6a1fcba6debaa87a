"""Exact counts for every combination of the dashboard's dimensions.

A plain cube with distinct counts shuffles every user and video up to sixteen times. Here each is shuffled once
with the cells it occurs in, and its first occurrence in each group is flagged for every grouping set.
Distinct counts then become sums of flags, and only the small table of aggregated cells is cubed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtide.operators.rollups import members
from watchtide.operators.skew import repartition_by_row_count

DAY, REGION, PLATFORM, ACTION = DIMENSIONS = (
    "event_date",
    "region",
    "platform",
    "action",
)
GROUPING_IDS = range(2 ** len(DIMENSIONS))

# Every subset of the dimensions is a prefix of one of these sort orders.
_SORT_ORDERS = (
    (DAY, REGION, PLATFORM, ACTION),
    (REGION, PLATFORM, ACTION),
    (PLATFORM, ACTION, DAY),
    (ACTION, DAY, REGION),
    (DAY, PLATFORM),
    (REGION, ACTION),
)


def engagement_cube(events: DataFrame) -> DataFrame:
    """Count events, distinct users and distinct videos for every subset of day, region, platform and action.

    A rolled-up dimension is null and adds 8, 4, 2 or 1, respectively, to the grouping ID in ``level``.
    """
    flag_exprs = {
        _grouping_id(order[:prefix_len]): _is_first_occurrence_sql(order, prefix_len)
        for order in _SORT_ORDERS
        for prefix_len in range(len(order) + 1)
    }
    member_counts = (
        members(events, *DIMENSIONS).groupBy(*DIMENSIONS, "is_user", "member").count()
    )
    # A task buffers its rows once per sort order, so partition size must stay bounded as the table grows.
    cells = (
        repartition_by_row_count(
            member_counts.withColumn("member_hash", F.xxhash64("member")),
            ["member_hash"],
            2 * events.count(),
        )
        .selectExpr(
            *DIMENSIONS,
            "is_user",
            "count",
            *(f"{flag_exprs[level]} AS first_{level}" for level in GROUPING_IDS),
        )
        .groupBy(*DIMENSIONS, "is_user")
        .agg(
            F.sum("count").alias("count"),
            *(
                F.expr(f"count_if(first_{level}) AS n_{level}")
                for level in GROUPING_IDS
            ),
        )
    )
    return (
        cells.cube(*DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.expr("sum(if(is_user, count, 0)) AS event_count"),
            _aggregate_flags_by_level("is_user").alias("users"),
            _aggregate_flags_by_level("NOT is_user").alias("videos"),
        )
        .selectExpr(
            "level",
            *DIMENSIONS,
            "event_count",
            "users[level] AS unique_users",
            "videos[level] AS unique_content",
        )
    )


def _aggregate_flags_by_level(condition: str) -> Column:
    """Sum the first-occurrence flags of cells matching a SQL condition into an array indexed by level."""
    return F.array(
        *(F.expr(f"sum(if({condition}, n_{level}, 0))") for level in GROUPING_IDS)
    )


def _grouping_id(grouping_set: Sequence[str]) -> int:
    return sum(
        2**bit
        for bit, dimension in enumerate(reversed(DIMENSIONS))
        if dimension not in grouping_set
    )


def _is_first_occurrence_sql(order: Sequence[str], prefix_len: int) -> str:
    """Build a SQL predicate for a member's first cell in each group of the leading ``prefix_len`` dimensions."""
    # IDs share long prefixes, so sorting by their hash first is much faster.
    window = f"(PARTITION BY member_hash, member, is_user ORDER BY {', '.join(order)})"
    matches_previous = (
        f"{column} <=> lag({column}) OVER {window}"
        for column in ("is_user", *order[:prefix_len])
    )
    return f"NOT ({' AND '.join(matches_previous)})"
