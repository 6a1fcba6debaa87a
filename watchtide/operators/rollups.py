"""Build and merge rollups of the event table by time, action and region."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtide.functions.measures import (
    distinct_count,
    is_interaction,
    is_view,
    percentage,
    sum_if,
    sums,
)
from watchtide.functions.times import HOUR, MINUTE, period_start
from watchtide.schema import ENGAGEMENT_COUNTS, HOURLY_KEY, KPI_KEY


def with_hour(events: DataFrame) -> DataFrame:
    """Add an ``hour`` column with the event timestamp truncated to the hour."""
    return events.withColumn("hour", period_start("timestamp", HOUR))


def with_window(events: DataFrame, window_secs: int = MINUTE) -> DataFrame:
    """Add the ``window_start`` and exclusive ``window_end`` of each event's tumbling window."""
    window = F.window("timestamp", f"{window_secs} seconds")
    return events.withColumns(
        {"window_start": window["start"], "window_end": window["end"]}
    )


def members(events: DataFrame, *keys: str) -> DataFrame:
    """Unpivot each event into two rows, where ``member`` is the user ID if ``is_user`` and the content ID otherwise.

    This lets a single aggregation find both distinct users and distinct videos, and distributes the members of a
    hot key across all tasks.
    """
    return events.selectExpr(
        *keys, "stack(2, true, user_id, false, content_id) AS (is_user, member)"
    )


def count_members(member_counts: DataFrame, *keys: str) -> DataFrame:
    """Count events, distinct users and distinct videos per key from each distinct ``members`` row's ``count``."""
    return member_counts.groupBy(*keys).agg(
        F.expr("sum(if(is_user, count, 0)) AS event_count"),
        F.expr("count_if(is_user) AS unique_users"),
        F.expr("count_if(NOT is_user) AS unique_content"),
    )


def engagement_counts(events: DataFrame, *keys: str, exact: bool = True) -> DataFrame:
    """Count events, distinct users and distinct videos per key. Approximate counts avoid the larger shuffle."""
    if exact:
        return count_members(
            members(events, *keys).groupBy(*keys, "is_user", "member").count(), *keys
        )
    return events.groupBy(*keys).agg(
        F.count("*").alias("event_count"),
        distinct_count("user_id", exact=False).alias("unique_users"),
        distinct_count("content_id", exact=False).alias("unique_content"),
    )


def hourly_engagement(events: DataFrame, exact: bool = True) -> DataFrame:
    """Count events, distinct users and distinct videos per hour, action and region."""
    return engagement_counts(with_hour(events), *HOURLY_KEY, exact=exact)


def engagement_kpis(
    events: DataFrame, window_secs: int = MINUTE, exact: bool = True
) -> DataFrame:
    """Count events, distinct users and distinct videos per tumbling window, action and region."""
    return engagement_counts(with_window(events, window_secs), *KPI_KEY, exact=exact)


def merge_hourly(increments: DataFrame) -> DataFrame:
    """Merge increments by hour, action and region, summing each count.

    The sums are exact distinct counts for ``first_seen_increments``. If each increment computes its distinct
    counts independently, a user or video is counted once for every insert it appears in.
    """
    return increments.groupBy(*HOURLY_KEY).agg(
        *sums(*ENGAGEMENT_COUNTS), F.count("*").alias("merged_rows")
    )


def hourly_members(events: DataFrame) -> DataFrame:
    """Unpivot events into ``members`` rows keyed by hour, action and region."""
    return members(with_hour(events), *HOURLY_KEY)


def first_seen_increments(flagged_members: DataFrame) -> DataFrame:
    """Compute hourly rollup increments for new events from their members' ``copies`` count and ``unseen`` flag.

    Every event is counted, but a user or video is counted only when first seen for that hour, action and region.
    """
    is_user = F.col("is_user")
    unseen = F.col("unseen")
    return flagged_members.groupBy(*HOURLY_KEY).agg(
        sum_if(is_user, "copies").alias("event_count"),
        F.count_if(unseen & is_user).alias("unique_users"),
        F.count_if(unseen & ~is_user).alias("unique_content"),
    )


def union_rollups(hourly: DataFrame, kpis: DataFrame) -> DataFrame:
    """Union the hourly rollup with the one-minute KPIs, tagging each row with its ``grain``."""
    common_columns = ("action", "region", *ENGAGEMENT_COUNTS)
    hourly_rows = hourly.selectExpr(
        "'hour' AS grain", "hour AS window_start", *common_columns
    )
    return hourly_rows.union(
        kpis.selectExpr("'minute'", "window_start", *common_columns)
    )


def daily_engagement_history(increments: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the engagement rate per day and region from raw events and the rollup of expired events."""
    rolled_up = increments.selectExpr(
        "CAST(hour AS DATE) AS event_date", "region", "action", "event_count"
    )
    raw = events.selectExpr("event_date", "region", "action", "1L AS event_count")
    return (
        rolled_up.unionByName(raw)
        .groupBy("event_date", "region")
        .agg(
            F.sum("event_count").alias("total_events"),
            sum_if(is_view(), "event_count").alias("views"),
            sum_if(is_interaction(), "event_count").alias("interactions"),
        )
        .withColumn(
            "engagement_rate_pct", percentage(F.col("interactions"), F.col("views"))
        )
    )
