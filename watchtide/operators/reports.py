"""Dashboard reports over the event table.

``as_of`` is the report's reference time. "Today" is its calendar day, and trailing windows have no upper bound.
Strings are compared exactly, ties are broken by the grouping key, and ``exact=False`` uses approximate distinct
counts. For pre-aggregated input, ``weight`` names the column that holds each row's event count.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtide.functions.measures import (
    distinct_count,
    event_count,
    is_interaction,
    is_view,
    per_action_counts,
    percentage,
    round_even,
    percent_of_total,
)
from watchtide.functions.times import (
    HOUR,
    MINUTE,
    as_utc,
    on_day,
    period_start,
    within_last,
)
from watchtide.schema import LIKE, SHARE, VIEW


def lookback_start_date(as_of: datetime, hours: int = 24) -> date:
    """Return the first date of the lookback window. Older date partitions can be pruned."""
    return (as_utc(as_of) - timedelta(hours=hours)).date()


def like_rate_pct() -> Column:
    """Return likes per 100 views, or null if there are no views. Exceeds 100 when likes outnumber views."""
    return percentage(F.col("likes"), F.col("views"))


def action_counts(events: DataFrame) -> DataFrame:
    """Count all events by action, most frequent first."""
    return (
        events.groupBy("action")
        .agg(F.count("*").alias("events"))
        .orderBy(F.desc("events"), "action")
    )


def control_totals(events: DataFrame, *keys: str) -> DataFrame:
    """Compute the row count, distinct users and total duration per key, for validating a load or rewrite."""
    return events.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        distinct_count("user_id").alias("unique_users"),
        F.sum("duration_seconds").alias("duration_sum"),
    )


def action_mix(
    events: DataFrame, as_of: datetime, hours: int = 24, *, weight: str | None = None
) -> DataFrame:
    """Count recent events per action, with each action's percentage of the total."""
    return (
        events.filter(within_last(hours, as_of))
        .groupBy("action")
        .agg(event_count(weight=weight).alias("total_events"))
        .withColumn("percentage", percent_of_total("total_events"))
        .orderBy(F.desc("total_events"), "action")
    )


def top_content(
    events: DataFrame, as_of: datetime, k: int = 10, *, weight: str | None = None
) -> DataFrame:
    """Return today's top ``k`` videos by views, with their other action counts and like rate."""
    return (
        _content_today(events, as_of, weight)
        .orderBy(F.desc("views"), "content_id")
        .limit(k)
    )


def top_content_by_like_rate(
    events: DataFrame, as_of: datetime, k: int = 10
) -> DataFrame:
    """Return today's top ``k`` videos by like rate, with no minimum view count."""
    return (
        _content_today(events, as_of)
        .select("content_id", "views", "likes", "like_rate_pct")
        .orderBy(F.desc_nulls_last("like_rate_pct"), "content_id")
        .limit(k)
    )


def hourly_active_users(
    events: DataFrame,
    as_of: datetime,
    hours: int = 12,
    exact: bool = True,
    *,
    weight: str | None = None,
) -> DataFrame:
    """Compute distinct users, event count and events per user for each recent hour, latest first."""
    return (
        events.filter(within_last(hours, as_of))
        .groupBy(period_start("timestamp", HOUR).alias("hour"))
        .agg(
            distinct_count("user_id", exact).alias("unique_users"),
            event_count(weight=weight).alias("total_events"),
        )
        .withColumn(
            "events_per_user", round_even(F.try_divide("total_events", "unique_users"))
        )
        .orderBy(F.desc("hour"))
    )


def hourly_unique_users(
    events: DataFrame, as_of: datetime, hours: int = 12, exact: bool = True
) -> DataFrame:
    """Count distinct users for each recent hour, latest first."""
    return hourly_active_users(events, as_of, hours, exact).select(
        "hour", "unique_users"
    )


def region_engagement(
    events: DataFrame, as_of: datetime, exact: bool = True, *, weight: str | None = None
) -> DataFrame:
    """Aggregate today's activity per region, ranked by likes, shares and comments per 100 views."""
    interactions, views = (
        event_count(condition, weight=weight)
        for condition in (is_interaction(), is_view())
    )
    return (
        events.filter(on_day(as_of))
        .groupBy("region")
        .agg(
            event_count(weight=weight).alias("total_events"),
            distinct_count("user_id", exact).alias("unique_users"),
            *per_action_counts(VIEW, LIKE, SHARE, weight=weight),
            percentage(interactions, views).alias("engagement_rate_pct"),
        )
        .orderBy(F.desc_nulls_last("engagement_rate_pct"), "region")
    )


def minute_throughput(
    events: DataFrame,
    as_of: datetime,
    hours: int = 1,
    k: int = 60,
    exact: bool = True,
    *,
    weight: str | None = None,
) -> DataFrame:
    """Count events and distinct users for each of the latest ``k`` non-empty minutes."""
    return (
        events.filter(within_last(hours, as_of))
        .groupBy(period_start("timestamp", MINUTE).alias("minute"))
        .agg(
            event_count(weight=weight).alias("events_per_minute"),
            distinct_count("user_id", exact).alias("active_users"),
        )
        .orderBy(F.desc("minute"))
        .limit(k)
    )


def platform_breakdown(
    events: DataFrame, as_of: datetime, exact: bool = True, *, weight: str | None = None
) -> DataFrame:
    """Compute today's event count, distinct users and share of traffic per platform."""
    return (
        events.filter(on_day(as_of))
        .groupBy("platform")
        .agg(
            event_count(weight=weight).alias("total_events"),
            distinct_count("user_id", exact).alias("unique_users"),
        )
        .withColumn("share_pct", percent_of_total("total_events"))
        .orderBy(F.desc("total_events"), "platform")
    )


def user_engagement_depth(
    events: DataFrame,
    as_of: datetime,
    more_than: int = 3,
    k: int = 20,
    exact: bool = True,
    *,
    weight: str | None = None,
) -> DataFrame:
    """Return today's top viewers, with their distinct video count and average view duration.

    Only views with a non-null duration are included, so ``views`` equals ``total_actions`` and ``likes`` is 0.
    """
    return (
        events.filter(on_day(as_of) & is_view() & F.isnotnull("duration_seconds"))
        .groupBy("user_id")
        .agg(
            event_count(weight=weight).alias("total_actions"),
            distinct_count("content_id", exact).alias("unique_content_viewed"),
            *per_action_counts(VIEW, LIKE, weight=weight),
            round_even(F.sum("duration_seconds") / event_count(weight=weight), 0).alias(
                "avg_view_duration_secs"
            ),
        )
        .filter(F.col("total_actions") > more_than)
        .orderBy(F.desc("total_actions"), "user_id")
        .limit(k)
    )


def _content_today(
    events: DataFrame, as_of: datetime, weight: str | None = None
) -> DataFrame:
    counts = (
        events.filter(on_day(as_of))
        .groupBy("content_id")
        .agg(*per_action_counts(weight=weight))
    )
    return counts.withColumn("like_rate_pct", like_rate_pct())
