"""Dashboard reports computed from a dataset's stored events."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from watchtide.functions.times import as_utc
from watchtide.operators import reports
from watchtide.operators.dashboard import dashboard_summary, refresh_dashboard
from watchtide.plans.timeline import AS_OF
from watchtide.sources.dataset import user_events, user_events_on, user_events_since
from watchtide.sources.scratch import new_workspace
from watchtide.sources.store import Store


def action_mix(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the event count and percentage per action for the last 24 hours."""
    return reports.action_mix(_recent(spark, data_dir, as_of), as_of)


def top_content(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return today's top 10 videos by views, with their likes, shares, comments and like rate."""
    return reports.top_content(_read_current_day_events(spark, data_dir, as_of), as_of)


def hourly_active_users(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return hourly active users, event counts and events per user for the last 12 hours."""
    return reports.hourly_active_users(_recent(spark, data_dir, as_of), as_of)


def region_engagement(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return today's event count, distinct users and engagement rate per region."""
    return reports.region_engagement(
        _read_current_day_events(spark, data_dir, as_of), as_of
    )


def minute_throughput(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count events and active users per minute for the last hour."""
    return reports.minute_throughput(_recent(spark, data_dir, as_of), as_of)


def platform_breakdown(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return today's event count, distinct users and traffic share per platform."""
    return reports.platform_breakdown(
        _read_current_day_events(spark, data_dir, as_of), as_of
    )


def user_engagement_depth(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return today's top 20 users by views, with their distinct video count and mean view duration."""
    return reports.user_engagement_depth(
        _read_current_day_events(spark, data_dir, as_of), as_of
    )


def top_content_by_like_rate(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return today's top 10 videos by likes per view."""
    return reports.top_content_by_like_rate(
        _read_current_day_events(spark, data_dir, as_of), as_of
    )


def hourly_unique_users(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count distinct users per hour for the last 12 hours."""
    return reports.hourly_unique_users(_recent(spark, data_dir, as_of), as_of)


def action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all stored events by action, as a basic check that data has been ingested."""
    return reports.action_counts(user_events(spark, data_dir))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish the seven dashboard reports as tables, and summarise what was written."""
    store = Store(spark, new_workspace(spark, "store"))
    refresh_dashboard(store, as_of, _recent(spark, data_dir, as_of))
    return dashboard_summary(store)


def _read_current_day_events(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    return user_events_on(spark, data_dir, as_utc(as_of).date())


def _recent(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    return user_events_since(spark, data_dir, reports.lookback_start_date(as_of))
