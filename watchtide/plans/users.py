"""User analytics for a dataset: sessions, retention and action sequences."""

from pyspark.sql import DataFrame, SparkSession

from watchtide.operators import audience, behaviour, sessions
from watchtide.sources.dataset import user_events


def session_engagement_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of client-reported sessions, with mean actions, videos and duration per session."""
    return sessions.session_engagement_depth(user_events(spark, data_dir))


def inactivity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, starting a new session after more than 30 minutes of inactivity."""
    return sessions.inactivity_sessions(user_events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, weekly and monthly active users for every day, with stickiness."""
    return audience.rolling_active_users(user_events(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention by week for each weekly cohort of new users."""
    return audience.retention_cohorts(user_events(spark, data_dir))


def user_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned users per day."""
    return audience.user_growth_accounting(user_events(spark, data_dir))


def user_engagement_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one engagement profile per user from the full event history."""
    return audience.user_engagement_profiles(user_events(spark, data_dir))


def engagement_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per video at each step of the ordered funnel: view, like, share, comment."""
    return behaviour.engagement_funnel(user_events(spark, data_dir))


def action_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and delay of transitions between consecutive user actions."""
    return behaviour.action_transitions(user_events(spark, data_dir))


def burst_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspected bot accounts and the days on which they produced 20 or more events within a minute."""
    return behaviour.burst_users(user_events(spark, data_dir))


def interaction_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every like, share and comment with its attributed view from the preceding 30 minutes, if any."""
    return behaviour.interaction_attribution(user_events(spark, data_dir))
