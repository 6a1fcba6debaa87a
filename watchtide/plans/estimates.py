"""Approximate reports over a dataset's events that accept bounded error in exchange for bounded memory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from watchtide.operators import estimates
from watchtide.operators.dashboard import estimates_summary, refresh_dashboard
from watchtide.operators.reports import lookback_start_date
from watchtide.plans.timeline import AS_OF
from watchtide.sources.dataset import user_events, user_events_since
from watchtide.sources.scratch import new_workspace
from watchtide.sources.store import Store
from watchtide.sources.table import ParquetTable


def approx_hourly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event count and approximate distinct users and videos per hour."""
    return estimates.hourly_reach(user_events(spark, data_dir))


def approx_reach_from_hourly_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write mergeable hourly summaries, then estimate daily, weekly and monthly reach from them alone."""
    summaries = ParquetTable(
        spark, new_workspace(spark, "summaries"), estimates.HOURLY_SUMMARY_LAYOUT
    )
    summaries.overwrite(estimates.hourly_summaries(user_events(spark, data_dir)))
    return estimates.reach_by_period(summaries.read())


def approx_view_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of view duration per region and platform."""
    return estimates.view_duration_quantiles(user_events(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and videos that account for at least 1% of all events."""
    return estimates.heavy_hitters(user_events(spark, data_dir))


def approx_platform_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user overlap and combined reach for each pair of platforms."""
    return estimates.platform_overlap(user_events(spark, data_dir))


def approx_dashboard_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish the seven dashboard reports with approximate distinct counts, and summarize the output."""
    store = Store(spark, new_workspace(spark, "store"))
    refresh_dashboard(
        store,
        as_of,
        user_events_since(spark, data_dir, lookback_start_date(as_of)),
        exact=False,
    )
    return estimates_summary(store)
