"""Plans that build and update rollups from a dataset."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtide.functions.times import EPOCH, as_utc
from watchtide.operators import corrections, cube, rollups
from watchtide.operators.behaviour import burst_users
from watchtide.operators.loading import insert_events, load_messages
from watchtide.operators.maintenance import expire_days
from watchtide.plans.timeline import AS_OF, RETENTION_DAYS, trailing_window_start
from watchtide.schema import HOURLY_ENGAGEMENT, HOURLY_KEY
from watchtide.sources.dataset import event_messages, hourly_increments, user_events
from watchtide.sources.scratch import materialize, new_workspace
from watchtide.sources.store import HOURLY_LAYOUT, HourlyRollup, Store


def hourly_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the hourly rollup from all stored events, and return the table."""
    table = Store(spark, new_workspace(spark, "store")).hourly
    table.overwrite(rollups.hourly_engagement(user_events(spark, data_dir)))
    return table.read()


def engagement_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the one-minute KPIs from all stored events, and return the table."""
    table = Store(spark, new_workspace(spark, "store")).kpis
    table.overwrite(rollups.engagement_kpis(user_events(spark, data_dir)))
    return table.read()


def hourly_engagement_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the summing rollup's increments into a table with one row per hour, action and region."""
    store = Store(spark, new_workspace(spark, "store"))
    table = store.table(
        "hourly_merged", HOURLY_LAYOUT.with_columns(merged_rows="bigint")
    )
    table.overwrite(rollups.merge_hourly(hourly_increments(spark, data_dir)))
    return table.read()


def hourly_engagement_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stored events' hourly rollup from the topic, and return each row with its ``change`` type."""
    store = Store(spark, new_workspace(spark, "store"))
    insert_events(store, user_events(spark, data_dir))
    counts_before = materialize(
        store.hourly.read().selectExpr(*HOURLY_KEY, "event_count AS count_before")
    )
    load_messages(store, event_messages(spark, data_dir))
    change_type = (
        F.when(F.isnull("count_before"), "inserted")
        .when(F.col("event_count") > F.col("count_before"), "updated")
        .otherwise("unchanged")
    )
    joined = store.hourly.read().join(counts_before, list(HOURLY_KEY), "left")
    return joined.select(*HOURLY_ENGAGEMENT, change_type.alias("change"))


def rebuild_rollups(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rebuild the rollups after expiring old events and running a load that bypasses the rollups.

    Return a snapshot after each of two rebuilds: first from the day after ``as_of``, then from the epoch.
    """
    store = _create_store_with_rollups(spark, data_dir)
    snapshots = []
    expire_days(
        store.events,
        store.increments,
        before=trailing_window_start(RETENTION_DAYS, as_of),
    )
    load_messages(store, event_messages(spark, data_dir))
    for from_day in (as_utc(as_of).date() + timedelta(days=1), EPOCH.date()):
        is_rebuilt = F.col("window_start").cast("date") >= corrections.rebuild_rollups(
            store, from_day
        )
        combined = rollups.union_rollups(store.hourly.read(), store.kpis.read())
        snapshots.append(
            materialize(
                combined.select(
                    F.lit(from_day).alias("from_day"), "*", is_rebuilt.alias("rebuilt")
                )
            )
        )
    return DataFrame.union(*snapshots)


def purge_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge suspected bot accounts from a copy of the events, and return hourly purged and remaining counts."""
    store = _create_store_with_rollups(spark, data_dir)
    events = user_events(spark, data_dir)
    key_cols = list(HOURLY_KEY)
    corrections.purge_accounts(store, burst_users(events))

    def count_per_hour(df: DataFrame, count_col: str) -> DataFrame:
        return (
            rollups.with_hour(df).groupBy(*key_cols).agg(F.count("*").alias(count_col))
        )

    kpi_windows = store.kpis.read().withColumnRenamed("window_start", "timestamp")
    post_purge_cols = ("kept_events", "unique_users", "unique_content", "kpi_windows")
    return (
        count_per_hour(events, "all_events")
        .join(count_per_hour(store.events.read(), "kept_events"), key_cols, "left")
        .join(store.hourly.read(), key_cols, "left")
        .join(count_per_hour(kpi_windows, "kpi_windows"), key_cols, "left")
        .fillna(0)
        .selectExpr(
            *key_cols, "all_events - kept_events AS purged_events", *post_purge_cols
        )
    )


def daily_engagement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily engagement rate per region by combining the historical rollup with the raw events."""
    return rollups.daily_engagement_history(
        hourly_increments(spark, data_dir), user_events(spark, data_dir)
    )


def engagement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, users and videos for every combination of day, region, platform and action."""
    return cube.engagement_cube(user_events(spark, data_dir))


def _create_store_with_rollups(spark: SparkSession, data_dir: str) -> Store:
    """Copy the stored events to a new store and build both rollups. Later loads do not update the rollups."""
    store = Store(spark, new_workspace(spark, "store"), hourly_rollup=HourlyRollup.OFF)
    insert_events(store, user_events(spark, data_dir))
    corrections.rebuild_rollups(store)
    return store
