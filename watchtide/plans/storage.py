"""Plans that decode, load and maintain a dataset's events in a dedicated store."""

from datetime import datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtide.functions.measures import sums
from watchtide.operators import codec, maintenance
from watchtide.operators.loading import insert_events, load_messages
from watchtide.plans.timeline import AS_OF, RETENTION_DAYS, trailing_window_start
from watchtide.schema import EVENTS, MESSAGE_POSITION
from watchtide.session import run_concurrently
from watchtide.sources.dataset import event_messages, hourly_increments, user_events
from watchtide.sources.scratch import materialize, new_workspace
from watchtide.sources.store import (
    DEFAULT_NAMESPACE,
    EventTable,
    HourlyRollup,
    NamespaceConflictError,
    Store,
)


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the stored events as JSON messages keyed by user, for export or replay."""
    return codec.encode_events(user_events(spark, data_dir))


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the topic's valid messages into typed events, with their partitions and offsets."""
    return codec.parse_events(event_messages(spark, data_dir)).select(
        *MESSAGE_POSITION, *EVENTS
    )


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages, and return them with their reject reasons."""
    quarantine = Store(spark, new_workspace(spark, "store")).quarantine
    quarantine.append(
        codec.rejected(codec.decode_messages(event_messages(spark, data_dir)))
    )
    return quarantine.read().select(*MESSAGE_POSITION, "msg_value", "reject_reason")


def create_analytics_store(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Create the namespace and its tables, insert the events, rerun the setup, and describe each table.

    With an explicit ``location``, the namespace is always ``analytics``. Otherwise the store uses a new workspace
    and falls back to a unique namespace if another store has already registered ``analytics`` in the catalog.
    The caller never sees the generated name, so that namespace is dropped once its tables have been described.
    """
    store = Store(spark, location or new_workspace(spark, "store"), DEFAULT_NAMESPACE)
    try:
        store.create()
    except NamespaceConflictError:
        if location:
            raise
        store = Store(
            spark, store.folder.location, f"{DEFAULT_NAMESPACE}_{uuid4().hex[:8]}"
        )
        store.create()
    namespace = store.namespace
    insert_events(store, user_events(spark, data_dir), change_id="initial-load")
    store.create()
    summary = reduce(
        DataFrame.unionByName,
        (_describe_table(spark, namespace, name) for name in store.main_tables),
    )
    if namespace != DEFAULT_NAMESPACE:
        summary = materialize(summary)
        spark.sql(f"DROP DATABASE `{namespace}` CASCADE")
    return summary


def events_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events partitioned by day and sorted by user and timestamp, and read them back."""
    table = EventTable(spark, new_workspace(spark, "events"))
    table.append(user_events(spark, data_dir))
    return table.read()


def append_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the topic's events to a copy of the event table, and count rows and distinct users per day."""
    store = _copy_events_to_new_store(spark, data_dir)
    events_before = store.events.read()
    load_messages(store, event_messages(spark, data_dir))
    by_date = store.events.read().groupBy("event_date")
    totals = by_date.agg(
        F.count("*").alias("rows_after"),
        F.count_distinct("user_id").alias("unique_users"),
    )
    return _compare_daily_totals(events_before, totals, "rows_added")


def merge_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an insert-only merge of the topic's events into a copy of the event table, and count rows per day."""
    store = _copy_events_to_new_store(spark, data_dir)
    events_before = store.events.read()
    load_messages(store, event_messages(spark, data_dir), only_new=True)
    totals = (
        store.events.read().groupBy("event_date").agg(F.count("*").alias("rows_after"))
    )
    return _compare_daily_totals(events_before, totals, "rows_inserted")


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered events, write the result to a new event table, and return it."""
    table = EventTable(
        spark,
        new_workspace(spark, "events"),
        {"copies": "bigint", "id_shared": "boolean"},
    )
    table.append(maintenance.dedup_events(user_events(spark, data_dir)))
    return table.read()


def expire_old_days(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Roll up and drop expired raw partitions in copies of both tables, and return daily raw and rollup counts."""
    store = Store(spark, new_workspace(spark, "store"))
    run_concurrently(
        spark,
        lambda: store.events.append(user_events(spark, data_dir)),
        lambda: store.increments.append(hourly_increments(spark, data_dir)),
    )
    maintenance.expire_days(
        store.events,
        store.increments,
        before=trailing_window_start(RETENTION_DAYS, as_of),
    )
    raw = store.events.read().selectExpr(
        "event_date", "1L AS raw_rows", "0L AS rollup_rows", "0L AS rollup_events"
    )
    rolled_up = store.increments.read().selectExpr(
        "CAST(hour AS DATE)", "0L", "1L", "event_count"
    )
    return (
        raw.union(rolled_up)
        .groupBy("event_date")
        .agg(*sums("raw_rows", "rollup_rows", "rollup_events"))
    )


def _copy_events_to_new_store(spark: SparkSession, data_dir: str) -> Store:
    store = Store(spark, new_workspace(spark, "store"), hourly_rollup=HourlyRollup.OFF)
    insert_events(store, user_events(spark, data_dir))
    return store


def _compare_daily_totals(
    events_before: DataFrame, totals: DataFrame, diff_col: str
) -> DataFrame:
    """Return each day's row count in the earlier snapshot, the row count difference and the current totals."""
    return totals.join(
        events_before.groupBy("event_date").count(), "event_date", "left"
    ).selectExpr(
        "event_date",
        "coalesce(count, 0) AS rows_before",
        f"rows_after - coalesce(count, 0) AS {diff_col}",
        *totals.columns[1:],
    )


def _describe_table(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    df = spark.table(f"{namespace}.{name}")
    events_per_row = "event_count" if "event_count" in df.columns else "1"
    return df.selectExpr(
        f"'{name}' AS table_name",
        f"'{','.join(df.columns)}' AS column_names",
        "count(*) AS row_count",
        f"coalesce(sum({events_per_row}), 0) AS events_covered",
    )
