"""Streaming KPIs over event-time windows, and a report of the late events they drop."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchtide.functions.measures import sums
from watchtide.functions.times import (
    EPOCH,
    HOUR,
    MINUTE,
    epoch_seconds,
    seconds_between,
)
from watchtide.operators.codec import parse_events
from watchtide.operators.rollups import count_members, members, with_window
from watchtide.schema import KPI_KEY
from watchtide.session import OFF_HEAP_STATE, set_defaults
from watchtide.sources.store import Store
from watchtide.streaming.batches import Run, for_each_batch

WATERMARK_DELAY_SECS = 5

_SECS_PER_WRITER = 3 * HOUR


def with_watermark(
    events: DataFrame, delay_secs: int = WATERMARK_DELAY_SECS, window_secs: int = MINUTE
) -> DataFrame:
    """Add an ``event_time`` column derived from ``timestamp`` and watermark it with the given delay.

    Spark's initial watermark is the Unix epoch, which would drop pre-1970 events even in the first batch. The column
    is therefore shifted forward by enough whole windows to place year 1 after the epoch.
    """
    shift_secs = (
        (EPOCH - datetime.min) // timedelta(seconds=window_secs) + 1
    ) * window_secs
    event_time = F.timestamp_seconds(epoch_seconds("timestamp") + shift_secs)
    return events.withColumn("event_time", event_time).withWatermark(
        "event_time", f"{delay_secs} seconds"
    )


def windowed_kpis(
    events: DataFrame, window_secs: int = MINUTE, delay_secs: int = WATERMARK_DELAY_SECS
) -> DataFrame:
    """Compute exact KPIs per tumbling window, action and region, emitted when the window closes.

    Streaming does not support exact distinct counts, and collecting a set per window would skew state onto one task.
    Instead, a first aggregation keeps one small state row per window and user or video, and a second counts those
    rows once the watermark passes the window.
    """
    watermarked_members = members(
        with_watermark(with_window(events, window_secs), delay_secs, window_secs),
        "event_time",
        *KPI_KEY,
    )
    member_counts = watermarked_members.groupBy(
        F.window("event_time", f"{window_secs} seconds"), *KPI_KEY, "is_user", "member"
    ).count()
    return count_members(member_counts, "window", *KPI_KEY).drop("window")


def start_kpis(
    messages: DataFrame,
    store: Store,
    run: Run,
    window_secs: int = MINUTE,
    delay_secs: int = WATERMARK_DELAY_SECS,
    max_lead_secs: int | None = None,
) -> StreamingQuery:
    """Append each closed window to the store's KPI table exactly once. Late events for closed windows are dropped.

    A single far-future timestamp caused by clock skew would close all windows up to that time. ``max_lead_secs``
    filters out events whose event time exceeds their arrival time by more than that many seconds.
    """
    events = parse_events(messages)
    if max_lead_secs is not None:
        events = events.filter(
            seconds_between(F.col("appended_at"), F.col("timestamp")) <= max_lead_secs
        )

    def append_windows(closed_windows: DataFrame, change_id: str) -> None:
        if store.kpis.has_applied(change_id):
            # A replayed batch must still be executed, or its state store version for the open windows would be missing.
            closed_windows.write.format("noop").mode("append").save()
        else:
            # AQE is disabled for stateful queries, so repartition explicitly to distribute the write.
            time_bucket = F.floor(epoch_seconds("window_start") / _SECS_PER_WRITER)
            store.kpis.append(
                closed_windows.repartition(time_bucket), change_id, spread=False
            )

    set_defaults(store.spark, OFF_HEAP_STATE)
    return for_each_batch(
        windowed_kpis(events, window_secs, delay_secs), run, append_windows
    )


def lateness_report(
    events: DataFrame,
    kpis: DataFrame,
    window_secs: int = MINUTE,
    delay_secs: int = WATERMARK_DELAY_SECS,
) -> DataFrame:
    """Reconcile stored events with KPI counts to report dropped events per closed window, action and region."""
    keys = ("window_start", "action", "region")
    watermark = events.selectExpr(
        f"max(timestamp) - INTERVAL {delay_secs} SECONDS"
    ).scalar()
    closed_window_events = with_window(events, window_secs).filter(
        F.col("window_end") <= watermark
    )
    return (
        closed_window_events.selectExpr(
            *keys, "1L AS raw_events", "0L AS counted_events"
        )
        .unionByName(
            kpis.selectExpr(*keys, "0L AS raw_events", "event_count AS counted_events")
        )
        .groupBy(*keys)
        .agg(*sums("raw_events", "counted_events"))
        .withColumn("dropped_events", F.col("raw_events") - F.col("counted_events"))
    )
