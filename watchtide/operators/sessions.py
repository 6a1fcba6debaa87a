"""Sessionization by client-assigned session ID and by inactivity gap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtide.functions.measures import (
    is_interaction,
    is_view,
    known,
    sums,
    watch_seconds,
)
from watchtide.functions.times import epoch_seconds, seconds_between
from watchtide.operators.ordered import bucket_index

SESSION_GAP_SECS = 1800

# Devices reuse session IDs across visits, so an ID only identifies a session together with the date and user.
SESSION_KEY = ("event_date", "user_id", "session_id")

SESSION_COUNT_COLUMNS = ("events", "views", "interactions")


def session_views(events: DataFrame) -> DataFrame:
    """Filter to views that have a user ID, session ID and content ID."""
    return events.filter(is_view() & known("user_id", "session_id", "content_id"))


def session_engagement_depth(events: DataFrame) -> DataFrame:
    """Count client-assigned sessions per day, with their average action count, videos viewed and duration."""
    sessions = (
        events.filter(known("user_id", "session_id"))
        .groupBy(*SESSION_KEY)
        .agg(
            F.count("*").alias("actions"),
            F.bool_or(is_interaction()).alias("engaged"),
            F.count_distinct(
                F.when(is_view() & known("content_id"), F.col("content_id"))
            ).alias("videos"),
            seconds_between(F.min("timestamp"), F.max("timestamp")).alias("span_secs"),
        )
    )
    return sessions.groupBy("event_date").agg(
        F.count("*").alias("sessions"),
        F.count_if("engaged").alias("engaged_sessions"),
        F.count_if(F.col("actions") == 1).alias("single_event_sessions"),
        F.avg("actions").alias("avg_actions"),
        F.avg("videos").alias("avg_content_viewed"),
        F.avg("span_secs").alias("avg_span_secs"),
    )


def inactivity_sessions(
    events: DataFrame, gap_secs: int = SESSION_GAP_SECS
) -> DataFrame:
    """Group each user's events into sessions numbered from 1, splitting on gaps longer than ``gap_secs``."""
    bucketed_events = _bucket_by_session_gap(events, gap_secs)
    video_spans = bucketed_events.groupBy("user_id", "slot", "content_id").agg(
        *_event_span_aggregates(), watch_seconds().alias("watch_seconds")
    )
    bucket_spans = bucketed_events.groupBy("user_id", "slot").agg(
        *_event_span_aggregates()
    )
    session_numbers = _number_sessions(bucket_spans, gap_secs).select(
        "user_id", "slot", "session_number"
    )
    return (
        video_spans.join(session_numbers, ["user_id", "slot"])
        .groupBy("user_id", "session_number")
        .agg(
            *_merged_span_aggregates(),
            *sums("events", "views"),
            F.count_distinct(F.nullif("content_id", F.lit(""))).alias("unique_content"),
            *sums("watch_seconds"),
        )
    )


def activity_spans(events: DataFrame, gap_secs: int = SESSION_GAP_SECS) -> DataFrame:
    """Aggregate events into partial sessions that ``merge_spans`` can merge with each other or with stored spans."""
    return (
        _bucket_by_session_gap(events, gap_secs)
        .groupBy("user_id", "slot")
        .agg(*_event_span_aggregates())
        .drop("slot")
    )


def merge_spans(spans: DataFrame, gap_secs: int = SESSION_GAP_SECS) -> DataFrame:
    """Merge each user's spans that overlap or are at most ``gap_secs`` apart."""
    return (
        _number_sessions(spans, gap_secs)
        .groupBy("user_id", "session_number")
        .agg(*_merged_span_aggregates(), *sums(*SESSION_COUNT_COLUMNS))
        .drop("session_number")
    )


def _bucket_by_session_gap(events: DataFrame, gap_secs: int) -> DataFrame:
    """Assign events to time buckets (``slot``) of ``gap_secs``, so no bucket contains a session boundary.

    Sessionization then runs over buckets, and even the most active user has only a few dozen of those per day.
    """
    return events.filter(known("user_id")).withColumn(
        "slot", bucket_index(epoch_seconds("timestamp"), gap_secs)
    )


def _number_sessions(spans: DataFrame, gap_secs: int) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = F.col("session_start") - max_previous_end > F.expr(
        f"INTERVAL {gap_secs} SECONDS"
    )
    return spans.withColumn("_after_pause", exceeds_gap).withColumn(
        "session_number", F.count_if("_after_pause").over(user_window) + 1
    )


def _event_span_aggregates() -> list[Column]:
    return [
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count("*").alias("events"),
        F.count_if(is_view()).alias("views"),
        F.count_if(is_interaction()).alias("interactions"),
    ]


def _merged_span_aggregates() -> list[Column]:
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
    ]
