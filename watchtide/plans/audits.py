"""Health checks over a dataset's events, topic and consumer groups."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from watchtide.functions.times import as_utc
from watchtide.operators import audits, offsets, traffic
from watchtide.plans.timeline import AS_OF, RETENTION_DAYS, trailing_window_start
from watchtide.sources.dataset import (
    event_messages,
    offset_commits,
    user_events,
    user_events_covering,
    user_events_since,
)


def event_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and data quality violations per stored day."""
    return audits.event_quality_audit(user_events(spark, data_dir))


def topic_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, stored and missing messages per topic partition and hour."""
    return audits.reconcile_topic(
        event_messages(spark, data_dir), partial(user_events_covering, spark, data_dir)
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys and types that producers send per day, including those that decoding drops or defaults."""
    return audits.message_schema_drift(event_messages(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag and the oldest unconsumed message time per consumer group and topic partition."""
    return offsets.consumer_lag(
        offset_commits(spark, data_dir), event_messages(spark, data_dir)
    )


def hourly_overcount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much summing per-insert distinct counts would overcount the hourly rollup."""
    return audits.hourly_overcount_audit(event_messages(spark, data_dir))


def arrival_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of the delay from event time to topic append time, per day and platform."""
    return audits.arrival_delay_percentiles(event_messages(spark, data_dir))


def watermark_loss_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late events that one-minute windows would drop at watermark delays from zero to one day."""
    return audits.watermark_loss_by_delay(event_messages(spark, data_dir))


def peak_concurrent_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent views per region and day, for capacity planning."""
    return traffic.peak_concurrent_views(user_events(spark, data_dir))


def throughput_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find the hours in the last 30 days when a region's traffic spiked or dropped."""
    first_day = trailing_window_start(RETENTION_DAYS, as_of)
    last_day = as_utc(as_of).date()
    events = user_events_since(
        spark, data_dir, first_day - timedelta(days=traffic.BASELINE_DAYS)
    )
    return traffic.throughput_anomalies(events, first_day, last_day)
