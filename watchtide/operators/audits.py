"""Data quality audits for invalid rows, missing messages, late arrivals and overcounts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtide import schema
from watchtide.functions.measures import is_view, known, sum_if
from watchtide.functions.times import (
    HOUR,
    MINUTE,
    truncate_to_seconds,
    epoch_seconds,
    period_start,
    seconds_between,
)
from watchtide.operators import codec
from watchtide.operators.matching import prefilter_with_bloom
from watchtide.operators.ordered import (
    cumulative_histogram,
    histogram_percentile,
    bucket_index,
    with_preceding_max,
)
from watchtide.operators.rollups import members, with_hour
from watchtide.sources.scratch import materialize, materialize_with_metrics

CANDIDATE_DELAYS_SECS = (0, 5, 60, 600, 3600, 86400)


def event_quality_audit(events: DataFrame) -> DataFrame:
    """Count duplicate rows and violations of each data quality rule per ``event_date``."""
    duration = F.col("duration_seconds")
    violations = {
        "blank_ids": ~known("event_id", "user_id", "content_id", "session_id"),
        "blank_region": ~known("region"),
        "unknown_action": ~F.col("action").isin(*schema.ACTIONS),
        "unknown_platform": ~F.col("platform").isin(*schema.PLATFORMS),
        "missing_duration": is_view() & duration.isNull(),
        "stray_duration": ~is_view() & duration.isNotNull(),
        "odd_duration": ~duration.between(
            schema.SHORTEST_VIEW_SECS, schema.LONGEST_VIEW_SECS
        ),
    }
    return (
        events.groupBy(*schema.EVENTS)
        .count()
        .groupBy("event_date")
        .agg(
            F.sum("count").alias("total_rows"),
            F.sum(F.col("count") - 1).alias("repeated_rows"),
            *(
                sum_if(condition, "count").alias(name)
                for name, condition in violations.items()
            ),
        )
    )


def reconcile_topic(
    messages: DataFrame, read_events: Callable[[list[str]], DataFrame]
) -> DataFrame:
    """Count rejected, stored and missing messages per topic partition and arrival hour.

    A message counts as stored if a stored event matches it on all nine fields. ``read_events`` must return at least
    the events that occurred on the given days, as ``EventTable.covering`` does.
    """
    keys = ["topic_partition", "append_hour"]
    event = F.struct(*schema.EVENT_FIELDS)
    day = F.col("event.timestamp").cast("date").cast("string")
    source_counts, metrics = materialize_with_metrics(
        codec.decode_messages(messages)
        .withColumn("append_hour", period_start("appended_at", HOUR))
        .groupBy(*keys, F.when(codec.is_accepted(), event).alias("event"))
        .agg(F.count("*").alias("copies"), F.min("log_offset").alias("log_offset")),
        days=F.collect_set(day),
    )
    candidates = (
        read_events(metrics["days"])
        .select(event.alias("event"))
        .filter(day.isin(metrics["days"]))
    )
    stored = prefilter_with_bloom(candidates, source_counts, ["event"]).distinct()
    is_missing = F.isnotnull("event") & F.isnull("found")
    return (
        source_counts.join(stored.withColumn("found", F.lit(True)), "event", "left")
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("messages"),
            sum_if(F.isnull("event"), "copies").alias("rejected"),
            sum_if(F.col("found"), "copies").alias("stored"),
            sum_if(is_missing, "copies").alias("missing"),
            F.min(F.when(is_missing, F.col("log_offset"))).alias(
                "first_missing_offset"
            ),
        )
    )


def message_schema_drift(messages: DataFrame) -> DataFrame:
    """Report the message count, first-seen time and share per arrival date, top-level field and JSON type.

    Only messages that are a single JSON object are included. A missing ``known`` field is reported as 'absent'.
    """
    expected_fields = F.lit(list(schema.EVENT_FIELDS))
    fields = codec.with_field_types(messages).withColumn(
        "field", F.explode(F.array_union(expected_fields, F.map_keys("field_types")))
    )
    dtype = F.coalesce(F.col("field_types")[F.col("field")], F.lit("absent"))
    grouped = fields.groupBy(
        F.col("appended_at").cast("date").alias("append_date"),
        "field",
        dtype.alias("json_type"),
    )
    counts = materialize(
        grouped.agg(
            F.count("*").alias("messages"), F.min("appended_at").alias("first_seen")
        )
    )
    totals = (
        counts.filter("field = 'event_id'")
        .groupBy("append_date")
        .agg(F.sum("messages").alias("total"))
    )
    return counts.join(totals, "append_date").select(
        *counts.columns[:3],
        F.array_contains(expected_fields, F.col("field")).alias("known"),
        *counts.columns[3:],
        (F.col("messages") / F.col("total")).alias("share"),
    )


def hourly_overcount_audit(messages: DataFrame) -> DataFrame:
    """Compare exact distinct counts with summed per-insert distinct counts for each hour, action and region.

    An insert is modelled as the messages that one topic partition receives in one minute.
    """
    events = with_hour(codec.parse_events(messages)).withColumn(
        "minute", period_start("appended_at", MINUTE)
    )
    is_user = F.col("is_user")
    return (
        members(events, *schema.HOURLY_KEY, "topic_partition", "minute")
        .groupBy(*schema.HOURLY_KEY, "is_user", "member")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("topic_partition", "minute").alias("inserts"),
        )
        .groupBy(*schema.HOURLY_KEY)
        .agg(
            sum_if(is_user, "events").alias("event_count"),
            F.count_if(is_user).alias("unique_users"),
            F.count_if(~is_user).alias("unique_content"),
            sum_if(is_user, "inserts").alias("summed_users"),
            sum_if(~is_user, "inserts").alias("summed_content"),
        )
    )


def arrival_delay_percentiles(messages: DataFrame) -> DataFrame:
    """Compute exact percentiles of event-to-arrival delay in seconds, per arrival date and platform."""
    keys = ["append_date", "platform"]
    delays = codec.parse_events(messages).select(
        F.col("appended_at").cast("date").alias("append_date"),
        "platform",
        seconds_between(
            F.col("timestamp"), truncate_to_seconds(F.col("appended_at"))
        ).alias("delay"),
    )
    return (
        cumulative_histogram(delays, keys, "delay")
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("messages"),
            sum_if(F.col("delay") < 0, "count").alias("early"),
            *(
                histogram_percentile("delay", percent).alias(f"p{percent}_secs")
                for percent in (50, 95, 99)
            ),
            F.max("delay").alias("max_secs"),
        )
    )


def watermark_loss_by_delay(
    messages: DataFrame,
    delays_secs: Sequence[int] = CANDIDATE_DELAYS_SECS,
    window_secs: int = MINUTE,
) -> DataFrame:
    """For each watermark delay, count the events that fall ``behind`` the watermark and those it would drop.

    Each topic partition's watermark is its maximum event time so far minus the delay. An event is dropped if
    its window ends at or before the watermark.
    """
    events = codec.parse_events(messages).select(
        *schema.MESSAGE_POSITION, epoch_seconds("timestamp").alias("second")
    )
    with_max_time = with_preceding_max(
        materialize(events), ["topic_partition"], "log_offset", "second"
    )
    with_max_time = with_max_time.withColumn(
        "window_end", (bucket_index("second", window_secs) + 1) * window_secs
    )
    metrics_sql = ", ".join(
        f"""struct(
            {delay} AS delay_secs,
            count(*) AS messages,
            count_if(second < greatest_before - {delay}) AS behind,
            count_if(window_end <= greatest_before - {delay}) AS dropped)"""
        for delay in delays_secs
    )
    return with_max_time.selectExpr(f"array({metrics_sql}) AS outcomes").select(
        F.inline("outcomes")
    )
