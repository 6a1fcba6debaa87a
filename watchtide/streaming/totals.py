"""Incremental streaming aggregations that accept arbitrarily late events.

State is stored in a table, so none accumulates on the executors. Each batch is aggregated to one row per key and
appended, at a cost independent of table size. The partial aggregates for each key are merged on read.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchtide.functions.measures import known, per_action_counts, sums
from watchtide.functions.times import HOUR, period_start
from watchtide.operators import codec, estimates
from watchtide.operators.maintenance import compact_partial_aggregates
from watchtide.operators.reports import like_rate_pct
from watchtide.schema import HOURLY_KEY, MESSAGE_POSITION
from watchtide.session import cached
from watchtide.sources.store import Store
from watchtide.sources.table import (
    Layout,
    ParquetTable,
    partition_by_day,
    partition_by_hash,
)
from watchtide.streaming.batches import Run, for_each_batch

Transform = Callable[[DataFrame], DataFrame]

# Number of hash buckets for tables keyed by user or video. A large bucket is written by multiple tasks.
KEY_BUCKETS = 8


@dataclass(frozen=True)
class IncrementalAggregation:
    """An aggregate table maintained in three steps: decode messages, aggregate each batch, merge partial aggregates."""

    name: str
    layout: Layout
    decode: Transform
    summarise: Transform
    combine: Transform

    def table(self, store: Store) -> ParquetTable:
        """Return the table that stores the partial aggregates."""
        return store.table(self.name, self.layout)

    def read(self, store: Store) -> DataFrame:
        """Return the current aggregates, merged to one row per key."""
        return self.combine(self.table(store).read()).select(*self.layout.columns)

    def add(self, store: Store, df: DataFrame, change_id: str) -> None:
        """Aggregate and append a batch of decoded rows or an initial backfill. Idempotent per change id."""
        table = self.table(store)
        if not table.has_applied(change_id):
            with cached(self.combine(self.summarise(df))) as partial_aggregates:
                table.append(partial_aggregates, change_id)
                compact_partial_aggregates(
                    table, table.partitions_of(partial_aggregates), self.combine
                )

    def fold(self, store: Store) -> None:
        """Compact the table to one row per key to minimise read cost."""
        table = self.table(store)
        table.recover()
        if table.partitions():
            table.overwrite(self.read(store))

    def start(self, messages: DataFrame, store: Store, run: Run) -> StreamingQuery:
        """Start a streaming query that updates the table with each micro-batch of messages."""
        return for_each_batch(
            self.decode(messages),
            run,
            lambda batch_df, change_id: self.add(store, batch_df, change_id),
        )


_ACTION_COUNTS = ("views", "likes", "shares", "comments")


def _count_actions(events: DataFrame) -> DataFrame:
    return events.groupBy("content_id").agg(*per_action_counts())


def _merge_action_counts(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy("content_id")
        .agg(*sums(*_ACTION_COUNTS))
        .withColumn("like_rate_pct", like_rate_pct())
    )


# Lifetime views, likes, shares and comments per video.
CONTENT_COUNTERS = IncrementalAggregation(
    "content_counters",
    Layout(
        {
            "content_id": "string",
            **dict.fromkeys(_ACTION_COUNTS, "bigint"),
            "like_rate_pct": "double",
        },
        ("content_id",),
        partition_by_hash("content_id", KEY_BUCKETS),
    ),
    codec.parse_events,
    _count_actions,
    _merge_action_counts,
)

# Fields are compared in this order, so timestamp ties are broken by the later message position.
_LATEST_EVENT = {
    "last_seen": "timestamp_ntz",
    **MESSAGE_POSITION,
    **dict.fromkeys(("last_action", "last_content_id", "last_platform"), "string"),
}


def _aggregate_user_activity(events: DataFrame) -> DataFrame:
    user_activity = events.filter(known("user_id")).selectExpr(
        "user_id",
        "1L AS events",
        "timestamp AS first_seen",
        "timestamp AS last_seen",
        *MESSAGE_POSITION,
        *(f"{name} AS last_{name}" for name in ("action", "content_id", "platform")),
    )
    return _merge_user_activity(user_activity)


def _merge_user_activity(sightings: DataFrame) -> DataFrame:
    latest_event = F.max(F.struct(*_LATEST_EVENT))
    return (
        sightings.groupBy("user_id")
        .agg(
            *sums("events"),
            F.min("first_seen").alias("first_seen"),
            latest_event.alias("latest"),
        )
        .select("user_id", "events", "first_seen", "latest.*")
    )


# First and latest activity per user. A late-arriving event never overwrites more recent activity.
USER_LAST_SEEN = IncrementalAggregation(
    "user_last_seen",
    Layout(
        {
            "user_id": "string",
            "events": "bigint",
            "first_seen": "timestamp_ntz",
            **_LATEST_EVENT,
        },
        ("user_id",),
        partition_by_hash("user_id", KEY_BUCKETS),
    ),
    codec.parse_events,
    _aggregate_user_activity,
    _merge_user_activity,
)

_HEALTH_KEY = {"topic_partition": "bigint", "append_hour": "timestamp_ntz"}
_HEALTH_COUNTS = ("messages", "value_bytes", "rejected")


def _count_messages(decoded: DataFrame) -> DataFrame:
    has_key_mismatch = codec.is_accepted() & (
        F.coalesce("msg_key", F.lit("")) != F.col("user_id")
    )
    return decoded.groupBy(
        "topic_partition", period_start("appended_at", HOUR).alias("append_hour")
    ).agg(
        F.count("*").alias("messages"),
        F.sum(F.coalesce(F.octet_length("msg_value"), F.lit(0))).alias("value_bytes"),
        F.count("reject_reason").alias("rejected"),
        F.count_if(has_key_mismatch).alias("wrong_keys"),
    )


def _merge_message_counts(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy(*_HEALTH_KEY).agg(*sums(*_HEALTH_COUNTS, "wrong_keys"))
    return totals.withColumn("reject_rate", F.col("rejected") / F.col("messages"))


# Message volume, rejects and keys that do not match ``user_id``, per topic partition and hour.
INGEST_HEALTH = IncrementalAggregation(
    "ingest_health",
    Layout(
        {
            **_HEALTH_KEY,
            **dict.fromkeys(_HEALTH_COUNTS, "bigint"),
            "reject_rate": "double",
            "wrong_keys": "bigint",
        },
        tuple(_HEALTH_KEY),
        partition_by_day("append_hour"),
    ),
    codec.decode_messages,
    _count_messages,
    _merge_message_counts,
)

_REACH_KEY = {"event_date": "date", "action": "string"}

# Distinct user and video sketches per day and action; read them with ``estimates.with_estimates``.
DAILY_REACH = IncrementalAggregation(
    "daily_reach",
    Layout(
        _REACH_KEY | estimates.SUMMARY_COLUMNS,
        ("action",),
        partition_by_day("event_date", "event_date"),
    ),
    codec.parse_events,
    lambda events: events.groupBy(*_REACH_KEY).agg(*estimates.summarise()),
    lambda summaries: estimates.merge_summaries(summaries, *_REACH_KEY),
)

# Sketch-based hourly rollup. Unlike the exact rollup, it never needs to rescan earlier events.
HOURLY_SUMMARIES = IncrementalAggregation(
    "hourly_summaries",
    estimates.HOURLY_SUMMARY_LAYOUT,
    codec.parse_events,
    estimates.hourly_summaries,
    lambda summaries: estimates.merge_summaries(summaries, *HOURLY_KEY),
)
