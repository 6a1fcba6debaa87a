"""Offsets and lag for the topic's consumer groups."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtide.functions.measures import sum_if
from watchtide.functions.times import timestamp_lit
from watchtide.operators.skew import as_lookup, broadcast_if_small
from watchtide.sources.scratch import materialize_with_metrics


def committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest ``committed_offset`` per group and partition. After a rewind, it may not be the highest."""
    latest_commit = F.max(F.struct("committed_at", "next_offset"))
    return commits.groupBy("group_id", "topic_partition").agg(
        latest_commit["next_offset"].alias("committed_offset")
    )


def end_offsets(messages: DataFrame, as_of: datetime) -> DataFrame:
    """Return each partition's ``next_offset``: one past the last offset appended before ``as_of``.

    Falls back to the partition's first offset if it had no messages yet.
    """
    end_offset = F.max(
        F.when(F.col("appended_at") < timestamp_lit(as_of), F.col("log_offset") + 1)
    )
    return messages.groupBy("topic_partition").agg(
        F.coalesce(end_offset, F.min("log_offset")).alias("next_offset")
    )


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the number of unconsumed messages and the oldest one's append time, per group and topic partition.

    Offsets have gaps, so lag is measured by counting messages. They are counted once for all groups, by splitting
    each partition into ranges at the committed offsets.
    """
    committed, metrics = materialize_with_metrics(
        committed_offsets(commits), rows=F.count("*"), groups=F.collect_set("group_id")
    )
    boundaries = as_lookup(
        committed.groupBy("topic_partition").agg(
            F.collect_set("committed_offset").alias("cuts")
        )
    )
    offset_ranges = (
        messages.join(
            broadcast_if_small(boundaries, metrics["rows"]), "topic_partition", "left"
        )
        .groupBy(
            "topic_partition",
            F.expr("array_max(filter(cuts, cut -> cut <= log_offset))").alias("cut"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.max("log_offset").alias("last_offset"),
            F.min("appended_at").alias("oldest"),
        )
    )
    is_unconsumed = F.isnull("committed_offset") | (
        F.col("cut") >= F.col("committed_offset")
    )
    return (
        offset_ranges.withColumn(
            "group_id", F.explode(F.lit(list(metrics["groups"])).cast("array<string>"))
        )
        .join(committed, ["group_id", "topic_partition"], "left")
        .groupBy("group_id", "topic_partition", "committed_offset")
        .agg(
            (F.max("last_offset") + 1).alias("end_offset"),
            sum_if(is_unconsumed, "messages").alias("messages_behind"),
            F.min(F.when(is_unconsumed, F.col("oldest"))).alias("oldest_waiting_at"),
        )
    )
