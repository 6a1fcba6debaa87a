"""Sketch-based approximate reports. Memory and shuffle size scale with the result, not the number of users."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtide.functions.measures import is_view, known
from watchtide.functions.sketches import distinct_sketch
from watchtide.functions.times import week_start
from watchtide.operators.rollups import engagement_counts, with_hour
from watchtide.schema import HOURLY_KEY
from watchtide.sources.table import Layout, partition_by_day

SUMMARY_COLUMNS = {
    "event_count": "bigint",
    "user_sketch": "binary",
    "content_sketch": "binary",
}
HOURLY_SUMMARY_LAYOUT = Layout(
    HOURLY_KEY | SUMMARY_COLUMNS, tuple(HOURLY_KEY), partition_by_day("hour")
)

# Per-task sketches are merged into this many shards before the final merge.
MERGE_FAN_IN = 64


def summarise() -> list[Column]:
    """Return the aggregate expressions for a mergeable summary: event count, user sketch and content sketch."""
    return [
        F.count("*").alias("event_count"),
        distinct_sketch("user_id").alias("user_sketch"),
        distinct_sketch("content_id").alias("content_sketch"),
    ]


def merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """Merge summaries by ``keys``. A user or video that appears in several summaries is counted once."""
    sketches = [
        F.hll_union_agg(name).alias(name) for name in ("user_sketch", "content_sketch")
    ]
    return summaries.groupBy(*keys).agg(
        F.sum("event_count").alias("event_count"), *sketches
    )


def with_estimates(summaries: DataFrame) -> DataFrame:
    """Replace the sketch columns with ``unique_users`` and ``unique_content`` estimates."""
    estimates = {
        "unique_users": F.hll_sketch_estimate("user_sketch"),
        "unique_content": F.hll_sketch_estimate("content_sketch"),
    }
    return summaries.withColumns(estimates).drop("user_sketch", "content_sketch")


def hourly_summaries(events: DataFrame) -> DataFrame:
    """Build a mergeable summary for each hour, action and region."""
    return with_hour(events).groupBy(*HOURLY_KEY).agg(*summarise())


def reach_by_period(summaries: DataFrame) -> DataFrame:
    """Roll up hourly summaries to each region's event count and estimated users and videos per day, week and month."""
    day = F.col("day")
    period_starts = F.create_map(
        F.lit("day"),
        day,
        F.lit("week"),
        week_start(day),
        F.lit("month"),
        F.trunc(day, "month"),
    )
    daily = merge_summaries(
        summaries.withColumn("day", F.col("hour").cast("date")), "day", "region"
    )
    periods = daily.select(
        "*", F.explode(period_starts).alias("period", "period_start")
    )
    return with_estimates(merge_summaries(periods, "period", "period_start", "region"))


def hourly_reach(events: DataFrame) -> DataFrame:
    """Return the exact event count and estimated distinct users and videos per hour."""
    return engagement_counts(with_hour(events), "hour", exact=False).withColumnRenamed(
        "event_count", "total_events"
    )


def view_duration_quantiles(events: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the p50, p90 and p99 view duration per region and platform."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "duration_seconds", [p / 100 for p in percentiles], round(1 / rank_error)
    )
    return (
        events.filter(is_view() & (F.col("duration_seconds") >= 0))
        .groupBy("region", "platform")
        .agg(
            F.count("*").alias("timed_views"),
            *(
                quantiles[index].alias(f"p{percentile}_secs")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def heavy_hitters(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the users and videos with at least ``min_share`` of all events, returning none below half that share.

    Frequent-items sketches are built in a single scan and sized to keep the count error below an eighth of the
    threshold. Values whose estimate reaches three quarters of the threshold are reported.
    """
    max_items_tracked = math.ceil(24 / min_share)
    top_k = math.ceil(2 / min_share)
    return (
        events.withColumn("shard", F.spark_partition_id() % MERGE_FAN_IN)
        .unpivot("shard", ["user_id", "content_id"], "dimension", "value")
        .groupBy("dimension", "shard")
        .agg(
            F.count("*").alias("events"),
            F.expr(f"approx_top_k_accumulate(value, {max_items_tracked}) AS sketch"),
        )
        .groupBy("dimension")
        .agg(
            F.sum("events").alias("total_events"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(
            "dimension",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (value, estimated_events)",
            "total_events",
        )
        .filter(F.col("estimated_events") >= 0.75 * min_share * F.col("total_events"))
    )


def platform_overlap(events: DataFrame) -> DataFrame:
    """For every pair of platforms, estimate the distinct users of each, of their union and of their intersection.

    Events are aggregated to one sketch per platform first, so the self-join involves only a few rows.
    """
    platform_sketches = (
        events.filter(known("user_id", "platform"))
        .groupBy("platform")
        .agg(distinct_sketch("user_id").alias("sketch"))
        .withColumn("number", F.row_number().over(Window.orderBy("platform")))
    )
    left = platform_sketches.selectExpr(
        "platform AS platform_a", "sketch AS sketch_a", "number"
    )
    right = platform_sketches.filter("number > 1").selectExpr(
        "platform AS platform_b",
        "sketch AS sketch_b",
        "explode(sequence(1, number - 1)) AS number",
    )
    return (
        left.join(right, "number")
        .select(
            "platform_a",
            "platform_b",
            F.hll_sketch_estimate("sketch_a").alias("users_a"),
            F.hll_sketch_estimate("sketch_b").alias("users_b"),
            F.hll_sketch_estimate(F.hll_union("sketch_a", "sketch_b")).alias(
                "users_either"
            ),
        )
        .withColumn(
            "users_both",
            F.expr(
                "greatest(0, least(users_a, users_b, users_a + users_b - users_either))"
            ),
        )
    )
