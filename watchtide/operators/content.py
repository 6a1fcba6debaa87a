"""Content performance metrics: rankings, trends, like rates, watch time and lifecycles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchtide.functions.measures import (
    is_view,
    known,
    per_action_counts,
    sum_if,
    wilson_lower_bound,
)
from watchtide.operators.ordered import (
    cumulative_histogram,
    histogram_percentile,
    top_per_group,
)
from watchtide.schema import LIKE, VIEW

RETAINED_VIEW_SECS = 30


def content_views(events: DataFrame) -> DataFrame:
    """Return the view events with a known ``content_id``."""
    return events.filter(is_view() & known("content_id"))


def daily_top_content_by_region(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` videos by views per day and region, with their share of that group's views."""
    keys = ["event_date", "region"]
    counts = (
        events.filter(known("content_id") & F.col("action").isin(VIEW, LIKE))
        .groupBy(*keys, "content_id")
        .agg(
            *per_action_counts(VIEW, LIKE),
            F.count_distinct(
                F.when(is_view() & known("user_id"), F.col("user_id"))
            ).alias("unique_viewers"),
        )
        .filter("views > 0")
    )
    totals = content_views(events).groupBy(*keys).agg(F.count("*").alias("all_views"))
    return (
        top_per_group(counts, keys, [F.desc("views"), "content_id"], k)
        .join(totals, keys)
        .selectExpr(
            *keys,
            "position",
            "content_id",
            "views",
            "likes",
            "unique_viewers",
            "views / all_views AS view_share",
        )
    )


def trending_content(events: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top ``k`` videos by increase in views over the previous calendar day."""
    previous_day_window = (
        Window.partitionBy("content_id")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-1, -1)
    )
    gains = (
        content_views(events)
        .groupBy("event_date", "content_id")
        .agg(F.count("*").alias("views"))
        .withColumn(
            "previous_views",
            F.coalesce(F.sum("views").over(previous_day_window), F.lit(0)),
        )
        .withColumn("gain", F.col("views") - F.col("previous_views"))
        .filter("gain > 0")
    )
    return (
        top_per_group(gains, ["event_date"], [F.desc("gain"), "content_id"], k)
        .select(
            "event_date", "position", "content_id", "views", "previous_views", "gain"
        )
        .withColumn("growth", F.try_divide("gain", "previous_views"))
    )


def viewer_likes(events: DataFrame) -> DataFrame:
    """Return one row per user and viewed video, with a ``liked`` flag."""
    return (
        events.filter(known("user_id", "content_id") & F.col("action").isin(VIEW, LIKE))
        .groupBy("user_id", "content_id")
        .agg(F.bool_or(is_view()).alias("viewed"), F.bool_or(~is_view()).alias("liked"))
        .filter("viewed")
        .drop("viewed")
    )


def confident_like_rate_ranking(
    events: DataFrame, k: int = 100, z: float = 1.96
) -> DataFrame:
    """Return the top ``k`` videos by the Wilson lower bound on the share of viewers who liked them.

    A video with few viewers has a low bound regardless of its like rate, so small samples cannot top the ranking.
    """
    likers = F.col("likers")
    viewers = F.col("viewers")
    return (
        viewer_likes(events)
        .groupBy("content_id")
        .agg(F.count("*").alias("viewers"), F.count_if("liked").alias("likers"))
        .filter(likers > 0)
        .withColumns(
            {
                "like_rate": likers / viewers,
                "lower_bound": wilson_lower_bound(likers, viewers, z),
            }
        )
        .orderBy(F.desc("lower_bound"), "content_id")
        .limit(k)
    )


def content_watch_time(events: DataFrame) -> DataFrame:
    """Compute the total, mean and exact percentiles of watch time, and the view retention rate, per video."""
    duration = F.col("duration_seconds")
    view_count = F.sum("count")
    watch_seconds = F.sum(duration * F.col("count"))
    return (
        cumulative_histogram(
            content_views(events).filter(duration >= 0),
            ["content_id"],
            "duration_seconds",
        )
        .groupBy("content_id")
        .agg(
            view_count.alias("timed_views"),
            watch_seconds.alias("watch_seconds"),
            (watch_seconds / view_count).alias("avg_secs"),
            histogram_percentile("duration_seconds", 50).alias("p50_secs"),
            histogram_percentile("duration_seconds", 90).alias("p90_secs"),
            (sum_if(duration >= RETAINED_VIEW_SECS, "count") / view_count).alias(
                f"held_{RETAINED_VIEW_SECS}s"
            ),
        )
    )


def content_lifecycle(events: DataFrame) -> DataFrame:
    """Return each video's first, last and peak view dates, and the dates it reached 50% and 90% of its views."""
    return (
        cumulative_histogram(content_views(events), ["content_id"], "event_date")
        .groupBy("content_id")
        .agg(
            F.sum("count").alias("views"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.min_by("event_date", F.struct(-F.col("count"), "event_date")).alias(
                "peak_date"
            ),
            F.max("count").alias("peak_views"),
            histogram_percentile("event_date", 50).alias("half_date"),
            histogram_percentile("event_date", 90).alias("ninety_date"),
        )
    )
