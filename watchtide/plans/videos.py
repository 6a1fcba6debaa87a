"""Video performance and similarity queries over a dataset."""

from pyspark.sql import DataFrame, SparkSession

from watchtide.operators import content, related
from watchtide.sources.dataset import user_events


def daily_top_content_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 videos by views for each day and region."""
    return content.daily_top_content_by_region(user_events(spark, data_dir))


def trending_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 10 videos by day-over-day increase in views."""
    return content.trending_content(user_events(spark, data_dir))


def confident_like_rate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 videos by the lower bound of the 95% Wilson interval for their like rate."""
    return content.confident_like_rate_ranking(user_events(spark, data_dir))


def content_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total, mean and exact percentiles of watch time for each video."""
    return content.content_watch_time(user_events(spark, data_dir))


def content_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's first, peak and last view dates, and when it reached 50% and 90% of its views."""
    return content.content_lifecycle(user_events(spark, data_dir))


def co_viewed_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 related videos for each video, based on co-occurrence in sessions."""
    return related.co_viewed_content(user_events(spark, data_dir))


def content_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the graph of video-to-video transitions."""
    return related.content_pagerank(user_events(spark, data_dir))


def content_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster frequently co-viewed videos, such as a series, using connected components."""
    return related.content_clusters(user_events(spark, data_dir))


def frequent_content_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or three videos with a minimum support of 0.1% of sessions."""
    return related.frequent_content_sets(user_events(spark, data_dir))


def similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find video pairs whose viewer sets have a Jaccard similarity of at least 0.3."""
    return related.similar_audiences(user_events(spark, data_dir))
