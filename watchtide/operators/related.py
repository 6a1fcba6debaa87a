"""Related-video analysis based on session co-occurrence, audience overlap and viewing order."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtide.functions.measures import known
from watchtide.functions.times import epoch_seconds
from watchtide.operators import tile_scan
from watchtide.operators.content import content_views
from watchtide.operators.graph import connected_components, pagerank
from watchtide.operators.ordered import top_per_group, with_previous_row
from watchtide.operators.overlap import (
    LARGEST_PAIRED_GROUP,
    find_groups_containing_pairs,
    item_sizes,
    overlapping_pairs,
    similar_pairs,
)
from watchtide.operators.sessions import SESSION_KEY, session_views
from watchtide.operators.skew import as_lookup
from watchtide.sources.scratch import materialize


def co_viewed_content(
    events: DataFrame,
    k: int = 5,
    min_sessions: int = 2,
    largest_paired: int = LARGEST_PAIRED_GROUP,
) -> DataFrame:
    """Return each video's top ``k`` related videos, ranked by the Jaccard similarity of their sessions."""
    pairs = overlapping_pairs(
        _session_videos(events),
        min_sessions,
        tile_scan.top_k_selector(k),
        largest_paired,
    )
    directed_pairs = pairs.selectExpr(
        "stack(2, a, b, b, a) AS (content_id, related_id)",
        "shared AS shared_sessions",
        "similarity",
    )
    order_by = [F.desc("similarity"), F.desc("shared_sessions"), "related_id"]
    top_related = top_per_group(directed_pairs, ["content_id"], order_by, k)
    return top_related.select(
        "content_id", "position", "related_id", "shared_sessions", "similarity"
    )


def content_clusters(
    events: DataFrame,
    min_similarity: float = 0.1,
    min_sessions: int = 2,
    largest_paired: int = LARGEST_PAIRED_GROUP,
) -> DataFrame:
    """Assign each video to a cluster, such as a series, using connected components over strongly co-viewed pairs."""
    memberships = _session_videos(events)
    pairs = overlapping_pairs(
        memberships,
        min_sessions,
        tile_scan.connectivity_selector(min_similarity),
        largest_paired,
    )
    videos = memberships.selectExpr("item AS node").distinct()
    edges = pairs.filter(F.col("similarity") >= min_similarity)
    clustered = connected_components(videos, edges).toDF("content_id", "cluster_id")
    cluster_sizes = as_lookup(
        clustered.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    )
    return clustered.join(cluster_sizes, "cluster_id").select(
        "content_id", "cluster_id", "cluster_size"
    )


def similar_audiences(
    events: DataFrame, min_similarity: float = 0.3, min_viewers: int = 5
) -> DataFrame:
    """Return all video pairs whose audiences reach the Jaccard similarity threshold, with no false negatives."""
    viewers = (
        content_views(events)
        .filter(known("user_id"))
        .selectExpr("user_id AS group", "content_id AS item")
    )
    pairs = similar_pairs(viewers.distinct(), min_similarity, min_viewers)
    return pairs.toDF("content_a", "content_b", "shared_viewers", "similarity")


def frequent_content_sets(
    events: DataFrame, min_support: float = 0.001, min_sessions: int = 2
) -> DataFrame:
    """Return the pairs and triples of videos that co-occur in at least a ``min_support`` fraction of all sessions.

    Itemsets are built level by level, as in Apriori. Only frequent videos are paired, and triples are generated by
    joining two frequent pairs within a session. Rows stay narrow, and a large session is never collected into an array.
    """
    memberships = _session_videos(events)
    total_sessions = memberships.select("group").distinct().count()
    min_support_count = max(
        min_sessions, math.ceil(Fraction(str(min_support)) * total_sessions)
    )
    memberships = materialize(
        memberships.join(item_sizes(memberships, min_support_count), "item", "semi")
    )
    pairs = materialize(
        overlapping_pairs(
            memberships, min_support_count, tile_scan.all_neighbors_selector()
        )
    )
    session_pairs = materialize(find_groups_containing_pairs(pairs, memberships))
    candidate_triples = (
        session_pairs.join(
            session_pairs.selectExpr("group", "a AS b", "b AS c"), ["group", "b"]
        )
        .groupBy("a", "b", "c")
        .count()
    )
    triples = candidate_triples.filter(F.col("count") >= min_support_count)
    itemsets = triples.selectExpr("array(a, b, c) AS ids", "count").union(
        pairs.selectExpr("array(a, b)", "shared")
    )
    return itemsets.selectExpr(
        "ids AS content_ids",
        "size(ids) AS set_size",
        "count AS sessions",
        f"count / {total_sessions} AS support",
    )


def content_pagerank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score videos by PageRank over the transitions between consecutive views in a session."""
    views = session_views(events)
    view_events = views.select(
        *SESSION_KEY,
        epoch_seconds("timestamp").alias("second"),
        "event_id",
        "content_id",
    )
    transitions = (
        with_previous_row(
            view_events.distinct(), SESSION_KEY, ["event_id", "content_id"]
        )
        .selectExpr("previous.content_id AS source", "content_id AS target")
        .filter("source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    scores = pagerank(
        views.selectExpr("content_id AS node"), transitions, iterations, damping
    )
    return scores.withColumnRenamed("node", "content_id")


def _session_videos(events: DataFrame) -> DataFrame:
    """Return one membership row per distinct session (``group``) and video (``item``)."""
    distinct_views = session_views(events).select(*SESSION_KEY, "content_id").distinct()
    return materialize(
        distinct_views.select(
            F.struct(*SESSION_KEY).alias("group"), F.col("content_id").alias("item")
        )
    )
