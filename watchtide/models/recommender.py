"""Recommend videos that a user has not yet interacted with."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtide.functions.measures import known
from watchtide.models.sequences import video_cooccurrences
from watchtide.operators.ordered import top_per_group, with_overall_rank
from watchtide.operators.skew import repartition_by_row_count
from watchtide.sources.scratch import materialize

# Smoothing terms that shrink affinities with low support. The prior is added to a video's user count, and the
# discount is subtracted from each co-occurrence count.
AUDIENCE_PRIOR, COUNT_DISCOUNT = 30, 0.9

_LEAST_AFFINITY = 2.0**-40
_RANKS_PER_ROW = 1000


def first_visits(events: DataFrame) -> DataFrame:
    """Return the first interaction time per user and video, used as the recommender's input history."""
    visits = events.filter(known("user_id", "content_id")).groupBy(
        "user_id", "content_id"
    )
    return materialize(visits.agg(F.min("timestamp").alias("timestamp")))


@dataclass(frozen=True)
class Recommender:
    """Item-to-item collaborative filtering with a popularity fallback.

    A candidate's score is its maximum affinity to any video in the user's history. All observed affinities are
    considered.
    """

    neighbours: DataFrame
    popularity: DataFrame

    @classmethod
    def fit(cls, history: DataFrame, reach: int = 5) -> Self:
        """Fit affinities: the smoothed fraction of a video's users who visited another within ``reach`` steps."""
        user_counts = history.groupBy("content_id").agg(F.count("*").alias("users"))
        popularity = materialize(with_overall_rank(user_counts, "users", "content_id"))
        affinity = (
            (F.col("count") - COUNT_DISCOUNT) / (F.col("users") + AUDIENCE_PRIOR)
        ).alias("affinity")
        pairs = video_cooccurrences(history, reach).join(popularity, "content_id")
        return cls(
            materialize(pairs.select("content_id", "neighbour", affinity)), popularity
        )

    def recommend(self, history: DataFrame, k: int = 10) -> DataFrame:
        """Return the top ``k`` unseen videos for each user in ``history``, or all of them if there are fewer.

        A first pass over each video's nearest neighbours sets a score cutoff per user. Affinities below it cannot
        affect the top ``k``, so pruning them avoids joining a popular video's many weak neighbours to all its users.
        """
        keys = ["user_id", "content_id"]

        def top_k_unseen(scored: DataFrame) -> DataFrame:
            return top_per_group(
                scored.join(history, keys, "anti"),
                ["user_id"],
                [F.desc("score"), "content_id"],
                k,
            )

        nearest = materialize(self._closest(2 * k))
        seeds = materialize(history.join(nearest, "content_id").select(*keys, "best"))
        cutoffs = materialize(_top_k_score_thresholds(history, seeds, nearest, k))
        cutoff = F.coalesce("bar", F.lit(_LEAST_AFFINITY))
        bands = F.explode(F.sequence(_band(F.col("best")), _band(cutoff)))
        eligible = (
            seeds.join(cutoffs, "user_id", "left")
            .filter(F.col("best") >= cutoff)
            .withColumn("band", bands)
        )
        related = eligible.join(
            self.neighbours.withColumn("band", _band(F.col("affinity"))),
            ["content_id", "band"],
        )
        candidates = (
            related.filter(F.col("affinity") >= cutoff)
            .groupBy("user_id", "neighbour")
            .agg(F.max("affinity"))
        )
        personalized = materialize(
            top_k_unseen(candidates.toDF(*keys, "score")).drop("position")
        )
        scored = personalized.unionByName(
            self._popular_for_short_lists(history, personalized, k)
        )
        recommendations = top_k_unseen(
            scored.groupBy(*keys).agg(F.max("score").alias("score"))
        )
        return recommendations.select("user_id", "position", "content_id", "score")

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.neighbours.write.parquet(f"{path}/neighbours")
        self.popularity.write.parquet(f"{path}/popularity")

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a saved model."""
        spark = SparkSession.active()
        return cls(
            spark.read.parquet(f"{path}/neighbours"),
            spark.read.parquet(f"{path}/popularity"),
        )

    def _closest(self, count: int) -> DataFrame:
        """Return each video's ``best`` affinity and the ``hashes`` and ``affinities`` of its nearest neighbours."""
        nearest = top_per_group(
            self.neighbours, ["content_id"], [F.desc("affinity"), "neighbour"], count
        )
        lists = nearest.groupBy("content_id").agg(
            F.expr("collect_list((hash(neighbour) AS hash, affinity)) AS list")
        )
        return lists.selectExpr(
            "content_id",
            "array_max(list.affinity) AS best",
            "list.hash AS hashes",
            "list.affinity AS affinities",
        )

    def _popular_for_short_lists(
        self, history: DataFrame, personalized: DataFrame, k: int
    ) -> DataFrame:
        """Return popular videos as a fallback for users with fewer than ``k`` personalized recommendations.

        Fallback videos score below all personalized ones. For a user who has seen ``n`` videos, the top ``k + n``
        contain at least ``k`` unseen videos.
        """
        seen = history.selectExpr("user_id", "true AS seen")
        recommended = personalized.selectExpr("user_id", "false")
        return (
            seen.union(recommended)
            .groupBy("user_id")
            .agg(
                (F.count_if("seen") + k).alias("depth"),
                F.count_if(~F.col("seen")).alias("listed"),
            )
            .filter(F.col("listed") < k)
            .selectExpr(
                "user_id",
                "depth",
                f"explode(sequence(1, depth, {_RANKS_PER_ROW})) AS first",
            )
            .selectExpr(
                "user_id",
                f"explode(sequence(first, least(depth, first + {_RANKS_PER_ROW - 1}))) AS rank",
            )
            .join(self.popularity, "rank")
            .selectExpr("user_id", "content_id", "1 / rank - 1 AS score")
        )


def _top_k_score_thresholds(
    history: DataFrame, seeds: DataFrame, nearest: DataFrame, k: int
) -> DataFrame:
    """Return a lower bound on the k-th best score for each user with at least ``k`` unseen first-pass candidates.

    Candidates come from the user's highest-affinity seed videos, whose neighbours are shuffled once, as arrays.
    An omitted video or a hash collision can only lower a threshold, which does not change the recommendations.
    """
    top_seeds = top_per_group(seeds, ["user_id"], [F.desc("best"), "content_id"], 5 * k)
    candidates = top_seeds.join(nearest, "content_id").select(
        "user_id", "hashes", "affinities"
    )
    seen = history.select(
        "user_id", F.array(F.hash("content_id")), F.array(F.lit(math.inf))
    )
    unseen = (
        repartition_by_row_count(
            candidates.union(seen), ["user_id"], k * history.count()
        )
        .selectExpr(
            "user_id", "inline(arrays_zip(hashes, affinities)) AS (hash, affinity)"
        )
        .groupBy("user_id", "hash")
        .agg(F.max("affinity").alias("bar"))
        .filter(F.col("bar") < math.inf)
    )
    return (
        top_per_group(unseen, ["user_id"], [F.desc("bar")], k)
        .filter(F.col("position") == k)
        .select("user_id", "bar")
    )


def _band(affinity: Column) -> Column:
    """Bucket an affinity on a log2 scale. Higher affinities get lower bucket indices."""
    return F.floor(-F.log2(affinity))
