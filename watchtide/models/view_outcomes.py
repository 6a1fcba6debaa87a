"""Predict view outcomes: whether the user likes the video, and how long they watch it."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtide.functions.measures import known, sums
from watchtide.models.linear import LinearModel, fit_linear, with_prediction
from watchtide.models.parameters import load_parameters, save_parameters
from watchtide.operators.content import content_views, viewer_likes
from watchtide.schema import LONGEST_VIEW_SECS, SHORTEST_VIEW_SECS
from watchtide.sources.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class Outcome:
    """A prediction target for a user-video pair.

    ``observe`` derives each pair's ``label`` from events. ``video_prior`` and ``user_prior`` are smoothing
    pseudo-counts: a video's or user's own history outweighs the global mean once it has more pairs than its prior.
    """

    observe: Callable[[DataFrame], DataFrame]
    family: str
    bounds: tuple[float, float]
    video_prior: float
    user_prior: float


def _like_labels(events: DataFrame) -> DataFrame:
    return viewer_likes(events).selectExpr(
        "user_id", "content_id", "CAST(liked AS DOUBLE) AS label"
    )


def _duration_labels(events: DataFrame) -> DataFrame:
    has_valid_duration = F.col("duration_seconds").between(
        SHORTEST_VIEW_SECS, LONGEST_VIEW_SECS
    )
    views = content_views(events).filter(known("user_id") & has_valid_duration)
    return views.groupBy("user_id", "content_id").agg(
        F.avg("duration_seconds").alias("label")
    )


LIKED = Outcome(_like_labels, "binomial", (0, 1), video_prior=10, user_prior=10)
SECONDS_WATCHED = Outcome(
    _duration_labels,
    "poisson",
    (SHORTEST_VIEW_SECS, LONGEST_VIEW_SECS),
    video_prior=1,
    user_prior=5,
)


@dataclass(frozen=True)
class ViewOutcomeModel:
    """Regression on a video effect (relative to all videos) and a user effect (relative to the videos they viewed).

    The effects are stored in distributed tables, so they scale with the number of videos and users.
    Cold-start videos and users have zero effect.
    """

    outcome: Outcome
    average: float
    videos: DataFrame
    users: DataFrame
    regression: LinearModel

    @classmethod
    def fit(cls, events: DataFrame, outcome: Outcome) -> Self:
        """Fit on all given events, using leave-one-out effects so that each example is treated as an unseen pair."""
        pairs, metrics = materialize_with_metrics(
            outcome.observe(events), total=F.sum("label"), pairs=F.count("*")
        )
        average = ((metrics["total"] or 0) + sum(outcome.bounds)) / (
            metrics["pairs"] + 2
        )
        label = F.col("label")
        videos = materialize(
            pairs.groupBy("content_id").agg(
                F.sum(label).alias("video_total"), F.count("*").alias("video_pairs")
            )
        )
        expected = _smoothed_video_mean(
            F.col("video_total") - label, F.col("video_pairs") - 1, outcome, average
        )
        pairs = pairs.join(videos, "content_id").withColumn("expected", expected)
        users = materialize(
            pairs.groupBy("user_id")
            .agg(*sums("label", "expected"))
            .toDF("user_id", "user_total", "user_expected")
        )
        leave_one_out = {
            "user_total": F.col("user_total") - label,
            "user_expected": F.expr("user_expected - expected"),
        }
        examples = (
            pairs.join(users, "user_id")
            .withColumns(leave_one_out)
            .withColumn("features", _effect_features(outcome, average))
        )
        return cls(
            outcome,
            average,
            videos,
            users,
            fit_linear(examples, 2, outcome.family, outcome.bounds),
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction``, clipped to the outcome's bounds, to each (``user_id``, ``content_id``) row."""
        stat_cols = ["video_total", "video_pairs", "user_total", "user_expected"]
        expected = _smoothed_video_mean(
            F.col("video_total"), F.col("video_pairs"), self.outcome, self.average
        )
        features = (
            pairs.join(self.videos, "content_id", "left")
            .join(self.users, "user_id", "left")
            .fillna(0, stat_cols)
            .withColumn("expected", expected)
            .withColumn("features", _effect_features(self.outcome, self.average))
        )
        low, high = (F.lit(float(bound)) for bound in self.outcome.bounds)
        clipped = F.least(high, F.greatest(low, "prediction")).alias("prediction")
        return with_prediction(self.regression, features).select(
            *pairs.columns, clipped
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.videos.write.parquet(f"{path}/videos")
        self.users.write.parquet(f"{path}/users")
        self.regression.save(f"{path}/regression")
        save_parameters(path, average=self.average)

    @classmethod
    def load(cls, path: str, outcome: Outcome) -> Self:
        """Load a model that was saved for the given outcome."""
        spark = SparkSession.active()
        average = load_parameters(path)["average"]
        videos, users = (
            spark.read.parquet(f"{path}/{name}") for name in ("videos", "users")
        )
        return cls(
            outcome, average, videos, users, LinearModel.load(f"{path}/regression")
        )


def _smoothed_video_mean(
    label_sum: Column, pair_count: Column, outcome: Outcome, average: float
) -> Column:
    return (label_sum + outcome.video_prior * average) / (
        pair_count + outcome.video_prior
    )


def _effect_features(outcome: Outcome, average: float) -> Column:
    prior = outcome.user_prior * average
    user_ratio = (F.col("user_total") + prior) / (F.col("user_expected") + prior)
    return F.array(F.log(F.col("expected") / average), F.log(user_ratio))
