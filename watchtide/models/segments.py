"""Segment users by the proportion of likes, shares and comments in their activity."""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtide.functions.measures import known
from watchtide.models.parameters import load_parameters, save_parameters
from watchtide.schema import INTERACTION_ACTIONS
from watchtide.session import run_concurrently
from watchtide.sources.scratch import materialize

SHARES = tuple(f"{action}_share" for action in INTERACTION_ACTIONS)


def interaction_shares(events: DataFrame) -> DataFrame:
    """Return each user's likes, shares and comments as fractions of their total events."""
    shares = [
        F.count_if(F.col("action") == action) / F.count("*")
        for action in INTERACTION_ACTIONS
    ]
    return (
        events.filter(known("user_id"))
        .groupBy("user_id")
        .agg(*shares)
        .toDF("user_id", *SHARES)
    )


@dataclass(frozen=True)
class SegmentModel:
    """K-means cluster centres of user interaction shares, ordered from least to most engaged."""

    centres: list[list[float]]

    @classmethod
    def fit(cls, shares: DataFrame, k: int = 4, num_runs: int = 4) -> Self:
        """Cluster ``interaction_shares`` with several seeds, since a single run may converge on a few outliers.

        Users with identical shares are first aggregated into one weighted point.
        """
        points = materialize(shares.groupBy(*SHARES).count())
        fallback_points = [
            tuple(row) for row in points.select(*SHARES).orderBy(*SHARES).take(k + 1)
        ]
        fitted_centres = []
        if len(fallback_points) > k:
            vectors = points.withColumn("features", array_to_vector(F.array(*SHARES)))
            estimators = [
                KMeans(k=k, weightCol="count", seed=seed, maxIter=50, tol=5e-4)
                for seed in range(num_runs)
            ]
            models = run_concurrently(
                shares.sparkSession,
                *(partial(kmeans.fit, vectors) for kmeans in estimators),
            )
            best_model = min(models, key=lambda model: model.summary.trainingCost)
            fitted_centres = [
                tuple(centre.tolist()) for centre in best_model.clusterCenters()
            ]
        # With very few points k-means yields too few centres, so pad with input points.
        centres = list(dict.fromkeys(fitted_centres + fallback_points))[:k]
        return cls(sorted(map(list, centres), key=sum))

    def predict(self, shares: DataFrame) -> DataFrame:
        """Assign each user to the ``segment`` with the nearest cluster centre."""
        distances = [
            F.struct(
                sum(
                    (F.col(name) - value) ** 2
                    for name, value in zip(SHARES, centre, strict=True)
                ),
                F.lit(segment).alias("segment"),
            )
            for segment, centre in enumerate(self.centres)
        ]
        return shares.withColumn(
            "segment",
            F.array_min(F.array(*distances))["segment"] if distances else F.lit(0),
        )

    def save(self, path: str) -> None:
        """Save the cluster centres to a new directory."""
        save_parameters(path, centres=self.centres)

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a model from saved cluster centres."""
        return cls(**load_parameters(path))
