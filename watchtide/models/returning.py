"""Predict which existing users will be active in the next week."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtide.functions.measures import known
from watchtide.models.linear import LinearModel, fit_linear, with_prediction
from watchtide.models.periods import WEEK, before, filter_to_week

# Recency, tenure, frequency and volume. Ages saturate so that a bad timestamp cannot dominate a user's features.
_FEATURES = (
    "ln(tanh(min(age) / 28))",
    "ln(tanh(max(age) / 21))",
    "ln(1 + count_if(age <= 3))",
    "ln(1 + count_if(age <= 7))",
    "ln(1 + count_if(age <= 21))",
    "ln(1 + sum(if(age <= 14, count, 0)))",
)


@dataclass(frozen=True)
class ReturnModel:
    """Logistic regression on each user's recent activity."""

    regression: LinearModel

    @classmethod
    def fit(cls, events: DataFrame, as_of_date: date) -> Self:
        """Fit on user features from a week before ``as_of_date``, labelled by whether the user returned that week."""
        cutoff_date = as_of_date - WEEK
        examples = with_returned(
            _user_features(events, cutoff_date), events, cutoff_date
        )
        return cls(
            fit_linear(
                examples.withColumnRenamed("returned", "label"),
                len(_FEATURES),
                "binomial",
                (0, 1),
            )
        )

    def predict(self, events: DataFrame, as_of_date: date) -> DataFrame:
        """For each user seen before ``as_of_date``, predict the ``probability`` of activity in the week from then."""
        scored = with_prediction(self.regression, _user_features(events, as_of_date))
        return scored.withColumnRenamed("prediction", "probability")

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.regression.save(path)

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a saved model."""
        return cls(LinearModel.load(path))


def with_returned(users: DataFrame, events: DataFrame, start_date: date) -> DataFrame:
    """Add a ``returned`` flag for whether each user was active in the week starting on ``start_date``."""
    active = (
        filter_to_week(events, start_date)
        .select("user_id")
        .distinct()
        .withColumn("returned", F.lit(True))
    )
    return users.join(active, "user_id", "left").fillna({"returned": False})


def _user_features(events: DataFrame, as_of_date: date) -> DataFrame:
    return (
        before(events, as_of_date)
        .filter(known("user_id"))
        .groupBy("user_id", F.datediff(F.lit(as_of_date), "event_date").alias("age"))
        .count()
        .groupBy("user_id")
        .agg(F.array(*map(F.expr, _FEATURES)).alias("features"))
    )
