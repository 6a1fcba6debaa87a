"""Generalized linear models over an array column named ``features``."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtide.sources.scratch import materialize

LinearModel = GeneralizedLinearRegressionModel

RIDGE_PENALTY = 1e-4
PRIOR_WEIGHT = 0.01


def fit_linear(
    examples: DataFrame,
    num_features: int,
    family: str,
    prior_labels: tuple[float, float],
    weight: str = "1D",
) -> LinearModel:
    """Fit a GLM that predicts ``label`` from ``features``. ``weight`` is a SQL expression for the sample weight.

    The two prior labels are added as low-weight pseudo-observations with all-zero features. They keep the model
    well defined when the training data is empty or has only one distinct label.
    """
    labels = F.lit([float(label) for label in prior_labels])
    prior = examples.sparkSession.range(0, 1, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), num_features), F.explode(labels), F.lit(PRIOR_WEIGHT)
    )
    examples = examples.selectExpr(
        "features", "CAST(label AS DOUBLE) AS label", f"{weight} AS weight"
    )
    training_data = materialize(examples.union(prior))
    regression = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=RIDGE_PENALTY, tol=1e-3
    )
    return regression.fit(_vectorize_features(training_data))


def with_prediction(model: LinearModel, df: DataFrame) -> DataFrame:
    """Add the model's ``prediction`` column and drop ``features``."""
    return model.transform(_vectorize_features(df)).drop("features")


def _vectorize_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features"))
