"""Plans that train and save models on a dataset. Predictive models are scored on a holdout week."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from watchtide.models import embeddings, forecast
from watchtide.models.automation import AutomationModel, account_signals
from watchtide.models.periods import WEEK, before, filter_to_week
from watchtide.models.recommender import Recommender, first_visits
from watchtide.models.returning import ReturnModel, with_returned
from watchtide.models.segments import SegmentModel, interaction_shares
from watchtide.models.view_outcomes import (
    LIKED,
    SECONDS_WATCHED,
    Outcome,
    ViewOutcomeModel,
)
from watchtide.plans.timeline import AS_OF, HELD_OUT_DAYS, trailing_window_start
from watchtide.sources.dataset import user_events, user_events_since
from watchtide.sources.scratch import materialize, new_workspace


def recommend_content(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, reach: int = 5
) -> DataFrame:
    """Recommend ten unseen videos per user, training on events before the holdout week.

    Two videos co-occur when they are within ``reach`` positions of each other in a user's history.
    """
    history = first_visits(
        before(
            user_events(spark, data_dir), trailing_window_start(HELD_OUT_DAYS, as_of)
        )
    )
    model = Recommender.fit(history, reach)
    model.save(new_workspace(spark, "recommender"))
    return model.recommend(history)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's proportions of likes, shares and comments, and assign the user to one of four segments."""
    features = materialize(interaction_shares(user_events(spark, data_dir)))
    model = SegmentModel.fit(features)
    model.save(new_workspace(spark, "segments"))
    return model.predict(features)


def predict_user_return(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each known user's predicted probability of being active in the holdout week, with the actual outcome."""
    events = user_events(spark, data_dir)
    cutoff = trailing_window_start(HELD_OUT_DAYS, as_of)
    model = ReturnModel.fit(events, cutoff)
    model.save(new_workspace(spark, "return-model"))
    labeled_predictions = with_returned(model.predict(events, cutoff), events, cutoff)
    return labeled_predictions.select("user_id", "returned", "probability")


def predict_view_like(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the predicted like probability and actual outcome per user and video viewed in the holdout week."""
    scored = _score_last_week(user_events(spark, data_dir), LIKED, as_of)
    return scored.selectExpr(
        "user_id", "content_id", "label = 1 AS liked", "prediction AS probability"
    )


def predict_view_duration(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the predicted and actual view duration per user and video viewed in the holdout week."""
    scored = _score_last_week(user_events(spark, data_dir), SECONDS_WATCHED, as_of)
    return scored.selectExpr(
        "user_id", "content_id", "label AS actual_secs", "prediction AS predicted_secs"
    )


def forecast_hourly_events(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the forecast and actual event count per action for every hour of the holdout week."""
    events = user_events(spark, data_dir)
    start = datetime.combine(trailing_window_start(HELD_OUT_DAYS, as_of), time())
    model = forecast.TrafficModel.fit(events, start)
    predicted = model.predict(forecast.action_hour_grid(spark, start, start + WEEK))
    actual = forecast.hourly_counts(
        user_events_since(spark, data_dir, start.date()), start, start + WEEK
    )
    labeled_predictions = forecast.with_counts(predicted, actual)
    return labeled_predictions.selectExpr(
        "action", "hour", "events AS actual_events", "prediction AS predicted_events"
    )


def automated_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account for bot-like anomalies in its event rate, timing and video selection."""
    signals = account_signals(user_events(spark, data_dir))
    model = AutomationModel.fit(signals)
    model.save(new_workspace(spark, "automation-model"))
    return model.predict(signals)


def content_embeddings(spark: SparkSession, data_dir: str, reach: int = 3) -> DataFrame:
    """Train an embedding for every video from view sequences, and write the embeddings to Parquet.

    A video's context window is the ``reach`` videos that a user watches before and after it.
    """
    output_path = new_workspace(spark, "embeddings")
    embeddings.content_embeddings(
        user_events(spark, data_dir), reach=reach
    ).write.parquet(output_path)
    return spark.read.parquet(output_path)


def _score_last_week(events: DataFrame, outcome: Outcome, as_of: datetime) -> DataFrame:
    cutoff = trailing_window_start(HELD_OUT_DAYS, as_of)
    model = ViewOutcomeModel.fit(before(events, cutoff), outcome)
    model.save(new_workspace(events.sparkSession, "view-model"))
    return model.predict(outcome.observe(filter_to_week(events, cutoff)))
