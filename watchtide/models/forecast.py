"""Forecast hourly event counts per action."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watchtide.functions.times import DAY, timestamp_lit, seconds_between
from watchtide.models.linear import LinearModel, fit_linear, with_prediction
from watchtide.models.parameters import load_parameters, save_parameters
from watchtide.operators.rollups import with_hour
from watchtide.schema import ACTIONS
from watchtide.sources.scratch import materialize

# Hours above this multiple of the typical count for their action and hour of day are downweighted as outliers.
SPIKE_FACTOR = 5

# Time scale in weeks over which the trend saturates and sample weights halve. Limits the leverage of distant dates.
TREND_WEEKS = 26

# Trend regularization: each example is duplicated one week later with this fraction of its weight.
TREND_PENALTY = 0.01

# Categorical features, as SQL expression -> levels. Each is one-hot encoded with the first level dropped.
_FACTORS = {
    "action": [f"'{action}'" for action in ACTIONS],
    "hour(hour)": range(24),
    "weekday(CAST(hour AS DATE))": range(7),
}
_INDICATORS = [
    f"if({factor} = {value}, 1D, 0D)"
    for factor, values in _FACTORS.items()
    for value in values[1:]
]


@dataclass(frozen=True)
class TrafficModel:
    """Poisson regression with a growth trend and multiplicative action, hour-of-day and weekday effects.

    Daily seasonality is shared across all actions and days, which averages out noise in individual hours.
    """

    origin: datetime
    regression: LinearModel

    @classmethod
    def fit(cls, events: DataFrame, now: datetime) -> Self:
        """Fit on events before ``now``, which must be hour-aligned. Empty hours on active days count as zero."""
        counts = materialize(hourly_counts(events, datetime.min, now))
        hours = with_counts(_weighted_hours(counts, now), counts)
        weight_factor = _outlier_weight() / (1 + (_weeks_since(now) / TREND_WEEKS) ** 2)
        weighted = hours.withColumns(
            {"label": F.col("events"), "weight": F.col("weight") * weight_factor}
        )
        augment_sql = f"stack(2, hour, weight, hour + INTERVAL 7 DAYS, weight * {TREND_PENALTY}D) AS (hour, weight)"
        examples = _with_features(
            weighted.selectExpr("action", "label", augment_sql), now
        )
        return cls(
            now,
            fit_linear(
                examples, len(_INDICATORS) + 1, "poisson", (0, 1), weight="weight"
            ),
        )

    def predict(self, hours: DataFrame) -> DataFrame:
        """Add the forecast event count as ``prediction`` to each (``action``, ``hour``) row."""
        return with_prediction(self.regression, _with_features(hours, self.origin))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.regression.save(f"{path}/regression")
        save_parameters(path, origin=self.origin.isoformat())

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a saved model."""
        origin = datetime.fromisoformat(load_parameters(path)["origin"])
        return cls(origin, LinearModel.load(f"{path}/regression"))


def action_hour_grid(spark: SparkSession, start: datetime, end: datetime) -> DataFrame:
    """Return every combination of action and hour in ``[start, end)``."""
    return spark.range(0, (end - start) // timedelta(hours=1), numPartitions=1).select(
        F.explode(F.lit(list(ACTIONS))).alias("action"),
        (
            timestamp_lit(start) + F.make_dt_interval(hours=F.col("id").cast("int"))
        ).alias("hour"),
    )


def hourly_counts(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Count ``events`` per action and hour in ``[start, end)``."""
    ts = F.col("timestamp")
    filtered = events.filter(
        F.col("action").isin(*ACTIONS)
        & (ts >= timestamp_lit(start))
        & (ts < timestamp_lit(end))
    )
    return (
        with_hour(filtered).groupBy("action", "hour").agg(F.count("*").alias("events"))
    )


def with_counts(hours: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join the ``events`` count onto each action and hour, filling missing counts with 0."""
    return hours.join(counts, ["action", "hour"], "left").fillna({"events": 0})


def _weighted_hours(counts: DataFrame, now: datetime) -> DataFrame:
    """Build the action-hour grid before ``now`` for days with events, with a per-day sample ``weight``.

    Days far below the typical volume, such as those caused only by clock skew, get a near-zero weight.
    After a day with no events, the grid resumes at the first hour that has an event.
    """
    day = F.col("hour").cast("date").alias("day")
    day_window = Window.orderBy("day")
    days = counts.groupBy(day).agg(
        F.sum("events").alias("events"), F.count("*").alias("cells"), F.min("hour")
    )
    median = days.select(F.percentile("events", 0.5, F.col("cells"))).scalar()
    is_consecutive = F.datediff("day", F.lag("day").over(day_window)) == 1
    start = F.when(is_consecutive, F.col("day").cast("timestamp_ntz")).otherwise(
        F.col("min(hour)")
    )
    days = days.select(
        start.alias("first"),
        (F.least(4 * F.col("events") / median, F.lit(1.0)) ** 4).alias("weight"),
    )
    hours = days.selectExpr(
        "first", "weight", "explode(sequence(0, 23 - hour(first))) AS later"
    )
    hours = hours.withColumn(
        "hour", F.col("first") + F.make_dt_interval(hours=F.col("later"))
    )
    return hours.filter(F.col("hour") < timestamp_lit(now)).withColumn(
        "action", F.explode(F.lit(list(ACTIONS)))
    )


def _outlier_weight() -> Column:
    """Return a weight that is 1 for normal hours and decays quickly for spikes, to avoid fitting incidents."""
    threshold = SPIKE_FACTOR * (
        F.median("events").over(Window.partitionBy("action", F.hour("hour"))) + 1
    )
    return (threshold / F.greatest("events", threshold)) ** 2


def _weeks_since(origin: datetime) -> Column:
    return seconds_between(timestamp_lit(origin), F.col("hour")) / (7 * DAY)


def _with_features(hours: DataFrame, origin: datetime) -> DataFrame:
    trend = TREND_WEEKS * F.tanh(_weeks_since(origin) / TREND_WEEKS)
    return hours.withColumn("features", F.array(trend, *map(F.expr, _INDICATORS)))
