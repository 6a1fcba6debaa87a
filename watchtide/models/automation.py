"""Unsupervised bot detection that scores each account for automated behavior."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtide.functions.measures import is_view, known
from watchtide.functions.times import HOUR, MINUTE, epoch_seconds
from watchtide.models.parameters import load_parameters, save_parameters
from watchtide.operators.ordered import with_previous_row
from watchtide.operators.sessions import SESSION_GAP_SECS
from watchtide.sources.scratch import materialize

# For every signal, a higher value indicates more bot-like behavior.
SIGNALS = ("pace", "steadiness", "hours_of_day", "repetition", "view_share")

# Event count at which an account's deviations are weighted by 0.5.
SHRINKAGE_EVENTS = 20

# Lower bound on a signal's spread, so tiny deviations are not outliers when nearly all accounts share a value.
_MIN_SPREAD = 0.05

# Interdecile range (P90 - P10) of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE = 2.563


def account_signals(events: DataFrame) -> DataFrame:
    """Compute each account's event count (``events``) and automation signals.

    ``pace`` is the log of events per active minute; ``steadiness`` rises from 0 to 1 as the gaps between events
    in a session become uniform; ``hours_of_day`` is the fraction of the 24 hours of the day with any activity;
    ``repetition`` is the log of events per video; ``view_share`` is the fraction of events that are views.
    """
    events = events.filter(known("user_id"))
    counts_per_second = events.groupBy(
        "user_id", epoch_seconds("timestamp").alias("second")
    ).count()
    timing_signals = (
        with_previous_row(counts_per_second, ["user_id"])
        .selectExpr(
            "user_id",
            "count",
            f"floor(second / {MINUTE}) IS DISTINCT FROM floor(previous.second / {MINUTE}) AS opens_minute",
            f"if(second - previous.second <= {SESSION_GAP_SECS}, second - previous.second, NULL) AS pause",
            f"shiftleft(1, CAST(pmod(floor(second / {HOUR}), 24) AS INT)) AS hour_bit",
        )
        .groupBy("user_id")
        .agg(
            F.expr("ln(sum(count) / count_if(opens_minute)) AS pace"),
            F.expr("coalesce(1 / (1 + stddev(pause) / avg(pause)), 0) AS steadiness"),
            F.expr("bit_count(bit_or(hour_bit)) / 24 AS hours_of_day"),
        )
    )
    content_signals = events.groupBy("user_id").agg(
        F.count("*").alias("events"),
        F.log(F.count("*") / F.count_distinct("content_id")).alias("repetition"),
        (F.count_if(is_view()) / F.count("*")).alias("view_share"),
    )
    return materialize(
        timing_signals.join(content_signals, "user_id").select(
            "user_id", "events", *SIGNALS
        )
    )


@dataclass(frozen=True)
class AutomationModel:
    """Baseline median and spread of each signal. Both are quantile-based, so they are robust to a few bots."""

    norms: dict[str, list[float]]

    @classmethod
    def fit(cls, signals: DataFrame) -> Self:
        """Fit baselines on the ``account_signals`` of all accounts, down-weighting accounts with few events.

        Signals are rounded to three decimal places to bound the size of the histogram behind each quantile.
        """
        weight = F.ceil(1000 * _shrinkage_weight() ** 2)
        quantiles = [
            F.percentile(F.round(name, 3), [0.1, 0.5, 0.9], weight).alias(name)
            for name in SIGNALS
        ]
        deciles = signals.agg(*quantiles).first().asDict()
        valid_deciles = {name: values for name, values in deciles.items() if values}
        return cls(
            {
                name: [median, max(_MIN_SPREAD, (p90 - p10) / _NORMAL_INTERDECILE)]
                for name, (p10, median, p90) in valid_deciles.items()
            }
        )

    def predict(self, signals: DataFrame, threshold: float = 6.0) -> DataFrame:
        """Add each account's ``score``, ``automated`` flag and ``strongest_signal``.

        The score is the L2 norm of the account's positive robust z-scores, multiplied by its shrinkage weight.
        """
        positive_z_scores = {
            name: F.greatest(F.lit(0.0), (F.col(name) - median) / spread)
            for name, (median, spread) in self.norms.items()
        }
        score = _shrinkage_weight() * F.sqrt(
            sum((value**2 for value in positive_z_scores.values()), F.lit(0.0))
        )
        signal_structs = [
            F.struct(value.alias("excess"), F.lit(name).alias("name"))
            for name, value in positive_z_scores.items()
        ]
        strongest_signal = (
            F.array_max(F.array(*signal_structs))["name"]
            if signal_structs
            else F.lit(None).cast("string")
        )
        return signals.withColumn("score", score).withColumns(
            {
                "automated": F.col("score") >= threshold,
                "strongest_signal": F.when(F.col("score") > 0, strongest_signal),
            }
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        save_parameters(path, norms=self.norms)

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a saved model."""
        return cls(**load_parameters(path))


def _shrinkage_weight() -> Column:
    return F.col("events") / (F.col("events") + SHRINKAGE_EVENTS)
