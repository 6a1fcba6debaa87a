"""Reusable predicates, aggregates and ratio expressions for reports."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from watchtide.functions.sketches import distinct_sketch
from watchtide.schema import ACTIONS, INTERACTION_ACTIONS, VIEW


def is_view() -> Column:
    """Return a predicate matching view events."""
    return F.col("action") == VIEW


def is_interaction() -> Column:
    """Return a predicate matching like, share and comment events."""
    return F.col("action").isin(*INTERACTION_ACTIONS)


def known(*col_names: str) -> Column:
    """Check that all the given string columns are non-empty. Missing values are stored as ''."""
    return reduce(and_, (F.col(col_name) != "" for col_name in col_names))


def event_count(
    condition: Column | None = None, *, weight: str | None = None
) -> Column:
    """Count events, optionally filtered by ``condition``. Each row counts once unless a ``weight`` column is given."""
    if condition is None:
        return F.sum(weight) if weight else F.count("*")
    return sum_if(condition, weight) if weight else F.count_if(condition)


def per_action_counts(*actions: str, weight: str | None = None) -> list[Column]:
    """Return one count per action, aliased ``views``, ``likes``, etc. Defaults to all four actions."""
    return [
        event_count(F.col("action") == action, weight=weight).alias(f"{action}s")
        for action in actions or ACTIONS
    ]


def watch_seconds() -> Column:
    """Sum the positive durations of view events. All other rows contribute 0."""
    duration = F.col("duration_seconds")
    return F.sum(F.when(is_view() & (duration > 0), duration).otherwise(0))


def sums(*col_names: str) -> list[Column]:
    """Return a sum for each column, aliased to the original column name."""
    return [F.sum(col_name).alias(col_name) for col_name in col_names]


def sum_if(condition: Column, col_name: str) -> Column:
    """Sum a column over the rows matching ``condition``. All other rows contribute 0."""
    return F.sum(F.when(condition, F.col(col_name)).otherwise(0))


def distinct_count(col_name: str, exact: bool = True) -> Column:
    """Count distinct values exactly, or approximately with a HyperLogLog sketch to save a shuffle."""
    return (
        F.count_distinct(col_name)
        if exact
        else F.hll_sketch_estimate(distinct_sketch(col_name))
    )


def round_even(value: Column, decimals: int = 2) -> Column:
    """Round a double half to even by scaling it, applying ``rint`` and scaling it back.

    Spark's ``round`` rounds half up and ``bround`` uses the decimal representation, so both can differ on ties.
    """
    return F.rint(value * 10**decimals) / 10**decimals


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimals, or null if ``total`` is 0."""
    return round_even(F.try_divide(part * 100.0, total))


def percent_of_total(col_name: str) -> Column:
    """Return each row's percentage of the column total. Runs in one partition, so use on small aggregated results."""
    return percentage(F.col(col_name), F.sum(col_name).over(Window.partitionBy()))


def jaccard(intersection_size: Column, size_a: Column, size_b: Column) -> Column:
    """Return the Jaccard similarity of two sets: intersection size divided by union size."""
    return intersection_size / (size_a + size_b - intersection_size)


def wilson_lower_bound(successes: Column, trials: Column, z: float) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion, without continuity correction."""
    n = trials.cast("double")
    p = successes / n
    margin = z * F.sqrt((p * (1 - p) + z * z / (4 * n)) / n)
    return (p + z * z / (2 * n) - margin) / (1 + z * z / n)
