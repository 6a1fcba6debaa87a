"""Date filters for splitting events at a prediction cutoff."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEK = timedelta(days=7)


def before(events: DataFrame, cutoff_date: date) -> DataFrame:
    """Return events with an ``event_date`` before ``cutoff_date``."""
    return events.filter(F.col("event_date") < cutoff_date)


def filter_to_week(events: DataFrame, start_date: date) -> DataFrame:
    """Return events with an ``event_date`` in the seven days starting on ``start_date``."""
    return before(events, start_date + WEEK).filter(F.col("event_date") >= start_date)
