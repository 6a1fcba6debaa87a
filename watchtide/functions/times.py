"""Date and time helpers for UTC timestamps stored as ``timestamp_ntz``.

Spark's ``date_trunc`` and ``unix_timestamp`` convert these through the session time zone, which shifts them
around daylight saving transitions. These helpers are independent of the session time zone.
"""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE, HOUR, DAY = 60, 3600, 86400
EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, truncated to seconds."""
    return as_utc(datetime.now(UTC)).replace(microsecond=0)


def as_utc(value: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def timestamp_lit(value: datetime) -> Column:
    """Return a datetime as a ``timestamp_ntz`` literal in UTC."""
    return F.lit(as_utc(value).isoformat(" ")).cast("timestamp_ntz")


def within_last(hours: int, as_of: datetime) -> Column:
    """Match events at most ``hours`` old at ``as_of``. There is no upper bound, to tolerate clock skew."""
    return F.col("timestamp") >= timestamp_lit(as_of - timedelta(hours=hours))


def on_day(as_of: datetime) -> Column:
    """Match events whose ``event_date`` is the UTC date of ``as_of``."""
    return F.col("event_date") == F.lit(as_utc(as_of).date())


def period_start(timestamp_col: str, seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window containing a timestamp.

    Spark allows only one time window per ``select`` or ``groupBy``.
    """
    return F.window(timestamp_col, f"{seconds} seconds").getField("start")


def truncate_to_seconds(timestamp: Column) -> Column:
    """Drop the fractional seconds from a timestamp."""
    return timestamp - F.make_dt_interval(
        secs=F.extract(F.lit("second"), timestamp) % 1
    )


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def epoch_seconds(timestamp_col: str) -> Column:
    """Convert a timestamp column to whole seconds since the Unix epoch."""
    return seconds_between(timestamp_lit(EPOCH), F.col(timestamp_col))


def epoch_hours_to_dates(epoch_hours: Iterable[int]) -> list[str]:
    """Convert hours since the Unix epoch to sorted, distinct ISO date strings, skipping out-of-range values."""
    ordinals = {EPOCH.toordinal() + hour // 24 for hour in epoch_hours}
    return [
        date.fromordinal(day).isoformat()
        for day in sorted(ordinals)
        if 1 <= day <= date.max.toordinal()
    ]


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to ``timestamp_ntz`` in UTC."""
    return timestamp_lit(EPOCH) + seconds.cast("interval second")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp, such as a broker timestamp, to ``timestamp_ntz`` in UTC."""
    return timestamp_lit(EPOCH) + F.unix_micros(timestamp) * F.lit(
        timedelta(microseconds=1)
    )
