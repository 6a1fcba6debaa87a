"""Default reference dates and time windows for the plans."""

from datetime import date, datetime, timedelta

from watchtide.functions.times import as_utc

# Reference timestamp for reports, retention and models.
AS_OF = datetime(2024, 1, 30, 23, 59, 59)

# Retention period for raw events, also used as the traffic monitor's evaluation window.
RETENTION_DAYS = 30

# Holdout period that is excluded from training and used to evaluate model predictions.
HELD_OUT_DAYS = 7

# Cutover time for stopping or handing over streaming jobs, and the consumer group that ingestion resumes from.
HANDOVER_AT = datetime(2024, 2, 2)
INGEST_GROUP = "table_loader"

# A consumer group with no committed offsets, and the time it subscribes to the topic.
NEW_GROUP = "engagement_ingest"
JOINED_AT = datetime(2024, 1, 31)


def trailing_window_start(days: int, as_of: datetime = AS_OF) -> date:
    """Return the start date of a trailing window of ``days`` days ending on the UTC date of ``as_of``, inclusive."""
    return as_utc(as_of).date() - timedelta(days=days - 1)
