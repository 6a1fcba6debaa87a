"""Streaming sessionization. An arbitrarily late event can extend a user session or merge two."""

from functools import partial

from watchtide.operators.codec import parse_events
from watchtide.operators.sessions import (
    SESSION_GAP_SECS,
    SESSION_COUNT_COLUMNS,
    activity_spans,
    merge_spans,
)
from watchtide.sources.table import Layout, partition_by_day
from watchtide.streaming.totals import IncrementalAggregation

_SESSION_COLUMNS = {
    "user_id": "string",
    "session_start": "timestamp_ntz",
    "session_end": "timestamp_ntz",
}
_LAYOUT = Layout(
    _SESSION_COLUMNS | dict.fromkeys(SESSION_COUNT_COLUMNS, "bigint"),
    ("user_id", "session_start"),
    partition_by_day("session_start"),
)


def user_sessions(gap_secs: int = SESSION_GAP_SECS) -> IncrementalAggregation:
    """Define one row per session, including open ones. Batches append partial sessions that are merged on read."""
    build_partial_sessions = partial(activity_spans, gap_secs=gap_secs)
    merge_sessions = partial(merge_spans, gap_secs=gap_secs)
    return IncrementalAggregation(
        "user_sessions", _LAYOUT, parse_events, build_partial_sessions, merge_sessions
    )


USER_SESSIONS = user_sessions()
