"""Join streamed views to the interactions that follow them, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from watchtide.functions.measures import is_interaction, is_view, known
from watchtide.operators.behaviour import USER_VIDEO_KEYS, view_interaction_pairs
from watchtide.operators.codec import parse_events
from watchtide.operators.matching import get_epoch_hours, prefilter_with_bloom
from watchtide.session import cached
from watchtide.sources.store import HourIndexedTable, Store
from watchtide.sources.table import Layout, ParquetTable, partition_by_day
from watchtide.streaming.batches import Run, for_each_batch

_JOIN_KEY_COLUMNS = dict.fromkeys(USER_VIDEO_KEYS, "string")
_HISTORY_COLUMNS = {
    **_JOIN_KEY_COLUMNS,
    "event_id": "string",
    "action": "string",
    "timestamp": "timestamp_ntz",
}
_PAIR_LAYOUT = Layout(
    {
        **_JOIN_KEY_COLUMNS,
        "view_event_id": "string",
        "view_time": "timestamp_ntz",
        "interaction_event_id": "string",
        "action": "string",
        "delay_secs": "bigint",
    },
    USER_VIDEO_KEYS,
    partition_by_day("view_time"),
)


def pair_table(store: Store) -> ParquetTable:
    """Return the table with one row per matched view-interaction pair."""
    return store.table("view_interaction_pairs", _PAIR_LAYOUT)


def pairing_history(store: Store) -> HourIndexedTable:
    """Return the table of past views and interactions that later batches are joined against."""
    return HourIndexedTable(
        store.spark, store.folder.path("pairing_history"), _HISTORY_COLUMNS
    )


def start_pairs(
    messages: DataFrame, store: Store, run: Run, within_secs: int = 300
) -> StreamingQuery:
    """Append each pair exactly once, in the batch where the second of its two messages arrives.

    A stream-stream join would either drop late matches or require unbounded state. Instead, events are
    written to a history table, and each batch is joined against the surrounding hours of that table.
    """
    history = pairing_history(store)
    pairs = pair_table(store)

    def process_batch(events: DataFrame, change_id: str) -> None:
        if history.has_applied(change_id):
            return
        with cached(events):
            if hours := get_epoch_hours(events, margin_secs=within_secs):
                historical_events = prefilter_with_bloom(
                    history.read_hours(hours), events, USER_VIDEO_KEYS
                )
                # Write pairs first so that a replayed batch never finds its own events in the history.
                pairs.append(
                    view_interaction_pairs(events, historical_events, within_secs),
                    change_id,
                )
                history.append(events, change_id)

    candidate_events = parse_events(messages).filter(
        known(*USER_VIDEO_KEYS) & (is_view() | is_interaction())
    )
    return for_each_batch(
        candidate_events.select(*_HISTORY_COLUMNS), run, process_batch
    )
