"""Fixed schemas for events, messages and rollups, as ordered mappings from column name to SQL type."""

from collections.abc import Mapping

Columns = Mapping[str, str]

# Expected event field values. Other values are valid and are stored unchanged.
VIEW, LIKE, SHARE, COMMENT = ACTIONS = ("view", "like", "share", "comment")
INTERACTION_ACTIONS = (LIKE, SHARE, COMMENT)
PLATFORMS = ("mobile", "web", "tablet")
SHORTEST_VIEW_SECS, LONGEST_VIEW_SECS = 5, 300

# Event fields, in serialization and storage order.
TEXT_FIELDS = (
    "event_id",
    "user_id",
    "content_id",
    "action",
    "platform",
    "region",
    "session_id",
)
EVENT_FIELDS = dict.fromkeys(TEXT_FIELDS, "string") | {
    "timestamp": "timestamp_ntz",
    "duration_seconds": "int",
}
EVENTS = EVENT_FIELDS | {"event_date": "date"}

MESSAGE_POSITION = {"topic_partition": "bigint", "log_offset": "bigint"}
MESSAGES = MESSAGE_POSITION | {
    "appended_at": "timestamp_ntz",
    "msg_key": "string",
    "msg_value": "string",
}
REJECTED_MESSAGES = MESSAGES | {"reject_reason": "string"}
OFFSET_COMMITS = {
    "group_id": "string",
    "topic_partition": "bigint",
    "next_offset": "bigint",
    "committed_at": "timestamp_ntz",
}

ENGAGEMENT_COUNTS = dict.fromkeys(
    ("event_count", "unique_users", "unique_content"), "bigint"
)
HOURLY_KEY = {"hour": "timestamp_ntz", "action": "string", "region": "string"}
HOURLY_ENGAGEMENT = HOURLY_KEY | ENGAGEMENT_COUNTS
HOURLY_MEMBERS = HOURLY_KEY | {"is_user": "boolean", "member": "string"}
EVENT_DIGESTS = {"hour": "timestamp_ntz", "digest": "binary"}
KPI_KEY = {
    "window_start": "timestamp_ntz",
    "window_end": "timestamp_ntz",
    "action": "string",
    "region": "string",
}
ENGAGEMENT_KPIS = KPI_KEY | ENGAGEMENT_COUNTS


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL string for readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
