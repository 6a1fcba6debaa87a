"""DuckDB SQL fragments shared by the other ``*_sql`` modules."""

from watchtide.schema import EVENT_FIELDS, TEXT_FIELDS

FIELDS = ", ".join(EVENT_FIELDS)
IS_INTERACTION = "action IN ('like', 'share', 'comment')"
ENGAGEMENT_COUNTS = """count(*) AS event_count,
    count(DISTINCT user_id) AS unique_users, count(DISTINCT content_id) AS unique_content"""

_TEXT_FIELD_EXPRS = ", ".join(
    f"coalesce(body ->> '{name}', '') AS {name}" for name in TEXT_FIELDS
)
_ISO_TIME_PATTERN = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?"
_ZONED_TIME = r"regexp_replace(body ->> 'timestamp', '([T ][0-9:.]+)$', '\1Z')"

DECODED_MESSAGES = f"""
SELECT *, CAST(timestamp AS DATE) AS event_date,
    CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed_json'
         WHEN json_type(body, '$.duration_seconds') <> 'NULL' AND duration_seconds IS NULL THEN 'malformed_json'
         WHEN timestamp IS NULL THEN 'bad_timestamp' END AS reject_reason
FROM (
    SELECT *, {_TEXT_FIELD_EXPRS},
        CASE WHEN regexp_full_match(body ->> 'timestamp', '{_ISO_TIME_PATTERN}')
             THEN date_trunc('second', try_cast({_ZONED_TIME} AS TIMESTAMPTZ) AT TIME ZONE 'UTC')
        END AS timestamp,
        CASE WHEN json_type(body, '$.duration_seconds') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(body ->> 'duration_seconds' AS INTEGER) END AS duration_seconds
    FROM (SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value END AS body FROM event_messages))"""

STREAMED_EVENTS = f"SELECT * FROM ({DECODED_MESSAGES}) WHERE reject_reason IS NULL"


def action_counts_sql(*actions: str) -> str:
    """Return SQL for one count per action, aliased to the action's plural."""
    return ", ".join(
        f"count(*) FILTER (action = '{action}') AS {action}s" for action in actions
    )


def rounded(expr: str) -> str:
    """Return SQL that rounds a double to two decimal places, half to even."""
    return f"round_even(({expr}) * 100, 0) / 100"


def percent(numerator: str, denominator: str) -> str:
    """Return SQL for a rounded percentage, which is null when the denominator is 0."""
    return rounded(f"CAST({numerator} AS DOUBLE) * 100 / nullif({denominator}, 0)")


def total(expr: str) -> str:
    """Return SQL for a BIGINT sum that defaults to 0 when there are no values."""
    return f"CAST(coalesce(sum({expr}), 0) AS BIGINT)"
