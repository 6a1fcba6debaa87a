"""DuckDB SQL equivalents of the final tables of ``plans.streams``, computed from all messages in one batch."""

from watchtide.plans import audits_sql, reports_sql, rollups_sql, users_sql
from watchtide.plans.common_sql import (
    DECODED_MESSAGES,
    ENGAGEMENT_COUNTS,
    FIELDS,
    IS_INTERACTION,
    STREAMED_EVENTS,
    action_counts_sql,
    percent,
    total,
)
from watchtide.plans.timeline import HANDOVER_AT, INGEST_GROUP

# Shadow user_events so that queries written for the stored events run on the streamed events.
_STREAMED_EVENTS_CTE = f"WITH user_events AS MATERIALIZED ({STREAMED_EVENTS})"
_IS_AFTER_HANDOVER = f"appended_at >= TIMESTAMP '{HANDOVER_AT}'"

PUBLISH_INGEST_REPORT = """
SELECT coalesce(action, '') AS action, count(*) AS events FROM outbound_events
WHERE timestamp IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1"""

STREAM_INGEST = f"SELECT {FIELDS}, event_date FROM ({STREAMED_EVENTS})"

STREAM_RESTART = f"""
SELECT topic_partition, log_offset, event_id, user_id, action, timestamp FROM ({STREAMED_EVENTS})"""

STREAM_DEDUP_EVENTS = f"SELECT DISTINCT {FIELDS} FROM ({STREAMED_EVENTS})"

STREAM_RESUME_FROM_COMMITS = f"""
SELECT topic_partition, committed_offset, count(*) FILTER (NOT due) AS skipped, count(*) FILTER (due) AS consumed,
    count(*) FILTER (due AND reject_reason IS NULL) AS stored, max(log_offset) FILTER (due) AS last_offset
FROM (SELECT *, if(committed_offset IS NULL, {_IS_AFTER_HANDOVER}, log_offset >= committed_offset) AS due
      FROM ({DECODED_MESSAGES})
      LEFT JOIN (SELECT * FROM ({audits_sql.LATEST_COMMITS}) WHERE group_id = '{INGEST_GROUP}')
          USING (topic_partition))
GROUP BY ALL"""

STREAM_ENGAGEMENT_KPIS = f"""{_STREAMED_EVENTS_CTE}
SELECT * FROM ({rollups_sql.ENGAGEMENT_KPIS})
WHERE window_end <= (SELECT max(timestamp) - INTERVAL 5 SECOND FROM user_events)"""

STREAM_INGEST_WITH_KPIS = f"""{_STREAMED_EVENTS_CTE}
SELECT *, event_count AS raw_events FROM ({rollups_sql.COMBINED_ROLLUPS})
WHERE grain = 'hour' OR window_start + INTERVAL 65 SECOND <= (SELECT max(timestamp) FROM user_events)"""

STREAM_GROUP_HANDOVER = f"""
WITH ends AS (
    SELECT topic_partition, [
        coalesce(max(log_offset + 1) FILTER (appended_at < TIMESTAMP '2024-01-31'), min(log_offset)),
        coalesce(max(log_offset + 1) FILTER (NOT {_IS_AFTER_HANDOVER}), min(log_offset)),
        max(log_offset + 1)] AS offsets
    FROM event_messages GROUP BY topic_partition)
SELECT instance, topic_partition, offsets[instance] AS start_offset, offsets[instance + 1] AS committed_offset,
    count(*) FILTER (is_own) AS consumed, count(*) FILTER (is_own AND reject_reason IS NULL) AS stored
FROM (SELECT *, log_offset >= offsets[instance] AND log_offset < offsets[instance + 1] AS is_own
      FROM ({DECODED_MESSAGES}) JOIN ends USING (topic_partition), (VALUES (1), (2)) instances(instance))
GROUP BY ALL"""

STREAM_LATE_EVENTS = f"""{_STREAMED_EVENTS_CTE}
SELECT window_start, action, region, count(*) AS raw_events, count(*) FILTER (dropped IS NOT TRUE) AS counted_events,
    count(*) FILTER (dropped) AS dropped_events
FROM (SELECT *, date_trunc('minute', timestamp) AS window_start, window_start + INTERVAL 65 SECOND AS closed_by,
          {_IS_AFTER_HANDOVER} AND closed_by <= (SELECT max(timestamp) FROM user_events WHERE NOT {_IS_AFTER_HANDOVER})
              AS dropped
      FROM user_events)
WHERE closed_by <= (SELECT max(timestamp) FROM user_events) GROUP BY ALL"""

STREAM_HOURLY_ENGAGEMENT = f"{_STREAMED_EVENTS_CTE} {rollups_sql.HOURLY_ENGAGEMENT}"

STREAM_HOURLY_INCREMENTS = f"""
WITH hourly_increments AS (
    SELECT date_trunc('hour', timestamp) AS hour, action, region, {_IS_AFTER_HANDOVER} AS delivery, {ENGAGEMENT_COUNTS}
    FROM ({STREAMED_EVENTS}) GROUP BY ALL)
{rollups_sql.HOURLY_ENGAGEMENT_MERGED}"""

_LATEST_ARRIVAL = "(SELECT date_trunc('second', max(appended_at)) FROM event_messages)"

STREAM_LIVE_DASHBOARD = f"""{_STREAMED_EVENTS_CTE}
{reports_sql.DASHBOARD_REFRESH.replace(reports_sql.NOW, _LATEST_ARRIVAL)}"""

STREAM_TRENDING_CONTENT = f"""
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
    CAST(row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, content_id) AS INTEGER) AS position,
    content_id, count(*) AS views
FROM (SELECT content_id,
          time_bucket(INTERVAL 15 MINUTE, timestamp) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM ({STREAMED_EVENTS}) WHERE action = 'view' AND content_id <> '')
GROUP BY window_start, content_id QUALIFY position <= 10"""

STREAM_USER_SESSIONS = f"""{_STREAMED_EVENTS_CTE}
SELECT user_id, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS events,
    {action_counts_sql("view")}, count(*) FILTER ({IS_INTERACTION}) AS interactions
FROM ({users_sql.SESSION_NUMBERS}) GROUP BY user_id, session_number"""

STREAM_VIEW_INTERACTION_PAIRS = f"""{_STREAMED_EVENTS_CTE}
SELECT user_id, content_id, v.event_id AS view_event_id, v.timestamp AS view_time,
    i.event_id AS interaction_event_id, i.action, date_diff('second', v.timestamp, i.timestamp) AS delay_secs
FROM user_events v JOIN user_events i USING (user_id, content_id)
WHERE user_id <> '' AND content_id <> '' AND v.action = 'view' AND i.{IS_INTERACTION}
    AND delay_secs BETWEEN 0 AND 300"""

STREAM_CONTENT_COUNTERS = f"""
SELECT content_id, {action_counts_sql("view", "like", "share", "comment")}, {percent("likes", "views")} AS like_rate_pct
FROM (SELECT content_id, action FROM user_events UNION ALL SELECT content_id, action FROM ({STREAMED_EVENTS}))
GROUP BY content_id"""

STREAM_USER_LAST_SEEN = f"""
SELECT user_id, count(*) OVER u AS events, min(timestamp) OVER u AS first_seen, timestamp AS last_seen,
    action AS last_action, content_id AS last_content_id, platform AS last_platform
FROM ({STREAMED_EVENTS}) WHERE user_id <> '' WINDOW u AS (PARTITION BY user_id)
QUALIFY row_number() OVER (u ORDER BY timestamp DESC, topic_partition DESC, log_offset DESC) = 1"""

STREAM_INGEST_HEALTH = f"""
SELECT topic_partition, date_trunc('hour', appended_at) AS append_hour, count(*) AS messages,
    {total("strlen(msg_value)")} AS value_bytes, count(reject_reason) AS rejected,
    count(reject_reason) / count(*) AS reject_rate,
    count(*) FILTER (reject_reason IS NULL AND coalesce(msg_key, '') <> user_id) AS wrong_keys
FROM ({DECODED_MESSAGES}) GROUP BY ALL"""
