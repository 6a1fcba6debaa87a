"""DuckDB SQL equivalents of ``plans.storage``."""

from watchtide.plans.common_sql import DECODED_MESSAGES, FIELDS, STREAMED_EVENTS, total
from watchtide.plans.timeline import RETENTION_DAYS, trailing_window_start

_FIRST_DAY = trailing_window_start(RETENTION_DAYS)

PARSE_EVENTS = (
    f"SELECT topic_partition, log_offset, {FIELDS}, event_date FROM ({STREAMED_EVENTS})"
)

REJECTED_EVENTS = f"""
SELECT topic_partition, log_offset, msg_value, reject_reason
FROM ({DECODED_MESSAGES}) WHERE reject_reason IS NOT NULL"""

CREATE_ANALYTICS_STORE = """
SELECT 'user_events' AS table_name,
    'event_id,user_id,content_id,action,platform,region,session_id,timestamp,duration_seconds,event_date'
        AS column_names,
    count(*) AS row_count, count(*) AS events_covered
FROM user_events
UNION ALL
SELECT 'engagement_kpis', 'window_start,window_end,action,region,event_count,unique_users,unique_content', 0, 0
UNION ALL
SELECT 'hourly_engagement', 'hour,action,region,event_count,unique_users,unique_content',
    count(DISTINCT (date_trunc('hour', timestamp), action, region)), count(*)
FROM user_events"""

EVENTS_TABLE_ROUNDTRIP = f"SELECT {FIELDS}, event_date FROM user_events"

APPEND_EVENTS = f"""
SELECT event_date, count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
    count(*) AS rows_after, count(DISTINCT user_id) AS unique_users
FROM (SELECT event_date, user_id, false AS added FROM user_events
      UNION ALL SELECT event_date, user_id, true FROM ({STREAMED_EVENTS}))
GROUP BY event_date"""

MERGE_NEW_EVENTS = f"""
WITH lacking AS (SELECT {FIELDS} FROM ({STREAMED_EVENTS}) EXCEPT SELECT {FIELDS} FROM user_events)
SELECT event_date, count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_inserted,
    count(*) AS rows_after
FROM (SELECT event_date, false AS added FROM user_events
      UNION ALL SELECT CAST(timestamp AS DATE), true FROM lacking)
GROUP BY event_date"""

DEDUP_EVENTS = f"""
SELECT *, event_id <> '' AND count(*) OVER (PARTITION BY event_id) > 1 AS id_shared
FROM (SELECT {FIELDS}, event_date, count(*) AS copies FROM user_events GROUP BY ALL)"""

EXPIRE_OLD_DAYS = f"""
WITH increments AS (
    SELECT hour, event_count FROM hourly_increments
    UNION ALL
    SELECT date_trunc('hour', timestamp), count(*) FROM user_events
    WHERE event_date < DATE '{_FIRST_DAY}' GROUP BY 1, action, region)
SELECT event_date, count(*) - count(event_count) AS raw_rows, count(event_count) AS rollup_rows,
    {total("event_count")} AS rollup_events
FROM (SELECT CAST(hour AS DATE) AS event_date, event_count FROM increments
      UNION ALL SELECT event_date, NULL FROM user_events WHERE event_date >= DATE '{_FIRST_DAY}')
GROUP BY event_date"""
