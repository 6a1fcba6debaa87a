"""DuckDB SQL reference queries for ``plans.audits``."""

from watchtide.plans.common_sql import (
    DECODED_MESSAGES,
    ENGAGEMENT_COUNTS,
    FIELDS,
    STREAMED_EVENTS,
)
from watchtide.plans.timeline import AS_OF, RETENTION_DAYS, trailing_window_start
from watchtide.schema import EVENT_FIELDS

EVENT_QUALITY_AUDIT = f"""
SELECT event_date, count(*) AS total_rows, count(*) - count(DISTINCT ({FIELDS})) AS repeated_rows,
    count(*) FILTER ('' IN (event_id, user_id, content_id, session_id)) AS blank_ids,
    count(*) FILTER (region = '') AS blank_region,
    count(*) FILTER (action NOT IN ('view', 'like', 'share', 'comment')) AS unknown_action,
    count(*) FILTER (platform NOT IN ('mobile', 'web', 'tablet')) AS unknown_platform,
    count(*) FILTER (action = 'view' AND duration_seconds IS NULL) AS missing_duration,
    count(*) FILTER (action <> 'view' AND duration_seconds IS NOT NULL) AS stray_duration,
    count(*) FILTER (duration_seconds < 5 OR duration_seconds > 300) AS odd_duration
FROM user_events GROUP BY event_date"""

_EVENT_JOIN_CONDITION = " AND ".join(
    f"e.{name} IS NOT DISTINCT FROM m.{name}" for name in EVENT_FIELDS
)

TOPIC_TABLE_RECONCILIATION = f"""
WITH judged AS (
    SELECT *, CASE WHEN reject_reason IS NOT NULL THEN 'rejected'
                   WHEN EXISTS (SELECT 1 FROM user_events e WHERE {_EVENT_JOIN_CONDITION}) THEN 'stored'
                   ELSE 'missing' END AS fate
    FROM ({DECODED_MESSAGES}) m)
SELECT topic_partition, date_trunc('hour', appended_at) AS append_hour, count(*) AS messages,
    count(*) FILTER (fate = 'rejected') AS rejected, count(*) FILTER (fate = 'stored') AS stored,
    count(*) FILTER (fate = 'missing') AS missing, min(log_offset) FILTER (fate = 'missing') AS first_missing_offset
FROM judged GROUP BY ALL"""

LATEST_COMMITS = """
SELECT group_id, topic_partition, next_offset AS committed_offset FROM offset_commits
QUALIFY row_number() OVER (
    PARTITION BY group_id, topic_partition ORDER BY committed_at DESC, next_offset DESC) = 1"""

CONSUMER_LAG = f"""
SELECT group_id, topic_partition, committed_offset, max(log_offset) + 1 AS end_offset,
    count(*) FILTER (coalesce(log_offset >= committed_offset, true)) AS messages_behind,
    min(appended_at) FILTER (coalesce(log_offset >= committed_offset, true)) AS oldest_waiting_at
FROM (SELECT *, unnest((SELECT list(DISTINCT group_id) FROM offset_commits)) AS group_id FROM event_messages)
LEFT JOIN ({LATEST_COMMITS}) USING (group_id, topic_partition)
GROUP BY ALL"""

HOURLY_OVERCOUNT_AUDIT = f"""
SELECT date_trunc('hour', timestamp) AS hour, action, region, {ENGAGEMENT_COUNTS},
    count(DISTINCT (topic_partition, date_trunc('minute', appended_at), user_id)) AS summed_users,
    count(DISTINCT (topic_partition, date_trunc('minute', appended_at), content_id)) AS summed_content
FROM ({STREAMED_EVENTS}) GROUP BY ALL"""

ARRIVAL_DELAY_PERCENTILES = f"""
WITH delays AS (
    SELECT CAST(appended_at AS DATE) AS append_date, platform,
        date_diff('second', timestamp, date_trunc('second', appended_at)) AS delay
    FROM ({STREAMED_EVENTS}))
SELECT append_date, platform, messages, early, ordered[(messages * 50 + 99) // 100] AS p50_secs,
    ordered[(messages * 95 + 99) // 100] AS p95_secs, ordered[(messages * 99 + 99) // 100] AS p99_secs,
    ordered[messages] AS max_secs
FROM (SELECT append_date, platform, count(*) AS messages, count(*) FILTER (delay < 0) AS early,
          list(delay ORDER BY delay) AS ordered
      FROM delays GROUP BY ALL)"""

WATERMARK_LOSS_BY_DELAY = f"""
WITH seen AS (
    SELECT timestamp, max(timestamp) OVER (
        PARTITION BY topic_partition ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM ({STREAMED_EVENTS}))
SELECT delay_secs, count(timestamp) AS messages,
    count(*) FILTER (timestamp < latest - to_seconds(delay_secs)) AS behind,
    count(*) FILTER (date_trunc('minute', timestamp) + INTERVAL 1 MINUTE <= latest - to_seconds(delay_secs))
        AS dropped
FROM (VALUES (0), (5), (60), (600), (3600), (86400)) delays (delay_secs) LEFT JOIN seen ON true
GROUP BY delay_secs"""

PEAK_CONCURRENT_VIEWS = """
WITH plays AS (SELECT * FROM user_events WHERE action = 'view' AND duration_seconds > 0),
loads AS (
    SELECT *, CAST(sum(change) OVER (PARTITION BY region ORDER BY timestamp) AS BIGINT) AS playing
    FROM (SELECT region, event_date, timestamp, 1 AS change FROM plays
          UNION ALL SELECT region, event_date, timestamp + to_seconds(duration_seconds), -1 FROM plays))
SELECT region, event_date, count(*) AS views, max(playing) AS peak_concurrent,
    first(timestamp ORDER BY playing DESC, timestamp) AS peak_at
FROM loads WHERE change = 1 GROUP BY ALL"""

_FIRST_DAY = trailing_window_start(RETENTION_DAYS)

THROUGHPUT_ANOMALIES = f"""
WITH calendar AS (
    SELECT region, unnest(range(TIMESTAMP '{_FIRST_DAY}' - INTERVAL 7 DAY,
                                TIMESTAMP '{AS_OF.date()}' + INTERVAL 1 DAY, INTERVAL 1 HOUR)) AS hour
    FROM (SELECT DISTINCT region FROM user_events)),
counts AS (
    SELECT region, hour, count(timestamp) AS events
    FROM calendar LEFT JOIN (SELECT *, date_trunc('hour', timestamp) AS hour FROM user_events) USING (region, hour)
    GROUP BY ALL),
judged AS (
    SELECT *, quantile_disc(events, 0.5) OVER (
        PARTITION BY region, hour(hour) ORDER BY hour ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline
    FROM counts)
SELECT *, CASE WHEN events > 3 * baseline THEN 'spike' WHEN baseline > 3 * events THEN 'drop' END AS kind
FROM judged WHERE hour >= DATE '{_FIRST_DAY}' AND kind IS NOT NULL AND abs(events - baseline) >= 10"""
