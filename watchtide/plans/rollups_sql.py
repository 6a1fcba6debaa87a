"""DuckDB SQL equivalents of ``plans.rollups``."""

from watchtide.plans.common_sql import (
    ENGAGEMENT_COUNTS,
    FIELDS,
    IS_INTERACTION,
    STREAMED_EVENTS,
    percent,
    total,
)
from watchtide.plans.users_sql import BURST_USERS

HOURLY_ENGAGEMENT = f"""
SELECT date_trunc('hour', timestamp) AS hour, action, region, {ENGAGEMENT_COUNTS} FROM user_events GROUP BY ALL"""

ENGAGEMENT_KPIS = f"""
SELECT date_trunc('minute', timestamp) AS window_start,
    date_trunc('minute', timestamp) + INTERVAL 1 MINUTE AS window_end, action, region, {ENGAGEMENT_COUNTS}
FROM user_events GROUP BY ALL"""

HOURLY_ENGAGEMENT_MERGED = f"""
SELECT hour, action, region, {total("event_count")} AS event_count, {total("unique_users")} AS unique_users,
    {total("unique_content")} AS unique_content, count(*) AS merged_rows
FROM hourly_increments GROUP BY ALL"""

HOURLY_ENGAGEMENT_UPSERT = f"""
SELECT date_trunc('hour', timestamp) AS hour, action, region, {ENGAGEMENT_COUNTS},
    CASE WHEN bool_and(added) THEN 'inserted' WHEN bool_or(added) THEN 'updated' ELSE 'unchanged' END AS change
FROM (SELECT {FIELDS}, false AS added FROM user_events UNION ALL SELECT {FIELDS}, true FROM ({STREAMED_EVENTS}))
GROUP BY ALL"""

COMBINED_ROLLUPS = f"""
SELECT grain, date_trunc(grain, timestamp) AS window_start, action, region, {ENGAGEMENT_COUNTS}
FROM user_events, (VALUES ('hour'), ('minute')) grains(grain) GROUP BY ALL"""

REBUILD_ROLLUPS = f"""
WITH old AS ({COMBINED_ROLLUPS}),
raw AS (
    SELECT {FIELDS} FROM user_events WHERE event_date >= DATE '2024-01-01'
    UNION ALL SELECT {FIELDS} FROM ({STREAMED_EVENTS})),
new AS ({COMBINED_ROLLUPS.replace("user_events", "raw")}),
rebuilds(from_day, first_day) AS (VALUES (DATE '2024-01-31', DATE '2024-01-31'), (DATE '1970-01-01', DATE '2024-01-01'))
SELECT from_day, old.*, false AS rebuilt FROM rebuilds JOIN old ON window_start < first_day
UNION ALL SELECT from_day, new.*, true FROM rebuilds JOIN new ON window_start >= first_day"""

PURGE_ACCOUNTS = f"""
SELECT date_trunc('hour', timestamp) AS hour, action, region, count(*) FILTER (NOT kept) AS purged_events,
    count(*) FILTER (kept) AS kept_events, count(DISTINCT user_id) FILTER (kept) AS unique_users,
    count(DISTINCT content_id) FILTER (kept) AS unique_content,
    count(DISTINCT date_trunc('minute', timestamp)) FILTER (kept) AS kpi_windows
FROM (SELECT *, user_id NOT IN (SELECT user_id FROM ({BURST_USERS})) AS kept FROM user_events) GROUP BY ALL"""

DAILY_ENGAGEMENT_HISTORY = f"""
SELECT event_date, region, {total("n")} AS total_events, {total("if(action = 'view', n, 0)")} AS views,
    {total(f"if({IS_INTERACTION}, n, 0)")} AS interactions, {percent("interactions", "views")} AS engagement_rate_pct
FROM (SELECT CAST(hour AS DATE) AS event_date, region, action, event_count AS n FROM hourly_increments
      UNION ALL SELECT event_date, region, action, 1 FROM user_events)
GROUP BY event_date, region"""

ENGAGEMENT_CUBE = f"""
SELECT CAST(grouping(event_date, region, platform, action) AS INTEGER) AS level,
    event_date, region, platform, action, {ENGAGEMENT_COUNTS}
FROM user_events GROUP BY CUBE (event_date, region, platform, action) HAVING count(*) > 0"""
