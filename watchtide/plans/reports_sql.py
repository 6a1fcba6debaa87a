"""DuckDB SQL equivalents of ``plans.reports``."""

from watchtide.plans.common_sql import (
    IS_INTERACTION,
    action_counts_sql,
    percent,
    rounded,
)
from watchtide.plans.timeline import AS_OF

NOW = f"TIMESTAMP '{AS_OF}'"
_TODAY = f"event_date = CAST({NOW} AS DATE)"

ACTION_MIX = f"""
SELECT action, count(*) AS total_events, {percent("count(*)", "sum(count(*)) OVER ()")} AS percentage
FROM user_events WHERE timestamp >= {NOW} - INTERVAL 24 HOUR
GROUP BY action ORDER BY total_events DESC, action"""

_CONTENT_TODAY = f"""
SELECT content_id, {action_counts_sql("view", "like", "share", "comment")}, {percent("likes", "views")} AS like_rate_pct
FROM user_events WHERE {_TODAY} GROUP BY content_id"""

TOP_CONTENT = f"{_CONTENT_TODAY} ORDER BY views DESC, content_id LIMIT 10"

TOP_CONTENT_BY_LIKE_RATE = f"""
SELECT content_id, views, likes, like_rate_pct FROM ({_CONTENT_TODAY})
ORDER BY like_rate_pct DESC NULLS LAST, content_id LIMIT 10"""

HOURLY_ACTIVE_USERS = f"""
SELECT date_trunc('hour', timestamp) AS hour, count(DISTINCT user_id) AS unique_users, count(*) AS total_events,
    {rounded("total_events / unique_users")} AS events_per_user
FROM user_events WHERE timestamp >= {NOW} - INTERVAL 12 HOUR GROUP BY 1 ORDER BY 1 DESC"""

HOURLY_UNIQUE_USERS = (
    f"SELECT hour, unique_users FROM ({HOURLY_ACTIVE_USERS}) ORDER BY hour DESC"
)

REGION_ENGAGEMENT = f"""
SELECT region, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
    {action_counts_sql("view", "like", "share")},
    {percent(f"count(*) FILTER ({IS_INTERACTION})", "views")} AS engagement_rate_pct
FROM user_events WHERE {_TODAY} GROUP BY region ORDER BY engagement_rate_pct DESC NULLS LAST, region"""

MINUTE_THROUGHPUT = f"""
SELECT date_trunc('minute', timestamp) AS minute, count(*) AS events_per_minute,
    count(DISTINCT user_id) AS active_users
FROM user_events WHERE timestamp >= {NOW} - INTERVAL 1 HOUR GROUP BY 1 ORDER BY 1 DESC LIMIT 60"""

PLATFORM_BREAKDOWN = f"""
SELECT platform, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
    {percent("count(*)", "sum(count(*)) OVER ()")} AS share_pct
FROM user_events WHERE {_TODAY} GROUP BY platform ORDER BY total_events DESC, platform"""

USER_ENGAGEMENT_DEPTH = f"""
SELECT user_id, count(*) AS total_actions, count(DISTINCT content_id) AS unique_content_viewed,
    {action_counts_sql("view", "like")}, round_even(avg(duration_seconds), 0) AS avg_view_duration_secs
FROM user_events WHERE {_TODAY} AND action = 'view' AND duration_seconds IS NOT NULL
GROUP BY user_id HAVING count(*) > 3 ORDER BY total_actions DESC, user_id LIMIT 20"""

# Panel name -> (report query, label column, descending sort column, measure column).
_PANELS = {
    "action_mix": (ACTION_MIX, "action", "total_events", "percentage"),
    "top_content": (TOP_CONTENT, "content_id", "views", "like_rate_pct"),
    "hourly_active_users": (HOURLY_ACTIVE_USERS, "hour", "hour", "events_per_user"),
    "region_engagement": (
        REGION_ENGAGEMENT,
        "region",
        "engagement_rate_pct",
        "engagement_rate_pct",
    ),
    "minute_throughput": (MINUTE_THROUGHPUT, "minute", "minute", "events_per_minute"),
    "platform_breakdown": (PLATFORM_BREAKDOWN, "platform", "total_events", "share_pct"),
    "user_engagement_depth": (
        USER_ENGAGEMENT_DEPTH,
        "user_id",
        "total_actions",
        "avg_view_duration_secs",
    ),
}

DASHBOARD_REFRESH = " UNION ALL ".join(
    f"""SELECT '{name}' AS report,
        CAST(row_number() OVER (ORDER BY {sort_col} DESC NULLS LAST, {label_col}) AS INTEGER) AS position,
        CAST({label_col} AS VARCHAR) AS label, CAST({measure_col} AS DOUBLE) AS measure
    FROM ({report_sql})"""
    for name, (report_sql, label_col, sort_col, measure_col) in _PANELS.items()
)

ACTION_COUNTS = (
    "SELECT action, count(*) AS events FROM user_events GROUP BY 1 ORDER BY 2 DESC, 1"
)
