"""DuckDB SQL equivalents of the queries in ``plans.users``."""

from watchtide.plans.common_sql import IS_INTERACTION, action_counts_sql, total

_WATCH_SECONDS = total(
    "if(action = 'view' AND duration_seconds > 0, duration_seconds, 0)"
)
_USER_DAYS = "SELECT DISTINCT user_id, event_date FROM user_events WHERE user_id <> ''"

SESSION_ENGAGEMENT_DEPTH = f"""
SELECT event_date, count(*) AS sessions, count(*) FILTER (engaged) AS engaged_sessions,
    count(*) FILTER (actions = 1) AS single_event_sessions, avg(actions) AS avg_actions,
    avg(videos) AS avg_content_viewed, avg(span) AS avg_span_secs
FROM (SELECT event_date, count(*) AS actions, bool_or({IS_INTERACTION}) AS engaged,
          count(DISTINCT content_id) FILTER (action = 'view' AND content_id <> '') AS videos,
          date_diff('second', min(timestamp), max(timestamp)) AS span
      FROM user_events WHERE user_id <> '' AND session_id <> '' GROUP BY event_date, user_id, session_id)
GROUP BY event_date"""

SESSION_NUMBERS = """
SELECT *, 1 + count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY timestamp) AS session_number
FROM (SELECT *,
          date_diff('second', lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp), timestamp) AS pause
      FROM user_events WHERE user_id <> '')"""

INACTIVITY_SESSIONS = f"""
SELECT user_id, session_number, min(timestamp) AS session_start, max(timestamp) AS session_end,
    count(*) AS events, {action_counts_sql("view")}, count(DISTINCT nullif(content_id, '')) AS unique_content,
    {_WATCH_SECONDS} AS watch_seconds
FROM ({SESSION_NUMBERS}) GROUP BY ALL"""

ROLLING_ACTIVE_USERS = f"""
SELECT d.event_date, count(DISTINCT user_id) FILTER (u.event_date = d.event_date) AS daily_users,
    count(DISTINCT user_id) FILTER (u.event_date >= d.event_date - 6) AS weekly_users,
    count(DISTINCT user_id) AS monthly_users, daily_users / monthly_users AS stickiness
FROM (SELECT DISTINCT event_date FROM ({_USER_DAYS})) d
JOIN ({_USER_DAYS}) u ON u.event_date BETWEEN d.event_date - 29 AND d.event_date
GROUP BY d.event_date"""

RETENTION_COHORTS = f"""
WITH weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS week FROM ({_USER_DAYS})),
cohorts AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_users
    FROM weeks GROUP BY user_id)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since, cohort_users,
    count(*) AS active_users, count(*) / cohort_users AS retention
FROM weeks JOIN cohorts USING (user_id) GROUP BY 1, 2, 3"""

USER_GROWTH_ACCOUNTING = f"""
WITH days AS ({_USER_DAYS}),
marked AS (
    SELECT event_date,
        EXISTS (SELECT 1 FROM days o WHERE o.user_id = d.user_id AND o.event_date < d.event_date) AS earlier,
        EXISTS (SELECT 1 FROM days o WHERE o.user_id = d.user_id AND o.event_date = d.event_date - 1) AS yesterday,
        EXISTS (SELECT 1 FROM days o WHERE o.user_id = d.user_id AND o.event_date = d.event_date + 1) AS tomorrow
    FROM days d)
SELECT event_date, count(*) AS active_users, count(*) FILTER (NOT earlier) AS new_users,
    count(*) FILTER (yesterday) AS retained_users, count(*) FILTER (earlier AND NOT yesterday) AS returned_users,
    (SELECT count(*) FROM marked o WHERE o.event_date = m.event_date - 1 AND NOT o.tomorrow) AS lapsed_users
FROM marked m GROUP BY event_date"""


def _most_frequent_value_sql(column: str) -> str:
    return f"""(SELECT {column} FROM user_events o WHERE o.user_id = e.user_id AND {column} <> ''
                GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"""


USER_ENGAGEMENT_PROFILES = f"""
WITH runs AS (
    SELECT user_id, count(*) AS length
    FROM (SELECT user_id,
              event_date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY event_date) AS INTEGER) AS run
          FROM ({_USER_DAYS}))
    GROUP BY user_id, run)
SELECT user_id, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
    count(DISTINCT event_date) AS active_days,
    (SELECT max(length) FROM runs WHERE runs.user_id = e.user_id) AS longest_streak,
    {action_counts_sql("view", "like", "share", "comment")}, {_WATCH_SECONDS} AS watch_seconds,
    {_most_frequent_value_sql("platform")} AS top_platform, {_most_frequent_value_sql("region")} AS top_region
FROM user_events e WHERE user_id <> '' GROUP BY user_id"""


def _next_funnel_step_sql(previous_step: str, action: str) -> str:
    return f"""SELECT user_id, content_id, min(timestamp) AS reached
        FROM {previous_step} s JOIN user_events USING (user_id, content_id)
        WHERE action = '{action}' AND timestamp >= s.reached GROUP BY ALL"""


ENGAGEMENT_FUNNEL = f"""
WITH viewed AS (
    SELECT user_id, content_id, min(timestamp) AS reached FROM user_events
    WHERE action = 'view' AND user_id <> '' AND content_id <> '' GROUP BY ALL),
liked AS ({_next_funnel_step_sql("viewed", "like")}),
shared AS ({_next_funnel_step_sql("liked", "share")}),
commented AS ({_next_funnel_step_sql("shared", "comment")})
SELECT content_id, count(*) AS viewers, count(liked.reached) AS likers, count(shared.reached) AS sharers,
    count(commented.reached) AS commenters
FROM viewed LEFT JOIN liked USING (user_id, content_id) LEFT JOIN shared USING (user_id, content_id)
LEFT JOIN commented USING (user_id, content_id)
GROUP BY content_id"""

ACTION_TRANSITIONS = """
SELECT from_action, to_action, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_action) AS probability, avg(gap) AS avg_gap_secs
FROM (SELECT lag(action) OVER w AS from_action, action AS to_action,
          date_diff('second', lag(timestamp) OVER w, timestamp) AS gap
      FROM user_events WHERE user_id <> '' WINDOW w AS (PARTITION BY user_id ORDER BY timestamp, event_id, action))
WHERE gap <= 1800 GROUP BY from_action, to_action"""

BURST_USERS = """
WITH bursts AS (
    SELECT *, count(*) OVER (
        PARTITION BY user_id ORDER BY timestamp RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING) AS burst
    FROM (SELECT DISTINCT * FROM user_events WHERE user_id <> ''))
SELECT user_id, event_date, max(burst) AS peak_events, first(timestamp ORDER BY burst DESC, timestamp) AS peak_start,
    count(*) AS day_events
FROM bursts GROUP BY ALL HAVING max(burst) >= 20"""

INTERACTION_ATTRIBUTION = f"""
WITH views AS (
    SELECT user_id, content_id, timestamp, max(event_id) AS event_id FROM user_events
    WHERE action = 'view' AND user_id <> '' AND content_id <> '' GROUP BY ALL)
SELECT event_id, user_id, content_id, action, timestamp,
    if(gap <= 1800, view_id, NULL) AS view_event_id, if(gap <= 1800, gap, NULL) AS delay_secs
FROM (SELECT i.*, v.event_id AS view_id, date_diff('second', v.timestamp, i.timestamp) AS gap
      FROM (SELECT * FROM user_events WHERE {IS_INTERACTION}) i ASOF LEFT JOIN views v
          ON i.user_id = v.user_id AND i.content_id = v.content_id AND i.timestamp >= v.timestamp)"""
