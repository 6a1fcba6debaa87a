"""DuckDB SQL equivalents of the queries in ``plans.videos``."""

from watchtide.plans.common_sql import action_counts_sql, total

_VIEWS = "SELECT * FROM user_events WHERE action = 'view' AND content_id <> ''"
_SESSION_VIEWS = f"""
SELECT *, dense_rank() OVER (ORDER BY event_date, user_id, session_id) AS visit
FROM ({_VIEWS}) WHERE user_id <> '' AND session_id <> ''"""
_SESSION_VIDEOS = f"SELECT DISTINCT visit AS owner, content_id FROM ({_SESSION_VIEWS})"

# Co-occurrence counts for each video pair, in both directions. Expects `held`: distinct (owner, content_id) rows.
_OVERLAPS = """
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY content_id) AS size FROM held)
SELECT x.content_id AS a, y.content_id AS b, x.size AS size_a, y.size AS size_b, count(*) AS shared,
    x.size + y.size - count(*) AS either
FROM sized x JOIN sized y ON x.owner = y.owner AND x.content_id <> y.content_id GROUP BY 1, 2, 3, 4"""

DAILY_TOP_CONTENT_BY_REGION = f"""
SELECT event_date, region,
    CAST(row_number() OVER (PARTITION BY event_date, region ORDER BY views DESC, content_id) AS INTEGER) AS position,
    content_id, views, likes, unique_viewers, views / sum(views) OVER (PARTITION BY event_date, region) AS view_share
FROM (SELECT event_date, region, content_id, {action_counts_sql("view", "like")},
          count(DISTINCT user_id) FILTER (action = 'view' AND user_id <> '') AS unique_viewers
      FROM user_events WHERE content_id <> '' GROUP BY ALL)
WHERE views > 0 QUALIFY position <= 10"""

TRENDING_CONTENT = f"""
WITH daily AS (SELECT event_date, content_id, count(*) AS views FROM ({_VIEWS}) GROUP BY ALL),
gains AS (
    SELECT d.*, coalesce(p.views, 0) AS previous_views, d.views - previous_views AS gain
    FROM daily d LEFT JOIN daily p ON p.content_id = d.content_id AND p.event_date = d.event_date - 1)
SELECT event_date,
    CAST(row_number() OVER (PARTITION BY event_date ORDER BY gain DESC, content_id) AS INTEGER) AS position,
    content_id, views, previous_views, gain, gain / nullif(previous_views, 0) AS growth
FROM gains WHERE gain > 0 QUALIFY position <= 10"""

CONFIDENT_LIKE_RATE_RANKING = """
SELECT content_id, count(*) AS viewers, count(*) FILTER (liked) AS likers, likers / viewers AS like_rate,
    (likers + 1.96 * 1.96 / 2 - 1.96 * sqrt(likers * (1 - like_rate) + 1.96 * 1.96 / 4)) / (viewers + 1.96 * 1.96)
        AS lower_bound
FROM (SELECT content_id, bool_or(action = 'like') AS liked FROM user_events
      WHERE user_id <> '' AND content_id <> '' GROUP BY content_id, user_id HAVING bool_or(action = 'view'))
GROUP BY content_id HAVING likers > 0 ORDER BY lower_bound DESC, content_id LIMIT 100"""

CONTENT_WATCH_TIME = f"""
SELECT content_id, count(*) AS timed_views, {total("duration_seconds")} AS watch_seconds,
    avg(duration_seconds) AS avg_secs,
    list(duration_seconds ORDER BY duration_seconds)[(count(*) * 50 + 99) // 100] AS p50_secs,
    list(duration_seconds ORDER BY duration_seconds)[(count(*) * 90 + 99) // 100] AS p90_secs,
    count(*) FILTER (duration_seconds >= 30) / count(*) AS held_30s
FROM ({_VIEWS}) WHERE duration_seconds >= 0 GROUP BY content_id"""

CONTENT_LIFECYCLE = f"""
SELECT content_id, count(*) AS views, min(event_date) AS first_date, max(event_date) AS last_date,
    first(event_date ORDER BY day_views DESC, event_date) AS peak_date, max(day_views) AS peak_views,
    list(event_date ORDER BY event_date)[(count(*) * 50 + 99) // 100] AS half_date,
    list(event_date ORDER BY event_date)[(count(*) * 90 + 99) // 100] AS ninety_date
FROM (SELECT *, count(*) OVER (PARTITION BY content_id, event_date) AS day_views FROM ({_VIEWS}))
GROUP BY content_id"""

CO_VIEWED_CONTENT = f"""
WITH held AS ({_SESSION_VIDEOS})
SELECT a AS content_id,
    CAST(row_number() OVER (PARTITION BY a ORDER BY shared / either DESC, shared DESC, b) AS INTEGER) AS position,
    b AS related_id, shared AS shared_sessions, shared / either AS similarity
FROM ({_OVERLAPS}) WHERE shared >= 2 QUALIFY position <= 5"""

CONTENT_CLUSTERS = f"""
WITH RECURSIVE held AS ({_SESSION_VIDEOS}),
links AS MATERIALIZED (SELECT a, b FROM ({_OVERLAPS}) WHERE shared >= 2 AND shared * 10 >= either),
reached (content_id, other) AS (
    SELECT DISTINCT content_id, content_id FROM held
    UNION SELECT b, other FROM reached JOIN links ON a = content_id AND other < b)
SELECT content_id, min(other) AS cluster_id, count(*) OVER (PARTITION BY min(other)) AS cluster_size
FROM reached GROUP BY content_id"""

SIMILAR_AUDIENCES = f"""
WITH held AS (SELECT DISTINCT user_id AS owner, content_id FROM ({_VIEWS}) WHERE user_id <> '')
SELECT a AS content_a, b AS content_b, shared AS shared_viewers, shared / either AS similarity
FROM ({_OVERLAPS}) WHERE a < b AND least(size_a, size_b) >= 5 AND shared * 10 >= either * 3"""

FREQUENT_CONTENT_SETS = f"""
WITH held AS ({_SESSION_VIDEOS}),
pairs AS (
    SELECT x.owner, x.content_id AS a, y.content_id AS b
    FROM held x JOIN held y ON x.owner = y.owner AND x.content_id < y.content_id),
occurrences AS (
    SELECT [a, b] AS content_ids FROM pairs
    UNION ALL SELECT [a, b, content_id] FROM pairs JOIN held USING (owner) WHERE b < content_id)
SELECT content_ids, CAST(len(content_ids) AS INTEGER) AS set_size, count(*) AS sessions,
    count(*) / (SELECT count(DISTINCT owner) FROM held) AS support
FROM occurrences GROUP BY content_ids
HAVING count(*) >= 2 AND count(*) * 1000 >= (SELECT count(DISTINCT owner) FROM held)"""

_PAGERANK_STEPS = ", ".join(
    f"""scores_{step + 1} AS MATERIALIZED (
        SELECT content_id, out_weight, n, 0.15 / n + 0.85 * (coalesce(received, 0)
            + (SELECT coalesce(sum(score), 0) FROM scores_{step} WHERE out_weight = 0) / n) AS score
        FROM nodes LEFT JOIN (
            SELECT target, sum(score / out_weight) AS received
            FROM moves JOIN scores_{step} ON source = content_id GROUP BY target) ON target = content_id)"""
    for step in range(20)
)

CONTENT_PAGERANK = f"""
WITH views AS MATERIALIZED ({_SESSION_VIEWS}),
moves AS MATERIALIZED (
    SELECT lag(content_id) OVER (PARTITION BY visit ORDER BY timestamp, event_id, content_id) AS source,
        content_id AS target
    FROM views QUALIFY source <> target),
nodes AS MATERIALIZED (
    SELECT content_id, count(*) OVER () AS n,
        (SELECT count(*) FROM moves WHERE target = content_id) AS in_weight,
        (SELECT count(*) FROM moves WHERE source = content_id) AS out_weight
    FROM (SELECT DISTINCT content_id FROM views)),
scores_0 AS (SELECT content_id, out_weight, n, 1 / n AS score FROM nodes),
{_PAGERANK_STEPS}
SELECT content_id, score, in_weight, nodes.out_weight FROM scores_20 JOIN nodes USING (content_id)"""
