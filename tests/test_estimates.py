"""Compare approximate results with exact results from DuckDB."""

import pytest
from pyspark.sql import functions as F

from tests.support import connect_duckdb, collect_tuples
from watchtide.functions.measures import distinct_count
from watchtide.operators.dashboard import PANELS
from watchtide.operators.estimates import heavy_hitters
from watchtide.plans import estimates, reports_sql, streams
from watchtide.plans.common_sql import ENGAGEMENT_COUNTS, STREAMED_EVENTS

EXACT_COUNTS = {
    estimates.approx_hourly_active_users: f"""
        SELECT date_trunc('hour', timestamp), {ENGAGEMENT_COUNTS} FROM user_events GROUP BY ALL""",
    estimates.approx_reach_from_hourly_summaries: f"""
        SELECT period, CAST(date_trunc(period, timestamp) AS DATE), region, {ENGAGEMENT_COUNTS}
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM user_events) GROUP BY ALL""",
    streams.approx_stream_daily_reach: f"""
        SELECT event_date, action, {ENGAGEMENT_COUNTS} FROM ({STREAMED_EVENTS}) GROUP BY ALL""",
    streams.approx_stream_hourly_engagement: f"""
        SELECT date_trunc('hour', timestamp), action, region, {ENGAGEMENT_COUNTS}
        FROM ({STREAMED_EVENTS}) GROUP BY ALL""",
}


def is_near(estimate: int, exact: int, scale: int | None = None) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * (scale or exact))


def index_by_key(rows: list[tuple], num_values: int) -> dict:
    values_by_key = {row[:-num_values]: row[-num_values:] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


@pytest.mark.parametrize("plan", EXACT_COUNTS)
def test_event_counts_are_exact_and_distinct_counts_within_tolerance(
    spark, odd_dir, plan
):
    actual = index_by_key(collect_tuples(plan(spark, odd_dir)), 3)
    exact = index_by_key(connect_duckdb(odd_dir).sql(EXACT_COUNTS[plan]).fetchall(), 3)
    assert actual.keys() == exact.keys()
    for key, (event_count, *distinct_counts) in actual.items():
        assert event_count == exact[key][0]
        assert min(distinct_counts) >= 1
        assert all(map(is_near, distinct_counts, exact[key][1:]))


def test_approx_distinct_count_is_within_tolerance_at_high_cardinality(spark):
    users = spark.range(2_000_000).selectExpr(
        "CAST(id AS STRING) AS user_id", "floor(log2(id + 1)) AS size"
    )
    counts = users.groupBy("size").agg(
        distinct_count("user_id", exact=False), F.count("*")
    )
    assert all(
        is_near(estimate, exact) for _, estimate, exact in collect_tuples(counts)
    )


def test_platform_overlap(spark, odd_dir):
    sql = "SELECT platform, list(user_id) FROM user_events WHERE '' NOT IN (user_id, platform) GROUP BY 1"
    users = {
        platform: set(ids)
        for platform, ids in connect_duckdb(odd_dir).sql(sql).fetchall()
    }
    actual = index_by_key(
        collect_tuples(estimates.approx_platform_overlap(spark, odd_dir)), 4
    )
    assert actual.keys() == {(a, b) for a in users for b in users if a < b}
    for (a, b), (*reach, intersection_size) in actual.items():
        exact = len(users[a]), len(users[b]), len(users[a] | users[b])
        assert all(map(is_near, reach, exact))
        assert intersection_size >= 0
        assert is_near(intersection_size, len(users[a] & users[b]), scale=exact[2])


@pytest.mark.parametrize("dataset", ["odd_dir", "medium_dir"])
def test_duration_quantile_rank_error_is_within_half_a_percent(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    sql = """SELECT region, platform, list(duration_seconds) FROM user_events
        WHERE action = 'view' AND duration_seconds >= 0 GROUP BY ALL"""
    exact = index_by_key(connect_duckdb(data_dir).sql(sql).fetchall(), 1)
    actual = index_by_key(
        collect_tuples(estimates.approx_view_duration_quantiles(spark, data_dir)), 4
    )
    assert actual.keys() == exact.keys()
    for key, (view_count, *quantiles) in actual.items():
        (durations,) = exact[key]
        assert view_count == len(durations)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in durations
            assert (
                sum(duration < value for duration in durations) / view_count
                <= probability + 0.005
            )
            assert (
                sum(duration <= value for duration in durations) / view_count
                >= probability - 0.005
            )


def test_heavy_hitters_of_stored_events_are_within_tolerance(spark, odd_dir):
    sql = """SELECT 'user_id', user_id, count(*) FROM user_events GROUP BY ALL
        UNION ALL SELECT 'content_id', content_id, count(*) FROM user_events GROUP BY ALL"""
    exact = {
        key: count
        for key, (count,) in index_by_key(
            connect_duckdb(odd_dir).sql(sql).fetchall(), 1
        ).items()
    }
    total = sum(exact.values()) // 2
    actual = index_by_key(
        collect_tuples(estimates.approx_heavy_hitters(spark, odd_dir)), 2
    )
    assert actual.keys() >= {
        key for key, count in exact.items() if count >= 0.01 * total
    }
    for key, (estimate, reported_total) in actual.items():
        assert reported_total == total
        assert exact[key] >= 0.005 * total
        assert abs(estimate - exact[key]) <= 0.005 * total


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    events = spark.range(1_000_000).selectExpr(
        "CASE WHEN id % 100 = 0 THEN '' WHEN id % 210 = 1 THEN 'light' ELSE CAST(id AS STRING) END AS user_id",
        "if(id % 3 = 0, 'hit', CAST(id % 50000 AS STRING)) AS content_id",
    )
    actual = {
        row.value: row.estimated_events for row in heavy_hitters(events).collect()
    }
    assert actual == {
        "": pytest.approx(10_000, abs=1250),
        "hit": pytest.approx(333_334, abs=1250),
    }


def test_approx_dashboard_estimates_only_distinct_counts(spark, medium_dir):
    expected = {}
    for name, panel in PANELS.items():
        report = connect_duckdb(medium_dir).sql(getattr(reports_sql, name.upper()))
        is_hourly = name == "hourly_active_users"
        for position, values in enumerate(report.fetchall(), 1):
            row = dict(zip(report.columns, values, strict=True))
            estimate = panel.distinct and pytest.approx(
                row[panel.distinct], rel=0.05, abs=2
            )
            ratio = (
                pytest.approx(row["events_per_user"], rel=0.05) if is_hourly else None
            )
            measure = row["total_events" if is_hourly else panel.measure]
            expected[name, position] = (str(values[0]), measure, estimate, ratio)
    assert {
        row[:2]: row[2:]
        for row in collect_tuples(estimates.approx_dashboard_refresh(spark, medium_dir))
    } == expected
