"""Tests for reports against a small dataset with manually calculated expected results."""

from datetime import date, timedelta, timezone

import pytest

from tests.support import (
    NOON,
    at,
    to_multiset,
    event,
    create_df,
    plan_of,
    collect_tuples,
)
from watchtide.operators import reports
from watchtide.operators.dashboard import (
    PANELS,
    last_refresh_table,
    dashboard_summary,
    refresh_dashboard,
)
from watchtide.plans import reports as plans

ROWS = [
    event(
        time,
        user,
        video,
        action,
        platform=platform,
        region=region,
        duration_seconds=duration,
    )
    for user, video, action, platform, region, time, duration in [
        ("u1", "c1", "view", "mobile", "North", "2024-01-30 11:00:00", 10),
        ("u1", "c1", "view", "mobile", "North", "2024-01-30 11:00:30", 11),
        ("u1", "c2", "view", "web", "North", "2024-01-30 11:01:00", 10),
        ("u1", "c2", "view", "web", "North", "2024-01-30 11:59:59", 11),
        ("u1", "c1", "like", "mobile", "North", "2024-01-30 11:00:40", None),
        ("u2", "c1", "view", "tablet", "South", "2024-01-30 10:59:59", None),
        ("u2", "c1", "share", "tablet", "South", "2024-01-30 00:00:00", None),
        ("u2", "c1", "comment", "web", "South", "2024-01-30 12:00:01", None),
        ("u3", "c3", "like", "mobile", "East", "2024-01-30 09:00:00", None),
        ("u3", "c3", "view", "mobile", "East", "2024-01-29 12:00:00", 30),
        ("u3", "c3", "view", "mobile", "East", "2024-01-29 11:59:59", 30),
    ]
]


def today_at(time_of_day: str):
    return at(f"2024-01-30 {time_of_day}")


EXPECTED_HOURLY_ROWS = [
    (today_at(hour), 1, n, float(n))
    for hour, n in {"12": 1, "11": 5, "10": 1, "09": 1, "00": 1}.items()
]
EXPECTED = {
    reports.action_mix: [
        ("view", 6, 60.0),
        ("like", 2, 20.0),
        ("comment", 1, 10.0),
        ("share", 1, 10.0),
    ],
    reports.top_content: [
        ("c1", 3, 1, 1, 1, 33.33),
        ("c2", 2, 0, 0, 0, 0.0),
        ("c3", 0, 1, 0, 0, None),
    ],
    reports.top_content_by_like_rate: [
        ("c1", 3, 1, 33.33),
        ("c2", 2, 0, 0.0),
        ("c3", 0, 1, None),
    ],
    reports.hourly_active_users: EXPECTED_HOURLY_ROWS,
    reports.hourly_unique_users: [row[:2] for row in EXPECTED_HOURLY_ROWS],
    reports.region_engagement: [
        ("South", 3, 1, 1, 0, 1, 200.0),
        ("North", 5, 1, 4, 1, 0, 25.0),
        ("East", 1, 1, 0, 1, 0, None),
    ],
    reports.minute_throughput: [
        (today_at(minute), n, 1)
        for minute, n in {"12:00": 1, "11:59": 1, "11:01": 1, "11:00": 3}.items()
    ],
    reports.platform_breakdown: [
        ("mobile", 4, 2, 44.44),
        ("web", 3, 2, 33.33),
        ("tablet", 2, 1, 22.22),
    ],
    reports.user_engagement_depth: [("u1", 4, 2, 4, 0, 10.0)],
}


@pytest.mark.parametrize("report", EXPECTED)
def test_report_returns_expected_rows_in_order(spark, report):
    assert collect_tuples(report(create_df(spark, ROWS), NOON)) == EXPECTED[report]


@pytest.mark.parametrize("report", list(EXPECTED)[3:])
def test_approximate_counts_are_exact_at_low_cardinality(spark, report):
    assert (
        collect_tuples(report(create_df(spark, ROWS), NOON, exact=False))
        == EXPECTED[report]
    )


def test_timezone_aware_as_of_is_normalized_to_utc(spark):
    aware_as_of = (NOON + timedelta(hours=13)).replace(
        tzinfo=timezone(timedelta(hours=13))
    )
    for report in (reports.action_mix, reports.top_content):
        assert (
            collect_tuples(report(create_df(spark, ROWS), aware_as_of))
            == EXPECTED[report]
        )


def test_like_rate_rounds_half_to_even(spark):
    rows = [event(video=video) for video in "ab"] * 32 + [
        event(video=video, action="like") for video in "abbb"
    ]
    assert [
        row.like_rate_pct
        for row in reports.top_content(create_df(spark, rows), NOON).collect()
    ] == [3.12, 9.38]


def test_minute_throughput_limit_keeps_latest_minutes(spark):
    assert (
        collect_tuples(reports.minute_throughput(create_df(spark, ROWS), NOON, k=2))
        == EXPECTED[reports.minute_throughput][:2]
    )


def test_top_content_prunes_partitions_and_columns_and_avoids_global_sort(spark, store):
    store.events.append(create_df(spark, ROWS))
    plan = plan_of(reports.top_content(store.events.read(), NOON))
    assert "= 2024-01-30)]" in plan.partition("PartitionFilters")[2]
    assert "struct<content_id:string,action:string>" in plan
    assert "TakeOrderedAndProject" in plan
    assert plan.count("Exchange") == 1


def test_trailing_window_report_prunes_old_store_partitions(spark, store):
    store.events.append(create_df(spark, [*ROWS, event("2024-01-28 23:59:59")]))
    result = plans.action_mix(spark, store.folder.location, NOON)
    assert len(result.inputFiles()) == 2
    assert collect_tuples(result) == EXPECTED[reports.action_mix]


def test_trailing_window_report_prunes_external_table_without_losing_misdated_rows(
    spark, tmp_path
):
    rows = [ROWS[0] | {"event_date": date(2020, 1, 1)}, *ROWS[1:]]
    create_df(spark, rows).write.partitionBy("event_date").parquet(
        str(tmp_path / "user_events.parquet")
    )
    result = plans.action_mix(spark, str(tmp_path), NOON)
    assert ">= 2024-01-29" in plan_of(result).partition("PartitionFilters")[2]
    assert collect_tuples(result) == EXPECTED[reports.action_mix]


def test_refresh_overwrites_dashboard(spark, store):
    store.events.append(create_df(spark, ROWS))
    refresh_dashboard(store, NOON - timedelta(days=1))
    refresh_dashboard(store, NOON)
    for name, panel in PANELS.items():
        panel_df = spark.read.parquet(store.folder.path(f"dashboard/{name}"))
        assert (
            collect_tuples(panel_df.orderBy("position").drop("position"))
            == EXPECTED[panel.report]
        )
    assert collect_tuples(last_refresh_table(store).read()) == [(NOON,)]
    assert (
        to_multiset(dashboard_summary(store))[
            "minute_throughput", 4, "2024-01-30 11:00:00", 3.0
        ]
        == 1
    )

    refresh_dashboard(store, NOON + timedelta(days=9))
    assert dashboard_summary(store).count() == 0
