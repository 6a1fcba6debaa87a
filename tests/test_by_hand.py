"""Test analytics plans on small boundary-case inputs against hand-computed results."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.odd_data import write_dataset
from tests.support import (
    NOON,
    assert_same_rows,
    at,
    event,
    make_message,
    collect_tuples,
    wire_text,
)
from watchtide.functions.times import DAY, HOUR
from watchtide.plans import audits, rollups, streams, users, videos


def day(offset: int):
    """Return the date ``offset`` days after ``NOON``. ``NOON`` falls on a Tuesday."""
    return at(offset * DAY).date()


def events(*rows: dict) -> dict:
    return {"user_events": list(rows)}


def like(*args, **kwargs) -> dict:
    return event(*args, action="like", **kwargs)


TODAY = day(0)
CASES = {
    users.action_transitions: (
        events(event(0), event(0), like(1800), event(3601)),
        [("view", "view", 1, 0.5, 0.0), ("view", "like", 1, 0.5, 1800.0)],
    ),
    users.burst_users: (
        events(
            *(
                event(t, user)
                for user, last in (("a", 59), ("b", 60), ("c", 0))
                for t in (*range(19), last)
            )
        ),
        [("a", TODAY, 20, NOON, 20)],
    ),
    users.engagement_funnel: (
        events(
            event(5),
            like(4),
            like(5),
            event(4, action="share"),
            event(9, action="comment"),
            like(9, "other"),
        ),
        [("c1", 1, 1, 0, 0)],
    ),
    users.inactivity_sessions: (
        events(
            event(0, duration_seconds=7),
            like(1800, video=""),
            event(3601, duration_seconds=-3),
        ),
        [
            ("u1", 1, NOON, at(1800), 2, 1, 1, 7),
            ("u1", 2, at(3601), at(3601), 1, 1, 1, 0),
        ],
    ),
    users.interaction_attribution: (
        events(event(0, event_id="a"), event(0, event_id="b"), like(1800), like(1801)),
        [
            ("e1", "u1", "c1", "like", at(1800), "b", 1800),
            ("e1", "u1", "c1", "like", at(1801), None, None),
        ],
    ),
    users.retention_cohorts: (
        events(
            event(-2 * DAY, "a"), event(-2 * DAY, "b"), event(-DAY, "a"), event(0, "")
        ),
        [(day(-8), 0, 2, 2, 1.0), (day(-8), 1, 2, 1, 0.5)],
    ),
    users.rolling_active_users: (
        events(*(event(-days_ago * DAY, f"u{days_ago}") for days_ago in (30, 7, 6, 0))),
        [
            (day(-30), 1, 1, 1, 1.0),
            (day(-7), 1, 1, 2, 0.5),
            (day(-6), 1, 2, 3, 1 / 3),
            (TODAY, 1, 2, 3, 1 / 3),
        ],
    ),
    users.session_engagement_depth: (
        events(
            event(0),
            event(0),
            like(30, video="c2"),
            event(5, session_id="s2"),
            event(9, session_id=""),
        ),
        [(TODAY, 2, 1, 1, 2.0, 1.0, 15.0)],
    ),
    users.user_engagement_profiles: (
        events(
            event(0, region="b"),
            like(DAY, region="a"),
            event(3 * DAY, region="", duration_seconds=9),
        ),
        [("u1", NOON, at(3 * DAY), 3, 2, 2, 1, 0, 0, 9, "web", "a")],
    ),
    users.user_growth_accounting: (
        events(
            event(0, "a"),
            event(0, "b"),
            event(DAY, "a"),
            event(2 * DAY, "b"),
            event(2 * DAY, "c"),
        ),
        [(TODAY, 2, 2, 0, 0, 0), (day(1), 1, 0, 1, 0, 1), (day(2), 2, 1, 0, 1, 1)],
    ),
    videos.confident_like_rate_ranking: (
        events(
            event(5), like(0), like(0, "never viewed"), event(0, video="never liked")
        ),
        [("c1", 1, 1, 1.0, 1 / (1 + 1.96**2))],
    ),
    videos.content_lifecycle: (
        events(*[event(0)] * 4, event(DAY), *[event(2 * DAY)] * 4, event(9 * DAY)),
        [("c1", 10, TODAY, day(9), TODAY, 4, day(1), day(2))],
    ),
    videos.content_watch_time: (
        events(*(event(duration_seconds=secs) for secs in (None, -1, 0, 29, 30, 101))),
        [("c1", 4, 160, 40.0, 29, 101, 0.5)],
    ),
    videos.daily_top_content_by_region: (
        events(
            *(event(video=video) for video in "abcdefghijk"),
            event(user="", video="k"),
            like(video="k"),
        ),
        [(TODAY, "North", 1, "k", 2, 1, 1, 2 / 12)]
        + [
            (TODAY, "North", rank, video, 1, 0, 1, 1 / 12)
            for rank, video in enumerate("abcdefghi", 2)
        ],
    ),
    videos.trending_content: (
        events(
            event(0),
            event(0, video="flat"),
            *[event(DAY)] * 3,
            event(DAY, video="flat"),
            event(3 * DAY),
        ),
        [
            (TODAY, 1, "c1", 1, 0, 1, None),
            (TODAY, 2, "flat", 1, 0, 1, None),
            (day(1), 1, "c1", 3, 1, 2, 2.0),
            (day(3), 1, "c1", 1, 0, 1, None),
        ],
    ),
    rollups.daily_engagement_history: (
        events(like(), event(action="View"))
        | {"hourly_increments": [(NOON, "view", "North", 800, 1, 1)]},
        [(TODAY, "North", 802, 800, 1, 0.12)],
    ),
    rollups.engagement_cube: (
        events(event(), like(video="")),
        [
            (
                grouping_id,
                *(
                    None if grouping_id & bit else key
                    for bit, key in ((8, TODAY), (4, "North"), (2, "web"))
                ),
                *rest,
            )
            for grouping_id in range(16)
            for rest in (
                [(None, 2, 1, 2)]
                if grouping_id & 1
                else [("view", 1, 1, 1), ("like", 1, 1, 1)]
            )
        ],
    ),
    audits.event_quality_audit: (
        events(
            *[event()] * 2,
            event(action="View", duration_seconds=300),
            event(user="", region="", platform="", duration_seconds=4),
        ),
        [(TODAY, 4, 1, 1, 1, 1, 1, 2, 1, 1)],
    ),
    audits.peak_concurrent_views: (
        events(
            *(
                event(t, duration_seconds=secs)
                for t, secs in ((-DAY, DAY + 10), (0, 10), (10, 5), (10, 5), (9, 0))
            )
        ),
        [("North", day(-1), 1, 1, at(-DAY)), ("North", TODAY, 3, 2, NOON)],
    ),
    audits.throughput_anomalies: (
        events(
            *[event(0)] * 10,
            *[event(HOUR)] * 9,
            *[event(2 * HOUR - days_ago * DAY) for days_ago in range(33, 37)] * 10,
        ),
        [
            ("North", NOON, 10, 0, "spike"),
            ("North", at("2024-01-01 14:00"), 0, 10, "drop"),
        ],
    ),
    audits.arrival_delay_percentiles: (
        {
            "event_messages": [
                make_message(n, event(-delay))
                for n, delay in enumerate([-1, *range(18), 900])
            ]
        },
        [(TODAY, "web", 20, 1, 8, 17, 900, 900)],
    ),
    audits.consumer_lag: (
        {
            "event_messages": [
                make_message(offset, None, arrival=offset) for offset in (1, 4, 9)
            ]
            + [make_message(0, None, 1)],
            "offset_commits": [
                ("g", 0, 10, at(0)),
                ("g", 0, 2, at(1)),
                ("g", 0, 4, at(1)),
            ],
        },
        [("g", 0, 4, 10, 2, at(4)), ("g", 1, None, 1, 1, NOON)],
    ),
    audits.hourly_overcount_audit: (
        {
            "event_messages": [make_message(t, event(), arrival=t) for t in (0, 59, 60)]
            + [make_message(0, event(video=""), 1)]
        },
        [(NOON, "view", "North", 4, 1, 2, 3, 3)],
    ),
    audits.topic_table_reconciliation: (
        events(event(), event())
        | {
            "event_messages": [
                make_message(0, event()),
                make_message(3, like()),
                make_message(4, None),
            ]
        },
        [(0, NOON, 3, 1, 1, 1, 3)],
    ),
    audits.watermark_loss_by_delay: (
        {
            "event_messages": [
                make_message(n, event(t)) for n, t in enumerate((65, 60, 59))
            ]
            + [make_message(9, event(0), 1)]
        },
        [
            (0, 4, 2, 1),
            (5, 4, 1, 1),
            *((delay, 4, 0, 0) for delay in (60, 600, 3600, 86400)),
        ],
    ),
    streams.stream_ingest_health: (
        {
            "event_messages": [
                make_message(0, event(), key="u1"),
                make_message(1, event()),
                make_message(2, "é"),
                make_message(3, None),
            ]
        },
        [(0, NOON, 4, 2 * len(wire_text(event())) + 2, 2, 0.5, 1)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all cases concurrently, since a single case leaves most cores idle."""
    data_dirs = {
        plan: write_dataset(tmp_path_factory.mktemp("case"), **tables)
        for plan, (tables, _) in CASES.items()
    }
    with ThreadPoolExecutor(5) as pool:
        yield {
            plan: pool.submit(
                lambda plan: collect_tuples(plan(spark, data_dirs[plan])), plan
            )
            for plan in CASES
        }


@pytest.mark.parametrize("plan", CASES)
def test_plan_matches_hand_computed_result(results, plan):
    assert_same_rows(results[plan].result(), CASES[plan][1])
