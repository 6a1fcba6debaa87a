"""Test the dashboard built from pre-aggregated events against reports computed from raw events."""

import random
from functools import partial

from tests.support import assert_same_rows, at, event, create_df, collect_tuples
from watchtide.functions.times import DAY, HOUR
from watchtide.operators import maintenance
from watchtide.operators.condensed import PreaggregatedEvents
from watchtide.operators.dashboard import PANELS, refresh_dashboard_incrementally
from watchtide.session import run_concurrently


def test_reports_are_exact_when_window_starts_mid_minute(spark, store):
    rng, now = random.Random(6), 1830
    boundaries = [now - hours * HOUR for hours in (24, 12, 1, 0)] + [-12 * HOUR]

    def make_boundary_event() -> dict:
        event_time = rng.choice(boundaries) + rng.randint(-3, 3)
        user = f"u{rng.randrange(40)}"
        video = f"v{rng.randrange(15)}"
        overrides = {
            "region": rng.choice(["North", ""]),
            "duration_seconds": rng.choice([None, 0, 7, 2**31 - 1]),
        }
        return event(
            event_time,
            user,
            video,
            rng.choice(["view", "view", "like", "comment", ""]),
            **overrides,
        )

    def assert_panel_matches_raw(name: str) -> None:
        published_df = spark.read.parquet(store.folder.path(f"dashboard/{name}"))
        expected = collect_tuples(PANELS[name].rows(store.events.read(), at(now)))
        assert expected
        assert_same_rows(collect_tuples(published_df), expected)

    misdated_events = [
        event(now, event_date=at(-9 * DAY).date()),
        event("1970-01-01", event_date=at(now).date()),
    ]
    store.events.append(
        create_df(spark, [make_boundary_event() for _ in range(300)] + misdated_events)
    )
    PreaggregatedEvents(store).follow(store.events.read())
    store.events.append(
        create_df(
            spark,
            [make_boundary_event() for _ in range(300)]
            + [event("2038-01-19", platform="")],
        )
    )
    refresh_dashboard_incrementally(store, at(now))
    run_concurrently(
        spark, *(partial(assert_panel_matches_raw, name) for name in PANELS)
    )


def test_reads_each_event_file_once_until_a_file_is_removed(spark, store, monkeypatch):
    preaggregated = PreaggregatedEvents(store)
    read_files = store.events.read_files
    file_counts = []

    def refresh_and_collect() -> list[tuple]:
        recent_df = store.events.read()
        with monkeypatch.context() as patch:
            patch.setattr(
                store.events,
                "read_files",
                lambda files: file_counts.append(len(files)) or read_files(files),
            )
            preaggregated.follow(recent_df)
        return collect_tuples(
            preaggregated.read(["videos"]).groupBy("content_id").sum("weight")
        )

    monkeypatch.setattr(maintenance, "FILES_PER_FOLD", 2)
    store.events.append(create_df(spark, [event(0)] * 3))
    first_files = store.events.files_behind(store.events.read())
    assert refresh_and_collect() == [("c1", 3)]
    store.events.append(create_df(spark, [event(1)]))
    assert refresh_and_collect() == refresh_and_collect() == [("c1", 4)]
    assert file_counts == [1, 1]
    store.events.retire(first_files)
    assert refresh_and_collect() == [("c1", 1)]
    store.events.retire(store.events.files_behind(store.events.read()))
    assert refresh_and_collect() == []
