"""Tests for streaming jobs, run one micro-batch at a time. The malformed messages are synthetic."""

import json
from collections import Counter
from datetime import UTC, datetime
from itertools import count

import pyarrow.parquet as pq
import pytest

from tests.failures import crash_on_move
from tests.support import (
    create_arrow_table,
    at,
    to_multiset,
    list_data_files,
    connect_duckdb,
    event,
    create_df,
    make_message,
    collect_tuples,
)
from watchtide.functions.times import DAY, HOUR
from watchtide.operators import maintenance
from watchtide.operators.dashboard import last_refresh_table, dashboard_summary
from watchtide.operators.loading import insert_events
from watchtide.operators.offsets import committed_offsets
from watchtide.plans import streams
from watchtide.schema import EVENT_FIELDS, EVENTS, MESSAGES, OFFSET_COMMITS, to_ddl
from watchtide.sources.topics import (
    FolderTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from watchtide.streaming.batches import Run
from watchtide.streaming.consumer_groups import (
    group_progress,
    recorded_commits,
    start_group_ingest,
    start_group_member,
)
from watchtide.streaming.ingest import start_ingest, start_live_dashboard
from watchtide.streaming.kpis import start_kpis
from watchtide.streaming.pairs import pair_table, start_pairs
from watchtide.streaming.publish import publish_events
from watchtide.streaming.sessions import USER_SESSIONS
from watchtide.streaming.totals import CONTENT_COUNTERS, USER_LAST_SEEN
from watchtide.streaming.trending import get_ranking_table, start_trending_chart


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a helper that appends messages to a topic and runs a job until it has caught up."""
    topic_dir, offsets = tmp_path / "topic", count()
    topic_dir.mkdir()

    def deliver_and_run(start_query, values=(), arrival=0, **options):
        if rows := [
            make_message(next(offsets), value, arrival=arrival) for value in values
        ]:
            pq.write_table(
                create_arrow_table(rows, MESSAGES),
                topic_dir / f"{rows[0]['log_offset']}.parquet",
            )
        stream = FolderTopic(spark, str(topic_dir)).stream()
        start_query(
            stream, store, Run(store.progress(start_query.__name__)), **options
        ).awaitTermination()

    return deliver_and_run


@pytest.mark.parametrize(
    "target",
    [
        "*/hourly_engagement/day=*",
        "*/user_events/_pending/*",
        "*/user_events/_applied/*",
        "*/rejected_events/day=*",
    ],
)
def test_ingest_is_exactly_once_at_each_failure_point(store, deliver, target):
    first_batch = [event(0, "a")]
    second_batch = [event(1, "a"), event(2, "b"), event(2, "b")]
    deliver(start_ingest, first_batch)
    with crash_on_move(target):
        deliver(start_ingest, [*second_batch, "{cut"])
    deliver(start_ingest)
    assert to_multiset(store.events.read()) == to_multiset(first_batch + second_batch)
    assert collect_tuples(store.hourly.read()) == [(at(0), "view", "North", 4, 2, 1)]
    assert store.quarantine.read().count() == 1


def test_ingest_without_new_messages_is_noop(store, deliver):
    deliver(start_ingest, [event(), None])
    files = list_data_files(store.folder.location)
    deliver(start_ingest)
    assert list_data_files(store.folder.location) == files


@pytest.mark.parametrize(
    ("target", "after"),
    [("*/user_events/event_date=*", 1), ("*/event_digests/_pending/*", 0)],
)
def test_ingest_deduplicates_retries_after_failure(store, deliver, target, after):
    deliver(start_ingest, [event(0), event(0)], only_new=True)
    with crash_on_move(target, after):
        deliver(start_ingest, [event(0), event(1), event(DAY)], only_new=True)
    deliver(start_ingest, [event(DAY)], only_new=True)
    assert to_multiset(store.events.read()) == to_multiset(
        [event(0), event(1), event(DAY)]
    )


def test_ingest_deduplicates_across_loads_without_scanning_event_table(
    spark, store, deliver, monkeypatch
):
    insert_events(store, create_df(spark, [event(0)]))
    deliver(start_ingest, only_new=True)
    insert_events(store, create_df(spark, [event(HOUR)]))
    new_events = [event(0, duration_seconds=0), event(0, user="u", video="1c1")]
    with monkeypatch.context() as patch:
        patch.setattr(store.events, "read", None)
        deliver(start_ingest, [event(0), event(HOUR), *new_events], only_new=True)
    assert to_multiset(store.events.read()) == to_multiset(
        [event(0), event(HOUR), *new_events]
    )


def test_late_events_are_dropped_from_closed_windows_but_kept_in_event_table(
    store, deliver
):
    def collect_windows():
        return sorted(
            collect_tuples(
                store.kpis.read().select("window_start", "event_count", "unique_users")
            )
        )

    deliver(start_kpis, [event(1, "a"), event(2, "a"), event(59, "b"), event(64, "c")])
    assert collect_windows() == []
    deliver(start_kpis, [event(65, "c")])
    assert collect_windows() == [(at(0), 3, 2)]
    with crash_on_move("*/engagement_kpis/_applied/*", after=1):
        deliver(start_kpis, [event(30, "late"), event(60, "d"), event(300, "z")])
    deliver(start_kpis, [event(365, "z")])
    assert collect_windows() == [(at(0), 3, 2), (at(60), 3, 2), (at(300), 1, 1)]
    deliver(start_ingest)
    assert store.events.read().count() == 9


def test_pre_epoch_window_closes_and_state_store_uses_rocksdb(store, deliver):
    deliver(start_kpis, [event("1969-07-20 20:17:40"), event("1970-01-01 00:00:30")])
    assert collect_tuples(store.kpis.read().select("window_start", "event_count")) == [
        (at("1969-07-20 20:17"), 1)
    ]
    assert "RocksDB" in store.folder.read_text("progress/start_kpis/offsets/0")


def test_max_clock_lead_prevents_future_events_from_closing_windows(store, deliver):
    deliver(start_kpis, [event(0), event("2038-01-19")], max_lead_secs=HOUR)
    deliver(start_kpis, [event(1), event(65)], max_lead_secs=HOUR)
    assert collect_tuples(store.kpis.read().select("window_start", "event_count")) == [
        (at(0), 2)
    ]
    assert len(store.kpis.read().inputFiles()) == 1


def test_counters_are_idempotent_under_batch_replay_and_repeated_backfill(
    spark, store, deliver
):
    CONTENT_COUNTERS.add(store, create_df(spark, [event(), event()]), "history")
    with crash_on_move("*/content_counters/_applied/*"):
        deliver(
            CONTENT_COUNTERS.start,
            [event(), event(action="like"), event(video="c2", action="other")],
        )
    CONTENT_COUNTERS.add(store, create_df(spark, [event(), event()]), "history")
    deliver(CONTENT_COUNTERS.start)
    counters = sorted(collect_tuples(CONTENT_COUNTERS.read(store)))
    assert counters == [("c1", 3, 1, 0, 0, 33.33), ("c2", 0, 0, 0, 0, None)]


def test_small_batches_are_compacted_without_rewriting_large_history(
    spark, store, monkeypatch
):
    monkeypatch.setattr(maintenance, "FILES_PER_FOLD", 2)
    table = CONTENT_COUNTERS.table(store)
    CONTENT_COUNTERS.add(
        store,
        create_df(spark, [event(video=f"v{n}") for n in range(20_000)]),
        "history",
    )
    history_files = list_data_files(table.folder.location)
    for batch_id in range(3):
        CONTENT_COUNTERS.add(
            store, create_df(spark, [event(video="v7")]), f"batch-{batch_id}"
        )
    assert history_files < list_data_files(table.folder.location)
    assert len(list_data_files(table.folder.location)) == len(history_files) + 1
    CONTENT_COUNTERS.fold(store)
    assert collect_tuples(table.read().filter("content_id = 'v7'").select("views")) == [
        (4,)
    ]


def test_late_event_does_not_overwrite_latest_activity(store, deliver):
    deliver(USER_LAST_SEEN.start, [event(50, video="z")])
    deliver(USER_LAST_SEEN.start, [event(50, video=""), event(10, video="late")])
    last_seen_df = USER_LAST_SEEN.read(store).select(
        "events", "first_seen", "last_seen", "last_content_id"
    )
    assert collect_tuples(last_seen_df) == [(3, at(10), at(50), "")]


def test_late_event_merges_sessions_including_multi_day_session(store, deliver):
    def collect_sessions():
        return sorted(
            collect_tuples(
                USER_SESSIONS.read(store).select(
                    "session_start", "session_end", "events"
                )
            )
        )

    long_session = [event(second) for second in range(HOUR, 4 * DAY + 1, 1800)]
    deliver(USER_SESSIONS.start, [event(-1801), event(0), *long_session])
    assert len(collect_sessions()) == 3
    with crash_on_move("*/user_sessions/_applied/*"):
        deliver(USER_SESSIONS.start, [event(1800)])
    deliver(USER_SESSIONS.start)
    assert collect_sessions() == [
        (at(-1801), at(-1801), 1),
        (at(0), at(4 * DAY), len(long_session) + 2),
    ]


def test_pairs_match_across_batches_and_midnight_after_failure(store, deliver):
    midnight = 12 * HOUR
    deliver(
        start_pairs,
        [event(midnight + 200, action="like"), event(midnight + 201, action="share")],
    )
    with crash_on_move("*/pairing_history/day=*", after=1):
        deliver(start_pairs, [event(midnight - 100), event(midnight, action="comment")])
    deliver(
        start_pairs,
        [event(midnight - 100, action="share"), event(midnight - 101, action="like")],
    )
    pairs = sorted(
        collect_tuples(pair_table(store).read().select("action", "delay_secs"))
    )
    assert pairs == [("comment", 100), ("like", 300), ("share", 0)]


def test_late_views_update_trending_ranking_across_midnight(store, deliver):
    midnight = 12 * HOUR
    deliver(start_trending_chart, [event(midnight - 1, video="a")], k=1)
    with crash_on_move("*/trending_chart/_pending/*"):
        deliver(start_trending_chart, [event(midnight, video="b")] * 2, k=1)
    deliver(start_trending_chart, k=1)
    ranking_df = (
        get_ranking_table(store)
        .read()
        .orderBy("window_start")
        .select("content_id", "views")
    )
    assert collect_tuples(ranking_df) == [("a", 1)] + [("b", 2)] * 4


def test_live_dashboard_refreshes_each_batch_with_monotonic_refresh_time(
    store, deliver
):
    deliver(start_live_dashboard, [event(0)], arrival="2024-01-30 12:00:09.7")
    assert to_multiset(dashboard_summary(store))["action_mix", 1, "view", 100.0] == 1
    deliver(start_live_dashboard, [event(1, action="like")], arrival=-DAY)
    assert to_multiset(dashboard_summary(store))["action_mix", 2, "view", 50.0] == 1
    assert collect_tuples(last_refresh_table(store).read()) == [(at(9),)]


def test_consumer_group_resumes_from_latest_commit_and_records_offsets(
    spark, store, deliver, tmp_path
):
    def start_from_commits(stream, *args, **kwargs):
        return start_group_ingest(
            FolderTopic(spark, str(tmp_path / "topic")), *args, **kwargs
        )

    commits = create_df(
        spark,
        [("g", 0, 3, at(0)), ("g", 0, 1, at(1)), ("other", 0, 0, at(2))],
        OFFSET_COMMITS,
    )
    options = {"commits": commits, "group": "g", "start_time": at(DAY)}
    deliver(start_from_commits, ["{skipped", event(1), "{cut"], **options)
    deliver(start_from_commits, [event(3)], **options)
    assert collect_tuples(group_progress(store, "g")) == [(0, 1, 1, 3, 2, 3)]
    assert collect_tuples(committed_offsets(recorded_commits(store))) == [("g", 0, 4)]
    assert to_multiset(store.events.read()) == to_multiset([event(1), event(3)])
    assert collect_tuples(store.quarantine.read().select("msg_value")) == [("{cut",)]


def test_new_consumer_resumes_from_group_commits_without_checkpoint(
    spark, store, deliver, tmp_path
):
    instance_ids = count()

    def start_new_consumer(stream, store, stream_config):
        topic = FolderTopic(spark, str(tmp_path / "topic"))
        return start_group_member(
            topic, store, Run(store.progress(f"instance-{next(instance_ids)}")), "g"
        )

    for batch in ([event(0)], [event(1), "{cut"], [event(2)]):
        deliver(start_new_consumer, batch)
    assert to_multiset(store.events.read()) == to_multiset([event(1), event(2)])
    assert collect_tuples(committed_offsets(recorded_commits(store))) == [("g", 0, 4)]


def test_published_messages_deserialize_to_outbound_events(spark, odd_dir):
    published = streams.publish_events(spark, odd_dir).collect()
    payloads = [json.loads(row.msg_value) for row in published]
    outbound_rows = connect_duckdb(odd_dir).sql("FROM outbound_events").fetchall()
    assert all(list(payload) == list(EVENT_FIELDS) for payload in payloads)
    assert to_multiset(payloads) == Counter(
        (*string_fields, time and time.isoformat(), duration)
        for *string_fields, time, duration in outbound_rows
    )
    for row, payload in zip(published, payloads, strict=True):
        assert "\n" not in row.msg_value
        assert (row.msg_key, row.event_id, row.wire_timestamp) == (
            payload["user_id"],
            payload["event_id"],
            payload["timestamp"],
        )


def test_stream_is_published_with_increasing_offsets_and_one_partition_per_user(
    spark, tmp_path
):
    source_dir = tmp_path / "waiting"
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    source_dir.mkdir()
    for second in range(2):
        pq.write_table(
            create_arrow_table([event(second, user) for user in "abcdef"], EVENTS),
            source_dir / f"{second}.parquet",
        )
        stream = spark.readStream.schema(to_ddl(EVENTS)).parquet(str(source_dir))
        publish_events(stream, topic, Run(str(tmp_path / "progress")))
    published = topic.read().orderBy("log_offset").collect()
    assert [json.loads(row.msg_value)["timestamp"][-1] for row in published] == [
        "0"
    ] * 6 + ["1"] * 6
    assert len({row.log_offset for row in published}) == 12
    assert len({(row.msg_key, row.topic_partition) for row in published}) == 6
    with pytest.raises(ValueError, match="progress folder"):
        publish_events(stream, topic)


def test_kafka_record_conversion_round_trips(spark):
    record = (
        "é".encode(),
        b"{}",
        3,
        2**40,
        datetime(2024, 3, 10, 2, 30, 0, 5000, tzinfo=UTC),
    )
    kafka_schema = (
        "key binary, value binary, partition int, offset long, timestamp timestamp"
    )
    records = spark.createDataFrame([record], kafka_schema)
    messages = from_kafka_records(records)
    assert messages.dtypes == list(MESSAGES.items())
    assert collect_tuples(messages) == [
        (3, 2**40, at("2024-03-10 02:30:00.005"), "é", "{}")
    ]
    assert collect_tuples(to_kafka_records(messages)) == [record[:2]]


def test_kafka_url_sets_connector_options(spark):
    topic = open_topic(spark, "kafka://one:9092,two:9092/events?maxOffsetsPerTrigger=5")
    broker_options = {"kafka.bootstrap.servers": "one:9092,two:9092"}
    read_options = {
        "subscribe": "events",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "5",
    }
    assert topic.stream_options == broker_options | read_options
    assert topic.send_options == broker_options | {
        "topic": "events",
        "kafka.acks": "all",
        "kafka.retries": "3",
    }
    assert (
        topic.options_from({0: 7, 1: -2})["startingOffsets"]
        == '{"events": {"0": 7, "1": -2}}'
    )
