"""Tests for store loading and maintenance. The malformed messages in this module are synthetic."""

import re
from datetime import date
from functools import partial
from threading import Barrier

import pytest

from tests.failures import simulate_process_restart, crash_on_move
from tests.odd_data import write_dataset
from tests.support import (
    NOON,
    to_multiset,
    list_data_files,
    event,
    create_df,
    create_messages_df,
    plan_of,
    collect_tuples,
    wire_text,
)
from watchtide.functions.times import DAY
from watchtide.operators import matching
from watchtide.operators.corrections import purge_accounts, rebuild_rollups
from watchtide.operators.loading import (
    conform_events,
    insert_events,
    load_event_files,
    load_messages,
)
from watchtide.operators.maintenance import (
    compact_days,
    compaction_report,
    dedup_events,
    expire_days,
)
from watchtide.operators.rollups import engagement_kpis, hourly_engagement, merge_hourly
from watchtide.plans import storage
from watchtide.session import run_concurrently
from watchtide.sources.scratch import new_workspace
from watchtide.sources.store import (
    HOURLY_LAYOUT,
    HourlyRollup,
    NamespaceConflictError,
    Store,
)

LAST_DAY = date(2024, 2, 1)
BATCHES = [
    [event(day * DAY + n, f"u{n % 2}", f"c{n}", duration_seconds=n) for day in range(3)]
    for n in range(3)
]
ROWS = [row for batch in BATCHES for row in batch]


def list_table_files(table, subdir: str) -> set:
    return list_data_files(table.folder.path(subdir))


@pytest.fixture
def fragmented(spark, store, monkeypatch):
    """Return an event table populated by multiple appends before a simulated process restart."""
    for batch in BATCHES:
        store.events.append(create_df(spark, batch))
    simulate_process_restart(monkeypatch)
    return store.events


@pytest.mark.parametrize("filter_words", [1, matching.FILTER_WORDS])
def test_rollup_deduplicates_users_across_inserts(
    spark, store, monkeypatch, filter_words
):
    monkeypatch.setattr(matching, "FILTER_WORDS", filter_words)
    for batch in BATCHES:
        insert_events(store, create_df(spark, batch))
    assert to_multiset(store.hourly.read()) == to_multiset(
        hourly_engagement(create_df(spark, ROWS))
    )
    assert collect_tuples(store.hourly.read(["2024-01-30"])) == [
        (NOON, "view", "North", 3, 2, 3)
    ]


def test_expired_partition_counts_stay_correct_after_late_events_and_rebuild(
    spark, store
):
    insert_events(store, create_df(spark, [event(0), event(2 * DAY)]))
    expire_days(store.events, store.increments, before=LAST_DAY)
    insert_events(store, create_df(spark, [event(1)]))
    assert rebuild_rollups(store, date(1970, 1, 1)) == LAST_DAY
    assert collect_tuples(store.hourly.read(["2024-01-30"])) == [
        (NOON, "view", "North", 2, 1, 1)
    ]
    assert store.kpis.partitions() == [str(LAST_DAY)]
    members = store.members.read_hours(
        matching.get_epoch_hours(create_df(spark, [event(1)]))
    )
    assert "PushedFilters: [IsNotNull(epoch_hour), EqualTo(epoch_hour" in plan_of(
        members
    )
    assert len(members.inputFiles()) == 1


def test_interrupted_purge_completes_on_retry_and_preserves_other_partitions(
    spark, store
):
    purged = [
        event(5, "gone", action="like"),
        event(6, "gone"),
        event(DAY, "gone", event_date=date(2020, 1, 1)),
    ]
    insert_events(store, create_df(spark, ROWS + purged))
    rebuild_rollups(store)
    unaffected_files = {
        file
        for file in list_data_files(store.folder.location)
        if file.parent.name.endswith(str(LAST_DAY))
    }
    with crash_on_move("*/user_events/_pending/*"):
        purge_accounts(store, create_df(spark, purged))
    purge_accounts(store, create_df(spark, purged))
    files = list_data_files(store.folder.location)
    purge_accounts(store, create_df(spark, purged))
    assert unaffected_files < files == list_data_files(store.folder.location)
    assert to_multiset(store.events.read()) == to_multiset(ROWS)
    assert to_multiset(store.hourly.read()) == to_multiset(
        hourly_engagement(create_df(spark, ROWS))
    )
    assert to_multiset(store.kpis.read()) == to_multiset(
        engagement_kpis(create_df(spark, ROWS))
    )
    assert store.members.read().filter("member = 'gone'").isEmpty()


def test_summing_rollup_counts_users_once_per_insert(spark, tmp_path):
    store = Store(spark, str(tmp_path), hourly_rollup=HourlyRollup.SUMMING)
    for batch in BATCHES:
        insert_events(store, create_df(spark, batch))
    assert collect_tuples(merge_hourly(store.hourly.read(["2024-01-30"]))) == [
        (NOON, "view", "North", 3, 3, 3, 3)
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = matching.prefilter_with_bloom(
        spark.range(1_000_000), spark.range(0, 1_000_000, 10), ["id"]
    )
    counts = dict(
        filtered_df.selectExpr("id % 10 = 0 AS matches")
        .groupBy("matches")
        .count()
        .collect()
    )
    assert counts[True] == 100_000
    assert counts.get(False, 0) < 100


def test_load_preserves_existing_event_files_and_other_rollup_partitions(spark, store):
    insert_events(store, create_df(spark, ROWS))
    unaffected_files = list_table_files(store.events, "") | list_table_files(
        store.hourly, "day=2024-01-31"
    )
    load_messages(store, create_messages_df(spark, [event(5, "late"), "{cut"]))
    assert unaffected_files < list_data_files(store.folder.location)
    assert collect_tuples(
        store.quarantine.read().select("msg_value", "reject_reason")
    ) == [("{cut", "malformed_json")]


def test_merge_inserts_only_new_events_and_is_idempotent(spark, store):
    insert_events(store, create_df(spark, ROWS + ROWS[:1]))
    same_id_event = ROWS[0] | {"duration_seconds": None}
    messages = create_messages_df(spark, [ROWS[0], same_id_event, same_id_event])
    load_messages(store, messages, only_new=True)
    files = list_data_files(store.folder.location)
    load_messages(store, messages, only_new=True)
    assert list_data_files(store.folder.location) == files
    assert to_multiset(store.events.read()) == to_multiset(
        [*ROWS, ROWS[0], same_id_event]
    )
    assert to_multiset(store.hourly.read()) == to_multiset(
        hourly_engagement(store.events.read())
    )


def test_invalid_lines_are_quarantined_with_source_filename(store, tmp_path):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "day.jsonl").write_text(
        "\n".join([*map(wire_text, ROWS), "", "{}"])
    )
    load_event_files(store, str(tmp_path / "lines"))
    assert to_multiset(store.events.read()) == to_multiset(ROWS)
    rejected = store.quarantine.read().select("msg_key", "msg_value", "reject_reason")
    assert sorted(collect_tuples(rejected)) == [
        ("day.jsonl", "", "malformed_json"),
        ("day.jsonl", "{}", "bad_timestamp"),
    ]


def test_conform_events_normalizes_values_and_rejects_null_timestamps(spark):
    timestamps = ["2024-03-10 02:30:00", "1969-12-31 23:59:59"]
    rows = [event(f"{timestamp}.999999", region=None) for timestamp in timestamps]
    assert to_multiset(conform_events(create_df(spark, rows))) == to_multiset(
        [event(timestamp, region="") for timestamp in timestamps]
    )
    with pytest.raises(Exception, match="no timestamp"):
        conform_events(create_df(spark, [event(timestamp=None)])).collect()


def test_incremental_hourly_merge_matches_single_pass_merge(spark):
    first, second, third = (
        hourly_engagement(create_df(spark, batch)) for batch in BATCHES
    )
    incremental_df = merge_hourly(
        merge_hourly(first.union(second)).drop("merged_rows").union(third)
    )
    single_pass_df = merge_hourly(first.union(second).union(third))
    assert to_multiset(incremental_df.drop("merged_rows")) == to_multiset(
        single_pass_df.drop("merged_rows")
    )
    assert {row.unique_users for row in single_pass_df.collect()} == {3}


def test_deduplication_is_idempotent(spark):
    deduplicated_df = dedup_events(create_df(spark, ROWS + ROWS[:2]))
    assert {row.copies for row in dedup_events(deduplicated_df).collect()} == {1}
    assert deduplicated_df.count() == len(ROWS)


def test_compaction_rewrites_only_closed_partitions(fragmented):
    open_partition_files = list_table_files(fragmented, f"event_date={LAST_DAY}")
    report = sorted(collect_tuples(compaction_report(fragmented, LAST_DAY)))
    assert [row[1:] for row in report] == [
        (True, 3, 2, 3, 3, 1),
        (True, 3, 2, 3, 3, 1),
        (False, 3, 2, 3, 3, 3),
    ]
    assert (
        list_table_files(fragmented, f"event_date={LAST_DAY}") == open_partition_files
    )
    assert to_multiset(fragmented.read()) == to_multiset(ROWS)
    assert compact_days(fragmented, LAST_DAY) == []


def test_compaction_splits_large_partition_of_identical_rows_across_files(spark, store):
    table = store.events
    table.replace(
        table.read(), create_df(spark, ROWS[:1] * 1200).repartition(12), spread=False
    )
    compact_days(
        table, LAST_DAY, target_bytes=sum(table.files("2024-01-30").values()) // 4 + 1
    )
    assert 1 < len(table.files("2024-01-30")) <= 4
    assert to_multiset(table.read()) == to_multiset(ROWS[:1] * 1200)


def test_compaction_sorts_at_most_one_output_file_per_task(spark, store):
    table = store.events
    rows = [event(-day * DAY) for day in range(20)]
    for _ in range(2):
        table.append(create_df(spark, rows))
    compact_days(table, LAST_DAY)
    task_ids = [
        int(re.search(r"part-(\d+)-", file.name)[1])
        for file in list_table_files(table, "")
    ]
    assert sorted(task_ids) == list(range(20))
    assert to_multiset(table.read()) == to_multiset(rows * 2)


def test_compaction_skips_files_at_target_size(spark, fragmented):
    fragmented.append(create_df(spark, [event(n, f"u{n}") for n in range(5000)]))
    size, largest_file = max(
        (size, file) for file, size in fragmented.files("2024-01-30").items()
    )
    compact_days(fragmented, LAST_DAY, target_bytes=size)
    assert largest_file in fragmented.files("2024-01-30")
    assert len(fragmented.files("2024-01-30")) == 2
    assert fragmented.read().count() == len(ROWS) + 5000


@pytest.mark.parametrize(
    ("target", "after"),
    [("*/_pending/*", 0), ("*/event_date=*", 1), ("*/_retired/*", 4)],
)
def test_interrupted_compaction_recovers_without_data_loss_or_duplicates(
    fragmented, target, after
):
    with crash_on_move(target, after):
        compact_days(fragmented, LAST_DAY)
    compact_days(fragmented, LAST_DAY)
    assert to_multiset(fragmented.read()) == to_multiset(ROWS)
    assert [len(fragmented.files(day)) for day in fragmented.partitions()] == [1, 1, 3]


@pytest.mark.parametrize(
    ("target", "after"),
    [("*/increments/_pending/*", 0), ("*/increments/day=*", 1), ("*/_retired/*", 2)],
)
def test_interrupted_expiry_counts_each_event_exactly_once(
    spark, store, fragmented, target, after
):
    increments = store.table("increments", HOURLY_LAYOUT)
    retained_files = list_table_files(fragmented, f"event_date={LAST_DAY}")
    with crash_on_move(target, after):
        expire_days(fragmented, increments, LAST_DAY)
    fragmented.append(create_df(spark, [event(7, "late")]))
    for _ in range(2):
        expire_days(fragmented, increments, LAST_DAY)
        assert list_table_files(fragmented, "") == retained_files
        assert sum(row.event_count for row in increments.read().collect()) == 7


def test_compaction_after_interrupted_expiry_does_not_double_count(store, fragmented):
    with crash_on_move("*/_retired/*"):
        expire_days(fragmented, store.increments, LAST_DAY)
    compact_days(fragmented, LAST_DAY)
    expire_days(fragmented, store.increments, LAST_DAY)
    assert sum(
        row.event_count for row in store.increments.read().collect()
    ) + fragmented.read().count() == len(ROWS)


def test_repeated_trial_setup_leaves_catalog_unchanged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "DEFAULT_NAMESPACE", "trial_setup")
    Store(spark, str(tmp_path / "store"), "trial_setup").create()
    namespaces = spark.catalog.listDatabases()
    summary_df = storage.create_analytics_store(
        spark, write_dataset(tmp_path, user_events=[event(), event()])
    )
    counts = dict(collect_tuples(summary_df.select("table_name", "row_count")))
    assert counts == {"user_events": 2, "engagement_kpis": 0, "hourly_engagement": 1}
    assert spark.catalog.listDatabases() == namespaces


def test_concurrent_trial_setups_both_succeed_and_only_one_registers_namespace(
    spark, tmp_path, monkeypatch
):
    barrier = Barrier(2, timeout=60)
    data_dir = write_dataset(tmp_path, user_events=[event()])

    def create_workspace_after_barrier(*args) -> str:
        barrier.wait()
        return new_workspace(*args)

    monkeypatch.setattr(storage, "DEFAULT_NAMESPACE", "raced_for")
    monkeypatch.setattr(storage, "new_workspace", create_workspace_after_barrier)
    create_store = partial(storage.create_analytics_store, spark, data_dir)
    for summary_df in run_concurrently(spark, create_store, create_store):
        assert (
            dict(collect_tuples(summary_df.select("table_name", "row_count")))[
                "user_events"
            ]
            == 1
        )
    assert [
        namespace.name for namespace in spark.catalog.listDatabases("raced_for*")
    ] == ["raced_for"]
    with pytest.raises(NamespaceConflictError):
        create_store(str(tmp_path / "elsewhere"))
