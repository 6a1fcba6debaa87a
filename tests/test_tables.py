"""Tests for tables, the store and its catalog entries."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.failures import simulate_process_restart, crash_on_move
from tests.support import to_multiset, list_data_files, event, create_df, collect_tuples
from watchtide.functions.times import DAY
from watchtide.operators.loading import insert_events
from watchtide.schema import EVENTS
from watchtide.sources.files import Folder
from watchtide.sources.store import Store

ROWS = [
    event(day * DAY + second, user)
    for day in range(3)
    for second in (9, 1)
    for user in ("é", "b", "B", "")
]
LATER_ROWS = [event(day * DAY, "later") for day in range(1, 5)]


def test_events_are_partitioned_by_date_and_sorted_by_user_and_timestamp(spark, store):
    store.events.append(create_df(spark, ROWS))
    files = list_data_files(store.events.folder.location)
    days = ("2024-01-30", "2024-01-31", "2024-02-01")
    assert sorted(file.parent.name for file in files) == [
        f"event_date={day}" for day in days
    ]
    for file in files:
        sort_keys = [
            (row["user_id"], row["timestamp"])
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)
    assert to_multiset(spark.read.parquet(store.events.folder.location)) == to_multiset(
        ROWS
    )
    assert len(store.events.read(["2024-01-31"]).inputFiles()) == 1


def test_event_date_defaults_to_timestamp_date(spark, store):
    store.events.append(create_df(spark, ROWS).drop("event_date"))
    assert to_multiset(store.events.read()) == to_multiset(ROWS)


def test_event_time_reads_include_rows_in_other_date_partitions(spark, store):
    store.events.append(
        create_df(spark, [*ROWS, event(2 * DAY, "moved", event_date=date(2020, 1, 1))])
    )
    for df in (
        store.events.covering(["2024-02-01"]),
        store.events.covering_since(date(2024, 2, 1)),
    ):
        assert {str(row.event_date) for row in df.collect()} == {
            "2020-01-01",
            "2024-02-01",
        }


def test_append_evaluates_input_once_and_tracks_misdated_rows(spark, store):
    evaluation_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda: evaluation_count.add(1) or True, "boolean"
    ).asNondeterministic()
    misdated = event(9 * DAY, event_date=date(2020, 1, 1))
    store.events.append(create_df(spark, [*ROWS, misdated]).filter(counting_udf()))
    assert evaluation_count.value == len(ROWS) + 1
    assert to_multiset(store.events.covering(["2024-02-08"])) == to_multiset([misdated])


def test_event_time_reads_find_misdated_rows_after_interrupted_append(spark, store):
    misdated = event(event_date=date(2020, 1, 1))
    with crash_on_move("*/event_date=*"):
        store.events.append(create_df(spark, [misdated]))
    assert to_multiset(store.events.covering(["2024-01-30"])) == to_multiset([misdated])


def test_unwritten_table_is_empty_with_declared_schema(store):
    assert store.events.read().dtypes == list(EVENTS.items())
    assert store.events.read().count() == 0


def test_append_is_idempotent_per_change_id(spark, store):
    for change_id in ("a", "a", "b", None, None):
        store.events.append(create_df(spark, LATER_ROWS), change_id)
    assert to_multiset(store.events.read()) == to_multiset(LATER_ROWS * 4)


@pytest.mark.parametrize(
    ("target", "after"),
    [
        ("*/_pending/*", 0),
        ("*/event_date=*", 0),
        ("*/event_date=*", 3),
        ("*/_retired/*", 1),
        ("*/_applied/*", 0),
    ],
)
def test_interrupted_merge_completes_on_retry(spark, store, monkeypatch, target, after):
    table = store.events
    table.append(create_df(spark, ROWS))
    simulate_process_restart(monkeypatch)

    def merge_later_rows():
        table.merge(create_df(spark, LATER_ROWS), lambda df: df, "change")

    with crash_on_move(target, after):
        merge_later_rows()
    assert to_multiset(table.read()) == to_multiset(
        ROWS if "_pending" in target else ROWS + LATER_ROWS
    )
    merge_later_rows()
    assert to_multiset(table.read()) == to_multiset(ROWS + LATER_ROWS)


def test_replace_preserves_rows_appended_after_read(spark, store):
    store.events.append(create_df(spark, ROWS))
    snapshot_df = store.events.read()
    store.events.append(create_df(spark, LATER_ROWS))
    store.events.replace(snapshot_df, snapshot_df.filter("user_id = 'b'"))
    assert to_multiset(store.events.read()) == to_multiset(
        [row for row in ROWS if row["user_id"] == "b"] + LATER_ROWS
    )


def test_replace_raises_on_write_conflict(spark, store):
    store.events.append(create_df(spark, ROWS))
    stale_df = store.events.read()
    store.events.overwrite(create_df(spark, LATER_ROWS))
    with pytest.raises(RuntimeError, match="another writer"):
        store.events.replace(stale_df, create_df(spark, ROWS))
    assert to_multiset(store.events.read()) == to_multiset(LATER_ROWS)


@pytest.mark.parametrize("change_id", ["", "_hidden", "../outside"])
def test_invalid_change_id_is_rejected(spark, store, change_id):
    with pytest.raises(ValueError, match="change id"):
        store.events.append(create_df(spark, ROWS), change_id)


def test_append_casts_rows_to_declared_schema(spark, store):
    rows = [event(duration_seconds=7)]
    store.events.append(create_df(spark, rows, EVENTS | {"duration_seconds": "bigint"}))
    assert to_multiset(store.events.read()) == to_multiset(rows)


def test_files_from_previous_runs_are_retired_not_deleted(spark, store, monkeypatch):
    store.events.append(create_df(spark, ROWS))
    original_files = {
        file.name for file in list_data_files(store.events.folder.location)
    }
    simulate_process_restart(monkeypatch)
    store.events.overwrite(create_df(spark, ROWS))
    store.events.overwrite(create_df(spark, LATER_ROWS))
    assert to_multiset(store.events.read()) == to_multiset(LATER_ROWS)
    assert {
        file.name for file in list_data_files(store.events.folder.path("_retired"))
    } == original_files


def test_replace_swaps_many_files_in_one_commit(spark, store, monkeypatch):
    events_df = create_df(spark, [event(second) for second in range(400)]).repartition(
        70
    )
    store.events.append(events_df, spread=False)
    simulate_process_restart(monkeypatch)
    store.events.replace(store.events.read(), events_df, spread=False)
    assert (
        len(list_data_files(store.events.folder.location))
        == len(list_data_files(store.events.folder.path("_retired")))
        == 70
    )
    assert to_multiset(store.events.read()) == to_multiset(events_df)


def test_remove_own_rejects_paths_not_created_by_current_run(spark, tmp_path):
    (tmp_path / "precious").mkdir()
    with pytest.raises(ValueError, match="not made by this run"):
        Folder(spark, str(tmp_path)).remove_own("precious")
    assert (tmp_path / "precious").exists()


def test_catalog_tables_reflect_inserts_and_create_is_idempotent(spark, tmp_path):
    store = Store(spark, str(tmp_path / "it's a store"), "shown")
    store.create()
    assert sorted(table.name for table in spark.catalog.listTables("shown")) == sorted(
        store.main_tables
    )
    for expected_count, rows in [
        (len(ROWS), ROWS),
        (len(ROWS + LATER_ROWS), LATER_ROWS),
    ]:
        insert_events(store, create_df(spark, rows))
        assert collect_tuples(spark.sql("SELECT count(*) FROM shown.user_events")) == [
            (expected_count,)
        ]
        assert collect_tuples(
            spark.sql("SELECT sum(event_count) FROM shown.hourly_engagement")
        ) == [(expected_count,)]
    files = list_data_files(store.folder.location)
    store.create()
    assert list_data_files(store.folder.location) == files
    assert to_multiset(spark.table("shown.user_events")) == to_multiset(
        ROWS + LATER_ROWS
    )


def test_create_rejects_namespace_owned_by_another_store(spark, tmp_path):
    Store(spark, str(tmp_path / "first"), "contested").create()
    with pytest.raises(ValueError, match="belongs to the store"):
        Store(spark, str(tmp_path / "second"), "contested").create()
    assert Path(spark.catalog.getDatabase("contested").locationUri).name == "first"
