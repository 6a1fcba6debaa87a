"""End-to-end CLI tests, from store setup through maintenance."""

import pytest
from pyspark.errors import AnalysisException

from tests.odd_data import write_dataset
from tests.support import to_multiset, event, create_df, make_message, collect_tuples
from watchtide.cli import main
from watchtide.functions.times import DAY
from watchtide.operators.rollups import engagement_kpis
from watchtide.plans.catalog import all_plans

OLD_EVENTS = [event(-40 * DAY, "early"), event(0, "early")]
NEW_EVENTS = [event(1), event(2, action="like"), event(100)]


@pytest.fixture
def data_dir(tmp_path):
    messages = [make_message(offset, row) for offset, row in enumerate(NEW_EVENTS)]
    return write_dataset(
        tmp_path / "data",
        user_events=OLD_EVENTS,
        outbound_events=NEW_EVENTS,
        event_messages=messages,
    )


@pytest.fixture
def printed_rows(spark, capsys):
    """Return a helper that runs a CLI command and parses the printed table into rows."""

    def run(*args) -> list[list[str]]:
        main([str(arg) for arg in args])
        lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [line.replace(" ", "").split("|")[1:-1] for line in lines[1:]]

    return run


def test_store_load_query_and_maintenance_commands(
    printed_rows, store, data_dir, tmp_path
):
    store_args = ("--store", store.folder.location)
    topic_args = ("--topic", tmp_path / "topic")
    printed_rows("setup", *store_args, "--namespace", "by_command")
    for _ in range(2):
        printed_rows(
            "load",
            *store_args,
            "--events",
            f"{data_dir}/user_events.parquet",
            "--id",
            "history",
        )
    printed_rows(
        "publish", *topic_args, "--events", f"{data_dir}/outbound_events.parquet"
    )
    printed_rows("stream", "ingest", *store_args, *topic_args)
    printed_rows("stream", "ingest-dashboard", *store_args, *topic_args)
    assert printed_rows("report", "action_counts", *store_args) == [
        ["view", "4"],
        ["like", "1"],
    ]
    top_content = printed_rows(
        "report", "top_content", *store_args, "--as-of", "2024-01-30T13:00"
    )
    assert top_content == [["c1", "3", "1", "0", "0", "33.33"]]

    printed_rows("compact", *store_args)
    printed_rows("expire", *store_args, "--before", "2024-01-01")
    printed_rows("rebuild", *store_args, "--since", "2024-01-01")
    assert len(store.events.read().inputFiles()) == 1
    assert to_multiset(store.kpis.read()) == to_multiset(
        engagement_kpis(store.events.read())
    )
    statement = """SELECT sum(event_count), (SELECT count(*) FROM by_command.user_events)
        FROM by_command.hourly_engagement"""
    assert printed_rows("sql", *store_args, "--namespace", "by_command", statement) == [
        ["5", "4"]
    ]
    max_events = printed_rows(
        "sql",
        *store_args,
        "--namespace",
        "by_command",
        "SELECT max(events) FROM action_counts",
    )
    assert max_events == [["3"]]


def test_ingest_resumes_from_take_over_offsets(printed_rows, store, data_dir):
    common_args = (
        "--store",
        store.folder.location,
        "--topic",
        f"{data_dir}/event_messages.parquet",
    )
    group_args = (
        "--commits",
        f"{data_dir}/offset_commits.parquet",
        "--group",
        "g",
        "--start-time",
        "2024-01-01",
    )
    assert printed_rows("take-over", *common_args, *group_args) == [
        ["0", "NULL", "0", "3", "3", "2"]
    ]
    printed_rows("stream", "ingest", *common_args)
    printed_rows("load", *common_args, "--only-new")
    assert to_multiset(store.events.read()) == to_multiset(NEW_EVENTS)


def test_run_writes_plan_output(spark, data_dir, tmp_path):
    main(
        [
            "run",
            "action_counts",
            "--data",
            data_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert collect_tuples(spark.read.parquet(str(tmp_path / "result"))) == [("view", 2)]


def test_run_queries_store_as_of_timestamp(spark, printed_rows, store):
    store.events.append(create_df(spark, OLD_EVENTS + NEW_EVENTS))
    rows = printed_rows(
        "run",
        "platform_breakdown",
        "--data",
        store.folder.location,
        "--as-of",
        "2023-12-21T18:00",
    )
    assert rows == [["web", "1", "1", "100.0"]]


def test_missing_path_raises_error(printed_rows, tmp_path):
    with pytest.raises(SystemExit, match="no store"):
        printed_rows("report", "top_content", "--store", tmp_path / "missing")
    for command in (["load"], ["stream", "ingest"]):
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            printed_rows(
                *command, "--store", tmp_path / "store", "--topic", tmp_path / "missing"
            )


def test_lists_all_plans_with_descriptions(capsys):
    main(["plans"])
    assert list(
        dict(line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines())
    ) == list(all_plans())
