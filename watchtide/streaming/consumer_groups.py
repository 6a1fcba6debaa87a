"""Ingest as a named consumer group, starting the source from the group's committed offsets.

A batch's offsets are committed to the store after its events. An instance that resumes from its own checkpoint is
exactly-once; a new one reprocesses the last batch if its predecessor failed between the write and the offset commit.
"""

from datetime import datetime
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchtide.functions.measures import sums
from watchtide.functions.times import timestamp_lit, utc_now
from watchtide.operators import codec
from watchtide.operators.offsets import committed_offsets, end_offsets
from watchtide.schema import OFFSET_COMMITS
from watchtide.sources.store import Store
from watchtide.sources.table import Layout, ParquetTable, partition_by_day
from watchtide.sources.topics import EARLIEST, Offsets, Topic
from watchtide.streaming.batches import Run
from watchtide.streaming.ingest import start_ingest

_COUNTER_COLUMNS = ("skipped", "consumed", "stored")
_COMMIT_LOG_COLUMNS = OFFSET_COMMITS | dict.fromkeys(
    ("committed_offset", *_COUNTER_COLUMNS), "bigint"
)


def start_group_member(
    topic: Topic,
    store: Store,
    run: Run,
    group: str,
    joined_at: datetime | None = None,
    until: datetime | None = None,
) -> StreamingQuery:
    """Start ingesting from the group's committed offsets in the store.

    A group with no commits starts at the topic's end offsets, either current or as of ``joined_at``. With ``until``,
    the instance reads only up to the end offsets as of that time.
    """
    if not _get_group_offsets(recorded_commits(store), group):
        _append_commits(
            store, group, end_offsets(topic.read(), joined_at or datetime.max)
        )
    starting_offsets = _get_group_offsets(recorded_commits(store), group)
    messages = topic.stream(starting_offsets)
    if until is not None:
        ending_offsets = dict(end_offsets(topic.read(), until).collect())
        messages = messages.filter(
            F.col("log_offset") < _lookup_partition_offset(ending_offsets)
        )
    return _ingest_and_commit(messages, store, run, group, starting_offsets)


def start_group_ingest(
    topic: Topic,
    store: Store,
    run: Run,
    commits: DataFrame,
    group: str,
    start_time: datetime,
) -> StreamingQuery:
    """Resume a group from offsets committed by an external system, skipping already consumed messages.

    Partitions with no committed offset start with the messages appended at or after ``start_time``.
    Skipped messages are counted once, from their metadata alone.
    """
    starting_offsets = _get_group_offsets(commits, group)
    should_consume = F.coalesce(
        F.col("log_offset") >= _lookup_partition_offset(starting_offsets),
        F.col("appended_at") >= timestamp_lit(start_time),
    )
    skipped_counts = _aggregate_by_partition(
        topic.read(), starting_offsets, F.count_if(~should_consume).alias("skipped")
    )
    _append_commits(
        store, group, skipped_counts, f"take-over-{sha256(group.encode()).hexdigest()}"
    )
    earliest_offsets = {
        row["topic_partition"]: EARLIEST
        for row in group_progress(store, group).collect()
    }
    return _ingest_and_commit(
        topic.stream(earliest_offsets | starting_offsets).filter(should_consume),
        store,
        run,
        group,
        starting_offsets,
    )


def recorded_commits(store: Store) -> DataFrame:
    """Return the offsets committed by ingest, with the ``OFFSET_COMMITS`` schema."""
    return (
        ledger(store).read().filter(F.isnotnull("next_offset")).select(*OFFSET_COMMITS)
    )


def group_progress(store: Store, group: str) -> DataFrame:
    """Return the group's starting offset, skipped/consumed/stored counts and last offset per topic partition."""
    return (
        ledger(store)
        .read()
        .filter(F.col("group_id") == group)
        .groupBy("topic_partition", "committed_offset")
        .agg(*sums(*_COUNTER_COLUMNS), (F.max("next_offset") - 1).alias("last_offset"))
    )


def ledger(store: Store) -> ParquetTable:
    """Return the offset commit log for all groups, which includes message counts for each commit."""
    return store.table(
        "consumer_progress",
        Layout(_COMMIT_LOG_COLUMNS, partitioning=partition_by_day("committed_at")),
    )


def _ingest_and_commit(
    messages: DataFrame, store: Store, run: Run, group: str, starting_offsets: Offsets
) -> StreamingQuery:
    def commit_offsets(decoded: DataFrame, change_id: str) -> None:
        consumed_count = F.count("*").alias("consumed")
        stored_count = F.count_if(codec.is_accepted()).alias("stored")
        next_offset = (F.max("log_offset") + 1).alias("next_offset")
        _append_commits(
            store,
            group,
            _aggregate_by_partition(
                decoded, starting_offsets, consumed_count, stored_count, next_offset
            ),
            change_id,
        )

    return start_ingest(messages, store, run, after_batch=commit_offsets)


def _append_commits(
    store: Store, group: str, commits: DataFrame, change_id: str | None = None
) -> None:
    defaults = {
        "next_offset": F.lit(None),
        "committed_offset": F.lit(None),
        **dict.fromkeys(_COUNTER_COLUMNS, F.lit(0)),
    }
    extra_cols = {
        name: value for name, value in defaults.items() if name not in commits.columns
    }
    extra_cols |= {"group_id": F.lit(group), "committed_at": timestamp_lit(utc_now())}
    ledger(store).append(commits.withColumns(extra_cols), change_id)


def _get_group_offsets(commits: DataFrame, group: str) -> dict[int, int]:
    return dict(
        committed_offsets(commits.filter(F.col("group_id") == group))
        .drop("group_id")
        .collect()
    )


def _aggregate_by_partition(
    messages: DataFrame, starting_offsets: Offsets, *aggregates: Column
) -> DataFrame:
    return (
        messages.groupBy("topic_partition")
        .agg(*aggregates)
        .withColumn("committed_offset", _lookup_partition_offset(starting_offsets))
    )


def _lookup_partition_offset(offsets: Offsets) -> Column:
    """Look up the offset for each row's topic partition, or null if it has none."""
    entries = ", ".join(
        f"{partition}L, {offset}L" for partition, offset in offsets.items()
    )
    return F.expr(f"CAST(map({entries}) AS MAP<BIGINT, BIGINT>)[topic_partition]")
