"""Readers for a dataset: a directory with each Parquet table at ``<table>.parquet`` or ``<table>``.

A store follows the same convention, so the tables it contains can also be read as a dataset.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtide import schema
from watchtide.sources.files import Folder
from watchtide.sources.store import EventTable
from watchtide.sources.topics import FolderTopic


def user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored events."""
    return _read_table(spark, data_dir, "user_events", schema.EVENTS)


def user_events_on(spark: SparkSession, data_dir: str, event_date: date) -> DataFrame:
    """Read the events for one ``event_date``. For a store, this avoids listing other partitions."""
    table = EventTable(spark, f"{data_dir}/user_events")
    if table.has_history():
        return table.read([event_date.isoformat()])
    return user_events(spark, data_dir).filter(F.col("event_date") == event_date)


def user_events_covering(
    spark: SparkSession, data_dir: str, days: list[str]
) -> DataFrame:
    """Read a superset of the events that occurred on ``days``. For a store, unrelated partitions are pruned."""
    table = EventTable(spark, f"{data_dir}/user_events")
    return table.covering(days) if table.has_history() else user_events(spark, data_dir)


def user_events_since(
    spark: SparkSession, data_dir: str, start_date: date
) -> DataFrame:
    """Read a superset of the events whose ``timestamp`` or ``event_date`` is on or after ``start_date``.

    Spark cannot skip files on a TIMESTAMP_NTZ filter, so partitions must be selected by ``event_date``, which can
    differ from the timestamp's date. A store tracks the partitions with such rows. For other tables they are found
    by scanning only the timestamp column, unless the table is a single file, where a full scan is just as fast.
    """
    table = EventTable(spark, _resolve_table_path(spark, data_dir, "user_events"))
    if table.folder.is_file():
        return user_events(spark, data_dir)
    if table.has_history():
        return table.covering_since(start_date)
    events_df = user_events(spark, data_dir)
    partition_in_range = F.col("event_date") >= start_date
    mismatched_df = events_df.filter(
        ~partition_in_range & (F.col("timestamp").cast("date") >= start_date)
    )
    earlier_partitions = [
        F.lit(day).cast("date") for day in table.partitions_of(mismatched_df)
    ]
    return events_df.filter(
        partition_in_range | F.col("event_date").isin(earlier_partitions)
    )


def outbound_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events waiting to be published."""
    return _read_table(spark, data_dir, "outbound_events", schema.EVENT_FIELDS)


def event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event topic's messages."""
    return _read_table(spark, data_dir, "event_messages", schema.MESSAGES)


def event_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Return ``event_messages`` as a topic that can be streamed in place."""
    return FolderTopic(spark, _resolve_table_path(spark, data_dir, "event_messages"))


def offset_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the offsets committed by the topic's consumer groups."""
    return _read_table(spark, data_dir, "offset_commits", schema.OFFSET_COMMITS)


def hourly_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unmerged rows of the summing hourly rollup."""
    return _read_table(spark, data_dir, "hourly_increments", schema.HOURLY_ENGAGEMENT)


def _read_table(
    spark: SparkSession, data_dir: str, table_name: str, columns: schema.Columns
) -> DataFrame:
    return spark.read.schema(schema.to_ddl(columns)).parquet(
        _resolve_table_path(spark, data_dir, table_name)
    )


def _resolve_table_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    folder = Folder(spark, data_dir)
    return folder.path(
        table_name if folder.exists(table_name) else f"{table_name}.parquet"
    )
