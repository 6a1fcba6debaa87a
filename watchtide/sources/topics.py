"""Message topics backed by Kafka or by a directory of Parquet files that emulates it.

Both read messages with the ``schema.MESSAGES`` schema and write rows of ``msg_key`` and ``msg_value``.
"""

import json
from collections.abc import Mapping
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtide.functions.times import to_utc_ntz
from watchtide.schema import MESSAGES, to_ddl
from watchtide.sources.table import Layout, ParquetTable

# Offsets keyed by partition, and Kafka's sentinel for the earliest offset.
Offsets = Mapping[int, int]
EARLIEST = -2


class Topic(Protocol):
    """A partitioned log of keyed text messages."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic as a batch DataFrame."""

    def stream(self, starting_offsets: Offsets | None = None) -> DataFrame:
        """Read the topic as a streaming DataFrame, skipping messages before ``starting_offsets`` if given."""

    def send(self, messages: DataFrame, change_id: str | None = None) -> None:
        """Write a batch of messages, blocking until all are persisted."""


class FolderTopic:
    """A topic backed by Parquet files. Sends with the same change id are idempotent."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partitions: int = 8,
        **stream_options: str,
    ):
        self.spark = spark
        self.table = ParquetTable(spark, location, Layout(MESSAGES))
        self.partitions = partitions
        self.stream_options = stream_options

    def read(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(MESSAGES)).parquet(
            self.table.folder.location
        )

    def stream(self, starting_offsets: Offsets | None = None) -> DataFrame:
        location = self.table.folder.location
        if self.table.folder.is_file():
            # The file source only accepts directories and globs, so match a single file with a glob.
            parent, separator, filename = location.rpartition("/")
            location = f"{parent}{separator}{{{filename}}}"
        messages = (
            self.spark.readStream.schema(to_ddl(MESSAGES))
            .options(**self.stream_options)
            .parquet(location)
        )
        # This form allows predicate pushdown, so Parquet can skip data before the starting offsets.
        predicates = [
            f"(topic_partition != {partition} OR log_offset >= {offset})"
            for partition, offset in (starting_offsets or {}).items()
        ]
        return messages.filter(" AND ".join(predicates)) if predicates else messages

    def send(self, messages: DataFrame, change_id: str | None = None) -> None:
        # Offsets need not be contiguous, so each task can assign its own without a shuffle.
        base_offset = (
            self.table.read()
            .agg(F.coalesce(F.max("log_offset") + 1, F.lit(0)))
            .first()[0]
        )
        metadata_cols = {
            "topic_partition": F.pmod(F.xxhash64("msg_key"), F.lit(self.partitions)),
            "log_offset": F.monotonically_increasing_id() + base_offset,
            "appended_at": to_utc_ntz(F.current_timestamp()),
        }
        self.table.append(messages.withColumns(metadata_cols), change_id)


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector. Resending a batch produces duplicates."""

    def __init__(
        self, spark: SparkSession, bootstrap_servers: str, name: str, **options: str
    ):
        self.spark = spark
        self.name = name
        client_options = {"kafka.bootstrap.servers": bootstrap_servers}
        client_options |= {
            key: value for key, value in options.items() if key.startswith("kafka.")
        }
        self.read_options = client_options | {"subscribe": name}
        self.stream_options = (
            self.read_options | {"startingOffsets": "latest"} | options
        )
        self.send_options = {
            "kafka.acks": "all",
            "kafka.retries": "3",
            "topic": name,
        } | client_options

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self.read_options).load()
        )

    def stream(self, starting_offsets: Offsets | None = None) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.format("kafka")
            .options(**self.options_from(starting_offsets))
            .load()
        )

    def options_from(self, starting_offsets: Offsets | None) -> dict[str, str]:
        """Return the streaming source options. If given, ``starting_offsets`` must cover all partitions."""
        return self.stream_options | (
            {"startingOffsets": json.dumps({self.name: starting_offsets})}
            if starting_offsets
            else {}
        )

    def send(self, messages: DataFrame, change_id: str | None = None) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **self.send_options
        ).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema."""
    return records.select(
        F.col("partition").cast("bigint").alias("topic_partition"),
        F.col("offset").alias("log_offset"),
        to_utc_ntz(F.col("timestamp")).alias("appended_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the UTF-8 encoded keys and values expected by the Kafka sink."""
    return messages.select(
        F.col("msg_key").cast("binary").alias("key"),
        F.col("msg_value").cast("binary").alias("value"),
    )


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open a topic from a ``kafka://host:port/name`` URI or a directory path.

    Spark source options go in the query string, as in ``?maxOffsetsPerTrigger=1000000``. By default, a new job
    reads a directory from the beginning and Kafka from the latest offsets.
    """
    location, _, query = uri.partition("?")
    options = dict(parse_qsl(query))
    parts = urlsplit(location)
    if parts.scheme == "kafka":
        return KafkaTopic(spark, parts.netloc, parts.path.strip("/"), **options)
    return FolderTopic(spark, location, **options)
