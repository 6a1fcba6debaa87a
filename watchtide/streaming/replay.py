"""Replay archived messages to a streaming job in arrival order."""

from collections.abc import Callable, Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchtide.functions.times import timestamp_lit
from watchtide.schema import MESSAGES
from watchtide.sources.files import Folder
from watchtide.sources.scratch import temporary_workspace
from watchtide.sources.topics import FolderTopic
from watchtide.streaming.batches import await_all

# Messages compress well but are costly to parse. Small row groups keep all cores busy when a batch has few files.
_ROWS_PER_GROUP = 50_000


class TopicReplay:
    """Replay archived messages into a temporary topic, in batches split at arrival-time cutoffs."""

    def __init__(self, messages: DataFrame, cutoffs: Sequence[datetime]):
        spark = messages.sparkSession
        self._folder = Folder(spark, temporary_workspace(spark, "replay"))
        self._deliveries = len(cutoffs) + 1
        self._folder.create("topic")
        self.topic = FolderTopic(
            spark, self._folder.path("topic"), recursiveFileLookup="true"
        )
        batch_index = sum(
            (
                (F.col("appended_at") >= timestamp_lit(cutoff)).cast("int")
                for cutoff in cutoffs
            ),
            F.lit(0),
        )
        pending_messages = messages.select(*MESSAGES, batch_index.alias("delivery"))
        writer = pending_messages.write.option(
            "parquet.block.row.count.limit", _ROWS_PER_GROUP
        )
        writer.partitionBy("delivery").parquet(self._folder.path("waiting"))

    def deliveries(self) -> Iterator[int]:
        """Publish the next batch to the topic on each iteration and yield its index."""
        for batch_index in range(self._deliveries):
            self._folder.move(f"waiting/delivery={batch_index}", f"topic/{batch_index}")
            yield batch_index

    def feed(self, *jobs: Callable[[DataFrame], StreamingQuery]) -> None:
        """After publishing each batch, start the jobs on the topic's stream and wait for them to finish."""
        stream = self.topic.stream()
        for _ in self.deliveries():
            await_all([start_job(stream) for start_job in jobs])


def compute_arrival_cutoffs(messages: DataFrame, num_batches: int) -> list[datetime]:
    """Return the cutoffs that split the messages' arrival time range into ``num_batches`` equal intervals."""
    min_time, max_time = messages.agg(
        F.min("appended_at"), F.max("appended_at")
    ).first()
    return (
        [
            min_time + (max_time - min_time) * i / num_batches
            for i in range(1, num_batches)
        ]
        if min_time
        else []
    )
