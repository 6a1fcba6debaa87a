"""Publish events to the ingest topic."""

from pyspark.sql import DataFrame

from watchtide.operators.codec import encode_events
from watchtide.sources.topics import Topic
from watchtide.streaming.batches import Run, for_each_batch


def publish_events(events: DataFrame, topic: Topic, run: Run | None = None) -> None:
    """Publish batch or streaming events as JSON messages keyed by user, blocking until all are delivered.

    A streaming DataFrame requires ``run`` so that it can resume from a checkpoint.
    """
    messages = encode_events(events)
    if not events.isStreaming:
        topic.send(messages)
    elif run is None:
        raise ValueError("publishing a stream needs a progress folder")
    else:
        for_each_batch(messages, run, topic.send).awaitTermination()
