"""Helpers for running streaming queries as micro-batches with stable change ids."""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from watchtide.sources.files import Folder

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class Run:
    """A job's checkpoint location (``progress``) and trigger interval, such as '10 seconds'.

    Without an interval, the job processes all available data and then stops.
    """

    progress: str
    interval: str | None = None


def for_each_batch(
    stream: DataFrame, run: Run, handler: BatchHandler
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and its change id.

    The id is stable when a batch is replayed after a failure, and unique across queries with different
    checkpoint directories. Tables apply each id only once, which gives the job exactly-once semantics.
    """
    checkpoint_dir = Folder(stream.sparkSession, run.progress)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(checkpoint_dir.read_text("metadata"))["id"]
        handler(batch_df, f"{query_id}-{batch_id}")
        log.info("applied batch %d of %s", batch_id, run.progress)

    trigger = (
        {"processingTime": run.interval} if run.interval else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", run.progress
    )
    return writer.trigger(**trigger).start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            log.debug(
                "still running: %s", [query.id for query in queries if query.isActive]
            )
    finally:
        for query in queries:
            query.stop()
