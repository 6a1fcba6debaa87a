"""Streaming ingest job: validate the topic's messages and write their events exactly once."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchtide.operators import codec
from watchtide.operators.dashboard import (
    last_refresh_table,
    refresh_dashboard_incrementally,
)
from watchtide.operators.loading import enable_digest_index, load_decoded
from watchtide.session import cached
from watchtide.sources.store import Store
from watchtide.streaming.batches import BatchHandler, Run, await_all, for_each_batch
from watchtide.streaming.kpis import start_kpis


def start_ingest(
    messages: DataFrame,
    store: Store,
    run: Run,
    *,
    only_new: bool = False,
    after_batch: BatchHandler | None = None,
) -> StreamingQuery:
    """Append a stream's valid events to the store, regardless of lateness, and quarantine invalid messages.

    With ``only_new``, events are deduplicated against those already stored. The lookup uses the digest index for
    their event-time hours, so retries are detected after any delay and no batch scans the event table.
    ``after_batch`` is called with the decoded messages after they are written and before the batch is committed.
    """
    if only_new:
        enable_digest_index(store)

    def write_batch(batch_df: DataFrame, change_id: str) -> None:
        with cached(batch_df) as decoded:
            load_decoded(store, decoded, change_id, only_new=only_new)
            if after_batch:
                after_batch(decoded, change_id)

    return for_each_batch(
        codec.clear_accepted_payloads(codec.decode_messages(messages)), run, write_batch
    )


def run_ingest_with_kpis(
    messages: DataFrame, store: Store, run: Run, **kpi_options
) -> None:
    """Run the ingest and KPI queries in one application until both terminate or either fails.

    Each resumes from its own checkpoint, in ``ingest`` or ``kpis`` under the configured checkpoint directory.
    """
    ingest_query = start_ingest(
        messages, store, Run(f"{run.progress}/ingest", run.interval)
    )
    try:
        await_all(
            [
                ingest_query,
                start_kpis(
                    messages,
                    store,
                    Run(f"{run.progress}/kpis", run.interval),
                    **kpi_options,
                ),
            ]
        )
    finally:
        ingest_query.stop()


def start_live_dashboard(messages: DataFrame, store: Store, run: Run) -> StreamingQuery:
    """Ingest a message stream and refresh the dashboard after every batch.

    The dashboard is refreshed as of the latest arrival time seen, so a backlog is shown as it was at that time.
    """

    def refresh_dashboard(decoded: DataFrame, change_id: str) -> None:
        if as_of := _latest_arrival(store, decoded):
            refresh_dashboard_incrementally(store, as_of.replace(microsecond=0))

    return start_ingest(messages, store, run, after_batch=refresh_dashboard)


def _latest_arrival(store: Store, messages: DataFrame) -> datetime | None:
    timestamps = messages.select(F.col("appended_at").alias("as_of")).unionByName(
        last_refresh_table(store).read()
    )
    return timestamps.agg(F.max("as_of")).first()[0]
