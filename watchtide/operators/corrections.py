"""Data corrections for a store: rebuilding rollups and purging accounts.

Rollups for days whose raw events have expired cannot be recomputed, so both operations leave them unchanged.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtide.operators.maintenance import first_unexpired_day
from watchtide.operators.rollups import (
    engagement_kpis,
    hourly_engagement,
    hourly_members,
)
from watchtide.schema import HOURLY_KEY, KPI_KEY
from watchtide.session import run_concurrently
from watchtide.sources.scratch import materialize
from watchtide.sources.store import Store
from watchtide.sources.table import ParquetTable

_EVENT_DATE_EXPR = "CAST(CAST(timestamp AS DATE) AS STRING)"


def rebuild_rollups(
    store: Store, start_date: date = date.min, end_date: date = date.max
) -> date:
    """Recompute the hourly rollup and KPIs for a date range from stored events, and return the effective start date.

    The rebuild starts at the later of ``start_date`` and the first unexpired day. While the KPI stream is running,
    ``end_date`` must be a day whose windows it has already closed.
    """
    _recover_tables(store)
    start_date = max(start_date, first_unexpired_day(store.events))
    start = start_date.isoformat()
    end = end_date.isoformat()
    events = store.events.covering_since(start_date).filter(
        F.expr(_EVENT_DATE_EXPR).between(start, end)
    )

    def make_replace_task(table: ParquetTable, rows: DataFrame):
        return lambda: table.replace(
            table.read(day for day in table.partitions() if start <= day <= end), rows
        )

    tasks = [
        make_replace_task(store.hourly, hourly_engagement(events)),
        make_replace_task(store.kpis, engagement_kpis(events)),
    ]
    if store.members.has_history():
        tasks.append(
            make_replace_task(store.members, hourly_members(events).distinct())
        )
    run_concurrently(store.spark, *tasks)
    store.sync_catalog()
    return start_date


def purge_accounts(store: Store, accounts: DataFrame) -> None:
    """Remove all events for each ``user_id`` in ``accounts`` from the event table and the rollups.

    Only affected days are rewritten. Events are deleted last, so rerunning an interrupted purge completes it.
    """
    _recover_tables(store)
    user_ids = materialize(accounts.select("user_id").distinct())
    events_to_purge = store.events.read().join(user_ids, "user_id", "semi")
    affected_days = events_to_purge.selectExpr(
        "collect_set(CAST(event_date AS STRING))", f"collect_set({_EVENT_DATE_EXPR})"
    )
    partition_days, event_time_days = affected_days.first()
    retention_start = first_unexpired_day(store.events).isoformat()
    if days := [day for day in event_time_days if day >= retention_start]:
        remaining_events = (
            store.events.covering(days)
            .filter(F.expr(_EVENT_DATE_EXPR).isin(days))
            .join(user_ids, "user_id", "anti")
        )
        rollups = (
            (store.hourly, hourly_engagement, HOURLY_KEY),
            (store.kpis, engagement_kpis, KPI_KEY),
        )
        for table, rollup, key in rollups:
            existing = table.read(days)
            table.replace(
                existing, rollup(remaining_events).join(existing, list(key), "semi")
            )
        if store.members.has_history():
            store.members.replace(
                store.members.read(days), hourly_members(remaining_events).distinct()
            )
    if partition_days:
        existing = store.events.read(partition_days)
        store.events.replace(existing, existing.join(user_ids, "user_id", "anti"))
    store.sync_catalog()


def _recover_tables(store: Store) -> None:
    for table in (*store.main_tables.values(), store.members):
        table.recover()
