"""Event loading steps shared by batch loads and streaming ingestion.

A ``change_id`` identifies a load and makes it idempotent: retrying with the same id completes any unfinished
writes and skips those already applied.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtide.functions.times import (
    HOUR,
    truncate_to_seconds,
    epoch_hours_to_dates,
    to_utc_ntz,
    period_start,
)
from watchtide.operators import codec
from watchtide.operators.matching import (
    compare_with_stored,
    get_epoch_hours,
    prefilter_with_bloom,
)
from watchtide.operators.rollups import (
    first_seen_increments,
    hourly_engagement,
    hourly_members,
    merge_hourly,
)
from watchtide.schema import EVENT_FIELDS, TEXT_FIELDS
from watchtide.session import cached
from watchtide.sources.json_lines import read_json_lines
from watchtide.sources.store import HourlyRollup, Store

_DIGEST_BACKFILL_CHANGE_ID = "stored-events"


def conform_events(events: DataFrame) -> DataFrame:
    """Normalize events from another table to match decoder output: no null strings, and whole-second timestamps.

    A null timestamp fails the job, because the event cannot be assigned to a date partition.
    """
    timestamp = F.col("timestamp")
    if dict(events.dtypes)["timestamp"] == "timestamp":
        timestamp = to_utc_ntz(timestamp)
    validated_timestamp = F.coalesce(
        truncate_to_seconds(timestamp), F.raise_error("an event has no timestamp")
    )
    return events.fillna("", list(TEXT_FIELDS)).withColumn(
        "timestamp", validated_timestamp
    )


def insert_events(
    store: Store, events: DataFrame, change_id: str | None = None
) -> None:
    """Append events without deduplicating, and update the hourly rollup and digest index where enabled."""
    # Write the deduplication lookup table last, so that a retry identifies the same events as new.
    if store.hourly_rollup is HourlyRollup.EXACT:
        _upsert_hourly(store, events, change_id)
    elif store.hourly_rollup is HourlyRollup.SUMMING:
        store.hourly.append(hourly_engagement(events), change_id)
    store.events.append(events, change_id)
    if store.digests.has_applied(_DIGEST_BACKFILL_CHANGE_ID):
        store.digests.append(_hourly_digests(events), change_id)
    store.sync_catalog()


def enable_digest_index(store: Store) -> None:
    """Backfill the hourly index of SHA-256 event digests, which subsequent inserts keep up to date."""
    if not store.digests.has_applied(_DIGEST_BACKFILL_CHANGE_ID):
        store.digests.append(
            _hourly_digests(store.events.read()), _DIGEST_BACKFILL_CHANGE_ID
        )


def insert_new_events(
    store: Store, events: DataFrame, change_id: str | None = None
) -> None:
    """Insert events, deduplicating on all nine fields within the batch and against stored rows.

    Scans the batch's date partitions unless ``enable_digest_index`` was called for the store. With the index, only
    the digests for the batch's hours are read, and expired or purged events are not reinserted either.
    """
    has_digest_index = store.digests.has_applied(_DIGEST_BACKFILL_CHANGE_ID)
    lookup_table, find_new_events = (
        (store.digests, _find_new_events_by_digest)
        if has_digest_index
        else (store.events, _find_new_events_by_scan)
    )
    if not lookup_table.has_applied(change_id):
        with cached(find_new_events(store, events.select(*EVENT_FIELDS))) as new_events:
            insert_events(store, new_events, change_id)


def load_messages(
    store: Store,
    messages: DataFrame,
    change_id: str | None = None,
    *,
    only_new: bool = False,
) -> None:
    """Validate a batch of messages, insert the valid events and quarantine the rejected messages."""
    with cached(
        codec.clear_accepted_payloads(codec.decode_messages(messages))
    ) as decoded:
        load_decoded(store, decoded, change_id, only_new=only_new)


def load_event_files(
    store: Store,
    input_dir: str,
    change_id: str | None = None,
    *,
    only_new: bool = False,
) -> None:
    """Backfill from a directory of JSON Lines files with one message per line."""
    load_messages(
        store, read_json_lines(store.spark, input_dir), change_id, only_new=only_new
    )


def load_decoded(
    store: Store,
    decoded: DataFrame,
    change_id: str | None = None,
    *,
    only_new: bool = False,
) -> None:
    """Load already decoded messages as ``load_messages`` does. The input is evaluated more than once."""
    insert = insert_new_events if only_new else insert_events
    insert(store, codec.filter_accepted(decoded).drop("event_date"), change_id)
    store.quarantine.append(codec.rejected(decoded), change_id)


def _event_digest() -> Column:
    fields = (
        F.col(name).cast(data_type).alias(name)
        for name, data_type in EVENT_FIELDS.items()
    )
    return F.unhex(
        F.sha2(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), 256)
    ).alias("digest")


def _hourly_digests(events: DataFrame) -> DataFrame:
    return events.select(
        period_start("timestamp", HOUR).alias("hour"), _event_digest()
    ).distinct()


def _find_new_events_by_digest(store: Store, events: DataFrame) -> DataFrame:
    stored_digests = prefilter_with_bloom(
        store.digests.read_hours(get_epoch_hours(events)),
        events.select(_event_digest()),
        ["digest"],
    )
    return (
        events.distinct()
        .select("*", _event_digest())
        .join(stored_digests, "digest", "anti")
        .select(*EVENT_FIELDS)
    )


def _find_new_events_by_scan(store: Store, events: DataFrame) -> DataFrame:
    stored = store.events.covering(epoch_hours_to_dates(get_epoch_hours(events)))
    return compare_with_stored(events, stored).filter("unseen").select(*EVENT_FIELDS)


def _upsert_hourly(store: Store, events: DataFrame, change_id: str | None) -> None:
    """Upsert events into the exact rollup, reading only the affected hours' members, which outlive the raw events."""
    if store.members.has_applied(change_id) or not (hours := get_epoch_hours(events)):
        return
    if not store.members.has_history() and store.events.partitions():
        store.members.append(hourly_members(store.events.read()).distinct())
    store.hourly.recover()
    with cached(
        compare_with_stored(hourly_members(events), store.members.read_hours(hours))
    ) as batch_members:
        stored = store.hourly.read(epoch_hours_to_dates(hours))
        store.hourly.replace(
            stored,
            merge_hourly(stored.unionByName(first_seen_increments(batch_members))),
            change_id,
        )
        store.members.append(batch_members.filter("unseen"), change_id)
