"""Event table maintenance: deduplication, small-file compaction and partition expiration."""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtide.functions.measures import known
from watchtide.operators.reports import control_totals
from watchtide.operators.rollups import hourly_engagement
from watchtide.operators.skew import count_row_occurrences
from watchtide.schema import EVENTS
from watchtide.sources.files import generate_unique_name
from watchtide.sources.scratch import materialize
from watchtide.sources.table import ParquetTable

TARGET_FILE_BYTES = 256 * 2**20

# Size-tiered compaction between batches: the file count that triggers a merge, and the size at which files are skipped.
FILES_PER_FOLD, FOLDED_FILE_BYTES = 8, 8 * 2**20


def dedup_events(events: DataFrame) -> DataFrame:
    """Return one row per distinct event, with its occurrence count in ``copies``.

    Ids are not unique, so rows are duplicates only if all columns match. ``id_shared`` flags events whose id is
    also used by a different event. A first pass over the ids limits the full comparison to rows with repeated ids.
    """
    duplicate_ids = materialize(events.groupBy("event_id").count().filter("count > 1"))
    unique_id_events = events.join(duplicate_ids, "event_id", "anti").selectExpr(
        *EVENTS, "1L AS copies", "false AS id_shared"
    )
    duplicate_id_events = count_row_occurrences(
        events.join(duplicate_ids, "event_id"), [*EVENTS, "count"]
    )
    id_shared = known("event_id") & (F.col("copies") < F.col("count"))
    return unique_id_events.unionByName(
        duplicate_id_events.select(*EVENTS, "copies", id_shared.alias("id_shared"))
    )


def compact_days(
    table: ParquetTable, before: date, target_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact small files in partitions before a cutoff date into sorted files, and return the rewritten days.

    Files of at least half the target size are skipped, so a few late events do not trigger a full partition
    rewrite. Each output file gets its own task, so no task sorts more than one target-sized file's worth of rows.
    """
    table.recover()
    # Rows from an interrupted expiration may already be in the rollup, and must stay in the files its manifest lists.
    expiring_files = {
        file for files in _get_pending_expirations(table).values() for file in files
    }
    files_to_compact, output_file_counts = [], {}
    for day in (day for day in table.partitions() if day < before.isoformat()):
        file_sizes = table.files(day)
        small_files = {
            file: size
            for file, size in file_sizes.items()
            if size < target_bytes / 2 and file not in expiring_files
        }
        if len(small_files) > 1:
            files_to_compact += small_files
            output_file_counts[day] = math.ceil(
                sum(small_files.values()) / target_bytes
            )
    if output_file_counts:
        stored = table.read_files(files_to_compact)
        day = F.expr(table.layout.partitioning.expression)
        # Hashing the source file and row index distributes even identical rows, and is deterministic across retries.
        file_index = F.pmod(
            F.xxhash64("_metadata.file_name", "_metadata.row_index"),
            _date_map_literal(output_file_counts)[day],
        )
        partition_offsets = dict(
            zip(
                output_file_counts,
                accumulate(output_file_counts.values(), initial=0),
                strict=False,
            )
        )
        partition_id = (_date_map_literal(partition_offsets)[day] + file_index).cast(
            "int"
        )
        table.replace(
            stored,
            stored.repartitionById(sum(output_file_counts.values()), partition_id),
            spread=False,
        )
    return list(output_file_counts)


def compact_partial_aggregates(
    table: ParquetTable,
    partitions: Iterable[str],
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge the partial aggregates in small files once a partition has enough files in the same size tier.

    Size tiering keeps write amplification logarithmic, however large the table is.
    """
    tiers = defaultdict(list)
    for partition in partitions:
        for file, size in table.files(partition).items():
            if size < FOLDED_FILE_BYTES:
                tiers[partition, int(math.log(size, FILES_PER_FOLD))].append(file)
    if files_to_compact := [
        file
        for files in tiers.values()
        if len(files) >= FILES_PER_FOLD
        for file in files
    ]:
        stored = table.read_files(files_to_compact)
        table.replace(stored, combine(stored))


def compaction_report(
    table: ParquetTable, before: date, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact partitions before a cutoff date, and return every day's control totals and before/after file counts."""
    table.recover()
    files_before = {day: len(table.files(day)) for day in table.partitions()}
    compacted_days = compact_days(table, before, target_bytes)
    files_after = files_before | {day: len(table.files(day)) for day in compacted_days}
    day = F.col("event_date")
    totals = control_totals(table.read(), "event_date")
    return totals.select(
        day,
        (day < before).alias("compacted"),
        *totals.columns[1:],
        _date_map_literal(files_before)[day].alias("files_before"),
        _date_map_literal(files_after)[day].alias("files_after"),
    )


def expire_days(events: ParquetTable, increments: ParquetTable, before: date) -> None:
    """Expire raw events before a cutoff date, appending their hourly counts to ``increments``.

    The files to expire are first recorded in a manifest, and are removed from the table only after their counts
    are committed to the rollup. Retrying an interrupted run therefore counts every event exactly once.
    """
    events.recover()
    _complete_pending_expirations(events, increments)
    events.folder.create(f"_expired_before/{before.isoformat()}")
    expired = events.read(
        day for day in events.partitions() if day < before.isoformat()
    )
    if files := events.files_behind(expired):
        change_id = generate_unique_name("expiry")
        events.folder.write_text(f"_expiring/{change_id}", json.dumps(files))
        increments.append(hourly_engagement(expired), change_id)
        _complete_pending_expirations(events, increments)


def first_unexpired_day(events: ParquetTable) -> date:
    """Return the latest expiration cutoff. Earlier partitions hold only events that arrived after expiration."""
    return max(
        map(date.fromisoformat, events.folder.names("_expired_before")),
        default=date.min,
    )


def _date_map_literal(values_by_day: dict[str, int]) -> Column:
    """Build a ``MAP<DATE, BIGINT>`` literal from a dict keyed by ISO date."""
    entries = ", ".join(
        f"DATE '{day}', {value}" for day, value in values_by_day.items()
    )
    return F.expr(f"CAST(map({entries}) AS MAP<DATE, BIGINT>)")


def _get_pending_expirations(events: ParquetTable) -> dict[str, list[str]]:
    """Return the files listed in each pending expiration manifest, keyed by change id."""
    change_ids = events.folder.names("_expiring")
    return {
        change_id: json.loads(events.folder.read_text(f"_expiring/{change_id}"))
        for change_id in change_ids
    }


def _complete_pending_expirations(
    events: ParquetTable, increments: ParquetTable
) -> None:
    """Close all pending manifests, retiring their files only if their counts were committed to the rollup."""
    for change_id, files in _get_pending_expirations(events).items():
        if increments.has_applied(change_id):
            events.retire(files)
        events.folder.move(f"_expiring/{change_id}", f"_applied/{change_id}")
