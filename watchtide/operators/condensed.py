"""Pre-aggregate recent events for the dashboard, so that a refresh reads only new event files.

A pre-aggregated row resembles an event, with nulls in the columns outside its grain. It represents ``weight`` events
and holds their latest timestamp and total duration. Minute and hour rows only record that a user was active, and
have zero weight. This keeps counts exact for a trailing window that starts at any second.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtide.functions.measures import sums
from watchtide.functions.times import (
    EPOCH,
    HOUR,
    MINUTE,
    as_utc,
    epoch_seconds,
    from_epoch_seconds,
)
from watchtide.operators.maintenance import compact_partial_aggregates
from watchtide.sources.store import Store
from watchtide.sources.table import Layout, Partitioning

WEIGHT = "weight"

# Grouping keys for each grain. The `files` grain tracks which event files have been processed.
GRAINS = {
    "files": ("file",),
    "seconds": ("second", "action"),
    "minutes": ("minute", "user_id"),
    "hours": ("hour", "user_id"),
    "videos": ("event_date", "content_id", "action"),
    "users": ("event_date", "user_id", "action", "platform", "region", "timed"),
}
_KEY_COLUMNS = {
    **dict.fromkeys(
        ("file", "user_id", "content_id", "action", "platform", "region"), "string"
    ),
    **dict.fromkeys(("second", "minute", "hour"), "bigint"),
    "event_date": "date",
    "timed": "boolean",
}
_AGGREGATE_COLUMNS = dict.fromkeys(
    ("last_second", WEIGHT, "duration_seconds"), "bigint"
)
_LAYOUT = Layout(
    {"grain": "string", **_KEY_COLUMNS, **_AGGREGATE_COLUMNS},
    ("last_second",),
    Partitioning("grain", "grain"),
)


class PreaggregatedEvents:
    """An aggregate table kept in sync with a store's recent event files, regardless of which job wrote them."""

    def __init__(self, store: Store):
        self._events = store.events
        self._table = store.table("condensed_events", _LAYOUT)

    def follow(self, recent_events: DataFrame) -> None:
        """Sync the table to cover exactly ``recent_events``, which must be read from the event table.

        New files are aggregated and appended. The table is rebuilt only if source files were removed: once a day,
        and after a purge or compaction.
        """
        self._table.recover()
        current_files = set(self._events.files_behind(recent_events))
        processed_files = {
            file for (file,) in self._table.read(["files"]).select("file").collect()
        }
        if not processed_files <= current_files:
            self._table.overwrite(self._condense(sorted(current_files)))
        elif processed_files != current_files:
            self._table.append(self._condense(sorted(current_files - processed_files)))
            compact_partial_aggregates(
                self._table, self._table.partitions(), _merge_partial_aggregates
            )

    def read(self, grains: Sequence[str], since: datetime | None = None) -> DataFrame:
        """Read the given grains, using Parquet statistics to skip rows whose last event is before ``since``."""
        rows = self._table.read(grains)
        if since is not None:
            rows = rows.filter(
                F.col("last_second") >= (as_utc(since) - EPOCH) // timedelta(seconds=1)
            )
        return rows.drop("second", "minute", "hour").withColumn(
            "timestamp", from_epoch_seconds(F.col("last_second"))
        )

    def _condense(self, files: Sequence[str]) -> DataFrame:
        if not files:
            return self._table.read([])
        second = epoch_seconds("timestamp")
        events = self._events.read_files(files).select(
            "*",
            F.substring_index("_metadata.file_path", "/", -2).alias("file"),
            second.alias("second"),
            F.floor(second / MINUTE).alias("minute"),
            F.floor(second / HOUR).alias("hour"),
            F.isnotnull("duration_seconds").alias("timed"),
        )
        grain = F.col("grain")
        keys = (
            F.when(
                grain.isin([g for g in GRAINS if key in GRAINS[g]]), F.col(key)
            ).alias(key)
            for key in _KEY_COLUMNS
        )
        return _merge_partial_aggregates(
            events.withColumn("grain", F.explode(F.lit(list(GRAINS)))).select(
                grain,
                *keys,
                F.col("second").alias("last_second"),
                F.when(grain.isin("minutes", "hours"), 0).otherwise(1).alias(WEIGHT),
                F.when(grain == "users", F.col("duration_seconds")).alias(
                    "duration_seconds"
                ),
            )
        )


def _merge_partial_aggregates(rows: DataFrame) -> DataFrame:
    last_second = F.max("last_second").alias("last_second")
    return rows.groupBy("grain", *_KEY_COLUMNS).agg(
        last_second, *sums(WEIGHT, "duration_seconds")
    )
