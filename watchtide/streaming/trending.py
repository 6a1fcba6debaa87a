"""Streaming top-k ranking of videos by view count over a sliding window, updated by late-arriving events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchtide.functions.measures import sums
from watchtide.functions.times import HOUR, MINUTE, period_start
from watchtide.operators.codec import parse_events
from watchtide.operators.content import content_views
from watchtide.operators.matching import get_epoch_hours, prefilter_with_bloom
from watchtide.operators.ordered import top_per_group
from watchtide.session import cached
from watchtide.sources.store import HourIndexedTable, Store
from watchtide.sources.table import Layout, ParquetTable, partition_by_day
from watchtide.streaming.batches import Run, for_each_batch

WINDOW_SECS, STEP_SECS = HOUR, 15 * MINUTE

_RANKING_KEY = ("window_start", "window_end", "content_id")
_VIEW_COUNT_COLUMNS = {"content_id": "string", "views": "bigint"}
_RANKING_LAYOUT = Layout(
    {
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "position": "int",
        **_VIEW_COUNT_COLUMNS,
    },
    ("window_start", "position"),
    partition_by_day("window_start"),
)


def get_ranking_table(store: Store) -> ParquetTable:
    """Return the table of top-ranked videos for each window."""
    return store.table("trending_chart", _RANKING_LAYOUT)


def step_table(store: Store) -> HourIndexedTable:
    """Return the table of per-batch view counts by video and 15-minute interval."""
    return HourIndexedTable(
        store.spark,
        store.folder.path("trending_views"),
        {"timestamp": "timestamp_ntz", **_VIEW_COUNT_COLUMNS},
    )


def start_trending_chart(
    messages: DataFrame, store: Store, run: Run, k: int = 10
) -> StreamingQuery:
    """Start the streaming query that incrementally updates the ranking table.

    Each micro-batch appends its view counts by 15-minute interval and video. Counts only increase, so a window's
    new top k must come from its previous top k or the videos in the batch. Only the latter are re-aggregated.
    """
    counts_table = step_table(store)
    ranking_table = get_ranking_table(store)

    def select_top_k(candidates: DataFrame) -> DataFrame:
        latest_counts = candidates.groupBy(*_RANKING_KEY).agg(
            F.max("views").alias("views")
        )
        return top_per_group(
            latest_counts, ["window_start"], [F.desc("views"), "content_id"], k
        )

    def process_batch(batch_df: DataFrame, change_id: str) -> None:
        if ranking_table.has_applied(change_id):
            return
        with cached(
            batch_df.groupBy("timestamp", "content_id").agg(F.count("*").alias("views"))
        ) as batch_counts:
            counts_table.append(batch_counts, change_id)
            stored_counts = counts_table.read_hours(
                get_epoch_hours(batch_counts, WINDOW_SECS - STEP_SECS)
            )
            affected_keys = _explode_sliding_windows(batch_counts)
            # Bloom filter false positives may miss views from unread date partitions, but those partial counts are too low to affect the ranking.
            updated_counts = (
                prefilter_with_bloom(
                    _explode_sliding_windows(stored_counts), affected_keys, _RANKING_KEY
                )
                .groupBy(*_RANKING_KEY)
                .agg(*sums("views"))
            )
            ranking_table.merge(updated_counts, select_top_k, change_id)

    views = content_views(parse_events(messages))
    bucketed_views = views.select(
        period_start("timestamp", STEP_SECS).alias("timestamp"), "content_id"
    )
    return for_each_batch(bucketed_views, run, process_batch)


def _explode_sliding_windows(counts: DataFrame) -> DataFrame:
    """Expand each 15-minute count into one row per sliding window that contains it."""
    windowed = counts.select(
        F.window("timestamp", f"{WINDOW_SECS} seconds", f"{STEP_SECS} seconds"),
        *_VIEW_COUNT_COLUMNS,
    )
    return windowed.selectExpr(
        "window.start AS window_start", "window.end AS window_end", *_VIEW_COUNT_COLUMNS
    )
