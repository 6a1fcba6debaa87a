"""Compute the seven dashboard reports from one event snapshot and as-of time, and publish them as tables."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchtide.functions.times import EPOCH, timestamp_lit, on_day, within_last
from watchtide.operators import reports
from watchtide.operators.condensed import WEIGHT, PreaggregatedEvents
from watchtide.session import cached, run_concurrently
from watchtide.sources.store import Store
from watchtide.sources.table import Layout, ParquetTable


@dataclass(frozen=True)
class Panel:
    """A dashboard report with its descending sort column, summary measure and optional distinct-count column."""

    report: Callable[..., DataFrame]
    ranked_by: str
    measure: str
    distinct: str | None = None

    def rows(
        self,
        events: DataFrame,
        as_of: datetime,
        exact: bool = True,
        weight: str | None = None,
    ) -> DataFrame:
        """Compute the report and add each row's rank as ``position``."""
        report = partial(self.report, exact=exact) if self.distinct else self.report
        report_df = report(events, as_of, weight=weight)
        rank_window = Window.orderBy(
            F.desc_nulls_last(self.ranked_by), report_df.columns[0]
        )
        return report_df.withColumn("position", F.row_number().over(rank_window))


PANELS = {
    panel.report.__name__: panel
    for panel in (
        Panel(reports.action_mix, "total_events", "percentage"),
        Panel(reports.top_content, "views", "like_rate_pct"),
        Panel(reports.hourly_active_users, "hour", "events_per_user", "unique_users"),
        Panel(
            reports.region_engagement,
            "engagement_rate_pct",
            "engagement_rate_pct",
            "unique_users",
        ),
        Panel(reports.minute_throughput, "minute", "events_per_minute", "active_users"),
        Panel(reports.platform_breakdown, "total_events", "share_pct", "unique_users"),
        Panel(
            reports.user_engagement_depth,
            "total_actions",
            "avg_view_duration_secs",
            "unique_content_viewed",
        ),
    )
}

# Maps each report to the pre-aggregated grains it reads and, for trailing windows, its lookback in hours.
_PREAGGREGATED_SOURCES = {
    "action_mix": (["seconds"], 24),
    "top_content": (["videos"], None),
    "hourly_active_users": (["seconds", "hours"], 12),
    "region_engagement": (["users"], None),
    "minute_throughput": (["seconds", "minutes"], 1),
    "platform_breakdown": (["users"], None),
    "user_engagement_depth": (["users"], None),
}


def refresh_dashboard(
    store: Store,
    as_of: datetime,
    events: DataFrame | None = None,
    *,
    exact: bool = True,
) -> None:
    """Overwrite the report tables under ``dashboard/``, then record ``as_of`` once all are written.

    ``events`` defaults to the store's events. They are read once, so all reports see the same snapshot even during
    ingestion. If ``exact`` is false, distinct counts are estimated from bounded-size sketches.
    """
    if events is None:
        events = store.events.covering_since(reports.lookback_start_date(as_of))
    with cached(
        events.filter(within_last(24, as_of) | on_day(as_of)).drop(
            "event_id", "session_id"
        )
    ) as recent_events:
        _publish(
            store, as_of, lambda name: PANELS[name].rows(recent_events, as_of, exact)
        )


def refresh_dashboard_incrementally(store: Store, as_of: datetime) -> None:
    """Publish the same reports as ``refresh_dashboard``, aggregating only event files added since the last call.

    Intended for the job that writes the events. Cost scales with active users and videos rather than event volume.
    Only the top few users are looked up in the event files, which are sorted by user, to count their distinct videos.
    """
    preaggregated = PreaggregatedEvents(store)
    store.events.recover()
    recent_events = store.events.covering_since(reports.lookback_start_date(as_of))
    preaggregated.follow(recent_events)

    def build_report(name: str) -> DataFrame:
        grains, lookback_hours = _PREAGGREGATED_SOURCES[name]
        since = as_of - timedelta(hours=lookback_hours) if lookback_hours else None
        report_df = PANELS[name].rows(
            preaggregated.read(grains, since), as_of, weight=WEIGHT
        )
        if name != "user_engagement_depth":
            return report_df
        top_user_ids = [user_id for (user_id,) in report_df.select("user_id").collect()]
        return PANELS[name].rows(
            recent_events.filter(F.col("user_id").isin(top_user_ids)), as_of
        )

    _publish(store, as_of, build_report)


def last_refresh_table(store: Store) -> ParquetTable:
    """Return the single-row table that stores the ``as_of`` time of the last refresh."""
    return store.table("dashboard/clock", Layout({"as_of": "timestamp_ntz"}))


def dashboard_summary(store: Store) -> DataFrame:
    """Return every row of the published reports as ``report``, ``position``, ``label`` and ``measure``."""
    return reduce(
        DataFrame.union,
        (_panel_summary(store, name, panel.measure) for name, panel in PANELS.items()),
    )


def estimates_summary(store: Store) -> DataFrame:
    """Return a summary of exact measures, with ``estimate`` and the hourly ``events_per_user`` as separate columns."""

    def summarise_panel(name: str, panel: Panel) -> DataFrame:
        measure, ratio = (
            ("total_events", panel.measure)
            if name == "hourly_active_users"
            else (panel.measure, "NULL")
        )
        estimate = f"CAST({panel.distinct or 'NULL'} AS BIGINT) AS estimate"
        return _panel_summary(
            store,
            name,
            measure,
            estimate,
            f"CAST({ratio} AS DOUBLE) AS events_per_user",
        )

    return reduce(DataFrame.union, map(summarise_panel, PANELS, PANELS.values()))


def _publish(
    store: Store, as_of: datetime, build_report: Callable[[str], DataFrame]
) -> None:
    def publish_panel(name: str) -> None:
        report_df = build_report(name)
        store.table(f"dashboard/{name}", Layout(dict(report_df.dtypes))).overwrite(
            report_df
        )

    run_concurrently(store.spark, *(partial(publish_panel, name) for name in PANELS))
    last_refresh_table(store).overwrite(
        store.spark.range(0, 1, numPartitions=1).select(
            timestamp_lit(as_of).alias("as_of")
        )
    )


def _panel_summary(
    store: Store, name: str, measure: str, *extra_exprs: str
) -> DataFrame:
    columns = dict(PANELS[name].rows(store.events.read([]), EPOCH).dtypes)
    report_df = store.table(f"dashboard/{name}", Layout(columns)).read()
    label = f"CAST({report_df.columns[0]} AS STRING) AS label"
    measure = f"CAST({measure} AS DOUBLE) AS measure"
    return report_df.selectExpr(
        f"'{name}' AS report", "position", label, measure, *extra_exprs
    )
