"""The streaming jobs, run to the end of a dataset's topic.

Jobs that update a table get the topic in several deliveries and are stopped and restarted in between, as a
scheduled deployment would be.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchtide.functions.times import HOUR, MINUTE
from watchtide.operators.dashboard import dashboard_summary
from watchtide.operators.estimates import with_estimates
from watchtide.operators.reports import action_counts
from watchtide.operators.rollups import union_rollups, merge_hourly, with_window
from watchtide.plans.timeline import HANDOVER_AT, INGEST_GROUP, JOINED_AT, NEW_GROUP
from watchtide.schema import EVENT_FIELDS, MESSAGE_POSITION
from watchtide.sources.dataset import (
    event_messages,
    event_topic,
    offset_commits,
    outbound_events,
    user_events,
)
from watchtide.sources.scratch import materialize, new_workspace
from watchtide.sources.store import HourlyRollup, Store
from watchtide.sources.topics import FolderTopic
from watchtide.streaming import publish
from watchtide.streaming.batches import Run
from watchtide.streaming.consumer_groups import (
    group_progress,
    recorded_commits,
    start_group_ingest,
    start_group_member,
)
from watchtide.streaming.ingest import (
    run_ingest_with_kpis,
    start_ingest,
    start_live_dashboard,
)
from watchtide.streaming.kpis import lateness_report, start_kpis
from watchtide.streaming.pairs import pair_table, start_pairs
from watchtide.streaming.replay import TopicReplay, compute_arrival_cutoffs
from watchtide.streaming.sessions import USER_SESSIONS
from watchtide.streaming.totals import (
    CONTENT_COUNTERS,
    DAILY_REACH,
    HOURLY_SUMMARIES,
    INGEST_HEALTH,
    USER_LAST_SEEN,
)
from watchtide.streaming.trending import get_ranking_table, start_trending_chart

DELIVERIES = 3


class PlannedFailure(Exception):
    """Stops ingest on purpose, in a recovery drill."""


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the waiting events, and read the messages back with the id and time that each carries."""
    topic = FolderTopic(spark, new_workspace(spark, "topic"))
    publish.publish_events(outbound_events(spark, data_dir), topic)
    carried = F.json_tuple("msg_value", "event_id", "timestamp").alias(
        "event_id", "wire_timestamp"
    )
    return topic.read().select("msg_key", "msg_value", carried)


def publish_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole way: set up the tables, publish the waiting events, ingest them and count them by action."""
    store = _create_store(spark, HourlyRollup.EXACT)
    topic = FolderTopic(spark, new_workspace(spark, "topic"))
    store.create()
    publish.publish_events(outbound_events(spark, data_dir), topic)
    start_ingest(
        topic.stream(), store, Run(store.progress("ingest"))
    ).awaitTermination()
    return action_counts(store.events.read())


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into an empty event table, and return that table."""
    store = _create_store(spark)
    start_ingest(
        event_topic(spark, data_dir).stream(), store, Run(store.progress("ingest"))
    ).awaitTermination()
    return store.events.read()


def stream_ingest_with_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest, the hourly rollup and the KPI windows together, and hold both rollups against the raw table."""
    store = _create_store(spark, HourlyRollup.EXACT)
    run_ingest_with_kpis(
        event_topic(spark, data_dir).stream(), store, Run(store.progress())
    )
    key = ["grain", "window_start", "action", "region"]
    hours, minutes = (
        with_window(store.events.read(), secs).withColumn("grain", F.lit(grain))
        for grain, secs in (("hour", HOUR), ("minute", MINUTE))
    )
    raw = hours.union(minutes).groupBy(*key).agg(F.count("*").alias("raw_events"))
    return (
        union_rollups(store.hourly.read(), store.kpis.read())
        .join(raw, key, "left")
        .fillna({"raw_events": 0})
    )


def stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """A recovery drill: fail between writing a batch and recording it, resume, and run once more.

    The table that is returned has each acceptable message exactly once.
    """
    store = _create_store(spark, keep_positions=True)
    replay = TopicReplay(event_messages(spark, data_dir), [HANDOVER_AT])
    run = Run(store.progress("ingest"))
    messages = replay.topic.stream()
    deliveries = replay.deliveries()

    def fail(batch: DataFrame, change_id: str) -> None:
        raise PlannedFailure(change_id)

    next(deliveries)
    try:
        start_ingest(messages, store, run, after_batch=fail).awaitTermination()
    except StreamingQueryException as failure:
        if PlannedFailure.__name__ not in str(failure):
            raise
    next(deliveries)
    start_ingest(messages, store, run).awaitTermination()
    start_ingest(messages, store, run).awaitTermination()
    return store.events.read().select(
        *MESSAGE_POSITION, "event_id", "user_id", "action", "timestamp"
    )


def stream_resume_from_commits(
    spark: SparkSession,
    data_dir: str,
    group: str = INGEST_GROUP,
    start_time: datetime = HANDOVER_AT,
) -> DataFrame:
    """Take ingest over at a consumer group's committed offsets, and report its progress per partition."""
    store = _create_store(spark)
    commits = offset_commits(spark, data_dir)
    topic = event_topic(spark, data_dir)
    run = Run(store.progress("ingest"))
    start_group_ingest(topic, store, run, commits, group, start_time).awaitTermination()
    return group_progress(store, group)


def stream_group_handover(
    spark: SparkSession, data_dir: str, group: str = NEW_GROUP
) -> DataFrame:
    """Let a new consumer group join the topic and a fresh instance take over from its commits, and account for both."""
    store = _create_store(spark, keep_positions=True)
    topic = event_topic(spark, data_dir)
    reports = []
    for instance, until in enumerate((HANDOVER_AT, None), 1):
        run = Run(store.progress(f"instance-{instance}"))
        start_group_member(
            topic, store, run, group, JOINED_AT, until
        ).awaitTermination()
        offsets = F.min("next_offset").alias("joined"), F.max("next_offset").alias(
            f"end_{instance}"
        )
        reports.append(
            materialize(
                recorded_commits(store).groupBy("topic_partition").agg(*offsets)
            )
        )
    stretches = (
        reports[0]
        .join(reports[1], ["topic_partition", "joined"])
        .selectExpr(
            "stack(2, 1, topic_partition, joined, end_1, 2, topic_partition, end_1, end_2)"
            " AS (instance, topic_partition, start_offset, committed_offset)"
        )
    )
    written = store.events.read().selectExpr(*MESSAGE_POSITION, "true AS accepted")
    written = written.union(
        store.quarantine.read().selectExpr(*MESSAGE_POSITION, "false")
    )
    within = "log_offset >= start_offset AND log_offset < committed_offset"
    counts = F.expr(f"count_if({within}) AS consumed"), F.expr(
        f"count_if({within} AND accepted) AS stored"
    )
    return (
        stretches.join(written, "topic_partition", "left")
        .groupBy(*stretches.columns)
        .agg(*counts)
    )


def stream_engagement_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn the topic's backlog into one-minute KPIs, and return the windows that have closed."""
    store = _create_store(spark)
    start_kpis(
        event_topic(spark, data_dir).stream(), store, Run(store.progress("kpis"))
    ).awaitTermination()
    return store.kpis.read()


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest and the KPIs over two deliveries, and show which stored events came too late for a window."""
    store = _create_store(spark)
    TopicReplay(event_messages(spark, data_dir), [HANDOVER_AT]).feed(
        lambda messages: start_kpis(messages, store, Run(store.progress("kpis"))),
        lambda messages: start_ingest(messages, store, Run(store.progress("ingest"))),
    )
    return lateness_report(store.events.read(), store.kpis.read())


def stream_hourly_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic while keeping the hourly rollup current, and return the rollup."""
    return _replay_topic(
        data_dir, _create_store(spark, HourlyRollup.EXACT), start_ingest
    ).hourly.read()


def stream_hourly_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest two deliveries into a summing hourly rollup, which reads no earlier events, and fold its rows."""
    store = _create_store(spark, HourlyRollup.SUMMING)
    replay = TopicReplay(event_messages(spark, data_dir), [HANDOVER_AT])
    run = Run(store.progress("ingest"))
    replay.feed(lambda messages: start_ingest(messages, store, run))
    return merge_hourly(store.hourly.read())


def stream_live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic while keeping the dashboard current, and summarise its last state."""
    return dashboard_summary(
        _replay_topic(data_dir, _create_store(spark), start_live_dashboard)
    )


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic without the producers' retries, and return each event once."""
    return (
        _replay_topic(data_dir, _create_store(spark), start_ingest, only_new=True)
        .events.read()
        .select(*EVENT_FIELDS)
    )


def stream_trending_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most viewed videos of every sliding hour."""
    return get_ranking_table(
        _replay_topic(data_dir, _create_store(spark), start_trending_chart)
    ).read()


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's sessions, extended and joined as late events arrive."""
    store = _replay_topic(data_dir, _create_store(spark), USER_SESSIONS.start)
    USER_SESSIONS.fold(store)
    return USER_SESSIONS.table(store).read()


def stream_view_interaction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each view with each like, share or comment that follows it within five minutes."""
    return pair_table(_replay_topic(data_dir, _create_store(spark), start_pairs)).read()


def stream_content_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime counters per video, started from the stored events and carried on from the topic."""
    store = _create_store(spark)
    CONTENT_COUNTERS.add(store, user_events(spark, data_dir), "history")
    return CONTENT_COUNTERS.read(_replay_topic(data_dir, store, CONTENT_COUNTERS.start))


def stream_user_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's first and latest activity."""
    return USER_LAST_SEEN.read(
        _replay_topic(data_dir, _create_store(spark), USER_LAST_SEEN.start)
    ).drop(*MESSAGE_POSITION)


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic's volume, rejects and wrongly keyed messages per partition and hour."""
    return INGEST_HEALTH.read(
        _replay_topic(data_dir, _create_store(spark), INGEST_HEALTH.start)
    )


def approx_stream_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's estimated users and videos per action, from state that does not grow with the audience."""
    return with_estimates(
        DAILY_REACH.read(
            _replay_topic(data_dir, _create_store(spark), DAILY_REACH.start)
        )
    )


def approx_stream_hourly_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live hourly rollup with estimated distinct counts, at a cost that depends only on the batch."""
    return with_estimates(
        HOURLY_SUMMARIES.read(
            _replay_topic(data_dir, _create_store(spark), HOURLY_SUMMARIES.start)
        )
    )


def _create_store(
    spark: SparkSession,
    rollup: HourlyRollup = HourlyRollup.OFF,
    *,
    keep_positions: bool = False,
) -> Store:
    return Store(
        spark,
        new_workspace(spark, "store"),
        hourly_rollup=rollup,
        keep_positions=keep_positions,
    )


def _replay_topic(
    data_dir: str, store: Store, start: Callable[..., StreamingQuery], **options
) -> Store:
    """Feed the dataset's topic to a job that writes to the store, and return the store."""
    messages = event_messages(store.spark, data_dir)
    run = Run(store.progress("replay"))
    TopicReplay(messages, compute_arrival_cutoffs(messages, DELIVERIES)).feed(
        lambda stream: start(stream, store, run, **options)
    )
    return store
