"""User behaviour analysis: funnels, action transitions, burst detection and view attribution."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtide.functions.measures import is_interaction, is_view, known
from watchtide.functions.times import (
    HOUR,
    epoch_seconds,
    from_epoch_seconds,
    seconds_between,
)
from watchtide.operators.ordered import window_by_keys, bucket_index, with_previous_row
from watchtide.operators.sessions import SESSION_GAP_SECS
from watchtide.operators.skew import count_row_occurrences
from watchtide.schema import ACTIONS, EVENTS
from watchtide.sources.scratch import materialize

USER_VIDEO_KEYS = ("user_id", "content_id")
FUNNEL_STEPS = dict(
    zip(ACTIONS, ("viewers", "likers", "sharers", "commenters"), strict=True)
)


def engagement_funnel(events: DataFrame) -> DataFrame:
    """Count the users who reach each step of the view -> like -> share -> comment funnel, per video.

    Each step takes the earliest timestamp at or after the previous step, which avoids sorting events per user.
    """
    event_time = F.col("timestamp")
    funnel_events = events.filter(
        known(*USER_VIDEO_KEYS) & F.col("action").isin(*ACTIONS)
    )
    grouped = funnel_events.groupBy(
        *USER_VIDEO_KEYS, "action", F.when(~is_view(), event_time).alias("_time")
    )
    steps = materialize(grouped.agg(F.min(event_time).alias("timestamp")).drop("_time"))
    completed_steps = [steps.filter(is_view())]
    for action in ACTIONS[1:]:
        previous_step = completed_steps[-1].select(
            *USER_VIDEO_KEYS, event_time.alias("since")
        )
        candidates = (
            steps.filter(F.col("action") == action)
            .join(previous_step, list(USER_VIDEO_KEYS))
            .filter("timestamp >= since")
        )
        earliest = candidates.groupBy(
            F.struct(*USER_VIDEO_KEYS, "action").alias("key")
        ).agg(F.min(event_time).alias("timestamp"))
        completed_steps.append(earliest.select("key.*", "timestamp"))
    counts = [
        F.count_if(F.col("action") == action).alias(name)
        for action, name in FUNNEL_STEPS.items()
    ]
    return reduce(DataFrame.union, completed_steps).groupBy("content_id").agg(*counts)


def action_transitions(
    events: DataFrame, max_gap_secs: int = SESSION_GAP_SECS
) -> DataFrame:
    """Compute the count, probability and average gap of transitions between a user's consecutive actions."""
    event_counts = (
        events.filter(known("user_id"))
        .groupBy(
            "user_id", epoch_seconds("timestamp").alias("second"), "event_id", "action"
        )
        .count()
    )
    # The first occurrence is a transition from the previous row; each duplicate is a self-transition with a zero gap.
    transitions = with_previous_row(
        event_counts, ["user_id"], ["event_id", "action"]
    ).selectExpr(
        "action AS to_action",
        "stack(2, previous.action, second - previous.second, 1L, action, 0L, count - 1)"
        " AS (from_action, gap, steps)",
    )
    return (
        transitions.filter((F.col("gap") <= max_gap_secs) & (F.col("steps") > 0))
        .groupBy("from_action", "to_action")
        .agg(F.sum("steps").alias("transitions"), F.sum("gap").alias("gaps"))
        .selectExpr(
            "from_action",
            "to_action",
            "transitions",
            "transitions / sum(transitions) OVER (PARTITION BY from_action) AS probability",
            "gaps / transitions AS avg_gap_secs",
        )
    )


def burst_users(
    events: DataFrame, span_secs: int = 60, min_events: int = 20
) -> DataFrame:
    """Return the peak burst for each user and day with at least ``min_events`` distinct events within ``span_secs``.

    A burst overlaps at most two tumbling windows of ``span_secs``, so a cheap prefilter drops users who never
    reach half of ``min_events`` in one. The remaining events are split into time buckets that are processed
    independently. Rows at the start of a bucket are replicated to the previous one to catch bursts that cross
    the boundary.
    """
    user_windows = events.filter(known("user_id")).groupBy(
        "user_id", bucket_index(epoch_seconds("timestamp"), span_secs)
    )
    candidate_users = materialize(
        user_windows.count()
        .filter(F.col("count") * 2 >= min_events)
        .select("user_id")
        .distinct()
    )
    bucket_secs = max(HOUR, span_secs)
    event_bucket = bucket_index("second", bucket_secs)
    buckets = F.sequence(
        bucket_index(F.col("second") - (span_secs - 1), bucket_secs), event_bucket
    )
    lookahead_window = (
        window_by_keys("user_id", "slot")
        .orderBy("second")
        .rangeBetween(0, span_secs - 1)
    )
    is_burst = F.col("burst") >= min_events
    peak = F.max(F.when(is_burst, F.struct("burst", -F.col("second"), "second")))
    return (
        count_row_occurrences(
            events.join(candidate_users, "user_id", "semi"), list(EVENTS)
        )
        .groupBy("user_id", "event_date", epoch_seconds("timestamp").alias("second"))
        .count()
        .withColumn("slot", F.explode(buckets))
        .withColumn("burst", F.sum("count").over(lookahead_window))
        .filter(F.col("slot") == event_bucket)
        .groupBy("user_id", "event_date")
        .agg(
            peak["burst"].alias("peak_events"),
            from_epoch_seconds(peak["second"]).alias("peak_start"),
            F.sum("count").alias("day_events"),
        )
        .filter(F.isnotnull("peak_events"))
    )


def interaction_attribution(
    events: DataFrame, lookback_secs: int = SESSION_GAP_SECS
) -> DataFrame:
    """Attribute each like, share and comment to the user's latest view of that video within the lookback, if any.

    This is an as-of join. Events are aggregated to one row per user, video and second, then processed in time
    buckets. Views near the end of a bucket are replicated to the next one.
    """
    keys = [*USER_VIDEO_KEYS, "timestamp"]
    activity_by_second = (
        events.filter(known(*USER_VIDEO_KEYS) & (is_view() | is_interaction()))
        .groupBy(*keys)
        .agg(
            F.max(F.when(is_view(), F.col("event_id"))).alias("view_event_id"),
            F.bool_or(is_interaction()).alias("interacted"),
        )
        .withColumn("second", epoch_seconds("timestamp"))
    )
    bucket_secs = max(HOUR, 4 * lookback_secs)
    has_view = F.isnotnull("view_event_id")
    event_bucket = bucket_index("second", bucket_secs)
    last_bucket = F.when(
        has_view, bucket_index(F.col("second") + lookback_secs, bucket_secs)
    ).otherwise(event_bucket)
    running_window = window_by_keys(*USER_VIDEO_KEYS, "slot").orderBy("timestamp")
    latest_view = F.last(
        F.when(has_view, F.struct("second", "view_event_id")), ignorenulls=True
    ).over(running_window)
    matches = (
        activity_by_second.withColumn(
            "slot", F.explode(F.sequence(event_bucket, last_bucket))
        )
        .withColumn("view", latest_view)
        .filter(F.col("interacted") & (F.col("slot") == event_bucket))
        .selectExpr(*keys, "view.view_event_id", "second - view.second AS delay_secs")
        .filter(F.col("delay_secs") <= lookback_secs)
    )
    return (
        events.filter(is_interaction())
        .join(matches, keys, "left")
        .select(
            "event_id",
            *USER_VIDEO_KEYS,
            "action",
            "timestamp",
            "view_event_id",
            "delay_secs",
        )
    )


def view_interaction_pairs(
    events: DataFrame, previous_events: DataFrame, within_secs: int
) -> DataFrame:
    """Join each view to the interactions for the same user and video that follow within ``within_secs``.

    Either side may come from ``previous_events``, but not both. The join key includes a time bucket, so only
    events that are close in time are compared.
    """
    all_events = events.withColumn("is_new", F.lit(True)).unionByName(
        previous_events.withColumn("is_new", F.lit(False))
    )
    all_events = all_events.withColumn(
        "slot", bucket_index(epoch_seconds("timestamp"), max(1, within_secs))
    )
    views = all_events.filter(is_view()).selectExpr(
        *USER_VIDEO_KEYS,
        "explode(array(slot, slot + 1)) AS slot",
        "event_id AS view_event_id",
        "timestamp AS view_time",
        "is_new AS view_is_new",
    )
    delay = seconds_between(F.col("view_time"), F.col("timestamp"))
    return (
        views.join(all_events.filter(is_interaction()), [*USER_VIDEO_KEYS, "slot"])
        .filter(
            delay.between(0, within_secs) & (F.col("is_new") | F.col("view_is_new"))
        )
        .select(
            *USER_VIDEO_KEYS,
            "view_event_id",
            "view_time",
            F.col("event_id").alias("interaction_event_id"),
            "action",
            delay.alias("delay_secs"),
        )
    )
