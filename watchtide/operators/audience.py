"""User growth, retention and churn metrics.

Every job first aggregates events to one row per user and day or week, so per-user window partitions are
bounded by the number of calendar days, regardless of the user's event volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtide.functions.measures import known, per_action_counts, sum_if, watch_seconds
from watchtide.functions.times import week_start

WEEK_DAYS, MONTH_DAYS = 7, 30


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute DAU, trailing 7-day WAU, trailing 30-day MAU and stickiness (DAU/MAU) for each active day.

    Each user is attributed to their most recent active day until their next one. Users are grouped by active day
    and gap to the next active day, so only the aggregated counts are carried forward.
    """
    carried_days = F.least("days_to_next", F.lit(MONTH_DAYS))
    age = F.col("age")
    return (
        _active_days(events)
        .groupBy("event_date", carried_days.alias("carried_days"))
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("carried_days") - 1)))
        .groupBy(F.date_add("event_date", age).alias("event_date"))
        .agg(
            sum_if(age == 0, "count").alias("daily_users"),
            sum_if(age < WEEK_DAYS, "count").alias("weekly_users"),
            F.sum("count").alias("monthly_users"),
        )
        .filter("daily_users > 0")
        .withColumn("stickiness", F.col("daily_users") / F.col("monthly_users"))
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    user_weeks = events.filter(known("user_id")).select(
        "user_id", week_start(F.col("event_date")).alias("week")
    )
    # Every user is active in their first week, so a cohort's maximum active count equals its size.
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        user_weeks.distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / WEEK_DAYS)
            .cast("int")
            .alias("weeks_since"),
        )
        .agg(F.count("*").alias("active_users"))
        .select(
            "cohort_week",
            "weeks_since",
            cohort_users.alias("cohort_users"),
            "active_users",
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def user_growth_accounting(events: DataFrame) -> DataFrame:
    """Count new, retained and returned users per active day, plus the previous day's users who lapsed."""
    days_since_last = F.col("days_since_last")
    daily_counts = (
        _active_days(events)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(days_since_last.isNull()).alias("new_users"),
            F.count_if(days_since_last == 1).alias("retained_users"),
            F.count_if(days_since_last > 1).alias("returned_users"),
        )
    )
    prev_day_window = Window.orderBy(F.unix_date("event_date")).rangeBetween(-1, -1)
    prev_day_users = F.coalesce(F.sum("active_users").over(prev_day_window), F.lit(0))
    return daily_counts.withColumn(
        "lapsed_users", prev_day_users - F.col("retained_users")
    )


def user_engagement_profiles(events: DataFrame) -> DataFrame:
    """Summarize each user: first and last seen, active days, longest streak, totals, and top platform and region.

    Grouping sets aggregate each user's events by day, platform and region in a single scan.
    """
    dimensions = ("event_date", "platform", "region")
    metric_cols = ("views", "likes", "shares", "comments", "watch_seconds")
    aggregated = (
        events.filter(known("user_id"))
        .groupingSets(
            [("user_id", dimension) for dimension in dimensions], "user_id", *dimensions
        )
        .agg(
            F.count("*").alias("events"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            *per_action_counts(),
            watch_seconds().alias("watch_seconds"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    continues_streak = (
        F.datediff("event_date", F.lag("event_date").over(user_window)) == 1
    )
    is_daily_row = F.isnotnull("event_date")
    return (
        aggregated.withColumn(
            "streak_start",
            F.when(continues_streak, None).otherwise(F.col("event_date")),
        )
        .withColumn(
            "streak",
            F.datediff("event_date", F.max("streak_start").over(user_window)) + 1,
        )
        .groupBy("user_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.count("event_date").alias("active_days"),
            F.max("streak").cast("bigint").alias("longest_streak"),
            *(sum_if(is_daily_row, name).alias(name) for name in metric_cols),
            _most_frequent("platform").alias("top_platform"),
            _most_frequent("region").alias("top_region"),
        )
    )


def _active_days(events: DataFrame) -> DataFrame:
    """Return each user's active days with the gaps in days to the previous and next one (null if there is none)."""
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    gaps = {
        "days_since_last": F.datediff(
            "event_date", F.lag("event_date").over(user_window)
        ),
        "days_to_next": F.datediff(
            F.lead("event_date").over(user_window), "event_date"
        ),
    }
    return (
        events.filter(known("user_id"))
        .select("user_id", "event_date")
        .distinct()
        .withColumns(gaps)
    )


def _most_frequent(dimension: str) -> Column:
    """Return the non-empty value of ``dimension`` with the most ``events``, breaking ties by smallest value."""
    return F.min(F.when(known(dimension), F.struct(-F.col("events"), dimension)))[
        dimension
    ]
